"""plantpulse: asset-maintenance analytics on Spark.

Sensor readings, work orders, work permits, padlock lockouts and their audit
trail go in; asset health scores, failure risk, maintenance KPIs, dashboard
tables, data-quality findings and workflow outcomes come out.  Every operator
is a DataFrame -> DataFrame function built from Spark's own operators, so the
optimizer can push filters into the scans, prune columns and pick the join
strategy at any data size.
"""

__version__ = "0.1.0"
