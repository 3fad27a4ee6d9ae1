"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``*.sql`` file beside the operators is named for the query it states; the
tests run it over the same tables in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

HEALTH_BASED = ("site_kpis", "risk_counts", "worst_assets", "asset_overview")
SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"


def all_sql() -> dict[str, str]:
    """Query name -> self-contained DuckDB SQL over the input tables."""
    raw = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    # Statements that read the health result get the health statement as a CTE.
    for name in HEALTH_BASED:
        raw[name] = f"WITH asset_health AS (\n{raw['asset_health']}\n)\nSELECT * FROM (\n{raw[name]}\n)"
    return raw
