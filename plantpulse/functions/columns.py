"""Column expressions shared by the operators.

Everything here builds a ``Column`` from Spark's built-in functions, so the
expressions stay inside whole-stage code generation; nothing runs in Python
per row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Exact means are taken over decimals: a double with up to 10 decimal places
# converts without loss, the sum is exact and the result does not depend on
# the order in which partitions are combined.
EXACT = T.DecimalType(28, 10)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc(ts: datetime) -> datetime:
    """Attach UTC to a naive datetime; keep an aware one."""
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def ts_lit(ts: datetime) -> Column:
    return F.lit(utc(ts)).cast("timestamp")


def utc_day(ts: str | Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def local_day(ts: str | Column, zone: str) -> Column:
    """Calendar day of an instant in ``zone``, whatever the session time zone."""
    shifted = F.unix_micros(F.from_utc_timestamp(col(ts), zone))
    return F.date_from_unix_date(F.floor(shifted / MICROS_PER_DAY).cast("int"))


def exact(c: str | Column) -> Column:
    return col(c).cast(EXACT)


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values, exact in decimal arithmetic."""
    return F.avg(exact(c))


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero to ``places`` and return a double.

    Decimals round exactly; doubles round on their shortest decimal form.
    """
    return F.round(col(c), places).cast("double")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed hours between two instants, as a double."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(float(MICROS_PER_HOUR))


def rounded_hours_between(start: str | Column, end: str | Column, places: int = 2) -> Column:
    """Elapsed hours rounded half away from zero to ``places``, exactly, as a double.

    The rounding is done in integral decimal arithmetic on microseconds, so a
    value that is exactly halfway always rounds up in size.
    """
    micros = (F.unix_micros(col(end)) - F.unix_micros(col(start))).cast("decimal(38,0)")
    scale = 10 ** places
    two_hours = F.lit(2 * MICROS_PER_HOUR).cast("decimal(38,0)")
    n = F.abs(micros) * F.lit(2 * scale) + F.lit(MICROS_PER_HOUR)
    # n minus its remainder divides exactly, so the quotient is the rounded count of units.
    units = (n - F.pmod(n, two_hours)) / two_hours
    return (F.signum(micros) * units / F.lit(scale)).cast("double")


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole seconds, truncated toward zero."""
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return (micros / 1_000_000).cast("long")


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def position_in(c: str | Column, values) -> Column:
    """1-based position of ``c`` in ``values``; unknown and null values sort last."""
    arr = F.array(*[F.lit(v) for v in values])
    pos = F.array_position(arr, col(c))
    return F.when(F.coalesce(pos, F.lit(0)) == 0, F.lit(len(values) + 1)).otherwise(pos).cast("int")


def half_up_ratio(num: str, den: str) -> Column:
    """``num / den`` rounded half away from zero to an integer, exactly.

    Both arguments name integral columns and ``den`` is positive; integral
    division keeps the result exact at any magnitude.
    """
    return F.expr(f"signum({num}) * ((2 * abs({num}) + {den}) div (2 * {den}))").cast("long")
