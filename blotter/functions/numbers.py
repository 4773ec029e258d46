"""Numeric expressions: shares, serving-table narrowing and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def index_share(index_count: Column | str, total: Column | str) -> Column:
    """Percentage of index incidents, dividing first: ``index / total * 100``.

    The order matters for the threshold test (11 / 20 * 100 > 55 holds in
    doubles, 100 * 11 / 20 > 55 does not). An empty group gives 0.
    """
    idx, tot = _col(index_count), _col(total)
    return F.when(tot > 0, idx.cast("double") / tot.cast("double") * F.lit(100.0)).otherwise(
        F.lit(0.0)
    )


def serving_percentage(pct: Column | str) -> Column:
    """The percentage as the serving table stores it: narrowed to single
    precision, then rounded half up to two decimals."""
    return _col(pct).cast("float").cast("decimal(5,2)")


def narrow_int(c: Column | str, name: str) -> Column:
    """Cast a count to int, failing the job on null or a value beyond 32 bits."""
    col = _col(c)
    return F.when(
        col.isNotNull() & col.between(INT32_MIN, INT32_MAX), col.cast("int")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{name} is null or outside 32-bit range: "),
                                       F.coalesce(col.cast("string"), F.lit("null")))).cast("int"))


def require(c: Column | str, name: str) -> Column:
    """Pass a value through, failing the job when it is null."""
    col = _col(c)
    return F.when(col.isNotNull(), col).otherwise(
        F.raise_error(F.lit(f"{name} must not be null"))
    )


def success_rate(ok: Column | str, total: Column | str) -> Column:
    """``ok / total * 100`` rounded half up to two decimals, null for no rows.

    Computed in whole hundredths, so it is rounded once and exactly.
    """
    o, t = (_col(c).cast("decimal(20,0)") for c in (ok, total))
    twice = F.when(t > 0, 2 * t)
    hundredths = F.call_function("div", o * 20_000 + t, twice)
    return (hundredths / 100).cast("decimal(5,2)")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
