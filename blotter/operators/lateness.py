"""The one-day grace rule, evaluated over a whole topic in batch.

In arrival order, the *stream time* before a row is the largest event time of
all earlier rows. A row is late for a window length when its window ends at
or before that stream time minus the grace; a streaming job drops such rows.

Stream time is a running maximum over the arrival order, which a plain window
function would compute in a single task. Here it is computed in parallel:

1. rows are cut into blocks of consecutive ``seq`` values. Approximate
   quantiles of ``seq`` give their borders, so blocks hold about ``BLOCK_ROWS``
   rows each, whatever gaps the numbers have and whatever the skew of keys;
2. each task sends the largest time of its blocks, and a running maximum over
   blocks follows (one row per block, a table far smaller than the data);
3. one shuffle of the rows by block gives the running maximum inside each, and
   the small table of blocks is joined to it.

The rows are read once more for their count and borders; pass a written table
rather than a parse.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.time import DAY_MICROS, window_end_of

GRACE_DAYS = 1
#: Rows of a block of arrival order, about.
BLOCK_ROWS = 1 << 22


def with_blocks(rows: DataFrame, order_col: str = "seq", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``block``: rows cut by ``order_col`` into parts that follow one another.

    A part holds at most twice ``block_rows`` rows if no two share a number.
    """
    parts = -(-rows.count() // block_rows)
    cuts = rows.approxQuantile(order_col, [i / parts for i in range(1, parts)], 1 / (4 * parts)) if parts > 1 else []
    if not cuts:
        return rows.withColumn("block", F.lit(0.0))
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    return Bucketizer(splits=splits, inputCol=order_col, outputCol="block").transform(rows)


def with_stream_time(
    rows: DataFrame,
    order_col: str = "seq",
    time_col: str = "event_time",
    since: int | None = None,
) -> DataFrame:
    """Add ``stream_time``: the largest ``time_col`` among rows with a smaller
    ``order_col`` (null for the first row). ``since`` is the largest time of
    rows that came before these, in microseconds. ``rows`` that have no
    ``block`` are cut into blocks first."""
    blocked = rows if "block" in rows.columns else with_blocks(rows, order_col)
    inside = Window.partitionBy("block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    over_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocked.groupBy("block").agg(F.max(time_col).alias("_block_max")).select(
        "block", F.max("_block_max").over(over_blocks).alias("_before_block")
    )
    timed = (
        blocked.withColumn("_before_in_block", F.max(time_col).over(inside))
        .join(prefix, "block", "left")
        .withColumn("stream_time", F.greatest(
            "_before_block", "_before_in_block", F.timestamp_micros(F.lit(since).cast("bigint"))
        ))
    )
    return timed.select(*rows.columns, "stream_time")


def late_flags(rows: DataFrame, days: int, grace_days: int = GRACE_DAYS, **kwargs) -> DataFrame:
    """Add ``stream_time``, ``window_end`` and ``is_late`` for a ``days``-long
    tumbling window."""
    timed = with_stream_time(rows, **kwargs)
    end = window_end_of("event_time", days)
    limit = F.timestamp_micros(F.unix_micros("stream_time") - F.lit(int(grace_days) * DAY_MICROS))
    return timed.withColumn("window_end", end).withColumn(
        "is_late", F.coalesce(F.col("window_end") <= limit, F.lit(False))
    )


def late_rows(rows: DataFrame, days: int, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Rows the grace rule drops: ``seq``, event and window times, district."""
    return late_flags(rows, days, grace_days).where("is_late").select(
        "seq", "event_time", "window_end", "stream_time", "district"
    )


def late_rows_by_window(rows: DataFrame, days: int, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per window and district: all rows, late rows and the largest delay of a
    late row (stream time minus event time, whole seconds)."""
    flagged = late_flags(rows, days, grace_days)
    delay = F.when(
        F.col("is_late"),
        F.floor((F.unix_micros("stream_time") - F.unix_micros("event_time")) / F.lit(1_000_000)),
    )
    width = F.expr(f"INTERVAL {int(days)} DAYS")
    return flagged.groupBy(
        (F.col("window_end") - width).alias("window_start"), "district"
    ).agg(
        F.count("*").alias("rows"),
        F.count_if("is_late").alias("late"),
        F.max(delay).cast("bigint").alias("max_delay"),
    )
