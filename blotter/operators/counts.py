"""Category counts and district index shares over event-time windows.

Every function takes enriched incidents (``seq``, ``event_time``,
``district``, ``primary_description``, ``arrest``, ``domestic``,
``is_index``) and works the same on batch and streaming DataFrames. Windows
are tumbling, half-open and aligned to 1970-01-01T00:00Z, so 7-day windows
start on Thursdays.

Each aggregate is a partial aggregate in every task followed by one shuffle
on the group key. The partial step also absorbs hot districts: a district
holding a large share of all rows still sends one row per group per task.
All buffers are fixed-width (counts and ``min_by`` of a timestamp), so Spark
keeps them in its hash aggregate rather than falling back to a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import index_share
from blotter.functions.time import month_label, tumbling_window, window_text

COUNT_DAYS = 30
ALERT_DAYS = 7
ALERT_THRESHOLD = 60.0

CATEGORY_COUNT_COLUMNS = (
    "window_start", "window_end", "year_month", "primary_description", "district",
    "total_crimes", "arrest_count", "domestic_count", "fbi_index_count",
)
MONTHLY_COLUMNS = (
    "id", "year_month", "primary_description", "district",
    "total_crimes", "arrest_count", "domestic_count", "fbi_index_count",
)
SHARE_COLUMNS = (
    "window_start", "window_end", "district", "fbi_index_crimes", "total_crimes", "fbi_percentage",
)


def _measures():
    return [
        F.count("*").alias("total_crimes"),
        F.count_if("arrest").alias("arrest_count"),
        F.count_if("domestic").alias("domestic_count"),
        F.count_if("is_index").alias("fbi_index_count"),
    ]


def window_category_counts(enriched: DataFrame, days: int = COUNT_DAYS, order_col: str = "seq") -> DataFrame:
    """Counts per window, category and district.

    ``year_month`` labels a group with the month of its first arrival (the
    row with the smallest ``order_col``), which can differ from the month of
    the window start: a 30-day window is not a calendar month.
    """
    grouped = enriched.groupBy(
        tumbling_window("event_time", days).alias("window"), "primary_description", "district"
    ).agg(F.min_by("event_time", order_col).alias("_first_time"), *_measures())
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        month_label("_first_time").alias("year_month"),
        "primary_description",
        "district",
        "total_crimes",
        "arrest_count",
        "domestic_count",
        "fbi_index_count",
    )


def output_key(*cols) -> F.Column:
    """Topic and serving key: the parts joined by ``_``."""
    return F.concat_ws("_", *[F.col(c) if isinstance(c, str) else c for c in cols])


def monthly_category_counts(enriched: DataFrame, first_seen: str | None = None) -> DataFrame:
    """Counts per calendar month (UTC), category and district.

    With ``first_seen``, ``created_at`` is that column's value on the group's
    first arrival.
    """
    created = [F.min_by(first_seen, "seq").alias("created_at")] if first_seen else []
    grouped = enriched.groupBy(
        month_label("event_time").alias("year_month"), "primary_description", "district"
    ).agg(*_measures(), *created)
    return grouped.select(
        output_key("year_month", "primary_description", "district").alias("id"),
        *MONTHLY_COLUMNS[1:], *(["created_at"] if first_seen else []),
    )


def district_index_share(enriched: DataFrame, days: int = ALERT_DAYS) -> DataFrame:
    """Per window and district: incidents, index incidents and the index share."""
    grouped = enriched.groupBy(tumbling_window("event_time", days).alias("window"), "district").agg(
        F.count_if("is_index").alias("fbi_index_crimes"), F.count("*").alias("total_crimes")
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "district",
        "fbi_index_crimes",
        "total_crimes",
        index_share("fbi_index_crimes", "total_crimes").alias("fbi_percentage"),
    )


def alerts_from_share(share: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Windows whose unrounded share is strictly above ``threshold`` percent,
    with the bounds as text (``2023-01-12T00:00:00Z``)."""
    return share.where(F.col("fbi_percentage") > F.lit(float(threshold))).select(
        window_text("window_start").alias("window_start"),
        window_text("window_end").alias("window_end"),
        "district",
        "fbi_index_crimes",
        "total_crimes",
        "fbi_percentage",
    )


def district_alerts(enriched: DataFrame, days: int = ALERT_DAYS, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Alert rows: no minimum count, so one index incident alone alerts at 100."""
    return alerts_from_share(district_index_share(enriched, days), threshold)
