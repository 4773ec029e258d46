"""Streaming forms of the analyses.

Each builder takes a streaming DataFrame and returns a streaming DataFrame;
the batch operators do the work, so batch and stream share one definition.

Event time comes from the payload. A watermark of one day (the grace) lets
Spark close windows: a row whose window ended at or before the watermark is
dropped, and in ``final`` mode a window is emitted once, when the watermark
passes its end. ``early`` mode emits the changed groups after every batch.
Spark moves the watermark between batches, so a row is dropped only when the
largest event time of earlier batches says it is late.

State stays bounded: windowed state is evicted by the watermark, so only open
windows are kept. Calendar-month counts in early mode have no watermark (late
rows are never dropped); their state grows by categories x districts per
month, a few thousand rows a month however large the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.time import gap_to_month_end, month_label
from blotter.operators import codes, counts, decode
from blotter.operators.counts import output_key
from blotter.session import use_utc

EARLY = "early"
FINAL = "final"
GRACE = "1 day"


def output_mode(mode: str) -> str:
    if mode not in (EARLY, FINAL):
        raise ValueError("mode is 'early' or 'final'")
    return "update" if mode == EARLY else "append"


def enriched_stream(messages: DataFrame, dimension: DataFrame, pad_codes: bool = False) -> DataFrame:
    """Decode the incident topic and look up the codes (a stream-static join
    with the broadcast dimension). Pins the session to UTC first, since the
    month labels and window texts built on this stream are UTC."""
    use_utc(messages.sparkSession)
    return codes.enrich(decode.decode(messages), dimension, pad_codes=pad_codes)


def category_counts(enriched: DataFrame, days: int = counts.COUNT_DAYS) -> DataFrame:
    return counts.window_category_counts(enriched.withWatermark("event_time", GRACE), days)


def district_share(enriched: DataFrame, days: int = counts.ALERT_DAYS) -> DataFrame:
    return counts.district_index_share(enriched.withWatermark("event_time", GRACE), days)


def district_alerts(
    enriched: DataFrame, days: int = counts.ALERT_DAYS, threshold: float = counts.ALERT_THRESHOLD
) -> DataFrame:
    """Alerting windows. In early mode an alert is sent whenever a running
    share is above the threshold and is never withdrawn."""
    return counts.alerts_from_share(district_share(enriched, days), threshold)


def monthly_counts(enriched: DataFrame, mode: str = EARLY) -> DataFrame:
    """Calendar-month counts.

    Early: grouped by the month label, no watermark, so no row is ever late.
    Final: grouped by the label and a session window whose gap reaches exactly
    to the end of the event's month; every event of a month then falls in one
    session that ends with the month, and the watermark closes it one day later.
    """
    if mode == EARLY:
        return counts.monthly_category_counts(enriched)
    # Each task merges the sessions of its own rows, so a busy district sends
    # one session a month and not one an incident.
    enriched.sparkSession.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    timed = enriched.withWatermark("event_time", GRACE)
    grouped = timed.groupBy(
        month_label("event_time").alias("year_month"),
        "primary_description",
        "district",
        F.session_window("event_time", gap_to_month_end("event_time")).alias("_month"),
    ).agg(
        F.count("*").alias("total_crimes"),
        F.count_if("arrest").alias("arrest_count"),
        F.count_if("domestic").alias("domestic_count"),
        F.count_if("is_index").alias("fbi_index_count"),
    )
    return grouped.select(
        output_key("year_month", "primary_description", "district").alias("id"),
        *counts.MONTHLY_COLUMNS[1:],
    )


def decode_summary(messages: DataFrame) -> DataFrame:
    """Running totals of accepted, rejected and dropped messages (one row)."""
    c = decode.classify_messages(messages)
    return c.agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("status") == decode.ACCEPTED).alias("accepted"),
        F.count_if(F.col("status") == decode.REJECTED).alias("rejected"),
        F.count_if(F.col("status") == decode.DROPPED).alias("dropped"),
    )
