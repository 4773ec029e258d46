"""Sink jobs that keep the serving tables, and the monitoring reads on them.

The sinks read a result topic, set invalid messages aside in a quarantine
table, reduce the valid ones to the last message per key and upsert that into
a :class:`~blotter.operators.serving.ServingTable`. The table's commit marker
records the largest ``seq`` applied, so a rerun resumes after it and a batch
delivered again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numbers import narrow_int, serving_percentage
from blotter.operators import audits, codes, counts, decode, serving
from blotter.operators.serving import ALERT_VALUES, COUNT_VALUES, apply_alert_topic, apply_count_topic
from blotter.plans.analytics import DISTRICT_ALERTS_SQL, WINDOW_CATEGORY_COUNTS_SQL
from blotter.plans.common import dimension, enriched_incidents, start
from blotter.plans.envelopes import UNWRAP_ALERT_ENVELOPES_SQL, UNWRAP_COUNT_ENVELOPES_SQL
from blotter.session import join, new_workspace
from blotter.sources import tables

# Labels of the two serving tables in monitoring output.
COUNTS_LABEL = "Aggregates"
ALERTS_LABEL = "Anomalies"


# Oracle SQL (DuckDB): the serving tables after applying each topic.
COUNT_SINK_UPSERT_SQL = (
    "WITH u AS (" + UNWRAP_COUNT_ENVELOPES_SQL + ")\n"
    "SELECT id, " + ", ".join(f"arg_max({c}, seq) AS {c}" for c in COUNT_VALUES)
    + ", arg_min(broker_time, seq) AS created_at FROM u WHERE valid GROUP BY id"
)
ALERT_SINK_UPSERT_SQL = (
    "WITH u AS (" + UNWRAP_ALERT_ENVELOPES_SQL + ")\n"
    "SELECT id, " + ", ".join(
        f"arg_max({c}, seq) AS {c}" for c in ALERT_VALUES if c != "fbi_percentage")
    + ", CAST(CAST(arg_max(fbi_percentage, seq) AS FLOAT) AS DECIMAL(5,2)) AS fbi_percentage"
    + ", arg_min(broker_time, seq) AS detected_at FROM u WHERE valid GROUP BY id"
)
SERVING_ROW_COUNTS_SQL = (
    "SELECT 'Aggregates' AS table_name, count(*) AS record_count FROM (" + COUNT_SINK_UPSERT_SQL + ")\n"
    "UNION ALL SELECT 'Anomalies', count(*) FROM (" + ALERT_SINK_UPSERT_SQL + ")"
)
NEWEST_COUNTS_SQL = (
    "SELECT *, row_number() OVER (ORDER BY created_at DESC, id)::INT AS rank FROM ("
    + COUNT_SINK_UPSERT_SQL + ") ORDER BY created_at DESC, id LIMIT 5"
)
NEWEST_ALERTS_SQL = (
    "SELECT *, row_number() OVER (ORDER BY detected_at DESC, id)::INT AS rank FROM ("
    + ALERT_SINK_UPSERT_SQL + ") ORDER BY detected_at DESC, id LIMIT 5"
)


ALERT_HISTORY_BY_WINDOW_SQL = (
    "WITH a AS (" + DISTRICT_ALERTS_SQL + ")\n"
    "SELECT concat_ws('_', district, window_start) AS id, window_start, window_end, district, fbi_index_crimes,\n"
    "  total_crimes, CAST(CAST(fbi_percentage AS FLOAT) AS DECIMAL(5,2)) AS fbi_percentage FROM a"
)


_MEASURES = ("total_crimes", "arrest_count", "domestic_count", "fbi_index_count")
SERVING_TABLE_DRIFT_SQL = (
    "WITH s AS (" + COUNT_SINK_UPSERT_SQL + "), w AS (" + WINDOW_CATEGORY_COUNTS_SQL + "),\n"
    "k AS (SELECT *, concat_ws('_', year_month, primary_description, district) AS id FROM w),\n"
    "r AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY id ORDER BY window_start DESC, primary_description DESC) = 1)\n"
    "SELECT coalesce(s.id, r.id) AS id,\n"
    "  CASE WHEN s.id IS NULL THEN 'missing' WHEN r.id IS NULL THEN 'extra' ELSE 'different' END AS drift,\n  "
    + ", ".join(f"{side[0]}.{m}::BIGINT AS {side}_{m}" for side in ("served", "recount") for m in _MEASURES)
    + "\nFROM s FULL JOIN r ON s.id = r.id WHERE s.id IS NULL OR r.id IS NULL OR "
    + " OR ".join(f"s.{m} <> r.{m}" for m in _MEASURES)
)
SERVING_MONITOR_REPORT_SQL = (
    "SELECT 'row_counts' AS section, NULL::INT AS rank, table_name AS id, record_count, NULL::TIMESTAMP AS first_inserted\n"
    "FROM (" + SERVING_ROW_COUNTS_SQL + ")\n"
    "UNION ALL SELECT 'newest_counts', rank, id, NULL, created_at FROM (" + NEWEST_COUNTS_SQL + ")\n"
    "UNION ALL SELECT 'newest_alerts', rank, id, NULL, detected_at FROM (" + NEWEST_ALERTS_SQL + ")"
)


def _count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = new_workspace(spark, "count-sink")
    table = apply_count_topic(
        spark, tables.count_changes(spark, data_dir), join(ws, "crime_aggregates"), join(ws, "quarantine")
    )
    return table.read()


def _alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = new_workspace(spark, "alert-sink")
    table = apply_alert_topic(
        spark, tables.alert_changes(spark, data_dir), join(ws, "crime_anomalies"), join(ws, "quarantine")
    )
    return table.read()


def count_sink_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count serving table after applying the whole count topic."""
    start(spark)
    return _count_table(spark, data_dir).select("id", *COUNT_VALUES, "created_at")


def alert_sink_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert serving table after applying the whole alert topic."""
    start(spark)
    return _alert_table(spark, data_dir).select("id", *ALERT_VALUES, "detected_at")


def serving_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the two serving tables, labelled."""
    start(spark)
    return serving.row_counts(
        {COUNTS_LABEL: _count_table(spark, data_dir), ALERTS_LABEL: _alert_table(spark, data_dir)}
    )


def newest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recently first-inserted count rows."""
    start(spark)
    return serving.newest(count_sink_upsert(spark, data_dir), "created_at")


def newest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recently first-inserted alert rows."""
    start(spark)
    return serving.newest(alert_sink_upsert(spark, data_dir), "detected_at")


def serving_monitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitoring run as one report: row counts, then the five newest
    rows of each table (section, rank, id, record_count, first_inserted)."""
    start(spark)
    count_table = _count_table(spark, data_dir)
    alert_table = _alert_table(spark, data_dir)
    sizes = serving.row_counts({COUNTS_LABEL: count_table, ALERTS_LABEL: alert_table}).select(
        F.lit("row_counts").alias("section"), F.lit(None).cast("int").alias("rank"),
        F.col("table_name").alias("id"), "record_count",
        F.lit(None).cast("timestamp").alias("first_inserted"),
    )
    new_counts = serving.newest(count_table, "created_at").select(
        F.lit("newest_counts").alias("section"), "rank", "id",
        F.lit(None).cast("bigint").alias("record_count"), F.col("created_at").alias("first_inserted"),
    )
    new_alerts = serving.newest(alert_table, "detected_at").select(
        F.lit("newest_alerts").alias("section"), "rank", "id",
        F.lit(None).cast("bigint").alias("record_count"), F.col("detected_at").alias("first_inserted"),
    )
    return sizes.unionByName(new_counts).unionByName(new_alerts)


def upsert_monthly_counts(
    spark: SparkSession, monthly: DataFrame, table_path: str, now: dt.datetime | None = None,
    batch_id: int | None = None,
) -> serving.ServingTable:
    """Merge calendar-month counts into their serving table by id.

    Counts are narrowed to int (beyond 32 bits fails the job); ``created_at``
    is that of ``monthly`` if it has one, else ``now``, for new ids and kept
    for existing ones.
    """
    stamp = F.lit(now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    rows = monthly.select(
        "id", "year_month", "primary_description", "district",
        *[narrow_int(c, c).alias(c) for c in ("total_crimes", "arrest_count", "domestic_count", "fbi_index_count")],
        F.col("created_at") if "created_at" in monthly.columns else stamp.alias("created_at"),
    )
    table = serving.ServingTable(spark, table_path, key="id", first_seen="created_at")
    table.upsert(rows, batch_id=batch_id)
    return table


def monthly_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month counts merged into their serving table; a row counts as
    created when the broker stored its first incident, so reruns agree."""
    start(spark)
    ws = new_workspace(spark, "monthly-serving")
    accepted = decode.accepted(tables.incident_messages(spark, data_dir), keep=["broker_time"])
    monthly = counts.monthly_category_counts(codes.enrich(accepted, dimension(spark, data_dir)), "broker_time")
    return upsert_monthly_counts(spark, monthly, join(ws, "monthly_counts")).read()


def alert_history_rows(alerts: DataFrame) -> DataFrame:
    """Alerts keyed by district and window start, percentage as served."""
    return alerts.select(
        F.concat_ws("_", "district", "window_start").alias("id"),
        "window_start", "window_end", "district", "fbi_index_crimes", "total_crimes",
        serving_percentage("fbi_percentage").alias("fbi_percentage"),
    )


def alert_history_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly alert as its own serving row (no alert replaces another)."""
    start(spark)
    ws = new_workspace(spark, "alert-history")
    rows = alert_history_rows(counts.district_alerts(enriched_incidents(spark, data_dir)))
    table = serving.ServingTable(spark, join(ws, "alert_history"), key="id", first_seen=None)
    table.upsert(rows)
    return table.read()


def serving_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose count serving row differs from a recount of the incident topic."""
    start(spark)
    recount = counts.window_category_counts(enriched_incidents(spark, data_dir))
    return audits.serving_drift(_count_table(spark, data_dir), recount)
