"""The analysis jobs in batch: category counts, district shares and alerts,
parameter tuning and the grace rule's effect.

Each counts job is scan -> decode -> broadcast lookup -> partial aggregate ->
one shuffle on the group key -> final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import csv_boolean
from blotter.functions.time import parse_event_time
from blotter.operators import audits, codes, counts, lateness, validate
from blotter.plans.common import decoded_incidents, dimension, enriched_incidents, start
from blotter.plans.codes import CODE_DIMENSION_SQL
from blotter.plans.ingest import CLASSIFIED_ROWS_SQL
from blotter.plans.topic import DECODE_INCIDENTS_SQL, ENRICH_INCIDENTS_SQL
from blotter.session import stage
from blotter.sources import tables

# Oracle SQL (DuckDB) for the counting jobs, over enriched incidents.
WINDOW_CATEGORY_COUNTS_SQL = (
    "WITH e AS (" + ENRICH_INCIDENTS_SQL + "),\n"
    "w AS (SELECT *, time_bucket(INTERVAL '30 days', event_time, TIMESTAMP '1970-01-01') AS window_start FROM e)\n"
    "SELECT window_start, window_start + INTERVAL '30 days' AS window_end,\n"
    "  strftime(arg_min(event_time, seq), '%Y-%m') AS year_month, primary_description, district,\n"
    "  count(*) AS total_crimes, count(*) FILTER (WHERE arrest) AS arrest_count,\n"
    "  count(*) FILTER (WHERE domestic) AS domestic_count, count(*) FILTER (WHERE is_index) AS fbi_index_count\n"
    "FROM w GROUP BY window_start, primary_description, district"
)
MONTHLY_CATEGORY_COUNTS_SQL = (
    "WITH e AS (" + ENRICH_INCIDENTS_SQL + ")\n"
    "SELECT concat_ws('_', strftime(event_time, '%Y-%m'), primary_description, district) AS id,\n"
    "  strftime(event_time, '%Y-%m') AS year_month, primary_description, district,\n"
    "  count(*) AS total_crimes, count(*) FILTER (WHERE arrest) AS arrest_count,\n"
    "  count(*) FILTER (WHERE domestic) AS domestic_count, count(*) FILTER (WHERE is_index) AS fbi_index_count\n"
    "FROM e GROUP BY ALL"
)
DISTRICT_INDEX_SHARE_SQL = (
    "WITH e AS (" + ENRICH_INCIDENTS_SQL + "),\n"
    "w AS (SELECT *, time_bucket(INTERVAL '7 days', event_time, TIMESTAMP '1970-01-01') AS window_start FROM e)\n"
    "SELECT window_start, window_start + INTERVAL '7 days' AS window_end, district,\n"
    "  count(*) FILTER (WHERE is_index) AS fbi_index_crimes, count(*) AS total_crimes,\n"
    "  (count(*) FILTER (WHERE is_index))::DOUBLE / count(*)::DOUBLE * 100.0 AS fbi_percentage\n"
    "FROM w GROUP BY window_start, district"
)
DISTRICT_ALERTS_SQL = (
    "WITH s AS (" + DISTRICT_INDEX_SHARE_SQL + ")\n"
    "SELECT strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS window_start,\n"
    "  strftime(window_end, '%Y-%m-%dT%H:%M:%SZ') AS window_end, district, fbi_index_crimes, total_crimes, fbi_percentage\n"
    "FROM s WHERE fbi_percentage > 60"
)
STREAM_LATE_DROP_SQL = (
    "WITH d AS (" + DECODE_INCIDENTS_SQL + "),\n"
    "t AS (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,\n"
    "  time_bucket(INTERVAL '7 days', event_time, TIMESTAMP '1970-01-01') + INTERVAL '7 days' AS window_end FROM d)\n"
    "SELECT seq, event_time, window_end, stream_time, district FROM t\n"
    "WHERE window_end <= stream_time - INTERVAL '1 day'"
)


ALERT_THRESHOLD_SWEEP_SQL = (
    "WITH e AS (" + ENRICH_INCIDENTS_SQL + "),\n"
    "d AS (SELECT * FROM (VALUES (7), (14), (30)) t(days)),\n"
    "t AS (SELECT * FROM (VALUES (50.0), (55.0), (60.0), (65.0), (70.0), (75.0), (80.0), (85.0), (90.0), (95.0)) t(threshold)),\n"
    "s AS (SELECT d.days, time_bucket(to_days(d.days), e.event_time, TIMESTAMP '1970-01-01') AS ws, e.district,\n"
    "  (count(*) FILTER (WHERE is_index))::DOUBLE / count(*)::DOUBLE * 100.0 AS pct\n"
    "  FROM e CROSS JOIN d GROUP BY ALL)\n"
    "SELECT d.days::INT AS days, t.threshold::DOUBLE AS threshold,\n"
    "  (SELECT count(*) FROM s WHERE s.days = d.days AND s.pct > t.threshold) AS alerts,\n"
    "  (SELECT count(DISTINCT district) FROM s WHERE s.days = d.days AND s.pct > t.threshold) AS districts\n"
    "FROM d CROSS JOIN t"
)
DISTRICT_ALERT_FREQUENCY_SQL = (
    "WITH s AS (" + DISTRICT_INDEX_SHARE_SQL + ")\n"
    "SELECT district, count(*) AS active_windows, count(*) FILTER (WHERE fbi_percentage > 60) AS alert_windows,\n"
    "  min(window_start) FILTER (WHERE fbi_percentage > 60) AS first_alert,\n"
    "  max(window_start) FILTER (WHERE fbi_percentage > 60) AS last_alert FROM s GROUP BY district"
)
COUNT_KEY_COLLISIONS_SQL = (
    "WITH w AS (" + WINDOW_CATEGORY_COUNTS_SQL + ")\n"
    "SELECT concat_ws('_', year_month, primary_description, district) AS id, count(*) AS windows,\n"
    "  min(window_start) AS first_window, max(window_start) AS last_window FROM w GROUP BY 1 HAVING count(*) > 1"
)
LATE_ROWS_BY_WINDOW_SQL = (
    "WITH e AS (" + ENRICH_INCIDENTS_SQL + "),\n"
    "t AS (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,\n"
    "  time_bucket(INTERVAL '7 days', event_time, TIMESTAMP '1970-01-01') AS window_start FROM e),\n"
    "f AS (SELECT *, coalesce(window_start + INTERVAL '7 days' <= stream_time - INTERVAL '1 day', false) AS late FROM t)\n"
    "SELECT window_start, district, count(*) AS rows, count(*) FILTER (WHERE late) AS late,\n"
    "  max(CASE WHEN late THEN floor(epoch_us(stream_time - event_time) / 1000000) END)::BIGINT AS max_delay\n"
    "FROM f GROUP BY window_start, district"
)
FILE_CATEGORY_COUNTS_SQL = (
    "WITH c AS (" + CLASSIFIED_ROWS_SQL + "), dim AS (" + CODE_DIMENSION_SQL + "),\n"
    "a AS (SELECT seq, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z')\n"
    "       THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time,\n"
    "  coalesce(iucr, '') AS iucr, arrest IN ('true','True','TRUE') AS arrest, domestic IN ('true','True','TRUE') AS domestic,\n"
    "  coalesce(district, '') AS district FROM c WHERE status = 'accepted'),\n"
    "e AS (SELECT a.*, coalesce(dim.primary_description, 'UNKNOWN') AS primary_description, coalesce(dim.is_index, false) AS is_index\n"
    "  FROM a LEFT JOIN dim ON a.iucr = dim.code WHERE a.event_time IS NOT NULL),\n"
    "w AS (SELECT *, time_bucket(INTERVAL '30 days', event_time, TIMESTAMP '1970-01-01') AS window_start FROM e)\n"
    "SELECT window_start, window_start + INTERVAL '30 days' AS window_end,\n"
    "  strftime(arg_min(event_time, seq), '%Y-%m') AS year_month, primary_description, district,\n"
    "  count(*) AS total_crimes, count(*) FILTER (WHERE arrest) AS arrest_count,\n"
    "  count(*) FILTER (WHERE domestic) AS domestic_count, count(*) FILTER (WHERE is_index) AS fbi_index_count\n"
    "FROM w GROUP BY window_start, primary_description, district"
)


CATEGORY_MIX_BY_DISTRICT_SQL = (
    "WITH m AS (" + MONTHLY_CATEGORY_COUNTS_SQL + ")\n"
    "SELECT year_month, district, primary_description, total_crimes,\n"
    "  sum(total_crimes) OVER (PARTITION BY year_month, district) AS district_total,\n"
    "  total_crimes::DOUBLE / (sum(total_crimes) OVER (PARTITION BY year_month, district))::DOUBLE * 100.0 AS category_percentage,\n"
    "  rank() OVER (PARTITION BY year_month, district ORDER BY total_crimes DESC)::INT AS category_rank FROM m"
)
DISTRICT_SHARE_TREND_SQL = (
    "WITH e AS (" + ENRICH_INCIDENTS_SQL + "),\n"
    "m AS (SELECT district, strftime(event_time, '%Y-%m') AS year_month, count(*) FILTER (WHERE is_index) AS fbi_index_crimes,\n"
    "  count(*) AS total_crimes, (count(*) FILTER (WHERE is_index))::DOUBLE / count(*)::DOUBLE * 100.0 AS fbi_percentage\n"
    "  FROM e GROUP BY ALL)\n"
    "SELECT *, fbi_percentage - lag(fbi_percentage) OVER (PARTITION BY district ORDER BY year_month) AS change_from_previous FROM m"
)


SWEEP_DAYS = (7, 14, 30)
SWEEP_THRESHOLDS = (50, 55, 60, 65, 70, 75, 80, 85, 90, 95)


def window_category_counts(spark: SparkSession, data_dir: str, days: int = counts.COUNT_DAYS) -> DataFrame:
    """Counts per 30-day window, category and district, labelled with the
    month of each group's first arrival."""
    start(spark)
    return counts.window_category_counts(enriched_incidents(spark, data_dir), days)


def monthly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per calendar month, category and district."""
    start(spark)
    return counts.monthly_category_counts(enriched_incidents(spark, data_dir))


def district_index_share(spark: SparkSession, data_dir: str, days: int = counts.ALERT_DAYS) -> DataFrame:
    """Per window and district: incidents, index incidents, index share."""
    start(spark)
    return counts.district_index_share(enriched_incidents(spark, data_dir), days)


def district_alerts(
    spark: SparkSession,
    data_dir: str,
    days: int = counts.ALERT_DAYS,
    threshold: float = counts.ALERT_THRESHOLD,
) -> DataFrame:
    """Windows and districts whose index share is strictly above the threshold."""
    start(spark)
    return counts.district_alerts(enriched_incidents(spark, data_dir), days, threshold)


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and alerting districts for each window length and threshold."""
    start(spark)
    return audits.threshold_sweep(enriched_incidents(spark, data_dir), SWEEP_DAYS, SWEEP_THRESHOLDS)


def district_alert_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: active weeks, alerting weeks, first and last alert."""
    start(spark)
    share = counts.district_index_share(enriched_incidents(spark, data_dir), counts.ALERT_DAYS)
    return audits.alert_frequency(share, counts.ALERT_THRESHOLD)


def count_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-count output keys that several 30-day windows share."""
    start(spark)
    return audits.key_collisions(counts.window_category_counts(enriched_incidents(spark, data_dir)))


def stream_late_drop(spark: SparkSession, data_dir: str, days: int = counts.ALERT_DAYS) -> DataFrame:
    """Decoded incidents that the one-day grace rule drops as late."""
    start(spark)
    decoded = stage(decoded_incidents(spark, data_dir).select("seq", "event_time", "district"), "late-drop")
    return lateness.late_rows(decoded, days)


def late_rows_by_window(spark: SparkSession, data_dir: str, days: int = counts.ALERT_DAYS) -> DataFrame:
    """Per weekly window and district: rows, late rows and the largest delay."""
    start(spark)
    decoded = stage(decoded_incidents(spark, data_dir).select("seq", "event_time", "district"), "late-rows")
    return lateness.late_rows_by_window(decoded, days)


def file_category_counts(spark: SparkSession, data_dir: str, days: int = counts.COUNT_DAYS) -> DataFrame:
    """30-day category counts straight from the CSV export (backfill)."""
    start(spark)
    rows = validate.accepted(tables.incident_rows(spark, data_dir))
    incidents = rows.select(
        "seq",
        parse_event_time("date").alias("event_time"),
        F.coalesce(F.col("iucr"), F.lit("")).alias("iucr"),
        csv_boolean("arrest").alias("arrest"),
        csv_boolean("domestic").alias("domestic"),
        F.coalesce(F.col("district"), F.lit("")).alias("district"),
    ).where(F.col("event_time").isNotNull())
    enriched = codes.enrich(incidents, dimension(spark, data_dir))
    return counts.window_category_counts(enriched, days)


def category_mix_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offence category's share of its district's incidents per month."""
    start(spark)
    return audits.category_mix(counts.monthly_category_counts(enriched_incidents(spark, data_dir)))


def district_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index share per district and its change from the previous month."""
    start(spark)
    return audits.share_trend(enriched_incidents(spark, data_dir))
