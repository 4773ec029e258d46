"""Jobs that look for patterns in the current incidents of the export, each counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import codes, incidents, patterns, validate
from blotter.plans.codes import CODE_DIMENSION_SQL
from blotter.plans.common import dimension, start
from blotter.plans.corrections import CURRENT_INCIDENT_TABLE_SQL
from blotter.sources import tables

# Oracle SQL (DuckDB): current incidents with a date and their category.
_DATED_SQL = (
    "SELECT i.*, coalesce(d.primary_description, 'UNKNOWN') AS primary_description\n"
    "FROM (" + CURRENT_INCIDENT_TABLE_SQL + ") i LEFT JOIN (" + CODE_DIMENSION_SQL + ") d ON i.iucr = d.code WHERE event_time IS NOT NULL"
)
# Every week of every category and district, zeros included.
UNUSUAL_INCIDENT_WEEKS_SQL = (
    "WITH i AS (" + _DATED_SQL + "), c AS (SELECT time_bucket(INTERVAL '7 days', event_time, TIMESTAMP '1970-01-01') AS window_start,\n"
    "  primary_description, district, count(*) AS n FROM i GROUP BY ALL),\n"
    "w AS (SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL '7 days')) AS window_start FROM c),\n"
    "g AS (SELECT w.window_start, k.primary_description, k.district, coalesce(n, 0) AS incidents\n"
    "  FROM w CROSS JOIN (SELECT DISTINCT primary_description, district FROM c) k LEFT JOIN c USING (window_start, primary_description, district)),\n"
    "s AS (SELECT *, avg(incidents) OVER b AS usual, greatest(stddev_samp(incidents) OVER b, 1) AS spread, count(*) OVER b AS weeks FROM g\n"
    "  WINDOW b AS (PARTITION BY primary_description, district ORDER BY window_start ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING))\n"
    "SELECT window_start, primary_description, district, incidents, usual, (incidents - usual) / spread AS score\n"
    "FROM s WHERE weeks = 26 AND (incidents - usual) / spread > 3"
)
# Compares all incidents of a category with each other.
NEAR_REPEAT_INCIDENTS_SQL = (
    "WITH i AS (" + _DATED_SQL + ")\n"
    "SELECT a.id, a.event_time, a.primary_description, a.district, count(*) AS repeats FROM i a JOIN i b\n"
    "  ON a.primary_description = b.primary_description AND b.event_time < a.event_time AND b.event_time >= a.event_time - INTERVAL '7 days'\n"
    "  AND 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2\n"
    "    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 200\n"
    "GROUP BY ALL"
)


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current incidents with a date; with ``columns``, only those besides it and the id."""
    start(spark)
    typed = incidents.typed(validate.accepted(tables.incident_rows(spark, data_dir)))
    rows = typed.select("id", "seq", "event_time", *columns) if columns else typed
    return incidents.latest(rows).where("event_time is not null")


def unusual_incident_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks with far more incidents of a category in a district than usual there."""
    return patterns.unusual_weeks(codes.enrich(_current(spark, data_dir), dimension(spark, data_dir)))


def near_repeat_incidents(spark: SparkSession, data_dir: str, days: int = 7, metres: float = 200.0) -> DataFrame:
    """Incidents that follow others of the same category close by within days."""
    located = _current(spark, data_dir, "iucr", "district", "latitude", "longitude")
    return patterns.near_repeats(codes.enrich(located, dimension(spark, data_dir)), days, metres)


def district_incident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's expected incidents a month, beside the true counts and for the month to come."""
    return patterns.monthly_forecasts(_current(spark, data_dir))
