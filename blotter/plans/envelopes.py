"""Jobs that wrap results in topic envelopes, read envelopes back and project
counts to the serving schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.numbers import narrow_int, require
from blotter.operators import counts, envelope
from blotter.operators.counts import output_key
from blotter.plans.analytics import WINDOW_CATEGORY_COUNTS_SQL
from blotter.plans.common import enriched_incidents, start
from blotter.sources import tables


_INT = "json_type(v, '$.payload.{f}') IN ('UBIGINT', 'BIGINT')"
_INT32 = _INT + " AND TRY_CAST(json_extract(v, '$.payload.{f}') AS BIGINT) BETWEEN -2147483648 AND 2147483647"
_TEXT = "json_type(v, '$.payload.{f}') = 'VARCHAR'"
_PAYLOAD = (
    "CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) "
    "AND json_type(msg_value, '$.payload') = 'OBJECT' THEN msg_value END AS v"
)

# Oracle SQL (DuckDB): count-topic messages as typed rows with validity.
UNWRAP_COUNT_ENVELOPES_SQL = (
    "WITH m AS (SELECT seq, msg_key, msg_value, broker_time, " + _PAYLOAD + " FROM count_changes),\n"
    "c AS (SELECT *, coalesce(" + " AND ".join(
        [_TEXT.format(f=f) for f in ("year_month", "primary_description", "district")]
        + [_INT32.format(f=f) for f in ("total_crimes", "arrest_count", "domestic_count", "fbi_index_count")]
    ) + ", false) AS valid FROM m)\n"
    "SELECT seq, valid, msg_key AS id,\n"
    + "".join(f"  CASE WHEN valid THEN json_extract_string(v, '$.payload.{f}') END AS {f},\n"
              for f in ("year_month", "primary_description", "district"))
    + "".join(f"  CASE WHEN valid THEN CAST(json_extract(v, '$.payload.{f}') AS INTEGER) END AS {f},\n"
              for f in ("total_crimes", "arrest_count", "domestic_count", "fbi_index_count"))
    + "  timezone('UTC', broker_time) AS broker_time FROM c"
)

# Oracle SQL (DuckDB): alert-topic messages as typed rows with validity.
UNWRAP_ALERT_ENVELOPES_SQL = (
    "WITH m AS (SELECT seq, msg_key, msg_value, broker_time, " + _PAYLOAD + " FROM alert_changes),\n"
    "c AS (SELECT *, coalesce(msg_key IS NOT NULL AND " + " AND ".join(
        [_TEXT.format(f=f) for f in ("window_start", "window_end", "district")]
        + [_INT.format(f=f) for f in ("fbi_index_crimes", "total_crimes")]
        + ["json_type(v, '$.payload.fbi_percentage') IN ('UBIGINT', 'BIGINT', 'DOUBLE')"]
    ) + ", false) AS valid FROM m)\n"
    "SELECT seq, valid, msg_key AS id,\n"
    + "".join(f"  CASE WHEN valid THEN json_extract_string(v, '$.payload.{f}') END AS {f},\n"
              for f in ("window_start", "window_end", "district"))
    + "".join(f"  CASE WHEN valid THEN CAST(json_extract(v, '$.payload.{f}') AS BIGINT) END AS {f},\n"
              for f in ("fbi_index_crimes", "total_crimes"))
    + "  CASE WHEN valid THEN CAST(json_extract(v, '$.payload.fbi_percentage') AS DOUBLE) END AS fbi_percentage,\n"
    + "  timezone('UTC', broker_time) AS broker_time FROM c"
)


SERVING_COUNTS_PROJECTION_SQL = (
    "WITH w AS (" + WINDOW_CATEGORY_COUNTS_SQL + ")\n"
    "SELECT concat_ws('_', year_month, primary_description, district) AS id, window_start, year_month,\n"
    "  primary_description, district, total_crimes::INTEGER AS total_crimes, arrest_count::INTEGER AS arrest_count,\n"
    "  domestic_count::INTEGER AS domestic_count, fbi_index_count::INTEGER AS fbi_index_count FROM w"
)


def counts_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 30-day category count as a count-topic message."""
    start(spark)
    return envelope.wrap_counts(counts.window_category_counts(enriched_incidents(spark, data_dir)))


def alerts_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly district alert as an alert-topic message."""
    start(spark)
    return envelope.wrap_alerts(counts.district_alerts(enriched_incidents(spark, data_dir)))


def unwrap_count_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-topic messages as typed rows, with validity."""
    start(spark)
    return envelope.unwrap_counts(tables.count_changes(spark, data_dir))


def unwrap_alert_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert-topic messages as typed rows, with validity."""
    start(spark)
    return envelope.unwrap_alerts(tables.alert_changes(spark, data_dir))


def envelope_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap every category count and read it back; ``same`` says whether all
    fields survived unchanged."""
    start(spark)
    return envelope.round_trip_counts(
        counts.window_category_counts(enriched_incidents(spark, data_dir))
    )


def serving_counts_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category counts in the serving schema: required fields, 32-bit counts.
    A null or an out-of-range count fails the job rather than being written."""
    start(spark)
    rows = counts.window_category_counts(enriched_incidents(spark, data_dir))
    return rows.select(
        require(output_key("year_month", "primary_description", "district"), "id").alias("id"),
        require("window_start", "window_start").alias("window_start"),
        require("year_month", "year_month").alias("year_month"),
        require("primary_description", "primary_description").alias("primary_description"),
        require("district", "district").alias("district"),
        *[narrow_int(c, c).alias(c) for c in ("total_crimes", "arrest_count", "domestic_count", "fbi_index_count")],
    )
