"""Readers for the feed's tables stored as Parquet, one file or folder per table.

A data folder holds:

* ``offence_codes``      the code file, one row per data line
* ``incident_rows``      lines of the CSV export files, every field as text
* ``incident_messages``  the incident topic, one row per message
* ``count_changes``      the category-count result topic
* ``alert_changes``      the district-alert result topic

Readers select only the columns a job needs, so the Parquet scan prunes the
rest; filters placed on the result reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.session import join

OFFENCE_CODES = "offence_codes"
INCIDENT_ROWS = "incident_rows"
INCIDENT_MESSAGES = "incident_messages"
COUNT_CHANGES = "count_changes"
ALERT_CHANGES = "alert_changes"

RAW_ROW_FIELDS = (
    "id", "date", "iucr", "arrest", "domestic", "district", "com_area", "latitude", "longitude",
)

INCIDENT_ROWS_SCHEMA = (
    "seq bigint, file_name string, line_no int, id string, date string, iucr string, "
    "arrest string, domestic string, district string, com_area string, latitude string, "
    "longitude string"
)
MESSAGES_SCHEMA = (
    "seq bigint, msg_partition int, msg_offset bigint, msg_key string, msg_value string, "
    "broker_time timestamp"
)
CHANGES_SCHEMA = "seq bigint, msg_key string, msg_value string, broker_time timestamp"
OFFENCE_CODES_SCHEMA = (
    "line_no bigint, iucr string, primary_description string, secondary_description string, "
    "index_code string"
)


def table_path(data_dir: str, name: str) -> str:
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read one table; a missing table fails here, at the start of the job."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def offence_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, OFFENCE_CODES,
        ["line_no", "iucr", "primary_description", "secondary_description", "index_code"],
    )


def incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, INCIDENT_ROWS, ["seq", "file_name", "line_no", *RAW_ROW_FIELDS]
    )


def incident_messages(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(
        spark, data_dir, INCIDENT_MESSAGES, columns or ["seq", "msg_key", "msg_value", "broker_time"],
    )


def count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNT_CHANGES, ["seq", "msg_key", "msg_value", "broker_time"])


def alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ALERT_CHANGES, ["seq", "msg_key", "msg_value", "broker_time"])
