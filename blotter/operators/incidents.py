"""Incidents of the export, typed, with later corrections in force.

The export repeats an incident when it is corrected: the row that arrived last
stands, whole. The current table is kept by merging whatever files arrive; an
older row never replaces a newer one, so files can come in any order or again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import csv_boolean, decimal_value
from blotter.functions.time import parse_event_time
from blotter.operators.serving import ServingTable

CURRENT_SCHEMA = (
    "id string, seq bigint, event_time timestamp, iucr string, arrest boolean, domestic boolean, "
    "district string, com_area string, latitude double, longitude double"
)


def typed(accepted_rows: DataFrame) -> DataFrame:
    """Accepted export rows as incidents; empty text fields are ``""``."""
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    return accepted_rows.select(
        "id", "seq", parse_event_time("date").alias("event_time"), text("iucr"),
        csv_boolean("arrest").alias("arrest"), csv_boolean("domestic").alias("domestic"),
        text("district"), text("com_area"),
        decimal_value("latitude").alias("latitude"), decimal_value("longitude").alias("longitude"),
    )


def latest(incidents: DataFrame) -> DataFrame:
    """Each id's row with the largest ``seq``, taken whole."""
    values = [c for c in incidents.columns if c != "id"]
    return incidents.groupBy("id").agg(F.max_by(F.struct(*values), "seq").alias("_row")).select("id", "_row.*")


def merge_current(spark: SparkSession, accepted_rows: DataFrame, table_path: str) -> ServingTable:
    """Merge export rows into the table of current incidents by id."""
    table = ServingTable(spark, table_path, key="id", first_seen=None, schema=CURRENT_SCHEMA)
    rows = latest(typed(accepted_rows))
    if table.latest_commit() is not None:
        held = table.read().select(F.col("id").alias("_id"), F.col("seq").alias("_seq"))
        rows = rows.join(held, (F.col("id") == F.col("_id")) & (F.col("_seq") >= F.col("seq")), "left_anti")
    table.upsert(rows)
    return table
