"""Inputs shared by the batch jobs: the code dimension and enriched incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import codes, decode
from blotter.session import use_utc
from blotter.sources import tables


def start(spark: SparkSession) -> None:
    """Session settings every job relies on."""
    use_utc(spark)


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return codes.code_dimension(tables.offence_codes(spark, data_dir))


def decoded_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode(tables.incident_messages(spark, data_dir))


def enriched_incidents(spark: SparkSession, data_dir: str, pad_codes: bool = False) -> DataFrame:
    """Decoded incidents with category and index flag (redeliveries included)."""
    return codes.enrich(
        decoded_incidents(spark, data_dir), dimension(spark, data_dir), pad_codes=pad_codes
    )
