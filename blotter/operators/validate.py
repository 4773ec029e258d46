"""Validation of incident export rows (every field still raw text).

A row of an eligible file is

* **malformed** when it cannot be bound to an incident: ``arrest`` or
  ``domestic`` is present but not true/false in lower, capitalised or upper
  case, or ``latitude`` / ``longitude`` is present but not a decimal number;
* **invalid** when it binds but fails the checks: ``id`` or ``date`` is null
  or blank after trimming, or a coordinate lies outside [-90, 90] /
  [-180, 180] (bounds included; NaN fails);
* **accepted** otherwise.

Malformed takes precedence. The date's format is not checked here; the
analysis rejects unparseable dates later. Everything is a column expression,
so classification is a narrow, codegen-friendly projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.once import with_columns_once
from blotter.functions.text import decimal_value, is_blank, is_csv_boolean
from blotter.sources.csv_export import eligible_file

ACCEPTED = "accepted"
MALFORMED = "malformed"
INVALID = "invalid"


def _checked(rows: DataFrame) -> DataFrame:
    """Rows plus the parsed coordinates and field checks, each evaluated once."""
    return with_columns_once(rows, {
        "_arrest_ok": is_csv_boolean("arrest"),
        "_domestic_ok": is_csv_boolean("domestic"),
        "_lat": decimal_value("latitude"),
        "_lon": decimal_value("longitude"),
        "_id_blank": is_blank("id"),
        "_date_blank": is_blank("date"),
    })


def _present_and_not(c: str, ok: str) -> Column:
    return F.col(c).isNotNull() & ~F.coalesce(F.col(ok), F.lit(False))


def malformed_reason() -> Column:
    return (
        F.when(_present_and_not("arrest", "_arrest_ok"), F.lit("arrest is not true/false"))
        .when(_present_and_not("domestic", "_domestic_ok"), F.lit("domestic is not true/false"))
        .when(F.col("latitude").isNotNull() & F.col("_lat").isNull(), F.lit("latitude is not a number"))
        .when(F.col("longitude").isNotNull() & F.col("_lon").isNull(), F.lit("longitude is not a number"))
    )


def invalid_reason() -> Column:
    lat, lon = F.col("_lat"), F.col("_lon")
    return (
        F.when(F.col("_id_blank"), F.lit("id is blank"))
        .when(F.col("_date_blank"), F.lit("date is blank"))
        .when(lat.isNotNull() & ~lat.between(-90.0, 90.0), F.lit("latitude outside [-90, 90]"))
        .when(lon.isNotNull() & ~lon.between(-180.0, 180.0), F.lit("longitude outside [-180, 180]"))
    )


def eligible_rows(rows: DataFrame) -> DataFrame:
    return rows.where(eligible_file("file_name"))


def classify(rows: DataFrame) -> DataFrame:
    """Add ``status`` and ``reason`` (null when accepted) to eligible rows."""
    return judge(eligible_rows(rows))


def judge(rows: DataFrame) -> DataFrame:
    """Add ``status`` and ``reason`` to every row, whatever its file."""
    bad_shape, bad_value = malformed_reason(), invalid_reason()
    checked = _checked(rows)
    return (
        checked
        .withColumn(
            "status",
            F.when(bad_shape.isNotNull(), F.lit(MALFORMED))
            .when(bad_value.isNotNull(), F.lit(INVALID))
            .otherwise(F.lit(ACCEPTED)),
        )
        .withColumn("reason", F.coalesce(bad_shape, bad_value))
        .select(*rows.columns, "status", "reason")
    )


def accepted(rows: DataFrame) -> DataFrame:
    return classify(rows).where(F.col("status") == F.lit(ACCEPTED)).drop("status", "reason")


def rejected(rows: DataFrame) -> DataFrame:
    """Malformed and invalid rows, raw text unchanged, with their status."""
    return classify(rows).where(F.col("status") != F.lit(ACCEPTED)).drop("reason")
