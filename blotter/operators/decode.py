"""Decoding incident-topic messages into typed incidents.

A message is **rejected** when its value is null, empty or not a JSON object;
when it has a field other than the nine incident fields; when ``Date`` is
absent, null or not an exact ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` instant; when
``Arrest`` or ``Domestic`` is neither a boolean nor true/false text in any
case; or when ``Latitude`` or ``Longitude`` is neither a number, numeric text
nor null. A message that passes but has no ``District`` (null or absent) is
**dropped**, as the analysis cannot key it. Everything else is **accepted**.

Text fields take a JSON number's text (``"District": 11`` gives ``"11"``);
``""`` stays ``""``. Missing booleans are false. There are no range checks.

Each payload is parsed once, by ``from_json`` with every field as text, and
its field names are listed once by ``json_object_keys``; every check reads
those columns. All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.envelope import json_kind
from blotter.functions.once import with_columns_once
from blotter.functions.text import (
    boolean_text_any_case,
    decimal_value,
    is_boolean_text_any_case,
)
from blotter.functions.time import parse_event_time
from blotter.sources.tables import RAW_ROW_FIELDS

# The nine fields of an incident message, in the order the producer writes them.
INCIDENT_FIELDS = (
    "ID", "Date", "IUCR", "Arrest", "Domestic", "District", "ComArea", "Latitude", "Longitude",
)
_AS_TEXT = ", ".join(f"`{f}` string" for f in INCIDENT_FIELDS)

ACCEPTED = "accepted"
REJECTED = "rejected"
DROPPED = "dropped"

DECODED_COLUMNS = (
    "seq", "id", "event_time", "iucr", "arrest", "domestic", "district", "com_area",
    "latitude", "longitude",
)


def classify_messages(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Decode every message and add ``status`` and ``reason``.

    Keeps the input columns and adds the typed incident columns
    (``id`` ... ``longitude``, ``event_time``) which are meaningful only for
    accepted rows. Each payload is parsed once: the parse and the checks built
    on it are generated as columns (see :mod:`blotter.functions.once`).
    """
    v = F.col(value_col)
    parsed = with_columns_once(
        messages, {"_j": F.from_json(v, _AS_TEXT), "_keys": F.json_object_keys(v)}
    )
    j = F.col("_j")
    allowed = F.array(*[F.lit(f) for f in INCIDENT_FIELDS])
    checked = with_columns_once(parsed, {
        "_event_time": parse_event_time(j["Date"]),
        "_known": F.forall("_keys", lambda k: F.array_contains(allowed, k)),
        "_arrest_ok": is_boolean_text_any_case(j["Arrest"]),
        "_domestic_ok": is_boolean_text_any_case(j["Domestic"]),
        "_lat": decimal_value(j["Latitude"]),
        "_lon": decimal_value(j["Longitude"]),
    })

    def present_and_not(field: str, ok: str) -> Column:
        return j[field].isNotNull() & ~F.coalesce(F.col(ok), F.lit(False))

    reason = (
        F.when(v.isNull(), F.lit("value is null"))
        .when(v == F.lit(""), F.lit("value is empty"))
        .when(F.col("_keys").isNull(), F.lit("value is not a JSON object"))
        .when(~F.col("_known"), F.lit("unknown field"))
        .when(j["Date"].isNull(), F.lit("Date is missing"))
        .when(F.col("_event_time").isNull(), F.lit("Date is not an exact UTC instant"))
        .when(present_and_not("Arrest", "_arrest_ok"), F.lit("Arrest is not a boolean"))
        .when(present_and_not("Domestic", "_domestic_ok"), F.lit("Domestic is not a boolean"))
        .when(j["Latitude"].isNotNull() & F.col("_lat").isNull(), F.lit("Latitude is not a number"))
        .when(j["Longitude"].isNotNull() & F.col("_lon").isNull(), F.lit("Longitude is not a number"))
    )
    no_district = j["District"].isNull()
    status = (
        F.when(reason.isNotNull(), F.lit(REJECTED))
        .when(no_district, F.lit(DROPPED))
        .otherwise(F.lit(ACCEPTED))
    )
    return checked.select(
        *messages.columns,
        status.alias("status"),
        F.coalesce(reason, F.when(no_district, F.lit("District is missing"))).alias("reason"),
        j["ID"].alias("id"),
        F.col("_event_time").alias("event_time"),
        j["IUCR"].alias("iucr"),
        boolean_text_any_case(j["Arrest"]).alias("arrest"),
        boolean_text_any_case(j["Domestic"]).alias("domestic"),
        j["District"].alias("district"),
        j["ComArea"].alias("com_area"),
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
    )


def accepted(messages: DataFrame, keep=()) -> DataFrame:
    """Accepted incidents with the message columns named in ``keep``."""
    return classify_messages(messages).where(F.col("status") == F.lit(ACCEPTED)).select(*DECODED_COLUMNS, *keep)


def decode(messages: DataFrame) -> DataFrame:
    """Accepted incidents; one row per accepted message, redeliveries kept."""
    return accepted(messages)


def rejects(messages: DataFrame) -> DataFrame:
    """Rejected and dropped messages with the reason, key and value unchanged."""
    return classify_messages(messages).where(F.col("status") != F.lit(ACCEPTED)).select(
        "seq", "status", "reason", "msg_key", "msg_value"
    )


def json_lines(lines: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """JSON lines of incident files as export rows: every field as text.

    A value counts by its text, quoted or not; absent, null and empty values
    are null. ``whole`` is false when the line is no JSON object, has a field
    outside the nine or a value that is an object or array.
    """
    value = F.col(value_col)
    parsed = with_columns_once(lines, {
        "_v": F.try_parse_json(value), "_keys": F.json_object_keys(value), "_j": F.from_json(value, _AS_TEXT),
    })
    allowed = F.array(*[F.lit(f) for f in INCIDENT_FIELDS])
    whole = F.col("_v").isNotNull() & F.forall("_keys", lambda k: F.array_contains(allowed, k))
    for field in INCIDENT_FIELDS:
        whole &= ~F.coalesce(json_kind(F.col("_v"), f"$.{field}").rlike("^(OBJECT|ARRAY)"), F.lit(False))
    return parsed.select(
        "seq", F.coalesce(whole, F.lit(False)).alias("whole"),
        *[F.nullif(F.col("_j")[f], F.lit("")).alias(c) for f, c in zip(INCIDENT_FIELDS, RAW_ROW_FIELDS)],
    )
