"""Self-describing JSON envelopes, as carried by the two result topics.

A message value is ``{"schema": S, "payload": P}``. ``S`` describes the
payload's fields for sink connectors that need typed rows; ``P`` holds the
values. Both schema objects are constants, so Catalyst folds them once per
query instead of rebuilding them per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload fields of the category-count topic and their envelope types.
COUNT_FIELDS = (
    ("year_month", "string"),
    ("primary_description", "string"),
    ("district", "string"),
    ("total_crimes", "int32"),
    ("arrest_count", "int32"),
    ("domestic_count", "int32"),
    ("fbi_index_count", "int32"),
)

# Payload fields of the district-alert topic and their envelope types.
ALERT_FIELDS = (
    ("window_start", "string"),
    ("window_end", "string"),
    ("district", "string"),
    ("fbi_index_crimes", "int64"),
    ("total_crimes", "int64"),
    ("fbi_percentage", "float"),
)

_SQL_TYPE = {"string": "string", "int32": "int", "int64": "bigint", "float": "double"}


def schema_object(fields) -> Column:
    """The envelope's schema object: a non-optional struct of version 1."""
    return F.struct(
        F.lit("struct").alias("type"),
        F.lit(False).alias("optional"),
        F.lit(1).alias("version"),
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("field"),
                    F.lit(kind).alias("type"),
                    F.lit(False).alias("optional"),
                )
                for name, kind in fields
            ]
        ).alias("fields"),
    )


def wrap(fields) -> Column:
    """JSON text of the envelope around the row's columns named in ``fields``.

    Nulls are written as JSON null rather than left out.
    """
    payload = F.struct(*[F.col(name).cast(_SQL_TYPE[kind]).alias(name) for name, kind in fields])
    return F.to_json(
        F.struct(schema_object(fields).alias("schema"), payload.alias("payload")),
        {"ignoreNullFields": "false"},
    )


def payload_of(value: Column | str) -> Column:
    """The payload of an envelope as a variant, or null when the text is not
    JSON (truncated, empty, duplicate keys) or has no object payload."""
    col = F.col(value) if isinstance(value, str) else value
    p = F.variant_get(F.try_parse_json(col), "$.payload", "variant")
    return F.when(F.coalesce(F.schema_of_variant(p).startswith("OBJECT"), F.lit(False)), p)


def json_kind(variant: Column, path: str) -> Column:
    """Type name of a JSON value inside a variant (STRING, BIGINT, DOUBLE,
    DECIMAL(p,s), BOOLEAN, OBJECT<...>, ARRAY<...>, VOID for JSON null);
    null when the path is absent."""
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def is_json_string(variant: Column, path: str) -> Column:
    return F.coalesce(json_kind(variant, path) == F.lit("STRING"), F.lit(False))


def is_json_integer(variant: Column, path: str, lo: int | None = None, hi: int | None = None) -> Column:
    """True for a JSON integer literal (no fraction or exponent), within
    ``[lo, hi]`` when given."""
    ok = F.coalesce(json_kind(variant, path) == F.lit("BIGINT"), F.lit(False))
    value = F.try_variant_get(variant, path, "bigint")
    if lo is not None:
        ok = ok & (value >= F.lit(lo))
    if hi is not None:
        ok = ok & (value <= F.lit(hi))
    return F.coalesce(ok, F.lit(False))


def is_json_number(variant: Column, path: str) -> Column:
    kind = json_kind(variant, path)
    return F.coalesce(
        kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
        | kind.startswith("DECIMAL"),
        F.lit(False),
    )
