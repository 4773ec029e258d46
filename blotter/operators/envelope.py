"""Wrapping results into topic envelopes and reading envelopes back.

Wrapping is a projection (``to_json`` of a constant schema object and the
row). Unwrapping parses each message once into a variant and checks the JSON
type of every payload field, so ``"5"`` is not an integer, ``5.0`` is not an
integer and a number is not a string; anything invalid is set aside, never
coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import envelope as env
from blotter.functions.numbers import INT32_MAX, INT32_MIN
from blotter.functions.once import with_columns_once
from blotter.operators.counts import output_key


def wrap_counts(counts: DataFrame) -> DataFrame:
    """Category-count rows as messages keyed ``yearMonth_category_district``;
    ``window_start`` is kept beside the message."""
    return counts.select(
        "window_start",
        output_key("year_month", "primary_description", "district").alias("msg_key"),
        env.wrap(env.COUNT_FIELDS).alias("msg_value"),
    )


def wrap_alerts(alerts: DataFrame) -> DataFrame:
    """Alert rows as messages keyed by district; the percentage stays the
    unrounded double."""
    return alerts.select(
        "window_start",
        F.col("district").alias("msg_key"),
        env.wrap(env.ALERT_FIELDS).alias("msg_value"),
    )


_COUNT_TEXT = ("year_month", "primary_description", "district")
_COUNT_INTS = ("total_crimes", "arrest_count", "domestic_count", "fbi_index_count")
_ALERT_TEXT = ("window_start", "window_end", "district")
_ALERT_INTS = ("fbi_index_crimes", "total_crimes")


def _count_checks(p) -> F.Column:
    valid = p.isNotNull()
    for f in _COUNT_TEXT:
        valid = valid & env.is_json_string(p, f"$.{f}")
    for f in _COUNT_INTS:
        valid = valid & env.is_json_integer(p, f"$.{f}", INT32_MIN, INT32_MAX)
    return F.coalesce(valid, F.lit(False))


def _parse_counts(rows: DataFrame, value_col: str) -> DataFrame:
    """Rows plus ``_valid`` and the typed count fields, parsing each value once."""
    parsed = with_columns_once(rows, {"_p": env.payload_of(value_col)})
    checked = with_columns_once(parsed, {"_valid": _count_checks(F.col("_p"))})
    p, valid = F.col("_p"), F.col("_valid")
    fields = [F.when(valid, F.variant_get(p, f"$.{f}", "string")).alias(f) for f in _COUNT_TEXT]
    fields += [F.when(valid, F.variant_get(p, f"$.{f}", "int")).alias(f) for f in _COUNT_INTS]
    return checked.select("*", *fields)


def unwrap_counts(messages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One row per count-topic message with ``valid`` and the typed payload.

    Valid: the value is JSON whose payload is an object holding the three texts
    as strings and the four counts as integers within 32-bit range. The schema
    part is not checked and extra payload fields are ignored. With
    ``keep_raw`` the message's own key and value are kept beside them.
    """
    parsed = _parse_counts(messages, "msg_value")
    raw = [F.col("msg_key"), F.col("msg_value")] if keep_raw else []
    return parsed.select(
        "seq", F.col("_valid").alias("valid"), F.col("msg_key").alias("id"),
        *_COUNT_TEXT, *_COUNT_INTS, "broker_time", *raw,
    )


def round_trip_counts(counts: DataFrame) -> DataFrame:
    """Wrap each count row, read the message back and compare every field.

    Projections over the rows only: no join, no shuffle.
    """
    wrapped = counts.select(
        *[F.col(c).alias(f"_orig_{c}") for c in ("window_start", *_COUNT_TEXT, *_COUNT_INTS)],
        output_key("year_month", "primary_description", "district").alias("_key"),
        env.wrap(env.COUNT_FIELDS).alias("_msg"),
    )
    back = _parse_counts(wrapped, "_msg")
    same = F.col("_valid")
    for f in _COUNT_TEXT:
        same = same & F.col(f).eqNullSafe(F.col(f"_orig_{f}"))
    for f in _COUNT_INTS:
        same = same & F.col(f).cast("bigint").eqNullSafe(F.col(f"_orig_{f}").cast("bigint"))
    return back.select(
        F.col("_orig_window_start").alias("window_start"), F.col("_key").alias("id"),
        F.col("_valid").alias("valid"), F.coalesce(same, F.lit(False)).alias("same"),
    )


def _alert_checks(p) -> F.Column:
    valid = p.isNotNull() & F.col("msg_key").isNotNull()
    for f in _ALERT_TEXT:
        valid = valid & env.is_json_string(p, f"$.{f}")
    for f in _ALERT_INTS:
        valid = valid & env.is_json_integer(p, f"$.{f}")
    return F.coalesce(valid & env.is_json_number(p, "$.fbi_percentage"), F.lit(False))


def unwrap_alerts(messages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One row per alert-topic message with ``valid`` and the typed payload.

    Valid: the key is not null and the payload holds the window bounds and
    district as strings, both counts as integers and the percentage as a
    number. Each value is parsed once.
    """
    parsed = with_columns_once(messages, {"_p": env.payload_of("msg_value")})
    checked = with_columns_once(parsed, {"_valid": _alert_checks(F.col("_p"))})
    p, valid = F.col("_p"), F.col("_valid")
    cols = [F.when(valid, F.variant_get(p, f"$.{f}", "string")).alias(f) for f in _ALERT_TEXT]
    cols += [F.when(valid, F.variant_get(p, f"$.{f}", "bigint")).alias(f) for f in _ALERT_INTS]
    cols.append(F.when(valid, F.variant_get(p, "$.fbi_percentage", "double")).alias("fbi_percentage"))
    raw = [F.col("msg_key"), F.col("msg_value")] if keep_raw else []
    return checked.select(
        "seq", valid.alias("valid"), F.col("msg_key").alias("id"), *cols, "broker_time", *raw
    )
