"""Data-quality and tuning reports built on the core operators.

Each report is a short chain of aggregates. Where a key could be hot (an
incident id repeated very often, a payload redelivered many times), the
reports aggregate in two levels so the partial step in each task absorbs the
repetition before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import index_share
from blotter.functions.once import with_columns_once
from blotter.functions.text import normalise_code
from blotter.functions.time import DAY_MICROS, month_label
from blotter.operators.counts import ALERT_THRESHOLD, output_key
from blotter.operators.decode import INCIDENT_FIELDS

ROW_TUPLE = ("date", "iucr", "arrest", "domestic", "district", "com_area", "latitude", "longitude")


def duplicate_ids(accepted_rows: DataFrame) -> DataFrame:
    """Ids on two or more accepted rows: rows, distinct field tuples (nulls
    equal), first and last ``seq``."""
    per_variant = accepted_rows.groupBy("id", *ROW_TUPLE).agg(
        F.count("*").alias("_n"), F.min("seq").alias("_first"), F.max("seq").alias("_last")
    )
    return (
        per_variant.groupBy("id")
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count("*").alias("variants"),
            F.min("_first").alias("first_seq"),
            F.max("_last").alias("last_seq"),
        )
        .where(F.col("rows") > 1)
    )


def redeliveries(accepted_messages: DataFrame) -> DataFrame:
    """Accepted messages whose exact value an earlier accepted message had.

    Hash first, text second: a 64-bit hash of every value is counted (a
    partial aggregate of 8-byte keys, skew-proof), and only rows whose hash
    occurs more than once go on with their full text. Among those, the first
    ``seq`` of each exact value comes from an aggregate and is joined back on
    the text, so hash collisions never pair different values. A value repeated
    very often is a skewed join key; adaptive execution broadcasts the small
    side or splits the skewed partition.

    Reads its input twice; pass a staged table rather than a parse.
    """
    hashed = accepted_messages.select("seq", "msg_value", F.xxhash64("msg_value").alias("_h"))
    repeated = hashed.groupBy("_h").agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi")
    firsts = candidates.groupBy("msg_value").agg(F.min("seq").alias("first_seq"))
    return (
        candidates.join(firsts, "msg_value")
        .where(F.col("seq") > F.col("first_seq"))
        .select("seq", "first_seq", (F.col("seq") - F.col("first_seq")).alias("gap"))
    )


def unmatched_codes(decoded: DataFrame, dimension: DataFrame) -> DataFrame:
    """Codes that miss the code table exactly, per code text (null is a group),
    with whether the trimmed, zero-padded text would match."""
    codes = dimension.select(F.col("code").alias("_code"))
    misses = decoded.join(codes, decoded["iucr"] == codes["_code"], "left_anti")
    per_code = misses.groupBy("iucr").agg(F.count("*").alias("rows"))
    padded = dimension.select(F.col("code").alias("_padded"), F.lit(True).alias("_hit"))
    return (
        per_code.join(padded, normalise_code("iucr") == padded["_padded"], "left")
        .select("iucr", "rows", F.coalesce("_hit", F.lit(False)).alias("pads_to_known"))
    )


def key_collisions(window_counts: DataFrame) -> DataFrame:
    """Output keys (month, category, district) shared by two or more windows."""
    keyed = window_counts.select(
        output_key("year_month", "primary_description", "district").alias("id"), "window_start"
    )
    return (
        keyed.groupBy("id")
        .agg(
            F.countDistinct("window_start").alias("windows"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
        .where(F.col("windows") > 1)
    )


def alert_frequency(share: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Per district: windows with incidents, alerting windows, first and last
    alerting window start."""
    alerting = F.col("fbi_percentage") > F.lit(float(threshold))
    return share.groupBy("district").agg(
        F.count("*").alias("active_windows"),
        F.count_if(alerting).alias("alert_windows"),
        F.min(F.when(alerting, F.col("window_start"))).alias("first_alert"),
        F.max(F.when(alerting, F.col("window_start"))).alias("last_alert"),
    )


def threshold_sweep(enriched: DataFrame, days_options, thresholds) -> DataFrame:
    """Alerts and alerting districts for every (days, threshold) pair.

    One scan and a chain of aggregates for all window lengths and thresholds.
    Rows are first counted per day and district; windows start at midnight and
    last whole days, so only these counts are repeated per window length. The
    next aggregate builds every share; another, per window
    length and district, counts the alerting windows at each threshold and
    keeps the largest share (a district alerts at a threshold exactly when its
    largest share is above it); the last sums per window length. No pair of
    rows is ever formed. Pairs without alerts report zeros.
    """
    spark = enriched.sparkSession
    days_list = [int(d) for d in days_options]
    levels = [float(t) for t in thresholds]
    time = F.unix_micros("event_time")
    daily = enriched.groupBy((time - F.pmod(time, F.lit(DAY_MICROS))).alias("_t"), "district").agg(
        F.count_if("is_index").alias("_idx"), F.count("*").alias("_total")
    )
    rows = daily.select(
        "district", "_idx", "_total", "_t",
        F.explode(F.array(*[F.lit(d) for d in days_list])).alias("days"),
    )
    width = F.col("days").cast("bigint") * F.lit(DAY_MICROS)
    share = (
        rows.groupBy("days", (F.col("_t") - F.pmod(F.col("_t"), width)).alias("_start"), "district")
        .agg(F.sum("_idx").alias("_idx"), F.sum("_total").alias("_total"))
        .select("days", "district", index_share("_idx", "_total").alias("_pct"))
    )
    per_district = share.groupBy("days", "district").agg(
        F.max("_pct").alias("_top"),
        *[F.count_if(F.col("_pct") > F.lit(t)).alias(f"a{i}") for i, t in enumerate(levels)],
    )
    per_days = per_district.groupBy("days").agg(
        *[F.sum(f"a{i}").alias(f"a{i}") for i in range(len(levels))],
        *[F.count_if(F.col("_top") > F.lit(t)).alias(f"d{i}") for i, t in enumerate(levels)],
    )
    # A zero row per window length, so lengths without any alert still report.
    zeros = spark.range(1).select(
        F.explode(F.array(*[F.lit(d) for d in days_list])).alias("days"),
        *[F.lit(0).cast("bigint").alias(f"a{i}") for i in range(len(levels))],
        *[F.lit(0).cast("bigint").alias(f"d{i}") for i in range(len(levels))],
    )
    wide = per_days.select(
        "days", *[F.col(f"a{i}").cast("bigint") for i in range(len(levels))],
        *[F.col(f"d{i}").cast("bigint") for i in range(len(levels))],
    ).unionByName(zeros).groupBy("days").agg(
        *[F.sum(f"a{i}").alias(f"a{i}") for i in range(len(levels))],
        *[F.sum(f"d{i}").alias(f"d{i}") for i in range(len(levels))],
    )
    pairs = ", ".join(f"{t}D, `a{i}`, `d{i}`" for i, t in enumerate(levels))
    return wide.selectExpr(
        "days", f"stack({len(levels)}, {pairs}) as (threshold, alerts, districts)"
    ).select(
        F.col("days").cast("int").alias("days"),
        F.col("threshold").cast("double").alias("threshold"),
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce("districts", F.lit(0)).cast("bigint").alias("districts"),
    )


def serving_drift(served: DataFrame, window_counts: DataFrame) -> DataFrame:
    """Keys whose serving row is missing, surplus or different from a recount.

    Later windows overwrite earlier ones that share a key; within one window
    the greatest category stands.
    """
    measures = ("total_crimes", "arrest_count", "domestic_count", "fbi_index_count")
    recount = window_counts.groupBy(output_key("year_month", "primary_description", "district").alias("id")).agg(
        F.max_by(F.struct(*measures), F.struct("window_start", "primary_description")).alias("recount")
    )
    stored = served.select("id", F.struct(*[F.col(m).cast("bigint").alias(m) for m in measures]).alias("served"))
    both = stored.join(recount, "id", "full_outer")
    drift = F.when(F.col("served").isNull(), "missing").when(F.col("recount").isNull(), "extra").otherwise("different")
    return both.where(~F.col("served").eqNullSafe(F.col("recount"))).select(
        "id", drift.alias("drift"),
        *[F.col(f"{side}.{m}").alias(f"{side}_{m}") for side in ("served", "recount") for m in measures],
    )


def category_mix(monthly: DataFrame) -> DataFrame:
    """Each category's share of its district's incidents in a month.

    Works on calendar-month counts, so the window function partitions by
    (month, district) over at most one row per category: tiny partitions
    whatever the size or skew of the feed.
    """
    district_month = Window.partitionBy("year_month", "district")
    total = F.sum("total_crimes").over(district_month)
    return monthly.select(
        "year_month", "district", "primary_description", "total_crimes",
        total.alias("district_total"),
        (F.col("total_crimes").cast("double") / total.cast("double") * F.lit(100.0)).alias("category_percentage"),
        F.rank().over(district_month.orderBy(F.col("total_crimes").desc())).alias("category_rank"),
    )


def share_trend(enriched: DataFrame) -> DataFrame:
    """Index share per district and calendar month, with the change from the
    district's previous month that has incidents.

    One aggregate to months, then a window per district over its months
    (a few hundred rows per district at most).
    """
    months = enriched.groupBy(month_label("event_time").alias("year_month"), "district").agg(
        F.count_if("is_index").alias("fbi_index_crimes"), F.count("*").alias("total_crimes")
    ).withColumn("fbi_percentage", index_share("fbi_index_crimes", "total_crimes"))
    previous = F.lag("fbi_percentage").over(Window.partitionBy("district").orderBy("year_month"))
    return months.select(
        "district", "year_month", "fbi_index_crimes", "total_crimes", "fbi_percentage",
        (F.col("fbi_percentage") - previous).alias("change_from_previous"),
    )


def delivery_audit(expected: DataFrame, topic: DataFrame) -> DataFrame:
    """Messages that a topic holds more or less often than expected.

    ``expected`` has seq, msg_key and msg_value, ``topic`` msg_key and
    msg_value. Messages are the same when all fields of their values are:
    their order and the notation of numbers make no difference. A value that
    is no incident counts by its text. Returns one row per such message with
    its first expected ``seq`` (null if none is expected), its ``id``, both
    counts, and its key and value.
    """
    side = lambda df, wanted, seq: df.select(seq.cast("bigint").alias("seq"), "msg_key", "msg_value", F.lit(wanted).alias("wanted"))
    both = side(expected, True, F.col("seq")).unionByName(side(topic, False, F.lit(None)))
    fields = with_columns_once(both, {"_m": F.from_json("msg_value", ", ".join(f"`{name}` string" for name in INCIDENT_FIELDS))})
    field = lambda name: F.col(f"_m.{name}")
    number = lambda name: F.coalesce(field(name).try_cast("double").cast("string"), field(name))
    same = [(number if name in ("Latitude", "Longitude") else field)(name).alias(f"_{name}") for name in INCIDENT_FIELDS]
    other = F.when(F.coalesce(*map(field, INCIDENT_FIELDS)).isNull(), F.col("msg_value")).alias("_text")
    counted = fields.groupBy(*same, other).agg(
        F.min("seq").alias("first_seq"), F.count_if("wanted").alias("expected"), F.count_if(~F.col("wanted")).alias("delivered"),
        F.min(F.struct("msg_value", "msg_key")).alias("_message"),
    )
    return counted.where("expected <> delivered").select(
        "first_seq", F.col("_ID").alias("id"), "expected", "delivered", "_message.msg_key", "_message.msg_value"
    )


def lost_messages(audit: DataFrame) -> DataFrame:
    """The messages that a :func:`delivery_audit` misses, each as often as it is missing."""
    lost = audit.where("delivered < expected").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("expected") - F.col("delivered"))))
    return lost.select(F.col("first_seq").alias("seq"), "msg_key", "msg_value")
