"""Patterns in dated incidents: unusual weeks, near repeats and monthly forecasts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.time import tumbling_window

EARTH_RADIUS = 6_371_000.0
#: Weeks that a week is compared with, and months before the first forecast.
USUAL_WEEKS, FIRST_MONTHS = 26, 12
DAY_MICROS = 86_400_000_000
#: Near repeats are looked for in squares so many distances wide, and in spans so many times as long as incidents look back.
LARGE_SQUARE, SMALL_SQUARE, SPAN_TIMES = 24, 4, 16


def unusual_weeks(incidents: DataFrame, least_score: float = 3.0) -> DataFrame:
    """Weeks in which a district had far more incidents of a category than in the 26 weeks before.

    ``incidents`` has event_time, primary_description and district. Only weeks
    with incidents can stand out, so the others are never made: they count as
    zeros in sums over the preceding half year.
    """
    week = F.floor(F.unix_micros(F.col("window_start")) / F.lit(7 * DAY_MICROS))
    weekly = incidents.groupBy(tumbling_window("event_time", 7).alias("w"), "primary_description", "district").agg(
        F.count("*").alias("incidents")
    ).select(F.col("w.start").alias("window_start"), "primary_description", "district", "incidents").withColumn("week", week)
    first = weekly.agg(F.min("week").alias("first_week"))
    before = Window.partitionBy("primary_description", "district").orderBy("week").rangeBetween(-USUAL_WEEKS, -1)
    total = F.coalesce(F.sum("incidents").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("incidents") * F.col("incidents")).over(before), F.lit(0))
    # Whole numbers until the last step, so that equal weeks have no spread at all.
    variance = (USUAL_WEEKS * squares - total * total) / F.lit(float(USUAL_WEEKS * (USUAL_WEEKS - 1)))
    usual = total / F.lit(float(USUAL_WEEKS))
    judged = weekly.withColumns({"usual": usual, "spread": F.greatest(F.sqrt(variance), F.lit(1.0))})
    scored = judged.withColumn("score", (F.col("incidents") - F.col("usual")) / F.col("spread"))
    return scored.join(F.broadcast(first)).where(  # one row
        (F.col("week") >= F.col("first_week") + USUAL_WEEKS) & (F.col("score") > least_score)
    ).select("window_start", "primary_description", "district", "incidents", "usual", "score")


def monthly_forecasts(incidents: DataFrame) -> DataFrame:
    """Each district's incidents a month and what was to be expected, up to the month after the last.

    ``incidents`` has event_time and district. A forecast mixes the means of
    the last 3 and 12 months and the same month of the last year, each with
    the more weight the less it was wrong in the district's earlier months.
    """
    number = F.year("event_time") * 12 + F.month("event_time") - 1
    counted = incidents.groupBy("district", number.alias("month")).agg(F.count("*").alias("incidents"))
    span = counted.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    grid = counted.select("district").distinct().join(F.broadcast(span)).select(  # one row
        "district", "first_month", "last_month", F.explode(F.sequence("first_month", F.col("last_month") + 1)).alias("month")
    )
    known = F.col("month") <= F.col("last_month")
    monthly = grid.join(counted, ["district", "month"], "left").withColumn("incidents", F.when(known, F.coalesce("incidents", F.lit(0))))
    by_month = Window.partitionBy("district").orderBy("month")
    ways = {
        "_quarter": F.avg("incidents").over(by_month.rowsBetween(-3, -1)),
        "_year": F.avg("incidents").over(by_month.rowsBetween(-12, -1)),
        "_season": F.lag("incidents", 12).over(by_month).cast("double"),
    }
    told = monthly.withColumns(ways).where(F.col("month") >= F.col("first_month") + FIRST_MONTHS)
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    wrong = {f"{way}_wrong": F.coalesce(F.sum((F.col(way) - F.col("incidents")) ** 2).over(earlier), F.lit(0.0)) for way in ways}
    weight = lambda way: 1 / (1 + F.col(f"{way}_wrong"))
    forecast = sum(weight(way) * F.col(way) for way in ways) / sum(weight(way) for way in ways)
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"))
    return told.withColumns(wrong).select(label.alias("year_month"), "district", "incidents", forecast.alias("forecast"))


def on_sphere(latitude: str | Column, longitude: str | Column) -> list[Column]:
    """Coordinates in metres from the centre of the earth."""
    a, b = F.radians(latitude), F.radians(longitude)
    return [EARTH_RADIUS * F.cos(a) * F.cos(b), EARTH_RADIUS * F.cos(a) * F.sin(b), EARTH_RADIUS * F.sin(a)]


def _heard_around(rows: DataFrame, name: str, value: Column, size: float, before: float, after: float) -> DataFrame:
    """Each row once for every interval of ``size`` that it reaches; ``own`` stays true only in that which holds ``value``."""
    interval = lambda by: F.floor((value + by) / size)
    copies = rows.withColumn(name, F.explode(F.sequence(interval(-before), interval(after))))
    return copies.withColumn("own", F.col("own") & (F.col(name) == interval(0)))


def near_repeats(incidents: DataFrame, days: int = 7, metres: float = 200.0) -> DataFrame:
    """Incidents that follow others of their category close by, and how many they follow.

    ``incidents`` has id, event_time, latitude, longitude, primary_description
    and district. The earth is cut into squares, and time into spans. Each
    incident has its own square and span, and is also heard in those within the
    given distance and time, so that a square holds all that its incidents can
    follow; looking back over the days before each then finds them. Rows move
    once, by large squares, few of them twice; no pairs are stored. Small
    squares inside the large ones spare comparing what is far apart.
    """
    # Straight through the earth, and a micrometre for rounding.
    reach = 2 * EARTH_RADIUS * math.sin(min(metres / (2 * EARTH_RADIUS), math.pi / 2)) + 1e-6
    ear, unit, back = reach + 1e-6, max(reach, 10.0), days * DAY_MICROS
    axes, at = dict(zip("xyz", on_sphere("latitude", "longitude"))), F.unix_micros("event_time")
    # Seen along its longest axis the surface is nearly level, so the other two tell places apart.
    depth, longest = {a: F.abs(a) for a in "xyz"}, F.greatest(*[F.abs(a) for a in "xyz"])
    sides = F.array_compact(F.array(*[F.when(d >= longest - 2 * ear, F.lit(a)) for a, d in depth.items()]))
    own_side = F.when(depth["x"] == longest, "x").when(depth["y"] == longest, "y").otherwise("z")
    level = {"u": F.when(F.col("side") == "x", F.col("y")).otherwise(F.col("x")), "v": F.when(F.col("side") == "z", F.col("y")).otherwise(F.col("z"))}

    heard = incidents.where("event_time is not null and latitude is not null and longitude is not null").withColumns(axes)
    heard = heard.withColumn("side", F.explode(sides)).withColumn("own", F.col("side") == own_side)
    heard = _heard_around(heard, "span", at, SPAN_TIMES * back, 0, back)
    for name, value in level.items():
        heard = _heard_around(heard, f"large_{name}", value, LARGE_SQUARE * unit, ear, ear)
    group = ["primary_description", "side", "span", "large_u", "large_v"]
    # Texts move only with the incident itself, and positions are worked out again.
    heard = heard.select(
        *group, "own", "event_time", "latitude", "longitude", *[F.when(F.col("own"), F.col(c)).alias(c) for c in ("id", "district")]
    ).repartition(*group).withColumns(axes | {"at": at})
    for name, value in level.items():
        heard = _heard_around(heard, f"small_{name}", value, SMALL_SQUARE * unit, ear, ear)
    before = Window.partitionBy(*group, "small_u", "small_v").orderBy("at").rangeBetween(-back, -1)
    near = lambda other: sum((F.col(a) - other[a]) ** 2 for a in "xyz") <= reach * reach
    return heard.withColumn("earlier", F.collect_list(F.struct(*"xyz")).over(before)).where("own").withColumn(
        "repeats", F.size(F.filter("earlier", near)).cast("bigint")
    ).where("repeats > 0").select("id", "event_time", "primary_description", "district", "repeats")
