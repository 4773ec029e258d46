"""Districts for incidents that lack one, taken from the nearest incident that has one.

Places are compared cube by cube. Cubes that hold places to complete are
paired with cubes that hold known places, from the whole earth down to a
metre. A pair goes when another known cube is nearer for certain. Once few
known places are left for a cube, they are compared one by one. So neither a
crowded town nor a wide gap around a place makes it meet all the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import is_blank
from blotter.operators.patterns import EARTH_RADIUS, on_sphere
from blotter.session import Stages

#: Cubes are 2**bits metres wide. The widest holds the earth; each step cuts a side in four.
WIDEST, STEP = 24, 2
#: Known places left for a cube that are compared one by one.
FEW = 256
AXES = ("x", "y", "z")


def _cube(bits: int) -> Column:
    """The cube in which a place lies; a metre of slack keeps rounding inside the widest."""
    return F.struct(*[F.shiftright(F.floor(F.col(a) + EARTH_RADIUS + 1).cast("int"), bits).alias(a) for a in AXES])


def _around(cube: str) -> Column:
    return F.struct(*[F.shiftright(F.col(cube)[a], STEP).alias(a) for a in AXES])


def nearest(places: DataFrame, known: DataFrame, stages: Stages, few: int = FEW) -> DataFrame:
    """Each of ``places`` (x, y, z) with ``best``: square of the distance, seq and district of the nearest of ``known``.

    ``known`` has x, y, z, seq and district. Both hold a place once, in metres
    from the centre of the earth. Of places equally near, the one with the
    smallest ``seq`` counts. Without known places there are no rows.
    """
    # The first step meets 64 cubes with 64 at most, as the earth has no more of that width.
    root = F.struct(*[F.lit(0).alias(a) for a in AXES])
    pairs, found = places.sparkSession.range(1).select(root.alias("wide"), root.alias("wide_known")), []
    for bits in range(WIDEST - STEP, -1, -STEP):
        cubes = places.select(_cube(bits).alias("cube")).distinct().withColumn("wide", _around("cube"))
        known_cubes = known.groupBy(_cube(bits).alias("known_cube")).agg(F.count("*").alias("held"))
        met = pairs.join(cubes, "wide").join(known_cubes.withColumn("wide_known", _around("known_cube")), "wide_known")
        steps = [F.abs(F.col("cube")[a] - F.col("known_cube")[a]).cast("long") for a in AXES]
        least = sum(F.greatest(s - 1, F.lit(0)) * F.greatest(s - 1, F.lit(0)) for s in steps)
        most = sum((s + 1) * (s + 1) for s in steps)
        of_cube = Window.partitionBy("cube")
        near = met.select("cube", "known_cube", "held", least.alias("least"), F.min(most).over(of_cube).alias("reach")).where("least <= reach")
        ready = (F.sum("held").over(of_cube) <= few) | F.lit(bits == 0)
        near = stages.save(near.select("cube", "known_cube", ready.alias("ready")))
        done, left = near.agg(F.count_if("ready"), F.count_if(~F.col("ready"))).first()
        if done:
            candidates = near.where("ready").join(known.withColumn("known_cube", _cube(bits)), "known_cube").select(
                "cube", "seq", "district", *[F.col(a).alias(f"known_{a}") for a in AXES]
            )
            square = sum((F.col(a) - F.col(f"known_{a}")) * (F.col(a) - F.col(f"known_{a}")) for a in AXES)
            compared = places.withColumn("cube", _cube(bits)).join(candidates, "cube")
            found.append(stages.save(compared.groupBy(*AXES).agg(F.min(F.struct(square.alias("square"), "seq", "district")).alias("best"))))
        if not left:
            break
        pairs = near.where(~F.col("ready")).select(F.col("cube").alias("wide"), F.col("known_cube").alias("wide_known"))
    none = places.where("false").withColumn("best", F.lit(None).cast("struct<square: double, seq: long, district: string>"))
    for table in found:
        none = none.union(table)
    return none


def restore(incidents: DataFrame, stages: Stages, few: int = FEW) -> DataFrame:
    """Incidents without a district, with the ``district`` of the nearest located one and its ``distance_m``.

    ``incidents`` has seq, district, latitude and longitude; all other columns
    stay as they are. A district is missing when it is null or blank. Both
    results are null for incidents without valid coordinates, and for all
    where no located incident has a district. Reads its input several times;
    pass a staged table rather than a parse.
    """
    missing = is_blank("district")
    located = F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180), F.lit(False))
    # One pair of coordinates for each place: poles have no longitude, and the date line has one.
    longitude = F.when(F.abs("latitude") == 90, 0.0).when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude"))
    placed = incidents.where(located).withColumns(dict(zip(AXES, on_sphere(F.col("latitude"), longitude))))
    known = stages.save(placed.where(~missing).groupBy(*AXES).agg(F.min(F.struct("seq", "district")).alias("first")).select(*AXES, "first.*"))
    places = stages.save(placed.where(missing).select(*AXES).distinct())
    best = nearest(places, known, stages, few)
    half = F.sqrt("best.square") / (2 * EARTH_RADIUS)
    metres = 2 * EARTH_RADIUS * F.asin(F.when(half > 1, 1.0).otherwise(half))
    kept = [c for c in incidents.columns if c != "district"]
    none = [F.lit(None).cast("string").alias("district"), F.lit(None).cast("double").alias("distance_m")]
    return placed.where(missing).join(best, list(AXES), "left").select(
        *kept, F.col("best.district").alias("district"), metres.alias("distance_m")
    ).union(incidents.where(missing & ~located).select(*kept, *none))
