"""Restored districts against comparing all places, and analyses that count the restored incidents."""

from __future__ import annotations

import math
import random

import pytest

from blotter.operators import counts, districts
from blotter.session import Stages


def _distance(a, b):
    p, q, d = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    return 6_371_000 * 2 * math.asin(math.sqrt(min(1, math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(d / 2) ** 2)))


SCHEMA = "seq long, note string, district string, latitude double, longitude double"


@pytest.mark.parametrize("few", [1, 20, 256])
def test_nearest_district_equals_comparing_all(spark, few):
    """Made-up incidents: a crowded town, a gap around it, the date line, the poles and the far side."""
    draw, rows = random.Random(5), []
    for i in range(400):
        lat, lon = 41.88 + draw.gauss(0, 0.02), -87.63 + draw.gauss(0, 0.02)
        rows.append((i, "n", draw.choice([" 7", "11", "", None, "\t "]), lat, lon))
    spots = [(0.0, 180.0), (0.0, -180.0), (90.0, 10.0), (90.0, -170.0), (41.9, -86.9), (-41.0, 92.0), (-90.0, 0.0), (0.00001, 179.9)]
    rows += [(1000 - i, "n", d, *spot) for i, (spot, d) in enumerate((s, d) for s in spots[:4] for d in ("a", "b", None))]
    rows += [(2000 + i, "n", None, *spot) for i, spot in enumerate(spots)]
    lost = [(3000, "n", None, None, 1.0), (3001, "n", "", 91.0, 1.0), (3002, "n", None, 1.0, float("nan")), (3003, "n", "9", None, None)]
    got = {r["seq"]: r for r in districts.restore(spark.createDataFrame(rows + lost, SCHEMA), Stages(spark, "t"), few).collect()}
    missing = lambda r: not (r[2] or "").strip()
    known = [r for r in rows if not missing(r)]
    assert set(got) == {r[0] for r in rows + lost if missing(r)}
    for row in filter(missing, rows):
        reach = [(_distance(row[3:], k[3:]), k) for k in known]
        least = min(d for d, _ in reach)
        tied = [k for d, k in reach if d < least + 1e-3]
        assert abs(got[row[0]]["distance_m"] - least) < 1e-3 and got[row[0]]["note"] == "n"
        assert got[row[0]]["district"] == min(tied)[2]
    assert all(got[s]["district"] is None and got[s]["distance_m"] is None for s in (3000, 3001, 3002))


def test_without_known_places_or_rows(spark):
    table = spark.createDataFrame([(1, "n", None, 1.0, 1.0), (2, "n", "7", None, 1.0)], SCHEMA)
    assert [tuple(r) for r in districts.restore(table, Stages(spark, "t")).select("seq", "district", "distance_m").collect()] == [(1, None, None)]
    assert districts.restore(table.where("false"), Stages(spark, "t")).count() == 0
