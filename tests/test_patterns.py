"""Patterns in incidents against SQL that compares everything, and forecasts against last year's counts."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from blotter.operators import patterns
from blotter.plans import patterns as plans
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (plans.unusual_incident_weeks, plans.UNUSUAL_INCIDENT_WEEKS_SQL), (plans.near_repeat_incidents, plans.NEAR_REPEAT_INCIDENTS_SQL),
])
def test_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _distance(a, b):
    p, q, d = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    return 6_371_000 * 2 * math.asin(math.sqrt(min(1, math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(d / 2) ** 2)))


@pytest.mark.parametrize("days, metres", [(7, 200.0), (1, 5000.0), (3, 0.0), (30, 3e7)])
def test_near_repeats_equal_comparing_all(spark, days, metres):
    """Made-up incidents, crowded at one place, across the date line and at a pole."""
    draw, start = random.Random(3), dt.datetime(2023, 1, 1)
    spots = [(41.88, -87.63), (41.881, -87.63), (0.0, 180.0), (0.0001, -180.0), (90.0, 10.0), (90.0, -170.0), (-41.0, 3.0)]
    rows = []
    for i in range(220):
        lat, lon = draw.choice(spots[:1] * 6 + spots)
        if draw.random() < 0.3 and lat < 80:
            lat += draw.gauss(0, 0.001)
        rows.append((str(i), start + dt.timedelta(hours=draw.randint(0, 1500)), draw.choice(["A", "B"]), "7", lat, lon))
    rows += [("x", None, "A", "7", 41.88, -87.63), ("y", start, "A", "7", None, 3.0)]
    table = spark.createDataFrame(rows, "id string, event_time timestamp, primary_description string, district string, latitude double, longitude double")
    want = {}
    for a in rows[:220]:
        n = sum(a[2] == b[2] and dt.timedelta(0) < a[1] - b[1] <= dt.timedelta(days=days) and _distance(a[4:], b[4:]) <= metres + 1e-6 for b in rows[:220])
        if n:
            want[a[0]] = n
    assert {r["id"]: r["repeats"] for r in patterns.near_repeats(table, days, metres).collect()} == want


@pytest.mark.parametrize("latitude, longitude", [(45.0, 0.0), (math.degrees(math.atan(math.sqrt(0.5))), 45.0), (0.0, -45.0), (41.88, -87.63)])
def test_near_repeats_reach_across_squares(spark, latitude, longitude):
    """Made-up incidents scattered over some kilometres, also where the squares of two or three sides of the earth meet."""
    draw, start = random.Random(5), dt.datetime(2023, 1, 1)
    rows = [
        (str(i), start + dt.timedelta(hours=draw.randint(0, 5000)), "A", "7", latitude + draw.uniform(-0.02, 0.02), longitude + draw.uniform(-0.02, 0.02))
        for i in range(900)
    ]
    table = spark.createDataFrame(rows, "id string, event_time timestamp, primary_description string, district string, latitude double, longitude double")
    week, want = dt.timedelta(days=7), {}
    for a in rows:
        n = sum(dt.timedelta(0) < a[1] - b[1] <= week and _distance(a[4:], b[4:]) <= 600 for b in rows)
        if n:
            want[a[0]] = n
    assert len(want) > 100 and {r["id"]: r["repeats"] for r in patterns.near_repeats(table, 7, 600.0).collect()} == want


def test_near_repeats_store_no_pairs(spark):
    """Pairs of places close by grow with the square of the incidents, even when these lie years apart."""
    table = spark.createDataFrame([], "id string, event_time timestamp, primary_description string, district string, latitude double, longitude double")
    plan = patterns.near_repeats(table)._jdf.queryExecution().analyzed().toString()
    assert "Window" in plan and "Join" not in plan


def test_forecasts_beat_last_years_counts_and_never_look_ahead(spark, small_dir):
    rows = plans.district_incident_forecast(spark, small_dir).collect()
    count = {(r["year_month"], r["district"]): r["incidents"] for r in rows}
    back = lambda month: f"{int(month[:4]) - 1}{month[4:]}"
    known = [r for r in rows if r["incidents"] is not None and (back(r["year_month"]), r["district"]) in count]
    error = lambda of: sum((of(r) - r["incidents"]) ** 2 for r in known)
    assert known and error(lambda r: r["forecast"]) < error(lambda r: count[back(r["year_month"]), r["district"]])
    last = max(r["year_month"] for r in rows)
    assert all((r["incidents"] is None) == (r["year_month"] == last) and r["forecast"] >= 0 for r in rows)
    assert len(rows) == len({r["district"] for r in rows}) * len({r["year_month"] for r in rows})

    incidents = plans._current(spark, small_dir)
    fewer = patterns.monthly_forecasts(incidents.where("event_time < '2023-05-01'")).collect()
    held = {(r["year_month"], r["district"]): r["forecast"] for r in rows}
    assert max(r["year_month"] for r in fewer) == "2023-05"
    assert all(abs(held[r["year_month"], r["district"]] - r["forecast"]) < 1e-9 for r in fewer)
