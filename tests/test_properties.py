"""Properties over generated rows: counts add up, lookups keep rows, codes pad."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.text import normalise_code
from blotter.operators import codes, counts

ROW_SCHEMA = (
    "seq bigint, file_name string, line_no int, id string, date string, iucr string, arrest string, "
    "domestic string, district string, com_area string, latitude string, longitude string"
)

# Field values made up for the tests, valid and invalid alike.
IDS = st.sampled_from(["1", "2", " ", "", None, "007"])
DATES = st.sampled_from(["2023-01-13T10:00:00.000Z", "2023-02-30T10:00:00.000Z", "01/13/2023", " ", None])
BOOLS = st.sampled_from(["true", "True", "TRUE", "false", "yes", "Y", None])
COORDS = st.sampled_from(["41.5", "90.0", "-180.0", "91", "-181", "NaN", "abc", "N/A", None, "1e1"])
FILES = st.sampled_from(["part-00000.csv", "part-00001.csv", "part-00001-IUCR.csv", "copy-part-1.csv"])

ROWS = st.lists(
    st.tuples(FILES, IDS, DATES, st.sampled_from(["0110", "110", "041A", None]), BOOLS, BOOLS,
              st.sampled_from(["1", "11", "", None]), COORDS, COORDS),
    min_size=0, max_size=30,
)


def _frame(spark, rows):
    data = [(i, f, i + 2, id_, d, c, a, dm, di, "1", la, lo)
            for i, (f, id_, d, c, a, dm, di, la, lo) in enumerate(rows)]
    return spark.createDataFrame(data, ROW_SCHEMA)


@settings(max_examples=8, deadline=None)
@given(rows=ROWS)
def test_lookup_keeps_rows_and_counts_stay_within_totals(spark, rows):
    code_rows = [(2, "110", "HOMICIDE", "a", "I"), (3, "110", "HOMICIDE", "b", "N"), (4, "041A", "BATTERY", "c", "I")]
    dim = codes.code_dimension(spark.createDataFrame(
        code_rows, "line_no bigint, iucr string, primary_description string, secondary_description string, index_code string"))
    incidents = _frame(spark, rows).select(
        "seq", F.lit("2023-01-13 10:00:00").cast("timestamp").alias("event_time"), "iucr",
        F.col("arrest").isin("true", "True", "TRUE").alias("arrest"),
        F.coalesce(F.col("domestic") == "true", F.lit(False)).alias("domestic"),
        F.coalesce("district", F.lit("")).alias("district"),
    )
    enriched = codes.enrich(incidents, dim)
    assert enriched.count() == len(rows)
    for r in counts.window_category_counts(enriched).collect():
        assert 0 <= r["arrest_count"] <= r["total_crimes"]
        assert 0 <= r["domestic_count"] <= r["total_crimes"]
        assert 0 <= r["fbi_index_count"] <= r["total_crimes"]


def _pad(text):
    if text is None:
        return None
    t = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", text)
    if re.fullmatch(r"[0-9]+", t):
        return str(int(t)).rjust(4, "0")
    return t


@settings(max_examples=5, deadline=None)
@given(codes_=st.lists(st.one_of(st.none(), st.text(alphabet="0123456789A \t", max_size=8)), max_size=40))
def test_code_normalisation_matches_definition(spark, codes_):
    df = spark.createDataFrame([(c,) for c in codes_], "c string")
    got = [r[0] for r in df.select(normalise_code("c")).collect()]
    assert got == [_pad(c) for c in codes_]


def test_lookup_without_broadcast_gives_the_same_rows(spark, small_dir):
    from blotter.plans.common import decoded_incidents, dimension

    decoded = decoded_incidents(spark, small_dir)
    dim = dimension(spark, small_dir)
    broadcast = codes.enrich(decoded, dim)
    expected = sorted(map(tuple, broadcast.collect()))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(tuple, codes.enrich(decoded, dim).collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_success_rate_is_rounded_once(spark):
    from blotter.functions.numbers import success_rate

    rows = spark.createDataFrame([(123_449_996, 1_000_000_000), (1, 3), (0, 0), (7, 7)], "ok bigint, total bigint")
    rates = [r[0] if r[0] is None else float(r[0]) for r in rows.select(success_rate("ok", "total")).collect()]
    assert rates == [12.34, 33.33, None, 100.0]


def test_colliding_keys_count_windows_not_rows(spark):
    from blotter.operators.audits import key_collisions

    rows = [("2023-01", "A", "B_1", 1), ("2023-01", "A_B", "1", 1), ("2023-01", "C", "1", 1), ("2023-01", "C", "1", 2)]
    found = key_collisions(spark.createDataFrame(rows, "year_month string, primary_description string, district string, window_start int"))
    assert [(r["id"], r["windows"]) for r in found.collect()] == [("2023-01_C_1", 2)]
