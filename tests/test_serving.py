"""Serving tables: upserts, first-insert times, quarantine, replays, resume."""

from __future__ import annotations

import datetime as dt
import json

from blotter.operators import serving
from blotter.operators.serving import Changelog
from blotter.session import join

SCHEMA = "seq bigint, msg_key string, msg_value string, broker_time timestamp"

# All topic messages below are made up for the tests, truncated ones included.


def _count_msg(ym, cat, district, total, **extra):
    payload = {"year_month": ym, "primary_description": cat, "district": district,
               "total_crimes": total, "arrest_count": 0, "domestic_count": 0, "fbi_index_count": 0}
    payload.update(extra)
    return json.dumps({"schema": {"type": "struct"}, "payload": payload})


def _t(minute):
    return dt.datetime(2025, 3, 1, 0, minute)


def _batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_count_upsert_last_write_wins_first_insert_kept(spark, scratch):
    table_path, quarantine = join(scratch, "t"), join(scratch, "q")
    first = _batch(spark, [
        (1, "2023-01_THEFT_1", _count_msg("2023-01", "THEFT", "1", 1), _t(1)),
        (2, "2023-01_THEFT_1", _count_msg("2023-01", "THEFT", "1", 2), _t(2)),
        (3, "2023-01_ARSON_2", '{"schema": {}, "payload": {"year_month": "2023-01", "prim', _t(3)),
        (4, "2023-01_ARSON_2", _count_msg("2023-01", "ARSON", "2", 7), _t(4)),
        (5, "2023-01_ARSON_3", _count_msg("2023-01", "ARSON", None, 7), _t(5)),
        (6, "2023-01_ARSON_4", _count_msg("2023-01", "ARSON", "4", 2**31), _t(6)),
        (7, "2023-01_ARSON_5", _count_msg("2023-01", "ARSON", "5", "3"), _t(7)),
    ])
    table = serving.apply_count_topic(spark, first, table_path, quarantine)
    rows = {r["id"]: r for r in table.read().collect()}
    assert set(rows) == {"2023-01_THEFT_1", "2023-01_ARSON_2"}
    assert rows["2023-01_THEFT_1"]["total_crimes"] == 2
    assert rows["2023-01_THEFT_1"]["created_at"] == _t(1)
    assert sorted(r["seq"] for r in Changelog(spark, quarantine).read().collect()) == [3, 5, 6, 7]

    # Delivering the same batch again changes nothing.
    serving.apply_count_topic(spark, first, table_path, quarantine)
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, rows.values()))
    assert Changelog(spark, quarantine).read().count() == 4

    # A later batch updates values and keeps the first-insert time.
    later = _batch(spark, [(8, "2023-01_THEFT_1", _count_msg("2023-01", "THEFT", "1", 9), _t(8))])
    table = serving.apply_count_topic(spark, later, table_path, quarantine)
    row = {r["id"]: r for r in table.read().collect()}["2023-01_THEFT_1"]
    assert (row["total_crimes"], row["created_at"]) == (9, _t(1))
    assert table.position() == 8


def test_alert_upsert_keeps_latest_alert_per_district(spark, scratch):
    def alert(start, district, idx, total, pct):
        return json.dumps({"schema": {}, "payload": {
            "window_start": start, "window_end": "x", "district": district,
            "fbi_index_crimes": idx, "total_crimes": total, "fbi_percentage": pct}})

    msgs = _batch(spark, [
        (1, "1", alert("2023-01-12T00:00:00Z", "1", 2, 3, 66.66666666666666), _t(1)),
        (2, "1", alert("2023-01-19T00:00:00Z", "1", 1, 1, 100.0), _t(2)),
        (3, None, alert("2023-01-19T00:00:00Z", "5", 1, 1, 100.0), _t(3)),
        (4, "5", alert("2023-01-19T00:00:00Z", "5", 1, 1, 100), _t(4)),
    ])
    table = serving.apply_alert_topic(spark, msgs, join(scratch, "t"), join(scratch, "q"))
    rows = {r["id"]: r for r in table.read().collect()}
    assert set(rows) == {"1", "5"}
    assert rows["1"]["window_start"] == "2023-01-19T00:00:00Z"
    assert float(rows["1"]["fbi_percentage"]) == 100.0 and rows["1"]["detected_at"] == _t(1)
    assert float(rows["5"]["fbi_percentage"]) == 100.0


def test_newest_and_row_counts(spark):
    table = spark.createDataFrame(
        [("a", _t(1)), ("b", _t(3)), ("c", _t(3)), ("d", _t(2)), ("e", _t(5)), ("f", _t(0))],
        "id string, created_at timestamp",
    )
    top = serving.newest(table, "created_at").collect()
    assert [(r["id"], r["rank"]) for r in top] == [("e", 1), ("b", 2), ("c", 3), ("d", 4), ("a", 5)]
    counts = serving.row_counts({"Aggregates": table, "Anomalies": table.limit(2)}).collect()
    assert sorted(map(tuple, counts)) == [("Aggregates", 6), ("Anomalies", 2)]


def test_first_messages_keep_nulls(spark):
    topic = spark.createDataFrame(
        [(5, None, None), (1, "k", "v"), (3, "k", None), (9, "z", "z"), (2, None, "x"), (4, "a", "b")],
        "seq bigint, msg_key string, msg_value string",
    )
    rows = serving.first_messages(topic).collect()
    assert [(r["rank"], r["seq"]) for r in rows] == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
    assert rows[4]["msg_key"] is None and rows[4]["msg_value"] is None


def test_sink_of_only_invalid_messages_is_empty(spark, scratch):
    msgs = _batch(spark, [(1, "k", "{truncated", _t(1)), (2, None, None, _t(2))])
    table = serving.apply_count_topic(spark, msgs, join(scratch, "t"), join(scratch, "q"))
    assert table.read().count() == 0
    assert table.read().columns[-1] == "created_at"
    assert Changelog(spark, join(scratch, "q")).read().count() == 2


def test_unwritten_table_reads_empty_with_schema(spark, scratch):
    table = serving.ServingTable(spark, join(scratch, "none"), schema=serving.ALERT_TABLE_SCHEMA)
    assert table.read().count() == 0 and "detected_at" in table.read().columns


def test_bucketed_table_rewrites_only_touched_buckets(spark, scratch):
    schema = "id string, value bigint, created_at timestamp"
    path = join(scratch, "bucketed")
    table = serving.ServingTable(spark, path, schema=schema, buckets=8)
    first = spark.createDataFrame([(f"k{i}", i, _t(1)) for i in range(40)], schema)
    table.upsert(first, batch_id=1)
    base = table.latest_commit()
    assert len(base["buckets"]) == 8
    change = spark.createDataFrame([("k3", 300, _t(2)), ("new", 1, _t(2))], schema)
    table.upsert(change, batch_id=2)
    commit = table.latest_commit()
    rewritten = {b for b, name in commit["buckets"].items() if name == commit["data"]}
    assert 1 <= len(rewritten) <= 2
    rows = {r["id"]: r for r in table.read().collect()}
    assert len(rows) == 41
    assert rows["k3"]["value"] == 300 and rows["k3"]["created_at"] == _t(1)
    assert rows["new"]["created_at"] == _t(2) and rows["k4"]["value"] == 4
    assert table.upsert(change, batch_id=2) is False


def test_old_versions_of_a_long_run_go(spark, scratch, monkeypatch):
    import os

    from blotter.operators import serving

    monkeypatch.setattr(serving, "KEPT", 3)
    for buckets in (None, 2):
        path = os.path.join(scratch, str(buckets))
        rows = lambda i: spark.createDataFrame([(str(i % 4), i)], "id string, n int")
        for i in range(8):
            table = serving.ServingTable(spark, path, first_seen=None, buckets=buckets)
            table.upsert(rows(i), batch_id=i)
            assert {r["n"] for r in table.read().collect()} == set(range(max(0, i - 3), i + 1))
        assert len(os.listdir(os.path.join(path, "data"))) <= 5
