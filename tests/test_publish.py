"""Published messages compared as parsed JSON with an independent expectation."""

from __future__ import annotations

import json
import math
import os

import duckdb

from blotter.plans import ingest


def _number(text):
    if text is None:
        return None
    return float(text.strip())


def test_published_values_match_rows(spark, odd_dir):
    published = {r["seq"]: (r["msg_key"], json.loads(r["msg_value"]))
                 for r in ingest.publish_incidents(spark, odd_dir).collect()}
    con = duckdb.connect()
    path = os.path.join(odd_dir, "incident_rows.parquet")
    rows = con.execute(f"SELECT * FROM read_parquet('{path}')").fetchall()
    names = [d[0] for d in con.description]
    accepted = {r["seq"] for r in ingest.validate_incidents(spark, odd_dir).collect() if r["status"] == "accepted"}
    assert set(published) == accepted
    for raw in rows:
        row = dict(zip(names, raw))
        if row["seq"] not in accepted:
            continue
        key, value = published[row["seq"]]
        assert key == (row["district"] or "")
        assert list(value) == ["ID", "Date", "IUCR", "Arrest", "Domestic", "District", "ComArea", "Latitude", "Longitude"]
        for field, col in (("ID", "id"), ("Date", "date"), ("IUCR", "iucr"), ("District", "district"), ("ComArea", "com_area")):
            assert value[field] == (row[col] if row[col] is not None else "")
        assert value["Arrest"] is (row["arrest"] in ("true", "True", "TRUE"))
        assert value["Domestic"] is (row["domestic"] in ("true", "True", "TRUE"))
        for field, col in (("Latitude", "latitude"), ("Longitude", "longitude")):
            want = _number(row[col])
            if want is None:
                assert value[field] is None
            else:
                assert math.isclose(value[field], want, rel_tol=0, abs_tol=0)


def test_each_file_binds_by_its_own_header(spark, scratch):
    import gzip

    import pytest

    from blotter.sources.csv_export import read_mixed_export

    # Made-up files; the last one is not compressed data.
    for name, text in {
        "part-0.csv": "ID,Date,District\n1,x,7\n", "part-1.csv": "District,ID,Extra,Date\n8,2,?,y\n", "part-2.csv": "Date,ID\nz,3\n",
        "part-3.csv": "", "part-IUCR.csv": "IUCR\n0110\n",
    }.items():
        open(f"{scratch}/{name}", "w").write(text)
    gzip.open(f"{scratch}/part-4.csv.gz", "wt").write("ID,Date\n4,w\n")
    rows, files = read_mixed_export(spark, scratch)
    got = sorted((r["id"], r["date"], r["district"], r["has_district"]) for r in rows.collect())
    assert got == [("1", "x", "7", True), ("2", "y", "8", True), ("3", "z", None, False), ("4", "w", None, False)]
    assert files.count() == 5 and files.where("readable").count() == 5
    open(f"{scratch}/part-5.csv.gz", "w").write("not compressed data")
    with pytest.raises(Exception):
        read_mixed_export(spark, scratch)
    rows, files = read_mixed_export(spark, scratch, skip_damaged=True)
    assert rows.count() == 4 and [r["file_name"] for r in files.where("not readable").collect()] == ["part-5.csv.gz"]


def test_lost_messages_are_sent_again_as_often_as_missing(spark):
    from blotter.operators import audits

    message = lambda name, lat: '{"ID": "%s", "District": "7", "Latitude": %s}' % (name, lat)
    expected = [(4, "7", message("a", 41.5)), (2, "7", message("a", 41.5)), (3, "7", message("b", 1)), (5, "7", "no json"), (6, "7", None)]
    topic = [("7", '{"Latitude": 41.50, "District": "7", "ID": "a"}'), ("8", message("c", 2)), ("7", message("b", 1.0)), ("7", None)]
    audit = audits.delivery_audit(spark.createDataFrame(expected, "seq long, msg_key string, msg_value string"), spark.createDataFrame(topic, "msg_key string, msg_value string"))
    found = sorted((tuple(r)[:4] for r in audit.collect()), key=str)
    assert found == sorted([(2, "a", 2, 1), (5, None, 1, 0), (None, "c", 0, 1)], key=str)
    assert sorted((r["seq"], r["msg_value"]) for r in audits.lost_messages(audit).collect())[0][0] == 2
    assert audits.lost_messages(audit).count() == 2
