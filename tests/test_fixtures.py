"""End-to-end results on hand-written rows whose answers are known."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from blotter.operators import codes, counts, decode, validate
from blotter.sources.code_file import read_code_file
from blotter.sources.csv_export import read_export_folder
from tests.fixtures import CODE_ROWS, write_code_file, write_export_folder

CODE_SCHEMA = "line_no bigint, iucr string, primary_description string, secondary_description string, index_code string"


def code_table(spark):
    return spark.createDataFrame(CODE_ROWS, CODE_SCHEMA)


def test_code_dimension_keeps_last_complete_line(spark):
    dim = {r["code"]: r for r in codes.code_dimension(code_table(spark)).collect()}
    assert sorted(dim) == ["0110", "0141", "041A", "0486", "0820", "0915", "4389"]
    assert sorted(c for c, r in dim.items() if r["is_index"]) == ["0110", "041A", "0820", "0915"]
    assert dim["0820"]["line_no"] == 7 and dim["0820"]["secondary_description"] == "f"
    assert dim["4389"]["primary_description"] == "OTHER OFFENSE"
    assert dim["4389"]["secondary_description"] == "i"


def test_code_file_reader_parses_quotes(spark, scratch):
    path = write_code_file(scratch)
    dim = {r["code"]: r for r in codes.code_dimension(read_code_file(spark, path)).collect()}
    assert len(dim) == 7
    assert dim["0915"]["secondary_description"] == "g, h" and dim["0915"]["is_index"]
    assert dim["0820"]["secondary_description"] == "f"


def test_dimension_size_and_quote_audit(spark):
    size = codes.dimension_size(code_table(spark)).first()
    assert (size["codes"], size["index_codes"], size["categories"], size["skipped_lines"]) == (7, 4, 5, 1)
    audit = codes.naive_flag_audit(code_table(spark)).collect()
    assert [(r["code"], r["is_index"], r["naive_index"]) for r in audit] == [("0915", True, False)]


def _ingest(spark, folder):
    rows = read_export_folder(spark, write_export_folder(folder))
    return validate.classify(rows)


# Message values made up for the test; each changes one field of a valid record.
_VALID = {"ID": "1", "Date": "2023-01-13T10:00:00.000Z", "IUCR": "0110", "Arrest": True,
          "Domestic": False, "District": "1", "ComArea": "32", "Latitude": 41.88, "Longitude": -87.63}


def _variant(**changes):
    record = dict(_VALID)
    for k, v in changes.items():
        if v is _ABSENT:
            record.pop(k)
        else:
            record[k] = v
    return json.dumps(record)


_ABSENT = object()

JSON_CASES = [
    ("{bad", "rejected", None),
    ("null", "rejected", None),
    ("", "rejected", None),
    (None, "rejected", None),
    ("[1, 2]", "rejected", None),
    (_variant(District=None), "dropped", None),
    (_variant(District=_ABSENT), "dropped", None),
    (_variant(District=""), "accepted", ""),
    (_variant(District=12), "accepted", "12"),
    (_variant(Arrest="True"), "accepted", "1"),
    (_variant(Arrest="yes"), "rejected", None),
    (_variant(Beat="0111"), "rejected", None),
    (_variant(Date="01/13/2023"), "rejected", None),
    (_variant(Date="2023-01-13T10:00:00.0Z"), "rejected", None),
    (_variant(Date="2023-02-30T10:00:00.000Z"), "rejected", None),
    (_variant(Date=_ABSENT), "rejected", None),
    (_variant(Latitude="41.5"), "accepted", "1"),
    (_variant(Latitude="N/A"), "rejected", None),
    (_variant(Latitude=None, Arrest=None), "accepted", "1"),
]


def test_json_decode_cases(spark):
    rows = [(i, v) for i, (v, _, _) in enumerate(JSON_CASES)]
    df = spark.createDataFrame(rows, "seq bigint, msg_value string").withColumn("msg_key", F.lit("k"))
    got = {r["seq"]: r for r in decode.classify_messages(df).collect()}
    for i, (_, status, district) in enumerate(JSON_CASES):
        assert got[i]["status"] == status, (i, JSON_CASES[i][0], got[i]["reason"])
        if status == "accepted":
            assert got[i]["district"] == district
    assert got[9]["arrest"] is True
    assert got[16]["latitude"] == 41.5
    assert got[18]["arrest"] is False and got[18]["latitude"] is None


def test_event_time_is_utc_whatever_the_session_zone(spark):
    from blotter.functions.time import parse_event_time

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2023-01-13T10:00:00.000Z",)], "d string").select(
            F.unix_timestamp(parse_event_time("d")).alias("u")).first()
        assert row["u"] == int(dt.datetime(2023, 1, 13, 10, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_export_folder_ignores_other_files(spark, scratch):
    folder = write_export_folder(scratch)
    names = {r["file_name"] for r in read_export_folder(spark, folder).select("file_name").distinct().collect()}
    assert names == {"part-00000.csv"}
    assert os.path.exists(os.path.join(folder, "part-IUCR.csv"))
