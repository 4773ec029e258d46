"""Message decoding against a plain-Python statement of the same rules,
on generated messages (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.operators import decode

FIELDS = ("ID", "Date", "IUCR", "Arrest", "Domestic", "District", "ComArea", "Latitude", "Longitude")
DATE_SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z")
NUMBER = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)")


def expected_status(value):
    if value is None or value == "":
        return "rejected"
    try:
        obj = json.loads(value)
    except ValueError:
        return "rejected"
    if not isinstance(obj, dict) or any(k not in FIELDS for k in obj):
        return "rejected"
    date = obj.get("Date")
    if not isinstance(date, str) or not DATE_SHAPE.fullmatch(date):
        return "rejected"
    try:
        dt.datetime.strptime(date, "%Y-%m-%dT%H:%M:%S.%fZ")
    except ValueError:
        return "rejected"
    for f in ("Arrest", "Domestic"):
        v = obj.get(f)
        if v is None or isinstance(v, bool):
            continue
        if not (isinstance(v, str) and v.lower() in ("true", "false")):
            return "rejected"
    for f in ("Latitude", "Longitude"):
        v = obj.get(f)
        if v is None or (isinstance(v, (int, float)) and not isinstance(v, bool)):
            continue
        if not (isinstance(v, str) and NUMBER.fullmatch(v.strip(" \t"))):
            return "rejected"
    if obj.get("District") is None:
        return "dropped"
    return "accepted"


VALUES = {
    "ID": st.sampled_from(["1", "", 7, None]),
    "Date": st.sampled_from(["2023-01-13T10:00:00.000Z", "2023-02-30T10:00:00.000Z", "2023-01-13T10:00:00.0Z",
                             "01/13/2023 10:00:00", "2023-01-13 10:00:00.000", "", None, 5]),
    "IUCR": st.sampled_from(["0110", "110", None, 820]),
    "Arrest": st.sampled_from([True, False, "True", "FALSE", "yes", 1, None, ""]),
    "Domestic": st.sampled_from([True, False, "true", "Y", None]),
    "District": st.sampled_from(["11", "", "011", 12, None]),
    "ComArea": st.sampled_from(["1", None, 3]),
    "Latitude": st.sampled_from([41.5, 90, "41.5", " 41.5", "abc", "N/A", "NaN", None, True, "1e3"]),
    "Longitude": st.sampled_from([-87.6, "-180.0", "x", None, -181]),
}

RECORDS = st.fixed_dictionaries({}, optional={**VALUES, "Beat": st.just("0111")}).map(json.dumps)
RAW = st.sampled_from(["{bad", "null", "", "[1, 2]", '"text"', "12", None, "{}"])
MESSAGES = st.lists(st.one_of(RECORDS, RECORDS, RECORDS, RAW), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(values=MESSAGES)
def test_decode_status_matches_rules(spark, values):
    df = spark.createDataFrame([(i, "k", v) for i, v in enumerate(values)], "seq bigint, msg_key string, msg_value string")
    got = {r["seq"]: r for r in decode.classify_messages(df).collect()}
    for i, v in enumerate(values):
        assert got[i]["status"] == expected_status(v), (v, got[i]["reason"])
        if got[i]["status"] == "accepted":
            obj = json.loads(v)
            district = obj["District"]
            assert got[i]["district"] == (district if isinstance(district, str) else json.dumps(district))
            assert got[i]["arrest"] == (str(obj.get("Arrest")).lower() == "true")
