"""Looking into plain, compressed and damaged files, all made up for the tests."""

from __future__ import annotations

import bz2
import gzip
import os
import random
import zlib

import pytest

from blotter.sources import csv_export


def _text(lines, seed=1):
    draw = random.Random(seed)
    return "ID,Date\n" + "".join(f"{i},{draw.getrandbits(60)}\n" for i in range(lines))


@pytest.mark.parametrize("cut", [0.3, 0.5, 0.999])
def test_lines_before_damage_are_rescued(spark, scratch, cut):
    text = _text(30_000)
    packed = gzip.compress(text.encode())
    at = int(len(packed) * cut)
    pack, n = zlib.compressobj(6, zlib.DEFLATED, 31), int(30_000 * cut)
    spoilt = pack.compress(_text(n).encode()) + pack.flush(zlib.Z_FULL_FLUSH) + b"\xff" * 50
    data = {"part-0.csv": text.encode(), "part-1.csv.gz": packed, "part-2.csv.gz": packed[:at], "part-3.csv.gz": spoilt,
            "part-4.csv.bz2": bz2.compress(text.encode()), "part-5.csv": b"", "part-6.csv.gz": gzip.compress(b"") + packed, "part-7.csv.gz": b"no gzip"}
    for name, content in data.items():
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(content)
    rows, found = csv_export.read_mixed_export(spark, scratch, skip_damaged=True)
    held = {r["file_name"]: (r["readable"], r["complete"]) for r in found.collect()}
    assert held == {name: (name != "part-7.csv.gz", name[5] not in "237") for name in data}
    counts = {r["file_name"]: r["count"] for r in rows.groupBy("file_name").count().collect()}
    assert {n: c for n, c in counts.items() if held[n][1]} == {n: 30_000 for n in data if n[5] in "0146"}
    whole = rows.where("file_name = 'part-1.csv.gz'").select("id", "date")
    for name, close in (("part-2.csv.gz", 600), ("part-3.csv.gz", 0)):
        rescued = rows.where(f"file_name = '{name}'").select("id", "date")
        assert abs(rescued.count() - n) <= close and rescued.exceptAll(whole).count() == 0


def test_damage_stops_a_run_unless_it_may_be_skipped(spark, scratch):
    with open(os.path.join(scratch, "part-0.csv.gz"), "wb") as file:
        file.write(gzip.compress(_text(30_000).encode())[:-20])
    rows, _ = csv_export.read_mixed_export(spark, scratch)
    with pytest.raises(Exception):
        rows.count()


def test_doubled_quotes_commas_and_backslashes(spark, scratch):
    header = ",".join(csv_export.EXPORT_HEADER)
    with open(os.path.join(scratch, "part-0.csv"), "w") as file:
        file.write(header + '\n1,d,0110,true,false,7,"a ""b"", c\\",41.5,-87\n2,d,0110,true,false,7,"x\ny",1,2\n')
    batch = csv_export.read_export_folder(spark, scratch, multi_line=True).orderBy("id")
    assert [(r["com_area"], r["latitude"]) for r in batch.collect()] == [('a "b", c\\', "41.5"), ("x\ny", "1")]
    stream = csv_export.read_export_folder(spark, scratch, stream=True, multi_line=True)
    stream.writeStream.format("memory").queryName("quoted").trigger(availableNow=True).start().awaitTermination()
    assert {r["com_area"] for r in spark.table("quoted").collect()} == {'a "b", c\\', "x\ny"}


def test_code_file_with_quotes(spark, scratch):
    from blotter.operators.codes import code_dimension
    from blotter.sources.code_file import read_code_file

    path = os.path.join(scratch, "codes.csv")
    with open(path, "w") as file:
        file.write('IUCR,PRIMARY DESCRIPTION,SECONDARY DESCRIPTION,INDEX CODE\n110,THEFT,"OVER ""$500"", OR \\",I\n')
    (row,) = code_dimension(read_code_file(spark, path)).collect()
    assert (row["code"], row["secondary_description"], row["is_index"]) == ("0110", 'OVER "$500", OR \\', True)
