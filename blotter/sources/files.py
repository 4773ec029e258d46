"""Looking into files from Spark's tasks, where Spark's own readers don't tell enough."""

from __future__ import annotations

import bz2
import csv
import zlib
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

#: Bytes read at a time, bytes unpacked at a time, and files of a task.
CHUNK, STEP, FILES = 1 << 20, 1 << 16, 64
#: Ends the names of copies of what could be read of damaged files.
RESCUED = ".rescued"
_UNPACK = {"gz": lambda: zlib.decompressobj(31), "bz2": bz2.BZ2Decompressor}


class Damaged(Exception):
    """A compressed file can't be unpacked beyond some place, give or take a step."""


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop path or local path, and the path in it."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(("s3" if scheme == "s3a" else scheme) + ":" + rest)


def _unpacked(file, make, careful: int = 0) -> Iterator[bytes]:
    """A compressed file's content; byte by byte from the place ``careful`` on, so that nothing before damage is lost."""
    unpack, place = None, 0
    while chunk := file.read(CHUNK):
        at = 0
        while at < len(chunk):
            data = chunk[at : at + (1 if place + at >= careful else STEP)]
            at += len(data)
            while data:
                unpack = make() if unpack is None or unpack.eof else unpack
                try:
                    yield unpack.decompress(data)
                except (zlib.error, OSError) as error:
                    raise Damaged(place + at - len(data)) from error
                data = unpack.unused_data if unpack.eof else b""
        place += len(chunk)
    if unpack is not None and not unpack.eof:
        raise Damaged(place)


def _test(path: str, rescue: str | None) -> tuple[str | None, bool]:
    """(first line, complete) of a text file, plain or compressed as its name says (gz, bz2).

    Without ``rescue`` only the first line is read. With it, a compressed file
    is read to its end, and the whole lines before damage are copied there.
    """
    system, name = open_path(path)
    make = _UNPACK.get(name.rpartition(".")[2])

    def line(parts: Iterator[bytes]) -> str:
        held = b""
        for part in parts:
            held += part
            if b"\n" in held:
                break
        return held.partition(b"\n")[0].decode("utf-8", "replace")

    with system.open_input_file(name) as file:
        if not make:
            return line(iter(lambda: file.read(STEP), b"")), True
        try:
            if rescue is None:
                return line(_unpacked(file, make)), True
            parts = _unpacked(file, make, careful=1 << 62)
            first = line(parts)
            for _ in parts:
                pass
            return first, True
        except Damaged as damage:
            if rescue is None:
                return None, False
            target, folder = open_path(rescue)
            file.seek(0)
            copy = f"{folder}/{name.rpartition('/')[2]}{RESCUED}"
            with target.open_output_stream(copy, compression=None) as out:
                _copy_lines(_unpacked(file, make, careful=damage.args[0]), out)
    with target.open_input_file(copy) as file:
        first = line(iter(lambda: file.read(STEP), b""))
    return first or None, False


def _copy_lines(parts: Iterator[bytes], out) -> None:
    """Copies whole lines until the parts end or turn out damaged."""
    held = []
    try:
        for part in parts:
            whole, end, rest = part.rpartition(b"\n")
            if end:
                out.write(b"".join([*held, whole, end]))
                held = []
            held.append(rest)
    except Damaged:
        pass


def headers(spark: SparkSession, folder: str, pattern: str, rescue: str | None = None) -> DataFrame:
    """(file_name, header, complete) of the folder's files whose names match.

    ``header`` lists the fields of the first line; it is empty for an empty
    file and null where damage hides it. Spark lists the files, tasks read them.
    Compressed files are tested to their end if a folder ``rescue`` is given;
    the whole lines before damage are copied there, under names that end in ``RESCUED``.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_test(path, rescue) for path in batch.column(1).to_pylist()]
            fields = [None if line is None else next(csv.reader([line.removeprefix("\ufeff").rstrip("\r")]), []) for line, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(fields, pa.list_(pa.string())), pa.array([c for _, c in found], pa.bool_())], ["file_name", "header", "complete"]
            )

    paths = [unquote(p) for p in spark.read.option("pathGlobFilter", pattern).text(folder).inputFiles()]
    names = spark.createDataFrame([(p.rpartition("/")[2], p) for p in paths], "file_name string, path string")
    return names.repartition(-(-len(paths) // FILES) or 1).mapInArrow(look, "file_name string, header array<string>, complete boolean")
