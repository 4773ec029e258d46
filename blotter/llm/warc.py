"""Web archives (WARC files, each record a gzip member) as a Spark data source.

``spark.read.format("warc")`` splits archives into byte ranges, however large a
file is. A task searches its range for the first bytes of a gzip member, takes
a find for a record only if it decodes to a WARC header, and reads on from
record to record. It owns those that start in its range, wherever they end.

``df.write.format("warc")`` writes one archive per task. A row that refers to
another record becomes a revisit, which holds no payload but its digest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.session import Stages
from blotter.sources.files import open_path

MAGIC, HEADER = b"\x1f\x8b\x08", b"WARC/"
#: Bytes of a range, bytes read from a file at a time, and bytes unpacked at a time.
SPLIT, CHUNK, STEP = 64 << 20, 1 << 20, 1 << 14
#: Records passed on at a time.
BATCH = 500
FIELDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, complete boolean, payload binary"
)
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(record_id: str | None, uri: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """One record as a gzip member; a null payload is empty, a record without id gets one from its content."""
    digest = hashlib.sha1(payload).digest()
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id or uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {digest.hex()}').urn}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "Content-Type": "application/http;msgtype=response",
    }
    if uri:
        head["WARC-Target-URI"] = quote(uri, safe=":/?#[]@!$&'()*+,;=%~")
    if refers_to:
        head |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _REVISIT}
    body = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload) + (b"" if refers_to else payload)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    content = f"WARC/1.1\r\n{lines}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"
    for strategy in (zlib.Z_DEFAULT_STRATEGY, zlib.Z_HUFFMAN_ONLY, zlib.Z_FIXED):
        pack = zlib.compressobj(6, zlib.DEFLATED, 31, 8, strategy)
        member = pack.compress(content) + pack.flush()
        if not _looks_nested(member):
            break
    return member


def _looks_nested(member: bytes) -> bool:
    """Whether a record seems to start inside a member, as where an archive is stored in it unpacked."""
    at = member.find(MAGIC, 1)
    while at >= 0:
        try:
            if zlib.decompressobj(31).decompress(member[at:], len(HEADER)) == HEADER:
                return True
        except zlib.error:
            pass
        at = member.find(MAGIC, at + 1)
    return False


def _before_damage(member: bytes) -> bytes:
    """What a damaged member holds before the damage."""
    unzip, parts = zlib.decompressobj(31), []
    try:
        for at in range(0, len(member), 64):
            parts.append(unzip.decompress(member[at : at + 64]))
    except zlib.error:
        pass
    return b"".join(parts)


class _Window:
    """A file's bytes from a moving place on."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data, self.at = file, start, b"", 0
        file.seek(start)

    @property
    def place(self) -> int:
        return self.start + self.at

    def more(self) -> bool:
        chunk = self.file.read(CHUNK)
        self.start, self.data, self.at = self.place, self.data[self.at :] + chunk, 0
        return bool(chunk)

    def find(self) -> bool:
        """Moves on to the next bytes that may start a member."""
        while True:
            at = self.data.find(MAGIC, self.at)
            if at >= 0:
                self.at = at
                return True
            self.at = max(self.at, len(self.data) - len(MAGIC) + 1)
            if not self.more():
                return False

    def unpack(self) -> tuple[bytes, bool]:
        """(content, complete) of the member here, and moves behind it; content is empty if it is no record.

        After a record that is damaged or cut off it moves by one byte, so that the search goes on.
        """
        unzip, parts, done, size = zlib.decompressobj(31), [], 0, 0
        while not unzip.eof:
            if self.at + done == len(self.data) and not self.more():
                break
            piece = self.data[self.at + done : self.at + done + STEP]
            try:
                parts.append(unzip.decompress(piece))
            except zlib.error:
                parts = [_before_damage(self.data[self.at : self.at + done + STEP])]
                break
            done += len(piece)
            size += len(parts[-1])
            if size >= len(HEADER) and len(parts) > 1 and not parts[0]:
                parts = [b"".join(parts)]
            if parts[0] and not HEADER.startswith(parts[0][: len(HEADER)]):
                break
        content = b"".join(parts)
        right = content.startswith(HEADER)
        self.at += done - len(unzip.unused_data) if unzip.eof and right else 1
        return (content if right else b""), unzip.eof


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse(content: bytes, complete: bool) -> Iterator[dict]:
    """The records in a member's content; of a damaged one what its header says."""
    at = 0
    while content.startswith(HEADER, at):
        lines, end, _ = content[at:].partition(b"\r\n\r\n") if at else content.partition(b"\r\n\r\n")
        head = _fields(lines)
        start = at + len(lines) + len(end)
        length = head.get("content-length", "")
        at = start + (int(length) if length.isdigit() else 0)
        body = content[start:at]
        whole = complete and bool(end) and length.isdigit() and len(body) == int(length)
        http = {}
        if head.get("content-type", "").startswith("application/http"):
            lines, _, body = body.partition(b"\r\n\r\n")
            http = _fields(lines)
        kind = head.get("warc-type")
        size, digest = len(body), hashlib.sha1(body).hexdigest()
        if kind == "revisit" or not whole:
            told = http.get("content-length", "")
            size = int(told) if told.isdigit() else None
            method, _, digest = head.get("warc-payload-digest", "").partition(":")
            digest = _hex(digest) if method == "sha1" else None
        yield {
            "record_id": head.get("warc-record-id", "").strip("<>") or None, "record_type": kind,
            "target_uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest, "payload_bytes": size, "complete": whole, "payload": body if whole and kind != "revisit" else None,
        }
        at += 4  # the empty lines behind a record


def _hex(digest: str) -> str | None:
    """A SHA-1 digest, written in base 32 or 16, in base 16."""
    try:
        return digest.lower() if len(digest) == 40 and bytes.fromhex(digest) else base64.b32decode(digest).hex()
    except ValueError:
        return None


def records(file, start: int, end: int) -> Iterator[dict]:
    """The records whose gzip members start in the range of a file opened for reading."""
    window = _Window(file, start)
    while window.find() and window.place < end:
        content, complete = window.unpack()
        if content:
            yield from parse(content, complete)


@dataclass
class Range(InputPartition):
    path: str
    start: int
    end: int


class _Reader(DataSourceReader):
    def __init__(self, path: str, split: int, schema: StructType):
        self.path, self.split, self.schema = path, split, schema

    def partitions(self) -> list[Range]:
        system, path = open_path(self.path)
        found = system.get_file_info(fs.FileSelector(path, recursive=True)) if system.get_file_info(path).type == fs.FileType.Directory else [system.get_file_info(path)]
        files = sorted((f.path, f.size) for f in found if f.type == fs.FileType.File and f.path.endswith(".warc.gz"))
        scheme = self.path.partition(":")[0] + "://" if ":" in self.path and not isinstance(system, fs.LocalFileSystem) else ""
        ranges = [Range(scheme + name, at, min(at + self.split, size)) for name, size in files for at in range(0, size, self.split)]
        return ranges or [Range("", 0, 0)]

    def read(self, part: Range) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        if not part.path:
            return
        system, path = open_path(part.path)
        with system.open_input_file(path) as file:
            rows = []
            for row in records(file, part.start, part.end):
                rows.append({name: row[name] for name in schema.names})
                if len(rows) == BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        """Writes the task's archive under a name of this attempt and then gives it the task's name."""
        system, folder = open_path(self.path)
        system.create_dir(folder)
        final = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        made = f"{final}.{uuid.uuid4().hex}"
        with system.open_output_stream(made, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in ("record_id", "target_uri", "refers_to", "payload"))):
                    out.write(record(*row[:3], row[3] or b"", self.date))
        system.move(made, final)
        return WriterCommitMessage()


class WarcSource(DataSource):
    """Reads the columns ``FIELDS``, or those of them that a schema names, and writes record_id, target_uri, refers_to and payload.

    Options: ``splitSize`` in bytes for reading, ``date`` of the records for writing.
    A damaged record keeps what its header says, without payload, and is not ``complete``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return FIELDS

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], int(self.options.get("splitSize", SPLIT)), schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


def write_pages(pages: DataFrame, folder: str, least: int, stages: Stages) -> None:
    """Archives ``pages`` (page_id, url, html), storing equal payloads of ``least`` bytes or more once.

    The page with the largest id holds such a payload, the others revisit it.
    Rows that repeat a page with its id are all stored whole. A null html is an empty payload; a page
    without id is archived under an id made of its content.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    key = F.when(F.octet_length("payload") >= least, F.sha2("payload", 256))
    copies = rows.select("page_id", key.alias("key")).where("key is not null").groupBy("key").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    # Written first, so that Spark knows its size and moves pages only if it must.
    copies = stages.save(copies.where("n > 1 and holder is not null").select("key", "holder"))
    urn = lambda number: F.concat(F.lit("urn:page:"), number.cast("string"))
    held = F.when(F.coalesce(F.col("page_id") < F.col("holder"), F.lit(True)), urn(F.col("holder")))
    linked = rows.withColumn("key", key).join(copies, "key", "left")
    rows.sparkSession.dataSource.register(WarcSource)
    linked.select(urn(F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"), held.alias("refers_to"), "payload").write.format("warc").mode("append").save(folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of the archives that :func:`write_pages` wrote."""
    spark.dataSource.register(WarcSource)
    number = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1)
    page = lambda name: F.when(number(name) != "", number(name).cast("long")).alias
    found = spark.read.format("warc").schema("record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long").load(folder)
    return found.select(page("record_id")("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to")("refers_to"))
