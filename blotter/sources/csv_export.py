"""Reader for a folder of incident CSV export files.

The export writes headered ``part-*`` files into one folder. Only files whose
name starts with ``part-`` and does not contain ``iucr`` in any case are
incident files; the code table may sit beside them as ``part-IUCR.csv`` and
marker files such as ``_SUCCESS`` or ``.part-00000.csv.crc`` are ignored.

Every field is read as text so that validation, not the reader, decides what a
malformed row is. Columns are bound by the header's names: ``enforceSchema`` is
off, so a file whose header names other columns fails instead of being read by
position. :func:`read_mixed_export` reads a folder whose files order columns
differently. A missing folder fails at the start; a folder without incident files
gives an empty DataFrame.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import HadoopFS, new_workspace, stage
from blotter.sources.files import RESCUED, headers
from blotter.sources.tables import RAW_ROW_FIELDS

# Header names of the export files, in file order, and the column each binds to.
EXPORT_HEADER = (
    "ID", "Date", "IUCR", "Arrest", "Domestic", "District", "ComArea", "Latitude", "Longitude",
)
EXPORT_SCHEMA = ", ".join(f"`{h}` string" for h in EXPORT_HEADER)


def eligible_file(file_name) -> F.Column:
    """True for incident part files: ``part-*`` without ``iucr`` in any case."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return col.startswith("part-") & ~F.lower(col).contains("iucr")


def read_export_folder(
    spark: SparkSession,
    folder: str,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Incident rows of the folder's part files, as text.

    Columns: ``file_name``, ``id`` ... ``longitude`` and, in batch, ``seq``:
    an id that is unique and rises with the line inside a file split (Spark
    assigns it per split, so it orders lines within a file, not across files).

    Double quotes inside a quoted field are doubled; a backslash is a character
    like others. Quoted fields may hold line breaks with ``multi_line``, for
    which a file is no longer split among tasks.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.schema(EXPORT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("pathGlobFilter", "part-*")
    )
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    raw = reader.csv(folder)
    rows = raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        *[F.col(f"`{h}`").alias(n) for h, n in zip(EXPORT_HEADER, RAW_ROW_FIELDS)],
    ).where(eligible_file("file_name"))
    if not stream:
        rows = rows.withColumn("seq", F.monotonically_increasing_id())
    return rows


def read_mixed_export(
    spark: SparkSession, folder: str, skip_damaged: bool = False, number: str | None = None, multi_line: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Incident rows of part files that each have their own header, and the files.

    A field that a file's header lacks is null; ``has_district`` tells whether
    it names the district. ``seq`` is the column ``number`` if given, else as in
    :func:`read_export_folder`.

    The second table has ``file_name``, ``readable`` (its first line is) and
    ``complete``. A damaged file stops the run unless ``skip_damaged`` is set;
    then the rows before the damage are read. Tasks look for it, which unpacks
    compressed files once more.
    """
    rescue = None
    if skip_damaged:
        rescue = new_workspace(spark, "rescued")
        HadoopFS(spark, rescue).mkdirs(rescue)
    found = stage(headers(spark, folder, "part-*", rescue).where(eligible_file("file_name")), "export-files")
    width, hidden = found.agg(F.max(F.size("header")), F.min(F.when(F.col("header").isNull(), F.col("file_name")))).first()
    if hidden is not None and not skip_damaged:
        raise ValueError(f"the header of {hidden} can't be read")
    reader = spark.read.schema(", ".join(f"c{i} string" for i in range(max(width or 0, 1))))
    reader = reader.options(header=True, escape='"', multiLine=multi_line, ignoreCorruptFiles=skip_damaged, pathGlobFilter="part-*")
    wanted = (*EXPORT_HEADER, number) if number else EXPORT_HEADER
    places = found.where(F.size("header") > 0).select(
        "file_name",
        F.array(*[F.array_position("header", h).cast("int") - 1 for h in wanted]).alias("_at"),
        F.array_contains("header", "District").alias("has_district"), "complete",
    )

    def lines_of(where: str, complete: bool) -> DataFrame:
        raw, name = reader.csv(where), F.col("_metadata.file_name")
        name = name if complete else F.regexp_replace(name, re.escape(RESCUED) + "$", "")
        return raw.select(name.alias("file_name"), F.array(*raw.columns).alias("_fields"), F.lit(complete).alias("complete"))

    # Spark's reader loses some rows before damage, so those come from the copies.
    lines = lines_of(folder, True).union(lines_of(rescue, False)) if rescue else lines_of(folder, True)
    if not number:
        lines = lines.withColumn("seq", F.monotonically_increasing_id())
    field = lambda i: F.get("_fields", F.get("_at", F.lit(i)))
    rows = lines.join(places, ["file_name", "complete"]).select(
        "file_name", *[field(i).alias(n) for i, n in enumerate(RAW_ROW_FIELDS)], "has_district",
        field(len(EXPORT_HEADER)).cast("bigint").alias("seq") if number else "seq",
    )
    return rows, found.select("file_name", F.col("header").isNotNull().alias("readable"), "complete")
