"""Reader for the offence-code CSV file (code, category, detail, index flag).

Fields are parsed as CSV, so a quoted detail holding a comma stays one field.
Lines with fewer than four fields give nulls in the missing columns and are
skipped later by the code dimension. The file is read in parallel like any
CSV; ``line_no`` is an order key that rises through the file (split offset,
then position in the split), which is all "the last line wins" needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header of the code file, in file order.
CODE_FILE_HEADER = ("IUCR", "PRIMARY DESCRIPTION", "SECONDARY DESCRIPTION", "INDEX CODE")


def read_code_file(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The code file in the shape of the ``offence_codes`` table.

    A missing or unreadable file fails here, at the start of the job. Double
    quotes inside a quoted field are doubled; with ``multi_line`` such fields
    may hold line breaks.
    """
    schema = ", ".join(f"`{h}` string" for h in CODE_FILE_HEADER)
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    order = (F.col("_metadata.file_block_start") * F.lit(1 << 20)) + F.monotonically_increasing_id()
    return raw.select(
        order.alias("line_no"),
        F.col("`IUCR`").alias("iucr"),
        F.col("`PRIMARY DESCRIPTION`").alias("primary_description"),
        F.col("`SECONDARY DESCRIPTION`").alias("secondary_description"),
        F.col("`INDEX CODE`").alias("index_code"),
    )
