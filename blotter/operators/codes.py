"""Offence-code dimension and the incident lookup against it.

The code file is dirty: three-digit codes are often written unpadded (``110``
for ``0110``), fields carry spaces or tabs, codes repeat on later lines with
other values and some lines are short. The dimension keeps one row per
normalised code, taken whole from its last complete line.

The lookup is a left join on the exact code text. The dimension is small, so
Spark broadcasts it as long as it stays under ``spark.sql.autoBroadcastJoinThreshold``
and joins it by shuffle beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import normalise_code, trim_control

UNKNOWN_CATEGORY = "UNKNOWN"


def complete_lines(codes: DataFrame) -> DataFrame:
    """Lines with all four fields, trimmed, with the normalised code."""
    return codes.where(
        F.col("secondary_description").isNotNull() & F.col("index_code").isNotNull()
    ).select(
        "line_no",
        normalise_code("iucr").alias("code"),
        trim_control("primary_description").alias("primary_description"),
        trim_control("secondary_description").alias("secondary_description"),
        trim_control("index_code").alias("index_code"),
    )


def code_dimension(codes: DataFrame) -> DataFrame:
    """One row per code from its last complete line.

    Columns: code, primary_description, secondary_description, index_code,
    is_index (trimmed flag exactly ``I``), line_no (the winning line).
    """
    lines = complete_lines(codes)
    last = lines.groupBy("code").agg(F.max("line_no").alias("line_no"))
    return lines.join(last, ["code", "line_no"], "left_semi").select(
        "code",
        "primary_description",
        "secondary_description",
        "index_code",
        (F.col("index_code") == F.lit("I")).alias("is_index"),
        "line_no",
    )


def dimension_size(codes: DataFrame) -> DataFrame:
    """One row: codes kept, index codes, distinct categories, skipped short lines."""
    winners = code_dimension(codes).select(
        "line_no", F.lit(True).alias("_wins"), F.col("is_index").alias("_is_index"),
        F.col("primary_description").alias("_category"),
    )
    lines = codes.select(
        "line_no",
        (F.col("secondary_description").isNull() | F.col("index_code").isNull()).alias("_short"),
    ).join(winners, "line_no", "left")
    wins = F.coalesce(F.col("_wins"), F.lit(False))
    return lines.agg(
        F.count_if(wins).alias("codes"),
        F.count_if(wins & F.col("_is_index")).alias("index_codes"),
        F.count_distinct(F.when(wins, F.col("_category"))).alias("categories"),
        F.count_if("_short").alias("skipped_lines"),
    )


def naive_flag_audit(codes: DataFrame) -> DataFrame:
    """Codes whose index flag a comma-splitting reader would misread.

    When the detail holds a comma, a reader that splits the line on every
    comma takes the text after the detail's first comma as the flag. If the
    detail has no second comma, that text runs to the end of the quoted
    field and so includes its closing quote.
    """
    dim = code_dimension(codes).where(F.col("secondary_description").contains(","))
    parts = F.split(F.col("secondary_description"), ",")
    after_first = F.element_at(parts, 2)
    naive_field = F.when(F.size(parts) > 2, after_first).otherwise(F.concat(after_first, F.lit('"')))
    return dim.select(
        "code",
        "is_index",
        F.coalesce(trim_control(naive_field) == F.lit("I"), F.lit(False)).alias("naive_index"),
    )


def enrich(
    incidents: DataFrame,
    dimension: DataFrame,
    code_col: str = "iucr",
    pad_codes: bool = False,
) -> DataFrame:
    """Attach ``primary_description`` and ``is_index`` to every incident.

    The lookup matches the code text exactly; with ``pad_codes`` the incident's
    code is first normalised as the code table's codes are (and the output's
    code column holds the normalised text). A miss or a null code gives
    ``UNKNOWN`` and ``is_index`` false. Rows are neither lost nor repeated,
    because the dimension has one row per code.
    """
    dim = dimension.select(
        F.col("code").alias("_code"),
        F.col("primary_description").alias("_category"),
        F.col("is_index").alias("_is_index"),
    )
    src = incidents
    if pad_codes:
        src = src.withColumn(code_col, normalise_code(code_col))
    joined = src.join(dim, src[code_col] == dim["_code"], "left")
    return joined.withColumn(
        "primary_description", F.coalesce(F.col("_category"), F.lit(UNKNOWN_CATEGORY))
    ).withColumn("is_index", F.coalesce(F.col("_is_index"), F.lit(False))).drop(
        "_code", "_category", "_is_index"
    )
