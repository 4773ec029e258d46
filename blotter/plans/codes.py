"""Jobs on the offence-code table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import codes
from blotter.plans.common import start
from blotter.sources import tables

# Oracle SQL (DuckDB) for the code dimension over the offence_codes table.
CODE_DIMENSION_SQL = r"""
WITH kept AS (
  SELECT line_no,
         regexp_replace(iucr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_code,
         regexp_replace(primary_description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS primary_description,
         regexp_replace(secondary_description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS secondary_description,
         regexp_replace(index_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS index_code
  FROM offence_codes
  WHERE secondary_description IS NOT NULL AND index_code IS NOT NULL
), coded AS (
  SELECT *,
         CASE WHEN regexp_full_match(t_code, '[0-9]+')
              THEN CASE WHEN length(ltrim(t_code, '0')) >= 4 THEN ltrim(t_code, '0')
                        ELSE lpad(CASE WHEN ltrim(t_code, '0') = '' THEN '0' ELSE ltrim(t_code, '0') END, 4, '0') END
              ELSE t_code END AS code
  FROM kept
)
SELECT code, primary_description, secondary_description, index_code,
       index_code = 'I' AS is_index, line_no
FROM coded
QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1
"""

CODE_DIMENSION_SIZE_SQL = (
    "WITH dim AS (" + CODE_DIMENSION_SQL + ")\n"
    "SELECT (SELECT count(*) FROM dim) AS codes,\n"
    "       (SELECT count(*) FROM dim WHERE is_index) AS index_codes,\n"
    "       (SELECT count(DISTINCT primary_description) FROM dim) AS categories,\n"
    "       (SELECT count(*) FROM offence_codes WHERE secondary_description IS NULL OR index_code IS NULL) AS skipped_lines\n"
)


CODE_FLAG_QUOTE_AUDIT_SQL = (
    "WITH dim AS (" + CODE_DIMENSION_SQL + "),\n"
    "p AS (SELECT code, is_index, string_split(secondary_description, ',') AS parts FROM dim\n"
    "      WHERE contains(secondary_description, ','))\n"
    "SELECT code, is_index, coalesce(regexp_replace(CASE WHEN len(parts) > 2 THEN parts[2] ELSE parts[2] || '\"' END,\n"
    "  '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = 'I', false) AS naive_index FROM p"
)


def code_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per padded code with category, detail, flag and winning line."""
    start(spark)
    return codes.code_dimension(tables.offence_codes(spark, data_dir))


def code_dimension_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes kept, index codes, categories and skipped short lines: what the
    analysis job reports when it loads the table."""
    start(spark)
    return codes.dimension_size(tables.offence_codes(spark, data_dir))


def code_flag_quote_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes whose index flag a comma-splitting reader would lose."""
    start(spark)
    return codes.naive_flag_audit(tables.offence_codes(spark, data_dir))
