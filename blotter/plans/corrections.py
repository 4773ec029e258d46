"""Jobs that count each incident of the export once, in its latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import codes, counts, incidents, validate
from blotter.plans.codes import CODE_DIMENSION_SQL
from blotter.plans.common import dimension, start
from blotter.plans.ingest import CLASSIFIED_ROWS_SQL
from blotter.session import join, new_workspace
from blotter.sources import tables

MEASURES = ("total_crimes", "arrest_count", "domestic_count", "fbi_index_count")

# Oracle SQL (DuckDB): accepted rows as incidents, and whether each is its id's latest.
_INCIDENTS_SQL = (
    "SELECT id, seq,\n"
    "  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z')\n"
    "       THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time,\n"
    "  coalesce(iucr, '') AS iucr, coalesce(arrest IN ('true','True','TRUE'), false) AS arrest,\n"
    "  coalesce(domestic IN ('true','True','TRUE'), false) AS domestic, coalesce(district, '') AS district,\n"
    "  coalesce(com_area, '') AS com_area, lat AS latitude, lon AS longitude,\n"
    "  row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1 AS current\n"
    "FROM (" + CLASSIFIED_ROWS_SQL + ") WHERE status = 'accepted'"
)
CURRENT_INCIDENT_TABLE_SQL = "SELECT * EXCLUDE (current) FROM (" + _INCIDENTS_SQL + ") WHERE current"
RESTATED_MONTHLY_COUNTS_SQL = (
    "WITH i AS (" + _INCIDENTS_SQL + "), dim AS (" + CODE_DIMENSION_SQL + ")\n"
    "SELECT strftime(event_time, '%Y-%m') AS year_month, coalesce(dim.primary_description, 'UNKNOWN') AS primary_description, district,\n"
    + ",\n".join(
        f"  count(*) FILTER (WHERE {which}{test}) AS {name}_{measure}"
        for name, which in (("published", "true"), ("restated", "current"))
        for measure, test in zip(MEASURES, ("", " AND arrest", " AND domestic", " AND coalesce(dim.is_index, false)"))
    )
    + "\nFROM i LEFT JOIN dim ON i.iucr = dim.code WHERE event_time IS NOT NULL GROUP BY ALL\n"
    "HAVING count(*) <> count(*) FILTER (WHERE current)"
)


def current_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of current incidents after merging the export's files."""
    start(spark)
    rows = validate.accepted(tables.incident_rows(spark, data_dir))
    return incidents.merge_current(spark, rows, join(new_workspace(spark, "current-incidents"), "incidents")).read()


def restated_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts that change once corrected incidents count only once:
    as published from all rows, and as restated from current rows."""
    start(spark)
    rows = incidents.typed(validate.accepted(tables.incident_rows(spark, data_dir)))
    keys = ("year_month", "primary_description", "district")

    def monthly(of: DataFrame, name: str) -> DataFrame:
        dated = of.where(F.col("event_time").isNotNull())
        found = counts.monthly_category_counts(codes.enrich(dated, dimension(spark, data_dir)))
        return found.select(*keys, *[F.col(m).alias(f"{name}_{m}") for m in MEASURES])

    both = monthly(rows, "published").join(monthly(incidents.latest(rows), "restated"), list(keys), "left")
    return both.fillna(0, [f"restated_{m}" for m in MEASURES]).where("published_total_crimes <> restated_total_crimes")
