"""Jobs on the CSV export: scan, validation, publishing and ingest counts.

The export arrives as rows of its part files with every field as text
(``incident_rows``); :mod:`blotter.sources.csv_export` reads the same shape
straight from a folder of CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numbers import success_rate
from blotter.functions.text import decimal_value
from blotter.functions.time import month_label, parse_event_time
from blotter.operators import audits, codes, publish, validate
from blotter.operators.decode import INCIDENT_FIELDS, json_lines
from blotter.plans.common import start
from blotter.session import join, new_workspace, stage
from blotter.sources import tables, topics
from blotter.sources.code_file import read_code_file
from blotter.sources.csv_export import read_mixed_export
from blotter.sources.tables import RAW_ROW_FIELDS

# Oracle SQL (DuckDB): classification of export rows.
_TRIM = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_NUM = r"regexp_full_match(" + _TRIM + r", '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')"
_BOOL = "{c} IN ('true','True','TRUE','false','False','FALSE')"
CLASSIFIED_ROWS_SQL = f"""
WITH e AS (
  SELECT * FROM incident_rows
  WHERE starts_with(file_name, 'part-') AND NOT contains(lower(file_name), 'iucr')
), t AS (
  SELECT *,
    CASE WHEN {_NUM.format(c='latitude')} THEN TRY_CAST({_TRIM.format(c='latitude')} AS DOUBLE) END AS lat,
    CASE WHEN {_NUM.format(c='longitude')} THEN TRY_CAST({_TRIM.format(c='longitude')} AS DOUBLE) END AS lon,
    (arrest IS NOT NULL AND NOT ({_BOOL.format(c='arrest')}))
      OR (domestic IS NOT NULL AND NOT ({_BOOL.format(c='domestic')}))
      OR (latitude IS NOT NULL AND NOT {_NUM.format(c='latitude')})
      OR (longitude IS NOT NULL AND NOT {_NUM.format(c='longitude')}) AS malformed
  FROM e
)
SELECT *,
  CASE WHEN malformed THEN 'malformed'
       WHEN id IS NULL OR {_TRIM.format(c='id')} = '' OR date IS NULL OR {_TRIM.format(c='date')} = ''
         OR (lat IS NOT NULL AND (isnan(lat) OR lat < -90 OR lat > 90))
         OR (lon IS NOT NULL AND (isnan(lon) OR lon < -180 OR lon > 180)) THEN 'invalid'
       ELSE 'accepted' END AS status
FROM t
"""

INGEST_STATS_BY_FILE_SQL = (
    "WITH c AS (" + CLASSIFIED_ROWS_SQL + ")\n"
    "SELECT file_name, count(*) FILTER (WHERE status = 'accepted') AS sent,\n"
    "       count(*) FILTER (WHERE status <> 'accepted') AS skipped FROM c GROUP BY file_name"
)
INGEST_SUMMARY_SQL = (
    "WITH s AS (" + INGEST_STATS_BY_FILE_SQL + ")\n"
    "SELECT count(*) AS files, coalesce(sum(sent), 0)::BIGINT AS sent, coalesce(sum(skipped), 0)::BIGINT AS skipped,\n"
    "  CASE WHEN coalesce(sum(sent + skipped), 0) > 0\n"
    "       THEN round(sum(sent)::DECIMAL(38,6) * 100 / sum(sent + skipped), 2)::DECIMAL(5,2) END AS success_rate FROM s"
)
VALIDATE_INCIDENTS_SQL = (
    "WITH c AS (" + CLASSIFIED_ROWS_SQL + ")\nSELECT seq, file_name, line_no, status FROM c"
)
CSV_PART_SCAN_SQL = """
SELECT * FROM incident_rows
WHERE starts_with(file_name, 'part-') AND NOT contains(lower(file_name), 'iucr')
"""
EVENT_TIME_SQL = r"""
SELECT seq, date,
  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
       THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time,
  strftime(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
       THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S.%gZ') END, '%Y-%m') AS year_month
FROM incident_rows
WHERE starts_with(file_name, 'part-') AND NOT contains(lower(file_name), 'iucr')
"""
DUPLICATE_INCIDENT_IDS_SQL = (
    "WITH c AS (" + CLASSIFIED_ROWS_SQL + "), a AS (SELECT * FROM c WHERE status = 'accepted')\n"
    "SELECT id, count(*) AS rows,\n"
    "  count(DISTINCT (date, iucr, arrest, domestic, district, com_area, latitude, longitude)) AS variants,\n"
    "  min(seq) AS first_seq, max(seq) AS last_seq FROM a GROUP BY id HAVING count(*) > 1"
)

REJECTED_INCIDENTS_SQL = (
    "WITH c AS (" + CLASSIFIED_ROWS_SQL + ")\n"
    "SELECT seq, file_name, line_no, id, date, iucr, arrest, domestic, district, com_area, latitude, longitude, status\n"
    "FROM c WHERE status <> 'accepted'"
)
_FIELDS = dict(zip(RAW_ROW_FIELDS, INCIDENT_FIELDS))
INCIDENT_JSON_FILE_INGEST_SQL = (
    "WITH o AS (SELECT seq, CASE WHEN json_valid(msg_value) THEN CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value END END AS line\n"
    "  FROM incident_messages WHERE msg_value IS NOT NULL),\n"
    "json_rows AS (SELECT seq, 'part-' AS file_name, 1 AS line_no,\n  "
    + ", ".join(f"nullif(json_extract_string(line, '$.{f}'), '') AS {c}" for c, f in _FIELDS.items())
    + ",\n  line IS NOT NULL AND len(list_filter(json_keys(line), lambda k: NOT list_contains("
    + str(list(_FIELDS.values())) + ", k))) = 0\n"
    + "".join(f"  AND coalesce(json_type(line, '$.{f}'), 'NULL') NOT IN ('OBJECT', 'ARRAY')\n" for f in _FIELDS.values())
    + "  AS whole FROM o),\nc AS (" + CLASSIFIED_ROWS_SQL.replace("incident_rows", "json_rows") + ")\n"
    "SELECT seq, coalesce(whole, false) AND status = 'accepted' AS sent FROM c"
)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.incident_rows(spark, data_dir)


def csv_part_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of eligible part files as stored, in arrival order."""
    start(spark)
    return validate.eligible_rows(_rows(spark, data_dir))


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible row's date parsed into an event time and month label."""
    start(spark)
    rows = validate.eligible_rows(_rows(spark, data_dir))
    ts = parse_event_time("date")
    return rows.select("seq", "date", ts.alias("event_time"), month_label(ts).alias("year_month"))


def validate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status (accepted, malformed, invalid) and reason of every eligible row."""
    start(spark)
    return validate.classify(_rows(spark, data_dir)).select(
        "seq", "file_name", "line_no", "status", "reason"
    )


def rejected_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes malformed and invalid rows with their raw text to a quarantine
    table, for inspection, and returns it."""
    start(spark)
    return stage(validate.rejected(_rows(spark, data_dir)), "row-quarantine")


def publish_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages (key and JSON value) of the accepted rows."""
    start(spark)
    return publish.to_messages(validate.accepted(_rows(spark, data_dir)))


def ingest_stats_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return publish.stats_by_file(validate.classify(_rows(spark, data_dir)))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return publish.summary(publish.stats_by_file(validate.classify(_rows(spark, data_dir))))


def duplicate_incident_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on more than one accepted row, with their variants."""
    start(spark)
    return audits.duplicate_ids(validate.accepted(_rows(spark, data_dir)))


def run_file_ingest(rows: DataFrame, out_dir: str, topic_kwargs: dict | None = None) -> dict:
    """The ingest job: validate, publish accepted rows, write the counts.

    Writes ``<out>/topic`` (messages; or Kafka when ``topic_kwargs`` names a
    broker), ``<out>/quarantine`` (skipped rows, raw), ``<out>/stats_by_file``
    and ``<out>/summary``. Classification runs once: it is written to a
    staging table first, and every output is derived from that table.
    """
    classified = validate.classify(rows)
    staged = join(out_dir, "classified")
    classified.write.parquet(staged)
    spark = rows.sparkSession
    classified = spark.read.parquet(staged)
    messages = publish.to_messages(classified.where(F.col("status") == validate.ACCEPTED))
    topics.write_topic(messages, **(topic_kwargs or {"folder": join(out_dir, "topic")}))
    classified.where(F.col("status") != validate.ACCEPTED).drop("reason").write.parquet(
        join(out_dir, "quarantine")
    )
    stats = publish.stats_by_file(classified)
    stats.write.parquet(join(out_dir, "stats_by_file"))
    stats = spark.read.parquet(join(out_dir, "stats_by_file"))
    publish.summary(stats).write.parquet(join(out_dir, "summary"))
    return {name: join(out_dir, name) for name in ("topic", "quarantine", "stats_by_file", "summary")}


def run_folder_ingest(
    spark: SparkSession, folder: str, out_dir: str, skip_damaged: bool = False, number: str | None = None,
) -> dict:
    """The ingest job on a folder whose files each have their own header.

    Writes what :func:`run_file_ingest` does, and ``<out>/files``: each file
    with whether its header could be read, whether it is complete, and its
    rows sent and skipped. With ``skip_damaged`` the rows before the damage
    in a file are ingested too.
    """
    rows, files = read_mixed_export(spark, folder, skip_damaged, number)
    paths = run_file_ingest(rows, out_dir)
    stats = spark.read.parquet(paths["stats_by_file"])
    paths["files"] = join(out_dir, "files")
    files.join(stats, "file_name", "left").fillna(0, ["sent", "skipped"]).write.parquet(paths["files"])
    return paths


def incidents_with_details(spark: SparkSession, folder: str, code_file: str, number: str | None = None) -> DataFrame:
    """Accepted incidents of an export folder with the details of their offence codes.

    Both kinds of file may hold commas, double quotes, backslashes and line
    breaks in quoted fields. Codes match exactly; without a match the category
    is ``UNKNOWN``, the detail null and the index flag false.
    """
    rows = validate.accepted(read_mixed_export(spark, folder, number=number, multi_line=True)[0])
    dimension = codes.code_dimension(read_code_file(spark, code_file, multi_line=True))
    details = dimension.select(F.col("code").alias("iucr"), "primary_description", "secondary_description", "is_index")
    unmatched = F.col("is_index").isNull()
    return rows.join(details, "iucr", "left").select(
        "seq", F.coalesce("com_area", F.lit("")).alias("com_area"),
        decimal_value("latitude").alias("latitude"), decimal_value("longitude").alias("longitude"),
        F.when(unmatched, codes.UNKNOWN_CATEGORY).otherwise(F.col("primary_description")).alias("primary_description"),
        "secondary_description", F.coalesce("is_index", F.lit(False)).alias("is_index"),
    )


def incident_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job over the export and return the published messages."""
    start(spark)
    out = new_workspace(spark, "file-ingest")
    paths = run_file_ingest(_rows(spark, data_dir), out)
    return spark.read.parquet(paths["topic"])


def republish_lost(rows: DataFrame, topic: DataFrame, out_dir: str, topic_kwargs: dict | None = None) -> dict:
    """Compares a topic with what the export ``rows`` should have put there, and sends lost messages again.

    Writes ``<out>/audit`` (see :func:`audits.delivery_audit`) and
    ``<out>/resent`` (messages; or Kafka when ``topic_kwargs`` names a broker).
    """
    paths = {name: join(out_dir, name) for name in ("audit", "resent")}
    audits.delivery_audit(publish.to_messages(validate.accepted(rows)), topic).write.parquet(paths["audit"])
    lost = audits.lost_messages(rows.sparkSession.read.parquet(paths["audit"]))
    topics.write_topic(lost, **(topic_kwargs or {"folder": paths["resent"]}))
    return paths


def run_json_ingest(lines: DataFrame, out_dir: str) -> dict:
    """Ingest JSON lines (``seq``, ``msg_value``) by the rules of export rows.

    Writes ``<out>/lines`` (fields, and whether each line was sent),
    ``<out>/topic`` (messages) and ``<out>/summary`` (sent, skipped, rate).
    """
    spark = lines.sparkSession
    paths = {name: join(out_dir, name) for name in ("lines", "topic", "summary")}
    judged = validate.judge(json_lines(lines))
    judged.withColumn("sent", F.col("whole") & (F.col("status") == validate.ACCEPTED)).write.parquet(paths["lines"])
    judged = spark.read.parquet(paths["lines"])
    topics.write_topic(publish.to_messages(judged.where("sent")), folder=paths["topic"])
    totals = judged.agg(F.count_if("sent").alias("sent"), F.count_if(~F.col("sent")).alias("skipped"))
    rate = success_rate(F.col("sent"), F.col("sent") + F.col("skipped"))
    totals.withColumn("success_rate", rate).write.parquet(paths["summary"])
    return paths


def incident_json_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON lines of incident files; which were sent and which skipped."""
    start(spark)
    lines = tables.incident_messages(spark, data_dir, ["seq", "msg_value"]).where(
        F.col("msg_value").isNotNull()
    )
    paths = run_json_ingest(lines, new_workspace(spark, "json-ingest"))
    return spark.read.parquet(paths["lines"]).select("seq", "sent")
