"""Streaming jobs: the analysis service, its result streams, stream decode and
stream ingest.

Every job takes a streaming DataFrame (from :func:`blotter.sources.topics.read_topic`
or :func:`blotter.sources.csv_export.read_export_folder`) and a workspace
folder, which holds its checkpoints, changelogs and topics. Running a job
again with the same workspace resumes it where it stopped; a new workspace
reprocesses from the start with empty state.

Jobs process what is there and stop, which is how backfills and scheduled runs
use them. :func:`incident_app` can also run as a service: with ``every``, both
of its streams go on at that interval until they are stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.numbers import success_rate
from blotter.operators import codes, counts, decode, envelope, publish, serving, validate
from blotter.operators.serving import Changelog
from blotter.session import join, use_utc
from blotter.sources.tables import RAW_ROW_FIELDS
from blotter.streaming import queries
from blotter.streaming.sinks import (
    changelog_sink, finish, latest_per_group, run_until_done, start_query, start_table, topic_rows,
)

COUNT_KEYS = ("window_start", "primary_description", "district")
SHARE_KEYS = ("window_start", "district")
MONTH_KEYS = ("year_month", "primary_description", "district")
ALERT_KEYS = ("window_start", "district")

COUNT_SCHEMA = (
    "window_start timestamp, window_end timestamp, year_month string, primary_description string, "
    "district string, total_crimes bigint, arrest_count bigint, domestic_count bigint, fbi_index_count bigint"
)
ALERT_SCHEMA = (
    "window_start string, window_end string, district string, fbi_index_crimes bigint, "
    "total_crimes bigint, fbi_percentage double"
)
SHARE_SCHEMA = (
    "window_start timestamp, window_end timestamp, district string, fbi_index_crimes bigint, "
    "total_crimes bigint, fbi_percentage double"
)
MONTH_SCHEMA = (
    "id string, year_month string, primary_description string, district string, total_crimes bigint, "
    "arrest_count bigint, domestic_count bigint, fbi_index_count bigint"
)
TOPIC_SCHEMA = "seq decimal(38,0), msg_key string, msg_value string, broker_time timestamp"
CLASSIFIED_SCHEMA = (
    "seq bigint, id string, event_time timestamp, iucr string, arrest boolean, domestic boolean, district string, "
    "com_area string, latitude double, longitude double, reason string, msg_key string, msg_value string, status string"
)
INGESTED_SCHEMA = (
    "seq bigint, file_name string, " + ", ".join(f"{c} string" for c in RAW_ROW_FIELDS)
    + ", reason string, msg_key string, msg_value string, status string"
)
# Key-hash buckets of serving tables that streams upsert every micro-batch:
# a batch rewrites only the buckets of the keys it changes.
SERVING_BUCKETS = 16


@dataclass
class StreamOutput:
    """Where a result stream wrote, and how to read its current result."""

    spark: SparkSession
    path: str
    schema: str
    keys: tuple
    mode: str
    query: StreamingQuery | None = None

    def changes(self) -> DataFrame:
        return Changelog(self.spark, self.path).read(self.schema)

    def result(self) -> DataFrame:
        """Early mode: the last update of every group. Final mode: the
        emitted rows, each group once."""
        rows = self.changes()
        order = [part.strip().split(" ")[0] for part in self.schema.split(",")]
        if self.mode == queries.EARLY:
            return latest_per_group(rows, self.keys).select(*order)
        return rows.select(*order)


def _topic_writer(topic: Changelog, wrap):
    """Publishes a batch's updates in the order of their windows, so that a
    key's last message is that of its latest window."""
    def after(rows: DataFrame, batch_id: int) -> None:
        topic.append(topic_rows(wrap(rows.orderBy("window_start")), batch_id), batch_id)

    return after


def category_count_stream(enriched: DataFrame, workspace: str, *args, **options) -> StreamOutput:
    """Runs :func:`start_category_counts` over what is there."""
    out = start_category_counts(enriched, workspace, *args, **options)
    finish(out.query)
    return out


def start_category_counts(
    enriched: DataFrame, workspace: str, mode: str = queries.EARLY, days: int = counts.COUNT_DAYS,
    name: str = "category_counts", every: str | None = None,
) -> StreamOutput:
    """30-day category counts. Writes the result changelog and the count
    topic (enveloped updates keyed ``yearMonth_category_district``)."""
    spark = enriched.sparkSession
    log = Changelog(spark, join(workspace, name))
    topic = Changelog(spark, join(workspace, f"{name}_topic"))
    query = start_query(
        queries.category_counts(enriched, days),
        checkpoint=join(workspace, "_checkpoints", name),
        output_mode=queries.output_mode(mode),
        sink=changelog_sink(log, _topic_writer(topic, envelope.wrap_counts)),
        every=every,
    )
    return StreamOutput(spark, log.path, COUNT_SCHEMA, COUNT_KEYS, mode, query)


def district_alert_stream(enriched: DataFrame, workspace: str, *args, **options) -> StreamOutput:
    """Runs :func:`start_district_alerts` over what is there."""
    out = start_district_alerts(enriched, workspace, *args, **options)
    finish(out.query)
    return out


def start_district_alerts(
    enriched: DataFrame, workspace: str, mode: str = queries.FINAL, days: int = counts.ALERT_DAYS,
    threshold: float = counts.ALERT_THRESHOLD, name: str = "district_alerts",
    serving_table: str | None = None, every: str | None = None,
    on_alerts: Callable[[DataFrame, int], None] | None = None,
) -> StreamOutput:
    """District alerts. Writes the alert changelog and the alert topic
    (enveloped, keyed by district); with ``serving_table``, also upserts every
    batch's alerts into that table keyed by district. ``on_alerts`` is called
    with each batch of alerts and its number."""
    spark = enriched.sparkSession
    log = Changelog(spark, join(workspace, name))
    topic = Changelog(spark, join(workspace, f"{name}_topic"))
    to_topic = _topic_writer(topic, envelope.wrap_alerts)

    def after(rows: DataFrame, batch_id: int) -> None:
        to_topic(rows, batch_id)
        if serving_table is not None:
            committed = topic.commit(batch_id)
            if committed:
                serving.apply_alert_topic(
                    spark, spark.read.parquet(topic.data_path(committed)).drop("_batch"),
                    serving_table, join(workspace, f"{name}_quarantine"), batch_id=batch_id,
                    buckets=SERVING_BUCKETS,
                )
        if on_alerts is not None:
            on_alerts(rows, batch_id)

    query = start_query(
        queries.district_alerts(enriched, days, threshold),
        checkpoint=join(workspace, "_checkpoints", name),
        output_mode=queries.output_mode(mode),
        sink=changelog_sink(log, after),
        every=every,
    )
    return StreamOutput(spark, log.path, ALERT_SCHEMA, ALERT_KEYS, mode, query)


def district_share_stream(
    enriched: DataFrame, workspace: str, days: int = counts.ALERT_DAYS, name: str = "district_share",
) -> StreamOutput:
    """Running weekly index share of every district (early mode, no threshold)."""
    spark = enriched.sparkSession
    log = Changelog(spark, join(workspace, name))
    run_until_done(
        queries.district_share(enriched, days),
        checkpoint=join(workspace, "_checkpoints", name),
        output_mode="update",
        sink=changelog_sink(log),
    )
    return StreamOutput(spark, log.path, SHARE_SCHEMA, SHARE_KEYS, queries.EARLY)


def monthly_count_stream(
    enriched: DataFrame, workspace: str, mode: str = queries.EARLY, name: str = "monthly_counts",
) -> StreamOutput:
    spark = enriched.sparkSession
    log = Changelog(spark, join(workspace, name))
    run_until_done(
        queries.monthly_counts(enriched, mode),
        checkpoint=join(workspace, "_checkpoints", name),
        output_mode=queries.output_mode(mode),
        sink=changelog_sink(log),
    )
    return StreamOutput(spark, log.path, MONTH_SCHEMA, MONTH_KEYS, mode)


@dataclass
class IncidentApp:
    """The running analysis service: its two outputs, and the decoding that feeds them."""

    counts: StreamOutput
    alerts: StreamOutput
    decoding: StreamingQuery

    def __iter__(self) -> Iterator[StreamOutput]:
        return iter((self.counts, self.alerts))

    def wait(self) -> None:
        """Returns when the service has ended. If a part of it fails, all others stop and the error is raised."""
        finish(self.decoding, self.counts.query, self.alerts.query)

    def stop(self) -> None:
        for query in (self.decoding, self.counts.query, self.alerts.query):
            query.stop()


def incident_app(
    messages: DataFrame, dimension: DataFrame, workspace: str, mode: str = queries.FINAL,
    days: int = counts.ALERT_DAYS, threshold: float = counts.ALERT_THRESHOLD,
    alert_serving_table: str | None = None, every: str | None = None,
    on_alerts: Callable[[DataFrame, int], None] | None = None,
) -> IncidentApp:
    """The analysis service: one decoded incident stream feeding the
    category-count stream and the district-alert stream, each with its own
    checkpoint, side by side.

    Each message is decoded once, into the table that :func:`decode_stream`
    writes; both analyses read that table as a stream. ``on_alerts`` is called
    with each batch of alerts and its number, again if a restart repeats it.

    With ``every`` the service goes on at that interval until ``stop`` is
    called; call ``wait`` to learn of failures. Otherwise it has processed
    what is there when this returns, or raises the error of the part that
    failed after stopping the other.
    """
    spark = messages.sparkSession
    use_utc(spark)
    decoding = start_decoding(messages, workspace, every)
    if every is None:
        finish(decoding)
    decoded = spark.readStream.schema(CLASSIFIED_SCHEMA).parquet(join(workspace, "decoded"))
    incidents = decoded.where(F.col("status") == decode.ACCEPTED).select(*decode.DECODED_COLUMNS)
    enriched = codes.enrich(incidents, dimension)
    counts_out = start_category_counts(enriched, workspace, mode, every=every)
    alerts_out = start_district_alerts(
        enriched, workspace, mode, days, threshold, serving_table=alert_serving_table, every=every, on_alerts=on_alerts
    )
    app = IncidentApp(counts_out, alerts_out, decoding)
    if every is None:
        app.wait()
    return app


def start_decoding(messages: DataFrame, workspace: str, every: str | None = None) -> StreamingQuery:
    """Decode the topic into one table, each message once, with its status."""
    return start_table(
        decode.classify_messages(messages), path=join(workspace, "decoded"),
        checkpoint=join(workspace, "_checkpoints", "decode"), partition_by="status", every=every,
    )


def decode_stream(messages: DataFrame, workspace: str) -> tuple[DataFrame, DataFrame]:
    """Decode the topic continuously into an incident table and a reject
    (quarantine) table, partitions of one table; exactly once across restarts."""
    finish(start_decoding(messages, workspace))
    rows = messages.sparkSession.read.schema(CLASSIFIED_SCHEMA).parquet(join(workspace, "decoded"))
    good = F.col("status") == decode.ACCEPTED
    return (
        rows.where(good).select(*decode.DECODED_COLUMNS),
        rows.where(~good).select("seq", "status", "reason", "msg_key", "msg_value"),
    )


def decode_summary_stream(messages: DataFrame, workspace: str) -> DataFrame:
    """Running totals of a streaming decode (one row, complete mode)."""
    spark = messages.sparkSession
    log = Changelog(spark, join(workspace, "decode_summary"))
    run_until_done(
        queries.decode_summary(messages),
        checkpoint=join(workspace, "_checkpoints", "decode_summary"),
        output_mode="complete",
        sink=changelog_sink(log),
    )
    rows = log.read("messages bigint, accepted bigint, rejected bigint, dropped bigint")
    last = rows.agg(F.max("_batch").alias("_last"))
    latest = rows.join(last, rows["_batch"] == last["_last"]).drop("_batch", "_last")
    return latest.withColumn("success_rate", success_rate("accepted", "messages"))


def file_ingest_stream(rows: DataFrame, workspace: str) -> DataFrame:
    """Ingest export files as they land: validate, publish accepted rows as
    messages, keep the rest for inspection, and count per file.

    All go to one table, which :func:`ingested_rows` reads. The file source
    records processed files in the checkpoint, so a file is ingested once even
    across restarts. Returns sent and skipped per file.
    """
    classified = validate.classify(rows if "seq" in rows.columns else rows.withColumn("seq", F.lit(None).cast("bigint")))
    sent = F.col("status") == validate.ACCEPTED
    finish(start_table(
        publish.with_messages(classified, sent), path=join(workspace, "ingested"),
        checkpoint=join(workspace, "_checkpoints", "file_ingest"), partition_by="status",
    ))
    return publish.stats_by_file(ingested_rows(rows.sparkSession, workspace))


def ingested_rows(spark: SparkSession, workspace: str) -> DataFrame:
    """Rows that :func:`file_ingest_stream` ingested, with their status; the
    accepted ones have the ``msg_key`` and ``msg_value`` of their messages.
    ``seq`` is null for rows read straight from CSV files."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(join(workspace, "ingested"))


def read_topic_log(spark: SparkSession, path: str) -> DataFrame:
    """Messages a stream wrote to a topic changelog, in the topic table's shape."""
    return Changelog(spark, path).read(TOPIC_SCHEMA).drop("_batch")
