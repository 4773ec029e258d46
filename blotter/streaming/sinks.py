"""Exactly-once micro-batch sinks and the stream runner.

A :class:`Changelog` is a folder that a streaming query appends to from
``foreachBatch``::

    <log>/_commits/00000000000000000007.json   {"batch_id": 7, "data": "b00000000000000000007-<uuid>"}
    <log>/data/b00000000000000000007-<uuid>/    Parquet rows of micro-batch 7, with a _batch column

Each micro-batch is written once, to a fresh folder, and becomes visible when
its marker is written. A batch that Spark replays after a failure finds its
marker and is skipped, so output is never duplicated; a crash before the
marker leaves an unreferenced folder that readers ignore. Nothing is deleted.

Downstream outputs of a batch (envelope topics, serving-table upserts) are
derived from the batch's committed rows, read back from storage, so the
stateful plan of the micro-batch runs only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.serving import BATCH_COL, Changelog
from blotter.session import HadoopFS

# State is kept in at least this many partitions where the session allows it,
# so that a query started on a small cluster can still grow with it.
MIN_STATE_PARTITIONS = 8


def changelog_sink(
    log: Changelog,
    after: Callable[[DataFrame, int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: commit the batch to ``log``, then run
    ``after`` on the committed rows (read back) for downstream outputs.

    ``after`` must itself be idempotent per batch id; the sinks in this
    package are.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = log.append(batch, batch_id)
        if folder is None:
            # Written before a stop that came too early for the query's state,
            # which is saved as the batch is computed.
            batch.write.format("noop").mode("overwrite").save()
        if after is not None:
            rows = log.spark.read.parquet(folder) if folder else _committed_batch(log, batch_id)
            if rows is not None:
                after(rows.drop(BATCH_COL), batch_id)

    return write


def _committed_batch(log: Changelog, batch_id: int) -> DataFrame | None:
    commit = log.commit(batch_id)
    return log.spark.read.parquet(log.data_path(commit)) if commit else None


def latest_per_group(changes: DataFrame, keys, order_col: str = BATCH_COL) -> DataFrame:
    """The last update of every group: for each key, the row of the largest
    batch (a partial aggregate per task, one shuffle on the key)."""
    keys = list(keys)
    values = [c for c in changes.columns if c not in keys and c != order_col]
    return changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), order_col).alias("_last")
    ).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def _trigger(every: str | None) -> dict:
    return {"processingTime": every} if every else {"availableNow": True}


@contextmanager
def _state_in_one_wave(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in no more partitions than tasks can run at once.

    Each partition saves its state to files after every batch, changed or not,
    while the groups depend on windows, categories and districts and not on the
    number of incidents. More partitions would only add files and waiting. A
    restarted query keeps the number in its checkpoint.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), max(MIN_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def start_query(
    df: DataFrame,
    *,
    checkpoint: str,
    output_mode: str,
    sink: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that processes everything available and then stops or,
    with ``every`` (such as ``"10 seconds"``), goes on at that interval.

    Rerunning with the same checkpoint resumes after the last completed batch:
    the source's offsets and the operators' state come from the checkpoint.
    """
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(every))
        .foreachBatch(sink)
    )
    with _state_in_one_wave(df.sparkSession):
        return writer.start()


def start_table(df: DataFrame, *, path: str, checkpoint: str, partition_by: str, every: str | None = None) -> StreamingQuery:
    """Start writing every row once to a Parquet folder with Spark's own file sink; ``every`` as for :func:`start_query`."""
    HadoopFS(df.sparkSession, path).mkdirs(path)
    return (
        df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
        .partitionBy(partition_by).trigger(**_trigger(every)).start()
    )


def finish(*started: StreamingQuery) -> None:
    """Wait for all queries to end. When one fails, the others are stopped at once and its error is raised."""
    try:
        while not all([query.awaitTermination(1) for query in started]):
            pass
    finally:
        for query in started:
            query.stop()


def run_until_done(df: DataFrame, **options) -> None:
    """Process everything available, then stop; options as for :func:`start_query`."""
    finish(start_query(df, **options))


def batch_numbers(batch_id: int) -> Column:
    """A number for each row of a batch: the batch, then the position in it.

    Positions take all 63 bits of Spark's row numbers, so the number is a
    decimal: those of different batches never meet, however many partitions
    one has.
    """
    start = F.lit(str(int(batch_id) << 63)).cast("decimal(38,0)")
    return (start + F.monotonically_increasing_id()).cast("decimal(38,0)")


def topic_rows(messages: DataFrame, batch_id: int) -> DataFrame:
    """Messages of one batch in the topic table's shape: ``seq`` (batch, then
    position), ``msg_key``, ``msg_value`` and the write time as ``broker_time``."""
    return messages.select(
        batch_numbers(batch_id).alias("seq"),
        "msg_key",
        "msg_value",
        F.current_timestamp().alias("broker_time"),
    )
