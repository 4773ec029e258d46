"""Topic sources and sinks.

A topic is read either from Kafka (``kafka_servers`` and ``topic``) or from a
folder of Parquet files with the topic table's columns (``seq``, ``msg_key``,
``msg_value``, ``broker_time`` and, for the incident topic, ``msg_partition``
and ``msg_offset``). The folder form is what tests and replays use; the Kafka
form needs the spark-sql-kafka package on the cluster's class path.

Both forms give the same columns, so every job downstream is source-agnostic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import MESSAGES_SCHEMA

# Numbers between consecutive offsets of a Kafka partition: room for its partitions.
KAFKA_SEQ_STEP = 1 << 16


def read_topic(
    spark: SparkSession,
    *,
    folder: str | None = None,
    kafka_servers: str | None = None,
    topic: str | None = None,
    stream: bool = False,
    schema: str = MESSAGES_SCHEMA,
    max_files_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic's messages. In a stream, ``max_files_per_trigger`` (folders)
    or ``max_offsets_per_trigger`` (Kafka) bound the size of a micro-batch."""
    if kafka_servers:
        reader = spark.readStream if stream else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if stream and max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
        raw = reader.load()
        # Kafka orders messages only inside a partition; (offset, partition)
        # is a unique order key that follows each partition's order.
        return raw.select(
            (F.col("offset") * F.lit(KAFKA_SEQ_STEP) + F.col("partition")).alias("seq"),
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            F.col("timestamp").alias("broker_time"),
        )
    if folder is None:
        raise ValueError("give a folder or Kafka servers and a topic")
    if stream:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        return reader.parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def write_topic(
    df: DataFrame,
    *,
    folder: str | None = None,
    kafka_servers: str | None = None,
    topic: str | None = None,
    mode: str = "append",
) -> None:
    """Write ``msg_key`` / ``msg_value`` rows (plus any other columns, in the
    folder form) to a topic in batch."""
    if kafka_servers:
        (
            df.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic)
            .save()
        )
        return
    if folder is None:
        raise ValueError("give a folder or Kafka servers and a topic")
    df.write.mode(mode).parquet(folder)
