"""Serving tables: keyed tables kept up to date by upserts, and monitoring reads.

A :class:`ServingTable` is a folder of immutable Parquet versions plus a log of
small commit markers::

    <table>/_commits/0000000001.json   {"version": 1, "data": "...", "batch_id": 7, "position": 812}
    <table>/data/v0000000001-<uuid>/   Parquet files of version 1

A reader takes the version named by the newest marker, so it sees a whole
upsert or none of it. An upsert merges the changes into the current version
with a full outer join on the key (one shuffle of both sides) and writes a new
version; values come from the change, the first-seen time from the existing
row when there is one. Upserts carry a batch id and a source position: a batch
at or below the last committed id is skipped, so replaying a batch changes
nothing, and a sink job resumes from the committed position.

A :class:`Changelog` is the append-only counterpart, used for quarantines and
micro-batch outputs: each batch id is written once and committed by a marker.

No file is overwritten: a failed upsert leaves an unreferenced data folder that
no reader looks at. A long-running sink deletes the data of its own upserts
once newer versions have replaced it and readers had time to finish; what
other runs wrote stays.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import serving_percentage
from blotter.operators.envelope import unwrap_alerts, unwrap_counts
from blotter.session import HadoopFS, Stages, join

COUNT_VALUES = (
    "year_month", "primary_description", "district",
    "total_crimes", "arrest_count", "domestic_count", "fbi_index_count",
)
ALERT_VALUES = (
    "window_start", "window_end", "district", "fbi_index_crimes", "total_crimes", "fbi_percentage",
)

BATCH_COL = "_batch"


COUNT_TABLE_SCHEMA = (
    "id string, year_month string, primary_description string, district string, total_crimes int, "
    "arrest_count int, domestic_count int, fbi_index_count int, created_at timestamp"
)
ALERT_TABLE_SCHEMA = (
    "id string, window_start string, window_end string, district string, fbi_index_crimes bigint, "
    "total_crimes bigint, fbi_percentage decimal(5,2), detected_at timestamp"
)


#: Versions whose data stays for readers that began earlier.
KEPT = 20
# Data folders that upserts of this process wrote and that still exist, by table.
_MADE: dict[str, list[str]] = {}


class ServingTable:
    """A keyed table kept by upserts (see the module text).

    With ``buckets``, rows are laid out by ``pmod(xxhash64(key), buckets)``
    and each commit holds a manifest naming, per bucket, the data folder with
    that bucket's rows. An upsert then reads and rewrites only the buckets its
    changes touch; the others keep pointing at the folders of earlier
    versions. Small, frequent batches (a streaming sink) then cost in
    proportion to the keys they change rather than to the whole table.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str = "id", first_seen: str | None = "created_at",
        schema: str | None = None, buckets: int | None = None,
    ):
        """``schema`` (DDL) lets a table that has no committed version yet
        read as empty instead of failing."""
        self.spark = spark
        self.path = path
        self.key = key
        self.first_seen = first_seen
        self.schema = schema
        self.buckets = buckets
        self._fs = HadoopFS(spark, path)
        self._log = join(path, "_commits")

    # -- reading -----------------------------------------------------------
    def latest_commit(self) -> dict | None:
        names = [n for n in self._fs.list_names(self._log) if n.endswith(".json")]
        if not names:
            return None
        return self._fs.read_json(join(self._log, names[-1]))

    def exists(self) -> bool:
        return self.latest_commit() is not None

    def _folders(self, commit: dict, buckets=None) -> list[str]:
        if "buckets" not in commit:
            return [join(self.path, "data", commit["data"])]
        manifest = commit["buckets"]
        chosen = manifest if buckets is None else {b: manifest[b] for b in buckets if b in manifest}
        return [join(self.path, "data", name, f"{_BUCKET}={b}") for b, name in sorted(chosen.items())]

    def read(self) -> DataFrame:
        commit = self.latest_commit()
        if commit is None:
            if self.schema is not None:
                return self.spark.createDataFrame([], self.schema)
            raise FileNotFoundError(f"serving table {self.path} has no committed version")
        folders = self._folders(commit)
        if not folders:
            if self.schema is None:
                raise FileNotFoundError(f"serving table {self.path} has no rows and no schema")
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(*folders)

    def position(self):
        commit = self.latest_commit()
        return None if commit is None else commit.get("position")

    # -- writing -----------------------------------------------------------
    def _merge(self, current: DataFrame | None, changes: DataFrame) -> DataFrame:
        columns = [c for c in changes.columns if c != _BUCKET]
        if current is None:
            return changes
        new = changes.withColumn("_new", F.lit(True))
        both = current.select(*columns).alias("c").join(new.alias("n"), self.key, "full_outer")
        present = F.coalesce(F.col("n._new"), F.lit(False))
        picks = []
        for c in columns:
            if c == self.key:
                picks.append(F.col(self.key))
            elif c == self.first_seen:
                picks.append(F.coalesce(F.col(f"c.{c}"), F.col(f"n.{c}")).alias(c))
            else:
                picks.append(F.when(present, F.col(f"n.{c}")).otherwise(F.col(f"c.{c}")).alias(c))
        if _BUCKET in changes.columns:
            picks.append(F.coalesce(F.col(f"n.{_BUCKET}"), _bucket_of(self.key, self.buckets)).alias(_BUCKET))
        return both.select(*picks)

    def upsert(self, changes: DataFrame, batch_id: int | None = None, position=None) -> bool:
        """Merge ``changes`` (one row per key; columns as the table, with the
        first-seen column giving the time for keys not yet in the table).

        Returns False when the batch was already applied.
        """
        commit = self.latest_commit()
        if commit is not None and batch_id is not None and commit.get("batch_id") is not None:
            if batch_id <= commit["batch_id"]:
                return False
        version = 1 if commit is None else int(commit["version"]) + 1
        data_name = f"v{version:010d}-{uuid.uuid4().hex[:12]}"
        target = join(self.path, "data", data_name)
        marker = {"version": version, "data": data_name, "batch_id": batch_id, "position": position}
        if self.buckets:
            keyed = changes.withColumn(_BUCKET, _bucket_of(self.key, self.buckets))
            # At most ``buckets`` small values reach the driver.
            touched = sorted(str(r[0]) for r in keyed.select(_BUCKET).distinct().collect())
            folders = self._folders(commit, touched) if commit is not None else []
            current = self.spark.read.parquet(*folders) if folders else None
            merged = self._merge(current, keyed)
            merged.write.partitionBy(_BUCKET).parquet(target)
            manifest = dict(commit.get("buckets", {})) if commit is not None else {}
            manifest.update({b: data_name for b in touched})
            marker["buckets"] = manifest
        else:
            current = self.read() if commit is not None else None
            self._merge(current, changes).write.parquet(target)
        self._fs.mkdirs(self._log)
        self._fs.write_text(join(self._log, f"{version:010d}.json"), json.dumps(marker))
        self._retire(data_name, {data_name, *marker.get("buckets", {}).values()})
        return True

    def _retire(self, newest: str, in_use: set[str]) -> None:
        """Delete data of this process's own upserts that the last ``KEPT`` of them no longer need."""
        made = _MADE.setdefault(self.path, [])
        made.append(newest)
        for name in [n for n in made[:-KEPT] if n not in in_use]:
            self._fs.delete(join(self.path, "data", name))
            made.remove(name)


_BUCKET = "_bucket"


def _bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(int(buckets))).cast("int")


class Changelog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._fs = HadoopFS(spark, path)
        self._log = join(path, "_commits")

    def _marker(self, batch_id: int) -> str:
        return join(self._log, f"{batch_id:020d}.json")

    def committed(self, batch_id: int) -> bool:
        return self._fs.exists(self._marker(batch_id))

    def commits(self) -> list[dict]:
        return [
            self._fs.read_json(join(self._log, n))
            for n in self._fs.list_names(self._log)
            if n.endswith(".json")
        ]

    def commit(self, batch_id: int) -> dict | None:
        """The marker of one batch, or None when it is not committed."""
        return self._fs.read_json(self._marker(batch_id)) if self.committed(batch_id) else None

    def data_path(self, commit: dict) -> str:
        return join(self.path, "data", commit["data"])

    def append(self, df: DataFrame, batch_id: int) -> str | None:
        """Write one micro-batch; returns its folder, or None when the batch
        was committed before (a replay)."""
        if self.committed(batch_id):
            return None
        name = f"b{batch_id:020d}-{uuid.uuid4().hex[:12]}"
        folder = join(self.path, "data", name)
        df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint")).write.parquet(folder)
        self._fs.mkdirs(self._log)
        self._fs.write_text(self._marker(batch_id), json.dumps({"batch_id": batch_id, "data": name}))
        return folder

    def paths(self) -> list[str]:
        """Folders holding the committed rows."""
        return [self.data_path(c) for c in self.commits()]

    def read(self, schema: str | None = None) -> DataFrame:
        """All committed rows. An empty log gives an empty DataFrame when a
        schema (without the batch column) is given."""
        paths = self.paths()
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"changelog {self.path} has no committed batch")
            return self.spark.createDataFrame([], f"{schema}, {BATCH_COL} bigint")
        return self.spark.read.parquet(*paths)


def latest_per_key(
    rows: DataFrame,
    value_cols,
    key: str = "id",
    order_col: str = "seq",
    time_col: str = "broker_time",
    first_seen: str = "created_at",
) -> DataFrame:
    """One row per key: values of the row with the largest ``order_col`` and
    the ``time_col`` of the row with the smallest, as ``first_seen``.

    Both are aggregates with a partial step in every task, so a hot key sends
    one row per task to the final aggregation rather than all of its rows.
    """
    return rows.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), order_col).alias("_last"),
        F.min_by(time_col, order_col).alias(first_seen),
    ).select(key, *[F.col(f"_last.{c}").alias(c) for c in value_cols], first_seen)


def row_counts(labelled: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, record_count)``, one row per labelled table."""
    parts = [df.agg(F.count("*").alias("record_count")).select(
        F.lit(label).alias("table_name"), "record_count") for label, df in labelled.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def newest(table: DataFrame, time_col: str, n: int = 5, key: str = "id") -> DataFrame:
    """The ``n`` rows with the latest ``time_col`` (ties by key ascending),
    ranked from 1. A top-k: each task keeps its best ``n``, then one merge."""
    order = [F.col(time_col).desc(), F.col(key).asc()]
    top = table.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_messages(topic: DataFrame, n: int = 5, order_col: str = "seq") -> DataFrame:
    """The first ``n`` messages of a topic, ranked from 1, key and value as stored."""
    top = topic.select(order_col, "msg_key", "msg_value").orderBy(order_col).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(order_col)).cast("int").alias("rank"),
        F.col(order_col).alias("seq"),
        "msg_key",
        "msg_value",
    )


def _apply_topic(
    spark: SparkSession,
    unwrapped: DataFrame,
    values,
    table_path: str,
    quarantine_path: str,
    first_seen: str,
    batch_id: int | None = None,
    schema: str | None = None,
    buckets: int | None = None,
) -> ServingTable:
    table = ServingTable(spark, table_path, key="id", first_seen=first_seen, schema=schema, buckets=buckets)
    done = table.position()
    if done is not None:
        unwrapped = unwrapped.where(F.col("seq") > (F.lit(done) if done < 1 << 63 else F.lit(str(done)).cast("decimal(38,0)")))
    # Parsed once; what follows reads the parsed rows.
    stages, seen = Stages(spark, "topic"), Observation()
    parsed = stages.save(unwrapped.observe(seen, F.max("seq").alias("top")))
    top = seen.get["top"]
    if top is not None:
        # Without batches, the table's versions number the runs.
        token = batch_id if batch_id is not None else int((table.latest_commit() or {"version": 0})["version"]) + 1
        bad = parsed.where(~F.col("valid")).select("seq", "msg_key", "msg_value", "broker_time")
        Changelog(spark, quarantine_path).append(bad, token)
        changes = latest_per_key(parsed.where("valid"), values, first_seen=first_seen)
        table.upsert(changes, batch_id=token, position=int(top))
    stages.retire(parsed)
    return table


def apply_count_topic(
    spark: SparkSession, messages: DataFrame, table_path: str, quarantine_path: str,
    batch_id: int | None = None,
) -> ServingTable:
    """Upsert count-topic messages into the count serving table.

    Columns: id, the seven payload fields (counts as int) and ``created_at``,
    the broker time of the key's first valid message.
    """
    return _apply_topic(
        spark, unwrap_counts(messages, keep_raw=True), COUNT_VALUES,
        table_path, quarantine_path, "created_at", batch_id, COUNT_TABLE_SCHEMA,
    )


def apply_alert_topic(
    spark: SparkSession, messages: DataFrame, table_path: str, quarantine_path: str,
    batch_id: int | None = None, buckets: int | None = None,
) -> ServingTable:
    """Upsert alert-topic messages into the alert serving table, keyed by
    district: it holds the latest alert of each district.

    The percentage is stored as the serving table's ``decimal(5,2)``;
    ``detected_at`` is the broker time of the key's first valid message.
    """
    unwrapped = unwrap_alerts(messages, keep_raw=True).withColumn(
        "fbi_percentage", serving_percentage("fbi_percentage")
    )
    return _apply_topic(
        spark, unwrapped, ALERT_VALUES,
        table_path, quarantine_path, "detected_at", batch_id, ALERT_TABLE_SCHEMA, buckets,
    )
