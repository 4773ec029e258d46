"""Session settings and shared storage helpers.

All times in this package are UTC. Jobs that format or bucket times call
:func:`use_utc` first, so month labels and window texts never depend on the
machine's zone.

Jobs that write tables (serving tables, quarantine tables, stream sinks and
checkpoints) put them under a *workspace*: the folder the cluster names in
``spark.checkpoint.dir``. A local session without that setting gets a fresh
temporary folder; a cluster session without it is an error, because a
machine-local folder is not visible to every executor.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads the SparkContext's checkpoint dir, then the ``spark.checkpoint.dir``
    setting. Only a local session without either gets a temporary folder,
    which is then registered as its checkpoint dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="blotter-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return join(checkpoint_root(spark), "blotter", f"{label}-{uuid.uuid4().hex[:12]}")


def stage(df, label: str):
    """Write ``df`` to a fresh table in the workspace and read it back.

    Used where a job needs two passes over rows that are expensive to compute
    (a parsed topic): the rows are computed once, and the lineage is cut at a
    table every executor can read, so a lost executor does not force the
    parse to run again.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


class Stages:
    """Tables that one run writes for its own later steps.

    Each table goes to a folder of its own under the checkpoint root, where
    every executor can read it, so a lost executor costs the tasks it ran and
    not the steps before. ``retire`` deletes a table that no later step reads;
    it only ever touches folders this object made.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._root = new_workspace(spark, label)
        self._made: list[tuple[object, str]] = []
        self._count = 0

    def save(self, df):
        """Write ``df`` as Parquet and return the written table."""
        self._count += 1
        path = join(self._root, str(self._count))
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._made.append((table, path))
        return table

    def retire(self, *tables) -> None:
        """Delete tables returned by :meth:`save` that nothing reads any more."""
        for made in [m for m in self._made if any(m[0] is t for t in tables)]:
            HadoopFS(self._spark, made[1]).delete(made[1])
            self._made.remove(made)


def join(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


class HadoopFS:
    """Small file operations through Hadoop's FileSystem API.

    Works for every file system the cluster can read (HDFS, object stores,
    local disk), which Python's own file functions cannot. Used only for
    metadata: commit markers and listings, never for data rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._root = jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._root.getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def delete(self, path: str) -> None:
        self._fs.delete(self._p(path), True)

    def list_names(self, path: str) -> list[str]:
        p = self._p(path)
        if not self._fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(p))

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._p(source), self._p(target)):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small file so that readers see all of it or none of it."""
        final = self._p(path)
        tmp = self._p(path + f".tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, final):
            raise OSError(f"could not commit {path}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def read_json(self, path: str) -> dict:
        return json.loads(self.read_text(path))
