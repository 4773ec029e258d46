"""Whitening embeddings: leading components with variance one and no correlation.

Tasks sum the entries and, in a second pass, the products of the centred
entries. The covariance matrix, whose size depends on the length of a vector
alone, is decomposed once; its components go to all tasks, which project
their vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import symmetric
from blotter.llm.vectors import finite, matrix
from blotter.session import Stages

#: Components whose share of the variance is below this are rounding noise.
NOISE = 1e-11
#: Groups in which the sums of tasks are added before the last addition.
SPREAD = 64


def _added(parts: DataFrame, *by: str) -> DataFrame:
    """Rows of matrices added up over all groups of equal ``by``, in a fixed order."""

    def add(group: pa.Table) -> pa.Table:
        group = group.sort_by("task")
        return pa.table({"row": group["row"][:1], "task": group["task"][:1], "total": pa.array([matrix(group["total"]).sum(axis=0)])})

    return parts.groupBy(*by).applyInArrow(add, "row int, task int, total array<double>")


def second_moments(rows: DataFrame, of: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """The sum of x x' over the vectors x that ``of`` makes of the only column of ``rows``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = of(batch.column(0))
            total += x.T @ x
        task = np.full(size, TaskContext.get().partitionId(), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(task), pa.array(list(total), pa.list_(pa.float64()))], ["row", "task", "total"])

    parts = rows.mapInArrow(multiply, "row int, task int, total array<double>")
    parts = _added(parts.withColumn("part", F.col("task") % SPREAD), "row", "part")
    found = {r["row"]: r["total"] for r in _added(parts, "row").collect()}
    return np.array([found[i] for i in range(size)]) if found else np.zeros((size, size))


def _entries(vectors: pa.Array, scale: int, shift: int) -> np.ndarray:
    x = np.floor(scale * matrix(vectors))
    if np.abs(x).max(initial=0) >= 2.0**62:
        raise OverflowError(f"an entry times {scale} is too large for a 64-bit integer")
    return x.astype(np.int64) + shift


def _squares(x: np.ndarray) -> pa.Array:
    """Exact sums of the squares of each row of whole numbers."""
    kind = pa.decimal128(38, 0)
    if float(np.abs(x).max(initial=0)) ** 2 * x.shape[1] < 2.0**62:
        return pa.array((x * x).sum(axis=1)).cast(kind)
    return pa.array([Decimal(int(v)) for v in (x.astype(object) ** 2).sum(axis=1)], kind)


def whiten(vectors: DataFrame, k: int, stages: Stages, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per vector and component.

    ``vectors`` has vec_id and embedding. Entries c count as the whole number
    x = floor(scale * c) + shift. ``n`` is the number of vectors, ``deviation``
    the exact squared distance of n*x from the sum of all x, ``whitened`` the
    centred vector along the component in units of its standard deviation,
    ``explained`` the component's share of all variance. ``identity_error``
    says how far the covariance of the result is from the identity at most.

    Vectors that are null, empty or hold null or non-finite entries take no
    part; the others must have one length. Repeated rows count each time. There are fewer than
    ``k`` components where vectors are shorter or vary in fewer directions,
    so equal vectors, or a single one, give no rows.
    """
    rows = vectors.where(finite("embedding") & (F.size("embedding") > 0)).select("vec_id", "embedding")
    n, size, longest = rows.agg(F.count("*"), F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if size != longest:
        raise ValueError(f"vectors of {size} to {longest} entries can't be whitened together")
    size = size or 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_entries(b.column(0), scale, shift).sum(axis=0) for b in batches), np.zeros(size, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["place", "total"])

    places = rows.select("embedding").mapInArrow(sums, "place int, total long").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros(size, np.int64)
    for place in places.collect():
        total[place["place"]] = place["total"]

    off = lambda column: n * _entries(column, scale, shift) - total
    covariance = second_moments(rows.select("embedding"), lambda column: off(column) / n, size) / max(n, 1)
    values, components = symmetric.leading(covariance, min(k, size))
    real = values > NOISE * np.trace(covariance)
    values, components = values[real], components[:, real]
    onto = components / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = off(batch.column(1))
            projected = pa.array(list(apart / n @ onto), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), _squares(apart), projected], ["vec_id", "deviation", "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    white = stages.save(rows.mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>"))
    # Centred vectors stay centred when projected.
    error = np.abs(second_moments(white.select("whitened"), matrix, len(values)) / max(n, 1) - np.eye(len(values))).max(initial=0)
    explained = F.array(*[F.lit(float(v)) for v in values / (np.trace(covariance) or 1)]).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
