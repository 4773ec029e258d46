"""Toxicity scores from character n-grams scaled by naive Bayes ratios.

A text is the set of its n-grams. Each n-gram counts as the log of how much
more often toxic texts hold it than others do, and a logistic model weighs
these features (Wang and Manning, "Baselines and Bigrams", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import Stages

#: Characters of the n-grams, and bits of the hash that names them.
LENGTHS, BITS = (3, 5), 18
#: n-grams that the model weighs: those whose ratio is surest.
FEATURES = 2048
_FACTOR, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def grams(text: str | None) -> np.ndarray:
    """Numbers of all n-grams of the lower-cased text, repeats included."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found, value = [np.zeros(0, np.int64)], np.zeros(len(codes), np.uint64)
    for n in range(1, min(max(LENGTHS), len(codes)) + 1):
        value = value[: len(codes) - n + 1] * _FACTOR + codes[n - 1 :] + np.uint64(1)
        if n in LENGTHS:
            found.append(((value * _SPREAD) >> np.uint64(64 - BITS)).astype(np.int64))
    return np.concatenate(found)


@dataclass
class Model:
    """``weight`` of each n-gram (ratio times learned weight, zero for most) and the intercept."""

    weight: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; a null or empty text gets the intercept's."""
        names = grams(text)
        names = np.unique(names[self.weight[names] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.weight[names].sum() + self.intercept, -40, 40))))


def fit(labelled: DataFrame, stages: Stages) -> Model:
    """A model of ``labelled`` (text, label 0 or 1), a table of bounded size.

    With fewer than two labels every text scores one half.
    """
    labelled = stages.save(labelled.where("label in (0, 1)").select("text", F.col("label").cast("int").alias("label")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[label, np.unique(grams(text))] += 1
        names = np.flatnonzero(held.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(names), *map(pa.array, held[:, names])], ["name", "clean", "toxic"])

    sizes = dict(labelled.groupBy("label").count().collect())
    if len(sizes) < 2:
        return Model(np.zeros(1 << BITS), 0.0)
    counts = labelled.mapInArrow(count, "name long, clean long, toxic long").groupBy("name").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 1) / (sizes[1] + 2)) - F.log((F.col("clean") + 1) / (sizes[0] + 2))
    spread = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    best = counts.select("name", ratio.alias("ratio"), F.abs(ratio / spread).alias("sure")).orderBy(F.desc("sure"), "name").limit(FEATURES).toPandas()
    place = np.full(1 << BITS, -1)
    place[best["name"]] = np.arange(len(best))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.unique(place[grams(text)]) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r[r >= 0] for r in rows], pa.list_(pa.int64())), batch.column(1)], ["held", "label"])

    rows = labelled.mapInArrow(features, "held array<long>, label int").toPandas()
    weights, intercept = _learn(rows["held"].tolist(), rows["label"].to_numpy(float), best["ratio"].to_numpy())
    weight = np.zeros(1 << BITS)
    weight[best["name"]] = weights * best["ratio"]
    return Model(weight, intercept)


def _learn(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic weights by gradient descent; both labels count alike, however rare one is."""
    row, column = np.repeat(np.arange(len(rows)), list(map(len, rows))), np.concatenate(rows).astype(np.int64)
    value = ratios[column]
    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    weights, intercept = np.zeros(len(ratios)), 0.0
    for _ in range(rounds):
        logit = np.bincount(row, weights[column] * value, len(rows)) + intercept
        error = (1 / (1 + np.exp(-np.clip(logit, -40, 40))) - labels) * share
        weights -= 0.1 * (np.bincount(column, error[row] * value, len(ratios)) + 1e-3 * weights)
        intercept -= error.sum()
    return weights, float(intercept)


def score(text: str, model: Model) -> Column:
    """The model's score of a text column, between 0 and 1."""
    return F.arrow_udf(lambda texts: pa.array([model.score(t) for t in texts.to_pylist()], pa.float64()), "double")(F.col(text))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents, chosen by a hash of their ids."""
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
