"""Document quality from the text and from the site it comes from.

A logistic model of simple text statistics gives each document its own
evidence. Sites add theirs: the share of good documents of a host, and of a
path below it, each drawn towards the level above as far as its few documents
leave it uncertain. How strongly is estimated from how much the sites differ
(empirical Bayes). The path's share then serves as prior for its documents.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.text import text_bytes
from blotter.session import stage

_UPPER, _LOWER, _DIGIT = (list(range(*map(ord, x))) for x in ("A[", "a{", "0:"))
_STOPS, _SIGNS = [ord(c) for c in ".,;:!?'\"-()"], [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]


def statistics(text: str | None) -> list[float]:
    """What the model knows of a text: lengths, repetition and kinds of characters."""
    data = text_bytes(text)
    words, lines = data.split(), data.split(b"\n")
    n, size = len(words) + 1, len(data) + 1
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = seen[_UPPER].sum(), seen[_LOWER].sum()
    x = [
        np.log(n), size / n / 10, np.log(len(set(words)) + 1) / np.log(n + 1),
        sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines),
        upper / (upper + lower + 1), seen[_DIGIT].sum() / size * 10, seen[_STOPS].sum() / n, seen[_SIGNS].sum() / n, seen[ord("!")] / n,
    ]
    return [1.0, *x, *(v * v for v in x)]


def fit(labelled: DataFrame, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic model of ``labelled`` (text, label 0 or 1), a table of bounded size.

    Both labels count alike. With fewer than two labels all weights are zero.
    """
    columns = labelled.select(_udf(statistics, "array<double>", pa.list_(pa.float64()))("text").alias("x"), "label").toPandas()
    x, y = np.array(columns["x"].tolist()), columns["label"].to_numpy(float)
    if len(set(y)) < 2:
        return np.zeros(len(statistics("")))
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum()) * len(y)
    scale = np.abs(x).max(0) + 1e-9
    x, w = x / scale, np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + np.eye(len(w)) * 0.05
        w -= np.linalg.solve(curve, x.T @ (share * (p - y)) + 0.05 * w)
    return w / scale


def _udf(of, kind: str, arrow_kind: pa.DataType):
    return F.arrow_udf(lambda texts: pa.array([of(t) for t in texts.to_pylist()], arrow_kind), kind)


def evidence(text: str, weights: np.ndarray) -> Column:
    """Log odds, from its text alone, that a document is good."""
    return _udf(lambda t: float(np.clip(np.dot(statistics(t), weights), -12, 12)), "double", pa.float64())(F.col(text))


def _share(total: Column, n: Column, strength: float, prior: Column) -> Column:
    return (total + strength * prior) / (n + strength)


def _strength(groups: DataFrame, n: str, total: str, prior: Column) -> float:
    """Documents that a prior is worth, from how far the groups' shares scatter around it."""
    share = F.col(total) / F.col(n)
    row = groups.agg(
        F.sum(F.col(n) * (share - prior) ** 2), F.sum(F.col(n) * prior * (1 - prior)), F.sum(n), F.sum(F.lit(1.0))
    ).first()
    scatter, chance, documents, count = (float(v or 0) for v in row)
    if not documents or not chance:
        return 1.0
    expected = chance / documents  # variance of one document
    between = max((scatter - count * expected) / documents, expected / 1000)
    return max(expected / between - 1, 1.0)


def site_shares(scored: DataFrame, host: Column, path: Column) -> DataFrame:
    """(host, path, n_path, sum_path, prior_path, strength) of ``scored`` (with ``own``, log odds).

    ``prior_path`` is the host's share of good documents, itself drawn
    towards that of all documents. Null hosts and paths are sites like others.
    Texts are scored once for it.
    """
    good = 1 / (1 + F.exp(-F.col("own")))
    paths = stage(scored.groupBy(host.alias("host"), path.alias("path")).agg(F.count("*").alias("n_path"), F.sum(good).alias("sum_path")), "sites")
    hosts = paths.groupBy("host").agg(F.sum("n_path").alias("n_host"), F.sum("sum_path").alias("sum_host"))
    n, total = hosts.agg(F.sum("n_host"), F.sum("sum_host")).first()
    overall = F.lit(float(total / n) if n else 0.5)
    prior = _share(F.col("sum_host"), F.col("n_host"), _strength(hosts, "n_host", "sum_host", overall), overall)
    hosts = hosts.select(F.col("host").alias("of"), prior.alias("prior_path"))
    nested = paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    strength = _strength(nested, "n_path", "sum_path", F.col("prior_path"))
    # Written, so that Spark knows its size and needn't move texts to join it.
    return stage(nested.withColumn("strength", F.lit(strength)).withColumn("overall", overall), "site-shares")


def judge(docs: DataFrame, weights: np.ndarray, host: Column, path: Column) -> DataFrame:
    """(row, own, site, score) of every row of ``docs``.

    ``own`` is the probability from the text alone, ``site`` the share of good
    documents expected on its path without this one, and ``score`` both
    combined. A null text counts as empty, repeated rows are judged each, and an
    empty table gives no rows.
    """
    own = evidence("text", weights)
    sites = site_shares(docs.select(host.alias("h"), path.alias("p"), own.alias("own")), F.col("h"), F.col("p"))
    rows = docs.select(F.struct("*").alias("row"), host.alias("h"), path.alias("p"), own.alias("own"))
    joined = rows.join(sites, F.col("h").eqNullSafe(F.col("host")) & F.col("p").eqNullSafe(F.col("path")))
    good = 1 / (1 + F.exp(-F.col("own")))
    site = _share(F.greatest(F.col("sum_path") - good, F.lit(0.0)), F.col("n_path") - 1, F.col("strength"), F.col("prior_path"))
    odds = lambda p: F.log(p / (1 - p))
    bounded = lambda p: F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    score = 1 / (1 + F.exp(-(F.col("own") + odds(bounded(site)) - odds(bounded(F.col("overall"))))))
    return joined.select("row", good.alias("own"), site.alias("site"), score.alias("score"))
