"""Prepares a table of documents for training, in five stages.

``run(spark, data_dir)`` applies them in turn; each stage's result is written
as Parquet in the shared checkpoint folder and read by the next. A stage is a
function of (spark, docs, data_dir) and can be run by itself. All but the last
return the columns of the documents they get.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import fingerprints, line_chunks, mixture, pieces, queries
from blotter.session import Stages
from blotter.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rejects documents whose text and site speak against their quality."""
    return queries.judged_quality(spark, docs, data_dir).where(F.col("score") >= 0.5).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes line passages that earlier documents hold, and documents of which no word is left by that."""
    cut = line_chunks.drop_repeated_lines(docs, Stages(spark, "lines"))
    left = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group with nearly equal fingerprints."""
    return fingerprints.one_of_each(docs, queries.SHINGLE, queries.BITS, Stages(spark, "simhash"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents, some repeatedly, so that sources reach their target sizes."""
    return mixture.mix(docs, queries.SOURCE_WEIGHTS, queries.MOST_REPEATS, Stages(spark, "mix"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces each text by sampled subword pieces that decode to it."""
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    return pieces.encoded(docs, F.col("doc_id"), vocabulary).select("doc_id", "pieces", F.size("pieces").alias("n_pieces"))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    stages = Stages(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        before, docs = docs, stages.save(stage(spark, docs, data_dir))
        stages.retire(before)
    return docs
