"""The operators applied to the tables of a data folder.

Each function takes (spark, data_dir), reads whole tables and returns the
operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    cover_tree, fingerprints, lexical, line_chunks, mixture, neighbours, pieces, quality, secrets, substrings, toxicity, warc, whitening,
)
from blotter.session import Stages, new_workspace
from blotter.sources.tables import read_table

#: Weights that sources take in turn.
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
#: How often the mix may take a document at most.
MOST_REPEATS = 3.0
#: Words of a shingle and differing bits of linked fingerprints.
SHINGLE, BITS = 3, 2
#: Findings of each label that the secret scanner learns from at most.
FINDINGS = 4_000
#: Labelled documents that a classifier learns from at most.
LABELLED = 8_000
#: Vocabulary file in the tokenizer folder, which TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
#: Least cosine of linked vectors.
LEAST_COSINE = 0.93
#: Documents that a search returns for each item.
MATCHES = 10
#: Components of whitened vectors.
COMPONENTS = 8
#: Bytes from which an archive stores equal pages once.
LEAST_REVISIT = 1000


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them earlier documents hold in runs of 50, and a digest of the rest."""
    found = substrings.copied_passages(read_table(spark, data_dir, "documents"), Stages(spark, "passages"), window=50)
    length = F.aggregate("factors", F.lit(0).cast("long"), lambda n, f: n + f[1] - f[0])
    return found.select("doc_id", "n_words", length.alias("n_removed"), "kept_sha256", "factors")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near duplicates."""
    found = fingerprints.near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE, BITS, Stages(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    return mixture.mix_sizes(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MOST_REPEATS, Stages(spark, "mix"))


def repeated_line_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text without line passages that earlier documents hold, and the lines removed."""
    found = line_chunks.drop_repeated_lines(read_table(spark, data_dir, "documents"), Stages(spark, "lines"))
    return found.select("row.doc_id", "n_lines", "n_removed", "text")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many others of its label are nearly equal, and the smallest id that such links reach."""
    return neighbours.near_duplicates(read_table(spark, data_dir, "embeddings"), LEAST_COSINE, Stages(spark, "vectors"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth vector among all others."""
    return cover_tree.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets each rule finds, a digest of those, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.find(docs, secrets.fit(secrets.rule_labelled(docs, FINDINGS)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed("rule_spans"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: a sampled spelling in subword pieces, and whether decoding restores the text."""
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    coded = pieces.encoded(read_table(spark, data_dir, "documents"), F.col("doc_id"), vocabulary)
    return coded.select("doc_id", F.size("pieces").alias("n_pieces"), "restored", "pieces")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability that it is toxic, learned without a fifth of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit(toxicity.labelled_sample(docs, labels.where(~held_out), "toxic", LABELLED), Stages(spark, "toxicity"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def judged_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` judged by a model of the labelled documents; a source is a host, and its languages are paths."""
    sample = toxicity.labelled_sample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), "quality", LABELLED)
    return quality.judge(docs, quality.fit(sample), F.col("source"), F.col("lang"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality by text and site, and whether it is accepted."""
    judged = judged_quality(spark, read_table(spark, data_dir, "documents"), data_dir)
    return judged.select("row.doc_id", "own", "site", "score", (F.col("score") >= 0.5).alias("accepted"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, weighted by how rare the words are."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return lexical.rank(docs, items, MATCHES, Stages(spark, "lexical"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector and component: its whitened coordinate. ``deviation`` is null where a long can't hold it, ``exact_deviation`` never is."""
    white = whitening.whiten(read_table(spark, data_dir, "embeddings"), COMPONENTS, Stages(spark, "whitening"))
    return white.select(
        "vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", "explained", "identity_error", F.col("deviation").alias("exact_deviation"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and returns what these hold of each."""
    folder = new_workspace(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), folder, LEAST_REVISIT, Stages(spark, "pages"))
    return warc.read_pages(spark, folder)
