"""Removing passages of lines that repeat across documents.

A passage is two or more consecutive lines with words. Every two such lines
that follow one another are looked up among all others, with the blank lines
between them, so a repeated passage is found wherever it stands and ends at the
exact line. Its first occurrence stays, also where a document repeats itself; of
one line many times in a row, two stay. A line that repeats alone stays too: it is
as likely a heading or a phrase as a copy.

Pairs of lines are told apart by SHA-256, so texts are not sent to be compared.
Only digests are grouped, so a passage that a third of all documents holds
arrives as one partial result per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.once import with_columns_once
from blotter.llm.text import WORD
from blotter.session import Stages

#: A line end before a line with words.
_BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D])"


def _parts(text: str) -> Column:
    """Lines with words, each with the blank lines behind it; blank lines at the start are a part of their own."""
    return F.split(text, _BREAK, -1)


def repeated_pairs(docs: DataFrame, stages: Stages) -> DataFrame:
    """(doc_id, text_hash, gone): parts that repeat earlier ones, two at a time.

    Earlier means a smaller (doc_id, text_hash, part), null ids first. A part
    that both occurrences share belongs to the first and is not ``gone``.
    """
    keyed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    parts = with_columns_once(keyed, {"parts": _parts("text")})

    def digest(following: Column, k: Column) -> Column:
        part = F.get("parts", k)
        pair = F.concat(part, F.lit("\n"), F.substring_index(following, "\n", 1))
        return F.when(part.rlike(WORD), F.unhex(F.sha2(pair, 256)))

    digests = F.transform(F.slice("parts", F.lit(2), F.size("parts")), digest)
    places = stages.save(parts.select("doc_id", "text_hash", F.posexplode(digests).alias("part", "digest")).where("digest is not null"))
    place = F.struct("doc_id", "text_hash", "part")
    first = places.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    before = F.struct("doc_id", "text_hash", (F.col("part") - 1).alias("part"))
    gone = F.when(before.eqNullSafe(F.col("first")), F.array(F.col("part") + 1)).otherwise(F.array(F.col("part"), F.col("part") + 1))
    return places.join(first, "digest").where(~place.eqNullSafe(F.col("first"))).select("doc_id", "text_hash", gone.alias("gone"))


def _with(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """``rows`` joined with the marks of their document, if it has any.

    Marks grow with the documents, so they are merged at every size and never
    broadcast.
    """
    marks = marks.select(F.col("doc_id").alias("mark_id"), F.col("text_hash").alias("mark_hash"), F.col(marks.columns[-1]))
    same = F.col("doc_id").eqNullSafe(F.col("mark_id")) & (F.col("text_hash") == F.col("mark_hash"))
    return rows.join(marks.hint("merge"), same, "left").drop("mark_id", "mark_hash")


def drop_repeated_lines(docs: DataFrame, stages: Stages) -> DataFrame:
    """(row, text, n_lines, n_removed) for every row of ``docs``.

    ``row`` is the row as it was and ``text`` what is left of its text. A null
    text stays null with no lines; an empty text is one empty line. Rows equal
    in id and text are one document: they keep the same lines. Blank lines
    behind a removed line go with it, and so do those before the first line,
    so a text whose lines all repeat earlier ones becomes empty.
    """
    gone = repeated_pairs(docs, stages).groupBy("doc_id", "text_hash").agg(F.collect_set("gone").alias("gone"))
    removed = stages.save(gone.select("doc_id", "text_hash", F.array_distinct(F.flatten("gone")).alias("removed")))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.col("text").alias("whole"), F.xxhash64("text").alias("text_hash"))
    # Only texts that lose something are cut again; the others pass as they are.
    marked = _with(rows, removed).withColumn("text", F.when(F.col("removed").isNotNull(), F.col("whole")))
    cut = with_columns_once(marked, {"parts": _parts("text")})
    blank_start = (F.array_min("removed") == 1) & ~F.get("parts", F.lit(0)).rlike(WORD)
    places = F.sequence(F.lit(0), F.size("parts") - 1)
    kept = with_columns_once(cut, {"kept": F.array_except(places, F.when(blank_start, F.array_append("removed", F.lit(0))).otherwise(F.col("removed")))})
    left = with_columns_once(kept, {"left": F.coalesce(F.array_join(F.transform("kept", lambda k: F.get("parts", k)), "\n"), "whole")})
    lines = lambda text: F.coalesce(F.regexp_count(text, F.lit("\n")) + 1, F.lit(0)).cast("long")
    return left.select(
        "row", F.col("left").alias("text"), lines("whole").alias("n_lines"),
        (lines("whole") - F.when(F.size("kept") == 0, 0).otherwise(lines("left"))).alias("n_removed"),
    )
