"""Removing long passages that earlier documents already hold.

Documents are parsed as in relative Lempel-Ziv compression: into factors
copied from an index of reference text, and words of their own between them.
The reference is every document with a smaller id, held as blocks. A block
hangs on an anchor, the word sequence with the smallest hash among those of
one window, and spans all windows that choose this anchor. Equal windows choose
equal anchors, so each block of a document meets its copies under one key, and
the index is built and probed by grouping.

A factor is the longest run of windows that blocks of the reference cover.
Where a block is copied whole, one lookup settles all its windows. At the
borders of a factor a block is copied in part, and its windows are looked up
one by one, so a factor ends at the exact word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.text import text_bytes
from blotter.session import Stages

#: Words whose hash places the anchors; shorter windows are their own anchors.
ANCHOR = 8
#: Odd factors of the two rolling hashes; sequences are told apart by 128 bits.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Windows scanned at once, so that memory does not follow a text's length.
_AT_ONCE = 1 << 18


class _Words:
    """Words of one text and hashes of any run of them."""

    def __init__(self, text: str | None):
        self.words = text_bytes(text).split()
        n = len(self.words)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, n)
        self._powers = np.ones((2, n + 1), np.uint64)
        self._sums = np.zeros((2, n + 1), np.uint64)
        for k, factor in enumerate(_FACTORS):
            self._powers[k, 1:] = np.multiply.accumulate(np.full(n, factor)) if n else []
            np.cumsum((hashes ^ (hashes >> np.uint64(29 + k))) * self._powers[k, :n], out=self._sums[k, 1:])

    def runs(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Two hashes (2, n) of the words from ``start`` to ``stop``, wherever they stand."""
        n = len(self.words)
        # Multiplying up to the text's end would depend on its length; the inverse power does not.
        value = (self._sums[:, stop] - self._sums[:, start]) * _inverse_powers(n)[:, start]
        value ^= value >> np.uint64(32)
        return value * _FACTORS[::-1, None]


_INVERSES = np.ones((2, 1), np.uint64)


def _inverse_powers(n: int) -> np.ndarray:
    """Inverse powers of the factors modulo 2**64, grown as longer texts come."""
    global _INVERSES
    if _INVERSES.shape[1] <= n:
        size = max(n + 1, 2 * _INVERSES.shape[1])
        rows = [np.full(size, pow(int(f), -1, 1 << 64), np.uint64) for f in _FACTORS]
        for row in rows:
            row[0] = 1
        _INVERSES = np.stack([np.multiply.accumulate(row) for row in rows])
    return _INVERSES


def blocks(words: _Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, end of windows, anchor position) of a text's blocks, in order."""
    n = len(words.words) - window + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    long = min(ANCHOR, window)
    at = np.arange(len(words.words) - long + 1)
    order = words.runs(at, at + long)[0]
    width = window - long + 1
    views = np.lib.stride_tricks.sliding_window_view(order, width)
    anchor = np.concatenate([views[i : i + _AT_ONCE].argmin(1) + np.arange(i, min(i + _AT_ONCE, n)) for i in range(0, n, _AT_ONCE)])
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    return first, np.append(first[1:], n), anchor[first]


def _index(window: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (doc_id, text_hash, block, anchor, span) of the blocks of each text."""
        for batch in batches:
            rows, parts = [], []
            for i, text in enumerate(batch.column(2)):
                words = _Words(text.as_py())
                first, end, anchor = blocks(words, window)
                if len(first):
                    rows.append(np.full(len(first), i))
                    parts.append(np.stack([
                        np.arange(len(first)), words.runs(anchor, anchor + min(ANCHOR, window))[1].view(np.int64),
                        *words.runs(first, end + window - 1).view(np.int64),
                    ]))
            if rows:
                block, anchor, span, check = np.concatenate(parts, 1)
                keys = batch.select([0, 1]).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(block.astype(np.int32)), pa.array(anchor), pa.array(span), pa.array(check)],
                    ["doc_id", "text_hash", "block", "anchor", "span", "check"],
                )
    return index


def _look_up_windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (doc_id, text_hash, start, first, second) of all windows of the listed blocks."""
        for batch in batches:
            for i, (text, listed) in enumerate(zip(batch.column(2), batch.column(3))):
                words = _Words(text.as_py())
                first, end, _ = blocks(words, window)
                wanted = np.sort(np.array(listed.as_py(), np.int64))
                start = np.concatenate([np.arange(first[b], end[b]) for b in wanted])
                one, two = words.runs(start, start + window).view(np.int64)
                keys = batch.select([0, 1]).take(pa.array(np.full(len(start), i)))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(start), pa.array(one), pa.array(two)], ["doc_id", "text_hash", "start", "one", "two"]
                )
    return windows


def _parse(window: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Joins copied blocks and windows into factors and removes their words."""
        for batch in batches:
            out = []
            for text, whole, single in zip(*(batch.column(k) for k in (1, 2, 3))):
                whole, single = whole.as_py() or [], single.as_py() or []
                if not whole and not single:
                    words = text_bytes(text.as_py()).split()
                    out.append((len(words), [], hashlib.sha256(b" ".join(words)).hexdigest()))
                    continue
                parsed = _Words(text.as_py())
                n = len(parsed.words)
                copied = np.zeros(n + 1, np.int64)
                first, end, _ = blocks(parsed, window)
                np.add.at(copied, first[whole], 1)
                np.add.at(copied, end[whole] + window - 1, -1)
                np.add.at(copied, single, 1)
                np.add.at(copied, np.array(single, np.int64) + window, -1)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(copied)[:n] > 0, [0]])))
                factors = edges.reshape(-1, 2).tolist()
                kept, at = [], 0
                for a, b in factors:
                    kept += parsed.words[at:a]
                    at = b
                kept += parsed.words[at:]
                out.append((n, factors, hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([x[k] for x in out], kind) for k, kind in enumerate((pa.int64(), pa.list_(pa.list_(pa.int64())), pa.string())))],
                ["doc_id", "n_words", "factors", "kept_sha256"],
            )
    return parse


def copied_passages(docs: DataFrame, stages: Stages, window: int = 50) -> DataFrame:
    """(doc_id, n_words, factors, kept_sha256) of every row of ``docs``.

    ``factors`` lists [start, end) word positions copied from documents with
    smaller ids: every word covered by a window of ``window`` words that also
    starts in such a document. ``kept_sha256`` digests the other words, joined
    by single spaces. A null text has no words, a text shorter than the window
    no factor. A row without id neither lends nor loses words. Rows with equal
    ids never lend to each other.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    index = stages.save(keyed.where("doc_id is not null").mapInArrow(
        _index(window), f"doc_id {kind}, text_hash long, block int, anchor long, span long, check long"
    ))
    spans = stages.save(
        index.groupBy("anchor", "span", "check").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    )
    # An anchor with one span has nothing to look up window by window.
    anchors = spans.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    known = spans.join(anchors, "anchor", "left").where("first_id < last_id or n > 1")
    met = stages.save(index.join(known, ["anchor", "span", "check"]).select(
        "doc_id", "text_hash", "block", (F.col("first_id") < F.col("doc_id")).alias("whole"),
        # One document stands for all that hold the span; the others copy it whole.
        (F.col("n").isNotNull() & (F.col("first_id") == F.col("doc_id"))).alias("partly"),
    ).where("whole or partly"))
    # What is known of documents grows with them: it is merged with the texts at every size, never broadcast.
    of = ["doc_id", "text_hash"]
    partly = met.where("partly").groupBy(of).agg(F.collect_set("block").alias("blocks"))
    windows = stages.save(keyed.join(partly.hint("merge"), of).select(*of, "text", "blocks").mapInArrow(
        _look_up_windows(window), f"doc_id {kind}, text_hash long, start long, one long, two long"
    ))
    first = windows.groupBy("one", "two").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    single = windows.join(first.where("first_id < last_id"), ["one", "two"]).where("doc_id > first_id")
    copied = stages.save(
        met.where("whole").select(*of, "block", F.lit(None).cast("long").alias("start"))
        .union(single.select(*of, F.lit(None).cast("int"), "start"))
        .groupBy(of).agg(F.collect_set("block").alias("whole"), F.collect_set("start").alias("single"))
    )
    return keyed.join(copied.hint("merge"), of, "left").select("doc_id", "text", "whole", "single").mapInArrow(
        _parse(window), f"doc_id {kind}, n_words long, factors array<array<long>>, kept_sha256 string"
    )
