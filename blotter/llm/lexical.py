"""Ranked search for documents by the words they share with a set of items.

An index holds, for each block of documents, a posting list per term. The
terms are dealt to a few owners, rare terms to the first. A bundle of items
and one block of documents travels from owner to owner: each adds what its
terms contribute to the bundle's scores and passes it on. Documents that the
terms still to come cannot lift among the best of their block are left behind
on the way, so common terms rarely make documents enter. The best of each
block are ranked once more per item.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.text import text_bytes
from blotter.session import Stages

#: Documents and postings after which a block is full, and items of a bundle.
BLOCK, POSTINGS, BUNDLE = 16_384, 4_000_000, 256
#: Owners that a bundle visits.
OWNERS = 4
#: Bits of the filter by which the index leaves out terms of no item.
SLOTS = 1 << 22
#: No occurrence count makes a term contribute more than this times its weight.
MOST = 1_000_000

_TERM_BYTES = bytes(
    c if c > 127 or chr(c).isalnum() else 32 for c in (ord(chr(b).lower()) if b < 128 else b for b in range(256))
)


def terms(text: str | None) -> list[bytes]:
    """Runs of digits, letters and all non-ASCII characters, A to Z in lower case, as UTF-8."""
    return text_bytes(text).translate(_TERM_BYTES).split()


def _item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, times) of the items' texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(terms(t)) for t in batch.column(1).to_pylist()]
            own = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
            columns = [batch.column(0).take(pa.array(own)), pa.array([t for c in counts for t in c], pa.binary()), pa.array([n for c in counts for n in c.values()], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "term", "times"])

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.where("item_id is not null").select("item_id", "text").mapInArrow(count, f"item_id {kind}, term binary, times long")
    return found.groupBy("item_id", "term").agg(F.sum("times").alias("times"))


def _filter(item_terms: DataFrame) -> bytes:
    """A bit for each slot that a term of an item falls on, at most ``SLOTS`` of them."""
    slot = F.crc32("term") % SLOTS
    parts = item_terms.groupBy(F.floor(slot / 32768).alias("part")).agg(F.bitmap_construct_agg(slot % 32768).alias("bits"))
    bits = bytearray(SLOTS // 8)
    for part in parts.collect():
        bits[part["part"] * 4096 : (part["part"] + 1) * 4096] = part["bits"]
    return bytes(bits)


def index(docs: DataFrame, slots: bytes) -> DataFrame:
    """(block, term, ids, places, counts): posting lists of blocks of documents.

    A row without a term lists a block's documents and how many terms each
    has; the others list in which of them, by place, a term occurs how often.
    Terms whose slot isn't set are left out.
    """
    schema = pa.schema([("block", pa.int64()), ("term", pa.binary()), ("ids", pa.list_(pa.int64())), ("places", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(np.frombuffer(slots, np.uint8), bitorder="little").tobytes()
        block = TaskContext.get().partitionId() << 32
        ids, lengths, size, lists = array("q"), array("i"), 0, defaultdict(lambda: (array("i"), array("i")))

        def full() -> pa.RecordBatch:
            rows = [(None, ids, None, lengths)] + [(term, None, *found) for term, found in lists.items()]
            listed = lambda k: pa.array([None if r[k] is None else np.asarray(r[k]) for r in rows], schema.field(k + 1).type)
            columns = [pa.array(np.full(len(rows), block)), pa.array([r[0] for r in rows], pa.binary()), listed(1), listed(2), listed(3)]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms(text.as_py())
                if not words:
                    continue
                for word, times in Counter(words).items():
                    if wanted[crc32(word) % SLOTS]:
                        places, counts = lists[word]
                        places.append(len(ids))
                        counts.append(times)
                        size += 1
                ids.append(name)
                lengths.append(len(words))
                if len(ids) >= BLOCK or size >= POSTINGS:
                    yield full()
                    block += 1
                    ids, lengths, size = array("q"), array("i"), 0
                    lists.clear()
        if ids:
            yield full()

    found = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return found.mapInArrow(invert, "block long, term binary, ids array<long>, places array<int>, counts array<int>")


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest score of each row, 0 where there are fewer."""
    return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.zeros(len(scores), np.int64)


def _visit(owner: int, last: bool, n: int, length: int, k: int):
    """What an owner does with a bundle: (bundle, its postings for that block) to the bundle as it travels on."""

    def visit(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        row = {c: bundle[c].combine_chunks().flatten() for c in ("ids", "lengths", "items", "bounds", "at_item", "at_doc", "score")}
        ids, lengths, at_item, at_doc, score = (row[c].to_numpy() for c in ("ids", "lengths", "at_item", "at_doc", "score"))
        bounds = row["bounds"].to_numpy().reshape(len(row["items"]), OWNERS + 1)
        scores = np.zeros((len(bounds), len(ids)), np.int64)
        scores[at_item, at_doc] = score
        closed = bounds[:, owner] < _kth(scores, k)
        left_out = closed[:, None] & (scores == 0)
        weight = 8 * (100 - 75 + 75 * lengths.astype(np.int64) * n // length)
        for places, counts, askers in zip(postings["places"], postings["counts"], postings["askers"]):
            at, times = places.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
            part = 1_000_000_000 * times // (1000 * times + weight[at])
            who = askers.values
            scores[np.ix_(who.field("item").to_numpy(), at)] += who.field("points").to_numpy()[:, None] * part
        scores[left_out] = 0
        worst = _kth(scores, k)
        item, doc = np.nonzero((scores > 0) & (scores + bounds[:, owner + 1, None] >= worst[:, None]))
        value = scores[item, doc]
        if last:
            order = np.lexsort((ids[doc], -value, item))
            first = np.searchsorted(item[order], item[order])
            best = order[np.arange(len(order)) - first < k]
            return pa.table({"item_id": row["items"].take(pa.array(item[best])), "doc_id": ids[doc[best]], "score": value[best]})
        new = {"at_item": pa.array([item.astype(np.int32)]), "at_doc": pa.array([doc.astype(np.int32)]), "score": pa.array([value])}
        return pa.table({c: new.get(c, bundle[c]) for c in bundle.column_names})

    return visit


def rank(docs: DataFrame, items: DataFrame, k: int, stages: Stages) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents that score highest for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text. A document's
    score sums over the item's terms, repeats included, the term's weight
    times a share that rises with its occurrences and falls with the length
    of the document. All scores are whole numbers above 0; equal ones rank by
    doc_id. Null and empty texts have no terms: such documents don't count,
    and such items find nothing. Rows without an id take no part. Documents
    that share an id count each for itself; items that do count as one text.
    """
    item_terms = stages.save(_item_terms(items))
    lists = stages.save(index(docs, _filter(item_terms)))
    blocks, postings = lists.where("term is null"), lists.where("term is not null")
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    n, length = (int(v or 0) for v in blocks.agg(F.sum(F.size("ids")), F.sum(total)).first())

    spread = postings.groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("df") + 1)))
    weighted = stages.save(item_terms.join(spread, "term").withColumn("weight", weight).where("weight > 0"))
    cuts = weighted.groupBy("term").agg(F.first("weight").alias("weight"), F.first("df").alias("df")).agg(
        F.percentile("weight", [1 - (i + 1) / OWNERS for i in range(OWNERS - 1)], F.col("df"))
    ).first()[0] or []
    owner = sum((F.col("weight") < c).cast("int") for c in cuts) if cuts else F.lit(0)

    groups = max(1, -(-weighted.agg(F.count_distinct("item_id")).first()[0] // BUNDLE))
    asked = weighted.select(
        F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("bundle"), "item_id", "term", owner.alias("owner"), (F.col("weight") * F.col("times")).alias("points")
    )
    still = F.array(*[F.sum(F.when(F.col("owner") >= i, F.col("points") * MOST).otherwise(0)) for i in range(OWNERS + 1)])
    place = F.row_number().over(Window.partitionBy("bundle").orderBy("item_id")) - 1
    places = stages.save(asked.groupBy("bundle", "item_id").agg(still.alias("bounds")).withColumn("item", place))
    members = places.groupBy("bundle").agg(F.sort_array(F.collect_list(F.struct("item", "item_id", "bounds"))).alias("m"))
    askers = asked.join(places.select("item_id", "item"), "item_id").groupBy("bundle", "term", "owner").agg(F.collect_list(F.struct("item", "points")).alias("askers"))
    wanted = postings.join(askers, "term").select(
        *[F.col(c).alias(c) for c in ("bundle", "block", "owner", "places", "counts", "askers")]  # columns of its own for the cogroup
    )

    none = lambda of: F.array().cast(f"array<{of}>")
    bundles = blocks.select("block", "ids", F.col("counts").alias("lengths"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("bundle"))
    bundles = bundles.join(members, "bundle").select(
        "bundle", "block", "ids", "lengths", F.col("m.item_id").alias("items"), F.flatten("m.bounds").alias("bounds"),
        none("int").alias("at_item"), none("int").alias("at_doc"), none("long").alias("score"),
    )
    kind = items.schema["item_id"].dataType.simpleString()
    found, travelling = f"item_id {kind}, doc_id long, score long", bundles.schema
    for i in range(OWNERS):
        last = i == OWNERS - 1
        mine = wanted.where(F.col("owner") == i).groupBy("bundle", "block")
        bundles = bundles.groupBy("bundle", "block").cogroup(mine).applyInArrow(_visit(i, last, n, length, k), found if last else travelling)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return bundles.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
