"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint takes the majority of every bit over the hashes of
its word shingles, so documents that share most shingles differ in few bits.
Fingerprints within a bit budget are found by a self-join over their binary
trie: two nodes are walked down together, each differing bit is charged to the
pair, and a pair over the budget is dropped with everything below it.

To spread the join, the bits are split into one part more than the budget, so
that two linked fingerprints agree in at least one part. For each part a trie is
built that begins with it, and only node pairs that agree in all of it are
followed. Its top is cut where subtrees hold few enough fingerprints for one
task; each node pair that reaches the cut becomes a group of one shuffle. A
fingerprint is thus sent once per part, however many there are, and more often
only where a crowded part has to be cut below its own bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.graph import components, stars
from blotter.llm.text import text_bytes
from blotter.session import Stages

HASH_SEED = 42
#: Fingerprints below one node of the cut, unless that would take over MOST_NODES nodes.
SUBTREE = 16_384
MOST_NODES = 4_096
#: Bits by which a heavy node of the cut is refined at once, fewer where that would give over MOST_COUNTS counts.
STEP, MOST_COUNTS = 12, 65_536
_LOW_BITS = np.uint64(0x0101010101010101)


def majority(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set in over half of ``hashes`` (uint64)."""
    n = len(hashes)
    # 255 hashes at most are added in one byte per bit position, eight positions at a time.
    rows = np.zeros((-(-n // 255), 255), np.uint64)
    rows.ravel()[:n] = hashes
    counts = np.empty((8, 8), np.int64)
    for k in range(8):
        sums = ((rows >> np.uint64(k)) & _LOW_BITS).sum(1, dtype=np.uint64)
        counts[:, k] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int(np.packbits(counts.ravel() * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's lower-cased word shingles, repeats included.

    A text with fewer words than a shingle counts as one shingle; a text
    without words, like a null one, has the fingerprint zero.
    """
    words = text_bytes(text).lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    return majority(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n))


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row of ``docs``; the last two are longs."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(marks)], ["doc_id", "text_hash", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        mark, f"doc_id {kind}, text_hash long, fingerprint long"
    )


def walk(a: np.ndarray, b: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of ``a`` and ``b`` (sorted uint64) that differ in at most ``budget`` bits.

    ``a is b`` joins a set with itself and gives each pair once.
    """
    same = a is b
    found_a, found_b = [], []
    pairs = np.array([[0, len(a), 0, len(b), 0]], np.int64)

    def compare(leaves: np.ndarray) -> None:
        sizes = (leaves[:, 1] - leaves[:, 0]) * (leaves[:, 3] - leaves[:, 2])
        for part in np.array_split(np.arange(len(leaves)), 1 + int(sizes.sum()) // 4_000_000):
            rows, n = leaves[part], sizes[part]
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            width = np.repeat(rows[:, 3] - rows[:, 2], n)
            i, j = np.repeat(rows[:, 0], n) + k // width, np.repeat(rows[:, 2], n) + k % width
            near = (np.bitwise_count(a[i] ^ b[j]) <= budget) & ((i < j) if same else True)
            found_a.append(a[i[near]])
            found_b.append(b[j[near]])

    for bit in range(63, -1, -1):
        small = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2]) <= 16
        compare(pairs[small])
        pairs = pairs[~small]
        if not len(pairs):
            break
        ones_a, ones_b = (np.concatenate([[0], np.cumsum((x >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]) for x in (a, b))
        al, ah, bl, bh, spent = pairs.T
        am, bm = ah - (ones_a[ah] - ones_a[al]), bh - (ones_b[bh] - ones_b[bl])
        twin = (al == bl) & same  # a node with itself: one of its two mixed pairs is enough
        mixed = np.stack([am, ah, bl, bm, spent + 1], 1)[~twin]
        pairs = np.concatenate([
            np.stack([al, am, bl, bm, spent], 1), np.stack([am, ah, bm, bh, spent], 1),
            np.stack([al, am, bm, bh, spent + 1], 1), mixed,
        ])
        pairs = pairs[(pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3]) & (pairs[:, 4] <= budget)]
    else:
        compare(pairs)
    return np.concatenate(found_a), np.concatenate(found_b)


def cut_trie(marks: DataFrame, subtree: int) -> tuple[set[tuple[int, int]], list[tuple[int, int]]]:
    """Inner nodes and leaves, as (depth, prefix), of the trie's top over distinct ``marks``.

    Works on counts by prefix, never on the fingerprints: a leaf holds at
    most ``subtree`` of them, or a 4096th of all if that is more, so the
    number of nodes is bounded however many fingerprints there are.
    """
    most = max(subtree, marks.count() // MOST_NODES)
    inner, leaves, heavy, depth = set(), [], [0], 0
    while heavy:
        step = min(STEP, 64 - depth, max(1, (MOST_COUNTS // len(heavy)).bit_length() - 1))
        prefix = lambda bits: F.shiftrightunsigned("fingerprint", 64 - bits) if bits else F.lit(0).cast("long")
        rows = marks.where(prefix(depth).isin(heavy)).groupBy(prefix(depth + step).alias("p")).count().collect()
        counts = [{(r["p"] % 2**64) >> (step - d): 0 for r in rows} for d in range(step + 1)]
        for r in rows:
            for d in range(step + 1):
                counts[d][(r["p"] % 2**64) >> (step - d)] += r["count"]
        front, heavy = list(counts[0]), []
        for d in range(step + 1):
            wide = [p for p in front if counts[d][p] > most and depth + d < 64]
            leaves += [(depth + d, p) for p in front if counts[d][p] <= most or depth + d == 64]
            if d == step:
                heavy = wide
            else:
                inner |= {(depth + d, p) for p in wide}
                front = [c for p in wide for c in (2 * p, 2 * p + 1) if c in counts[d + 1]]
        depth += step
    return inner, sorted(leaves, key=lambda x: x[1] << (64 - x[0]))


def node_pairs(inner: set[tuple[int, int]], leaves: list[tuple[int, int]], budget: int, equal: int) -> list[tuple[int, int]]:
    """Positions in ``leaves`` of the pairs whose prefixes agree in ``equal`` bits and differ in at most ``budget`` others."""
    place = {x: i for i, x in enumerate(leaves)}
    pairs, todo = [], [((0, 0), (0, 0), 0)]
    while todo:
        u, v, spent = todo.pop()
        if spent > budget or not ((u in inner or u in place) and (v in inner or v in place)):
            continue
        if u in place and v in place:
            pairs.append((place[u], place[v]))
            continue
        down = lambda x: [(x[0] + 1, 2 * x[1] + bit) for bit in (0, 1)] if x in inner else [x]
        for x in down(u):
            for y in down(v):
                if u == v and x > y:
                    continue
                # Charged only while both nodes descend by the same bit; each task compares whole values anyway.
                charge = u[0] == v[0] and u in inner and v in inner and (x[1] ^ y[1]) & 1
                todo.append((x, y, spent + charge * (1 if u[0] >= equal else budget + 1)))
    return pairs


def _group_numbers(turned: DataFrame, budget: int, equal: int, subtree: int):
    """A function from fingerprints (uint64) to (row, group, side) of the node pairs they belong to."""
    inner, leaves = cut_trie(turned, subtree)
    starts = np.array([p << (64 - d) for d, p in leaves], np.uint64)
    pairs = np.array(node_pairs(inner, leaves, budget, equal), np.int64).reshape(-1, 2)
    groups, other = np.arange(len(pairs)), pairs[:, 0] != pairs[:, 1]
    leaf = np.concatenate([pairs[:, 0], pairs[other, 1]])
    order = np.argsort(leaf, kind="stable")
    group, side = np.concatenate([groups, groups[other]])[order], (np.arange(len(leaf)) >= len(pairs))[order]
    first = np.searchsorted(leaf[order], np.arange(len(leaves) + 1))

    def numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.searchsorted(starts, values, "right") - 1
        n = first[at + 1] - first[at]
        place = np.repeat(first[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(np.arange(len(values)), n), group[place], side[place]

    return numbers


def near_fingerprints(marks: DataFrame, budget: int, subtree: int = SUBTREE) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``budget`` bits of each other.

    Fingerprints of one connected group stay connected; edges that others
    already imply within a task are left out.
    """
    width = 64 // (budget + 1)
    turns = [part * width for part in range(budget + 1)]
    turned = lambda bits: F.shiftleft("fingerprint", bits).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - bits)) if bits else F.col("fingerprint")
    numbers = [_group_numbers(marks.select(turned(bits).alias("fingerprint")), budget, width, subtree) for bits in turns]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            bits = values.view(np.uint64)
            for part, turn in enumerate(turns):
                row, group, side = numbers[part](bits << np.uint64(turn) | bits >> np.uint64(64 - turn) if turn else bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), part)), pa.array(group), pa.array(side), pa.array(values[row])], ["part", "pair", "side", "value"]
                )

    def join(group: pa.Table) -> pa.Table:
        values, side = group["value"].to_numpy().view(np.uint64), group["side"].to_numpy()
        a = np.sort(values[~side])
        x, y = walk(a, np.sort(values[side]) if side.any() else a, budget)
        x, y = stars(x.view(np.int64), y.view(np.int64))
        return pa.table({"a": x, "b": y})

    return (
        marks.select("fingerprint").mapInArrow(deal, "part long, pair long, side boolean, value long")
        .groupBy("part", "pair").applyInArrow(join, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int, budget: int, stages: Stages) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``budget`` bits are linked;
    ``component_id`` is the smallest doc_id that links reach. Rows without
    words share the fingerprint zero and are linked like any other. Null ids
    never name a component unless it has no other; repeated rows each get
    their row, and an empty table an empty result.
    """
    marks = stages.save(fingerprints(docs, shingle))
    first = stages.save(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(near_fingerprints(first, budget), stages)
    named = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    ids = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return marks.join(named.join(ids, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id"
    )


def one_of_each(docs: DataFrame, shingle: int, budget: int, stages: Stages) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest doc_id.

    Among rows with that id the smallest text hash decides; of rows equal in
    both, one stays. Columns are those of ``docs``.
    """
    marked = near_duplicates(docs, shingle, budget, stages)
    group = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    best = marked.groupBy("component_id", group.alias("g")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("k")
    )
    keep = best.select(F.col("k.doc_id").alias("keep_id"), F.col("k.text_hash").alias("keep_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("h"))
    same = F.col("row.doc_id").eqNullSafe(F.col("keep_id")) & (F.col("h") == F.col("keep_hash"))
    return rows.join(keep.hint("merge"), same).dropDuplicates(["keep_id", "keep_hash"]).select("row.*")
