"""Exact top-k search by inner product with a cover tree on both sides.

Vectors gather around pivots. A group of queries and a group of candidates only
meet if the pivots and covering radii of the two allow an inner product as large
as those that k candidates of some group are sure to reach. Groups are cut into
blocks of bounded size, so each pair of blocks is one task. A task builds a cover
tree over its queries and one over its candidates and descends both together. A
pair of nodes is dropped when the largest inner product that their centres and
covering radii allow lies below the worst k-th score of the queries in the node.
The best k of each block are ranked once more per query.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.vectors import finite, matrix

#: Rows of a block of candidates and of a block of queries.
BLOCK, QUERY_BLOCK = 4096, 2048
#: Points below which a node is not split, and points its parts must hold on average to be worth a visit each.
LEAF, PART = 32, 8
#: Candidates scored at a time.
STRIP = 1024
#: Pivots at most. More rows make more blocks a pivot.
PIVOTS = 512
#: Below this size all sums of products are exact in doubles.
EXACT = 2.0**53
_NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """Points within ``radius`` of ``center``; a node without children holds them itself."""

    center: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray) -> Node:
    """A tree whose nodes halve the radius from level to level.

    The centres below a node lie further apart than half its radius, and each
    point belongs to the first that covers it. Points so scattered that most
    of them would be centres stay together in one node.
    """
    far = np.linalg.norm(x - x[0], axis=1)
    root = Node(x[0], float(far.max()), np.arange(len(x)))
    todo = [root]
    while todo:
        node = todo.pop()
        if len(node.points) <= LEAF or node.radius == 0:
            continue
        left, center, parts = node.points, node.center, []
        while len(left) and len(parts) * PART <= LEAF + len(node.points) - len(left):
            far = np.linalg.norm(x[left] - center, axis=1)
            near = far <= node.radius / 2
            if near.any():
                parts.append(Node(center, float(far[near].max()), left[near]))
                left = left[~near]
            center = x[left[0]] if len(left) else center
        if not len(left):
            node.children = parts
            todo += parts
    return root


class _Best:
    """The k best scores of each query so far with their ids, best first; ties go to the smaller id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.scores, self.ids = np.full((n, k), _NONE), np.zeros((n, k), np.int64)

    def worst(self, rows: np.ndarray) -> np.ndarray:
        return self.scores[rows, -1]

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each of ``rows`` and a column for each of ``ids``."""
        least = self.worst(rows)
        if scores.shape[1] > self.k and (least == _NONE).any():
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        i, j = np.nonzero((scores >= least[:, None]) & (scores > _NONE))
        hit = np.unique(i)
        held = rows[hit]
        row = np.concatenate([np.repeat(hit, self.k), i])
        score = np.concatenate([self.scores[held].ravel(), scores[i, j]])
        name = np.concatenate([self.ids[held].ravel(), ids[j]])
        order = np.lexsort((name, ~score, row))  # ~ turns the order round and never overflows
        top = order[np.searchsorted(row[order], hit)[:, None] + np.arange(self.k)]
        self.scores[held], self.ids[held] = score[top], name[top]


def bounds(a: np.ndarray, a_radii: np.ndarray, b: np.ndarray, b_radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of a point near each centre in ``a`` with one near each in ``b``."""
    a_size, b_size = np.linalg.norm(a, axis=1)[:, None], np.linalg.norm(b, axis=1)
    between = a @ b.T
    reach = a_size * b_radii + a_radii[:, None] * (b_size + b_radii)
    reach += 1e-9 * (1 + a_size * b_size + reach)  # never rules out a tie by rounding
    return between - reach, between + reach


def inner_products(a: np.ndarray, b: np.ndarray, without: np.ndarray) -> np.ndarray:
    """Exact inner products (long) of rows of whole numbers, and _NONE where ``without`` is true.

    One that a long may not hold is an error.
    """
    scores = a @ b.T
    size = np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)
    if size.max(initial=0) < EXACT:
        whole = scores.astype(np.int64)
    elif ((np.abs(scores) + 1e-12 * size < 2.0**63) | without).all():
        whole = a.astype(np.int64) @ b.astype(np.int64).T  # sums may wrap round on the way, but end right
    else:
        raise OverflowError("an inner product may be too large for a 64-bit integer; use a smaller scale")
    whole[without] = _NONE
    return whole


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> _Best:
    """The k best candidates of each query among ``data``, not counting rows with its own id.

    Both hold whole numbers as doubles.
    """
    best = _Best(len(queries), k)

    def visit(q: Node, nodes: list[Node]) -> None:
        """Nodes are those of the data tree that earlier steps could not rule out."""
        while nodes:
            centers = np.stack([n.center for n in nodes])
            radii = np.array([n.radius for n in nodes])
            most = bounds(q.center[None], np.array([q.radius]), centers, radii)[1][0]
            order = np.argsort(-most)
            nodes = [nodes[i] for i in order[most[order] >= best.worst(q.points).min()]]
            if q.children:
                break
            points = np.concatenate([n.points for n in nodes if not n.children] or [np.zeros(0, np.int64)])
            for start in range(0, len(points), STRIP):
                strip = points[start:start + STRIP]
                scores = inner_products(queries[q.points], data[strip], query_ids[q.points][:, None] == ids[strip])
                best.add(q.points, scores, ids[strip])
            nodes = [c for n in nodes for c in n.children]
        below = [c for n in nodes for c in (n.children or [n])]
        for child in q.children:
            visit(child, below)

    visit(cover_tree(queries), [cover_tree(data)])
    return best


def meetings(pivots: np.ndarray, radii: np.ndarray, sizes: np.ndarray, asked: np.ndarray, asked_radii: np.ndarray, k: int) -> np.ndarray:
    """Whether each group of queries (rows) has to meet each group of candidates.

    ``sizes`` counts the different ids of each group of candidates. One with more
    than k holds k candidates for any query, besides its own row.
    """
    least, most = bounds(asked, asked_radii, pivots, radii)
    sure = np.where(sizes > k, least, -np.inf).max(1, initial=-np.inf)
    return most >= sure[:, None]


def _fit(pivots: list[np.ndarray], width: int) -> np.ndarray:
    """The pivots for vectors of ``width`` components, cut or filled with zeros."""
    fitted = np.zeros((len(pivots), width))
    for row, pivot in zip(fitted, pivots):
        row[: len(pivot)] = pivot[:width]
    return fitted


def _nearest(pivots: list[np.ndarray], scale: int):
    """A column function: number of the nearest pivot of a vector and the distance to it."""

    def place(vectors: pa.Array) -> pa.Array:
        widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        near, far = np.zeros(len(vectors), np.int32), np.zeros(len(vectors))
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            x, centers = np.floor(scale * matrix(vectors.take(pa.array(rows)))), _fit(pivots, width)
            if np.abs(x).max() >= 2.0**63:
                raise OverflowError("a component is too large for a 64-bit integer; use a smaller scale")
            near[rows] = np.argmin((centers**2).sum(1) - 2 * (x @ centers.T), axis=1)
            far[rows] = np.linalg.norm(x - centers[near[rows]], axis=1)
        return pa.StructArray.from_arrays([pa.array(near), pa.array(far)], ["pivot", "far"])

    return F.arrow_udf(place, "pivot int, far double")


def _plan(cells: list, asked: list, pivots: list[np.ndarray], k: int) -> tuple[list, list]:
    """How groups are cut into blocks, and the blocks that each one meets.

    Takes (width, pivot, rows, radius, ids) of the groups of candidates and of
    queries. Gives for both sides (width, pivot, first block, blocks, ranges of
    blocks of the other side).
    """
    plans = ([], [])
    for width in sorted({c[0] for c in asked}):
        sides, first = [[c for c in side if c[0] == width] for side in (cells, asked)], []
        centers = _fit(pivots, width)
        for side, size in zip(sides, (BLOCK, QUERY_BLOCK)):
            counts = [-(-c[2] // size) for c in side]
            first.append(np.cumsum([0, *counts]).tolist())
        data, queries = ([np.array(x) for x in zip(*side)] for side in sides)
        meet = meetings(centers[data[1]], data[3], data[4], centers[queries[1]], queries[3], k)
        for plan, side, own, other, met in zip(plans, sides, first, first[::-1], (meet.T, meet)):
            ranges = list(zip(other, [x - 1 for x in other[1:]]))
            plan += [(width, c[1], own[i], own[i + 1] - own[i], [ranges[j] for j in np.flatnonzero(met[i])]) for i, c in enumerate(side)]
    return plans


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows of ``vectors`` for each query.

    Components x count as floor(scale * x); the score is their exact inner
    product, and one that a long can't hold is an error. ``vectors`` has vec_id
    and embedding. Vectors that are null, empty or hold null or non-finite
    components take no part, as rows without id do. Vectors meet only those of
    their own length. Rows that share an id count as one, by its best score.
    """
    spark = vectors.sparkSession
    rows = vectors.where(finite("embedding") & (F.size("embedding") > 0) & F.col("vec_id").isNotNull()).select(
        "vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"), F.size("embedding").alias("width")
    )
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    parts, query_parts = (min(PIVOTS, max(1, -(-count // size))) for count, size in ((n, BLOCK), (n_queries, QUERY_BLOCK)))
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(parts, query_parts)).select("embedding").collect()
    pivots = [np.floor(scale * np.array(r["embedding"], float)) for r in drawn]

    def gathered(some: DataFrame, count: int) -> tuple[DataFrame, list]:
        placed = some.withColumn("near", _nearest(pivots[:count], scale)("embedding"))
        cells = placed.groupBy("width", "near.pivot").agg(F.count("*"), F.max("near.far"), F.count_distinct("vec_id"))
        return placed.select("vec_id", "embedding", "width", F.col("near.pivot").alias("pivot")), [tuple(r) for r in cells.collect()]

    (data, cells), (asked, asked_cells) = gathered(rows, parts), gathered(rows.where("is_query"), query_parts)
    plans = _plan(cells, asked_cells, pivots, k)

    def dealt(some: DataFrame, plan: list, own: str, other: str) -> DataFrame:
        """Rows with the number of their block and of each block they meet; a plan has a row per pivot and width."""
        plan = spark.createDataFrame(plan, "width int, pivot int, first int, blocks int, meets array<struct<a: int, b: int>>")
        block = F.col("first") + F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")
        met = some.join(F.broadcast(plan), ["width", "pivot"]).select("vec_id", "embedding", "width", block.alias(own), F.explode("meets").alias("meets"))
        return met.select("vec_id", "embedding", "width", F.lit(own == "query_part").alias("asks"), own, F.explode(F.sequence("meets.a", "meets.b")).alias(other))

    def block(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        x, ids = np.floor(scale * matrix(group["embedding"])), group["vec_id"].to_numpy()
        if not asks.any() or asks.all():
            return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": ids[:0]})
        # With so many places, k different ids are among the best even where rows share an id.
        places = k * int(np.unique(ids[~asks], return_counts=True)[1].max())
        best = search(x[asks], ids[asks], x[~asks], ids[~asks], places)
        row, place = np.nonzero(best.scores > _NONE)
        return pa.table({"query_id": ids[asks][row], "vec_id": best.ids[row, place], "score": best.scores[row, place]})

    both = dealt(data, plans[0], "part", "query_part").unionByName(dealt(asked, plans[1], "query_part", "part"))
    found = both.groupBy("width", "part", "query_part").applyInArrow(block, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
