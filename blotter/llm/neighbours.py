"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours. Lists start from
the vectors on the same side of random planes and are refined by comparing the
neighbours of each vector with one another. Edges over the threshold are
links, and links form components. A list holds a vector's nearest only, so what
all links among the compared vectors connect is kept apart from the lists, as
bridges: two tight groups stay joined though every list fills with its own.

A list is saturated when all its entries are links: more may exist. Lists are
therefore enlarged to the whole component and its links counted in blocks,
without writing pairs out. Members close enough to the component's centre are
all linked with each other by the triangle inequality for angles, so a large
tight group is counted and not compared.

An audit compares a bounded sample of vectors with all others, a larger one
where few of them have links. While too small
a share of a vector's links lies inside components, on average over those that
have links, further rounds with fresh planes follow. A pair thus counts as much
as a member of a large group.
"""

from __future__ import annotations

import itertools
import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.graph import components
from blotter.llm.vectors import finite, matrix
from blotter.session import Stages

#: Neighbours on a list, and vectors compared with each other at once.
LIST, BLOCK = 10, 1024
#: Sets of random planes in a round at least, and the share of links that one round's planes may part in all sets.
TABLES, PARTED = 6, 0.01
#: Vectors that the audit compares with all others, at first and at most, and how many of them should have links.
AUDITED, MOST_AUDITED, LINKED = 512, 32768, 100
#: The average share of a vector's links to be found.
RECALL = 0.98

#: A bridge joins two vectors that links connect; its cosine is null unless it is on a list.
_EDGES = "a long, b long, cosine double, bridge boolean"


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _joined(linked: np.ndarray) -> np.ndarray:
    """The first member of each one's component, from a symmetric matrix of links with a true diagonal."""
    root = np.arange(len(linked))
    while True:
        low = np.where(linked, root, len(root)).min(axis=1)
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _nearest(ids: np.ndarray, unit: np.ndarray, reach: float, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest others with a cosine of at least ``reach``, LIST at most, and bridges, without a cosine."""
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, 2)
    root = _joined(cosine >= least)
    far = np.flatnonzero(root != np.arange(len(ids)))
    np.fill_diagonal(cosine, -2)
    if len(ids) > LIST:
        kth = np.partition(cosine, -LIST, axis=1)[:, -LIST]
        cosine[cosine < kth[:, None]] = -2
    i, j = np.nonzero(cosine >= reach)
    return np.append(ids[i], ids[far]), np.append(ids[j], ids[root[far]]), np.append(cosine[i, j], np.full(len(far), np.nan))


def _edge_table(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    a, b, cosine = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
    return pa.table({"a": a, "b": b, "cosine": pa.array(cosine, from_pandas=True), "bridge": np.isnan(cosine)})


def _trim(edges: DataFrame) -> DataFrame:
    """The nearest of each vector, and all bridges."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    pairs = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.bool_or("bridge").alias("bridge"))
    listed = pairs.withColumn("cosine", F.when(F.row_number().over(order) <= LIST, F.col("cosine")))
    return listed.where("cosine is not null or bridge")


def _tables(bits: int, least: float) -> int:
    """Sets of ``bits`` planes that leave a pair with cosine ``least`` together at least once, but for PARTED of such pairs."""
    together = (1 - math.acos(least) / math.pi) ** bits
    return TABLES if together == 1 else max(TABLES, math.ceil(math.log(PARTED) / math.log1p(-together)))


def _seed(nodes: DataFrame, bits: int, round_no: int, reach: float, least: float) -> DataFrame:
    """Edges between vectors that random planes do not part."""
    tables = _tables(bits, least)

    def side(batches):
        for batch in batches:
            x = _unit(matrix(batch.column(2)))
            for table in range(tables):
                planes = np.random.default_rng([round_no, table]).standard_normal((x.shape[1], max(bits, 1)))
                key = ((x @ planes > 0) @ (1 << np.arange(max(bits, 1)))) * (bits > 0)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(x), table)), pa.array(key.astype(np.int64))],
                    ["id", "part", "embedding", "planes", "side"],
                )

    kind = nodes.schema["embedding"].dataType.simpleString()
    dealt = nodes.select("id", "part", "embedding").mapInArrow(side, f"id long, part string, embedding {kind}, planes long, side long")
    cell = ["part", "planes", "side"]
    # Planes do not part a tight group, however large; its vectors are dealt over blocks by hash.
    sizes = dealt.groupBy(cell).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("id", "planes", F.lit(round_no)), F.col("blocks"))
    return dealt.join(sizes, cell).groupBy(*cell, block.alias("block")).applyInArrow(
        lambda group: _edge_table([_nearest(group["id"].to_numpy(), _unit(matrix(group["embedding"])), reach, least)]), _EDGES
    )


def _descend(nodes: DataFrame, lists: DataFrame, reach: float, least: float) -> DataFrame:
    """Edges between the neighbours of each vector, found through it."""
    lists = lists.where("cosine is not null")
    back = lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", F.lit(False).alias("bridge"))
    around = lists.union(_trim(back)).select(F.col("a").alias("middle"), F.col("b").alias("id")).distinct()
    around = around.join(nodes.select("id", "embedding"), "id")

    def meet(group: pa.Table) -> pa.Table:
        order = np.argsort(middle := group["middle"].to_numpy(), kind="stable")
        ids, unit = group["id"].to_numpy()[order], _unit(matrix(group["embedding"]))[order]
        cuts = np.flatnonzero(np.diff(middle[order])) + 1
        return _edge_table([_nearest(i, u, reach, least) for i, u in zip(np.split(ids, cuts), np.split(unit, cuts))])

    blocks = max(1, lists.count() // BLOCK)
    return around.groupBy(F.pmod(F.xxhash64("middle"), F.lit(blocks)).alias("block")).applyInArrow(meet, _EDGES)


def _count_links(members: DataFrame, least: float, stages: Stages) -> DataFrame:
    """(id, n_links) of ``members`` (id, root, embedding, copies), with their components' members only."""
    half = math.cos(math.acos(least) / 2) + 1e-9

    def sums(batches):
        for batch in batches:
            roots, at = np.unique(batch.column(0).to_numpy(), return_inverse=True)
            x = _unit(matrix(batch.column(1)))
            total = np.zeros((len(roots), x.shape[1]))
            np.add.at(total, at, x)
            yield pa.RecordBatch.from_arrays([pa.array(roots), pa.array(list(total), pa.list_(pa.float64()))], ["root", "total"])

    partial = members.select("root", "embedding").mapInArrow(sums, "root long, total array<double>")
    axes = partial.select("root", F.posexplode("total").alias("axis", "x")).groupBy("root", "axis").agg(F.sum("x").alias("x"))
    centers = axes.groupBy("root").agg(F.transform(F.array_sort(F.collect_list(F.struct("axis", "x"))), lambda p: p.x).alias("center"))
    product = F.aggregate(F.zip_with("embedding", "center", lambda x, c: x.cast("double") * c), F.lit(0.0), lambda s, x: s + x)
    norm = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    placed = stages.save(members.join(centers, "root").withColumn("core", product > norm("embedding") * norm("center") * half).drop("center"))
    sizes = placed.groupBy("root").agg(
        F.sum(F.when(F.col("core"), F.col("copies")).otherwise(0)).alias("core_size"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.ceil(F.count_if(~F.col("core")) / BLOCK).cast("int").alias("outer_parts"),
    )
    sized = placed.join(sizes, "root")
    inside = sized.select("id", F.when(F.col("core"), F.col("core_size") - 1).otherwise(F.col("copies") - 1).alias("n"))
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["root", "id", "embedding", "copies", "core"]
    open_ones = sized.where("outer_parts > 0")
    every = open_ones.select(*columns, F.lit(False).alias("outer"), own("parts").alias("part"), spread("outer_parts").alias("outer_part"))
    outer = open_ones.where("not core").select(*columns, F.lit(True).alias("outer"), own("outer_parts").alias("outer_part"), spread("parts").alias("part"))

    def compare(group: pa.Table) -> pa.Table:
        side, ids, copies = group["outer"].to_numpy(), group["id"].to_numpy(), group["copies"].to_numpy()
        unit, core = _unit(matrix(group["embedding"])), group["core"].to_numpy()
        linked = (unit[side] @ unit[~side].T >= least) & (ids[side][:, None] != ids[~side])
        # Links of outer members, and those that core members have with them.
        return pa.table({
            "id": np.concatenate([ids[side], ids[~side][core[~side]]]),
            "n": np.concatenate([linked @ copies[~side], (copies[side] @ linked)[core[~side]]]).astype(np.int64),
        })

    across = every.unionByName(outer).groupBy("root", "part", "outer_part").applyInArrow(compare, "id long, n long")
    return inside.union(across).groupBy("id").agg(F.sum("n").alias("n_links"))


def _audit(rooted: DataFrame, least: float, audited: int = AUDITED) -> tuple[float, int]:
    """Share of a vector's links that lie inside its component, on average over those of a sample that have links, and their number.

    The sample grows until enough of its vectors have links. The share is 1 if none has.
    """
    sample = rooted.orderBy(F.xxhash64("id"), "id").limit(audited).select("id", "part", "embedding", "root").toArrow()
    if not sample.num_rows:
        return 1.0, 0
    ids, parts, roots = sample["id"].to_numpy(), np.array(sample["part"].to_pylist(), object), sample["root"].to_numpy()
    unit = _unit(matrix(sample["embedding"]))

    def compare(batches):
        for batch in batches:
            other, part = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist(), object)
            others, root = _unit(matrix(batch.column(2))), batch.column(3).to_numpy()
            for start in range(0, len(ids), AUDITED):
                own = slice(start, start + AUDITED)
                # Just over the threshold, where rounding can't make a link that the search does not see.
                i, j = np.nonzero(unit[own] @ others.T >= least + 1e-9)
                i += start
                linked = (parts[i] == part[j]) & (ids[i] != other[j])
                i, j = i[linked], j[linked]
                every, found = np.bincount(i, minlength=len(ids)), np.bincount(i[roots[i] == root[j]], minlength=len(ids))
                some = np.flatnonzero(every)
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(every[some]), pa.array(found[some])], ["id", "all", "found"])

    counted = rooted.select("id", "part", "embedding", "root").mapInArrow(compare, "id long, all long, found long")
    shares = counted.groupBy("id").agg((F.sum("found") / F.sum("all")).alias("share"))
    share, linked = shares.agg(F.avg("share"), F.count("*")).first()
    if linked < LINKED and len(ids) == audited < MOST_AUDITED:
        return _audit(rooted, least, audited * 8)
    return (1.0 if share is None else share), linked


def near_duplicates(vectors: DataFrame, least: float, stages: Stages) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked when their labels are equal and their cosine is at
    least ``least``. A vector that is null, zero or holds null or non-finite
    components has no links, nor has one without label or id; it is a
    component of its own. Vectors of different lengths are never linked.
    Equal rows are linked with each other, rows with one id share its result.
    """
    usable = finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.where(usable).select(
        "vec_id", "embedding", F.concat_ws(" ", F.size("embedding").cast("string"), F.col("label").cast("string")).alias("part")
    )
    # Copies of one vector stand as one node.
    nodes = stages.save(rows.groupBy("part", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    largest = nodes.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    bits = min(40, max(0, math.ceil(math.log2(largest / BLOCK * 2))))
    reach = 2 * least * least - 1  # two neighbours of one vector are linked only if both are at least as near
    lists = None
    for round_no in itertools.count():
        seeds = _seed(nodes, bits, round_no, reach, least)
        seeded = stages.save(_trim(seeds if lists is None else lists.union(seeds)))
        lists = stages.save(_trim(seeded.union(_descend(nodes, seeded, reach, least))))
        stages.retire(seeded)
        links = lists.where(F.col("bridge") | (F.col("cosine") >= least)).select("a", "b")
        roots = components(links, stages)
        rooted = stages.save(nodes.join(roots, F.col("id") == F.col("node"), "left").select(nodes["*"], F.coalesce("root", "id").alias("root")))
        recall, linked = _audit(rooted, least)
        logging.getLogger(__name__).info("round %d: recall %.4f over %d audited vectors with links", round_no + 1, recall, linked)
        if recall >= RECALL:
            break
    counts = _count_links(rooted, least, stages)
    classes = rooted.join(counts, "id").select("part", "embedding", "n_links", F.col("root").alias("component_id"))
    linked = rows.join(classes, ["part", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
