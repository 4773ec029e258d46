"""Mixing sources to target sizes by hash thresholds.

Every document gets a fixed hash. A source whose target is t words of its s
words takes all its documents floor(t / s) times, and once more those whose
hash lies below a threshold that makes up the rest. The threshold comes from
histograms: words summed by source and hash bucket show in which bucket the
budget runs out, and only that bucket is split further. Where the document at
the threshold is large for its source, later and smaller ones fill the gap up
to thresholds of their own. No document is sorted, and a source that holds most
of the data costs partial sums like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.text import word_count
from blotter.session import Stages

HASH_BITS = 60
#: Bits of the hash that one histogram resolves.
BUCKET_BITS = 10
#: Share of its target that a source may miss while smaller documents could make up for it.
MISS = 0.001
ANY_SIZE = (1 << 63) - 1


def document_hash() -> Column:
    """A hash of 60 bits that rows with the same id and text share."""
    return F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def weigh_in_turn(sizes: DataFrame, weights: tuple[float, ...], stages: Stages) -> DataFrame:
    """``sizes`` (source, source_size) plus ``weight``: the weights in turn, by code point, null last.

    Ranks sources within ranges and adds the ranges' counts, so that no task
    sorts all of them.
    """
    dealt = stages.save(
        sizes.repartitionByRange(F.col("source").isNull(), "source").sortWithinPartitions(F.col("source").isNull(), "source")
        .withColumn("row", F.monotonically_increasing_id())
    )
    part = F.shiftright("row", 33)
    parts = dealt.groupBy(part.alias("part")).count()
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    ranked = dealt.withColumn("part", part).join(parts.select("part", before.alias("before")), "part")
    rank = F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    return ranked.select("source", "source_size", turn.alias("weight"))


def share_out(weighted: DataFrame, most_repeats: float) -> DataFrame:
    """``weighted`` plus ``target``: all words shared by weight, at most ``most_repeats`` times a source's size.

    What a capped source cannot take is shared by weight among the others
    until none is above its cap. Each round is one sum over the sources.
    """
    cap = F.col("source_size") * float(most_repeats)
    level, capped = 0.0, -1
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    while True:
        above = F.col("weight") * level >= cap
        held, open_weight, n = weighted.agg(
            F.sum(F.when(above, cap).otherwise(0.0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight"))), F.count_if(above)
        ).first()
        if n == capped or not open_weight:
            return weighted.withColumn("target", F.least(cap, F.col("weight") * level))
        level, capped = (total - held) / open_weight, n


def run_out(sized: DataFrame, budgets: DataFrame, stages: Stages) -> DataFrame:
    """Where each budget runs out over its source's documents in the order of their hashes.

    ``budgets`` has of (the source), rest (the budget), since and most:
    documents count from the hash ``since`` on if they have ``most`` words or
    fewer. Gives of, below and end (the hashes of the first document that no
    longer fits lie between them), rest (what is left there), size (of that
    document) and excess (the words that taking it would cost too many). The last
    two are null where all documents fit. A source of which no document counts
    has no row.
    """
    zero, none = F.lit(0).cast("long"), F.lit(None)
    state = stages.save(budgets.select(
        "*", zero.alias("below"), zero.alias("end"), none.cast("long").alias("size"), none.cast("double").alias("excess"), F.lit(False).alias("done")
    ))
    for bits in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        wanted = state.where(~F.col("done"))
        if wanted.isEmpty():
            break
        inside = F.col("source").eqNullSafe(F.col("of")) & (F.col("hash") >= F.col("since")) & (F.col("words") <= F.col("most")) & (
            F.shiftright("hash", bits + BUCKET_BITS) == F.shiftright("below", bits + BUCKET_BITS)
        )
        sums = sized.withColumnRenamed("size", "words").join(wanted, inside).groupBy("of", "rest", F.shiftright("hash", bits).alias("bucket")).agg(
            F.sum("words").alias("words"), F.max("words").alias("size"), (F.min("hash") == F.max("hash")).alias("single")
        )
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        left = F.col("rest") - F.col("upto") + F.col("words")
        cut = sums.withColumn("upto", upto).groupBy(F.col("of").alias("cut_of")).agg(
            F.min(F.when(F.col("upto") > F.col("rest"), F.struct("bucket", "single", "size", left.alias("left"), (F.col("words") - left).alias("excess")))).alias("cut"),
            F.max("upto").alias("total"),
        )
        after = stages.save(
            wanted.join(cut, F.col("of").eqNullSafe(F.col("cut_of")) & F.col("total").isNotNull()).select(
                "of", F.coalesce("cut.left", F.col("rest") - F.col("total")).alias("rest"), "since", "most",
                F.coalesce(F.shiftleft("cut.bucket", bits), F.lit(1 << HASH_BITS)).alias("below"),
                F.coalesce(F.shiftleft(F.col("cut.bucket") + 1, bits), F.lit(1 << HASH_BITS)).alias("end"),
                "cut.size", "cut.excess", F.coalesce("cut.single", F.lit(True)).alias("done"),
            ).union(state.where("done"))
        )
        stages.retire(state)
        state = after
    return state.drop("since", "most", "done")


def thresholds(sized: DataFrame, targets: DataFrame, stages: Stages) -> DataFrame:
    """``targets`` plus ``whole`` (times all documents are taken) and ``cuts`` (see :func:`once_more`).

    ``sized`` has source, size and hash. The first cut lies where the budget
    runs out. If more than MISS of the target is missing there, the rest goes
    to later documents small enough for it, up to a cut of their own, and so
    on. In the end the document at one of the cuts is taken as well if that
    comes nearer to the target than all cuts that follow.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = stages.save(targets.select(
        "*", whole.alias("whole"), (F.col("target") - whole * F.col("source_size")).alias("rest"), F.lit(0).cast("long").alias("since"),
        F.lit(ANY_SIZE).alias("most"), F.array().cast("array<struct<most: long, below: long, end: long, excess: double>>").alias("cuts"),
    ))
    while True:  # each cut looks at smaller documents than the one before
        short = state.where((F.col("rest") > F.col("target") * MISS) & (F.col("most") > 0))
        if short.isEmpty():
            break
        cut = run_out(sized, short.select(F.col("source").alias("of"), "rest", "since", "most"), stages)
        cut = cut.select("of", F.struct("below", "end", "rest", "size", "excess").alias("cut"))
        found = F.col("cut").isNotNull()
        after = stages.save(state.join(cut, F.col("source").eqNullSafe(F.col("of")) & F.col("cut").isNotNull(), "left").select(
            *targets.columns, "whole", F.coalesce("cut.rest", "rest").alias("rest"), F.coalesce("cut.below", "since").alias("since"),
            # Rows equal to the one that did not fit are left out with it. Nothing is left to try where all fit.
            F.coalesce(F.least(F.floor("cut.rest"), F.col("cut.size") - 1, F.when(F.col("cut.size").isNull(), 0)), F.lit(0)).alias("most"),
            F.when(found, F.array_append("cuts", F.struct("most", "cut.below", "cut.end", "cut.excess"))).otherwise(F.col("cuts")).alias("cuts"),
        ))
        stages.retire(state)
        state = after
    nearest = F.array_min(F.transform("cuts", lambda c, i: F.when(c.excess.isNotNull(), F.struct(c.excess.alias("excess"), i.alias("at")))))
    stop = F.when(nearest.excess < F.col("rest"), nearest.at)
    upto = F.filter("cuts", lambda c, i: stop.isNull() | (i <= stop))
    cuts = F.transform(upto, lambda c, i: F.struct(c.most.alias("most"), F.when(i == stop, c.end).otherwise(c.below).alias("below")))
    return state.select(*targets.columns, "whole", cuts.alias("cuts"))


def once_more(size: Column) -> Column:
    """1 for a document with ``hash`` that one of the ``cuts`` takes, else 0.

    A cut takes documents of ``most`` words or fewer with hashes under
    ``below``. ``size`` is looked at only where a cut asks for it.
    """
    takes = lambda c: (F.col("hash") < c.below) & ((c.most == ANY_SIZE) | (size <= c.most))
    return F.exists("cuts", takes).cast("long")


def plan_mix(sized: DataFrame, weights: tuple[float, ...], most_repeats: float, stages: Stages) -> DataFrame:
    """One row per source: source_size, weight, target, whole and cuts."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return thresholds(sized, share_out(weigh_in_turn(sizes, weights, stages), most_repeats), stages)


def mix_sizes(docs: DataFrame, weights: tuple[float, ...], most_repeats: float, stages: Stages) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row of ``docs``.

    ``size`` counts words and ``taken`` the words the mix takes, repeats
    included. A null text has size zero; a null source is a source of its own,
    ranked last. Rows that share id and text are taken alike.
    """
    sized = stages.save(docs.select("doc_id", "source", word_count("text").alias("size"), document_hash().alias("hash")))
    plan = plan_mix(sized, weights, most_repeats, stages).withColumnRenamed("source", "of")
    times = F.col("whole") + once_more(F.col("size"))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken")
    )


def mix(docs: DataFrame, weights: tuple[float, ...], most_repeats: float, stages: Stages) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it."""
    sized = stages.save(docs.select("source", word_count("text").alias("size"), document_hash().alias("hash")))
    plan = plan_mix(sized, weights, most_repeats, stages).select(F.col("source").alias("of"), "whole", "cuts")
    rows = docs.select(F.struct("*").alias("row"), document_hash().alias("hash"))
    times = (F.col("whole") + once_more(word_count("row.text"))).cast("int")
    taken = rows.join(plan, F.col("row.source").eqNullSafe(F.col("of"))).select("row", times.alias("times")).where("times > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")
