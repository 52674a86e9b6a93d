"""Mixing sources to target weights: whole copies first, then a Pareto order sample for what is left.

Every document of a source gets the whole copies its source's target allows.
The rest of the target is a sample without replacement: each document draws a
random number u, and documents are taken in the order of the odds of u divided
by the odds of inclusion until the words left for the source are used up.  Longer
documents have better odds, as they have more to teach when read again.  As
the next document in that order may be too long for what is left, the order is
gone through again for those that still fit, which brings the words taken close
to the target without favouring any other kind of document by more than that gap.

Everything is DataFrame expressions.  Only sizes, sources and random numbers are
shuffled; each source's decision is a few cut-off points in its order, so texts
stay where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import materialise

WORD = r"[^\x20\x09-\x0D]+"
#: Slots that a source's order is cut into, so that no task sorts a whole source.
SLOTS = 4096
#: How often the order is gone through for documents that still fit.
PASSES = 4


def word_count(text: Column) -> Column:
    """The number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most_copies: int = 2) -> DataFrame:
    """Each source's size and target in words, from rows of ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words by them.  No target exceeds ``most_copies`` times
    its source's size; what is over goes to the others by weight, until none is
    above.  One row per source passes through one task here.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighted = totals.withColumn("weight", turn.cast("double")).withColumn("most", F.col("source_size") * most_copies)
    # Raising all targets together, sources fill up in the order of limit per weight.  For each source: the common
    # level if those before it are full and it and the rest share what is left.  The true level is the highest.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("source_size").over(everyone) * share - full
    level = left / F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    common = F.max("level").over(everyone)
    target = F.least(F.col("most").cast("double"), F.col("weight") * common)
    return weighted.withColumn("level", level).select("source", "source_size", "mean_size", target.alias("target"))


def _cut_offs(waiting: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per source, the last place in the order whose documents all fit into ``gap``, and the words they hold."""
    slot = F.floor(F.col("place") * SLOTS).cast("int")
    fitting = waiting.join(gaps, F.col("source").eqNullSafe(F.col("of_source"))).where("size > 0 and size <= gap").withColumn("slot", slot)
    per_slot = fitting.groupBy("of_source", "slot", "gap").agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("of_source").orderBy("slot")
    border = per_slot.withColumn("up_to", F.sum("words").over(so_far)).withColumn("before", F.col("up_to") - F.col("words"))
    # the first slot that doesn't fit whole, else the last one
    chosen = border.groupBy("of_source", "gap").agg(
        F.min(F.when(F.col("up_to") > F.col("gap"), F.struct("slot", "before"))).alias("first"), F.max(F.struct("slot", "before")).alias("last")
    )
    edge = chosen.select(F.col("of_source").alias("edge_source"), F.coalesce("first", "last").alias("edge"))
    at_edge = fitting.join(edge, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("slot") == F.col("edge.slot")))
    within = Window.partitionBy("edge_source").orderBy("place", "size")
    reached = at_edge.withColumn("taken", F.col("edge.before") + F.sum("size").over(within))
    inside = F.when(F.col("taken") <= F.col("gap"), F.struct("taken", "place"))
    found = reached.groupBy("edge_source", "gap", "edge").agg(F.max(inside).alias("cut"))
    return found.select(
        F.col("edge_source").alias("of_source"),
        "gap",
        F.coalesce("cut.place", F.col("edge.slot") / SLOTS - 1e-12).alias("cut"),
        F.coalesce("cut.taken", F.col("edge.before")).alias("taken"),
    )


def _place(key: Column, rest: Column, relative_size: Column, seed: int, length_power: float) -> Column:
    """A document's place in the Pareto order, scaled to 0 to 1: low places are taken first.

    ``key`` makes its random number.  ``rest`` is the chance of one more copy for
    a document of its source's mean size; others have ``relative_size`` to the
    ``length_power`` times those odds.  A factor common to a source's odds doesn't
    change the order, so the source's words decide how far down it is taken.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = (u / (1 - u)) / (rest / (1 - rest) * F.pow(relative_size, F.lit(length_power)))
    return odds / (1 + odds)


def plan_mix(
    docs: DataFrame, text: str = "text", identifier: str = "doc_id", source: str = "source",
    weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most_copies: int = 2, seed: int = 7,
    length_power: float = 0.5,
) -> DataFrame:
    """How often the mix takes each document: ``row`` (all its columns), ``size``, ``source_size``, ``target``, ``copies``.

    Draws depend on the seed, id and text alone, so a rerun takes the same
    documents.  The odds of one more copy grow with a document's size to the
    ``length_power``; 0 treats all sizes alike.  Null texts and texts without words have size 0 and only get
    whole copies; rows repeating id and text are drawn alike; a null source is
    a source of its own.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    all_columns = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    sized = docs.select(all_columns, F.col(source).alias("source"), word_count(F.col(text)).alias("size"), F.xxhash64(F.col(identifier), F.col(text)).alias("key"))
    sizes = materialise(spark, sized.select("source", "size", "key"), "mix-sizes")
    plan = materialise(spark, source_targets(sizes, weights, share, most_copies), "mix-targets")
    ratio = F.col("target") / F.greatest("source_size", F.lit(1))
    plan = plan.select(F.col("source").alias("of_source"), "source_size", "mean_size", "target", F.floor(ratio).cast("int").alias("whole"), (ratio - F.floor(ratio)).alias("rest"))

    relative_size = F.greatest("size", F.lit(1)) / F.greatest("mean_size", F.lit(1))
    place = F.when(F.col("rest") > 0, _place(F.col("key"), F.col("rest"), relative_size, seed, length_power)).otherwise(1.0)
    own = F.col("source").eqNullSafe(F.col("of_source"))
    waiting = materialise(spark, sizes.join(plan.select("of_source", "mean_size", "rest"), own).where("rest > 0").select("source", "size", place.alias("place")), "mix-order")
    gaps = plan.select("of_source", (F.col("rest") * F.col("source_size")).alias("gap"))
    cuts = None
    for _ in range(PASSES):
        found = materialise(spark, _cut_offs(waiting, gaps), "mix-cuts")
        step = found.select("of_source", F.struct("gap", "cut").alias("step"))
        cuts = step if cuts is None else cuts.union(step)
        taken = found.select(F.col("of_source").alias("cut_source"), F.col("gap").alias("limit"), "cut")
        waiting = waiting.join(taken, F.col("source").eqNullSafe(F.col("cut_source")), "left").where(
            "cut_source is null and limit is null or not (size <= limit and place <= cut)"
        ).select("source", "size", "place")
        gaps = found.select("of_source", (F.col("gap") - F.col("taken")).alias("gap"))
    steps = cuts.groupBy(F.col("of_source").alias("step_source")).agg(F.collect_list("step").alias("steps"))
    decisions = materialise(spark, plan.join(steps, F.col("of_source").eqNullSafe(F.col("step_source")), "left").drop("step_source"), "mix-plan")
    extra = (F.col("rest") > 0) & (F.col("size") > 0) & F.exists("steps", lambda s: (F.col("size") <= s["gap"]) & (place <= s["cut"]))
    copies = F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")
    return sized.join(decisions, own).select("row", "size", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each as many times as :func:`plan_mix` takes it, columns unchanged."""
    return plan_mix(docs, **options).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
