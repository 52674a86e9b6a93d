"""Connected components of large graphs, and of the user-movie rating graph.

Edges are rewired until every component is a star around its least node.  One
round has two steps.  First every node hands its larger neighbours on to the
least node around it, then it hands on its smaller neighbours and itself.  Both
keep components as they are and shorten paths, chains included, so the number
of rounds grows with the logarithm of the graph's size.

Each round's edges are written to the shared checkpoint folder, which cuts the
lineage: a lost executor recomputes one round.  Earlier rounds are removed once
the result is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import discard_work_dir, work_dir


def _hand_on_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _hand_on_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge; a component is named after its least node.

    ``edges`` has two columns of one orderable type.  Direction, repeats and
    edges with a NULL end don't matter; an edge from a node to itself makes it
    a component of its own unless other edges join it.
    """
    root, scratch = work_dir(spark, "components"), work_dir(spark, "components-rounds")
    ends = edges.toDF("a", "b").where("a is not null and b is not null")
    ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{scratch}/0")
    nodes = spark.read.parquet(f"{scratch}/0").selectExpr("explode(array(a, b)) AS node").distinct()
    current, before, number = spark.read.parquet(f"{scratch}/0").where("a > b"), None, 0
    while True:
        number += 1
        _hand_on_smaller(_hand_on_larger(current)).write.parquet(f"{scratch}/{number}")
        current = spark.read.parquet(f"{scratch}/{number}")
        # The edges are a fixed point exactly when all components are stars.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component")).write.parquet(f"{root}/nodes")
    discard_work_dir(spark, scratch)
    return spark.read.parquet(f"{root}/nodes")


def movie_components(spark: SparkSession, ratings: DataFrame) -> DataFrame:
    """``movieId, component, component_movies`` for every non-NULL movie of ``ratings``.

    Two movies rated by one user are in one component; it is enough to tie each
    of a user's movies to the least of them.
    """
    rated = ratings.where(F.col("movieId").isNotNull()).select("userId", "movieId")
    least = rated.where(F.col("userId").isNotNull()).groupBy("userId").agg(F.min("movieId").alias("least"))
    tied = rated.join(least, "userId").select("movieId", "least").distinct()
    alone = rated.select("movieId", F.col("movieId").alias("least")).distinct()
    found = connected_components(spark, tied.union(alone))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_movies"))
    return found.join(sizes, "component").select(F.col("node").alias("movieId"), "component", "component_movies")
