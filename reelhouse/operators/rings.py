"""Dense groups of users and movies, as leads to vote manipulation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.graph import connected_components
from reelhouse.session import discard_work_dir, work_dir

#: Added to user ids where users and movies are nodes of one graph, so that they differ and movies come first.
_USERS_FROM = 1 << 33


def dense_core(links: DataFrame, k: int) -> DataFrame:
    """The links left when users and movies with fewer than ``k`` links are removed until none is left.

    ``links`` has distinct ``userId, movieId``.  Each round counts links where
    they stand, takes out users and then movies, and is written to the shared
    checkpoint folder, so the next one reads only what remains.
    """
    spark = links.sparkSession
    root, scratch = work_dir(spark, "core"), work_dir(spark, "core-rounds")
    links.select("userId", "movieId").write.parquet(f"{scratch}/0")
    current = spark.read.parquet(f"{scratch}/0")
    before, number = current.count(), 0
    while before:
        for side in ("userId", "movieId"):
            number += 1
            sparse = current.groupBy(side).count().where(F.col("count") < k).select(side)
            current.join(sparse, side, "left_anti").write.parquet(f"{scratch}/{number}")
            current = spark.read.parquet(f"{scratch}/{number}")
        left = current.count()
        if left == before:
            break
        before = left
    current.write.parquet(f"{root}/links")
    discard_work_dir(spark, scratch)
    return spark.read.parquet(f"{root}/links")


def rater_rings(latest: DataFrame, k: int = 5, top_mark: float = 5.0) -> DataFrame:
    """``kind, id, ring, links`` for every user and movie of the dense core of top marks.

    ``latest`` has one rating per user and movie.  In the core, every user gave
    the top mark to at least ``k`` of its movies and every movie got it from at
    least ``k`` of its users.  A ring is a connected part, named after its
    least movie.
    """
    core = dense_core(latest.where(F.col("rating") == top_mark).select("userId", "movieId"), k)
    user = F.col("userId").cast("bigint") + _USERS_FROM
    rings = connected_components(core.sparkSession, core.select(F.col("movieId").cast("bigint"), user))
    members = core.groupBy(F.col("movieId").cast("bigint").alias("node")).agg(F.count(F.lit(1)).alias("links"))
    members = members.union(core.groupBy(user.alias("node")).agg(F.count(F.lit(1)).alias("links")))
    is_user = F.col("node") > F.lit(_USERS_FROM >> 1)
    return members.join(rings, "node").select(
        F.when(is_user, "user").otherwise("movie").alias("kind"),
        (F.col("node") - F.when(is_user, F.lit(_USERS_FROM)).otherwise(F.lit(0))).cast("int").alias("id"),
        F.col("component").cast("int").alias("ring"),
        "links",
    )
