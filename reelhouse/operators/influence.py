"""Movies that the fans of a hand-picked list lead to: a random walk that keeps returning to the list.

The walk alternates between movies and users.  Per link, the chance of being at
a movie after two more steps is the mean of its users' chances, and theirs the
mean of their movies', so one round is two averages over the links.  Averages
never leave the range they are taken from.  That range therefore bounds what all
later rounds can still add, and the rounds end once the bound is small enough.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import discard_work_dir, work_dir


def movie_influence(links: DataFrame, seeds: Iterable[int], jump: float = 0.15, tolerance: float = 0.0005) -> DataFrame:
    """``movieId, score``: the share of steps that an endless walk from ``seeds`` spends at each movie.

    ``links`` has distinct ``userId, movieId``, all alike.  At each step the
    walk jumps to a random seed with chance ``jump``, or follows a random link.
    Every score is within ``tolerance`` of the exact one, as a share of it.
    Seeds without a link are ignored; without any other there are no rows.
    """
    spark = links.sparkSession
    root, scratch = work_dir(spark, "influence"), work_dir(spark, "influence-rounds")
    links.select("userId", "movieId").write.parquet(f"{scratch}/given")
    given = spark.read.parquet(f"{scratch}/given")
    user_links = given.groupBy("userId").agg(F.count(F.lit(1)).alias("user_links"))
    movie_links = given.groupBy("movieId").agg(F.count(F.lit(1)).alias("movie_links"))
    given.join(movie_links, "movieId").join(user_links, "userId").write.parquet(f"{scratch}/links")
    all_links = spark.read.parquet(f"{scratch}/links")

    start = movie_links.where(F.col("movieId").isin(sorted(set(seeds)))).select("movieId", (1 / F.col("movie_links")).alias("chance"))
    started = start.count()
    start.select("movieId", (F.col("chance") / max(started, 1)).alias("chance")).withColumn("total", F.col("chance")).write.parquet(f"{scratch}/0")
    current, reached, number = spark.read.parquet(f"{scratch}/0"), 0, 0
    follow = (1 - jump) ** 2
    while started:
        number += 1
        users = all_links.join(current.select("movieId", "chance"), "movieId").groupBy("userId").agg(
            (F.sum("chance") / F.max("user_links")).alias("chance")
        )
        movies = all_links.join(users, "userId").groupBy("movieId").agg((F.sum("chance") / F.max("movie_links")).alias("chance"))
        added = F.coalesce("total", F.lit(0.0)) + F.col("chance") * follow**number
        movies.join(current.select("movieId", "total"), "movieId", "left").select("movieId", "chance", added.alias("total")).write.parquet(f"{scratch}/{number}")
        current = spark.read.parquet(f"{scratch}/{number}")
        state = current.agg(F.count("*"), F.min("chance"), F.max("chance"), F.min("total")).first()
        # All later rounds together add between ``low`` and ``high`` times this to any movie.
        rest, (count, low, high, least) = follow ** (number + 1) / (1 - follow), state
        if count == reached and rest * (high - low) / 2 <= tolerance * (least + rest * low):
            current = current.withColumn("total", F.col("total") + rest * (low + high) / 2)
            break
        reached = count
    current.join(movie_links, "movieId").select("movieId", (jump * F.col("total") * F.col("movie_links")).alias("score")).write.parquet(f"{root}/scores")
    discard_work_dir(spark, scratch)
    return spark.read.parquet(f"{root}/scores")
