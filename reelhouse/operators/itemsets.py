"""Sets of movies that many of the same users like."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.session import materialise


def liked_sets(latest: DataFrame, min_rating: float = 4.0, min_share: float = 0.01, min_size: int = 3) -> DataFrame:
    """``movies, num_movies, num_users`` for every set of ``min_size`` movies or more that is liked often enough.

    ``latest`` has one rating per user and movie.  A set counts if at least
    ``min_share`` of the users who like any movie like all of it.

    Movies that are too rare on their own can't be in such a set and leave
    before the users' lists are built.  Spark's FP-growth then grows only sets
    that are frequent, each group of movies in its own task.
    """
    spark = latest.sparkSession
    likes = materialise(
        spark, latest.where(F.col("rating") >= min_rating).select("userId", "movieId").distinct(), "likes"
    )
    fans = likes.select("userId").distinct().count()
    # Exact: 0.07 * 100 is more than 7 in floating point.
    least = max(1, math.ceil(Fraction(str(min_share)) * fans))
    frequent = likes.groupBy("movieId").count().where(F.col("count") >= least).select("movieId")
    lists = (
        likes.join(frequent, "movieId")
        .groupBy("userId")
        .agg(F.collect_list("movieId").alias("items"))
        .where(F.size("items") >= min_size)
        .select("items")
    )
    lists = materialise(spark, lists, "liked-lists")
    kept = lists.count()
    if kept < least:
        return spark.createDataFrame([], T.StructType.fromDDL("movies array<int>, num_movies int, num_users bigint"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Half a user less, so that rounding the share back to users gives exactly ``least``.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / kept, numPartitions=parts).fit(lists).freqItemsets
    return found.where(F.size("items") >= min_size).select(
        F.array_sort("items").alias("movies"), F.size("items").alias("num_movies"), F.col("freq").alias("num_users")
    )
