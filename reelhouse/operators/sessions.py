"""Visits: runs of a user's ratings without a long pause.

Time is cut into slots of the length of the pause.  Two ratings in one slot
are always less than the pause apart, so a slot is never divided between two
visits.  Ratings are dealt by user and slot and counted there, and only slots
are put in order: a user has at most one row per slot, however many ratings.

Most visits lie within one slot, whose counts are theirs.  Only the ratings of
longer visits are looked at again, to count their different movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_rating_sessions(ratings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``userId, session_start, session_end, num_ratings, num_movies`` for every visit.

    A rating that comes ``gap_seconds`` or more after the user's previous one
    opens a new visit.  Rows without a user or time are left out; rows without
    a movie count as ratings only.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    timed = (
        ratings.where(F.col("userId").isNotNull() & F.col("timestamp").isNotNull())
        .select("userId", F.floor(F.unix_micros("timestamp") / gap).alias("slot"), "movieId", "timestamp")
        .where("slot IS NOT NULL")  # as the join below asks for, so that both uses share one shuffle
        .repartition("userId", "slot")
    )
    counts = [F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("num_ratings"), F.count_distinct("movieId").alias("num_movies")]
    slots = timed.groupBy("userId", "slot").agg(F.min("timestamp").alias("session_start"), *counts)

    in_time = Window.partitionBy("userId").orderBy("slot")
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    placed = slots.select(
        "*",
        F.coalesce(start - F.lag(end).over(in_time) >= gap, F.lit(True)).alias("opens"),
        F.coalesce(F.lead(start).over(in_time) - end >= gap, F.lit(True)).alias("closes"),
    )
    columns = ["userId", "session_start", "session_end", "num_ratings", "num_movies"]
    within_a_slot = placed.where("opens AND closes").select(*columns)
    opening = F.last(F.when(F.col("opens"), F.col("session_start")), ignorenulls=True).over(in_time)
    # The counts' order holds for every slot; asking for it keeps the columns that the shuffles above are shared by.
    longer = placed.where("NOT (opens AND closes) AND num_ratings >= num_movies").select("userId", "slot", opening.alias("session_start"))
    over_slots = timed.join(longer, ["userId", "slot"]).groupBy("userId", "session_start").agg(*counts)
    return within_a_slot.unionByName(over_slots.select(*columns))
