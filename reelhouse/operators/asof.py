"""As-of join: what was known at the time of an event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_as_of(events: DataFrame, history: DataFrame, keys: Sequence[str], value: str, found_at: str, time: str = "timestamp") -> DataFrame:
    """Every row of ``events`` with the latest ``value`` that ``history`` held for its keys by then.

    Both tables have the ``keys`` and ``time``.  A value given at the very time
    of the event counts; of several at one time the greatest does, NULL below
    any other.  ``found_at`` is the time of the value found.  Events without
    one, or with a NULL key or time, keep NULLs in both columns.

    Both tables are put in one order per key and read once, so the work does
    not grow with the number of pairs.  History of keys without events leaves
    before the sort, and a key with very many rows spills instead of filling
    memory.
    """
    complete = [*keys, time]
    usable = F.lit(True)
    for name in complete:
        usable = usable & F.col(name).isNotNull()
    nothing = F.lit(None).cast(history.schema[value].dataType)
    row = F.struct(*events.columns)

    asked = events.where(usable)
    known = history.where(usable).select(*complete, value).join(asked.select(*keys).distinct(), list(keys), "left_semi")
    merged = known.select(*complete, F.lit(0).alias("_event"), F.col(value).alias("_value"), F.lit(None).cast(asked.select(row).schema[0].dataType).alias("_row"))
    merged = merged.union(asked.select(*complete, F.lit(1), nothing, row))
    # Values come before events of the same time, the greatest last.
    order = Window.partitionBy(*keys).orderBy(time, "_event", F.col("_value").asc_nulls_first())
    latest = F.last(F.when(F.col("_event") == 0, F.struct("_value", F.col(time).alias("_time"))), ignorenulls=True)
    found = merged.withColumn("_found", latest.over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    answered = found.where("_event = 1").select("_row.*", F.col("_found._value").alias(value), F.col("_found._time").alias(found_at))
    unusable = events.where(~usable).select("*", nothing.alias(value), F.lit(None).cast(events.schema[time].dataType).alias(found_at))
    return answered.union(unusable)


def tag_rating_asof(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each tag with the rating that its user had given the movie by then, and when."""
    return latest_as_of(tags, ratings, ["userId", "movieId"], "rating", "rated_at")
