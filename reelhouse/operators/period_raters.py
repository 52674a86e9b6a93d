"""Distinct raters of any span of days, from stored summaries.

Each day's raters are kept as a HyperLogLog sketch, and so are those of every
aligned block of 2, 4, 8 ... days.  Any span is put together from a few blocks,
so a question reads a handful of sketches of fixed size and no rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Blocks have up to 2 to this power of days; longer spans take several of the longest.
_LEVELS = 12
#: 2 to this power of registers: an error of about 0.8 % of the raters.
_PRECISION = 14


def store_rater_summary(ratings: DataFrame, path: str) -> None:
    """Replaces the summary at ``path`` by one of ``ratings``; rows without a user or time are left out."""
    day = F.floor(F.unix_seconds("timestamp") / 86400).cast("int")
    daily = ratings.where(F.col("userId").isNotNull() & F.col("timestamp").isNotNull()).groupBy(day.alias("day")).agg(
        F.hll_sketch_agg("userId", _PRECISION).alias("raters")
    )
    blocks = daily.select(F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))).alias("level"), "day", "raters")
    (
        blocks.groupBy("level", F.expr("shiftright(day, level)").alias("block"))
        .agg(F.hll_union_agg("raters").alias("raters"))
        .write.mode("overwrite")
        .parquet(path)
    )


def _blocks() -> Column:
    """The fewest aligned blocks that make up the days from ``a`` up to but not including ``b``."""
    per_level = [
        # A block is taken where the next longer one would reach beyond the span.
        f"filter(array(if({low} % 2 != 0, {low}, null), if({high} % 2 != 0, {high} - 1, null)), i -> i is not null and {low} < {high})"
        if level < _LEVELS
        else f"if({low} < {high}, sequence({low}, {high} - 1), array())"
        for level in range(_LEVELS + 1)
        for low, high in [(f"(-shiftright(-a, {level}))", f"shiftright(b, {level})")]
    ]
    numbered = [f"transform({blocks}, i -> struct({level} as level, i as block))" for level, blocks in enumerate(per_level)]
    return F.expr(f"concat({', '.join(numbered)})")


def raters_in_periods(spark: SparkSession, path: str, periods: DataFrame) -> DataFrame:
    """``first_day, last_day, approx_users`` for each different period, from the summary at ``path`` alone.

    ``periods`` has a first and a last day, both included.  A user counts once
    per period.  Periods without ratings give 0.
    """
    asked = periods.toDF("first_day", "last_day").distinct()
    bounds = asked.withColumn("a", F.unix_date("first_day")).withColumn("b", F.unix_date("last_day") + 1)
    parts = bounds.select("first_day", "last_day", F.explode_outer(_blocks()).alias("part"))
    return (
        parts.select("first_day", "last_day", "part.*")
        .join(spark.read.parquet(path), ["level", "block"], "left")
        .groupBy("first_day", "last_day")
        .agg(F.hll_union_agg("raters").alias("raters"))
        .select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("raters"), F.lit(0)).cast("bigint").alias("approx_users"))
    )
