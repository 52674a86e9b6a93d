"""Removing users from the staged tables for good."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schemas import TAGS
from reelhouse.session import discard_work_dir, work_dir
from reelhouse.sources import tables


def erase_users(spark: SparkSession, ratings_path: str, tags_path: str, user_ids: Iterable[int]) -> None:
    """Rewrites the stored ratings and tags without the rows of ``user_ids``.

    All other rows stay as they are, those without a user id included.  Both
    tables are replaced as a whole, so no file keeps a removed row, not even
    that of a bucket which held nothing else.  Scratch copies of earlier jobs
    that were interrupted are not searched: let the checkpoint folder expire.
    """
    stays = ~F.coalesce(F.col("userId").isin(list(user_ids)), F.lit(False))
    scratch = work_dir(spark, "erase")

    def replace(path: str, rows: DataFrame, name: str, column: str | None) -> None:
        rows.where(stays).write.parquet(f"{scratch}/{name}")
        tables.rewrite_table(spark, path, [f"{scratch}/{name}"], column, whole=True)

    tables.finish_interrupted_rewrite(spark, ratings_path)
    ratings, buckets = tables.read_ratings_with_bucket(spark, ratings_path, [tables.DELIVERED_AT])
    replace(ratings_path, ratings, "ratings", tables.bucket_column(buckets))
    tables.finish_interrupted_rewrite(spark, tags_path)
    replace(tags_path, tables.read_staged(spark, tags_path, TAGS), "tags", None)
    discard_work_dir(spark, scratch)
