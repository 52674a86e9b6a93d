"""Staged tables as Parquet directories under caller-given paths.

Ratings are stored split by a bucket of ``movieId`` so that the number of
directories stays bounded as the catalogue grows, and so that a lookup or an
upsert touches only the buckets it needs.  The bucket column is named
``movie_bucket_<n>``: the count travels with the table itself and any later
writer or reader recovers it from the schema.  NULL movie ids go to bucket -1
(an ``isin`` over buckets would otherwise never select them).

A job that changes a stored table first writes the new rows elsewhere, notes
them beside the table, then writes them over it (:func:`rewrite_table`).  When
it is stopped in between, the next such job finds the note and finishes first.
"""

from __future__ import annotations

import json
import posixpath
import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.schemas import MOVIES, RATINGS, TAGS
from reelhouse.session import child_names, discard_work_dir, path_exists, work_dir

DEFAULT_BUCKETS = 16
NULL_BUCKET = -1
#: When a stored row's file was delivered; the merge of landed files orders deliveries by it.
DELIVERED_AT = T.StructField("delivered_at", T.TimestampType(), True)
_BUCKET_COLUMN = re.compile(r"^movie_bucket_(\d+)$")


def bucket_column(buckets: int) -> str:
    """Partition column name that records the bucket count."""
    return f"movie_bucket_{buckets}"


def movie_bucket(movie_id: Column | str, buckets: int) -> Column:
    """``movieId`` modulo ``buckets`` taken non-negative, -1 for NULL."""
    c = F.col(movie_id) if isinstance(movie_id, str) else movie_id
    return F.coalesce(F.pmod(c, F.lit(buckets)), F.lit(NULL_BUCKET))


def bucket_of(movie_id: int | None, buckets: int) -> int:
    """The bucket of one literal movie id, as :func:`movie_bucket` computes it."""
    return NULL_BUCKET if movie_id is None else movie_id % buckets


def with_movie_bucket(ratings: DataFrame, buckets: int) -> DataFrame:
    return ratings.withColumn(bucket_column(buckets), movie_bucket("movieId", buckets))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replaces the whole table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_bucketed_ratings(ratings: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Replaces the ratings table with ``buckets`` + 1 directories at most.

    ``rebalance`` on the bucket column groups each bucket's rows into few
    tasks, so files per bucket stay few, while AQE splits a bucket that is too
    large for one task (a popular movie) instead of writing it in a single
    task.  Rows are sorted by movie within a file so Parquet row-group
    statistics can skip other movies of the same bucket.
    """
    _note_rewrite(ratings.sparkSession, path, None)
    col = bucket_column(buckets)
    staged = (
        with_movie_bucket(ratings, buckets)
        .hint("rebalance", col)
        .sortWithinPartitions(col, "movieId")
    )
    write_table(staged, path, [col])


def append_ratings(ratings: DataFrame, path: str) -> None:
    """Adds rows to the bucketed ratings table, in new files of their buckets."""
    buckets = stored_bucket_count(ratings.sparkSession, path) or DEFAULT_BUCKETS
    with_movie_bucket(ratings, buckets).write.mode("append").partitionBy(bucket_column(buckets)).parquet(path)


def rebucket_ratings(spark: SparkSession, path: str, buckets: int) -> None:
    """Replaces the ratings table by one with ``buckets`` movie buckets and few files in each.

    Every row is kept, with its delivery time.  The new count is recorded in
    the table's partition column, so later merges and lookups use it.
    """
    finish_interrupted_rewrite(spark, path)
    stored, before = read_ratings_with_bucket(spark, path, [DELIVERED_AT])
    scratch = work_dir(spark, "rebucket")
    with_movie_bucket(stored.drop(bucket_column(before)), buckets).write.parquet(f"{scratch}/rows")
    rewrite_table(spark, path, [f"{scratch}/rows"], bucket_column(buckets), whole=True)
    discard_work_dir(spark, scratch)


def rewrite_table(spark: SparkSession, path: str, parts: list[str], column: str | None = None, whole: bool = False) -> None:
    """Writes the rows of the Parquet folders ``parts`` over the table, in the staged layout.

    Only the buckets of ``column`` that occur in ``parts`` are replaced, or the
    ``whole`` table.  Columns of ``parts`` whose names start with ``_`` are left out.
    """
    _note_rewrite(spark, path, {"parts": parts, "column": column, "whole": whole})
    _write_parts(spark, path, parts, column, whole)
    _note_rewrite(spark, path, None)


def finish_interrupted_rewrite(spark: SparkSession, path: str) -> None:
    """Completes a rewrite of the table that an earlier job noted but did not finish."""
    note = _note_path(path)
    if not path_exists(spark, note):
        return
    line = spark.read.text(note).first()
    if line and (pending := json.loads(line[0])):
        _write_parts(spark, path, **pending)
        _note_rewrite(spark, path, None)


def _note_path(path: str) -> str:
    folder, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(folder, f"_{name}.rewrite")


def _note_rewrite(spark: SparkSession, path: str, pending: dict | None) -> None:
    # A table that was never rewritten has no note, and none is needed to say so.
    if pending or path_exists(spark, _note_path(path)):
        note = spark.range(0, 1, 1, 1).select(F.lit(json.dumps(pending)).alias("value"))
        note.write.mode("overwrite").text(_note_path(path))


def _write_parts(spark: SparkSession, path: str, parts: list[str], column: str | None, whole: bool) -> None:
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [spark.read.parquet(part) for part in parts])
    rows = rows.select([name for name in rows.columns if not name.startswith("_")])
    if column is None:
        write_table(rows, path)
        return
    (
        rows.hint("rebalance", column)
        .sortWithinPartitions(column, "movieId")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def write_ratings_by_movie(ratings: DataFrame, path: str) -> None:
    """Replaces the ratings table with one directory per distinct ``movieId``.

    Kept for comparison: the directory count grows with the catalogue, which
    is why :func:`write_bucketed_ratings` is the default layout.
    """
    write_table(ratings.hint("rebalance", "movieId"), path, ["movieId"])


def stored_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Bucket count recorded in the table's partition column, None if not bucketed or empty.

    Only the top-level folder names are listed (at most ``n + 1`` of them), not
    every file of the table.
    """
    names = child_names(spark, path)
    if names is None:
        try:
            names = spark.read.parquet(path).columns
        except AnalysisException:
            return None
    for name in names:
        match = _BUCKET_COLUMN.match(name.split("=", 1)[0])
        if match:
            return int(match.group(1))
    return None


def read_staged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a staged table in its declared column order, hiding storage-only columns.

    Works for any directory layout: partition columns that are part of the
    schema (``movieId`` in the per-movie layout) take their declared type, and
    an empty table reads as no rows.
    """
    frame = spark.read.schema(schema).parquet(path)
    return frame.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    return read_staged(spark, path, MOVIES)


def read_tags(spark: SparkSession, path: str) -> DataFrame:
    return read_staged(spark, path, TAGS)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    return read_staged(spark, path, RATINGS)


def read_ratings_with_bucket(
    spark: SparkSession, path: str, extra: list[T.StructField] | None = None
) -> tuple[DataFrame, int]:
    """The stored ratings with their bucket column (and ``extra`` stored columns), and the bucket count.

    Files written without an ``extra`` column read it as NULL.
    """
    buckets = stored_bucket_count(spark, path)
    if buckets is None:
        if spark.read.schema(RATINGS).parquet(path).inputFiles():
            raise ValueError(f"ratings table at {path} is not bucketed by movie")
        # An empty table holds no rows to place, so any count is consistent;
        # the first write records the default in the bucket column's name.
        buckets = DEFAULT_BUCKETS
    col = bucket_column(buckets)
    fields = list(RATINGS.fields) + list(extra or []) + [T.StructField(col, T.IntegerType(), True)]
    return spark.read.schema(T.StructType(fields)).parquet(path), buckets


def read_movie_ratings(spark: SparkSession, path: str, movie_id: int) -> DataFrame:
    """All stored ratings of one movie, reading only that movie's bucket directory.

    The bucket predicate is a partition filter, so the scan lists and opens
    the files of one bucket only; the ``movieId`` predicate is pushed into the
    Parquet reader to skip row groups of other movies in that bucket.
    """
    stored, buckets = read_ratings_with_bucket(spark, path)
    col = bucket_column(buckets)
    return stored.where(
        (F.col(col) == F.lit(bucket_of(movie_id, buckets))) & (F.col("movieId") == F.lit(movie_id))
    ).select(*RATINGS.fieldNames())
