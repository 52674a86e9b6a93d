"""Readers for the raw datasets: delivered CSV files or a Parquet copy of them.

Every reader declares its schema, so nothing is inferred and a column binds by
position.  A missing path raises ``PATH_NOT_FOUND`` at the call, before any
data is read, because Spark resolves file paths when the plan is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.schemas import RATINGS, RAW_MOVIES, RAW_RATINGS, RAW_TAGS

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_movies": RAW_MOVIES,
    "raw_ratings": RAW_RATINGS,
    "raw_tags": RAW_TAGS,
    "rating_changes": RATINGS,
    "rating_arrivals": T.StructType(
        [
            T.StructField("file_name", T.StringType(), True),
            T.StructField("arrived_at", T.TimestampType(), True),
        ]
        + list(RAW_RATINGS.fields)
    ),
}


def csv_reader_options(multi_line: bool = False, escape: str = '"') -> dict[str, str]:
    """Options of the delivered files: a header line, commas, double quotes doubled inside quotes.

    ``escape='"'`` reads a doubled quote next to a comma correctly, which
    Spark's default backslash escape does not; pass ``escape="\\"`` for files
    that escape quotes with a backslash.  Leading and trailing white space is
    kept.  ``multi_line`` is needed only when quoted fields span lines; it makes
    each file a single split, so it is off by default.
    """
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": escape,
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true" if multi_line else "false",
    }


def read_csv(
    spark: SparkSession, path: str | list[str], schema: T.StructType, multi_line: bool = False, escape: str = '"'
) -> DataFrame:
    """Reads headed CSV files with a fixed all-text schema; empty text comes back as NULL.

    Short lines are padded with NULL and extra fields are dropped.
    """
    frame = spark.read.schema(schema).options(**csv_reader_options(multi_line, escape)).csv(path)
    return frame.select([F.nullif(F.col(f.name), F.lit("")).alias(f.name) for f in schema.fields])


def scan_movies_csv(
    spark: SparkSession, path: str | list[str], multi_line: bool = False, escape: str = '"'
) -> DataFrame:
    """Movie files as ``movieId, title, genres`` text."""
    return read_csv(spark, path, RAW_MOVIES, multi_line, escape)


def scan_ratings_csv(
    spark: SparkSession, path: str | list[str], multi_line: bool = False, escape: str = '"'
) -> DataFrame:
    """Rating files as ``userId, movieId, rating, timestamp`` text."""
    return read_csv(spark, path, RAW_RATINGS, multi_line, escape)


def scan_tags_csv(
    spark: SparkSession, path: str | list[str], multi_line: bool = False, escape: str = '"'
) -> DataFrame:
    """Tag files as ``userId, movieId, tag, timestamp`` text; tags may hold commas and quotes."""
    return read_csv(spark, path, RAW_TAGS, multi_line, escape)


def read_raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw dataset kept as ``<tables_dir>/<name>.parquet`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
