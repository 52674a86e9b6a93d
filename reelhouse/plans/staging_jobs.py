"""Staging jobs over the raw datasets kept as Parquet in one folder.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``raw_movies.parquet``, ``raw_ratings.parquet``, ``raw_tags.parquet``,
``rating_changes.parquet`` and ``rating_arrivals.parquet``.  Jobs that store
tables write them under a fresh folder in the shared checkpoint root and
return what they read back.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the raw datasets; the test suite compares each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.casting import MAX_EPOCH_SECOND, MIN_EPOCH_SECOND
from reelhouse.functions.casting import epoch_to_timestamp as epoch_to_timestamp_col
from reelhouse.functions.casting import is_missing_text, parse_int, parse_rating
from reelhouse.functions.years import FIRST_DIGITS_PATTERN, PARENTHESISED_YEAR_PATTERN
from reelhouse.functions.years import year_first_digits as year_first_digits_col
from reelhouse.functions.years import year_in_parentheses as year_in_parentheses_col
from reelhouse.operators import staging
from reelhouse.session import work_dir
from reelhouse.sources import tables
from reelhouse.sources.raw import read_raw_table


# The statements say the typing rules in their own words, so that they can catch a wrong pattern in the library.
def _sql_trimmed(c: str) -> str:
    return f"trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _sql_whole_part(c: str, type_name: str) -> str:
    text = _sql_trimmed(c)
    return f"CASE WHEN regexp_full_match({text}, '[-+]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(split_part({text}, '.', 1) AS {type_name}) END"


def _sql_int(c: str) -> str:
    return _sql_whole_part(c, "INTEGER")


def _sql_rating(c: str) -> str:
    text = _sql_trimmed(c)
    return f"CASE WHEN regexp_full_match({text}, '[-+]?[0-9]+([.][0-9]*)?') THEN TRY_CAST(rtrim({text}, '.') AS DOUBLE) END"


def _sql_epoch(c: str) -> str:
    secs = f"({_sql_whole_part(c, 'BIGINT')})"
    return (
        f"CASE WHEN {secs} BETWEEN {MIN_EPOCH_SECOND} AND {MAX_EPOCH_SECOND} "
        f"THEN to_timestamp({secs}) END"
    )


def _sql_year_parentheses(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '{PARENTHESISED_YEAR_PATTERN}', 1), '') AS INTEGER)"


def _sql_year_first_digits(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '{FIRST_DIGITS_PATTERN}', 1), '') AS INTEGER)"


# Staged (typed) movies, ratings and tags in DuckDB; other statements build on these.
STAGED_MOVIES_SQL = f"""
SELECT {_sql_int('movieId')} AS movieId,
       NULLIF(title, '') AS title,
       NULLIF(genres, '') AS genres,
       {_sql_year_parentheses("NULLIF(title, '')")} AS yearOfRelease
FROM raw_movies
"""

STAGED_RATINGS_SQL = f"""
SELECT {_sql_int('userId')} AS userId,
       {_sql_int('movieId')} AS movieId,
       {_sql_rating('rating')} AS rating,
       {_sql_epoch('"timestamp"')} AS "timestamp"
FROM raw_ratings
"""

STAGED_TAGS_SQL = f"""
SELECT {_sql_int('userId')} AS userId,
       {_sql_int('movieId')} AS movieId,
       NULLIF(tag, '') AS tag,
       {_sql_epoch('"timestamp"')} AS "timestamp"
FROM raw_tags
"""

CAST_MOVIES_SQL = STAGED_MOVIES_SQL
CAST_RATINGS_SQL = STAGED_RATINGS_SQL
CAST_TAGS_SQL = STAGED_TAGS_SQL

EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT "timestamp" AS timestamp_text, {_sql_epoch('"timestamp"')} AS ts FROM raw_ratings
"""

YEAR_FIRST_DIGITS_SQL = f"""
SELECT movieId, title, {_sql_year_first_digits('title')} AS year FROM raw_movies
"""

YEAR_IN_PARENTHESES_SQL = f"""
SELECT movieId, title, {_sql_year_parentheses('title')} AS year FROM raw_movies
"""

YEAR_RULE_DISAGREEMENTS_SQL = f"""
SELECT movieId, title, first_digits, in_parentheses FROM (
  SELECT movieId, title,
         {_sql_year_first_digits('title')} AS first_digits,
         {_sql_year_parentheses('title')} AS in_parentheses
  FROM raw_movies)
WHERE first_digits IS DISTINCT FROM in_parentheses
"""


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_raw_table(spark, tables_dir, name)


def cast_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalogue rows, one per raw row, year from the trailing ``(yyyy)``."""
    return staging.cast_movies(_raw(spark, tables_dir, "raw_movies"))


def cast_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating rows, one per raw row."""
    return staging.cast_ratings(_raw(spark, tables_dir, "raw_ratings"))


def cast_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tag rows, one per raw row; tag text kept as given."""
    return staging.cast_tags(_raw(spark, tables_dir, "raw_tags"))


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw rating timestamp text next to the instant it denotes (or NULL)."""
    raw = _raw(spark, tables_dir, "raw_ratings")
    return raw.select(
        F.col("timestamp").alias("timestamp_text"), epoch_to_timestamp_col("timestamp").alias("ts")
    )


def year_first_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year by the first run of digits in the title."""
    raw = _raw(spark, tables_dir, "raw_movies")
    return raw.select("movieId", "title", year_first_digits_col("title").alias("year"))


def year_in_parentheses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year by a ``(yyyy)`` group that ends the title."""
    raw = _raw(spark, tables_dir, "raw_movies")
    return raw.select("movieId", "title", year_in_parentheses_col("title").alias("year"))


def year_rule_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows whose two year rules disagree (NULL differs from a number)."""
    raw = _raw(spark, tables_dir, "raw_movies")
    both = raw.select(
        "movieId",
        "title",
        year_first_digits_col("title").alias("first_digits"),
        year_in_parentheses_col("title").alias("in_parentheses"),
    )
    return both.where(~F.col("first_digits").eqNullSafe(F.col("in_parentheses")))


# (dataset, raw table, columns, typed-check per column or None for text kept as is)
_QUALITY_COLUMNS = [
    ("movies", "raw_movies", [("movieId", parse_int), ("title", None), ("genres", None)]),
    (
        "ratings",
        "raw_ratings",
        [
            ("userId", parse_int),
            ("movieId", parse_int),
            ("rating", parse_rating),
            ("timestamp", epoch_to_timestamp_col),
        ],
    ),
    (
        "tags",
        "raw_tags",
        [("userId", parse_int), ("movieId", parse_int), ("tag", None), ("timestamp", epoch_to_timestamp_col)],
    ),
]


def staging_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and raw column: rows, missing values, and values lost by typing.

    One aggregation pass per dataset computes every column's counts at once;
    ``stack`` then turns the single wide row into one row per column.
    """
    reports = []
    for dataset, table, columns in _QUALITY_COLUMNS:
        raw = _raw(spark, tables_dir, table)
        aggs = [F.count(F.lit(1)).alias("num_rows")]
        for name, typed in columns:
            missing = is_missing_text(name)
            aggs.append(F.sum(F.when(missing, 1).otherwise(0)).alias(f"{name}__missing"))
            lost = F.lit(0) if typed is None else F.when(~missing & typed(F.col(name)).isNull(), 1).otherwise(0)
            aggs.append(F.sum(lost).alias(f"{name}__lost"))
        wide = raw.agg(*aggs)
        stack_args = ", ".join(
            f"'{name}', coalesce(`{name}__missing`, 0L), coalesce(`{name}__lost`, 0L)" for name, _ in columns
        )
        reports.append(
            wide.selectExpr(
                f"'{dataset}' AS dataset",
                "num_rows",
                f"stack({len(columns)}, {stack_args}) AS (column_name, raw_missing, cast_lost)",
            ).select(
                "dataset",
                "column_name",
                "num_rows",
                F.col("raw_missing").cast("bigint").alias("raw_missing"),
                F.col("cast_lost").cast("bigint").alias("cast_lost"),
            )
        )
    out = reports[0]
    for other in reports[1:]:
        out = out.unionByName(other)
    return out


def _quality_sql() -> str:
    typed_sql = {"int": _sql_int, "rating": _sql_rating, "epoch": _sql_epoch}
    layout = [
        ("movies", "raw_movies", [("movieId", "int"), ("title", None), ("genres", None)]),
        ("ratings", "raw_ratings", [("userId", "int"), ("movieId", "int"), ("rating", "rating"), ("timestamp", "epoch")]),
        ("tags", "raw_tags", [("userId", "int"), ("movieId", "int"), ("tag", None), ("timestamp", "epoch")]),
    ]
    parts = []
    for dataset, table, columns in layout:
        for name, kind in columns:
            q = f'"{name}"'
            missing = f"({q} IS NULL OR {q} = '')"
            lost = "0" if kind is None else f"SUM(CASE WHEN NOT {missing} AND {typed_sql[kind](q)} IS NULL THEN 1 ELSE 0 END)"
            parts.append(
                f"SELECT '{dataset}' AS dataset, '{name}' AS column_name, COUNT(*) AS num_rows, "
                f"COALESCE(SUM(CASE WHEN {missing} THEN 1 ELSE 0 END), 0)::BIGINT AS raw_missing, "
                f"COALESCE({lost}, 0)::BIGINT AS cast_lost FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


STAGING_QUALITY_REPORT_SQL = _quality_sql()


def _quarantine(spark: SparkSession, tables_dir: str, dataset: str, table: str, write) -> DataFrame:
    raw = _raw(spark, tables_dir, table)
    root = work_dir(spark, f"quarantine-{dataset}")
    # Both outputs come from the same deterministic tagging of the raw rows;
    # scanning the raw data once per output is cheaper than writing and
    # re-reading a full tagged copy.
    passing, failing = staging.split_quarantine(raw, dataset)
    write(passing, f"{root}/staged")
    tables.write_table(failing, f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def quarantine_bad_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages movies whose id types; returns the rows set aside with their reason."""
    return _quarantine(spark, tables_dir, "movies", "raw_movies", tables.write_table)


def quarantine_bad_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages fully typed ratings (bucketed); returns the rows set aside with their reason."""
    return _quarantine(spark, tables_dir, "ratings", "raw_ratings", tables.write_bucketed_ratings)


def quarantine_bad_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages tags whose ids and time type; returns the rows set aside with their reason."""
    return _quarantine(spark, tables_dir, "tags", "raw_tags", tables.write_table)


def _reason_sql(checks: list[tuple[str, str]]) -> str:
    typed_sql = {"int": _sql_int, "rating": _sql_rating, "epoch": _sql_epoch}
    whens = " ".join(
        f"WHEN {typed_sql[kind](f'\"{name}\"')} IS NULL THEN "
        f"CASE WHEN \"{name}\" IS NULL OR \"{name}\" = '' THEN '{name} missing' ELSE '{name} invalid' END"
        for name, kind in checks
    )
    return f"CASE {whens} END"


QUARANTINE_BAD_MOVIES_SQL = f"""
SELECT * FROM (SELECT movieId, title, genres, {_reason_sql([('movieId', 'int')])} AS reason FROM raw_movies)
WHERE reason IS NOT NULL
"""

QUARANTINE_BAD_RATINGS_SQL = f"""
SELECT * FROM (SELECT userId, movieId, rating, "timestamp",
  {_reason_sql([('userId', 'int'), ('movieId', 'int'), ('rating', 'rating'), ('timestamp', 'epoch')])} AS reason
  FROM raw_ratings)
WHERE reason IS NOT NULL
"""

QUARANTINE_BAD_TAGS_SQL = f"""
SELECT * FROM (SELECT userId, movieId, tag, "timestamp",
  {_reason_sql([('userId', 'int'), ('movieId', 'int'), ('timestamp', 'epoch')])} AS reason
  FROM raw_tags)
WHERE reason IS NOT NULL
"""


def stage_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types the raw catalogue, replaces the staged movies table and reads it back."""
    path = f"{work_dir(spark, 'staged')}/movies"
    tables.write_table(staging.cast_movies(_raw(spark, tables_dir, "raw_movies")), path)
    return tables.read_movies(spark, path)


def stage_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types raw ratings, replaces the bucketed ratings table and reads it back."""
    path = f"{work_dir(spark, 'staged')}/ratings"
    tables.write_bucketed_ratings(staging.cast_ratings(_raw(spark, tables_dir, "raw_ratings")), path)
    return tables.read_ratings(spark, path)


def stage_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types raw tags, replaces the staged tags table and reads it back."""
    path = f"{work_dir(spark, 'staged')}/tags"
    tables.write_table(staging.cast_tags(_raw(spark, tables_dir, "raw_tags")), path)
    return tables.read_tags(spark, path)


def stage_ratings_bucketed(spark: SparkSession, tables_dir: str, buckets: int = tables.DEFAULT_BUCKETS) -> DataFrame:
    """Writes typed ratings into ``buckets`` movie buckets; returns rows with ``movie_bucket``."""
    path = f"{work_dir(spark, 'staged')}/ratings"
    tables.write_bucketed_ratings(staging.cast_ratings(_raw(spark, tables_dir, "raw_ratings")), path, buckets)
    stored, n = tables.read_ratings_with_bucket(spark, path)
    return stored.withColumnRenamed(tables.bucket_column(n), "movie_bucket")


def stage_ratings_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes typed ratings with one directory per movie and reads them back."""
    path = f"{work_dir(spark, 'staged')}/ratings_by_movie"
    tables.write_ratings_by_movie(staging.cast_ratings(_raw(spark, tables_dir, "raw_ratings")), path)
    return tables.read_ratings(spark, path)


def read_staged_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages ratings in the bucketed layout and reads them back in declared order."""
    return stage_ratings(spark, tables_dir)


STAGE_MOVIES_SQL = STAGED_MOVIES_SQL
STAGE_RATINGS_SQL = STAGED_RATINGS_SQL
STAGE_TAGS_SQL = STAGED_TAGS_SQL
STAGE_RATINGS_BY_MOVIE_SQL = STAGED_RATINGS_SQL
READ_STAGED_TABLE_SQL = STAGED_RATINGS_SQL
STAGE_RATINGS_BUCKETED_SQL = f"""
SELECT *, COALESCE(((movieId % 16) + 16) % 16, -1) AS movie_bucket FROM ({STAGED_RATINGS_SQL})
"""
