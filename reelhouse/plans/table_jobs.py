"""Jobs over stored tables: upserts, keyed lookups, filters and exports.

Jobs take ``(spark, tables_dir)``.  Each stages what it needs under a fresh
folder of the shared checkpoint root and returns rows read back from storage.
The ``*_SQL`` constants state the results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import split_genres as split_genres_rows
from reelhouse.operators import erasure, ranking, staging, upsert
from reelhouse.plans import exports
from reelhouse.plans.ranking_jobs import RANK_MOVIES_SQL, TOP_MOVIES_SQL, sql_round_half_up, staged_ratings
from reelhouse.plans.report_jobs import SPLIT_GENRES_SQL
from reelhouse.plans.staging_jobs import STAGED_MOVIES_SQL, STAGED_RATINGS_SQL, STAGED_TAGS_SQL
from reelhouse.schemas import RATINGS
from reelhouse.session import work_dir
from reelhouse.sources import tables
from reelhouse.sources.raw import read_raw_table


def _stage_ratings(spark: SparkSession, tables_dir: str, root: str) -> str:
    path = f"{root}/ratings"
    tables.write_bucketed_ratings(staging.cast_ratings(read_raw_table(spark, tables_dir, "raw_ratings")), path)
    return path


def _stage_movies(spark: SparkSession, tables_dir: str, root: str) -> str:
    path = f"{root}/movies"
    tables.write_table(staging.cast_movies(read_raw_table(spark, tables_dir, "raw_movies")), path)
    return path


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_table(spark, tables_dir, "rating_changes")


def upsert_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages ratings, merges the change set by ``(userId, movieId)`` and returns the table."""
    root = work_dir(spark, "upsert-ratings")
    path = _stage_ratings(spark, tables_dir, root)
    upsert.upsert_ratings(spark, path, _changes(spark, tables_dir))
    return tables.read_ratings(spark, path)


def upsert_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rows the change set touches, before and after the merge, tagged by ``phase``.

    The "before" rows are written out before the merge runs: a frame over the
    table would otherwise read the rewritten buckets.
    """
    root = work_dir(spark, "upsert-before-after")
    path = _stage_ratings(spark, tables_dir, root)
    changes = _changes(spark, tables_dir)
    before_path = f"{root}/before"
    upsert.lookup_ratings_by_key(tables.read_ratings(spark, path), changes).write.parquet(before_path)
    upsert.upsert_ratings(spark, path, changes)
    after = upsert.lookup_ratings_by_key(tables.read_ratings(spark, path), changes)
    before = spark.read.schema(RATINGS).parquet(before_path)
    return before.select(F.lit("before").alias("phase"), "*").unionByName(
        after.select(F.lit("after").alias("phase"), "*")
    )


def change_set_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows per action (update, insert, null_key, conflict) before any merge."""
    return upsert.classify_changes(staged_ratings(spark, tables_dir), _changes(spark, tables_dir))


def lookup_ratings_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ratings whose key appears in the change set, once per matching key row."""
    return upsert.lookup_ratings_by_key(staged_ratings(spark, tables_dir), _changes(spark, tables_dir))


def rebucket_ratings(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    """Appends the arrived ratings to the staged table, then rewrites it into ``buckets`` movie buckets.

    The arrivals are appended with files of their own per arrival time, the
    small files that the rewrite merges.
    """
    path = _stage_ratings(spark, tables_dir, work_dir(spark, "rebucket-ratings"))
    arrivals = staging.cast_ratings(read_raw_table(spark, tables_dir, "rating_arrivals"), keep=["arrived_at"])
    tables.append_ratings(arrivals.repartition(64, "arrived_at").drop("arrived_at"), path)
    tables.rebucket_ratings(spark, path, buckets)
    stored, found = tables.read_ratings_with_bucket(spark, path)
    return stored.withColumnRenamed(tables.bucket_column(found), "movie_bucket")


def erase_user_data(spark: SparkSession, tables_dir: str, user_ids: tuple[int, ...] = (1,)) -> DataFrame:
    """Removes the given users from the staged ratings and tags and returns what both tables still hold."""
    root = work_dir(spark, "erase-user-data")
    ratings, tags = _stage_ratings(spark, tables_dir, root), f"{root}/tags"
    tables.write_table(staging.cast_tags(read_raw_table(spark, tables_dir, "raw_tags")), tags)
    erasure.erase_users(spark, ratings, tags, user_ids)
    return (
        tables.read_ratings(spark, ratings)
        .withColumn("dataset", F.lit("ratings"))
        .unionByName(tables.read_tags(spark, tags).withColumn("dataset", F.lit("tags")), allowMissingColumns=True)
        .select("dataset", "userId", "movieId", "rating", "tag", "timestamp")
    )


def ranking_after_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top ten recomputed on the staged ratings after the change set is merged."""
    root = work_dir(spark, "ranking-after-upsert")
    path = _stage_ratings(spark, tables_dir, root)
    upsert.upsert_ratings(spark, path, _changes(spark, tables_dir))
    movies = tables.read_movies(spark, _stage_movies(spark, tables_dir, root))
    return ranking.top_movies(movies, tables.read_ratings(spark, path))


def movie_ratings_lookup(spark: SparkSession, tables_dir: str, movie_id: int = 1) -> DataFrame:
    """All stored ratings of one movie, read from that movie's bucket only."""
    root = work_dir(spark, "movie-lookup")
    return tables.read_movie_ratings(spark, _stage_ratings(spark, tables_dir, root), movie_id)


def filter_by_movie(spark: SparkSession, tables_dir: str, movie_id: int = 1) -> DataFrame:
    """One movie's staged catalogue rows and its genre-split rows, tagged by ``stage``.

    The id predicate reaches the Parquet scan of the staged table as a pushed filter.
    """
    root = work_dir(spark, "filter-by-movie")
    movies = tables.read_movies(spark, _stage_movies(spark, tables_dir, root))
    one = movies.where(F.col("movieId") == F.lit(movie_id))
    catalogue_rows = one.select(F.lit("movies").alias("stage"), "*", F.lit(None).cast("string").alias("genre"))
    genre_rows = split_genres_rows(one).select(
        F.lit("genres").alias("stage"),
        "movieId",
        "title",
        F.lit(None).cast("string").alias("genres"),
        "yearOfRelease",
        "genre",
    )
    return catalogue_rows.unionByName(genre_rows)


def filter_ratings_on_date(
    spark: SparkSession,
    tables_dir: str,
    user_id: int = 1,
    movie_id: int = 1,
    rating: float = 4.0,
    day: dt.date = dt.date(2000, 7, 30),
) -> DataFrame:
    """Stored ratings of one user, movie and rating on one UTC calendar day.

    The day becomes a half-open range of instants, so the result does not
    depend on the session time zone; with the bucket predicate the scan
    reads one bucket and pushes the remaining predicates into Parquet.
    """
    root = work_dir(spark, "filter-on-date")
    path = _stage_ratings(spark, tables_dir, root)
    stored, buckets = tables.read_ratings_with_bucket(spark, path)
    start = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    lo, hi = F.timestamp_seconds(F.lit(start)), F.timestamp_seconds(F.lit(start + 86400))
    return stored.where(
        (F.col(tables.bucket_column(buckets)) == F.lit(tables.bucket_of(movie_id, buckets)))
        & (F.col("userId") == F.lit(user_id))
        & (F.col("movieId") == F.lit(movie_id))
        & (F.col("rating") == F.lit(rating))
        & (F.col("timestamp") >= lo)
        & (F.col("timestamp") < hi)
    ).select(*RATINGS.fieldNames())


def export_genres_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the genre split of the staged movies as Parquet and reads it back."""
    root = work_dir(spark, "export-genres")
    movies = tables.read_movies(spark, _stage_movies(spark, tables_dir, root))
    path = f"{root}/split-movie-genres"
    exports.export_genres_parquet(movies, path)
    return spark.read.parquet(path)


def export_ranking_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the whole ranking as one headed CSV file and reads it back in file order."""
    root = work_dir(spark, "export-ranking")
    movies = tables.read_movies(spark, _stage_movies(spark, tables_dir, root))
    ratings = tables.read_ratings(spark, _stage_ratings(spark, tables_dir, root))
    path = f"{root}/ranking.csv"
    exports.export_single_csv(ranking.rank_movies(movies, ratings), path, ranking.ranking_order())
    return exports.read_ranking_csv(spark, path)


def export_top_movies_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the top ten as one headed CSV file and reads it back in file order."""
    root = work_dir(spark, "export-top")
    movies = tables.read_movies(spark, _stage_movies(spark, tables_dir, root))
    ratings = tables.read_ratings(spark, _stage_ratings(spark, tables_dir, root))
    path = f"{root}/top10-films-by-avg-rating.csv"
    exports.export_single_csv(ranking.top_movies(movies, ratings), path, ranking.ranking_order())
    return exports.read_ranking_csv(spark, path)


_KEYED_CHANGES_SQL = """
SELECT userId, movieId, any_value(rating) AS rating, any_value("timestamp") AS "timestamp"
FROM rating_changes WHERE userId IS NOT NULL AND movieId IS NOT NULL GROUP BY userId, movieId
"""

UPSERT_RATINGS_SQL = f"""
WITH s AS ({STAGED_RATINGS_SQL}), c AS ({_KEYED_CHANGES_SQL})
SELECT s.userId, s.movieId,
       CASE WHEN c.userId IS NULL THEN s.rating ELSE c.rating END AS rating,
       CASE WHEN c.userId IS NULL THEN s."timestamp" ELSE c."timestamp" END AS "timestamp"
FROM s LEFT JOIN c ON s.userId = c.userId AND s.movieId = c.movieId
UNION ALL
SELECT userId, movieId, rating, "timestamp" FROM rating_changes r
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.userId = r.userId AND s.movieId = r.movieId)
"""

STAGED_ARRIVALS_SQL = STAGED_RATINGS_SQL.replace("FROM raw_ratings", "FROM rating_arrivals")

REBUCKET_RATINGS_SQL = f"""
SELECT *, COALESCE(((movieId % 64) + 64) % 64, -1)::INTEGER AS movie_bucket
FROM ({STAGED_RATINGS_SQL} UNION ALL {STAGED_ARRIVALS_SQL})
"""

ERASE_USER_DATA_SQL = f"""
SELECT 'ratings' AS dataset, userId, movieId, rating, NULL::VARCHAR AS tag, "timestamp"
FROM ({STAGED_RATINGS_SQL}) WHERE userId IS DISTINCT FROM 1
UNION ALL
SELECT 'tags', userId, movieId, NULL::DOUBLE, tag, "timestamp" FROM ({STAGED_TAGS_SQL}) WHERE userId IS DISTINCT FROM 1
"""

LOOKUP_RATINGS_BY_KEY_SQL = f"""
SELECT s.* FROM ({STAGED_RATINGS_SQL}) s JOIN rating_changes c ON s.userId = c.userId AND s.movieId = c.movieId
"""

UPSERT_BEFORE_AFTER_SQL = f"""
SELECT 'before' AS phase, * FROM ({LOOKUP_RATINGS_BY_KEY_SQL})
UNION ALL
SELECT 'after' AS phase, s.* FROM ({UPSERT_RATINGS_SQL}) s
JOIN rating_changes c ON s.userId = c.userId AND s.movieId = c.movieId
"""

CHANGE_SET_IMPACT_SQL = f"""
WITH s AS (SELECT userId, movieId, COUNT(*) AS n_stored FROM ({STAGED_RATINGS_SQL}) GROUP BY 1, 2),
k AS (SELECT userId, movieId, COUNT(*) AS n_changes FROM rating_changes
      WHERE userId IS NOT NULL AND movieId IS NOT NULL GROUP BY 1, 2),
a AS (SELECT CASE WHEN s.n_stored IS NULL THEN 'insert' WHEN k.n_changes > 1 THEN 'conflict' ELSE 'update' END AS action,
             k.n_changes, COALESCE(s.n_stored, 0) AS n_stored
      FROM k LEFT JOIN s ON k.userId = s.userId AND k.movieId = s.movieId)
SELECT action, SUM(n_changes)::BIGINT AS num_changes, SUM(n_stored)::BIGINT AS stored_rows FROM a GROUP BY action
UNION ALL
SELECT 'null_key', COUNT(*)::BIGINT, 0::BIGINT FROM rating_changes WHERE userId IS NULL OR movieId IS NULL HAVING COUNT(*) > 0
"""

RANKING_AFTER_UPSERT_SQL = f"""
WITH r AS ({UPSERT_RATINGS_SQL}),
st AS (SELECT movieId, COUNT(movieId) AS num_ratings, {sql_round_half_up('AVG(rating)')} AS avg_rating
       FROM r GROUP BY movieId HAVING COUNT(movieId) >= 5)
SELECT m.movieId, m.title, m.genres, m.yearOfRelease, st.num_ratings, st.avg_rating
FROM ({STAGED_MOVIES_SQL}) m JOIN st ON m.movieId = st.movieId
ORDER BY avg_rating DESC NULLS LAST, movieId LIMIT 10
"""

MOVIE_RATINGS_LOOKUP_SQL = f"SELECT * FROM ({STAGED_RATINGS_SQL}) WHERE movieId = 1"

FILTER_BY_MOVIE_SQL = f"""
SELECT 'movies' AS stage, movieId, title, genres, yearOfRelease, NULL::VARCHAR AS genre
FROM ({STAGED_MOVIES_SQL}) WHERE movieId = 1
UNION ALL
SELECT 'genres', movieId, title, NULL::VARCHAR, yearOfRelease, genre FROM ({SPLIT_GENRES_SQL}) WHERE movieId = 1
"""

FILTER_RATINGS_ON_DATE_SQL = f"""
SELECT * FROM ({STAGED_RATINGS_SQL})
WHERE userId = 1 AND movieId = 1 AND rating = 4.0
  AND "timestamp" >= TIMESTAMPTZ '2000-07-30 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2000-07-31 00:00:00+00'
"""

EXPORT_GENRES_PARQUET_SQL = SPLIT_GENRES_SQL
EXPORT_RANKING_CSV_SQL = RANK_MOVIES_SQL
EXPORT_TOP_MOVIES_CSV_SQL = TOP_MOVIES_SQL
