"""Report jobs over the staged catalogue, ratings and tags.

Jobs take ``(spark, tables_dir)``; the ``*_SQL`` constants state each result
in DuckDB SQL for the tests.  Approximate reports have no statement; their
tests check the stated error bounds against exact counts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import text
from reelhouse.operators import analytics, similar_titles, staging
from reelhouse.plans.ranking_jobs import GENRE_PAIRS_SQL, staged_movies, staged_ratings
from reelhouse.plans.staging_jobs import STAGED_MOVIES_SQL, STAGED_RATINGS_SQL, STAGED_TAGS_SQL
from reelhouse.sources.raw import read_raw_table


def staged_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.cast_tags(read_raw_table(spark, tables_dir, "raw_tags"))


def rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating that a user gave a movie, arrived files included, and the period in which it held."""
    arrivals = staging.cast_ratings(read_raw_table(spark, tables_dir, "rating_arrivals"))
    return analytics.rating_history(staged_ratings(spark, tables_dir).unionByName(arrivals))


def likely_duplicate_movies(spark: SparkSession, tables_dir: str, max_edits: int = 2) -> DataFrame:
    """Catalogue ids of one release year whose titles are nearly the same."""
    return similar_titles.likely_duplicate_movies(staged_movies(spark, tables_dir), max_edits)


def split_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per genre token of each staged movie, replacing ``genres``."""
    return text.split_genres(staged_movies(spark, tables_dir)).select("movieId", "title", "yearOfRelease", "genre")


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: rated movies, rating rows and mean rating."""
    return analytics.genre_rating_stats(staged_movies(spark, tables_dir), staged_ratings(spark, tables_dir))


def user_genre_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and genre: ratings given and their mean."""
    return analytics.user_genre_affinity(staged_movies(spark, tables_dir), staged_ratings(spark, tables_dir))


def genre_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies listing both genres, for every pair of genres that co-occur."""
    return analytics.genre_cooccurrence(staged_movies(spark, tables_dir))


def approx_rating_quantiles_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: rating count and approximate median and 90th-percentile rating."""
    return analytics.approx_rating_quantiles_per_genre(staged_movies(spark, tables_dir), staged_ratings(spark, tables_dir))


def movies_per_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct catalogued movies per release year."""
    return analytics.movies_per_release_year(staged_movies(spark, tables_dir))


def rating_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per staged rating value, NULL and out-of-range values included."""
    return analytics.rating_value_histogram(staged_ratings(spark, tables_dir))


def monthly_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month: rating rows, distinct raters and mean rating."""
    return analytics.monthly_rating_activity(staged_ratings(spark, tables_dir))


def user_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: rows, movies, mean rating and first and last rating time."""
    return analytics.user_rating_activity(staged_ratings(spark, tables_dir))


def movie_rating_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: first and last rating time and distinct raters."""
    return analytics.movie_rating_span(staged_ratings(spark, tables_dir))


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: exact rating rows and estimated distinct raters."""
    return analytics.approx_distinct_raters_per_movie(staged_ratings(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movies missing from the catalogue, with their rating rows."""
    return analytics.orphan_ratings(staged_movies(spark, tables_dir), staged_ratings(spark, tables_dir))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows that no rating refers to."""
    return analytics.unrated_movies(staged_movies(spark, tables_dir), staged_ratings(spark, tables_dir))


def duplicate_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue ids on more than one row and their distinct versions."""
    return analytics.duplicate_movie_ids(staged_movies(spark, tables_dir))


def exact_duplicate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rating lines delivered more than once, compared as text."""
    return analytics.exact_duplicate_rows(read_raw_table(spark, tables_dir, "raw_ratings"))


def latest_rating_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest staged rating of every ``(userId, movieId)``."""
    return analytics.latest_rating_per_key(staged_ratings(spark, tables_dir))


def movie_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie and normalised tag: uses and distinct users."""
    return analytics.movie_tag_counts(staged_tags(spark, tables_dir))


def tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised tag vocabulary with use, movie and user counts."""
    return analytics.tag_vocabulary(staged_tags(spark, tables_dir))


def arrival_lateness_report(spark: SparkSession, tables_dir: str, lateness_seconds: int = 86400) -> DataFrame:
    """Per arrived rating file: rows, rows without a usable time, late rows and greatest delay."""
    arrivals = staging.cast_ratings(read_raw_table(spark, tables_dir, "rating_arrivals"), keep=["file_name", "arrived_at"])
    return analytics.arrival_lateness(arrivals, lateness_seconds)


def tag_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre's ten most used normalised tags, with uses and tagged movies."""
    return analytics.tag_genre_profile(staged_movies(spark, tables_dir), staged_tags(spark, tables_dir))


def rating_drift_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie and calendar year of rating: rating rows and mean rating."""
    return analytics.rating_drift_per_movie(staged_ratings(spark, tables_dir))


def row_and_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the genre split and its distinct movie ids, NULL counted as one id."""
    return analytics.row_and_key_counts(split_genres(spark, tables_dir), "movieId")


SPLIT_GENRES_SQL = f"""
SELECT movieId, title, yearOfRelease, unnest(string_split(genres, '|')) AS genre
FROM ({STAGED_MOVIES_SQL}) WHERE genres IS NOT NULL
"""

ROW_AND_KEY_COUNTS_SQL = f"""
SELECT COUNT(*)::BIGINT AS num_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT movieId FROM ({SPLIT_GENRES_SQL})))::BIGINT AS num_keys
FROM ({SPLIT_GENRES_SQL})
"""

GENRE_RATING_STATS_SQL = f"""
SELECT g.genre, COUNT(DISTINCT r.movieId) AS num_movies, COUNT(*) AS num_ratings, AVG(r.rating) AS avg_rating
FROM ({GENRE_PAIRS_SQL}) g JOIN ({STAGED_RATINGS_SQL}) r ON g.movieId = r.movieId
GROUP BY g.genre
"""

USER_GENRE_AFFINITY_SQL = f"""
SELECT r.userId, g.genre, COUNT(*) AS num_ratings, AVG(r.rating) AS avg_rating
FROM ({GENRE_PAIRS_SQL}) g JOIN ({STAGED_RATINGS_SQL}) r ON g.movieId = r.movieId
WHERE r.userId IS NOT NULL
GROUP BY r.userId, g.genre
"""

GENRE_COOCCURRENCE_SQL = f"""
SELECT a.genre AS genre_a, b.genre AS genre_b, COUNT(DISTINCT a.movieId) AS num_movies
FROM ({GENRE_PAIRS_SQL}) a JOIN ({GENRE_PAIRS_SQL}) b ON a.movieId = b.movieId AND a.genre < b.genre
GROUP BY 1, 2
"""

MOVIES_PER_RELEASE_YEAR_SQL = f"""
SELECT yearOfRelease, COUNT(DISTINCT movieId) AS num_movies FROM ({STAGED_MOVIES_SQL}) GROUP BY yearOfRelease
"""

RATING_VALUE_HISTOGRAM_SQL = f"""
SELECT rating, COUNT(*) AS num_ratings FROM ({STAGED_RATINGS_SQL}) GROUP BY rating
"""

MONTHLY_RATING_ACTIVITY_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month,
       COUNT(*) AS num_ratings, COUNT(DISTINCT userId) AS num_users, AVG(rating) AS avg_rating
FROM ({STAGED_RATINGS_SQL}) GROUP BY 1
"""

USER_RATING_ACTIVITY_SQL = f"""
SELECT userId, COUNT(*) AS num_ratings, COUNT(DISTINCT movieId) AS num_movies, AVG(rating) AS avg_rating,
       MIN("timestamp") AS first_rated, MAX("timestamp") AS last_rated
FROM ({STAGED_RATINGS_SQL}) WHERE userId IS NOT NULL GROUP BY userId
"""

MOVIE_RATING_SPAN_SQL = f"""
SELECT movieId, MIN("timestamp") AS first_rated, MAX("timestamp") AS last_rated, COUNT(DISTINCT userId) AS num_users
FROM ({STAGED_RATINGS_SQL}) WHERE movieId IS NOT NULL GROUP BY movieId
"""

ORPHAN_RATINGS_SQL = f"""
SELECT movieId, COUNT(*) AS num_ratings FROM ({STAGED_RATINGS_SQL}) r
WHERE movieId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({STAGED_MOVIES_SQL}) m WHERE m.movieId = r.movieId)
GROUP BY movieId
"""

UNRATED_MOVIES_SQL = f"""
SELECT * FROM ({STAGED_MOVIES_SQL}) m
WHERE movieId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({STAGED_RATINGS_SQL}) r WHERE r.movieId = m.movieId)
"""

DUPLICATE_MOVIE_IDS_SQL = f"""
SELECT movieId, COUNT(*) AS num_rows, COUNT(DISTINCT (title, genres)) AS num_versions
FROM ({STAGED_MOVIES_SQL}) WHERE movieId IS NOT NULL GROUP BY movieId HAVING COUNT(*) >= 2
"""

EXACT_DUPLICATE_RATINGS_SQL = """
SELECT userId, movieId, rating, "timestamp", COUNT(*) AS copies
FROM raw_ratings GROUP BY ALL HAVING COUNT(*) >= 2
"""

LATEST_RATING_PER_KEY_SQL = f"""
SELECT userId, movieId, rating, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
                               ORDER BY "timestamp" DESC NULLS LAST, rating DESC NULLS LAST) AS rn
  FROM ({STAGED_RATINGS_SQL}) WHERE userId IS NOT NULL AND movieId IS NOT NULL)
WHERE rn = 1
"""

_NORMALISED_TAGS_SQL = f"""
SELECT userId, movieId, NULLIF(lower(regexp_replace(trim(regexp_replace(tag, '\\s+', ' ', 'g')), '^ | $', '', 'g')), '') AS tag
FROM ({STAGED_TAGS_SQL})
"""

MOVIE_TAG_COUNTS_SQL = f"""
SELECT movieId, tag, COUNT(*) AS num_tags, COUNT(DISTINCT userId) AS num_users
FROM ({_NORMALISED_TAGS_SQL}) WHERE tag IS NOT NULL AND movieId IS NOT NULL GROUP BY movieId, tag
"""

TAG_VOCABULARY_SQL = f"""
SELECT tag, COUNT(*) AS num_tags, COUNT(DISTINCT movieId) AS num_movies, COUNT(DISTINCT userId) AS num_users
FROM ({_NORMALISED_TAGS_SQL}) WHERE tag IS NOT NULL GROUP BY tag
"""

ARRIVAL_LATENESS_REPORT_SQL = f"""
WITH a AS ({STAGED_RATINGS_SQL.replace("FROM raw_ratings", ", file_name, arrived_at FROM rating_arrivals")})
SELECT file_name, arrived_at, COUNT(*) AS num_rows,
       COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS untimed,
       COUNT(*) FILTER (WHERE epoch(arrived_at)::BIGINT - epoch("timestamp")::BIGINT > 86400) AS late,
       MAX(epoch(arrived_at)::BIGINT - epoch("timestamp")::BIGINT) AS max_delay_seconds
FROM a GROUP BY file_name, arrived_at
"""

TAG_GENRE_PROFILE_SQL = f"""
WITH t AS (SELECT movieId, tag, COUNT(*) AS uses FROM ({_NORMALISED_TAGS_SQL})
           WHERE tag IS NOT NULL AND movieId IS NOT NULL GROUP BY movieId, tag),
g AS (SELECT g.genre, t.tag, SUM(t.uses)::BIGINT AS num_tags, COUNT(*) AS num_movies
      FROM t JOIN ({GENRE_PAIRS_SQL}) g ON t.movieId = g.movieId GROUP BY g.genre, t.tag),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY num_tags DESC, tag) AS INTEGER) AS rank FROM g)
SELECT genre, rank, tag, num_tags, num_movies FROM r WHERE rank <= 10
"""

RATING_DRIFT_PER_MOVIE_SQL = f"""
SELECT movieId, CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year,
       COUNT(*) AS num_ratings, AVG(rating) AS avg_rating
FROM ({STAGED_RATINGS_SQL}) WHERE movieId IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
"""

RATING_HISTORY_SQL = f"""
WITH r AS (SELECT userId, movieId, "timestamp" AS t, MAX(rating) AS rating
           FROM ({STAGED_RATINGS_SQL} UNION ALL {STAGED_RATINGS_SQL.replace('FROM raw_ratings', 'FROM rating_arrivals')})
           WHERE userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT *, row_number() OVER k AS n, lag(rating) OVER k AS previous FROM r WINDOW k AS (PARTITION BY userId, movieId ORDER BY t))
SELECT userId, movieId, rating, t AS valid_from, lead(t) OVER (PARTITION BY userId, movieId ORDER BY t) AS valid_to
FROM b WHERE n = 1 OR rating IS DISTINCT FROM previous
"""
