"""Ranking jobs: per-movie statistics, the qualifying filter, the catalogue join and the ranking.

Jobs take ``(spark, tables_dir)`` like those of :mod:`reelhouse.plans.staging_jobs`.
The ``*_SQL`` constants state each result in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import analytics, ranking, staging
from reelhouse.plans.staging_jobs import STAGED_MOVIES_SQL, STAGED_RATINGS_SQL
from reelhouse.sources.raw import read_raw_table


def sql_round_half_up(expr: str, places: int = 2) -> str:
    """DuckDB: half-up rounding of a double's shortest decimal form, as Spark's ``round`` does."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE)"


def staged_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.cast_movies(read_raw_table(spark, tables_dir, "raw_movies"))


def staged_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.cast_ratings(read_raw_table(spark, tables_dir, "raw_ratings"))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: rating rows and mean rating rounded half up to two places."""
    return ranking.movie_rating_stats(staged_ratings(spark, tables_dir))


def min_ratings_filter(spark: SparkSession, tables_dir: str, min_ratings: int = ranking.DEFAULT_MIN_RATINGS) -> DataFrame:
    """Per-movie statistics of movies with at least ``min_ratings`` ratings."""
    return ranking.min_ratings_filter(movie_rating_stats(spark, tables_dir), min_ratings)


def join_movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows joined to their qualifying statistics."""
    return ranking.join_movie_stats(staged_movies(spark, tables_dir), min_ratings_filter(spark, tables_dir))


def rank_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ranking, best rounded average first, ties by movie id."""
    return ranking.rank_movies(staged_movies(spark, tables_dir), staged_ratings(spark, tables_dir))


def top_movies(spark: SparkSession, tables_dir: str, k: int = ranking.DEFAULT_LIMIT) -> DataFrame:
    """The first ``k`` rows of the ranking."""
    return ranking.top_movies(staged_movies(spark, tables_dir), staged_ratings(spark, tables_dir), limit=k)


def round_avg_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean rating per movie next to its half-up rounding."""
    return ranking.exact_and_rounded_mean(staged_ratings(spark, tables_dir))


def top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-rated qualifying movies within each genre, ranked 1 to 10."""
    pairs = analytics.genre_pairs(staged_movies(spark, tables_dir))
    return ranking.top_movies_per_group(pairs, staged_ratings(spark, tables_dir), "genre")


def top_movies_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-rated qualifying movies within each release year, ranked 1 to 10."""
    years = staged_movies(spark, tables_dir).select("movieId", "yearOfRelease")
    return ranking.top_movies_per_group(years, staged_ratings(spark, tables_dir), "yearOfRelease")


MOVIE_RATING_STATS_SQL = f"""
SELECT movieId, COUNT(movieId) AS num_ratings, {sql_round_half_up('AVG(rating)')} AS avg_rating
FROM ({STAGED_RATINGS_SQL}) GROUP BY movieId
"""

MIN_RATINGS_FILTER_SQL = f"SELECT * FROM ({MOVIE_RATING_STATS_SQL}) WHERE num_ratings >= 5"

JOIN_MOVIE_STATS_SQL = f"""
SELECT m.movieId, m.title, m.genres, m.yearOfRelease, s.num_ratings, s.avg_rating
FROM ({STAGED_MOVIES_SQL}) m JOIN ({MIN_RATINGS_FILTER_SQL}) s ON m.movieId = s.movieId
"""

RANK_MOVIES_SQL = f"SELECT * FROM ({JOIN_MOVIE_STATS_SQL}) ORDER BY avg_rating DESC NULLS LAST, movieId"

TOP_MOVIES_SQL = f"{RANK_MOVIES_SQL} LIMIT 10"

ROUND_AVG_RATING_SQL = f"""
SELECT movieId, AVG(rating) AS mean_rating, {sql_round_half_up('AVG(rating)')} AS avg_rating
FROM ({STAGED_RATINGS_SQL}) WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId
"""

GENRE_PAIRS_SQL = f"""
SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre
FROM ({STAGED_MOVIES_SQL}) WHERE movieId IS NOT NULL AND genres IS NOT NULL
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
SELECT genre, rank, movieId, num_ratings, avg_rating FROM (
  SELECT g.genre, s.movieId, s.num_ratings, s.avg_rating,
         CAST(row_number() OVER (PARTITION BY g.genre ORDER BY s.avg_rating DESC NULLS LAST, s.movieId) AS INTEGER) AS rank
  FROM ({GENRE_PAIRS_SQL}) g JOIN ({MIN_RATINGS_FILTER_SQL}) s ON g.movieId = s.movieId)
WHERE rank <= 10
"""

TOP_MOVIES_PER_YEAR_SQL = f"""
SELECT yearOfRelease, rank, movieId, num_ratings, avg_rating FROM (
  SELECT y.yearOfRelease, s.movieId, s.num_ratings, s.avg_rating,
         CAST(row_number() OVER (PARTITION BY y.yearOfRelease ORDER BY s.avg_rating DESC NULLS LAST, s.movieId) AS INTEGER) AS rank
  FROM (SELECT DISTINCT movieId, yearOfRelease FROM ({STAGED_MOVIES_SQL})
        WHERE movieId IS NOT NULL AND yearOfRelease IS NOT NULL) y
  JOIN ({MIN_RATINGS_FILTER_SQL}) s ON y.movieId = s.movieId)
WHERE rank <= 10
"""
