"""Jobs on how people rate: opinions behind tags, visits, shared tastes, manipulation, search and dashboards.

Jobs take ``(spark, tables_dir)``; the ``*_SQL`` constants state results in
DuckDB SQL for the tests.  Jobs without one are tested against brute force.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import analytics, asof, catalogue_index, influence, itemsets, period_raters, rating_shifts, rings, sessions
from reelhouse.plans.ranking_jobs import GENRE_PAIRS_SQL, staged_movies, staged_ratings
from reelhouse.plans.report_jobs import TAG_VOCABULARY_SQL, latest_rating_per_key, staged_tags
from reelhouse.plans.staging_jobs import STAGED_MOVIES_SQL, STAGED_RATINGS_SQL, STAGED_TAGS_SQL
from reelhouse.session import work_dir


def tag_rating_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag with the rating that its user had given the movie by then."""
    return asof.tag_rating_asof(staged_tags(spark, tables_dir), staged_ratings(spark, tables_dir))


def user_rating_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's visits: times, ratings and movies."""
    return sessions.user_rating_sessions(staged_ratings(spark, tables_dir), gap_seconds)


def movies_rated_together(spark: SparkSession, tables_dir: str, min_rating: float = 4.0, min_share: float = 0.01) -> DataFrame:
    """Sets of three or more movies that at least a hundredth of all fans like together."""
    return itemsets.liked_sets(latest_rating_per_key(spark, tables_dir), min_rating, min_share)


def rater_rings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Groups of users and movies tied by many top marks."""
    return rings.rater_rings(latest_rating_per_key(spark, tables_dir), k)


def movie_influence(spark: SparkSession, tables_dir: str, seeds: Iterable[int] = (1, 2, 3)) -> DataFrame:
    """How strongly the tastes of the seed movies' fans lead to every other movie."""
    likes = latest_rating_per_key(spark, tables_dir).where(F.col("rating") >= 4.0)
    return influence.movie_influence(likes, seeds)


def rating_shift_dates(spark: SparkSession, tables_dir: str, min_strength: float = 12.0) -> DataFrame:
    """Days on which a movie's mean rating changed for good."""
    return rating_shifts.rating_shift_dates(staged_ratings(spark, tables_dir), min_strength)


def rating_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings by genre, year and month with all subtotals."""
    return analytics.rating_cube(staged_movies(spark, tables_dir), staged_ratings(spark, tables_dir))


def calendar_year_spans(first: int, last: int) -> list[tuple[dt.date, dt.date]]:
    """The first and last day of every span of whole years from ``first`` to ``last``."""
    return [(dt.date(a, 1, 1), dt.date(b, 12, 31)) for a in range(first, last + 1) for b in range(a, last + 1)]


def raters_in_period(spark: SparkSession, tables_dir: str, periods: Iterable[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Distinct raters in each period, by default every span of calendar years from 1996 to 2026."""
    path = f"{work_dir(spark, 'raters')}/summary"
    period_raters.store_rater_summary(staged_ratings(spark, tables_dir), path)
    asked = calendar_year_spans(1996, 2026) if periods is None else list(periods)
    return period_raters.raters_in_periods(spark, path, spark.createDataFrame(asked, "first_day date, last_day date"))


def catalogue_search(spark: SparkSession, tables_dir: str, search_texts: Iterable[str] | None = None) -> DataFrame:
    """The ten best movies for each search text, by default for every tag that several movies carry."""
    path, tags = f"{work_dir(spark, 'search')}/index", staged_tags(spark, tables_dir)
    catalogue_index.store_index(staged_movies(spark, tables_dir), tags, path)
    if search_texts is None:
        asked = analytics.tag_vocabulary(tags).where(F.col("num_movies") > 1).select("tag")
    else:
        asked = spark.createDataFrame([(text,) for text in search_texts], "search_text string")
    return catalogue_index.search(spark, path, asked)


TAG_RATING_ASOF_SQL = f"""
WITH r AS (SELECT userId, movieId, "timestamp" AS rated_at, MAX(rating) AS rating FROM ({STAGED_RATINGS_SQL})
           WHERE userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2, 3)
SELECT t.userId, t.movieId, t.tag, t."timestamp", r.rating, r.rated_at
FROM ({STAGED_TAGS_SQL}) t ASOF LEFT JOIN r ON t.userId = r.userId AND t.movieId = r.movieId AND t."timestamp" >= r.rated_at
"""

USER_RATING_SESSIONS_SQL = f"""
WITH r AS (SELECT userId, movieId, "timestamp" AS t,
                  "timestamp" - lag("timestamp") OVER (PARTITION BY userId ORDER BY "timestamp") AS pause
           FROM ({STAGED_RATINGS_SQL}) WHERE userId IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT *, SUM(CASE WHEN pause < INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                OVER (PARTITION BY userId ORDER BY t) AS session FROM r)
SELECT userId, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS num_ratings, COUNT(DISTINCT movieId) AS num_movies
FROM s GROUP BY userId, session
"""

RATING_CUBE_SQL = f"""
WITH r AS (SELECT movieId, rating, CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year,
                  CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month FROM ({STAGED_RATINGS_SQL}))
SELECT genre, year, month, false AS all_genres, GROUPING(year) = 1 AS all_years, GROUPING(month) = 1 AS all_months,
       COUNT(*) AS num_ratings, AVG(rating) AS avg_rating
FROM r LEFT JOIN ({GENRE_PAIRS_SQL}) g ON r.movieId = g.movieId
GROUP BY GROUPING SETS ((genre, year, month), (genre, year), (genre, month), (genre))
UNION ALL
SELECT NULL, year, month, true, GROUPING(year) = 1, GROUPING(month) = 1, COUNT(*), AVG(rating)
FROM r GROUP BY CUBE (year, month)
"""

CATALOGUE_SEARCH_SQL = f"""
WITH m AS (SELECT DISTINCT movieId, title FROM ({STAGED_MOVIES_SQL}) WHERE movieId IS NOT NULL),
texts AS (SELECT * FROM m UNION ALL
          SELECT movieId, tag FROM ({STAGED_TAGS_SQL}) WHERE movieId IN (SELECT movieId FROM m)),
uses AS (SELECT movieId, lower(unnest(regexp_extract_all(title, '[\\p{{L}}\\p{{Nd}}]+'))) AS word FROM texts),
f AS (SELECT movieId, word, COUNT(*) AS f FROM uses GROUP BY 1, 2),
l AS (SELECT movieId, SUM(f) AS l FROM f GROUP BY 1),
n AS (SELECT word, COUNT(*) AS n FROM f GROUP BY 1),
c AS (SELECT COUNT(DISTINCT movieId) AS n_all, (SELECT SUM(f) FROM f) / COUNT(DISTINCT movieId) AS mean_l FROM m),
q AS (SELECT DISTINCT tag, lower(unnest(regexp_extract_all(tag, '[\\p{{L}}\\p{{Nd}}]+'))) AS word
      FROM ({TAG_VOCABULARY_SQL}) WHERE num_movies > 1),
s AS (SELECT q.tag AS search_text, f.movieId,
             round(SUM(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean_l)), 6) AS score
      FROM q JOIN f USING (word) JOIN n USING (word) JOIN l USING (movieId), c GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY search_text ORDER BY score DESC, movieId) AS INTEGER) AS rank FROM s)
SELECT search_text, rank, movieId, score FROM r WHERE rank <= 10
"""
