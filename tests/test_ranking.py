"""Ranking rules on hand-built ratings, and the plan shapes the ranking relies on."""

from __future__ import annotations

import datetime as dt
from reelhouse.plans import ranking_jobs
from reelhouse.schemas import MOVIES, RATINGS

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _ratings(spark, per_movie: dict[int, list[float | None]]):
    rows = []
    user = 0
    for movie, values in per_movie.items():
        for v in values:
            user += 1
            rows.append((user, movie, v, T0))
    return spark.createDataFrame(rows, RATINGS)


def _movies(spark, ids):
    return spark.createDataFrame([(i, f"Movie {i} (2000)", "Drama", 2000) for i in ids], MOVIES)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_movies_is_a_top_k_not_a_full_sort(spark, sf001):
    plan = _plan(ranking_jobs.top_movies(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_ratings_scan_reads_only_the_needed_columns(spark, sf001):
    df = ranking_jobs.movie_rating_stats(spark, sf001)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "raw_ratings" in line and "ReadSchema" in line]
    assert scan, plan
    assert "timestamp" not in scan[0] and "userId" not in scan[0]


def test_top_per_genre_limits_each_group_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = ranking_jobs.top_movies_per_genre(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_flagship_returns_ten_ordered_rows(spark, sf001):
    rows = ranking_jobs.top_movies(spark, sf001).collect()
    assert len(rows) == 10
    avgs = [r["avg_rating"] for r in rows]
    assert avgs == sorted(avgs, reverse=True)
    assert all(r["num_ratings"] >= 5 for r in rows)
    assert rows[0].asDict().keys() == {"movieId", "title", "genres", "yearOfRelease", "num_ratings", "avg_rating"}
