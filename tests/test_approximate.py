"""Approximate reports checked against exact values and their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest

from table_checks import duck_rows
from reelhouse.plans import report_jobs
from reelhouse.plans.ranking_jobs import GENRE_PAIRS_SQL
from reelhouse.plans.staging_jobs import STAGED_RATINGS_SQL

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_raters_within_bounds(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["movieId"]: (r["exact_rows"], r["approx_users"]) for r in report_jobs.approx_distinct_raters_per_movie(spark, tables_dir).collect()}
    exact = {
        m: (n, d)
        for m, n, d in duck_rows(
            tables_dir,
            f"SELECT movieId, COUNT(*), COUNT(DISTINCT userId) FROM ({STAGED_RATINGS_SQL}) WHERE movieId IS NOT NULL GROUP BY 1",
        )
    }
    assert got.keys() == exact.keys()
    errors = []
    for movie, (rows, users) in exact.items():
        est_rows, est_users = got[movie]
        assert est_rows == rows
        assert abs(est_users - users) <= max(2, 0.2 * users), (movie, est_users, users)
        if users:
            errors.append(((est_users - users) / users) ** 2)
    assert math.sqrt(sum(errors) / len(errors)) <= 0.06


@pytest.mark.parametrize("scale", SCALES)
def test_genre_quantiles_within_rank_error(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["genre"]: r for r in report_jobs.approx_rating_quantiles_per_genre(spark, tables_dir).collect()}
    values = {}
    for genre, rating in duck_rows(
        tables_dir,
        f"SELECT g.genre, r.rating FROM ({GENRE_PAIRS_SQL}) g JOIN ({STAGED_RATINGS_SQL}) r ON g.movieId = r.movieId "
        "WHERE r.rating IS NOT NULL",
    ):
        values.setdefault(genre, []).append(rating)
    assert got.keys() == values.keys()
    for genre, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[genre]
        assert row["num_ratings"] == n
        for q, est in ((0.5, row["median_rating"]), (0.9, row["p90_rating"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks, (genre, est)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (genre, q, est)
