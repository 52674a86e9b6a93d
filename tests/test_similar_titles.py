"""Likely duplicates in the catalogue: titles that many ids share, and how the comparison runs."""

from __future__ import annotations

from reelhouse.operators.similar_titles import likely_duplicate_movies

# Titles made up for the test.
FILMS = [
    (1, "Glass Harbour (1990)", 1990),
    (2, "glass  harbour (1990)", 1990),
    (3, "Glass Harbor (1990)", 1990),
    (4, "Paper Moonlight (1990)", 1990),
    (4, "Glass Harbors (1990)", 1990),
    (5, "Glass Harbour (1991)", 1991),
]


def test_ids_of_equal_and_nearly_equal_titles_are_paired(spark):
    films = spark.createDataFrame(FILMS, "movieId int, title string, yearOfRelease int")
    found = {tuple(row) for row in likely_duplicate_movies(films).collect()}
    assert found == {(1990, 1, 2, 0), (1990, 1, 3, 1), (1990, 2, 3, 1), (1990, 1, 4, 2), (1990, 2, 4, 2), (1990, 3, 4, 1)}


def test_titles_are_compared_without_collecting_them(spark):
    films = spark.createDataFrame(FILMS, "movieId int, title string, yearOfRelease int")
    assert "Broadcast" not in likely_duplicate_movies(films)._jdf.queryExecution().executedPlan().toString()
