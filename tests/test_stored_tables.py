"""Rewrites of stored tables: interrupted ones are finished, bucket counts change, users are erased; nearly equal titles."""

from __future__ import annotations

import datetime as dt
import glob
import random

import pytest

from table_checks import normalise
from reelhouse.operators import erasure, similar_titles
from reelhouse.schemas import MOVIES, RATINGS, TAGS
from reelhouse.sources import tables

T0 = dt.datetime(2004, 11, 9, 4, 26, 40, tzinfo=dt.timezone.utc)
ROWS = [(u, m, 3.0, T0) for u in range(5) for m in range(40)] + [(None, 4, 1.0, T0), (5, None, 1.0, T0)]


def _rows(frame):
    return sorted((tuple(normalise(v) for v in r) for r in frame.collect()), key=repr)


def _files(path):
    return glob.glob(f"{path}/*/part-*")


def test_erased_users_leave_no_rows_in_any_file(spark, tmp_path):
    ratings, tags = str(tmp_path / "ratings"), str(tmp_path / "tags")
    # Movie 3 has only user 1, so its bucket ends up empty.
    tables.write_bucketed_ratings(spark.createDataFrame([(1, 3, 4.0, T0), (2, 4, 3.0, T0), (None, 4, 2.0, T0)], RATINGS), ratings, 4)
    tables.write_table(spark.createDataFrame([(1, 3, "made up", T0), (None, 3, "kept", T0)], TAGS), tags)
    for users in ([1], [1], [77]):
        erasure.erase_users(spark, ratings, tags, users)
        assert [r[0] for r in _rows(tables.read_ratings(spark, ratings).select("userId", "movieId"))] == [2, None]
        assert [r.tag for r in tables.read_tags(spark, tags).collect()] == ["kept"]
    assert len(_files(ratings)) == 1


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_similar_titles_match_comparing_all_pairs(spark, max_edits):
    rng = random.Random(5)
    names = ["", "a", "ab", "é", "up", "heat", "heat 2"] + ["".join(rng.choices("ab ç", k=rng.randint(0, 9))) for _ in range(150)]
    names = [" ".join(n.split()) for n in names]
    movies = [(i % 120, f" {n.upper()}  ({2000 + i % 2})", None, 2000 + i % 2) for i, n in enumerate(names)]
    movies += [(None, "HEAT (2000)", None, 2000), (999, "HEAT", None, None)]
    expected: dict = {}
    for i, (a, _, _, year) in enumerate(movies[:-2]):
        for j, (b, _, _, other) in enumerate(movies[:-2]):
            if a < b and year == other and (edits := _edits(names[i], names[j])) <= max_edits:
                expected[year, a, b] = min(edits, expected.get((year, a, b), 9))
    found = similar_titles.likely_duplicate_movies(spark.createDataFrame(movies, MOVIES), max_edits)
    assert {tuple(r)[:3]: r.edits for r in found.collect()} == expected
