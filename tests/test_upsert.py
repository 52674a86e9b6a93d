"""Upsert rules on hand-built tables, untouched buckets, and a property test against a list model."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from hypothesis import strategies as st

from table_checks import normalise
from reelhouse.schemas import RATINGS
from reelhouse.sources import tables

T0 = dt.datetime(2004, 11, 9, 4, 26, 40, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2021, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
TOLD = dt.datetime(1999, 1, 1, tzinfo=dt.timezone.utc)

STORED = [
    (7, 50, 4.5, T0),
    (1, 1, 4.0, dt.datetime(2000, 7, 30, 12, tzinfo=dt.timezone.utc)),
    (2, 2, 3.0, T0),
    (3, 3, 2.0, T0),
    (3, 3, 2.5, T0),  # a key stored twice
    (None, 4, 1.0, T0),
    (5, None, 1.0, T0),
]


def _table(spark, tmp_path, rows=STORED, buckets=4) -> str:
    path = str(tmp_path / "ratings")
    tables.write_bucketed_ratings(spark.createDataFrame(rows, RATINGS), path, buckets)
    return path


def _sorted(rows):
    rows = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((v is None, v) for v in r))


def _rows(spark, path):
    return _sorted(tables.read_ratings(spark, path).collect())


def _changes(spark, rows):
    return spark.createDataFrame(rows, RATINGS)


def test_bucket_count_is_recorded_with_the_table(spark, tmp_path):
    path = _table(spark, tmp_path, buckets=4)
    assert tables.stored_bucket_count(spark, path) == 4
    assert tables.read_ratings(spark, path).columns == ["userId", "movieId", "rating", "timestamp"]
    dirs = [d for d in os.listdir(path) if d.startswith("movie_bucket_4=")]
    assert "movie_bucket_4=-1" in dirs and len(dirs) <= 5


def _model_upsert(stored, changes):
    """The merge rules on plain lists."""
    keyed = [c for c in changes if c[0] is not None and c[1] is not None]
    stored_keys = {r[:2] for r in stored if r[0] is not None and r[1] is not None}
    counts = {}
    for c in keyed:
        counts[c[:2]] = counts.get(c[:2], 0) + 1
    if any(n > 1 and k in stored_keys for k, n in counts.items()):
        return None
    by_key = {c[:2]: c for c in keyed}
    out = []
    for r in stored:
        c = by_key.get(r[:2]) if r[0] is not None and r[1] is not None else None
        out.append((r[0], r[1], c[2], c[3]) if c else r)
    out += [c for c in changes if c[0] is None or c[1] is None or c[:2] not in stored_keys]
    return out


ids = st.one_of(st.none(), st.integers(min_value=-3, max_value=6))
row = st.tuples(ids, ids, st.one_of(st.none(), st.sampled_from([0.5, 3.2, 5.0, 9.1])), st.sampled_from([None, T0, T1]))
