"""Graph components and similarities against brute force on small built graphs; the rating model on held-out data."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest

from reelhouse.operators import graph
from reelhouse.schemas import RATINGS

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _components_brute(edges, movies):
    parent = {("m", m): ("m", m) for m in movies}
    for u, _ in edges:
        parent.setdefault(("u", u), ("u", u))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in edges:
        a, b = find(("u", u)), find(("m", m))
        parent[a] = b
    groups = {}
    for m in movies:
        groups.setdefault(find(("m", m)), []).append(m)
    return {m: (min(g), len(g)) for g in groups.values() for m in g}


def test_components_match_union_find(spark):
    # A chain that needs several rounds, a star, an isolated movie, and rows with NULL ids.
    edges = [(1, 10), (1, 11), (2, 11), (2, 12), (3, 12), (3, 13), (4, 13), (4, 14), (5, 20), (6, 20), (6, 21)]
    rows = [(u, m, 3.0, T0) for u, m in edges] + [(None, 30, 1.0, T0), (7, None, 1.0, T0), (1, 10, 5.0, T0)]
    ratings = spark.createDataFrame(rows, RATINGS)
    got = {r["movieId"]: (r["component"], r["component_movies"]) for r in graph.movie_components(spark, ratings).collect()}
    movies = {m for _, m, _, _ in rows if m is not None}
    assert got == _components_brute([(u, m) for u, m, _, _ in rows if u is not None and m is not None], movies)


def test_components_of_a_long_chain(spark):
    # Made-up chain: user u rated movies u and u + 1, so every movie joins one component.
    rows = [(u, m, 3.0, T0) for u in range(1, 60) for m in (u, u + 1)]
    ratings = spark.createDataFrame(rows, RATINGS)
    got = {(r["component"], r["component_movies"]) for r in graph.movie_components(spark, ratings).collect()}
    assert got == {(1, 60)}


def test_a_shuffled_chain_takes_few_rounds(spark, monkeypatch):
    # Made-up chain of 3,000 movies in random order; each round writes one edge table.
    order = list(range(3000))
    random.Random(4).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a int, b int").coalesce(2)
    rounds = []
    step = graph._hand_on_larger
    monkeypatch.setattr(graph, "_hand_on_larger", lambda frame: rounds.append(1) or step(frame))
    found = graph.connected_components(spark, edges).collect()
    assert {r["component"] for r in found} == {0} and len(found) == 3000
    assert len(rounds) < 30
