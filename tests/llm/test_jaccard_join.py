"""Near duplicates against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from reelhouse.llm import jaccard_join


def plain_components(rows, length, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}
        sets[doc_id] = runs or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            old, new = sorted((label[a], label[b]))[::-1]
            label = {i: new if x == old else x for i, x in label.items()}
    return {(i, len(s), label[i]) for i, s in sets.items()}


def variants(seed, groups=25, copies=6):
    """Made-up texts: groups of copies with a few words changed, some near the limit, and a passage that many share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=50)
    texts = []
    for _ in range(groups):
        base = rng.choices(words, k=rng.choice([2, 5, 9, 14, 30, 120, 400]))
        for _ in range(copies):
            changed = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            texts.append(" ".join(changed + (passage if rng.random() < 0.3 else [])))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_links_equal_all_pairs(spark, length, percent):
    rows = [*variants(length), (900, None), (901, ""), (902, " \n "), (903, "A b"), (904, "a B"), (905, "a b " * 30000), (906, "A b\t" * 29000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    found = set(map(tuple, jaccard_join.link_documents(docs, length=length, percent=percent).collect()))
    assert found == plain_components(rows, length, percent)


def test_large_neighbourhoods_are_cut(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 40)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(150):
        changed = list(base)
        for _ in range(rng.randint(1, 4)):
            changed[rng.randrange(200)] = f"x{rng.random()}"
        rows.append((i, " ".join(changed)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = set(map(tuple, jaccard_join.link_documents(docs, length=3, percent=90).collect()))
    assert found == plain_components(rows, 3, 90)


def test_shared_passages_do_not_join_neighbourhoods(spark):
    rng = random.Random(6)
    # Made-up texts of three passages each: all share some with others, and only the copies that follow are near.
    passages = [" ".join(rng.choices([f"w{i}" for i in range(3000)], k=40)) for _ in range(30)]
    texts = [" ".join(rng.sample(passages, 3)) for _ in range(300)]
    rows = [*enumerate(texts), *((300 + i, text + " end") for i, text in enumerate(texts))]
    docs = spark.createDataFrame(rows, "id bigint, text string").selectExpr("*", "unhex(md5(text)) AS digest")
    measured = jaccard_join.measure_sets(docs, 5, 80).cache()
    sizes = [row["count"] for row in jaccard_join._neighbourhoods(measured, 80).groupBy("component").count().collect()]
    assert sum(sizes) == 2 * len(set(texts))
    assert max(sizes) < 20


def test_sketches_allow_every_link():
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{i}" for i in np.where(rng.random(n) < 0.03, rng.integers(0, 10**6, n), np.arange(n))) for n in (8, 60, 61, 3000) for _ in range(30)]
    sets = jaccard_join.Sets(jaccard_join.Texts(np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)])), 3)
    left, right = np.triu_indices(len(texts), 1)
    held = [set(items) for items in np.split(sets.items, sets.ends[1:-1])]
    linked = np.array([100 * len(held[a] & held[b]) >= 80 * len(held[a] | held[b]) for a, b in zip(left, right)])
    assert linked.any() and not linked.all()
    assert jaccard_join.may_link(sets.sizes, sets.sketches(), left, right, 80)[linked].all()


def test_pivot_regions_lose_no_link():
    rng = np.random.default_rng(5)
    bases = [rng.choice(100_000, 100, replace=False) for _ in range(60)]
    sets = [np.unique(np.concatenate([base[rng.random(100) > 0.03], rng.integers(0, 100_000, 3)])) for base in bases for _ in range(15)]
    whole, cut = jaccard_join.Region(sets, 90), jaccard_join.Region(sets, 90)
    whole.link(np.arange(len(sets)), np.arange(len(sets)))
    cut.join(np.arange(len(sets)))
    assert whole.roots().tolist() == cut.roots().tolist()


def test_thousands_of_near_copies_are_joined_without_a_step_per_pair(monkeypatch):
    rng = np.random.default_rng(8)
    base = rng.choice(100_000, 300, replace=False)
    # A chain: each set is linked to those a little before and after it, the last to none of the first.
    sets = [np.unique(np.concatenate([base[i // 20 :], 200_000 + np.arange(i // 20)])) for i in range(4000)]
    region = jaccard_join.Region(sets, 90)
    steps = []
    monkeypatch.setattr(region, "roots", lambda: steps.append(1) or jaccard_join.Region.roots(region))
    region.join(np.arange(len(sets)))
    assert set(region.roots()) == {0}
    assert len(steps) < 20_000  # there are over a million linked pairs


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text, 1), (1, text + " end", 2), (2, "else", 3), (7, None, 4), (8, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key int")
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 7, 8}
    assert jaccard_join.link_documents(docs.limit(0)).count() == 0


def test_column_names_do_not_clash(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text, 1, "x", True, 1), (2, text + " end", 2, "y", False, 2), (2, text, 2, "y", False, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _id int, _digest string, stays boolean, __id int")
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert [row[5] for row in kept.collect()] == [1]


def test_rows_with_null_and_repeated_ids_are_told_apart(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(100))
    rows = [(3, text("a"), 1), (None, text("a") + " end", 2), (None, text("b"), 3), (None, text("c"), 4), (None, text("c") + " end", 5)]
    rows += [(5, text("d"), 6), (5, text("e"), 7), (4, text("e") + " end", 8), (6, text("f"), 9), (6, text("f") + " end", 10), (6, text("f"), 11)]
    rows += [(7, text("g"), 12), (7, text("g"), 13)]
    kept = jaccard_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, key int").repartition(3)).collect()
    groups = sorted((r.doc_id or 0, r.text.split("0")[0]) for r in kept)
    assert groups == [(0, "b"), (0, "c"), (3, "a"), (4, "e"), (5, "d"), (6, "f"), (7, "g")]
