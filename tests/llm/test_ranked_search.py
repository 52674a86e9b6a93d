"""Ranked search against scores worked out for every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from reelhouse.llm import ranked_search
from reelhouse.llm.text_arrays import texts_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, text, top=20):
    counted = [(doc_id, Counter(terms(t))) for doc_id, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    scored = []
    for doc_id, counts in counted:
        score = 0
        for term in terms(text):
            if counts[term]:
                df = sum(term in c for _, c in counted)
                m = 75 + 25 * counts.total() * n_docs // n_terms
                tf = counts[term]
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
        if score > 0:
            scored.append((-score, doc_id))
    return [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]


def made_up_texts():
    draw = random.Random(6)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "漢字", "E2e", "ÉCOLE"]
    common = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, draw.choice([" ", "-", ", "]).join(draw.choices(words, common, k=draw.randrange(1, 60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "?! \n"), (403, "w0 " * 5000), (404, docs[0][1]), (405, docs[0][1])]
    searches = [(i, " ".join(draw.choices(words, common, k=draw.randrange(1, 40)))) for i in range(30)]
    searches += [(30, None), (31, "unheard of"), (32, "W0 w0 w0 w1"), (33, docs[0][1]), (33, docs[0][1])]
    return docs, searches


@pytest.mark.parametrize("blocks", [1, 7])
def test_ranking_equals_scores_of_all_documents(spark, tmp_path, monkeypatch, blocks):
    monkeypatch.setattr(ranked_search, "SEARCHES_AT_ONCE", 20)
    docs, searches = made_up_texts()
    path = str(tmp_path / "index")
    table = spark.createDataFrame([(*row, 1, 2) for row in docs], "doc_id int, text string, block int, term int")
    ranked_search.store_index(table.repartition(blocks), path)
    found = ranked_search.search(spark, path, spark.createDataFrame(searches, "item string, text string"), "item")
    assert found.columns == ["item", "rank", "doc_id", "score"]
    rows = {}
    for item, *row in sorted(map(tuple, found.collect())):
        rows.setdefault(item, []).append(tuple(row))
    expected = {str(item): plain_ranking(docs, text) for item, text in searches}
    assert rows == {item: ranking for item, ranking in expected.items() if ranking}


def test_stored_pairs_shorten_the_search():
    """With a pair's joint maximum the remaining terms are bounded by less, never by too little."""
    docs, searches = made_up_texts()
    texts = texts_of(pa.array([text for _, text in docs]))
    rows = pa.Table.from_batches([ranked_search._list_block(0, pa.array([i for i, _ in docs]), texts)])
    held = rows.to_pydict()
    collection = ranked_search._Collection(held["holders"][0], held["total"][0])
    weights = {term: collection.weight(n) for term, n in zip(held["term"][1:], held["holders"][1:])}
    block = ranked_search._Block(rows, weights, collection)
    pairs = {(a, b): most for a, b, most in block.pair_maxima()}
    shorter = 0
    for _, text in searches:
        hashes, _ = ranked_search._terms(texts_of(pa.array([text], pa.string())))
        wanted = Counter(hashes.tolist())
        known = sorted((t for t in wanted if t in block.lists), key=lambda t: wanted[t] * block.most[t], reverse=True)
        alone, paired = block._left(known, wanted, {}), block._left(known, wanted, pairs)
        assert all(a >= b for a, b in zip(alone, paired))
        shorter += alone != paired
        for start in range(len(known)):
            reached = Counter()
            for term in known[start:]:
                for place, added in zip(*map(list, block.lists[term])):
                    reached[place] += wanted[term] * added
            assert max(reached.values()) <= paired[start]
    assert shorter > 20


def test_no_documents_and_no_searches(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    searches = spark.createDataFrame([(1, "some text")], "item_id int, text string")
    ranked_search.store_index(docs, str(tmp_path / "none"))
    assert ranked_search.search(spark, str(tmp_path / "none"), searches, "item_id").count() == 0
    ranked_search.store_index(spark.createDataFrame([(1, "some text")], docs.schema), str(tmp_path / "one"))
    assert ranked_search.search(spark, str(tmp_path / "one"), searches.where("false"), "item_id").count() == 0
