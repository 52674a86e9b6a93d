"""Quality rules, exact duplicates, source mixing and token ids, against plain Python versions on small rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import exact_dedup, jobs, mixing, quality_rules, sentencepiece_bpe

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCE = "the cat sat on the mat and looked at a bird in the old tree by the river while it was raining "
PROSE = " ".join(f"{w}{i % 7}" if i % 5 == 0 else w for i, w in enumerate((SENTENCE * 6).split()))

#: Made up for the test: empty, blank, repeated, symbol-ridden and very long texts.
ODD_ROWS = [
    (1, "a b a b", "en", "x", 7),
    (2, None, None, None, None),
    (3, "", "en", "x", 0),
    (4, " \t\n\x0b\x0c\r ", "en", "y", 7),
    (5, "a b a b", "en", "y", 7),
    (6, PROSE, "en", "x", 1),
    (7, PROSE + "\nsame line\n same line\nsame line\n\nsame line", "en", "x", 1),
    (8, " ".join(w + "&%$" for w in PROSE.split()), "en", "y", 1),
    (9, "one two three four five six seven eight nine " * 4000, "fr", "z", 1),
    (10, "é漢字😀▁  x  y", "xx", "z", 1),
    (11, PROSE, "en", "x", 1),
]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_counts(text):
    text = text or ""
    words, lines, earlier, repeated = WORD.findall(text), 0, set(), set()
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in earlier
            earlier.add(line)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(runs)
    for i, run in enumerate(runs):
        if counts[run] > 1:
            repeated.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated)


def test_rule_counts_match_plain_python(odd_docs):
    measured = quality_rules.measure(odd_docs, quality_rules.language_references(odd_docs))
    rows = {r.doc_id: r for r in measured.collect()}
    for doc_id, text, *_ in ODD_ROWS:
        r = rows[doc_id]
        expected = plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)


def test_symbol_soup_is_far_from_its_language(spark):
    prose = [" ".join(f"{w}{chr(97 + (i * i + i * j) % 26)}" if i % 3 else w for i, w in enumerate(SENTENCE.split() * 4)) for j in range(1, 60)]
    rows = [(i, text, "en") for i, text in enumerate(prose)] + [(100, " ".join(w + "&%$" for w in prose[0].split()), "en"), (101, prose[1].upper(), "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).select("doc_id").collect()} == set(range(59))


def test_clean_text_of_a_rare_language_stays(spark):
    prose = [" ".join(f"{w}{chr(97 + (i * i + i * j) % 26)}" if i % 3 else w for i, w in enumerate(SENTENCE.split() * 4)) for j in range(1, 60)]
    russian = " ".join(f"{w}{chr(0x430 + i // 16)}" for i, w in enumerate("кошка сидела на ковре и смотрела на птицу в старом дереве у реки пока шёл дождь".split() * 4))
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(prose)] + [(100, russian, "ru")], "doc_id bigint, text string, lang string")
    assert 100 in {r.doc_id for r in quality_rules.keep_good(docs).select("doc_id").collect()}


def test_small_references_judge_mildly(spark):
    words = "кошка сидела на ковре и смотрела на птицу в старом дереве у реки пока шёл дождь".split()
    russian = [" ".join(f"{w}{chr(0x430 + (i * j) % 30)}" for i, w in enumerate(words * 4)) for j in (1, 3, 7)]
    for copies in (1, 60):  # the same texts stay, however much of their language the table holds
        rows = [(i, text + f" ещё{i}", "ru") for i, text in enumerate(russian * copies)]
        kept = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
        assert kept.count() == len(rows)


def test_rules_keep_columns_and_take_empty_tables(odd_docs, no_docs):
    assert quality_rules.keep_good(odd_docs).columns == odd_docs.columns
    assert quality_rules.measure(no_docs, quality_rules.language_references(no_docs)).count() == 0


def test_owners_of_equal_texts(odd_docs, no_docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in ODD_ROWS:
        groups[text or ""].append(doc_id)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert set(map(tuple, exact_dedup.assign_owners(odd_docs).collect())) == expected
    smallest = exact_dedup.drop_duplicates(odd_docs, largest=False)
    assert smallest.columns == odd_docs.columns
    assert sorted(r.doc_id for r in smallest.collect()) == sorted(min(ids) for ids in groups.values())
    assert exact_dedup.assign_owners(no_docs).count() == exact_dedup.drop_duplicates(no_docs).count() == 0


def test_null_and_repeated_ids_in_exact_duplicates(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "a"), (None, "b"), (4, "c"), (4, "c"), (4, "d")], "doc_id bigint, text string")
    rows = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.assign_owners(docs).collect())
    assert rows == {(None, 3, 3, False): 2, (3, 3, 3, True): 1, (None, None, 1, True): 1, (4, 4, 2, True): 2, (4, 4, 1, True): 1}
    assert sorted(r.text for r in exact_dedup.drop_duplicates(docs).collect()) == ["a", "b", "c", "d"]


def test_radix_trie_tells_texts_apart():
    trie = exact_dedup.RadixTrie()
    keys = [b"", b"a", b"abc", b"abd", b"ab", b"abcde", b"b", b"abcdx"]
    assert [trie.insert(key, i) for i, key in enumerate(keys)] == list(range(len(keys)))
    assert [trie.insert(key, 99) for key in keys] == list(range(len(keys)))


def test_equal_hashes_do_not_make_texts_equal():
    texts = ["aab", "abb", "aab", "aac", "abb", "xyz"]
    columns = {"size": [3] * 6, "bucket": [1] * 5 + [2], "sha256": [b"same"] * 6, "owner": list(range(6)), "copies": [1] * 6}
    table = pa.table({"row": pa.array([{"text": text} for text in texts])} | {name: pa.array(values) for name, values in columns.items()})
    for rows in (1, 2, 6):
        groups = [g for found in exact_dedup._groups(iter(table.to_batches(max_chunksize=rows)), True) for g in found]
        assert sorted((g.content, g.owner, g.copies) for g in groups) == [(b"aab", 2, 2), (b"aac", 3, 1), (b"abb", 4, 2), (b"xyz", 5, 1)]


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full, left = {}, dict(sizes)
    while left:
        rest = share * sum(sizes.values()) - sum(full.values())
        level = rest / sum(weight[n] for n in left)
        over = [n for n in left if weight[n] * level > most * sizes[n]]
        if not over:
            return full | {n: weight[n] * level for n in left}
        full |= {n: most * left.pop(n) for n in over}
    return full


def test_mix_reaches_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * i % 60)), [None, "a", "b", "c", "é", "Z"][i * i % 6 if i % 3 else 1]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(5)
    plan = mixing.plan_mix(docs).select("row.*", "size", "source_size", "target", "copies").collect()
    assert len(plan) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    targets = plain_targets(sizes)
    taken = Counter()
    for r in plan:
        taken[r.source] += r["size"] * r.copies
        assert r.copies in (0, 1, 2) and r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 60
    again = mixing.plan_mix(docs.repartition(2)).select("row.doc_id", "copies").collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in plan}


def test_longer_documents_are_likelier_to_repeat(spark):
    rows = [(i, "w " * (400 if i % 2 else 100), "a") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)

    def odds(**options):
        taken = {r["size"]: r["share"] for r in mixing.plan_mix(docs, **options).groupBy("size").agg(F.avg(F.col("copies") - 1).alias("share")).collect()}
        return taken[400] / (1 - taken[400]) * (1 - taken[100]) / taken[100]

    assert odds() == pytest.approx(2, rel=0.25)  # the root of four times the length
    assert odds(length_power=0) == pytest.approx(1, rel=0.2)


def test_mix_of_odd_rows(odd_docs, no_docs):
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) <= 2
    assert mixing.plan_mix(odd_docs).count() == len(ODD_ROWS)
    assert mixing.plan_mix(no_docs).count() == 0


def test_token_ids_equal_the_library(odd_docs, no_docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = jobs.tokenizer_model(path)
    rows = sentencepiece_bpe.encode_and_decode(odd_docs, model).collect()
    assert len(rows) == len(ODD_ROWS)
    for r in rows:
        assert r.ids == library.encode(r.text or "")
        assert r.decoded == library.decode(r.ids)
    stepwise = sentencepiece_bpe.decode(sentencepiece_bpe.encode(odd_docs, model), model)
    assert {r.doc_id: r.decoded for r in stepwise.collect()} == {r.doc_id: r.decoded for r in rows}
    assert sentencepiece_bpe.encode_and_decode(no_docs, model).count() == 0


def test_runs_of_spaces_equal_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    own = sentencepiece_bpe.Encoder(jobs.tokenizer_model(path))
    for n in range(60):
        for text in (" " * n, " " * n + "the end", "b" + " " * n + "\n"):
            assert own.encode(text).tolist() == library.encode(text)


def test_encoder_keeps_no_words_after_a_task():
    encoder = sentencepiece_bpe.Encoder.__new__(sentencepiece_bpe.Encoder)
    encoder.update({"▁word": b"1234"})
    encoder.compatible, encoder.remembered = {1: True}, 200
    encoder.forget()
    assert not encoder and not encoder.compatible and encoder.remembered == 0
