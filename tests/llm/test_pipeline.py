"""The whole corpus pipeline on a small made-up table with nulls, repeats and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_on_odd_rows(spark, tmp_path):
    draw = random.Random(9)
    words = "the of and a to in is was he for it with as his on be at by i this had not are but from or have an they which one you were all".split()
    texts = [" ".join(draw.choices(words, k=draw.randrange(60, 200))) + "." for _ in range(60)]
    rows = [(i, text, "en", draw.choice("xyz"), len(text), i, "kept?", 0) for i, text in enumerate(texts)]
    rows += [(100 + i, *row[1:]) for i, row in enumerate(rows[:10])]  # exact copies
    rows += [(-1 - i, row[1] + " indeed", *row[2:]) for i, row in enumerate(rows[10:20])]  # near copies
    rows += [(200, None, None, None, None, None, None, None), (201, "", "en", "x", 0, 1, "", 0), (202, "spam " * 500, "en", "x", 0, 1, "", 0)]
    rows += [(None, texts[30] + " Once more.", None, None, 5, 1, "no id", 0)]
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint, _id int, kept string, size int"
    docs = spark.createDataFrame(rows, columns)
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "ids"]
    by_text = {}
    for row in found.collect():
        by_text.setdefault(row.text, set()).add(row.doc_id)
        assert len(row.ids) > 20
    assert len(by_text) > 20
    # One row of each group is left: the copy with the greater id, the near copy with the least.
    for i in range(20):
        ids = by_text.get(texts[i], set()) | by_text.get(texts[i] + " indeed", set())
        assert ids <= ({100 + i} if i < 10 else {-1 - (i - 10)})
    assert not {None, "", "spam " * 500} & by_text.keys()
