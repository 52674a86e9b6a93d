"""Ranked search: the best documents for many texts, from a stored index.

The index holds the documents in blocks.  For each term of a block it lists the
documents that have it and how often.  For pairs of very common terms it also
stores the most that both together add to one document of the block.

A search adds up a block's lists, the most valuable terms first, and keeps the
score that the best documents have reached.  Once the terms left can't lift any
other document to it, only documents still within reach are looked up in the
remaining lists.  Common terms rarely peak in the same document, so the stored
pairs bound what is left more tightly than each term's own maximum, and the
search can stop sooner.  The results are those of a full search.

Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower
case.  They are stored as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelhouse.llm.text_arrays import Texts, text_slices, texts_of

#: Text bytes of a block, unless a single document is longer.
BLOCK_BYTES = 1 << 22
#: The terms in most documents, whose pairs are stored.
PAIRED_TERMS = 16
#: Texts that are searched for in one pass over the index.
SEARCHES_AT_ONCE = 5_000

_IN_TERM = np.zeros(256, bool)
_IN_TERM[np.r_[48:58, 65:91, 97:123, 128:256]] = True
_LISTS = (
    "block bigint, term bigint, holders bigint, total bigint, places array<int>, counts array<int>, doc_ids array<bigint>"
)
_PAIRS = "block bigint, term bigint, other bigint, most bigint"


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and the row it is in."""
    texts = texts.lower()
    starts, ends, rows = texts.spans(_IN_TERM[texts.data])
    return texts.span_hashes(starts, ends).view(np.int64), rows


def _list_block(block: int, doc_ids: pa.Array, texts: Texts) -> pa.RecordBatch:
    """A block's rows: its documents with their lengths (no term), then each term with places and counts."""
    terms, rows = _terms(texts)
    lengths = np.bincount(rows, minlength=len(texts))
    order = np.lexsort((rows, terms))
    terms, rows = terms[order], rows[order]
    new_term = np.ones(len(terms), bool)
    new_term[1:] = terms[1:] != terms[:-1]
    new_pair = new_term.copy()
    new_pair[1:] |= rows[1:] != rows[:-1]
    firsts = np.flatnonzero(new_pair)
    counts = np.diff(np.append(firsts, len(terms)))
    begins = np.flatnonzero(new_term[firsts])
    bounds = np.append(begins, len(firsts))
    totals = np.diff(np.append(firsts[begins], len(terms)))

    def lists(values: np.ndarray, own: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], len(own) + bounds]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([own, values]).astype(np.int32)))

    number = len(begins)
    return pa.record_batch(
        {
            "block": pa.array(np.full(number + 1, block)),
            "term": pa.array(np.append(0, terms[firsts[begins]]), mask=np.arange(number + 1) == 0),
            "holders": pa.array(np.append(np.count_nonzero(lengths), np.diff(bounds))),
            "total": pa.array(np.append(lengths.sum(), totals)),
            "places": lists(rows[firsts], np.zeros(0, int)),
            "counts": lists(counts, lengths),
            "doc_ids": pa.ListArray.from_arrays(pa.array([0, *[len(doc_ids)] * (number + 1)], pa.int32()), doc_ids.cast(pa.int64())),
        }
    )


@dataclass
class _Collection:
    """Documents that have a term, and all their terms with repeats."""

    holders: int
    total: int

    def weight(self, holders: int) -> int:
        return math.floor(1000 * math.log((2 * self.holders + 2) / (2 * holders + 1)))


def _collection(lists: DataFrame) -> _Collection:
    found = lists.where(F.col("term").isNull()).agg(F.sum("holders"), F.sum("total")).first()
    return _Collection(found[0] or 0, found[1] or 0)


class _Block:
    """One block's lists with what each term adds to each document."""

    def __init__(self, rows: pa.Table, weights: dict[int, int], collection: _Collection) -> None:
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        columns = [rows.column(name).combine_chunks() for name in ("term", "places", "counts", "doc_ids")]
        terms = columns[0].to_pylist()
        own = terms.index(None)
        self.doc_ids = columns[3][own].values
        lengths = columns[2][own].values.to_numpy().astype(object)
        # In Python's integers, which the product can't exceed.
        spread = (75 + 25 * lengths * collection.holders // max(collection.total, 1)).astype(np.int64)
        for row, term in enumerate(terms):
            if term is not None:
                places, counts = columns[1][row].values.to_numpy(), columns[2][row].values.to_numpy().astype(np.int64)
                self.lists[term] = places, weights[term] * (1_000_000_000 * counts // (1000 * counts + 12 * spread[places]))
        self.most = {term: int(added.max()) for term, (_, added) in self.lists.items()}

    def pair_maxima(self) -> Iterator[tuple[int, int, int]]:
        """For each two terms, the most that both add to a document that has both; 0 if none has."""
        for a, b in combinations(sorted(self.lists), 2):
            (places, added), (others, more) = self.lists[a], self.lists[b]
            _, left, right = np.intersect1d(places, others, assume_unique=True, return_indices=True)
            yield a, b, int((added[left] + more[right]).max(initial=0))

    def best(self, wanted: dict[int, int], pairs: dict[tuple[int, int], int], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of documents, the ``top`` best of the block among them."""
        terms = sorted((t for t in wanted if t in self.lists), key=lambda t: wanted[t] * self.most[t], reverse=True)
        left = self._left(terms, wanted, pairs)
        scores = np.zeros(len(self.doc_ids), np.int64)
        reached, used = 1, 0
        while used < len(terms) and left[used] >= reached:
            places, added = self.lists[terms[used]]
            scores[places] += wanted[terms[used]] * added
            used += 1
            if len(scores) > top:
                reached = max(1, int(np.partition(scores, -top)[-top]))
        near = np.flatnonzero(scores + left[used] >= reached)
        for at in range(used, len(terms)):
            places, added = self.lists[terms[at]]
            found = np.minimum(np.searchsorted(places, near), len(places) - 1)
            held = places[found] == near
            scores[near[held]] += wanted[terms[at]] * added[found[held]]
            near = near[scores[near] + left[at + 1] >= reached]
        near = near[scores[near] > 0]
        return near, scores[near]

    def _left(self, terms: list[int], wanted: dict[int, int], pairs: dict[tuple[int, int], int]) -> list[int]:
        """For each term, the most that it and all later ones can add to one document.

        Terms are paired off where that lowers the sum: together they add no
        more than their stored maximum, or the greater of their own.
        """
        left, single = [0], []
        for term in reversed(terms):
            saved, partner = 0, None
            for other in single:
                both = pairs.get((min(term, other), max(term, other)))
                if both is not None:
                    most = self.most[term], self.most[other]
                    less = min(wanted[term], wanted[other]) * (sum(most) - max(both, *most))
                    if less > saved:
                        saved, partner = less, other
            if partner is None:
                single.append(term)
            else:
                single.remove(partner)
            left.append(left[-1] + wanted[term] * self.most[term] - saved)
        return left[::-1]


def store_index(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Replaces the index at ``path`` by one of all ``docs``, whole texts; null texts have no term."""
    spark = docs.sparkSession

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, (part, texts) in enumerate(text_slices(batches, text, BLOCK_BYTES)):
            yield _list_block(first + number, part.column(doc_id), texts)

    docs.select(doc_id, text).mapInArrow(blocks, _LISTS).write.mode("overwrite").parquet(f"{path}/lists")
    lists = spark.read.parquet(f"{path}/lists")
    collection = _collection(lists)
    common = lists.where(F.col("term").isNotNull()).groupBy("term").agg(F.sum("holders").alias("holders"))
    weights = {row.term: collection.weight(row.holders) for row in common.orderBy(F.desc("holders"), "term").limit(PAIRED_TERMS).collect()}

    def pairs(rows: pa.Table) -> pa.Table:
        block = rows.column("block")[0].as_py()
        found = [(block, *pair) for pair in _Block(rows, weights, collection).pair_maxima()]
        return pa.Table.from_pylist([dict(zip(arrow.names, row, strict=True)) for row in found], arrow)

    arrow = to_arrow_schema(T.StructType.fromDDL(_PAIRS))
    held = lists.where(F.col("term").isNull() | F.col("term").isin(list(weights)))
    held.groupBy("block").applyInArrow(pairs, _PAIRS).write.mode("overwrite").parquet(f"{path}/pairs")


def search(
    spark: SparkSession, path: str, searches: DataFrame, search_id: str, text: str = "text", top: int = 20
) -> DataFrame:
    """``search_id, rank, doc_id, score``: the ``top`` best documents for each text, from the index at ``path``.

    Equal scores go by document id.  Repeated terms of a text count repeatedly.
    Documents without any of its terms never appear, so texts without terms
    have no rows.  Repeated rows of ``searches`` are one search.
    """
    found = None
    rows = searches.select(search_id, text).distinct().toLocalIterator()
    while part := list(islice(rows, SEARCHES_AT_ONCE)):
        ranked = _search_part(spark, path, part, searches.schema[search_id], top)
        found = ranked if found is None else found.union(ranked)
    return _search_part(spark, path, [], searches.schema[search_id], top) if found is None else found


def _search_part(spark: SparkSession, path: str, searches: list, id_field: T.StructField, top: int) -> DataFrame:
    hashes, rows = _terms(texts_of(pa.array([row[1] for row in searches], pa.string())))
    wanted = [Counter() for _ in searches]
    for term, row in zip(hashes.tolist(), rows.tolist(), strict=True):
        wanted[row][term] += 1
    ids = [row[0] for row in searches]

    lists, pairs = spark.read.parquet(f"{path}/lists"), spark.read.parquet(f"{path}/pairs")
    collection = _collection(lists)
    # Already held here whole, and bounded by SEARCHES_AT_ONCE, so tasks get it without a shuffle of the lists.
    terms = F.broadcast(spark.createDataFrame([(term,) for term in set().union(*wanted)], "term bigint"))
    matching = lists.join(terms, "term", "left_semi")
    holders = matching.groupBy("term").agg(F.sum("holders").alias("holders")).collect()
    weights = {row.term: collection.weight(row.holders) for row in holders}

    def best(rows: pa.Table) -> pa.Table:
        paired = rows.column("other").is_valid()
        maxima = rows.filter(paired).select(["term", "other", "most"]).to_pydict()
        known = dict(zip(zip(maxima["term"], maxima["other"]), maxima["most"]))
        block = _Block(rows.filter(pc.invert(paired)), weights, collection)
        numbers, documents, scores = [], [], []
        for number, terms in enumerate(wanted):
            places, reached = block.best(terms, known, top)
            if len(places):
                numbers.append(np.full(len(places), number, np.int32))
                documents.append(block.doc_ids.take(pa.array(places)))
                scores.append(reached)
        if not numbers:
            return arrow.empty_table()
        return pa.table([pa.array(np.concatenate(numbers)), pa.concat_arrays(documents), pa.array(np.concatenate(scores))], schema=arrow)

    schema = "search int, doc_id bigint, score bigint"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))
    documents = lists.where(F.col("term").isNull())
    together = documents.union(matching.select(*lists.columns)).unionByName(
        pairs.join(terms, "term", "left_semi").select(*pairs.columns), allowMissingColumns=True
    )
    scored = together.groupBy("block").applyInArrow(best, schema)
    best_first = Window.partitionBy("search").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    names = spark.createDataFrame(list(enumerate(ids)), T.StructType([T.StructField("search", T.IntegerType()), id_field]))
    return ranked.join(names, "search").select(id_field.name, "rank", "doc_id", "score")
