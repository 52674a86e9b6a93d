"""Rule-based text quality: repetition counts, and how far a text's make-up is from its language's.

A text's make-up is two histograms: the classes its characters fall in, and the
common words it uses.  Both are compared with those of all documents of the
same language by Jensen-Shannon distance.  Prose of any topic stays close; lists
of fragments, symbol soup, shouted or machine-repeated words do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.text_arrays import Texts, Words, scramble, sequence_hashes, text_slices, with_fields

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it not of on or that the this to was with you "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec ce dans du est et la le les pas pour que qui sur une "
    "con del el en es las los no para por se su un y"
).split()

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Histogram classes of a character, by its first byte; bytes that continue a character have none.
CLASSES = ("small", "capital", "digit", "blank", "stop", "mark", "symbol", "accented", "wide")

#: Greatest distance of a long text, and what the small numbers of a short one may add (over the root of its words).
MAX_CLASS_DISTANCE, CLASS_SLACK = 0.13, 0.6
MAX_WORD_DISTANCE, WORD_SLACK = 0.45, 1.0
#: Documents further than this from the first reference don't count for the final one.
MAX_OUTLIER_DISTANCE = 0.25
#: Texts with fewer words are left to the repetition rules: their histograms say too little.
MIN_WORDS_FOR_DISTANCE = 40
#: What a small reference adds to both limits, over the root of its words: the fewer texts it sums, the less it says.
REFERENCE_SLACK = 5.0

_LONG, _DOUBLE, _TRUTH = T.LongType(), T.DoubleType(), T.BooleanType()
MEASURES = {
    "n_words": _LONG, "word_chars": _LONG, "n_symbols": _LONG, "n_dup_lines": _LONG, "n_repeat_words": _LONG,
    "class_distance": _DOUBLE, "word_distance": _DOUBLE, "base_failed": _TRUTH, "kept": _TRUTH,
}


def _byte_classes() -> np.ndarray:
    table = np.full(256, CLASSES.index("mark"))
    table[ord("a") : ord("z") + 1] = CLASSES.index("small")
    table[ord("A") : ord("Z") + 1] = CLASSES.index("capital")
    table[ord("0") : ord("9") + 1] = CLASSES.index("digit")
    table[[9, 10, 11, 12, 13, 32]] = CLASSES.index("blank")
    table[list(b".,")] = CLASSES.index("stop")
    table[list(SYMBOLS)] = CLASSES.index("symbol")
    table[0x80:0xC0] = len(CLASSES)
    table[0xC0:0xE0] = CLASSES.index("accented")
    table[0xE0:] = CLASSES.index("wide")
    return table


_CLASS_OF_BYTE = _byte_classes()
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_N_BINS = len(CLASSES) + len(COMMON_WORDS) + 1


def _word_bins() -> tuple[np.ndarray, np.ndarray]:
    joined = [w.encode() for w in COMMON_WORDS]
    offsets = np.concatenate([[0], np.cumsum([len(w) for w in joined])])
    hashes = Texts(np.frombuffer(b"".join(joined), np.uint8), offsets).words().hashes()
    order = np.argsort(hashes)
    return hashes[order], order


_WORD_HASHES, _WORD_ORDER = _word_bins()


def repeated_lines(texts: Texts) -> np.ndarray:
    """Per row, the lines with a word in them that equal an earlier line."""
    starts, ends, rows = texts.spans(texts.data != 10)
    filled = np.concatenate([[0], np.cumsum(_CLASS_OF_BYTE[texts.data] != CLASSES.index("blank"))])
    some = filled[ends] > filled[starts]
    starts, ends, rows = starts[some], ends[some], rows[some]
    keys = scramble(texts.span_hashes(starts, ends) + rows.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    later = order[1:][keys[order][1:] == keys[order][:-1]]
    return np.bincount(rows[later], minlength=len(texts))


def repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Per row, the words inside runs of eight words that occur twice or more in the text."""
    runs, begins = sequence_hashes(hashes, words.rows, REPEAT_WINDOW)
    keys = scramble(runs + words.rows[begins].astype(np.uint64))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(words.texts), np.int64)
    again = begins[np.isin(keys, twice)]
    change = np.zeros(len(words) + REPEAT_WINDOW + 1, np.int64)
    change[again] += 1
    change[again + REPEAT_WINDOW] -= 1
    covered = np.cumsum(change)[: len(words)] > 0
    return np.bincount(words.rows[covered], minlength=len(words.texts))


def histograms(texts: Texts, words: Words | None = None) -> np.ndarray:
    """Per row, how many characters of each class and how many of each common word (the last bin: other words)."""
    words = words or texts.words()
    lower = texts.lower()
    hashes = lower.span_hashes(words.starts, words.ends)
    near = np.minimum(np.searchsorted(_WORD_HASHES, hashes), len(_WORD_HASHES) - 1)
    word_bins = np.where(_WORD_HASHES[near] == hashes, _WORD_ORDER[near], len(COMMON_WORDS))
    classes = len(CLASSES) + 1
    row_of_byte = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    by_class = np.bincount(row_of_byte * classes + _CLASS_OF_BYTE[texts.data], minlength=len(texts) * classes)
    by_word = np.bincount(words.rows * (len(COMMON_WORDS) + 1) + word_bins, minlength=len(texts) * (len(COMMON_WORDS) + 1))
    return np.hstack([by_class.reshape(len(texts), -1)[:, :-1], by_word.reshape(len(texts), -1)])


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance (base 2, 0 to 1) of each row's counts from its reference row; 0 for no counts."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / np.maximum(reference.sum(axis=1, keepdims=True), 1e-300)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.where(counts.sum(axis=1) > 0, np.sqrt(np.maximum(parts.sum(axis=1) / 2, 0)), 0.0)


def _language_keys(part: pa.RecordBatch, column: str) -> list[str]:
    return [value or "" for value in part.column(column).to_pylist()]


def _reference_slack(keys: list[str], table: dict[str, np.ndarray]) -> np.ndarray:
    words = {key: counts[len(CLASSES) :].sum() for key, counts in table.items()}
    return REFERENCE_SLACK / np.sqrt([max(words.get(key, 1), 1) for key in keys])


def _distances(counts: np.ndarray, keys: list[str], table: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distance from its language's reference, 0 without one: by character classes, and by common words."""
    known = np.array([key in table for key in keys], bool)
    reference = np.array([table.get(key, np.zeros(_N_BINS)) for key in keys])
    cut = len(CLASSES)
    return tuple(np.where(known, jensen_shannon(counts[:, part], reference[:, part]), 0.0) for part in (slice(cut), slice(cut, None)))


def _sum_histograms(docs: DataFrame, text: str, language: str, near: dict[str, np.ndarray] | None) -> dict[str, np.ndarray]:
    """Histograms summed per language, of all documents or of those close to the references ``near``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text):
            keys = _language_keys(part, language)
            counts = histograms(texts)
            if near:
                counts[_distances(counts, keys, near)[0] > MAX_OUTLIER_DISTANCE] = 0
            names, groups = np.unique(np.array(keys, object), return_inverse=True)
            sums = np.zeros((len(names), _N_BINS), np.int64)
            np.add.at(sums, groups, counts)
            columns = {"language": pa.array(names.tolist(), pa.string()), "texts": pa.array(np.bincount(groups, minlength=len(names)))}
            yield pa.record_batch(columns | {"counts": pa.array(sums.tolist(), pa.list_(pa.int64()))})

    seen = docs.select(text, language).mapInArrow(count, "language string, texts bigint, counts array<bigint>")
    words = F.aggregate(F.slice("counts", len(CLASSES) + 1, len(COMMON_WORDS) + 1), F.lit(0).cast("bigint"), lambda a, b: a + b)
    summed = seen.groupBy("language").agg(F.sum("texts").alias("texts"), F.sum(words).alias("words"), F.array(*[F.sum(F.col("counts")[i]) for i in range(_N_BINS)]).alias("counts"))
    # A text is no distance from itself, and short ones are not judged, so these languages need no reference.
    useful = summed.where((F.col("texts") > 1) & (F.col("words") >= MIN_WORDS_FOR_DISTANCE)).select("language", "counts")
    return {row["language"]: np.array(row["counts"], float) for row in useful.toArrow().to_pylist()}


def language_references(docs: DataFrame, text: str = "text", language: str = "lang") -> dict[str, np.ndarray]:
    """Histograms of a language's documents, per language; rows without a language count as one of their own.

    Every document is read, twice: the second time those far from the first
    sums, such as symbol soup, are left out, so they don't colour the
    reference.  Languages with a single text, or with too few words for any of
    their texts to be judged by distance, get no entry.
    """
    first = _sum_histograms(docs, text, language, None)
    return first and _sum_histograms(docs, text, language, first) or first


def measure(docs: DataFrame, references: dict[str, np.ndarray], text: str = "text", language: str = "lang") -> DataFrame:
    """Adds counts, distances and the verdict of each document to its row.

    Added columns: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words inside runs of
    eight that occur more than once), ``class_distance`` and ``word_distance``
    (from the language's reference), ``base_failed`` (under 20 words, or over
    30 % of them repeated) and ``kept``.  Columns of these names in ``docs`` are
    replaced.  Null texts count as empty and fail; texts under 40 words are not
    judged by their distances, and longer ones get slack that shrinks with the
    root of their length, and more slack where their language's reference sums
    few words.  For a language without a reference the distances are 0 and only
    the repetition rules decide: other languages, perhaps in another script, say
    nothing about it.
    """
    docs = docs.drop(*MEASURES)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text):
            words = texts.words()
            n_words = words.counts()
            counts = histograms(texts, words)
            repeated = repeated_words(words, words.hashes())
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            by_class = by_word = slack = np.zeros(len(part))
            if references:
                keys = _language_keys(part, language)
                by_class, by_word = _distances(counts, keys, references)
                slack = _reference_slack(keys, references)
            root = np.sqrt(np.maximum(n_words, 1))
            odd = (by_class > MAX_CLASS_DISTANCE + CLASS_SLACK / root + slack) | (by_word > MAX_WORD_DISTANCE + WORD_SLACK / root + slack)
            values = {
                "n_words": n_words,
                "word_chars": counts[:, : len(CLASSES)].sum(axis=1) - counts[:, CLASSES.index("blank")],
                "n_symbols": texts.total(_IS_SYMBOL[texts.data]),
                "n_dup_lines": repeated_lines(texts),
                "n_repeat_words": repeated,
                "class_distance": by_class,
                "word_distance": by_word,
                "base_failed": failed,
                "kept": ~failed & ~(odd & (n_words >= MIN_WORDS_FOR_DISTANCE)),
            }
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, values.values())], names=[*part.schema.names, *values])

    return docs.mapInArrow(judge, with_fields(docs.schema, **MEASURES))


def keep_good(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The documents that pass all rules, with their columns unchanged."""
    # Numbered names can't clash with the added columns, so each text is carried once.
    numbered = {name: f"column{number}" for number, name in enumerate(docs.columns)}
    rows, text, language = docs.toDF(*numbered.values()), numbered[text], numbered[language]
    kept = measure(rows, language_references(rows, text, language), text, language).where("kept")
    return kept.select(*[F.col(number).alias(name) for name, number in numbered.items()])
