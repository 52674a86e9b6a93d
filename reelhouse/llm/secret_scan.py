"""Secrets in texts: known token formats, and credential values that are hard to guess.

Formats alone miss passphrases and unusual keys.  So whatever stands where a
credential is named ("pwd: ...", "passphrase is ...") is rated by how many
guesses it would take: the cheapest way to cut the value into common words,
dates, repeats, keyboard walks and plain characters, found by dynamic
programming.  Common words are those of the texts themselves, by frequency, with
credential values left out.  Values that are cheap to guess, such as "required",
are no secrets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.text_arrays import Texts, text_slices, texts_of, with_fields

_EITHER_CASE = re.ASCII | re.IGNORECASE
#: Formats by kind, and how long the last group, or else the match, has to be.
FORMATS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _EITHER_CASE), 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]+"), 24),
}
GUESS = "guess"
_CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret)[_-]?key|login)"""
    r"""["']?\x20*(?:[:=]>?|\bis\b)\x20*["'`]?([^\s"'`<>,;]{6,})""",
    _EITHER_CASE,
)
_HINTS = ("pass", "pwd", "secret", "token", "credential", "key", "login")
#: Values that take at least 10 to this power of guesses are secrets.
LEAST_GUESSES = 10.0
COMMON_PARTS = (
    "password pass word admin login user welcome secret token letmein master dragon monkey shadow sunshine princess football "
    "iloveyou hello love test guest root change changeme default example required invalid missing expired reset true false null none "
    "spring summer autumn winter january february march april may june july august september october november december"
).split()
_RANKS = {word: rank + 1 for rank, word in enumerate(COMMON_PARTS)}
#: Words of the texts that count as common.
VOCABULARY = 1 << 17
#: Their ranks start here: who guesses has a dictionary, however few words the texts have.
FIRST_RANK = 1000
#: Letters that a common word has at most.
_LONGEST_PART = 24
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.](?:0[1-9]|1[0-2])[-/.](?:19|20)\d\d")
_KEYS = {key: (row, place + row / 2) for row, keys in enumerate(("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")) for place, key in enumerate(keys)}
_PER_CHARACTER, _PER_PART = 1.0, 0.5


def _beside(a: str, b: str) -> bool:
    """Whether two keys touch on the keyboard."""
    if a not in _KEYS or b not in _KEYS or a == b:
        return False
    (row, place), (other_row, other_place) = _KEYS[a], _KEYS[b]
    return abs(row - other_row) <= 1 and abs(place - other_place) <= 1


def guess_cost(value: str, ranks: dict[str, int] = _RANKS) -> float:
    """The logarithm, to base 10, of the guesses that the cheapest cut of ``value`` into parts takes."""
    small = value.lower()
    n = len(value)
    best = [0.0] + [math.inf] * n
    same = walk = 1  # how long the repeat and the keyboard walk that end here are
    dates = {match.end(): match.start() for match in _DATE.finditer(value)}
    for end in range(1, n + 1):
        if end > 1:
            same = same + 1 if small[end - 1] == small[end - 2] else 1
            walk = walk + 1 if _beside(small[end - 1], small[end - 2]) else 1
        choices = [best[end - 1] + _PER_CHARACTER]
        for length in range(3, min(_LONGEST_PART, end) + 1):
            rank = ranks.get(small[end - length : end])
            if rank:
                upper = 0.0 if value[end - length : end] == small[end - length : end] else 0.3
                choices.append(best[end - length] + math.log10(rank + 1) + upper + _PER_PART)
        if same >= 3:
            choices.append(best[end - same] + 1 + math.log10(same) + _PER_PART)
        if walk >= 4:
            choices.append(best[end - walk] + 2 + 0.3 * math.log10(walk) + _PER_PART)
        if end in dates:
            choices.append(best[dates[end]] + 4.5 + _PER_PART)
        best[end] = min(choices)
    return best[n]


def find_formats(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each known format, by start, then in the order of FORMATS."""
    found = []
    for order, (kind, (pattern, least)) in enumerate(FORMATS.items()):
        for match in pattern.finditer(text):
            if len(match[match.re.groups]) >= least:
                found.append((match.start(), order, match.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def find_guarded(text: str, known: list[tuple[int, int, str]], ranks: dict[str, int] = _RANKS) -> list[tuple[int, int, str]]:
    """Values in the place of a credential that are hard to guess and not among the ``known`` spans."""
    found = []
    for match in _CREDENTIAL.finditer(text):
        start, end = match.span(1)
        free = all(end <= a or start >= b for a, b, _ in known)
        if free and guess_cost(match[1].rstrip(".!?:)"), ranks) >= LEAST_GUESSES:
            found.append((start, start + len(match[1].rstrip(".!?:)")), GUESS))
    return found


def _is_named(small: str) -> bool:
    return any(hint in small for hint in _HINTS)


_IS_LETTER = np.isin(np.arange(256), [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])


def word_ranks(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """Common words by rank: the fixed ones, then those of the texts by frequency, without values in the place of a credential."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in text_slices(batches, text):
            values = [value or "" for value in part.column(text).to_pylist()]
            texts = texts_of(pa.array([_CREDENTIAL.sub(" ", value) if _is_named(value.lower()) else value for value in values], pa.string())).lower()
            starts, ends, _ = texts.spans(_IS_LETTER[texts.data])
            fits = (ends - starts >= 3) & (ends - starts <= 4 * _LONGEST_PART)
            starts, ends = starts[fits], ends[fits]
            _, first, counts = np.unique(texts.span_hashes(starts, ends), return_index=True, return_counts=True)
            words = [texts.data[a:b].tobytes().decode(errors="replace") for a, b in zip(starts[first], ends[first], strict=True)]
            yield pa.record_batch({"word": pa.array(words, pa.string()), "count": pa.array(counts)})

    counted = docs.select(text).mapInArrow(count, "word string, count bigint").groupBy("word").agg(F.sum("count").alias("count"))
    ranks = dict(_RANKS)
    for rank, row in enumerate(counted.orderBy(F.desc("count"), "word").limit(VOCABULARY).collect(), FIRST_RANK):
        ranks.setdefault(row["word"].lower(), rank)
    return ranks


_IS_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))


def _with_long_hex(texts: Texts) -> np.ndarray:
    """Which rows hold a run of hexadecimal digits long enough to count."""
    starts, ends, rows = texts.spans(_IS_HEX[texts.data])
    return np.bincount(rows[ends - starts >= FORMATS["hex"][1]], minlength=len(texts)) > 0


def scan(docs: DataFrame, text: str = "text", column: str = "secrets") -> DataFrame:
    """Adds an array of ``start, end, kind`` per document, in characters, the end exclusive, ordered by start.

    Kinds are those of FORMATS, found without overlaps within a kind, and
    ``guess``.  Null and empty texts have none.  A column of that name is
    replaced.
    """
    docs = docs.drop(column)
    ranks = word_ranks(docs, text)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text):
            long_hex = _with_long_hex(texts)
            found = []
            for value, hexed in zip(part.column(text).to_pylist(), long_hex, strict=True):
                value = value or ""
                small = value.lower()
                named = _is_named(small)
                formats = find_formats(value) if hexed or named or "AKIA" in value else []
                spans = formats + (find_guarded(value, formats, ranks) if named else [])
                found.append([{"start": a, "end": b, "kind": kind} for a, b, kind in sorted(spans, key=lambda s: s[0])])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.list_(span))], names=[*part.schema.names, column])

    fields = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("kind", T.StringType())])
    return docs.mapInArrow(run, with_fields(docs.schema, **{column: T.ArrayType(fields)}))
