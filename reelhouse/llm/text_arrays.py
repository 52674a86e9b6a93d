"""Words, lines and word sequences of many texts at once, as NumPy arrays over their UTF-8 bytes.

Arrow hands a batch of texts over as one byte buffer with offsets.  The helpers
here find words and hash spans on that buffer directly, so the cost per byte is
a few vector operations and no Python object is made per word.  A word is a
longest run of characters other than space, tab, newline, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import types as T

#: Bytes and rows of text handled at once; a longer text is handled alone, whole.
SLICE_BYTES = 1 << 21
SLICE_ROWS = 1 << 15

_BASE = 0x9E3779B97F4A7C15
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32
#: A fixed random 64-bit value for each byte value.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def at_least(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up = _geometric(_BASE, n)
            cls.down = _geometric(pow(_BASE, -1, 1 << 64), n)
        return cls.up, cls.down


def _geometric(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def scramble(values: np.ndarray) -> np.ndarray:
    """Mixes 64-bit hashes so that every bit depends on all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@dataclass
class Texts:
    """Some rows' texts: ``data[offsets[i]:offsets[i + 1]]`` holds row i's bytes; a null text is empty."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(LOWER_CASE[self.data], self.offsets)

    def total(self, per_byte: np.ndarray) -> np.ndarray:
        """The sum over each row's bytes of a number or truth value per byte."""
        ends = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return ends[self.offsets[1:]] - ends[self.offsets[:-1]]

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span."""
        up, down = _Powers.at_least(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=sums[1:])
        return scramble((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of each longest run of marked bytes that stays within a row."""
        before = np.zeros(len(inside), bool)
        after = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        after[:-1] = inside[1:]
        filled = self.offsets[1:] > self.offsets[:-1]
        before[self.offsets[:-1][filled]] = False
        after[self.offsets[1:][filled] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        per_row = np.diff(np.searchsorted(starts, self.offsets))
        return starts, ends, np.repeat(np.arange(len(self)), per_row)

    def words(self) -> Words:
        starts, ends, rows = self.spans(_IN_WORD[self.data])
        return Words(self, starts, ends, rows)


@dataclass
class Words:
    """The words of some texts in order: byte spans and the row each belongs to."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=len(self.texts))

    def hashes(self) -> np.ndarray:
        return self.texts.span_hashes(self.starts, self.ends)


def sequence_hashes(hashes: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive words within a row, and where each run begins."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    begins = np.flatnonzero(rows[:n] == rows[length - 1 :])
    total = np.zeros(n, np.uint64)
    factor = 1
    for k in range(length):
        factor = factor * 0xC2B2AE3D27D4EB4F % (1 << 64)
        total += hashes[k : k + n] * np.uint64(factor)
    return scramble(total[begins]), begins


def with_fields(schema: T.StructType, **kinds: T.DataType) -> T.StructType:
    """A schema with more fields after its own."""
    return T.StructType([*schema.fields, *(T.StructField(name, kind) for name, kind in kinds.items())])


def texts_of(column: pa.Array) -> Texts:
    """The bytes and offsets of an Arrow string column; nulls count as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    held = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return Texts(held[ends[0] : ends[-1]], ends - ends[0])


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Runs of rows holding up to ``limit`` bytes of text each, so that memory does not depend on batch sizes.

    Rows are never split: a text over the limit makes a run of its own.
    """
    for batch in batches:
        ends = texts_of(batch.column(column)).offsets
        start = 0
        while start < len(batch):
            stop = min(start + SLICE_ROWS, max(start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1))
            part = batch.slice(start, stop - start)
            yield part, texts_of(part.column(column))
            start = stop


def key_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 50_000) -> Iterator[pa.Table]:
    """Tables holding whole groups of equal neighbouring keys, from a partition sorted by ``key``.

    Many small groups share a table; only the last, possibly unfinished group is carried over.
    """
    held: list[pa.RecordBatch] = []
    size, wanted = 0, rows
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += len(batch)
        if size < wanted:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key).to_numpy()
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if last:
            yield table.slice(0, last)
        held = table.slice(last).to_batches()
        size = len(table) - last
        wanted = max(rows, 2 * size)
    if size:
        yield pa.Table.from_batches(held).combine_chunks()
