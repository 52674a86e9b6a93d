"""Exact duplicates: equal texts find one owner through radix tries of their full bytes.

Texts are dealt out by length and a short content hash, so equal texts meet in
one task, among others that are not equal.  There each text is inserted, byte for
byte, into a compressed radix trie; the node where it ends holds the owner, the
largest or smallest id.  Which texts are equal is thus never left to a hash.

Each batch of rows first merges its own copies, so at most one copy of a text
per batch is shuffled, however often it occurs.  Within a partition texts are sorted
by length and hash (Spark spills that sort to disk): once the next key begins,
the texts of the last one are complete, are emitted and leave memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.text_arrays import Texts, texts_of, with_fields


class RadixTrie:
    """A compressed radix trie over byte strings that counts equal strings and keeps one owner for each."""

    __slots__ = ("edges", "terminals")

    def __init__(self) -> None:
        #: Node number and first byte of an edge: its label and the node it leads to.
        self.edges: dict[tuple[int, int], tuple[bytes, int]] = {}
        #: One entry per node: None, or the number of the string that ends there.
        self.terminals: list[int | None] = [None]

    def insert(self, key: bytes, number: int) -> int:
        """Adds ``key`` under ``number`` unless it is there; returns the number that it has."""
        node = 0
        at = 0
        while at < len(key):
            edge = self.edges.get((node, key[at]))
            if edge is None:
                self.terminals.append(number)
                self.edges[node, key[at]] = (key[at:] if at else key, len(self.terminals) - 1)
                return number
            label, child = edge
            if key.startswith(label, at):
                node, at = child, at + len(label)
                continue
            shared = _common_prefix(label, key, at)
            self.terminals.append(None)
            middle = len(self.terminals) - 1
            self.edges[node, key[at]] = (label[:shared], middle)
            self.edges[middle, label[shared]] = (label[shared:], child)
            node, at = middle, at + shared
        held = self.terminals[node]
        if held is None:
            held = self.terminals[node] = number
        return held


def _common_prefix(label: bytes, key: bytes, at: int) -> int:
    a = np.frombuffer(label, np.uint8)
    b = np.frombuffer(key, np.uint8, min(len(label), len(key) - at), at)
    unequal = np.flatnonzero(a[: len(b)] != b)
    return int(unequal[0]) if len(unequal) else len(b)


_KEYS = {"size": T.LongType(), "bucket": T.IntegerType(), "sha256": T.BinaryType(), "owner": T.LongType(), "copies": T.LongType()}


def _better(new: int | None, old: int | None, largest: bool) -> bool:
    """Whether ``new`` owns a text rather than ``old``; a null id gives way to any other."""
    if new is None or old is None:
        return old is None and new is not None
    return new > old if largest else new < old


def _merge_copies(docs: DataFrame, text: str, identifier: str, largest: bool) -> DataFrame:
    """Each document as ``row`` with its text's key and the owner among the copies of its batch.

    Only owners have ``copies``, the number of rows they stand for.
    """
    # The text is moved once, apart from the other columns.
    others = F.struct(F.lit(True).alias("row"), *[F.col(f"`{c}`").alias(f"column{i}") for i, c in enumerate(docs.columns) if c != text])
    rows = docs.select(F.struct(F.col(text).alias("text"), F.col(identifier).cast("bigint").alias("id"), others.alias("others")).alias("row"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column("row").field("text"))
            ids = batch.column("row").field("id").to_pylist()
            trie = RadixTrie()
            digests, firsts = [], []
            owners, copies = list(range(len(batch))), [0] * len(batch)
            for row, content in enumerate(_contents(texts)):
                first = trie.insert(content, row)
                digests.append(hashlib.sha256(content).digest() if first == row else digests[first])
                firsts.append(first)
                copies[first] += 1
                if _better(ids[row], ids[owners[first]], largest):
                    owners[first] = row
            final = [owners[first] for first in firsts]
            keys = {
                "size": pa.array(np.diff(texts.offsets)),
                "bucket": pa.array([int.from_bytes(digest[:2]) for digest in digests], pa.int32()),
                "sha256": pa.array(digests, pa.binary()),
                "owner": pa.array([ids[owner] for owner in final], pa.int64()),
                "copies": pa.array([copies[firsts[row]] if owner == row else None for row, owner in enumerate(final)], pa.int64()),
            }
            yield pa.RecordBatch.from_arrays([batch.column("row"), *keys.values()], names=["row", *keys])

    return rows.mapInArrow(merge, with_fields(rows.schema, **_KEYS))


def _contents(texts: Texts) -> Iterator[bytes]:
    data = memoryview(texts.data)
    ends = texts.offsets.tolist()
    return (bytes(data[start:end]) for start, end in zip(ends, ends[1:]))


@dataclass
class Group:
    """Equal texts: their owner's id, the row that holds it, how many there are, and the owners merged into it."""

    owner: int | None
    batch: pa.RecordBatch
    row: int
    copies: int
    sha256: bytes
    merged: list[int | None]
    key: tuple[int, int]
    content: bytes


def _groups(batches: Iterator[pa.RecordBatch], largest: bool) -> Iterator[list[Group]]:
    """The groups of a partition sorted by size and short hash, in lists, each group once it is complete.

    A trie holds one batch and the texts of the key that the last batch ended in.
    """
    unfinished: list[Group] = []
    for batch in batches:
        if not len(batch):
            continue
        trie, groups = RadixTrie(), unfinished
        for number, group in enumerate(groups):
            trie.insert(group.content, number)
        sizes, buckets, ids, copies, digests = (batch.column(name).to_pylist() for name in ("size", "bucket", "owner", "copies", "sha256"))
        for row, content in enumerate(_contents(texts_of(batch.column("row").field("text")))):
            number = trie.insert(content, len(groups))
            if number == len(groups):
                groups.append(Group(ids[row], batch, row, copies[row], digests[row], [ids[row]], (sizes[row], buckets[row]), content))
                continue
            group = groups[number]
            group.copies += copies[row]
            group.merged.append(ids[row])
            if _better(ids[row], group.owner, largest):
                group.owner, group.batch, group.row = ids[row], batch, row
        last = sizes[-1], buckets[-1]
        yield [group for group in groups if group.key != last]
        unfinished = [group for group in groups if group.key == last]
        for group in unfinished:
            if len(group.batch) > 1:  # the group may go on: keep its row, not the batch around it
                group.batch, group.row = group.batch.take(pa.array([group.row])), 0
    yield unfinished


def _deal(merged: DataFrame) -> DataFrame:
    """Brings the copies that speak for their batch together by length and short hash, equal keys side by side."""
    return merged.where("copies is not null").repartition("size", "bucket").sortWithinPartitions("size", "bucket")


def assign_owners(docs: DataFrame, text: str = "text", identifier: str = "doc_id", largest: bool = True) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Equal texts form a group and the row with the largest id (or smallest)
    stays.  Null texts count as empty.  Ids are integers; a null id stays only
    where all ids of the group are null.  Rows that repeat an id and text are
    counted each, and all those with the owner's id are marked as kept.
    """
    merged = _merge_copies(docs.select(F.col(text), F.col(identifier)), text, identifier, largest)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _groups(batches, largest):
            rows = [(g.sha256, owner, g.owner, g.copies) for g in groups for owner in g.merged]
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)], names=["sha256", "owner", "keep_id", "group_size"]
            )

    settled = _deal(merged).mapInArrow(settle, "sha256 binary, owner bigint, keep_id bigint, group_size bigint").distinct()
    rows = merged.select("row.id", "sha256", "owner").alias("r")
    same = (F.col("r.sha256") == F.col("s.sha256")) & F.col("r.owner").eqNullSafe(F.col("s.owner"))
    return rows.join(settled.alias("s"), same).select(
        F.col("id").alias(identifier),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("r.sha256")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, text: str = "text", identifier: str = "doc_id", largest: bool = True) -> DataFrame:
    """The documents with one row left per distinct text, the one :func:`assign_owners` keeps; columns stay as they are.

    Of rows that repeat both the owner's id and its text, one stays.
    """
    merged = _merge_copies(docs, text, identifier, largest)

    def winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _groups(batches, largest):
            held = {id(g.batch): g.batch for g in groups}
            for key, batch in held.items():
                yield batch.select(["row"]).take(pa.array([g.row for g in groups if id(g.batch) == key]))

    found = _deal(merged).mapInArrow(winners, T.StructType([merged.schema["row"]]))
    return found.select(*[F.col("row.text" if c == text else f"row.others.column{i}").alias(c) for i, c in enumerate(docs.columns)])
