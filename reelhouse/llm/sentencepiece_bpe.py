"""SentencePiece encoding and decoding of byte-pair models, ids equal to the library's.

A text's merges never cross from one word into the next space, so a text is
encoded word by word and a word's ids are remembered.  A new word is encoded
through a table over its prefixes: the encoding of every prefix ends in exactly
one token, and that token is the one match of an Aho-Corasick automaton ending
there which is compatible with the token before it.  Two tokens are compatible
if encoding their joined text gives just these two.  Reading the table backwards
from the end gives the ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from reelhouse.llm.text_arrays import text_slices, with_fields

SPACE = "▁"
_NORMAL, _BYTE = 1, 6
_IDS = T.ArrayType(T.IntegerType())
_SPACED_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Bytes of words and ids that a worker remembers before it starts afresh.
REMEMBERED_BYTES = 160_000_000
#: What remembering a word takes besides its characters and ids.
_WORD_OVERHEAD = 200


class Encoder(dict):
    """Encodes and decodes texts by one model; as a dict it maps words, with their leading spaces, to their ids' bytes."""

    def __init__(self, model: bytes, most_remembered: int = REMEMBERED_BYTES) -> None:
        super().__init__()
        self.most_remembered = most_remembered
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only byte-pair models with leading spaces are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that leave the text as it is and put a space before it are supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces that reach over a space are not supported")
        self.scores = [p.score for p in proto.pieces]
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == 2)
        #: What each id stands for in a decoded text; control pieces stand for nothing.
        self.bytes_of = [
            p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL else bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else b" \xe2\x81\x87 " if p.type == 2 else b""
            for p in proto.pieces
        ]
        self.pieces = [p.piece for p in proto.pieces]
        self.lengths = [len(piece) for piece in self.pieces]
        self.compatible: dict[int, bool] = {}
        self.remembered = 0
        self.automaton = ahocorasick.Automaton()
        for piece, number in self.ids.items():
            # Others can't come out of merging; characters are what is left where no longer token ends.
            if len(piece) > 1 and self.merge(piece) == [piece]:
                self.automaton.add_word(piece, number)
        self.automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging by definition: the neighbours with the best score first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.scores[number], at) for at in range(len(parts) - 1) if (number := self.ids.get(parts[at] + parts[at + 1])) is not None]
            if not found:
                break
            at = min(found)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fit(self, key: int) -> bool:
        """Whether two tokens, in one key, stay as they are when their joined text is encoded."""
        first, second = self.pieces[key >> 32], self.pieces[key & 0xFFFFFFFF]
        held = self.compatible[key] = self.merge(first + second) == [first, second]
        return held

    def encode_word(self, word: str) -> list[int]:
        """The ids of a text without a space after another character."""
        ids_of, lengths, compatible = self.ids, self.lengths, self.compatible
        last = [-1, *[ids_of.get(character, -1) for character in word]]  # -1: no piece, and none reaches over it
        found = 0
        for end, number in self.automaton.iter(word):  # the longest first of those that end together
            end += 1
            if end == found:
                continue
            before = last[end - lengths[number]]
            if before >= 0:
                key = before << 32 | number
                fits = compatible.get(key)
                if not (self.fit(key) if fits is None else fits):
                    continue
            last[end] = number
            found = end
        ids: list[int] = []
        at = len(word)
        while at:
            number = last[at]
            if number >= 0:
                ids.append(number)
                at -= lengths[number]
            else:
                at -= 1
                ids.extend(self.byte_ids.get(byte, self.unknown) for byte in reversed(word[at].encode()))
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.encode_word(word)).tobytes()
        self.remembered += _WORD_OVERHEAD + 4 * len(word) + len(ids)
        if self.remembered > self.most_remembered:
            self.clear()
            self.remembered = 0
        self[word] = ids
        return ids

    def forget(self) -> None:
        """Drops what was learned from texts, so that an idle worker holds no more than the model."""
        self.clear()
        self.compatible.clear()
        self.remembered = 0

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as the library gives them without begin and end marks."""
        if not text:
            return np.zeros(0, np.int32)
        words = _SPACED_WORD.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(model: bytes, most_remembered: int = REMEMBERED_BYTES) -> Encoder:
    """This process's encoder for a model; Python workers keep it from task to task."""
    return Encoder(model, most_remembered)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids", most_remembered: int = REMEMBERED_BYTES) -> DataFrame:
    """Adds the ids of each whole text, an array of integers; null and empty texts have none.

    ``model`` is the content of a ``.model`` file, so executors need no copy of
    the file.  A column named like ``ids`` is replaced.  ``most_remembered`` is
    how many bytes of words a task keeps: fewer take more time.  Nothing of them
    is kept after the task, as a worker's later tasks need the memory.
    """
    docs = docs.drop(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model, most_remembered)
        for part, _ in text_slices(batches, text):
            found = [own.encode(value or "") for value in part.column(text).to_pylist()]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, ids])
        own.forget()

    return docs.mapInArrow(run, with_fields(docs.schema, **{ids: _IDS}))


def decode(docs: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds the text that each array of ids stands for; null arrays give an empty text."""

    @F.pandas_udf("string")
    def run(column):
        own = encoder(model)
        return column.map(lambda value: "" if value is None else own.decode(value))

    return docs.withColumn(text, run(F.col(ids)))


def encode_and_decode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Adds ``ids`` and, decoded from them, ``decoded``, in one pass over the texts.

    Null and empty texts have no ids and decode to an empty text.
    """
    docs = docs.drop("ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for part, _ in text_slices(batches, text):
            found = [own.encode(value or "") for value in part.column(text).to_pylist()]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            decoded = pa.array([own.decode(x) for x in found], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, lists, decoded], names=[*part.schema.names, "ids", "decoded"])

    return docs.mapInArrow(run, with_fields(docs.schema, ids=_IDS, decoded=T.StringType()))
