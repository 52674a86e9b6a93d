"""A learned quality score: random-indexing word vectors, pooled per document, and a small calibrated network.

Random indexing gives every word a fixed sparse vector of a few +1 and -1.  A
word's context vector is the sum of these over its neighbours in all documents,
so words used alike get similar vectors, in one pass and without a vocabulary:
words, and their last three bytes, are hashed into a table of fixed size.  A
document is the average of its words' vectors and of the products of
neighbouring ones.  A network with one hidden layer turns that into a score, and
a temperature fitted on rows set aside makes it a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.text_arrays import Texts, scramble, text_slices, with_fields

SLOTS = 1 << 14
DIMENSIONS = 24
NONZERO = 3
HIDDEN = 32
#: Labelled documents that the network is fitted on at most, picked by a hash of their id.
TRAINING_ROWS = 20_000


def _slots(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its row, its slot and its ending's slot in the vector table."""
    words = texts.words()
    endings = texts.span_hashes(np.maximum(words.starts, words.ends - 3), words.ends)
    mask = np.uint64(SLOTS - 1)
    return words.rows, (words.hashes() & mask).astype(np.int64), (scramble(endings + np.uint64(1)) & mask).astype(np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each slot, the places and signs of its fixed vector's nonzero entries."""
    random = np.random.default_rng(11)
    return random.integers(0, DIMENSIONS, (SLOTS, NONZERO)), random.choice([-1, 1], (SLOTS, NONZERO)).astype(np.float64)


def context_sums(texts: Texts, index: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each slot, the fixed vectors of its words' neighbours summed up, and how many there were."""
    rows, words, endings = _slots(texts)
    places, signs = index
    beside = np.flatnonzero(rows[1:] == rows[:-1])
    total = np.zeros(SLOTS * (DIMENSIONS + 1))
    for near, far in ((beside, beside + 1), (beside + 1, beside)):
        for slots in (words, endings):
            base = slots[near] * (DIMENSIONS + 1)
            total += np.bincount(base + DIMENSIONS, minlength=len(total))
            for k in range(NONZERO):
                total += np.bincount(base + places[words[far], k], signs[words[far], k], len(total))
    return total.reshape(SLOTS, DIMENSIONS + 1)


def learn_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The context vectors of all slots, from every document; their size doesn't depend on the data's."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index_vectors()
        total = np.zeros((SLOTS, DIMENSIONS + 1))
        for _, texts in text_slices(batches, text):
            total += context_sums(texts, index)
        used = np.flatnonzero(total[:, -1])
        flat = pa.array(total[used].astype(np.int32).ravel())
        ends = pa.array(np.arange(len(used) + 1, dtype=np.int32) * (DIMENSIONS + 1))
        yield pa.record_batch({"slot": pa.array(used.astype(np.int32)), "sums": pa.ListArray.from_arrays(ends, flat)})

    counted = docs.select(text).mapInArrow(count, "slot int, sums array<int>")
    sums = F.array(*[F.sum(F.col("sums")[i]).cast("double") for i in range(DIMENSIONS + 1)])
    vectors = np.zeros((SLOTS, DIMENSIONS))
    for row in counted.groupBy("slot").agg(sums.alias("sums")).toLocalIterator():
        vectors[row["slot"]] = np.array(row["sums"][:-1]) / np.sqrt(1 + np.dot(row["sums"][:-1], row["sums"][:-1]))
    return vectors.astype(np.float32)


def pool(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """Each document's features: mean word and ending vectors, mean products of neighbours, and its length."""
    rows, words, endings = _slots(texts)
    counts = np.bincount(rows, minlength=len(texts))
    ends = np.concatenate([[0], np.cumsum(counts)])
    own, tail = vectors[words], vectors[endings]
    product = np.zeros_like(own)
    product[1:] = own[1:] * own[:-1] * (rows[1:] == rows[:-1])[:, None]
    parts = []
    for values in (own, tail, product):
        sums = np.zeros((len(texts), DIMENSIONS))
        filled = counts > 0
        if filled.any():
            sums[filled] = np.add.reduceat(values, ends[:-1][filled], axis=0)
        parts.append(sums / np.maximum(counts, 1)[:, None])
    return np.hstack([*parts, np.log1p(counts)[:, None]])


@dataclass
class Network:
    """Two layers on standardised features; ``temperature`` divides the logit."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.weights
        hidden = np.maximum((features - self.mean) / self.scale @ first + first_bias, 0)
        return (hidden @ second + second_bias)[:, 0]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -40, 40)))


def fit_network(features: np.ndarray, labels: np.ndarray, epochs: int = 30, rate: float = 0.003, decay: float = 1e-3) -> Network:
    """Trains on four fifths of the rows by Adam and fits the temperature on the rest.

    With labels of one kind only, the score is their smoothed share.
    """
    random = np.random.default_rng(5)
    n = features.shape[1]
    shape = [random.normal(0, np.sqrt(2 / n), (n, HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.1, (HIDDEN, 1)), np.zeros(1)]
    if len(np.unique(labels)) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Network(np.zeros(n), np.ones(n), [np.zeros_like(w) for w in shape[:3]] + [np.array([np.log(share / (1 - share))])])
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-6, shape)
    order = random.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    x, y = (features - network.mean) / network.scale, labels.astype(float)
    first, second = [np.zeros_like(w) for w in shape], [np.zeros_like(w) for w in shape]
    steps = 0
    for _ in range(max(epochs, 3000 * epochs // max(len(used), 1))):
        random.shuffle(used)
        for start in range(0, len(used), 128):
            rows = used[start : start + 128]
            inner = x[rows] @ shape[0] + shape[1]
            hidden = np.maximum(inner, 0)
            error = (1 / (1 + np.exp(-(hidden @ shape[2] + shape[3]))) - y[rows, None]) / len(rows)
            back = error @ shape[2].T * (inner > 0)
            slopes = [x[rows].T @ back + decay * shape[0], back.sum(axis=0), hidden.T @ error + decay * shape[2], error.sum(axis=0)]
            steps += 1
            for k, slope in enumerate(slopes):
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.001 * (slope**2 - second[k])
                shape[k] -= rate * (first[k] / (1 - 0.9**steps)) / (np.sqrt(second[k] / (1 - 0.999**steps)) + 1e-8)
    if len(held):
        logits, truth = network.logits(features[held]), y[held]
        choices = np.geomspace(0.25, 8, 61)
        network.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -np.where(truth > 0, 1, -1) * logits / t).mean()))
    return network


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", identifier: str = "doc_id", label: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Learns word vectors from all of ``docs`` and the network from at most ``rows`` labelled documents.

    ``labels`` holds an id and a label of 0 or 1; null labels and ids without a
    document are left out.  Without any label all scores are 0.5.
    """
    vectors = learn_vectors(docs, text)
    usable = labels.where(F.col(label).isin(0, 1) & F.col(identifier).isNotNull()).select(F.col(identifier).alias("id"), F.col(label).cast("int").alias("label"))
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            yield pa.record_batch({"label": part.column("label"), "features": pa.array(pool(texts, vectors).tolist(), pa.list_(pa.float64()))})

    # The side that is broadcast has at most ``rows`` short rows.
    labelled = docs.select(F.col(identifier).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").select("label", "text")
    found = labelled.mapInArrow(features, "label int, features array<double>").toArrow()
    if not len(found):
        return QualityModel(vectors, fit_network(np.zeros((0, 3 * DIMENSIONS + 1)), np.zeros(0)))
    x, y = found.column("features").combine_chunks().flatten().to_numpy().reshape(len(found), -1), found.column("label").to_numpy()
    order = np.lexsort([*x.T[:3], x[:, -1], y])  # the same fit however rows arrive
    return QualityModel(vectors, fit_network(x[order], y[order]))


def score(docs: DataFrame, model: QualityModel, text: str = "text", column: str = "score") -> DataFrame:
    """Adds the probability that a document is good; null texts count as empty.  A column of that name is replaced."""
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text):
            found = model.network.scores(pool(texts, model.vectors))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], names=[*part.schema.names, column])

    return docs.mapInArrow(run, with_fields(docs.schema, **{column: T.DoubleType()}))
