"""Text quality from word vectors and a small neural network.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and a word's own vector is the sum of the random vectors of the words next
to it, over all documents. Words are hashed to `SLOTS` rows, so the table has one
size whatever the corpus holds. A document is the mean of its words' vectors with
its length and its share of different words. A two-layer network in numpy learns the
labels; dividing its output by a temperature fitted on held-back rows turns it into
a probability.

Punctuation counts as words: menus, shouting and stray symbols are what tells poor
text apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.text import chunks, code_points, hash_runs, labelled_sample, spans_of, sum_between

SLOTS = 1 << 13
WIDTH = 48
BLOCK = 256
_SPACE, _LETTER, _DIGIT, _MARK = 0, 1, 2, 3


def _kinds() -> np.ndarray:
    kinds = np.full(128, _MARK, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    kinds[48:58] = _DIGIT
    kinds[65:91] = kinds[97:123] = _LETTER
    return kinds


_KINDS = _kinds()


def _word_slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The table row of each word (a run of letters, digits or one mark) and the words' bounds per text."""
    points, bounds = code_points([f"{t or ''}\n" for t in texts])
    kinds = np.where(points < 128, _KINDS[np.minimum(points, 127)], _LETTER)
    starts = np.flatnonzero((kinds != np.concatenate([[_SPACE], kinds[:-1]])) & (kinds != _SPACE))
    stops = np.flatnonzero((kinds != np.concatenate([kinds[1:], [_SPACE]])) & (kinds != _SPACE)) + 1
    slots = (hash_runs(points, starts, stops) % np.uint64(SLOTS)).astype(np.int64)
    slots[kinds[starts] == _DIGIT] = 0
    return slots, np.searchsorted(starts, bounds)


def _random_parts() -> list[tuple[np.ndarray, np.ndarray]]:
    """Each slot's random vector: two places, each with a sign."""
    draw = np.random.default_rng(7)
    return [(draw.integers(0, WIDTH, SLOTS), draw.choice([-1.0, 1.0], SLOTS)) for _ in range(2)]


def _contexts(batches):
    """Sums of the neighbours' random vectors for each slot, over a whole partition, as blocks of rows."""
    parts, table = _random_parts(), np.zeros(SLOTS * WIDTH)
    for batch in batches:
        for _, texts in chunks(batch.column(0)):
            slots, bounds = _word_slots(texts)
            owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
            for step in (1, 2):
                same = owner[step:] == owner[:-step]
                left, right = slots[:-step][same], slots[step:][same]
                for place, sign in parts:
                    for word, other in ((left, right), (right, left)):
                        table += np.bincount(word * WIDTH + place[other], sign[other], SLOTS * WIDTH)
    rows = table.astype(np.float32).reshape(-1, BLOCK * WIDTH)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())], ["block", "sums"])


def _add_blocks(batches):
    """Add up the blocks of a partition; it holds few different ones."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sums[block] = sums.get(block, 0) + np.frombuffer(data, np.float32).astype(np.float64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["block", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all word slots from the neighbours of every word in `docs`; SLOTS x WIDTH, rows of length one."""
    blocks = (
        docs.select("text").mapInArrow(_contexts, "block int, sums binary").repartition(SLOTS // BLOCK, "block")
        .mapInArrow(_add_blocks, "block int, sums binary").collect()
    )
    table = np.zeros((SLOTS // BLOCK, BLOCK * WIDTH))
    for row in blocks:
        table[row["block"]] += np.frombuffer(row["sums"], np.float64)
    table = table.reshape(SLOTS, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


class QualityModel:
    """Word vectors, network and temperature."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.layers, self.temperature = vectors, None, 1.0
        self.centre, self.spread = 0.0, 1.0

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Mean word vector, log of the number of words, and share of different words, per text."""
        slots, bounds = _word_slots(texts)
        n = np.diff(bounds)
        words = np.maximum(n, 1)
        owner = np.repeat(np.arange(len(texts)), n)
        pairs, counts = np.unique(owner * SLOTS + slots, return_counts=True)
        held, slot = pairs // SLOTS, pairs % SLOTS
        edges = np.searchsorted(held, np.arange(len(texts) + 1))
        weighted = self.vectors[slot] * counts[:, None].astype(np.float32)
        pooled = np.stack([sum_between(weighted[:, i], edges) for i in range(WIDTH)], 1) / words[:, None]
        return np.column_stack([pooled, np.log1p(n), np.diff(edges) / words])

    def _outputs(self, features: np.ndarray) -> np.ndarray:
        (w1, b1), (w2, b2) = self.layers
        return (np.maximum((features - self.centre) / self.spread @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def fit(self, features: np.ndarray, target: np.ndarray, hidden: int = 32, epochs: int = 60, batch: int = 128) -> None:
        """Train by Adam on four fifths of the rows; fit the temperature on the rest."""
        draw = np.random.default_rng(11)
        order = draw.permutation(len(features))
        held, used = order[: len(order) // 5], order[len(order) // 5 :]
        self.centre, self.spread = features[used].mean(0), features[used].std(0) + 1e-6
        x, y = (features[used] - self.centre) / self.spread, target[used][:, None]
        values = [draw.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
                  draw.normal(0, np.sqrt(1 / hidden), (hidden, 1)), np.zeros(1)]
        first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // batch)):
                inner = np.maximum(x[rows] @ values[0] + values[1], 0)
                error = (1 / (1 + np.exp(-np.clip(inner @ values[2] + values[3], -30, 30))) - y[rows]) / len(rows)
                back = (error @ values[2].T) * (inner > 0)
                slopes = [x[rows].T @ back + 1e-4 * values[0], back.sum(0), inner.T @ error + 1e-4 * values[2], error.sum(0)]
                step += 1
                for i, slope in enumerate(slopes):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope**2
                    values[i] -= 0.003 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        self.layers = ((values[0], values[1]), (values[2], values[3]))
        if len(held):
            out = self._outputs(features[held])

            def loss(temperature: float) -> float:
                return np.logaddexp(0, np.where(target[held] > 0, -out, out) / temperature).mean()

            self.temperature = min(np.geomspace(0.25, 16, 49), key=loss)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1; 0.5 for every text if there was nothing to learn from."""
        if self.layers is None:
            return np.full(len(texts), 0.5)
        return 1 / (1 + np.exp(-np.clip(self._outputs(self.features(texts)) / self.temperature, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, rows: int = 8000) -> QualityModel:
    """Word vectors from all of `docs`; the network from at most `rows` documents of each label in `labels`.

    `labels` has doc_id and quality (0 or 1); null labels are left out.
    """
    model = QualityModel(word_vectors(docs))
    sample = labelled_sample(docs, labels, "quality", rows)

    def measure(batches):
        for batch in batches:
            for begin, texts in chunks(batch.column("text")):
                features = model.features(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, len(texts)), batch.column("label").slice(begin, len(texts)),
                     pa.array(features.tolist(), pa.list_(pa.float64()))], ["doc_id", "label", "features"])

    found = sample.mapInArrow(measure, "doc_id long, label int, features array<double>").toPandas().sort_values("doc_id")
    if found["label"].nunique() == 2:
        model.fit(np.array(found["features"].tolist()), found["label"].to_numpy(float))
    return model


def quality_of(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Score of a text column, 0 to 1; null and empty texts are scored as texts without words."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        found = [shared.value.scores(run) for _, run in chunks(texts)]
        return pa.array(np.concatenate([*found, np.zeros(0)]), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)
