"""Quality classifier: a byte-level convolutional network in numpy.

A text is read as overlapping chunks that cover all of it. Learned filters of
eight bytes slide over each chunk in steps of four, and the strongest response
of each filter describes the chunk. The strongest, weakest and mean responses
over a text's chunks give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.samples import sample_by_class
from tessera.llm.words import text_chunks

EMBEDDING = 8
STEP = 4
WIDTH = 2 * STEP
FILTERS = 24
# Filter positions in half a chunk; neighbouring chunks share one half.
HALF = 24
# Filter positions computed at once, whatever the length of the text.
AT_ONCE = HALF * 512
SAMPLE_PER_CLASS = 1200


@dataclass
class QualityModel:
    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.offsets, self.output, self.bias]


def _initial(seed: int) -> QualityModel:
    rng = np.random.default_rng(seed)
    make = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    return QualityModel(make(0.5, 256, EMBEDDING), make(0.2, WIDTH * EMBEDDING, FILTERS), np.zeros(FILTERS, np.float32),
                        make(0.1, 3 * FILTERS), np.zeros(1, np.float32))


def _padded(data: np.ndarray) -> np.ndarray:
    """The bytes, filled up with zeros to whole steps and at least one filter position."""
    size = max(WIDTH, -(-len(data) // STEP) * STEP)
    return data if len(data) == size else np.concatenate([data, np.zeros(size - len(data), np.uint8)])


def _responses(model: QualityModel, data: np.ndarray) -> np.ndarray:
    """Response of each filter at each position of padded bytes."""
    steps = model.embedding[data].reshape(-1, STEP * EMBEDDING)
    half = STEP * EMBEDDING
    return steps[:-1] @ model.filters[:half] + steps[1:] @ model.filters[half:] + model.offsets


def _combine(model: QualityModel, chunks: np.ndarray) -> tuple[np.ndarray, float]:
    """Description of a text from those of its chunks, and its probability."""
    both = np.concatenate([chunks.max(axis=0), chunks.min(axis=0), chunks.mean(axis=0)])
    return both, 1 / (1 + np.exp(-float(np.clip(both @ model.output + model.bias[0], -30, 30))))


def score(model: QualityModel, data: np.ndarray) -> float:
    """Probability that a text of these UTF-8 bytes is of good quality."""
    data, halves = _padded(data), []
    for first in range(0, len(data) // STEP - 1, AT_ONCE):
        found = _responses(model, data[first * STEP : (first + AT_ONCE + 1) * STEP])
        halves.append(np.maximum.reduceat(found, np.arange(0, len(found), HALF), axis=0))
    halves = np.maximum(np.concatenate(halves), 0)
    return _combine(model, np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves)[1]


def _gradient(model: QualityModel, data: np.ndarray, label: int) -> list[np.ndarray]:
    """Gradient of the log loss of one text with respect to each part of the model."""
    data = _padded(data)
    found = _responses(model, data)
    count = -(-len(found) // HALF)
    filled = np.full((count * HALF, FILTERS), -np.inf, np.float32)
    filled[: len(found)] = found
    filled = filled.reshape(count, HALF, FILTERS)
    at = filled.argmax(axis=1) + np.arange(count)[:, None] * HALF
    halves = filled.max(axis=1)
    if count > 1:
        at, halves = np.where(halves[:-1] >= halves[1:], at[:-1], at[1:]), np.maximum(halves[:-1], halves[1:])
    chunks = np.maximum(halves, 0)
    both, probability = _combine(model, chunks)
    error = np.float32(probability - label)
    strongest, weakest, mean = model.output.reshape(3, FILTERS) * error
    back = np.tile(mean / len(chunks), (len(chunks), 1))
    back[chunks.argmax(axis=0), np.arange(FILTERS)] += strongest
    back[chunks.argmin(axis=0), np.arange(FILTERS)] += weakest
    back *= halves > 0
    under = data[at[..., None] * STEP + np.arange(WIDTH)]
    seen = model.embedding[under].reshape(len(chunks), FILTERS, WIDTH * EMBEDDING)
    filters = np.einsum("cf,cfk->kf", back, seen)
    pull = (back[..., None, None] * model.filters.T.reshape(FILTERS, WIDTH, EMBEDDING)).reshape(-1, EMBEDDING)
    embedding = np.stack([np.bincount(under.ravel(), pull[:, k], 256) for k in range(EMBEDDING)], 1).astype(np.float32)
    return [embedding, filters, back.sum(axis=0), error * both, np.array([error])]


def fit(texts: list[str], labels: list[int], epochs: int = 6, rate: float = 0.01, batch: int = 16, seed: int = 1) -> QualityModel:
    """Learn filters and output together by stochastic gradient descent with adaptive steps."""
    model, rng = _initial(seed), np.random.default_rng(seed)
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    first, second, step = [np.zeros_like(p) for p in model.parts()], [np.zeros_like(p) for p in model.parts()], 0
    total = epochs * -(-len(data) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for some in np.split(order, range(batch, len(order), batch)):
            if not len(some):
                continue
            step += 1
            slopes = [sum(g) / len(some) for g in zip(*(_gradient(model, data[i], labels[i]) for i in some), strict=True)]
            for part, slope, m, v in zip(model.parts(), slopes, first, second, strict=True):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                now = rate * (1 - step / (total + 1))
                part -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return model


def train(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on about ``per_class`` documents (``doc_id, text``) of each ``quality``, 0 or 1, of ``labels`` (``doc_id, quality``).

    The sample is drawn from the labels alone, so only its own texts are moved.
    """
    chosen = sample_by_class(labels.where("quality is not null").select("doc_id", "quality"), "quality", "doc_id", per_class)
    sample = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()
    return fit(sample["text"].to_pylist(), sample["quality"].to_pylist())


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every document, from its whole text; null counts as an empty text. Other columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score(shared.value, texts.data[a:b]) for _, _, texts in text_chunks(batch.column(1))
                      for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, score double")
