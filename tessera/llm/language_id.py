"""Language identification by averaged embeddings of hashed subwords and a linear softmax.

The subwords are the runs of three and of four bytes of the text, with letters
lower-cased and everything that is not a letter read as a space. Embeddings
and softmax are trained by stochastic gradient descent on whole texts and on
short excerpts of them; a part of the sample is kept back to calibrate the
probabilities and the confidence below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.samples import sample_by_class
from tessera.llm.words import Texts, text_chunks

UNKNOWN = "und"
BUCKET_BITS = 15
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 1000
# Share of correctly labelled calibration texts that the confidence cutoff may reject.
FALSE_REJECTION = 0.001

_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    cutoff: float


def _folded(texts: Texts) -> np.ndarray:
    data = _FOLD[texts.data]
    # Latin letters with marks: the second byte of a capital is 32 below that of the small letter.
    data[1:][(texts.data[:-1] == 0xC3) & (texts.data[1:] < 0x9F)] += 32
    return data


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the subwords that start at each byte, one column a width; bytes near the end run into the next text."""
    data = np.concatenate([_folded(texts), np.full(3, 32, np.uint32)])
    three = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16)
    four = three | data[3:] << np.uint32(24)
    shift = np.uint32(32 - BUCKET_BITS)
    return (three * np.uint32(2654435769)) >> shift, ((four ^ np.uint32(0x5BD1E995)) * np.uint32(2246822519)) >> shift


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of one text and their shares."""
    found = np.concatenate(subwords(Texts(np.frombuffer(text, np.uint8), np.array([0, len(text)]))))
    buckets, counts = np.unique(found, return_counts=True)
    return buckets, (counts / max(1, counts.sum())).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], languages: list[str], epochs: int = 4, rate: float = 4.0, seed: int = 1) -> LanguageModel:
    """Train on labelled texts; every fifth one, with an excerpt of it, only calibrates."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    train, check = [], []
    for i, (text, language) in enumerate(zip(texts, languages, strict=True)):
        words = text.split()
        at, length = rng.integers(0, max(1, len(words) - 3)), rng.integers(2, 20)
        for part in (text, " ".join(words[at : at + length])):
            if part.strip():
                (check if i % 5 == 4 else train).append((*_features(part.encode()), names.index(language)))
    table = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, len(names)), np.float32)
    output[: len(names), : len(names)] = np.eye(min(DIMENSIONS, len(names)), len(names))
    bias = np.zeros(len(names), np.float32)
    steps, step = epochs * len(train), 0
    for _ in range(epochs):
        for k in rng.permutation(len(train)):
            buckets, share, language = train[k]
            now = rate * (1 - step / steps)
            step += 1
            mean = share @ table[buckets]
            error = _softmax(mean @ output + bias)
            error[language] -= 1
            back = output @ error
            output -= 0.05 * now * np.outer(mean, error)
            bias -= 0.01 * now * error
            table[buckets] -= now * len(buckets) ** 0.5 * share[:, None] * back
    weights = (table @ output).astype(np.float32)
    check = check or train
    scores = np.array([share @ weights[buckets] + bias for buckets, share, _ in check]).reshape(-1, len(names))
    truth = np.array([language for *_, language in check], int)

    def loss(temperature: float) -> float:
        return -np.log(_softmax(scores / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = float(min(np.geomspace(0.05, 20, 60), key=loss)) if len(truth) else 1.0
    sure = _softmax(scores / temperature).max(axis=1)[scores.argmax(axis=1) == truth] if len(truth) else np.zeros(0)
    # The cutoff rejects the stated share at most, and never a text whose best language is likelier than not.
    cutoff = min(0.5, float(np.quantile(sure, FALSE_REJECTION, method="lower"))) if len(sure) else 0.0
    return LanguageModel(names, weights, bias, temperature, cutoff)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` rows of each language of ``labelled`` (``doc_id, text, lang``); null labels are left out."""
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sample = sample_by_class(rows, "lang", "doc_id", per_language).orderBy("doc_id").toArrow()
    if not len(sample):
        return LanguageModel([UNKNOWN], np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros(1, np.float32), 1.0, 0.0)
    return fit(sample["text"].to_pylist(), sample["lang"].to_pylist())


def classify(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's language (-1: null or no letter) and its calibrated probability."""
    languages, sure = np.full(len(column), -1), np.zeros(len(column))
    for first, last, texts in text_chunks(column):
        sizes = np.diff(texts.offsets)
        filled = np.flatnonzero(sizes)
        if not len(filled):
            continue
        total = np.zeros((len(texts), len(model.languages)))
        three, four = (b.astype(np.int64) for b in subwords(texts))
        for i in filled:
            a, b = texts.offsets[i], texts.offsets[i + 1]
            seen = np.bincount(three[a:b], minlength=1 << BUCKET_BITS) + np.bincount(four[a:b], minlength=1 << BUCKET_BITS)
            total[i] = seen.astype(np.float32) @ model.weights
        shares = _softmax((total / np.maximum(1, 2 * sizes)[:, None] + model.bias) / model.temperature)
        letters = np.add.reduceat(_FOLD[texts.data] != 32, texts.offsets[filled]) > 0
        plain = np.add.reduceat(_FOLD[texts.data] - 97 < 26, texts.offsets[filled]) > 0
        for i, some, ascii_letter in zip(filled, letters, plain, strict=True):
            if some and (ascii_letter or any(c.isalpha() for c in column[first + int(i)].as_py())):
                languages[first + i], sure[first + i] = shares[i].argmax(), shares[i].max()
    return languages, sure


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every document.

    ``lang_pred`` is a learned language, or ``und`` with score 0 where the text
    is null or has no letter. ``rejected`` marks those and texts whose score is
    below the calibrated cutoff. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            languages, sure = classify(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(names[languages], pa.string()), pa.array(sure),
                 pa.array((languages < 0) | (sure < shared.value.cutoff))], ["doc_id", "lang_pred", "score", "rejected"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, lang_pred string, score double, rejected boolean")


def keep_accepted(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, with all their columns, that the model does not reject."""
    shared, at = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, sure = classify(batch.column(at), shared.value)
            yield batch.filter(pa.array((languages >= 0) & (sure >= shared.value.cutoff)))

    return documents.mapInArrow(rows, documents.schema)
