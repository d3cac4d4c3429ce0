"""Quality rules whose thresholds limit how many good documents they reject.

Each document gets counts of words, symbols, repeated lines and repeated
phrases. Rules reject documents whose counts pass a cutoff. The cutoffs are
chosen on labelled documents: the cutoffs of all rules are tightened together,
step by step, while an exact binomial upper bound of the share of good documents
that they reject stays within the allowed risk. The error probability is divided
among the strata, so that with the stated confidence no stratum loses more than
the stated share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import Texts, Words, hash_spans, mix, text_chunks, words_of

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
PHRASE = 5
# Strata by document length: first number of words of each.
STRATA = [0, 100, 500, 2000]
# Measures, larger being worse, and their cutoffs from loose to strict.
MEASURES = {
    "symbols_per_word": (lambda: F.try_divide(F.col("n_symbols"), F.col("n_words")), np.geomspace(5, 0.02, 40)),
    "repeated_line_share": (lambda: F.try_divide(10 * F.col("n_dup_lines"), F.col("n_words")), np.geomspace(5, 0.02, 40)),
    "repeated_phrase_share": (lambda: F.try_divide(F.col("n_repeat_words"), F.col("n_words")), np.geomspace(1, 0.01, 40)),
    "word_length": (lambda: F.try_divide(F.col("word_chars"), F.col("n_words")), np.geomspace(60, 6, 40)),
}
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _seen_again(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur before in their text, and which occur more than once."""
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][equal]] = True
    any_[order[1:][equal]] = any_[order[:-1][equal]] = True
    return later, any_


def _repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    ends = np.unique(np.concatenate([np.flatnonzero(texts.data == 10), texts.offsets[1:]]))
    starts = np.concatenate([[0], ends[:-1] + (texts.data[np.minimum(ends[:-1], len(texts.data) - 1)] == 10)])
    inside = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[inside], ends[inside]
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    later, _ = _seen_again(hash_spans(texts.data, starts, ends), text)
    return np.bincount(text[later], minlength=len(texts))


def _repeated_words(words: Words, n: int) -> np.ndarray:
    """Words that lie in a phrase found more than once in their text."""
    last = len(words.hashes) - PHRASE + 1
    if last <= 0:
        return np.zeros(n, np.int64)
    phrase = np.zeros(last, np.uint64)
    for k in range(PHRASE):
        phrase = mix(phrase + words.hashes[k : k + last])
    at = np.flatnonzero(words.text[:last] == words.text[PHRASE - 1 :])
    _, repeated = _seen_again(phrase[at], words.text[at])
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    depth[at[repeated]] += 1
    depth[at[repeated] + PHRASE] -= 1
    return np.bincount(words.text[np.cumsum(depth[:-1]) > 0], minlength=n)


def count_words(documents: DataFrame) -> DataFrame:
    """``doc_id`` and :data:`COUNTS` of every whole text; a null text counts as empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in text_chunks(batch.column(1)):
                words = words_of(texts, lower=False)
                depth = np.zeros(len(texts.data) + 1, np.int8)
                depth[words.starts] += 1
                depth[words.ends] -= 1
                letters = (np.cumsum(depth[:-1], dtype=np.int8) > 0) & (texts.data & 0xC0 != 0x80)
                counts = [words.counts, _per_text(letters, texts.offsets), _per_text(SYMBOLS[texts.data], texts.offsets),
                          _repeated_lines(texts, words) if len(words.hashes) else np.zeros(len(texts), np.int64),
                          _repeated_words(words, len(texts))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).cast(pa.int64()), *(pa.array(c, pa.int64()) for c in counts)],
                    ["doc_id", *COUNTS])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))


def base_failed() -> Column:
    """Under ten words, or more than a fifth of them in repeated phrases."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def stratum() -> Column:
    column = F.lit(0)
    for k, least in enumerate(STRATA[1:], 1):
        column = F.when(F.col("n_words") >= least, k).otherwise(column)
    return column


def upper_bound(bad: int, n: int, error: float) -> float:
    """Exact binomial upper confidence bound of a rate after ``bad`` of ``n`` trials."""
    if bad >= n:
        return 1.0

    def at_most(p: float) -> float:
        """Chance of at most ``bad`` at rate ``p`` >= ``bad / n``: terms fall from the last one on, until they add nothing."""
        term = exp(lgamma(n + 1) - lgamma(bad + 1) - lgamma(n - bad + 1) + bad * log(p) + (n - bad) * log1p(-p))
        total, k = term, bad
        while k > 0 and term > 1e-17 * total:
            term *= k * (1 - p) / ((n - k + 1) * p)
            total, k = total + term, k - 1
        return total

    low, high = bad / n, 1 - 1e-12
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if at_most(middle) > error else (low, middle)
    return high


def choose_cutoffs(good: DataFrame, risk: float = 0.02, error: float = 0.05) -> dict[tuple[int, str], float]:
    """Strictest safe cutoffs of each stratum, from the counts of documents labelled as good.

    Steps are tested in a fixed order and testing stops at the first that fails,
    so one error share per stratum covers all of its steps. A stratum with too
    few labels to prove any step has no cutoffs.
    """
    passed = [sum(F.when(measure() > float(c), 1).otherwise(0) for c in cutoffs) for measure, cutoffs in MEASURES.values()]
    steps = min(len(cutoffs) for _, cutoffs in MEASURES.values())
    rows = good.where(~base_failed()).select(stratum().alias("stratum"), F.greatest(*passed).alias("passed")).groupBy("stratum", "passed").count().collect()
    chosen = {}
    for k in range(len(STRATA)):
        counts = {r["passed"]: r["count"] for r in rows if r["stratum"] == k}
        n = sum(counts.values())
        for i in range(steps):
            # A document beyond a cutoff is beyond all stricter ones too.
            rejected = sum(c for p, c in counts.items() if p >= steps - i)
            if not n or upper_bound(rejected, n, error / len(STRATA)) > risk:
                break
            chosen |= {(k, name): float(cutoffs[i]) for name, (_, cutoffs) in MEASURES.items()}
    return chosen


def judge(counted: DataFrame, cutoffs: dict[tuple[int, str], float]) -> DataFrame:
    """``counted`` with ``base_failed`` and ``kept``."""
    rejected = F.lit(False)
    for (k, name), cutoff in cutoffs.items():
        rejected = rejected | ((stratum() == k) & F.coalesce(MEASURES[name][0]() > cutoff, F.lit(False)))
    return counted.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected)
