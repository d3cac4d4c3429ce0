"""Hard negatives against a full comparison of all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def expected(rows, positives=5, negatives=10):
    rows = [r for r in rows if None not in (r[0], r[1], r[2]) and all(x is not None and np.isfinite(x) for x in r[2])]
    rows = sorted({(i, label, tuple(v) + (0,) * (4 - len(v))) for i, label, v, _ in rows})
    vectors = np.floor(256 * np.array([r[2] for r in rows], np.float32).astype(float))
    out = []
    for a, (anchor, label, _) in enumerate(rows):
        if anchor % 10:
            continue
        scored = sorted((-int(s), r[0], r[1]) for s, r in zip(vectors @ vectors[a], rows, strict=True) if r[0] != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(anchor, positive, k, s[1], -p, -s[0]) for k, s in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 4))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(0, 0.2, 4)).round(2).tolist(), "x") for i in range(400)]
    same = [(1000 + i, i % 2, [1.0, 1.0, 0.5, 0.0], "x") for i in range(90)]
    odd = [(2000, None, [1.0] * 4, "x"), (2010, 1, None, "x"), (2020, 1, [1.0, None, 0.0, 0.0], "x"), (2030, 1, [float("nan")] * 4, "x"),
           (2040, 1, [float("inf"), 0.0, 0.0, 0.0], "x"), (2050, 1, [], "x"), (2060, 2, [1.0, 0.5], "x"), (2070, 0, [0.0] * 4, "x")]
    return rows + same + odd + rows[:50]


@pytest.mark.parametrize("tree_rows, growth", [(8192, 64), (64, 2)])
def test_equals_full_comparison(spark, rows, monkeypatch, tree_rows, growth):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "GROWTH", growth)
    monkeypatch.setattr(hard_negatives, "WINDOWS_AT_ONCE", 100)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_tight_groups_are_skipped_without_opening_them():
    rng = np.random.default_rng(1)
    centres = 1000 * np.eye(8)
    vectors = np.floor(np.repeat(centres, 200, axis=0) + rng.normal(0, 5, (1600, 8)))
    tree = hard_negatives.grow(np.arange(1600), np.zeros(1600, np.int64), vectors)
    opened = []

    class Counted(hard_negatives.Best):
        def add(self, at, scores, ids):
            opened.extend(ids)
            super().add(at, scores, ids)

    one = hard_negatives.Windows(np.array([[-1, 0, 0]]), centres[:1], np.zeros(1, np.int64), np.array([-2**62]), np.array([2**62]), True)
    best = Counted(*vars(hard_negatives.Best.none(1, 5)).values())
    hard_negatives.search(tree, one, best, np.array([-np.inf]))
    scores = vectors @ centres[0]
    assert best.scores[0].tolist() == sorted(scores, reverse=True)[:5]
    assert len(opened) < 400
