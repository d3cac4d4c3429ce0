"""Groups of similar shingle sets against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from tessera.llm import set_join


def brute_force(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        sets[doc_id] = runs or ({tuple(words)} if words else set())
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((d, len(sets[d]), find(d)) for d in ids)


def variants(rng, base, n):
    for _ in range(n):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            k = rng.randrange(len(words))
            words[k : k + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] * rng.randint(0, 1)
        yield " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: edited copies of short, middle and long texts around the similarity, a shared passage, odd rows."""
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(300))
    texts = [None, "", " \t\n", "one", "One", "one two", "one  two\n", "Äpfel und Birnen", "äpfel und birnen", "x " * 3000]
    for length in (5, 9, 12, 16, 18, 24, 40, 90, 300):
        for _ in range(3):
            texts += variants(rng, [word() for _ in range(length)], 9)
    passage = " ".join(word() for _ in range(25))
    texts += [passage + " " + " ".join(word() for _ in range(rng.randint(3, 30))) for _ in range(40)]
    texts += [texts[30]] * 25
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, rows, width, percent):
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, component string").repartition(5)
    found = set_join.similar_groups(docs, width, percent)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, width, percent)


def test_long_lists_are_compared_in_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_ROWS", 3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = set_join.similar_groups(docs, 4, 85)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 4, 85)


def test_no_rows(spark):
    assert set_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_boundary_follows_the_sizes():
    small, large = np.zeros(48, np.int64), np.zeros(48, np.int64)
    small[6], large[40] = 1000, 1000
    assert set_join.choose_boundary(small, 85) >= 6
    assert set_join.needed_overlap(13, 13, 85) == 12
