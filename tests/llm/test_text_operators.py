"""Operators on single texts against plain Python, on made-up texts with odd rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import contamination, language_id, line_chunks, packing, quality_model, quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def words(rng, n, size=400):
    return [rng.choice("abcdefghij") + str(rng.randrange(size)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = [None, "", " ", "\n\n", "a", "Ä ö\tß\x0bx", "a  b   c \n d", "x\n x\nx\n\nx\r\n", "# * $ % <b> | &", "日本語 テキスト 。", "é\u00a0\u00a0 f", "no " * 5000,
           "a <|endoftext|> b<|endoftext|>", "<|endoftext|>", "  <|endoftext|>\n\n x"]
    lines = [" ".join(words(rng, rng.randint(1, 9), 9)) for _ in range(30)]
    return odd + ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(60)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words long").repartition(3)


def counts(text):
    text = text or ""
    found = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    runs = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    often, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered.update(range(i, i + 5))
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_word_counts(documents, texts):
    got = {r[0]: tuple(r)[1:] for r in quality_rules.count_words(documents).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_pieces_are_the_tokens_of_the_tokenizer_and_fill_sequences(documents, texts):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    rows = packing.pack(documents, f"{folder}/byte_bpe_50k.json", length=64).collect()
    seen, filled = Counter(), {}
    for r in rows:
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(np.array(own[r["start"] : r["start"] + r["length"]], "<u4").tobytes())
        seen[r["doc_id"]] += r["length"]
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert seen == {i: len(x) for i, x in enumerate(ids)}
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(filled) <= 1.05 * sum(map(len, ids)) / 64 + 1


def test_a_long_text_is_tokenised_in_parts_with_the_same_tokens():
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    # Made-up words, all different, with runs of white space and line ends between some of them.
    words = [f"{i:x}{' ' * (i % 97 == 0)}{chr(10) * (i % 31 == 0)}" for i in range(300_000)]
    texts = ["short one", " ".join(words), "", "<|endoftext|> " + " ".join(words[:60_000]), "x" * 300_000 + " y"]
    ours = packing.Tokenizer(vocabulary)
    expected = Tokenizer.from_file(vocabulary)
    got = [np.frombuffer(ids, "<u4").tolist() for ids in ours.encode(texts[:4])]
    assert got == [expected.encode(t, add_special_tokens=False).ids for t in texts[:4]]
    assert "".join(ours.parts(texts[4])) == texts[4]
    assert len(ours.known) < 200_000


def without_repeated_runs(texts):
    """Lines outside all windows of 2, 4, 8 and 16 lines with enough text that stood earlier."""
    seen, left = set(), {}
    for i, text in sorted(texts.items()):
        lines, gone = text.split("\n"), set()
        for at in range(len(lines)):
            for n in (2, 4, 8, 16):
                window = tuple(lines[at : at + n])
                if len(window) == n and sum(len(line.strip(" ")) for line in window) >= 50:
                    gone |= set(range(at, at + n)) if window in seen else set()
                    seen.add(window)
        left[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return left


def test_repeated_runs_of_lines_go(documents, texts):
    left = line_chunks.remove_repeated_chunks(documents.withColumn("removed", documents.score))
    assert left.columns == [*documents.columns, "removed"]
    expected = without_repeated_runs({i: t for i, t in enumerate(texts) if t is not None})
    assert {r["doc_id"]: r["text"] for r in left.collect()} == expected | {i: None for i, t in enumerate(texts) if t is None}


def test_short_lines_that_texts_share_stay(spark):
    """Blank lines and closing braces are common and no copies."""
    rows = ["a one\n\n\nb two", "c three\n\n\nd four", "if (x) {\n  go(x)\n}\n\nend", "z {\n}\n\nw", "y {\n}\n\nv"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {r[0]: r[1] for r in line_chunks.remove_repeated_chunks(docs).collect()} == dict(enumerate(rows))


def test_copies_with_short_lines_leave_no_scraps(spark):
    text = "a line of some length that stands at the top of a text\n}\n\n}\nanother line of some length, after three short ones\n}\n\n}"
    docs = spark.createDataFrame([(0, text), (1, text), (2, "own\n" + text + "\nown too")], "doc_id long, text string")
    assert {r[0]: r[1] for r in line_chunks.remove_repeated_chunks(docs).collect()} == {0: text, 1: "", 2: "own\nown too"}


def test_copies_and_short_runs_of_lines_leave_nothing_behind(spark):
    rng = random.Random(21)
    own = lambda n: [" ".join(words(rng, 8, 10**6)) for _ in range(n)]
    text, runs = own(40), [own(n) for n in (2, 3, 4, 5)]
    around = [(own(3), own(3)) for _ in runs]
    rows = [text, text, *runs, *(a + run + b for run, (a, b) in zip(runs, around, strict=True))]
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(rows)], "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs).collect()}
    expected = [text, [], *runs, *(a + b for a, b in around)]
    assert left == {i: "\n".join(x) for i, x in enumerate(expected)}


def test_leaks_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    items = [None, "", "too short", "One", "a, b; c d", *(" ".join(words(rng, rng.randint(5, 60))) for _ in range(25))]
    held = [None, "", "few words", "far too short", "one", "one a b c d", "a b c", "too, SHORT"]
    for _ in range(60):
        inner = (rng.choice(items) or "").upper().split()
        for _ in range(rng.randint(0, 3)):
            if inner:
                inner[rng.randrange(len(inner))] = "changed"
        held.append(" ".join(words(rng, 40)) + ", " + "; ".join(inner) + ". " + " ".join(words(rng, 40)))

    def split(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def runs(text, width):
        found = split(text)
        return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if width else set()

    def leaked(text, item):
        width = min(5, len(split(item)))
        return width and 5 * len(runs(item, width) & runs(text, width)) >= 4 * len(runs(item, width))

    expected = {(d, i) for d, t in enumerate(held) for i, x in enumerate(items) if leaked(t, x)}
    docs = spark.createDataFrame(list(enumerate(held)), "doc_id long, text string")
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = contamination.find_leaks(docs, tests)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == expected and expected
    assert {i for _, i in expected} >= {2, 3, 4}
    long = {i for i, x in enumerate(items) if len(split(x)) >= 5}
    kept = contamination.remove_leaked(docs.withColumn("item_id", docs.doc_id), tests)
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(held))) - {d for d, i in expected if i in long}
    assert contamination.find_leaks(docs, tests.where("item_id < 2")).count() == 0


def test_languages_are_told_apart_and_texts_without_letters_rejected(spark, documents):
    rng = random.Random(4)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(3, 60)))
    parts = {"aa": ["tion", "ing", "the"], "bb": ["eau", "que", "é"], "cc": ["sch", "ung", "ü"]}
    rows = [(i, make(parts[k]), k) for i, k in enumerate(rng.choices(sorted(parts), k=300))]
    model = language_id.train(spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    fresh = [(i, make(parts[k]), k) for i, k in enumerate(rng.choices(sorted(parts), k=100))]
    docs = spark.createDataFrame([*fresh, (500, None, "aa"), (501, " 12 #\n", "aa"), (502, "", "aa")], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_id.predict(docs, model).collect()}
    assert np.mean([got[i]["lang_pred"] == k for i, _, k in fresh]) > 0.97
    assert all(got[i]["lang_pred"] == "und" and got[i]["rejected"] and got[i]["score"] == 0 for i in (500, 501, 502))
    kept = language_id.keep_accepted(docs, model)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == {i for i, r in got.items() if not r["rejected"]}


def test_quality_model_learns_and_its_gradient_is_right(spark, documents):
    rng = random.Random(6)
    good = [" ".join(words(rng, rng.randint(5, 300))) for _ in range(150)]
    bad = [" ".join(w + "###" for w in words(rng, rng.randint(5, 300))) for _ in range(150)]
    model = quality_model.fit(good[:100] + bad[:100], [1] * 100 + [0] * 100)
    score = lambda t: quality_model.score(model, np.frombuffer(t.encode(), np.uint8))
    assert np.mean([score(t) > 0.5 for t in good[100:]] + [score(t) < 0.5 for t in bad[100:]]) > 0.95
    data = np.frombuffer(good[0].encode(), np.uint8)
    slope, step = quality_model._gradient(model, data, 0)[3][0], 1e-2
    loss = lambda: -np.log(1 - quality_model.score(model, data))
    model.output[0] += step
    high = loss()
    model.output[0] -= 2 * step
    assert (high - loss()) / (2 * step) == pytest.approx(slope, rel=0.05, abs=1e-3)
    scores = quality_model.score_documents(documents, model).collect()
    assert len(scores) == documents.count() and all(0 <= r["score"] <= 1 for r in scores)


def test_texts_without_words_are_judged_with_all_cutoffs(spark, documents):
    cutoffs = {(k, name): 0.01 for k in range(4) for name in quality_rules.MEASURES}
    judged = quality_rules.judge(quality_rules.count_words(documents), cutoffs).collect()
    assert len(judged) == documents.count() and not any(r["kept"] is None or r["kept"] and r["base_failed"] for r in judged)


def test_binomial_bound_and_cutoffs(spark):
    assert quality_rules.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100), abs=1e-6)
    assert quality_rules.upper_bound(5, 100, 0.05) == pytest.approx(0.10225, abs=1e-4)
    assert quality_rules.upper_bound(3, 3, 0.05) == 1
    rows = [(i, 200, 1000, 0 if i % 1000 else 900, 0, 0) for i in range(4000)] + [(9999, 50, 250, 0, 0, 0)]
    good = spark.createDataFrame(rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    cutoffs = quality_rules.choose_cutoffs(good)
    assert (1, "symbols_per_word") in cutoffs and not any(k == 0 for k, _ in cutoffs)
    rejected = quality_rules.judge(good, cutoffs).where("not kept").count()
    assert rejected <= 0.02 * len(rows)
