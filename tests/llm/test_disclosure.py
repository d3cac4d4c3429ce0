"""Personal data against plain patterns, and words that reveal it. All data is made up for the test."""

import random
import re

from tessera.llm.disclosure import find_disclosures, personal_data, without_disclosures

SCHEMA = "doc_id long, text string, spans string"


def expected(text):
    number = lambda m: [int(c) for c in m[0] if c in "0123456789"]
    luhn = lambda d: sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(d[::-1])) % 10 == 0
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(number(m)) <= 19 and luhn(number(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(number(m)) <= 15),
    ]
    found = [(m.start(), k, name, m.end()) for k, (name, rule, holds) in enumerate(rules) for m in re.finditer(rule, text) if holds(m)]
    return [(name, start, end) for start, _, name, end in sorted(found)]


def test_personal_data_equals_plain_patterns():
    rng = random.Random(1)
    for _ in range(30_000):
        text = "".join(rng.choice("a1.@-+ (_%50é") for _ in range(rng.randint(0, 40)))
        assert personal_data(text) == expected(text)
    for text in ("4111 1111-1111 1111", "+1 (555) 010-0199 a.b@c.example", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "9" * 100_000, "a" * 100_000 + "@", "٣.٣.٣.٣"):
        assert personal_data(text) == expected(text) if len(text) < 1000 else personal_data(text) == []


def documents(spark):
    rng = random.Random(3)
    filler = lambda n: " ".join(rng.choice(["river", "stone", "cloud", "green", "table", "seven"]) for _ in range(n))
    rows = [(i, filler(30), "x") for i in range(200)]
    rows += [(1000 + i, f"{filler(5)} Quillon writes from quill@mail.example {filler(6)}", "x") for i in range(6)]
    rows.append((2000, f"{filler(5)} Quillon {filler(5)}", "x"))
    # Copies are no evidence: this name stands beside an address in one text only.
    rows += [(3000 + i, "Brantham writes from brant@mail.example", "x") for i in range(8)]
    return rows + [(4000, None, "x"), (4001, "", "x"), (4002, "word " * 50_000, "x")]


def test_words_that_occur_with_an_entity_only_are_found(spark):
    rows = documents(spark)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r["doc_id"]: r for r in find_disclosures(table).collect()}
    assert set(found) == {r[0] for r in rows}
    for doc_id, text, _ in rows:
        spans = [tuple(s) for s in found[doc_id]["spans"]]
        assert [s for s in spans if s[0] != "term"] == expected(text or "")
        terms = {text[a:b] for kind, a, b in spans if kind == "term"}
        assert terms <= {"Quillon", "writes", "from"}
        assert ("Quillon" in terms) == ("Quillon" in (text or ""))
        assert "Brantham" not in terms
    clean = {r["doc_id"]: r["text"] for r in without_disclosures(table, find_disclosures(table)).collect()}
    assert all(("Quillon" in (t or "")) is False and "@" not in (t or "") for t in clean.values())
    assert clean[0] == rows[0][1] and clean[4000] is None and clean[4001] == ""


def test_empty_table(spark):
    assert find_disclosures(spark.createDataFrame([], SCHEMA)).count() == 0
