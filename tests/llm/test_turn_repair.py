"""Repaired conversations against a search through all edits. All turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from tessera.llm.turn_repair import cheapest_edits, conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, cost string"


def best_edits(rows):
    """``cost, audit, turns`` of the cheapest edits, by Dijkstra's algorithm; ``rows`` are ``role, text, fault``."""
    heap, done = [(0, "", 0, "", ())], {}
    while True:
        cost, audit, i, roles, out = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out
        if done.setdefault((i, roles[-1:]), (cost, audit)) < (cost, audit):
            continue
        fits = lambda r: r and re.fullmatch("s?(ua)*u?", roles + r)
        new = [(r[0], r) for r in ("user", "assistant") if fits(r[0])]
        for initial, role in new:
            heapq.heappush(heap, (cost + 5, audit + "I", i, roles + initial, (*out, (role, ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, out))
            extra = 5 if fault == "truncated" else 0
            if fault in ("", "truncated"):
                if role[:1] in set("sua") and fits(role[:1]):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, roles + role[0], (*out, (role, text))))
                for initial, name in new:
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, roles + initial, (*out, (name, text))))


def expected(turns):
    convs = {}
    for conv, turn, role, text, _ in turns:
        convs.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, rows in convs.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        seen, judged = set(), []
        for _, role, text in rows:
            core = re.sub(r"[\x20\x09-\x0D]", "", text)
            judged.append((role, text, "blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated"))
            seen.add((role, text))
        known = [r[0] for r in rows if r[0] is not None]
        faults = [j[2] for j in judged]
        cost, audit, left = best_edits(judged)
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
        text = "\n".join(f"{role}:{text}" for role, text in left)
        out[conv] = (max(known) - min(known) + 1 - len(set(known)) if known else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                     illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest() if left else None)
    return out


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(2)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t\n", "Ä。", "x" * 3000 + ".", None, "two.\nlines.\n", "end. \x0b"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts), "x") for conv in [None, *range(60)] for _ in range(rng.randint(1, 9))]
    return rows + [(99, k, ("user", "assistant")[k % 2], f"{k}.", "x") for k in range(300)]


def test_equals_search_through_all_edits(spark, turns):
    repair = repair_conversations(spark.createDataFrame(turns, SCHEMA).repartition(3))
    digests = {r[0]: r[1] for r in conversation_digests(repair.turns).collect()}
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {r["conv_id"]: (*(r[c] for c in columns), digests.get(r["conv_id"])) for r in repair.report.collect()} == expected(turns)


def test_conversation_over_several_tasks_and_stretches(spark, monkeypatch):
    from tessera.llm import turn_repair

    monkeypatch.setattr(turn_repair, "STRETCH_BITS", 4)
    rows = [(1, k, ("user", "assistant")[k % 2], f"{k}.", "x") for k in range(200) if k != 77]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert repair.report.first()["audit"] == best_edits([(r[2], r[3], "") for r in rows])[1]
    left = repair.turns.orderBy("row", "part").collect()
    assert [r["role"][0] for r in left] == ["u", "a"] * (len(left) // 2)


def test_long_conversation_has_the_same_edits_when_settled_in_parts():
    rng = random.Random(4)
    codes = "".join(rng.choice("uauauaUAs0x") for _ in range(1500))
    faults = {"U": "truncated", "A": "truncated", "0": "blank"}
    cost, audit, _ = best_edits([({"0": "s"}.get(c, c.lower()), "", faults.get(c, "")) for c in codes])
    assert cheapest_edits(codes) == (cost, audit)


def test_empty_table(spark):
    repair = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.report.count() == repair.turns.count() == 0
