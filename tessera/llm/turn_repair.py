"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A conversation should be an optional system turn followed by pairs of a user
turn and an assistant turn, or empty. Its turns are parsed by an LR automaton of
that grammar that may delete, rerole and insert turns at a cost. All parses
advance together on a graph-structured stack: parses whose stack tops are equal
go on as one, the cheapest, of equal ones the one whose edits sort first.

Turns are put into order by range, so a conversation of any length spreads over
many tasks; the parser reads one letter a turn and never their texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.llm.store import Workspace

WHITE = " \t\n\x0b\x0c\r"
# Stack tops of the automaton: where each role leads to, and where a conversation may end.
SHIFT = {"begin": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "pair"}, "pair": {"u": "user"}}
ENDS = ("begin", "pair")
NEW_ROLE = {top: next(r for r in "ua" if r in roles) for top, roles in SHIFT.items()}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Letters of a turn by its role's initial: fit to stay, cut off, and to be deleted.
INITIALS, CUT_OFF, UNFIT = "suax", "SUAX", "0123"
STRETCH_BITS = 12


def _with_inserts(tops: dict[str, tuple[int, str]]) -> dict[str, tuple[int, str]]:
    """The stack tops reached as they are or after inserted turns; more than two never pay."""
    reached = dict(tops)
    for _ in range(2):
        for top, (cost, audit) in list(reached.items()):
            after, found = SHIFT[top][NEW_ROLE[top]], (cost + INSERT, audit + "I")
            reached[after] = min(reached.get(after, found), found)
    return reached


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and edits (Keep, Rerole, Delete, Insert) that make the turns of ``codes`` a conversation.

    Parses at one stack top have read the same turns, so of two with equal cost
    neither's edits begin with the other's, and their order stays what it is.
    """
    tops, settled = {"begin": (0, "")}, []
    for at, code in enumerate(codes):
        after: dict[str, tuple[int, str]] = {}

        def go(top: str, cost: int, audit: str) -> None:
            after[top] = min(after.get(top, (cost, audit)), (cost, audit))

        extra = TRUNCATED if code in CUT_OFF else 0
        for top, (cost, audit) in _with_inserts(tops).items():
            go(top, cost + DELETE, audit + "D")
            if code not in UNFIT:
                if code.lower() in SHIFT[top]:
                    go(SHIFT[top][code.lower()], cost + extra, audit + "K")
                go(SHIFT[top][NEW_ROLE[top]], cost + REROLE + extra, audit + "R")
        tops = after
        if at % 512 == 511:
            # What all parses have in common is settled and need not be copied on.
            common = os.path.commonprefix([audit for _, audit in tops.values()])
            settled.append(common)
            tops = {top: (cost, audit[len(common) :]) for top, (cost, audit) in tops.items()}
    cost, audit = min(found for top, found in _with_inserts(tops).items() if top in ENDS)
    return cost, "".join(settled) + audit


def turns_out(codes: str, audit: str) -> list[str]:
    """What becomes of each turn, a letter per turn left: ``k`` kept, ``u`` or ``a`` reroled, ``U`` or ``A`` inserted beside it."""
    top, at, out = "begin", 0, [""] * len(codes)
    for edit in audit:
        role = codes[at].lower() if edit == "K" else NEW_ROLE[top]
        if edit != "D":
            out[min(at, len(codes) - 1)] += {"K": "k", "R": role, "I": role.upper()}[edit]
            top = SHIFT[top][role]
        at += edit != "I"
    return out


def illegal_neighbours(codes: str) -> int:
    """Adjacent turns whose roles must not follow each other."""
    roles = codes.lower().translate(str.maketrans(UNFIT, INITIALS))
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:], strict=False)))


@dataclass
class Repair:
    """``turns``: ``conv_id, row, part, role, text, edit`` of the repaired conversations, ordered by ``row, part``;
    ``report``: one row per conversation with its faults, the cost and the edits."""

    turns: DataFrame
    report: DataFrame


def _parse(stretches: DataFrame) -> DataFrame:
    """Edits of whole conversations from their letters, given back by stretch."""
    fields = [stretches.schema["conv_id"], *StructType.fromDDL(
        "stretch bigint, start bigint, out array<string>, cost bigint, illegal bigint, audit string")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, found = [], []
            for k, parts in enumerate(batch.column(1).to_pylist()):
                codes = "".join(p["codes"] for p in parts)
                cost, audit = cheapest_edits(codes)
                out, at = turns_out(codes, audit), 0
                for p in parts:
                    first = not at
                    found.append((p["stretch"], p["start"], out[at : at + len(p["codes"])], cost if first else None,
                                  illegal_neighbours(codes) if first else None, audit if first else None))
                    at += len(p["codes"])
                    of.append(k)
            columns = list(zip(*found, strict=True)) or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                [f.name for f in fields])

    return stretches.mapInArrow(rows, StructType([StructField(f.name, f.dataType) for f in fields]))


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair ``turns`` (``conv_id, turn, role, text``) at the least cost.

    A turn is blank without a character other than white space, else a duplicate
    if an earlier one has its role and text, else truncated if its last such
    character is not ``.``, ``!`` or ``?``. Blank and duplicate turns are
    deleted; a truncated one costs extra where it stays. Turns are ordered by
    ``turn``, nulls first, then by role and text. A null role or text counts as
    one space, a null ``conv_id`` is a conversation of its own, and a role of
    other initials than s, u and a has no place until it is changed. Other
    columns are ignored; an empty table gives empty results.
    """
    work = Workspace(turns.sparkSession, "turn_repair")
    order = ["conv_id", "turn", "role", "text"]
    plain = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = work.save(plain.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()))

    marks = [F.xxhash64("role", "text").alias("mark"), F.xxhash64("text", F.lit(1), "role").alias("other_mark")]
    firsts = rows.select("conv_id", "row", *marks).groupBy("conv_id", "mark", "other_mark").agg(F.min("row").alias("row"))
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("first").isNull(), "duplicate").when(~last.isin(*".!?"), "truncated")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*"sua"), initial).otherwise("x")
    judged = rows.select("conv_id", "turn", "row", initial.alias("initial"), last.alias("last"), "text").join(
        firsts.select("row", F.lit(True).alias("first")), "row", "left").select("conv_id", "turn", "row", "initial", fault.alias("fault"))
    unfit = F.translate("initial", INITIALS, UNFIT)
    code = F.when(F.col("fault") == "truncated", F.upper("initial")).when(F.col("fault").isNotNull(), unfit).otherwise(F.col("initial"))
    judged = work.save(judged.withColumn("code", code).withColumn("stretch", F.shiftright("row", STRETCH_BITS)))

    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", "code"))), lambda r: r["code"]), "")
    stretches = judged.groupBy("conv_id", "stretch").agg(F.min("row").alias("start"), letters.alias("codes"))
    parsed = work.save(_parse(stretches.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("stretch", "start", "codes"))).alias("parts"))))

    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    faults = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"))
    edits = parsed.where("audit is not null").select(F.col("conv_id").alias("c"), "illegal", "cost", "audit")
    report = faults.join(edits, F.col("conv_id").eqNullSafe(F.col("c"))).drop("c")

    out = F.get("out", (F.col("row") - F.col("start")).cast("int"))
    places = parsed.select(F.col("conv_id").alias("c"), "stretch", "start", "out")
    left = rows.withColumn("at", F.shiftright("row", STRETCH_BITS)).join(
        places, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("at") == F.col("stretch")))
    letter = F.substring("letters", F.col("part") + 1, F.lit(1))
    left = left.select("conv_id", "row", "role", "text", out.alias("letters")).where("letters <> ''").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.length("letters") - 1))).withColumn("letter", letter)
    name = F.when(F.lower("letter") == "u", "user").otherwise("assistant")
    kept, inserted = F.col("letter") == "k", F.col("letter").isin("U", "A")
    return Repair(left.select(
        "conv_id", "row", "part", F.when(kept, F.col("role")).otherwise(name).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        F.when(kept, "keep").when(inserted, "insert").otherwise("rerole").alias("edit")), report)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, for :attr:`Repair.turns`.

    The turns stream through the hash in order, so no conversation is ever held whole.
    """
    fields = [turns.schema["conv_id"], StructField("sha256", StringType())]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, now, digest, names = None, None, None, [f.name for f in fields]

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([key, pa.array([digest.hexdigest()])], names)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for k, (conv, line) in enumerate(zip(ids, batch.column(1).to_pylist(), strict=True)):
                if digest is None or conv != now:
                    if digest is not None:
                        yield done()
                    key, now, digest = batch.column(0).slice(k, 1), conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
        if digest is not None:
            yield done()

    order = ["conv_id", "row", "part"]
    lines = turns.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.mapInArrow(rows, StructType(fields))
