"""Removal of runs of lines that repeat anywhere in a corpus.

A text is cut into overlapping chunks of 2, 4, 8 or 16 lines. What a chunk holds
decides where it starts and how long it is: two lines where these are long
enough to be real text, more around short ones such as blank lines and closing
braces. So equal runs have equal chunks, whatever stands before them. The hash of
a chunk rolls up from those of its lines. Of chunks that occur more than once,
the lines of all occurrences but the first go, once their bytes are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.expressions import let
from tessera.llm.store import BROADCAST_IDS, Workspace, keep_ids

LINES = [2, 4, 8, 16]
# Characters that a chunk must have besides the white space around its lines.
LEAST_CHARACTERS = 50


def _shifted(column: str, by: int, use) -> Column:
    """``use(a, b)`` of every element of an array and the one ``by`` places after it."""
    size = F.size(column)
    return F.zip_with(F.slice(column, F.lit(1), F.greatest(size - by, F.lit(0))), F.slice(column, F.lit(by + 1), size), use)


def line_chunks(documents: DataFrame, with_text: bool = False) -> DataFrame:
    """``doc_id, at, lines, hash`` of every chunk, ``at`` being its first line from 0, and its ``chunk`` of text if wanted."""
    rows = documents.where("text is not null").select("doc_id", F.split("text", "\n", -1).alias("line"))
    rows = rows.select("*", F.transform("line", lambda x: F.xxhash64(x, F.length(x))).alias("hash1"),
                       F.transform("line", lambda x: F.length(F.trim(x))).alias("size1"))
    for n in LINES:
        half = n // 2
        rows = rows.select("*", _shifted(f"hash{half}", half, lambda a, b: F.xxhash64(a, b)).alias(f"hash{n}"),
                           _shifted(f"size{half}", half, lambda a, b: a + b).alias(f"size{n}"))

    def chosen(n: int) -> Column:
        """Chunks of ``n`` lines with enough text, unless both halves have enough and are chunks themselves."""
        size = lambda lines, i: F.get(f"size{lines}", i)
        short = lambda i: F.lit(True) if n == LINES[0] else (size(n // 2, i) < LEAST_CHARACTERS) | (size(n // 2, i + n // 2) < LEAST_CHARACTERS)
        made = lambda h, i: F.struct(i.alias("at"), F.lit(n).alias("lines"), h.alias("hash"), *(
            [F.array_join(F.slice("line", i + 1, F.lit(n)), "\n").alias("chunk")] if with_text else []))
        return F.filter(F.transform(f"hash{n}", lambda h, i: F.when((size(n, i) >= LEAST_CHARACTERS) & short(i), made(h, i))), lambda c: c.isNotNull())

    return rows.select("doc_id", F.explode(F.concat(*map(chosen, LINES))).alias("c")).select("doc_id", "c.*")


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated runs of lines taken out of ``text``.

    A line goes if it lies in 2, 4, 8 or 16 lines that hold at least
    :data:`LEAST_CHARACTERS` characters and stood earlier in the same form;
    earlier is in a smaller ``doc_id`` or further up in the same text. So every
    line that goes still stands at an earlier place. Chunks count as equal only
    if their bytes are: an equal hash finds them, and where the smallest and the
    largest text of a hash differ, nothing is removed. Null and one-line texts
    stay as they are; a text of repeated runs only becomes empty. All columns
    and rows are kept, ``doc_id`` being unique and not null.
    """
    work = Workspace(documents.sparkSession, "line_chunks")
    places = work.save(line_chunks(documents))
    found = work.save(places.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first")).where("n > 1"))
    equal = keep_ids(line_chunks(documents, with_text=True), found.select("hash"), "hash").groupBy("hash").agg(
        F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low = high").select("hash")
    repeated = work.save(found.join(equal, "hash").select("hash", "first"))
    removed = work.save(places.join(repeated, "hash").where(F.struct("doc_id", "at") != F.col("first"))
                        .groupBy("doc_id").agg(F.collect_list(F.struct("at", "lines")).alias("removed")))
    # The lists count, not the rows: one long text can hold very many chunks.
    small = (removed.agg(F.sum(F.size("removed"))).first()[0] or 0) <= BROADCAST_IDS
    gone = F.flatten(F.transform("removed", lambda c: F.sequence(c["at"], c["at"] + c["lines"] - 1)))
    left = let(F.split("row.text", "\n", -1), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(F.broadcast(removed) if small else removed, "doc_id", "left")
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
