"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Each value found is an entity to protect. A word near it reveals it where the
corpus shows that the two go together: their pointwise mutual information,
divided by the information of the entity itself, is 1 for a word that occurs
only with the entity and 0 for one that occurs regardless of it. Words above a
first threshold are generalised, words above a second one are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import BROADCAST_IDS, Workspace, keep_ids

KINDS = ["email", "ip", "card", "phone", "term"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind changes no match: it only skips starts inside a run of digits that has failed from its first digit on.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]{3,}")
# Characters before and after an entity in which words count as near it.
NEAR = 100
# An entity and a word must meet in so many different surroundings.
LEAST_CONTEXTS = 3
GENERALISE, REMOVE = 0.85, 0.95

SPANS = "array<struct<kind: string, start: int, end: int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From left to right, the longest local part before an ``@`` that does not reach into the match before."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` in code points, by start and then by kind; a match that breaks its kind's rule is left out."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15] if "+" in text else []
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def words_outside(text: str, spans: list[tuple[str, int, int]], start: int = 0, end: int | None = None) -> Iterator[re.Match]:
    """Words between ``start`` and ``end`` that touch none of the spans."""
    left = list(spans)[::-1]
    for word in WORD.finditer(text, start, len(text) if end is None else end):
        while left and left[-1][2] <= word.start():
            left.pop()
        if not left or left[-1][1] >= word.end():
            yield word


def _spans(documents: DataFrame) -> DataFrame:
    """``doc_id, spans, contexts``: the personal data of every document, and each value with the words near it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, contexts = [], []
            for text in batch.column(1).to_pylist():
                found = personal_data(text or "")
                spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in found])
                near = lambda s: {w[0].lower() for w in words_outside(text, found, max(0, s[1] - NEAR), s[2] + NEAR)}
                contexts.append([{"entity": f"{s[0]}:{text[s[1] : s[2]].lower()}", "words": sorted(near(s))} for s in found])
            context = pa.list_(pa.struct([("entity", pa.string()), ("words", pa.list_(pa.string()))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(spans, SPAN_TYPE), pa.array(contexts, context)], ["doc_id", "spans", "contexts"])

    return documents.select("doc_id", "text").mapInArrow(
        rows, f"doc_id bigint, spans {SPANS}, contexts array<struct<entity: string, words: array<string>>>")


def _distinct_words(documents: DataFrame) -> DataFrame:
    """``doc_id, word`` of every document; words as in :data:`WORD`, lower-cased."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    return documents.select("doc_id", F.explode(words).alias("word"))


def revealing_words(work: Workspace, documents: DataFrame, contexts: DataFrame) -> DataFrame:
    """``word, disclosure`` of words that give away an entity, from ``doc_id, contexts`` of the documents that hold any.

    An entity and a word are counted once for all equal surroundings, so copies
    of a text are no evidence, and the word in every text that holds it.
    """
    near = contexts.select("doc_id", F.explode("contexts").alias("c")).select(
        "doc_id", "c.entity", "c.words", F.xxhash64("c.words").alias("around"))
    near = work.save(near.groupBy("entity", "around").agg(F.min(F.struct("doc_id", "words")).alias("c"), F.count_distinct("doc_id").alias("texts")))
    entities = near.groupBy("entity").agg(F.sum("texts").alias("n_entity"), F.count("*").alias("contexts")).where(f"contexts >= {LEAST_CONTEXTS}")
    pairs = work.save(near.join(entities.select("entity", "n_entity"), "entity").select(
        "entity", "n_entity", "texts", F.explode("c.words").alias("word")).groupBy("entity", "word").agg(
        F.first("n_entity").alias("n_entity"), F.sum("texts").alias("n_both"), F.count("*").alias("contexts")).where(f"contexts >= {LEAST_CONTEXTS}"))
    n = F.lit(float(documents.count()))
    disclosure = lambda n_word: F.log(F.least("n_both", "n_entity") * n / (F.col("n_entity") * F.col(n_word))) / F.log(n / F.col("n_entity"))
    # A word is in at least as many texts as it is in near any entity, which already rules out the common ones.
    seen = near.select("c.doc_id", F.explode("c.words").alias("word")).groupBy("word").agg(F.count_distinct("doc_id").alias("least"))
    pairs = work.save(pairs.join(seen, "word").where(disclosure("least") >= GENERALISE))
    candidates = work.save(pairs.select("word").distinct())
    counts = keep_ids(_distinct_words(documents), candidates, "word").groupBy("word").agg(F.count("*").alias("n_word"))
    return work.save(pairs.join(counts, "word").withColumn("disclosure", F.least(disclosure("n_word"), F.lit(1.0))).where(f"disclosure >= {GENERALISE}")
                     .groupBy("word").agg(F.max("disclosure").alias("disclosure")))


def find_disclosures(documents: DataFrame) -> DataFrame:
    """``doc_id, spans, removed`` of every document: personal data and revealing words.

    ``spans`` holds ``kind, start, end`` in code points, the end exclusive, by
    start; words have the kind ``term``. ``removed`` holds the starts of those
    that are to go altogether. A null text counts as empty; other columns are
    ignored; an empty table gives no rows; ``doc_id`` must be unique and not null.
    """
    work = Workspace(documents.sparkSession, "disclosure")
    base = work.save(_spans(documents))
    words = revealing_words(work, documents, base.where(F.size("contexts") > 0).select("doc_id", "contexts"))
    held = _distinct_words(documents).join(F.broadcast(words) if words.count() <= BROADCAST_IDS else words, "word")
    held = work.save(held.groupBy("doc_id").agg(F.collect_list(F.struct("word", "disclosure")).alias("terms")))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, removed = [], []
            for text, terms in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                found, revealed = personal_data(text), {t["word"]: t["disclosure"] for t in terms}
                hits = [w for w in words_outside(text, found) if w[0].lower() in revealed]
                found = sorted(found + [("term", *w.span()) for w in hits], key=lambda s: (s[1], KINDS.index(s[0])))
                spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in found])
                removed.append([w.start() for w in hits if revealed[w[0].lower()] >= REMOVE])
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(spans, SPAN_TYPE), pa.array(removed, pa.list_(pa.int32()))],
                                             ["doc_id", "all", "removed"])

    texts = keep_ids(documents.select("doc_id", "text"), held.select("doc_id"), "doc_id").join(held, "doc_id")
    terms = work.save(texts.mapInArrow(locate, f"doc_id bigint, all {SPANS}, removed array<int>"))
    terms = F.broadcast(terms) if terms.count() <= BROADCAST_IDS // 10 else terms
    return base.select("doc_id", "spans").join(terms, "doc_id", "left").select(
        "doc_id", F.coalesce("all", "spans").alias("spans"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def without_disclosures(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``documents`` with each span of :func:`find_disclosures` replaced by its kind, ``<email>`` for instance, or removed."""

    def part(text: Column, k: Column) -> Column:
        """The ``k``-th span's replacement with the text up to the next span; overlapping spans give one replacement each."""
        span, after = F.get("spans", k), F.get("spans", k + 1)
        end = F.aggregate(F.slice("spans", 1, k + 1), F.lit(0), lambda a, s: F.greatest(a, s["end"]))
        name = F.when(F.array_contains("removed", span["start"]), "").otherwise(F.concat(F.lit("<"), span["kind"], F.lit(">")))
        length = F.coalesce(after["start"], F.length(text)) - end
        return F.concat(name, F.when(length > 0, F.substring(text, end + 1, length)).otherwise(""))

    column = F.col("row.text")
    parts = F.transform(F.sequence(F.lit(0), F.size("spans") - 1), lambda k: part(column, k))
    clean = F.when(F.size("spans") > 0, F.concat(F.substring(column, F.lit(1), F.get("spans", F.lit(0))["start"]), F.array_join(parts, ""))).otherwise(column)
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(found.where(F.size("spans") > 0).select("doc_id", "spans", "removed"), "doc_id", "left")
    return rows.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
