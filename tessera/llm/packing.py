"""Packing of tokenised documents into sequences of one length, by non-negative least squares.

Documents are cut into whole sequences and one shorter rest. The histogram of
the rests decides how they are combined: all combinations of two or three
lengths that fill a sequence exactly are candidates, non-negative least squares
finds how often to repeat each so that together they use up the histogram, and
after rounding down the lengths left over are packed greedily, longest first.
Only the histogram, one count per length, reaches the driver; the tasks place
pieces by their rank among those of equal length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import Workspace

# How the vocabulary's tokens are bounded: contractions, letters, digits, other marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 100_000
TEXTS_AT_ONCE = 500
# Characters split into words at once; longer texts are cut, so memory does not grow with the longest text.
CHARACTERS_AT_ONCE = 1 << 18
NNLS_ROUNDS = 300
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


class Tokenizer:
    """Token ids of texts as little-endian 32-bit values, looked up word by word.

    A token never crosses a single space or line end between other characters,
    so each word, with the separator before it, is tokenised once and kept.
    Texts with longer runs of white space, or with a special token's own name,
    are tokenised whole.
    """

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            read = json.load(file)
        # The file writes each byte as a character: a visible one as itself, the others from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
        self.special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.special_names = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.single_space = re.compile(r"(?<=\S) (?=\S)")
        table = {bytes(map(byte.__getitem__, t)): i for t, i in read["model"]["vocab"].items() if t not in self.special}
        self.encoding = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.sizes = np.zeros(max(table.values()) + 1, np.int64)
        self.sizes[list(table.values())] = [len(token) for token in table]
        self.known: dict[str, bytes | None] = {}

    def whole(self, text: str) -> bytes:
        ids, at = [], 0
        for name in self.special_names.finditer(text):
            ids += [*self.encoding.encode_ordinary(text[at : name.start()]), self.special[name[0]]]
            at = name.end()
        return np.array(ids + self.encoding.encode_ordinary(text[at:]), "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Tokenise new words in one go. None marks what may join white space on its other side."""
        edge = lambda w: not w or w[-1].isspace() or w[w[0] == "\n"].isspace()
        self.known.update(dict.fromkeys(w for w in words if edge(w)))
        plain = [w for w in words if w not in self.known]
        text = [w if w[0] == "\n" else " " + w for w in plain]
        ids = np.array(self.encoding.encode_ordinary("".join(text)), "<u4")
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) for w in text])) + 1
        data, at = ids.tobytes(), 0
        for word, end in zip(plain, (4 * ends).tolist(), strict=True):
            self.known[word], at = data[at:end], end

    def parts(self, text: str) -> Iterator[str]:
        """Parts of a long text that can be tokenised alone: each but the first starts with a single space."""
        at = 0
        # A special token's name may hold spaces, so a text with one stays whole.
        while len(text) - at > CHARACTERS_AT_ONCE and not (at == 0 and self.special_names.search(text)):
            space = self.single_space.search(text, at + CHARACTERS_AT_ONCE)
            if not space:
                break
            yield text[at : space.start()]
            at = space.start()
        yield text[at:]

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[list[bytes]] = [[] for _ in texts]
        owners: list[int] = []
        group: list[str] = []
        size = 0

        def flush() -> None:
            for k, ids in zip(owners, self.encode_parts(group), strict=True):
                out[k].append(ids)

        for k, text in enumerate(texts):
            for part in self.parts(text):
                owners.append(k)
                group.append(part)
                size += len(part)
                if size >= CHARACTERS_AT_ONCE:
                    flush()
                    owners, group, size = [], [], 0
        flush()
        return [b"".join(ids) for ids in out]

    def encode_parts(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " \n").split(" ") for t in texts]
        used = set().union(*split)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.learn(used.difference(self.known))
        out = []
        for text, words in zip(texts, split, strict=True):
            ids = [self.whole(words[0]), *map(self.known.__getitem__, words[1:])]
            joined = None in ids or words[0][-1:].isspace() or self.special_names.search(text)
            out.append(self.whole(text) if joined else b"".join(ids))
        return out


def cut_pieces(documents: DataFrame, vocabulary: str, length: int, separator: int = 0) -> DataFrame:
    """Pieces of at most ``length`` tokens of every document with ``separator`` after it; see :data:`PIECE_SCHEMA`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = Tokenizer(vocabulary), np.array([separator], "<u4").tobytes()
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            out: list[tuple] = []
            encoded = tokenizer.encode([t or "" for t in batch.column(1).to_pylist()])
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                ids += end
                total = len(ids) // 4
                out += [(doc_id, at, min(length, total - at), zlib.crc32(ids[4 * at : 4 * (at + length)]), total)
                        for at in range(0, total, length)]
            columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select("doc_id", "text").mapInArrow(rows, PIECE_SCHEMA)


def combinations_filling(length: int) -> np.ndarray:
    """All ascending combinations of two or three lengths that add up to ``length``; a pair has 0 first."""
    found = []
    for a in range(length // 3 + 1):
        b = np.arange(max(a, 1), (length - a) // 2 + 1)
        found.append(np.stack([np.full(len(b), a), b, length - a - b], 1))
    return np.concatenate(found)


def repeat_counts(histogram: np.ndarray, combinations: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats whose lengths come closest to the histogram.

    Solved by multiplicative updates, which keep every count non-negative.
    """
    size, target = len(histogram), histogram.astype(float)
    target[0] = 0
    use = (target[combinations] > 0).astype(float)
    use[:, 0][combinations[:, 0] == 0] = 1
    counts = use.prod(axis=1) * np.maximum(target[combinations[:, 1]], 1) / size
    pull = target[combinations].sum(axis=1)
    for _ in range(NNLS_ROUNDS):
        made = sum(np.bincount(combinations[:, k], counts, size) for k in range(3))
        made[0] = 0
        counts *= pull / np.maximum(made[combinations].sum(axis=1), 1e-9)
    return counts


@dataclass
class Plan:
    """Where pieces go: rank ``first`` and on of a length are in sequences ``sequence`` and on, at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Place every piece of a histogram ``histogram[n]`` of lengths up to ``len(histogram) - 1``."""
    length = len(histogram) - 1
    left, used, rows, sequences = histogram.astype(np.int64).copy(), np.zeros(length + 1, np.int64), [], 0

    def place(lengths: list[int], repeats: int) -> None:
        nonlocal sequences
        offset = 0
        for n in lengths:
            rows.append((n, used[n], sequences, offset))
            used[n] += repeats
            left[n] -= repeats
            offset += n
        sequences += repeats

    if left[length]:
        place([length], int(left[length]))
    if left[1:].any():
        combinations = combinations_filling(length)
        counts = np.floor(repeat_counts(left, combinations) + 1e-6).astype(np.int64)
        for k in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]:
            lengths = [int(n) for n in combinations[k] if n]
            repeats = min(int(counts[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
            if repeats > 0:
                place(lengths, repeats)
    while left[1:].any():
        lengths, room, free = [], length, left.copy()
        while room > 0 and free[1 : room + 1].any():
            n = int(np.flatnonzero(free[: room + 1])[-1])
            lengths.append(n)
            free[n] -= 1
            room -= n
        place(lengths, min(int(left[n]) // lengths.count(n) for n in lengths))
    return Plan(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack(documents: DataFrame, vocabulary: str, length: int = 1024) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    ``vocabulary`` is the path of a byte-level BPE tokenizer's JSON file, readable
    on every executor. Null texts count as empty and have one piece, the separator.
    Pieces of a sequence follow each other from offset 0 without gaps. Other
    columns are ignored; an empty table gives no rows.
    """
    work = Workspace(documents.sparkSession, "packing")
    pieces = work.save(cut_pieces(documents, vocabulary, length))
    histogram = np.zeros(length + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        histogram[r["length"]] = r["count"]
    plan = documents.sparkSession.sparkContext.broadcast(plan_sequences(histogram))

    # Ranks among pieces of one length: within hashed parts of it, then shifted by the sizes of the parts before.
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = dealt.groupBy("length", "part").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).drop("count")
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start")) - 1)
    ranked = ranked.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = plan.value
        starts = p.length << 44 | p.first
        for f in frames:
            at = np.searchsorted(starts, f["length"].to_numpy() << 44 | f["rank"].to_numpy(), "right") - 1
            f["sequence_id"] = p.sequence[at] + f["rank"].to_numpy() - p.first[at]
            f["offset"] = p.offset[at]
            yield f.drop(columns="rank")

    columns = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    return ranked.select(*columns, "rank").mapInPandas(rows, PIECE_SCHEMA + ", sequence_id bigint, offset bigint")
