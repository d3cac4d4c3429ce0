"""Groups of documents whose sets of word shingles have a high Jaccard similarity, found exactly.

The join is size-aware. Small sets are *light*: each enumerates the subsets
that a similar partner must share, so equal subsets are links without any
further check. Large sets are *heavy*: each enters the inverted lists of its
rarest shingles, and documents that meet in a list are compared. The size at
which sets turn heavy is the one of least estimated cost over the histogram of
set sizes.

Equal sets are one class from the start, so copies never multiply. In an
inverted list each set is first compared with a pivot only, the member that
shares most with others, and in a long list with a few more; what the pivots
connect is one component. Only members of different components are then
compared with each other, by the number of bits in which their bitmaps differ
(a lower bound of the sets' difference), in blocks of bounded size. Every pair that can still link is checked on the sets
themselves, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.groups import whole_groups
from tessera.llm.store import Workspace, keep_ids
from tessera.llm.words import distinct_by_text, mix, shingles_of, text_chunks, words_of

BITS = 2048
FOLDS = 4
SKETCH_BITS = 20
SKETCH_BLOCK = 1 << 14
LARGEST_LIGHT = 24
# Estimated cost of one entry of an inverted list, with the comparisons it causes, in enumerated subsets.
LIST_ENTRY_COST = 6
BLOCK_ROWS = 4096
# Inverted lists of more sets than this are compared with so many further pivots.
LONG_LIST = 32
MORE_PIVOTS = 12
# Tasks whose counts are added in one group before the groups are added.
TASKS_SUMMED = 256


def needed_overlap(a: int, b: int, percent: int) -> int:
    """Smallest intersection with which sets of ``a`` and ``b`` elements reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(n: int, percent: int, most: int) -> range:
    """Sizes up to ``most`` that a set similar to one of ``n`` elements can have."""
    return range(-(-percent * n // 100), min(most, 100 * n // percent) + 1)


def subset_count(n: int, percent: int, most: int) -> int:
    """Subsets that a light set of ``n`` elements enumerates, over all partner sizes."""
    total = 0
    for m in partner_sizes(n, percent, most):
        left_out = n - needed_overlap(n, m, percent)
        if m - needed_overlap(n, m, percent) >= 0 and left_out >= 0:
            ways = 1
            for k in range(left_out):
                ways = ways * (n - k) // (k + 1)
            total += ways
    return total


def choose_boundary(sizes: np.ndarray, percent: int) -> int:
    """Largest size handled by subsets, from ``sizes[n]``, the number of sets with ``n`` elements."""
    best, least = 0, None
    for most in range(min(LARGEST_LIGHT, len(sizes) - 1) + 1):
        light = sum(int(sizes[n]) * subset_count(n, percent, most) for n in range(1, most + 1))
        heavy = sum(int(sizes[n]) * (n - -(-percent * n // 100) + 1) * LIST_ENTRY_COST
                    for n in range(-(-percent * (most + 1) // 100), len(sizes)))
        if least is None or light + heavy < least:
            best, least = most, light + heavy
    return best


def _add_blocks(partial: DataFrame, *keys: str) -> DataFrame:
    """Add counts block by block, one running sum per block in each task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                values = np.frombuffer(counts.as_buffer(), np.int64)
                sums[block] = sums[block] + values if block in sums else values
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([part] * len(sums), pa.int32()),
             pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["block", "part", "counts"])

    return partial.repartition(*keys).mapInArrow(add, partial.schema)


def corpus_statistics(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of shingles by hash bucket, and the number of texts by shingle count up to a bound.

    Both cover every document and have a fixed size, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = np.zeros(1 << SKETCH_BITS, np.int64)
        sizes = np.zeros(SKETCH_BLOCK, np.int64)
        waiting: list[np.ndarray] = []

        def add_waiting() -> None:
            buckets[:] += np.bincount(np.concatenate([np.zeros(0, np.int64), *waiting]), minlength=len(buckets))
            waiting.clear()

        for batch in batches:
            for _, _, texts in text_chunks(batch.column(0)):
                hashes, text = shingles_of(words_of(texts), width, short=True)
                waiting.append((hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64))
                if sum(map(len, waiting)) > len(buckets):
                    add_waiting()
                sizes[: LARGEST_LIGHT * 2] += np.bincount(np.bincount(text, minlength=len(texts)), minlength=LARGEST_LIGHT * 2)[: LARGEST_LIGHT * 2]
        add_waiting()
        blocks = [*buckets.reshape(-1, SKETCH_BLOCK), sizes]
        part = TaskContext.get().partitionId() // TASKS_SUMMED
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(blocks)), pa.int32()), pa.array([part] * len(blocks), pa.int32()),
             pa.array([x.tobytes() for x in blocks], pa.binary())], ["block", "part", "counts"])

    schema = "block int, part int, counts binary"
    partial = documents.select("text").mapInArrow(count, schema)
    summed = _add_blocks(_add_blocks(partial, "block", "part"), "block")
    rows = {r["block"]: np.frombuffer(r["counts"], np.int64) for r in summed.collect()}
    last = (1 << SKETCH_BITS) // SKETCH_BLOCK
    none = np.zeros(SKETCH_BLOCK, np.int64)
    return np.concatenate([rows.get(k, none) for k in range(last)]), rows.get(last, none)[: LARGEST_LIGHT * 2]


SET_SCHEMA = ("doc_id bigint, n_shingles bigint, set_id bigint, prefix array<bigint>, bits binary, "
              "anchors array<bigint>, others array<bigint>")


def _subsets(elements: np.ndarray, percent: int, most: int) -> tuple[list[int], list[int]]:
    """Hashes of the subsets a light set shares with similar sets: as the smaller (or equal) side, and as the larger."""
    n, anchors, others = len(elements), [], []
    values = [int(x) for x in mix(elements)]
    total = sum(values)
    for m in partner_sizes(n, percent, most):
        low, high = min(n, m), max(n, m)
        size = needed_overlap(n, m, percent)
        if size > low:
            continue
        keys = [total - sum(out) + (low << 40) + (high << 50) + 1 for out in combinations(values, n - size)]
        hashed = mix(np.array([k & 0xFFFFFFFFFFFFFFFF for k in keys], np.uint64)).view(np.int64).tolist()
        (anchors if n == low else others).extend(hashed)
    return anchors, others


def shingle_sets(documents: DataFrame, width: int, percent: int, rarity: np.ndarray, light: int) -> DataFrame:
    """One row per document with what the join needs of its set; see :data:`SET_SCHEMA`."""
    ranks = documents.sparkSession.sparkContext.broadcast(
        np.minimum(127, 4 * np.log2(rarity + 1)).astype(np.uint64) << np.uint64(56))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = ranks.value
        for batch in batches:
            for first, last, texts in text_chunks(batch.column(1)):
                sets, at = distinct_by_text(*shingles_of(words_of(texts), width, short=True), len(texts))
                sizes = np.diff(at)
                tokens = (rank[sets >> np.uint64(64 - SKETCH_BITS)] | (sets & np.uint64((1 << 56) - 1))).view(np.int64)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets))])
                set_ids = mix(sums[at[1:]] - sums[at[:-1]] + sizes.astype(np.uint64)).view(np.int64)
                bits = np.zeros((len(texts), BITS), bool)
                bits[np.repeat(np.arange(len(texts)), sizes), (sets & np.uint64(BITS - 1)).astype(np.int64)] = True
                packed = np.packbits(bits, axis=1)
                prefixes, anchors, others = [], [], []
                for i, n in enumerate(sizes.tolist()):
                    own = tokens[at[i] : at[i + 1]]
                    heavy = 100 * n >= percent * (light + 1)
                    prefixes.append(np.sort(own)[: n - -(-percent * n // 100) + 1] if n and heavy else own[:0])
                    a, b = _subsets(sets[at[i] : at[i + 1]], percent, light) if 0 < n <= light else ([], [])
                    anchors.append(a)
                    others.append(b)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).cast(pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(set_ids, pa.int64(), mask=sizes == 0), pa.array(prefixes, pa.list_(pa.int64())),
                     pa.array([x.tobytes() for x in packed], pa.binary()),
                     pa.array(anchors, pa.list_(pa.int64())), pa.array(others, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_id", "prefix", "bits", "anchors", "others"])

    return documents.select("doc_id", "text").mapInArrow(rows, SET_SCHEMA)


def _light_edges(classes: DataFrame) -> DataFrame:
    """Links among light sets: equal subsets point at the smallest document of the smaller size."""
    keys = classes.select("doc_id", F.explode("anchors").alias("key"), F.lit(True).alias("anchor")).unionByName(
        classes.select("doc_id", F.explode("others").alias("key"), F.lit(False).alias("anchor")))
    centre = keys.where("anchor").groupBy("key").agg(F.min("doc_id").alias("v"))
    return keys.join(centre, "key").select(F.col("doc_id").alias("u"), "v").where("u <> v").distinct()


def _fitting_prefixes(work: Workspace, classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose first tokens leave room for the similarity.

    A token of one set that sorts before the last of the other's first tokens
    and is not among them is missing from the other set altogether, and similar
    sets have few such tokens.
    """
    ids = work.save(pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct())
    firsts = keep_ids(classes.select("doc_id", "n_shingles", "prefix"), ids, "doc_id")
    side = lambda c: firsts.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("prefix").alias(f"prefix_{c}"))
    overlap = F.ceil(percent * (F.col("n_u") + F.col("n_v")) / (100 + percent))

    def fits(a: str, b: str):
        last = F.try_element_at(f"prefix_{b}", F.lit(-1))
        missing = F.filter(F.array_except(f"prefix_{a}", f"prefix_{b}"), lambda token: token < last)
        return F.size(missing) <= F.col(f"n_{a}") - overlap

    return pairs.join(side("u"), "u").join(side("v"), "v").where(fits("u", "v") & fits("v", "u")).select("u", "v")


def _verified(work: Workspace, documents: DataFrame, classes: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``u``, ``v``) whose sets reach the similarity, counted on the sets themselves."""
    pairs = work.save(_fitting_prefixes(work, classes, pairs, percent))
    ids = work.save(pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct())

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in text_chunks(batch.column(1)):
                values, at = distinct_by_text(*shingles_of(words_of(texts), width, short=True), len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values.view(np.int64)))], ["doc_id", "shingles"])

    found = work.save(keep_ids(documents.select("doc_id", "text"), ids, "doc_id").mapInArrow(sets, "doc_id bigint, shingles array<bigint>"))
    both = (pairs.join(found.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a")), "u")
            .join(found.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b")), "v"))
    shared = F.size(F.array_intersect("a", "b"))
    return both.where(100 * shared >= percent * (F.size("a") + F.size("b") - shared)).select("u", "v")


def _differing(bits_a: np.ndarray, bits_b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits_a ^ bits_b).sum(axis=-1, dtype=np.int64)


def _can_link(differing: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sizes and bitmaps leave room for the similarity: two sets differ in at least as many elements as bits."""
    overlap = (n_a + n_b - differing) // 2
    return (100 * np.minimum(overlap, np.minimum(n_a, n_b)) >= percent * (n_a + n_b - np.minimum(overlap, np.minimum(n_a, n_b))))


def _words(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(len(column), BITS // 64)


def _pivot_pairs(members: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """Each listed set with the pivots of each of its lists, where the two can link.

    A long list has further pivots, chosen by hash and so mostly alike in lists
    of the same sets: near copies that do not resemble one pivot resemble another.
    """
    further = [F.min_by("doc_id", F.xxhash64("doc_id", F.lit(k))) for k in range(MORE_PIVOTS)]
    pivots = lists.join(members.select("doc_id", "shared"), "doc_id").groupBy("token").agg(
        F.max(F.struct("shared", (-F.col("doc_id")).alias("last"))).alias("p"), F.count("*").alias("m"), F.array(*further).alias("more"))
    first = F.array(-F.col("p.last"))
    pivots = pivots.select("token", F.explode(F.when(F.col("m") > LONG_LIST, F.array_union(first, "more")).otherwise(first)).alias("v"))
    pairs = lists.join(pivots, "token").select(F.greatest("doc_id", "v").alias("u"), F.least("doc_id", "v").alias("v")).where("u <> v").distinct()
    side = lambda c: members.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}"))

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                ok = _can_link(_differing(_words(f["bits_u"]), _words(f["bits_v"])), f["n_u"].to_numpy(), f["n_v"].to_numpy(), percent)
                yield f.loc[ok, ["u", "v"]]

    return pairs.join(side("u"), "u").join(side("v"), "v").mapInPandas(keep, "u bigint, v bigint")


def _remaining_pairs(members: DataFrame, lists: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs that meet in a list, lie in different components and can still link."""
    listed = lists.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    mixed = listed.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).where("low < high").select("token", "blocks")
    rows = listed.join(mixed, "token").join(members.select("doc_id", "n_shingles", "bits"), "doc_id")
    # A long list is cut into blocks, and each pair of blocks is one group; a row goes to every pair its block is in.
    rows = rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))

    def compare(f: pd.DataFrame, ends: np.ndarray) -> np.ndarray:
        """Each row with the rows after it in its group, for all groups at once: first the next rows, then those after them."""
        own, ids, n, part, first = (f[c].to_numpy() for c in ("own", "doc_id", "n_shingles", "component", "indexed"))
        bits, across = _words(f["bits"]), (f["i"] != f["j"]).to_numpy()
        # Folded bitmaps are the bitmaps of fewer bits: a quicker first test.
        folded = np.bitwise_or.reduce(bits.reshape(len(f), FOLDS, -1), axis=1)
        a, step, found = np.flatnonzero(np.arange(len(f)) + 1 < ends), 1, [np.zeros((0, 2), np.int64)]
        while len(a):
            b = a + step
            n_a, n_b = n[a], n[b]
            fits = (part[a] != part[b]) & (100 * np.minimum(n_a, n_b) >= percent * np.maximum(n_a, n_b))
            fits &= first[a] & (n_a <= n_b) | first[b] & (n_b <= n_a)
            fits &= ~across[a] | (own[a] != own[b])
            if fits.any():
                u, v = a[fits], b[fits]
                near = _can_link(_differing(folded[u], folded[v]), n[u], n[v], percent)
                u, v = u[near], v[near]
                near = _can_link(_differing(bits[u], bits[v]), n[u], n[v], percent)
                found.append(np.sort(np.stack([ids[u[near]], ids[v[near]]], 1), 1))
            step += 1
            a = a[a + step < ends[a]]
        return np.unique(np.concatenate(found), axis=0)

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f, ends in whole_groups(frames, key):
            yield pd.DataFrame(compare(f, ends), columns=["u", "v"])

    key = ["token", "i", "j"]
    return rows.repartition(*key).sortWithinPartitions(*key).mapInPandas(pairs, "u bigint, v bigint").distinct()


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents link when the Jaccard similarity of their distinct shingles of
    ``width`` words (A-Z lower-cased) is at least ``percent`` percent;
    ``component_id`` is the smallest document id reachable over links, the
    document itself included. A text of fewer words has its whole word sequence
    as its one shingle. Null, empty and blank texts have no shingles and link
    with nothing. Other columns are ignored; an empty table gives no rows;
    ``doc_id`` must be unique and not null.
    """
    work = Workspace(documents.sparkSession, "set_join")
    rarity, sizes = corpus_statistics(documents, width)
    light = choose_boundary(sizes, percent)
    sets = work.save(shingle_sets(documents, width, percent, rarity, light))
    classes = work.save(
        sets.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "n_shingles", "prefix", "bits", "anchors", "others")).alias("s")).select("set_id", "s.*"))

    # A similar set that is no smaller shares one of the first of these tokens, so they suffice for the smaller side.
    indexed = F.col("at") <= F.col("n_shingles") - F.ceil(2 * percent * F.col("n_shingles") / (100 + percent))
    entries = classes.select("doc_id", "n_shingles", F.posexplode("prefix").alias("at", "token")).select(
        "doc_id", "token", indexed.alias("indexed")).repartition("token")
    # Both sides of this join read all columns of the entries, so that Spark deals them out only once.
    shared = entries.groupBy("token").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.max("indexed").alias("any")).where("low < high and any").select("token")
    lists = work.save(entries.join(shared.hint("merge"), "token"))
    counts = lists.groupBy("doc_id").agg(F.count("*").alias("listed"))
    members = work.save(classes.join(counts, "doc_id").select(
        "doc_id", "n_shingles", "bits", (F.col("listed") / F.size("prefix")).alias("shared")))

    first = work.save(_pivot_pairs(members, lists, percent))
    edges = work.save(_verified(work, documents, classes, first, width, percent).unionByName(_light_edges(classes)))
    labels = work.save(connected_components(work, edges))
    rest = work.save(_remaining_pairs(members, lists, labels, percent))
    more = work.save(_verified(work, documents, classes, rest, width, percent))
    labels = connected_components(work, edges.unionByName(more))

    of_set = classes.select("set_id", "doc_id").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
