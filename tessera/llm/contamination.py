"""Benchmark items found inside documents.

An item counts as leaked into a document that contains at least four fifths of
its distinct shingles of five words; an item of fewer words is a single shingle
of its own width. Items are divided by size. Each of these partitions is indexed
by the smallest hashes of its items' shingles: a document that holds enough of
an item must hold one of them. Their number grows with the item, and hashes of a
document above the largest one indexed in a partition need no lookup there.
Candidates are then checked on all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.expressions import let
from tessera.llm.store import BROADCAST_IDS, Workspace, keep_ids

WIDTH = 5
PERCENT = 80


def words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column, width: int = WIDTH) -> Column:
    """Hashes of the runs of ``width`` words; fewer words have none."""
    return F.when(F.size(words) < width, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width)))))


def _sized(items: DataFrame) -> DataFrame:
    """``item_id, item, size_class``: sorted shingles of each item with a word, and its partition.

    Partitions 1 to 4 hold the items of so many words, the others those of
    WIDTH words and more by the power of two below their number of shingles.
    """
    item = let(words(F.col("text")), lambda w: F.array_distinct(F.flatten(F.array(shingles(w), *(
        F.when(F.size(w) == k, shingles(w, k)).otherwise(F.array().cast("array<bigint>")) for k in range(1, WIDTH))))))
    sized = items.select("item_id", F.sort_array(item).alias("item"), F.size(words(F.col("text"))).alias("n_words")).where("size(item) > 0")
    return sized.select("item_id", "item", F.when(F.col("n_words") < WIDTH, F.col("n_words")).otherwise(
        WIDTH + F.floor(F.log2(F.size("item")))).cast("int").alias("size_class"))


def find_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_shared`` of each item (``item_id, text``) found in a document.

    Null texts and texts without words neither hold nor are leaks. Items of one
    to four words are found wherever these words follow each other. Repeated
    items are reported one by one. Other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "contamination")
    n = F.size("item")
    items = work.save(_sized(items).withColumn("least", F.slice("item", 1, n - F.ceil(n * PERCENT / 100).cast("int") + 1)))
    index = work.save(items.select("item_id", "size_class", F.explode("least").alias("hash")))
    bounds = {r[0]: r[1] for r in index.groupBy("size_class").agg(F.max("hash")).collect()}
    widths = sorted({min(c, WIDTH) for c in bounds} | {WIDTH})

    def probed(hashes: Column, size_class: int) -> Column:
        """The hashes that may be indexed in a partition."""
        return F.transform(F.filter(hashes, lambda h: h <= bounds[size_class]),
                           lambda h: F.struct(F.lit(size_class).alias("size_class"), h.alias("hash")))

    def probes_of(w: Column, width: int) -> Column:
        none = F.array().cast("array<struct<size_class: int, hash: bigint>>")
        return let(shingles(w, width), lambda s: F.concat(none, *(probed(s, c) for c in sorted(bounds) if min(c, WIDTH) == width)))

    probes = documents.select("doc_id", F.explode(let(words(F.col("text")), lambda w: F.concat(*(probes_of(w, k) for k in widths)))).alias("p"))
    pairs = work.save(probes.select("doc_id", "p.*").join(index, ["size_class", "hash"]).select("doc_id", "item_id").distinct())
    ids = work.save(pairs.select("doc_id").distinct())
    held = keep_ids(documents.select("doc_id", "text"), ids, "doc_id").select(
        "doc_id", let(words(F.col("text")), lambda w: F.array_distinct(F.concat(*(shingles(w, k) for k in widths)))).alias("held"))
    shared = F.size(F.array_intersect("held", "item"))
    return held.join(pairs, "doc_id").join(items.select("item_id", "item"), "item_id").select(
        "doc_id", "item_id", F.size("item").alias("n_shingles"), shared.alias("n_shared")).where(
        100 * F.col("n_shared") >= PERCENT * F.col("n_shingles"))


def remove_leaked(documents: DataFrame, items: DataFrame, least_words: int = WIDTH) -> DataFrame:
    """The documents, with all their columns, that hold no item of at least ``least_words`` words.

    Shorter items, such as a name or a year, stand in many texts that have nothing to do with the benchmark.
    """
    items = items.where(F.size(words(F.col("text"))) >= least_words)
    leaked = Workspace(documents.sparkSession, "leaked").save(find_leaks(documents, items).select("doc_id").distinct())
    return documents.join(F.broadcast(leaked) if leaked.count() <= BROADCAST_IDS else leaked, "doc_id", "left_anti")
