"""Hard negatives: rows of other labels that resemble an anchor nearly as much as one of its positives does.

Resemblance is the inner product. Rows are indexed in cover trees of a bounded
size. A further coordinate brings all vectors of a tree to one length, which
turns the inner product into an angle: a node with its covering radius then
bounds the inner products of everything below it. A search descends level by
level without the nodes whose bounds lie outside its window of scores or below
the best rows it has, opens the leaves with the highest bound first and
multiplies out their rows exactly.

Anchors are searched for in blocks of a fixed number, each against all trees.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import Workspace

TREE_ROWS = 8192
LEAF_ROWS = 32
WINDOWS_AT_ONCE = 16_384
SLICE = 1024
# The first round searches so many trees, each further one so many times as many as before, knowing the best scores so far.
GROWTH = 64
# Room for rounding, in radians and as a share of the largest possible score.
ANGLE_ROOM, SCORE_ROOM = 1e-6, 1e-7
FAR = 1 << 62

WINDOW = "anchor_id bigint, positive_id bigint, positive_score bigint"
FOUND = WINDOW + ", id bigint, score bigint"


@dataclass
class Level:
    """The first centres of a tree, each with its parent in the level above and the angle that covers its rows."""

    parents: np.ndarray
    radii: np.ndarray


@dataclass
class CoverTree:
    """Rows ordered by leaf, leaf ``k`` at ``edges[k]:edges[k + 1]``, its centre being row ``centres[k]``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    edges: np.ndarray
    levels: list[Level]
    length: float


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def grow(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """Index rows; of equal rows one is kept. Centres are chosen farthest first, so those of each level come first."""
    _, kept = np.unique(np.column_stack([ids.view(np.float64), labels, vectors]).view(f"V{8 * (vectors.shape[1] + 2)}"), return_index=True)
    ids, labels, vectors = ids[kept], labels[kept], vectors[kept]
    squares = (vectors**2).sum(axis=1)
    length = float(np.sqrt(squares.max()))
    lifted = np.column_stack([vectors, np.sqrt(squares.max() - squares)]) / (length or 1)
    owner, near = np.zeros(len(ids), np.int64), lifted @ lifted[0]
    centres, apart = [0], [np.pi]
    while len(centres) < len(ids) // LEAF_ROWS and near.min() < 1 - 1e-9:
        centres.append(int(near.argmin()))
        apart.append(float(_angles(near.min())))
        cosines = lifted @ lifted[centres[-1]]
        closer = cosines > near
        near[closer], owner[closer] = cosines[closer], len(centres) - 1
    angles = _angles(lifted @ lifted[centres].T)
    counts = [1]
    while counts[-1] < len(centres):
        counts.append(int(np.searchsorted(-np.array(apart), -apart[counts[-1]] / 2)))
    levels, at = [], owner
    for k in range(len(counts) - 1, -1, -1):
        radii = np.zeros(counts[k])
        np.maximum.at(radii, at, angles[np.arange(len(ids)), at])
        parents = angles[centres[: counts[k]], : counts[k - 1]].argmin(axis=1) if k else np.zeros(1, np.int64)
        levels.insert(0, Level(parents, radii + ANGLE_ROOM))
        at = parents[at]
    order = np.argsort(owner, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    edges = np.searchsorted(owner[order], np.arange(len(centres) + 1))
    small = np.int16 if np.abs(vectors).max(initial=0) < 1 << 15 else np.float64
    return CoverTree(ids[order], labels[order], vectors[order].astype(small), place[centres], edges, levels, length)


@dataclass
class Windows:
    """Searches: an anchor, the scores wanted, and whether rows of its own label or of others are."""

    keys: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool


@dataclass
class Best:
    """The best rows of each window so far, by falling score and then by id; places left free have the lowest score."""

    scores: np.ndarray
    ids: np.ndarray

    @staticmethod
    def none(n: int, most: int) -> Best:
        return Best(np.full((n, most), -np.inf), np.full((n, most), np.iinfo(np.int64).max))

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge new rows into the windows ``at``; rows known already and scores of minus infinity are left out."""
        ids = np.broadcast_to(ids, scores.shape)
        known = ((ids[:, :, None] == self.ids[at][:, None]) & (scores[:, :, None] == self.scores[at][:, None])).any(axis=2)
        scores = np.concatenate([self.scores[at], np.where(known, -np.inf, scores)], axis=1)
        ids = np.where(np.isneginf(scores), np.iinfo(np.int64).max, np.concatenate([self.ids[at], ids], axis=1))
        order = np.lexsort((ids, -scores), axis=1)[:, : self.ids.shape[1]]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _fitted(vectors: np.ndarray, width: int) -> np.ndarray:
    """Vectors of ``width`` components: what the others do not have adds nothing to a score."""
    return np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))[:, :width]


def search(tree: CoverTree, windows: Windows, best: Best, floors: np.ndarray) -> None:
    """Bring ``best`` up to date with the rows of a tree; scores below ``floors`` are of no use."""
    rows = tree.vectors.astype(np.float64)
    for first in range(0, len(windows.keys), SLICE):
        part = slice(first, first + SLICE)
        vectors = _fitted(windows.vectors[part], rows.shape[1])
        reach = np.sqrt((vectors**2).sum(axis=1)) * tree.length
        room = reach * SCORE_ROOM
        angles = _angles(vectors @ rows[tree.centres].T / np.where(reach > 0, reach, 1)[:, None])
        low, high = np.maximum(windows.low[part], floors[part]), windows.high[part]
        floor = lambda: np.maximum(low, best.scores[part, -1])
        open_, top = np.ones((len(vectors), 1), bool), None
        for level in tree.levels:
            near = angles[:, : len(level.radii)]
            top = reach[:, None] * np.cos(np.maximum(near - level.radii, 0)) + room[:, None]
            bottom = reach[:, None] * np.cos(np.minimum(near + level.radii, np.pi)) - room[:, None]
            open_ = open_[:, level.parents] & (top >= floor()[:, None]) & (bottom <= high[:, None])
        for leaf in np.argsort(-np.where(open_, top, -np.inf).max(axis=0), kind="stable"):
            at = np.flatnonzero(open_[:, leaf])
            at = at[top[at, leaf] >= floor()[at]]
            if not len(at):
                continue
            inside = slice(tree.edges[leaf], tree.edges[leaf + 1])
            scores, ids = vectors[at] @ rows[inside].T, tree.ids[inside]
            fits = (tree.labels[inside] == windows.labels[part][at, None]) == windows.same
            fits &= (scores >= floor()[at, None]) & (scores <= high[at, None]) & (ids != windows.keys[part][at, :1])
            some = fits.any(axis=1)
            if some.any():
                best.add(first + at[some], np.where(fits, scores, -np.inf)[some], ids)


def _matrix(column: pa.Array | pa.ChunkedArray, scale: float) -> np.ndarray:
    """Vectors as whole numbers, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes, values = column.value_lengths().to_numpy(), column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), max(1, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * values)
    return out


def plant(work: Workspace, rows: DataFrame, scale: float) -> DataFrame:
    """``tree, turn``: cover trees of all ``vec_id, label, embedding``, in a random order between 0 and 1."""

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def tree() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            grown = grow(*(table.column(c).to_numpy().astype(np.int64) for c in (0, 1)), _matrix(table.column(2), scale))
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(grown)], pa.binary())], ["tree"])

        for batch in batches:
            for piece in (batch.slice(at, TREE_ROWS // 8) for at in range(0, len(batch), TREE_ROWS // 8)):
                held.append(piece)
                if sum(map(len, held)) >= TREE_ROWS:
                    yield tree()
        if held:
            yield tree()

    parts = max(1, round(rows.count() / TREE_ROWS))
    return work.save(rows.repartition(parts).mapInArrow(trees, "tree binary")
                     .withColumn("turn", F.pmod(F.xxhash64("tree"), F.lit(1 << 30)) / (1 << 30)))


def _ranked(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` rows of each window over all trees, numbered from 1."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def best_in_windows(work: Workspace, trees: DataFrame, windows: DataFrame, same: bool, most: int, scale: float) -> DataFrame:
    """:data:`FOUND` and ``rank`` of the best rows of each window (:data:`WINDOW`, ``label, embedding, low, high``)."""
    spark = work.spark
    n_trees, blocks = trees.count(), max(1, -(-windows.count() // WINDOWS_AT_ONCE))
    cuts = [1.0]
    while cuts[0] * n_trees > GROWTH:
        cuts.insert(0, cuts[0] / GROWTH)
    results = []
    for block in range(blocks):
        table = windows.where(F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(blocks)) == block).toArrow()
        if not len(table):
            continue
        keys, labels, low, high = (np.column_stack([table.column(c).to_numpy().astype(np.int64) for c in names]) for names in (
            ["anchor_id", "positive_id", "positive_score"], ["label"], ["low"], ["high"]))
        shared = spark.sparkContext.broadcast(Windows(keys, _matrix(table.column("embedding"), scale), labels[:, 0], low[:, 0], high[:, 0], same))
        floors, found = np.full(len(keys), -np.inf), []
        for begin, end in zip([0.0, *cuts], cuts, strict=False):
            known = spark.sparkContext.broadcast(floors)

            def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                best = Best.none(len(shared.value.keys), most)
                for batch in batches:
                    for tree in batch.column(0):
                        search(pickle.loads(tree.as_py()), shared.value, best, known.value)
                at, _ = used = np.nonzero(~np.isneginf(best.scores))
                columns = [*shared.value.keys[at].T, best.ids[used], best.scores[used].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in FOUND.split(", ")])

            now = trees.where((F.col("turn") >= begin) & (F.col("turn") < end)).select("tree").coalesce(spark.sparkContext.defaultParallelism)
            found.append(work.save(_ranked(now.mapInArrow(rows, FOUND), most)))
            if end < 1:
                last = {(r[0], r[1]): r[2] for r in found[-1].where(F.col("rank") == most).select("anchor_id", "positive_id", "score").toLocalIterator()}
                floors = np.maximum(floors, [last.get(tuple(k), -np.inf) for k in keys[:, :2].tolist()])
        results += found
    none = spark.createDataFrame([], FOUND + ", rank int")
    for result in results:
        none = none.unionByName(result)
    return _ranked(none.drop("rank"), most)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: float = 256) -> DataFrame:
    """Hard negatives of every anchor among all ``rows`` (``vec_id, label, embedding``).

    Components count as ``floor(scale * x)``, so scores are whole numbers, exact
    up to 2**53. An anchor's positives are its best ``positives`` other rows of
    the same label; for each, the best ``negatives`` rows of other labels are
    returned that score ``low`` to ``high`` percent of it. Equal scores are
    ordered by id. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows with a null label or vector, or a component that is null or not finite,
    take no part. Rows equal in id and score count once, and of anchors with one
    id the smallest by label and vector; shorter vectors count as filled up with
    zeros. Other columns are ignored; an empty table gives no rows.
    """
    work = Workspace(rows.sparkSession, "hard_negatives")
    finite = F.forall("embedding", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding").where(
        finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    trees = plant(work, rows, scale)
    anchors = work.save(rows.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id")).agg(
        F.min(F.struct("label", "embedding")).alias("a")).select("anchor_id", "a.*"))
    whole = anchors.select("*", *[F.lit(v).cast("long").alias(c) for c, v in (("positive_id", 0), ("positive_score", 0), ("low", -FAR), ("high", FAR))])
    found = work.save(best_in_windows(work, trees, whole, True, positives, scale).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    share = F.col("positive_score")
    windows = work.save(found.where("positive_score >= 0").withColumn("low", F.ceil(share * low / 100)).withColumn(
        "high", F.floor(share * high / 100)).join(anchors, "anchor_id"))
    return best_in_windows(work, trees, windows, False, negatives, scale).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
