"""Hard negatives for contrastive training, from exact integer scores.

Anchors meet all candidates in tiles. The score matrix of a tile is computed
by Strassen's recursive multiplication on 64-bit integers. Per anchor, short
sorted lists keep the best rows seen so far; lists of different tiles merge by
keeping the best of their union.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkseg.sources.writers import stored

LEAF = 32  # rows or columns, from which on plain multiplication is faster
EXACT = 2**53  # integers up to here are exact as doubles
ANCHORS = 1024  # in a tile
CANDIDATES = 4096  # in a tile
GROUP = 16  # tiles of candidates that one task works through for the same anchors


def _plain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for integers, by way of doubles where these hold every partial sum exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for matrices of 64-bit integers, by Strassen's recursion.

    Odd sides are padded with a row or column of zeros. All additions are
    exact; sums beyond 64 bits wrap around, as in plain multiplication.
    """
    n, k, m = a.shape[0], a.shape[1], b.shape[1]
    if min(n, k, m) <= LEAF:
        return _plain(a, b)
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * l), np.int64)
    out[:i, :l] = p1 + p4 - p5 + p7
    out[:i, l:] = p3 + p5
    out[i:, :l] = p2 + p4
    out[i:, l:] = p1 - p2 + p3 + p6
    return out[:n, :m]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers, shorter ones filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _width(*tables: pa.Table) -> int:
    return max(int(pc.max(pc.list_value_length(t["vector"])).as_py() or 0) for t in tables)


class BestRows:
    """For each of ``n`` keys, the ``k`` rows with the highest score, ties to the smaller id."""

    def __init__(self, n: int, k: int) -> None:
        self.k = k
        self.keys, self.scores, self.ids = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(n, np.iinfo(np.int64).min)  # score of the k-th row, once there is one

    def merge(self, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        keys, scores, ids = np.r_[self.keys, keys], np.r_[self.scores, scores], np.r_[self.ids, ids]
        order = np.lexsort((ids, -scores, keys))
        keys = keys[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[starts, len(keys)])
        place = np.arange(len(keys)) - np.repeat(starts, sizes)
        kept = order[place < self.k]
        last = place == self.k - 1
        self.least[keys[last]] = scores[order[last]]
        self.keys, self.scores, self.ids = keys[place < self.k], scores[kept], ids[kept]


def _prepared(vectors: DataFrame, is_anchor: Column, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``(id, label, vector, anchor)`` of the rows that take part, components as integers."""
    found = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("raw"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null and raw is not null")
    finite = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return found.where(finite).select("id", "label", F.transform("raw", lambda x: F.floor(x * scale)).alias("vector"), "anchor")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components are rounded down to whole multiples of ``1 / scale``; a row's
    score is its integer inner product with the anchor. Higher scores come
    first, ties by smaller id. An anchor's positives are its first other rows
    of the same label. For each, its negatives are the first rows of other
    labels whose score lies between the two percentages of the positive's
    score in ``window``. Fewer are returned where there are not enough.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part. A vector shorter than another counts as if it
    ended in zeros. Rows that share the anchor's id are never its partners;
    other repeated rows count as often as they occur, and repeated anchors
    once. Other columns play no part. An empty table gives an empty one.

    Every anchor is compared with every row, in tiles: anchors and candidates
    are dealt into groups of bounded size, and each pair of groups is a task
    of its own, whatever the labels. Positives are found first, among rows of
    one label only, as the windows depend on their scores.
    """
    rows = stored(_prepared(vectors, is_anchor, scale, id_col, vector_col, label_col), "integer_vectors")
    anchors = rows.where("anchor").dropDuplicates(["id"]).select("id", "label", "vector")
    n_rows, n_anchors = rows.count(), anchors.count()
    across = max(1, ceil(n_anchors / ANCHORS))
    down = max(ceil(n_rows / (CANDIDATES * GROUP)), min(rows.sparkSession.sparkContext.defaultParallelism, ceil(n_rows / 512)), 1)

    def dealt(table: DataFrame, number: Column, own: str, groups: int, other: str, others: int) -> DataFrame:
        # new columns, so that a table can meet itself
        numbered = table.select(*(F.col(c).alias(c) for c in table.columns), F.pmod(number, F.lit(groups)).cast("int").alias(own))
        return numbered.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def dealt_anchors(table: DataFrame):
        return dealt(table, F.xxhash64("id"), "across", across, "down", down).groupBy("across", "down")

    # the place in the stored table deals rows evenly, also repeated ones
    candidates = dealt(rows.select("id", "label", "vector"), F.monotonically_increasing_id(), "down", down, "across", across)
    candidates = candidates.groupBy("across", "down")

    def tiles(table: pa.Table, width: int):
        for i in range(0, table.num_rows, CANDIDATES):
            tile = table.slice(i, CANDIDATES)
            yield tile["id"].to_numpy(), tile["label"].to_numpy(), _matrix(tile["vector"], width)

    def nearest_of_label(own: pa.Table, others: pa.Table) -> pa.Table:
        best = BestRows(own.num_rows, positives)
        if own.num_rows and others.num_rows:
            width = _width(own, others)
            ids, labels, a = own["id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"], width)
            for other_ids, other_labels, b in tiles(others, width):
                for label in np.intersect1d(labels, other_labels):
                    i, j = np.flatnonzero(labels == label), np.flatnonzero(other_labels == label)
                    scores = multiply(a[i], b[j].T)
                    x, y = np.nonzero((scores >= best.least[i][:, None]) & (ids[i][:, None] != other_ids[j]))
                    best.merge(i[x], scores[x, y], other_ids[j[y]])
            ids = ids[best.keys]
        else:
            ids = best.keys
        return pa.table({"anchor_id": ids, "positive_id": best.ids, "positive_score": best.scores})

    def first(table: DataFrame, k: int, by: list[str], score: str, row: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), row)
        return table.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    pairs = dealt_anchors(anchors).cogroup(candidates).applyInArrow(nearest_of_label, "anchor_id bigint, positive_id bigint, positive_score bigint")
    pairs = stored(first(pairs, positives, ["anchor_id"], "positive_score", "positive_id"), "positives")

    low, high = window

    def in_windows(own: pa.Table, others: pa.Table) -> pa.Table:
        keys = [(i, k) for i, wanted in enumerate(own["wanted"].to_pylist()) for k in range(len(wanted))]
        best = BestRows(len(keys), negatives)
        if keys and others.num_rows:
            width = _width(own, others)
            labels, a = own["label"].to_numpy(), _matrix(own["vector"], width)
            anchor = np.array([i for i, _ in keys])
            wanted = np.array([w for each in own["wanted"].to_pylist() for w in each], np.int64)
            for other_ids, other_labels, b in tiles(others, width):
                scores = multiply(a, b.T)
                differs = labels[:, None] != other_labels
                for k in range(positives):  # one positive of every anchor at a time
                    at = np.flatnonzero([place == k for _, place in keys])
                    own_scores, limit = scores[anchor[at]], wanted[at][:, None]
                    fits = differs[anchor[at]] & (own_scores >= best.least[at][:, None])
                    fits &= (low * limit <= 100 * own_scores) & (100 * own_scores <= high * limit)
                    x, y = np.nonzero(fits)
                    best.merge(at[x], own_scores[x, y], other_ids[y])
        ids = own["id"].to_pylist()
        return pa.table(
            {
                "anchor_id": pa.array([ids[keys[k][0]] for k in best.keys], pa.int64()),
                "place": pa.array([keys[k][1] + 1 for k in best.keys], pa.int32()),
                "negative_id": best.ids,
                "negative_score": best.scores,
            }
        )

    wanted = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "positive_score"))).alias("found"))
    wanted = wanted.select("id", F.col("found.positive_score").alias("wanted"))
    chosen = dealt_anchors(anchors.join(wanted, "id")).cogroup(candidates).applyInArrow(
        in_windows, "anchor_id bigint, place int, negative_id bigint, negative_score bigint"
    )
    chosen = first(chosen, negatives, ["anchor_id", "place"], "negative_score", "negative_id")
    named = pairs.withColumnRenamed("rank", "place").join(chosen, ["anchor_id", "place"])
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
