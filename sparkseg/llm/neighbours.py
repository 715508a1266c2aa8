"""Approximate nearest neighbours by multiprobe p-stable hashing.

Most queries find their neighbours in the buckets that suit the table's usual
likeness. Those that find only less alike ones stand apart from the rest, and
search once more, as widely as their own neighbours are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, erf, log, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkseg.sources.writers import stored

WIDTH = 1.0  # of a bin, in standard deviations of a projected unit vector
EDGE = 3  # bins beyond this many on either side are joined
BINS = 2 * EDGE
NORMAL = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))))


@dataclass(frozen=True)
class HashFamily:
    """``tables`` independent tables of ``projections`` Gaussian projections each."""

    directions: np.ndarray  # table x dimension (one more than the vectors have) x projection
    shifts: np.ndarray  # table x projection
    longest: float  # the largest norm of any vector
    likeness: float  # cosine at which neighbours are expected
    success: float  # share of such neighbours that the buckets visited in one table should hold

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector (rows) in each table (columns)."""
        scaled = vectors / self.longest
        # a further coordinate gives all vectors one length: the nearest then has the largest inner product
        rest = np.sqrt(np.maximum(0.0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
        full = np.concatenate([scaled, rest], axis=1)
        out = []
        for directions, shift in zip(self.directions, self.shifts):
            bins = np.clip(np.floor(full @ directions / WIDTH + shift), -EDGE, EDGE - 1).astype(np.int64) + EDGE
            out.append(bins @ BINS ** np.arange(bins.shape[1]))
        return np.stack(out, axis=1)

    def probes(self, query: np.ndarray, likeness: float) -> list[np.ndarray]:
        """Buckets to visit in each table, the likeliest to hold a neighbour first.

        A neighbour's projection is normally distributed around ``likeness``
        times the query's. That gives every bin a chance, and every bucket the
        product of its bins'. Buckets are taken by falling chance until they
        hold ``success`` of the neighbours together; sets of bins too unlikely
        to matter are left out as soon as they appear.
        """
        unit = np.r_[query / np.linalg.norm(query), 0.0]
        spread = sqrt(max(1e-6, 1 - likeness**2))
        out = []
        for directions, shift in zip(self.directions, self.shifts):
            chance, code = np.ones(1), np.zeros(1, np.int64)
            for k, centre in enumerate(unit @ directions * likeness):
                edges = (np.arange(-EDGE + 1, EDGE) - shift[k]) * WIDTH
                below = np.r_[0.0, NORMAL((edges - centre) / spread), 1.0]
                chance = (chance[:, None] * np.diff(below)[None, :]).ravel()
                code = (code[:, None] + np.arange(BINS)[None, :] * BINS**k).ravel()
                order = np.argsort(-chance, kind="stable")
                allowed = 1 - (1 - self.success) * (k + 1) / directions.shape[1]
                kept = order[: int(np.searchsorted(np.cumsum(chance[order]), allowed)) + 1]
                chance, code = chance[kept], code[kept]
            out.append(code)
        return out


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pa.Array):
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.stack(column.to_numpy()).astype(np.float64)


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` vectors with the largest inner product for each query, ties to the smaller id."""
    # products of a few hundred queries at a time keep the matrix small
    products = (row for i in range(0, len(queries), 256) for row in queries[i : i + 256] @ vectors.T)
    rows: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
    for query, query_id, row in zip(queries, query_ids, products):
        row = np.where(ids == query_id, -np.inf, row)
        least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
        near = np.flatnonzero((row >= least - 1e-9 * max(1.0, abs(least))) & (ids != query_id)) if least > -np.inf else np.flatnonzero(ids != query_id)
        # products of single rows are the same for equal vectors, wherever they stand in the matrix
        exact = (vectors[near] * query).sum(axis=1)
        top = near[order := np.lexsort((ids[near], -exact))[:k]]
        rows["query_id"].append(np.full(len(top), query_id))
        rows["vec_id"].append(ids[top])
        rows["score"].append(exact[order])
    return pd.DataFrame({name: np.concatenate(parts) for name, parts in rows.items()})


def _top(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _norm(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of vectors that are not null or zero and hold finite numbers only.

    Where lengths differ, vectors of the commonest length count (the shorter
    one if two are equally common). Of rows that share an id, one counts.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes["size"] if sizes else 0)).dropDuplicates(["id"])


def fit(vectors: DataFrame, k: int, tables: int = 2, success: float = 0.85, bucket_rows: int = 32_768, sampled: int = 64, seed: int = 7) -> HashFamily:
    """Choose hash functions for ``(id, vector)``.

    ``sampled`` vectors are compared with all others to learn how alike the
    ``k`` nearest usually are; the least alike tenth sets the likeness that the
    probing is made for. Buckets shrink as the table grows, to about
    ``bucket_rows`` vectors.
    """
    told = vectors.agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("size"), F.max(_norm("vector")).alias("longest")
    ).first()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sampled).collect()
    queries, names = np.array([r["vector"] for r in sample]), np.array([r["id"] for r in sample])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = best_of(queries, names, _matrix(batch.column("vector")), batch.column("id").to_numpy(), k)
                yield pa.RecordBatch.from_pandas(found[["query_id", "vec_id", "score"]], preserve_index=False)

    found = _top(vectors.mapInArrow(compared, "query_id bigint, vec_id bigint, score double"), k)
    last = {r["query_id"]: r["score"] for r in found.groupBy("query_id").agg(F.min("score").alias("score")).collect()}
    cosines = [last[n] / np.linalg.norm(q) / told["longest"] for n, q in zip(names, queries) if n in last]
    likeness = float(np.clip(np.quantile(cosines, 0.1), 0.0, 0.99)) if cosines else 0.0
    # a bin of this width holds about a third of all vectors
    projections = max(1, ceil(log(max(1.0, told["n"] / bucket_rows)) / log(3)))
    draw = np.random.default_rng(seed)
    return HashFamily(
        draw.standard_normal((tables, told["size"] + 1, projections)), draw.random((tables, projections)),
        told["longest"], likeness, success,
    )


def nearest(
    table: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = 2,
    success: float = 0.85,
    block_rows: int = 32_768,
) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product for each query row.

    Queries are the rows where ``is_query`` (over ``id_col``) holds, and every
    other row is a candidate. Each row lies in one bucket of each table; a
    query visits buckets in the order of :meth:`HashFamily.probes`, and the
    candidates of all tables are ranked together by exact inner products in
    double precision. A query whose last neighbour is less alike than the
    probing assumed visits the buckets for that likeness too; one that found
    fewer than ``k`` visits every bucket of a table. Large buckets, and many
    queries at one bucket, are cut into blocks that are compared apart, so no
    task holds more than ``block_rows`` of either.

    Returns ``(query_id, rank, vec_id, score)``, at most ``k`` rows per query,
    ranks from 1, ties to the smaller id. See :func:`usable_vectors` for the
    rows that take part.
    """
    spark = table.sparkSession
    vectors = stored(usable_vectors(table, id_col, vector_col).withColumn("id", F.col("id").cast("bigint")), "vectors")
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if vectors.isEmpty():
        return spark.createDataFrame([], empty)
    family = fit(vectors, k, tables, success)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                buckets = family.buckets(_matrix(batch.column("vector")))
                for t in range(buckets.shape[1]):
                    place = [pa.array(np.full(len(buckets), t, np.int32)), pa.array(buckets[:, t])]
                    yield pa.RecordBatch.from_arrays([*place, *batch.columns], ["hash_table", "bucket", "id", "vector"])

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, query in enumerate(_matrix(batch.column("vector")) if batch.num_rows else []):
                for t, buckets in enumerate(family.probes(query, batch.column("likeness")[i].as_py())):
                    row = batch.slice(i, 1).take(pa.array(np.zeros(len(buckets), np.int64)))
                    place = [pa.array(np.full(len(buckets), t, np.int32)), pa.array(buckets)]
                    yield pa.RecordBatch.from_arrays([*place, row.column("id"), row.column("vector")], ["hash_table", "bucket", "id", "vector"])

    schema = "hash_table int, bucket bigint, id bigint, vector array<double>"
    key = ["hash_table", "bucket"]
    rows = vectors.mapInArrow(hashed, schema)
    filled = stored(rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows")), "bucket_sizes")
    chosen = vectors.withColumnRenamed("id", id_col).where(is_query).withColumnRenamed(id_col, "id").select("id", "vector")

    def compared(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_of(_matrix(queries["vector"]), queries["id"].to_numpy(), _matrix(rows["vector"]), rows["id"].to_numpy(), k)

    def visited(queries: DataFrame) -> DataFrame:
        """The best ``(query_id, vec_id, score)`` of each bucket that the queries, with their buckets, visit."""
        blocks = [F.ceil(F.col(side) / block_rows).cast("int").alias(f"{side}_blocks") for side in ("rows", "queries")]
        sizes = filled.join(queries.groupBy(key).agg(F.count(F.lit(1)).alias("queries")), key).select(*key, *blocks)
        sizes = stored(sizes, "visited_buckets")

        def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
            """Each row in its own block, once for every block of the other side."""
            mine = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block")
            every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")
            return side.join(sizes, key).select(*key, mine, every, "id", "vector")

        cell = [*key, "rows_block", "queries_block"]
        pairs = dealt(queries, "queries", "rows").groupBy(cell).cogroup(dealt(rows, "rows", "queries").groupBy(cell))
        return pairs.applyInPandas(compared, "query_id bigint, vec_id bigint, score double")

    def best(pairs: DataFrame) -> DataFrame:
        return _top(pairs.dropDuplicates(["query_id", "vec_id"]), k)

    usual = chosen.withColumn("likeness", F.lit(family.likeness)).mapInArrow(probed, schema)
    found = stored(best(visited(usual)), "neighbours")
    last = found.groupBy(F.col("query_id").alias("id")).agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("score"))
    cosine = F.col("score") / _norm("vector") / family.longest
    alone = chosen.join(last, "id", "left").withColumn("likeness", F.greatest(cosine, F.lit(0.0)))
    alone = stored(alone.where((F.coalesce("found", F.lit(0)) < k) | (F.col("likeness") < family.likeness)), "isolated_queries")
    if alone.isEmpty():
        return found
    short = F.coalesce("found", F.lit(0)) < k
    wider = alone.where(~short).select("id", "vector", "likeness").mapInArrow(probed, schema)
    every = filled.where("hash_table = 0").select(*key).join(alone.where(short).select("id", "vector"))
    more = visited(wider.unionByName(every))
    return best(found.select("query_id", "vec_id", "score").unionByName(more))
