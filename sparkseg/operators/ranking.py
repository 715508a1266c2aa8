"""Exact, skew-safe ranks.

``row_number`` over ``Window.partitionBy(group)`` sends each group to one task,
so a class holding most images, or one hot key, would be ranked by a single
task. :func:`rank_rows` range-partitions the rows on ``(group, order)``
instead: a big group is split over many sorted partitions. Each row's rank is
its position within its partition plus the number of rows of the same group
in earlier partitions. Those counts come from a table with one row per
(partition, group) pair, which is small whenever the groups are few.

Spark samples the rows to choose the ranges, and would choose others if it
partitioned them again. The partitioned rows are therefore stored once, and
both the counts and the ranks are taken from that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkseg.session import shuffle_partitions
from sparkseg.sources.writers import stored

ColumnLike = str | Column


def rank_rows(
    df: DataFrame,
    order: Sequence[ColumnLike],
    within: Sequence[str] = (),
    name: str = "rank",
    few_groups: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: a 1-based rank by ``order`` within each ``within`` group.

    ``order`` should make rows unique inside a group; rows tied on every
    ordering column still get distinct ranks, in an unspecified order.
    Calling this runs a job that writes the rows below the checkpoint folder.
    ``few_groups`` says that the number of groups is small and bounded (for
    example two classes or a registry of models); the per-partition count
    table is then broadcast. Otherwise Spark picks the join at run time.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    keys = [F.col(c) for c in within] + [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33),
        )
    )
    ordered = stored(ordered, "ranked_rows")
    counts = ordered.groupBy("_pid", *within).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    earlier = Window.partitionBy(*within).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    counts = counts.drop("_n")
    # the group columns are joined null-safely: rows whose group is null form a group too
    counts = counts.select(
        F.col("_pid").alias("_cpid"), *[F.col(c).alias(f"_c{i}") for i, c in enumerate(within)], "_first", "_before"
    )
    if few_groups:
        counts = F.broadcast(counts)
    cond = [ordered["_pid"] == counts["_cpid"]] + [
        ordered[c].eqNullSafe(counts[f"_c{i}"]) for i, c in enumerate(within)
    ]
    ranked = ordered.join(counts, cond).drop("_cpid", *[f"_c{i}" for i in range(len(within))])
    return ranked.withColumn(
        name, (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("bigint")
    ).drop("_pid", "_local", "_first", "_before")


def batch_columns(rank: Column, batch_size: int) -> list[Column]:
    """``batch_id = (rank-1) div B`` and ``batch_pos = (rank-1) mod B``."""
    return [
        F.floor((rank - 1) / batch_size).cast("bigint").alias("batch_id"),
        ((rank - 1) % batch_size).cast("int").alias("batch_pos"),
    ]
