"""Stored tables with one row per key, into which batches are merged.

The rows lie in hash partitions of their key. A merge writes a new version of
each partition that it changes, as one file, and touches no other file.
Readers take the newest version of every partition. So a repeated merge writes
nothing, the cost of a small merge follows the partitions it meets, and a merge
that was stopped half-way is finished by running it again. Older versions stay
until their owner removes them. One merge at a time may write to a table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseg.sources.writers import stored

PARTITIONS = 64
PART = "part_of_"  # folders name the number of partitions, so that later merges keep to it
VERSION = "merge_version"


def _newest(spark: SparkSession, path: str) -> tuple[DataFrame, str] | None:
    """The table with its partition columns, and the name of the first of them; None before the first merge."""
    try:
        files = spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    part = next(c for c in files.columns if c.startswith(PART))
    newest = files.groupBy(part).agg(F.max(VERSION).alias(VERSION))  # one row per partition
    return files.join(F.broadcast(newest), [part, VERSION]), part


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table that :func:`merge_into` writes."""
    found = _newest(spark, path)
    if found is None:
        raise FileNotFoundError(path)
    rows, part = found
    return rows.drop(part, VERSION)


def merge_into(
    path: str, batch: DataFrame, keys: Sequence[str], one_per_key: Callable[[DataFrame], DataFrame], partitions: int = PARTITIONS
) -> int:
    """Merge ``batch`` into the table at ``path``; return the number of partitions that changed.

    ``one_per_key`` takes stored and new rows together and returns one row per
    key with the same columns; what it returns must not depend on their order.
    Columns are scalars. ``partitions`` holds for a new table only.
    """
    spark = batch.sparkSession
    found = _newest(spark, path)
    part = found[1] if found else f"{PART}{partitions}"
    own = F.pmod(F.xxhash64(*keys), F.lit(int(part.removeprefix(PART)))).cast("int").alias(part)
    met = [r[0] for r in batch.select(own).distinct().collect()]  # at most one number per partition
    rows, version = batch, 1
    if found:
        version = found[0].agg(F.max(VERSION)).first()[0] + 1
        known = found[0].where(F.col(part).isin(met)).select(*batch.columns)
        rows = known.unionByName(batch)
    merged = stored(one_per_key(rows).select(*batch.columns, own), "merged_rows")

    def prints(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(own).agg(F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*batch.columns))).alias(name))

    if found:
        both = prints(merged.drop(part), "new").join(prints(known, "old"), part, "left")
        met = [r[0] for r in both.where(~F.col("new").eqNullSafe(F.col("old"))).select(part).collect()]
    if met:
        changed = merged.where(F.col(part).isin(met)).withColumn(VERSION, F.lit(version))
        changed.repartition(len(met), part).write.mode("append").partitionBy(part, VERSION).parquet(path)
    return len(met)
