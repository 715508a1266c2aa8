"""Table sinks that are safe to re-run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkseg.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    This cuts the lineage: later steps read the table instead of computing it
    again, also after an executor is lost.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, name))


def write_table(
    df: DataFrame,
    name: str,
    target: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as Parquet, replacing whatever ``target`` held; return the path.

    Without ``target`` a fresh folder below the checkpoint root is used.
    Writing with mode ``overwrite`` means a rerun replaces the table and
    never appends to it.
    """
    path = target or new_output_dir(df.sparkSession, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
