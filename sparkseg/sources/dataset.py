"""The prepared-sample sink: batched samples stored by split for a trainer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkseg.session import new_output_dir, shuffle_partitions


def write_dataset(samples: DataFrame, target: str | None = None, num_partitions: int | None = None) -> str:
    """Store batched samples partitioned by split, batches kept together and in order.

    Rows need ``split``, ``batch_id`` and ``batch_pos``. Range partitioning on
    ``(split, batch_id)`` keeps every batch in one file and files in batch
    order, so a trainer streams batch after batch with sequential reads. The
    folder is replaced on a rerun. Returns its path.
    """
    path = target or new_output_dir(samples.sparkSession, "dataset")
    n = num_partitions or shuffle_partitions(samples.sparkSession)
    (
        samples.repartitionByRange(n, "split", "batch_id")
        .sortWithinPartitions("split", "batch_id", "batch_pos")
        .write.mode("overwrite")
        .partitionBy("split")
        .parquet(path)
    )
    return path
