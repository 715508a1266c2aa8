"""Readers for the Parquet tables of a dataset folder.

A dataset folder holds one Parquet file (or folder) per table, named after
the table: ``ship_masks``, ``scene_files``, ``pixel_logits``, ``run_epochs``
and ``scoring_models``. Readers select only the columns a job needs, so the
scan reads no other column chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkseg.session import spread


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    """The label table ``(image_id, encoded_pixels)``, one row per ship."""
    return read_table(spark, root, "ship_masks").select("image_id", "encoded_pixels")


def read_scene_files(spark: SparkSession, root: str, with_content: bool = True) -> DataFrame:
    """The scene folder as a binary-file listing ``(path, modification_time, length[, content])``.

    With contents, the scan is spread over the cores when it arrives in
    fewer partitions, since every consumer then decodes images in Python.
    """
    cols = ["path", "modification_time", "length"] + (["content"] if with_content else [])
    listing = read_table(spark, root, "scene_files").select(*cols)
    return spread(listing) if with_content else listing


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Model outputs: one logit grid per scoring."""
    return read_table(spark, root, "pixel_logits")


def read_models(spark: SparkSession, root: str) -> DataFrame:
    """The model registry."""
    return read_table(spark, root, "scoring_models")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Training logs: one row per logged epoch."""
    return read_table(spark, root, "run_epochs")
