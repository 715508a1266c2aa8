"""Sampling, splitting and batching jobs over the labelled images of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkseg.operators import labels as L
from sparkseg.operators import sampling as S
from sparkseg.sources.tables import read_labels


def _images(spark: SparkSession, root: str) -> DataFrame:
    return S.manifest_flags(L.image_summary(read_labels(spark, root)))


def preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first n images of the manifest by id."""
    summary = L.image_summary(read_labels(spark, root))
    return S.preview(summary.select("image_id", "has_ship", "ship_rows"), n)


def sample_images(spark: SparkSession, root: str, n: int | None = 100, seed: int = S.SEED) -> DataFrame:
    """An exact-size reproducible random sample of images."""
    return S.sample_images(_images(spark, root), n, seed)


def shuffle_images(spark: SparkSession, root: str, seed: int = S.SEED, epoch: int = 0) -> DataFrame:
    """A reproducible random order of all images for one epoch."""
    return S.shuffle_images(_images(spark, root).select("image_id"), seed, epoch)


def undersample_empty(spark: SparkSession, root: str, seed: int = S.SEED) -> DataFrame:
    """As many empty images as there are ship images."""
    return S.undersample_empty(_images(spark, root), seed).select("image_id")


def balance_classes(spark: SparkSession, root: str, seed: int = S.SEED) -> DataFrame:
    """All ship images and as many empty ones, shuffled."""
    return S.balance_classes(_images(spark, root), seed)


def stratified_split(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = S.SEED) -> DataFrame:
    """Exact stratified train/validation split."""
    return S.stratified_split(_images(spark, root), fraction, seed)


def random_split(spark: SparkSession, root: str, fraction: float = 0.15, seed: int = S.SEED) -> DataFrame:
    """Exact unstratified train/validation split."""
    return S.random_split(_images(spark, root).select("image_id"), fraction, seed)


def assign_batches(spark: SparkSession, root: str, batch_size: int = 32) -> DataFrame:
    """Images numbered into batches in id order."""
    return S.assign_batches(_images(spark, root), batch_size)


def take_batches(spark: SparkSession, root: str, batch_size: int = 32, k: int = 3) -> DataFrame:
    """The first k batches."""
    return S.take_batches(S.assign_batches(_images(spark, root), batch_size), k)


def train_val_plan(
    spark: SparkSession, root: str, fraction: float = 0.2, batch_size: int = 32, seed: int = S.SEED
) -> DataFrame:
    """Stratified split, balanced shuffled train set, both batched."""
    return S.train_val_plan(_images(spark, root), fraction, batch_size, seed)
