"""Exact, reproducible sampling, splitting, balancing and batching of images.

Every random choice ranks images by a hash key (see
:mod:`sparkseg.functions.draws`), so results do not depend on partitioning or
on task retries. Exact counts come from ranks computed by
:func:`sparkseg.operators.ranking.rank_rows`, which splits a large class over
many tasks instead of ranking it in one. Per-class quotas are a handful of
scalars computed once from class counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkseg.functions import draws as D
from sparkseg.operators.ranking import batch_columns, rank_rows

SEED = 42


def manifest_flags(summary: DataFrame) -> DataFrame:
    """``(image_id, has_ship)`` of an image summary or manifest."""
    return summary.select("image_id", "has_ship")


def preview(manifest: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest image ids (a top-k, not a full sort)."""
    return manifest.orderBy("image_id").limit(n)


def sample_images(images: DataFrame, n: int | None = 100, seed: int = SEED) -> DataFrame:
    """Exactly ``min(n, N)`` images drawn uniformly without replacement.

    ``n`` of 0 or None keeps all images. The draw is a top-k by hash key:
    each task keeps only its ``n`` best rows before the final merge.
    """
    if not n:
        return images
    keyed = images.withColumn("_k", D.key(seed, "sample", F.col("image_id")))
    return keyed.orderBy("_k", "image_id").limit(n).drop("_k")


def shuffle_images(images: DataFrame, seed: int = SEED, epoch: int = 0, name: str = "position") -> DataFrame:
    """A random permutation ``position`` 1..N, fixed by seed and epoch."""
    keyed = images.withColumn("_k", D.key(seed, f"shuffle:{epoch}", F.col("image_id")))
    return rank_rows(keyed, ["_k", "image_id"], name=name).drop("_k")


def class_sizes(images: DataFrame) -> tuple[int, int]:
    """Numbers of images with and without ships (one small aggregation)."""
    row = images.agg(
        F.count_if("has_ship").alias("s"), F.count_if(~F.col("has_ship")).alias("e")
    ).first()
    return int(row["s"]), int(row["e"])


def _rank_in_class(images: DataFrame, seed: int, purpose: str, within=("has_ship",)) -> DataFrame:
    keyed = images.withColumn("_k", D.key(seed, purpose, F.col("image_id")))
    return rank_rows(keyed, ["_k", "image_id"], within=list(within), name="_r").drop("_k")


def undersample_empty(images: DataFrame, seed: int = SEED) -> DataFrame:
    """Exactly as many empty images as there are ship images, drawn uniformly.

    Raises ``ValueError`` when there are fewer empty images than ship images.
    """
    ships, empties = class_sizes(images)
    if empties < ships:
        raise ValueError(
            f"cannot balance classes: {ships} images with ships but only {empties} without"
        )
    empty = images.where(~F.col("has_ship"))
    ranked = _rank_in_class(empty, seed, "balance", within=())
    return ranked.where(F.col("_r") <= ships).drop("_r")


def balance_classes(images: DataFrame, seed: int = SEED, epoch: int = 0) -> DataFrame:
    """All ship images plus as many uniformly drawn empty images, shuffled."""
    chosen = images.where(F.col("has_ship")).unionByName(undersample_empty(images, seed))
    return shuffle_images(chosen, seed, epoch)


def stratified_quotas(n_ship: int, n_empty: int, fraction: float) -> tuple[int, int]:
    """Validation images per class: ``V = ceil(f*N)`` shared by largest remainder.

    On a tied remainder the ship class gets the extra image.
    """
    n = n_ship + n_empty
    if n == 0:
        return 0, 0
    v = math.ceil(Fraction(str(fraction)) * n)
    exact = [Fraction(v * n_ship, n), Fraction(v * n_empty, n)]
    base = [math.floor(x) for x in exact]
    rest = v - sum(base)
    order = sorted(range(2), key=lambda c: (-(exact[c] - base[c]), c))
    for c in order[:rest]:
        base[c] += 1
    return base[0], base[1]


def stratified_split(images: DataFrame, fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Train/validation split by image that keeps the class ratio exactly."""
    ships, empties = class_sizes(images)
    return _split_by_quotas(images, *stratified_quotas(ships, empties, fraction), seed)


def _split_by_quotas(images: DataFrame, q_ship: int, q_empty: int, seed: int) -> DataFrame:
    ranked = _rank_in_class(images, seed, "split")
    quota = F.when(F.col("has_ship"), F.lit(q_ship)).otherwise(F.lit(q_empty))
    return ranked.select(
        "image_id",
        "has_ship",
        F.when(F.col("_r") <= quota, "validation").otherwise("train").alias("split"),
    )


def random_split(images: DataFrame, fraction: float = 0.15, seed: int = SEED) -> DataFrame:
    """Unstratified split with exactly ``floor(N*f)`` validation images."""
    n = images.count()
    quota = math.floor(Fraction(str(fraction)) * n)
    keyed = images.withColumn("_k", D.key(seed, "random_split", F.col("image_id")))
    ranked = rank_rows(keyed, ["_k", "image_id"], name="_r")
    return ranked.select(
        "image_id", F.when(F.col("_r") <= quota, "validation").otherwise("train").alias("split")
    )


def assign_batches(images: DataFrame, batch_size: int = 32) -> DataFrame:
    """Consecutive batches of ``batch_size`` images in image-id order."""
    ranked = rank_rows(images.select("image_id"), ["image_id"], name="_r")
    return ranked.select("image_id", *batch_columns(F.col("_r"), batch_size))


def take_batches(batched: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` batches of a batched image list."""
    return batched.where(F.col("batch_id") < k)


def balanced_split(images: DataFrame, fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Split first, then balance train: ``(image_id, has_ship, split)`` of the images kept.

    Validation keeps all its images, unbalanced. Train keeps its ship images
    and exactly as many of its empty images.

    One ranking serves both the split and the balancing: each class is put
    in a uniformly random order, its first images go to validation, and the
    empty images that follow them in that order are the ones train keeps.
    Images after a uniformly random prefix are themselves a uniformly random
    sequence, so the kept empty images are a uniform choice.
    """
    ships, empties = class_sizes(images)
    q_ship, q_empty = stratified_quotas(ships, empties, fraction)
    s, e = ships - q_ship, empties - q_empty
    if e < s:
        raise ValueError(f"cannot balance the train split: {s} ship images but {e} empty ones")
    ranked = _rank_in_class(images, seed, "split")
    quota = F.when(F.col("has_ship"), F.lit(q_ship)).otherwise(F.lit(q_empty))
    return ranked.where(F.col("has_ship") | (F.col("_r") <= q_empty + s)).select(
        "image_id", "has_ship", F.when(F.col("_r") <= quota, "validation").otherwise("train").alias("split")
    )


def shuffled_batches(
    split: DataFrame, batch_size: int = 32, seed: int = SEED, epoch: int = 0, ids: Sequence[str] = ("image_id",)
) -> DataFrame:
    """Rows ranked inside each split in a random order and cut into batches; ``ids`` tell the rows apart."""
    keyed = split.withColumn("_k", D.key(seed, f"shuffle:{epoch}", F.concat_ws(":", *ids)))
    ranked = rank_rows(keyed, ["_k", *ids], within=["split"], name="_r")
    return ranked.select(*ids, "has_ship", "split", *batch_columns(F.col("_r"), batch_size))


def train_val_plan(
    images: DataFrame, fraction: float = 0.2, batch_size: int = 32, seed: int = SEED, epoch: int = 0
) -> DataFrame:
    """Split first; then balance and shuffle train; batch both splits."""
    return shuffled_batches(balanced_split(images, fraction, seed), batch_size, seed, epoch)
