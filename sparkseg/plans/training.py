"""End-to-end preparation jobs: from labels and scene files to stored samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkseg.operators import images as I
from sparkseg.operators import labels as L
from sparkseg.operators import sampling as S
from sparkseg.session import new_output_dir, spread
from sparkseg.sources.annotations import ingest_annotations as ingest
from sparkseg.sources.annotations import read_label_table
from sparkseg.sources.dataset import write_dataset as store
from sparkseg.sources.tables import read_labels, read_scene_files, table_path
from sparkseg.sources.writers import stored, write_table


def ingest_annotations(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate the label file into clean and quarantined tables; return all rows with their status."""
    labels = read_label_table(spark, table_path(root, "ship_masks"))
    clean, quarantined = ingest(labels, target)
    return spark.read.parquet(clean).unionByName(spark.read.parquet(quarantined))


def repair_labels(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write one clean label table, and the malformed rows with the reason; return the clean table.

    The tables are the folders ``labels`` and ``quarantine`` of ``target``, or
    of a new folder. A rerun replaces both.
    """
    target = target or new_output_dir(spark, "repaired_labels")
    # both tables choose rows by status: found anew in every filter, it would split an RLE once per run
    repaired = stored(L.repaired_labels(spread(read_labels(spark, root))), "repaired_rows")
    malformed = repaired.where(~F.col("status").isin("ok", "empty"))
    quarantined = malformed.select(
        F.col("written_id").alias("image_id"), F.col("written_pixels").alias("encoded_pixels"), F.col("status").alias("reason")
    )
    write_table(quarantined, "quarantine", f"{target}/quarantine")
    return spark.read.parquet(write_table(L.clean_labels(repaired), "labels", f"{target}/labels"))


def one_sample_per_picture(samples: DataFrame) -> DataFrame:
    """Keep one sample per image and content (the first path): exact copies add nothing to training.

    Files of one name with different contents are different pictures, and all
    stay. A ``row_number() = 1`` window keeps the top row per picture in each task
    before the shuffle, so a picture copied into many folders sends at most one
    sample per task, and no aggregation buffer holds pixel arrays.
    """
    w = Window.partitionBy("image_id", "digest").orderBy("path")
    first = samples.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return first.select("image_id", *[c for c in samples.columns if c != "image_id"])


def planned_samples(
    spark: SparkSession, root: str, fraction: float = 0.2, batch_size: int = 32, seed: int = S.SEED, target: int = 32
) -> DataFrame:
    """Samples of the labelled scenes placed in the sampling plan (split, batch, position).

    Images are split and balanced by name, so all pictures of one name are in
    the same split; batches are cut from the pictures.
    """
    labels = read_labels(spark, root)
    files = read_scene_files(spark, root).withColumn("digest", F.sha2("content", 256))
    built = one_sample_per_picture(I.build_samples(labels, files, target, carry=["digest"]))
    # decode once: the plan needs several passes, so the samples are stored first
    samples = spark.read.parquet(write_table(built, "samples"))
    images = S.manifest_flags(L.image_summary(labels)).join(samples.select("image_id"), "image_id", "left_semi")
    pictures = S.balanced_split(images, fraction, seed).join(samples.select("image_id", "digest"), "image_id")
    plan = S.shuffled_batches(pictures, batch_size, seed, ids=["image_id", "digest"])
    return samples.join(plan, ["image_id", "digest"]).drop("digest")


def write_dataset(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store prepared, batched samples partitioned by split; return the stored table."""
    path = store(planned_samples(spark, root), target)
    return spark.read.parquet(path)


def prepare_training_set(
    spark: SparkSession, root: str, target: str | None = None, seed: int = S.SEED, epoch: int = 0
) -> DataFrame:
    """Labels and scene files to stored, batched samples; train samples augmented.

    Validation samples are stored as they are; train samples get the random
    training augmentation of the given epoch.
    """
    planned = planned_samples(spark, root, seed=seed)
    # the plan columns ride through the augmentation instead of a join back by path
    meta = ["image_id", "has_ship", "split", "batch_id", "batch_pos"]
    train = I.augment_samples(planned.where(F.col("split") == "train"), seed, epoch=epoch, carry=meta)
    valid = I.augment_samples(planned.where(F.col("split") == "validation"), seed, training=False, carry=meta)
    augmented = train.unionByName(valid)
    path = store(augmented, target)
    return spark.read.parquet(path)
