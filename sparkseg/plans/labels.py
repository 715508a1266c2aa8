"""Jobs over the label table of a dataset folder.

Each job takes ``(spark, root)``: ``root`` is the folder holding the
dataset's Parquet tables. It returns a lazy DataFrame; nothing runs until the
caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseg.operators import labels as L
from sparkseg.operators import masks as M
from sparkseg.sources.tables import read_labels, read_predictions

# Folder the scene files of the labelled images live in, as the label file names them.
SCENE_ROOT = "file:/data/harbour-scenes/train"

# Images looked up by lookup_image: the crowded harbour scene and an id that is not labelled.
LOOKUP_IDS = ("4ca7b3f57.jpg", "no-such-scene.jpg")


def flag_ships(spark: SparkSession, root: str) -> DataFrame:
    """Every label row with ``has_ship``: its RLE holds at least one token."""
    return L.with_flags(read_labels(spark, root)).select(
        "image_id", "encoded_pixels", F.col("is_ship").alias("has_ship")
    )


def ship_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Every label row as ``(image_id, ship_count)``: 1 for a ship row, 0 for an empty row.

    The RLE itself is dropped, so summing ``ship_count`` per image counts its ships.
    """
    flagged = L.with_flags(read_labels(spark, root))
    return flagged.select("image_id", F.col("is_ship").cast("int").alias("ship_count"))


def validate_rles(spark: SparkSession, root: str) -> DataFrame:
    """Every label row with the first problem found in it, or ``ok``; nothing is written.

    Statuses, in the order they are tested: ``null_id``, ``empty``,
    ``not_integer``, ``odd_tokens``, ``bad_length``, ``out_of_bounds``, ``ok``.
    """
    return L.validate_labels(read_labels(spark, root))


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per labelled image with its sorted ship RLEs and presence flag."""
    return L.build_manifest(read_labels(spark, root))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled images in all, with ships and without."""
    return L.class_counts(read_labels(spark, root))


def annotation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, images, empty rows, null ids and distinct rows of the label file."""
    return L.annotation_counts(read_labels(spark, root))


def ships_per_image(spark: SparkSession, root: str) -> DataFrame:
    """Ships labelled in each image, zero included."""
    return L.ships_per_image(read_labels(spark, root))


def ship_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Images per ship count, most frequent count first."""
    return L.ship_count_histogram(read_labels(spark, root))


def ship_count_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of all images per ship count."""
    return L.ship_count_shares(read_labels(spark, root))


def filter_by_class(spark: SparkSession, root: str, wanted: bool = True) -> DataFrame:
    """Images with ships (or, with ``wanted=False``, without)."""
    return L.filter_by_class(read_labels(spark, root), wanted)


def lookup_image(spark: SparkSession, root: str, ids=LOOKUP_IDS) -> DataFrame:
    """Ship RLE lists of the given images."""
    return L.lookup_image(read_labels(spark, root), ids)


def image_paths(spark: SparkSession, root: str, scene_root: str = SCENE_ROOT) -> DataFrame:
    """File path of each labelled image."""
    return L.image_paths(read_labels(spark, root), scene_root)


def pack_rles(spark: SparkSession, root: str) -> DataFrame:
    """Each image's RLE list packed into one string for export, and unpacked."""
    return L.pack_rles(L.build_manifest(read_labels(spark, root)))


def duplicate_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Label rows that occur more than once."""
    return L.duplicate_annotations(read_labels(spark, root))


def contradictory_labels(spark: SparkSession, root: str) -> DataFrame:
    """Images labelled both with ships and as empty."""
    return L.contradictory_labels(read_labels(spark, root))


def explore_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Images and covered pixels per ship count."""
    return L.explore_annotations(read_labels(spark, root))


def rle_to_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every ship RLE decoded into half-open intervals, with its instance number."""
    return M.rle_to_runs(read_labels(spark, root)).select(
        "image_id", "instance", "lo", "hi"
    )


def rasterize_masks(spark: SparkSession, root: str) -> DataFrame:
    """One row per foreground pixel of each image's mask."""
    return M.rasterize(read_labels(spark, root))


def union_masks(spark: SparkSession, root: str) -> DataFrame:
    """Each image's mask as maximal disjoint intervals."""
    return M.union_masks(read_labels(spark, root))


def resize_masks(spark: SparkSession, root: str, target: int = 256) -> DataFrame:
    """Each mask resized to target x target by nearest neighbour, as intervals."""
    return M.resize_masks(read_labels(spark, root), target)


def bounding_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of each image's whole mask."""
    return M.bounding_boxes(read_labels(spark, root))


def box_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Per image, the per-ship boxes and presence labels for a promptable model."""
    return M.box_prompts(read_labels(spark, root))


def approx_ship_area_quantiles(
    spark: SparkSession, root: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of single-ship area.

    ``percentile_approx`` keeps a bounded sketch per partition, so the
    quantiles cost one small merge however many ships there are; with the
    default accuracy the rank error is at most 1/10000 of the ship count.
    """
    areas = M.ship_areas(read_labels(spark, root))
    qs = list(quantiles)
    row = areas.agg(F.percentile_approx("area", qs, accuracy).alias("a"))
    return row.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("a").alias("area"))
        ).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.area").cast("bigint").alias("area"))


def approx_distinct_images(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct images in the labels and in the model outputs."""
    labelled = read_labels(spark, root).agg(
        F.lit("labels").alias("source"), F.approx_count_distinct("image_id", rsd).alias("images")
    )
    predicted = read_predictions(spark, root).agg(
        F.lit("predictions").alias("source"), F.approx_count_distinct("image_id", rsd).alias("images")
    )
    return labelled.unionByName(predicted)


def ship_area_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Exact distribution of single-ship areas in buckets of doubling width."""
    return M.ship_area_histogram(read_labels(spark, root))


def label_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Images whose labelled ships overlap, and by how much."""
    return M.label_overlap_report(read_labels(spark, root))
