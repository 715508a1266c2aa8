"""Jobs over the scene files of a dataset folder, alone or with the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseg.operators import images as I
from sparkseg.sources import scenes as S
from sparkseg.sources.tables import read_labels, read_scene_files, read_table
from sparkseg.sources.writers import write_table

# Folder the scene files were listed from.
SCENE_ROOT = "file:/data/harbour-scenes/train/"


def _probe(spark: SparkSession, root: str) -> DataFrame:
    return S.decode_scenes(read_scene_files(spark, root), with_data=False)


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return S.scenes(read_scene_files(spark, root))


def samples(spark: SparkSession, root: str, target: int = 32) -> DataFrame:
    """Model-ready samples of the labelled scenes."""
    return I.build_samples(read_labels(spark, root), read_scene_files(spark, root), target)


def list_images(spark: SparkSession, root: str, scene_root: str = SCENE_ROOT) -> DataFrame:
    """Files directly in the scene folder named ``*.jpg``, with their sizes."""
    return I.list_images(read_scene_files(spark, root, with_content=False), scene_root)


def image_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per stored colour layout, undecodable files apart."""
    return I.image_format_profile(_probe(spark, root))


def pixel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per image shape: scenes and the smallest and largest 8-bit value."""
    return I.pixel_profile(_probe(spark, root))


def reconcile_labels_files(spark: SparkSession, root: str) -> DataFrame:
    """Every id known to the labels or the scene folder, with which side has it."""
    return I.reconcile_labels_files(read_labels(spark, root), _probe(spark, root))


def missing_images(spark: SparkSession, root: str) -> DataFrame:
    """Labelled images with no decodable scene file."""
    return I.missing_images(read_labels(spark, root), _probe(spark, root))


def attach_images(spark: SparkSession, root: str) -> DataFrame:
    """Labelled images paired with their decodable files."""
    return I.attach_images(read_labels(spark, root), read_scene_files(spark, root))


def ingest_scene_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Decode the scene folder into a table of images and of files that are none.

    The table is stored once, in the folders ``decoded=true`` for rasters and
    ``decoded=false`` for files that are not complete images, with the reason.
    A rerun replaces what ``target`` held; without a target every run has a
    folder of its own. Returns the images.
    """
    path = write_table(S.decode_scenes(read_scene_files(spark, root)), "scene_images", target, partition_by=["decoded"])
    images = spark.read.parquet(path).where("decoded = 'true'")
    return images.select("path", "image_id", "height", "width", "channels", "data")


def resize_images(spark: SparkSession, root: str, target: int = 32) -> DataFrame:
    """Every decoded scene resized to target x target, bilinear, no antialiasing."""
    return I.resize_images(_decoded(spark, root), target)


def resize_images_antialiased(spark: SparkSession, root: str, target: int = 32) -> DataFrame:
    """Every decoded scene resized with antialiasing, as bytes."""
    return I.resize_images_antialiased(_decoded(spark, root), target)


def normalize_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded scene's bytes as floats in [0, 1]."""
    return I.normalize_pixels(_decoded(spark, root))


def build_samples(spark: SparkSession, root: str, target: int = 32) -> DataFrame:
    """Model-ready samples: resized normalised pixels and resized union masks."""
    return samples(spark, root, target)


def check_sample_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Every model-ready sample with whether its pixel and mask arrays fit its size."""
    return I.check_sample_shapes(samples(spark, root))


def overlay_masks_uint8(spark: SparkSession, root: str) -> DataFrame:
    """8-bit review images with 30% red over ship pixels."""
    return I.overlay_masks_uint8(read_labels(spark, root), read_scene_files(spark, root))


def tile_scenes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store full-resolution tiles of the labelled scenes with their masks; return the stored table.

    It lies at ``target``, by default in a new folder. A rerun replaces it.
    """
    tiles = I.tile_scenes(read_labels(spark, root), read_scene_files(spark, root))
    return spark.read.parquet(write_table(tiles, "scene_tiles", target))


def convert_layout(spark: SparkSession, root: str) -> DataFrame:
    """Samples reordered to channel-first."""
    return I.convert_layout(samples(spark, root))


def flip_horizontal(spark: SparkSession, root: str) -> DataFrame:
    """Samples mirrored left to right with probability one half."""
    return I.flip_horizontal(samples(spark, root))


def flip_vertical(spark: SparkSession, root: str) -> DataFrame:
    """Samples mirrored top to bottom with probability one half."""
    return I.flip_vertical(samples(spark, root))


def rotate_90(spark: SparkSession, root: str) -> DataFrame:
    """Samples turned by a random number of quarter turns."""
    return I.rotate_90(samples(spark, root))


def adjust_brightness(spark: SparkSession, root: str) -> DataFrame:
    """Samples with a random brightness offset."""
    return I.adjust_brightness(samples(spark, root))


def adjust_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Samples with a random contrast factor."""
    return I.adjust_contrast(samples(spark, root))


def adjust_hue(spark: SparkSession, root: str) -> DataFrame:
    """Samples with a random hue shift."""
    return I.adjust_hue(samples(spark, root))


def adjust_saturation(spark: SparkSession, root: str) -> DataFrame:
    """Samples with a random saturation factor."""
    return I.adjust_saturation(samples(spark, root))


def clip_pixels(spark: SparkSession, root: str, lift: float = 0.15) -> DataFrame:
    """Samples lifted by a fixed brightness and clamped to [0, 1]."""
    return I.clip_pixels(samples(spark, root), lift)


def augment_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples with the full random training augmentation."""
    return I.augment_samples(samples(spark, root))


def overlay_masks(spark: SparkSession, root: str) -> DataFrame:
    """Samples with red blended over their ship pixels."""
    return I.overlay_masks(samples(spark, root))


def tta_variants(spark: SparkSession, root: str) -> DataFrame:
    """The eight flip-and-turn variants of every sample."""
    return I.tta_variants(samples(spark, root))


def scene_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Scene files with identical content under different paths."""
    return I.scene_duplicates(read_scene_files(spark, root))


def normalization_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and standard deviation of each colour channel over the captured JPEG scenes."""
    return I.channel_statistics(read_table(spark, root, "scene_jpegs"))
