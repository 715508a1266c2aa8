"""Operators on the label table ``(image_id, encoded_pixels)``: one row per
labelled ship, or one row with a null RLE for an image without ships.

Image ids are compared exactly as written (case and white space count). A
row is a *ship row* when its RLE holds at least one token; null, empty and
blank RLEs are *empty rows*. Every per-image result is a ``groupBy`` with
partial aggregation, so a hot image is pre-aggregated on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkseg.functions import rle as R
from sparkseg.operators import masks as M

RLE_SEPARATOR = "|||"


def with_flags(labels: DataFrame) -> DataFrame:
    """Add ``is_ship``: the row's RLE holds at least one token."""
    return labels.withColumn("is_ship", R.has_tokens(F.col("encoded_pixels")))


def image_summary(labels: DataFrame) -> DataFrame:
    """One row per non-null image id: ``ship_rows``, ``empty_rows``, ``rows`` and ``has_ship``."""
    flagged = with_flags(labels.where(F.col("image_id").isNotNull()))
    return flagged.groupBy("image_id").agg(
        F.count_if("is_ship").alias("ship_rows"),
        F.count_if(~F.col("is_ship")).alias("empty_rows"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("has_ship", F.col("ship_rows") > 0)


def build_manifest(labels: DataFrame) -> DataFrame:
    """One row per image: its ship RLEs sorted by code point (repeats kept,
    text unchanged) and ``has_ship``."""
    flagged = with_flags(labels.where(F.col("image_id").isNotNull()))
    grouped = flagged.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("is_ship"), F.col("encoded_pixels")))).alias("rles")
    )
    return grouped.select("image_id", "rles", (F.size("rles") > 0).alias("has_ship"))


def class_counts(labels: DataFrame) -> DataFrame:
    """Images in all, with ships and without."""
    s = image_summary(labels)
    return s.agg(
        F.count(F.lit(1)).alias("images"),
        F.count_if("has_ship").alias("with_ships"),
        F.count_if(~F.col("has_ship")).alias("without_ships"),
    )


def annotation_counts(labels: DataFrame) -> DataFrame:
    """Profile of the label file: rows, images, empty rows, null ids and distinct rows."""
    # one pass: distinct rows first (pre-aggregated on the map side), then totals
    pairs = labels.groupBy("image_id", "encoded_pixels").agg(F.count(F.lit(1)).alias("n"))
    pairs = with_flags(pairs)
    return pairs.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count_distinct("image_id").alias("images"),
        F.coalesce(F.sum(F.when(~F.col("is_ship"), F.col("n"))), F.lit(0)).cast("bigint").alias("empty_rows"),
        F.coalesce(F.sum(F.when(F.col("image_id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def ships_per_image(labels: DataFrame) -> DataFrame:
    """Ship rows per image, zero included; repeated rows count again."""
    return image_summary(labels).select("image_id", F.col("ship_rows").alias("ship_count"))


def ship_count_histogram(labels: DataFrame) -> DataFrame:
    """Images per ship count, ranked by images descending then ship count."""
    hist = ships_per_image(labels).groupBy("ship_count").agg(F.count(F.lit(1)).alias("images"))
    # one row per distinct ship count: a small table, ranked in one task
    w = Window.orderBy(F.desc("images"), F.asc("ship_count"))
    return hist.withColumn("position", F.row_number().over(w).cast("int"))


def ship_count_shares(labels: DataFrame) -> DataFrame:
    """Each ship-count bucket's share of all images."""
    hist = ships_per_image(labels).groupBy("ship_count").agg(F.count(F.lit(1)).alias("images"))
    return hist.withColumn(
        "share", F.col("images") / F.sum("images").over(Window.partitionBy()).cast("double")
    )


def filter_by_class(labels: DataFrame, wanted: bool = True) -> DataFrame:
    """Manifest rows whose ``has_ship`` equals ``wanted``, with their ship row count."""
    s = image_summary(labels)
    return s.where(F.col("has_ship") == F.lit(wanted)).select("image_id", "has_ship", "ship_rows")


def lookup_image(labels: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Sorted ship RLEs and total row count of the given images, matched exactly."""
    wanted = labels.where(F.col("image_id").isin(list(ids)))
    flagged = with_flags(wanted)
    return flagged.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("is_ship"), F.col("encoded_pixels")))).alias("rles"),
        F.count(F.lit(1)).alias("rows"),
    )


def image_paths(labels: DataFrame, root: str) -> DataFrame:
    """File path of each labelled image under ``root``, with no trimming or escaping."""
    ids = labels.where(F.col("image_id").isNotNull()).select("image_id").distinct()
    return ids.select("image_id", F.concat(F.lit(root.rstrip("/") + "/"), F.col("image_id")).alias("path"))


def pack_rles(manifest: DataFrame, separator: str = RLE_SEPARATOR) -> DataFrame:
    """Pack each manifest row's RLE list into one string and split it back."""
    import re

    packed = F.array_join("rles", separator)
    return manifest.select(
        "image_id",
        packed.alias("packed"),
        F.when(packed == "", F.array().cast("array<string>"))
        .otherwise(F.split(packed, re.escape(separator)))
        .alias("unpacked"),
    )


def duplicate_annotations(labels: DataFrame) -> DataFrame:
    """Label rows occurring more than once, with their number of copies."""
    return (
        labels.groupBy("image_id", "encoded_pixels")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def contradictory_labels(labels: DataFrame) -> DataFrame:
    """Images with at least one ship row and at least one empty row."""
    s = image_summary(labels)
    return s.where((F.col("ship_rows") > 0) & (F.col("empty_rows") > 0)).select(
        "image_id", "ship_rows", "empty_rows"
    )


def validate_labels(labels: DataFrame, height: int = R.CANVAS_SIZE, width: int = R.CANVAS_SIZE) -> DataFrame:
    """Every label row with its validation ``status`` and ``has_ship`` flag on a ``height`` x ``width`` canvas."""
    return R.with_tokens(labels).select(
        "image_id",
        "encoded_pixels",
        R.status_from_tokens("image_id", R.TOKENS, height, width).alias("status"),
        R.has_tokens(F.col("encoded_pixels")).alias("has_ship"),
    )


WHITE_SPACE = r"[\x09-\x0D\x20\xA0]+"


def repaired_labels(labels: DataFrame, height: int = R.CANVAS_SIZE, width: int = R.CANVAS_SIZE) -> DataFrame:
    """Every label row with its repaired id and RLE, and the ``status`` of these.

    Ids lose outer white space and upper case; tokens of an RLE are joined by
    single spaces. Nothing left gives null. The columns as they were written
    stay as ``written_id`` and ``written_pixels``.
    """
    outer = F.regexp_replace("image_id", f"^{WHITE_SPACE}|{WHITE_SPACE}$", "")
    spaced = F.trim(F.regexp_replace("encoded_pixels", WHITE_SPACE, " "))
    repaired = labels.select(
        F.col("image_id").alias("written_id"),
        F.col("encoded_pixels").alias("written_pixels"),
        F.nullif(F.lower(outer), F.lit("")).alias("image_id"),
        F.nullif(spaced, F.lit("")).alias("encoded_pixels"),
    )
    return R.with_tokens(repaired).withColumn("status", R.status_from_tokens("image_id", R.TOKENS, height, width)).drop(R.TOKENS)


def clean_labels(repaired: DataFrame) -> DataFrame:
    """The distinct well-formed rows of :func:`repaired_labels`.

    An image keeps its empty row only if none of its rows, malformed ones
    included, tells of a ship.
    """
    ships = repaired.where("status = 'ok'").select("image_id", "encoded_pixels").distinct()
    told = repaired.where(F.col("encoded_pixels").isNotNull()).select("image_id").distinct()
    empty = repaired.where("status = 'empty'").select("image_id", "encoded_pixels").distinct()
    return ships.unionByName(empty.join(told, "image_id", "left_anti"))


def explore_annotations(labels: DataFrame) -> DataFrame:
    """Images and covered canvas pixels per ship count, zero included.

    Area is the union of an image's runs, so overlapping ships count once.
    """
    counts = ships_per_image(labels)
    area = M.mask_area(labels)
    per_image = counts.join(area, "image_id", "left")
    return per_image.groupBy("ship_count").agg(
        F.count(F.lit(1)).alias("images"),
        F.coalesce(F.sum("area"), F.lit(0)).cast("bigint").alias("pixels"),
    )
