"""Operators on model outputs: one logit grid per scoring.

Input rows are ``(prediction_id, image_id, model_id, scored_at, height,
width, logits, score, extra)``; ``logits`` is row-major (``y*width + x``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkseg.functions import grids as G

PREDICTION_COLUMNS = [
    "prediction_id",
    "image_id",
    "model_id",
    "scored_at",
    "height",
    "width",
    "logits",
    "score",
    "extra",
]


def has_nan(logits: Column) -> Column:
    return F.exists(logits, lambda z: F.isnan(z))


def is_positive(z: Column) -> Column:
    """A logit predicts foreground when strictly above 0. Spark orders NaN above
    every number, so ``NaN > 0`` is true; NaN is excluded explicitly."""
    return (z > 0) & ~F.isnan(z)


def is_valid(df_logits: Column = None) -> Column:
    """Right number of cells and no NaN."""
    logits = F.col("logits") if df_logits is None else df_logits
    return (F.size(logits) == F.col("height") * F.col("width")) & ~has_nan(logits)


def check_shapes(preds: DataFrame, models: DataFrame) -> DataFrame:
    """Status of every output grid against its declared size and the registry."""
    # the registry is tiny, so Spark broadcasts it by its measured size; no hint is forced
    reg = models.select("model_id", F.col("output_height").alias("_oh"), F.col("output_width").alias("_ow"))
    joined = preds.select("prediction_id", "model_id", "height", "width", "logits").join(reg, "model_id", "left")
    expected = F.col("height") * F.col("width")
    actual = F.size("logits")
    status = (
        F.when(F.col("_oh").isNull(), "unknown_model")
        .when((F.col("height") != F.col("_oh")) | (F.col("width") != F.col("_ow")), "wrong_grid")
        .when(actual < expected, "short")
        .when(actual > expected, "long")
        .when(has_nan(F.col("logits")), "nan")
        .otherwise("ok")
    )
    return joined.select(
        "prediction_id", expected.cast("int").alias("expected"), actual.cast("int").alias("actual"), status.alias("status")
    )


def threshold_logits(preds: DataFrame) -> DataFrame:
    """Binary mask per output: 1 where the logit is strictly positive (NaN gives 0)."""
    mask = F.transform("logits", lambda z: F.when(is_positive(z), 1).otherwise(0).cast("tinyint"))
    return preds.select(
        "prediction_id",
        mask.alias("mask"),
        F.size(F.filter("logits", is_positive)).cast("int").alias("foreground"),
    )


def mask_values(preds: DataFrame) -> DataFrame:
    """Distinct values of the thresholded masks with their cell counts."""
    ones = F.size(F.filter("logits", is_positive)).cast("bigint")
    per_row = preds.select(ones.alias("ones"), (F.size("logits") - ones).alias("zeros"))
    totals = per_row.agg(F.sum("zeros").alias("z"), F.sum("ones").alias("o"))
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).cast("tinyint").alias("value"), F.col("z").alias("cells")),
                F.struct(F.lit(1).cast("tinyint").alias("value"), F.col("o").alias("cells")),
            )
        ).alias("v")
    ).select("v.value", F.col("v.cells").cast("bigint").alias("cells")).where(F.col("cells") > 0)


def latest_per_image_model(preds: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The newest scoring of each (image_id, model_id): latest ``scored_at``,
    then the larger ``prediction_id``.

    A ``row_number() = 1`` window: Spark keeps only the top row per key in
    each task before the shuffle and again after it, and never holds the
    large logit arrays in an aggregation buffer.
    """
    cols = columns or [c for c in preds.columns if c not in ("image_id", "model_id")]
    w = Window.partitionBy("image_id", "model_id").orderBy(F.desc("scored_at"), F.desc("prediction_id"))
    ranked = preds.select("image_id", "model_id", *cols).withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def pair_predictions(image_ids: DataFrame, preds: DataFrame, models: DataFrame) -> DataFrame:
    """Every (labelled image, registered model) with the model's latest output, if any."""
    per_key = preds.groupBy("image_id", "model_id").agg(
        F.max_by("prediction_id", F.struct("scored_at", "prediction_id")).alias("prediction_id"),
        F.count(F.lit(1)).alias("scorings"),
    )
    pairs = image_ids.select("image_id").crossJoin(models.select("model_id").distinct())
    out = pairs.join(per_key, ["image_id", "model_id"], "left")
    return out.select(
        "image_id",
        "model_id",
        "prediction_id",
        F.col("prediction_id").isNotNull().alias("has_prediction"),
        F.coalesce("scorings", F.lit(0)).cast("bigint").alias("scorings"),
    )


def prediction_coverage(image_ids: DataFrame, preds: DataFrame, models: DataFrame) -> DataFrame:
    """Per registered model: labelled images, scored images, rows, invalid,
    unlabelled and rescored counts."""
    # a scalar subquery: counted when the job runs, not while the plan is built
    labelled_n = image_ids.agg(F.count(F.lit(1))).scalar()
    flagged = preds.select(
        "image_id", "model_id", (~is_valid()).alias("_invalid")
    ).join(image_ids.withColumn("_lab", F.lit(True)), "image_id", "left")
    per_key = flagged.groupBy("image_id", "model_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_invalid").alias("_bad"),
        F.max(F.coalesce("_lab", F.lit(False))).alias("_lab"),
    )
    per_model = per_key.groupBy("model_id").agg(
        F.count_if("_lab").alias("scored"),
        F.sum("_n").alias("rows"),
        F.sum("_bad").alias("invalid"),
        F.sum(F.when(~F.col("_lab"), F.col("_n")).otherwise(0)).alias("unlabelled"),
        F.count_if(F.col("_n") > 1).alias("rescored"),
    )
    out = models.select("model_id").join(per_model, "model_id", "left")
    return out.select(
        "model_id",
        labelled_n.cast("bigint").alias("labelled"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["scored", "rows", "invalid", "unlabelled", "rescored"]],
    )


def merge_latest(target: DataFrame | None, batch: DataFrame, columns: list[str]) -> DataFrame:
    """Merge a batch of scorings into a latest-per-(image, model) table.

    The result keeps, per key, the row with the latest ``scored_at`` and then
    the larger ``prediction_id``, whichever side it comes from: merging is
    order-independent and merging the same batch twice changes nothing.
    """
    rows = batch.select("image_id", "model_id", *columns)
    if target is not None:
        rows = target.select("image_id", "model_id", *columns).unionByName(rows)
    return latest_per_image_model(rows, columns)


def resize_logits(preds: DataFrame, target: int = 32) -> DataFrame:
    """Bilinear resize of every complete grid to ``target`` x ``target``; NaN spreads."""
    ok = preds.where(F.size("logits") == F.col("height") * F.col("width"))
    resized = G.bilinear(F.col("logits"), F.col("height"), F.col("width"), target, target, channels=1)
    same = (F.col("height") == target) & (F.col("width") == target)
    out = ok.select("prediction_id", F.when(same, F.col("logits")).otherwise(resized).alias("_resized"))
    return out.select(
        "prediction_id",
        F.lit(target).alias("height"),
        F.lit(target).alias("width"),
        F.col("_resized").alias("logits"),
    )
