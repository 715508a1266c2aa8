"""Pixel metrics of model outputs against the label masks.

A model output is an h x w grid of logits. Its ground truth is the label mask
sampled at the grid's cell centres (see :func:`sparkseg.operators.masks.grid_truth`),
held as the sorted list of foreground cell indexes. Per-output counts and
losses are linear array lambdas over the logits and that list; pooled values
are sums over outputs, so every aggregate reduces on the map side.

Conventions: a cell is predicted when its logit is strictly positive; the
smoothing term is ``eps = 1e-6``; counts are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkseg.operators import masks as M
from sparkseg.operators import predictions as P
from sparkseg.operators.ranking import rank_rows

EPS = 1e-6
BETA = 2.0
FOCAL_ALPHA = 0.25
FOCAL_GAMMA = 2.0


def _num(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def cell_bce_sql(z: str, t: float) -> str:
    """Stable cross-entropy of logit ``z`` against label ``t``: ``max(z,0) - z*t + log(1 + exp(-|z|))``."""
    zd = f"CAST({z} AS DOUBLE)"
    return f"(greatest({zd}, {_num(0)}) - {zd} * {_num(t)} + log1p(exp(-abs({zd}))))"


def cell_focal_sql(z: str, t: float, alpha: float = FOCAL_ALPHA, gamma: float = FOCAL_GAMMA) -> str:
    """Focal loss of one cell: ``alpha_t * (1 - p_t)^gamma * bce`` with ``p_t = exp(-bce)``."""
    b = cell_bce_sql(z, t)
    alpha_t = alpha if t == 1.0 else 1.0 - alpha
    return f"({_num(alpha_t)} * power(1 - exp(-{b}), {_num(gamma)}) * {b})"


def with_cell_stats(scored: DataFrame, alpha: float = FOCAL_ALPHA, gamma: float = FOCAL_GAMMA) -> DataFrame:
    """Add ``cells, tp, fp, fn, tn, bce_sum, focal_sum`` from ``logits`` and ``truth``.

    ``truth`` holds the sorted foreground cell indexes of the label mask on
    the output's grid. Sums over all cells are taken as if every cell were
    background, then corrected over the foreground cells only, so the cost
    follows the grid size plus the foreground size.
    """
    at = "element_at(logits, _i + 1)"
    zero = _num(0)
    exprs = {
        "cells": "CAST(size(logits) AS BIGINT)",
        "tp": f"CAST(size(filter(truth, _i -> {at} > 0)) AS BIGINT)",
        "_predicted": "CAST(size(filter(logits, _z -> _z > 0)) AS BIGINT)",
        "_positives": "CAST(size(truth) AS BIGINT)",
        "bce_sum": (
            f"aggregate(logits, {zero}, (_a, _z) -> _a + {cell_bce_sql('_z', 0.0)}) "
            f"+ aggregate(truth, {zero}, (_a, _i) -> _a - CAST({at} AS DOUBLE))"
        ),
        "focal_sum": (
            f"aggregate(logits, {zero}, (_a, _z) -> _a + {cell_focal_sql('_z', 0.0, alpha, gamma)}) "
            f"+ aggregate(truth, {zero}, (_a, _i) -> _a + {cell_focal_sql(at, 1.0, alpha, gamma)} "
            f"- {cell_focal_sql(at, 0.0, alpha, gamma)})"
        ),
    }
    counted = scored.select("*", *[F.expr(e).alias(name) for name, e in exprs.items()])
    fp = F.col("_predicted") - F.col("tp")
    fn = F.col("_positives") - F.col("tp")
    return counted.select(
        *scored.columns,
        "cells",
        "tp",
        fp.alias("fp"),
        fn.alias("fn"),
        (F.col("cells") - F.col("tp") - fp - fn).alias("tn"),
        "bce_sum",
        "focal_sum",
    )


def iou_of(tp: Column, fp: Column, fn: Column, eps: float = EPS) -> Column:
    return (tp + F.lit(eps)) / (tp + fp + fn + F.lit(eps))


def f_beta_of(tp: Column, fp: Column, fn: Column, beta: float = BETA, eps: float = EPS) -> Column:
    b2 = beta * beta
    return (F.lit(1 + b2) * tp) / (F.lit(1 + b2) * tp + F.lit(b2) * fn + fp + F.lit(eps))


def labelled_ids(labels: DataFrame) -> DataFrame:
    """Distinct non-null image ids of the label table."""
    return labels.where(F.col("image_id").isNotNull()).select("image_id").distinct()


def attach_truth(preds: DataFrame, labels: DataFrame) -> DataFrame:
    """Valid outputs of labelled images, each with its grid truth ``truth``.

    Valid means ``size(logits) = height*width`` and no NaN. The truth of each
    (image, grid) is computed once, however many outputs share it.
    """
    valid = preds.where(P.is_valid()).join(labelled_ids(labels), "image_id", "left_semi")
    grids = valid.select("image_id", F.col("height").alias("h"), F.col("width").alias("w"))
    truth = M.grid_truth(labels, grids, only_gridded=True).withColumnRenamed("h", "height").withColumnRenamed("w", "width")
    out = valid.join(truth, ["image_id", "height", "width"], "left")
    return out.withColumn("truth", F.coalesce("truth", F.array().cast("array<int>")))


def scored_outputs(preds: DataFrame, labels: DataFrame) -> DataFrame:
    """Per valid labelled output: confusion counts and loss sums."""
    return with_cell_stats(attach_truth(preds, labels)).drop("logits", "truth")


def confusion_counts(scored: DataFrame) -> DataFrame:
    return scored.select("prediction_id", "tp", "fp", "fn", "tn")


def _levels(scored: DataFrame, value) -> DataFrame:
    per_output = scored.select(
        F.lit("prediction").alias("level"),
        "model_id",
        "prediction_id",
        value(F.col("tp"), F.col("fp"), F.col("fn")).alias("_v"),
    )
    pooled = scored.groupBy("model_id").agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn")
    ).select(
        F.lit("model").alias("level"),
        "model_id",
        F.lit(None).cast("bigint").alias("prediction_id"),
        value(F.col("tp"), F.col("fp"), F.col("fn")).alias("_v"),
    )
    return per_output.unionByName(pooled)


def iou(scored: DataFrame) -> DataFrame:
    """Smoothed IoU per output (level 'prediction') and pooled per model (level 'model')."""
    return _levels(scored, iou_of).withColumnRenamed("_v", "iou")


def f_beta(scored: DataFrame, beta: float = BETA) -> DataFrame:
    """Pixel F-beta per output and pooled per model."""
    return _levels(scored, lambda tp, fp, fn: f_beta_of(tp, fp, fn, beta)).withColumnRenamed("_v", "f2")


def bce_loss(scored: DataFrame) -> DataFrame:
    """Mean cross-entropy per output."""
    return scored.select("prediction_id", (F.col("bce_sum") / F.col("cells")).alias("loss"))


def focal_loss(scored: DataFrame) -> DataFrame:
    """Mean focal loss per output."""
    return scored.select("prediction_id", (F.col("focal_sum") / F.col("cells")).alias("loss"))


def iou_score_mse(scored: DataFrame) -> DataFrame:
    """Per model, mean squared error of the model's own score against its IoU."""
    err = F.pow(F.col("score").cast("double") - iou_of(F.col("tp"), F.col("fp"), F.col("fn")), 2)
    return scored.where(F.col("score").isNotNull()).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mse")
    )


def combined_loss(scored: DataFrame, mask_weight: float = 1.0, score_weight: float = 0.05) -> DataFrame:
    """Promptable-model loss: focal mask loss plus a weighted score error."""
    focal = F.col("focal_sum") / F.col("cells")
    err = F.pow(F.col("score").cast("double") - iou_of(F.col("tp"), F.col("fp"), F.col("fn")), 2)
    return scored.select(
        "prediction_id",
        focal.alias("focal"),
        (F.lit(mask_weight) * focal + F.lit(score_weight) * err).alias("loss"),
    )


def batched(scored: DataFrame, batch_size: int = 32) -> DataFrame:
    """Number each model's outputs into batches by ``prediction_id``."""
    ranked = rank_rows(scored, ["prediction_id"], within=["model_id"], name="_r")
    return ranked.withColumn("batch_id", F.floor((F.col("_r") - 1) / batch_size).cast("bigint")).drop("_r")


def epoch_loss(scored: DataFrame, batch_size: int = 32) -> DataFrame:
    """Per model: batches, rows and the batch-size-weighted mean of batch losses."""
    rows = batched(scored, batch_size).withColumn("_loss", F.col("bce_sum") / F.col("cells"))
    per_batch = rows.groupBy("model_id", "batch_id").agg(
        F.avg("_loss").alias("_bl"), F.count(F.lit(1)).alias("_n")
    )
    return per_batch.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("_n").alias("rows"),
        (F.sum(F.col("_bl") * F.col("_n")) / F.sum("_n")).alias("loss"),
    )


def evaluate(scored: DataFrame, batch_size: int = 32, steps: int = 1200) -> DataFrame:
    """Batch means and pooled values of loss, IoU and F2 over each model's first ``steps`` batches."""
    rows = batched(scored, batch_size).where(F.col("batch_id") < steps)
    per_batch = rows.groupBy("model_id", "batch_id").agg(
        F.sum("tp").alias("tp"),
        F.sum("fp").alias("fp"),
        F.sum("fn").alias("fn"),
        (F.sum("bce_sum") / F.sum("cells")).alias("loss"),
    ).withColumn("iou", iou_of(F.col("tp"), F.col("fp"), F.col("fn"))).withColumn(
        "f2", f_beta_of(F.col("tp"), F.col("fp"), F.col("fn"))
    )
    agg = per_batch.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg("loss").alias("mean_loss"),
        F.avg("iou").alias("mean_iou"),
        F.avg("f2").alias("mean_f2"),
        F.sum("tp").alias("tp"),
        F.sum("fp").alias("fp"),
        F.sum("fn").alias("fn"),
    )
    return agg.select(
        "model_id",
        "batches",
        "mean_loss",
        "mean_iou",
        "mean_f2",
        iou_of(F.col("tp"), F.col("fp"), F.col("fn")).alias("pooled_iou"),
        f_beta_of(F.col("tp"), F.col("fp"), F.col("fn")).alias("pooled_f2"),
    )


def latest_labelled(preds: DataFrame, labels: DataFrame) -> DataFrame:
    """The latest output of each (labelled image, model), valid or not."""
    latest = P.latest_per_image_model(preds, [c for c in P.PREDICTION_COLUMNS if c not in ("image_id", "model_id")])
    return latest.join(labelled_ids(labels), "image_id", "left_semi")


def worst_predictions(preds: DataFrame, labels: DataFrame, k: int = 10) -> DataFrame:
    """Per model, the ``k`` latest valid outputs with the lowest IoU (ties by image id)."""
    scored = scored_outputs(latest_labelled(preds, labels), labels)
    with_iou = scored.select(
        "model_id", "image_id", "prediction_id", iou_of(F.col("tp"), F.col("fp"), F.col("fn")).alias("iou")
    )
    # row_number <= k lets Spark add a partial group limit before the shuffle,
    # so each task sends at most k rows per model
    w = Window.partitionBy("model_id").orderBy("iou", "image_id", "prediction_id")
    ranked = with_iou.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select(
        "model_id", F.col("position").cast("int").alias("position"), "image_id", "prediction_id", "iou"
    )


def evaluate_predictions(preds: DataFrame, labels: DataFrame) -> DataFrame:
    """Per model over its latest outputs of labelled images: pooled counts, IoU, F2 and mean cross-entropy."""
    latest = latest_labelled(preds, labels)
    invalid = latest.where(~P.is_valid()).groupBy("model_id").agg(F.count(F.lit(1)).alias("invalid"))
    scored = scored_outputs(latest, labels)
    pooled = scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("images"),
        F.sum("tp").alias("tp"),
        F.sum("fp").alias("fp"),
        F.sum("fn").alias("fn"),
        (F.sum("bce_sum") / F.sum("cells")).alias("bce"),
    )
    # every model with a selected output has valid ones (pooled), invalid ones, or both
    out = pooled.join(invalid, "model_id", "full")
    return out.select(
        "model_id",
        F.coalesce("images", F.lit(0)).cast("bigint").alias("images"),
        F.coalesce("invalid", F.lit(0)).cast("bigint").alias("invalid"),
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce("fp", F.lit(0)).cast("bigint").alias("fp"),
        F.coalesce("fn", F.lit(0)).cast("bigint").alias("fn"),
        iou_of(F.col("tp"), F.col("fp"), F.col("fn")).alias("iou"),
        f_beta_of(F.col("tp"), F.col("fp"), F.col("fn")).alias("f2"),
        "bce",
    )


def calibration_report(preds: DataFrame, labels: DataFrame, bins: int = 10) -> DataFrame:
    """Per model and range of predicted probability: cells, those that are ships, and the mean probability.

    A model's probabilities can be trusted where the share of ships is close to
    the mean probability. Latest outputs of labelled images count; ranges
    without a cell have no row.
    """
    cells = attach_truth(latest_labelled(preds, labels), labels).select(
        "model_id",
        F.inline(
            F.expr(
                "concat(transform(logits, _z -> struct(double(_z) AS logit, 1L AS cell, 0L AS ship)), "
                "transform(truth, _i -> struct(double(element_at(logits, _i + 1)) AS logit, 0L AS cell, 1L AS ship)))"
            )
        ),
    )
    chance = 1 / (1 + F.exp(-F.col("logit")))
    binned = cells.withColumn("chance", chance).withColumn("bin", F.least(F.floor(F.col("chance") * bins), F.lit(bins - 1)).cast("int"))
    return binned.groupBy("model_id", "bin").agg(
        F.sum("cell").alias("cells"),
        F.sum("ship").alias("ships"),
        (F.sum(F.col("chance") * F.col("cell")) / F.sum("cell")).alias("mean_probability"),
    )


def compare_models(preds: DataFrame, labels: DataFrame) -> DataFrame:
    """Every two models on the images for which both have a valid latest output.

    Each image weighs the same in the mean IoUs. ``a_better`` and ``b_better``
    compare exact fractions, so equal shares on grids of different size tie.
    An image's outputs meet in one short list, one entry per model.
    """
    scored = scored_outputs(latest_labelled(preds, labels), labels)
    either = F.col("tp") + F.col("fp") + F.col("fn")
    entry = F.struct(
        F.col("model_id").alias("model"),
        iou_of(F.col("tp"), F.col("fp"), F.col("fn")).alias("iou"),
        F.when(either == 0, 1).otherwise(F.col("tp")).alias("part"),
        F.when(either == 0, 1).otherwise(either).alias("whole"),
    )
    found = scored.groupBy("image_id").agg(F.collect_list(entry).alias("m")).select(F.explode("m").alias("a"), "m")
    pairs = found.select("a", F.explode("m").alias("b")).where("a.model < b.model")
    return pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.count(F.lit(1)).alias("images"),
        F.avg("a.iou").alias("mean_iou_a"),
        F.avg("b.iou").alias("mean_iou_b"),
        F.count_if(F.expr("a.part * b.whole > b.part * a.whole")).alias("a_better"),
        F.count_if(F.expr("a.part * b.whole < b.part * a.whole")).alias("b_better"),
    )


def _bands_near_best(cells: DataFrame) -> DataFrame:
    """``(model_id, first_band, last_band, f2_at_zero)``: no threshold outside these bands has the best F2.

    The cells of each band tell the F2 at the band's highest logit. At any
    other logit of the band it is at most what it would be if the band's ships
    all had higher logits than its other cells.
    """
    bands = cells.groupBy("model_id", "band").agg(
        F.sum("cells").alias("cells"),
        F.sum("ships").alias("ships"),
        F.bool_or(F.abs("logit") < float("inf")).alias("has_threshold"),
    )
    higher = Window.partitionBy("model_id").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("model_id")
    bands = bands.select(
        "model_id", "band", "ships", "has_threshold",
        F.coalesce(F.sum("cells").over(higher), F.lit(0)).alias("predicted"),
        F.coalesce(F.sum("ships").over(higher), F.lit(0)).alias("tp"),
        F.sum("ships").over(every).alias("all_ships"),
    )
    fp, more_tp = F.col("predicted") - F.col("tp"), F.col("tp") + F.col("ships")
    bands = bands.withColumn("f2", f_beta_of(F.col("tp"), fp, F.col("all_ships") - F.col("tp")))
    bands = bands.withColumn("most", f_beta_of(more_tp, fp, F.col("all_ships") - more_tp))
    # of bands with equal F2 the highest counts, as the highest of equal thresholds does
    found = F.max(F.when(F.col("has_threshold"), F.struct("f2", "band"))).over(every)
    # a little less than the best F2, as both are rounded
    near = (F.col("most") > F.col("found.f2") * (1 - 1e-9)) | (F.col("band") == F.col("found.band"))
    return bands.withColumn("found", found).withColumn("near", near).groupBy("model_id").agg(
        F.min(F.when(F.col("near"), F.col("band"))).alias("first_band"),
        F.max(F.when(F.col("near"), F.col("band"))).alias("last_band"),
        F.max(F.when(F.col("band") == 0, F.col("f2"))).alias("f2_at_zero"),
    )


def tune_threshold(preds: DataFrame, labels: DataFrame) -> DataFrame:
    """Per model, a logit threshold with the best pooled pixel F2 over all real thresholds.

    A cell is predicted when its logit is above the threshold, so only the
    logits themselves, 0 and one value below all logits can matter. Cells are
    first counted per band of logits, of which a model has at most 2,049. That
    tells which bands may hold the best threshold; cells above and below them
    need no counts per logit. The others are counted per distinct logit, and
    the counts above each logit are summed in two steps: over value ranges, of
    which a model has at most 131,073, and inside each range. No task holds
    all logits of a model.
    """
    # outputs of no model get no threshold; left out at once, the outputs are shuffled alike
    # for their cells and for their grids, so Spark does it once
    preds = preds.where(F.col("model_id").isNotNull())
    # an even threshold at 0 is always a candidate, also where no cell has that logit
    cells = attach_truth(latest_labelled(preds, labels), labels).where(F.size("logits") > 0).select(
        "model_id",
        F.inline(
            F.expr(
                "concat(transform(logits, _z -> struct(double(_z) AS logit, 1L AS cells, 0L AS ships)), "
                "transform(truth, _i -> struct(double(element_at(logits, _i + 1)) AS logit, 0L AS cells, 1L AS ships)), "
                "array(struct(0D AS logit, 0L AS cells, 0L AS ships)))"
            )
        ),
    )

    def ranges(per_unit: int) -> Column:
        """Numbers of value ranges that rise with the logit; 0 is the highest logit of range 0."""
        near = "greatest(-1e6D, least(1e6D, logit))"
        return F.expr(f"CAST(ceil({near} / (1 + abs({near})) * {per_unit}) AS INT)")

    cells = cells.withColumn("band", ranges(1024))
    # one row per model
    placed = cells.join(F.broadcast(_bands_near_best(cells)), "model_id")
    logit = (
        F.when(F.col("band") > F.col("last_band"), float("inf"))
        .when(F.col("band") < F.col("first_band"), float("-inf"))
        .otherwise(F.col("logit") + F.lit(0.0))
    )
    counted = (
        placed.groupBy("model_id", "f2_at_zero", logit.alias("logit"))
        .agg(F.sum("cells").alias("cells"), F.sum("ships").alias("ships"))
        .withColumn("span", ranges(65536))
    )
    spans = counted.groupBy("model_id", "span").agg(F.sum("cells").alias("cells"), F.sum("ships").alias("ships"))
    higher = Window.partitionBy("model_id").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("model_id")
    spans = spans.select(
        "model_id",
        "span",
        F.coalesce(F.sum("cells").over(higher), F.lit(0)).alias("cells_higher"),
        F.coalesce(F.sum("ships").over(higher), F.lit(0)).alias("ships_higher"),
        F.sum("ships").over(every).alias("all_ships"),
    )
    inside = Window.partitionBy("model_id", "span").orderBy(F.desc("logit")).rowsBetween(Window.unboundedPreceding, 0)
    summed = counted.select(
        "model_id", "f2_at_zero", "span", "logit", "cells", "ships",
        F.sum("cells").over(inside).alias("cells_to"), F.sum("ships").over(inside).alias("ships_to"),
    ).join(spans, ["model_id", "span"])
    # each logit as the threshold leaves out its own cells; a value just below takes them in,
    # which is a threshold of its own only below the lowest logit
    at = "struct(logit AS threshold, cells_higher + cells_to - cells AS predicted, ships_higher + ships_to - ships AS tp)"
    below = "struct(logit - abs(logit) - 1 AS threshold, cells_higher + cells_to AS predicted, ships_higher + ships_to AS tp)"
    finite = summed.where(F.abs("logit") < float("inf"))
    lowest = finite.groupBy("model_id", "f2_at_zero", "all_ships").agg(F.min_by(F.expr(below), "logit").alias("c"))
    tried = finite.select("model_id", "f2_at_zero", "all_ships", F.expr(at).alias("c")).unionByName(lowest).select(
        "model_id",
        "f2_at_zero",
        "c.threshold",
        "c.tp",
        (F.col("c.predicted") - F.col("c.tp")).alias("fp"),
        (F.col("all_ships") - F.col("c.tp")).alias("fn"),
    ).withColumn("f2", f_beta_of(F.col("tp"), F.col("fp"), F.col("fn")))
    best = tried.groupBy("model_id", "f2_at_zero").agg(
        F.max_by(F.struct("threshold", "tp", "fp", "fn"), F.struct("f2", "threshold")).alias("b"),
        F.max("f2").alias("best_f2"),
    )
    return best.select("model_id", "b.*", "best_f2", "f2_at_zero")
