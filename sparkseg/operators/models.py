"""Model scoring and fitting on the cluster.

A user-supplied model is a factory: a function of no arguments that loads
the model and returns a callable. Spark calls the factory once per Python
worker, not per row, and feeds the callable Arrow batches of samples.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from sparkseg.functions import draws as D
from sparkseg.operators import metrics as E
from sparkseg.operators import sampling as S
from sparkseg.operators.images import arrow_rows
from sparkseg.sources.writers import stored

PATCH = 5

#: A fit over more samples than this begins at the best weights of about so many of them.
START_SAMPLES = 4096


def score_images(
    samples: DataFrame,
    make_predict_fn,
    height: int,
    width: int,
    input_shape: tuple[int, int, int] = (32, 32, 3),
    batch_size: int = 64,
) -> DataFrame:
    """Run a segmentation model over samples; one logit grid per sample.

    ``make_predict_fn()`` returns ``predict(images)`` taking a float array of
    shape ``(n, *input_shape)`` and returning logits of shape
    ``(n, height*width)`` (or ``(n, height, width)``), row-major. The model is
    built once per Python worker. ``input_shape`` is the samples' own
    ``(height, width, channels)``, as they were built; it is not read from the
    data, which would run the whole sample pipeline an extra time.
    """

    def factory():
        predict = make_predict_fn()

        def run(images: np.ndarray) -> np.ndarray:
            out = np.asarray(predict(images), dtype=np.float32)
            return out.reshape(out.shape[0], -1)

        return run

    udf = predict_batch_udf(
        factory, return_type=ArrayType(FloatType()), batch_size=batch_size, input_tensor_shapes=[list(input_shape)]
    )
    return samples.select(
        "image_id",
        "path",
        F.lit(height).alias("height"),
        F.lit(width).alias("width"),
        udf("pixels").alias("logits"),
    )


class PixelClassifier(NamedTuple):
    """A linear classifier of single pixels by their neighbourhood."""

    weights: np.ndarray  # of the neighbourhood's values, row-major and channel-last, and of the constant
    patch: int

    def logits(self, pixels: np.ndarray, height: int, width: int) -> np.ndarray:
        return neighbourhoods(pixels, height, width, self.patch) @ self.weights


def neighbourhoods(pixels: np.ndarray, height: int, width: int, patch: int = PATCH) -> np.ndarray:
    """One row per pixel: its zero-padded ``patch x patch x 3`` surroundings, and a one for the constant."""
    r = patch // 2
    padded = np.pad(np.asarray(pixels, np.float64).reshape(height, width, 3), ((r, r), (r, r), (0, 0)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, (patch, patch), axis=(0, 1))
    found = windows.transpose(0, 1, 3, 4, 2).reshape(height * width, patch * patch * 3)
    return np.hstack([found, np.ones((len(found), 1))])


def _loss_sums(samples: DataFrame, model: PixelClassifier) -> tuple[float, float, float, np.ndarray, np.ndarray]:
    """Pixels, foreground pixels, and the loss with its first and second derivatives, summed over all samples.

    Each task adds up its samples and returns one number per place of the
    result, so that no pixel leaves the worker.
    """
    n = len(model.weights)

    def run(batches):
        total = np.zeros(3 + n + n * n)
        for batch in batches:
            for row in arrow_rows(batch):
                x = neighbourhoods(row["pixels"], row["height"], row["width"], model.patch)
                y = np.asarray(row["mask"], np.float64)
                z = x @ model.weights
                p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
                total[:3] += len(y), y.sum(), (np.logaddexp(0, z) - z * y).sum()
                total[3 : 3 + n] += x.T @ (p - y)
                x *= np.sqrt(p * (1 - p))[:, None]  # a product with itself takes half the work
                total[3 + n :] += (x.T @ x).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = samples.select("height", "width", "pixels", "mask").mapInArrow(run, "place bigint, value double")
    total = np.zeros(3 + n + n * n)
    for place, value in sums.groupBy("place").agg(F.sum("value")).collect():  # a few thousand numbers
        total[place] = value
    return total[0], total[1], total[2], total[3 : 3 + n], total[3 + n :].reshape(n, n)


def fit_pixel_classifier(
    samples: DataFrame, patch: int = PATCH, penalty: float = 1e-4, max_iter: int = 30, start_samples: int = START_SAMPLES
) -> tuple[PixelClassifier, float]:
    """Logistic regression over all pixels of the samples by Newton's method, and their share of foreground.

    ``penalty`` times half the squared weights, the constant's left out, is
    added to the mean loss. Every step is one pass over the samples. The loss
    has one minimum, wherever the steps begin: with many samples they begin at
    the minimum over about ``start_samples`` of them, which leaves a few steps
    over all instead of a dozen.
    """
    model = PixelClassifier(np.zeros(patch * patch * 3 + 1), patch)
    share = start_samples / max(1, samples.count())
    if share < 1:
        # copies of an image differ in their path, so they are drawn one by one
        told = [c for c in samples.columns if c not in ("pixels", "mask")]
        drawn = samples.where(D.uniform(S.SEED, "start", F.to_json(F.struct(*told))) < share)
        start, rate = _newton(stored(drawn, "start_samples"), model, penalty, max_iter)
        if 0 < rate < 1:  # else the constant has no best weight there
            model = start
    return _newton(samples, model, penalty, max_iter)


def _newton(samples: DataFrame, model: PixelClassifier, penalty: float, max_iter: int) -> tuple[PixelClassifier, float]:
    """Newton's steps from ``model`` until the loss over all samples stays, and the share of foreground."""
    before = model
    shrink = np.full(len(model.weights), penalty)
    shrink[-1] = 0.0
    lowest, rate = math.inf, 0.0
    for _ in range(max_iter):
        pixels, foreground, loss, slope, bend = _loss_sums(samples, model)
        if not pixels:
            return model, 0.0
        rate = foreground / pixels
        loss = loss / pixels + shrink @ model.weights**2 / 2
        if loss > lowest + 1e-9:  # the step went too far
            model = model._replace(weights=(model.weights + before.weights) / 2)
            continue
        if lowest - loss < 1e-7:
            break
        lowest, before = loss, model
        slope = slope / pixels + shrink * model.weights
        step = np.linalg.lstsq(bend / pixels + np.diag(shrink + 1e-9), slope, rcond=None)[0]
        if slope @ step / 2 < 1e-7:  # what the step would gain: no need to pass over the samples for it
            break
        model = model._replace(weights=model.weights - step)
    return before, rate


def fit_segmenter(
    samples: DataFrame, fraction: float = 0.2, seed: int = S.SEED, max_iter: int = 30
) -> tuple[PixelClassifier, DataFrame]:
    """Fit a per-pixel logistic regression on 5x5 neighbourhoods and score held-out samples.

    Samples are split by image (exact unstratified split). Returns the fitted
    model and one row per held-out sample with its logit grid, confusion
    counts, IoU, mean cross-entropy and the cross-entropy of a constant
    predictor at the training foreground rate, for comparison.
    """
    split = S.random_split(samples.select("image_id").distinct(), fraction, seed)
    # the solver passes over the samples several times, so they are built once
    held_apart = stored(samples.join(split, "image_id"), "segmenter_samples")
    model, rate = fit_pixel_classifier(held_apart.where(F.col("split") == "train"), max_iter=max_iter)

    def score(batches):
        for batch in batches:
            rows = list(arrow_rows(batch))
            logits = [model.logits(r["pixels"], r["height"], r["width"]).astype(np.float32) for r in rows]
            truth = [np.flatnonzero(r["mask"]).astype(np.int32) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(logits, pa.list_(pa.float32())), pa.array(truth, pa.list_(pa.int32()))],
                [*kept, "logits", "truth"],
            )

    kept = ["image_id", "path", "height", "width"]
    held = held_apart.where(F.col("split") == "validation").select(*kept, "pixels", "mask")
    scored = held.mapInArrow(score, "image_id string, path string, height int, width int, logits array<float>, truth array<int>")
    stats = E.with_cell_stats(scored)
    p = min(max(rate, 1e-6), 1 - 1e-6)
    foreground = F.col("tp") + F.col("fn")
    constant = (foreground * -math.log(p) + (F.col("cells") - foreground) * -math.log(1 - p)) / F.col("cells")
    return model, stats.select(
        *kept,
        "logits",
        "tp",
        "fp",
        "fn",
        E.iou_of(F.col("tp"), F.col("fp"), F.col("fn")).alias("iou"),
        (F.col("bce_sum") / F.col("cells")).alias("bce"),
        constant.alias("constant_bce"),
    )
