"""Model jobs: merges of model outputs, and the fitted per-pixel classifier."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkseg.operators import predictions as P
from sparkseg.plans import models
from sparkseg.plans.predictions import LATEST_COLUMNS
from sparkseg.sources.tables import read_predictions


def rows(df):
    return sorted(tuple(r) for r in df.select("image_id", "model_id", *LATEST_COLUMNS).collect())


def test_merge_is_order_free_and_idempotent(spark, medium):
    preds = read_predictions(spark, medium)
    early = preds.where(F.col("prediction_id") % 3 == 0)
    late = preds.where(F.col("prediction_id") % 3 != 0)
    whole = P.merge_latest(None, preds, LATEST_COLUMNS)
    one_way = P.merge_latest(P.merge_latest(None, early, LATEST_COLUMNS), late, LATEST_COLUMNS)
    other_way = P.merge_latest(P.merge_latest(None, late, LATEST_COLUMNS), early, LATEST_COLUMNS)
    twice = P.merge_latest(whole, preds, LATEST_COLUMNS)
    assert rows(whole) == rows(one_way) == rows(other_way) == rows(twice)


def test_fitted_segmenter_beats_a_constant(spark, medium):
    held_out = models.fit_segmenter(spark, medium).agg(
        F.avg("bce").alias("model"), F.avg("constant_bce").alias("constant"), F.count(F.lit(1)).alias("n")
    ).first()
    assert held_out["n"] > 0
    assert held_out["model"] < held_out["constant"]


def test_classifier_meets_the_best_weights(spark):
    import numpy as np

    from sparkseg.operators import models as Mo

    draw = np.random.default_rng(3)
    rows = []
    for k in range(40):
        pixels = draw.random((6, 5, 3)).astype(np.float32)
        chance = 1 / (1 + np.exp(6 - 12 * pixels[..., 0]))
        rows.append((str(k), 6, 5, pixels.ravel().tolist(), (draw.random((6, 5)) < chance).astype(int).ravel().tolist()))
    samples = spark.createDataFrame(rows, "image_id string, height int, width int, pixels array<float>, mask array<tinyint>")
    model, rate = Mo.fit_pixel_classifier(samples.repartition(4), patch=1)
    assert rate == np.mean([r[4] for r in rows])
    # at the minimum the slope of the loss is zero
    x = np.vstack([Mo.neighbourhoods(np.array(r[3]), 6, 5, 1) for r in rows])
    y = np.concatenate([r[4] for r in rows])
    slope = x.T @ (1 / (1 + np.exp(-x @ model.weights)) - y) / len(y) + 1e-4 * model.weights * [1, 1, 1, 0]
    assert abs(slope).max() < 1e-3 and model.weights[0] > 5 * abs(model.weights[1:3]).max()
    assert Mo.fit_pixel_classifier(samples.limit(0))[1] == 0.0


def test_a_fit_over_many_samples_takes_few_steps_over_all(spark, monkeypatch):
    import numpy as np

    from sparkseg.operators import models as Mo

    draw = np.random.default_rng(5)
    rows = []
    for k in range(400):
        pixels = draw.random((6, 5, 3)).astype(np.float32)
        chance = 1 / (1 + np.exp(9 - 14 * pixels[..., 0]))
        rows.append((str(k), 6, 5, pixels.ravel().tolist(), (draw.random((6, 5)) < chance).astype(int).ravel().tolist()))
    samples = spark.createDataFrame(rows, "path string, height int, width int, pixels array<float>, mask array<tinyint>")
    samples = samples.repartition(2).cache()
    seen, sums = [], Mo._loss_sums
    monkeypatch.setattr(Mo, "_loss_sums", lambda *args: seen.append(sums(*args)) or seen[-1])
    whole, rate = Mo.fit_pixel_classifier(samples, patch=1)
    steps = len(seen)
    seen.clear()
    model, same_rate = Mo.fit_pixel_classifier(samples, patch=1, start_samples=100)
    over_all = [found for found in seen if found[0] == 400 * 30]
    assert len(over_all) <= steps / 2 and len(seen) > len(over_all)
    assert same_rate == rate
    np.testing.assert_allclose(model.weights, whole.weights, atol=0.02)
    samples.unpersist()


def test_score_images_applies_the_model_to_each_sample(spark, small):
    import numpy as np

    from sparkseg.operators import models as Mo
    from sparkseg.plans import scenes

    def make():
        # made up for the test: a fixed per-pixel linear model on 32 x 32 RGB samples
        weights = np.array([0.5, -1.0, 2.0])

        def predict(images):
            return images @ weights - 0.25

        return predict

    samples = scenes.samples(spark, small).limit(20).cache()
    by_path = {r["path"]: r for r in samples.collect()}
    scored = Mo.score_images(samples, make, 32, 32, input_shape=(32, 32, 3), batch_size=7).collect()
    assert len(scored) == len(by_path)
    for r in scored:
        img = np.asarray(by_path[r["path"]]["pixels"], dtype=np.float32).reshape(32, 32, 3)
        want = (img @ np.array([0.5, -1.0, 2.0]) - 0.25).reshape(-1)
        np.testing.assert_allclose(np.asarray(r["logits"]), want, rtol=1e-5, atol=1e-5)
        assert (r["height"], r["width"]) == (32, 32)


def test_rows_of_promptable_outputs():
    import numpy as np
    import pytest

    from sparkseg.operators.prompts import mask_rows

    two = np.arange(24.0).reshape(2, 3, 4)
    first, second = mask_rows({"masks": two, "scores": [0.9, 0.1], "extra": {"steps": 2}})
    assert first[:3] == (0, 3, 4) and first[4:] == (0.9, {"steps": "2"})
    assert second[3].tolist() == two[1].ravel().tolist() and second[4] == 0.1
    assert [row[4:] for row in mask_rows({"masks": two})] == [(None, {}), (None, {})]
    with pytest.raises(ValueError):
        mask_rows({"masks": two[0]})
    with pytest.raises(ValueError):
        mask_rows({"masks": two, "scores": [0.5]})
