"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

import os

from sparkseg.plans import labels
from tests import bruteforce as B


def test_area_quantiles_within_rank_bound(spark, medium):
    rows = [
        (r["image_id"], r["encoded_pixels"])
        for r in spark.read.parquet(os.path.join(medium, "ship_masks.parquet")).collect()
    ]
    areas = []
    for image_id, rle in rows:
        if image_id is None or not B.is_ship(rle):
            continue
        covered = set()
        for lo, hi in B.runs(rle):
            covered.update(range(lo, hi))
        if covered:
            areas.append(len(covered))
    areas.sort()
    n = len(areas)
    for r in labels.approx_ship_area_quantiles(spark, medium).collect():
        lo_rank, hi_rank = (r["q"] - 0.01) * n, (r["q"] + 0.01) * n
        ranks = [i + 1 for i, a in enumerate(areas) if a == r["area"]]
        assert ranks, f"{r['area']} is not a ship area"
        assert any(lo_rank <= k <= hi_rank for k in ranks), (r["q"], r["area"])


def test_distinct_images_within_five_percent(spark, medium):
    masks = spark.read.parquet(os.path.join(medium, "ship_masks.parquet"))
    logits = spark.read.parquet(os.path.join(medium, "pixel_logits.parquet"))
    exact = {
        "labels": masks.where("image_id is not null").select("image_id").distinct().count(),
        "predictions": logits.select("image_id").distinct().count(),
    }
    for r in labels.approx_distinct_images(spark, medium).collect():
        assert abs(r["images"] - exact[r["source"]]) <= 0.05 * exact[r["source"]]
