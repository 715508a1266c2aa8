"""A hot key: one image holding a third of all label rows.

Results must stay whole and exact, and the work on the hot image must be
spread over many groups rather than one.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sparkseg.operators import labels as L
from sparkseg.operators import masks as M
from sparkseg.operators import sampling as S
from tests import bruteforce as B

SCHEMA = "image_id string, encoded_pixels string"
HOT = "hot.jpg"


def ship_rle(rng):
    """A small ship: a few short runs in neighbouring columns (made up for the test)."""
    col, row = rng.randrange(0, 760), rng.randrange(0, 760)
    width, height = rng.randrange(1, 6), rng.randrange(1, 9)
    return " ".join(f"{(col + c) * 768 + row + 1} {height}" for c in range(width))


@pytest.fixture(scope="module")
def hot_rows():
    rng = random.Random(7)
    rows = []
    for i in range(1200):
        name = f"{i:09x}.jpg"
        rows.append((name, ship_rle(rng) if i % 5 == 0 else None))
    rows += [(HOT, ship_rle(rng)) for _ in range(600)]
    rows += rows[-50:]  # repeated rows of the hot image
    return rows


@pytest.fixture(scope="module")
def hot_df(spark, hot_rows):
    return spark.createDataFrame(hot_rows, SCHEMA).repartition(6)


def test_hot_image_holds_a_third(hot_rows):
    share = sum(1 for i, _ in hot_rows if i == HOT) / len(hot_rows)
    assert share > 0.33


def test_union_and_counts_are_exact(hot_df, hot_rows):
    expect = {i: B.intervals(p) for i, p in B.pixels(hot_rows).items() if p}
    got = defaultdict(list)
    for r in M.union_masks(hot_df).collect():
        got[r.image_id].append((r.lo, r.hi))
    assert {k: sorted(v) for k, v in got.items()} == expect
    counts = {r.image_id: r.ship_count for r in L.ships_per_image(hot_df).collect()}
    assert counts == dict(B.ship_counts(hot_rows))


def test_hot_image_is_spread_over_columns(hot_df):
    runs = M.label_runs(hot_df).where(F.col("image_id") == HOT)
    columns = M.column_pieces(runs, ["image_id"]).select("col").distinct().count()
    assert columns > 100


def test_areas_are_exact_and_runs_are_shuffled_in_bands(spark, hot_rows):
    long_runs = [("long.jpg", "1 589824"), ("long.jpg", "700 5000 3000 10"), ("edge.jpg", "2300 9 3072 1"), (HOT, "3070 3080")]
    odd = [(None, "1 5"), ("odd.jpg", "5 x"), ("odd.jpg", "0 4"), ("odd.jpg", " "), ("odd.jpg", None), ("past.jpg", "589820 50")]
    rows = hot_rows + long_runs * 2 + odd
    areas = M.mask_area(spark.createDataFrame(rows, SCHEMA))
    assert {r.image_id: r.area for r in areas.collect()} == {i: len(p) for i, p in B.pixels(rows).items() if p}
    # one shuffle of runs, with their length; the other has one area per image and task
    plan = areas._jdf.queryExecution().sparkPlan().toString().split("\n")
    assert sum("REPARTITION_BY_COL" in line for line in plan) == 1
    physical = areas._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert physical.count("Exchange hashpartitioning") == 2


def test_exact_ranks_within_a_hot_group(spark, hot_df):
    images = S.manifest_flags(L.image_summary(hot_df))
    out = S.shuffle_images(images).collect()
    assert sorted(r["position"] for r in out) == list(range(1, len(out) + 1))
    runs = M.rle_to_runs(hot_df).where(F.col("image_id") == HOT).select("instance").distinct().collect()
    assert sorted(r["instance"] for r in runs) == list(range(650))
