"""Sampling, splitting and batching: exact sizes, disjoint and complete splits,
reproducible draws that do not depend on partitioning."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkseg.operators import labels as L
from sparkseg.operators import sampling as S
from sparkseg.plans import training
from sparkseg.sources.tables import read_labels


@pytest.fixture(scope="module")
def images(spark, medium):
    return S.manifest_flags(L.image_summary(read_labels(spark, medium))).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_sample_is_exact_and_stable(images):
    n = images.count()
    chosen = S.sample_images(images, 100)
    ids = [r["image_id"] for r in chosen.collect()]
    assert len(ids) == len(set(ids)) == min(100, n)
    assert rows(chosen, "image_id") == rows(S.sample_images(images.repartition(7), 100), "image_id")
    assert S.sample_images(images, 0).count() == n
    assert S.sample_images(images, 10 * n).count() == n


def test_shuffle_is_a_permutation_per_epoch(images):
    n = images.count()
    first = dict(rows(S.shuffle_images(images, epoch=0), "image_id", "position"))
    assert sorted(first.values()) == list(range(1, n + 1))
    assert first == dict(rows(S.shuffle_images(images.repartition(3), epoch=0), "image_id", "position"))
    assert first != dict(rows(S.shuffle_images(images, epoch=1), "image_id", "position"))


def test_balance_is_half_and_half(images):
    ships = images.where("has_ship").count()
    out = S.balance_classes(images)
    got = out.collect()
    assert len(got) == 2 * ships
    assert sum(r["has_ship"] for r in got) == ships
    assert sorted(r["position"] for r in got) == list(range(1, 2 * ships + 1))
    assert len({r["image_id"] for r in got}) == 2 * ships


def test_undersample_fails_without_enough_empty_images(spark):
    few = spark.createDataFrame([("a", True), ("b", True), ("c", False)], "image_id string, has_ship boolean")
    with pytest.raises(ValueError):
        S.undersample_empty(few)


def test_stratified_quotas():
    # 10 ship and 30 empty images, f = 0.2: V = 8, shared 2 and 6
    assert S.stratified_quotas(10, 30, 0.2) == (2, 6)
    # 1 and 1, f = 0.5: V = 1, equal remainders: the ship class gets it
    assert S.stratified_quotas(1, 1, 0.5) == (1, 0)
    # V = ceil(0.2 * 7) = 2 shared 3/7 and 4/7 of 2: 0.857 and 1.143; remainders 0.857 and 0.143
    assert S.stratified_quotas(3, 4, 0.2) == (1, 1)
    assert S.stratified_quotas(0, 0, 0.2) == (0, 0)


def test_stratified_split_is_exact(images):
    ships = images.where("has_ship").count()
    empties = images.count() - ships
    got = Counter((r["has_ship"], r["split"]) for r in S.stratified_split(images).collect())
    q_ship, q_empty = S.stratified_quotas(ships, empties, 0.2)
    assert got[(True, "validation")] == q_ship
    assert got[(False, "validation")] == q_empty
    assert q_ship + q_empty == math.ceil(0.2 * (ships + empties))
    assert got[(True, "train")] + got[(False, "train")] == ships + empties - q_ship - q_empty


def test_random_split_is_exact(images):
    n = images.count()
    got = Counter(r["split"] for r in S.random_split(images).collect())
    assert got["validation"] == math.floor(0.15 * n)
    assert got["train"] == n - got["validation"]


def test_batches_in_id_order(images):
    out = S.assign_batches(images, 32).orderBy("image_id").collect()
    for rank, r in enumerate(out):
        assert (r["batch_id"], r["batch_pos"]) == (rank // 32, rank % 32)
    assert S.take_batches(S.assign_batches(images, 32), 3).count() == min(96, len(out))


def test_train_val_plan(images):
    ships = images.where("has_ship").count()
    empties = images.count() - ships
    q_ship, q_empty = S.stratified_quotas(ships, empties, 0.2)
    plan = S.train_val_plan(images).collect()
    val = [r for r in plan if r["split"] == "validation"]
    train = [r for r in plan if r["split"] == "train"]
    assert len(val) == q_ship + q_empty
    assert sum(r["has_ship"] for r in train) == ships - q_ship
    assert sum(not r["has_ship"] for r in train) == ships - q_ship
    for part in (val, train):
        ranks = sorted(r["batch_id"] * 32 + r["batch_pos"] for r in part)
        assert ranks == list(range(len(part)))
    split = dict(rows(S.stratified_split(images), "image_id", "split"))
    assert all(split[r["image_id"]] == r["split"] for r in plan)


def test_ranks_keep_null_groups(spark):
    from sparkseg.operators.ranking import rank_rows

    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2), ("a", 5), (None, 2)], "g string, v int")
    ranked = rank_rows(df, ["v"], within=["g"], name="r", few_groups=False).collect()
    out = [(r["g"], r["v"], r["r"]) for r in ranked]
    assert sorted(out, key=lambda t: (t[0] or "", t[1])) == [
        (None, 1, 1), (None, 2, 2), (None, 3, 3), ("a", 2, 1), ("a", 5, 2)
    ]


def test_ranks_split_a_big_group_over_partitions(spark):
    from sparkseg.operators.ranking import rank_rows

    df = spark.range(5000).select((F.col("id") % 2 == 0).alias("g"), (F.col("id") * 7919 % 5000).alias("v"))
    out = rank_rows(df, ["v"], within=["g"], name="r", num_partitions=16)
    for g in (True, False):
        ranked = sorted((r["v"], r["r"]) for r in out.where(F.col("g") == g).collect())
        assert [r for _, r in ranked] == list(range(1, 2501))


@pytest.fixture(scope="module")
def many_images(spark):
    """Enough rows for Spark to sample only some of them when it chooses ranges."""
    rows = spark.range(400_000, numPartitions=16)
    return rows.select(
        F.format_string("%09x.jpg", F.col("id")).alias("image_id"), (F.col("id") % 5 == 0).alias("has_ship"), F.rand(1).alias("carried")
    )


def test_ranks_are_exact_on_many_rows_with_carried_columns(spark, many_images):
    from sparkseg.operators.ranking import rank_rows

    out = rank_rows(many_images.withColumn("k", F.md5("image_id")), ["k"], name="r", num_partitions=16)
    found = out.groupBy("r").agg(F.first("carried"), F.count(F.lit(1)).alias("n")).agg(F.count("r"), F.min("r"), F.max("r"), F.max("n")).first()
    assert tuple(found) == (400_000, 1, 400_000, 1)


def test_balanced_classes_are_exact_on_many_rows(spark, many_images):
    out = S.balance_classes(many_images)
    found = out.agg(F.count("carried"), F.count_distinct("position"), F.max("position"), F.count_if("has_ship")).first()
    assert tuple(found) == (160_000, 160_000, 160_000, 80_000)


def test_train_val_plan_is_exact_on_many_rows(spark, many_images):
    place = F.col("batch_id") * 32 + F.col("batch_pos")
    out = S.train_val_plan(many_images).groupBy("split").agg(F.count("has_ship"), F.count_distinct(place), F.max(place))
    assert {tuple(r) for r in out.collect()} == {("train", 128_000, 128_000, 127_999), ("validation", 80_000, 80_000, 79_999)}


def test_stored_samples_keep_every_picture_of_a_name(spark, medium, tmp_path):
    files = spark.read.parquet(f"{medium}/scene_files.parquet")
    labels = spark.read.parquet(f"{medium}/ship_masks.parquet")
    before = training.write_dataset(spark, medium).toPandas()
    ship, other = before[before["has_ship"]].sort_values("path")["path"].iloc[[0, -1]]
    name = ship.rsplit("/", 1)[-1]
    # made up for the test: another picture under the name of a ship image, and a copy of each
    added = [files.where(F.col("path") == p).withColumn("path", F.lit(f"zz{k}/{name}")) for k, p in enumerate([other, other, ship])]
    files.union(added[0]).union(added[1]).union(added[2]).write.parquet(f"{tmp_path}/scene_files.parquet")
    labels.write.parquet(f"{tmp_path}/ship_masks.parquet")
    after = training.write_dataset(spark, str(tmp_path)).toPandas()
    assert sorted(after["path"]) == sorted([*before["path"], f"zz0/{name}"])
    assert after[after["image_id"] == name]["split"].nunique() == 1
    assert list(after.columns) == list(before.columns)
    for _, own in after.groupby("split"):
        assert sorted(32 * own["batch_id"] + own["batch_pos"]) == list(range(len(own)))


def test_training_set_augments_only_what_is_trained_on(spark, medium):
    plain = training.write_dataset(spark, medium).toPandas().set_index("path")
    ready = training.prepare_training_set(spark, medium).toPandas().set_index("path").loc[plain.index]
    assert set(plain["split"]) == {"train", "validation"}
    for column in ("image_id", "has_ship", "split", "batch_id", "batch_pos"):
        assert (ready[column] == plain[column]).all()
    changed = 0
    for path, before in plain.iterrows():
        after = ready.loc[path]
        same = np.allclose(after["pixels"], before["pixels"], atol=1e-6)
        if before["split"] == "validation":
            assert same and list(after["mask"]) == list(before["mask"])
        else:  # flips and turns move the ship's cells and lose none
            assert sum(after["mask"]) == sum(before["mask"]) and 0 <= min(after["pixels"]) <= max(after["pixels"]) <= 1
            changed += not same
    assert changed == (plain["split"] == "train").sum()
