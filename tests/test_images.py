"""Image operators: worked examples, symmetry laws, and the fused augmentation
checked against a plain step-by-step NumPy computation."""

from __future__ import annotations

import colorsys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkseg.functions import grids as G
from sparkseg.functions import raster as X
from sparkseg.operators import images as I
from sparkseg.operators import metrics as E
from sparkseg.plans import scenes


def grid_frame(spark, values, h, w):
    return spark.createDataFrame([(list(map(float, values)), h, w)], "v array<double>, h int, w int")


def one(df, expr):
    return df.select(expr.alias("out")).first()["out"]


def test_bilinear_example(spark):
    df = grid_frame(spark, [0, 100], 1, 2)
    assert one(df, G.bilinear(F.col("v"), F.col("h"), F.col("w"), 1, 4, 1)) == pytest.approx([0, 25, 75, 100])
    assert X.bilinear(np.array([[[0.0], [100.0]]]), 1, 4).reshape(-1) == pytest.approx([0, 25, 75, 100])


def test_flips_and_turn_examples(spark):
    df = grid_frame(spark, [1, 2, 3, 4, 5, 6], 2, 3)
    v, h, w = F.col("v"), F.col("h"), F.col("w")
    assert one(df, G.flip_horizontal(v, h, w, 1)) == [3, 2, 1, 6, 5, 4]
    assert one(df, G.flip_vertical(v, h, w, 1)) == [4, 5, 6, 1, 2, 3]
    assert one(df, G.rotate_quarter(v, h, w, F.lit(1), 1)) == [3, 6, 2, 5, 1, 4]


def test_symmetry_laws(spark):
    values = list(range(2 * 3 * 3))
    df = grid_frame(spark, values, 2, 3)
    v, h, w = F.col("v"), F.col("h"), F.col("w")
    twice = G.flip_horizontal(G.flip_horizontal(v, h, w, 3), h, w, 3)
    assert one(df, twice) == values
    turned = v
    hh, ww = h, w
    for _ in range(4):
        turned = G.rotate_quarter(turned, hh, ww, F.lit(1), 3)
        hh, ww = ww, hh
    assert one(df, turned) == values


def test_colour_examples():
    pixel = np.array([[[0.8, 0.4, 0.2]]])
    assert X.adjust_hue(pixel, 0.1).reshape(-1) == pytest.approx([0.8, 0.76, 0.2], abs=1e-9)
    assert X.adjust_saturation(pixel, 1.2).reshape(-1) == pytest.approx([0.8, 0.32, 0.08], abs=1e-9)
    grey = np.array([[[0.3, 0.3, 0.3]]])
    assert X.adjust_hue(grey, 0.07).reshape(-1) == pytest.approx([0.3, 0.3, 0.3])
    two = np.array([[[0.2, 0.5, 0.5], [0.6, 0.5, 0.5]]])
    assert X.adjust_contrast(two, 1.2)[..., 0].reshape(-1) == pytest.approx([0.16, 0.64])


def test_overlay_example(spark):
    df = spark.createDataFrame(
        [("p", [0.8, 0.4, 0.2, 0.8, 0.4, 0.2], [1, 0])], "path string, pixels array<float>, mask array<tinyint>"
    )
    out = I.overlay_masks(df).first()["pixels"]
    assert out == pytest.approx([0.9, 0.2, 0.1, 0.8, 0.4, 0.2], abs=1e-6)


def test_loss_examples(spark):
    # logits [2, -1, 0.5, 0, -3, 1] against labels [1, 1, 0, 1, 0, 1]: the labelled cells are 0, 1, 3, 5
    df = spark.createDataFrame(
        [([2.0, -1.0, 0.5, 0.0, -3.0, 1.0], [0, 1, 3, 5])], "logits array<float>, truth array<int>"
    )
    row = E.with_cell_stats(df).first()
    assert row["bce_sum"] / 6 == pytest.approx(0.578210, abs=1e-6)
    assert row["focal_sum"] / 6 == pytest.approx(0.084674, abs=1e-6)
    assert (row["tp"], row["fp"], row["fn"], row["tn"]) == (2, 1, 2, 1)


def hsv_step(img, fn):
    out = np.empty_like(img)
    for y in range(img.shape[0]):
        for x in range(img.shape[1]):
            h, s, v = colorsys.rgb_to_hsv(*img[y, x])
            out[y, x] = colorsys.hsv_to_rgb(*fn(h, s, v))
    return out


def augment_by_steps(img, mask, r):
    """The augmentation written out step by step from its definition."""
    if r["flip_h"]:
        img, mask = img[:, ::-1], mask[:, ::-1]
    if r["flip_v"]:
        img, mask = img[::-1], mask[::-1]
    img, mask = np.rot90(img, r["k"]), np.rot90(mask, r["k"])
    img = img + r["delta"]
    means = img.mean(axis=(0, 1), keepdims=True)
    img = (img - means) * r["contrast"] + means
    img = hsv_step(img, lambda h, s, v: ((h + r["hue"]) % 1.0, s, v))
    img = hsv_step(img, lambda h, s, v: (h, min(max(s * r["saturation"], 0.0), 1.0), v))
    return np.clip(img, 0.0, 1.0), mask


@pytest.fixture(scope="module")
def samples(spark, small):
    return scenes.samples(spark, small).limit(12).cache()


def test_augment_matches_steps(samples):
    by_path = {r["path"]: r for r in samples.collect()}
    rows = I.augment_samples(samples).collect()
    assert len(rows) == len(by_path)
    for r in rows:
        s = by_path[r["path"]]
        img = np.asarray(s["pixels"], dtype=np.float64).reshape(s["height"], s["width"], 3)
        mask = np.asarray(s["mask"]).reshape(s["height"], s["width"])
        want_img, want_mask = augment_by_steps(img, mask, r)
        assert (r["height"], r["width"]) == want_img.shape[:2]
        np.testing.assert_allclose(np.asarray(r["pixels"]), want_img.reshape(-1), atol=2e-5)
        assert list(r["mask"]) == want_mask.reshape(-1).tolist()


def test_augment_off_is_identity(samples):
    rows = I.augment_samples(samples, training=False).collect()
    by_path = {r["path"]: r for r in samples.collect()}
    for r in rows:
        assert r["flip_h"] is None and r["k"] is None
        assert list(r["pixels"]) == list(by_path[r["path"]]["pixels"])


def test_tta_variants_are_the_eight_symmetries(samples):
    rows = I.tta_variants(samples).collect()
    by_path = {r["path"]: r for r in samples.collect()}
    assert len(rows) == 8 * len(by_path)
    for r in rows:
        s = by_path[r["path"]]
        img = np.asarray(s["pixels"]).reshape(s["height"], s["width"], 3)
        if r["variant"] >= 4:
            img = img[:, ::-1]
        want = np.rot90(img, r["variant"] % 4)
        np.testing.assert_array_equal(np.asarray(r["pixels"]), want.reshape(-1))


def test_convert_layout_round_trip(samples):
    back = I.convert_layout(samples).join(samples.select("path", "height", "width", "pixels"), "path").select(
        (I.to_channel_last(F.col("chw"), F.col("height"), F.col("width")) == F.col("pixels")).alias("same")
    )
    assert all(r["same"] for r in back.collect())


def test_flip_draws_are_balanced_and_reproducible(spark, medium):
    s = scenes.samples(spark, medium)
    first = {r["path"]: r["flipped"] for r in I.flip_horizontal(s).select("path", "flipped").collect()}
    again = {r["path"]: r["flipped"] for r in I.flip_horizontal(s.repartition(5)).select("path", "flipped").collect()}
    assert first == again
    share = sum(first.values()) / len(first)
    assert 0.35 < share < 0.65


def test_sample_shapes(spark, samples):
    assert all(r["ok"] for r in I.check_sample_shapes(samples).collect())
    # made up for the test: a sample whose mask lost a cell
    bad = spark.createDataFrame(
        [("p", 2, 2, [0.0] * 12, [0, 1, 0])], "path string, height int, width int, pixels array<float>, mask array<tinyint>"
    )
    row = I.check_sample_shapes(bad).first()
    assert (row["pixel_values"], row["mask_values"], row["ok"]) == (12, 3, False)


def test_overlay_uint8_matches_pixel_sets(spark, medium):
    import os

    from sparkseg.sources import scenes as SRC
    from sparkseg.sources.tables import read_labels, read_scene_files
    from tests import bruteforce as B

    label_rows = [(r["image_id"], r["encoded_pixels"]) for r in read_labels(spark, medium).collect()]
    masks = B.pixels(label_rows)
    labelled = set(B.images(label_rows))
    decoded = {r["path"]: r for r in SRC.scenes(read_scene_files(spark, medium)).collect()}
    got = {r["path"]: r for r in scenes.overlay_masks_uint8(spark, medium).collect()}
    assert set(got) == {p for p, r in decoded.items() if r["image_id"] in labelled}
    shapes = set()
    changed = 0
    for path, r in sorted(got.items())[:60]:
        src = decoded[path]
        h, w = src["height"], src["width"]
        shapes.add((h, w))
        img = np.frombuffer(src["data"], dtype=np.uint8).reshape(h, w, 3).astype(np.int64)
        fg = masks.get(src["image_id"], set())
        want = img.copy()
        for y in range(h):
            for x in range(w):
                if ((2 * x + 1) * 768 // (2 * w)) * 768 + (2 * y + 1) * 768 // (2 * h) in fg:
                    want[y, x] = (3 * np.array([255, 0, 0]) + 7 * img[y, x]) // 10
        assert (r["height"], r["width"]) == (h, w)
        assert bytes(r["data"]) == want.astype(np.uint8).tobytes(), os.path.basename(path)
        changed += bytes(r["data"]) != bytes(src["data"])
    assert any(h != w for h, w in shapes)
    assert changed > 0


def test_format_profile_from_png_headers(spark, medium):
    from collections import Counter

    from sparkseg.sources import scenes as SRC
    from sparkseg.sources.tables import read_scene_files

    # colour type byte of the PNG header: 0 grey, 2 RGB, 4 grey with alpha, 6 RGBA
    layouts = {0: "grey", 2: "rgb", 4: "grey_alpha", 6: "rgba"}
    decodable = {r["path"] for r in SRC.scenes(read_scene_files(spark, medium)).collect()}
    files, size = Counter(), Counter()
    for r in read_scene_files(spark, medium).collect():
        content = bytes(r["content"] or b"")
        kind = layouts.get(content[25], "other") if r["path"] in decodable else "undecodable"
        files[kind] += 1
        size[kind] += r["length"]
    got = {r["kind"]: (r["files"], r["bytes"]) for r in scenes.image_format_profile(spark, medium).collect()}
    assert got == {k: (files[k], size[k]) for k in files}


def test_scenes_as_floats_and_antialiased(spark):
    """A picture made up for the test, taller than wide, halved without and with neighbours outside the cell."""
    rgb = np.random.default_rng(2).integers(0, 256, (8, 4, 3)).astype(np.uint8)
    decoded = spark.createDataFrame([("p", 8, 4, bytearray(rgb.tobytes()))], "path string, height int, width int, data binary")
    row = I.normalize_pixels(decoded).first()
    assert (row["height"], row["width"]) == (8, 4) and np.allclose(row["pixels"], rgb.ravel() / 255)

    def weights(source, target):  # a triangle as wide as two target cells, cut off at the picture's edge
        centres, places = (np.arange(target) + 0.5) * source / target, np.arange(source) + 0.5
        found = np.maximum(0, 1 - abs(places - centres[:, None]) * min(target / source, 1))
        return found / found.sum(axis=1, keepdims=True)

    expected = np.einsum("ys,xt,stc->yxc", weights(8, 2), weights(4, 2), rgb.astype(float))
    small = I.resize_images_antialiased(decoded, 2).first()
    assert abs(np.frombuffer(small["data"], np.uint8).reshape(2, 2, 3).astype(int) - expected).max() <= 1


def test_brightness_and_clipping_of_samples(spark):
    rows = [(f"p{k}", [0.0, 0.5, 0.9, 1.0], [0, 1, 1, 0]) for k in range(200)]
    samples = spark.createDataFrame(rows, "path string, pixels array<float>, mask array<tinyint>")
    lit = I.adjust_brightness(samples).collect()
    assert all(np.allclose(r["pixels"], np.array([0, 0.5, 0.9, 1]) + r["delta"], atol=1e-6) and r["mask"] == [0, 1, 1, 0] for r in lit)
    deltas = [r["delta"] for r in lit]
    assert -0.2 <= min(deltas) < -0.15 and 0.15 < max(deltas) <= 0.2 and abs(np.mean(deltas)) < 0.04
    clipped = I.clip_pixels(samples).first()
    assert clipped["pixels"] == pytest.approx([0.15, 0.65, 1, 1]) and clipped["clipped"] == 2 and clipped["mask"] == [0, 1, 1, 0]


def test_tiles_put_scenes_back_together(spark, medium, tmp_path):
    from sparkseg.sources import scenes as SRC
    from sparkseg.sources.tables import read_labels, read_scene_files
    from tests import bruteforce as B

    rows = [(r["image_id"], r["encoded_pixels"]) for r in read_labels(spark, medium).collect()]
    covered, labelled = B.pixels(rows), set(B.images(rows))
    want = {r["path"]: r for r in SRC.scenes(read_scene_files(spark, medium)).collect() if r["image_id"] in labelled}
    tiles = {}
    for r in scenes.tile_scenes(spark, medium, str(tmp_path / "tiles")).collect():
        tiles.setdefault(r["path"], {})[r["tile_y"], r["tile_x"]] = r
    assert want and set(tiles) == set(want)
    for path, scene in want.items():
        h, w = scene["height"], scene["width"]
        rgb, mask = np.full((h, w, 3), 99, np.uint8), np.full((h, w), 9)
        for (ty, tx), t in tiles[path].items():
            place = np.ix_([y for y in range(h) if 3 * y // h == ty], [x for x in range(w) if 3 * x // w == tx])
            rgb[place] = np.frombuffer(t["data"], np.uint8).reshape(t["height"], t["width"], 3)
            mask[place] = np.reshape(t["mask"], (t["height"], t["width"]))
            assert t["has_ship"] == (1 in t["mask"])
        assert rgb.tobytes() == bytes(scene["data"])
        ship = covered.get(scene["image_id"], set())
        centres = [[int((x + 0.5) * 768 / w) * 768 + int((y + 0.5) * 768 / h) in ship for x in range(w)] for y in range(h)]
        assert (mask == np.array(centres)).all()


def test_files_that_are_no_images_have_no_tiles(spark):
    files = spark.createDataFrame([("x/a.jpg", None, 3, b"abc")], "path string, modification_time timestamp, length long, content binary")
    labels = spark.createDataFrame([("a.jpg", None)], "image_id string, encoded_pixels string")
    assert I.tile_scenes(labels, files).count() == 0
    assert I.tile_scenes(labels.limit(0), files.limit(0)).count() == 0


def test_crowded_scene_meets_its_mask_once_per_part(spark, medium, monkeypatch):
    """Copies of one scene are dealt over several parts, and the mask isn't repeated for every copy."""
    monkeypatch.setattr(I, "FILES_PER_PART", 4)
    labels = spark.createDataFrame([("a.jpg", "1 90000"), ("a.jpg", "5000 9"), ("b.jpg", None)], "image_id string, encoded_pixels string")
    content = next(r.content for r in scenes.read_scene_files(spark, medium).take(50) if len(r.content) > 3000)
    listing = [(f"{i}/{name}.jpg", bytearray(content)) for name, n in (("a", 40), ("b", 3), ("unlabelled", 9)) for i in range(n)]
    files = spark.createDataFrame(listing, "path string, content binary")
    table = I.files_after_masks(labels, files)
    masks = table.where("is_mask").groupBy("image_id").count()
    assert {r["image_id"]: r["count"] for r in masks.collect()} == {"a.jpg": 10, "b.jpg": 1}
    assert table.where("NOT is_mask AND starts IS NOT NULL").isEmpty()
    blended = I.overlay_masks_uint8(labels, files).collect()
    assert sorted(r.path for r in blended) == sorted(p for p, _ in listing if "unlabelled" not in p)
    assert len({bytes(r.data) for r in blended}) == 2
    tiles = I.tile_scenes(labels, files).groupBy("path").count().collect()
    assert len(tiles) == 43 and {r["count"] for r in tiles} == {9}


@pytest.mark.parametrize(
    "operator",
    [
        I.augment_samples,
        I.tta_variants,
        I.rotate_90,
        I.adjust_contrast,
        I.normalize_pixels,
        I.resize_images,
        I.resize_images_antialiased,
    ],
)
def test_tasks_build_a_few_images_at_a_time(spark, monkeypatch, operator):
    """However many rows Spark sends at once, results leave the task in small batches."""
    n = 150
    columns = {
        "path": pa.array([f"{i}.jpg" for i in range(n)]), "height": pa.array([2] * n, pa.int32()), "width": pa.array([3] * n, pa.int32()),
        "data": pa.array([bytes(range(18))] * n), "pixels": pa.array([[0.5] * 18] * n, pa.list_(pa.float32())),
        "mask": pa.array([[0, 1, 0, 0, 0, 0]] * n, pa.list_(pa.int8())), "k": pa.array([1] * n, pa.int32()),
        "flip_h": pa.array([True] * n), "flip_v": pa.array([False] * n),
        **{c: pa.array([0.1] * n) for c in ("factor", "delta", "contrast", "hue", "saturation")},
    }
    frame = spark.createDataFrame([], "path string, height int, width int, data binary, pixels array<float>, mask array<tinyint>")
    bodies = []
    map_in_arrow = type(frame).mapInArrow
    monkeypatch.setattr(type(frame), "mapInArrow", lambda df, body, *a: bodies.append(body) or map_in_arrow(df, body, *a))
    operator(frame)
    sizes = [b.num_rows for b in bodies[-1]([pa.RecordBatch.from_pydict(columns)])]
    each = 8 if operator is I.tta_variants else 1
    assert sum(sizes) == n * each and max(sizes) <= 64 * each
