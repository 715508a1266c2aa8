"""Promptable models on scenes with their labelled ships, against pixel sets; model and pictures are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from sparkseg.operators import prompts as P
from tests.test_image_files import FILES, png_file

SIDE = 768


def covers(prompts, x, y):
    """Whether a canvas pixel lies in a prompt."""
    if prompts is None:
        return True
    if prompts.points is not None:
        return any(abs(x - a) <= 8 and abs(y - b) <= 8 for a, b in prompts.points)
    if prompts.boxes is not None:
        return any(a <= x <= c and b <= y <= d for a, b, c, d in prompts.boxes)
    return any(lo <= x * SIDE + y < hi for runs in prompts.masks for lo, hi in runs)


def bright_model():
    def model(image, prompts):
        h, w = image.shape[:2]
        mask = np.full((1, h, w), -1.0)
        for y in range(h):
            for x in range(w):
                if image[y, x, 0] >= 128 and covers(prompts, (2 * x + 1) * SIDE // (2 * w), (2 * y + 1) * SIDE // (2 * h)):
                    mask[0, y, x] = 1.0
        return {"masks": mask, "scores": [0.5]}

    return model


@pytest.fixture(scope="module")
def scenes(spark):
    draw = np.random.default_rng(8)
    pictures = {name: png_file(draw.integers(0, 256, (6, 8, 3)).astype(np.uint8), [0]) for name in ("a.jpg", "b.jpg", "empty.jpg", "alone.jpg")}
    stamp = dt.datetime(2026, 3, 1)
    rows = [(f"file:/d/{k}/{name}", stamp, len(c), c) for name, c in pictures.items() for k in range(3 if name == "a.jpg" else 1)]
    rows += [("file:/d/other/a.jpg", stamp, 1, pictures["b.jpg"]), ("file:/d/cut/a.jpg", stamp, 1, pictures["a.jpg"][:40]), ("file:/d/none/a.jpg", stamp, 0, None)]
    def ship(x, y, w, h):
        return " ".join(f"{(x + i) * SIDE + y + 1} {h}" for i in range(w))

    labels = [("a.jpg", ship(100 * k, 90 * k, 60 + 20 * k, 100)) for k in range(6)] * 2
    labels += [("a.jpg", "5 x"), ("a.jpg", None), ("b.jpg", ship(300, 0, 3, 768)), ("empty.jpg", None), ("nofile.jpg", "1 5"), (None, "1 5")]
    return spark.createDataFrame(rows, FILES), spark.createDataFrame(labels, "image_id string, encoded_pixels string"), rows


@pytest.mark.parametrize("per_call", [2, 500])
def test_kinds_of_prompts(spark, scenes, per_call):
    files, labels, rows = scenes
    found = {(r["path"], r["kind"]): (r["prompts"], r["pixels"]) for r in P.compare_prompts(files, labels, bright_model, per_call).collect()}
    labelled = {r[0] for r in rows if r[0].rsplit("/", 1)[1] != "alone.jpg" and "/cut/" not in r[0] and "/none/" not in r[0]}
    assert set(found) == {(path, kind) for path in labelled for kind in P.KINDS}
    for path in labelled:
        ships = {"a.jpg": 12, "b.jpg": 1, "empty.jpg": 0}[path.rsplit("/", 1)[1]]
        assert [found[path, kind][0] for kind in P.KINDS] == [0, ships, ships, ships]
        none, points, boxes, masks = (found[path, kind][1] for kind in P.KINDS)
        assert masks <= boxes <= none and points <= none and (ships or not boxes) and none > 0
    # one picture, counted pixel by pixel with all its ships at once
    entries = [s.asDict(True) for r in P.ship_prompts(labels).where("image_id = 'a.jpg'").collect() for s in r["ships"]]
    image = P.png.decode(rows[0][3])[1]
    for kind in P.KINDS:
        assert (bright_model()(image, P.told(entries, kind))["masks"] > 0).sum() == found["file:/d/0/a.jpg", kind][1]


def test_one_row_per_mask_of_each_picture(scenes):
    files, labels, _ = scenes
    found = P.score_with_prompts(files, labels, bright_model, ("boxes", "none")).collect()
    assert sorted((r["image_id"], r["kind"]) for r in found) == sorted(
        (name, kind) for name in ("a.jpg", "a.jpg", "b.jpg", "empty.jpg") for kind in ("boxes", "none")  # a.jpg shows two pictures
    )
    assert all(len(r["logits"]) == r["height"] * r["width"] == 48 and r["score"] == 0.5 for r in found)
    assert P.score_with_prompts(files.limit(0), labels, bright_model).count() == 0 == P.compare_prompts(files, labels.limit(0), bright_model).count()


@pytest.mark.parametrize("per_call", [2, 500])
def test_only_calls_for_crowded_images_return_their_pixels(scenes, monkeypatch, per_call):
    files, labels, _ = scenes
    calls, run = [], P._calls
    monkeypatch.setattr(P, "_calls", lambda *a: calls.append(run(*a)) or calls[-1])
    twice = P.compare_prompts(files.union(files), labels, bright_model, per_call)
    once = P.compare_prompts(files, labels, bright_model, per_call)
    assert sorted(twice.collect()) == sorted(r for r in once.collect() for _ in range(2))
    found = calls[-1].collect()
    with_pixels = {(r["image_id"], r["kind"]) for r in found if r["marked"] is not None}
    assert with_pixels == ({("a.jpg", kind) for kind in P.KINDS if kind != "none"} if per_call == 2 else set())
    assert all((r["pixels"] is None) == (r["marked"] is not None) for r in found)
