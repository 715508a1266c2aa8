import os
from collections import Counter, defaultdict

from sparkseg.operators import labels as L
from sparkseg.operators import masks as M
from tests import bruteforce as B

SCHEMA = "image_id string, encoded_pixels string"


def odd_labels(spark, data_dir):
    """The dirty copy of the tables (nulls, repeats), next to the scale folders."""
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_dir, "sf0.01")
    df = spark.read.parquet(os.path.join(root, "ship_masks.parquet")).select("image_id", "encoded_pixels")
    return df, [(r.image_id, r.encoded_pixels) for r in df.collect()]


# Small hand-made label rows on odd shapes of RLE text (made up for the test).
HAND_ROWS = [
    ("a.jpg", "1 3 10 5"),
    ("a.jpg", "12 4"),  # overlaps the run above
    ("b.jpg", None),
    ("b.jpg", "  "),
    ("c.jpg", "1 3 10"),  # unpaired last token
    ("d.jpg", "1 x"),  # non-integer token: a ship row without pixels
    ("e.jpg", "0 3 5 0 589824 5"),  # start 0, zero length, run past the canvas
    ("f.jpg", "760 20"),  # crosses a column end
    ("f.jpg", "780 2"),
    ("g.jpg", "1 768 769 768"),  # two touching full columns
    ("g.jpg", "1 768 769 768"),  # repeated row
    (None, "5 5"),
    ("h.JPG ", "100 2\n"),
    ("i.jpg", "-3 4 99999999999999999999 3 700 99999999999999999999"),
]


def _all_cases(spark, data_dir):
    df, rows = odd_labels(spark, data_dir)
    hand = spark.createDataFrame(HAND_ROWS, SCHEMA)
    return df.unionByName(hand), rows + HAND_ROWS


def test_union_and_area_match_pixel_sets(spark, data_dir):
    df, rows = _all_cases(spark, data_dir)
    expect = {i: B.intervals(p) for i, p in B.pixels(rows).items() if p}
    got = defaultdict(list)
    for r in M.union_masks(df).collect():
        got[r.image_id].append((r.lo, r.hi))
    assert {k: sorted(v) for k, v in got.items()} == expect
    areas = {r.image_id: r.area for r in M.mask_area(df).collect()}
    assert areas == {i: len(p) for i, p in B.pixels(rows).items() if p}


def test_explore_annotations(spark, data_dir):
    df, rows = _all_cases(spark, data_dir)
    counts = B.ship_counts(rows)
    masks = B.pixels(rows)
    images, pixels = Counter(), Counter()
    for i, c in counts.items():
        images[c] += 1
        pixels[c] += len(masks.get(i, ()))
    got = {r.ship_count: (r.images, r.pixels) for r in L.explore_annotations(df).collect()}
    assert got == {c: (images[c], pixels[c]) for c in images}


def test_rle_to_runs_instances(spark, data_dir):
    df, rows = _all_cases(spark, data_dir)
    expect = Counter()
    per_image = defaultdict(list)
    for i, r in rows:
        if i is not None and B.is_ship(r):
            per_image[i].append(r)
    for i, rles in per_image.items():
        for k, r in enumerate(sorted(rles)):
            for lo, hi in B.runs(r):
                expect[(i, k, lo, hi)] += 1
    got = Counter((r.image_id, r.instance, r.lo, r.hi) for r in M.rle_to_runs(df).collect())
    assert got == expect


def test_rasterize_matches_pixels(spark, data_dir):
    df, rows = _all_cases(spark, data_dir)
    expect = {(i, p // 768, p % 768) for i, ps in B.pixels(rows).items() for p in ps}
    got = [(r.image_id, r.x, r.y) for r in M.rasterize(df).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expect


def test_bounding_boxes(spark, data_dir):
    df, rows = _all_cases(spark, data_dir)
    masks = B.pixels(rows)
    expect = {}
    for i in B.images(rows):
        ps = masks.get(i)
        if ps:
            xs = [p // 768 for p in ps]
            ys = [p % 768 for p in ps]
            expect[i] = (min(xs), min(ys), max(xs), max(ys), False)
        else:
            expect[i] = (0, 0, 1, 1, True)
    got = {r.image_id: (r.x1, r.y1, r.x2, r.y2, r.is_empty) for r in M.bounding_boxes(df).collect()}
    assert got == expect


def test_box_prompts(spark, data_dir):
    df, rows = _all_cases(spark, data_dir)
    boxes = defaultdict(list)
    for i, r in rows:
        if i is None or not B.is_ship(r):
            continue
        ps = set()
        for lo, hi in B.runs(r):
            ps.update(range(lo, hi))
        if ps:
            xs = [p // 768 for p in ps]
            ys = [p % 768 for p in ps]
            boxes[i].append((min(xs), min(ys), max(xs), max(ys)))
    got = {
        r.image_id: ([tuple(b) for b in r.boxes], list(r.labels)) for r in M.box_prompts(df).collect()
    }
    for i in B.images(rows):
        if boxes.get(i):
            assert got[i] == (sorted(boxes[i]), [1] * len(boxes[i]))
        else:
            assert got[i] == ([(0, 0, 1, 1)], [0])


def test_resize_masks_nearest(spark, data_dir):
    df, rows = _all_cases(spark, data_dir)
    t = 256
    expect = {}
    for i, ps in B.pixels(rows).items():
        fg = set()
        for x in range(t):
            sx = (2 * x + 1) * 768 // (2 * t)
            for y in range(t):
                if sx * 768 + (2 * y + 1) * 768 // (2 * t) in ps:
                    fg.add(x * t + y)
        if fg:
            expect[i] = B.intervals(fg)
    got = defaultdict(list)
    for r in M.resize_masks(df, t).collect():
        got[r.image_id].append((r.lo, r.hi))
    assert {k: sorted(v) for k, v in got.items()} == expect


def test_grid_truth_on_odd_grids(spark, data_dir):
    df, rows = _all_cases(spark, data_dir)
    masks = B.pixels(rows)
    ids = sorted(masks)
    grids = spark.createDataFrame(
        [(i, h, w) for i in ids for (h, w) in [(5, 7), (32, 32), (1, 1)]], "image_id string, h int, w int"
    )
    got = {(r.image_id, r.h, r.w): list(r.truth) for r in M.grid_truth(df, grids).collect()}
    for i in ids:
        for h, w in [(5, 7), (32, 32), (1, 1)]:
            dense = B.grid_truth(masks[i], h, w)
            want = [k for k, v in enumerate(dense) if v]
            assert got.get((i, h, w), []) == want


def test_golden_masks_on_small_canvas(spark):
    # canvas 4 high and 5 wide; RLE cases made up for the test
    cases = {
        "a": ["1 3 10 5"],
        "b": ["1 2 5 2"],
        "c": ["4 2"],
        "d": ["1 3", "2 3"],
        "e": ["6 2", "6 2"],
        "f": ["1 8", "2 1", "5 1"],
        "g": ["19 5"],
        "h": ["0 3"],
        "i": ["3 0"],
        "j": ["1 3 10"],
    }
    rows = [(k, r) for k, rs in cases.items() for r in rs]
    df = spark.createDataFrame(rows, SCHEMA)
    merged = defaultdict(list)
    for r in M.union_masks(df, height=4, width=5).collect():
        merged[r.image_id].append((r.lo, r.hi))
    assert sorted(merged["a"]) == [(0, 3), (9, 14)]
    assert sorted(merged["b"]) == [(0, 2), (4, 6)]
    assert merged["c"] == [(3, 5)]
    assert merged["d"] == [(0, 4)]
    assert merged["e"] == [(5, 7)]
    assert merged["f"] == [(0, 8)]
    assert merged["g"] == [(18, 20)]
    assert "h" not in merged and "i" not in merged
    assert merged["j"] == [(0, 3)]
    boxes = {r.image_id: (r.x1, r.y1, r.x2, r.y2) for r in M.bounding_boxes(df, height=4, width=5).collect()}
    assert boxes["a"] == (0, 0, 3, 3)
    assert boxes["c"] == (0, 0, 1, 3)
    assert boxes["e"] == (1, 1, 1, 2)
    assert boxes["g"] == (4, 2, 4, 3)
    assert boxes["h"] == (0, 0, 1, 1)
