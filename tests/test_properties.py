"""Properties on random label rows: the interval algebra equals explicit pixel sets.

A 7 x 5 canvas keeps runs short enough to overlap, repeat and cross column
ends often. Rows include junk tokens, unpaired tokens, zero and negative
values and runs past the canvas.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparkseg.operators import labels as L
from sparkseg.operators import masks as M
from tests import bruteforce as B

H, W = 7, 5
TOTAL = H * W

number = st.integers(min_value=-2, max_value=TOTAL + 3).map(str)
junk = st.sampled_from(["x", "1.5", "3,4", "", "  "])
token = st.one_of(number, number, number, junk)
rle = st.one_of(
    st.none(),
    st.lists(token, min_size=0, max_size=9).map(" ".join),
    st.lists(st.tuples(st.integers(1, TOTAL), st.integers(1, 12)), min_size=1, max_size=4).map(
        lambda ps: " ".join(f"{s} {n}" for s, n in ps)
    ),
)
row = st.tuples(st.one_of(st.none(), st.integers(0, 19).map(lambda i: f"{i:02d}.jpg")), rle)


def pixel_sets(rows):
    return {i: p for i, p in B.pixels(rows, TOTAL).items() if p}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=60))
def test_union_area_and_boxes_equal_pixel_sets(spark, rows):
    df = spark.createDataFrame(rows, "image_id string, encoded_pixels string")
    expect = pixel_sets(rows)

    got = defaultdict(list)
    for r in M.union_masks(df, H, W).collect():
        got[r["image_id"]].append((r["lo"], r["hi"]))
    assert {k: sorted(v) for k, v in got.items()} == {k: B.intervals(p) for k, p in expect.items()}

    areas = {r["image_id"]: r["area"] for r in M.mask_area(df, H, W).collect()}
    assert areas == {k: len(p) for k, p in expect.items()}

    boxes = {r["image_id"]: (r["x1"], r["y1"], r["x2"], r["y2"], r["is_empty"]) for r in M.bounding_boxes(df, H, W).collect()}
    for image in {i for i, _ in rows if i is not None}:
        p = expect.get(image)
        if p:
            xs, ys = [q // H for q in p], [q % H for q in p]
            assert boxes[image] == (min(xs), min(ys), max(xs), max(ys), False)
        else:
            assert boxes[image] == (0, 0, 1, 1, True)

    statuses = [r["status"] for r in L.validate_labels(df, H, W).collect()]
    assert sorted(statuses) == sorted(B.status(i, r, TOTAL) for i, r in rows)
