"""Predicted ships, their detection scores, threshold tuning and label repair, against plain pixel sets."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkseg.operators import labels as L
from sparkseg.operators import metrics as E
from sparkseg.operators import ships as D

CANVAS = 768
PREDS = "prediction_id long, image_id string, model_id long, scored_at timestamp, height int, width int, logits array<float>, score float, extra map<string,string>"


def pixels(rle):
    numbers = [int(t) for t in rle.split()]
    return {p - 1 + i for p, n in zip(numbers[::2], numbers[1::2]) for i in range(n)}


def flooded(mask):
    """Connected sets of grid cells, found cell by cell."""
    left, found = set(zip(*map(list, np.nonzero(mask)))), []
    while left:
        todo, ship = [left.pop()], set()
        while todo:
            y, x = todo.pop()
            ship.add((y, x))
            near = {(y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)} & left
            left -= near
            todo += near
        found.append(ship)
    return found


def drawn(ship, h, w):
    """Canvas positions of grid cells."""
    rows, columns = np.arange(CANVAS) * h // CANVAS, np.arange(CANVAS) * w // CANVAS
    grid = np.zeros((h, w), bool)
    grid[tuple(zip(*ship))] = True
    return set(np.flatnonzero(grid[np.ix_(rows, columns)].T.ravel()).tolist())


@pytest.mark.parametrize("h,w", [(5, 7), (32, 16), (1, 1), (3, 900), (900, 2)])
def test_predicted_ships_cover_their_cells(h, w):
    mask = np.random.default_rng(h).random((h, w)) < 0.55
    got = [D.canvas_rle(runs, D.cell_edges(h), D.cell_edges(w)) for runs in D.connected_runs(mask)]
    want = [p for p in (drawn(ship, h, w) for ship in flooded(mask)) if p]
    texts = [t for t in got if t]
    assert sorted(map(sorted, map(pixels, texts))) == sorted(map(sorted, want))
    for text in texts:  # maximal runs, ascending
        numbers = list(map(int, text.split()))
        assert all(a + n < b for a, n, b in zip(numbers[::2], numbers[1::2], numbers[2::2]))


@pytest.fixture(scope="module")
def outputs(spark):
    import datetime as dt

    rng = np.random.default_rng(3)
    rows = []
    for i, (image, model) in enumerate([("a", 1), ("a", 2), ("b", 1), ("c", 1), ("unlabelled", 1), ("a", 1)]):
        grid = np.round(rng.normal(-0.5, 1, (8, 6)), 1).ravel().tolist()
        rows.append((i, image, model, dt.datetime(2026, 3, 1 + i), 8, 6, grid, None, None))
    rows.append((90, "b", 2, dt.datetime(2026, 3, 1), 2, 2, [1.0, float("nan"), 0.0, 0.0], None, None))
    rows.append((91, "c", 3, dt.datetime(2026, 3, 1), 2, 2, [-1.0] * 4, None, None))
    return spark.createDataFrame(rows, PREDS)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [("a", "1 5000 200000 90000"), ("a", "400000 30000"), ("a", "400000 30000"), ("b", "300000 3"), ("c", None),
            ("c", "1 x"), ("b", "589824 50 7"), (None, "1 5"), ("d", "1 5")]
    return spark.createDataFrame(rows, "image_id string, encoded_pixels string")


def test_ship_detection(spark, outputs, labels):
    ships = {}
    for r in labels.collect():
        if r["image_id"] and r["encoded_pixels"] and "x" not in r["encoded_pixels"]:
            numbers = r["encoded_pixels"].split()
            text = " ".join(numbers[: len(numbers) // 2 * 2])
            ships.setdefault(r["image_id"], []).append({p for p in pixels(text) if p < CANVAS * CANVAS})
    want = Counter()
    latest = D.latest_valid(outputs)
    for r in latest.collect():
        if r["image_id"] == "unlabelled":
            continue
        predicted = [drawn(s, r["height"], r["width"]) for s in flooded(np.reshape(r["logits"], (r["height"], r["width"])) > 0)]
        real = ships.get(r["image_id"], [])
        for own, other, total, kind in ((real, predicted, "labelled", "found"), (predicted, real, "predicted", "false_alarms")):
            for ship in own:
                size = (r["model_id"], 1 << (len(ship).bit_length() - 1))
                want[(*size, total)] += 1
                want[(*size, kind)] += any(ship & o for o in other) == (kind == "found")
    got = Counter()
    for r in D.ship_detection(latest, labels).collect():
        for kind in ("labelled", "found", "predicted", "false_alarms"):
            got[(r["model_id"], r["min_area"], kind)] = r[kind]
    assert +got == +want
    nulls = [r["model_id"] for r in D.predicted_ships(latest).collect() if r["encoded_pixels"] is None]
    assert nulls == [3]


def latest_masks(outputs):
    """Per image and model, the canvas as an array of logits."""
    found = {}
    for r in D.latest_valid(outputs).collect():
        rows, columns = np.arange(CANVAS) * r["height"] // CANVAS, np.arange(CANVAS) * r["width"] // CANVAS
        grid = np.reshape(r["logits"], (r["height"], r["width"]))
        found.setdefault(r["image_id"], {})[r["model_id"]] = grid[np.ix_(rows, columns)]
    return found


def connected(mask):
    """Connected sets of canvas positions; blocks of equal rows and columns are joined before the slow search."""
    rows = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]).any(axis=1)])
    columns = np.flatnonzero(np.r_[True, (mask[:, 1:] != mask[:, :-1]).any(axis=0)])
    low, right = np.r_[rows[1:], CANVAS], np.r_[columns[1:], CANVAS]
    return [
        {x * CANVAS + y for i, j in ship for x in range(columns[j], right[j]) for y in range(rows[i], low[i])}
        for ship in flooded(mask[np.ix_(rows, columns)])
    ]


def real_ships(labels):
    """Per image, the pixels of each label row that covers any."""
    found = {}
    for r in labels.collect():
        if r["image_id"]:
            own = found.setdefault(r["image_id"], [])
            if r["encoded_pixels"] and "x" not in r["encoded_pixels"]:
                numbers = r["encoded_pixels"].split()
                own.append({p for p in pixels(" ".join(numbers[: len(numbers) // 2 * 2])) if p < CANVAS * CANVAS})
    return found


@pytest.fixture(scope="module")
def finer(spark, outputs):
    """More outputs, of grids of other sizes, and one output that sees what nobody labelled."""
    import datetime as dt

    rng = np.random.default_rng(8)
    day = dt.datetime(2026, 4, 1)
    grids = [("a", 3, rng.normal(0, 1, (5, 7))), ("b", 3, rng.normal(0, 1, (16, 9))), ("d", 1, np.full((1, 1), -1.0)), ("d", 2, np.full((2, 2), -1.0))]
    rows = [(100 + i, image, model, day, *g.shape, g.ravel().tolist(), None, None) for i, (image, model, g) in enumerate(grids)]
    return outputs.union(spark.createDataFrame(rows, PREDS))


def test_ensemble(finer):
    want = []
    for image, canvases in latest_masks(finer).items():
        ships = connected(np.mean([c.astype(float) for c in canvases.values()], axis=0) > 0)
        want += [(image, len(canvases), sorted(s)) for s in ships or [()]]
    got = [(r["image_id"], r["models"], sorted(pixels(r["encoded_pixels"] or ""))) for r in D.ensemble_ships(D.latest_valid(finer)).collect()]
    assert sorted(got) == sorted(want)


def test_detection_scores(spark, finer, labels):
    good = [("a", "1 98304"), ("b", "5 9")]  # the first covers whole cells of a grid with six columns
    labels = labels.union(spark.createDataFrame(good, labels.schema))
    real, want = real_ships(labels), {}
    for image, canvases in latest_masks(finer).items():
        for model, canvas in canvases.items() if image in real else ():
            predicted, own = connected(canvas > 0), real[image]
            score = 0
            for t in range(10, 20):
                match = [[20 * len(a & b) > t * len(a | b) for b in predicted] for a in own]
                tp = sum(map(any, match))
                fp = sum(not any(m[k] for m in match) for k in range(len(predicted)))
                score += (5 * tp / (tp + 4 * len(own) + fp) if own or predicted else 1) / 10
            want.setdefault(model, []).append((score, bool(own)))
    got = D.detection_scores(D.latest_valid(finer), labels).collect()
    assert {r["model_id"] for r in got} == set(want)
    for r in got:
        scores, with_ship = [s for s, _ in want[r["model_id"]]], [s for s, own in want[r["model_id"]] if own]
        assert (r["images"], r["ship_images"]) == (len(scores), len(with_ship))
        assert r["score"] == pytest.approx(np.mean(scores)) and r["ship_score"] == (pytest.approx(np.mean(with_ship)) if with_ship else None)


def test_a_perfect_output_scores_one(spark, outputs):
    own = D.latest_valid(outputs).where("model_id = 1")
    scores = D.detection_scores(own, D.predicted_ships(own).drop("model_id")).collect()
    assert [(r["score"], r["ship_score"]) for r in scores] == [(1.0, 1.0)]


def test_label_errors(spark, finer, labels):
    same = [("d", "1 2 3 3"), ("d", "1 5"), ("d", "1 5")]  # three ways to state the ship that "d" has already
    labels = labels.union(spark.createDataFrame(same, labels.schema))
    want = []
    for image, own in real_ships(labels).items():
        canvases = latest_masks(finer).get(image, {})
        if len(canvases) > 1:
            seen = [set(np.flatnonzero((c > 0).T.ravel()).tolist()) for c in canvases.values()]
            unseen = {frozenset(s) for s in own if not s & set.union(*seen)}
            agreed = connected(np.all([c > 0 for c in canvases.values()], axis=0))
            suspects = [("unseen", s) for s in unseen] + [("unlabelled", s) for s in agreed if not any(s & o for o in own)]
            for kind, s in suspects:
                x, y = [p // CANVAS for p in s], [p % CANVAS for p in s]
                want.append((image, kind, len(canvases), len(s), min(x), max(x), min(y), max(y)))
    got = sorted(map(tuple, D.label_errors(D.latest_valid(finer), labels).collect()))
    assert got == sorted(want) and {"unseen", "unlabelled"} == {k for _, k, *_ in got}


def test_tuned_threshold_is_the_best_of_all(outputs, labels):
    cells = {}
    for r in E.attach_truth(E.latest_labelled(outputs, labels), labels).collect():
        cells.setdefault(r["model_id"], []).extend((z, i in set(r["truth"])) for i, z in enumerate(r["logits"]))

    def counts(model, c):
        tp = sum(z > c and t for z, t in cells[model])
        fp = sum(z > c and not t for z, t in cells[model])
        fn = sum(z <= c and t for z, t in cells[model])
        return tp, fp, fn, 5 * tp / (5 * tp + 4 * fn + fp + 1e-6)

    got = {r["model_id"]: r for r in E.tune_threshold(outputs, labels).collect()}
    assert set(got) == set(cells)
    for model, r in got.items():
        assert counts(model, r["threshold"]) == (r["tp"], r["fp"], r["fn"], pytest.approx(r["best_f2"]))
        assert r["best_f2"] == pytest.approx(max(counts(model, c)[3] for c in [0, -1e9, *(z for z, _ in cells[model])]))
        assert r["f2_at_zero"] == pytest.approx(counts(model, 0)[3])


def test_threshold_job_reads_and_shuffles_outputs_in_one_way(spark, outputs, labels, tmp_path):
    no_model = outputs.withColumn("model_id", F.lit(None).cast("long"))
    outputs.union(no_model).write.parquet(str(tmp_path / "outputs"))
    tuned = E.tune_threshold(spark.read.parquet(str(tmp_path / "outputs")), labels)
    assert sorted(tuned.collect()) == sorted(E.tune_threshold(outputs, labels).collect())
    plan = tuned._jdf.queryExecution().sparkPlan().toString().split("\n")
    scans = [line for line in plan if "FileScan" in line and "logits" in line]
    assert len(scans) > 1 and all("IsNotNull(model_id)" in line for line in scans)


def best_threshold(cells):
    """``(threshold, tp, fp, fn, F2)`` of the highest of the best thresholds; missing logits lie above all others."""
    tried = {0.0, *(z + 0.0 for z, _ in cells if z is not None and np.isfinite(z))}
    tried.add(min(tried) - abs(min(tried)) - 1)

    def at(c):
        above = [ship for z, ship in cells if z is None or z > c]
        tp, ships = sum(above), sum(ship for _, ship in cells)
        return c, tp, len(above) - tp, ships - tp, 5 * tp / (5 * tp + 4 * (ships - tp) + len(above) - tp + 1e-6)

    return max(map(at, tried), key=lambda r: (r[4], r[0])), at(0.0)[4]


def test_only_logits_near_the_best_threshold_are_counted_one_by_one(spark, monkeypatch):
    draw = np.random.default_rng(3)
    ships = draw.random(900) < 0.1
    good = np.where(ships, draw.normal(1, 1, 900), draw.normal(-4, 2, 900)).astype(np.float32).tolist()
    grids = {
        1: (good, ships),
        2: ([-z for z in good], ships),
        3: (good, ships & False),  # no ship to find
        4: ([float(round(z)) for z in good], ships),  # few distinct logits
        5: ([float("inf"), -float("inf"), 2.5, -0.0] * 225, ships),
        6: ([-1.5] * 900, ships | True),
        7: ([-5.0, -2.0, 3.0, 3.0, None], [True, True, False, False, False]),
    }
    rows = [(m, z, np.flatnonzero(t).tolist()) for m, (z, t) in grids.items()] + [(8, [], []), (1, good[:50], [])]
    outputs = spark.createDataFrame(rows, "model_id long, logits array<float>, truth array<int>")
    monkeypatch.setattr(E, "latest_labelled", lambda preds, labels: preds)
    monkeypatch.setattr(E, "attach_truth", lambda preds, labels: preds)
    looked_at, inner = [], E._bands_near_best
    monkeypatch.setattr(E, "_bands_near_best", lambda cells: looked_at.append((cells, inner(cells))) or looked_at[0][1])
    got = {r["model_id"]: r for r in E.tune_threshold(outputs, None).collect()}
    assert set(got) == set(grids)  # model 8 has no cell
    for model, (logits, truth) in grids.items():
        cells = [*zip(logits, map(int, truth), strict=True), *((z, 0) for z in good[:50] if model == 1)]
        (threshold, tp, fp, fn, f2), at_zero = best_threshold(cells)
        r = got[model]
        assert (r["threshold"], r["tp"], r["fp"], r["fn"]) == (threshold, tp, fp, fn)
        assert (r["best_f2"], r["f2_at_zero"]) == (pytest.approx(f2), pytest.approx(at_zero))
    cells, bands = looked_at[0]
    near = cells.join(bands, "model_id").where("model_id = 1 AND cells = 1 AND band BETWEEN first_band AND last_band")
    assert 0 < near.count() < 950 / 4


def test_repaired_labels(spark):
    rows = [
        (" A.JPG ", "1  5\n"), ("a.jpg", "1 5"), ("a.jpg", None), ("b.jpg", " "), ("B.jpg", None), ("c.jpg", "1 2 3"),
        ("c.jpg", None), (None, "1 5"), (" ", None), ("d.jpg", "589824 2"), ("e.jpg", "589824 1"), ("f.jpg", "-1 4"), ("g.jpg", "0 4"),
    ]
    labels = spark.createDataFrame(rows, "image_id string, encoded_pixels string")
    clean = L.clean_labels(L.repaired_labels(labels))
    want = [("a.jpg", "1 5"), ("b.jpg", None), ("e.jpg", "589824 1")]
    assert sorted(map(tuple, clean.collect())) == want
    assert sorted(map(tuple, L.clean_labels(L.repaired_labels(clean)).collect())) == want
