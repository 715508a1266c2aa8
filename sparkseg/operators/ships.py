"""Single ships in model outputs: from logit grids to label rows, and back to labelled ships.

A predicted ship is a set of foreground cells connected through shared sides.
On the label canvas it covers the pixels that lie in its cells. Outputs of
several models for one image are combined pixel by pixel on that canvas.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkseg.functions import rle as R
from sparkseg.operators import masks as M
from sparkseg.operators import metrics as E
from sparkseg.operators import predictions as P
from sparkseg.operators.images import arrow_batch, arrow_rows
from sparkseg.sources.writers import stored


def connected_runs(mask: np.ndarray) -> list[np.ndarray]:
    """The connected sets of a boolean grid, each as rows ``(column, first row, row after the last)``."""
    edges = np.diff(np.pad(mask.T.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    columns, first = np.nonzero(edges == 1)
    last = np.nonzero(edges == -1)[1]
    runs = np.stack([columns, first, last], axis=1)
    root = list(range(len(runs)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    # two pointers over the runs of each pair of neighbouring columns
    bounds = np.searchsorted(columns, np.arange(mask.shape[1] + 1)).tolist()
    for left, middle, right in zip(bounds, bounds[1:], bounds[2:]):
        i, j = left, middle
        while i < middle and j < right:
            if first[i] < last[j] and first[j] < last[i]:
                root[find(j)] = find(i)
            if last[i] < last[j]:
                i += 1
            else:
                j += 1
    groups: dict[int, list[int]] = {}
    for i in range(len(runs)):
        groups.setdefault(find(i), []).append(i)
    return [runs[members] for members in groups.values()]


def cell_edges(cells: int, canvas: int = R.CANVAS_SIZE) -> np.ndarray:
    """The first canvas pixel in each of ``cells`` cells or beyond, and the canvas's end.

    A canvas pixel belongs to cell ``floor(position * cells / canvas)``.
    """
    return -(-np.arange(cells + 1) * canvas // cells)


def canvas_rle(runs: np.ndarray, rows: np.ndarray, columns: np.ndarray, canvas: int = R.CANVAS_SIZE) -> str | None:
    """Run-length text of grid runs on the canvas, or None if they hold no pixel's cell.

    ``rows`` and ``columns`` are the canvas edges of the grid's cells.
    """
    left, right = columns[runs[:, 0]], columns[runs[:, 0] + 1]
    top, bottom = rows[runs[:, 1]], rows[runs[:, 2]]
    times = np.where(bottom > top, right - left, 0)
    if not times.sum():
        return None
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    base = (np.repeat(left, times) + step) * canvas
    lo, hi = base + np.repeat(top, times), base + np.repeat(bottom, times)
    order = np.argsort(lo)
    lo, hi = lo[order], hi[order]
    starts = np.r_[True, lo[1:] > hi[:-1]]  # a run that goes on in the next column stays one run
    ends = np.r_[starts[1:], True]
    return " ".join(f"{a + 1} {b - a}" for a, b in zip(lo[starts].tolist(), hi[ends].tolist()))


def latest_valid(preds: DataFrame) -> DataFrame:
    """Each model's latest output of each image, where that is a complete grid of numbers."""
    latest = P.latest_per_image_model(preds, ["prediction_id", "scored_at", "height", "width", "logits"])
    return latest.where(P.is_valid() & F.forall("logits", lambda z: z.isNotNull()))


def predicted_ships(outputs: DataFrame) -> DataFrame:
    """``(model_id, image_id, encoded_pixels)``: one label row per ship in each output.

    Cells with a logit above 0 are foreground. An output without ships gives
    one row with a null, as the label file marks empty images.
    """
    fields = [pa.field("model_id", pa.int64()), pa.field("image_id", pa.string()), pa.field("encoded_pixels", pa.string())]

    def run(batches):
        for batch in batches:
            cols = {f.name: [] for f in fields}
            for row in arrow_rows(batch):
                h, w = row["height"], row["width"]
                edges = cell_edges(h), cell_edges(w)
                ships = [canvas_rle(r, *edges) for r in connected_runs(np.reshape(row["logits"], (h, w)) > 0)]
                ships = [s for s in ships if s] or [None]
                cols["model_id"] += [row["model_id"]] * len(ships)
                cols["image_id"] += [row["image_id"]] * len(ships)
                cols["encoded_pixels"] += ships
            yield arrow_batch(cols, fields)

    grids = outputs.select("model_id", "image_id", "height", "width", "logits")
    return grids.mapInArrow(run, "model_id bigint, image_id string, encoded_pixels string")


def labelled_pieces(labels: DataFrame) -> DataFrame:
    """``(image_id, ship, copies, col, lo, hi)``: labelled ships cut into canvas columns.

    ``ship`` is a digest of the row's text, and ``copies`` counts its rows.
    """
    rows = M.ship_rows(labels).groupBy("image_id", "encoded_pixels").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.select("image_id", "encoded_pixels", F.md5("encoded_pixels").alias("ship"), "copies")
    return M.column_pieces(M.explode_runs(rows, ["image_id", "ship", "copies"]), ["image_id", "ship", "copies"])


def predicted_pieces(outputs: DataFrame) -> DataFrame:
    """``(model_id, image_id, ship, col, lo, hi)``: predicted ships cut into canvas columns."""
    ships = predicted_ships(outputs).where(F.col("encoded_pixels").isNotNull())
    ships = ships.select("*", F.md5("encoded_pixels").alias("ship"))
    return M.column_pieces(M.explode_runs(ships, ["model_id", "image_id", "ship"]), ["model_id", "image_id", "ship"])


def _overlaps(one: DataFrame, other: DataFrame) -> DataFrame:
    """Pieces ``a`` and ``b`` of one image and column that share pixels."""
    on = "a.image_id = b.image_id AND a.col = b.col AND a.lo < b.hi AND b.lo < a.hi"
    return one.alias("a").join(other.alias("b"), F.expr(on))


def _size_class(area: str) -> Column:
    """The largest power of two that is not above ``area``."""
    return F.expr(f"shiftleft(1L, length(bin({area})) - 1)").alias("min_area")


def ship_detection(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per model and size class: labelled ships, those found, predicted ships and false alarms.

    A labelled ship is found if it shares a pixel with a predicted ship of its
    image; a predicted ship that shares none with a labelled one is a false
    alarm. Repeated label rows count again. Only outputs of labelled images
    take part. Ships are compared column by column, and ships of one output
    share no pixel, so the comparison grows with the number of ship columns.
    """
    outputs = outputs.join(E.labelled_ids(labels), "image_id", "left_semi")
    found_in = outputs.select("model_id", "image_id")
    drawn, seen = labelled_pieces(labels), predicted_pieces(outputs)

    area = F.sum(F.col("hi") - F.col("lo")).alias("area")
    labelled = drawn.groupBy("image_id", "ship", "copies").agg(area).join(found_in, "image_id")
    predicted = seen.groupBy("model_id", "image_id", "ship").agg(area)

    met = _overlaps(drawn, seen)
    key = ["model_id", "image_id", "ship"]
    hit = met.select("b.model_id", "a.image_id", "a.ship").distinct().withColumn("met", F.lit(1))
    true = met.select("b.model_id", "b.image_id", "b.ship").distinct().withColumn("met", F.lit(1))

    zero = F.lit(0).cast("bigint")
    left = labelled.join(hit, key, "left").select(
        "model_id", _size_class("area"), F.col("copies").alias("labelled"),
        F.when(F.col("met") == 1, F.col("copies")).otherwise(zero).alias("found"),
        zero.alias("predicted"), zero.alias("false_alarms"),
    )
    right = predicted.join(true, key, "left").select(
        "model_id", _size_class("area"), zero.alias("labelled"), zero.alias("found"),
        F.lit(1).cast("bigint").alias("predicted"), F.col("met").isNull().cast("bigint").alias("false_alarms"),
    )
    counts = ["labelled", "found", "predicted", "false_alarms"]
    return left.unionByName(right).groupBy("model_id", "min_area").agg(*[F.sum(c).alias(c) for c in counts])


THRESHOLDS = range(10, 20)  # overlaps of 0.5, 0.55, ..., 0.95 in twentieths


def detection_scores(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per model, F2 over matched ships, averaged over the overlap thresholds and its images.

    A labelled and a predicted ship match where the pixels that they share are
    more than the threshold's part of the pixels that either covers. Repeated
    label rows count again. An image without a ship of either kind scores 1.
    Returns ``(model_id, images, score, ship_images, ship_score)``; the last
    two are over images with labelled ships, and ``ship_score`` is null if
    there are none. Only outputs of labelled images take part.

    Matches are counted as thresholds reached per ship, so shared pixels are
    summed once for all thresholds, in whole numbers.
    """
    outputs = outputs.join(E.labelled_ids(labels), "image_id", "left_semi")
    keys = outputs.select("model_id", "image_id")
    drawn, seen = labelled_pieces(labels), predicted_pieces(outputs)
    area = F.sum(F.col("hi") - F.col("lo")).alias("area")
    labelled = drawn.groupBy("image_id", "ship", "copies").agg(area).join(keys, "image_id")
    predicted = seen.groupBy("model_id", "image_id", "ship").agg(area)

    shared = F.sum(F.expr("least(a.hi, b.hi) - greatest(a.lo, b.lo)")).alias("shared")
    met = _overlaps(drawn, seen).groupBy("b.model_id", "a.image_id", F.col("a.ship").alias("real"), F.col("b.ship").alias("guess")).agg(shared)
    met = met.join(labelled.select("model_id", "image_id", F.col("ship").alias("real"), F.col("area").alias("_real")), ["model_id", "image_id", "real"])
    met = met.join(predicted.select("model_id", "image_id", F.col("ship").alias("guess"), F.col("area").alias("_guess")), ["model_id", "image_id", "guess"])
    either = "(_real + _guess - shared)"
    reached = F.expr(" + ".join(f"int(20 * shared > {t} * {either})" for t in THRESHOLDS))
    met = met.select("model_id", "image_id", "real", "guess", reached.alias("reached")).where("reached > 0")

    def ships(side: DataFrame, name: str, copies: Column, real: bool) -> DataFrame:
        best = met.groupBy("model_id", "image_id", F.col(name).alias("ship")).agg(F.max("reached").alias("reached"))
        rows = side.join(best, ["model_id", "image_id", "ship"], "left")
        return rows.select("model_id", "image_id", F.lit(real).alias("real"), copies.alias("copies"), F.coalesce("reached", F.lit(0)).alias("reached"))

    one = F.lit(1).cast("bigint")
    every = ships(labelled, "real", F.col("copies"), True).unionByName(ships(predicted, "guess", one, False))
    every = keys.join(every, ["model_id", "image_id"], "left")  # images without any ship stay
    totals = {"labelled": "real"} | {f"tp{k}": f"real and reached > {k}" for k in range(len(THRESHOLDS))}
    totals |= {f"fp{k}": f"not real and reached <= {k}" for k in range(len(THRESHOLDS))}
    counts = every.groupBy("model_id", "image_id").agg(*[F.expr(f"sum(if({rule}, copies, 0L))").alias(n) for n, rule in totals.items()])
    # 5tp + 4fn + fp, with fn = labelled - tp
    weighed = "(tp{k} + 4 * labelled + fp{k})"
    f2 = " + ".join(f"if({weighed} = 0, 1D, 5 * tp{{k}} / {weighed})".format(k=k) for k in range(len(THRESHOLDS)))
    scores = counts.select("model_id", "labelled", F.expr(f"({f2}) / {len(THRESHOLDS)}").alias("score"))
    return scores.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("images"),
        F.avg("score").alias("score"),
        F.count_if(F.col("labelled") > 0).alias("ship_images"),
        F.avg(F.when(F.col("labelled") > 0, F.col("score"))).alias("ship_score"),
    )


# ------------------------------------------------- several models on one image


def summed_on_canvas(grids: list[np.ndarray], canvas: int = R.CANVAS_SIZE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sum of grids of any sizes at every canvas pixel: ``(sums, row edges, column edges)``.

    Pixels between two edges lie in the same cell of every grid and share one sum.
    """
    edges = [np.unique(np.concatenate([cell_edges(n, canvas) for n in {g.shape[side] for g in grids}])) for side in (0, 1)]
    rows, columns = (e[:-1] for e in edges)
    total = np.zeros((len(rows), len(columns)))
    for g in grids:
        total += g[np.ix_(rows * g.shape[0] // canvas, columns * g.shape[1] // canvas)]
    return total, *edges


def _per_image(outputs: DataFrame, combine: Callable[[list[np.ndarray]], list[dict]], columns: dict[str, pa.DataType], ddl: str) -> DataFrame:
    """``combine`` the logit grids of each image; a task holds one image's at a time, one per model."""
    fields = [pa.field("image_id", pa.string()), pa.field("models", pa.int64()), *(pa.field(n, t) for n, t in columns.items())]

    def run(table: pa.Table) -> pa.Table:
        rows = [row for batch in table.sort_by("model_id").to_batches() for row in arrow_rows(batch)]
        grids = [np.reshape(row["logits"], (row["height"], row["width"])) for row in rows]
        own = {"image_id": rows[0]["image_id"], "models": len(rows)}
        return pa.Table.from_pylist([own | found for found in combine(grids)], schema=pa.schema(fields))

    grids = outputs.select("image_id", "model_id", "height", "width", "logits")
    return grids.groupBy("image_id").applyInArrow(run, f"image_id string, models bigint, {ddl}")


def ensemble_ships(outputs: DataFrame) -> DataFrame:
    """``(image_id, encoded_pixels, models)``: the ships that all models of an image see together.

    A canvas pixel is foreground if the mean of its logits over the image's
    outputs is above 0; each model weighs the same, however fine its grid. An
    image without ships gives one row with a null.
    """
    def combine(grids: list[np.ndarray]) -> list[dict]:
        total, *edges = summed_on_canvas(grids)
        return [{"encoded_pixels": canvas_rle(r, *edges)} for r in connected_runs(total > 0)] or [{"encoded_pixels": None}]

    ships = _per_image(outputs, combine, {"encoded_pixels": pa.string()}, "encoded_pixels string")
    return ships.select("image_id", "encoded_pixels", "models")


def label_errors(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels that all models of an image speak against, as boxes to review.

    ``unseen`` is a labelled ship of which no model predicts a pixel;
    ``unlabelled`` a connected set of pixels that every model predicts and of
    which no label covers any. Labels of the same pixels are one ship. Only
    labelled images with outputs of two models or more take part. Returns
    ``(image_id, kind, models, pixels, x1, x2, y1, y2)``, edges included.
    """
    def combine(grids: list[np.ndarray]) -> list[dict]:
        if len(grids) < 2:
            return []
        votes, *edges = summed_on_canvas([g > 0 for g in grids])
        found = [{"ship": 0, "encoded_pixels": canvas_rle(np.concatenate(r), *edges)} for r in [connected_runs(votes > 0)] if r]
        agreed = connected_runs(votes == len(grids))
        found += [{"ship": k, "encoded_pixels": canvas_rle(r, *edges)} for k, r in enumerate(agreed, 1)]
        return found or [{"ship": 0, "encoded_pixels": None}]

    outputs = outputs.join(E.labelled_ids(labels), "image_id", "left_semi")
    columns = {"ship": pa.int32(), "encoded_pixels": pa.string()}
    # ship 0 is all that any model predicts, the others are what every model does
    votes = stored(_per_image(outputs, combine, columns, "ship int, encoded_pixels string"), "votes")
    reviewed = votes.where("ship = 0").select("image_id", "models")
    cut = M.column_pieces(M.explode_runs(votes, ["image_id", "ship"]), ["image_id", "ship"])
    drawn = labelled_pieces(labels.join(reviewed, "image_id", "left_semi"))

    def boxes(pieces: DataFrame) -> DataFrame:
        row = f"- col * {M.H}"
        return pieces.groupBy("image_id", "ship").agg(
            F.expr("sum(hi - lo)").alias("pixels"),
            F.min("col").cast("int").alias("x1"), F.max("col").cast("int").alias("x2"),
            F.expr(f"int(min(lo {row}))").alias("y1"), F.expr(f"int(max(hi - 1 {row}))").alias("y2"),
            # equal for equal sets of pixels, in whatever runs a label states them
            F.bit_xor(F.xxhash64("lo", "hi")).alias("_one"), F.bit_xor(F.xxhash64("hi", "lo")).alias("_other"),
        )

    seen = _overlaps(drawn, cut.where("ship = 0")).select("a.image_id", "a.ship").distinct()
    unseen = boxes(drawn).join(seen, ["image_id", "ship"], "left_anti").drop("ship").distinct()
    known = _overlaps(cut.where("ship > 0"), drawn).select("a.image_id", "a.ship").distinct()
    unlabelled = boxes(cut.where("ship > 0")).join(known, ["image_id", "ship"], "left_anti").drop("ship")
    suspects = unseen.withColumn("kind", F.lit("unseen")).unionByName(unlabelled.withColumn("kind", F.lit("unlabelled")))
    return suspects.join(reviewed, "image_id").select("image_id", "kind", "models", "pixels", "x1", "x2", "y1", "y2")
