"""Mask operators as interval algebra on a ``runs`` table.

A label mask is never materialised as a 768 x 768 raster. Each RLE becomes
rows of half-open position intervals ``[lo, hi)`` and every mask operation
(union, area, resize, bounding box, sampling on a model's grid) is computed
from the intervals, so the cost follows the number of runs, not pixels.

Skew: one image may hold a large share of all runs. The union is therefore
computed per (image, canvas column): runs are cut at column ends and
shuffled once by (image, column), so a hot image is spread over up to 768
groups; islands are found per column, and only the pieces that touch a
column end (at most two per column) are merged per image.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkseg.functions import rle as R
from sparkseg.operators.ranking import rank_rows

H = R.CANVAS_SIZE
BAND_COLUMNS = 2  # canvas columns whose runs are shuffled together when only areas are needed


def ship_rows(labels: DataFrame) -> DataFrame:
    """Label rows with a non-null id whose RLE holds at least one token."""
    return labels.where(F.col("image_id").isNotNull() & R.has_tokens(F.col("encoded_pixels")))


def explode_runs(
    df: DataFrame, keys: Sequence[str], height: int = H, width: int = H
) -> DataFrame:
    """One ``(keys..., lo, hi)`` row per valid run of ``encoded_pixels``."""
    tokenised = R.with_tokens(df.select(*keys, "encoded_pixels")).drop("encoded_pixels")
    return tokenised.select(
        *keys, F.explode(R.runs_from_tokens(R.TOKENS, height, width)).alias("r")
    ).select(*keys, F.col("r.lo").alias("lo"), F.col("r.hi").alias("hi"))


def label_runs(labels: DataFrame, height: int = H, width: int = H) -> DataFrame:
    """All valid runs of all ship rows, ``(image_id, lo, hi)``, not merged."""
    return explode_runs(ship_rows(labels), ["image_id"], height, width)


def rle_to_runs(labels: DataFrame, height: int = H, width: int = H) -> DataFrame:
    """Runs of every ship row with ``instance``: the row's 0-based position
    among the image's ship rows sorted by RLE text, repeats kept."""
    ships = ship_rows(labels).select("image_id", "encoded_pixels")
    ranked = rank_rows(ships, ["encoded_pixels"], within=["image_id"], name="_r", few_groups=False)
    ranked = ranked.withColumn("instance", (F.col("_r") - 1).cast("int"))
    return explode_runs(ranked, ["image_id", "instance"], height, width)


def column_pieces(runs: DataFrame, keys: Sequence[str], height: int = H, is_cut: bool = False) -> DataFrame:
    """Union of runs per ``keys``, cut at column ends.

    Returns ``(keys..., col, lo, hi)``: disjoint maximal intervals inside one
    canvas column each. Touching pieces of adjacent columns are not merged;
    :func:`union_runs` does that. With ``is_cut`` the runs have been cut, and
    ``col`` tells their part of the canvas.
    """
    keys = list(keys)
    cut = runs.select(*keys, "lo", "hi", "col") if is_cut else runs.select(
        *keys,
        "lo",
        "hi",
        F.explode(
            F.sequence(F.floor(F.col("lo") / height), F.floor((F.col("hi") - 1) / height))
        ).alias("col"),
    ).select(
        *keys,
        "col",
        F.greatest(F.col("lo"), F.col("col") * height).alias("lo"),
        F.least(F.col("hi"), (F.col("col") + 1) * height).alias("hi"),
    )
    # one shuffle by (keys, column): a hot image is spread over its columns. A run
    # that starts where an earlier one reaches, or repeats it, joins that island.
    w = Window.partitionBy(*keys, "col").orderBy("lo", "hi")
    reach = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = cut.withColumn(
        "_start", F.when(reach.isNull() | (F.col("lo") > reach), 1).otherwise(0)
    ).withColumn("_island", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*keys, "col", "_island").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi")
    ).drop("_island")


def union_runs(runs: DataFrame, keys: Sequence[str], height: int = H) -> DataFrame:
    """Maximal disjoint intervals ``(keys..., lo, hi)`` covering the runs of each key.

    Intervals that overlap or touch are merged, also across column ends.
    """
    keys = list(keys)
    pieces = column_pieces(runs, keys, height)
    touches = (F.col("lo") % height == 0) | (F.col("hi") % height == 0)
    inner = pieces.where(~touches).select(*keys, "lo", "hi")
    # at most two edge pieces per column and key: a bounded per-key window
    edges = pieces.where(touches)
    w = Window.partitionBy(*keys).orderBy("lo")
    prev_hi = F.lag("hi").over(w)
    merged = (
        edges.withColumn("_start", F.when(prev_hi.isNull() | (F.col("lo") > prev_hi), 1).otherwise(0))
        .withColumn("_island", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_island")
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        .drop("_island")
    )
    return inner.unionByName(merged)


def union_masks(labels: DataFrame, height: int = H, width: int = H) -> DataFrame:
    """Each image's label mask as maximal disjoint intervals ``(image_id, lo, hi)``."""
    return union_runs(label_runs(labels, height, width), ["image_id"], height)


def mask_area(labels: DataFrame, height: int = H, width: int = H) -> DataFrame:
    """Foreground pixel count per image with at least one pixel: ``(image_id, area)``.

    Areas need no single columns, so runs are cut and shuffled by bands of
    two columns. The runs of a ship stay together there, as start and length,
    and compress far better than when each column goes its own way. A hot
    image is still spread over all of its bands.
    """
    size = BAND_COLUMNS * height
    first, last = F.floor(F.col("lo") / size), F.floor((F.col("hi") - 1) / size)
    runs = label_runs(labels, height, width).select("image_id", "lo", "hi", F.explode(F.sequence(first, last)).alias("col"))
    lo, hi = F.greatest(F.col("lo"), F.col("col") * size), F.least(F.col("hi"), (F.col("col") + 1) * size)
    banded = runs.select("image_id", "col", lo.alias("lo"), (hi - lo).alias("length")).repartition("image_id", "col")
    pieces = column_pieces(banded.withColumn("hi", F.col("lo") + F.col("length")), ["image_id"], is_cut=True)
    return pieces.groupBy("image_id").agg(F.sum(F.col("hi") - F.col("lo")).alias("area"))


def rasterize(labels: DataFrame, height: int = H, width: int = H) -> DataFrame:
    """One ``(image_id, x, y)`` row per foreground pixel of each image's mask."""
    pieces = column_pieces(label_runs(labels, height, width), ["image_id"], height)
    return pieces.select(
        "image_id",
        F.col("col").cast("int").alias("x"),
        F.explode(
            F.sequence(
                (F.col("lo") - F.col("col") * height).cast("int"),
                (F.col("hi") - 1 - F.col("col") * height).cast("int"),
            )
        ).alias("y"),
    )


def _samples_below(r: Column, n: Column, size: int) -> Column:
    """How many of the n cell centres ``floor((2i+1)*size/(2n))`` lie below r."""
    a = F.lit(2) * n * r - F.lit(size)
    b = 2 * size
    return F.least(n.cast("bigint"), F.when(a > 0, F.floor((a + (b - 1)) / b)).otherwise(F.lit(0)).cast("bigint"))


def grid_cells(
    pieces: DataFrame,
    grids: DataFrame,
    height: int = H,
    width: int = H,
) -> DataFrame:
    """Foreground cells of each image's mask sampled on model grids.

    ``pieces`` are :func:`column_pieces` of the images; ``grids`` has
    ``(image_id, h, w)``. Cell ``(y, x)`` of an h x w grid reads canvas column
    ``floor((2x+1)*width/(2w))`` and row ``floor((2y+1)*height/(2h))``.
    Returns ``(image_id, h, w, idx)`` with row-major ``idx = y*w + x``, one row
    per foreground cell.
    """
    g = grids.select("image_id", "h", "w").distinct()
    joined = pieces.join(g, "image_id")
    x0 = _samples_below(F.col("col"), F.col("w"), width)
    x1 = _samples_below(F.col("col") + 1, F.col("w"), width)
    y0 = _samples_below(F.col("lo") - F.col("col") * height, F.col("h"), height)
    y1 = _samples_below(F.col("hi") - F.col("col") * height, F.col("h"), height)
    spans = joined.select(
        "image_id", "h", "w", x0.alias("x0"), x1.alias("x1"), y0.alias("y0"), y1.alias("y1")
    ).where((F.col("x1") > F.col("x0")) & (F.col("y1") > F.col("y0")))
    cells = spans.select(
        "image_id",
        "h",
        "w",
        "y0",
        "y1",
        F.explode(F.sequence(F.col("x0"), F.col("x1") - 1)).alias("x"),
    ).select(
        "image_id",
        "h",
        "w",
        "x",
        F.explode(F.sequence(F.col("y0"), F.col("y1") - 1)).alias("y"),
    )
    return cells.select(
        "image_id", "h", "w", (F.col("y") * F.col("w") + F.col("x")).cast("int").alias("idx")
    )


def grid_truth(
    labels: DataFrame, grids: DataFrame, height: int = H, width: int = H, only_gridded: bool = False
) -> DataFrame:
    """``(image_id, h, w, truth)``: sorted foreground cell indexes per image and grid.

    Only images with at least one foreground cell on that grid get a row;
    callers left-join and treat a missing row as an empty mask. A row holds
    at most h*w indexes, however many ships the image has.

    With ``only_gridded`` the label rows are first cut down to the images
    that have a grid, so that when few images are scored the interval
    union does not run over the whole label table.
    """
    ships = ship_rows(labels)
    if only_gridded:
        ships = ships.join(grids.select("image_id").distinct(), "image_id", "left_semi")
    pieces = column_pieces(explode_runs(ships, ["image_id"], height, width), ["image_id"], height)
    cells = grid_cells(pieces, grids, height, width)
    return cells.groupBy("image_id", "h", "w").agg(F.array_sort(F.collect_list("idx")).alias("truth"))


def resize_masks(labels: DataFrame, target: int = 256, height: int = H, width: int = H) -> DataFrame:
    """Nearest-neighbour resize of each mask to ``target`` x ``target``.

    Target pixel (x, y) is foreground when source pixel
    ``(floor((x+0.5)*S/T), floor((y+0.5)*S/T))`` is. Returns the target
    foreground as maximal column-major intervals ``(image_id, lo, hi)`` with
    ``q = x*T + y``.
    """
    pieces = column_pieces(label_runs(labels, height, width), ["image_id"], height)
    t = F.lit(target)
    x0 = _samples_below(F.col("col"), t, width)
    x1 = _samples_below(F.col("col") + 1, t, width)
    y0 = _samples_below(F.col("lo") - F.col("col") * height, t, height)
    y1 = _samples_below(F.col("hi") - F.col("col") * height, t, height)
    spans = pieces.select("image_id", x0.alias("x0"), x1.alias("x1"), y0.alias("y0"), y1.alias("y1")).where(
        (F.col("x1") > F.col("x0")) & (F.col("y1") > F.col("y0"))
    )
    target_runs = spans.select(
        "image_id", "y0", "y1", F.explode(F.sequence(F.col("x0"), F.col("x1") - 1)).alias("x")
    ).select(
        "image_id",
        (F.col("x") * target + F.col("y0")).alias("lo"),
        (F.col("x") * target + F.col("y1")).alias("hi"),
    )
    return union_runs(target_runs, ["image_id"], target)


def _row_runs(labels: DataFrame, height: int, width: int) -> DataFrame:
    """``(image_id, runs)`` of every ship row that covers a pixel, runs unsorted and unmerged."""
    tokenised = R.with_tokens(ship_rows(labels).select("image_id", "encoded_pixels"))
    rows = tokenised.select("image_id", R.runs_from_tokens(R.TOKENS, height, width).alias("runs"))
    return rows.where(F.size("runs") > 0)


def ship_boxes(ships: DataFrame, keep: Sequence[str | Column] = ("image_id",), height: int = H, width: int = H) -> DataFrame:
    """``(keep..., runs, box)`` of every row of ``ships``: its runs and their inclusive ``x1, y1, x2, y2``.

    The box of a row that covers no pixel holds nulls.

    One pass over a row's runs keeps the four extremes. A run over a column's
    end covers the last row of one column and the first of the next, so its
    box has the full height. Rows without a pixel are not filtered out here:
    Spark would build the runs a second time for the filter.
    """
    tokenised = R.with_tokens(ships.select(*keep, "encoded_pixels")).drop("encoded_pixels")
    rows = tokenised.select("*", R.runs_from_tokens(R.TOKENS, height, width).alias("runs"))
    first, last = f"(_r.lo div {height})", f"((_r.hi - 1) div {height})"
    nothing = ", ".join(f"CAST(NULL AS BIGINT) AS {name}" for name in ("x1", "y1", "x2", "y2"))
    box = F.expr(
        f"aggregate(runs, struct({nothing}), (_s, _r) -> struct(least(_s.x1, {first}) AS x1, "
        f"least(_s.y1, if({first} = {last}, _r.lo % {height}, 0L)) AS y1, greatest(_s.x2, {last}) AS x2, "
        f"greatest(_s.y2, if({first} = {last}, (_r.hi - 1) % {height}, {height - 1}L)) AS y2))"
    )
    return rows.withColumn("box", box.cast("struct<x1:int,y1:int,x2:int,y2:int>")).drop(R.TOKENS)


def bounding_boxes(labels: DataFrame, height: int = H, width: int = H) -> DataFrame:
    """Inclusive box of each image's whole mask; ``[0,0,1,1]`` and ``is_empty`` without one."""
    ids = labels.where(F.col("image_id").isNotNull()).select("image_id").distinct()
    boxes = ship_boxes(ship_rows(labels), height=height, width=width).groupBy("image_id").agg(
        F.min("box.x1").alias("x1"), F.min("box.y1").alias("y1"), F.max("box.x2").alias("x2"), F.max("box.y2").alias("y2")
    )
    out = ids.join(boxes, "image_id", "left")
    return out.select(
        "image_id",
        F.coalesce("x1", F.lit(0)).alias("x1"),
        F.coalesce("y1", F.lit(0)).alias("y1"),
        F.coalesce("x2", F.lit(1)).alias("x2"),
        F.coalesce("y2", F.lit(1)).alias("y2"),
        F.col("x1").isNull().alias("is_empty"),
    )


def box_prompts(labels: DataFrame, height: int = H, width: int = H) -> DataFrame:
    """Per image, the sorted per-ship boxes and presence labels a promptable model takes.

    Each ship row covering at least one pixel gives a box; an image without
    any gets ``[{0,0,1,1}]`` and ``[0]``.
    """
    ids = labels.where(F.col("image_id").isNotNull()).select("image_id").distinct()
    per_image = ship_boxes(ship_rows(labels), height=height, width=width).groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("box.x1").isNotNull(), F.col("box")))).alias("boxes")
    )
    per_image = per_image.where(F.size("boxes") > 0)
    out = ids.join(per_image, "image_id", "left")
    empty_box = F.array(F.struct(F.lit(0).alias("x1"), F.lit(0).alias("y1"), F.lit(1).alias("x2"), F.lit(1).alias("y2")))
    return out.select(
        "image_id",
        F.coalesce("boxes", empty_box).alias("boxes"),
        F.when(F.col("boxes").isNull(), F.array(F.lit(0)))
        .otherwise(F.transform("boxes", lambda b: F.lit(1)))
        .alias("labels"),
    )


def ship_areas(labels: DataFrame, height: int = H, width: int = H) -> DataFrame:
    """``(image_id, area)``: distinct pixels of every ship row's own runs, repeated rows kept.

    Rows covering no pixel are left out. Runs are visited by their start; each
    adds what lies beyond the furthest end so far.
    """
    area = F.expr(
        "aggregate(sort_array(runs), struct(0L as reached, 0L as area), (s, r) -> struct("
        "greatest(s.reached, r.hi) as reached, s.area + greatest(0L, r.hi - greatest(s.reached, r.lo)) as area), s -> s.area)"
    )
    return _row_runs(labels, height, width).select("image_id", area.alias("area"))


def ship_area_histogram(labels: DataFrame, height: int = H, width: int = H) -> DataFrame:
    """Ships and their pixels per area bucket; buckets double in width, from 1, 2, 4, ... pixels."""
    buckets = ship_areas(labels, height, width).groupBy(F.expr("shiftleft(1L, length(bin(area)) - 1)").alias("min_area"))
    counted = buckets.agg(F.count(F.lit(1)).alias("ships"), F.sum("area").alias("pixels"))
    return counted.select("min_area", (2 * F.col("min_area") - 1).alias("max_area"), "ships", "pixels")


def label_overlap_report(labels: DataFrame, height: int = H, width: int = H) -> DataFrame:
    """Per image with overlapping ships: its ships, covered and multiply covered pixels, and most ships on one.

    Rows of an image with the same tokens are one ship. Along each canvas
    column, the number of ships rises where a piece begins and falls where it
    ends; a column has few such places, however many ships an image has.
    """
    tokens = F.array_join(R.tokens(F.col("encoded_pixels")), " ")
    ships = ship_rows(labels).select("image_id", tokens.alias("encoded_pixels")).distinct()
    runs = explode_runs(ships.withColumn("ship", F.md5("encoded_pixels")), ["image_id", "ship"], height, width)
    pieces = column_pieces(runs, ["image_id", "ship"], height)
    counts = pieces.select("image_id", "ship").distinct().groupBy("image_id").agg(F.count(F.lit(1)).alias("ships"))
    steps = pieces.select("image_id", "col", F.explode(F.expr("array(struct(lo as at, 1L as step), struct(hi as at, -1L as step))")).alias("s"))
    steps = steps.groupBy("image_id", "col", F.col("s.at").alias("at")).agg(F.sum("s.step").alias("step"))
    along = Window.partitionBy("image_id", "col").orderBy("at")
    spans = steps.select("image_id", F.sum("step").over(along).alias("depth"), (F.lead("at").over(along) - F.col("at")).alias("pixels"))
    covered = spans.where("depth > 0").groupBy("image_id").agg(
        F.sum("pixels").alias("pixels"),
        F.sum(F.when(F.col("depth") > 1, F.col("pixels"))).alias("overlap_pixels"),
        F.max("depth").alias("max_ships"),
    )
    return covered.where("max_ships > 1").join(counts, "image_id").select("image_id", "ships", "pixels", "overlap_pixels", "max_ships")
