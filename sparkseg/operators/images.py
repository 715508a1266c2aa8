"""Scene and sample operators.

Scene-level jobs work on the binary-file listing and the decoded rasters of
:mod:`sparkseg.sources.scenes`. Sample-level jobs work on model-ready samples
``(path, image_id, height, width, channels, pixels, mask)``: ``pixels`` are
floats, row-major and channel-last; ``mask`` is one 0/1 byte per cell.

Per-image pixel work that needs whole-image arithmetic (resizing, quarter
turns, colour models, the fused augmentation) runs as NumPy inside
``mapInArrow`` tasks; mirroring and per-value arithmetic stay JVM array
expressions.
Random parameters are hash draws keyed by the sample's path, so a sample's
augmentation is reproducible and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkseg.functions import draws as D
from sparkseg.functions import grids as G
from sparkseg.functions import png
from sparkseg.functions import raster as X
from sparkseg.functions import rle as R
from sparkseg.operators import labels as L
from sparkseg.operators import masks as M
from sparkseg.sources import scenes as S

SEED = 42


# ---------------------------------------------------------------- scene files


def file_name(path_col: str = "path"):
    return F.substring_index(path_col, "/", -1)


def list_images(files: DataFrame, root: str) -> DataFrame:
    """Files directly in ``root`` whose names end in ``.jpg`` (content not read)."""
    prefix = root if root.endswith("/") else root + "/"
    name = F.expr(f"substring(path, {len(prefix) + 1})")
    return files.select("path", "length").where(
        F.col("path").startswith(prefix) & ~name.contains("/") & name.endswith(".jpg")
    ).select("path", name.alias("image_id"), "length")


def image_format_profile(probe: DataFrame) -> DataFrame:
    """Files and bytes per stored colour layout, with undecodable files apart."""
    return probe.groupBy("kind").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def pixel_profile(probe: DataFrame) -> DataFrame:
    """Per image shape: images and the smallest and largest channel value."""
    return probe.where("decoded").groupBy("height", "width").agg(
        F.count(F.lit(1)).alias("images"),
        F.min("min_value").cast("int").alias("min_value"),
        F.max("max_value").cast("int").alias("max_value"),
    )


def files_per_name(probe: DataFrame) -> DataFrame:
    """Per file name: number of files and of decodable files."""
    return probe.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("files"), F.count_if("decoded").alias("decodable")
    )


def reconcile_labels_files(labels: DataFrame, probe: DataFrame) -> DataFrame:
    """One row per id known to the labels or the folder, with which side has it."""
    ids = L.image_summary(labels).select("image_id", F.lit(True).alias("labelled"))
    names = files_per_name(probe)
    out = ids.join(names, "image_id", "full")
    return out.select(
        "image_id",
        F.coalesce("labelled", F.lit(False)).alias("labelled"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("decodable", F.lit(0)).cast("bigint").alias("decodable"),
    )


def missing_images(labels: DataFrame, probe: DataFrame) -> DataFrame:
    """Labelled images without a decodable file, with ``no_file`` or ``unreadable``."""
    ids = L.image_summary(labels).select("image_id")
    names = files_per_name(probe)
    out = ids.join(names, "image_id", "left").where(F.coalesce("decodable", F.lit(0)) == 0)
    return out.select(
        "image_id", F.when(F.col("files").isNull(), "no_file").otherwise("unreadable").alias("reason")
    )


def attach_images(labels: DataFrame, files: DataFrame) -> DataFrame:
    """Labelled images paired with each of their decodable files.

    Files are decoded where they are read; only their sizes are shuffled.
    """
    summary = L.image_summary(labels).select("image_id", "has_ship")
    probe = S.decode_scenes(files, with_data=False).where("decoded")
    return probe.join(summary, "image_id").select("image_id", "path", "has_ship", "height", "width")


# ------------------------------------------------------------- Arrow kernels


def arrow_rows(batch: pa.RecordBatch):
    """Rows of an Arrow batch as dicts. Array columns come as NumPy views over
    the batch's buffers (no per-element Python objects); a null array is None."""
    getters = {}
    for name, col in zip(batch.schema.names, batch.columns):
        if pa.types.is_list(col.type):
            valid = None if col.null_count == 0 else col.is_valid().to_numpy(zero_copy_only=False)
            getters[name] = (col.offsets.to_numpy(), col.values.to_numpy(zero_copy_only=False), valid)
        else:
            getters[name] = col.to_pylist()
    for i in range(batch.num_rows):
        row = {}
        for name, g in getters.items():
            if isinstance(g, tuple):
                offsets, values, valid = g
                row[name] = None if valid is not None and not valid[i] else values[offsets[i]:offsets[i + 1]]
            else:
                row[name] = g[i]
        yield row


def _list_array(items: list, type_: pa.DataType) -> pa.Array:
    """An Arrow list array from NumPy arrays (or None), built from one concatenated buffer."""
    dtype = type_.value_type.to_pandas_dtype()
    lengths = np.fromiter((0 if x is None else len(x) for x in items), dtype=np.int64, count=len(items))
    offsets = np.zeros(len(items) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    parts = [np.asarray(x, dtype=dtype).reshape(-1) for x in items if x is not None]
    values = np.concatenate(parts) if parts else np.empty(0, dtype=dtype)
    nulls = [x is None for x in items]
    mask = pa.array(nulls, pa.bool_()) if any(nulls) else None
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, type=type_.value_type), mask=mask)


def arrow_batch(cols: dict, fields: list[pa.Field]) -> pa.RecordBatch:
    """A record batch from per-column Python lists; array columns may hold NumPy arrays."""
    arrays = [
        _list_array(cols[f.name], f.type) if pa.types.is_list(f.type) else pa.array(cols[f.name], type=f.type)
        for f in fields
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))


def _map_images(df: DataFrame, fn, out_ddl: str, out_fields: list[pa.Field], carry: Sequence[str] = ()) -> DataFrame:
    """Run ``fn(row) -> dict`` over each row in small Arrow batches, building ``out_fields``.

    ``fn`` returns ``None`` to drop a row. The ``carry`` columns of ``df`` are
    passed through unchanged as the input's own Arrow arrays, which needs
    exactly one output row per input row.
    """
    carry = list(carry)

    def run(batches):
        for batch in S.small_batches(batches):
            cols = {f.name: [] for f in out_fields}
            for row in arrow_rows(batch):
                out = fn(row)
                if out is None:
                    if carry:
                        raise ValueError("rows cannot be dropped while columns are carried through")
                    continue
                for name in cols:
                    cols[name].append(out[name])
            built = arrow_batch(cols, out_fields)
            if carry:
                built = pa.RecordBatch.from_arrays(
                    built.columns + [batch.column(c) for c in carry], names=built.schema.names + carry
                )
            yield built

    ddl = out_ddl + "".join(f", {c} {df.schema[c].dataType.simpleString()}" for c in carry)
    return df.mapInArrow(run, ddl)


def _image(row) -> np.ndarray:
    return np.frombuffer(row["data"], dtype=np.uint8).reshape(row["height"], row["width"], 3)


_F32 = pa.list_(pa.float32())
_I8 = pa.list_(pa.int8())


def resize_images(decoded: DataFrame, target: int = 32) -> DataFrame:
    """Bilinear resize of every scene to target x target, without antialiasing (floats, 0..255)."""

    def fn(row):
        out = X.bilinear(_image(row), target, target).astype(np.float32).reshape(-1)
        return {"path": row["path"], "height": target, "width": target, "pixels": out}

    return _map_images(
        decoded.select("path", "height", "width", "data"),
        fn,
        "path string, height int, width int, pixels array<float>",
        [pa.field("path", pa.string()), pa.field("height", pa.int32()), pa.field("width", pa.int32()), pa.field("pixels", _F32)],
    )


def resize_images_antialiased(decoded: DataFrame, target: int = 32) -> DataFrame:
    """Antialiased (triangle filter) resize to target x target, rounded to bytes."""

    def fn(row):
        out = X.antialiased(_image(row), target, target)
        return {"path": row["path"], "height": target, "width": target, "data": out.tobytes()}

    return _map_images(
        decoded.select("path", "height", "width", "data"),
        fn,
        "path string, height int, width int, data binary",
        [pa.field("path", pa.string()), pa.field("height", pa.int32()), pa.field("width", pa.int32()), pa.field("data", pa.binary())],
    )


def normalize_pixels(decoded: DataFrame) -> DataFrame:
    """Every byte v as ``v / 255`` in float, same order, native size."""

    def fn(row):
        v = np.frombuffer(row["data"], dtype=np.uint8).astype(np.float32) / np.float32(255.0)
        return {"path": row["path"], "height": row["height"], "width": row["width"], "pixels": v}

    return _map_images(
        decoded.select("path", "height", "width", "data"),
        fn,
        "path string, height int, width int, pixels array<float>",
        [pa.field("path", pa.string()), pa.field("height", pa.int32()), pa.field("width", pa.int32()), pa.field("pixels", _F32)],
    )


def decode_resized(files: DataFrame, target: int = 32) -> DataFrame:
    """Decode and resize in one pass: ``(path, image_id, digest, pixels)`` of every decodable file.

    ``pixels`` is the bilinear ``target`` x ``target`` resize divided by 255,
    row-major and channel-last. A full-size raster never leaves the Python
    worker; only the small sample does. ``digest`` is taken from ``files``, and
    null if they have none.
    """
    digest = F.col("digest") if "digest" in files.columns else F.lit(None).cast("string")

    def fn(row):
        try:
            _, rgb = S.rgb_of(row)
        except png.DecodeError:
            return None
        img = X.bilinear(rgb, target, target) / 255.0
        return {**{c: row[c] for c in ("path", "image_id", "digest")}, "pixels": img.astype(np.float32).reshape(-1)}

    return _map_images(
        S.opened(files).select("path", file_name().alias("image_id"), digest.alias("digest"), *S.PIXEL_SOURCE),
        fn,
        "path string, image_id string, digest string, pixels array<float>",
        [pa.field(c, pa.string()) for c in ("path", "image_id", "digest")] + [pa.field("pixels", _F32)],
    )


#: A task gets at most about this many files of one name: copies of a scene are dealt over the cluster.
FILES_PER_PART = 500


def crowded_names(files: DataFrame) -> DataFrame:
    """``(image_id, parts)`` of the names that many files carry: into how many parts these are dealt.

    Only paths are read. Folders that Spark decodes while it reads them are
    not counted, since that would decode them twice.
    """
    known = files.where("false") if "raw" in files.columns else files
    per_name = known.select(file_name().alias("image_id")).groupBy("image_id").agg(F.count(F.lit(1)).alias("files"))
    crowded = per_name.where(F.col("files") > FILES_PER_PART)
    return F.broadcast(crowded.select("image_id", F.ceil(F.col("files") / FILES_PER_PART).cast("int").alias("parts")))


def dealt(files: DataFrame, crowded: DataFrame) -> DataFrame:
    """Rows with ``path`` and ``image_id``, and the ``part`` of its name that each belongs to."""
    part = F.pmod(F.xxhash64("path"), F.coalesce("parts", F.lit(1))).cast("int")
    return files.join(crowded, "image_id", "left").withColumn("part", part).drop("parts")


def in_every_part(images: DataFrame, crowded: DataFrame) -> DataFrame:
    """One row per image and ``part`` of its files, the counterpart of :func:`dealt`."""
    parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    return images.join(crowded, "image_id", "left").withColumn("part", F.explode(parts)).drop("parts")


def build_samples(labels: DataFrame, files: DataFrame, target: int = 32, carry: Sequence[str] = ()) -> DataFrame:
    """Model-ready samples of labelled scenes: resized normalised pixels and the resized mask.

    Every file is decoded and resized where it is read, and one join with the
    labelled images and their masks then drops the unlabelled ones: only
    ``target`` x ``target`` samples are shuffled, no file contents, and copies
    of one scene go to several tasks. The mask of a target cell is the label
    mask at the cell's centre; it is drawn once per image. With ``carry`` set
    to ``["digest"]``, that column of ``files`` stays with each sample.
    """
    crowded = crowded_names(files)
    ids = labels.where(F.col("image_id").isNotNull()).select("image_id").distinct()
    grids = ids.select("image_id", F.lit(target).alias("h"), F.lit(target).alias("w"))

    def drawn(row):
        return {"image_id": row["image_id"], "mask": X.mask_from_cells(row["truth"], target, target).reshape(-1)}

    masks = _map_images(
        M.grid_truth(labels, grids).select("image_id", "truth"),
        drawn,
        "image_id string, mask array<tinyint>",
        [pa.field("image_id", pa.string()), pa.field("mask", _I8)],
    )
    images = in_every_part(ids.join(masks, "image_id", "left"), crowded)
    # samples weigh more than the files they come from, which Spark judges their size by: without
    # the hint it broadcasts them, and few tasks are left for the steps that follow
    both = dealt(decode_resized(files, target), crowded).hint("merge").join(images, ["image_id", "part"])
    no_ship = F.array_repeat(F.lit(0).cast("tinyint"), target * target)
    size = [F.lit(n).alias(c) for c, n in (("height", target), ("width", target), ("channels", 3))]
    return both.select("image_id", "path", *size, "pixels", F.coalesce("mask", no_ship).alias("mask"), *carry)


def check_sample_shapes(samples: DataFrame, channels: int = 3) -> DataFrame:
    """Every sample with whether its arrays fit its declared size.

    ``pixels`` must hold ``height*width*channels`` values and ``mask``
    ``height*width``; ``ok`` is false otherwise, so a trainer can drop or
    stop on bad rows before they reach a model.
    """
    cells = F.col("height") * F.col("width")
    return samples.select(
        "path",
        "height",
        "width",
        F.size("pixels").alias("pixel_values"),
        F.size("mask").alias("mask_values"),
        ((F.size("pixels") == cells * channels) & (F.size("mask") == cells)).alias("ok"),
    )


def files_after_masks(labels: DataFrame, files: DataFrame) -> DataFrame:
    """Scene files and union masks in one table, dealt by image, each image's mask before its files.

    A mask is a row with ``is_mask`` and its intervals as ``starts`` and
    ``ends``, null without ships. It is sent once per part of the image's
    files and not once per file, so that the work on a crowded scene with many
    copies does not grow with their product. :func:`scenes_with_masks` reads
    the table.
    """
    crowded = crowded_names(files)
    ids = labels.where(F.col("image_id").isNotNull()).select("image_id").distinct()
    masks = M.union_masks(labels).groupBy("image_id").agg(F.collect_list("lo").alias("starts"), F.collect_list("hi").alias("ends"))
    masks = in_every_part(ids.join(masks, "image_id", "left"), crowded).withColumn("is_mask", F.lit(True))
    named = S.opened(files).select("path", file_name().alias("image_id"), *S.PIXEL_SOURCE)
    named = dealt(named.where(F.col("image_id").isNotNull()), crowded).withColumn("is_mask", F.lit(False))
    both = named.unionByName(masks, allowMissingColumns=True).repartition("image_id", "part")
    return both.sortWithinPartitions("image_id", "part", F.desc("is_mask")).drop("part")


def scenes_with_masks(batches, canvas: int = R.CANVAS_SIZE):
    """``(row, rgb, mask)`` of every decodable file of a labelled image, from the table of :func:`files_after_masks`.

    A mask is drawn once per size of the image's files.
    """
    image_id = starts = ends = None
    drawn = {}
    for batch in S.small_batches(batches):
        for row in arrow_rows(batch):
            if row["is_mask"]:
                image_id, drawn = row["image_id"], {}
                starts, ends = (None if row[c] is None else row[c].copy() for c in ("starts", "ends"))
            elif row["image_id"] == image_id:
                try:
                    _, rgb = S.rgb_of(row)
                except png.DecodeError:
                    continue
                size = rgb.shape[:2]
                if size not in drawn:
                    drawn[size] = native_mask(starts, ends, *size, canvas)
                yield row, rgb, drawn[size]


def native_mask(starts: np.ndarray | None, ends: np.ndarray | None, height: int, width: int, canvas: int = R.CANVAS_SIZE) -> np.ndarray:
    """Which pixels of a scene show a ship: the label mask at each pixel's centre."""
    if starts is None:
        return np.zeros((height, width), dtype=bool)
    columns, rows = ((2 * np.arange(n) + 1) * canvas // (2 * n) for n in (width, height))
    centres = (columns[:, None] * canvas + rows).ravel()  # in canvas order, so ascending
    change = np.zeros(len(centres) + 1, dtype=np.int64)
    np.add.at(change, np.searchsorted(centres, starts), 1)
    np.add.at(change, np.searchsorted(centres, ends), -1)
    return np.cumsum(change[:-1]).reshape(width, height).T > 0


def _gathered(rows, fields: list[pa.Field], max_bytes: int = 1 << 22):
    """Tuples of values as record batches of about ``max_bytes`` of ``data`` each."""
    place = [f.name for f in fields].index("data")
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[place])
        if size >= max_bytes:
            yield arrow_batch(dict(zip([f.name for f in fields], zip(*held))), fields)
            held, size = [], 0
    if held:
        yield arrow_batch(dict(zip([f.name for f in fields], zip(*held))), fields)


def overlay_masks_uint8(labels: DataFrame, files: DataFrame, colour=(255, 0, 0), canvas: int = R.CANVAS_SIZE) -> DataFrame:
    """8-bit review images at native size: ``(3*colour + 7*v) div 10`` on ship pixels.

    A pixel shows a ship if the label mask covers the canvas at the pixel's
    centre. Stored contents meet the masks, and are then decoded and blended
    in one pass.
    """
    col = np.array(colour, dtype=np.int32)
    fields = [pa.field("path", pa.string()), pa.field("height", pa.int32()), pa.field("width", pa.int32()), pa.field("data", pa.binary())]

    def blended(batches):
        for row, rgb, mask in scenes_with_masks(batches, canvas):
            img = rgb.copy()
            img[mask] = (3 * col + 7 * rgb[mask].astype(np.int32)) // 10
            yield row["path"], *rgb.shape[:2], img.tobytes()

    return files_after_masks(labels, files).mapInArrow(
        lambda batches: _gathered(blended(batches), fields), "path string, height int, width int, data binary"
    )


def tile_scenes(labels: DataFrame, files: DataFrame, tiles: int = 3) -> DataFrame:
    """Labelled scenes at full resolution, cut into ``tiles`` x ``tiles`` tiles with their masks.

    Pixel (x, y) lies in tile ``(floor(tiles*x/width), floor(tiles*y/height))``;
    tiles without a pixel are left out, those without a ship stay. Returns
    ``(path, image_id, tile_x, tile_y, height, width, data, mask, has_ship)``:
    RGB bytes and one 0/1 value per pixel, row-major. Tiles leave the task
    every few megabytes.
    """
    fields = [
        pa.field("path", pa.string()), pa.field("image_id", pa.string()),
        *(pa.field(n, pa.int32()) for n in ("tile_x", "tile_y", "height", "width")),
        pa.field("data", pa.binary()), pa.field("mask", _I8), pa.field("has_ship", pa.bool_()),
    ]

    def cut(batches):
        for row, rgb, mask in scenes_with_masks(batches):
            across, down = (-(-np.arange(tiles + 1) * n // tiles) for n in (rgb.shape[1], rgb.shape[0]))
            for y, x in np.ndindex(tiles, tiles):
                place = slice(down[y], down[y + 1]), slice(across[x], across[x + 1])
                own = mask[place]
                if own.size:
                    yield row["path"], row["image_id"], x, y, *own.shape, rgb[place].tobytes(), own.ravel(), bool(own.any())

    ddl = "path string, image_id string, tile_x int, tile_y int, height int, width int, data binary, mask array<tinyint>, has_ship boolean"
    return files_after_masks(labels, files).mapInArrow(lambda batches: _gathered(cut(batches), fields), ddl)


def channel_statistics(files: DataFrame) -> DataFrame:
    """Mean and standard deviation of each colour channel over all complete JPEG files.

    Values are scaled to [0, 1] and every image weighs the same, whatever its
    size. Returns ``(channel, images, mean, std)``, and no rows if no file is
    a complete image.
    """
    moments = pa.list_(pa.float64())

    def fn(row):
        try:
            _, rgb = S.rgb_of(row)
        except png.DecodeError:
            return None
        values = rgb.reshape(-1, 3) / 255.0
        return {"means": values.mean(axis=0), "squares": (values**2).mean(axis=0)}

    per_image = _map_images(
        S.opened(files.where(S.is_jpeg())).select(*S.PIXEL_SOURCE),
        fn,
        "means array<double>, squares array<double>",
        [pa.field("means", moments), pa.field("squares", moments)],
    )
    names = F.array(*[F.lit(name) for name in ("red", "green", "blue")])
    channels = per_image.select(F.inline(F.arrays_zip(names.alias("channel"), "means", "squares")))
    return channels.toDF("channel", "mean", "square").groupBy("channel").agg(
        F.count(F.lit(1)).alias("images"),
        F.avg("mean").alias("mean"),
        F.sqrt(F.greatest(F.avg("square") - F.avg("mean") * F.avg("mean"), F.lit(0.0))).alias("std"),
    )


# ------------------------------------------------------------------- samples


def _h():
    return F.col("height")


def _w():
    return F.col("width")


def convert_layout(samples: DataFrame) -> DataFrame:
    """Channel-last to channel-first: value (y, x, c) moves to index ``c*H*W + y*W + x``."""
    hw = _h() * _w()
    chw = F.transform(
        F.sequence(F.lit(0), hw * 3 - 1),
        lambda o: F.element_at("pixels", (o % hw) * 3 + F.floor(o / hw).cast("int") + 1),
    )
    return samples.select("path", chw.alias("chw"), "mask")


def to_channel_last(chw, h, w):
    """Inverse of :func:`convert_layout`."""
    hw = h * w
    return F.transform(
        F.sequence(F.lit(0), hw * 3 - 1),
        lambda o: F.element_at(chw, (o % 3) * hw + F.floor(o / 3).cast("int") + 1),
    )


def flip_horizontal(samples: DataFrame, seed: int = SEED) -> DataFrame:
    """Mirror left to right with probability 1/2, image and mask together."""
    flag = D.coin(seed, "flip_h", F.col("path"))
    return samples.withColumn("flipped", flag).select(
        "path",
        "flipped",
        F.when(F.col("flipped"), G.flip_horizontal(F.col("pixels"), _h(), _w(), 3)).otherwise(F.col("pixels")).alias("pixels"),
        F.when(F.col("flipped"), G.flip_horizontal(F.col("mask"), _h(), _w(), 1)).otherwise(F.col("mask")).alias("mask"),
    )


def flip_vertical(samples: DataFrame, seed: int = SEED) -> DataFrame:
    """Mirror top to bottom with probability 1/2, image and mask together."""
    flag = D.coin(seed, "flip_v", F.col("path"))
    return samples.withColumn("flipped", flag).select(
        "path",
        "flipped",
        F.when(F.col("flipped"), G.flip_vertical(F.col("pixels"), _h(), _w(), 3)).otherwise(F.col("pixels")).alias("pixels"),
        F.when(F.col("flipped"), G.flip_vertical(F.col("mask"), _h(), _w(), 1)).otherwise(F.col("mask")).alias("mask"),
    )


def rotate_90(samples: DataFrame, seed: int = SEED) -> DataFrame:
    """k uniform anticlockwise quarter turns, image and mask together; odd k swaps the size."""
    drawn = samples.withColumn("k", D.choice(seed, "rotate", F.col("path"), 4))

    def fn(row):
        h, w, k = row["height"], row["width"], row["k"]
        img, mask = (np.rot90(row[c].reshape(h, w, -1), k) for c in ("pixels", "mask"))
        return {"path": row["path"], "k": k, "height": img.shape[0], "width": img.shape[1], "pixels": img.reshape(-1), "mask": mask.reshape(-1)}

    return _map_images(
        drawn.select("path", "k", "height", "width", "pixels", "mask"),
        fn,
        "path string, k int, height int, width int, pixels array<float>, mask array<tinyint>",
        [pa.field("path", pa.string()), *(pa.field(c, pa.int32()) for c in ("k", "height", "width")), pa.field("pixels", _F32), pa.field("mask", _I8)],
    )


def adjust_brightness(samples: DataFrame, seed: int = SEED, max_delta: float = 0.2) -> DataFrame:
    """Add one uniform offset in ±max_delta to every value; not clipped."""
    d = D.uniform_between(seed, "brightness", F.col("path"), -max_delta, max_delta)
    return samples.withColumn("delta", d).select(
        "path",
        "delta",
        F.transform("pixels", lambda v: (v + F.col("delta")).cast("float")).alias("pixels"),
        "mask",
    )


def clip_pixels(samples: DataFrame, lift: float = 0.15) -> DataFrame:
    """``min(max(v + lift, 0), 1)``, with the count of values the clamp changed."""
    def lifted(v):
        return v.cast("double") + F.lit(lift)

    return samples.select(
        "path",
        F.transform("pixels", lambda v: F.least(F.greatest(lifted(v), F.lit(0.0)), F.lit(1.0)).cast("float")).alias("pixels"),
        F.size(F.filter("pixels", lambda v: lifted(v) > 1)).cast("int").alias("clipped"),
        "mask",
    )


def overlay_masks(samples: DataFrame, alpha: float = 0.5, colour=(1.0, 0.0, 0.0)) -> DataFrame:
    """``(1-alpha)*v + alpha*colour_c`` on pixels whose mask is above 0."""
    colours = F.array(*[F.lit(float(c)) for c in colour])
    blended = F.transform(
        "pixels",
        lambda v, i: F.when(
            F.element_at("mask", F.floor(i / 3).cast("int") + 1) > 0,
            (F.lit(1 - alpha) * v + F.lit(alpha) * F.element_at(colours, i % 3 + 1)).cast("float"),
        ).otherwise(v),
    )
    return samples.select("path", blended.alias("pixels"))


def _colour_step(samples: DataFrame, name: str, draw, apply) -> DataFrame:
    drawn = samples.withColumn(name, draw)

    def fn(row):
        img = np.asarray(row["pixels"], dtype=np.float64).reshape(row["height"], row["width"], 3)
        out = apply(img, row[name]).astype(np.float32).reshape(-1)
        return {"path": row["path"], name: row[name], "pixels": out, "mask": row["mask"]}

    return _map_images(
        drawn.select("path", "height", "width", name, "pixels", "mask"),
        fn,
        f"path string, {name} double, pixels array<float>, mask array<tinyint>",
        [pa.field("path", pa.string()), pa.field(name, pa.float64()), pa.field("pixels", _F32), pa.field("mask", _I8)],
    )


def adjust_contrast(samples: DataFrame, seed: int = SEED, low: float = 0.8, high: float = 1.2) -> DataFrame:
    """Scale values about each channel's mean by a uniform factor; not clipped."""
    draw = D.uniform_between(seed, "contrast", F.col("path"), low, high)
    return _colour_step(samples, "factor", draw, X.adjust_contrast)


def adjust_hue(samples: DataFrame, seed: int = SEED, max_delta: float = 0.1) -> DataFrame:
    """Shift hue by a uniform amount in ±max_delta."""
    draw = D.uniform_between(seed, "hue", F.col("path"), -max_delta, max_delta)
    return _colour_step(samples, "delta", draw, X.adjust_hue)


def adjust_saturation(samples: DataFrame, seed: int = SEED, low: float = 0.8, high: float = 1.2) -> DataFrame:
    """Scale saturation by a uniform factor, clamped to [0, 1]."""
    draw = D.uniform_between(seed, "saturation", F.col("path"), low, high)
    return _colour_step(samples, "factor", draw, X.adjust_saturation)


AUGMENT_COLUMNS = ["flip_h", "flip_v", "k", "delta", "contrast", "hue", "saturation"]


def augment_draws(samples: DataFrame, seed: int = SEED, epoch: int = 0) -> DataFrame:
    """The seven random augmentation parameters of each sample."""
    p = F.col("path")
    tag = f":{epoch}" if epoch else ""
    return (
        samples.withColumn("flip_h", D.coin(seed, "flip_h" + tag, p))
        .withColumn("flip_v", D.coin(seed, "flip_v" + tag, p))
        .withColumn("k", D.choice(seed, "rotate" + tag, p, 4))
        .withColumn("delta", D.uniform_between(seed, "brightness" + tag, p, -0.2, 0.2))
        .withColumn("contrast", D.uniform_between(seed, "contrast" + tag, p, 0.8, 1.2))
        .withColumn("hue", D.uniform_between(seed, "hue" + tag, p, -0.1, 0.1))
        .withColumn("saturation", D.uniform_between(seed, "saturation" + tag, p, 0.8, 1.2))
    )


def augment_samples(samples: DataFrame, seed: int = SEED, training: bool = True, augment: bool = True,
                    epoch: int = 0, carry: Sequence[str] = ()) -> DataFrame:
    """Full random training augmentation in one fused NumPy pass per sample.

    Flips, quarter turns, brightness, contrast, hue and saturation in that
    order, clipped to [0, 1] once at the end. Without ``training and augment``
    the samples are returned unchanged with null draws. The ``carry`` columns
    (for example a sample's split and batch) are appended unchanged, so they
    need no join back by path.
    """
    carry = list(carry)
    cols = ["path", *AUGMENT_COLUMNS, "height", "width", "pixels", "mask"]
    if not (training and augment):
        nulls = [F.lit(None).cast(t).alias(c) for c, t in zip(AUGMENT_COLUMNS, ["boolean", "boolean", "int", "double", "double", "double", "double"])]
        return samples.select("path", *nulls, "height", "width", "pixels", "mask", *carry)
    drawn = augment_draws(samples, seed, epoch)

    def fn(row):
        h, w = row["height"], row["width"]
        img = np.asarray(row["pixels"], dtype=np.float64).reshape(h, w, 3)
        mask = np.asarray(row["mask"], dtype=np.int8).reshape(h, w)
        img, mask = X.augment(img, mask, row["flip_h"], row["flip_v"], row["k"], row["delta"],
                              row["contrast"], row["hue"], row["saturation"])
        out = {c: row[c] for c in ["path", *AUGMENT_COLUMNS]}
        out.update(height=img.shape[0], width=img.shape[1], pixels=img.astype(np.float32).reshape(-1),
                   mask=mask.reshape(-1))
        return out

    return _map_images(
        drawn.select(*cols, *carry),
        fn,
        "path string, flip_h boolean, flip_v boolean, k int, delta double, contrast double, hue double, "
        "saturation double, height int, width int, pixels array<float>, mask array<tinyint>",
        [
            pa.field("path", pa.string()),
            pa.field("flip_h", pa.bool_()),
            pa.field("flip_v", pa.bool_()),
            pa.field("k", pa.int32()),
            pa.field("delta", pa.float64()),
            pa.field("contrast", pa.float64()),
            pa.field("hue", pa.float64()),
            pa.field("saturation", pa.float64()),
            pa.field("height", pa.int32()),
            pa.field("width", pa.int32()),
            pa.field("pixels", _F32),
            pa.field("mask", _I8),
        ],
        carry,
    )


def symmetry(a: np.ndarray, variant: int) -> np.ndarray:
    """Variant v of an (h, w, ...) grid: mirror left to right when v >= 4, then v mod 4 quarter turns."""
    if variant >= 4:
        a = a[:, ::-1]
    return np.rot90(a, variant % 4, axes=(0, 1))


def unsymmetry(a: np.ndarray, variant: int) -> np.ndarray:
    """Inverse of :func:`symmetry`."""
    a = np.rot90(a, -(variant % 4), axes=(0, 1))
    return a[:, ::-1] if variant >= 4 else a


def tta_variants(samples: DataFrame) -> DataFrame:
    """The eight flip-and-turn variants of every sample (variant 0 is the sample)."""
    fields = [pa.field("path", pa.string()), pa.field("variant", pa.int32()), pa.field("pixels", _F32), pa.field("mask", _I8)]
    def run(batches):
        for batch in S.small_batches(batches):
            cols = {f.name: [] for f in fields}
            for row in arrow_rows(batch):
                h, w = row["height"], row["width"]
                img = np.asarray(row["pixels"], dtype=np.float32).reshape(h, w, 3)
                mask = np.asarray(row["mask"], dtype=np.int8).reshape(h, w)
                for v in range(8):
                    cols["path"].append(row["path"])
                    cols["variant"].append(v)
                    cols["pixels"].append(np.ascontiguousarray(symmetry(img, v)).reshape(-1))
                    cols["mask"].append(np.ascontiguousarray(symmetry(mask, v)).reshape(-1))
            yield arrow_batch(cols, fields)

    return samples.select("path", "height", "width", "pixels", "mask").mapInArrow(
        run, "path string, variant int, pixels array<float>, mask array<tinyint>"
    )


def tta_merge(variants: DataFrame) -> DataFrame:
    """Undo each variant's transform and average the grids cell by cell.

    Input rows are ``(prediction_id, height, width, variant, logits)`` with
    ``height`` and ``width`` the original grid's size. A prediction has at
    most eight variant rows, so collecting them per prediction is bounded.
    NaN cells stay NaN.
    """
    fields = [pa.field("prediction_id", pa.int64()), pa.field("variant", pa.int32()), pa.field("back", pa.list_(pa.float64()))]
    def run(batches):
        for batch in S.small_batches(batches):
            cols = {f.name: [] for f in fields}
            for row in arrow_rows(batch):
                h, w, v = row["height"], row["width"], row["variant"]
                oh, ow = (h, w) if v % 2 == 0 else (w, h)
                grid = np.asarray(row["logits"], dtype=np.float64).reshape(oh, ow)
                cols["prediction_id"].append(row["prediction_id"])
                cols["variant"].append(v)
                cols["back"].append(np.ascontiguousarray(unsymmetry(grid, v)).reshape(-1))
            yield arrow_batch(cols, fields)

    restored = variants.select("prediction_id", "height", "width", "variant", "logits").mapInArrow(
        run, "prediction_id bigint, variant int, back array<double>"
    )
    grouped = restored.groupBy("prediction_id").agg(
        F.array_sort(F.collect_list(F.struct("variant", "back"))).alias("_vs"), F.count(F.lit(1)).alias("_n")
    )
    summed = F.aggregate(
        F.expr("slice(_vs, 2, size(_vs))"),
        F.element_at("_vs", 1)["back"],
        lambda acc, item: F.zip_with(acc, item["back"], lambda a, b: a + b),
    )
    return grouped.select(
        "prediction_id", F.transform(summed, lambda s: (s / F.col("_n")).cast("float")).alias("logits")
    )


def scene_duplicates(files: DataFrame) -> DataFrame:
    """Files held under several paths: one row per content and image id among its paths.

    Contents are compared by digest and length, so no file is moved. The
    smallest path names a content.
    """
    image_id = F.substring_index("path", "/", -1)
    held = files.select("path", image_id.alias("image_id"), F.sha2("content", 256).alias("digest"), F.octet_length("content").cast("bigint").alias("bytes"))
    per_id = held.distinct().groupBy("digest", "bytes", "image_id").agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("path"))
    groups = per_id.groupBy("digest", "bytes").agg(F.sum("copies").alias("files"), F.min("path").alias("first_path"))
    return groups.where("files > 1").join(per_id.drop("path"), ["digest", "bytes"]).select(
        "first_path", "image_id", "bytes", "files", "copies"
    )
