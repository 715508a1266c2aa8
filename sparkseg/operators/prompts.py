"""Promptable models: segmentation models that are told where to look.

A model is given by a factory: ``make_model()`` runs once per Python worker
and returns ``model(image, prompts)``. ``image`` is an 8-bit RGB array
``(height, width, 3)`` at native size; ``prompts`` is a :class:`Prompts`, or
None for a call without prompts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkseg.functions import png
from sparkseg.functions import rle as R
from sparkseg.operators import masks as M
from sparkseg.sources import scenes as S

KINDS = ("none", "points", "boxes", "masks")
PER_CALL = 500  # different ships of one image that a single call is told about


class Prompts(NamedTuple):
    """Prompts of one kind in pixels of the label canvas, one per ship; the other kinds are None."""

    points: np.ndarray | None = None  # (ships, 2): column, row
    boxes: np.ndarray | None = None  # (ships, 4): x1, y1, x2, y2, all inclusive
    masks: list[np.ndarray] | None = None  # per ship (runs, 2): half-open intervals of column * height + row


Model = Callable[[np.ndarray, Prompts | None], Mapping]


def ship_prompts(labels: DataFrame, per_call: int = PER_CALL, height: int = R.CANVAS_SIZE, width: int = R.CANVAS_SIZE) -> DataFrame:
    """``(image_id, part, parts, ships)``: what models can be told about the ships of each image.

    Each ship row that covers a pixel counts; equal rows are one entry with
    their number in ``times``. An image with more than ``per_call`` entries has
    several rows of about that size, so that no row grows with a crowded image;
    ``parts`` is 1 for all other images.
    """
    ships = M.ship_rows(labels).groupBy("image_id", "encoded_pixels").agg(F.count(F.lit(1)).alias("times"))
    crowded = ships.groupBy("image_id").agg(F.ceil(F.count(F.lit(1)) / per_call).cast("int").alias("parts")).where("parts > 1")
    part = F.when(F.col("parts").isNull(), 0).otherwise(F.expr("pmod(xxhash64(encoded_pixels), parts)")).cast("int")
    keep = ["image_id", part.alias("part"), F.coalesce("parts", F.lit(1)).alias("parts"), "times"]
    boxed = M.ship_boxes(ships.join(crowded, "image_id", "left"), keep, height, width)
    entry = F.when(F.col("box.x1").isNotNull(), F.struct("times", "box", "runs"))
    return boxed.groupBy("image_id", "part", "parts").agg(F.collect_list(entry).alias("ships"))


def told(ships: Sequence[Mapping], kind: str) -> Prompts | None:
    """The entries of one row of :func:`ship_prompts` as prompts of one kind."""
    if kind == "none":
        return None
    boxes = np.array([[s["box"][c] for c in ("x1", "y1", "x2", "y2")] for s in ships], np.int64).reshape(-1, 4)
    if kind == "boxes":
        return Prompts(boxes=boxes)
    if kind == "points":
        return Prompts(points=(boxes[:, :2] + boxes[:, 2:]) // 2)
    return Prompts(masks=[np.array([(r["lo"], r["hi"]) for r in s["runs"]], np.int64) for s in ships])


def mask_rows(output: Mapping) -> list[tuple]:
    """``(mask_index, height, width, logits, score, extra)`` of each mask that a model returned.

    ``output["masks"]`` holds logits of shape (masks, height, width).
    ``output["scores"]`` may hold the model's own estimate per mask, and
    ``output["extra"]`` notes that go with all of them.
    """
    masks = np.asarray(output["masks"], dtype=np.float32)
    if masks.ndim != 3:
        raise ValueError(f"masks must have shape (masks, height, width), not {masks.shape}")
    scores = np.full(len(masks), np.nan) if output.get("scores") is None else np.asarray(output["scores"], dtype=float)
    notes = {str(name): str(value) for name, value in (output.get("extra") or {}).items()}
    _, height, width = masks.shape
    return [
        (index, height, width, grid.ravel(), None if np.isnan(score) else float(score), notes)
        for index, (grid, score) in enumerate(zip(masks, scores, strict=True))
    ]


def _pictures(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Different contents of each image name, and the path of every file with its content's digest.

    Copies of a scene are one picture, so that work on a scene with many
    copies and many ships does not grow with their product.
    """
    pixels = [c for c in S.PIXEL_SOURCE if c != "content"]
    content = F.coalesce("content", "raw")
    named = S.opened(files).withColumn("image_id", F.substring_index("path", "/", -1)).withColumn("digest", F.sha2(content, 256))
    same = ["image_id", "digest", *pixels[:-1]]
    pictures = named.groupBy(*same).agg(F.first("content").alias("content"), F.first("raw").alias("raw"))
    return pictures, named.select("path", "image_id", "digest")


def _calls(pictures: DataFrame, labels: DataFrame, make_model: Callable[[], Model], kinds: Sequence[str], per_call: int, rows_of, ddl: str) -> DataFrame:
    """Run the model on the pictures of labelled images, once per kind and row of prompts.

    ``rows_of(output, rgb, alone)`` gives the rows of a call; ``alone`` says that no other call has the same picture and kind.
    """
    ids = labels.where(F.col("image_id").isNotNull()).select("image_id").distinct()
    asked = ids.join(ship_prompts(labels, per_call), "image_id", "left")
    schema = None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = make_model()
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                try:
                    _, rgb = S.rgb_of(row)
                except png.DecodeError:
                    continue
                ships = row["ships"] or []
                found = []
                for kind in kinds:
                    if kind == "none" and row["part"]:
                        continue  # one call without prompts is enough
                    count = 0 if kind == "none" else sum(s["times"] for s in ships)
                    output = model(rgb, told(ships, kind))
                    alone = kind == "none" or (row["parts"] or 1) == 1
                    found += [(row["image_id"], row["digest"], kind, count, *r) for r in rows_of(output, rgb, alone)]
                columns = list(zip(*found)) if found else [()] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    given = "image_id string, digest string, kind string, prompts bigint, "
    schema = pa.schema(
        [("image_id", pa.string()), ("digest", pa.string()), ("kind", pa.string()), ("prompts", pa.int64())]
        + [(name, _ARROW[kind]) for name, kind in (field.split(" ", 1) for field in ddl.split(", "))]
    )
    return pictures.join(asked, "image_id").mapInArrow(run, given + ddl)


_ARROW = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "array<float>": pa.list_(pa.float32()),
    "array<bigint>": pa.list_(pa.int64()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def score_with_prompts(
    files: DataFrame, labels: DataFrame, make_model: Callable[[], Model], kinds: Sequence[str] = ("boxes",), per_call: int = PER_CALL
) -> DataFrame:
    """Run a promptable model on every labelled scene; one row per predicted mask.

    ``kinds`` chooses the prompts: ``points`` (the centres of the ships' boxes),
    ``boxes``, ``masks`` or ``none``; each kind is a call of its own. The model
    returns a mapping as :func:`mask_rows` reads it. An image with very many
    ships takes several calls, each told about ``per_call`` different ships at
    most or a little more.

    Returns ``(image_id, digest, kind, prompts, mask_index, height, width,
    logits, score, extra)``. Files of one name and equal content are one
    picture, named by its ``digest``. Files that are no complete image, and
    those without a label row, are left out.
    """
    pictures, _ = _pictures(files)
    masks = "mask_index int, height int, width int, logits array<float>, score float, extra map<string,string>"

    def rows_of(output: Mapping, rgb: np.ndarray, alone: bool) -> list[tuple]:
        return [(i, h, w, logits, score, list(extra.items())) for i, h, w, logits, score, extra in mask_rows(output)]

    return _calls(pictures, labels, make_model, kinds, per_call, rows_of, masks)


def compare_prompts(files: DataFrame, labels: DataFrame, make_model: Callable[[], Model], per_call: int = PER_CALL) -> DataFrame:
    """``(path, kind, prompts, pixels)``: what a promptable model marks with each kind of prompt.

    Four rows per decodable file of a labelled image. ``prompts`` is their
    number, repeated label rows included, and ``pixels`` the number of pixels
    with a positive logit in any mask. Masks must have the image's size.
    """
    pictures, paths = _pictures(files)

    def rows_of(output: Mapping, rgb: np.ndarray, alone: bool) -> list[tuple]:
        masks = np.asarray(output["masks"])
        if masks.shape[1:] != rgb.shape[:2]:
            raise ValueError(f"masks must have shape (masks, {rgb.shape[0]}, {rgb.shape[1]}), not {masks.shape}")
        marked = (masks > 0).any(axis=0).ravel()
        if alone:
            return [(int(marked.sum()), None)]
        marked = np.packbits(marked)
        return [(None, np.pad(marked, (0, -len(marked) % 8)).view(np.int64))]

    found = _calls(pictures, labels, make_model, KINDS, per_call, rows_of, "pixels bigint, marked array<bigint>")
    same = ["image_id", "digest", "kind"]
    # the calls for a crowded image may mark the same pixels; all others have counted theirs
    words = found.select(*same, "prompts", "pixels", F.posexplode_outer("marked").alias("word", "bits"))
    words = words.where("word IS NULL OR word = 0 OR bits != 0").withColumn("prompts", F.expr("if(word > 0, NULL, prompts)"))
    words = words.groupBy(*same, "word").agg(F.bit_or("bits").alias("bits"), F.sum("prompts").alias("prompts"), F.max("pixels").alias("pixels"))
    pixels = F.coalesce(F.max("pixels"), F.sum(F.bit_count("bits"))).cast("bigint")
    totals = words.groupBy(*same).agg(F.sum("prompts").alias("prompts"), pixels.alias("pixels"))
    return paths.join(totals, ["image_id", "digest"]).select("path", "kind", "prompts", "pixels")
