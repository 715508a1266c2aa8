"""Decoding of JPEG, PNG and broken contents held in a table."""

from __future__ import annotations

import datetime as dt
import struct
import zlib

import numpy as np
import pytest

from sparkseg.functions import png
from sparkseg.operators import images as I
from sparkseg.sources import scenes as S

FILES = "path string, modification_time timestamp, length long, content binary"


def png_file(rgb, kinds):
    """A PNG whose scanlines use the given filter types in turn, filtered byte by byte."""
    h, w, _ = rgb.shape
    rows = rgb.reshape(h, -1).astype(int)
    body = b""
    for y in range(h):
        kind = kinds[y % len(kinds)]
        line = []
        for x in range(w * 3):
            a = rows[y, x - 3] if x >= 3 else 0
            b = rows[y - 1, x] if y else 0
            c = rows[y - 1, x - 3] if y and x >= 3 else 0
            paeth = min((abs(b - c), 0, a), (abs(a - c), 1, b), (abs(a + b - 2 * c), 2, c))[2]
            line.append((rows[y, x] - (0, a, b, (a + b) // 2, paeth)[kind]) % 256)
        body += bytes([kind, *line])

    def chunk(name, data):
        return struct.pack(">I", len(data)) + name + data + struct.pack(">I", zlib.crc32(name + data))

    header = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return png.SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(body)) + chunk(b"IEND", b"")


def jpeg_file(spark, colour, h, w, grey=False):
    jvm = spark._jvm
    image = jvm.java.awt.image.BufferedImage(w, h, 10 if grey else 1)
    for y in range(h):
        for x in range(w):
            image.setRGB(x, y, colour)
    out = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "jpg", out)
    return bytes(out.toByteArray())


@pytest.mark.parametrize("kinds", [[0], [1], [2], [3], [4], [4, 1, 3, 0, 2]])
def test_png_filters(kinds):
    rgb = np.random.default_rng(1).integers(0, 256, (9, 7, 3)).astype(np.uint8)
    assert np.array_equal(png.decode(png_file(rgb, kinds))[1], rgb)


@pytest.fixture(scope="module")
def files(spark):
    red = jpeg_file(spark, 0xFF0000, 8, 12)
    contents = {
        "red.jpg": red, "grey.jpg": jpeg_file(spark, 0xFFFFFF, 8, 8, grey=True), "plain.jpg": png_file(np.full((4, 4, 3), 9, np.uint8), [4]),
        "cut.jpg": red[:-9], "empty.jpg": b"", "none.jpg": None, "text.jpg": b"no image",
        "damaged.jpg": red[:4] + b"\x00" * 40 + red[-2:], "long-" + "n" * 230 + ".jpg": red,
    }
    rows = [(f"file:/d/{name}", dt.datetime(2026, 3, 1, microsecond=7), len(c or b""), c) for name, c in contents.items()]
    return spark.createDataFrame(rows + rows[:1], FILES)  # one row is there twice


def test_every_file_is_decoded_or_reported(spark, files):
    rows = S.decode_scenes(files).collect()
    assert sorted((r["path"], r["modification_time"], r["length"]) for r in rows) == sorted(
        (r["path"], r["modification_time"], r["length"]) for r in files.collect()
    )
    found = {r["image_id"]: r for r in rows}
    told = {name: (r["kind"], r["reason"], r["height"], r["width"]) for name, r in found.items() if not name.startswith("long")}
    assert told == {
        "red.jpg": ("rgb", None, 8, 12), "grey.jpg": ("grey", None, 8, 8), "plain.jpg": ("rgb", None, 4, 4),
        "cut.jpg": ("undecodable", "undecodable", None, None), "text.jpg": ("undecodable", "undecodable", None, None),
        "damaged.jpg": ("undecodable", "undecodable", None, None),
        "empty.jpg": ("undecodable", "empty", None, None), "none.jpg": ("undecodable", "empty", None, None),
    }
    pixel = np.frombuffer(found["red.jpg"]["data"], np.uint8)[:3].astype(int)
    assert abs(pixel - [255, 0, 0]).max() <= 3


def test_samples_and_reports_of_mixed_files(spark, files):
    rows = [("red.jpg", "1 294912"), ("plain.jpg", None), ("cut.jpg", None), ("absent.jpg", None)]
    labels = spark.createDataFrame(rows, "image_id string, encoded_pixels string")
    samples = {r["image_id"]: r for r in I.build_samples(labels, files, 4).collect()}
    assert set(samples) == {"red.jpg", "plain.jpg"}
    assert list(samples["red.jpg"]["mask"]) == [1, 1, 0, 0] * 4 and not any(samples["plain.jpg"]["mask"])
    assert samples["red.jpg"]["pixels"][:3] == pytest.approx([1, 0, 0], abs=0.02)
    missing = I.missing_images(labels, S.decode_scenes(files, with_data=False)).collect()
    assert sorted(map(tuple, missing)) == [("absent.jpg", "no_file"), ("cut.jpg", "unreadable")]
    attached = I.attach_images(labels, files).collect()
    assert sorted((r["image_id"], r["has_ship"]) for r in attached) == [("plain.jpg", False), ("red.jpg", True), ("red.jpg", True)]


def test_channel_statistics(spark, files):
    rows = {r["channel"]: r for r in I.channel_statistics(files).collect()}
    # the red file in two rows and under a long name, and a white file stored as grey
    assert {name: r["images"] for name, r in rows.items()} == {"red": 4, "green": 4, "blue": 4}
    assert [rows[c]["mean"] for c in ("red", "green", "blue")] == pytest.approx([1, 0.25, 0.25], abs=0.01)
    assert rows["green"]["std"] == pytest.approx(np.std([0, 0, 0, 1]), abs=0.01)
    assert I.channel_statistics(files.where("path LIKE '%text%'")).count() == 0


def test_folders_are_decoded_where_they_lie(spark, files, tmp_path):
    for r in files.where("content IS NOT NULL AND length(path) < 99").collect():
        (tmp_path / r["path"].rsplit("/", 1)[1]).write_bytes(r["content"])
    listing = S.read_scene_folder(spark, str(tmp_path))
    found = {r["image_id"]: r for r in S.decode_scenes(listing).collect()}
    told = {r["image_id"]: r for r in S.decode_scenes(files).where("decoded").collect()}
    for name in ("red.jpg", "grey.jpg", "plain.jpg"):
        assert [found[name][c] for c in ("kind", "height", "width", "length", "data")] == [told[name][c] for c in ("kind", "height", "width", "length", "data")]
    assert "text.jpg" not in found and "empty.jpg" not in found
    labels = spark.createDataFrame([("red.jpg", "1 294912"), ("plain.jpg", None)], "image_id string, encoded_pixels string")
    assert {r["image_id"]: sum(r["mask"]) for r in I.build_samples(labels, listing, 4).collect()} == {"red.jpg": 8, "plain.jpg": 0}


def test_contents_are_looked_at_once_per_table(spark, files, tmp_path):
    files.where("path LIKE '%plain%'").write.parquet(str(tmp_path / "lossless"))
    files.write.parquet(str(tmp_path / "mixed"))
    lossless, mixed = (spark.read.parquet(str(tmp_path / name)) for name in ("lossless", "mixed"))
    assert not S.holds_jpegs(lossless) and S.holds_jpegs(mixed)
    # a part of a table is judged by the whole, so it is safe to remember
    assert S.holds_jpegs(mixed.where("path LIKE '%plain%'")) and S.decode_scenes(mixed.where("path LIKE '%plain%'")).where("decoded").count() == 1
    assert S.decode_scenes(mixed).where("decoded").count() == S.decode_scenes(files).where("decoded").count()


def test_many_small_files_share_a_task(spark, tmp_path):
    content = png_file(np.full((2, 3, 3), 7, dtype=np.uint8), [0])
    cores = spark.sparkContext.defaultParallelism
    count = 4 * cores + 20
    for k in range(count):
        (tmp_path / f"{k}.png").write_bytes(content)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")  # a task for every file
    try:
        for read in (S.read_image_folder, S.read_scene_folder):
            images = read(spark, str(tmp_path))
            assert images.rdd.getNumPartitions() == 4 * cores
            assert images.select("path").distinct().count() == count
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
