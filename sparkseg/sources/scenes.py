"""Scene files: listing, decoding into 8-bit RGB rasters, and folder reading.

Scene files arrive as a binary-file listing ``(path, modification_time,
length, content)``, the shape of Spark's ``binaryFile`` source. Decoding runs
in ``mapInArrow`` tasks, one Arrow batch at a time, so the cluster decodes in
parallel and only the columns a job needs leave the Python worker. For
full-size scenes, lower ``spark.sql.execution.arrow.maxRecordsPerBatch`` to a
few dozen rows so each batch stays small.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseg.functions import png
from sparkseg.session import new_output_dir
from sparkseg.sources.writers import stored

PROBE_FIELDS = [
    pa.field("path", pa.string()),
    pa.field("length", pa.int64()),
    pa.field("kind", pa.string()),
    pa.field("reason", pa.string()),
    pa.field("height", pa.int32()),
    pa.field("width", pa.int32()),
    pa.field("min_value", pa.int32()),
    pa.field("max_value", pa.int32()),
]
DATA_FIELD = pa.field("data", pa.binary())

_DDL = {
    "path": "string",
    "length": "bigint",
    "kind": "string",
    "reason": "string",
    "height": "int",
    "width": "int",
    "min_value": "int",
    "max_value": "int",
    "data": "binary",
}


def _ddl(fields) -> str:
    return ", ".join(f"{f.name} {_DDL[f.name]}" for f in fields)


def small_batches(batches, rows: int = 64):
    """Arrow batches cut into views of a few rows each.

    Spark sends thousands of rows in a batch. What a task builds from images
    is many times their size, so it builds and returns it for a few at a time.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def is_jpeg(content: str = "content"):
    """Whether a file has the first and the last two bytes of a complete JPEG file."""
    return F.expr(f"startswith({content}, X'FFD8') AND endswith({content}, X'FFD9')")


def _copy_files(folder: str):
    """The ``mapInArrow`` body that writes each ``content`` to a file below ``folder`` named by its ``key``."""

    def run(batches):
        fs, base = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for key, content in zip(batch.column("key").to_pylist(), batch.column("content").to_pylist()):
                # file systems limit the length of one name, so long keys span folders
                parts = [key[i : i + 200] for i in range(0, len(key), 200)]
                target = "/".join([base, *parts]) + ".jpg"
                if fs.get_file_info(target).type != pafs.FileType.NotFound:
                    continue  # an earlier attempt of this task wrote it
                parent = target.rsplit("/", 1)[0]
                fs.create_dir(parent, recursive=True)
                # readers skip names that begin with an underscore: a file appears once it is whole
                started = f"{parent}/_{uuid.uuid4().hex}"
                with fs.open_output_stream(started) as out:
                    out.write(content)
                fs.move(started, target)
            yield pa.RecordBatch.from_arrays([batch.column("key")], names=["key"])

    return run


#: Whether the files behind a table hold any JPEG contents, by their names; looked up once per session.
_holds_jpegs: dict[tuple[str, ...], bool] = {}


def holds_jpegs(files: DataFrame) -> bool:
    """Whether a listing, or the table files it is read from, may hold complete JPEG contents.

    The look ends at the first JPEG found. What it finds is remembered for the
    table's files, so that later jobs of the session read no contents while
    they are planned.
    """
    names = tuple(sorted(files.inputFiles()))
    if not names:
        return not files.where(is_jpeg()).isEmpty()
    if names not in _holds_jpegs:
        table = files.sparkSession.read.parquet(*names) if all(n.endswith(".parquet") for n in names) else files
        if table is files or "content" not in table.columns:
            return not files.where(is_jpeg()).isEmpty()
        _holds_jpegs[names] = not table.where(is_jpeg()).isEmpty()
    return _holds_jpegs[names]


def _image_files(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The files of a folder as Spark's image source decodes them, a few hundred in a task.

    Spark plans a task for every 32 small files, and starting it takes longer
    than decoding them. Tasks are joined without moving rows, as long as every
    core keeps several.
    """
    images = spark.read.format("image").options(**options).load(folder).select("image", "_metadata")
    planned = images.rdd.getNumPartitions()
    return images.coalesce(max(1, planned // 16, min(planned, 4 * spark.sparkContext.defaultParallelism)))


def read_scene_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """The images of a folder as a listing whose pixels Spark's image source decodes as it reads the files.

    Every operator that takes a listing takes this one too. Each file is read
    once and nothing is copied, which suits folders of JPEG files better than
    a table of their contents. Files that do not decode are left out; they are
    those of :func:`list_folder` that are missing here.
    """
    options = {"recursiveFileLookup": str(recursive).lower(), "ignoreCorruptFiles": "true"}
    images = _image_files(spark, folder, **options)
    return images.where("image.height > 0").select(
        F.col("image.origin").alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("_metadata.file_size").alias("length"),
        F.lit(None).cast("binary").alias("content"),
        "image.height", "image.width", F.col("image.nChannels").alias("n_channels"), F.col("image.data").alias("raw"),
    )


def opened(files: DataFrame) -> DataFrame:
    """The listing with what :func:`rgb_of` needs to give each file's pixels.

    Adds ``height, width, n_channels, raw``: the pixels of JPEG files. Spark
    decodes JPEG only when it reads files, so JPEG contents held in a table
    are first copied to files on shared storage. All other files keep their
    ``content``, with nulls beside it. A listing of :func:`read_scene_folder`
    has its pixels already and stays as it is.
    """
    if "raw" in files.columns:
        return files
    spark = files.sparkSession
    listed = [c for c in ("path", "length", "modification_time", "digest") if c in files.columns]
    pixels = ["int", "int", "int", "binary"]
    nulls = [F.lit(None).cast(t).alias(n) for n, t in zip(("height", "width", "n_channels", "raw"), pixels)]
    if not holds_jpegs(files):
        return files.select(*listed, "content", *nulls)
    # the row id keeps repeated rows of a listing apart
    told = [F.unix_micros(c).alias(c) if c == "modification_time" else F.col(c) for c in listed]
    key = F.hex(F.to_json(F.struct(*told, F.monotonically_increasing_id().alias("row")))).alias("key")
    folder = new_output_dir(spark, "jpeg_files")
    jpegs = files.where(is_jpeg()).select(key, "content")
    copied = stored(jpegs.mapInArrow(_copy_files(folder), "key string"), "jpeg_keys")
    if copied.isEmpty():
        return files.select(*listed, "content", *nulls)

    anchor = folder.rsplit("/", 1)[-1] + "/"
    below = F.substring_index("image.origin", anchor, -1)
    images = _image_files(spark, folder, recursiveFileLookup=True, ignoreCorruptFiles=True)
    decoded = images.where("image.height > 0").select(
        F.regexp_replace(below, r"/|\.jpg$", "").alias("key"),
        F.lit(None).cast("binary").alias("content"),
        "image.height", "image.width", F.col("image.nChannels").alias("n_channels"), F.col("image.data").alias("raw"),
    )
    # files that do not decode keep their first bytes, which no decoder takes for an image
    broken = copied.join(decoded.select("key"), "key", "left_anti").select("key", F.expr("X'FFD8'").alias("content"), *nulls)
    types = {"path": "string", "length": "bigint", "modification_time": "bigint", "digest": "string"}
    row = F.from_json(F.unhex("key").cast("string"), ", ".join(f"{c} {types[c]}" for c in listed))
    both = decoded.unionByName(broken).withColumn("_row", row)
    back = [
        F.timestamp_micros(f"_row.{c}").alias(c) if c == "modification_time" else F.col(f"_row.{c}").alias(c) for c in listed
    ]
    others = files.where(~F.coalesce(is_jpeg(), F.lit(False))).select(*listed, "content", *nulls)
    return others.unionByName(both.select(*back, "content", "height", "width", "n_channels", "raw"))


def rgb_of(row: dict) -> tuple[str, np.ndarray]:
    """``(kind, rgb)`` of a row of :func:`opened`; raises ``png.DecodeError`` if the file is no complete image."""
    if row["raw"] is None:
        content = row["content"] or b""
        if len(content) > 4 and content[:2] == b"\xff\xd8" and content[-2:] == b"\xff\xd9":
            raise RuntimeError("a table without JPEG contents got some after it was first read; start a new session")
        return png.decode(content)
    return {1: "grey", 3: "rgb", 4: "rgba"}[row["n_channels"]], _rgb(row["raw"], row["height"], row["width"], row["n_channels"])


PIXEL_SOURCE = ["content", "height", "width", "n_channels", "raw"]


def _decoder(with_data: bool, carry: list[str] = ()):
    """The ``mapInArrow`` body and its output DDL.

    Each input row gives exactly one output row, in order, so the ``carry``
    columns are passed through as the input's own Arrow arrays.
    """
    fields = PROBE_FIELDS + ([DATA_FIELD] if with_data else [])
    schema = pa.schema(fields)

    def run(batches):
        for batch in small_batches(batches):
            carried = [batch.column(name) for name in carry]
            cols = {f.name: [] for f in fields}
            for i in range(batch.num_rows):
                source = {name: batch.column(name)[i].as_py() for name in PIXEL_SOURCE}
                row = dict.fromkeys(cols) | {
                    "path": batch.column("path")[i].as_py(),
                    "length": batch.column("length")[i].as_py(),
                }
                try:
                    row["kind"], rgb = rgb_of(source)
                    row["height"], row["width"] = rgb.shape[:2]
                    row["min_value"], row["max_value"] = int(rgb.min()), int(rgb.max())
                    row["data"] = rgb.tobytes() if with_data else None
                except png.DecodeError:
                    row["kind"] = "undecodable"
                    row["reason"] = "undecodable" if source["content"] else "empty"
                for name in cols:
                    cols[name].append(row[name])
            decoded = pa.RecordBatch.from_pydict(cols, schema=schema)
            if carried:
                decoded = pa.RecordBatch.from_arrays(
                    decoded.columns + carried, names=decoded.schema.names + list(carry)
                )
            yield decoded

    return run, _ddl(fields)


def decode_scenes(files: DataFrame, with_data: bool = True) -> DataFrame:
    """Decode every file; one row per input file.

    Columns: ``path, image_id, length, kind, decoded, reason, height, width,
    channels, min_value, max_value`` and, with ``with_data``, ``data``:
    ``height*width*3`` bytes, row-major and channel-last, RGB. ``kind`` is the
    stored colour layout (``grey``, ``grey_alpha``, ``rgb``, ``rgba``) or
    ``undecodable``; ``reason`` is ``empty`` or ``undecodable`` for files that
    are not complete images. A ``modification_time`` column of the listing
    is carried through.
    """
    carry = ["modification_time"] if "modification_time" in files.columns else []
    run, ddl = _decoder(with_data, carry)
    ddl += "".join(f", {name} timestamp" for name in carry)
    decoded = opened(files).select("path", "length", *PIXEL_SOURCE, *carry).mapInArrow(run, ddl)
    decoded = decoded.withColumn("decoded", F.col("kind") != "undecodable")
    cols = [
        "path",
        F.substring_index("path", "/", -1).alias("image_id"),
        "length",
        "kind",
        "decoded",
        "reason",
        "height",
        "width",
        F.when(F.col("decoded"), F.lit(3)).cast("int").alias("channels"),
        "min_value",
        "max_value",
    ]
    if with_data:
        cols.append("data")
    return decoded.select(*cols, *carry)


def scenes(files: DataFrame) -> DataFrame:
    """Decodable scenes only: ``(path, image_id, height, width, channels, data)``."""
    return decode_scenes(files).where("decoded").select(
        "path", "image_id", "height", "width", "channels", "data"
    )


def list_folder(spark: SparkSession, folder: str, pattern: str = "*.jpg", recursive: bool = False) -> DataFrame:
    """A binary-file listing of ``folder``: ``(path, modification_time, length, content)``.

    Spark reads file contents lazily and prunes the ``content`` column when a
    job selects only ``path`` and ``length``.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(folder)
    )


def _rgb(raw: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Pixels as Spark's image source stores them, blue first, as an (height, width, 3) array, red first."""
    a = np.frombuffer(raw, dtype=np.uint8).reshape(height, width, channels)
    return np.ascontiguousarray(np.repeat(a, 3, axis=2) if channels == 1 else a[..., 2::-1])


def _bgr_to_rgb(batches):
    for batch in small_batches(batches):
        out = []
        hs = batch.column("height").to_pylist()
        ws = batch.column("width").to_pylist()
        cs = batch.column("n_channels").to_pylist()
        raw = batch.column("raw")
        for i in range(batch.num_rows):
            out.append(_rgb(raw[i].as_py(), hs[i], ws[i], cs[i]).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), batch.column("height"), batch.column("width"), pa.array(out, pa.binary())],
            names=["path", "height", "width", "data"],
        )


def read_image_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Decode a folder of JPEG or PNG files with Spark's image source, as RGB bytes.

    Spark's source stores pixels as BGR(A) or grey; this reorders them to
    RGB, repeats grey in three channels and drops alpha. Files that do not
    decode are left out; ``recursive`` also reads subfolders. Returns
    ``(path, image_id, height, width, channels, data)``.
    """
    images = _image_files(spark, folder, dropInvalid=True, recursiveFileLookup=recursive)
    img = F.col("image")
    flat = images.select(
        img["origin"].alias("path"),
        img["height"].alias("height"),
        img["width"].alias("width"),
        img["nChannels"].alias("n_channels"),
        img["data"].alias("raw"),
    )
    rgb = flat.mapInArrow(_bgr_to_rgb, "path string, height int, width int, data binary")
    return rgb.select(
        "path",
        F.substring_index("path", "/", -1).alias("image_id"),
        "height",
        "width",
        F.lit(3).alias("channels"),
        "data",
    )
