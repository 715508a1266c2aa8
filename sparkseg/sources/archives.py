"""ZIP archives of scene files: one row per member file, one level of inner archives unpacked.

Archives are read in two passes, both on executors. The first opens each
archive by path with random access (only its directory and its inner
archives are read) and lists the members. The member list is then spread
over tasks by range on (archive, inner, member), and the second pass opens
each archive again and reads only the members its task was given, emitting
Arrow batches of bounded size. No task holds a whole archive, and an archive
larger than Spark's 2 GB binary-column limit is read like any other.
"""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from sparkseg.session import shuffle_partitions

ARCHIVE_SCHEMA = "archive string, member string, inner string, size bigint, content binary"
LISTING_SCHEMA = "archive string, member string, inner string, size bigint"
_LISTING_FIELDS = [
    pa.field("archive", pa.string()),
    pa.field("member", pa.string()),
    pa.field("inner", pa.string()),
    pa.field("size", pa.int64()),
]
_FIELDS = _LISTING_FIELDS + [pa.field("content", pa.binary())]

# A batch of member contents is emitted once it holds this many bytes or rows.
BATCH_BYTES = 64 * 1024 * 1024
BATCH_ROWS = 256


def open_archive(path: str) -> zipfile.ZipFile:
    """A ZIP archive opened by URI or path with random access; raises ``zipfile.BadZipFile``."""
    fs, inner_path = pafs.FileSystem.from_uri(path) if ":" in path.split("/", 1)[0] else (pafs.LocalFileSystem(), path)
    handle = fs.open_input_file(inner_path)
    try:
        return zipfile.ZipFile(handle)
    except (zipfile.BadZipFile, OSError, ValueError):
        # a file shorter than a ZIP directory record makes the seek itself fail
        handle.close()
        raise zipfile.BadZipFile(path)


def _is_archive(name: str) -> bool:
    return name.lower().endswith(".zip")


def _list_one(path: str):
    """Rows ``(archive, member, inner, size)`` of one archive; a bad archive gives one row with null member."""
    try:
        zf = open_archive(path)
    except (zipfile.BadZipFile, OSError):
        yield path, None, None, None
        return
    with zf:
        for info in zf.infolist():
            if info.is_dir():
                continue
            if not _is_archive(info.filename):
                yield path, info.filename, None, info.file_size
                continue
            try:
                inner = zipfile.ZipFile(io.BytesIO(zf.read(info)))
            except zipfile.BadZipFile:
                yield path, None, info.filename, None
                continue
            with inner:
                for sub in inner.infolist():
                    if not sub.is_dir():
                        yield path, sub.filename, info.filename, sub.file_size


def list_members(batches):
    """``mapInArrow`` body: archive paths to member rows."""
    schema = pa.schema(_LISTING_FIELDS)
    for batch in batches:
        cols = {f.name: [] for f in _LISTING_FIELDS}
        for path in batch.column("path").to_pylist():
            for row in _list_one(path):
                for name, value in zip(cols, row):
                    cols[name].append(value)
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def read_members(batches):
    """``mapInArrow`` body: member rows to member rows with their content.

    Rows arrive sorted by archive and inner archive, so each archive and each
    inner archive is opened once per run of rows that need it.
    """
    schema = pa.schema(_FIELDS)
    cols = {f.name: [] for f in _FIELDS}
    held = 0
    opened: tuple[str | None, zipfile.ZipFile | None] = (None, None)
    inner_open: tuple[tuple[str, str] | None, zipfile.ZipFile | None] = (None, None)

    def flush():
        nonlocal cols, held
        out = pa.RecordBatch.from_pydict(cols, schema=schema)
        cols = {f.name: [] for f in _FIELDS}
        held = 0
        return out

    try:
        for batch in batches:
            for archive, member, inner, size in zip(*(batch.column(c).to_pylist() for c in ("archive", "member", "inner", "size"))):
                content = None
                if member is not None:
                    if opened[0] != archive:
                        if opened[1] is not None:
                            opened[1].close()
                        opened = (archive, open_archive(archive))
                    zf = opened[1]
                    if inner is None:
                        content = zf.read(member)
                    else:
                        if inner_open[0] != (archive, inner):
                            inner_open = ((archive, inner), zipfile.ZipFile(io.BytesIO(zf.read(inner))))
                        content = inner_open[1].read(member)
                for name, value in zip(cols, (archive, member, inner, size, content)):
                    cols[name].append(value)
                held += len(content or b"")
                if held >= BATCH_BYTES or len(cols["archive"]) >= BATCH_ROWS:
                    yield flush()
        if cols["archive"]:
            yield flush()
    finally:
        if opened[1] is not None:
            opened[1].close()


def archive_members(archive_paths: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(archive, member, inner, size)`` of every archive in a ``path`` column, listed on executors.

    ``inner`` names the inner archive a member came from, or is null. An
    archive that is not a valid ZIP gives one row with a null member, so it
    is reported rather than lost.
    """
    spark = archive_paths.sparkSession
    n = partitions or shuffle_partitions(spark)
    spread = archive_paths.select("path").repartition(n, "path")
    return spread.mapInArrow(list_members, LISTING_SCHEMA)


def read_archives(archive_paths: DataFrame, partitions: int | None = None) -> DataFrame:
    """Unpack archives named in a ``path`` column into ``(archive, member, inner, size, content)``."""
    spark = archive_paths.sparkSession
    n = partitions or shuffle_partitions(spark)
    members = archive_members(archive_paths, n)
    ordered = members.repartitionByRange(n, "archive", "inner", "member").sortWithinPartitions(
        "archive", "inner", "member"
    )
    return ordered.mapInArrow(read_members, ARCHIVE_SCHEMA)


def read_archive_folder(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """List ``folder`` for ZIP files (paths only; contents are not loaded) and unpack them."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path")
    return read_archives(listing)
