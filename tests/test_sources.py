"""File round trips for the sources and sinks, each in a new temporary folder."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from sparkseg.plans import scenes, training
from sparkseg.sources import archives as A
from sparkseg.sources.annotations import read_annotations
from sparkseg.sources.writers import write_table


def test_archives_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="sparkseg-zip-")
    expected = {}
    for a in range(3):
        inner_buf = io.BytesIO()
        with zipfile.ZipFile(inner_buf, "w") as inner:
            for m in range(4):
                body = os.urandom(100 + m)
                inner.writestr(f"deep/{a}-{m}.png", body)
                expected[(f"scenes-{a}.zip", f"deep/{a}-{m}.png", f"inner-{a}.zip")] = body
        with zipfile.ZipFile(os.path.join(folder, f"scenes-{a}.zip"), "w") as zf:
            zf.writestr("folder/", b"")
            for m in range(5):
                body = os.urandom(50 + m)
                zf.writestr(f"top/{a}-{m}.png", body)
                expected[(f"scenes-{a}.zip", f"top/{a}-{m}.png", None)] = body
            zf.writestr(f"inner-{a}.zip", inner_buf.getvalue())
    # made up for the test: a file named like an archive that is not one
    with open(os.path.join(folder, "broken.zip"), "wb") as f:
        f.write(b"not a zip file")

    got = {}
    broken = []
    for r in A.read_archive_folder(spark, folder).collect():
        name = os.path.basename(r["archive"])
        if r["member"] is None:
            broken.append(name)
            continue
        assert r["size"] == len(r["content"])
        got[(name, r["member"], r["inner"])] = bytes(r["content"])
    assert got == expected
    assert broken == ["broken.zip"]


def test_read_annotations_csv(spark):
    folder = tempfile.mkdtemp(prefix="sparkseg-csv-")
    path = os.path.join(folder, "labels.csv")
    with open(path, "w") as f:
        f.write("ImageId,EncodedPixels\n")
        f.write("00003e153.jpg,\n")
        f.write("0001124c7.jpg,1 3 10 5\n")
        f.write("0001124c7.jpg,20 2\n")
    rows = sorted(tuple(r) for r in read_annotations(spark, path).collect())
    assert rows == [("00003e153.jpg", None), ("0001124c7.jpg", "1 3 10 5"), ("0001124c7.jpg", "20 2")]


def test_write_table_rerun_replaces(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="sparkseg-out-"), "t")
    write_table(spark.range(10), "t", target)
    write_table(spark.range(3), "t", target)
    assert spark.read.parquet(target).count() == 3


def test_scene_ingests_do_not_disturb_each_other(spark, small, medium):
    first = scenes.ingest_scene_files(spark, small)
    n = first.count()
    assert scenes.ingest_scene_files(spark, medium).count() > n == first.count()


def test_label_repair_splits_every_rle_once(spark, small, monkeypatch):
    """The tables are chosen by a stored status: in their filters, an RLE would be split anew for each of its runs."""
    plans = []
    write = training.write_table
    monkeypatch.setattr(training, "write_table", lambda df, *a: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df, *a))
    training.repair_labels(spark, small)
    assert len(plans) == 2 and not any("regexp_extract_all" in plan for plan in plans)
