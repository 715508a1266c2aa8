"""Tables that batches are merged into: results, and the files that a merge touches; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkseg.operators import history as H
from sparkseg.plans import history, predictions
from sparkseg.sources.merged import merge_into, read_merged
from sparkseg.sources.tables import read_history, read_predictions


def table_files(path):
    return {str(p.relative_to(path)): p.read_bytes() for p in path.rglob("*.parquet")}


def highest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


def test_a_merge_touches_only_what_it_changes(spark, tmp_path):
    path = tmp_path / "table"
    first = spark.range(1000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    with pytest.raises(FileNotFoundError):
        read_merged(spark, str(path))
    assert merge_into(str(path), first, ["key"], highest, partitions=16) == 16
    before = table_files(path)
    assert len(before) == 16
    assert merge_into(str(path), first.repartition(7), ["key"], highest) == 0 and table_files(path) == before
    small = spark.createDataFrame([(5, 99), (6, 1), (None, 3)], "key long, value long")  # 6 is not the highest
    changed = merge_into(str(path), small, ["key"], highest)
    after = table_files(path)
    assert 1 <= changed <= 2 and len(after) == 16 + changed and before.items() <= after.items()
    expected = {k: 2 * k for k in range(1000)} | {5: 99, None: 3}
    found = read_merged(spark, str(path))
    assert found.columns == ["key", "value"] and dict(map(tuple, found.collect())) == expected
    assert merge_into(str(path), small.limit(0), ["key"], highest) == 0


def test_latest_outputs_do_not_depend_on_batches(spark, medium, tmp_path):
    whole = predictions.upsert_latest_predictions(spark, medium)
    outputs = read_predictions(spark, medium)
    target = str(tmp_path / "latest")
    for part in (2, 0, 1, 2):
        predictions.merge_latest_predictions(outputs.where(F.col("prediction_id") % 3 == part), target)
    again = read_merged(spark, target).select(*whole.columns)
    assert again.count() == whole.count() and again.exceptAll(whole).isEmpty()


def test_histories_join_across_deliveries(spark, medium, tmp_path):
    whole = history.resume_history_after_restart(spark, medium)
    logs = read_history(spark, medium)
    middle = logs.agg(F.percentile_approx("logged_at", 0.5)).first()[0]
    target = str(tmp_path / "history")
    for part in (logs.where(F.col("logged_at") >= middle), logs.where(F.col("logged_at") < middle)):
        merge_into(target, H.effective_history(part), ["run_id"], H.join_histories)
    again = read_merged(spark, target).select(*whole.columns)
    assert again.count() == whole.count() and again.exceptAll(whole).isEmpty() and whole.where("resumed").count() > 0
    stamp = dt.datetime(2026, 3, 1)
    one = spark.createDataFrame([("r", 1, 0.5, None, stamp), ("r", 1, 0.5, None, stamp)], logs.schema)
    assert not H.effective_history(one).first()["resumed"]
