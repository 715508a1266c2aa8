"""Training-run history: effective epochs, best epoch, early stopping, restarts.

Input rows are ``(run_id, epoch, train_loss, val_loss, logged_at)``. Exact
copies may repeat, and a run resumed from a checkpoint logs some epochs again
with a later ``logged_at``; the later row supersedes the earlier one. A run's
history is bounded by its epoch cap, so per-run windows stay small however
many runs there are.
"""

from __future__ import annotations

from math import isnan

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PATIENCE = 10


def valid_loss(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def effective_history(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the latest-logged values, with ``resumed``.

    ``resumed`` is true when the pair was logged at more than one time.
    """
    latest = F.max_by(F.struct("train_loss", "val_loss", "logged_at"), "logged_at")
    grouped = history.groupBy("run_id", "epoch").agg(
        latest.alias("_l"), F.count_distinct("logged_at").alias("_times")
    )
    return grouped.select(
        "run_id",
        "epoch",
        F.col("_l.train_loss").alias("train_loss"),
        F.col("_l.val_loss").alias("val_loss"),
        F.col("_l.logged_at").alias("logged_at"),
        (F.col("_times") > 1).alias("resumed"),
    )


def join_histories(effective: DataFrame) -> DataFrame:
    """One row per (run_id, epoch) from effective histories of several log deliveries, in one table.

    The later log entry wins. An epoch is ``resumed`` if it was within one
    delivery, or if two of them hold different entries for it.
    """
    latest = F.max_by(F.struct("train_loss", "val_loss", "logged_at"), "logged_at")
    again = F.bool_or("resumed") | (F.min("logged_at") < F.max("logged_at"))
    grouped = effective.groupBy("run_id", "epoch").agg(latest.alias("_l"), again.alias("resumed"))
    return grouped.select("run_id", "epoch", "_l.train_loss", "_l.val_loss", "_l.logged_at", "resumed")


def best_epoch(effective: DataFrame, run: str = "run_id") -> DataFrame:
    """Per run, the epoch with the smallest valid validation loss (earliest on a tie)."""
    ok = effective.where(valid_loss(F.col("val_loss")))
    best = F.min_by(F.struct("epoch", "val_loss", "train_loss"), F.struct("val_loss", "epoch"))
    return ok.groupBy(run).agg(best.alias("_b")).select(
        run,
        F.col("_b.epoch").cast("int").alias("best_epoch"),
        F.col("_b.val_loss").alias("val_loss"),
        F.col("_b.train_loss").alias("train_loss"),
    )


def with_improvements(effective: DataFrame) -> DataFrame:
    """Add ``improves``, ``last_improvement`` and ``best_so_far`` in epoch order.

    An epoch improves when its loss is valid and strictly below every earlier
    valid loss of the run; the first valid loss improves.
    """
    w = Window.partitionBy("run_id").orderBy("epoch")
    loss = F.when(valid_loss(F.col("val_loss")), F.col("val_loss"))
    earlier_min = F.min(loss).over(w.rowsBetween(Window.unboundedPreceding, -1))
    improves = loss.isNotNull() & (earlier_min.isNull() | (loss < earlier_min))
    df = effective.withColumn("improves", improves).withColumn(
        "best_so_far", F.min(loss).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return df.withColumn(
        "last_improvement",
        F.max(F.when(F.col("improves"), F.col("epoch"))).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    )


def stalled_runs(effective: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Per run, the first epoch at least ``patience`` epochs after the latest improvement."""
    df = with_improvements(effective)
    stops = df.where(F.col("epoch") - F.col("last_improvement") >= patience)
    first = F.min_by(F.struct("epoch", "last_improvement", "best_so_far"), "epoch")
    return stops.groupBy("run_id").agg(first.alias("_s")).select(
        "run_id",
        F.col("_s.epoch").cast("int").alias("stop_epoch"),
        F.col("_s.last_improvement").cast("int").alias("last_improvement"),
        F.col("_s.best_so_far").alias("best_val_loss"),
    )


def training_curves(effective: DataFrame) -> DataFrame:
    """Per run and epoch: losses, best validation loss so far and the gap."""
    df = with_improvements(effective)
    return df.select(
        "run_id",
        "epoch",
        "train_loss",
        "val_loss",
        "best_so_far",
        (F.col("val_loss") - F.col("train_loss")).alias("gap"),
    )


def run_restart_report(history: DataFrame) -> DataFrame:
    """Runs that were stopped and resumed: restarts, re-logged epochs, first restart time."""
    rows = history.select("run_id", "epoch", "logged_at").distinct()
    w = Window.partitionBy("run_id").orderBy("logged_at", "epoch")
    restarts = rows.withColumn("_restart", F.col("epoch") <= F.lag("epoch").over(w))
    per_run = restarts.groupBy("run_id").agg(
        F.count_if("_restart").alias("restarts"),
        F.min(F.when(F.col("_restart"), F.col("logged_at"))).alias("first_restart_at"),
    )
    relogged = (
        rows.groupBy("run_id", "epoch")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("run_id")
        .agg(F.count_if(F.col("_n") > 1).alias("relogged_epochs"))
    )
    return per_run.where(F.col("restarts") > 0).join(relogged, "run_id").select(
        "run_id", "restarts", "relogged_epochs", "first_restart_at"
    )


def monitor_training_runs(effective: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """One summary row per run: epochs, last epoch, best epoch and loss, stop epoch."""
    df = with_improvements(effective)
    loss_ok = valid_loss(F.col("val_loss"))
    best = F.min_by(
        F.when(loss_ok, F.struct("epoch", "val_loss")),
        F.when(loss_ok, F.struct("val_loss", "epoch")),
    )
    stop = F.min(F.when(F.col("epoch") - F.col("last_improvement") >= patience, F.col("epoch")))
    return df.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("epochs"),
        F.max("epoch").cast("int").alias("last_epoch"),
        best.alias("_b"),
        stop.cast("int").alias("stop_epoch"),
    ).select(
        "run_id",
        "epochs",
        "last_epoch",
        F.col("_b.epoch").cast("int").alias("best_epoch"),
        F.col("_b.val_loss").alias("best_val_loss"),
        "stop_epoch",
    )


def learning_rates(
    effective: DataFrame, start: float = 0.003, factor: float = 0.5, patience: int = 4, min_delta: float = 0.0001
) -> DataFrame:
    """``(run_id, epoch, learning_rate, reduced)``: the rate at which each epoch was trained.

    Training multiplies the rate by ``factor`` after ``patience`` epochs in a
    row whose validation loss is not below the best one minus ``min_delta``; a
    missing or NaN loss is no improvement. ``reduced`` marks the epochs right
    after which that happened. What counts as best depends on all epochs
    before, so each run is followed in order, one run in memory at a time.
    """
    schema = pa.schema({"run_id": pa.string(), "epoch": pa.int32(), "learning_rate": pa.float64(), "reduced": pa.bool_()})

    def follow(run: pa.Table) -> pa.Table:
        run = run.sort_by("epoch")
        rate, best, waited = start, None, 0
        rates, reduced = [], []
        for loss in run["val_loss"].to_pylist():
            rates.append(rate)
            known = loss is not None and not isnan(loss)
            if known and (best is None or loss < best - min_delta):
                best, waited = loss, 0
            else:
                waited += 1
            reduced.append(waited == patience)
            if waited == patience:
                rate, waited = rate * factor, 0
        return pa.Table.from_arrays([run["run_id"], run["epoch"], pa.array(rates), pa.array(reduced)], schema=schema)

    losses = effective.select("run_id", "epoch", "val_loss")
    return losses.groupBy("run_id").applyInArrow(follow, "run_id string, epoch int, learning_rate double, reduced boolean")
