"""Jobs over the training logs (``run_epochs``) of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkseg.operators import history as H
from sparkseg.session import new_output_dir
from sparkseg.sources.merged import merge_into, read_merged
from sparkseg.sources.tables import read_history


def _effective(spark: SparkSession, root: str) -> DataFrame:
    return H.effective_history(read_history(spark, root))


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the epoch a best-only checkpoint keeper would keep."""
    return H.best_epoch(_effective(spark, root))


def stalled_runs(spark: SparkSession, root: str, patience: int = H.PATIENCE) -> DataFrame:
    """Per run, the epoch at which early stopping fires."""
    return H.stalled_runs(_effective(spark, root), patience)


def training_curves(spark: SparkSession, root: str) -> DataFrame:
    """Per run and epoch, effective losses and the best validation loss so far."""
    return H.training_curves(_effective(spark, root))


def learning_rate_history(spark: SparkSession, root: str) -> DataFrame:
    """Per run and epoch, the learning rate that the plateaus of the validation loss led to."""
    return H.learning_rates(_effective(spark, root))


def run_restart_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs that were stopped and resumed."""
    return H.run_restart_report(read_history(spark, root))


def monitor_training_runs(spark: SparkSession, root: str, patience: int = H.PATIENCE) -> DataFrame:
    """One summary row per run."""
    return H.monitor_training_runs(_effective(spark, root), patience)


def resume_history_after_restart(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the training logs into the table of each run's effective history.

    The table lies at ``target``, by default in a new folder below the
    checkpoint root. Logs that arrive later are merged into the same target
    and rewrite only the partitions of runs that they change.
    """
    path = target or new_output_dir(spark, "effective_history")
    effective = _effective(spark, root).select("run_id", "epoch", "train_loss", "val_loss", "logged_at", "resumed")
    merge_into(path, effective, ["run_id"], H.join_histories)
    return read_merged(spark, path)
