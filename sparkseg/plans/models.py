"""Model jobs on the labelled scenes of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkseg.operators import models as Mo
from sparkseg.operators import prompts as Pr
from sparkseg.plans.scenes import samples
from sparkseg.sources.tables import read_labels, read_scene_files


def fit_segmenter(spark: SparkSession, root: str, fraction: float = 0.2) -> DataFrame:
    """Fit a per-pixel linear classifier on 5x5 neighbourhoods; held-out samples with their scores."""
    return Mo.fit_segmenter(samples(spark, root), fraction)[1]


def score_with_prompts(spark: SparkSession, root: str, make_model, kinds: tuple[str, ...] = ("boxes",)) -> DataFrame:
    """Masks that a promptable model predicts on the labelled scenes, told where the labelled ships are."""
    return Pr.score_with_prompts(read_scene_files(spark, root), read_labels(spark, root), make_model, kinds)


def compare_prompts(spark: SparkSession, root: str, make_model) -> DataFrame:
    """What a promptable model marks on every labelled scene, by kind of prompt."""
    return Pr.compare_prompts(read_scene_files(spark, root), read_labels(spark, root), make_model)
