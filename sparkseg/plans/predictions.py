"""Jobs over model outputs (``pixel_logits``) and their evaluation against the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkseg.operators import metrics as E
from sparkseg.operators import predictions as P
from sparkseg.operators import ships as D
from sparkseg.session import new_output_dir
from sparkseg.sources.merged import merge_into, read_merged
from sparkseg.sources.tables import read_labels, read_models, read_predictions
from sparkseg.sources.writers import stored


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return E.scored_outputs(read_predictions(spark, root), read_labels(spark, root))


def check_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Status of every output grid against its declared size and the registry."""
    return P.check_shapes(read_predictions(spark, root), read_models(spark, root))


def threshold_logits(spark: SparkSession, root: str) -> DataFrame:
    """Binary predicted mask of every output."""
    return P.threshold_logits(read_predictions(spark, root))


def mask_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of the predicted masks, with cell counts."""
    return P.mask_values(read_predictions(spark, root))


def resize_logits(spark: SparkSession, root: str, target: int = 32) -> DataFrame:
    """Every complete output grid resized to target x target."""
    return P.resize_logits(read_predictions(spark, root), target)


def pair_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled image paired with each model's latest output."""
    return P.pair_predictions(
        E.labelled_ids(read_labels(spark, root)), read_predictions(spark, root), read_models(spark, root)
    )


def prediction_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per model: coverage of the labelled images and unusable outputs."""
    return P.prediction_coverage(
        E.labelled_ids(read_labels(spark, root)), read_predictions(spark, root), read_models(spark, root)
    )


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pixel confusion counts of every valid labelled output."""
    return E.confusion_counts(_scored(spark, root))


def iou(spark: SparkSession, root: str) -> DataFrame:
    """IoU per output and pooled per model."""
    return E.iou(_scored(spark, root))


def f_beta(spark: SparkSession, root: str) -> DataFrame:
    """F2 per output and pooled per model."""
    return E.f_beta(_scored(spark, root))


def bce_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-entropy per output."""
    return E.bce_loss(_scored(spark, root))


def focal_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean focal loss per output."""
    return E.focal_loss(_scored(spark, root))


def iou_score_mse(spark: SparkSession, root: str) -> DataFrame:
    """Per model, error of its own quality score against the real IoU."""
    return E.iou_score_mse(_scored(spark, root))


def combined_loss(spark: SparkSession, root: str) -> DataFrame:
    """Focal loss plus weighted score error per output."""
    return E.combined_loss(_scored(spark, root))


def epoch_loss(spark: SparkSession, root: str, batch_size: int = 32) -> DataFrame:
    """One validation pass per model: batch-size-weighted loss."""
    return E.epoch_loss(_scored(spark, root), batch_size)


def evaluate(spark: SparkSession, root: str, batch_size: int = 32, steps: int = 1200) -> DataFrame:
    """Batch-averaged and pooled loss, IoU and F2 per model."""
    return E.evaluate(_scored(spark, root), batch_size, steps)


def worst_predictions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per model, the k labelled images its latest output segments worst."""
    return E.worst_predictions(read_predictions(spark, root), read_labels(spark, root), k)


def evaluate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per model, pooled metrics over its latest outputs of labelled images."""
    return E.evaluate_predictions(read_predictions(spark, root), read_labels(spark, root))


def calibration_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model, predicted probability against how often a ship is there."""
    return E.calibration_report(read_predictions(spark, root), read_labels(spark, root))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Every two models on the images that both have scored."""
    return E.compare_models(read_predictions(spark, root), read_labels(spark, root))


def tune_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the logit threshold with the best pixel F2 over its latest outputs."""
    return E.tune_threshold(read_predictions(spark, root), read_labels(spark, root))


def export_predicted_ships(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write each model's predicted ships as a label file; return all rows.

    The files are CSV with the label file's header, in one folder
    ``model_id=...`` per model below ``target``, or below a new folder.
    """
    ships = stored(D.predicted_ships(D.latest_valid(read_predictions(spark, root))), "predicted_ships")
    _write_label_files(ships, target or new_output_dir(spark, "predicted_label_files"), ["model_id"])
    return ships


def _write_label_files(ships: DataFrame, target: str, partition_by: list[str]) -> None:
    """CSV with the label file's header, white space kept."""
    named = ships.withColumnsRenamed({"image_id": "ImageId", "encoded_pixels": "EncodedPixels"})
    writer = named.write.mode("overwrite").partitionBy(*partition_by)
    writer.csv(target, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def ensemble_models(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the ships that all models see together as one label file; return them with the number of models.

    The file is a folder of CSV parts at ``target``, or in a new folder.
    """
    ships = stored(D.ensemble_ships(D.latest_valid(read_predictions(spark, root))), "ensemble_ships")
    _write_label_files(ships.select("image_id", "encoded_pixels"), target or new_output_dir(spark, "ensemble_label_file"), [])
    return ships


def score_ship_detection(spark: SparkSession, root: str) -> DataFrame:
    """Per model and ship size: labelled ships, found ships, predicted ships and false alarms."""
    return D.ship_detection(D.latest_valid(read_predictions(spark, root)), read_labels(spark, root))


def score_submission(spark: SparkSession, root: str) -> DataFrame:
    """Per model, F2 over matched ships, averaged over overlap thresholds and images."""
    return D.detection_scores(D.latest_valid(read_predictions(spark, root)), read_labels(spark, root))


def find_label_errors(spark: SparkSession, root: str) -> DataFrame:
    """Labelled ships that no model sees, and ships that all models see but nobody labelled."""
    return D.label_errors(D.latest_valid(read_predictions(spark, root)), read_labels(spark, root))


LATEST_COLUMNS = ["prediction_id", "scored_at", "height", "width", "score"]


def merge_latest_predictions(batch: DataFrame, target: str) -> int:
    """Merge a batch of outputs into the latest-per-(image, model) table at ``target``.

    Returns the number of partitions that changed. The order in which batches
    arrive makes no difference, and a repeated batch changes nothing.
    """
    rows = batch.select("image_id", "model_id", *LATEST_COLUMNS)
    return merge_into(target, rows, ["image_id", "model_id"], lambda both: P.merge_latest(None, both, LATEST_COLUMNS))


def upsert_latest_predictions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge all model outputs into a stored latest-per-(image, model) table and return the table.

    It lies at ``target``, by default in a new folder below the checkpoint root.
    """
    path = target or new_output_dir(spark, "latest_predictions")
    merge_latest_predictions(read_predictions(spark, root), path)
    return read_merged(spark, path).select("image_id", "model_id", *LATEST_COLUMNS)
