"""The label file: reading it with an explicit schema, validating it, and
keeping clean rows apart from quarantined ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseg.operators import labels as L
from sparkseg.sources.writers import write_table

LABEL_SCHEMA = "image_id string, encoded_pixels string"
CSV_SCHEMA = "ImageId string, EncodedPixels string"
CLEAN_STATUSES = ("ok", "empty")


def read_annotations(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a label CSV (header ``ImageId,EncodedPixels``); an empty field is null.

    White space inside fields is kept as written. ``multiline`` reads quoted
    fields that hold line breaks; it makes Spark read each file whole in one
    task, so it is off by default.
    """
    df = spark.read.csv(
        path,
        schema=CSV_SCHEMA,
        header=True,
        mode="PERMISSIVE",
        multiLine=multiline,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return df.select(F.col("ImageId").alias("image_id"), F.col("EncodedPixels").alias("encoded_pixels"))


def read_label_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet label table with the explicit label schema."""
    return spark.read.schema(LABEL_SCHEMA).parquet(path)


def ingest_annotations(labels: DataFrame, target: str | None = None) -> tuple[str, str]:
    """Validate every row and write ``annotations`` (clean) and ``quarantine`` tables.

    Clean rows have status ``ok`` or ``empty``. Both tables are replaced on a
    rerun. Returns the two table paths.
    """
    validated = L.validate_labels(labels)
    clean = F.col("status").isin(*CLEAN_STATUSES)
    base = target
    clean_path = write_table(validated.where(clean), "annotations", None if base is None else f"{base}/annotations")
    if base is None:
        base = clean_path.rsplit("/", 2)[0]
    quarantine_path = write_table(validated.where(~clean), "quarantine", f"{base}/quarantine/{clean_path.rsplit('/', 1)[-1]}")
    return clean_path, quarantine_path
