"""sparkseg: Spark-native preparation, profiling, augmentation, scoring and
evaluation of image-segmentation datasets labelled with run-length-encoded
(RLE) masks.

Every operator is a plain ``DataFrame -> DataFrame`` function that chains with
``DataFrame.transform``. The ``plans`` package holds ready-made jobs that read
a folder of Parquet tables and return their result as a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
