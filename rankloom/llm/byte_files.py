"""Files of raw bytes written and read by Spark, on any file system it knows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_byte_files(parts: DataFrame, path: str, separator: str, rows_per_file: int = 0) -> None:
    """Write ``parts (data binary)`` to one file per partition, each row followed by ``separator``.

    With ``rows_per_file`` a partition starts a new file after that many rows.

    Spark's text writer passes the bytes through unchanged and commits files
    task by task, so a lost executor leaves no half-written file behind.
    """
    writer = parts.select(F.col("data").cast("string")).write.option("maxRecordsPerFile", rows_per_file)
    writer.option("lineSep", separator).text(path)


def read_byte_files(spark: SparkSession, path: str) -> DataFrame:
    """The written files as ``(path, content)``; names ascend in partition order."""
    return spark.read.format("binaryFile").load(path).select("path", "content").filter("length > 0")
