"""Text files as lines: one record per line, as a batch or a stream.

Spark's text source gives one ``value`` per line (line breaks removed); files
are split across tasks, so a large file is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` as ``line``."""
    return spark.read.schema(LINE_SCHEMA).text(path).withColumnRenamed("value", "line")


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``path`` as a stream of ``line`` records."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).withColumnRenamed("value", "line")


def write_lines(df: DataFrame, line_col: str, path: str) -> None:
    """Write one text line per row (the inverse of :func:`read_lines`)."""
    df.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)
