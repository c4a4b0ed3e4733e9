"""Jobs over ``text_lines`` (line_id, line): tokens, word counts, running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.aggregates import word_count as count_words
from eventide.operators.running import running_token_count
from eventide.operators.transforms import tokenize
from eventide.sources.tables import read_table


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of each line: line_id, 1-based pos, token."""
    return tokenize(read_table(spark, data_dir, "text_lines"), "line", "line_id")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct token over all lines."""
    return count_words(read_table(spark, data_dir, "text_lines"), "line", "word", "cnt")


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every token in (line_id, pos) order, how often that token has occurred so far."""
    toks = tokenize(read_table(spark, data_dir, "text_lines"), "line", "line_id", token="word")
    res = running_token_count(toks, "word", ["line_id", "pos"])
    return res.select("line_id", "pos", "word", F.col("running_count").cast("bigint"))
