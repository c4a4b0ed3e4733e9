"""Jobs showing the user-function surface on the real tables.

* ``scalar_udf``: a user row function (URL normalisation) and a user predicate on clicks;
* ``table_udf``: a row-to-rows function with per-task setup (Unicode case folding of words);
* ``custom_aggregate``: a mergeable user fold over each key's readings;
* ``window_apply``: a user function over each user's clicks in a 1-minute window.
"""

from __future__ import annotations

import sys
import unicodedata
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.udf import apply_rows, map_with_setup, mergeable_fold, window_apply as apply_per_window
from eventide.sources.tables import read_table


def normalize_url(urls: pd.Series) -> pd.Series:
    """Page of a URL: lower case, without query string, fragment or trailing '/'."""
    s = urls.str.lower().str.split("?", n=1).str[0].str.split("#", n=1).str[0]
    return s.str.rstrip("/")


def scalar_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks with a known URL and the page each URL names (case, query and trailing '/' removed)."""
    visits = read_table(spark, data_dir, "url_visits").where(F.col("url").isNotNull())
    return apply_rows(visits, normalize_url, "url", "page", "string").select("seq", "user", "url", "page")


def _casefold_counts(table: dict, batch: pd.DataFrame) -> pd.DataFrame:
    out_ids, out_words, out_n = [], [], []
    for line_id, line in zip(batch["line_id"].tolist(), batch["line"].tolist()):
        if line is None:
            continue
        counts: dict[str, int] = {}
        for tok in line.split(" "):
            if tok:
                word = unicodedata.normalize("NFKC", tok).translate(table).casefold()
                counts[word] = counts.get(word, 0) + 1
        for w, n in counts.items():
            out_ids.append(line_id)
            out_words.append(w)
            out_n.append(n)
    return pd.DataFrame({"line_id": pd.array(out_ids, dtype="int64"), "word": out_words,
                         "n": pd.array(out_n, dtype="int64")})


def _punctuation_table() -> dict:
    # Built once per task: maps every punctuation code point to nothing.
    return {cp: None for cp in range(sys.maxunicode + 1) if unicodedata.category(chr(cp)).startswith("P")}


def table_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, each case-folded word without punctuation and how often it occurs."""
    lines = read_table(spark, data_dir, "text_lines")
    return map_with_setup(lines, _casefold_counts, "line_id bigint, word string, n bigint",
                          setup=_punctuation_table)


def _accumulate(rows: pd.DataFrame) -> pd.DataFrame:
    v = rows["value"].dropna()
    return pd.DataFrame({"key": [rows["key"].iloc[0]], "n": [len(v)], "total": [int(v.sum())],
                         "lo": [int(v.min()) if len(v) else None], "hi": [int(v.max()) if len(v) else None]})


def _merge(states: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"key": [states["key"].iloc[0]], "n": [int(states["n"].sum())],
                         "total": [int(states["total"].sum())], "lo": [states["lo"].min()],
                         "hi": [states["hi"].max()]})


def _finish(state: pd.DataFrame) -> pd.DataFrame:
    n = state["n"].iloc[0]
    lo, hi = state["lo"].iloc[0], state["hi"].iloc[0]
    return pd.DataFrame({
        "key": state["key"], "n": [n],
        "mean_value": [state["total"].iloc[0] / n if n else None],
        "value_range": [int(hi - lo) if n else None],
    })


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: readings with a value, their mean and their range, by a user-written fold."""
    readings = read_table(spark, data_dir, "int_readings")
    return mergeable_fold(readings.select("key", "seq", "value"), "key",
                          "key bigint, n bigint, mean_value double, value_range bigint",
                          "key bigint, n bigint, total bigint, lo bigint, hi bigint",
                          _accumulate, _merge, _finish)


def _window_summary(user: str, start: datetime, end: datetime, clicks: list[tuple]) -> list[tuple]:
    urls = {click.url for click in clicks} - {None}
    return [(user, start, end, len(clicks), len(urls), clicks[0].url)]


def window_apply(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Per user and 1-minute window: clicks, distinct URLs and the first URL, by a user function."""
    visits = read_table(spark, data_dir, "url_visits")
    return apply_per_window(visits, "user", "ts", size, _window_summary,
                            "user string, window_start timestamp, window_end timestamp, clicks bigint, "
                            "distinct_urls bigint, first_url string", order=["seq"])
