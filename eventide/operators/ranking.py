"""Top-N per group.

``row_number`` over a window partition followed by a filter on the rank lets
Spark plan a ``WindowGroupLimit``: each task keeps only its local top n per
group before the shuffle, so a group with millions of keys sends at most n rows
per task to the final ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (rank is a 1-based int)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n_per_window(counts: DataFrame, key: str, count_col: str, n: int = 3,
                     window_cols: tuple[str, ...] = ("window_start", "window_end")) -> DataFrame:
    """The n keys with the highest count in each window; ties by ascending key.

    Keys compare in code-point order (Spark compares strings as UTF-8 bytes). A
    window with fewer than n keys keeps the rows it has.
    """
    # The window start alone identifies a window; the end rides along.
    ranked = top_n(counts, [window_cols[0]], [F.col(count_col).desc(), F.col(key).asc()], n)
    return ranked.select(*window_cols, "rank", key, count_col)
