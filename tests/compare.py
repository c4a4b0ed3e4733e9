"""Comparing a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, data_dir: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchdf()


def _normalize(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None).astype("object")
        elif pd.api.types.is_float_dtype(s):
            s = s.round(9).astype("object")
        elif s.dtype == object:
            s = s.map(lambda v: v.decode("utf-8", "replace") if isinstance(v, (bytes, bytearray)) else v)
        out[c] = s.astype("object").where(s.notna(), None)
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, float_cols: tuple[str, ...] = ()) -> None:
    """The two results hold the same multiset of rows (column names must match)."""
    actual = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a = _normalize(actual, cols)
    e = _normalize(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    key = [c for c in cols if c not in float_cols]
    a = a.sort_values(key, key=lambda s: s.map(repr)).reset_index(drop=True)
    e = e.sort_values(key, key=lambda s: s.map(repr)).reset_index(drop=True)
    for c in cols:
        if c in float_cols:
            av = a[c].astype("float64").to_numpy()
            ev = e[c].astype("float64").to_numpy()
            assert np.allclose(av, ev, rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            mism = [(i, x, y) for i, (x, y) in enumerate(zip(a[c], e[c])) if not _eq(x, y)]
            assert not mism, f"column {c}: first mismatches {mism[:5]}"


def _eq(x, y) -> bool:
    if x is None or (isinstance(x, float) and np.isnan(x)):
        return y is None or (isinstance(y, float) and np.isnan(y))
    if isinstance(x, (bool, np.bool_)) or isinstance(y, (bool, np.bool_)):
        return bool(x) == bool(y)
    if isinstance(x, (int, np.integer)) and isinstance(y, (int, np.integer)):
        return int(x) == int(y)
    return x == y
