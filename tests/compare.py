"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

import duckdb
import numpy as np
import pandas as pd

TABLES = ["payments_raw", "payments_bulk", "api_pages", "retention_scores", "questions", "completions"]


def run_duckdb(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _value(v):
    if hasattr(v, "as_tuple"):
        return float(v)
    if hasattr(v, "asDict"):
        return {k: _value(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _value(x) for k, x in v.items()}
    if isinstance(v, (list, np.ndarray)):
        return repr([_value(x) for x in v])
    return v


def _plain(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(_value)
    return out


def assert_same(spark_df, expected: pd.DataFrame, rtol: float = 1e-9):
    got = _plain(spark_df.toPandas())
    want = _plain(expected)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    keys = list(got.columns)
    got = got.sort_values(keys, na_position="first").reset_index(drop=True)
    want = want.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in keys:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            ok = np.isclose(a.astype(float), b.astype(float), rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            ok = ((a == b) | (a.isna() & b.isna())).to_numpy()
        assert ok.all(), f"column {c} differs: {got[~ok].head(3).to_dict('records')} vs {want[~ok].head(3).to_dict('records')}"
