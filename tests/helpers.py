"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb

TABLES = ["business", "users", "reviews", "tips", "review_lines", "labelled_reviews", "stem_terms", "stop_words"]


def _norm_value(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:10] if text.endswith("T00:00:00") or len(text) == 10 else text
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm_value(x) for x in seq)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def _is_missing(v):
    try:
        import pandas as pd

        return v is None or (not isinstance(v, (list, tuple, str)) and not hasattr(v, "tolist") and pd.isna(v))
    except (TypeError, ValueError):
        return False


def rows_of_pandas(pdf):
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(None if _is_missing(v) else _norm_value(v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df):
    return sorted((tuple(_norm_value(v) for v in r) for r in df.collect()), key=repr)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def assert_matches_sql(df, sql: str, folder: str):
    expected = duck(folder).execute(sql).df()
    assert list(df.columns) == list(expected.columns)
    got = spark_rows(df)
    want = rows_of_pandas(expected)
    assert len(got) == len(want)
    assert got == want
