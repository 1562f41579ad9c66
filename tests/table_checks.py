"""Comparison of Spark results with DuckDB over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "financing_requests", "incoming_requests", "card_payments", "wallet_transfers",
    "ecommerce_payments", "ecommerce_identity", "supply_orders", "chain_tx_features",
    "chain_tx_classes", "training_runs", "prediction_events", "dataset_imports", "prediction_log",
]


def duckdb_frame(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        v = _dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(None if (not isinstance(x, (list, tuple, dict)) and not hasattr(x, "tolist")
                                   and pd.isna(x)) else _norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, columns=None):
    """Spark result equals the DuckDB result as multisets of rounded rows."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    columns = columns or list(got.columns)
    assert list(want.columns) == list(got.columns), (list(want.columns), list(got.columns))
    g, w = rows_of(got, columns), rows_of(want, columns)
    assert len(g) == len(w), (len(g), len(w))
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, bad[:5]
