"""Comparison helpers: rows as sorted tuples with rounded doubles and UTC timestamps."""

from __future__ import annotations

import glob
import math
import os

import duckdb

import pandas as pd


def _norm_value(x, places: int):
    if x is None:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return None
        return round(x, places)
    if isinstance(x, pd.Timestamp):
        if x.tzinfo is not None:
            x = x.tz_convert("UTC").tz_localize(None)
        return x.isoformat()
    if hasattr(x, "tolist"):
        return tuple(_norm_value(v, places) for v in x.tolist())
    if isinstance(x, (list, tuple)):
        return tuple(_norm_value(v, places) for v in x)
    if hasattr(x, "isoformat"):
        return pd.Timestamp(x).isoformat()
    return x


def rows_of(pdf: pd.DataFrame, columns=None, places: int = 6) -> list:
    columns = list(columns or pdf.columns)
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(_norm_value(v, places) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df, columns=None, places: int = 6) -> list:
    pdf = df.toPandas()
    return rows_of(pdf, columns, places)


def duck_rows(con, sql: str, columns=None, places: int = 6) -> list:
    return rows_of(con.execute(sql).df(), columns, places)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
