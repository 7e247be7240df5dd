"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import glob
import json
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.floating):
        return _norm(float(v))
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(table) -> list[tuple]:
    names = table.column_names
    out = [tuple(_norm(d[n]) for n in names) for d in table.to_pylist()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df: DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _canonical(v):
    if isinstance(v, dict):
        return {k: _canonical(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canonical(x) for x in v]
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else str(v.normalize())
    return v


def canonical_json(text: str) -> str:
    """JSON text with sorted keys and numbers compared by value."""
    value = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    return json.dumps(_canonical(value), sort_keys=True)


def _json_norm(rows: list[tuple], idx: list[int]) -> list[tuple]:
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                r[i] = canonical_json(r[i])
        out.append(tuple(r))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches(result: DataFrame, root: str, sql: str, json_columns: tuple[str, ...] = ()) -> None:
    """Same columns in the same order and the same multiset of rows.  Values
    of ``json_columns`` are compared as JSON values, not as text."""
    expected = duck(root, sql)
    assert list(result.columns) == list(expected.column_names), (result.columns, expected.column_names)
    got = spark_rows(result)
    want = rows_of(expected)
    if json_columns:
        idx = [result.columns.index(c) for c in json_columns]
        got, want = _json_norm(got, idx), _json_norm(want, idx)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
