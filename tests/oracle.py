"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, rel=1e-6, abs_=1e-9, key=None):
    """Same rows (as a multiset), same column names; floats compared with tolerance."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert cols == [c for c in cols if c in expected.columns], (cols, list(expected.columns))
    a = _rows(got, cols)
    b = _rows(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    sort_cols = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def skey(r):
        return _key(tuple(r[i] for i in sort_cols)) + _key(r)

    a.sort(key=skey)
    b.sort(key=skey)
    bad = 0
    for ra, rb in zip(a, b):
        for va, vb, c in zip(ra, rb, cols):
            if va is None or vb is None:
                ok = va is None and vb is None
            elif isinstance(va, float) or isinstance(vb, float):
                ok = (math.isinf(float(va)) and float(va) == float(vb)) or math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_)
            else:
                ok = va == vb
            if not ok:
                bad += 1
                if bad < 6:
                    print("mismatch", c, ra, rb)
    assert bad == 0, f"{bad} mismatching values"
