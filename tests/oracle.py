"""Compare a Spark result with the same query written in SQL and run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from qpulse.sources.tables import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64")
    if isinstance(v, np.ndarray):
        return [_norm_value(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return {k: _norm_value(x) for k, x in v}
        return [_norm_value(x) for x in v]
    if isinstance(v, dict):
        if set(v) == {"key", "value"}:
            return v
        return {k: _norm_value(x) for k, x in v.items()}
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64().astype("datetime64[us]").astype("int64")
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return set(a) == set(b) and all(_close(a[k], b[k], tol) for k in a)
    return a == b


def rows(pdf: pd.DataFrame) -> list[dict]:
    out = []
    for rec in pdf.to_dict("records"):
        out.append({k: _norm_value(v) for k, v in rec.items()})
    return out


def compare(spark_df, con, sql: str, key: list[str] | None, tol: float = 1e-9) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    if key is None:
        key = [f.name for f in spark_df.schema.fields
               if f.dataType.typeName() not in ("double", "float", "array", "map", "struct")]
    got = rows(spark_df.toPandas())
    exp = rows(con.execute(sql).fetchdf())
    problems = []
    cols = list(spark_df.columns)
    if exp and set(exp[0]) != set(cols):
        problems.append(f"columns differ: spark {cols} sql {list(exp[0])}")
        return problems
    if len(got) != len(exp):
        problems.append(f"row count spark {len(got)} sql {len(exp)}")
    def kv(v):
        if v is None:
            return ""
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return repr(float(v))
        return str(v)

    def k(r):
        return tuple(kv(r[c]) for c in (key or cols))
    g = {}
    for r in got:
        g.setdefault(k(r), []).append(r)
    e = {}
    for r in exp:
        e.setdefault(k(r), []).append(r)
    for kk in e:
        if kk not in g:
            problems.append(f"missing in spark: {e[kk][0]}")
            continue
        for ra, rb in zip(g[kk], e[kk]):
            for c in cols:
                if not _close(ra[c], rb[c], tol):
                    problems.append(f"{kk} column {c}: spark {ra[c]!r} sql {rb[c]!r}")
                    break
        if len(problems) > 20:
            break
    for kk in g:
        if kk not in e:
            problems.append(f"extra in spark: {g[kk][0]}")
            if len(problems) > 20:
                break
    return problems
