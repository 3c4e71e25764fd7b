"""Compare a Spark job's result with reference SQL run by DuckDB on the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["bat_passes", "bat_nights", "night_uploads", "pass_uploads", "taxa", "terms", "users", "people",
          "map_squares", "probes"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns, places):
    return sorted((tuple(_norm(r[c], places) for c in columns) for r in df.select(*columns).collect()), key=_key)


def rows_of_duck(con, sql, columns, places):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], places) for i in idx) for r in res.fetchall()), key=_key)


def compare(df, con, sql, places: int = 6, columns=None):
    """Return a list of differences (empty when equal as multisets)."""
    columns = columns or df.columns
    a = rows_of_spark(df, columns, places)
    b = rows_of_duck(con, sql, columns, places)
    if a == b:
        return []
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:5]
    only_b = [r for r in b if r not in sa][:5]
    return [f"spark rows {len(a)} vs sql rows {len(b)}", f"only spark: {only_a}", f"only sql: {only_b}"]
