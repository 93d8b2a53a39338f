"""Helpers to compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb

TABLES = ["grids", "images", "season_rasters", "daily_rasters", "daily_et", "phenology", "land_cover", "aoi_shapes",
          "run_requests"]


def duckdb_rows(sql: str, folder: str) -> list[dict]:
    """Rows of a DuckDB statement over the tables of ``folder``, as Python values."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def mismatches(spark_df, expected: list[dict], key: list[str], rel: float = 1e-9,
               abs_: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and expected rows, matched by ``key``."""
    got = {tuple(_norm(r[k]) for k in key): r for r in spark_rows(spark_df)}
    cols = [c for c in spark_df.columns]
    want = {}
    for rec in expected:
        want[tuple(_norm(rec[k]) for k in key)] = rec
    out = []
    if len(got) != spark_df.count():
        out.append(f"duplicate keys in result: {spark_df.count() - len(got)}")
    missing = [k for k in want if k not in got]
    extra = [k for k in got if k not in want]
    if missing:
        out.append(f"{len(missing)} expected keys missing, e.g. {missing[:3]}")
    if extra:
        out.append(f"{len(extra)} unexpected keys, e.g. {extra[:3]}")
    for k, rec in want.items():
        if k not in got:
            continue
        for c in cols:
            if c not in rec:
                continue
            a, b = _norm(got[k][c]), _norm(rec[c])
            if not _close(a, b, rel, abs_):
                out.append(f"{k} {c}: got {a!r} want {b!r}")
                if len(out) >= limit:
                    return out
    return out
