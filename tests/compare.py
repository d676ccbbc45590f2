"""Compare job output with DuckDB results of the same statement."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["patients", "rx_fills", "proc_claims", "med_orders", "chart_lines", "treatments",
          "drug_codes", "source_catalog", "fix_rules", "cohort_settings",
          "site_claims", "drug_aliases"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def _close(a, b):
    """Whether two rows are equal but for the last rounded digit of their fractions."""
    return all(x == y or isinstance(x, float) and isinstance(y, float) and abs(x - y) < 1.5e-6
               for x, y in zip(a, b))


def normalized(columns, rows, wanted):
    idx = [columns.index(c) for c in wanted]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=_key)


def diff(spark_df, folder, sql, limit=5):
    """None when equal as multisets over the job's columns, else a description."""
    cols = spark_df.columns
    mine = normalized(cols, [tuple(r) for r in spark_df.collect()], cols)
    dcols, drows = duck_rows(folder, sql)
    missing = [c for c in cols if c not in dcols]
    if missing:
        return f"statement lacks columns {missing}"
    theirs = normalized(dcols, drows, cols)
    if mine == theirs or len(mine) == len(theirs) and all(map(_close, mine, theirs)):
        return None
    a, b = set(mine), set(theirs)
    return (f"{len(mine)} rows vs {len(theirs)} expected; only in job: "
            f"{sorted(a - b, key=_key)[:limit]}; only expected: {sorted(b - a, key=_key)[:limit]}")
