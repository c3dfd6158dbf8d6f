"""Comparing a job's rows with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from pathlib import Path

import duckdb

import itemrec.plans
from itemrec.plans import auditing, reading, reports, training

SQL_DIR = Path(itemrec.plans.__file__).parent / "sql"
TABLES = ["rating_cells", "rating_lines", "title_cells", "title_lines", "model_cells", "score_requests", "cart_lines"]
MODULES = [reading, reports, training, auditing]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def sql_names():
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(tables_dir: str, name: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql((SQL_DIR / f"{name}.sql").read_text())
    cols = ", ".join(f'"{c}"' for c in columns)
    return sorted((tuple(_norm(v) for v in row) for row in con.sql(f"SELECT {cols} FROM rel").fetchall()), key=repr)


def spark_rows(df):
    rows = df.collect()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
