"""Compare Spark results with DuckDB answers as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "hirelake" / "plans" / "sql"


def load_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def same_bag(spark_rows, duck_rows, digits: int = 6) -> tuple[bool, str]:
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).items())[:3]
    only_b = list((b - a).items())[:3]
    return False, f"spark only: {only_a}\nduckdb only: {only_b}\nsizes {sum(a.values())} vs {sum(b.values())}"
