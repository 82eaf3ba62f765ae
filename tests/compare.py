"""Comparison of a Spark result with a DuckDB result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("probe_tests", "probe_archives", "archive_ledger", "record_lines", "whois_lines", "country_ranges",
          "city_blocks", "city_locations", "region_names", "country_zones", "isp_asn", "isp_names")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (x is None, "float", round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_rows: list[tuple], sql_rows: list[tuple], rel=1e-9, abs_=1e-9) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in sql_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} sql {len(b)}")
    for x, y in zip(a, b):
        if not all(_close(p, q, rel, abs_) for p, q in zip(x, y)):
            problems.append(f"spark {x}\n      sql {y}")
            if len(problems) > 5:
                break
    return problems
