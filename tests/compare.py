"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["attempt_log", "tutor_logs", "curriculum", "staff_roster", "org_units", "feedback_templates",
          "platform_users", "delivery_ledger", "result_matrices", "design_manifests"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df):
    return rows([r.asDict() for r in df.collect()], df.columns)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    return rows([dict(zip(names, r)) for r in rel.fetchall()], columns)
