"""Run a job's SQL statement in DuckDB over the same Parquet tables and compare rows."""

from __future__ import annotations

import datetime as dt
import importlib
import inspect
import math
import os
import pkgutil

import duckdb

TABLES = ["labeled_impressions", "unlabeled_impressions", "impression_feed", "model_scores", "recode_rules"]


def jobs_with_sql() -> dict[str, tuple[object, str]]:
    """Every job function that has a ``<NAME>_SQL`` constant beside it in its module."""
    found = {}
    for pkg_name in ("clickframe.plans", "clickframe.streaming"):
        pkg = importlib.import_module(pkg_name)
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg_name}.{info.name}")
            for const, sql in vars(mod).items():
                if const.startswith("_") or not const.endswith("_SQL") or not isinstance(sql, str):
                    continue
                fn = getattr(mod, const[:-4].lower(), None)
                if fn is not None and inspect.isfunction(fn):
                    found[fn.__name__] = (fn, sql)
    return found


# Spark type names of the DuckDB result types the statements produce.
SPARK_TYPES = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "FLOAT": "float",
               "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz", "DATE": "date"}


def duckdb_rows(data_dir: str, sql: str):
    """Column names, Spark type names and rows of ``sql`` run over the tables of ``data_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    types = [SPARK_TYPES.get(str(t), str(t)) for t in rel.types]
    return rel.columns, types, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def same_rows(left, right) -> tuple[bool, list, list]:
    a = sorted((tuple(_norm(x) for x in r) for r in left), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in right), key=repr)
    sa, sb = set(a), set(b)
    return a == b, sorted(sa - sb, key=repr)[:5], sorted(sb - sa, key=repr)[:5]
