"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["product_reviews", "product_meta", "video_ratings", "video_holdout", "posts", "user_id_lines"]


def norm(v, digits=6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df, digits=6):
    return sorted((tuple(norm(x, digits) for x in r) for r in df.collect()), key=_key)


def duck_rows(data_dir, sql, digits=6):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return sorted((tuple(norm(x, digits) for x in r) for r in con.sql(sql).fetchall()), key=_key)
