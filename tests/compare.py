"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("receipt_images", "ocr_records", "labeled_words")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, places)
    if isinstance(v, int):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x, places)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of_spark(df, places: int = 6) -> list[tuple]:
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, places: int = 6) -> list[tuple]:
    return sorted((tuple(norm(x, places) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
