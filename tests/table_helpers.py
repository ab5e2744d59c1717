"""The test tables, and DuckDB for reference SQL.

The folder holding the sf0.001, sf0.01 and sf0.1 tables is taken from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["freight_order", "order_snapshot", "fee_rule", "driver_match", "order_message",
          "model_artifact", "vehicle_plate", "score_matrix", "order_change", "fee_rule_earlier", "match_cell"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR (``sf0.01``, ``odd``, ...)."""
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, bytearray):
        return bytes(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> list:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def assert_same_rows(df, sql: str, folder: str) -> None:
    """The frame and the SQL over ``folder``'s tables give the same multiset."""
    expected = duck_for(folder).execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert normalized(got) == normalized(expected)
