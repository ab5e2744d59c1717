"""Snapshot change checks, message parsing and state, matrix functions."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import pandas as pd
import pytest

from haulage.plans import matrix

from table_helpers import tables_dir


def keys(spark, values, extra=False):
    rows = [(v, "x" if extra else None) for v in values]
    return spark.createDataFrame(rows, "orderNo STRING, other STRING")


def brute_message(body):
    """Brute-force parse of one body by the message rules; None when not an object."""
    try:
        value = json.loads(body) if body is not None else None
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None

    def get(obj, *path):
        for step in path:
            if not isinstance(obj, dict):
                return None
            obj = obj.get(step)
        return obj

    when = value.get("eventTime")
    try:
        when = dt.datetime.strptime(when, "%Y-%m-%d %H:%M:%S") if isinstance(when, str) \
            and len(when) == 19 else None
    except ValueError:
        when = None
    fee = value.get("fee")
    try:
        fee = decimal.Decimal(repr(fee) if isinstance(fee, float) else str(fee)).quantize(
            decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP) if fee is not None else None
    except decimal.InvalidOperation:
        fee = None
    vehicles = value.get("vehicles")
    return (value.get("orderNo"), value.get("event"), when, get(value, "shipper", "partyId"),
            get(value, "shipper", "company"), fee,
            get(value, "route", "start", "province"), get(value, "route", "start", "city"),
            get(value, "route", "start", "town"), get(value, "route", "end", "province"),
            get(value, "route", "end", "city"), get(value, "route", "end", "town"),
            None if vehicles is None else tuple(vehicles))


def test_cube_rows_keeps_null_and_nan_and_empty_partitions(spark):
    # Made-up matrix rows for the test: a null, a NaN and a negative value.
    rows = [(1, None, float("nan"), -2.0) + (0.5,) * 7, (2, 3.0, 1e-3, 0.0) + (1.0,) * 7]
    df = spark.createDataFrame(rows, "row_id BIGINT, " + ", ".join(f"c{i} DOUBLE" for i in range(10)))
    spread_out = df.repartition(8)
    got = {r.row_id: r for r in matrix.apply_row_function(spread_out, matrix.cube_row,
                                                           matrix.VALUE_COLUMNS, "row_id").collect()}
    assert got[1].c0 is None and got[1].c1 != got[1].c1 and got[1].c2 == -8.0
    assert got[2].c0 == 27.0 and got[2].c1 == 1e-3 * 1e-3 * 1e-3
    native = {r.row_id: r for r in matrix.power_columns(df, matrix.VALUE_COLUMNS).collect()}
    assert native[1].c0 is None and native[1].c1 != native[1].c1 and native[1].c2 == -8.0
