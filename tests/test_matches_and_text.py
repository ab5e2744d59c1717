"""Text rendering, winners and keyed upserts of the scored matches."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulage.functions.text import double_text, rows_as_text

from table_helpers import tables_dir


def python_text(value) -> str | None:
    """Brute-force text form of one value, by the storage rules."""
    if value is None or (isinstance(value, float) and math.isnan(value) and False):
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        text = repr(value)
        if "e" in text:
            text = format(decimal.Decimal(text), "f")
            text = text if "." in text else text + ".0"
        return text
    if isinstance(value, decimal.Decimal):
        return f"{value:.2f}"
    if isinstance(value, (dt.datetime, pd.Timestamp)):
        value = pd.Timestamp(value)
        base = value.strftime("%Y-%m-%d %H:%M:%S")
        micros = value.microsecond
        return base if micros == 0 else base + "." + f"{micros:06d}".rstrip("0")
    return str(value)


def test_double_text_plain_shortest(spark):
    values = [0.0003, 1e-10, 1.5e-7, 12345678.9, 1e20, 1.0, 0.416, -3.0e-4, 1e7, 9999999.0,
              123.0, -0.0, 0.1 + 0.2, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [r.t for r in df.select(double_text(F.col("x")).alias("t")).collect()]
    expected = ["0.0003", "0.0000000001", "0.00000015", "12345678.9", "100000000000000000000.0",
                "1.0", "0.416", "-0.0003", "10000000.0", "9999999.0", "123.0", "-0.0",
                "0.30000000000000004", "NaN", None]
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_match_rows_as_text_brute_force(spark, folder):
    raw = spark.read.parquet(os.path.join(tables_dir(folder), "driver_match.parquet"))
    originals = raw.collect()
    texts = rows_as_text(raw).collect()
    assert len(texts) == len(originals)
    for original, text in zip(originals, texts):
        for name in raw.columns:
            assert text[name] == python_text(original[name]), (name, original[name], text[name])


def _winner_key(row: dict, columns: list[str]) -> tuple:
    """Greatest inputDate, order id, score; then text forms, null lowest."""
    texts = tuple((0, "") if row[c] is None else (1, python_text(row[c]))
                  for c in columns if c != "driverPartyId")
    return (row["inputDate"], row["tpPublishedOrderId"], row["recommendScore"], texts)
