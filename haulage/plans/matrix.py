"""Cell-wise math over the numeric matrix, natively and through a row function.

``power_columns`` is the native form: one projection, inside whole-stage code
generation. ``apply_row_function`` is the form for logic that has to be
written in Python over whole rows: the function gets Arrow batches of rows
as arrays, one task per partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.operators.udfs import apply_arrow_batches
from haulage.session import table_path

VALUE_COLUMNS = [f"c{i}" for i in range(10)]


def read_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "score_matrix"))


def power(x: Column, exponent: int = 3) -> Column:
    """``x`` to an integer power by repeated multiplication (exact as x*x*x)."""
    if exponent < 1:
        return F.pow(x, F.lit(exponent))
    out = x
    for _ in range(exponent - 1):
        out = out * x
    return out


def power_columns(df: DataFrame, columns: list[str], exponent: int = 3) -> DataFrame:
    """Raise each named column to ``exponent``; other columns pass through."""
    wanted = set(columns)
    return df.select(*[power(F.col(c), exponent).alias(c) if c in wanted else F.col(c)
                       for c in df.columns])


def cube_matrix_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return power_columns(read_matrix(spark, tables_dir), VALUE_COLUMNS, 3)


def cube_row(values: np.ndarray) -> np.ndarray:
    """The user's row function: every value of a row cubed."""
    return values * values * values


def apply_row_function(df: DataFrame, fn, columns: list[str], key: str) -> DataFrame:
    """Apply ``fn`` (row values -> row values) to every row, batch by batch.

    ``fn`` receives a 2-D float array of shape (rows, len(columns)) and
    returns one of the same shape. Batches travel as Arrow record batches, so
    a null cell (validity bit off) and a NaN value stay distinct: nulls reach
    ``fn`` as NaN and are restored as null in the output.
    """
    schema = df.select(key, *columns).schema

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = [batch.column(c) for c in columns]
        values = np.column_stack([c.to_numpy(zero_copy_only=False).astype("float64") for c in cells])
        result = np.asarray(fn(values), dtype="float64")
        arrays = [pa.array(result[:, i], type=pa.float64(),
                           mask=cells[i].is_null().to_numpy(zero_copy_only=False))
                  for i in range(len(columns))]
        return pa.RecordBatch.from_arrays([batch.column(key), *arrays], names=[key, *columns])

    return apply_arrow_batches(df.select(key, *columns), run, schema)


def cube_matrix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matrix row cubed by a row function on Arrow batches, in parallel."""
    return apply_row_function(read_matrix(spark, tables_dir), cube_row, VALUE_COLUMNS, "row_id")


# Reference SQL (DuckDB dialect): every matrix cell cubed by multiplication.
CUBE_MATRIX_SQL = "SELECT row_id, " + ", ".join(f"{c} * {c} * {c} AS {c}" for c in VALUE_COLUMNS) \
    + " FROM score_matrix"
