"""Applying user functions to tables: per value, per row batch, and JVM statics.

These are the slow paths, for logic the built-in expressions cannot state.
Python functions run on Arrow batches in the executors (``pandas_udf`` and
``mapInPandas``), never row by row through the driver. Static Java methods run
inside the JVM through ``java_method`` once their jar is on every executor's
class path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from haulage.session import ship_package


def apply_column(column: Column | str, fn: Callable, return_type: DataType | str) -> Column:
    """Apply a per-value Python function to a column through a pandas UDF.

    ``fn`` takes one value and returns one value, or a tuple when
    ``return_type`` is a struct; the tuple's fields are spread into the
    struct in order. Nulls are passed to ``fn`` as None.
    """
    if isinstance(return_type, str):
        from pyspark.sql.types import _parse_datatype_string
        return_type = _parse_datatype_string(return_type)

    if isinstance(return_type, StructType):
        names = [field.name for field in return_type.fields]

        def batch(values: pd.Series) -> pd.DataFrame:
            rows = [fn(None if _is_null(v) else v) for v in values]
            return pd.DataFrame(rows, columns=names, index=values.index) if rows \
                else pd.DataFrame({name: pd.Series([], dtype=object) for name in names})
    else:
        def batch(values: pd.Series) -> pd.Series:
            return pd.Series([fn(None if _is_null(v) else v) for v in values],
                             index=values.index, dtype=object)

    return F.pandas_udf(batch, return_type)(column)


def _ready(df: DataFrame) -> None:
    ship_package(df.sparkSession)


def _is_null(value) -> bool:
    return value is None or (isinstance(value, float) and value != value)


def apply_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: StructType | str) -> DataFrame:
    """Apply a function to whole rows, one Arrow batch of rows at a time.

    ``fn`` receives a pandas frame of rows and returns a frame with the
    columns of ``schema``. Batches are processed in parallel, one task per
    partition; empty partitions yield nothing.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield fn(pdf)

    _ready(df)
    return df.mapInPandas(run, schema)


def apply_arrow_batches(df: DataFrame, fn: Callable, schema: StructType | str) -> DataFrame:
    """Apply a function to Arrow record batches of rows, in parallel.

    ``fn`` takes one ``pyarrow.RecordBatch`` and returns one with the
    columns of ``schema``. Unlike the pandas form, nulls keep their own
    validity mask, so null and NaN stay distinct. Empty batches are skipped.
    """

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield fn(batch)

    _ready(df)
    return df.mapInArrow(run, schema)


def add_jar(spark: SparkSession, jar_path: str) -> None:
    """Ship a user jar to every executor and the session's class loader."""
    spark.sql(f"ADD JAR '{jar_path}'")


def call_static(class_name: str, method: str, *args: Column, return_type: str = "string") -> Column:
    """Call a static Java method per row; a null argument gives null, no call.

    ``java_method`` passes arguments by their Spark types and returns the
    result as text, so the result is cast back to ``return_type``.
    """
    call = F.call_function("java_method", F.lit(class_name), F.lit(method), *args)
    any_null = F.lit(False)
    for arg in args:
        any_null = any_null | arg.isNull()
    result = call if return_type == "string" else call.cast(return_type)
    return F.when(any_null, F.lit(None).cast(return_type)).otherwise(result)
