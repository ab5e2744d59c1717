"""Frames made on the driver or generated in the executors.

``from_pandas`` turns a small local pandas frame into a Spark table through
Arrow; it is for small inputs only (the frame travels through the driver).
``random_table`` generates an n-by-k table of uniform doubles in the
executors, for load tests and timing; with a fixed seed and partition count
it is reproducible.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_pandas(spark: SparkSession, pdf: pd.DataFrame, schema: str | None = None) -> DataFrame:
    """A small local pandas frame as a Spark table (Arrow transfer)."""
    return spark.createDataFrame(pdf, schema=schema)


def random_table(spark: SparkSession, rows: int, cols: int = 10, seed: int = 0,
                 partitions: int | None = None) -> DataFrame:
    """``rows`` x ``cols`` uniform doubles in [0, 1), columns ``c0``..; plus ``row_id``."""
    ids = spark.range(0, rows, 1, partitions or spark.sparkContext.defaultParallelism)
    return ids.select(F.col("id").alias("row_id"),
                      *[F.rand(seed + i).alias(f"c{i}") for i in range(cols)])
