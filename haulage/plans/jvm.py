"""Calling static methods of a user's Java archive on table columns.

The archive is added to the session (and so to every executor) with
``ADD JAR``; each call is a ``java_method`` expression evaluated inside the
JVM, per row, with no Python involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.operators.udfs import add_jar, call_static
from haulage.plans.orders import one_per_order, read_orders


def hello_and_calc(orders: DataFrame, class_name: str, text_method: str, number_method: str) -> DataFrame:
    """``greeting`` from ``text_method(linkMan)`` and ``calc`` from ``number_method(publishType, flag)``, a row per order."""
    rows = one_per_order(orders.select("tpPublishedOrderId", "linkMan", "publishType", "flag"))
    return rows.select(
        "tpPublishedOrderId",
        call_static(class_name, text_method, F.col("linkMan")).alias("greeting"),
        call_static(class_name, number_method, F.col("publishType").cast("int"), F.col("flag").cast("int"),
                    return_type="int").alias("calc"))


def jvm_hello_and_calc(spark: SparkSession, tables_dir: str, jar_path: str, class_name: str,
                       text_method: str, number_method: str) -> DataFrame:
    add_jar(spark, jar_path)
    return hello_and_calc(read_orders(spark, tables_dir), class_name, text_method, number_method)


# Reference SQL (DuckDB dialect): what the two static methods compute.
HELLO_AND_CALC_SQL = """
SELECT DISTINCT tpPublishedOrderId, 'hello' || linkMan AS greeting,
       CAST(publishType + flag AS INTEGER) AS calc
FROM freight_order
"""
