"""Loading frames into named warehouse tables.

Tables are created or replaced on every run (never appended to), stored as
Parquet, which keeps newlines, Unicode and nulls inside values intact. The
jobs place the table files under the shared folder unless a location is
given, so a rerun in a new session replaces them instead of failing on an
existing location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulage.plans.orders import open_rows, read_orders
from haulage.session import table_path, work_path


def save_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Create or replace catalog table ``name`` with the rows of ``df``.

    Returns the table as read back from the catalog.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    spark = df.sparkSession
    spark.catalog.refreshTable(name)
    return spark.table(name)


def vehicle_plates_to_warehouse(spark: SparkSession, tables_dir: str, name: str = "vehicle_plates",
                                path: str | None = None) -> DataFrame:
    """Replace warehouse table ``name`` with the vehicle plates; returns it read back."""
    plates = spark.read.parquet(table_path(tables_dir, "vehicle_plate"))
    return save_table(plates, name, path=path or work_path(spark, "warehouse", name))


def open_orders_to_warehouse(spark: SparkSession, tables_dir: str, name: str = "open_orders",
                             path: str | None = None) -> DataFrame:
    """Replace warehouse table ``name`` with the current open orders; returns it read back."""
    return save_table(open_rows(read_orders(spark, tables_dir)), name,
                      path=path or work_path(spark, "warehouse", name))


# Reference SQL (DuckDB dialect): the warehouse table holds the input rows.
VEHICLE_PLATES_SQL = "SELECT * FROM vehicle_plate"
