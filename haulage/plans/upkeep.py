"""Keeping the published keyed tables right and small.

Publishing only ever adds cells. These jobs withdraw the matches of closed
orders, write just the cells that a new publish changes, compact the log, and
read the stored text back into typed columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulage.plans.matches import (DETAIL_FAMILY, DETAIL_MAPPING, DETAIL_TABLE, ORDER, OWNER_FAMILY, OWNER_MAPPING, OWNER_TABLE,
                                   latest_match_texts, publish_cells, read_matches)
from haulage.plans.orders import is_open, read_orders
from haulage.session import table_path, work_path
from haulage.sinks.keyed import (BATCH, CELL_COLUMNS, TABLE, VERSION, CellMapping, compact_log, connector_options, current_cells,
                                 read_log, withdraw_rows)

CELL = ["row_key", "family", "qualifier"]


def load_cell_history(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the cells of earlier publish runs as a keyed log: a table for each family, a batch for each run."""
    cells = spark.read.parquet(table_path(tables_dir, "match_cell"))
    table = F.when(F.col("family") == DETAIL_FAMILY, DETAIL_TABLE).when(F.col("family") == OWNER_FAMILY, OWNER_TABLE).otherwise(F.col("family"))
    (cells.select(*CELL_COLUMNS, F.col("write_id").alias(VERSION), table.alias(TABLE), F.concat(F.lit("run-"), "run_id").alias(BATCH))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(TABLE, BATCH).parquet(path))


def withdraw_closed(spark: SparkSession, path: str, orders: DataFrame, batch: str) -> DataFrame:
    """Remove the row keys whose stored order is not open in ``orders`` from all tables of the log at ``path``.

    Returns row_key, order_id (as stored) and cells (how many it had). A second
    call finds nothing; publishing a key again brings it back. Cells that are
    written while the job runs have later versions and stay.
    """
    order_id = F.when((F.col("family") == DETAIL_FAMILY) & (F.col("qualifier") == ORDER), F.col("value"))
    rows = (current_cells(read_log(spark, path)).groupBy("row_key")
            .agg(F.max(order_id).alias("order_id"), F.count(F.lit(1)).alias("cells"), F.max(VERSION).alias(VERSION),
                 F.collect_set(TABLE).alias("tables")).where("order_id IS NOT NULL"))
    still_open = orders.where(is_open()).select(F.col(ORDER).cast("string").alias("order_id")).distinct()
    # Written first, as the markers change what the log says.
    report = f"{path}/_withdrawn/{batch}"
    rows.join(still_open, "order_id", "left_anti").write.mode("overwrite").parquet(report)
    closed = spark.read.parquet(report)
    withdraw_rows(closed.select("row_key", VERSION, F.explode("tables").alias(TABLE)), path, batch)
    return closed.select("row_key", "order_id", "cells")


def withdraw_closed_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdraw published matches whose order is no longer open in the order table."""
    path = work_path(spark, "withdraw", unique=True)
    load_cell_history(spark, tables_dir, path)
    return withdraw_closed(spark, path, read_orders(spark, tables_dir), "closed-orders")


def sizes(log: DataFrame, suffix: str) -> DataFrame:
    """Rows and bytes of the values for each family and qualifier of a log."""
    return log.where("family IS NOT NULL").groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias(f"rows_{suffix}"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias(f"bytes_{suffix}"))


def compact(spark: SparkSession, path: str) -> DataFrame:
    """Compact the log at ``path``; returns its size before and after for each family and qualifier."""
    before = sizes(read_log(spark, path), "before")
    before = spark.createDataFrame(before.collect(), before.schema)  # a row for each column of the tables
    compact_log(spark, path)
    return (before.join(sizes(read_log(spark, path), "after"), ["family", "qualifier"], "left").na.fill(0)
            .select("family", "qualifier", "rows_before", "rows_after", "bytes_before", "bytes_after"))


def keyed_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the keyed tables as all publish runs left them."""
    path = work_path(spark, "compaction", unique=True)
    load_cell_history(spark, tables_dir, path)
    return compact(spark, path)


def publish_changes(matches: DataFrame, path: str, batch: str) -> DataFrame:
    """Publish ``matches`` by writing only cells that differ from the log at ``path``.

    Of each driver with a match, cells that its new match lacks are removed, so
    that no row key mixes two orders; other row keys keep theirs. Returns one row
    per changed cell: row_key, family, qualifier, action, old_value, new_value.
    """
    spark = matches.sparkSession
    new = publish_cells(latest_match_texts(matches)).withColumnRenamed("value", "new_value")
    old = current_cells(read_log(spark, path)).withColumnRenamed("value", "old_value")
    touched = new.select("row_key").distinct()
    both = old.join(touched, "row_key", "left_semi").join(new, [TABLE, *CELL], "full")
    action = (F.when(F.col("old_value").isNull(), "insert").when(F.col("new_value").isNull(), "delete")
              .when(F.col("old_value") != F.col("new_value"), "update").otherwise("keep"))
    report = f"{path}/_changes/{batch}"
    both.withColumn("action", action).write.mode("overwrite").parquet(report)
    cells = spark.read.parquet(report)
    # A row key with leftovers is withdrawn and written anew in the same batch, one version later.
    keys = cells.groupBy(TABLE, "row_key").agg(F.max(VERSION).alias(VERSION), F.bool_or(F.col("action") == "delete").alias("mixed"),
                                               F.bool_or(F.col("action") != "keep").alias("changed")).where("changed")
    latest = F.coalesce(F.col(VERSION), F.lit(0))
    marks = keys.where("mixed").select(F.lit(None).cast("string").alias("family"), F.lit(None).cast("string").alias("qualifier"),
                                       F.lit(None).cast("string").alias("value"), "row_key", latest.alias(VERSION), TABLE)
    written = (cells.drop(VERSION).join(keys, [TABLE, "row_key"])
               .where("action IN ('insert', 'update') OR action = 'keep' AND mixed")
               .select("family", "qualifier", F.col("new_value").alias("value"), "row_key", (latest + 1).alias(VERSION), TABLE))
    (marks.unionByName(written).withColumn(BATCH, F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(TABLE, BATCH).parquet(path))
    return cells.where("action <> 'keep'").select(*CELL, "action", "old_value", "new_value")


def publish_match_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the scorer's matches over the tables that earlier runs wrote, changed cells only."""
    path = work_path(spark, "match_changes", unique=True)
    load_cell_history(spark, tables_dir, path)
    return publish_changes(read_matches(spark, tables_dir), path, "changes")


def write_to_store(matches: DataFrame, connector: str, tables: list[tuple[str, CellMapping]],
                   options: Callable[[CellMapping, str], dict[str, str]] = connector_options) -> DataFrame:
    """Write each driver's kept match through the data source ``connector``, once for each store table.

    ``tables`` are (store table, mapping) pairs; ``options`` renders them for the
    connector. All columns go as text; rows without any cell are not handed over.
    The store upserts by row key, so writing again leaves the same cells. Returns
    store_table, source_column, target and handed, the number of values handed over,
    counted by the write itself.
    """
    spark, report = matches.sparkSession, []
    winners = latest_match_texts(matches).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for table, mapping in tables:
            columns = [column for column, _ in mapping.columns]
            rows = winners.select(F.col(mapping.row_key).cast("string").alias(mapping.row_key), *columns).where(F.coalesce(*columns).isNotNull())
            counts = Observation()
            (rows.observe(counts, *(F.count(c).alias(c) for c in rows.columns))
             .write.format(connector).options(**options(mapping, table)).mode("append").save())
            targets = {mapping.row_key: ":key", **{c: f"{mapping.family}:{q}" for c, q in mapping.columns}}
            report += [(table, column, target, counts.get[column]) for column, target in targets.items()]
    finally:
        winners.unpersist()
    return spark.createDataFrame(report, "store_table string, source_column string, target string, handed long")


# The store's tables of matches and of the companies behind them.
STORE_TABLES = [("driver_matched_order", DETAIL_MAPPING), ("driver_matched_owner", OWNER_MAPPING)]


# Reference SQL (DuckDB dialect). An order is open when published and not deleted.
_CURRENT_CELLS_SQL = """
SELECT row_key, family, qualifier, arg_max(value, write_id) AS value FROM match_cell GROUP BY ALL"""

WITHDRAW_CLOSED_MATCHES_SQL = f"""
WITH cells AS ({_CURRENT_CELLS_SQL}),
shown AS (SELECT row_key, value AS order_id FROM cells WHERE family = 'orderInfo' AND qualifier = 'tpPublishedOrderId')
SELECT row_key, order_id, count(*) AS cells FROM shown JOIN cells USING (row_key)
WHERE order_id NOT IN (SELECT CAST(tpPublishedOrderId AS VARCHAR) FROM freight_order WHERE flag = 10 AND isDelete = 0)
GROUP BY ALL
"""

KEYED_TABLE_COMPACTION_SQL = f"""
WITH before AS (
  SELECT family, qualifier, count(*) AS rows_before, CAST(sum(strlen(value)) AS BIGINT) AS bytes_before FROM match_cell GROUP BY ALL),
after AS (
  SELECT family, qualifier, count(*) AS rows_after, CAST(sum(strlen(value)) AS BIGINT) AS bytes_after FROM ({_CURRENT_CELLS_SQL}) GROUP BY ALL)
SELECT family, qualifier, rows_before, rows_after, bytes_before, bytes_after FROM before JOIN after USING (family, qualifier)
"""
