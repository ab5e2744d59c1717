"""Published-order jobs: open orders, reports over them, and their extracts.

An order is open when ``flag = 10`` and ``isDelete = 0``; a null in either
fails the test. The order table as extracted may hold exact copies of a row
(same ``tpPublishedOrderId``, every column equal), so reports that count
orders first reduce to one row per id. That reduction is a grouped aggregate
that combines copies in every map task before the shuffle, so an order
repeated many times costs one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.session import filesystem, read_written, table_path, work_path
from haulage.sources.schemas import OPEN_ORDER_COLUMNS

PUBLISHED = 10
LIVE = 0

# Moment at which the expiry report checks orders, unless given.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1)


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "freight_order"))


def is_open(flag: Column | None = None, is_delete: Column | None = None) -> Column:
    """Published and not deleted; null in either column fails."""
    flag = F.col("flag") if flag is None else flag
    is_delete = F.col("isDelete") if is_delete is None else is_delete
    return F.coalesce((flag == F.lit(PUBLISHED)) & (is_delete == F.lit(LIVE)), F.lit(False))


def open_rows(orders: DataFrame) -> DataFrame:
    """Open rows with the 25 published-order columns; copies kept."""
    return orders.filter(is_open()).select(*OPEN_ORDER_COLUMNS)


def one_per_order(orders: DataFrame) -> DataFrame:
    """One row per ``tpPublishedOrderId``.

    Rows sharing an order id are exact copies, so a plain ``distinct`` over
    the selected columns keeps one per id. It runs as a hash aggregate with
    map-side combining (``dropDuplicates`` on an id would need ``first`` over
    text columns, which Spark runs as a slower sort-based aggregate).
    """
    return orders.distinct()


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that each order had, with the time it held: ``version``, ``valid_from`` and ``valid_to``.

    The extracted row comes first, then the complete rows pulled after changes, one
    for each time of change (the one with the greatest change id). A state equal to the one
    before is left out. ``valid_to IS NULL`` gives the orders as they are now.
    """
    orders = read_orders(spark, tables_dir)
    changes = spark.read.parquet(table_path(tables_dir, "order_change")).select("change_id", "changed_at", *orders.columns)
    state = F.struct(*orders.columns).alias("state")
    dated = (changes.groupBy("tpPublishedOrderId", "changed_at").agg(F.max(F.struct("change_id", state)).alias("last"))
             .select("tpPublishedOrderId", "changed_at", "last.state"))
    first = orders.distinct().select("tpPublishedOrderId", F.lit(None).cast("timestamp_ntz").alias("changed_at"), state)
    by_time = Window.partitionBy("tpPublishedOrderId").orderBy(F.col("changed_at").asc_nulls_first())
    states = (first.unionByName(dated).withColumn("before", F.lag("state").over(by_time))
              .where("before IS NULL OR NOT state <=> before"))
    return states.select("state.*", F.row_number().over(by_time).alias("version"), F.col("changed_at").alias("valid_from"),
                         F.lead("changed_at").over(by_time).alias("valid_to"))


def open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders, 25 columns, newest ``inputDate`` first; copies kept."""
    return open_rows(read_orders(spark, tables_dir)).orderBy(F.col("inputDate").desc_nulls_last())


def open_orders_newest(spark: SparkSession, tables_dir: str, limit: int = 300) -> DataFrame:
    """The ``limit`` newest open rows. Planned as a per-task top-k then a merge."""
    return open_rows(read_orders(spark, tables_dir)) \
        .orderBy(F.col("inputDate").desc_nulls_last()).limit(limit)


def expired_open_orders(spark: SparkSession, tables_dir: str,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open orders whose ``expireDate`` is before ``as_of``, one row per order."""
    orders = read_orders(spark, tables_dir)
    cutoff = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return (orders.filter(is_open() & (F.col("expireDate") < cutoff))
            .select("tpPublishedOrderId", "orderNo", "shipperPartyId", "expireDate", "inputDate")
            .distinct())


def order_extract_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order extract with each order id once, all 31 columns."""
    return one_per_order(read_orders(spark, tables_dir))


def open_orders_per_shipper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shipper: distinct open orders and the exact sum of their fees.

    Two aggregates: one per order id (removing copies), then one per shipper.
    The second sees one row per order and pre-aggregates in every task, so a
    shipper with a large share of the orders is not a hot spot.
    """
    orders = read_orders(spark, tables_dir).filter(is_open()) \
        .select("tpPublishedOrderId", "shipperPartyId", "totalFee")
    return (one_per_order(orders).groupBy("shipperPartyId")
            .agg(F.count(F.lit(1)).alias("open_orders"),
                 F.sum("totalFee").cast("decimal(28,2)").alias("total_fee")))


ROUTE_KEYS = ["startProvince", "startCity", "endProvince", "endCity"]


def open_order_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct open orders per (start province, start city, end province, end city)."""
    orders = read_orders(spark, tables_dir).filter(is_open()) \
        .select("tpPublishedOrderId", *ROUTE_KEYS)
    return one_per_order(orders).groupBy(*ROUTE_KEYS).agg(F.count(F.lit(1)).alias("open_orders"))


def split_list(text: Column) -> Column:
    """A comma-separated list as an array: items trimmed, empty items dropped."""
    items = F.transform(F.split(text, ",", -1),
                        lambda item: F.regexp_replace(item, r"(?U)^\s+|\s+$", ""))
    return F.filter(items, lambda item: item != F.lit(""))


def order_vehicle_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per acceptable vehicle type listed on each order, in list order."""
    orders = one_per_order(read_orders(spark, tables_dir).select("tpPublishedOrderId", "vehicleTypes"))
    exploded = orders.select("tpPublishedOrderId",
                             F.posexplode(split_list(F.col("vehicleTypes"))).alias("pos", "vehicle_type"))
    return exploded.select("tpPublishedOrderId", (F.col("pos") + 1).cast("int").alias("position"),
                           "vehicle_type")


def open_orders_by_vehicle_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct open orders that accept each vehicle type.

    An order listing a type twice counts once. Orders are reduced to one row
    per id, their lists split and de-duplicated per (order, type), then
    counted per type with map-side partial counts.
    """
    orders = one_per_order(read_orders(spark, tables_dir).filter(is_open())
                           .select("tpPublishedOrderId", "vehicleTypes"))
    types = orders.select("tpPublishedOrderId",
                          F.explode(split_list(F.col("vehicleTypes"))).alias("vehicle_type")).distinct()
    return types.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("open_orders"))


def orders_by_day(orders: DataFrame, target: str) -> DataFrame:
    """Write orders under ``input_day=`` partitions, replacing only those days.

    Dynamic partition overwrite rewrites exactly the days present in the
    input, so a rerun never doubles rows and other days are untouched. Rows
    are range-partitioned by (day, order id) before the write: each task then
    holds one or two days, so the folder gets about one file per task rather
    than one per task per day, and the sampled range bounds split a day
    holding a large share of the rows over several tasks. Returns rows per
    day, as read back from the written partitions.
    """
    spark = orders.sparkSession
    dated = orders.withColumn("input_day", F.to_date("inputDate"))
    (dated.repartitionByRange("input_day", "tpPublishedOrderId").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("input_day").parquet(target))
    days = dated.select("input_day").distinct()
    written = read_written(spark, target, dated.schema)
    return (written.join(days, "input_day", "left_semi")
            .groupBy("input_day").agg(F.count(F.lit(1)).alias("rows")))


def orders_to_day_folders(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the order extract by insertion day; rows per day written."""
    target = target or work_path(spark, "orders_by_day", unique=True)
    return orders_by_day(read_orders(spark, tables_dir), target)


def read_mark(spark: SparkSession, mark_path: str) -> int | None:
    """The stored high-water mark of order id, or None before the first run."""
    fs, path = filesystem(spark, mark_path)
    if not fs.exists(path):
        return None
    marks = spark.read.parquet(mark_path).agg(F.max("last_id")).first()[0]
    return None if marks is None else int(marks)


def incremental_extract(orders: DataFrame, target: str, mark_path: str) -> DataFrame:
    """Append orders with an id above the stored mark, then advance the mark.

    Orders are selected by id, not time, so late rows with an old
    ``inputDate`` are taken. The new rows are written as one batch folder
    named after the mark they start from, replacing a partial folder left by
    a failed earlier attempt, so a redo after a failure never duplicates
    ids. The mark is stored only after the append succeeds. Returns the rows
    appended in this run.
    """
    spark = orders.sparkSession
    last_id = read_mark(spark, mark_path)
    fresh = orders if last_id is None else orders.filter(F.col("tpPublishedOrderId") > F.lit(last_id))
    batch = one_per_order(fresh)
    start = -1 if last_id is None else last_id
    batch = batch.withColumn("from_id", F.lit(start).cast("bigint"))
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("from_id").parquet(target))
    appended = read_written(spark, target, batch.schema).filter(F.col("from_id") == F.lit(start)).drop("from_id")
    new_mark = appended.agg(F.max("tpPublishedOrderId")).first()[0]
    if new_mark is not None:
        spark.createDataFrame([(int(new_mark),)], "last_id BIGINT").write.mode("append").parquet(mark_path)
    return appended


def order_extract_incremental(spark: SparkSession, tables_dir: str, target: str | None = None,
                              mark_path: str | None = None) -> DataFrame:
    """One incremental pull of the order extract (all ids on the first run)."""
    root = work_path(spark, "incremental", unique=True)
    return incremental_extract(read_orders(spark, tables_dir), target or f"{root}/orders",
                               mark_path or f"{root}/mark")



# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the order reports return; the tests compare the jobs with them.

_OPEN = "flag = 10 AND isDelete = 0"
_OPEN_COLUMNS_SQL = ", ".join(OPEN_ORDER_COLUMNS)

OPEN_ORDERS_SQL = f"""
SELECT {_OPEN_COLUMNS_SQL} FROM freight_order WHERE {_OPEN} ORDER BY inputDate DESC
"""

EXPIRED_OPEN_ORDERS_SQL = f"""
SELECT DISTINCT tpPublishedOrderId, orderNo, shipperPartyId, expireDate, inputDate
FROM freight_order
WHERE {_OPEN} AND expireDate < TIMESTAMP '2027-01-01 00:00:00'
"""

ORDER_EXTRACT_DEDUP_SQL = "SELECT DISTINCT * FROM freight_order"

OPEN_ORDERS_PER_SHIPPER_SQL = f"""
WITH open_orders AS (
  SELECT DISTINCT tpPublishedOrderId, shipperPartyId, totalFee FROM freight_order WHERE {_OPEN})
SELECT shipperPartyId, count(*) AS open_orders, CAST(sum(totalFee) AS DECIMAL(28,2)) AS total_fee
FROM open_orders GROUP BY shipperPartyId
"""

OPEN_ORDER_ROUTES_SQL = f"""
WITH open_orders AS (
  SELECT DISTINCT tpPublishedOrderId, startProvince, startCity, endProvince, endCity
  FROM freight_order WHERE {_OPEN})
SELECT startProvince, startCity, endProvince, endCity, count(*) AS open_orders
FROM open_orders GROUP BY ALL
"""

ORDER_VEHICLE_REQUIREMENTS_SQL = """
WITH orders AS (SELECT DISTINCT tpPublishedOrderId, vehicleTypes FROM freight_order),
items AS (
  SELECT tpPublishedOrderId,
         list_filter(list_transform(string_split(vehicleTypes, ','), lambda x: trim(x)), lambda x: x <> '') AS kept
  FROM orders WHERE vehicleTypes IS NOT NULL)
SELECT tpPublishedOrderId, CAST(generate_subscripts(kept, 1) AS INTEGER) AS position,
       unnest(kept) AS vehicle_type
FROM items
"""

# Loads and extracts of the order table return its rows unchanged.
PUBLISHED_ORDERS_EXTRACT_SQL = "SELECT * FROM freight_order"
ORDER_EXTRACT_FIRST_RUN_SQL = "SELECT DISTINCT * FROM freight_order"
OPEN_ORDERS_TABLE_SQL = f"SELECT {_OPEN_COLUMNS_SQL} FROM freight_order WHERE {_OPEN}"

OPEN_ORDERS_BY_VEHICLE_TYPE_SQL = f"""
WITH orders AS (SELECT DISTINCT tpPublishedOrderId, vehicleTypes FROM freight_order WHERE {_OPEN}),
items AS (
  SELECT DISTINCT tpPublishedOrderId,
         unnest(list_filter(list_transform(string_split(vehicleTypes, ','), lambda x: trim(x)),
                            lambda x: x <> '')) AS vehicle_type
  FROM orders WHERE vehicleTypes IS NOT NULL)
SELECT vehicle_type, count(*) AS open_orders FROM items GROUP BY vehicle_type
"""

ORDERS_PER_DAY_SQL = """
SELECT CAST(inputDate AS DATE) AS input_day, count(*) AS rows FROM freight_order GROUP BY 1
"""
