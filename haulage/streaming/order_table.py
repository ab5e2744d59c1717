"""The stored order table, kept current by order rows that are pulled again after they changed.

The table is split into parts by a hash of the order id. A micro-batch of changes
rewrites only the parts it touches, into a new folder, and then commits a manifest
that names it. Each stored order keeps the time and id of the change it comes from, so
late, repeated or replayed rows never replace newer ones, and a batch that runs
again after a stop leaves the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.operators.latest import pick_greatest
from haulage.session import filesystem
from haulage.sinks.manifest import commit, committed
from haulage.sources.schemas import FREIGHT_ORDER_DDL, column_names, schema
from haulage.streaming.jobs import run_to_end

KEY = "tpPublishedOrderId"
CHANGE = ["changed_at", "change_id"]  # newest last; null for a row that never changed
ORDER_CHANGE_DDL = f"change_id BIGINT, extracted_at TIMESTAMP_NTZ, changed_at TIMESTAMP_NTZ, {FREIGHT_ORDER_DDL}"
STORED_DDL = f"{FREIGHT_ORDER_DDL}, changed_at TIMESTAMP_NTZ, change_id BIGINT"
PART = "part"


def _switch(rows: DataFrame, root: str, parts: int) -> None:
    """Store ``rows``, all orders of the parts they belong to, and let the table have them from now on."""
    spark, folder = rows.sparkSession, uuid.uuid4().hex
    part = F.pmod(F.xxhash64(KEY), F.lit(parts)).cast("int")
    rows.withColumn(PART, part).repartition(PART).write.partitionBy(PART).parquet(f"{root}/{folder}")
    fs, written = filesystem(spark, f"{root}/{folder}/{PART}=*")
    new = {s.getPath().getName().split("=")[1]: folder for s in fs.globStatus(written) or []}
    commit(spark, root, {"parts": parts, "folders": {**committed(spark, root).get("folders", {}), **new}})


def _stored(spark: SparkSession, root: str, only: list[str] | None = None) -> DataFrame:
    folders = committed(spark, root)["folders"]
    paths = [f"{root}/{folder}/{PART}={part}" for part, folder in folders.items() if only is None or part in only]
    return spark.read.schema(schema(STORED_DDL)).parquet(*paths) if paths else spark.createDataFrame([], schema(STORED_DDL))


def create_order_table(orders: DataFrame, root: str, parts: int = 64) -> None:
    """Store the extracted orders in ``parts`` parts; a part is written by one task.

    Does nothing when the table exists, so a job can start with it each time.
    """
    if not committed(orders.sparkSession, root):
        rows = orders.select(column_names(FREIGHT_ORDER_DDL)).distinct()
        never = (F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("long"))
        _switch(rows.withColumns(dict(zip(CHANGE, never))), root, parts)


def merge_order_changes(changes: DataFrame, root: str) -> None:
    """Bring changed orders into the table: the row with the latest time of change, then the greatest change id, wins whole."""
    spark, columns = changes.sparkSession, column_names(STORED_DDL)
    parts = committed(spark, root)["parts"]
    latest = pick_greatest(changes.select(columns), [KEY], [F.col(c) for c in CHANGE]).persist()
    try:
        touched = [str(r[0]) for r in latest.select(F.pmod(F.xxhash64(KEY), F.lit(parts)).cast("int")).distinct().collect()]
        if touched:
            both = _stored(spark, root, touched).unionByName(latest)
            _switch(pick_greatest(both, [KEY], [F.col(c) for c in CHANGE]), root, parts)
    finally:
        latest.unpersist()


def read_order_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per order as it is now, with the columns of the order extract; deleted orders stay."""
    return _stored(spark, root).select(column_names(FREIGHT_ORDER_DDL))


def keep_order_table_current(spark: SparkSession, watch_dir: str, root: str, checkpoint: str,
                             files_per_batch: int = 100) -> DataFrame:
    """Merge the changes that have arrived as files in ``watch_dir`` since the last run; returns the table."""
    changes = (spark.readStream.schema(schema(ORDER_CHANGE_DDL)).option("maxFilesPerTrigger", str(files_per_batch))
               .parquet(watch_dir))
    run_to_end(changes.writeStream.foreachBatch(lambda batch, _: merge_order_changes(batch, root))
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return read_order_table(spark, root)


# Reference SQL (DuckDB dialect): the latest change of each order, else its extracted row.
ORDER_TABLE_SQL = """
WITH states AS (
  SELECT *, NULL AS changed_at, NULL AS change_id FROM freight_order
  UNION ALL BY NAME SELECT * EXCLUDE (extracted_at) FROM order_change)
SELECT * EXCLUDE (changed_at, change_id) FROM states
QUALIFY row_number() OVER (PARTITION BY tpPublishedOrderId ORDER BY changed_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
"""
