"""Withdrawing, compacting and partly rewriting the keyed tables; all cells are made up for the tests."""

from __future__ import annotations

import pytest

from haulage.plans import upkeep

from table_helpers import assert_same_rows, tables_dir

CELLS = [  # write_id, run_id, row_key, family, qualifier, value
    (1, 1, "7", "orderInfo", "tpPublishedOrderId", "100"), (2, 1, "7", "orderInfo", "linkMan", "old"),
    (3, 1, "7", "ownerList", "shipperCompanyName", "A"), (4, 1, "8", "orderInfo", "tpPublishedOrderId", "200"),
    (5, 2, "7", "orderInfo", "tpPublishedOrderId", "101"), (6, 2, "8", "orderInfo", "linkMan", ""),
    (7, 2, "9", "orderInfo", "linkMan", "no order"), (8, 2, "10", "orderInfo", "tpPublishedOrderId", "0200")]


@pytest.fixture
def log(spark, scratch_dir):
    spark.createDataFrame(CELLS, "write_id long, run_id long, row_key string, family string, qualifier string, value string") \
        .write.parquet(f"{scratch_dir}/match_cell.parquet")
    upkeep.load_cell_history(spark, scratch_dir, f"{scratch_dir}/log")
    return f"{scratch_dir}/log"


def orders(spark, *rows):
    return spark.createDataFrame(rows, "tpPublishedOrderId long, flag int, isDelete int")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(upkeep.withdraw_closed_matches, upkeep.WITHDRAW_CLOSED_MATCHES_SQL),
                                      (upkeep.keyed_table_compaction, upkeep.KEYED_TABLE_COMPACTION_SQL)])
def test_jobs_match_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, tables_dir(folder)), sql, tables_dir(folder))
