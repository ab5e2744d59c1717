"""Reports compared with their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from haulage.plans import orders

from table_helpers import tables_dir


def test_newest_open_orders_respect_the_cut(spark):
    folder = tables_dir("sf0.1")
    newest = orders.open_orders_newest(spark, folder, 300).collect()
    everything = orders.open_orders(spark, folder).collect()
    assert len(newest) == min(300, len(everything))
    cut = min(r.inputDate for r in newest)
    assert sum(1 for r in everything if r.inputDate > cut) <= len(newest)
    assert all(r.inputDate >= cut for r in newest)
