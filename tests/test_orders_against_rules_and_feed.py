"""Orders with their fee rules, changes, messages and vehicles, against brute-force versions.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from haulage.plans import  orders

from table_helpers import tables_dir

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def rows(spark, folder, name):
    return spark.read.parquet(f"{tables_dir(folder)}/{name}.parquet").collect()


def by_brute_force(order, rules):
    best = None
    for r in rules:
        start = None if order.startProvince is None or order.startCity is None else f"{order.startProvince},{order.startCity}"
        if (r.rule_status == 1 and r.end_city != "Miss" and r.end_province == order.endProvince and r.end_city == order.endCity
                and r.end_region in (order.endTown, order.endCity) and r.from_city in ("Miss", start)):
            best = max(best or (), (r.priority, r.rule_id, r.fee_type, r.carrier, r.carrier_code))
    return best and (order.tpPublishedOrderId, *best[1:])


@FOLDERS
def test_order_history(spark, folder):
    names = spark.read.parquet(f"{tables_dir(folder)}/freight_order.parquet").columns
    states = defaultdict(dict)
    for o in rows(spark, folder, "freight_order"):
        states[o.tpPublishedOrderId][None] = (0, tuple(o))
    for c in rows(spark, folder, "order_change"):
        at = states[c.tpPublishedOrderId]
        at[c.changed_at] = max(at.get(c.changed_at, (-1,)), (c.change_id, tuple(c[n] for n in names)), key=lambda s: s[0])
    expected = set()
    for found in states.values():
        kept = []
        for time, (_, state) in sorted(found.items(), key=lambda s: s[0] or dt.datetime.min):
            if not kept or kept[-1][1] != state:
                kept.append((time, state))
        expected |= {(*state, k + 1, time, kept[k + 1][0] if k + 1 < len(kept) else None) for k, (time, state) in enumerate(kept)}
    found = orders.order_history(spark, tables_dir(folder))
    assert found.columns == [*names, "version", "valid_from", "valid_to"]
    result = found.collect()
    assert {tuple(r) for r in result} == expected and len(result) == len(expected)
