"""The recommender against a brute-force scoring of every candidate pair."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulage.plans import recommender
from haulage.sources.schemas import SCORE_COLUMNS

from table_helpers import tables_dir


def brute_force(folder: str, k: int = 10) -> dict:
    history = pd.read_parquet(os.path.join(folder, "driver_match.parquet"))
    orders = pd.read_parquet(os.path.join(folder, "freight_order.parquet"))
    history = history[history.driverPartyId.notna() & history.startCity.notna() & history.endCity.notna()]
    runs, totals, industry_runs = defaultdict(Counter), Counter(), defaultdict(Counter)
    for driver, start, end, industry in zip(history.driverPartyId, history.startCity,
                                            history.endCity, history.goodsName):
        runs[driver][f"{start}-{end}"] += 1
        totals[driver] += 1
        if industry is not None:
            industry_runs[driver][industry] += 1
    open_orders = orders[(orders.flag == 10) & (orders.isDelete == 0)].drop_duplicates("tpPublishedOrderId")
    by_route = defaultdict(list)
    for oid, start, end, industry in zip(open_orders.tpPublishedOrderId, open_orders.startCity,
                                         open_orders.endCity, open_orders.goodsName):
        parts = [p for p in (start, end) if p is not None]
        by_route["-".join(parts)].append((oid, industry))
    result = {}
    for driver, routes in runs.items():
        total = totals[driver]
        favourite_route = max((n, r) for r, n in routes.items())[1]
        favourite_industry = max(((n, i) for i, n in industry_runs[driver].items()), default=(0, None))[1]
        scored = []
        for route, n in routes.items():
            for oid, industry in by_route.get(route, []):
                ratio = n / total
                industry_ratio = industry_runs[driver].get(industry, 0) / total if industry else 0.0
                route_sim = 1.0 if route == favourite_route else ratio
                industry_sim = 1.0 if industry is not None and industry == favourite_industry else industry_ratio
                score = round(0.4 * route_sim + 0.3 * ratio + 0.3 * industry_sim, 4)
                scored.append((-score, route, (industry is not None, industry or ""), oid))
        for entry in sorted(scored)[:k]:
            result[(driver, entry[3])] = -entry[0]
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommender_matches_brute_force(spark, folder):
    got = {(r.driverPartyId, r.tpPublishedOrderId): r.recommendScore
           for r in recommender.driver_best_orders(spark, tables_dir(folder)).collect()}
    expected = brute_force(tables_dir(folder))
    assert set(got) == set(expected)
    assert all(abs(got[key] - expected[key]) < 1e-9 for key in got)


def test_every_open_order_with_a_known_route_or_industry_is_scored(spark):
    """Made-up history: driver 1 mostly runs A-B with coal, driver 2 has one match and no industry."""
    history = spark.createDataFrame(
        [(1, "A", "B", "coal")] * 3 + [(1, "A", "C", "steel"), (2, "A", "B", None), (None, "A", "B", "coal")],
        "driverPartyId long, startCity string, endCity string, goodsName string")
    orders = spark.createDataFrame(
        [(1, "A", "B", "coal", 10), (2, "A", "B", "coal", 10), (2, "A", "B", "coal", 10), (3, "A", "B", "sand", 10), (4, "A", "C", "coal", 10),
         (5, "X", "Y", "coal", 10), (6, "X", "Z", "coal", 10), (7, "X", "Y", "sand", 10), (8, "X", "Y", "steel", 10), (9, "A", "B", "coal", 20)],
        "tpPublishedOrderId long, startCity string, endCity string, goodsName string, flag int").withColumn("isDelete", F.lit(0))
    found = recommender.driver_scores(history, orders)
    assert found.columns[2:] == SCORE_COLUMNS
    assert {(r.driverPartyId, r.sourceRoute, r.industry): (r.orders, r.recommendScore) for r in found.collect()} == {
        (1, "A-B", "coal"): (2, 0.925), (1, "A-B", "sand"): (1, 0.625), (1, "A-C", "coal"): (1, 0.475),
        (1, None, "coal"): (2, 0.3), (1, None, "steel"): (1, 0.075), (2, "A-B", "coal"): (2, 0.7), (2, "A-B", "sand"): (1, 0.7)}
