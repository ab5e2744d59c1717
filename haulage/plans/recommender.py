"""Recommending published orders to drivers from their match history.

Each driver's history (the rows of the match table) gives a profile: how
often the driver ran each route (start city - end city), its total, its most
frequent route, and its share of each industry (goods category). An open
order on a route the driver has run is a candidate; its scores are

* ``routeNumber`` / ``totalRouteNumber``: the driver's runs on the order's
  route and in total; ``routeRatio`` their quotient;
* ``routeSimilarity``: 1 when the order's route is the driver's most frequent
  route, else ``routeRatio``;
* ``industryRatio``: the driver's share of history in the order's industry;
  ``industrySimilarity``: 1 when that industry is the driver's most frequent
  one, else ``industryRatio``;
* ``recommendScore``: 0.4 routeSimilarity + 0.3 routeRatio + 0.3
  industrySimilarity, rounded to 4 places.

All open orders with the same route and industry score the same for a driver, so
``driver_scores`` has one row per driver, route and industry, and one per
driver and industry for all routes that the driver has not run. Orders that share
neither a route nor an industry with the driver's history score 0 and have no row.
``recommend`` picks each driver's ``k`` best orders on known routes (score
descending, then route, industry and order id), which is what the keyed publish
consumes.

Scale. Candidates are formed per (driver, route, industry) group, not
per order: the join is driver-routes x industries present on the route. For the
best orders each driver keeps its ``k`` best groups (a rank filter Spark runs as a partial
top-k per task), and only the first ``k`` orders of each kept group (again a
partial top-k) are joined back. No step pairs every driver with every order
of a route, and no key's rows are gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.plans.matches import read_matches
from haulage.plans.orders import is_open, one_per_order, read_orders

SCORER_VERSION = "haulage-1"
TOP_K = 10


def route_of(start: str = "startCity", end: str = "endCity"):
    return F.concat_ws("-", F.col(start), F.col(end))


def driver_profiles(history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(per driver-route runs, per driver totals and favourites, per driver-industry share)."""
    rows = history.filter(F.col("driverPartyId").isNotNull() & F.col("startCity").isNotNull()
                          & F.col("endCity").isNotNull()) \
        .select("driverPartyId", route_of().alias("route"), F.col("goodsName").alias("industry"))
    routes = rows.groupBy("driverPartyId", "route").agg(F.count(F.lit(1)).alias("routeNumber"))
    industries = rows.filter(F.col("industry").isNotNull()) \
        .groupBy("driverPartyId", "industry").agg(F.count(F.lit(1)).alias("industryRuns"))
    totals = routes.groupBy("driverPartyId").agg(
        F.sum("routeNumber").cast("int").alias("totalRouteNumber"),
        F.max(F.struct("routeNumber", "route"))["route"].alias("historyRoute"))
    favourite = industries.groupBy("driverPartyId").agg(
        F.max(F.struct("industryRuns", "industry"))["industry"].alias("topIndustry"))
    return routes, totals.join(favourite, "driverPartyId", "left"), industries


def open_groups(orders: DataFrame) -> DataFrame:
    """(tpPublishedOrderId, route, industry) of every open order."""
    return one_per_order(orders.filter(is_open())).select(
        "tpPublishedOrderId", route_of().alias("route"), F.col("goodsName").alias("industry"))


def with_scores(candidates: DataFrame) -> DataFrame:
    """Ratios, similarities and the score of (driver, route, industry) candidates with the driver's counts."""
    route_ratio = F.col("routeNumber") / F.col("totalRouteNumber")
    industry_ratio = F.coalesce(F.col("industryRuns"), F.lit(0)) / F.col("totalRouteNumber")
    route_similarity = F.when(F.col("route") == F.col("historyRoute"), F.lit(1.0)).otherwise(route_ratio)
    industry_similarity = F.when(F.col("industry") == F.col("topIndustry"), F.lit(1.0)) \
        .otherwise(industry_ratio)
    return candidates.select(
        "driverPartyId", "route", "industry", "orders", "historyRoute",
        F.col("routeNumber").cast("int").alias("routeNumber"), "totalRouteNumber",
        route_ratio.alias("routeRatio"), route_similarity.alias("routeSimilarity"),
        industry_ratio.alias("industryRatio"), industry_similarity.alias("industrySimilarity"),
        F.round(0.4 * route_similarity + 0.3 * route_ratio + 0.3 * industry_similarity, 4)
        .alias("recommendScore"))


def known_routes(history: DataFrame, open_orders: DataFrame) -> DataFrame:
    """Scores of the groups of open orders on routes that the driver has run."""
    routes, totals, industries = driver_profiles(history)
    groups = open_orders.groupBy("route", "industry").agg(F.count(F.lit(1)).alias("orders"))
    return with_scores(routes.join(groups, "route").join(totals, "driverPartyId")
                       .join(industries, ["driverPartyId", "industry"], "left"))


def new_routes(history: DataFrame, open_orders: DataFrame) -> DataFrame:
    """Scores of open orders in the driver's industries on all other routes; ``route`` is null and ``orders`` their number."""
    routes, totals, industries = driver_profiles(history)
    groups = open_orders.groupBy("route", "industry").agg(F.count(F.lit(1)).alias("orders"))
    run = routes.join(groups, "route").groupBy("driverPartyId", "industry").agg(F.sum("orders").alias("run"))
    offered = groups.groupBy("industry").agg(F.sum("orders").alias("offered"))
    left = (industries.join(offered, "industry").join(run, ["driverPartyId", "industry"], "left")
            .withColumn("orders", F.col("offered") - F.coalesce("run", F.lit(0))).where("orders > 0"))
    return with_scores(left.join(totals, "driverPartyId").withColumns({"route": F.lit(None).cast("string"), "routeNumber": F.lit(0)}))


def score_columns() -> list:
    """The recommender's twelve columns in the match table's order."""
    return ["industry", F.lit(SCORER_VERSION).alias("version"), "industrySimilarity", F.col("route").alias("sourceRoute"),
            "historyRoute", "routeNumber", "totalRouteNumber", "routeRatio",
            F.when(F.col("route").isNotNull(), F.concat_ws("|", "route", "historyRoute")).alias("routePair"),
            "routeSimilarity", "industryRatio", "recommendScore"]


def driver_scores(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Each driver's scores for all groups of open orders: driverPartyId, orders (how many) and the twelve columns."""
    open_orders = open_groups(orders)
    return known_routes(history, open_orders).unionByName(new_routes(history, open_orders)).select(
        "driverPartyId", "orders", *score_columns())


def recommend(history: DataFrame, orders: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each driver's ``k`` best open orders with the twelve scoring columns."""
    open_orders = open_groups(orders)
    scored = known_routes(history, open_orders)

    # Best groups per driver; a group holds at least one order, so the k
    # best orders lie in the k best groups.
    by_driver = Window.partitionBy("driverPartyId").orderBy(
        F.col("recommendScore").desc(), F.col("route"), F.col("industry").asc_nulls_first())
    best_groups = scored.withColumn("group_rank", F.row_number().over(by_driver)) \
        .filter(F.col("group_rank") <= k)
    running = Window.partitionBy("driverPartyId").orderBy("group_rank") \
        .rowsBetween(Window.unboundedPreceding, -1)
    best_groups = best_groups.withColumn("before", F.coalesce(F.sum("orders").over(running), F.lit(0))) \
        .filter(F.col("before") < k)

    # First k orders of every group, by order id.
    in_group = Window.partitionBy("route", "industry").orderBy("tpPublishedOrderId")
    first_orders = open_orders.withColumn("order_rank", F.row_number().over(in_group)) \
        .filter(F.col("order_rank") <= k)

    g, o = best_groups.alias("g"), first_orders.alias("o")
    same_group = (F.col("g.route") == F.col("o.route")) & F.col("g.industry").eqNullSafe(F.col("o.industry"))
    picked = g.join(o, same_group).filter(F.col("g.before") + F.col("o.order_rank") <= k)
    return picked.select("g.*", "o.tpPublishedOrderId").select("driverPartyId", "tpPublishedOrderId", *score_columns())


def driver_order_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every driver in ``driver_match`` for the open orders, by route and industry."""
    return driver_scores(read_matches(spark, tables_dir), read_orders(spark, tables_dir))


def driver_best_orders(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` best open orders of every driver in ``driver_match``."""
    return recommend(read_matches(spark, tables_dir), read_orders(spark, tables_dir), k)
