"""Declared schemas of the freight tables.

Readers of text sources (CSV, JSON, JDBC) use these instead of inference, so
order numbers keep their leading zeros, money stays exact and times stay
zone-less.
"""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

FEE_RULE_DDL = (
    "rule_id BIGINT, party_id BIGINT, rule_name STRING, rule_status INT, priority INT, "
    "condition_json STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

# The 31 columns of the order table as extracted from the order system.
FREIGHT_ORDER_DDL = (
    "tpPublishedOrderId BIGINT, orderNo STRING, shipperPartyId BIGINT, shipperPartyName STRING, "
    "shipperRealName STRING, shipperCompanyName STRING, totalFee DECIMAL(18,2), goodsType STRING, "
    "goodsName STRING, weight DECIMAL(18,2), volume DECIMAL(18,2), vehicleTypes STRING, "
    "vehicleLengths STRING, expireDate TIMESTAMP_NTZ, loadingDate TIMESTAMP_NTZ, "
    "offDate TIMESTAMP_NTZ, linkMobile STRING, linkMan STRING, startProvince STRING, "
    "startCity STRING, startTown STRING, startDetail STRING, endProvince STRING, endCity STRING, "
    "endTown STRING, endDetail STRING, evaluateDistance DECIMAL(18,2), publishType INT, flag INT, "
    "isDelete INT, inputDate TIMESTAMP_NTZ"
)

# The 25 published-order columns handed to consumers, in their order.
OPEN_ORDER_COLUMNS = [
    "tpPublishedOrderId", "orderNo", "shipperPartyId", "shipperCompanyName", "totalFee",
    "goodsType", "goodsName", "weight", "volume", "vehicleTypes", "vehicleLengths",
    "expireDate", "loadingDate", "offDate", "linkMobile", "linkMan", "startProvince",
    "startCity", "startTown", "endProvince", "endCity", "endTown", "publishType", "flag",
    "inputDate",
]

# The twelve scoring columns the recommender appends to each match.
SCORE_COLUMNS = [
    "industry", "version", "industrySimilarity", "sourceRoute", "historyRoute", "routeNumber",
    "totalRouteNumber", "routeRatio", "routePair", "routeSimilarity", "industryRatio",
    "recommendScore",
]

ORDER_MESSAGE_DDL = "msg_id BIGINT, topic STRING, received_at TIMESTAMP_NTZ, body STRING"

# Body of an order event message. Money is read as text and converted, since
# it arrives both as a JSON number and as a numeric string.
MESSAGE_BODY_DDL = (
    "orderNo STRING, event STRING, eventTime STRING, "
    "shipper STRUCT<partyId: BIGINT, company: STRING>, fee VARIANT, "
    "route STRUCT<start: STRUCT<province: STRING, city: STRING, town: STRING>, "
    "`end`: STRUCT<province: STRING, city: STRING, town: STRING>>, vehicles ARRAY<STRING>"
)

ORDER_SNAPSHOT_DDL = (
    "snapshot_id BIGINT, taken_at TIMESTAMP_NTZ, orderNo STRING, tpPublishedOrderId BIGINT, "
    "flag INT, inputDate TIMESTAMP_NTZ"
)


def schema(ddl: str) -> StructType:
    return _parse_datatype_string(ddl)


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a DDL string, without a Spark session."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0].strip("`"))
            start = i + 1
    return names
