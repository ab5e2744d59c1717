"""Run one job from the command line and write its result.

    python -m haulage list
    python -m haulage run JOB TABLES_DIR OUTPUT [--format parquet|csv|json] [--master URL]
    python -m haulage fee-rules-csv CSV_PATH OUTPUT [--party 9527]

``TABLES_DIR`` is a folder holding the input tables as ``<name>.parquet``.
The result is written to ``OUTPUT`` (replaced if present). On a cluster,
submit with ``spark-submit --py-files haulage.zip -m haulage ...`` or run
from a session that already has the package.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulage.plans import (fee_rules, matches, matrix, messages, models, orders, recommender,
                           snapshots, upkeep, warehouse)
from haulage.session import build_session

# Jobs that read a folder of tables, by name.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "fee_rule_routes_all_parties": fee_rules.fee_rule_routes_all_parties,
    "fee_rule_routes_strict": fee_rules.fee_rule_routes_strict,
    "fee_rule_bad_conditions": fee_rules.fee_rule_bad_conditions,
    "fee_rule_routes_by_function": fee_rules.fee_rule_routes_by_function,
    "fee_rule_condition_entries": fee_rules.fee_rule_condition_entries,
    "fee_rule_tag_counts": fee_rules.fee_rule_tag_counts,
    "fee_rules_per_party": fee_rules.fee_rules_per_party,
    "replace_boolean_literals": fee_rules.replace_boolean_literals,
    "open_orders": orders.open_orders,
    "open_orders_newest": orders.open_orders_newest,
    "expired_open_orders": orders.expired_open_orders,
    "order_extract_dedup": orders.order_extract_dedup,
    "open_orders_per_shipper": orders.open_orders_per_shipper,
    "open_order_routes": orders.open_order_routes,
    "order_vehicle_requirements": orders.order_vehicle_requirements,
    "open_orders_by_vehicle_type": orders.open_orders_by_vehicle_type,
    "top_matches_per_driver": matches.top_matches_per_driver,
    "matches_on_open_orders": matches.matches_on_open_orders,
    "approx_score_quantiles": matches.approx_score_quantiles,
    "approx_route_drivers": matches.approx_route_drivers,
    "driver_match_counts": matches.driver_match_counts,
    "driver_owner_lists": matches.driver_owner_lists,
    "owner_list_keys": matches.owner_list_keys,
    "match_rows_as_text": matches.match_rows_as_text,
    "latest_match_per_driver": matches.latest_match_per_driver,
    "match_detail_cells": matches.match_detail_cells,
    "match_owner_cells": matches.match_owner_cells,
    "publish_matches": matches.publish_matches_job,
    "driver_order_recommender": recommender.driver_order_recommender,
    "driver_best_orders": recommender.driver_best_orders,
    "matches_fitting_vehicle": matches.matches_fitting_vehicle,
    "match_score_quality": matches.match_score_quality,
    "withdraw_closed_matches": upkeep.withdraw_closed_matches,
    "keyed_table_compaction": upkeep.keyed_table_compaction,
    "publish_match_changes": upkeep.publish_match_changes,
    "order_fee_rules": fee_rules.order_fee_rules,
    "fee_rule_route_changes": fee_rules.fee_rule_route_changes,
    "order_feed_reconciliation": messages.order_feed_reconciliation,
    "order_history": orders.order_history,
    "order_keys_changed": snapshots.order_keys_changed,
    "snapshot_changes": snapshots.snapshot_changes,
    "snapshot_key_diff": snapshots.snapshot_key_diff,
    "snapshot_distinct_keys": snapshots.snapshot_distinct_keys,
    "approx_snapshot_distinct_keys": snapshots.approx_snapshot_distinct_keys,
    "order_messages_flatten": messages.order_messages_flatten,
    "order_message_dedup": messages.order_message_dedup,
    "order_state_from_messages": messages.order_state_from_messages,
    "json_message_schema": messages.json_message_schema,
    "model_file_duplicates": models.model_file_duplicates,
    "model_latest_artifact": models.model_latest_artifact,
    "cube_matrix_columns": matrix.cube_matrix_columns,
    "cube_matrix_rows": matrix.cube_matrix_rows,
    "vehicle_plates_to_warehouse": warehouse.vehicle_plates_to_warehouse,
    "open_orders_to_warehouse": warehouse.open_orders_to_warehouse,
}


def _write(df: DataFrame, output: str, fmt: str) -> None:
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m haulage")
    parser.add_argument("--master", default=None)
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list")
    run = commands.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("output")
    csv = commands.add_parser("fee-rules-csv")
    csv.add_argument("csv_path")
    csv.add_argument("output")
    csv.add_argument("--party", type=int, default=fee_rules.DEFAULT_PARTY)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session("haulage", master=args.master)
    if args.command == "run":
        result = JOBS[args.job](spark, args.tables_dir)
    else:
        result = fee_rules.fee_rule_routes_from_csv(spark, args.csv_path, args.party)
    _write(result, args.output, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
