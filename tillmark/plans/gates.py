"""Data quality jobs that validate results before downstream use."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.arithmetic import pct, ratio
from tillmark.operators.concurrency import run_concurrently
from tillmark.operators.frames import create_local_dataframe
from tillmark.plans.rebuild import build_star
from tillmark.plans.reconciliation import CHECKS, reconcile
from tillmark.plans.stages import require_row_counts_match
from tillmark.sources.staging import ORDERS, RETURNS, read_staged
from tillmark.sources.warehouse import Warehouse
from tillmark.star.cleaning import (
    classify_orders,
    clean_lines,
    rejected_rows,
    returned_orders,
)
from tillmark.star.model import Source, open_model
from tillmark.star.tables import ORDERS_CLEAN, REJECTED, RETURNS_CLEAN


def cleaning_audit(
    spark: SparkSession, staging: str, star: str | None = None
) -> DataFrame:
    """Verify that cleaning lost no rows, and report rejection reasons and repair counts.

    Audits the tables published at `star` if given. Otherwise, cleans the staging tables and audits the result.
    """
    staged_df = read_staged(spark, staging, ORDERS)
    if star:
        warehouse = Warehouse(spark, star)
        clean_df, rejected_df, returns_df = (
            warehouse.read(table.name)
            for table in (ORDERS_CLEAN, REJECTED, RETURNS_CLEAN)
        )
    else:
        classified_df = classify_orders(staged_df)
        clean_df = clean_lines(classified_df)
        rejected_df = rejected_rows(classified_df)
        returns_df = returned_orders(read_staged(spark, staging, RETURNS))
    clean_stats_df = clean_df.selectExpr(
        "count(*) AS clean",
        "count(DISTINCT region) AS distinct_regions",
        "count_if(length(postal_code) <> 5 AND postal_code <> 'UNKNOWN') AS bad_postal_length",
        "count_if(ship_date_invalid) AS ship_date_invalid",
        "count_if(is_loss_making) AS is_loss_making",
    )
    actions = [
        staged_df.count,
        clean_stats_df.first,
        rejected_df.groupBy("reject_reason").count().collect,
        returns_df.count,
    ]
    staged_count, clean_stats, reason_counts, returned_count = run_concurrently(
        spark, actions
    )

    rejected_count = sum(count for _, count in reason_counts)
    require_row_counts_match(staged_count, clean_stats.clean, rejected_count)
    metrics = {
        "staged": staged_count,
        "rejected": rejected_count,
        "difference": staged_count - clean_stats.clean - rejected_count,
        **clean_stats.asDict(),
        "returned_order_ids": returned_count,
    }
    rows = [(metric, count, None) for metric, count in metrics.items()]
    rows += [
        (reason, count, 100 * count / staged_count) for reason, count in reason_counts
    ]
    return create_local_dataframe(
        spark, rows, "metric string, value bigint, pct_of_staged double"
    )


def reconciliation_gate(
    spark: SparkSession, staging: str, star: str | None = None
) -> DataFrame:
    """Reconcile staging, clean lines and facts with zero tolerance, raising `CheckFailed` if any check fails.

    Validates the star schema published at `star`, or builds one if omitted. In both cases, the results are saved
    in its gate record.
    """
    if star is None:
        return build_star(spark, staging, with_targets=False).read(CHECKS)
    warehouse = Warehouse(spark, star)
    checks_df = reconcile(warehouse, read_staged(spark, staging, ORDERS))
    warehouse.publish()
    return checks_df


def return_fanout_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the return rate computed at line grain with the correct rate computed at order grain."""
    lines_df = open_model(spark, source).lines("is_returned")
    counts_df = (
        lines_df.groupBy("order_id", "is_returned")
        .count()
        .selectExpr(
            "count_if(is_returned) AS returned_orders",
            "count(*) AS total_orders",
            "coalesce(sum(count) FILTER (WHERE is_returned), 0) AS lines_of_returned_orders",
            "sum(count) AS lines",
        )
    )
    return counts_df.select(
        "returned_orders",
        "total_orders",
        pct("returned_orders", "total_orders").alias("return_rate_pct_correct"),
        "lines_of_returned_orders",
        pct("lines_of_returned_orders", "lines").alias(
            "return_rate_pct_if_measured_on_lines"
        ),
        ratio("lines_of_returned_orders", "returned_orders").alias("inflation_factor"),
    )
