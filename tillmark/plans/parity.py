"""Parity checks that compare the measure layer with control values computed directly from order lines."""

import logging
import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr

from tillmark.functions.arithmetic import (
    growth_pct,
    margin_pct,
    null_to_zero,
    pct,
    ratio,
    sum_if,
)
from tillmark.functions.measures import build_measures, line_total_aggs
from tillmark.operators.blocks import sized_tasks
from tillmark.operators.concurrency import run_concurrently
from tillmark.operators.frames import conform_to_schema, create_local_dataframe
from tillmark.operators.joins import with_scalar_aggregates
from tillmark.policy import DEEP_DISCOUNT, FLAT_CAP
from tillmark.reporting.evaluation import Filters, evaluate
from tillmark.sources.warehouse import Warehouse
from tillmark.star.calendar import in_years
from tillmark.star.model import SalesModel, Source, open_model

LOG = logging.getLogger(__name__)

MEASURE_CONTROLS = "measure_controls"
MEASURE_PARITY = "measure_parity"

_GATE_VALUES_SCHEMA = """revenue decimal(28,4), profit decimal(28,4), units bigint, lines bigint, orders bigint,
    customers bigint, discount_value decimal(28,4), gross_list_value decimal(28,4), margin_pct double, aov double,
    weighted_discount_pct double, revenue_{year} decimal(28,4), profit_{year} decimal(28,4),
    revenue_west decimal(28,4), revenue_technology_{year} decimal(28,4), margin_pct_tables_{year} double,
    profit_deep_{year} decimal(28,4), revenue_target_{year} decimal(26,2), returned_orders bigint,
    return_rate_pct double, returned_revenue decimal(28,4), net_revenue decimal(28,4), net_profit decimal(28,4),
    repeat_customers bigint, repeat_rate_pct double, wrong_aov double, wrong_return_rate_pct double,
    wrong_repeat_rate_pct double, region_gap decimal(28,4), category_gap decimal(28,4), net_gap decimal(28,4)"""

# Measures whose unfiltered values are compared with a control of the same name.
_SAME_NAME_MEASURES = (
    "revenue profit units lines orders customers discount_value gross_list_value margin_pct aov weighted_discount_pct "
    "returned_orders return_rate_pct returned_revenue net_revenue net_profit repeat_customers repeat_rate_pct"
)
# Measures evaluated for the latest year, keyed by control name without the year suffix.
_LATEST_YEAR_MEASURES = {
    "revenue": "revenue",
    "profit": "profit",
    "profit_deep": "profit_at_50_plus",
    "revenue_target": "revenue_target",
    "profit_yoy_pct": "profit_yoy_pct",
    "recovery_upper": "recovery_upper",
    "recovery_lower": "recovery_lower",
    "breakeven_survival_rate_pct": "breakeven_survival_rate_pct",
}
_RATIO_TOLERANCE = 1e-6


def _control_values(model: SalesModel) -> DataFrame:
    """Aggregate order lines directly, independently of the measure layer's filter, year and discount cap logic."""
    year = model.window.last_year
    lines_df = model.lines("year", "region", "category", "sub_category", "is_returned")
    latest_year_filter = f"year = {year}"
    tables_filter = f"{latest_year_filter} AND sub_category = 'Tables'"
    repricing_gain = expr(f"gross_list_value * (1 - {FLAT_CAP}) - sales")
    totals_df = lines_df.agg(
        *line_total_aggs(),
        sum_if(latest_year_filter, "sales").alias(f"revenue_{year}"),
        sum_if(latest_year_filter, "profit").alias(f"profit_{year}"),
        growth_pct(
            sum_if(latest_year_filter, "profit"), sum_if(f"year = {year - 1}", "profit")
        ).alias(f"profit_yoy_pct_{year}"),
        sum_if("region = 'West'", "sales").alias("revenue_west"),
        sum_if(f"{latest_year_filter} AND category = 'Technology'", "sales").alias(
            f"revenue_technology_{year}"
        ),
        margin_pct(
            sum_if(tables_filter, "profit"), sum_if(tables_filter, "sales")
        ).alias(f"margin_pct_tables_{year}"),
        sum_if(f"{latest_year_filter} AND discount >= {DEEP_DISCOUNT}", "profit").alias(
            f"profit_deep_{year}"
        ),
        null_to_zero(
            sum_if(f"{latest_year_filter} AND discount > {FLAT_CAP}", repricing_gain)
        ).alias(f"recovery_upper_{year}"),
        null_to_zero(sum_if("is_returned", "sales")).alias("returned_revenue"),
        null_to_zero(sum_if("is_returned", "profit")).alias("returned_profit"),
        null_to_zero(sum_if("NOT is_returned", "sales")).alias("kept_revenue"),
        ratio(F.sum("sales"), count("sales")).alias("wrong_aov"),
        pct(count_if("is_returned"), count("*")).alias("wrong_return_rate_pct"),
    )
    lines_by_order = model.lines("is_returned").groupBy("order_id", "is_returned")
    is_capped = bool_or(in_years(year) & (col("discount") > FLAT_CAP)).alias(
        "is_capped"
    )
    customers_df = (
        model.lines()
        .groupBy("customer_key")
        .agg(expr("count(DISTINCT order_id) AS orders"), *line_total_aggs())
    )
    scalar_aggregates = [
        lines_by_order.agg(
            is_capped, sum_if(in_years(year), "profit").alias("latest_profit")
        ).selectExpr(
            "count(*) AS orders",
            "count_if(is_returned) AS returned_orders",
            f"coalesce(-sum(latest_profit) FILTER (WHERE is_capped), 0) AS recovery_lower_{year}",
        ),
        customers_df.selectExpr(
            "count(*) AS customers",
            "count_if(orders > 1) AS repeat_customers",
            "count_if(lines > 1) AS multi_line",
        ),
        model.totals("region").selectExpr("sum(revenue) AS all_regions"),
        model.totals("category").selectExpr("sum(revenue) AS all_categories"),
        model.targets()
        .filter(latest_year_filter)
        .selectExpr(f"sum(revenue_target) AS revenue_target_{year}"),
    ]
    upper_bound = col(f"recovery_upper_{year}")
    lower_bound = col(f"recovery_lower_{year}")
    return with_scalar_aggregates(totals_df, *scalar_aggregates).withColumns(
        {
            **build_measures(
                "margin_pct",
                "aov",
                "weighted_discount_pct",
                "return_rate_pct",
                "repeat_rate_pct",
            ),
            **build_measures("net_revenue", "net_profit"),
            f"breakeven_survival_rate_pct_{year}": pct(
                -lower_bound, upper_bound - lower_bound
            ),
            "wrong_repeat_rate_pct": pct("multi_line", "customers"),
            "region_gap": expr("revenue - all_regions"),
            "category_gap": expr("revenue - all_categories"),
            "net_gap": expr("revenue - kept_revenue - returned_revenue"),
        }
    )


def _compute_measure_values(model: SalesModel) -> dict[str, object]:
    """Evaluate the measure layer for each check and return the values keyed by control name."""

    def evaluate_filtered(
        filters: Filters, measures_by_control: Mapping[str, str]
    ) -> dict[str, object]:
        row = evaluate(
            model, list(measures_by_control.values()), filters=filters
        ).first()
        return {
            control: row[measure] for control, measure in measures_by_control.items()
        }

    def sum_revenue_over(attribute: str) -> dict[str, object]:
        return {
            f"{attribute}_gap": evaluate(model, ["revenue"], [attribute])
            .agg(F.sum("revenue"))
            .first()[0]
        }

    year = model.window.last_year
    queries = [
        partial(
            evaluate_filtered, {}, {name: name for name in _SAME_NAME_MEASURES.split()}
        ),
        partial(
            evaluate_filtered,
            {"year": year},
            {
                f"{name}_{year}": measure
                for name, measure in _LATEST_YEAR_MEASURES.items()
            },
        ),
        partial(evaluate_filtered, {"region": "West"}, {"revenue_west": "revenue"}),
        partial(
            evaluate_filtered,
            {"year": year, "category": "Technology"},
            {f"revenue_technology_{year}": "revenue"},
        ),
        partial(
            evaluate_filtered,
            {"year": year, "sub_category": "Tables"},
            {f"margin_pct_tables_{year}": "margin_pct"},
        ),
        partial(sum_revenue_over, "region"),
        partial(sum_revenue_over, "category"),
    ]
    values = {
        name: value
        for result in run_concurrently(model.spark, queries)
        for name, value in result.items()
    }
    values["net_gap"] = (values["net_revenue"] or 0) + values["returned_revenue"]
    for gap_name in ("region_gap", "category_gap", "net_gap"):
        values[gap_name] = (
            None
            if values["revenue"] is None
            else values["revenue"] - (values[gap_name] or 0)
        )
    return values


def _values_match(expected: object, actual: object) -> bool:
    if isinstance(expected, float) and actual is not None:
        return math.isclose(expected, actual, rel_tol=1e-14, abs_tol=_RATIO_TOLERANCE)
    return expected == actual


def _compare_to_controls(model: SalesModel, controls: Row) -> DataFrame:
    check_results = []
    for name, actual in _compute_measure_values(model).items():
        passed = _values_match(controls[name], actual)
        if not passed:
            LOG.error(
                "the measure layer gives %s for %s, whose control value is %s",
                actual,
                name,
                controls[name],
            )
        float_values = (
            None if value is None else float(value)
            for value in (controls[name], actual)
        )
        check_results.append((name, *float_values, "PASS" if passed else "FAIL"))
    schema = (
        "check_name string, control_value double, measure_value double, verdict string"
    )
    return create_local_dataframe(model.spark, check_results, schema)


def _run_parity_checks(model: SalesModel, output: str | None) -> Warehouse:
    model = model.for_reuse("region", "category", "sub_category", "is_returned")
    warehouse = Warehouse(model.spark, output)
    with sized_tasks(model.spark, model.size):
        controls_df = warehouse.write(
            MEASURE_CONTROLS,
            _control_values(model),
            "Control values for the measure layer.",
        )
    warehouse.report(
        MEASURE_PARITY,
        _compare_to_controls(model, controls_df.first()),
        "Measures against controls.",
    )
    warehouse.publish()
    return warehouse


def measure_gate_values(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute and return the control values, and validate the measure layer against them.

    The `wrong_` columns are deliberately computed at the wrong grain, so a report that matches one has a grain bug.
    The `_gap` columns check that subtotals add up to the total. The comparison is published as `measure_parity`.
    """
    model = open_model(spark, source)
    controls_df = _run_parity_checks(model, output).read(MEASURE_CONTROLS)
    return conform_to_schema(
        controls_df, _GATE_VALUES_SCHEMA.format(year=model.window.last_year)
    )


def measure_parity_gate(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Record a pass/fail result for each of the 32 measure layer checks, and log any failures.

    Sums and counts must match exactly. A correct measure layer can fail only the target check. This happens when
    a target is set for a region with no sales, which would not appear in any report.
    """
    return _run_parity_checks(open_model(spark, source), output).read(MEASURE_PARITY)
