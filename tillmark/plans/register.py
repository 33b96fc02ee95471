"""Registry of business questions. Runs them all against one validated star schema and writes one table per question."""

import inspect
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark.analysis import (
    bridges,
    cap_search,
    caps,
    categories,
    customers,
    discounts,
    products,
    regions,
    returns,
    rfm,
    sales,
    targets,
)
from tillmark.operators.concurrency import run_concurrently
from tillmark.operators.frames import create_local_dataframe
from tillmark.operators.lineage import eager_shuffle_cleanup
from tillmark.plans.rebuild import gated_star
from tillmark.plans.stages import SHEET_REPORTS
from tillmark.sources.warehouse import Warehouse
from tillmark.star.model import StarSales
from tillmark.star.tables import STAR_TABLES

Question = Callable[..., DataFrame]

# Upstream results that later questions reuse, keyed by the name of the parameter that receives them.
SHARED_ANSWERS: dict[str, Question] = {
    "breakeven": discounts.breakeven_caps,
    "scores": rfm.rfm_scores,
}

QUESTIONS: dict[str, tuple[Question, ...]] = {
    "shared": tuple(SHARED_ANSWERS.values()),
    "sales": (
        sales.sales_kpis,
        sales.headline_totals,
        sales.monthly_trend,
        sales.period_growth,
        sales.profit_bridge,
        bridges.profit_gap_drivers,
        sales.margin_mix_rate,
        sales.margin_mix_by_cut,
        sales.profit_change_contributors,
        sales.seasonality_index,
        sales.order_value_by_year,
        sales.monthly_slice,
    ),
    "products": (
        categories.category_performance,
        categories.category_margin_trend,
        categories.margin_excluding_category,
        categories.chronic_underperformers,
        products.top_products,
        products.loss_making_products,
        products.catalogue_summary,
        products.product_pareto_curve,
        products.product_quadrants,
        products.product_action_list,
        products.product_rank_measures,
        products.product_drillthrough,
        products.latest_product_description,
    ),
    "discounts": (
        discounts.discount_by_year,
        discounts.discount_by_month,
        discounts.margin_by_discount_band,
        discounts.discount_band_volume,
        discounts.deep_discount_cost,
        discounts.deep_discount_by_subcategory,
        discounts.discount_band_grid,
        discounts.margin_cliff,
        discounts.margin_cliff_sensitivity,
        discounts.full_price_erosion,
    ),
    "caps": (
        cap_search.optimise_subcategory_caps,
        caps.cap_exposure,
        caps.cap_profit_bounds,
        caps.cap_survival_grid,
        caps.cap_policy_comparison,
        caps.sales_above_breakeven,
    ),
    "customers": (
        customers.customer_activity,
        customers.segment_activity,
        customers.order_frequency_bands,
        customers.top_customers,
        customers.declining_customers,
        customers.revenue_concentration,
        customers.profit_concentration,
        bridges.customer_revenue_bridge,
        customers.cohort_retention,
        customers.cohort_quality,
        rfm.rfm_segment_summary,
        rfm.customer_lifecycle_summary,
        rfm.win_back_list,
    ),
    "regions": (
        regions.region_scorecard,
        regions.region_year_growth,
        regions.state_performance,
        regions.city_performance,
        regions.region_vs_company,
        regions.region_mix_adjusted_margin,
    ),
    "returns": (
        returns.returns_net_bridge,
        returns.revenue_waterfall,
        returns.return_rate_trend,
        returns.return_rate_yoy,
        returns.return_rate_by_cut,
        returns.top_returned_products,
        returns.returned_vs_kept,
        returns.return_rank_overlap,
    ),
    "targets": (
        targets.target_variances,
        targets.target_attainment_by_region,
        targets.missing_targets,
    ),
}


def get_job_description(job: Callable) -> str:
    """Return the first paragraph of a job's docstring as a single line."""
    return " ".join(inspect.getdoc(job).partition("\n\n")[0].split())


def _answer(answers: Warehouse, model: StarSales, question: Question) -> None:
    parameters = inspect.signature(question).parameters
    shared_inputs = {
        name: answers.read(upstream.__name__)
        for name, upstream in SHARED_ANSWERS.items()
        if name in parameters
    }
    answer_df = answers.write(
        question.__name__,
        question(model.spark, model, **shared_inputs),
        get_job_description(question),
    )
    answers.notes["row_counts"][question.__name__] = answer_df.count()


def _import_sheet_reports(
    answers: Warehouse, star: Warehouse
) -> list[tuple[str, str, str, int]]:
    """Register and list the targets sheet's data quality reports, which the star schema build already produced."""
    reports = {name: star.tables[name] for name in SHEET_REPORTS if name in star.tables}
    if not reports.items() <= answers.tables.items():
        answers.tables |= reports
        answers.publish()
    counts = run_concurrently(star.spark, [star.read(name).count for name in reports])
    return [
        ("targets", name, SHEET_REPORTS[name], count)
        for name, count in zip(reports, counts, strict=True)
    ]


def run_question_register(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run every question against one star schema, building it first if `source` is staging, and list the answer tables.

    Answers are published one topic at a time. A restart on the same star schema version skips completed answers.
    If the version has changed, all answers are recomputed so that a release never mixes results from two versions.
    """
    answers = Warehouse(spark, output)
    star = gated_star(spark, source, f"{answers.root}/star")
    version = star.version(*STAR_TABLES)
    if answers.notes.get("star") != version:
        answers.tables, answers.notes = {}, {"star": version, "row_counts": {}}
    row_counts = answers.notes["row_counts"]
    model = StarSales(star)
    for questions in QUESTIONS.values():
        if pending := [
            question for question in questions if question.__name__ not in row_counts
        ]:
            with eager_shuffle_cleanup(spark):
                run_concurrently(
                    spark,
                    [
                        partial(_answer, answers, model, question)
                        for question in pending
                    ],
                )
            answers.publish()
    summary_rows = [
        (
            topic,
            question.__name__,
            get_job_description(question),
            row_counts[question.__name__],
        )
        for topic, questions in QUESTIONS.items()
        for question in questions
    ]
    summary_rows += _import_sheet_reports(answers, star)
    return create_local_dataframe(
        spark,
        summary_rows,
        "topic string, answer_table string, purpose string, row_count bigint",
    )
