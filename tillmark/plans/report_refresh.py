"""Refresh all report datasets from one release of the star schema and publish them atomically."""

from collections import defaultdict
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark.analysis.discounts import breakeven_caps
from tillmark.operators.concurrency import run_concurrently
from tillmark.operators.frames import create_local_dataframe
from tillmark.operators.lineage import pin
from tillmark.plans.rebuild import gated_star
from tillmark.policy import FLAT_CAP, SURVIVAL_RATE
from tillmark.reporting.evaluation import Filters, evaluate
from tillmark.reporting.pages import (
    PAGES,
    BreakevenChart,
    Dataset,
    Slicer,
    Visual,
    WhatIfParameter,
)
from tillmark.sources.warehouse import Warehouse
from tillmark.star.model import StarSales
from tillmark.star.tables import STAR_TABLES


def _group_measures_by_attributes() -> dict[tuple[str, ...], list[str]]:
    """Collect measures by group-by attributes, so that visuals with the same grouping share one evaluation."""
    measures_by_grouping = defaultdict(list)
    for datasets in PAGES.values():
        for dataset in datasets.values():
            if isinstance(dataset, Visual):
                measures_by_grouping[dataset.by] += dataset.measures
    return measures_by_grouping


def refresh_report_datasets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    filters: Filters | None = None,
    discount_cap: Decimal = FLAT_CAP,
    survival_rate: Decimal = SURVIVAL_RATE,
) -> DataFrame:
    """Write and list one dataset per visual and slicer, building the star schema first if `source` is staging.

    `filters` and the what-if parameters are the slicer settings used to evaluate the visuals.
    """
    report = Warehouse(spark, output)
    star = gated_star(spark, source, f"{report.root}/star")
    model = StarSales(star)

    def evaluate_grouping(
        by: tuple[str, ...], measures: list[str]
    ) -> tuple[tuple[str, ...], DataFrame]:
        return by, pin(
            evaluate(model, measures, by, filters, discount_cap, survival_rate)
        )

    aggregates = dict(
        run_concurrently(
            spark,
            [
                partial(evaluate_grouping, *item)
                for item in _group_measures_by_attributes().items()
            ],
        )
    )

    def build_dataset(dataset: Dataset) -> DataFrame:
        match dataset:
            case Visual(measures, by):
                return aggregates[by].select(*by, *measures)
            case Slicer(table, attribute):
                return star.read(table).select(attribute).distinct()
            case WhatIfParameter(parameter, values):
                return create_local_dataframe(
                    spark, [(value,) for value in values], f"{parameter} decimal(4,2)"
                )
            case BreakevenChart():
                return breakeven_caps(spark, model).select(
                    "sub_category", "breakeven_cap"
                )

    def write_dataset(
        page: str, name: str, dataset: Dataset
    ) -> tuple[str, str, str, int]:
        written_df = report.write(
            f"{page}_{name}", build_dataset(dataset), f"Dataset of the {page} page."
        )
        return page, f"{page}_{name}", ", ".join(written_df.columns), written_df.count()

    report.tables, report.notes = {}, {"star": star.version(*STAR_TABLES)}
    summary_rows = run_concurrently(
        spark,
        [
            partial(write_dataset, page, *item)
            for page in PAGES
            for item in PAGES[page].items()
        ],
    )
    report.publish()
    return create_local_dataframe(
        spark,
        summary_rows,
        "page string, dataset string, fields string, row_count bigint",
    )
