"""Evaluate any of the named measures for any grouping, filters and what-if parameters."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillmark.functions.measures import build_measure
from tillmark.operators.concurrency import run_concurrently
from tillmark.operators.joins import lookup, pinned_lookup, with_scalar_aggregates
from tillmark.operators.lineage import pin
from tillmark.policy import FLAT_CAP, SURVIVAL_RATE
from tillmark.reporting.aggregates import (
    COMPARISONS,
    ZERO_DEFAULT_AGGREGATES,
    CUSTOMER_COUNTS,
    RETURN_TOTALS,
    cell_amounts,
    cell_customers,
    with_minimal_summary,
)
from tillmark.reporting.catalogue import (
    FORMULAS,
    MEASURES,
    aggregates_behind,
    measure_name,
)
from tillmark.reporting.selection import ATTRIBUTES, Selection
from tillmark.star.model import SalesModel, Source, open_model

Filters = Mapping[str, object]
"""Maps each attribute to a value (None selects nulls), a collection of values, or a predicate function on its column."""


def _build_filter_condition(attribute: str, filter_value: object) -> Column:
    column = col(attribute)
    if callable(filter_value):
        return filter_value(column)
    values = (
        list(filter_value)
        if isinstance(filter_value, list | tuple | set | frozenset | range)
        else [filter_value]
    )
    is_in_values = column.isin([value for value in values if value is not None])
    return is_in_values | column.isNull() if None in values else is_in_values


def _full_outer_join_all(
    dfs: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Full outer join DataFrames that each have one row per key, using a union and aggregation to shuffle only once."""
    if len(dfs) == 1:
        return dfs[0]
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    value_aggs = [
        F.max(name).alias(name) for name in unioned_df.columns if name not in join_keys
    ]
    return unioned_df.groupBy(*join_keys).agg(*value_aggs)


def evaluate(
    model: SalesModel,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters | None = None,
    discount_cap: Decimal = FLAT_CAP,
    survival_rate: Decimal = SURVIVAL_RATE,
) -> DataFrame:
    """Evaluate the measures, given by name or by title, for each group of the selection.

    A group is included if it has order lines, or if a requested measure has prior-year sales, trailing-window sales
    or a target for it. A churned customer therefore still shows last year's revenue, and groups sum to their totals.
    Without a grouping the result is one row. Only the aggregates that the measures need are computed. Measures
    that compare with other dates, products or regions ignore the filters on those attributes and apply the rest.
    """
    filters = filters or {}
    unknown_attributes = [name for name in (*by, *filters) if name not in ATTRIBUTES]
    if unknown_attributes:
        raise ValueError(f"unknown attributes: {', '.join(unknown_attributes)}")
    measure_names = list(dict.fromkeys(map(measure_name, measures)))
    required_aggs = set().union(*map(aggregates_behind, measure_names))
    comparisons = [
        comparison
        for comparison in COMPARISONS
        if required_aggs.intersection(comparison.columns)
    ]
    cell_aggregators = (
        [cell_amounts, cell_customers]
        if required_aggs & CUSTOMER_COUNTS
        else [cell_amounts]
    )
    flag_columns = ["is_returned"] if required_aggs & RETURN_TOTALS else []
    selection = Selection(
        (
            model.for_reuse(*by, *filters, "region", *flag_columns)
            if len(cell_aggregators) + len(comparisons) > 1
            else model
        ),
        tuple(dict.fromkeys(by)),
        {name: _build_filter_condition(name, value) for name, value in filters.items()},
        Decimal(str(discount_cap)),
        Decimal(str(survival_rate)),
    )
    selection = with_minimal_summary(selection.with_day_span(), comparisons)

    def prune_columns(df: DataFrame) -> DataFrame:
        return df.select(
            *(
                name
                for name in df.columns
                if name in selection.by or name in required_aggs
            )
        )

    cell_dfs = [
        prune_columns(compute(selection, required_aggs)) for compute in cell_aggregators
    ]
    lookup_builders = []
    scalar_dfs = []
    for comparison in comparisons:
        comparison_df = prune_columns(comparison.compute(selection))
        join_keys = [name for name in selection.by if name in comparison_df.columns]
        if comparison.adds_cells and len(join_keys) == len(selection.by):
            cell_dfs.append(
                comparison_df.dropna(
                    how="all", subset=comparison_df.drop(*join_keys).columns
                )
            )
        elif join_keys:
            lookup_builders.append(partial(pinned_lookup, comparison_df, join_keys))
        else:
            scalar_dfs.append(comparison_df)

    cells_df = _full_outer_join_all(cell_dfs, selection.by)
    if lookup_builders:
        # Materialize the cells: a shuffle-join lookup first counts its input's keys, which would recompute them.
        cells_df = lookup(
            *run_concurrently(model.spark, [partial(pin, cells_df), *lookup_builders])
        )
    parameters = {
        "discount_cap": lit(selection.discount_cap),
        "survival_rate": lit(selection.survival_rate),
        "calendar_end": lit(model.window.last_day),
    }
    cells_df = (
        with_scalar_aggregates(cells_df, *scalar_dfs)
        .fillna(0, list(required_aggs & ZERO_DEFAULT_AGGREGATES))
        .withColumns(parameters)
    )
    return cells_df.select(
        *selection.by,
        *(build_measure(name, FORMULAS).alias(name) for name in measure_names),
    )


def evaluate_measures(
    spark: SparkSession,
    source: Source,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("year", "region", "category"),
    filters: Filters | None = None,
    discount_cap: Decimal = FLAT_CAP,
    survival_rate: Decimal = SURVIVAL_RATE,
) -> DataFrame:
    """Evaluate measures over a source; by default, all of them by year, region and category."""
    return evaluate(
        open_model(spark, source), measures, by, filters, discount_cap, survival_rate
    )
