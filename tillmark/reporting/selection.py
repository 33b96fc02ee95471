"""The filter context of a report query: grouping attributes, filters and what-if parameters."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillmark.functions.bands import floor_band
from tillmark.functions.measures import sum_aggs
from tillmark.operators.lineage import pin
from tillmark.star.calendar import (
    DATE_ATTRIBUTES,
    build_date_dimension,
    in_date_range,
    with_date_attributes,
)
from tillmark.star.dimensions import DIMENSIONS
from tillmark.star.model import SalesModel

DATE_COLUMNS = ("date_key", *DATE_ATTRIBUTES)
LINE_ATTRIBUTES = (
    "order_id",
    "ship_mode",
    "discount",
    "discount_band",
    "is_loss_making",
    "is_returned",
)
ATTRIBUTES = (
    *DATE_COLUMNS,
    *(name for dimension in DIMENSIONS for name in dimension.attributes),
    *LINE_ATTRIBUTES,
)


@dataclass(frozen=True, eq=False)
class Selection:
    """A filter context. Filters are keyed by attribute, so a measure can remove those of a single dimension."""

    model: SalesModel
    by: tuple[str, ...]
    filters: Mapping[str, Column]
    discount_cap: Decimal
    survival_rate: Decimal
    day_span: tuple = ()
    summary: DataFrame | None = None

    def only(self, attributes: Collection[str]) -> "Selection":
        """Return a copy with the grouping and filters restricted to the given attributes."""
        by = tuple(name for name in self.by if name in attributes)
        return replace(
            self,
            by=by,
            filters={
                name: predicate
                for name, predicate in self.filters.items()
                if name in attributes
            },
        )

    def without(self, attributes: Collection[str]) -> "Selection":
        return self.only([name for name in ATTRIBUTES if name not in attributes])

    def keys(self, *extra_attributes: str) -> list[str]:
        return list(dict.fromkeys([*self.by, *extra_attributes]))

    def passes(self) -> Column:
        condition = lit(True)
        for predicate in self.filters.values():
            condition &= predicate
        return condition

    def days(self) -> DataFrame:
        """Return the date dimension rows that match the date filters."""
        return build_date_dimension(self.model.spark, self.model.window).filter(
            self.only(DATE_COLUMNS).passes()
        )

    def with_day_span(self) -> "Selection":
        """Resolve the first and last selected dates, so any date filter can be pushed down to the scan as a range."""
        if not self.only(DATE_COLUMNS).filters:
            return self
        return replace(
            self,
            day_span=tuple(
                self.days().agg(F.min("date_key"), F.max("date_key")).first()
            ),
        )

    def near_selected_days(self, lookback_days: int = 0) -> Column:
        """Return a `date_key` range predicate from `lookback_days` before the first selected date through the last."""
        if not self.day_span:
            return lit(True)
        start_date, end_date = self.day_span
        return (
            in_date_range(start_date - timedelta(lookback_days), end_date)
            if start_date
            else lit(False)
        )

    def dated(self, df: DataFrame, *extra_attributes: str) -> DataFrame:
        """Add the required date attributes to a DataFrame that has a `date_key` column."""
        return with_date_attributes(
            df, self.model.window, *self.keys(*self.filters, *extra_attributes)
        )

    def lines(self, *extra_attributes: str) -> DataFrame:
        """Return the order lines that match the filters, with the grouping attributes and `extra_attributes`."""
        lines_df = self.model.lines(
            *self.keys(*self.filters, *extra_attributes)
        ).withColumn("discount_band", floor_band())
        return lines_df.filter(
            self.passes() & self.near_selected_days()
            if self.only(DATE_COLUMNS).filters
            else self.passes()
        )

    def summarised(
        self, deferred_attributes: Collection[str], date_predicate: Column
    ) -> "Selection":
        """Pre-aggregate the order lines matching `date_predicate` into a daily summary, scanning them once.

        Filters on dates and `deferred_attributes` are applied later by `totals`, so they can vary without a rescan.
        """
        keys = [
            name
            for name in self.keys(*self.only(deferred_attributes).filters)
            if name not in DATE_COLUMNS
        ]
        grouped_by_day = (
            self.without([*DATE_COLUMNS, *deferred_attributes])
            .lines(*keys)
            .filter(date_predicate)
            .groupBy(*keys, "date_key")
        )
        return replace(
            self,
            summary=pin(
                grouped_by_day.agg(F.sum("sales").alias("revenue"), *sum_aggs("profit"))
            ),
        )

    def totals(self, *extra_attributes: str) -> DataFrame:
        """Sum revenue and profit from the summary by the grouping attributes and any extra date attributes."""
        deferred_selection = self.only([*DATE_COLUMNS, *self.summary.columns])
        filtered_df = self.dated(self.summary, *extra_attributes).filter(
            deferred_selection.passes()
        )
        return filtered_df.groupBy(*self.keys(*extra_attributes)).agg(
            *sum_aggs("revenue", "profit")
        )
