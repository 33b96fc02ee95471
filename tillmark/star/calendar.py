"""The date dimension. Every attribute is derived from `date_key`, so it can be added to fact tables without a join."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, concat, date_format, expr, lit, substring

from tillmark.functions.arithmetic import ColumnOrName, to_column
from tillmark.policy import ReportingWindow

DATE_ATTRIBUTES = {
    "year": "year(date_key)",
    "quarter_no": "quarter(date_key)",
    "quarter_name": "concat('Q', quarter(date_key))",
    "year_quarter": "concat(year(date_key), '-Q', quarter(date_key))",
    "month_no": "month(date_key)",
    "month_name": "monthname(date_key)",
    "year_month": "concat(year(date_key), '-', lpad(month(date_key), 2, '0'))",
    "month_index": "(year(date_key) - {window.first_year}) * 12 + month(date_key) - 1",
    "day_of_month": "day(date_key)",
    "day_of_week_no": "weekday(date_key) + 1",
    "day_of_week": "dayname(date_key)",
    "is_weekend": "weekday(date_key) >= 5",
    "month_start": "trunc(date_key, 'month')",
    "month_end": "last_day(date_key)",
    "quarter_start": "trunc(date_key, 'quarter')",
    "year_start": "trunc(date_key, 'year')",
    "is_latest_year": "year(date_key) = {window.last_year}",
}


def with_date_attributes(
    df: DataFrame, window: ReportingWindow, *names: str
) -> DataFrame:
    """Add the named date attributes as columns, ignoring names that are not in `DATE_ATTRIBUTES`."""
    attribute_names = [name for name in dict.fromkeys(names) if name in DATE_ATTRIBUTES]
    attribute_exprs = [
        f"{DATE_ATTRIBUTES[name].format(window=window)} AS {name}"
        for name in attribute_names
    ]
    return df.selectExpr("*", *attribute_exprs) if attribute_exprs else df


def build_date_dimension(spark: SparkSession, window: ReportingWindow) -> DataFrame:
    """Build the date dimension with one row per day in the reporting window, including days with no sales."""
    offsets_df = spark.range(window.days, numPartitions=1)
    dates_df = offsets_df.selectExpr(
        f"date_add(DATE '{window.first_day}', int(id)) AS date_key"
    )
    return with_date_attributes(dates_df, window, *DATE_ATTRIBUTES)


def in_window(date_column: ColumnOrName, window: ReportingWindow) -> Column:
    return to_column(date_column).between(window.first_day, window.last_day)


def in_date_range(start_date: date, end_date: date) -> Column:
    """Return an inclusive `date_key` range predicate. Unlike a date attribute filter, it is pushed down to the scan."""
    return expr(f"date_key >= DATE '{start_date}' AND date_key <= DATE '{end_date}'")


def in_years(*years: int) -> Column:
    return reduce(
        or_, (in_date_range(date(year, 1, 1), date(year, 12, 31)) for year in years)
    )


def month_label(
    window: ReportingWindow, month_index: ColumnOrName = "month_index"
) -> Column:
    """Convert a `month_index` to its `year_month` label."""
    return substring(
        add_months(lit(window.first_day), month_index).cast("string"), 1, 7
    )


def data_through(calendar_end: Column) -> Column:
    """Return the report's data freshness label, which shows the calendar's last day rather than the refresh date."""
    return concat(lit("Data through "), date_format(calendar_end, "d MMM yyyy"))
