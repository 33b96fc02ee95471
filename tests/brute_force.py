"""Plain-Python reference implementation of the named measures for a single report cell, computed row by row."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from decimal import Decimal

FilterContext = Mapping[str, set]
"""Maps each attribute to its allowed values."""

_TIME_INTELLIGENCE_MEASURES = (
    "revenue_ly",
    "profit_ly",
    "revenue_ytd",
    "revenue_rolling_12m",
    "daily_revenue_avg_3m",
)


def total(lines: Iterable[dict], amount: str = "sales"):
    values = [line[amount] for line in lines if line[amount] is not None]
    return sum(values) if values else None


def over(numerator, denominator, scale: int = 1) -> float | None:
    return (
        None
        if numerator is None or not denominator
        else float(scale * Decimal(numerator) / Decimal(denominator))
    )


def subtract_or_none(value, other):
    return None if value is None or other is None else value - other


def sum_revenue_by(lines: Iterable[dict], attribute: str) -> list[Decimal]:
    groups = defaultdict(list)
    for line in lines:
        groups[line[attribute]].append(line)
    return [revenue for revenue in map(total, groups.values()) if revenue is not None]


def mean(values: list) -> float | None:
    return over(sum(values), len(values))


def is_in_trailing_months(day: date, end_date: date, months: int) -> bool:
    months_ago = (end_date.year - day.year) * 12 + end_date.month - day.month
    ends_mid_month = (end_date + timedelta(days=1)).day > 1
    return day <= end_date and (
        months_ago < months
        or months_ago == months
        and ends_mid_month
        and day.day > end_date.day
    )


def apply_filter_context(
    rows: Iterable[dict], context: FilterContext, ignored_attributes: Iterable[str] = ()
) -> list[dict]:
    for attribute in context.keys() - set(ignored_attributes):
        rows = [row for row in rows if row[attribute] in context[attribute]]
    return list(rows)
