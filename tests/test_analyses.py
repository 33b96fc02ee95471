"""Test analyses against reference SQL, on staging tables and a persisted star schema, and against hand-computed values."""

from concurrent.futures import Future
from decimal import Decimal

import pytest

from tests.comparison import (
    assert_same_rows,
    expected,
    get_query_plan,
    records,
    run_concurrently,
)
from tests.samples import order, write_staging
from tillmark.analysis import discounts
from tillmark.cli import discover_batch_jobs
from tillmark.crosscheck import statements
from tillmark.plans.gates import return_fanout_check

ANALYSES = {
    name: job
    for name, job in discover_batch_jobs().items()
    if name in statements()
    and job.__module__.startswith(("tillmark.analysis", "tillmark.reporting"))
} | {"return_fanout_check": return_fanout_check}


def run(spark, name: str, source: str, staging: str):
    extra_kwargs = {"staging": staging} if name == "user_scoped_kpis" else {}
    return ANALYSES[name](spark, source, **extra_kwargs)


def run_all_analyses(spark, source: str, staging: str) -> dict[str, Future]:
    """Run all analyses concurrently, returning a future with the rows and query plan of each."""

    def collect_rows_and_plan(name: str) -> tuple[list[dict], str]:
        result_df = run(spark, name, source, staging)
        return records(result_df), get_query_plan(result_df)

    return run_concurrently(collect_rows_and_plan, ANALYSES)


@pytest.fixture(scope="module")
def from_staging(spark, awkward):
    return run_all_analyses(spark, awkward, awkward)


@pytest.mark.parametrize("name", ["deep_discount_cost", "revenue_concentration"])
def test_returns_fixed_rows_for_empty_input(spark, tmp_path, name):
    staging = write_staging(tmp_path)
    assert_same_rows(run(spark, name, staging, staging), expected(staging, name))


def test_margin_cliff_finds_bands_where_margin_turns_negative(spark, tmp_path):
    profit_by_discount = {
        "0": "30",
        "0.124": "0",
        "0.125": "-10",
        "0.3": "5",
        "0.5": "-40",
    }
    rows = [
        order(discount=discount, profit=profit)
        for discount, profit in profit_by_discount.items()
    ] * 2
    staging = write_staging(tmp_path, [*rows, order(discount="0.05", profit="-99")])
    cliffs = sorted(discounts.margin_cliff(spark, staging, min_lines=2).collect())
    assert cliffs == [
        ("Tables", Decimal("0.10"), Decimal("0.15"), 0, -10, 2),
        ("Tables", Decimal("0.30"), Decimal("0.50"), 5, -40, 2),
    ]
    assert discounts.breakeven_caps(
        spark, staging, min_lines=2
    ).first().breakeven_cap == Decimal("0.30")
