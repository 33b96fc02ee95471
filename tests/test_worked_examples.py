"""Test against values hand-calculated from the definitions on a few synthetic rows, without the library's SQL."""

from datetime import date

import pytest

from tests.samples import order, write_staging
from tillmark.analysis import customers
from tillmark.plans.board import board_decisions
from tillmark.sources.warehouse import Warehouse


def make_customer_order_line(
    customer_id: str, order_date: str, **overrides: object
) -> dict:
    """Build an order line. Lines with the same customer and date share an order ID."""
    base_fields = {
        "order_id": f"{customer_id} {order_date}",
        "customer_id": customer_id,
        "order_date": order_date,
    }
    return order(
        **base_fields
        | {
            name: None if value is None else str(value)
            for name, value in overrides.items()
        }
    )


def test_cohort_retention_counts_each_customer_once_per_month(spark, tmp_path):
    order_days = {
        "A": ["10-01", "10-31", "12-05", "12-06"],
        "B": ["10-15", "11-01"],
        "C": ["10-20"],
        "D": ["11-30"],
    }
    staging = write_staging(
        tmp_path,
        [
            make_customer_order_line(customer_id, f"2021-{day}")
            for customer_id, days in order_days.items()
            for day in days
        ],
    )
    assert sorted(customers.cohort_retention(spark, staging, horizon=2).collect()) == [
        ("2021-10", 0, 3, 3, 100, True),
        ("2021-10", 1, 3, 1, 100 / 3, True),
        ("2021-10", 2, 3, 1, 100 / 3, True),
        ("2021-11", 0, 1, 1, 100, True),
        ("2021-11", 1, 1, 0, 0, True),
        ("2021-11", 2, 1, 0, 0, False),
    ]


def test_top_customers_can_have_negative_profit_share(spark, tmp_path):
    sales_and_profit = {
        "B": (500, 90),
        "A": (500, -50),
        "C": (100, 30),
        "D": (100, 20),
        "E": (None, 10),
    }
    rows = [
        make_customer_order_line(customer_id, "2021-01-01", sales=sales, profit=profit)
        for customer_id, (sales, profit) in sales_and_profit.items()
    ]
    profit_shares = sorted(
        customers.profit_concentration(
            spark, write_staging(tmp_path, rows), [10, 20, 50]
        ).collect()
    )
    assert profit_shares == [
        (10, 0, None, None, None, 0),
        (20, 1, -50, -50, -10, 1),
        (50, 2, 40, 40, 4, 1),
    ]


def test_board_decisions_publishes_three_costed_decisions_and_supporting_tables(
    spark, tmp_path
):
    # The Tables sub-category breaks even only at full price. Full-price margin falls from 30% to 10% in the West and is 20% in the South.
    rows = [make_customer_order_line("Quiet", "2018-01-01", profit=30)] * 200
    rows += [
        make_customer_order_line("A", "2021-01-01", profit=10),
        make_customer_order_line("A", "2021-01-01", sales=50, profit=-30, discount=0.5),
    ]
    rows += [
        make_customer_order_line(customer_id, f"{year}-01-02", region="South")
        for customer_id in "BCD"
        for year in (2018, 2021)
    ]
    decisions_df = board_decisions(
        spark, write_staging(tmp_path, rows), str(tmp_path / "pack")
    )
    assert sorted(decisions_df.drop("assumption").collect()) == [
        ("cap_discounts", "per sub-category cap", 0.75 * 50 + 0.25 * 20, 20, 50, 150),
        ("repair_full_price_margin", "West", 10, None, None, 100),
        ("win_back", "AT RISK - high value", 600, None, None, 20_000),
    ]
    warehouse = Warehouse(spark, str(tmp_path / "pack"))
    assert warehouse.tables.keys() == {
        "board_decisions",
        "subcategory_breakeven",
        "full_price_margins",
        "at_risk_customers",
    }
    at_risk_df = warehouse.read("at_risk_customers").select(
        "customer_name_masked", "last_order"
    )
    assert at_risk_df.collect() == [("T. K. (Quiet)", date(2018, 1, 1))]
