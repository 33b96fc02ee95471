"""Test the measure layer against a brute-force evaluation of each cell."""

from datetime import date
from decimal import Decimal

import pytest
from tests.samples import order, write_staging
from tillmark.analysis.customers import top_customers
from tillmark.operators import joins
from tillmark.reporting.evaluation import evaluate, evaluate_measures
from tillmark.star.model import open_model

CAP, SURVIVAL = Decimal("0.10"), Decimal("0.40")
SAMPLE_DATES = {
    date(2020, 2, 29),
    date(2021, 2, 28),
    date(2021, 5, 30),
    date(2021, 6, 30),
    date(2021, 12, 31),
}

# Each case is (group-by columns, filters, attribute across which cells are ranked).
FILTER_CASES = {
    "everything": ([], {}, None),
    "one slice": (
        [],
        {
            "year": {2020},
            "month_no": {2, 3},
            "region": {"West", None},
            "category": {"Furniture"},
        },
        None,
    ),
    "quarters": (
        ["year_quarter", "sub_category"],
        {"region": {"West"}, "year": {2020, 2021}},
        "sub_category",
    ),
    "weekdays by month": (
        ["month_name"],
        {"year": {2021}, "is_weekend": {False}, "segment": {"Business"}},
        None,
    ),
    "days": (
        ["date_key"],
        {"date_key": SAMPLE_DATES | {date(2021, 3, day) for day in range(1, 9)}},
        None,
    ),
    "products": (
        ["product_name", "is_returned"],
        {"state": {"State 4"}, "year": {2021}},
        "product_name",
    ),
    "one customer's bands": (["discount_band"], {"customer_id": {"C-1"}}, None),
}


def test_includes_lapsed_customers_and_targets_without_actuals(spark, tmp_path):
    rows = [
        order(customer_id="Lapsed", order_date="5/1/2020", sales="70", region="East"),
        order(),
    ]
    model = open_model(
        spark,
        write_staging(tmp_path, rows, targets=[("East", "2021", "50", None, None)]),
    )
    customers_df = evaluate(
        model, ["revenue", "revenue_ly", "orders"], ["customer_id"], {"year": 2021}
    )
    assert sorted(customers_df.collect()) == [
        ("C-1", 100, None, 1),
        ("Lapsed", None, 70, 0),
    ]
    regions_df = evaluate(
        model,
        ["revenue_target", "target_status", "cumulative_revenue_pct"],
        ["region"],
        {"year": 2021},
    )
    assert sorted(regions_df.collect()) == [
        ("East", 50, "No actuals", None),
        ("West", None, "No target set", None),
    ]


def test_evaluate_measures_reads_lines_four_times_and_detects_hot_keys_once(
    spark, awkward, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    model = open_model(spark, awkward).for_reuse("region", "category")
    lines_calls = []
    hot_key_calls = []
    original_lines = model.lines
    original_hot_keys = joins._hot_keys
    monkeypatch.setattr(
        model,
        "lines",
        lambda *attributes: lines_calls.append(attributes)
        or original_lines(*attributes),
    )
    monkeypatch.setattr(
        joins,
        "_hot_keys",
        lambda df, keys, n: hot_key_calls.append(keys)
        or original_hot_keys(df, keys, n),
    )
    evaluate_measures(spark, model)
    assert len(lines_calls) == 4
    assert (
        hot_key_calls.count(("product_key",)) == hot_key_calls.count(("order_id",)) == 1
    )
