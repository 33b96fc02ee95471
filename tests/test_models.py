"""Test jobs whose results are not fully determined by the data: estimates, cap search and the return-risk model."""

from collections import defaultdict
from decimal import Decimal
from math import ceil, floor

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, expected
from tests.samples import make_return_record, order, write_staging
from tillmark.analysis.estimates import (
    approx_active_customers,
    approx_order_value_quantiles,
)
from tillmark.analysis.return_risk import return_risk_model
from tillmark.sources.staging import ORDERS, RETURNS
from tillmark.sources.warehouse import Warehouse


def compute_policy_value(
    lines: list[dict], caps: dict[str, Decimal], survival_rate: Decimal
) -> Decimal:
    gain = Decimal(0)
    affected_order_ids = set()
    profit_by_order = defaultdict(Decimal)
    for line in lines:
        cap = caps.get(line["sub_category"], 1)
        profit_by_order[line["order_id"]] += line["profit"] or 0
        if (line["discount"] or 0) > cap:
            affected_order_ids.add(line["order_id"])
            if line["gross_list_value"] is not None:
                gain += line["gross_list_value"] * (1 - cap) - line["sales"]
    return survival_rate * gain - (1 - survival_rate) * sum(
        profit_by_order[order_id] for order_id in affected_order_ids
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


@pytest.fixture(scope="module")
def risk(spark, delivered, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("risk"))
    return return_risk_model(spark, delivered, output_dir), Warehouse(spark, output_dir)


def test_model_holdout_auc_is_comparable_to_baseline(delivered, risk):
    scored_df, warehouse = risk
    expected_rows = expected(delivered, "baseline_return_risk")
    assert_same_rows(
        warehouse.read("return_risk").drop("return_probability"), expected_rows
    )
    orders_pdf = pd.DataFrame(expected_rows).merge(
        scored_df.select("order_id", "return_probability").toPandas()
    )
    assert orders_pdf.return_probability.between(0, 1).all()
    model_auc = area_under_curve(orders_pdf.return_probability, orders_pdf.is_returned)
    baseline_auc = area_under_curve(orders_pdf.baseline, orders_pdf.is_returned)
    assert model_auc >= baseline_auc - 0.03 > 0.6
    reported_auc = dict(warehouse.read("return_risk_quality").collect())
    assert reported_auc == pytest.approx({"model": model_auc, "baseline": baseline_auc})


def test_holdout_labels_do_not_leak_into_predictions(spark, delivered, risk, tmp_path):
    probabilities = dict(risk[0].select("order_id", "return_probability").collect())
    orders, returns = (
        pq.read_table(f"{delivered}/{table}.parquet").to_pylist()
        for table in (ORDERS, RETURNS)
    )
    earlier_returns = [
        row
        for row in returns
        if (row["order_id"] or "").strip(" ") not in probabilities
    ]
    fake_returns = [
        make_return_record(order_id)
        for order_id in sorted(probabilities)[::3]
        if order_id == order_id.strip(" ")
    ]
    rescored_df = return_risk_model(
        spark, write_staging(tmp_path, orders, earlier_returns + fake_returns)
    )
    assert (
        dict(rescored_df.select("order_id", "return_probability").collect())
        == probabilities
    )


def test_returns_default_probability_without_training_data(spark, tmp_path):
    staging = write_staging(
        tmp_path, [order(sub_category=None, sales=None, discount=None)]
    )
    assert [
        row.return_probability for row in return_risk_model(spark, staging).collect()
    ] == [0.5]
