"""Tests for data cleaning, the star schema tables, and the data quality gates that run before publishing."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_same_rows, expected, run_concurrently
from tests.samples import LARGE_DATA_CONF, EDGE_CASE_TARGETS, order, write_staging
from tillmark.plans import gates, parity, tables
from tillmark.reporting.catalogue import FORMULAS
from tillmark.sources.staging import ORDERS, read_staged
from tillmark.sources.warehouse import Warehouse
from tillmark.star.cleaning import REJECT_RULES, classify_and_number_orders

BUILDERS = {
    "line_facts": tables.build_fact_order_line,
    "return_facts": tables.build_fact_return,
    "target_facts": tables.build_fact_target,
    "clean_lines": tables.clean_order_lines,
    "rejected_rows": tables.quarantine_order_lines,
    "returned_order_statuses": tables.clean_returns,
    "calendar_days": tables.build_dim_date,
    "customer_dimension": tables.build_dim_customer,
    "product_dimension": tables.build_dim_product,
    "geography_dimension": tables.build_dim_geography,
}


@pytest.fixture(scope="module")
def built(spark, awkward):
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return run_concurrently(
        lambda statement: BUILDERS[statement](session, awkward), BUILDERS
    )


@pytest.mark.parametrize("statement", BUILDERS)
def test_tables_match_reference_sql(awkward, built, statement):
    assert_same_rows(
        built[statement].result().drop("order_line_key", "rejected_at"),
        expected(awkward, statement),
    )


def test_fact_files_are_sorted_by_date_after_shuffle_joins(built):
    for uri in built["line_facts"].result().inputFiles():
        date_keys = pq.read_table(uri, columns=["date_key"])["date_key"].to_pylist()
        assert date_keys == sorted(date_keys)


def test_quarantine_records_first_reject_reason_and_preserves_raw_values(
    spark, tmp_path
):
    # One synthetic defect per reject rule, in rule order. Each row has its own defect plus all later ones.
    defects = [
        {"order_id": " "},
        {"customer_id": None},
        {"product_id": ""},
        {"order_date": "  "},
        {"order_date": "2/30/2020"},
        {"profit": "(1)"},
        {"sales": " 0.00004", "quantity": "2"},
        {"sales": "-1"},
        {"quantity": "0"},
        {"discount": "1.35"},
        {"order_date": "1/1/2022"},
    ]
    rows = [
        order(row_id="sound", sales=None, ship_date="soon", profit="-5", discount="1")
    ]
    for reason, defect in reversed(list(zip(REJECT_RULES, defects, strict=True))):
        rows.append(rows[-1] | defect | {"row_id": reason})
    rejected_rows = tables.quarantine_order_lines(
        spark, write_staging(tmp_path, rows)
    ).collect()
    assert {row.row_id: row.reject_reason for row in rejected_rows} == {
        reason: reason for reason in REJECT_RULES
    }
    assert " 0.00004" in {row.sales for row in rejected_rows}
    assert all(row.rejected_at for row in rejected_rows)


def test_surrogate_key_assignment_spreads_duplicates_across_partitions(
    spark, tmp_path, as_if_large
):
    staged_df = read_staged(
        spark,
        write_staging(tmp_path, [order(), order(), order(sales="-1")] * 1000),
        ORDERS,
    )
    keyed_rows = (
        classify_and_number_orders(staged_df)
        .select("order_line_key", spark_partition_id())
        .dropna()
        .collect()
    )
    assert sorted(key for key, _ in keyed_rows) == list(range(1, 2001))
    assert len({partition_id for _, partition_id in keyed_rows}) == 8


def test_reports_invalid_target_rows(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    targets_df = tables.build_fact_target(
        spark, write_staging(tmp_path, targets=EDGE_CASE_TARGETS), output_dir
    )
    assert targets_df.filter(
        "year = 2021 AND region IN ('West', 'East')"
    ).collect() == [("West", 2021, Decimal(30000), Decimal(30), "000s", None)]
    warehouse = Warehouse(spark, output_dir)
    finding_counts = dict(
        warehouse.read("unused_target_rows").groupBy("finding").count().collect()
    )
    assert finding_counts == {"blank": 1, "unmapped": 1, "unreadable": 3, "disputed": 2}
    assert warehouse.read("unmapped_target_spellings").collect() == [("west", 1)]
    assert warehouse.read("targets_repaired_from_thousands").count() == 1


def test_target_missing_from_reports_fails_parity_check(spark, awkward, tmp_path):
    control_totals_df = parity.measure_gate_values(spark, awkward, str(tmp_path))
    assert_same_rows(control_totals_df, expected(awkward, "measure_gate_values"))
    mismatches_df = (
        Warehouse(spark, str(tmp_path))
        .read("measure_parity")
        .filter("verdict = 'FAIL'")
    )
    assert [row.check_name for row in mismatches_df.collect()] == [
        "revenue_target_2021"
    ]


def test_incorrect_measure_fails_only_its_own_check(spark, tmp_path, monkeypatch):
    staging = write_staging(
        tmp_path, [order(order_date="1/1/2020", profit="-10"), order()]
    )
    monkeypatch.setitem(FORMULAS, "profit_yoy_pct", FORMULAS["revenue_yoy_pct"])
    checks = parity.measure_parity_gate(spark, staging).collect()
    assert [check for check in checks if check.verdict != "PASS"] == [
        ("profit_yoy_pct_2021", -300, 0, "FAIL")
    ]
