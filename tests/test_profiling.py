"""Test the data profiling jobs for raw feeds."""

import pytest

from tests.comparison import assert_same_rows, expected, records, run_concurrently
from tests.samples import order, write_staging
from tillmark.cli import discover_batch_jobs
from tillmark.crosscheck import statements
from tillmark.profiling import feeds
from tillmark.sources.warehouse import Warehouse

PROFILING_JOBS = {
    name: job
    for name, job in discover_batch_jobs().items()
    if job.__module__ == feeds.__name__ and name in statements()
}


@pytest.fixture(scope="module")
def profiled(spark, awkward):
    return run_concurrently(
        lambda name: records(PROFILING_JOBS[name](spark, awkward)), PROFILING_JOBS
    )


@pytest.mark.parametrize("name", PROFILING_JOBS)
def test_profiles_match_reference_sql(awkward, profiled, name):
    assert_same_rows(profiled[name].result(), expected(awkward, name))


def test_empty_input_produces_one_profile_row_per_column(spark, tmp_path):
    profile_rows = feeds.profile_columns(spark, write_staging(tmp_path)).collect()
    assert [row[1:] for row in profile_rows] == [(0, 0, 0, 0, None, None)] * 21


def test_approx_profile_has_exact_counts_and_cardinality_within_tolerance(
    spark, delivered
):
    estimates = {
        row.column_name: row
        for row in feeds.approx_column_profile(spark, delivered).collect()
    }
    for exact in expected(delivered, "profile_columns"):
        estimate = estimates.pop(exact["column_name"])
        assert estimate[1:4] == (
            exact["total_rows"],
            exact["null_count"],
            exact["blank_count"],
        )
        assert estimate.distinct_estimate == pytest.approx(
            exact["distinct_count"], rel=0.05, abs=2
        )
    assert not estimates


def test_distinct_estimate_counts_empty_strings_but_not_nulls(spark, tmp_path):
    profile_df = feeds.approx_column_profile(
        spark, write_staging(tmp_path, [order(city=None, state="")] * 2)
    )
    estimates = {row.column_name: row.distinct_estimate for row in profile_df.collect()}
    assert (estimates["city"], estimates["state"], estimates["region"]) == (0, 1, 1)


def test_profiling_jobs_publish_summary_tables(spark, tmp_path):
    # Synthetic defects: a duplicate row, a product repeated on an order, an invalid date and a discount just above 1.
    rows = [
        order(),
        order(row_id="2"),
        order(order_id="O-2", profit="-1", ship_date="soon"),
    ]
    rows.append(order(order_id="O-2", profit="-0", discount="1." + "0" * 60 + "1"))
    staging = write_staging(tmp_path, rows)
    output_dir = str(tmp_path / "out")
    for job in (
        feeds.profile_repeated_lines,
        feeds.profile_suspect_values,
        feeds.profile_dates,
    ):
        job(spark, staging, output_dir)
    warehouse = Warehouse(spark, output_dir)
    duplicate_types = sorted(warehouse.read("repeated_line_kinds").collect())
    assert duplicate_types == [("EXACT_DUPLICATE", 1, 2), ("MULTIPLE_VERSIONS", 1, 2)]
    assert sorted(warehouse.read("suspect_rows").collect()) == [
        ("orders", "discount", "out_of_range", 1, True),
        ("orders", "profit", "loss", 1, False),
    ]
    assert warehouse.read("unreadable_dates").collect() == [("ship_date", "soon", 1)]
