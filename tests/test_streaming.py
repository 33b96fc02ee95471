"""The streaming jobs, stopped at the worst moment and started again."""

import random
from collections import Counter
from collections.abc import Callable
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_rows, expected
from tests.samples import (
    generate_edge_case_orders,
    generate_edge_case_returns,
    make_return_record,
    order,
    write_table,
)
from tillmark.operators.frames import create_local_dataframe
from tillmark.policy import ReportingWindow
from tillmark.sources.staging import ORDERS, RETURNS
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming import jobs
from tillmark.streaming.arrivals import read_arrivals


@pytest.fixture
def feed(spark, tmp_path: Path, monkeypatch) -> Callable[[Callable], str]:
    """Runs a job over the awkward tables, shuffled into three deliveries.

    The job fails right after publishing its second batch, so that Spark replays a batch that is already applied.
    The third delivery arrives while the job is down.
    """
    rows = {ORDERS: generate_edge_case_orders(), RETURNS: generate_edge_case_returns()}
    for table in rows.values():
        random.Random(1).shuffle(table)
    publish = Warehouse.publish

    def deliver(number: int) -> None:
        for table in rows:
            write_table(
                tmp_path / table / f"{number}.parquet", table, rows[table][number::3]
            )

    def publish_then_fail(warehouse: Warehouse) -> None:
        publish(warehouse)
        if warehouse.release == 2:
            raise OSError("made-up outage")

    def run(start: Callable) -> str:
        output = str(tmp_path / "output")
        deliver(0)
        deliver(1)
        orders, returns = (
            read_arrivals(spark, str(tmp_path / table), table, files_per_batch=1)
            for table in rows
        )
        monkeypatch.setattr(Warehouse, "publish", publish_then_fail)
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            start(orders, returns, output).awaitTermination()
        deliver(2)
        start(orders, returns, output).awaitTermination()
        assert Warehouse(spark, output).release == 3
        return output

    return run


def test_every_row_is_cleaned_or_quarantined_exactly_once(spark, awkward, feed):
    output = feed(lambda orders, _, output: jobs.start_clean_orders(orders, output))
    tables = Warehouse(spark, output)
    bookkeeping = ("load_id", "loaded_at", "rejected_at")
    assert_same_rows(
        tables.read("orders_clean").drop(*bookkeeping), expected(awkward, "clean_lines")
    )
    assert_same_rows(
        tables.read("rejected").drop(*bookkeeping), expected(awkward, "rejected_rows")
    )
    per_load = jobs.load_outcomes(spark, output).groupBy("load_id").sum("row_count")
    assert dict(per_load.collect()) == Counter(
        row["load_id"] for row in generate_edge_case_orders()
    )


def test_every_column_of_every_stream_worked_by_hand(spark, tmp_path):
    new_year = {"order_date": "1/5/2022", "load_id": 2}
    batches = [
        (
            [
                order(sales="40", profit="-20", discount="0.6", **new_year),
                order(sales="-7"),
            ],
            [make_return_record("O-1")],
        ),
        (
            [order(sales="60", profit="5", discount="0.4", quantity="2", **new_year)],
            [make_return_record(" O-1"), make_return_record("O-9")],
        ),
    ]
    for number, batch in enumerate(batches):
        for table, rows in zip((ORDERS, RETURNS), batch):
            write_table(tmp_path / table / f"{number}.parquet", table, rows)
    orders, returns = (
        read_arrivals(spark, str(tmp_path / table), table, 1)
        for table in (ORDERS, RETURNS)
    )
    capped = [("P-1", "Tables", Decimal("0.30"))]
    caps = create_local_dataframe(
        spark,
        capped,
        "product_id string, sub_category string, breakeven_cap decimal(4,2)",
    )

    def result(start: Callable, read: Callable, *inputs) -> list:
        output = str(tmp_path / start.__name__)
        start(
            orders, *inputs, output, window=ReportingWindow(2019, 2022)
        ).awaitTermination()
        return sorted(read(spark, output).collect())

    day = date(2022, 1, 5)
    assert result(jobs.start_clean_orders, jobs.load_outcomes) == [
        (1, "negative_sales", 1, -7),
        (2, "clean", 2, 100),
    ]
    assert result(jobs.start_daily_sales, jobs.daily_sales) == [
        (day, "West", 2, 3, 100, -15, 100, -15, 1)
    ]
    assert result(jobs.start_returned_orders, jobs.returned_order_totals, returns) == [
        ("O-1", day, 2, 100, -15, 2)
    ]
    breach = ("O-1", "Tables", Decimal("0.3"), 2, Decimal("0.6"), 30 + 10)
    assert result(jobs.start_cap_breaches, jobs.cap_breaches, caps) == [breach]
