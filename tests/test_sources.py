"""Test CSV ingestion and warehouse releases. All file contents are synthetic."""

from collections import Counter

import pytest

from tests.comparison import records
from tests.samples import order, write_staging
from tillmark.operators.checks import CheckFailed
from tillmark.sources import extracts
from tillmark.sources.csv_files import read_csv
from tillmark.sources.extracts import stage_extracts
from tillmark.sources.staging import (
    ORDERS,
    REGION_MAP,
    RETURNS,
    compute_fingerprint,
    read_staged,
)
from tillmark.sources.warehouse import Warehouse

EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    '24" "x"',
    '"',
    "\\",
    '\\"',
    "#1",
    "é😀",
    "a\0b",
    "\t",
    "NULL",
]
EDGE_CASE_VALUES += ["a\nb", "a\r\nb", "a\rb", "\n\n"]


def format_csv_field(value: str | None) -> str:
    if value is None:
        return ""
    return (
        '"' + value.replace('"', '""') + '"'
        if not value or set(value) & set(',"\r\n')
        else value
    )


@pytest.fixture(params=["smaller than a task", "larger than a task"])
def any_file_size(request, configure):
    if request.param == "larger than a task":
        configure("spark.sql.files.maxPartitionBytes", "2k")


def stage_returns(spark, tmp_path, csv_text: str, line_breaks: bool = True):
    (tmp_path / "returns.csv").write_bytes(csv_text.encode())
    return stage_extracts(
        spark,
        {RETURNS: str(tmp_path / "returns.csv")},
        str(tmp_path / "root"),
        line_breaks,
    )


def read_staged_returns(spark, tmp_path) -> list[tuple]:
    return sorted(
        map(
            tuple,
            read_staged(spark, str(tmp_path / "root" / "staging"), RETURNS).collect(),
        ),
        key=repr,
    )


def test_load_preserves_edge_case_values(spark, tmp_path, any_file_size):
    rows = [
        (first, second) for first in EDGE_CASE_VALUES for second in EDGE_CASE_VALUES
    ] + [(None, None)] * 2
    totals_df = stage_returns(
        spark,
        tmp_path,
        "Returned ,Order\n"
        + "".join(f"{format_csv_field(a)},{format_csv_field(b)}\n" for a, b in rows),
    )
    assert read_staged_returns(spark, tmp_path) == sorted(rows, key=repr)
    assert records(totals_df.filter("column_name = 'order_id'")) == [
        {
            "feed": "returns",
            "column_name": "order_id",
            "row_count": len(rows),
            "null_count": len(EDGE_CASE_VALUES) + 2,
            "empty_count": len(EDGE_CASE_VALUES),
            "total_chars": sum(len(second or "") for _, second in rows),
        }
    ]


def test_loads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path, any_file_size):
    stage_returns(
        spark,
        tmp_path,
        "\N{BOM}Returned,Order\r\n" + "Yes,A\r\n" * 400 + '\r\n"No\nway",B',
    )
    assert (
        read_staged_returns(spark, tmp_path)
        == [("No\nway", "B")] + [("Yes", "A")] * 400
    )


@pytest.mark.parametrize("line_breaks", [True, False])
@pytest.mark.parametrize(
    ("above_header", "stray_quotes"), [("", 1), ("", 2), ("\n", 0)]
)
def test_parsing_is_consistent_across_file_sizes(
    spark, tmp_path, any_file_size, line_breaks, above_header, stray_quotes
):
    stray_quote_chunk = 'Yes,24" screen\n' + "Yes,A\n" * 200
    csv_text = (
        f"{above_header}a,b\n"
        + stray_quote_chunk * stray_quotes
        + "Yes,A\n" * 200 * (2 - stray_quotes)
    )
    stage_returns(spark, tmp_path, csv_text, line_breaks)
    assert (
        read_staged_returns(spark, tmp_path)
        == [("Yes", '24" screen')] * stray_quotes + [("Yes", "A")] * 400
    )


def test_multiline_field_is_not_split_into_records(spark, tmp_path, as_if_large):
    rows = [("Yes", f"O-{i}") for i in range(20_000)] + [
        ("a\nYes,O-1\n" * 9000 + "z", "long")
    ]
    (tmp_path / "large.csv").write_text(
        "a,b\n" + "".join(f"{format_csv_field(a)},{b}\n" for a, b in rows)
    )
    assert sorted(
        read_csv(spark, str(tmp_path / "large.csv"), "a string, b string").collect()
    ) == sorted(rows)


def test_large_file_of_single_line_records_is_read_in_parallel(
    spark, tmp_path, as_if_large
):
    single_line_values = [
        value for value in EDGE_CASE_VALUES if not set(value or "") & set("\r\n")
    ]
    rows = [
        (first, second) for first in single_line_values for second in single_line_values
    ] * 100
    (tmp_path / "large.csv").write_text(
        "x,y\n"
        + "".join(f"{format_csv_field(a)},{format_csv_field(b)}\n" for a, b in rows)
    )
    loaded_df = read_csv(
        spark, str(tmp_path / "large.csv"), "a string, b string", line_breaks=False
    )
    result_rows = loaded_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter(row[:2] for row in result_rows) == Counter(rows)
    assert len({row.task for row in result_rows}) > 3


def test_single_line_records_are_loaded_in_parallel_by_default(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2k")
    stage_returns(spark, tmp_path, "a,b\n" + 'a,b\n"x,""y""",24" screen\n' * 500)
    assert Counter(read_staged_returns(spark, tmp_path)) == {
        ("a", "b"): 500,
        ('x,"y"', '24" screen'): 500,
    }
    assert (
        len(
            read_staged(spark, str(tmp_path / "root" / "staging"), RETURNS).inputFiles()
        )
        > 3
    )


def test_only_files_with_multiline_records_are_read_unsplit(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2k")
    rows_by_file = {
        "plain [é] 5%": [("plain", str(i)) for i in range(1000)],
        "first [é] 5%": [("a\nb", "first")] * 400,
        "last": [("last", "a\rb")] * 400,
        "leading": [("leading", "\nb")] * 400,
    }
    for name, rows in rows_by_file.items():
        (tmp_path / f"{name}.csv").write_text(
            "a,b\n"
            + "".join(f"{format_csv_field(a)},{format_csv_field(b)}\n" for a, b in rows)
        )
    loaded_df = read_csv(spark, str(tmp_path), "a string, b string")
    result_rows = loaded_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter(row[:2] for row in result_rows) == Counter(
        row for rows in rows_by_file.values() for row in rows
    )
    assert len({row.task for row in result_rows if row.a == "plain"}) > 3


def test_whitespace_only_line_is_read_as_record(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a\nx\n \ny\n")
    assert [
        row.a
        for row in read_csv(spark, str(tmp_path / "one.csv"), "a string").collect()
    ] == ["x", " ", "y"]


def test_load_fails_on_multiline_record_when_line_breaks_disabled(spark, tmp_path):
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        stage_returns(spark, tmp_path, 'a,b\n"No\nway",B\n', line_breaks=False)


def test_load_fails_on_unclosed_quote(spark, tmp_path, any_file_size):
    with pytest.raises(CheckFailed, match="never closed"):
        stage_returns(spark, tmp_path, 'a,b\nYes,"A\n' + "Yes,B\n" * 400)


def test_closing_quote_after_comma_is_not_parsed_as_opening_quote(spark, tmp_path):
    stage_returns(spark, tmp_path, 'a,b\n"Dear\nsir,",A\nYes,B\n')
    assert read_staged_returns(spark, tmp_path) == [("Dear\nsir,", "A"), ("Yes", "B")]


def test_load_creates_staging_and_core_layers_and_overwrites_on_rerun(spark, tmp_path):
    stage_returns(spark, tmp_path, "a,b\nYes,A\n")
    stage_returns(spark, tmp_path, "a,b\nYes,B\n")
    assert read_staged_returns(spark, tmp_path) == [("Yes", "B")]
    assert (tmp_path / "root" / "core").is_dir()
    region_map = dict(
        read_staged(spark, str(tmp_path / "root" / "staging"), REGION_MAP).collect()
    )
    assert (region_map["Sth"], region_map["West Region"], len(region_map)) == (
        "South",
        "West",
        24,
    )


@pytest.mark.parametrize("record", ["Yes", "Yes,B,extra", "Yes,B,"])
def test_load_fails_on_wrong_field_count(spark, tmp_path, any_file_size, record):
    stage_returns(spark, tmp_path, "a,b\nYes,A\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        stage_returns(spark, tmp_path, "a,b\n" + "Yes,C\n" * 400 + f"{record}\n")
    assert read_staged_returns(spark, tmp_path) == [("Yes", "A")]


def test_load_fails_reconciliation_when_row_is_dropped(spark, tmp_path, monkeypatch):
    original_read_csv = extracts.read_csv
    monkeypatch.setattr(
        extracts,
        "read_csv",
        lambda *arguments: original_read_csv(*arguments).distinct(),
    )
    with pytest.raises(CheckFailed, match="2 lines"):
        stage_returns(spark, tmp_path, "a,b\nYes,A\nYes,A\n")


def test_read_staged_requires_expected_string_columns(spark, tmp_path):
    spark.range(1).selectExpr("id AS order_id").write.parquet(
        str(tmp_path / f"{RETURNS}.parquet")
    )
    with pytest.raises(CheckFailed, match="return_status, order_id"):
        read_staged(spark, str(tmp_path), RETURNS)


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    staging = write_staging(tmp_path, [order()])
    original_fingerprint = compute_fingerprint(spark, staging, ORDERS)
    assert compute_fingerprint(spark, staging, ORDERS) == original_fingerprint
    assert (
        compute_fingerprint(
            spark, write_staging(tmp_path, [order(), order(sales="5")]), ORDERS
        )
        != original_fingerprint
    )


def test_writes_are_invisible_until_published_and_readers_keep_their_snapshot(
    spark, tmp_path
):
    writer = Warehouse(spark, str(tmp_path))
    writer.write("numbers", spark.range(2), "Two rows.")
    assert not Warehouse(spark, str(tmp_path)).tables
    writer.publish()
    reader = Warehouse(spark, str(tmp_path))
    writer.write("numbers", spark.range(5), "Five rows.")
    writer.publish()
    assert reader.read("numbers").count() == 2
    Warehouse(spark, str(tmp_path)).register_views()
    assert spark.sql("SELECT * FROM numbers").count() == 5


def test_second_concurrent_writer_fails_to_publish(spark, tmp_path):
    first_writer = Warehouse(spark, str(tmp_path))
    second_writer = Warehouse(spark, str(tmp_path))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_warehouse_opens_latest_release(spark, tmp_path):
    for release in range(19):
        warehouse = Warehouse(spark, str(tmp_path))
        assert warehouse.release == release
        warehouse.publish()
