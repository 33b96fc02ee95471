"""Read CSV files losslessly with Spark's built-in reader, using the same dialect regardless of file size.

Files are UTF-8 with one header line, and quotes inside quoted fields are escaped by doubling. An unquoted empty
field is null and a quoted one is an empty string. A quote inside an unquoted field is a literal character, and blank
lines are skipped. A record with too many or too few fields raises an error.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillmark.functions.measures import sum_aggs

# Matches a line whose last field has an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    r"""^(?:(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+,)++"(?:[^"]++|"")++\z"""
)
# A line is a complete record if every opening quote is closed at the end of its field.
_FIELD_PATTERN = r"""(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+"""
_COMPLETE_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Spark skips whitespace-only lines in single-line mode, but parses them as records in multiLine mode.
_WHITESPACE_ONLY_PATTERN = r"^[\x00-\x20]++\z"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    line_breaks: bool = True,
    tally: Row | None = None,
) -> DataFrame:
    """Read the CSV files at `path`, mapping fields to the columns of a DDL schema by position.

    Files with one complete record per line are split across tasks. Any other file is read by a single task, because
    its record boundaries can't be found from an arbitrary offset. `count_raw_lines` identifies these unsplittable
    files, and is skipped if its result is passed as `tally` or if `line_breaks` is False (no multiline values).
    """
    # With the default nullValue of "", Spark would also convert quoted empty strings to null.
    csv_options = {"escape": '"', "mode": "FAILFAST", "nullValue": uuid4().hex}
    single_line_df = spark.read.csv(
        path, schema=schema, header=True, multiLine=False, **csv_options
    )
    unsplittable_files = (
        (tally or count_raw_lines(spark, path)).unsplittable if line_breaks else []
    )
    if not unsplittable_files:
        return single_line_df
    multiline_df = spark.read.csv(
        path, schema=schema, header=True, multiLine=True, **csv_options
    )
    # Spark pushes this filter down to the file listing, so each reader opens only its own files.
    is_unsplittable = col("_metadata.file_path").isin(unsplittable_files)
    return multiline_df.filter(is_unsplittable).union(
        single_line_df.filter(~is_unsplittable)
    )


def count_raw_lines(spark: SparkSession, path: str) -> Row:
    """Count lines and check quoting in the raw text of the files at `path`, without CSV parsing.

    Returns a Row with:
        lines: The number of non-empty lines, excluding headers.
        open_quote: The number of files that end inside a quoted value, where Spark's reader would consume the rest
            of the file as one value. Such a file has an odd number of quotes, and its last line containing a quote
            leaves one unclosed.
        unsplittable: The paths of files in which at least one line is not a complete record.
    """
    lines_df = (
        spark.read.text(path)
        .filter("value <> ''")
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value",
            """if(contains(value, '"'), octet_length(value) - octet_length(replace(value, '"')), 0) AS quotes""",
        )
    )
    has_unclosed_quote = (col("quotes") > 0) & col("value").rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    is_whitespace_only = (col("value") < "!") & col("value").rlike(
        _WHITESPACE_ONLY_PATTERN
    )
    is_incomplete_record = (
        (col("quotes") > 0) & ~col("value").rlike(_COMPLETE_RECORD_PATTERN)
    ) | is_whitespace_only

    def build_stats_aggs(order_column: str) -> list[Column]:
        last_quote_unclosed = expr(
            f"max_by(opens, if(quotes > 0, {order_column}, NULL)) AS opens"
        )
        return [
            *sum_aggs("lines", "quotes"),
            last_quote_unclosed,
            expr("bool_or(broken) AS broken"),
        ]

    flagged_df = lines_df.withColumns(
        {"lines": lit(1), "opens": has_unclosed_quote, "broken": is_incomplete_record}
    )
    block_stats_df = flagged_df.groupBy("file_path", "block").agg(
        *build_stats_aggs("place")
    )
    file_stats_df = block_stats_df.groupBy("file_path").agg(*build_stats_aggs("block"))
    summary_exprs = (
        "coalesce(sum(lines - 1), 0) AS lines",
        "count_if(opens AND quotes % 2 = 1) AS open_quote",
    )
    return file_stats_df.selectExpr(
        *summary_exprs, "collect_list(if(broken, file_path, NULL)) AS unsplittable"
    ).first()
