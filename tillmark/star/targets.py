"""Cleaning of the manually maintained targets sheet. Regions are mapped via an explicit crosswalk, never inferred."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from tillmark.functions.parsing import read_decimal, parse_year
from tillmark.functions.text import blank_to_null, is_blank
from tillmark.operators.grouping import aggregate_by_levels, ensure_total_row
from tillmark.sources.staging import REGION_MAP, TARGETS, TEXT_COLUMNS, read_staged

THOUSANDS_LABEL = "000s"
_AMOUNT_TYPE = "decimal(16,2)"


def read_mapped_sheet(spark: SparkSession, staging: str) -> DataFrame:
    """Read the raw targets sheet, adding the trimmed region (`raw_spelling`) and its canonical name (`mapped_to`)."""
    sheet_df = read_staged(spark, staging, TARGETS).withColumn(
        "raw_spelling", trim("region")
    )
    crosswalk_df = read_staged(spark, staging, REGION_MAP).selectExpr(
        "raw_region AS raw_spelling", "region AS mapped_to"
    )
    return sheet_df.join(crosswalk_df, "raw_spelling", "left")


def audit_sheet(sheet_df: DataFrame) -> DataFrame:
    """Count the mapped sheet's rows, duplicates, unit labels and missing owners, per region spelling and in total."""
    region_year_count = count_distinct(struct("raw_spelling", trim("year")))
    counts = {
        "raw_rows": F.count("*"),
        "raw_region_years": region_year_count,
        "duplicate_rows": F.count("*") - region_year_count,
        "rows_with_a_units_label": count_if(~is_blank("units")),
        "rows_with_no_owner": count_if(is_blank("owner")),
    }
    levels = {"spelling": ["raw_spelling", "mapped_to"], "total": []}
    audit_df = aggregate_by_levels(
        sheet_df, levels, *(count.alias(name) for name, count in counts.items())
    )
    return ensure_total_row(audit_df, list(counts))


def classify_targets(sheet_df: DataFrame) -> DataFrame:
    """Parse the mapped sheet's rows and assign each a `finding`: blank, unmapped, unreadable, disputed or usable."""
    supplied_amount = read_decimal("revenue_target", _AMOUNT_TYPE)
    units = coalesce(blank_to_null("units"), lit("units"))
    typed_df = sheet_df.withColumns(
        {
            "target_year": parse_year("year"),
            "raw_target_as_supplied": supplied_amount,
            "amount": (
                supplied_amount * when(units == THOUSANDS_LABEL, 1000).otherwise(1)
            ).try_cast(_AMOUNT_TYPE),
            "supplied_units": units,
            "supplied_owner": blank_to_null("owner"),
        }
    )
    region_year_window = Window.partitionBy("mapped_to", "target_year")
    finding = (
        when(is_blank(concat_ws("", *TEXT_COLUMNS[TARGETS])), "blank")
        .when(isnull("mapped_to"), "unmapped")
        .when(isnull("target_year") | isnull("amount"), "unreadable")
        .when(
            F.min("amount").over(region_year_window)
            != F.max("amount").over(region_year_window),
            "disputed",
        )
        .otherwise("usable")
    )
    return typed_df.withColumn("finding", finding)


def target_facts(classified_df: DataFrame) -> DataFrame:
    """Deduplicate usable rows to one target per region and year, keeping the source values for auditing."""
    preferred_row = expr(
        "min(struct(supplied_units, supplied_owner IS NULL, supplied_owner, raw_target_as_supplied, amount)) AS chosen"
    )
    deduplicated_df = (
        classified_df.filter("finding = 'usable'")
        .groupBy("mapped_to", "target_year")
        .agg(preferred_row)
    )
    return deduplicated_df.selectExpr(
        "mapped_to AS region",
        "target_year AS year",
        "chosen.amount AS revenue_target",
        "chosen.raw_target_as_supplied",
        "chosen.supplied_units",
        "chosen.supplied_owner",
    )
