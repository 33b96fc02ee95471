"""Estimate the impact of three board decisions from one reconciled star schema and publish the supporting tables."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillmark.analysis.caps import OWN_CAPS, policy_outcomes
from tillmark.analysis.discounts import (
    BREAKEVEN_CAPS,
    FULL_PRICE_LABEL,
    breakeven_caps,
    full_price_erosion,
)
from tillmark.analysis.rfm import AT_RISK, win_back_list
from tillmark.functions.measures import expected_gain
from tillmark.operators.concurrency import run_concurrently
from tillmark.operators.frames import conform_to_schema, union_all
from tillmark.plans.rebuild import gated_star
from tillmark.policy import FLAT_CAP, SURVIVAL_RATE, WIN_BACK_RATE
from tillmark.sources.warehouse import Warehouse
from tillmark.star.model import SalesModel, StarSales
from tillmark.star.tables import STAR_TABLES

_DECISION_SCHEMA = """decision string, subject string, estimated_gain double, lower_bound decimal(28,4),
    upper_bound decimal(30,6), revenue_at_stake decimal(28,4), assumption string"""


def _estimate_discount_cap_gain(
    pack: Warehouse, model: SalesModel, survival_rate: Decimal
) -> DataFrame:
    caps_df = pack.write(
        BREAKEVEN_CAPS,
        breakeven_caps(model.spark, model),
        "One break-even cap per sub-category.",
    )
    assumption = f"{survival_rate:.0%} of the orders with a capped line are still placed; the rest are lost whole."
    return (
        policy_outcomes(model, None, FLAT_CAP, caps_df)
        .filter(col("policy") == OWN_CAPS)
        .select(
            col("policy").alias("subject"),
            expected_gain("upper_bound_gain", "lower_bound_gain", survival_rate).alias(
                "estimated_gain"
            ),
            col("lower_bound_gain").alias("lower_bound"),
            col("upper_bound_gain").alias("upper_bound"),
            col("revenue_touched").alias("revenue_at_stake"),
            lit(assumption).alias("assumption"),
        )
    )


def _estimate_margin_repair_gain(
    pack: Warehouse, model: SalesModel, benchmark: str
) -> DataFrame:
    erosion_df = full_price_erosion(model.spark, model, benchmark=benchmark)
    regional_df = erosion_df.filter(
        (col("level") == "region") & (col("bucket") == FULL_PRICE_LABEL)
    ).drop("level", "bucket")
    margins_df = pack.write(
        "full_price_margins", regional_df, "Each region's margin on full-price sales."
    )
    worst_region_df = margins_df.dropna(subset=["region", "change_pp"]).selectExpr(
        "min_by(struct(*), (change_pp, region)) AS worst"
    )
    return worst_region_df.select(
        col("worst.region").alias("subject"),
        col("worst.gap_value").alias("estimated_gain"),
        col(f"worst.revenue_{model.window.last_year}").alias("revenue_at_stake"),
        lit(
            f"The region reaches the full-price margin of {benchmark} without losing volume."
        ).alias("assumption"),
    )


def _estimate_win_back_gain(
    pack: Warehouse, model: SalesModel, win_back_rate: Decimal
) -> DataFrame:
    win_back_df = win_back_list(model.spark, model, top=None)
    at_risk_df = pack.write(
        "at_risk_customers",
        win_back_df,
        "Every valuable customer who has gone quiet, with a masked name.",
    )
    return at_risk_df.select(
        lit(AT_RISK).alias("subject"),
        (F.sum("lifetime_profit").cast("double") * win_back_rate).alias(
            "estimated_gain"
        ),
        F.sum("lifetime_revenue").alias("revenue_at_stake"),
        lit(
            f"A campaign earns {win_back_rate:.0%} of their past profit again, before its cost."
        ).alias("assumption"),
    )


def board_decisions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    survival_rate: Decimal = SURVIVAL_RATE,
    benchmark: str = "South",
    win_back_rate: Decimal = WIN_BACK_RATE,
) -> DataFrame:
    """Estimate gains from capping discounts, repairing the worst region's full-price margin and winning back customers.

    Builds the star schema first if `source` points to staging data. The decisions and their supporting tables are
    published as a single release.
    """
    output_warehouse = Warehouse(spark, output)
    star = gated_star(
        spark, source, f"{output_warehouse.root}/star", with_targets=False
    )
    model = StarSales(star)
    estimators = {
        "cap_discounts": partial(
            _estimate_discount_cap_gain, output_warehouse, model, survival_rate
        ),
        "repair_full_price_margin": partial(
            _estimate_margin_repair_gain, output_warehouse, model, benchmark
        ),
        "win_back": partial(
            _estimate_win_back_gain, output_warehouse, model, win_back_rate
        ),
    }
    estimates = zip(
        estimators, run_concurrently(spark, estimators.values()), strict=True
    )
    decisions_df = union_all(
        conform_to_schema(df.withColumn("decision", lit(name)), _DECISION_SCHEMA)
        for name, df in estimates
    )
    written_df = output_warehouse.write(
        "board_decisions", decisions_df, "One row per decision."
    )
    output_warehouse.notes["star"] = star.version(*STAR_TABLES)
    output_warehouse.publish()
    return written_df
