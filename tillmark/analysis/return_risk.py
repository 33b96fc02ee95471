"""Predict the return probability of one year's orders, training only on orders from earlier years.

Returns are mostly driven by an order's highest-risk item, so the main feature is the historical return rate of
orders with the same riskiest sub-category. A logistic regression adjusts that rate for order size and discount.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exp,
    expr,
    inline,
    lit,
    struct,
)

from tillmark.functions.arithmetic import null_to_zero
from tillmark.operators.concurrency import run_concurrently
from tillmark.operators.frames import conform_to_schema, create_local_dataframe
from tillmark.operators.joins import LookupTable, lookup
from tillmark.operators.lineage import pin
from tillmark.sources.warehouse import Warehouse
from tillmark.star.model import SalesModel, Source, open_model

# Smoothing pseudo-count: each group's return rate is shrunk by adding this many orders at the overall rate.
_PRIOR_ORDERS = 30

_FEATURES = {
    "peer_log_odds": "ln(peer_rate / (1 - peer_rate))",
    "riskiest_log_odds": "ln(riskiest_rate / (1 - riskiest_rate))",
    "log_lines": "ln(lines)",
    "log_sales": "log1p(coalesce(order_sales, 0))",
    "deepest_discount": "double(coalesce(deepest, 0))",
}
_INTERCEPT = "intercept"


def _aggregate_orders(model: SalesModel, scoring_year: int) -> DataFrame:
    """Aggregate lines to one row per order. Sub-categories are wrapped in structs so `collect_set` keeps nulls."""
    orders = (
        model.lines("sub_category", "is_returned")
        .groupBy("order_id", "is_returned")
        .agg(
            F.min("date_key").alias("order_date"),
            F.sum("sales").alias("order_sales"),
            count("*").alias("lines"),
            F.max("discount").alias("deepest"),
            collect_set(struct("sub_category")).alias("contents"),
        )
    )
    return orders.withColumn("is_training", F.year("order_date") < scoring_year)


def _compute_historical_return_rates(df: DataFrame, overall: float) -> LookupTable:
    """Build a lookup of raw (`raw_rate`) and smoothed (`rate`) return rates per sub-category from the training set."""
    returned_count = count_if("is_returned")
    order_count = count("*")
    smoothed_rate = (returned_count + _PRIOR_ORDERS * overall) / (
        order_count + _PRIOR_ORDERS
    )
    grouped = df.filter("is_training").groupBy("sub_category")
    return LookupTable(
        pin(
            grouped.agg(
                (returned_count / order_count).alias("raw_rate"),
                smoothed_rate.alias("rate"),
            )
        ),
        ["sub_category"],
    )


def _with_features(orders: DataFrame, overall: float) -> DataFrame:
    """Add the feature columns and a `baseline` score: the highest raw return rate among an order's sub-categories."""
    order_subcategories = orders.select(
        "order_id", "is_returned", "is_training", inline("contents")
    )
    riskiest_per_order = (
        lookup(
            order_subcategories,
            _compute_historical_return_rates(order_subcategories, overall),
        )
        .fillna({"rate": overall})
        .groupBy("order_id")
        .agg(
            null_to_zero(F.max("raw_rate")).alias("baseline"),
            F.max(struct("rate", "sub_category")).alias("riskiest"),
        )
        .selectExpr(
            "order_id",
            "baseline",
            "riskiest.sub_category",
            "riskiest.rate AS riskiest_rate",
        )
    )
    with_riskiest = pin(orders.drop("contents").join(riskiest_per_order, "order_id"))
    with_peer_rate = lookup(
        with_riskiest, _compute_historical_return_rates(with_riskiest, overall)
    ).withColumn("peer_rate", coalesce("rate", "riskiest_rate"))
    return with_peer_rate.withColumns(
        {name: expr(sql_expr) for name, sql_expr in _FEATURES.items()}
    )


def _fit_weights(train_df: DataFrame) -> dict[str, float]:
    """Fit the logistic regression. Weights are rounded to six decimals so scores don't vary with task finish order."""
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    assembled_df = assembler.transform(train_df).selectExpr(
        "features", "double(is_returned) AS label"
    )
    lr_model = LogisticRegression(regParam=0.001, maxIter=50).fit(assembled_df)
    weights = {
        _INTERCEPT: lr_model.intercept,
        **dict(zip(_FEATURES, lr_model.coefficients, strict=True)),
    }
    return {name: round(float(weight), 6) for name, weight in weights.items()}


def _predict_probability(weights: dict[str, float]) -> Column:
    log_odds = sum(
        lit(weight) if name == _INTERCEPT else col(name) * weight
        for name, weight in weights.items()
    )
    return 1 / (1 + exp(-log_odds))


def _compute_roc_auc(scored: DataFrame, score: str) -> float | None:
    if scored.select("is_returned").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, numBins=0)
    return evaluator.evaluate(scored.selectExpr(score, "double(is_returned) AS label"))


def return_risk_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Predict the return probability of each order in `year`, which defaults to the latest year.

    Publishes the scores, the model weights, and the ROC AUC of both the model and a simple baseline.
    """
    model = open_model(spark, source)
    year = year or model.window.last_year
    orders = pin(_aggregate_orders(model, year))
    returned_count, train_count = (
        orders.filter("is_training")
        .selectExpr("count_if(is_returned)", "count(*)")
        .first()
    )
    orders = _with_features(orders, overall=(returned_count + 1) / (train_count + 2))
    weights = (
        _fit_weights(orders.filter("is_training"))
        if 0 < returned_count < train_count
        else {"peer_log_odds": 1.0}
    )

    warehouse = Warehouse(spark, output)
    scored = conform_to_schema(
        orders.filter(F.year("order_date") == year).withColumn(
            "return_probability", _predict_probability(weights)
        ),
        """order_id string, order_date date, order_sales decimal(28,4), is_returned boolean,
        return_probability double, baseline double""",
    )
    scored = warehouse.write("return_risk", scored, f"One row per order of {year}.")
    score_cols = {"model": "return_probability", "baseline": "baseline"}
    auc_values = run_concurrently(
        spark,
        [partial(_compute_roc_auc, scored, score) for score in score_cols.values()],
    )
    metrics_df = create_local_dataframe(
        spark,
        zip(score_cols, auc_values, strict=True),
        "score string, area_under_curve double",
    )
    warehouse.report(
        "return_risk_quality", metrics_df, f"How well the orders of {year} are ranked."
    )
    weights_df = create_local_dataframe(
        spark, weights.items(), "feature string, weight double"
    )
    warehouse.report(
        "return_risk_weights", weights_df, "The terms of the model's log odds."
    )
    warehouse.publish()
    return scored.drop("baseline")
