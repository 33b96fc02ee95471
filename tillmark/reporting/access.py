"""Row-level security by region: managers see only the regions granted in the access table, and nothing by default."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    nullif,
    sort_array,
)

from tillmark.functions.arithmetic import null_to_zero, sum_if
from tillmark.functions.measures import build_measures, line_total_aggs, sum_aggs
from tillmark.functions.text import normalize_text
from tillmark.operators.frames import conform_to_schema
from tillmark.operators.grouping import aggregate_by_levels
from tillmark.operators.joins import lookup, pinned_lookup
from tillmark.sources.staging import USER_REGIONS, read_staged
from tillmark.star.dimensions import MASKED_NAME, Dimension
from tillmark.star.model import SalesModel, Source, open_model


class RegionScope(SalesModel):
    """A model filtered to the given regions, ignoring case and padding. Any analysis or measure can run on it.

    It exposes only the customers and products with an order line in those regions, and only masked customer names.
    """

    def __init__(self, model: SalesModel, regions: Sequence[str]):
        self.spark = model.spark
        self.window = model.window
        self._hot_keys = model._hot_keys
        self._model = model
        self._regions = regions

    def _is_visible(self) -> Column:
        return normalize_text("region").isin(
            [normalize_text(lit(region)) for region in self._regions]
        )

    def lines(self, *attributes: str) -> DataFrame:
        _deny_customer_name_access(attributes)
        return self._model.lines("region", *attributes).filter(self._is_visible())

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        _deny_customer_name_access(attributes)
        members_df = self._model.members(
            dimension, *(name for name in attributes if name in dimension.attributes)
        )
        visible_df = members_df.join(
            self.lines().select(dimension.key).distinct(), dimension.key, "semi"
        )
        return visible_df.select(dimension.key, *attributes)

    def flag_returns(self, orders_df: DataFrame) -> DataFrame:
        return self._model.flag_returns(orders_df)

    def product_history(self) -> DataFrame:
        return self._model.product_history().filter(self._is_visible())

    def targets(self) -> DataFrame:
        return self._model.targets().filter(self._is_visible())

    def for_reuse(self, *attributes: str) -> SalesModel:
        return RegionScope(self._model.for_reuse("region", *attributes), self._regions)


def _deny_customer_name_access(attributes: Sequence[str]) -> None:
    if "customer_name" in attributes:
        raise PermissionError(
            f"regional managers may not see customer_name: ask for {MASKED_NAME}"
        )


def _read_region_grants(spark: SparkSession, staging: str) -> DataFrame:
    """Read the distinct grants as `email` and `area` (the normalized region, or null if the grant has none)."""
    raw_df = read_staged(spark, staging, USER_REGIONS)
    grants_df = raw_df.select(
        normalize_text("email").alias("email"),
        nullif(normalize_text("region"), lit("")).alias("area"),
    )
    return grants_df.filter("email <> ''").distinct()


def scope_model_to_user(model: SalesModel, staging: str, email: str) -> SalesModel:
    """Return the model restricted to the regions granted to one manager."""
    user_grants_df = (
        _read_region_grants(model.spark, staging)
        .filter(col("email") == normalize_text(lit(email)))
        .dropna()
    )
    return RegionScope(model, [grant.area for grant in user_grants_df.collect()])


def user_scoped_kpis(
    spark: SparkSession, source: Source, staging: str | None = None
) -> DataFrame:
    """Compute each manager's KPIs over the regions granted to them.

    `staging` is the location of the access table and defaults to `source`. To avoid fanning out order lines per
    manager, orders and customers are counted by `footprint`, the set of granted regions they appear in. Each
    manager's totals are then summed over the footprints that overlap their grants.
    """
    grants_df = _read_region_grants(spark, staging or source)
    granted_lookup = pinned_lookup(
        grants_df.selectExpr("area", "true AS is_granted").dropna().distinct(), ["area"]
    )
    lines_df = (
        open_model(spark, source)
        .lines("region")
        .withColumn("area", normalize_text("region"))
    )
    keys_by_level = {
        "regions_visible": ["region"],
        "orders": ["order_id"],
        "customers": ["customer_key"],
    }
    region_set = sort_array(collect_set("area")).alias("footprint")
    members_df = aggregate_by_levels(
        lookup(lines_df, granted_lookup).filter("is_granted"),
        keys_by_level,
        region_set,
        *line_total_aggs(),
    )
    amount_aggs = sum_aggs("lines", "revenue", "profit")
    region_sets_df = members_df.groupBy("level", "footprint").agg(
        count("*").alias("members"), *amount_aggs
    )
    visible_df = (
        grants_df.join(
            region_sets_df.withColumn("area", explode("footprint")), "area", "left"
        )
        .drop("area")
        .distinct()
    )
    # An order may be only partly visible, so amounts are summed from the region-level rows.
    is_region_level = "level = 'regions_visible'"
    kpis_df = visible_df.groupBy("email").agg(
        *(
            null_to_zero(sum_if(f"level = '{name}'", "members")).alias(name)
            for name in keys_by_level
        ),
        null_to_zero(sum_if(is_region_level, "lines")).alias("lines"),
        *(sum_if(is_region_level, name).alias(name) for name in ("revenue", "profit")),
    )
    return conform_to_schema(
        kpis_df.withColumns(build_measures("margin_pct")),
        """email string, regions_visible bigint, lines bigint, orders bigint, customers bigint,
        revenue decimal(28,4), profit decimal(28,4), margin_pct double""",
    )
