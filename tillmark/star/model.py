"""The sales model used by every analysis: order line facts enriched with the requested dimension attributes.

A model reads either a published star schema or, for ad hoc queries, the staging tables, which are cleaned on the
fly. Both produce the same results.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Sequence
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, trim

from tillmark.functions.measures import line_total_aggs, rollup_aggs
from tillmark.operators.blocks import (
    BLOCK_COLUMN,
    BUCKET_COLUMN,
    BucketedBlocks,
    is_large_row_count,
    read_order_block_id,
    joining_in_blocks,
    read_in_small_splits,
    sized_tasks,
    store_blocks,
    estimate_task_count,
)
from tillmark.operators.concurrency import run_concurrently
from tillmark.operators.frames import create_local_dataframe
from tillmark.operators.joins import (
    HotKeys,
    LookupTable,
    aggregate_per_key,
    get_broadcast_threshold,
    fits_broadcast,
    lookup,
    lookup_in_blocks,
    pinned_lookup,
    sum_and_count_distinct,
)
from tillmark.operators.lineage import COMPRESSION_CODEC, spill
from tillmark.policy import DEFAULT_WINDOW, ReportingWindow
from tillmark.sources.staging import ORDERS, RETURNS, read_staged
from tillmark.sources.warehouse import Warehouse
from tillmark.star.calendar import in_years, with_date_attributes
from tillmark.star.cleaning import classify_orders, clean_lines, clean_return_notices
from tillmark.star.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    MASKED_NAME,
    PRODUCT,
    Dimension,
    find_conflicting_members,
    deduplicate_members,
    with_masked_name,
)
from tillmark.star.facts import AMOUNTS
from tillmark.star.tables import (
    FACT_ORDER_LINE,
    FACT_TARGET,
    ORDERS_CLEAN,
    PRODUCT_HISTORY,
)
from tillmark.star.targets import classify_targets, read_mapped_sheet, target_facts

# Warehouse metadata key that stores the reporting window.
WINDOW_NOTE_KEY = "window"

_PRODUCT_HISTORY_COLUMNS = ("region", *PRODUCT.attributes, "order_date")
_NATURAL_KEY_COLUMNS = {
    "date_key": "order_date",
    CUSTOMER.key: "customer_id",
    PRODUCT.key: "product_id",
}
_LOOKUP_ATTRIBUTES = (
    *CUSTOMER.descriptions,
    *CUSTOMER.computed,
    *PRODUCT.descriptions,
    "is_returned",
)


def get_reporting_window(warehouse: Warehouse) -> ReportingWindow:
    return ReportingWindow(**warehouse.notes.get(WINDOW_NOTE_KEY, {}))


class SalesModel(ABC):
    spark: SparkSession
    window: ReportingWindow
    _hot_keys: HotKeys

    @abstractmethod
    def lines(self, *attributes: str) -> DataFrame:
        """Return one row per order line, with the requested calendar, dimension or line attributes.

        `order_id`, `date_key`, `customer_key`, `product_key` and the amounts are always included. Customer and
        product keys are opaque identifiers: don't rely on their values or ordering.
        """

    @abstractmethod
    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Return one row per customer or product, with its key and the requested attributes."""

    @abstractmethod
    def product_history(self) -> DataFrame:
        """Return product attributes as recorded on the order lines, by `region` and `order_date`."""

    @abstractmethod
    def targets(self) -> DataFrame:
        """Return the `revenue_target` for each `region` and `year` that has one."""

    def describe(
        self, df: DataFrame, dimension: Dimension, *attributes: str
    ) -> DataFrame:
        """Join dimension attributes to rows already aggregated by customer or product, which avoids key skew."""
        return df.join(self.members(dimension, *attributes), dimension.key)

    def flag_returns(self, orders_df: DataFrame) -> DataFrame:
        """Add `is_returned` to rows that are already aggregated within orders."""
        flags_df = (
            self.lines("is_returned")
            .filter("is_returned")
            .select("order_id", "is_returned")
            .distinct()
        )
        return _fill_null_return_flag(orders_df.join(flags_df, "order_id", "left"))

    def totals(
        self, *attributes: str, years: Sequence[int] = (), **derived_cols: Column
    ) -> DataFrame:
        """Aggregate the additive measures, grouped by attributes and by columns derived from line amounts.

        If `years` is given, only those years are included, and a published star schema skips reading the others.
        """
        lines_df = (
            self.lines(*attributes).filter(in_years(*years))
            if years
            else self.lines(*attributes)
        )
        return (
            lines_df.withColumns(derived_cols)
            .groupBy(*attributes, *derived_cols)
            .agg(*line_total_aggs())
        )

    @property
    def size(self) -> int:
        """The number of order lines, possibly a slight overestimate."""
        return self._hot_keys.row_count

    def per(
        self,
        key: str,
        lines_df: DataFrame,
        agg_func: Callable[[DataFrame], DataFrame],
        copies: int = 1,
    ) -> DataFrame:
        """Aggregate this model's lines per order or customer in bounded memory; see `aggregate_per_key`."""
        return aggregate_per_key(lines_df, key, agg_func, self._hot_keys, copies)

    def with_customers(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        sum_cols: Sequence[str],
        copies: int = 1,
    ) -> DataFrame:
        """Compute sums and a distinct `customers` count per group in bounded memory; see `sum_and_count_distinct`."""
        aggregated_df = sum_and_count_distinct(
            df, group_cols, sum_cols, CUSTOMER.key, self._hot_keys, copies
        )
        return aggregated_df.withColumnRenamed("distinct", "customers")

    def for_reuse(self, *attributes: str) -> "SalesModel":
        """Return a model optimized for repeated reads. Only the requested attributes are guaranteed to be available."""
        return self


class StarSales(SalesModel):
    """Sales model backed by a star schema. Dimensions are joined only for attributes missing from the fact table."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.window = get_reporting_window(warehouse)
        self._warehouse = warehouse
        self._facts = warehouse.read(FACT_ORDER_LINE.name)
        self._hot_keys = HotKeys(self._facts, from_files=True)

    def lines(self, *attributes: str) -> DataFrame:
        lookups = [
            self._warehouse.as_lookup(dimension.table, [dimension.key], *names)
            for dimension, names in self._to_join(attributes).items()
        ]
        return lookup(
            with_date_attributes(self._facts, self.window, *attributes),
            *lookups,
            keys_like=self._hot_keys,
        )

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        return self._warehouse.read(dimension.table).select(dimension.key, *attributes)

    def product_history(self) -> DataFrame:
        table = (
            PRODUCT_HISTORY
            if PRODUCT_HISTORY.name in self._warehouse.tables
            else ORDERS_CLEAN
        )
        return self._warehouse.read(table.name).select(*_PRODUCT_HISTORY_COLUMNS)

    def targets(self) -> DataFrame:
        if FACT_TARGET.name not in self._warehouse.tables:
            return create_local_dataframe(
                self.spark, [], "region string, year int, revenue_target decimal(16,2)"
            )
        return self._warehouse.read(FACT_TARGET.name)

    def totals(
        self, *attributes: str, years: Sequence[int] = (), **derived_cols: Column
    ) -> DataFrame:
        """Pre-aggregate by key before joining dimensions too large to broadcast, to avoid shuffling the lines."""
        large_dimensions = {
            dimension: names
            for dimension, names in self._to_join(attributes).items()
            if self._warehouse.size(dimension.table)
            > get_broadcast_threshold(self.spark)
        }
        if not large_dimensions:
            return super().totals(*attributes, years=years, **derived_cols)
        pre_join_attrs = [
            name
            for name in attributes
            if not any(name in names for names in large_dimensions.values())
        ]
        pre_agg_cols = dict.fromkeys(
            [*(dimension.key for dimension in large_dimensions), *pre_join_attrs]
        )
        subtotals_df = super().totals(*pre_agg_cols, years=years, **derived_cols)
        for dimension, names in large_dimensions.items():
            subtotals_df = self.describe(subtotals_df, dimension, *names)
        return subtotals_df.groupBy(*attributes, *derived_cols).agg(*rollup_aggs())

    def _to_join(self, attributes: Sequence[str]) -> dict[Dimension, tuple[str, ...]]:
        missing_attrs = [name for name in attributes if name not in self._facts.columns]
        return {
            dimension: names
            for dimension in DIMENSIONS
            if (names := _filter_known_names(missing_attrs, dimension.attributes))
        }


class StagedSalesModel(SalesModel):
    """Sales model backed by the staging tables. Uses natural keys to avoid sorting and surrogate key assignment."""

    def __init__(
        self,
        spark: SparkSession,
        staging: str,
        window: ReportingWindow,
        materialized_df: DataFrame | None = None,
    ):
        self.spark = spark
        self.window = window
        self._staging = staging
        self._is_stored = materialized_df is not None
        self._files = (
            materialized_df if self._is_stored else read_staged(spark, staging, ORDERS)
        )
        self._clean = (
            materialized_df
            if self._is_stored
            else clean_lines(classify_orders(self._files, window))
        )
        raw_keys_df = self._files.withColumns(
            {dim.key: trim(*dim.natural_key) for dim in (CUSTOMER, PRODUCT)}
        )
        self._hot_keys = HotKeys(raw_keys_df, from_files=True)
        self._lookups: dict[Hashable, LookupTable] = {}

    def lines(self, *attributes: str) -> DataFrame:
        if not self._is_stored and is_large_row_count(self.size):
            return self._many_lines(attributes)
        lines_df = self._as_written(attributes).drop(*_LOOKUP_ATTRIBUTES)
        return _fill_null_return_flag(
            lookup(lines_df, *self._tables(attributes), keys_like=self._hot_keys)
        )

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        descriptive_attrs = _filter_known_names(
            _with_source_attributes(attributes), dimension.descriptions
        )
        members_df = with_masked_name(
            deduplicate_members(self._clean, dimension, descriptive_attrs)
        )
        return members_df.selectExpr(
            f"{dimension.natural_key[0]} AS {dimension.key}", *attributes
        )

    def describe(
        self, df: DataFrame, dimension: Dimension, *attributes: str
    ) -> DataFrame:
        if attributes == dimension.natural_key:
            return df.withColumn(attributes[0], col(dimension.key))
        if is_large_row_count(self.size):
            return df.join(
                self._descriptions(dimension, attributes).table, dimension.key
            )
        return super().describe(df, dimension, *attributes)

    def flag_returns(self, orders_df: DataFrame) -> DataFrame:
        """Join the return flags, choosing a join strategy that avoids reshuffling the orders where possible.

        Partitions sized for the order lines can hash their share of the flags in memory. Skewed orders aren't
        partitioned that way, so they use a sort-merge join, which can spill to disk.
        """
        return_flags = self._returns()
        if fits_broadcast(return_flags):
            join_hint = "broadcast"
        elif (
            return_flags.table.count() <= self.size
            and self._hot_keys.of("order_id").isEmpty()
        ):
            join_hint = "shuffle_hash"
        else:
            join_hint = "merge"
        return _fill_null_return_flag(
            orders_df.join(return_flags.table.hint(join_hint), "order_id", "left")
        )

    def product_history(self) -> DataFrame:
        return self._clean.select(*_PRODUCT_HISTORY_COLUMNS)

    def targets(self) -> DataFrame:
        return target_facts(
            classify_targets(read_mapped_sheet(self.spark, self._staging))
        )

    def totals(
        self, *attributes: str, years: Sequence[int] = (), **derived_cols: Column
    ) -> DataFrame:
        """Total by product attributes in one scan with no join: aggregate per product, then resolve the attributes."""
        product_attrs = _filter_known_names(attributes, PRODUCT.descriptions)
        if not product_attrs or _filter_known_names(
            _with_source_attributes(attributes), (*CUSTOMER.descriptions, "is_returned")
        ):
            return super().totals(*attributes, years=years, **derived_cols)
        group_cols = [*attributes, *derived_cols]
        # Product attributes are resolved from the lines of all years, so the year filter is applied last.
        pre_agg_cols = list(
            dict.fromkeys([PRODUCT.key, *group_cols, *(["year"] if years else [])])
        )
        subtotals_df = (
            self._as_written(pre_agg_cols)
            .withColumns(derived_cols)
            .groupBy(*pre_agg_cols)
            .agg(*line_total_aggs())
        )
        if set(pre_agg_cols) <= {PRODUCT.key, *PRODUCT.attributes}:
            min_aggs = (F.min(name).alias(name) for name in pre_agg_cols[1:])
            resolved_df = subtotals_df.groupBy(PRODUCT.key).agg(
                *min_aggs, *rollup_aggs()
            )
        else:
            product_window = Window.partitionBy(PRODUCT.key)
            resolved_df = subtotals_df.withColumns(
                {name: F.min(name).over(product_window) for name in product_attrs}
            )
        return (
            (resolved_df.filter(col("year").isin(*years)) if years else resolved_df)
            .groupBy(*group_cols)
            .agg(*rollup_aggs())
        )

    def for_reuse(self, *attributes: str) -> SalesModel:
        if self._is_stored:
            return self
        required_cols = (
            "order_id",
            "order_date",
            "customer_id",
            "product_id",
            *AMOUNTS,
            *_with_source_attributes(attributes),
        )
        lines_df = self._clean.select(
            *_filter_known_names(required_cols, self._clean.columns)
        )
        if not (
            _filter_known_names(attributes, _LOOKUP_ATTRIBUTES)
            and is_large_row_count(self.size)
        ):
            return StagedSalesModel(
                self.spark, self._staging, self.window, spill(lines_df)
            )
        blocks = store_blocks(
            lines_df.withColumn(BLOCK_COLUMN, read_order_block_id()),
            estimate_task_count(self.spark, self.size),
        )
        return _BucketedSalesModel(
            self._staging,
            self.window,
            blocks,
            _filter_known_names(attributes, _LOOKUP_ATTRIBUTES),
        )

    @cached_property
    def _clean_in_small_splits(self) -> DataFrame:
        staged_df = read_in_small_splits(
            self.spark, partial(read_staged, staging=self._staging, table=ORDERS)
        )
        return clean_lines(classify_orders(staged_df, self.window))

    def _many_lines(self, attributes: Sequence[str]) -> DataFrame:
        """Return lines for a large input, overriding product attributes only for products with conflicting values.

        The few corrections can usually be broadcast, whereas joining the full catalogue would sort all lines by product.
        """
        product_attrs = _filter_known_names(attributes, PRODUCT.descriptions)
        drop_cols = (name for name in _LOOKUP_ATTRIBUTES if name not in product_attrs)
        lines_df = self._keyed(self._clean_in_small_splits, attributes).drop(*drop_cols)
        if product_attrs:
            aliases = {name: f"_written_{name}" for name in product_attrs}
            joined_df = lookup(
                lines_df.withColumnsRenamed(aliases),
                self._corrections(product_attrs),
                keys_like=self._hot_keys,
            )
            lines_df = joined_df.withColumns(
                {name: coalesce(name, aliases[name]) for name in aliases}
            ).drop(*aliases.values())
        remaining_attrs = [name for name in attributes if name not in product_attrs]
        return _fill_null_return_flag(
            lookup(lines_df, *self._tables(remaining_attrs), keys_like=self._hot_keys)
        )

    def _tables(self, attributes: Sequence[str]) -> list[LookupTable]:
        loaders = [
            partial(self._descriptions, dimension, requested_attrs)
            for dimension in (CUSTOMER, PRODUCT)
            if (
                requested_attrs := _filter_known_names(
                    attributes, dimension.descriptions + dimension.computed
                )
            )
        ]
        return run_concurrently(
            self.spark,
            [*loaders, self._returns] if "is_returned" in attributes else loaders,
        )

    def _as_written(self, attributes: Sequence[str]) -> DataFrame:
        """Return lines with their source attribute values, which may differ from the customer and product dimensions."""
        return self._keyed(self._clean, attributes)

    def _keyed(self, lines_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        key_exprs = (
            f"{source} AS {key}" for key, source in _NATURAL_KEY_COLUMNS.items()
        )
        return with_date_attributes(
            lines_df.selectExpr("*", *key_exprs), self.window, *attributes
        )

    def _descriptions(
        self, dimension: Dimension, attributes: tuple[str, ...]
    ) -> LookupTable:
        if attributes not in self._lookups:
            self._lookups[attributes] = _sized_lookup(
                self.members(dimension, *attributes), dimension.key, self.size
            )
        return self._lookups[attributes]

    def _corrections(self, attributes: tuple[str, ...]) -> LookupTable:
        if (PRODUCT, attributes) not in self._lookups:
            conflicts_df = find_conflicting_members(
                self._clean, PRODUCT, attributes
            ).toDF(PRODUCT.key, *attributes)
            self._lookups[PRODUCT, attributes] = _sized_lookup(
                conflicts_df, PRODUCT.key, self.size
            )
        return self._lookups[PRODUCT, attributes]

    def _returns(self) -> LookupTable:
        if RETURNS not in self._lookups:
            staged_df = read_staged(self.spark, self._staging, RETURNS)
            flags_df = (
                clean_return_notices(staged_df)
                .selectExpr("order_id", "true AS is_returned")
                .distinct()
            )
            self._lookups[RETURNS] = _sized_lookup(
                flags_df, "order_id", staged_df.count()
            )
        return self._lookups[RETURNS]


class _BucketedSalesModel(StagedSalesModel):
    """Large staged input, materialized for reuse. Lookups too large to broadcast are joined once, not on every read."""

    def __init__(
        self,
        staging: str,
        window: ReportingWindow,
        blocks: BucketedBlocks,
        available_attrs: tuple[str, ...],
    ):
        super().__init__(blocks.rows.sparkSession, staging, window, blocks.rows)
        self._block_count = blocks.count
        self._offered = available_attrs
        self._described: DataFrame | None = None
        self._lock = Lock()

    def lines(self, *attributes: str) -> DataFrame:
        requested_attrs = _filter_known_names(attributes, self._offered)
        with self._lock:
            if self._described is None and not all(
                map(fits_broadcast, self._tables(requested_attrs))
            ):
                base_lines = BucketedBlocks(
                    self._as_written(()).drop(*_LOOKUP_ATTRIBUTES), self._block_count
                )
                enriched_df = lookup_in_blocks(base_lines, *self._tables(self._offered))
                with joining_in_blocks(self.spark):
                    self._described = spill(
                        enriched_df.drop(*_NATURAL_KEY_COLUMNS), codec=COMPRESSION_CODEC
                    )
        if self._described is None:
            return super().lines(*attributes).drop(BLOCK_COLUMN, BUCKET_COLUMN)
        drop_cols = [name for name in self._offered if name not in attributes]
        base_lines = self._keyed(self._described.drop(*drop_cols), attributes)
        remaining_attrs = [name for name in attributes if name not in self._offered]
        return _fill_null_return_flag(
            lookup(base_lines, *self._tables(remaining_attrs), keys_like=self._hot_keys)
        )


Source = str | SalesModel
"""The path to a published star schema or to the staging tables, or an existing model."""


def open_model(
    spark: SparkSession, source: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> SalesModel:
    """Open a sales model. `window` applies only to staging tables; a star schema uses the window it was built with."""
    if isinstance(source, SalesModel):
        return source
    warehouse = Warehouse(spark, source)
    return (
        StarSales(warehouse)
        if FACT_ORDER_LINE.name in warehouse.tables
        else StagedSalesModel(spark, source, window)
    )


def _sized_lookup(
    table: DataFrame, join_key: str, source_row_count: int
) -> LookupTable:
    with sized_tasks(table.sparkSession, source_row_count):
        return pinned_lookup(table, [join_key])


def _fill_null_return_flag(df: DataFrame) -> DataFrame:
    return df.fillna(False, "is_returned") if "is_returned" in df.columns else df


def _filter_known_names(names: Sequence[str], known: Sequence[str]) -> tuple[str, ...]:
    return tuple(name for name in known if name in names)


def _with_source_attributes(attributes: Sequence[str]) -> tuple[str, ...]:
    return (
        (*attributes, "customer_name")
        if MASKED_NAME in attributes
        else tuple(attributes)
    )
