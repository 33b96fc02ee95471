"""The customer, product and geography dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from tillmark.functions.text import mask_name
from tillmark.operators.ordering import with_row_numbers

MASKED_NAME = "customer_name_masked"


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per natural key. Conflicting attribute values resolve to the minimum."""

    table: str
    key: str
    natural_key: tuple[str, ...]
    descriptions: tuple[str, ...] = ()
    computed: tuple[str, ...] = ()
    numbered_by: tuple[str, ...] = ()

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.natural_key + self.descriptions + self.computed


CUSTOMER = Dimension(
    "dim_customer",
    "customer_key",
    ("customer_id",),
    ("customer_name", "segment"),
    (MASKED_NAME,),
)
PRODUCT = Dimension(
    "dim_product",
    "product_key",
    ("product_id",),
    ("product_name", "category", "sub_category"),
)
# Geography is an attribute of the order line, not the customer, and postal code alone is not a unique key.
GEOGRAPHY = Dimension(
    "dim_geography",
    "geography_key",
    ("country", "region", "state", "city", "postal_code"),
    numbered_by=("region", "state", "city", "postal_code", "country"),
)
DIMENSIONS = (CUSTOMER, PRODUCT, GEOGRAPHY)


def deduplicate_members(
    lines_df: DataFrame, dimension: Dimension, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate clean lines to one row per natural key, with the given descriptive attributes (all by default).

    `min` on a string column requires a sort within each task, so read large inputs under `use_small_splits`.
    """
    attributes = dimension.descriptions if attributes is None else attributes
    variants_df = lines_df.select(*dimension.natural_key, *attributes).distinct()
    if not attributes:
        return variants_df
    return variants_df.groupBy(*dimension.natural_key).agg(
        *(F.min(name).alias(name) for name in attributes)
    )


def find_conflicting_members(
    lines_df: DataFrame, dimension: Dimension, attributes: Sequence[str]
) -> DataFrame:
    """Return the `deduplicate_members` rows whose lines conflict on `attributes`. Null counts as a distinct value."""
    variants_df = lines_df.select(*dimension.natural_key, *attributes).distinct()
    min_aggs = (F.min(name).alias(name) for name in attributes)
    members_df = variants_df.groupBy(*dimension.natural_key).agg(
        *min_aggs, count("*").alias("_variants")
    )
    return members_df.filter("_variants > 1").drop("_variants")


def with_masked_name(members_df: DataFrame) -> DataFrame:
    """Add the masked name column if `customer_name` is present."""
    if "customer_name" not in members_df.columns:
        return members_df
    return members_df.withColumn(MASKED_NAME, mask_name("customer_name", "customer_id"))


def assign_surrogate_keys(
    members_df: DataFrame, dimension: Dimension, key_offset: int = 0
) -> DataFrame:
    """Build dimension table rows with consecutive surrogate keys starting at `key_offset` + 1."""
    sort_keys = [
        asc_nulls_last(name) for name in dimension.numbered_by or dimension.natural_key
    ]
    keyed_df = with_masked_name(
        with_row_numbers(members_df, sort_keys, dimension.key, key_offset)
    )
    return keyed_df.select(col(dimension.key).cast("int"), *dimension.attributes)
