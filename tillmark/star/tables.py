"""Warehouse table definitions: grain, unique keys and foreign keys."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tillmark.star.dimensions import CUSTOMER, GEOGRAPHY, PRODUCT, Dimension


@dataclass(frozen=True)
class StarTable:
    """A warehouse table. `parents` maps referenced tables to foreign key columns; `amount` is summed for audits."""

    name: str
    grain: str
    keys: tuple[tuple[str, ...], ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    amount: str | None = None


def _dimension_table(dimension: Dimension, grain: str) -> StarTable:
    return StarTable(
        dimension.table, grain, keys=((dimension.key,), dimension.natural_key)
    )


REJECTED = StarTable(
    "rejected", "One row per unusable order row, verbatim, with the reason."
)
ORDERS_CLEAN = StarTable(
    "orders_clean",
    "One row per usable order row, typed and repaired.",
    keys=(("order_line_key",),),
    amount="sales",
)
RETURNS_CLEAN = StarTable(
    "returns_clean",
    "One row per order named by a return notice.",
    keys=(("order_id",),),
)
DIM_DATE = StarTable(
    "dim_date", "One row per day of the reporting window.", keys=(("date_key",),)
)
DIM_CUSTOMER = _dimension_table(CUSTOMER, "One row per customer.")
DIM_PRODUCT = _dimension_table(PRODUCT, "One row per product.")
DIM_GEOGRAPHY = _dimension_table(
    GEOGRAPHY, "One row per place that a line was shipped to."
)
FACT_ORDER_LINE = StarTable(
    "fact_order_line",
    "One row per product line of an order; a product may appear twice on an order. Discount is a rate: never sum it.",
    keys=(("order_line_key",),),
    parents={
        DIM_DATE.name: "date_key",
        CUSTOMER.table: CUSTOMER.key,
        PRODUCT.table: PRODUCT.key,
        GEOGRAPHY.table: GEOGRAPHY.key,
    },
    amount="sales",
)
FACT_RETURN = StarTable(
    "fact_return",
    "One row per returned order. Joining it to the lines multiplies its totals: use their is_returned flag instead.",
    keys=(("order_id",),),
    parents={
        DIM_DATE.name: "date_key",
        CUSTOMER.table: CUSTOMER.key,
        GEOGRAPHY.table: GEOGRAPHY.key,
        FACT_ORDER_LINE.name: "order_id",
    },
    amount="order_sales",
)
FACT_TARGET = StarTable(
    "fact_target",
    "One row per region and year with an agreed revenue target.",
    keys=(("region", "year"),),
    amount="revenue_target",
)
# Replaces `orders_clean` in copies of the star schema whose users aren't allowed to access that table.
PRODUCT_HISTORY = StarTable(
    "product_history",
    "One row per region and description of a product, with its last date.",
)

STAR_TABLES = {
    table.name: table
    for table in (
        REJECTED,
        ORDERS_CLEAN,
        RETURNS_CLEAN,
        DIM_DATE,
        DIM_CUSTOMER,
        DIM_PRODUCT,
        DIM_GEOGRAPHY,
        FACT_ORDER_LINE,
        FACT_RETURN,
        FACT_TARGET,
    )
}
