"""Publish a view of the star schema for each role, with column-level and row-level security.

Customer names are protected by dropping the column, because filtering out customer rows would change every total.
Only the tables that differ for a role are copied, and roles with the same access share one copy. For all other
tables, the role's release references the star schema's own files. Grant a role read access only to the paths listed
in its release.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tillmark.operators.checks import count_orphans, require
from tillmark.operators.concurrency import run_concurrently
from tillmark.operators.frames import conform_to_schema, union_all
from tillmark.operators.joins import lookup, with_scalar_aggregates
from tillmark.operators.lineage import new_scratch_path
from tillmark.plans.rebuild import gated_star
from tillmark.plans.reconciliation import (
    RECONCILED_TOTALS,
    control_totals,
    note_reconciled,
)
from tillmark.plans.stages import SHEET_REPORTS
from tillmark.sources.warehouse import Warehouse
from tillmark.star.dimensions import GEOGRAPHY
from tillmark.star.model import WINDOW_NOTE_KEY, StarSales, get_reporting_window
from tillmark.star.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_ORDER_LINE,
    FACT_RETURN,
    FACT_TARGET,
    PRODUCT_HISTORY,
)

_SALES_FACTS = (FACT_ORDER_LINE, FACT_RETURN)
_PUBLISHED_TABLES = (
    DIM_DATE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_GEOGRAPHY,
    *_SALES_FACTS,
    FACT_TARGET,
)


@dataclass(frozen=True)
class Role:
    """A role's access rules. `regions=None` grants access to all rows, including those with a null region."""

    name: str
    sees_names: bool = False
    regions: tuple[str, ...] | None = None


ROLES = (
    Role("commercial", sees_names=True),
    Role("restricted"),
    Role("west_manager", regions=("West",)),
)


def _filter_to_regions(model: Warehouse, regions: Sequence[str]) -> None:
    for table in (DIM_GEOGRAPHY, FACT_TARGET):
        if table.name in model.tables:
            model.write(
                table.name,
                model.read(table.name).filter(col("region").isin(list(regions))),
                table.grain,
            )
    geography_lookup = model.as_lookup(
        DIM_GEOGRAPHY.name, [GEOGRAPHY.key], "true AS is_visible"
    )
    for fact in _SALES_FACTS:
        model.write(
            fact.name,
            lookup(model.read(fact.name), geography_lookup)
            .filter("is_visible")
            .drop("is_visible"),
            fact.grain,
        )


def _exposes_customer_names(model: Warehouse) -> bool:
    return any("customer_name" in model.read(table).columns for table in model.tables)


def _validate_role_access(model: Warehouse, role: Role) -> None:
    require(
        _exposes_customer_names(model) == role.sees_names,
        f"customer names are wrongly shown to or hidden from {role.name}",
    )
    if role.regions is None:
        return
    geography_df = model.read(DIM_GEOGRAPHY.name)
    unauthorized_count = geography_df.filter(
        isnull("region") | ~col("region").isin(list(role.regions))
    ).count()
    parent_lookups = {
        DIM_GEOGRAPHY.name: model.as_lookup(DIM_GEOGRAPHY.name, [GEOGRAPHY.key])
    }
    unauthorized_count += sum(
        count_orphans(model.read(fact.name), parent_lookups)["any"]
        for fact in _SALES_FACTS
    )
    require(
        unauthorized_count == 0,
        f"{role.name} would see {unauthorized_count} rows of other regions",
    )


def _reconcile_role_lines(
    star: Warehouse, model: Warehouse, regions: Sequence[str]
) -> None:
    """Reconcile the role's order line totals with the star schema, filtered by region name instead of geography key."""
    role_lines_df = model.read(FACT_ORDER_LINE.name)
    star_lines_df = star.read(FACT_ORDER_LINE.name).filter(
        col("region").isin(list(regions))
    )
    actual, expected = run_concurrently(
        star.spark,
        [
            partial(control_totals, role_lines_df),
            partial(control_totals, star_lines_df),
        ],
    )
    require(
        actual == expected,
        f"the role's lines total {actual} where the star has {expected}",
    )
    note_reconciled(model, actual)


def _build_product_history(star: Warehouse, regions: Sequence[str] | None) -> DataFrame:
    """Build the product history that analyses use in place of the clean lines, which would expose customer names."""
    history_df = StarSales(star).product_history()
    visible_df = (
        history_df
        if regions is None
        else history_df.filter(col("region").isin(list(regions)))
    )
    return visible_df.groupBy(*history_df.drop("order_date").columns).agg(
        F.max("order_date").alias("order_date")
    )


def _write_common_tables(
    star: Warehouse, roles: Sequence[Role], root: str
) -> Warehouse:
    """Write the region-independent tables that at least one of the given roles needs."""
    common = Warehouse(star.spark, root)
    if any(role.regions is None for role in roles):
        common.write(
            PRODUCT_HISTORY.name,
            _build_product_history(star, None),
            PRODUCT_HISTORY.grain,
        )
    if not all(role.sees_names for role in roles):
        common.write(
            DIM_CUSTOMER.name,
            star.read(DIM_CUSTOMER.name).drop("customer_name"),
            DIM_CUSTOMER.grain,
        )
    return common


def publish_role(
    star: Warehouse, role: Role, output: str, common: Warehouse | None = None
) -> Warehouse:
    """Validate and publish a role's view of the star schema at `<output>/<role>`. Any job can use it as its source."""
    model = Warehouse(star.spark, f"{output}/{role.name}")
    common = common or _write_common_tables(star, [role], model.root)
    table_names = [
        *(table.name for table in _PUBLISHED_TABLES),
        *(SHEET_REPORTS if role.regions is None else ()),
    ]
    model.tables = {
        name: star.tables[name] for name in table_names if name in star.tables
    }
    model.notes = {
        WINDOW_NOTE_KEY: asdict(get_reporting_window(star)),
        RECONCILED_TOTALS: star.notes[RECONCILED_TOTALS],
    }
    if not role.sees_names:
        model.tables[DIM_CUSTOMER.name] = common.tables[DIM_CUSTOMER.name]
    if role.regions is None:
        model.tables[PRODUCT_HISTORY.name] = common.tables[PRODUCT_HISTORY.name]
    else:
        model.write(
            PRODUCT_HISTORY.name,
            _build_product_history(star, role.regions),
            PRODUCT_HISTORY.grain,
        )
        _filter_to_regions(model, role.regions)
        _reconcile_role_lines(star, model, role.regions)
    _validate_role_access(model, role)
    model.publish()
    return model


def _summarize_role(model: Warehouse, role: Role) -> DataFrame:
    line_totals_df = model.read(FACT_ORDER_LINE.name).selectExpr(
        "count(*) AS line_rows", "sum(sales) AS revenue", "sum(profit) AS profit"
    )
    tables_by_alias = {
        "customer_rows": DIM_CUSTOMER,
        "geography_rows": DIM_GEOGRAPHY,
        "return_rows": FACT_RETURN,
    }
    row_count_dfs = (
        model.read(table.name).selectExpr(f"count(*) AS {alias}")
        for alias, table in tables_by_alias.items()
    )
    role_columns = {
        "role": lit(role.name),
        "customer_names_visible": lit(_exposes_customer_names(model)),
    }
    return conform_to_schema(
        with_scalar_aggregates(line_totals_df, *row_count_dfs).withColumns(
            role_columns
        ),
        """role string, customer_names_visible boolean, customer_rows bigint, geography_rows bigint,
        line_rows bigint, return_rows bigint, revenue decimal(28,4), profit decimal(28,4)""",
    )


def publish_role_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    roles: Sequence[Role] = ROLES,
) -> DataFrame:
    """Publish a star schema per role, building it first if `source` is staging, and summarize each role's access."""
    output = output or new_scratch_path(spark, "roles")
    star = gated_star(spark, source, f"{output}/star", with_targets=False)
    common = _write_common_tables(star, roles, f"{output}/common")
    models = run_concurrently(
        spark, [partial(publish_role, star, role, output, common) for role in roles]
    )
    return union_all(
        _summarize_role(model, role) for model, role in zip(models, roles, strict=True)
    )
