"""Staging tables for the raw extracts. Source columns are stored as strings, so bad values don't fail the load."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.checks import require
from tillmark.sources.warehouse import Warehouse

ORDERS = "staging_orders"
RETURNS = "staging_returns"
TARGETS = "staging_targets"
REGION_MAP = "region_map"
USER_REGIONS = "user_regions"

# Columns of the orders extract, in source field order.
ORDER_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country_region",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
)

TEXT_COLUMNS = {
    ORDERS: ORDER_COLUMNS,
    RETURNS: ("return_status", "order_id"),
    TARGETS: ("region", "year", "revenue_target", "units", "owner"),
    REGION_MAP: ("raw_region", "region"),
    USER_REGIONS: ("email", "region"),
}

# Audit columns on orders and returns from nightly loads: the load ID and load timestamp (UTC).
LOAD_COLUMNS = {"load_id": "bigint", "loaded_at": "timestamp_ntz"}


def staging_schema(table: str, with_loads: bool = False) -> str:
    """Return the staging table's declared schema as a DDL string."""
    column_types = dict.fromkeys(TEXT_COLUMNS[table], "string") | (
        LOAD_COLUMNS if with_loads else {}
    )
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def _get_table_paths(spark: SparkSession, staging: str, table: str) -> list[str]:
    layer = Warehouse(spark, staging)
    return (
        layer.tables[table].paths
        if table in layer.tables
        else [f"{staging}/{table}.parquet"]
    )


def read_staged(spark: SparkSession, staging: str, table: str) -> DataFrame:
    """Read a staging table and validate that it has all the expected string columns.

    `staging` is either a published staging layer or a plain directory containing `<table>.parquet`.
    """
    df = spark.read.parquet(*_get_table_paths(spark, staging, table))
    column_types = dict(df.dtypes)
    invalid_columns = [
        name for name in TEXT_COLUMNS[table] if column_types.get(name) != "string"
    ]
    require(
        not invalid_columns,
        f"{table} in {staging} lacks the text columns {', '.join(invalid_columns)}",
    )
    return df


def compute_fingerprint(spark: SparkSession, staging: str, *tables: str) -> str:
    """Return a short hash of the given staging tables' file paths, sizes and modification times."""
    paths = [
        path for table in tables for path in _get_table_paths(spark, staging, table)
    ]
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
