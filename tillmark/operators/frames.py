"""Small helpers for shaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match a DDL schema."""
    return df.to(StructType.fromDDL(schema))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark can read without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def explode_literals(values: Iterable) -> Column:
    """Return a column that explodes a short list of literals into one row per value."""
    return explode(lit(list(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def aggregate_and_unpivot(
    df: DataFrame, label_col: str, aggregates: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute multiple SQL aggregates in one pass and unpivot them into rows.

    `aggregates` maps each output row's `label_col` value to a mapping of column names to SQL expressions.
    """
    structs_sql = ", ".join(
        f"struct('{label}' AS {label_col}, {', '.join(f'{sql} AS {column}' for column, sql in column_exprs.items())})"
        for label, column_exprs in aggregates.items()
    )
    return df.selectExpr(f"array({structs_sql}) AS records").select(inline("records"))
