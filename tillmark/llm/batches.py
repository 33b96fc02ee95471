"""Helpers for running numpy code in Spark tasks on size-limited slices of Arrow batches.

A `func` callback takes one Arrow array per input column and returns one array or list per output column.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are tens of times larger than the input text; this slice size keeps them in the CPU cache.
SLICE_BYTES = 1 << 19

Columns = Sequence[pa.Array]


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint), max_bytes)
        yield from _split_batch(batch.slice(midpoint), max_bytes)
    elif batch.num_rows:
        yield batch


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    if pa.types.is_struct(arrow_type):
        field_arrays = [
            _to_arrow_array(column, field.type)
            for column, field in zip(values, arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(field_arrays, fields=list(arrow_type))
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def computed(
    func: Callable, return_type: str, *inputs: Column, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `func` as an Arrow UDF that produces one value of `return_type` per input row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _split_batch(
                pa.RecordBatch.from_struct_array(batch), slice_bytes
            ):
                yield _to_arrow_array(func(*batch_slice.columns), arrow_type)

    return arrow_udf(run, spark_type)(
        struct(*(column.alias(f"input_{index}") for index, column in enumerate(inputs)))
    )


def with_computed_columns(
    df: DataFrame, func: Callable, schema: str, *inputs: Column
) -> DataFrame:
    """Add the `schema` columns computed by `func`, replacing existing columns with the same names."""
    return with_struct_fields(df, computed(func, schema, *inputs))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. Using a generator prevents a downstream filter from evaluating it twice."""
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, fields)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[Columns]], Iterable[Sequence]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each partition's slices to any number of output slices, allowing `func` to keep state between them."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice.columns
            for batch in batches
            for batch_slice in _split_batch(batch, slice_bytes)
        ):
            yield pa.RecordBatch.from_struct_array(_to_arrow_array(columns, arrow_type))

    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame, func: Callable, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Map each slice to any number of output rows."""
    return map_partitions(
        df, lambda slices: (func(*columns) for columns in slices), schema, slice_bytes
    )


def map_groups(
    df: DataFrame, group_key: Column, func: Callable, schema: str
) -> DataFrame:
    """Like `map_slices`, but each slice holds complete groups, whose row offsets are the first argument to `func`.

    `group_key` must be a non-null long, and the caller must limit the group size. Processing many small groups in
    one call is much cheaper than `applyInArrow`.
    """

    def run(slices: Iterator[Columns]) -> Iterator[Sequence]:
        for keys, *columns in _iter_complete_groups(slices):
            yield func(find_run_offsets(keys.to_numpy()), *columns)

    keyed_df = df.select(group_key.alias("_group"), "*")
    return map_partitions(
        keyed_df.repartition("_group").sortWithinPartitions("_group"), run, schema
    )


def _iter_complete_groups(slices: Iterator[Columns]) -> Iterator[Columns]:
    pending_group = None
    for columns in slices:
        if pending_group is not None:
            columns = [pa.concat_arrays(pair) for pair in zip(pending_group, columns)]
        last_group_start = find_run_offsets(columns[0].to_numpy())[-2]
        if last_group_start:
            yield [column[:last_group_start] for column in columns]
        pending_group = [column[last_group_start:] for column in columns]
    if pending_group is not None:
        yield pending_group


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by `len(keys)`."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True][: len(keys) + 1])
