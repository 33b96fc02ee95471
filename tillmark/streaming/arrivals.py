"""Streaming reads of incoming loads, and exactly-once writes to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmark.sources.staging import staging_schema
from tillmark.sources.warehouse import Warehouse

_LAST_BATCH_KEY = "last_batch"


def read_arrivals(
    spark: SparkSession,
    landing_path: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `landing_path`, using the staging table's declared schema."""
    reader = spark.readStream.schema(staging_schema(table, with_loads=True)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_path)


def deliver(
    stream_df: DataFrame,
    output_path: str,
    apply_batch: Callable[[Warehouse, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch of new or updated rows to the warehouse at `output_path` as a single release.

    Each release records its batch ID, so a batch replayed after a restart isn't applied twice. The query runs every
    `trigger_interval`, such as "10 minutes"; if omitted, it processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch_df.sparkSession, output_path)
        if batch_id <= warehouse.notes.get(_LAST_BATCH_KEY, -1):
            # A replayed batch must still be fully consumed, or Spark won't commit its aggregation state.
            batch_df.write.format("noop").mode("append").save()
            return
        apply_batch(warehouse, batch_df)
        warehouse.notes[_LAST_BATCH_KEY] = batch_id
        warehouse.publish()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_path}/_stream"
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
