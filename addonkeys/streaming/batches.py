"""The file source and micro-batch loop shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from addonkeys.runtime.scratch import materialize, scratch_scope
from addonkeys.sources.tables import get_schema_ddl

BatchProcessor = Callable[[DataFrame, int], None]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read a table's existing and new files as a stream with the declared schema.

    A backlog is processed in micro-batches of about ``batch_bytes``, each with at least one file.
    """
    reader = spark.readStream.schema(get_schema_ddl(name)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark ignores files that are more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    # The file source treats a plain path as a directory. A glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def start_batch_stream(
    stream_df: DataFrame,
    process_batch: BatchProcessor,
    folder: str,
    interval: str | None,
    preaggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch(df, commit_number)`` for each micro-batch.

    ``interval`` is the trigger interval, such as ``"1 minute"``. Without one, the query processes all
    available data and stops. ``preaggregate`` is applied to each batch before it is materialized.
    Commit numbers start at 1, and a batch replayed after a failure has the same rows and commit number.
    """
    spark = stream_df.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that it can be read repeatedly and joins have size statistics for it.
        with scratch_scope(spark):
            process_batch(
                materialize(
                    preaggregate(batch_df) if preaggregate else batch_df, spark
                ),
                batch_id + 1,
            )

    writer = stream_df.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
