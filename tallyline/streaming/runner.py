"""File sources, sinks and query lifecycle management for streaming jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallyline.sources.readers import strip_carriage_return
from tallyline.sources.stored import KeyedTable


def arriving_lines(
    spark: SparkSession, inbox: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream text files under `inbox` recursively into a `line` column. See `arriving_rows` for `max_batch_bytes`."""
    raw_df = _stream_reader(spark, max_batch_bytes).text(
        inbox, lineSep="\n", recursiveFileLookup=True
    )
    return raw_df.select(strip_carriage_return(F.col("value")).alias("line"))


def arriving_rows(
    spark: SparkSession, inbox: str, schema: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files under `inbox` recursively.

    `max_batch_bytes` splits a backlog into micro-batches. Omit it for jobs that need complete deliveries in order.
    """
    return (
        _stream_reader(spark, max_batch_bytes)
        .schema(schema)
        .parquet(inbox, recursiveFileLookup=True)
    )


def _stream_reader(
    spark: SparkSession, max_batch_bytes: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else spark.readStream
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with named writers and a `read` function that returns its current result."""

    folder: str
    writers: Mapping[str, DataStreamWriter]
    read: Callable[[], DataFrame]

    @contextmanager
    def running(self, **trigger) -> Iterator[list[StreamingQuery]]:
        """Start or resume all writers with a trigger such as `availableNow=True`, and stop them on context exit."""
        with ExitStack() as stack:
            queries = []
            for name, writer in self.writers.items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{self.folder}/checkpoints/{name}"
                    )
                )
                stack.callback(queries[-1].stop)
            yield queries

    def drain(self) -> int:
        """Process all new input since the last run, then stop and return the number of non-empty micro-batches."""
        with self.running(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()
        return max(
            sum(progress.numInputRows > 0 for progress in query.recentProgress)
            for query in queries
        )

    def follow(self, interval: str) -> None:
        """Process new files every `interval`, such as '1 minute'. If one writer fails or is stopped, all stop."""
        with self.running(processingTime=interval) as queries:
            while not any(query.awaitTermination(timeout=1) for query in queries):
                continue


def foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[str, DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch(batch_name, batch_df)`. A retried micro-batch keeps the same name."""
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(f"batch-{batch_id}", batch_df)
    )


def upsert_writer(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts the updated rows of a streaming aggregation in each micro-batch."""

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        if batch_name in table.batches():
            # The batch is already committed, but Spark only saves the aggregation state if its rows are consumed again.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_name, batch_df)

    return foreach_batch_writer(aggregated_df, process_batch).outputMode("update")


def append_writer(
    stream_df: DataFrame, path: str, file_format: str = "parquet"
) -> DataStreamWriter:
    """Return a writer for Spark's file sink, whose metadata log gives readers exactly-once semantics."""
    return stream_df.writeStream.format(file_format).option("path", path)
