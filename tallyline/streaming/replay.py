"""Replay stored tables through a streaming job as a series of deliveries, for backfills or testing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.times import epoch_seconds
from tallyline.sources import paths
from tallyline.streaming.runner import StreamJob, arriving_rows
from tallyline.workspace import temporary_folder

NUM_DELIVERIES = 3


class Feed:
    """A table partitioned into numbered deliveries that are published to `stream` one at a time."""

    def __init__(self, rows: DataFrame, number: Column):
        self._spark = rows.sparkSession
        self._files = temporary_folder(self._spark, "replay")
        temp_dir = self._files.path
        rows.withColumn("delivery", number).write.parquet(
            f"{temp_dir}/waiting", partitionBy="delivery"
        )
        pending_paths = paths.find(self._spark, f"{temp_dir}/waiting/delivery=*")
        self._waiting = sorted(
            (int(path.rpartition("=")[2]), path) for path in pending_paths
        )
        self._inbox = f"{temp_dir}/inbox"
        paths.make_folder(self._spark, self._inbox)
        self.stream = arriving_rows(self._spark, self._inbox, rows.schema.toDDL())

    @classmethod
    def shuffled(cls, rows: DataFrame, num_deliveries: int = NUM_DELIVERIES) -> "Feed":
        """Create a feed that hash-partitions the rows into deliveries."""
        return cls(rows, F.pmod(F.xxhash64(*rows.columns), F.lit(num_deliveries)))

    @classmethod
    def in_order(
        cls,
        rows: DataFrame,
        arrival_col: str = "delivered_at",
        num_deliveries: int = NUM_DELIVERIES,
    ) -> "Feed":
        """Create a feed split into equal, consecutive ranges of `arrival_col`. Tied rows share a delivery."""
        min_time, max_time = rows.agg(
            epoch_seconds(F.min(arrival_col)), epoch_seconds(F.max(arrival_col))
        ).first()
        duration = float((max_time or 0) - (min_time or 0)) + 1
        return cls(
            rows,
            F.floor(
                (epoch_seconds(arrival_col).cast("double") - float(min_time or 0))
                * (num_deliveries / duration)
            ),
        )

    def deliver_next(self) -> bool:
        """Move the next delivery's entire directory into the stream's inbox. Return False if none remain."""
        if not self._waiting:
            return False
        delivery_id, path = self._waiting.pop(0)
        paths.move(self._spark, path, f"{self._inbox}/{delivery_id}")
        return True

    def close(self) -> None:
        """Delete the feed's temporary copy of the table. The stream cannot be read afterwards."""
        self._files.remove()


def replay(job: StreamJob, *feeds: Feed) -> DataFrame:
    """Run a job over all deliveries and return its result, restarting from the checkpoint between deliveries."""
    try:
        while sum(feed.deliver_next() for feed in feeds):
            job.drain()
    finally:
        for feed in feeds:
            feed.close()
    return job.read()
