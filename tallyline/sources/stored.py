"""Parquet tables loaded in named batches with exactly-once semantics.

Each batch is written to its own folder, `commit=<number>-<attempt>-<batch>`, and is committed only once Spark writes
the success marker. An interrupted load is therefore invisible to readers and safe to retry. Nothing is overwritten,
renamed or deleted, so this also holds on object stores. Concurrent writers to a table are not supported.

Compaction is tiered. Batches are level 0, and a snapshot supersedes all earlier commits of a lower level. Merging
recent batches leaves older snapshots untouched, which keeps write amplification logarithmic.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.operators.bloom import filter_possible_members
from tallyline.operators.joins import MeasuredTable
from tallyline.sources import paths
from tallyline.sources.readers import from_rows

REMOVED = "removed"
COMPACT_EVERY = 32
_COMMIT = "commit"
_SNAPSHOT = "@snapshot"


def _parse_batch_name(folder: str) -> str:
    return folder.split("-", 2)[2]


def _parse_compaction_level(folder: str) -> int:
    return int(folder.partition(_SNAPSHOT)[2]) if _SNAPSHOT in folder else 0


class AppendTable:
    """An append-only table loaded in batches. `partition_by` names a low-cardinality column, such as a week.

    If `compact_every` is set, a level is compacted into one snapshot once it has more than that many commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        compact_every: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._file_schema = f"{schema}, {REMOVED} boolean, {_COMMIT} string"
        self._partition_by = partition_by
        self._compact_every = compact_every
        self.refresh()

    def refresh(self) -> None:
        """Reload the commit list to pick up batches written by other processes."""
        markers = paths.find(
            self.spark, f"{self.path}/{_COMMIT}=*/{paths.SUCCESS_MARKER}"
        )
        self._folders = [marker.split("/")[-2] for marker in markers]

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [
            _parse_batch_name(folder)
            for folder in self._folders
            if _parse_compaction_level(folder) == 0
        ]

    def append(self, batch: str, df: DataFrame) -> None:
        """Append `df`, unless a batch with this name is already committed."""
        if not re.fullmatch(r"[\w.-]+", batch, re.ASCII):
            raise ValueError(
                f"A batch name may hold only letters, digits, '_', '.' and '-', not {batch!r}"
            )
        if batch not in self.batches():
            self._commit(batch, df)
            self._compact_full_levels()

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the table's current rows, optionally filtered by `where`."""
        return self._current(self._scan(self._live_folders(), where))

    def read_near(
        self, df: DataFrame, columns: Sequence[str], where: Column | None = None
    ) -> DataFrame:
        """Like `read`, but may skip stored rows that have no match in `df` on `columns`.

        Partitions not present in `df` are pruned. Other unmatched rows are filtered at the scan, using the key hashes
        of `df` or, if there are many, a Bloom filter of them. This avoids shuffling the full history for each batch.
        """
        return self._current(self._scan_near(df, columns, where))

    def read_batch(self, batch: str) -> DataFrame:
        """Return the rows written by one batch."""
        return self._visible(
            self._scan(
                [
                    folder
                    for folder in self._folders
                    if _parse_batch_name(folder) == batch
                ]
            )
        )

    def compact(self) -> None:
        """Write the current rows as a snapshot that supersedes all earlier commits."""
        self._write_snapshot(
            max(map(_parse_compaction_level, self._folders), default=0) + 1
        )

    def obsolete_folders(self) -> list[str]:
        """Return superseded commit folders. A retention job may delete their data files but not their markers."""
        live = set(self._live_folders())
        return [
            f"{self.path}/{folder}" for folder in self._folders if folder not in live
        ]

    def _compact_full_levels(self) -> None:
        level = 0
        while (
            self._compact_every
            and list(map(_parse_compaction_level, self._live_folders())).count(level)
            > self._compact_every
        ):
            level += 1
            self._write_snapshot(level)

    def _write_snapshot(self, level: int) -> None:
        live = self._live_folders()
        to_compact = [
            folder for folder in live if _parse_compaction_level(folder) < level
        ]
        df = self._newest(self._scan(to_compact))
        # Tombstones must be retained while an older snapshot may still contain their keys.
        self._commit(
            f"{_SNAPSHOT}{level}",
            self._laid_out(self._visible(df) if to_compact == live else df),
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return (
            df.hint("rebalance", self._partition_by)
            if self._partition_by
            else df.hint("rebalance")
        )

    def _commit(self, batch: str, df: DataFrame) -> None:
        folder = f"{_COMMIT}={len(self._folders):010d}-{uuid.uuid4().hex[:8]}-{batch}"
        columns = [
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in self.schema
        ]
        writer = df.selectExpr(
            *columns, *([REMOVED] if REMOVED in df.columns else [])
        ).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.path}/{folder}", partitionBy=self._partition_by)
        self._folders.append(folder)

    def _scan(self, folders: Sequence[str], where: Column | None = None) -> DataFrame:
        if not folders:
            return from_rows(self.spark, [], self._file_schema)
        reader = self.spark.read.schema(self._file_schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df if where is None else df.filter(where)

    def _scan_near(
        self, df: DataFrame, columns: Sequence[str], where: Column | None = None
    ) -> DataFrame:
        stored = self._scan(self._live_folders(), where)
        if not self._folders:
            return stored
        key_hash = F.xxhash64(
            *(F.col(name).cast(self.schema[name].dataType) for name in columns)
        )
        if self._partition_by is None:
            probes = MeasuredTable.of(df.select(key_hash.alias("_probe")))
        else:
            partition_col = F.col(self._partition_by).cast("string")
            probe_df = df.select(key_hash.alias("_probe"), self._partition_by)
            probes = MeasuredTable.of(probe_df, parts=F.collect_set(partition_col))
            stored = stored.filter(
                partition_col.isin(list(probes.figures["parts"]))
                | partition_col.isNull()
            )
        if not probes.is_small:
            return filter_possible_members(
                stored.withColumn("_probe", key_hash), ["_probe"], probes.rows
            ).drop("_probe")
        return stored.join(
            F.broadcast(probes.rows.select("_probe")),
            key_hash == F.col("_probe"),
            "left_semi",
        )

    def _live_folders(self) -> list[str]:
        live = []
        for folder in self._folders:
            while live and _parse_compaction_level(live[-1]) < _parse_compaction_level(
                folder
            ):
                live.pop()
            live.append(folder)
        return live

    def _current(self, df: DataFrame) -> DataFrame:
        return self._visible(self._newest(df))

    def _newest(self, df: DataFrame) -> DataFrame:
        return df

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(f"{REMOVED} IS NOT TRUE").select(*self.schema.names)


class KeyedTable(AppendTable):
    """A merge-on-read table with one current row per key. Null is a valid key value.

    Each batch writes only changed rows, and reads select the latest version of each key. Snapshots keep only that
    version, so a key has at most `compact_every` versions per level. If `sort_by` is set, snapshots are sorted by it
    so that filters on that column can skip most files.

    Filters are pushed down to the scan, before versions are deduplicated. A `where` predicate or `read_near` match must
    therefore hold for a key's latest version whenever it holds for an older one. This is always true for key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str | None = None,
        compact_every: int = COMPACT_EVERY,
        sort_by: str | None = None,
    ):
        if partition_by is not None and partition_by not in keys:
            raise ValueError(
                "The partition column must be a key, so that a row never moves between partitions"
            )
        super().__init__(spark, path, schema, partition_by, compact_every)
        self.keys = list(keys)
        self._sort_by = sort_by

    def upsert(self, batch: str, df: DataFrame) -> None:
        """Upsert `df`, which must have one row per key. A true value in the optional `removed` column deletes a key."""
        self.append(batch, df)

    def merge(self, batch: str, df: DataFrame, aggregates: Sequence[Column]) -> None:
        """Combine each row of `df` (one per key) with its stored row using `aggregates`, then upsert the result."""
        if batch in self.batches():
            return
        if self._folders:
            versions = self._scan_near(df, self.keys).unionByName(
                df, allowMissingColumns=True
            )
            # An incoming row has a null commit, so it sorts first, followed by the current stored row.
            newest_first = Window.partitionBy(*self.keys).orderBy(
                F.desc_nulls_first(_COMMIT)
            )
            should_merge = F.first(_COMMIT).over(newest_first).isNull() & (
                F.row_number().over(newest_first) <= 2
            )
            to_merge = versions.withColumn("is_needed", should_merge).filter(
                f"is_needed AND {REMOVED} IS NOT TRUE"
            )
            df = to_merge.groupBy(*self.keys).agg(*aggregates)
        self.upsert(batch, df)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.sort(self._sort_by) if self._sort_by else super()._laid_out(df)

    def _newest(self, df: DataFrame) -> DataFrame:
        if len(self._live_folders()) <= 1:
            return df
        next_commit = F.lead(_COMMIT).over(
            Window.partitionBy(*self.keys).orderBy(_COMMIT)
        )
        return df.withColumn("successor", next_commit).filter("successor IS NULL")
