"""Pack token chunks into sequences using hierarchical best-fit bin packing.

Each partition packs its own rows with best-fit decreasing and emits the bins that are nearly full. The residual,
underfull bins are then merged in a tree reduction, where each node treats its children's bins as items and repacks
them. The reduction shuffles only bin ids and loads, not the packed rows or their tokens.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyline.llm import tokens
from tallyline.operators.joins import lookup_join
from tallyline.workspace import materialize, run_with_metrics

MIN_FILL_RATIO = 0.99
FAN_IN = 16
OPEN_BINS = 2048

# A partition is packed in buffered windows, each flushed once it reaches this many rows or bytes.
_WINDOW_ROWS = 200_000
_WINDOW_BYTES = 16 << 20
# A bin id stores a per-partition counter in this many low bits, and the partition id in the high bits.
_SERIAL_BITS = 33
_PLACEMENT_SCHEMA = "bin bigint, offset bigint, load bigint, open boolean"


def pack(
    df: DataFrame,
    capacity: int,
    size_col: str = "length",
    min_fill_ratio: float = MIN_FILL_RATIO,
    fan_in: int = FAN_IN,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Add `sequence_id` and `offset` columns so that each sequence's rows are contiguous and fit within `capacity`.

    A bin is closed once it reaches `min_fill_ratio`. Each window and tree node passes up to `open_bins` of its least
    loaded underfull bins to a parent with `fan_in` children, and emits the rest unchanged. Best fit leaves at most one
    bin half empty, so the fuller bins could rarely be merged anyway. Rows are placed regardless of these settings.

    Rows whose size is null, below 1 or above `capacity` get nulls in both columns. Rows of equal size are placed in
    input order, and duplicate rows are placed separately. Existing `sequence_id` and `offset` columns are overwritten;
    all other columns are preserved.
    """
    packer = _Packer(capacity, min_fill_ratio, fan_in, open_bins)
    size = (
        F.when(F.col(size_col).between(1, capacity), F.col(size_col))
        .otherwise(0)
        .cast("long")
    )
    items_df = df.select(F.struct("*").alias("row"), size.alias("size"))
    return _with_final_placements(
        items_df.mapInArrow(packer.pack_partition, _packed_schema(df.schema)), packer
    )


def pack_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run `tokens.tokenize_and_chunk` and `pack` in one Python worker per task, sending token ids to the JVM once."""
    texts, chunk_fn, schema = tokens.build_chunking_task(
        docs, capacity, end_id, tokenizer_path, id_col, text_col
    )
    packer = _Packer(capacity, MIN_FILL_RATIO, FAN_IN, OPEN_BINS)

    def chunk_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = (
            pa.record_batch({"row": chunks.to_struct_array(), "size": chunks["length"]})
            for chunks in chunk_fn(batches)
        )
        return packer.pack_partition(items)

    return _with_final_placements(
        texts.mapInArrow(chunk_and_pack, _packed_schema(schema)), packer
    )


def assemble_sequences(packed_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Group packed chunks into training rows: `sequence_id`, concatenated `ids`, and `pieces` for attention masks."""
    chunks = F.array_sort(
        F.collect_list(F.struct("offset", "length", id_col, "piece", "ids"))
    )
    sequences = (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
        ).alias("ids"),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def _packed_schema(row_schema: StructType) -> StructType:
    return StructType(
        [
            StructField("row", row_schema),
            *StructType.fromDDL(f"size bigint, {_PLACEMENT_SCHEMA}"),
        ]
    )


def _with_final_placements(packed_df: DataFrame, packer: "_Packer") -> DataFrame:
    """Resolve partition-local bins to final sequences. Only rows in open bins are joined with the bin mapping."""
    partition_id = F.shiftright("bin", _SERIAL_BITS)
    placed_df, metrics = run_with_metrics(
        packed_df, materialize, last_node=F.max(partition_id)
    )

    residual_df = placed_df.filter("open AND offset = 0").select(
        partition_id.alias("node"),
        F.col("bin").alias("origin"),
        "bin",
        "offset",
        "load",
        "open",
    )
    bin_mapping = _tree_merge_bins(residual_df, packer, metrics["last_node"] or 0)
    remapped_df = lookup_join(
        placed_df.filter("open"), bin_mapping, ["bin"], "left", skewed=False
    )
    combined_df = remapped_df.unionByName(
        placed_df.filter("NOT open"), allowMissingColumns=True
    )
    has_valid_size = F.col("size") > 0
    row = F.col("row").withField(
        "sequence_id", F.when(has_valid_size, F.coalesce("new_bin", "bin"))
    )
    row = row.withField(
        "offset",
        F.when(has_valid_size, F.col("offset") + F.coalesce("shift", F.lit(0))),
    )
    return combined_df.select(row.alias("row")).select("row.*")


def _tree_merge_bins(
    residual_df: DataFrame, packer: "_Packer", max_node_id: int
) -> DataFrame:
    """Merge underfull bins by tree reduction, mapping each moved `bin` to its `new_bin` and token offset `shift`."""
    closed_df = residual_df.limit(0)
    while True:
        by_parent = residual_df.withColumn(
            "node", F.expr(f"node DIV {packer.fan_in}")
        ).groupBy("node")
        merged_df = by_parent.applyInArrow(
            lambda bins: packer.merge_bins(bins),
            f"node bigint, origin bigint, {_PLACEMENT_SCHEMA}",
        )
        max_node_id //= packer.fan_in
        if max_node_id == 0:
            bin_mapping = closed_df.unionByName(merged_df).filter("bin != origin")
            return bin_mapping.select("origin", "bin", "offset").toDF(
                "bin", "new_bin", "shift"
            )
        merged_df = materialize(merged_df)
        closed_df = closed_df.unionByName(merged_df.filter("NOT open"))
        residual_df = merged_df.filter("open")


@dataclass(frozen=True)
class _Packer:
    capacity: int
    nearly_full: float
    fan_in: int
    open_bins: int

    def __post_init__(self):
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError("capacity must be at least 1 and fan_in at least 2")

    def pack_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        base_bin_id = TaskContext.get().partitionId() << _SERIAL_BITS
        for window in _buffer_batches(batches):
            sizes = window["size"].to_numpy()
            bins, offsets, loads = best_fit_decreasing(sizes, self.capacity)
            placement = [
                base_bin_id + bins,
                offsets,
                loads[bins],
                self._stays_open(loads)[bins] & (sizes > 0),
            ]
            yield from pa.table(
                [*window.columns, *placement],
                ["row", "size", "bin", "offset", "load", "open"],
            ).to_batches()
            base_bin_id += len(loads)

    def merge_bins(self, table: pa.Table) -> pa.Table:
        """Repack bins as items. `table` has one row per original bin, and a merged bin takes its first item's id."""
        bin_ids, first_rows, row_to_item = np.unique(
            table["bin"].to_numpy(), return_index=True, return_inverse=True
        )
        bins, offsets, loads = best_fit_decreasing(
            table["load"].to_numpy()[first_rows], self.capacity
        )
        new_bin_ids = np.empty(len(loads), np.int64)
        new_bin_ids[bins[offsets == 0]] = bin_ids[offsets == 0]
        placement = {
            "bin": new_bin_ids[bins[row_to_item]],
            "offset": table["offset"].to_numpy() + offsets[row_to_item],
            "load": loads[bins[row_to_item]],
            "open": self._stays_open(loads)[bins[row_to_item]],
        }
        return pa.table({"node": table["node"], "origin": table["origin"], **placement})

    def _stays_open(self, loads: np.ndarray) -> np.ndarray:
        rank = np.argsort(np.argsort(loads, kind="stable"))
        return (loads < self.nearly_full * self.capacity) & (rank < self.open_bins)


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin it fits. Return item bins, item offsets and bin loads."""
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    loads = []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        best_fit_idx = bisect_left(free_spaces, size)
        if best_fit_idx == len(free_spaces):
            bin_idx = len(loads)
            loads.append(0)
        else:
            bin_idx = bins_by_free_space[free_spaces[best_fit_idx]].pop()
            if not bins_by_free_space[free_spaces[best_fit_idx]]:
                del free_spaces[best_fit_idx]
        bins[item_idx], offsets[item_idx] = bin_idx, loads[bin_idx]
        loads[bin_idx] += size
        free_space = capacity - loads[bin_idx]
        if not bins_by_free_space[free_space]:
            insort(free_spaces, free_space)
        bins_by_free_space[free_space].append(bin_idx)
    return bins, offsets, np.array(loads, np.int64)


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows = num_rows + batch.num_rows
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= _WINDOW_ROWS or num_bytes >= _WINDOW_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
