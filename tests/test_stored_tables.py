"""Tests for tables that are loaded incrementally in batches."""

import pytest
from pyspark.sql import functions as F

from tallyline.sources.stored import AppendTable, KeyedTable
from tests.support import assert_rows_equal, get_physical_plan

SCHEMA = "part string, key string, n bigint"
KEY_COLUMNS = ["part", "key"]


def build_sum_aggregations():
    return [F.sum("n").alias("n")]


def test_append_is_idempotent_across_runs(spark, frame, tmp_path):
    df = frame(SCHEMA, [("p", "a", 1)])
    assert_rows_equal(AppendTable(spark, str(tmp_path), SCHEMA).read(), [])
    for batch_name in ("2024-01-01", "2024-01-01", "second"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(batch_name, df)
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.batches() == ["2024-01-01", "second"]
    assert_rows_equal(table.read(), [("p", "a", 1)] * 2)


def test_uncommitted_batch_is_not_visible_and_can_be_retried(spark, frame, tmp_path):
    df = frame(SCHEMA, [("p", "a", 1)])
    uncommitted_writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(str(tmp_path / "commit=0000000000-0badc0de-first"))
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(Exception, match="stopped"):
        table.append(
            "first", df.repartition(1).withColumn("n", F.raise_error("stopped"))
        )
    assert_rows_equal(table.read(), [])
    table.append("first", df)
    assert_rows_equal(AppendTable(spark, str(tmp_path), SCHEMA).read(), [("p", "a", 1)])


def test_append_rejects_path_traversal_in_batch_name(spark, frame, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(
            "../elsewhere", frame(SCHEMA, [])
        )


def test_upsert_replaces_and_deletes_by_key(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        "one", frame(SCHEMA, [("p", "kept", 1), ("p", "gone", 1), ("p", None, 1)])
    )
    table.upsert(
        "two",
        frame(
            f"{SCHEMA}, removed boolean",
            [("p", "gone", 1, True), (None, None, 2, False)],
        ),
    )
    assert_rows_equal(table.read(), [("p", "kept", 1), (None, None, 2)])
    table.merge(
        "three",
        frame(SCHEMA, [("q", "gone", 5)]),
        [F.max("part").alias("part"), *build_sum_aggregations()],
    )
    assert_rows_equal(table.read(F.col("key") == "gone"), [("q", "gone", 5)])


def test_merge_and_compaction_keep_one_running_total_per_key(spark, frame, tmp_path):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            SCHEMA,
            KEY_COLUMNS,
            partition_by="part",
            compact_every=2,
        )

    for batch_no in (0, 1, 2, 3, 0, 3):
        batch_df = frame(
            SCHEMA,
            [
                ("007", "always", 1),
                (None, None, 10),
                (f"p{batch_no}", "once", batch_no),
            ],
        )
        open_table().merge(f"batch-{batch_no}", batch_df, build_sum_aggregations())
    assert_rows_equal(
        open_table().read(),
        [
            ("007", "always", 4),
            (None, None, 40),
            *((f"p{n}", "once", n) for n in range(4)),
        ],
    )
    assert len(open_table().obsolete_folders()) == 3
    assert not any(
        folder in file
        for folder in open_table().obsolete_folders()
        for file in open_table().read().inputFiles()
    )


def test_compaction_merges_recent_batches_without_rewriting_older_snapshots(
    spark, frame, tmp_path
):
    def open_table():
        return AppendTable(
            spark, str(tmp_path), SCHEMA, partition_by="part", compact_every=1
        )

    expected, files_after_batch = [], []
    for batch_no in range(6):
        rows = [("p", "repeated", 0), (None, "once", batch_no)]
        open_table().append(f"batch-{batch_no}", frame(SCHEMA, rows))
        expected += rows
        files_after_batch.append(set(open_table().read().inputFiles()))
    assert_rows_equal(open_table().read(), expected)
    assert open_table().batches() == [f"batch-{batch_no}" for batch_no in range(6)]
    assert (
        list(map(len, files_after_batch)) == [2, 2, 4, 2, 4, 4]
        and files_after_batch[3] < files_after_batch[5]
    )


def test_compaction_retains_tombstone_while_older_snapshot_contains_key(
    spark, frame, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    changes = [
        ("gone", False),
        ("kept", False),
        ("new", False),
        ("gone", True),
        ("new", False),
        ("new", False),
    ]
    for batch_no, (key, removed) in enumerate(changes):
        table.upsert(
            f"batch-{batch_no}",
            frame(f"{SCHEMA}, removed boolean", [("p", key, batch_no, removed)]),
        )
    assert len(table.obsolete_folders()) == 6
    assert_rows_equal(table.read(), [("p", "kept", 1), ("p", "new", 5)])
    table.compact()
    assert_rows_equal(
        spark.read.parquet(*table.read().inputFiles()),
        [("p", "kept", 1), ("p", "new", 5)],
    )


def test_large_batch_lookup_prunes_partitions_without_shuffling_table(
    spark, frame, settings, tmp_path
):
    table = AppendTable(spark, str(tmp_path), SCHEMA, partition_by="part")
    table.append(
        "all",
        frame(
            SCHEMA, [(part, str(n), n) for part in ("p", "q", None) for n in range(500)]
        ),
    )
    # Deliberately corrupt this partition so the test fails if it is scanned instead of pruned.
    for file in tmp_path.glob("*/part=p/*.parquet"):
        file.write_bytes(b"unreadable")
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = table.read_near(
            frame(SCHEMA, [("q", "2", 0), (None, "3", 0), ("q", "new", 0)]), KEY_COLUMNS
        )
        assert "PartitionFilters" in get_physical_plan(
            matched_df
        ) and "hashpartitioning" not in get_physical_plan(matched_df)
        assert_rows_equal(matched_df, [("q", "2", 2), (None, "3", 3)])


def test_small_batch_lookup_returns_only_latest_rows_for_matching_keys(
    spark, frame, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert_rows_equal(table.read_near(frame("key string", [("a",)]), ["key"]), [])
    table.upsert("one", frame(SCHEMA, [("p", "a", 1), ("p", "b", 1), ("p", None, 1)]))
    table.upsert("two", frame(SCHEMA, [("p", "a", 2)]))
    matched_df = table.read_near(
        frame("key string", [("a",), ("a",), (None,), ("new",)]), ["key"]
    )
    assert_rows_equal(matched_df, [("p", "a", 2), ("p", None, 1)])
