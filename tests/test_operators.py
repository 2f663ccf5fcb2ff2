"""Operator tests against brute-force references, with thresholds lowered so small inputs hit the large-data paths."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyline.operators import (
    bags,
    bloom,
    graphs,
    grouping,
    joins,
    ranking,
    routing,
    sequences,
    sketches,
    windows,
)
from tests import brute_force
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(autouse=True)
def many_tasks(settings):
    with settings(NO_COALESCE_CONF):
        yield


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_bag_diff_counts_duplicates_and_is_null_safe(frame):
    expected_df = frame("a string, b int", [("x", 1)] * 3 + [(None, None), ("y", 1)])
    actual_df = frame("a string, b int", [("x", 1), (None, None), ("y", 2)])
    diff_df = bags.bag_diff(expected_df, actual_df)
    assert_rows_equal(
        diff_df,
        [("x", 1, "missing", 2), ("y", 1, "missing", 1), ("y", 2, "unexpected", 1)],
    )
    bags.assert_same_rows(expected_df, expected_df.select("b", "a").repartition(3))
    with pytest.raises(bags.RowsDifferError, match="missing"):
        bags.assert_same_rows(expected_df, expected_df.distinct())


def test_route_sends_row_to_all_matching_routes(frame):
    df = frame("n int", [(1,), (5,), (9,), (20,), (None,)])
    routes = {"low": F.col("n") <= 5, "mid": F.col("n").between(5, 9)}
    assert_rows_equal(
        routing.route(df, routes), [("low", 1), ("low", 5), ("mid", 5), ("mid", 9)]
    )
    assert_rows_equal(routing.split_by_route(df, routes)["mid"], [(5,), (9,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_above_and_below_broadcast_threshold(
    frame, settings, how
):
    df = frame(
        "key int, n int",
        [(key, n) for n, key in enumerate([7] * 60 + [None, 1, 2, 2, 3] * 4)],
    )
    lookup_df = frame(
        "key bigint, labels array<string>",
        [(7, ["x" * 500]), (2, []), (None, None), (99, ["unused"])],
    )
    expected = collect_rows(df.join(lookup_df, "key", how))
    for threshold, strategy in [
        ("1000", "BroadcastHashJoin"),
        ("500", "SortMergeJoin"),
    ]:
        with settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
            joined_df = joins.lookup_join(df, lookup_df, ["key"], how)
            assert strategy in get_physical_plan(joined_df)
            assert_rows_equal(joined_df, expected)


def test_salting_distributes_hot_key_across_partitions(spark, settings):
    df = spark.range(16_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    with settings(NO_BROADCAST_CONF):
        joined_df = joins.lookup_join(df, spark.range(16_000).toDF("key"), ["key"])
        assert joined_df.count() == 16_000
        assert get_max_partition_size(joined_df) < 16_000 / 4


def test_salting_multiple_hot_keys_uses_single_join(spark, settings):
    df = spark.range(6000).selectExpr(
        "nullif(if(id % 2 = 0, id % 200, id), 0) AS key", "id"
    )
    lookup_df = spark.range(1, 5000).selectExpr("id AS key", "-id AS value")
    with settings(NO_BROADCAST_CONF):
        joined_df = joins.lookup_join(df, lookup_df, ["key"], "left")
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert_rows_equal(joined_df, collect_rows(df.join(lookup_df, "key", "left")))


def test_salting_distributes_hot_key_from_single_input_partition(spark, settings):
    df = spark.range(16_000, numPartitions=2).selectExpr(
        "if(id < 8000, 0, id) AS key", "id"
    )
    with settings(NO_BROADCAST_CONF):
        joined_df = joins.lookup_join(df, spark.range(16_000).toDF("key"), ["key"])
        assert joined_df.count() == 16_000
        assert get_max_partition_size(joined_df) < 16_000 / 4


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_per_group_with_and_without_window_group_limit(frame, settings, threshold):
    df = frame(
        "key string, n int", [("a", n) for n in range(50)] + [(None, 1), (None, 2)]
    ).repartition(5)
    with settings({"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_df = ranking.top_per_group(df, ["key"], [F.desc("n")], 3)
        assert_rows_equal(
            top_df,
            [("a", 49, 1), ("a", 48, 2), ("a", 47, 3), (None, 2, 1), (None, 1, 2)],
        )


def test_sample_depends_on_seed_not_row_order(spark):
    def collect_sample(df, seed):
        return sorted(
            collect_rows(ranking.sample_per_group(df, ["key"], ["id"], 20, seed))
        )

    df = spark.range(1000).selectExpr("id", "id < 5 AS key")
    assert len(collect_sample(df, 1)) == 25
    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(7), 1)
        != collect_sample(df, 2)
    )


def test_running_totals_accumulate_across_partitions_of_large_group(frame):
    rng = Random(1)
    group_sizes = {"hot": 900, None: 90, "one": 1}
    groups = {
        key: [rng.randint(-5, 20) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    rows = [
        (key, position, n)
        for key, values in groups.items()
        for position, n in enumerate(values)
    ]
    df = frame("key string, place int, n int", rows)
    totals_df = ranking.running_totals(df, ["key"], ["place"], n=F.col("n"))
    expected = [
        (key, position, values[position], running_total, sum(values))
        for key, values in groups.items()
        for position, running_total in enumerate(accumulate(values))
    ]
    assert_rows_equal(totals_df, expected)
    assert get_max_partition_size(totals_df) < 900 / 2


def test_ties_share_a_rank(frame):
    values = [5] * 200 + list(range(100)) * 2
    ranked_df = ranking.with_rank(
        frame("key int, n int", [(0, n) for n in values] + [(1, 3)]), ["key"], "n"
    )
    assert_rows_equal(
        ranked_df,
        [(0, n, 1 + sum(other > n for other in values)) for n in values] + [(1, 3, 1)],
    )


def test_cogroup_preserves_duplicates_and_unmatched_keys(frame):
    inputs = {
        "words": frame(
            "key string, w string",
            [("a", "z"), ("a", ""), ("a", "z"), ("b", None), (None, "n")],
        ),
        "numbers": frame("key string, n int", [("a", 10), ("a", 9), ("c", 1)]),
        "nothing": frame("key string, n int", []),
    }
    expected = [
        ("a", ["", "z", "z"], [9, 10], []),
        ("b", [], [], []),
        (None, ["n"], [], []),
        ("c", [], [1], []),
    ]
    assert_rows_equal(
        grouping.cogroup(inputs, ["key"]),
        [(key, 1, 1, *lists) for key, *lists in expected],
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize("copies", [None, "count"])
def test_collect_pages_splits_duplicate_values_across_pages(
    frame, settings, copies, broadcast_limit
):
    values = sorted([3] * 25 + list(range(15)))
    other_rows = [("full", 1)] * 10 + [("valueless", None)] * 30
    df = frame("key string, n int", [(None, n) for n in [*values, None]] + other_rows)
    df = df.groupBy("key", "n").count() if copies else df
    expected = [
        (None, start // 10 + 1, 4, values[start : start + 10])
        for start in range(0, 40, 10)
    ]
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        pages_df = grouping.collect_pages(df, ["key"], ["n"], 10, copies)
        assert_rows_equal(
            pages_df, [*expected, ("full", 1, 1, [1] * 10), ("valueless", 1, 1, [])]
        )


@pytest.mark.parametrize("page_size", [1, 3, 100])
def test_concat_pages_returns_full_lists_for_any_page_size(frame, page_size):
    inputs = {
        "words": frame(
            "key string, w string",
            [("hot", w) for w in ("b", "", "😀", "", "\uffee", "b")] + [("a", "")],
        ),
        "numbers": frame(
            "key string, n int", [("hot", 10), ("hot", 9), ("hot", None), (None, None)]
        ),
    }
    actual_df = grouping.concat_pages(
        grouping.cogroup(inputs, ["key"], page_size), ["key"], list(inputs), "|"
    )
    assert_rows_equal(
        actual_df,
        [
            ("hot", "||b|b|\uffee|😀", "9|10", 6, 2),
            ("a", "", "", 1, 0),
            (None, "", "", 0, 0),
        ],
    )


def test_collect_pages_distributes_hot_key_across_partitions(spark):
    df = spark.range(6000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    pages_df = grouping.collect_pages(df, ["key"], ["id"], page_size=20).filter(
        "key = 0"
    )
    assert pages_df.count() == 100
    assert get_max_partition_size(pages_df) < 100 / 3


def test_concat_values_preserves_duplicates_and_sorts_by_native_type(frame):
    df = frame(
        "key string, n int", [("a", n) for n in (12, 5, None, -2, 5)] + [(None, None)]
    )
    assert_rows_equal(
        grouping.concat_values(df, ["key"], "n", ", "),
        [("a", 4, "-2, 5, 5, 12"), (None, 0, "")],
    )


@pytest.mark.parametrize(("size", "slide"), [(3600, 1800), (600, 600), (1000, 300)])
def test_windows_are_start_inclusive_and_end_exclusive(frame, size, slide):
    seconds = [-1, 0, 0, 299, 300, 999, 1000, 1799, 1800, 3599, 3600, 50_000]
    expected = Counter(
        start
        for s in seconds
        for start in range(-9000, 60_000, slide)
        if start <= s < start + size
    )
    df = frame("s bigint", [(s,) for s in [*seconds, None]])
    counts_df = windows.count_per_window(df, F.timestamp_seconds("s"), size, slide)
    actual_df = counts_df.select(
        F.unix_seconds("window_start"), F.unix_seconds("window_end"), "count"
    )
    assert_rows_equal(
        actual_df, [(start, start + size, count) for start, count in expected.items()]
    )


@pytest.mark.parametrize("block_seconds", [1, 7, 1000])
def test_validity_periods_are_independent_of_block_size(frame, block_seconds):
    rng, start = Random(2), datetime(2024, 1, 1)
    readings, expected = [], []
    for key, values in [
        ("flickers", [1, 2, 3]),
        ("steady", [1] * 12 + [2]),
        (None, [1]),
    ]:
        key_readings = [
            (start + timedelta(seconds=s), rng.choice(values))
            for s in sorted(rng.sample(range(200), 90))
        ]
        changes = [
            next(run)
            for _, run in groupby(key_readings, key=lambda reading: reading[1])
        ]
        readings += [(key, *reading) for reading in key_readings]
        expected += [
            (key, time, end, value)
            for (time, value), (end, _) in pairwise([*changes, (None, None)])
        ]
    df = frame("key string, time timestamp, value int", readings)
    assert_rows_equal(
        sequences.validity_periods(df, ["key"], "time", "value", block_seconds),
        expected,
    )


@pytest.mark.parametrize("block_seconds", [1, 7, 1000])
def test_forward_fill_uses_latest_value_across_blocks(frame, block_seconds):
    rng, start = Random(7), datetime(2024, 1, 1)
    readings, expected = [], []
    for key, value_count in [("dense", 90), ("sparse", 3), ("never", 0)]:
        values = {
            start + timedelta(seconds=s): rng.randrange(99)
            for s in rng.sample(range(200), value_count)
        }
        readings += [(key, time, value) for time, value in values.items()]
        for gap in (start + timedelta(seconds=s) for s in rng.sample(range(200), 40)):
            readings.append((key, gap, None))
            expected.append(
                (
                    key,
                    gap,
                    values.get(
                        max((time for time in values if time <= gap), default=None)
                    ),
                )
            )
    df = frame("key string, time timestamp, value int", readings)
    assert_rows_equal(
        sequences.forward_fill_gaps(df, ["key"], "time", "value", block_seconds),
        expected,
    )


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_run_starts_are_independent_of_block_size(frame, block_size):
    rng, starts = Random(3), {}
    for key, density in enumerate([0.3, 0.9, 1.0]):
        for position in range(-20, 80):
            if rng.random() < density:
                starts[key, position] = starts.get((key, position - 1), position)
    runs_df = sequences.with_run_start(
        frame("key int, place bigint", starts), ["key"], "place", "start", block_size
    )
    assert_rows_equal(runs_df, [(*row, start) for row, start in starts.items()])


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_connected_components_on_chain_star_and_random_edges(
    frame, settings, broadcast_limit
):
    rng = Random(4)
    chain_edges = list(pairwise(rng.sample(range(200), 200))) + list(
        pairwise(range(300, 400))
    )
    star_edges = [(1050, leaf) for leaf in range(1001, 1100)]
    random_edges = [tuple(rng.sample(range(2000, 2100), 2)) for _ in range(40)]
    edges = [
        (str(a), str(b))
        for a, b in chain_edges + star_edges + random_edges + random_edges[:5]
    ]
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        labels = collect_rows(
            graphs.connected_components(
                frame("a string, b string", [*edges, ("x", "x")])
            )
        )
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        labels, [(node, min(members)) for node, members in expected.items()]
    )


def test_link_by_shared_values_emits_one_edge_per_node_and_value(frame):
    df = frame(
        "node int, value string",
        [(n, "crowded") for n in range(300)] + [(1, "pair"), (900, "pair")],
    )
    assert (
        graphs.link_by_shared_values(df, "node", ["value"]).filter("a != b").count()
        == 300
    )
    assert_rows_equal(
        graphs.link_by_shared_values(df, "node", ["value"], 299).filter("a != b"),
        [(900, 1)],
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_pagerank_is_unchanged_when_high_degree_node_is_split(
    frame, settings, broadcast_limit
):
    rng = Random(5)
    weights = {(0, leaf): rng.randint(1, 9) for leaf in range(1, 40)} | {
        (n, n + 1): 2 for n in range(30, 50)
    }
    edges_df = frame(
        "a int, b int, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    expected = brute_force.rank_scores(
        weights | {(b, a): weight for (a, b), weight in weights.items()}, iterations=3
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_rows_equal(
            graphs.weighted_pagerank(edges_df, iterations=3, neighbours_per_part=4),
            expected,
        )


def test_pagerank_handles_node_hash_collisions(frame, monkeypatch):
    monkeypatch.setattr(graphs, "_short_id", lambda node: F.col(node) % 2)
    weights = {(1, 2): 5, (2, 3): 1, (3, 4): 2}
    edges_df = frame(
        "a int, b int, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    expected = brute_force.rank_scores(
        weights | {(b, a): weight for (a, b), weight in weights.items()}, iterations=2
    )
    assert_rows_equal(graphs.weighted_pagerank(edges_df, iterations=2), expected)


def test_frequent_values_are_found_when_long_tail_overflows_sketch(spark):
    expr = "CASE WHEN id % 100 = 0 THEN 'common' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END AS value"
    actual = collect_rows(
        sketches.frequent_values(
            spark.range(200_000, numPartitions=20).selectExpr(expr), "value", 0.01
        )
    )
    assert actual == [("common", pytest.approx(2000, abs=500), 200_000)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df, non_members_df = (
        spark.range(start, start + 20_000).selectExpr("string(id) AS key")
        for start in (0, 20_000)
    )
    bloom_df = bloom.build_bloom_filter(members_df, "key")
    assert {data_type for _, data_type in bloom_df.dtypes} == {
        "bigint"
    } and bloom_df.count() < 6000
    assert bloom.apply_bloom_filter(members_df, "key", bloom_df).count() == 20_000
    assert bloom.apply_bloom_filter(non_members_df, "key", bloom_df).count() < 200


@pytest.mark.parametrize(
    "max_blocks, most_flagged", [(bloom.MAX_SCREEN_BLOCKS, 10_200), (10, 30_001)]
)
def test_bloom_filter_flags_all_members_without_shuffle_even_if_saturated(
    spark, monkeypatch, max_blocks, most_flagged
):
    monkeypatch.setattr(bloom, "MAX_SCREEN_BLOCKS", max_blocks)
    df = spark.range(30_000).selectExpr(
        "nullif(id, 0) AS a", "string(id % 7) AS b", "id % 3 = 0 AS is_member"
    )
    flagged_df = bloom.flag_possible_members(
        df, ["a", "b"], df.filter("is_member"), "flag"
    )
    assert (
        flagged_df.filter("is_member AND NOT flag").isEmpty()
        and flagged_df.filter("flag").count() < most_flagged
    )
    assert flagged_df.count() == 30_000 and "hashpartitioning" not in get_physical_plan(
        flagged_df
    )
