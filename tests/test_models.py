"""Tests for persisted aggregates, indexes and models, covering correctness, robustness and data leakage."""

import re
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product
from math import prod
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline import sqltext
from tallyline.functions.numbers import decimals_to_doubles
from tallyline.plans.measurements import classifier, clusters, statistics
from tallyline.plans.sales import estimates, forecast, pricing, upserts
from tallyline.plans.text import index, topics
from tallyline.sources.tables import (
    MEASUREMENT_SCHEMA,
    NUMBERED_LINE_SCHEMA,
    read_table,
)
from tallyline.streaming import bursts
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
)


def test_daily_totals_resume_after_interruption_and_skip_replayed_batches(
    spark, data_dirs, tmp_path, monkeypatch
):
    sales_df = read_table(spark, data_dirs["awkward"], "sale_records")
    interrupted_totals = upserts.daily_totals(spark, str(tmp_path))
    original_upsert = interrupted_totals.table.upsert

    def fail_on_third_batch(batch, df):
        if len(interrupted_totals.table.batches()) == 2:
            raise InterruptedError
        original_upsert(batch, df)

    monkeypatch.setattr(interrupted_totals.table, "upsert", fail_on_third_batch)
    with pytest.raises(InterruptedError):
        interrupted_totals.catch_up(sales_df, "week")

    totals = upserts.daily_totals(spark, str(tmp_path))
    assert totals.table.batches() == ["2024-03-25", "2024-04-01"]
    totals.catch_up(sales_df, "week")
    totals.catch_up(sales_df, "week")
    totals.load("2024-04-01", sales_df)
    expected = (
        connect_duckdb(data_dirs["awkward"])
        .sql(sqltext.load_statements()["daily_sales_upsert"])
        .fetchall()
    )
    assert_rows_equal(
        decimals_to_doubles(totals.table.read().drop("sale_week")), expected
    )


def test_product_catalog_is_independent_of_batch_order(spark, data_dirs, tmp_path):
    sales_df = read_table(spark, data_dirs["awkward"], "sale_records")
    catalog = upserts.product_catalog(spark, str(tmp_path))
    catalog.load("april", sales_df.filter("month(delivered_at) = 4"))
    catalog.load("march", sales_df.filter("month(delivered_at) = 3"))
    expected = (
        connect_duckdb(data_dirs["awkward"])
        .sql(sqltext.load_statements()["product_catalog_upsert"])
        .fetchall()
    )
    assert_rows_equal(decimals_to_doubles(catalog.table.read()), expected)


def test_daily_sketches_estimate_distinct_products_for_any_date_range(frame):
    sales = [
        (str(day * 1000 + n), f"2024-03-0{day} 10:00:00.000000")
        for day in (1, 2, 3)
        for n in range(3000)
    ]
    sketches_df = estimates.daily_product_sketches(
        frame("product_id string, sold_at string", sales)
    )
    assert estimates.estimate_distinct_products(
        sketches_df, date(2024, 3, 2), date(2024, 3, 9)
    ) == pytest.approx(4000, rel=0.03)
    assert (
        estimates.estimate_distinct_products(
            sketches_df, date(2023, 1, 1), date(2023, 1, 2)
        )
        == 0
    )
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] <= 2**14 + 40


def test_index_splits_long_posting_lists_and_lookup_uses_predicate_pushdown(
    spark, frame, tmp_path
):
    file_ids = range(-3, 12)
    lines_df = frame(
        NUMBERED_LINE_SCHEMA,
        [(file_id, 1, "common common") for file_id in file_ids] + [(10, 2, "rare")],
    )
    index_df = index.build_index(lines_df, str(tmp_path / "index"), block_bits=2)
    assert index_df.agg(F.max("file_count")).first()[0] == 4
    postings = ",".join(f"{file_id}:2" for file_id in file_ids)
    assert_rows_equal(
        index.merge_posting_blocks(index_df),
        [("common", 15, 30, postings), ("rare", 1, 1, "10:1")],
    )
    matches_df = index.files_containing(spark, str(tmp_path / "index"), "common")
    assert "EqualTo(word,common)" in get_physical_plan(matches_df)
    assert_rows_equal(matches_df, [(file_id, 2) for file_id in file_ids])


def test_forecast_ignores_single_spike_and_target_week_data(frame):
    def get_baseline_count(hour):
        return (hour % 24) * (3 if hour // 24 % 7 == 2 else 1)

    counts = {
        hour: get_baseline_count(hour)
        for hour in range(5 * 168)
        if get_baseline_count(hour)
    } | {200: 9000, 5 * 168 + 5: 9000}
    forecast_df = forecast.forecast_week(
        frame("hour bigint, count bigint", counts.items()), 5 * 168
    )
    assert_rows_equal(
        forecast_df,
        [(hour, float(get_baseline_count(hour))) for hour in range(5 * 168, 6 * 168)],
    )


def test_held_out_prices_do_not_leak_into_saved_model(spark, frame, tmp_path):
    factors = [
        {"Gold": 20, "Tin": 1, "Cedar": 3},
        {"Mug": 2, "Wardrobe": 90, "Spoon": 1},
        {"S": 1, "XL": 2, "Mini": 1},
    ]
    prices = {
        " ".join(words): prod(map(dict.get, factors, words))
        for words in product(*factors)
    }

    def train_and_predict(markup):
        rows = [
            (name, Decimal(price * (1 if len(name) % 5 else markup)))
            for name, price in prices.items()
        ]
        sales_df = frame("product_name string, unit_price decimal(12,2)", rows)
        predictions_df, metrics = pricing.suggest_prices(
            sales_df, str(tmp_path / str(markup))
        )
        return (
            dict(
                collect_rows(
                    predictions_df.select("product_name", "predicted_log_price")
                )
            ),
            metrics,
        )

    (baseline, metrics), (marked_up, _) = train_and_predict(1), train_and_predict(50)
    assert marked_up == pytest.approx(baseline, abs=1e-6)
    assert metrics["model_error"] < 0.4 * metrics["mean_guess_error"]
    names_df = frame("product_name string", [(name,) for name in prices])
    reloaded_predictions_df = pricing.load_price_model(
        spark, str(tmp_path / "1")
    ).transform(names_df)
    assert dict(
        collect_rows(
            reloaded_predictions_df.select("product_name", "predicted_log_price")
        )
    ) == pytest.approx(baseline)


def test_held_out_labels_do_not_leak_into_classifier(spark, data_dirs, tmp_path):
    flowers_df = read_table(spark, data_dirs["realistic"], "flower_measurements")
    relabelled_df = flowers_df.withColumn(
        "class", F.when(F.col("line_no") % 5 == 0, "other").otherwise(F.col("class"))
    )
    predictions_df, metrics = classifier.train_and_label(
        flowers_df, str(tmp_path / "plain")
    )
    relabelled_predictions_df, _ = classifier.train_and_label(
        relabelled_df, str(tmp_path / "relabelled")
    )
    columns = ["file_id", "line_no", "predicted_class"]
    assert_rows_equal(
        relabelled_predictions_df.select(*columns),
        collect_rows(predictions_df.select(*columns)),
    )

    confusion_matrix = collect_rows(
        spark.read.parquet(str(tmp_path / "plain" / "confusion"))
    )
    assert sum(count for *_, count in confusion_matrix) == metrics["test_rows"]
    num_correct = sum(
        count for actual, predicted, count in confusion_matrix if actual == predicted
    )
    assert num_correct / metrics["test_rows"] == metrics["test_accuracy"] > 0.95


def test_empty_cluster_centroid_is_unchanged(frame):
    flowers_df = frame(
        MEASUREMENT_SCHEMA, [(1.0, 1.0, 1.0, 1.0, label) for label in ("b", "a", "b")]
    )
    assert_rows_equal(
        clusters.cluster_from_classes(flowers_df),
        [("a", *[1.0] * 4, 3, 1), ("b", *[1.0] * 4, 0, 0)],
    )


def test_topic_model_recovers_synthetic_topics(frame):
    rng, num_topics = Random(6), 4

    def generate_line(topic):
        return " ".join(
            rng.choice([f"t{topic}w{rng.randrange(30)}", "the", "of"])
            for _ in range(150)
        )

    lines = [
        (file_id, 1, generate_line(file_id % num_topics)) for file_id in range(80)
    ] + [(999, 1, "...")]
    topic_weights = collect_rows(
        topics.file_topics(frame(NUMBERED_LINE_SCHEMA, lines), topics=num_topics)
    )
    dominant_topic_words = {
        file_id: words for file_id, _, weight, words in topic_weights if weight > 0.8
    }
    assert sorted(dominant_topic_words) == list(range(80))
    assert all(
        word.startswith(f"t{file_id % num_topics}")
        for file_id, words in dominant_topic_words.items()
        for word in words.split()
    )
    assert [weight for file_id, _, weight, _ in topic_weights if file_id == 999] == [
        1 / num_topics
    ] * num_topics


def test_dominant_topic_is_consistent_across_file_halves(spark, data_dirs):
    lines_df = read_table(spark, data_dirs["realistic"], "text_lines")
    halves_df = lines_df.withColumn(
        "file_id", 2 * F.col("file_id") + F.col("line_no") % 2
    )
    dominant_topics = dict(
        collect_rows(
            topics.file_topics(halves_df)
            .groupBy("file_id")
            .agg(F.max_by("topic", "weight"))
        )
    )
    agreement = fmean(
        topic == dominant_topics[half_id ^ 1]
        for half_id, topic in dominant_topics.items()
        if half_id ^ 1 in dominant_topics
    )
    chance_agreement = sum(
        (count / len(dominant_topics)) ** 2
        for count in Counter(dominant_topics.values()).values()
    )
    assert agreement > 0.7 and chance_agreement < 0.25


def test_topic_with_low_document_frequency_is_recovered_from_large_vocabulary(frame):
    common_texts = [
        " ".join(f"t{topic}w{n}" for n in range(11_000)) for topic in (0, 1)
    ]
    texts = [*common_texts * 3, *[" ".join(f"zz{n}" for n in range(500))] * 2]
    lines_df = frame(
        NUMBERED_LINE_SCHEMA, [(file_id, 1, line) for file_id, line in enumerate(texts)]
    )
    topic_weights = collect_rows(
        topics.file_topics(lines_df, topics=3, steps=1, min_files=1, max_file_share=1)
    )
    assert [
        words[:2] for _, _, weight, words in sorted(topic_weights) if weight > 0.9
    ] == [text[:2] for text in texts]


def test_topic_training_without_broadcast_joins_does_not_reshuffle_word_counts(
    frame, settings, monkeypatch
):
    rng = Random(7)
    num_files = 1000
    words_per_file = 20
    texts = [
        " ".join(f"t{n % 2}w{word}" for word in rng.sample(range(25), words_per_file))
        for n in range(num_files)
    ]
    lines_df = frame(
        NUMBERED_LINE_SCHEMA, [(file_id, 1, line) for file_id, line in enumerate(texts)]
    )
    original_checkpoint = type(lines_df).checkpoint
    shuffle_row_counts = {}

    def checkpoint_and_record_shuffles(df):
        """Checkpoint and record shuffle row counts by plan ID, since a cached DataFrame's shuffle appears in every consumer's plan."""
        checkpointed_df = original_checkpoint(df)
        plan = get_physical_plan(df)
        plan_ids = dict(re.findall(r"\((\d+)\) Exchange\n.*\n.*plan_id=(\d+)", plan))
        for count, node in re.findall(
            r"ShuffleQueryStage .*rowCount=(.+)\)\n.* Exchange \((\d+)\)", plan
        ):
            shuffle_row_counts[plan_ids[node]] = float(count)
        return checkpointed_df

    monkeypatch.setattr(type(lines_df), "checkpoint", checkpoint_and_record_shuffles)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        topic_weights = collect_rows(
            topics.file_topics(lines_df, topics=2, steps=2, max_file_share=1)
        )
    assert [
        label[:2] for _, _, weight, label in sorted(topic_weights) if weight > 0.9
    ] == [text[:2] for text in texts]
    # Expect four full shuffles: count words, filter to the topic vocabulary, add file sizes, and partition into blocks.
    assert (
        sum(
            count >= num_files * words_per_file for count in shuffle_row_counts.values()
        )
        == 4
    )


def test_topics_are_independent_of_block_partitioning(frame, settings, monkeypatch):
    rng = Random(9)
    texts = [
        " ".join(f"w{10 * (n % 3) + rng.randrange(20)}" for _ in range(1 + n))
        for n in range(40)
    ]
    lines_df = frame(
        NUMBERED_LINE_SCHEMA, [(file_id, 1, line) for file_id, line in enumerate(texts)]
    )
    expected = collect_rows(
        topics.file_topics(lines_df, topics=3, steps=1, max_file_share=1)
    )
    monkeypatch.setattr(topics, "_WORDS_PER_PART", 4)
    monkeypatch.setattr(topics, "_ENTRIES_PER_BLOCK", 30)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            topics.file_topics(lines_df, topics=3, steps=1, max_file_share=1), expected
        )


def test_classifier_predicts_well_separated_minority_classes(frame):
    rng = Random(8)
    labels_and_means = (
        [("a", 1)] * 1000 + [("b", 3)] * 989 + [("rare", 9)] * 10 + [("single", 20)]
    )
    flowers_df = frame(
        MEASUREMENT_SCHEMA,
        [
            (*(rng.gauss(mean, 0.2) for _ in range(4)), label)
            for label, mean in labels_and_means
        ],
    )
    assert (
        flowers_df.filter(
            classifier.predict_class(classifier.train_classifier(flowers_df))
            == F.col("class")
        ).count()
        == 2000
    )


def test_regression_does_not_treat_extreme_outlier_as_collinearity(frame):
    points = np.vstack(
        [np.random.default_rng(0).normal(3, 0.4, (500, 4)).round(1), [9999.0] * 4]
    )
    rows = [(*point, "outlier") for point in points.tolist()] + [
        (a, b, a + b, c, "collinear") for a, b, c, _ in points.tolist()
    ]
    ((label, _, *coefficients, _),) = collect_rows(
        statistics.fit_linear_regressions(frame(MEASUREMENT_SCHEMA, rows))
    )
    expected = np.linalg.lstsq(
        np.column_stack([np.ones(501), points[:, :3]]), points[:, 3]
    )[0]
    assert label == "outlier" and coefficients == pytest.approx(expected, abs=1e-6)


def test_loaded_period_filter_is_pushed_down_as_range_predicates(spark, data_dirs):
    sales_df = read_table(spark, data_dirs["awkward"], "sale_records")
    pending_df = sales_df.filter(
        upserts.outside_periods(
            ["2024-04-01", "2024-03-25", "2024-04-10", "by-hand"], "week"
        )
    )
    assert (
        "Or(LessThan(delivered_at,2024-03-25T00:00),GreaterThanOrEqual(delivered_at,2024-04-08T00:00))"
        in get_physical_plan(pending_df)
    )


def test_late_arriving_sale_matches_only_same_day_bursts(spark):
    noon_bursts_df = spark.range(100).selectExpr(
        "id",
        *(
            f"timestamp_seconds((id + 0.5) * 86400) AS {bound}_sale_time"
            for bound in ("first", "last")
        ),
    )
    assert_rows_equal(
        noon_bursts_df.filter(bursts.burst_overlap_filter([99, 3, 98], 1800)).select(
            "id"
        ),
        [(3,), (98,), (99,)],
    )
    assert (
        noon_bursts_df.filter(bursts.burst_overlap_filter(list(range(0, 100, 2)), 1800))
        .filter("id % 2 = 0")
        .count()
        == 50
    )
