"""Test source mixing: hand-computed targets, optimality of sampling rates, and sampled sizes against targets."""

import math
from collections import Counter, defaultdict

import pytest

from tallyline.llm import mixing, queries
from tests.llm import corpora
from tests.support import assert_rows_equal, collect_rows


def test_source_weights_cycle_in_code_point_order_with_nulls_last():
    assert queries.SOURCE_WEIGHTS([None, "b", "😀", "￿", "B"]) == {
        "B": 5,
        "b": 2,
        "￿": 1,
        "😀": 5,
        None: 2,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 150, "c": 840, "d": 0, "e": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 9}
    assert mixing.capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 450,
        "c": 520,
        "d": 0,
        "e": 0,
    }


@pytest.mark.parametrize("folder, tolerance", [("sample_dir", 0.02), ("odd_dir", 0.1)])
def test_sampled_source_sizes_approximate_targets(spark, request, folder, tolerance):
    data_dir = request.getfixturevalue(folder)
    docs = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in corpora.read(
            data_dir, "documents", "doc_id", "text", "source"
        )
    ]
    actual = collect_rows(queries.source_mix(spark, data_dir))
    assert_rows_equal(
        [(doc_id, size, source) for doc_id, size, _, _, _, source, _ in actual], docs
    )
    sizes = Counter()
    sampled_sizes = Counter()
    reported = {}
    for _, size, source_size, target, sampled_words, source, copies in actual:
        assert sampled_words == copies * size and 0 <= copies <= 3
        sizes[source] += size
        sampled_sizes[source] += sampled_words
        reported[source] = (source_size, target)
    targets = mixing.capped_targets(
        sizes, queries.SOURCE_WEIGHTS(list(sizes)), sizes.total(), 3
    )
    assert reported == {source: (sizes[source], targets[source]) for source in sizes}
    assert dict(sampled_sizes) == pytest.approx(targets, rel=tolerance)


@pytest.mark.parametrize("length_tilt", [0.0, 1.0])
def test_rates_are_exponentially_tilted_and_satisfy_constraints(spark, length_tilt):
    source = "CASE WHEN id % 4 = 0 THEN 'small' ELSE 'hot' END AS source"
    docs_df = spark.range(24_000).selectExpr(
        "id AS doc_id", source, "int(exp(pmod(hash(id), 800) / 100)) AS size"
    )
    mixture = collect_rows(
        mixing.compute_mixture(docs_df, {"small": 2, "hot": 1}, length_tilt=length_tilt)
    )
    expected_sizes = Counter()
    sampled_sizes = Counter()
    multipliers = defaultdict(list)
    targets = {}
    for _, source, size, _, targets[source], rate, copies in mixture:
        assert math.floor(rate) <= copies <= math.ceil(rate) <= 3
        expected_sizes[source] += rate * size
        sampled_sizes[source] += copies * size
        multipliers[source] += [math.log(rate) / size**length_tilt] if rate < 3 else []
    assert all(
        min(values) == pytest.approx(max(values)) for values in multipliers.values()
    )
    assert dict(expected_sizes) == pytest.approx(targets, rel=1e-6)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=1e-4)
    assert_rows_equal(
        mixing.compute_mixture(
            docs_df.repartition(7), {"small": 2, "hot": 1}, length_tilt=length_tilt
        ),
        mixture,
    )


def test_handles_invalid_sizes_unweighted_sources_and_column_name_collisions(frame):
    rows = [
        (1, "a", 4),
        (1, "a", 4),
        (None, "a", 2),
        (2, "a", None),
        (3, "a", -1),
        (4, None, 10),
    ]
    docs_df = frame(
        "doc_id int, source string, size int, copies string, unit string",
        [(*row, "old", "mine") for row in rows],
    )
    actual_df = mixing.compute_mixture(docs_df, {"a": 1}, length_tilt=0).select(
        "doc_id", "copies", "unit"
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, copies, "mine")
            for doc_id, copies in [(1, 2), (1, 2), (None, 2), (2, 0), (3, 0), (4, 0)]
        ],
    )
    with pytest.raises(ValueError, match="max_sources"):
        mixing.compute_mixture(docs_df, {"a": 1}, max_sources=1)


def test_resample_duplicates_and_drops_whole_rows(frame):
    docs_df = frame(
        "doc_id int, text string, source string",
        [(1, "a b", "rare"), (2, "c d e f", "unwanted")],
    )
    assert_rows_equal(mixing.resample(docs_df, {"rare": 1}), [(1, "a b", "rare")] * 3)
