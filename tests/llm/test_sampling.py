"""Test prefiltered bottom-k sampling against a full sort of the sampling keys."""

import pytest

from tallyline.llm import sampling
from tests.support import assert_rows_equal, collect_rows


@pytest.mark.parametrize("size", [1, 50])
def test_bottom_k_sample_matches_full_sort_and_ranks_few_candidates(
    spark, monkeypatch, size
):
    candidate_counts = []
    top_per_group = sampling.top_per_group
    monkeypatch.setattr(
        sampling,
        "top_per_group",
        lambda df, *args: candidate_counts.append(df.count())
        or top_per_group(df, *args),
    )
    input_df = spark.range(30_000, numPartitions=40).selectExpr(
        "if(id < 3, 'rare', 'hot') AS label", "xxhash64(id) AS lot"
    )
    sorted_rows = sorted(collect_rows(input_df))
    expected = [
        (*row, rank)
        for label in ("hot", "rare")
        for rank, row in enumerate(
            [row for row in sorted_rows if row[0] == label][:size], start=1
        )
    ]
    assert_rows_equal(sampling.bottom_k_sample(input_df, "label", size), expected)
    assert candidate_counts[0] < 3 * size + 100


def test_rows_with_null_labels_are_not_sampled(frame):
    assert_rows_equal(
        sampling.bottom_k_sample(
            frame("label string, lot bigint", [(None, 1)]), "label", 5
        ),
        [],
    )
