"""Test the corpus pipeline end to end, with each stage applied to the previous stage's output."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tallyline.llm.tables import read_table
from tests.llm import corpora
from tests.support import assert_rows_equal, collect_rows


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = Random(12)
    clean_docs = [
        (
            n,
            corpora.generate_text(rng, 200, ["aa", "bb"][n % 2]),
            ["aa", "bb"][n % 2],
            f"s{n % 3}",
        )
        for n in range(90)
    ]
    # The email address is synthetic.
    dirty_docs = [
        (100, None),
        (101, "1 2 3"),
        (102, clean_docs[0][1]),
        (103, corpora.apply_random_edits(rng, clean_docs[2][1], 2)),
    ]
    dirty_docs.append((104, f"{corpora.generate_text(rng, 50)} kim@example.com"))
    rows = [
        (*row, len(row[1] or ""))
        for row in clean_docs + [(*row, None, "s0") for row in dirty_docs]
    ]
    data_dir = corpora.write(tmp_path, {"documents": rows})

    docs_df, outputs = read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, data_dir)
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        outputs[name] = sorted(row[:5] for row in collect_rows(docs_df))

    assert outputs["language_id"] == rows[:90] + [
        (doc_id, text, "aa", *rest) for doc_id, text, _, *rest in rows[92:]
    ]
    assert outputs["near_duplicates"] == rows[:90] + outputs["language_id"][-1:]
    assert (
        outputs["pii"][:90] == rows[:90]
        and "@" in outputs["pii"][90][1]
        and "kim@" not in outputs["pii"][90][1]
    )
    assert set(outputs["source_mix"]) < set(outputs["pii"])
    words_per_source = Counter(
        source for _, text, _, source, _ in outputs["source_mix"] for _ in text.split()
    )
    assert dict(words_per_source) == pytest.approx(
        {"s0": 18_051 * 5 / 8, "s1": 18_051 * 2 / 8, "s2": 18_051 / 8}, abs=100
    )
    assert [
        doc_id for doc_id, chunk_index, *_ in outputs["packing"] if chunk_index == 0
    ] == [doc_id for doc_id, *_ in outputs["source_mix"]]
    assert_rows_equal(
        [row[:5] for row in collect_rows(corpus_pipeline.run(spark, data_dir))],
        outputs["packing"],
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, request, folder):
    packed_df = corpus_pipeline.run(spark, request.getfixturevalue(folder))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty() == (folder == "empty_dir")
