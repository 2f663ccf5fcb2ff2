"""Test n-gram features against plain string slicing, and the toxicity classifier against held-out labels."""

import math
import os
import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm import queries, toxicity
from tests.llm import corpora
from tests.support import assert_rows_equal, collect_rows

DOCS = "doc_id bigint, text string"
LABELS = "doc_id bigint, toxic int"
# Made-up insults.
TOXIC_WORDS = ["grubwort", "плесень", "fl3xwit"]


def build_labelled_corpus():
    rng = Random(10)
    texts = [
        f"{corpora.generate_text(rng, 40)} {TOXIC_WORDS[n % 3] * (n % 5 == 0)} {corpora.generate_text(rng, 40)}"
        for n in range(600)
    ]
    return list(enumerate(texts)), [(n, int(n % 5 == 0)) for n in range(600)]


def test_features_are_log_scaled_character_ngram_counts(monkeypatch):
    monkeypatch.setattr(toxicity, "_CHARS_AT_ONCE", 7)
    texts = [
        "",
        "a",
        "Ab, ab ab!",
        "ЁЖ😀 ёж😀",
        corpora.generate_text(Random(0), 20, "bb"),
    ]
    normalized_texts = [
        re.sub(r"[^a-z0-9\x80-\U0010ffff]+", " ", f" {text.lower()} ") for text in texts
    ]
    doc_indices, _, values = toxicity.ngram_values(pa.array(texts))
    for doc_index, text in enumerate(normalized_texts):
        counts = Counter(
            text[i : i + n]
            for n in toxicity.NGRAM_CHARS
            for i in range(len(text) - n + 1)
        )
        assert sorted(values[doc_indices == doc_index]) == pytest.approx(
            sorted(1 + math.log(c) for c in counts.values())
        )


XFAIL_FEW_LABELS = pytest.mark.xfail(
    strict=True,
    reason="From 37 toxic examples, 10 of 14 are found: an F1 score of 0.83.",
)


@pytest.mark.parametrize(
    "scale", ["sf0.1", pytest.param("sf0.01", marks=XFAIL_FEW_LABELS)]
)
def test_held_out_f1_score_meets_threshold(spark, scale):
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    true_labels = dict(corpora.read(sample_dir, "labels", "doc_id", "toxic"))
    predictions = collect_rows(queries.document_toxicity(spark, sample_dir))
    for doc_id, held_out, score, predicted in predictions:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1
        )
        assert predicted == (score >= 0.3)
    eval_pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in predictions
        if held_out and doc_id in true_labels
    ]
    assert 2 * eval_pairs.count((1, 1)) / sum(map(sum, eval_pairs)) >= 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    (docs, labels), results = build_labelled_corpus(), []
    for flip in (0, 1):
        label_rows = [
            (doc_id, 0, toxic ^ (flip and zlib.crc32(str(doc_id).encode()) % 4 == 2))
            for doc_id, toxic in labels
        ]
        tables = {
            "documents": [(*doc, None, None, None) for doc in docs],
            "labels": label_rows,
        }
        results.append(
            sorted(
                collect_rows(
                    queries.document_toxicity(
                        spark, corpora.write(tmp_path_factory.mktemp("c"), tables)
                    )
                )
            )
        )
    assert [row[2] for row in results[0]] == pytest.approx(
        [row[2] for row in results[1]], abs=1e-6
    )


def test_detects_single_toxic_word_at_end_of_long_text(frame):
    docs, labels = build_labelled_corpus()
    edge_case_labels = [(None, 1), (1, None), (0, 0), (9999, 1)]
    model = toxicity.train_toxicity(
        frame(DOCS, docs + docs[:9]),
        frame(LABELS, labels + edge_case_labels),
        docs_per_class=200,
    )
    long_text = corpora.generate_text(Random(11), 200_000)
    cases = [
        (0, None),
        (0, ""),
        (0, long_text),
        (1, f"{long_text} GRUBWORT!"),
        (1, "Плесень."),
        (1, "fl3xwits"),
    ]
    scored_df = toxicity.score_toxicity(
        frame(
            "toxic int, text string, score string", [(*case, "old") for case in cases]
        ),
        model,
    )
    assert all(
        (score >= 0.3) == toxic for toxic, score in collect_rows(scored_df.drop("text"))
    )


@pytest.mark.parametrize(
    "labels, share",
    [
        ([], 1 / 2),
        ([(0, 0), (1, 0)], 1 / 4),
        ([(0, 7)], 2 / 3),
        ([(0, 1), (1, 0)], 1 / 2),
    ],
)
def test_scores_fall_back_to_smoothed_class_prior_without_features(
    frame, labels, share
):
    docs_df = frame(DOCS, [(0, ""), (1, None)])
    model = toxicity.train_toxicity(docs_df, frame(LABELS, labels))
    assert model.bias == pytest.approx(math.log(share / (1 - share)))
    assert_rows_equal(
        toxicity.score_toxicity(docs_df, model).select("score"), [(share,)] * 2
    )
