"""Test phrase counts against a reference substring search, and language predictions against held-out labels."""

import zlib
from random import Random

import numpy as np
import pytest

from tallyline.llm import language, queries
from tallyline.llm.automata import SuffixAutomaton
from tests.llm import corpora
from tests.support import assert_rows_equal, collect_rows

DOCS_SCHEMA = "text string, lang string"


def generate_labelled_docs(docs_per_language=20):
    rng = Random(3)
    return [
        (corpora.generate_text(rng, 80, lang), lang)
        for lang in corpora.SYLLABLES
        for _ in range(docs_per_language)
    ]


def count_phrases_reference(text: bytes, training_text: bytes) -> int:
    n_phrases = 0
    for block_start in range(0, len(text), language.BLOCK_BYTES):
        block = text[block_start : block_start + language.BLOCK_BYTES]
        start = 0
        while start < len(block):
            end = start + 1
            while end < len(block) and block[start : end + 1] in training_text:
                end += 1
            n_phrases, start = n_phrases + 1, end
    return n_phrases


@pytest.mark.parametrize(
    "known",
    ["a", "aaaa", "abcbc ab", corpora.generate_text(Random(0), 600, "bb")],
    ids=len,
)
def test_count_phrases_uses_longest_matches(known):
    rng = Random(4)
    texts = [
        corpora.generate_text(rng, n_words, lang)
        for n_words in (1, 7, 300)
        for lang in corpora.SYLLABLES
    ]
    texts = [
        text.encode()
        for text in [*texts, known, known * 3, "a" * 256, "a" * 257, "abcbcab c"]
    ]
    models = [language.LanguageModel("x", SuffixAutomaton.of(known.encode()), 1.0)]
    counts = language.count_phrases(
        np.frombuffer(b"".join(texts), np.uint8),
        np.array(list(map(len, texts))),
        models,
    )
    assert counts[:, 0].tolist() == [
        count_phrases_reference(text, known.encode()) for text in texts
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_labels = dict(corpora.read(sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_rows(queries.document_languages(spark, sample_dir))
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in true_labels],
    )
    assert (
        np.mean(
            [
                true_labels[doc_id] == predicted
                for doc_id, held_out, predicted, _ in predictions
                if held_out
            ]
        )
        >= 0.99
    )
    assert all(0.25 <= score <= 1 for *_, score in predictions)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, text, "secret" if zlib.crc32(str(n).encode()) % 5 == 0 else lang, "", 0)
        for n, (text, lang) in enumerate(generate_labelled_docs())
    ]
    predictions = collect_rows(
        queries.document_languages(spark, corpora.write(tmp_path, {"documents": rows}))
    )
    assert [predicted for _, _, predicted, _ in sorted(predictions)] == [
        lang for _, lang in generate_labelled_docs()
    ]


def test_handles_edge_case_texts_and_scores_long_text_in_full(frame):
    rng = Random(5)
    models = language.train_language_models(
        frame(
            DOCS_SCHEMA,
            [
                *generate_labelled_docs(),
                ("q", "tiny"),
                (None, "none"),
                ("12", "none"),
                ("ka", None),
            ],
        )
    )
    assert [model.name for model in models] == ["aa", "bb", "cc", "tiny"]
    long_text = f"{corpora.generate_text(rng, 50_000, 'aa')} {corpora.generate_text(rng, 200_000, 'cc')}"
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 — 😀", "und"),
        (corpora.generate_text(rng, 9, "bb").upper(), "bb"),
        (long_text, "cc"),
    ]
    docs_df = frame(
        f"{DOCS_SCHEMA}, score string", [(*case, "clash") for case in cases]
    )
    predictions = collect_rows(
        language.identify_languages(docs_df, models).select(
            "lang", "lang_pred", "score"
        )
    )
    assert all(
        lang == predicted and (score == 0 if lang == "und" else score > 0.99)
        for lang, predicted, score in predictions
    )


def test_ties_resolve_alphabetically_and_are_filtered_out(frame):
    docs_df = frame(DOCS_SCHEMA, [("same words", "y"), ("same words", "x")])
    models = language.train_language_models(docs_df)
    assert_rows_equal(
        language.identify_languages(docs_df, models).select("lang_pred", "score"),
        [("x", 0.5)] * 2,
    )
    assert language.filter_by_language_score(docs_df, models).isEmpty()


def test_training_is_invariant_to_duplicates_and_partitioning(frame):
    rows = generate_labelled_docs()
    baseline_models, models_with_duplicates = (
        language.train_language_models(docs_df, 8)
        for docs_df in (
            frame(DOCS_SCHEMA, rows),
            frame(DOCS_SCHEMA, rows[:1] * 99 + rows).repartition(5),
        )
    )
    assert all(
        np.array_equal(a.automaton.slots, b.automaton.slots)
        for a, b in zip(baseline_models, models_with_duplicates, strict=True)
    )


def test_handles_missing_labels_and_rejects_too_many_languages(frame):
    unlabelled_df = frame(DOCS_SCHEMA, [("words", None)])
    assert_rows_equal(
        language.identify_languages(
            unlabelled_df, language.train_language_models(unlabelled_df)
        ),
        [("words", None, "und", 0.0, None)],
    )
    with pytest.raises(ValueError, match="max_languages"):
        language.train_language_models(
            frame(DOCS_SCHEMA, generate_labelled_docs(1)), max_languages=2
        )
