"""Test the rare-token index against a brute-force scan of every token position in each text."""

import re
from random import Random

import pytest

from tallyline.llm import licenses, queries
from tallyline.llm.license_templates import LicenseTemplate
from tests.llm import corpora
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

DOCS_SCHEMA = "doc_id int, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_matches(text, phrases):
    tokens = tokenize(text)
    return sorted(
        (i, p)
        for p in phrases
        for i in range(len(tokens))
        if tokens[i : i + len(p.split())] == p.split()
    )


def build_expected_base_row(doc_id, text):
    matches = find_phrase_matches(text, queries.BASE_PHRASES)
    starts = [start for start, _ in matches]
    labels = sorted({queries.BASE_PHRASES[phrase] for _, phrase in matches})
    return (
        doc_id,
        len(tokenize(text)),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


@pytest.fixture
def tricky_dir(tmp_path):
    rng = Random(8)
    fragments = (
        "GNU general public License apache cc CC by mit MİT licenseé é x".split()
        + ["gnu general public", "mit\xa0license"]
    )
    texts = [
        "".join(
            w + rng.choice([" ", "-", "\n", "_, "])
            for w in rng.choices(fragments, k=n % 30)
        )
        for n in range(300)
    ]
    texts += [None, "", "license mit", "by cc", "cc by " * 20_000 + "MIT License"]
    return corpora.write(
        tmp_path,
        {"documents": [(n, text, None, None, None) for n, text in enumerate(texts)]},
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "tricky_dir"])
def test_finds_all_base_phrase_matches(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    licenses_df = queries.document_licenses(spark, data_dir)
    actual_rows = collect_rows(licenses_df)
    assert_rows_equal(
        [row[:6] for row in actual_rows],
        [
            build_expected_base_row(*doc)
            for doc in corpora.read(data_dir, "documents", "doc_id", "text")
        ],
    )
    for *_, base_labels, labels, score in actual_rows:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0
    assert "Exchange" not in get_physical_plan(licenses_df)


@pytest.mark.parametrize("seed", range(3))
def test_matches_are_independent_of_anchor_choice(frame, seed):
    rng = Random(seed)
    phrases = ["a", "a a b", "b a b a", "c b a"]
    texts = [" ".join(rng.choices("abc", k=n % 25)) for n in range(100)]
    idf = {word: rng.random() + 1 for word in "abc"}
    actual_rows = collect_rows(
        licenses.scan_licenses(
            frame(DOCS_SCHEMA, enumerate(texts)),
            [LicenseTemplate("x", tuple(phrases))],
            idf,
        )
    )
    for doc_id, _, matches, matched_licenses in actual_rows:
        expected = find_phrase_matches(texts[doc_id], phrases)
        assert [tuple(match.values()) for match in matches] == expected
        assert bool(matched_licenses) == (
            {phrase for _, phrase in expected} == set(phrases)
        )


def test_template_requires_all_mandatory_phrases(frame):
    grant = "Permission is hereby granted,\n * free of charge, to any person."
    notice = "The above copyright notice and this permission notice shall be included."
    texts = [
        grant,
        f"{grant} {notice}",
        f'{grant} {notice} THE SOFTWARE IS PROVIDED "AS IS".',
        "Under CC BY-NC-SA 4.0",
    ]
    licenses_by_doc = [
        matched_licenses
        for *_, matched_licenses in sorted(
            collect_rows(licenses.scan_licenses(frame(DOCS_SCHEMA, enumerate(texts))))
        )
    ]
    assert [
        [entry["label"] for entry in matched_licenses]
        for matched_licenses in licenses_by_doc
    ] == [[], ["mit"], ["mit"], ["cc-by", "cc-by-nc", "cc-by-nc-sa"]]
    assert licenses_by_doc[1][0]["score"] < licenses_by_doc[2][0]["score"] == 1


def test_rare_tokens_have_higher_idf_and_phrases_without_tokens_are_rejected(frame):
    docs_df = frame(DOCS_SCHEMA, enumerate(["by by by", "by cc", "BY", None]))
    idf = licenses.inverse_document_frequencies(
        docs_df, [LicenseTemplate("x", ("cc by sa",))]
    )
    assert idf == pytest.approx({"by": 1.22314, "cc": 1.91629, "sa": 2.60944}, abs=1e-5)
    with pytest.raises(ValueError):
        licenses.scan_licenses(docs_df, [LicenseTemplate("x", ("--",))])


def test_non_ascii_characters_do_not_match_ascii_letters_or_split_tokens(frame):
    non_ascii_chars = [
        chr(code) for code in range(0x80, 0x20000) if not 0xD800 <= code <= 0xDFFF
    ]
    templates = [
        LicenseTemplate(letter, (letter,)) for letter in "abcdefghijklmnopqrstuvwxyz"
    ]
    assert_rows_equal(
        licenses.scan_licenses(
            frame(DOCS_SCHEMA, [(0, " ".join(non_ascii_chars))]), templates
        ),
        [(0, len(non_ascii_chars), [], [])],
    )
