"""Test the parity-sketch join against brute-force pairwise Jaccard similarity."""

from fractions import Fraction
from random import Random

import numpy as np
import pytest

from tallyline.llm import jaccard, queries, statements
from tallyline.llm.parity_sketches import SketchScheme
from tests.llm import corpora
from tests.support import assert_rows_equal, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string"


def build_near_duplicate_corpus():
    """Build a corpus of texts keyed by document ID.

    It covers near-duplicates on both sides of the band boundaries, a chain of incremental edits, a dense cluster,
    documents sharing a passage, and very short texts.
    """
    rng = Random(9)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "one\x0btwo",
        "one\xa0two",
        "É",
        "é",
    ]
    for n_words in (4, 9, 17, 33, 66, 130, 260, 1030):
        original = corpora.generate_text(rng, n_words)
        texts += [
            corpora.apply_random_edits(rng, original, rng.randint(0, 1 + n_words // 25))
            for _ in range(10)
        ]
        texts += [
            " ".join(original.split()[: n_words * tenths // 10]) for tenths in (7, 8, 9)
        ]
    texts.append(corpora.generate_text(rng, 150))
    for _ in range(25):
        texts.append(corpora.apply_random_edits(rng, texts[-1], 2))
    cluster_text = corpora.generate_text(rng, 120)
    shared_passage = corpora.generate_text(rng, 60)
    texts += [
        corpora.apply_random_edits(rng, cluster_text, rng.randint(0, 4))
        for _ in range(120)
    ]
    texts += [
        f"{shared_passage} {corpora.generate_text(rng, rng.randint(1, 90))}"
        for _ in range(50)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "width, percent, block_shingles, broadcast_limit",
    [
        (3, 90, jaccard.BLOCK_SHINGLES, "10m"),
        (5, 80, 6000, "-1"),
        (1, 40, 30_000, "10m"),
        (2, 100, 6000, "10m"),
    ],
)
def test_finds_each_link_exactly_once(
    frame, settings, width, percent, block_shingles, broadcast_limit
):
    texts = build_near_duplicate_corpus()
    shingles = {
        doc_id: corpora.get_shingles(text, width) for doc_id, text in texts.items()
    }
    components = corpora.find_connected_components(
        shingles,
        lambda a, b: a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b)),
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        clusters_df = jaccard.cluster_by_jaccard(
            frame(DOCS_SCHEMA, texts.items()), width, percent / 100, block_shingles
        )
        assert_rows_equal(
            clusters_df,
            [(doc_id, len(shingles[doc_id]), *components[doc_id]) for doc_id in texts],
        )


@pytest.mark.parametrize(
    "threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 2)], ids=str
)
def test_pairs_at_threshold_share_enough_join_keys(threshold):
    scheme = SketchScheme(threshold)
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 300), 1023, 1024, 1100, 5000] * 3:
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        symmetric_diff_size = int(union_size * (1 - threshold))
        n_only_in_a = rng.integers(0, symmetric_diff_size // 2 + 1)
        a = np.sort(hashes[: union_size - symmetric_diff_size + n_only_in_a])
        b = np.sort(hashes[n_only_in_a:])
        band = scheme.bands(len(a))[-1]
        assert band in scheme.bands(len(b))
        assert (
            np.bitwise_count(scheme.sketch(a, band) ^ scheme.sketch(b, band)).sum()
            <= symmetric_diff_size
        )
        assert len(
            np.intersect1d(scheme.keys(a, band), scheme.keys(b, band))
        ) > scheme.spare_keys(band)


def test_similarity_threshold_is_inclusive(frame):
    texts = [
        " ".join(f"{letter}{n}" for n in range(size + 2))
        for letter, size in zip("aabb", (100, 90, 100, 89), strict=True)
    ]
    expected = [(0, 100, 0, 1), (1, 90, 0, 1), (2, 100, 2, 0), (3, 89, 3, 0)]
    assert_rows_equal(
        jaccard.cluster_by_jaccard(frame(DOCS_SCHEMA, enumerate(texts)), 3, 0.9),
        expected,
    )


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_rows_equal(
        queries.similar_documents(spark, sample_dir),
        corpora.sql(sample_dir, statements.SIMILAR_DOCUMENTS_SQL),
    )


def test_handles_null_ids_duplicate_ids_and_long_near_duplicates(frame):
    long_text = corpora.generate_text(Random(1), 300_000)
    rows = [
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (6, "A  b"),
        (6, "c d"),
        (7, long_text),
        (8, f"x {long_text}"),
        (9, None),
    ]
    docs_df = frame(
        f"{DOCS_SCHEMA}, digest string, suspect string",
        [(*row, "mine", "too") for row in rows],
    )
    expected = [
        (None, None, 0),
        (5, 5, 2),
        (5, 5, 2),
        (6, 5, 2),
        (6, 6, 0),
        (7, 7, 1),
        (8, 7, 1),
        (9, 9, 0),
    ]
    assert_rows_equal(jaccard.cluster_by_jaccard(docs_df).drop("n_shingles"), expected)
    assert_rows_equal(
        jaccard.drop_near_duplicates(docs_df),
        [(*rows[i], "mine", "too") for i in (0, 1, 4, 5, 7)],
    )


def test_handles_skew_from_exact_duplicates(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'the same text', md5(string(id))) AS text"
    )
    component_counts = collect_rows(
        jaccard.cluster_by_jaccard(docs_df)
        .filter("n_links > 0")
        .groupBy("component_id", "n_links")
        .count()
    )
    assert component_counts == [(1, 9_999, 10_000)]
