"""Licence detection using a positional index of rare tokens, implemented entirely in Spark SQL expressions.

Each template phrase is indexed by its two words with the highest inverse document frequency, along with their offsets
in the phrase. Only those words are looked up. When both postings imply the same start position, the full phrase is
verified. A template matches once all its mandatory phrases are found.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import with_columns_evaluated_once
from tallyline.llm.license_templates import TEMPLATES, LicenseTemplate

# After A-Z are lowercased, a word is a run of ASCII letters, digits and non-ASCII characters.
# Separators are listed individually because Java checks them with a table lookup, many times faster than ranges.
_SEPARATORS = [
    code
    for code in range(128)
    if chr(code) not in string.digits + string.ascii_lowercase
]
WORD = "[^" + "".join(rf"\x{code:02x}" for code in _SEPARATORS) + "]+"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    idf: Mapping[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect licences, returning `id_col`, `n_words`, `places` and `licenses` for each input row.

    `places` lists every template phrase match, including overlaps, as `start` (zero-based word offset) and `phrase`.
    `licenses` lists the `label` and `score` of every matching template. The score is the fraction of its phrases
    found, each weighted by the IDF of its rarest word. Both lists are sorted.

    By default, `idf` is computed over all of `docs`. It affects speed and scores, but not what matches. No text is
    shuffled. Null text is treated as empty, null and duplicate ids are passed through, and other columns are dropped.
    """
    if not templates or not all(
        t.mandatory and all(_distinct_phrases([t])) for t in templates
    ):
        raise ValueError(
            "Give at least one template, each with a mandatory phrase, and no phrase without a word."
        )
    idf = (
        inverse_document_frequencies(docs, templates, text_col) if idf is None else idf
    )
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = with_columns_evaluated_once(rows, words=_tokenize("text"))
    rows = with_columns_evaluated_once(
        rows,
        n_words=F.size("words").cast("long"),
        places=_find_phrase_matches(_distinct_phrases(templates), idf),
    )
    rows = with_columns_evaluated_once(
        rows.select("id", "n_words", "places"), found=F.array_distinct("places.phrase")
    )
    return rows.select(
        F.col("id").alias(id_col),
        "n_words",
        "places",
        _match_licenses(templates, idf).alias("licenses"),
    )


def inverse_document_frequencies(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text_col: str = "text",
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over all documents. Other words are not counted."""
    vocabulary = sorted(
        {word for phrase in _distinct_phrases(templates) for word in phrase.split(" ")}
    )
    matched_words = F.array_distinct(
        F.filter(_tokenize(text_col), lambda word: word.isin(vocabulary))
    )
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    doc_counts = dict(
        docs.select(F.explode(F.array_append(matched_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_counts.get("", 0)) / (1 + doc_counts.get(word, 0)))
        for word in vocabulary
    }


def _tokenize(text_col: str) -> Column:
    lowered = F.translate(
        F.coalesce(text_col, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD), 0)


def _normalise_phrase(phrase: str) -> str:
    return " ".join(re.findall(WORD, phrase.translate(_ASCII_LOWER)))


def _distinct_phrases(templates: Sequence[LicenseTemplate]) -> list[str]:
    return sorted(
        {
            _normalise_phrase(phrase)
            for t in templates
            for phrase in (*t.mandatory, *t.supporting)
        }
    )


def _find_phrase_matches(phrases: list[str], idf: Mapping[str, float]) -> Column:
    """Find all occurrences of `phrases` in the `words` column.

    Each candidate is encoded as one integer, `start * len(phrases) + phrase_idx`, so lists can be intersected by hash.
    """
    n_phrases = len(phrases)
    rarest = defaultdict(list)
    second_rarest = defaultdict(list)
    for phrase_idx, phrase in enumerate(phrases):
        anchors = sorted(
            enumerate(phrase.split(" ")), key=lambda anchor: -idf[anchor[1]]
        )[:2]
        for postings, (offset, word) in (
            (rarest, anchors[0]),
            (second_rarest, anchors[-1]),
        ):
            postings[word].append(f"{phrase_idx - offset * n_phrases}L")

    def find_candidates(postings: Mapping[str, list[str]]) -> Column:
        entries = (
            f"'{word}', {_array_sql(posting_list)}"
            for word, posting_list in postings.items()
        )
        index = F.expr(f"map({', '.join(entries)})")

        def lookup_word(word: Column, position: Column) -> Column:
            shifted = F.transform(
                index[word], lambda posting: position.cast("long") * n_phrases + posting
            )
            return F.when(word.isin(list(postings)), shifted)

        return F.flatten(F.array_compact(F.transform("words", lookup_word)))

    def decode_start(candidate: Column) -> Column:
        return (candidate / n_phrases).cast("long")

    def is_full_match(candidate: Column) -> Column:
        phrase_words = F.get(
            F.expr(_array_sql([_string_array_sql(p.split(" ")) for p in phrases])),
            candidate % n_phrases,
        )
        return F.when(
            candidate >= 0,
            F.slice(
                "words", decode_start(candidate).cast("int") + 1, F.size(phrase_words)
            )
            == phrase_words,
        )

    def decode_match(candidate: Column) -> Column:
        phrase = F.get(F.expr(_string_array_sql(phrases)), candidate % n_phrases)
        return F.struct(decode_start(candidate).alias("start"), phrase.alias("phrase"))

    candidates = F.array_intersect(
        find_candidates(rarest), find_candidates(second_rarest)
    )
    matches = F.transform(
        F.sort_array(F.filter(candidates, is_full_match)), decode_match
    )
    return F.when(
        F.exists("words", lambda word: word.isin(list(rarest))), matches
    ).otherwise(F.array())


def _match_licenses(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> Column:
    """Return the label and score of each template whose mandatory phrases are all in the `found` column."""

    def build_rule(template: LicenseTemplate) -> Column:
        weights = {
            phrase: max(idf[word] for word in phrase.split(" "))
            for phrase in _distinct_phrases([template])
        }
        weights_sql = ", ".join(
            f"'{phrase}', {weight / sum(weights.values())!r}D"
            for phrase, weight in weights.items()
        )
        mandatory = F.expr(
            _string_array_sql(
                [_normalise_phrase(phrase) for phrase in template.mandatory]
            )
        ).alias("mandatory")
        return F.struct(
            F.lit(template.label).alias("label"),
            mandatory,
            F.expr(f"map({weights_sql})").alias("shares"),
        )

    def score_rule(rule: Column) -> Column:
        score = F.aggregate(
            "found",
            F.lit(0.0),
            lambda total, phrase: total + F.nvl(rule["shares"][phrase], F.lit(0)),
        )
        return F.struct(rule["label"].alias("label"), F.round(score, 6).alias("score"))

    matched_rules = F.filter(
        F.array(*map(build_rule, templates)),
        lambda rule: F.size(F.array_except(rule["mandatory"], "found")) == 0,
    )
    return F.when(
        F.size("found") > 0, F.sort_array(F.transform(matched_rules, score_rule))
    ).otherwise(F.array())


def _array_sql(elements: list[str]) -> str:
    return f"array({', '.join(elements)})"


def _string_array_sql(texts: list[str]) -> str:
    """Build a SQL string array. Normalised phrases contain no quotes or backslashes, so they need no escaping."""
    return _array_sql([f"'{text}'" for text in texts])
