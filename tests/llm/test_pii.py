"""Test that PII surrogates preserve format, gender and entity identity. All PII and credentials here are synthetic."""

import hashlib
import hmac
import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from tallyline.llm import pii, queries
from tallyline.llm.pii_kinds import GIVEN_NAMES
from tests.llm import corpora
from tests.support import assert_rows_equal, collect_rows

PII_SAMPLES = [
    ("email", "", "Jo.Doe+7@mail.example.org"),
    ("email", "", "ñandú.34@ejemplo.es"),
    ("email", "", "почта@пример.рф"),
    ("card", "", "4111 1111 1111 1111"),
    ("card", "", "0759539412582376"),
    ("national_id", "", "078-05-1120"),
    ("ipv4", "", "203.0.113.77"),
    ("hex_address", "", "2001:db8::ff00:42:8329"),
    ("hex_address", "", "00:1A:2B:3C:4D:5E"),
    ("phone", "", "+1 (017) 555-0113"),
    ("phone", "", "+49 30 5550 1234"),
    ("iban", "", "DE89 3704 0044 0532 0130 00"),
    ("secret", "", "AKIA" + "MADEUP0123456789"),
    ("secret", 'TOKEN = "', "04dbebab91ab85687d33eeaaf9ac699e1188f962"),
    ("secret", "password: ", "Hunter-2x"),
    ("surname", "Dr. ", "O'Brien-Smith"),
]


@pytest.fixture
def replace(frame):
    """Provide a function that returns each text with its PII replaced, plus a `(kind, surrogate)` pair per span."""

    def pseudonymize(texts, key="key"):
        rows = sorted(
            collect_rows(
                pii.replace_pii(frame("n int, text string", enumerate(texts)), key)
            )
        )
        return [
            (text, [(s["kind"], text[s["start"] :][: s["length"]]) for s in spans])
            for _, text, spans in rows
        ]

    return pseudonymize


def get_character_pattern(text):
    return "".join(
        (
            "9"
            if c.isdigit()
            else ("Яя" if c > "ϰ" else "Aa")[c.islower()] if c.isalpha() else c
        )
        for c in text
    )


def test_surrogates_preserve_format_for_each_pii_kind(replace):
    texts = [
        f"😀 see {prefix}{value}" + '"' * prefix.endswith('"') + ", ok"
        for _, prefix, value in PII_SAMPLES
    ]
    actual, surrogates = replace(texts), {}
    for original, (kind, _, value), (text, spans) in zip(
        texts, PII_SAMPLES, actual, strict=True
    ):
        ((detected_kind, surrogate),) = spans
        assert (detected_kind, get_character_pattern(surrogate)) == (
            kind,
            get_character_pattern(value),
        )
        assert surrogate != value and text == original.replace(value, surrogate)
        surrogates[value[:4]] = surrogate
    assert ipaddress.ip_address(surrogates["203."]) and ipaddress.ip_address(
        surrogates["2001"]
    )
    assert int(surrogates["04db"], 16)
    assert surrogates["+49 "].startswith("+49 ") and surrogates["Jo.D"].endswith(".org")
    assert surrogates["AKIA"][:4] == "AKIA"
    digits = [int(digit) for digit in surrogates["4111"].replace(" ", "")]
    assert (
        digits[0] == 4
        and (sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])) % 10
        == 0
    )
    assert replace(texts[::-1]) == actual[::-1]
    assert all(a != b for a, b in zip(replace(texts, key="other"), actual, strict=True))


def test_same_entity_gets_same_surrogate_across_formats_and_documents(replace):
    first, second = replace(
        [
            "a.b@example.com +1 (202) 555-0143 4111-1111-1111-1111",
            "A.B@EXAMPLE.COM 202.555.0143 4111111111111111",
        ]
    )
    normalized = [
        [re.sub(r"^\+1|\W", "", surrogate.lower()) for _, surrogate in spans]
        for _, spans in (first, second)
    ]
    assert normalized[0] == normalized[1] and len(normalized[0]) == 3


def test_name_surrogates_preserve_gender_script_and_coreference(replace):
    texts = [
        "Mary Quill met John Quill. Mary left, and Quill stayed. Quills fly.",
        "Mr Quill",
        "Ольга Петрова и Иван Петров",
        "Νίκος Λαζαρίδης",
    ]
    family, surname_only, russian, greek = (
        [surrogate for _, surrogate in spans] for _, spans in replace(texts)
    )
    mary, quill, john = family[:3]
    assert (
        family == [mary, quill, john, quill, mary, quill]
        and surname_only == [quill]
        and quill != "Quill"
    )
    assert mary in set(GIVEN_NAMES["Latin", "female"]) - {"Mary"}
    assert john in set(GIVEN_NAMES["Latin", "male"]) - {"John"}
    assert (
        russian[0] in GIVEN_NAMES["Cyrillic", "female"]
        and russian[2] in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert (
        re.fullmatch("[А-Я][а-я]{3}ов", russian[3])
        and russian[1] == f"{russian[3]}а" != "Петрова"
    )
    assert greek[0] in GIVEN_NAMES["Greek", "male"] and re.fullmatch(
        "[Α-Ω][α-ω]{6}ης", greek[1]
    )


def test_surrogates_do_not_collide_when_format_space_is_exhausted(replace, settings):
    names = [consonant + vowel for consonant in "BCDFGHJKLMNP" for vowel in "aeiou"]
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        surrogates = [
            spans[0][1]
            for _, spans in replace([f"Mrs {name}" for name in names + names[:1] * 30])
        ]
    assert (
        len(set(surrogates)) == len(names)
        and not set(surrogates) & set(names)
        and set(surrogates[60:]) == {surrogates[0]}
    )
    assert 20 <= sum(len(surrogate) == 2 for surrogate in surrogates[:60]) <= 30


def test_pii_free_and_edge_case_texts_are_unchanged(frame):
    texts = [
        None,
        "",
        "Version 2.0 of 2024-01-29, 12:30:45",
        "pi is 3.141592653589793",
        "1.2.3.4.5 and 999.1.1.1",
        "a@b",
        "x" * 300_000,
    ]
    texts += [
        "The secret: nobody knows",
        "General Public License",
        "John left",
        "a." * 100_000,
    ]
    docs_df = frame(
        "text string, pii_spans int, row string, `a.b` int",
        [(text, 1, "mine", None) for text in texts * 2],
    )
    assert_rows_equal(
        pii.replace_pii(docs_df, "key"),
        [(text, [], "mine", None) for text in texts * 2],
    )


def test_masked_password_is_detected_but_unchanged(replace):
    assert replace(['password = "******"']) == [
        ('password = "******"', [("secret", "******")])
    ]


def test_handles_duplicate_rows_with_thousands_of_mentions(replace):
    long_text = " ".join(f"word {n} 198.51.100.{n % 200}" for n in range(5000))
    first, second = replace([long_text, long_text])
    assert first == second and len(first[1]) == 5000 and len(set(first[1])) == 200
    assert get_character_pattern(first[0]) == get_character_pattern(long_text)


def test_hmac_matches_standard_library(spark):
    expected = hmac.new(
        hashlib.sha256("ключ".encode()).digest(), "é".encode(), "sha256"
    ).hexdigest()
    assert_rows_equal(
        spark.range(1).select(pii._hmac("ключ", F.lit("é"))), [(expected,)]
    )


def test_replaces_pii_and_preserves_other_text_in_sample_corpus(spark, sample_dir):
    pii_pattern = re.compile(
        r"(?i)[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b[0-9a-f]{40}\b|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    originals = dict(corpora.read(sample_dir, "documents", "doc_id", "text"))
    actual = collect_rows(queries.documents_with_surrogates(spark, sample_dir))
    assert len(actual) == len(originals) and sum(row[2] for row in actual) > 50
    for doc_id, text, n_replaced, _ in actual:
        pii_values = pii_pattern.findall(originals[doc_id])
        assert n_replaced == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert pii_pattern.split(text) == pii_pattern.split(originals[doc_id])
