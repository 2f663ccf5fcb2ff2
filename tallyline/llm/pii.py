"""Pseudonymize PII with keyed surrogates, using only Spark SQL expressions.

A surrogate preserves the kind, script and format of the original value, and the gender of a name, so the text still
reads naturally. An entity is identified by its kind and its lowercased letters and digits. All its mentions in the
corpus get the same surrogate, each with its own punctuation and case. Collision checks keep surrogates unique.
"""

import hashlib
import hmac
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import with_columns_evaluated_once
from tallyline.llm.pii_kinds import (
    ALPHABETS,
    GIVEN_NAMES,
    KINDS,
    WORD_END,
    WORD_START,
    PiiKind,
)
from tallyline.operators.joins import lookup_join
from tallyline.workspace import materialize, run_with_metrics

# After this many collisions, the format's value space is nearly exhausted, so the entity gets a longer surrogate.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8

_NAME_KINDS = ("given_name", "surname")
_NON_ALPHANUMERIC = r"[^\p{L}\d]"
_SPANS_TYPE = "array<struct<start: bigint, length: bigint, kind: string>>"


def replace_pii(
    docs: DataFrame, key: str, kinds: Sequence[PiiKind] = KINDS, text_col: str = "text"
) -> DataFrame:
    """Replace PII in `text_col` with surrogates, and record their spans in `pii_spans` with a zero-based `start`.

    A name is detected by a title or a known given name, and then matched throughout the same document. Surrogates are
    derived from `key` with HMAC-SHA256. Keep the key secret, along with Spark's query plans and event logs, which
    contain it. No two entities share a surrogate, and none gets another's real value, except that given names are
    permuted within their script and gender. Barring collisions, a key gives an entity the same surrogate in any corpus.

    Texts without PII, including null and empty ones, are returned unchanged with no spans and are never shuffled. All
    rows are preserved, including duplicates. An existing `pii_spans` column is overwritten, and other columns are
    preserved. No id column is required.
    """
    if not key or not kinds:
        raise ValueError("Give a key and at least one kind.")
    pii_pattern = f"{WORD_START}(?:{'|'.join(kind.before + kind.pattern + kind.after for kind in kinds)}){WORD_END}"
    df = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    has_pii = F.coalesce(F.col("text").rlike(pii_pattern), F.lit(False))
    clean_df = df.filter(~has_pii).withColumn("spans", F.array().cast(_SPANS_TYPE))

    # Checkpoint so that each document's generated `serial` id is stable across task retries.
    pii_df = materialize(
        _split_at_mentions(df.filter(has_pii), pii_pattern, kinds, text_col)
    )
    mentions = materialize(_parse_mentions(pii_df, kinds))
    entity_cols = ["kind", "symbols", "shape"]
    entities = (
        mentions.filter("kind != 'given_name' AND symbols != ''")
        .select(*entity_cols)
        .distinct()
    )
    surrogates = _assign_unique_surrogates(entities, key)
    replaced_df = pii_df.join(
        _build_replacements(
            lookup_join(mentions, surrogates, entity_cols, "left"), key
        ),
        "serial",
    )

    segments = F.zip_with(
        "gaps",
        "replacements.text",
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    spans = F.transform(
        "replacements", lambda replacement: replacement.dropFields("text")
    ).cast(_SPANS_TYPE)
    replaced_df = replaced_df.select(
        "row", F.array_join(segments, "").alias("text"), spans.alias("spans")
    )
    row = (
        F.col("row")
        .withField(text_col, F.col("text"))
        .withField("pii_spans", F.col("spans"))
    )
    return clean_df.union(replaced_df).select(row.alias("row")).select("row.*")


def _kind_index(mention: Column, kinds: Sequence[PiiKind]) -> Column:
    return F.coalesce(
        *(F.when(mention.rlike(f"^{kind.pattern}$"), i) for i, kind in enumerate(kinds))
    )


def _by_kind(
    kind_idx: Column,
    kinds: Sequence[PiiKind],
    value_fn: Callable[[PiiKind], Column | str],
) -> Column:
    return F.coalesce(
        *(F.when(kind_idx == i, value_fn(kind)) for i, kind in enumerate(kinds))
    )


def _split_at_mentions(
    df: DataFrame, pii_pattern: str, kinds: Sequence[PiiKind], text_col: str
) -> DataFrame:
    """Split each document into its PII `mentions` and the `gaps` of text around them."""
    name_indices = [i for i, kind in enumerate(kinds) if kind.name in _NAME_KINDS]
    df = with_columns_evaluated_once(
        df, first_found=F.regexp_extract_all("text", F.lit(pii_pattern), 0)
    )
    names = F.filter(
        F.array_distinct("first_found"),
        lambda mention: _kind_index(mention, kinds).isin(name_indices),
    )
    df = with_columns_evaluated_once(df, names=F.array_join(names, "|"))
    has_names = F.col("names") != ""
    pattern_with_names = F.concat(
        F.lit(f"{pii_pattern}|{WORD_START}(?:"), "names", F.lit(f"){WORD_END}")
    )
    return df.select(
        F.monotonically_increasing_id().alias("serial"),
        F.col("row").withField(text_col, F.lit(None).cast("string")).alias("row"),
        F.when(has_names, F.regexp_extract_all("text", pattern_with_names, 0))
        .otherwise(F.col("first_found"))
        .alias("mentions"),
        F.split(
            "text", F.when(has_names, pattern_with_names).otherwise(pii_pattern)
        ).alias("gaps"),
    )


def _parse_mentions(pii_df: DataFrame, kinds: Sequence[PiiKind]) -> DataFrame:
    """Return one row per mention, with the `body` to replace, the `head` and `tail` to preserve, and its entity key."""
    mention = F.struct(
        F.col("mention"), F.length(F.get("gaps", F.col("place"))).alias("gap")
    )
    mentions = pii_df.select(
        "serial", "gaps", F.posexplode("mentions").alias("place", "mention")
    )
    mentions = mentions.select("serial", "place", F.inline(F.array(mention)))
    mentions = with_columns_evaluated_once(
        mentions, number=_kind_index(F.col("mention"), kinds)
    )
    kind_idx = F.col("number")

    def extract_group(group: int) -> Column:
        return _by_kind(
            kind_idx,
            kinds,
            lambda k: F.regexp_extract(
                "mention", f"(?s)^({k.head}|)(.+?)({k.tail}|)$", group
            ),
        )

    def build_shape(kind: PiiKind) -> Column:
        return reduce(
            lambda text, rule: F.regexp_replace(text, *rule),
            kind.shape_rules,
            F.lower("body"),
        )

    mentions = with_columns_evaluated_once(
        mentions, head=extract_group(1), body=extract_group(2), tail=extract_group(3)
    )
    entity_exprs = {
        "kind": _by_kind(kind_idx, kinds, lambda kind: kind.name),
        "symbols": F.regexp_replace(F.lower("body"), _NON_ALPHANUMERIC, ""),
        "shape": F.regexp_replace(
            _by_kind(kind_idx, kinds, build_shape), _NON_ALPHANUMERIC, ""
        ),
    }
    return mentions.withColumns(entity_exprs).drop("mention", "number")


def _assign_unique_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each entity a `surrogate`, retrying until none collides with a real value or another surrogate."""
    # Reserve each entity's real value as attempt -1, so it takes precedence over any generated surrogate.
    candidates = entities.select(
        "*", F.explode(F.array(F.lit(-1), F.lit(0))).alias("attempt")
    )
    candidates = candidates.withColumn(
        "surrogate", F.when(F.col("attempt") < 0, F.col("symbols"))
    )
    rank = F.row_number().over(
        Window.partitionBy("kind", "surrogate").orderBy("attempt", "symbols", "shape")
    )
    while True:
        seed = F.when(
            F.isnull("surrogate"),
            _hmac(key, F.concat_ws(" ", "kind", "symbols", "shape", "attempt")),
        )
        generated_df = with_columns_evaluated_once(candidates, seed=seed).withColumn(
            "surrogate", F.coalesce("surrogate", _generate_surrogate_chars())
        )
        generated_df = generated_df.withColumn(
            "collides", (rank > 1) & (F.col("attempt") >= 0)
        )
        collides = F.col("collides")
        retry_exprs = {
            "attempt": F.col("attempt") + collides.cast("int"),
            "surrogate": F.when(~collides, F.col("surrogate")),
        }
        candidates = generated_df.withColumns(retry_exprs).drop("seed", "collides")
        candidates, metrics = run_with_metrics(
            candidates, materialize, collisions=F.count_if(F.isnull("surrogate"))
        )
        if not metrics["collisions"]:
            return candidates.filter("attempt >= 0").drop("attempt")


def _generate_surrogate_chars() -> Column:
    """Generate characters matching the entity's `shape` from its `seed`. Card numbers end in a Luhn check digit."""
    alphabets = F.create_map(
        *(F.lit(text) for entry in ALPHABETS.items() for text in entry)
    )

    def sample_char(code: Column, position: Column) -> Column:
        alphabet = F.coalesce(alphabets[code], code)
        return F.substr(
            alphabet,
            F.pmod(F.xxhash64("seed", position), F.length(alphabet)).cast("int") + 1,
            F.lit(1),
        )

    def luhn_term(digit: Column, reverse_idx: Column) -> Column:
        return F.get(
            F.lit([*range(10), 0, 2, 4, 6, 8, 1, 3, 5, 7, 9]),
            digit.cast("int") + (reverse_idx + 1) % 2 * 10,
        )

    shape = F.concat(
        "shape",
        F.repeat(
            F.right(F.col("shape"), F.lit(1)),
            F.col("attempt") - MAX_FORMAT_PRESERVING_ATTEMPTS + 1,
        ),
    )
    chars = F.transform(F.split(shape, ""), sample_char)
    digits = F.slice(chars, 1, F.length(shape) - 1)
    luhn_sum = F.aggregate(
        F.transform(F.reverse(digits), luhn_term), F.lit(0), lambda acc, x: acc + x
    )
    check_digit = F.pmod(-luhn_sum, F.lit(10))
    card_digits = F.array_append(digits, check_digit.cast("string"))
    return F.array_join(
        F.when(F.col("kind") == "card", card_digits).otherwise(chars), ""
    )


def _build_replacements(mentions: DataFrame, key: str) -> DataFrame:
    """Collect each document's `replacements` in order, with their offsets in the output text."""
    name_mapping = F.str_to_map(
        F.lit(
            ",".join(
                f"{name}:{surrogate}"
                for name, surrogate in _given_name_cycle(key).items()
            )
        )
    )
    body = F.when(F.col("kind") == "given_name", name_mapping[F.col("body")]).otherwise(
        _format_surrogate()
    )
    # A mention with no letters or digits, such as a masked password, has no surrogate and is left unchanged.
    text = F.concat("head", F.coalesce(body, "body"), "tail")
    formatted_df = mentions.select("serial", "place", "gap", "kind", text.alias("text"))
    running_window = (
        Window.partitionBy("serial")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    length = F.length("text")
    spans_df = formatted_df.withColumn(
        "start", F.sum(F.col("gap") + length).over(running_window) - length
    )
    replacement = F.struct("start", length.alias("length"), "kind", "text")
    return spans_df.groupBy("serial").agg(
        F.sort_array(F.collect_list(replacement)).alias("replacements")
    )


def _format_surrogate() -> Column:
    """Apply the punctuation and case of the mention's `body` to its `surrogate`."""

    def append_char(acc: Column, char: Column) -> Column:
        next_char = F.substr("surrogate", acc["used"] + 1, F.lit(1))
        is_separator = char.rlike(_NON_ALPHANUMERIC)
        output_char = (
            F.when(is_separator, char)
            .when(char.rlike(r"\p{Lu}"), F.upper(next_char))
            .otherwise(next_char)
        )
        return F.struct(
            F.concat(acc["text"], output_char).alias("text"),
            (acc["used"] + (~is_separator).cast("int")).alias("used"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return F.aggregate(
        F.split("body", ""),
        initial,
        append_char,
        lambda acc: F.concat(acc["text"], F.substr("surrogate", acc["used"] + 1)),
    )


def _given_name_cycle(key: str) -> dict[str, str]:
    """Map each given name to the next in a keyed cycle per script and gender, so none is reused or maps to itself."""
    successors = {}
    for names in GIVEN_NAMES.values():
        ordered = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        successors.update(zip(ordered, [*ordered[1:], ordered[0]], strict=True))
    return successors


def _hmac(key: str, message: Column) -> Column:
    """Compute the hex-encoded HMAC-SHA256 (RFC 2104) of `message`, keyed by the SHA-256 hash of `key`."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )
