"""Language identification by cross-parsing entropy.

A text is parsed into the longest phrases that occur in a language's training text. The phrase count times the bits
needed to encode a phrase reference estimates the text's cross-entropy under that language (Ziv and Merhav, "A measure
of relative entropy between individual sequences", 1993). The language with the lowest estimate is predicted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm import batches
from tallyline.llm.automata import SuffixAutomaton
from tallyline.llm.sampling import bottom_k_sample
from tallyline.workspace import materialize

UNDETERMINED = "und"
# Parsing is vectorised over blocks of this many bytes, so a long text takes no more steps than a short one.
BLOCK_BYTES = 256
PASSAGE_CHARS = 256

_HAS_LETTER = r"\p{L}"
_SLICE_BYTES = 2 << 20
_BLOCKS_PER_BATCH = 8192
# Each phrase also costs one literal byte. Otherwise, the short pointers into a tiny sample would beat any real match.
_LITERAL_BITS = 8


@dataclass(frozen=True)
class LanguageModel:
    """The trained model for one language."""

    name: str
    automaton: SuffixAutomaton
    bits_per_phrase: float


def train_language_models(
    docs: DataFrame,
    passages_per_language: int = 512,
    max_languages: int = 200,
    text_col: str = "text",
    lang_col: str = "lang",
) -> list[LanguageModel]:
    """Build one suffix automaton per language label, each in its own task.

    Each is trained on a bounded sample: `passages_per_language` distinct passages of `PASSAGE_CHARS` characters,
    hash-sampled from as many distinct texts, so duplicates and row order have no effect. Each automaton takes about
    5 MB. To bound the model size, more than `max_languages` labels raise a ValueError. Rows with a null label, null
    text or no letters are ignored; if no rows remain, the result is empty.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        batches.text_or_empty(text_col).alias("text"),
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_HAS_LETTER)
    )
    labelled = labelled.withColumn("lot", F.xxhash64("text"))
    sampled_hashes = materialize(
        bottom_k_sample(labelled.drop("text").distinct(), "lang", passages_per_language)
    )
    if (n_labels := sampled_hashes.filter("rank = 1").count()) > max_languages:
        raise ValueError(
            f"There are {n_labels} labels in {lang_col}, but max_languages is {max_languages}."
        )

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    passages = labelled.join(
        F.broadcast(sampled_hashes), ["lang", "lot"], "left_semi"
    ).withColumn("text", F.explode(chunks))
    passages = (
        passages.filter(F.col("text").rlike(_HAS_LETTER))
        .select("lang", "text")
        .distinct()
    )
    sample = bottom_k_sample(
        passages.withColumn("lot", F.xxhash64(F.lit(1), "text")),
        "lang",
        passages_per_language,
    )
    schema = "lang string, size bigint, codes binary, slots binary, slot_type string, root bigint"
    return [
        LanguageModel(
            row.lang,
            SuffixAutomaton(
                np.frombuffer(row.codes, np.uint8),
                np.frombuffer(row.slots, row.slot_type),
                row.root,
            ),
            math.log2(row.size) + _LITERAL_BITS,
        )
        for row in sorted(
            sample.groupBy("lang").applyInArrow(_build_automaton, schema).collect()
        )
    ]


def identify_languages(
    docs: DataFrame, languages: list[LanguageModel], text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and its `entropy` in bits per byte, using only each row's full text.

    The score is normalised across languages, so an `n`-way tie scores 1/n and resolves to the first language by name.
    If the text is null or has no letters, or `languages` is empty, the row gets `UNDETERMINED`, score 0 and a null
    entropy. All rows and columns are preserved, except that these three columns are overwritten. Requires no shuffle.
    """
    batches.use_small_batches(docs.sparkSession)
    broadcast_models = docs.sparkSession.sparkContext.broadcast(languages)

    @F.arrow_udf("winner int, score double, entropy double")
    def predict(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            yield pa.concat_arrays(
                [
                    _predict_languages(texts[rows], broadcast_models.value)
                    for rows in batches.slice_by_bytes(texts, _SLICE_BYTES)
                ]
            )
        batches.release_memory()

    if not languages:
        defaults = {
            "lang_pred": F.lit(UNDETERMINED),
            "score": F.lit(0.0),
            "entropy": F.lit(None).cast("double"),
        }
        return docs.withColumns(defaults)
    text = batches.text_or_empty(text_col)
    scored = docs.select(
        F.struct("*").alias("row"),
        text.rlike(_HAS_LETTER).alias("known"),
        predict(text).alias("found"),
    )
    has_letter = F.col("known")
    prediction = F.col("found")
    names = F.lit([language.name for language in languages])
    row = F.col("row").withField(
        "lang_pred",
        F.when(has_letter, F.get(names, prediction["winner"])).otherwise(UNDETERMINED),
    )
    row = row.withField("score", F.when(has_letter, prediction["score"]).otherwise(0.0))
    return scored.select(
        row.withField("entropy", F.when(has_letter, prediction["entropy"])).alias("row")
    ).select("row.*")


def filter_by_language_score(
    docs: DataFrame,
    languages: list[LanguageModel],
    min_score: float = 0.6,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Keep documents whose predicted language scores at least `min_score`, and write that language to `lang_col`."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    filtered = identify_languages(rows, languages).filter(F.col("score") >= min_score)
    return filtered.select(
        F.col("doc").withField(lang_col, F.col("lang_pred")).alias("doc")
    ).select("doc.*")


def _build_automaton(passages: pa.Table) -> pa.Table:
    text, _ = batches.normalise_words(passages.sort_by("rank")["text"].combine_chunks())
    automaton = SuffixAutomaton.of(text.tobytes())
    row = {
        "lang": passages["lang"][0].as_py(),
        "size": len(text),
        "codes": automaton.codes.tobytes(),
        "slots": automaton.slots.tobytes(),
        "slot_type": automaton.slots.dtype.str,
        "root": automaton.root,
    }
    return pa.Table.from_pylist([row])


def _predict_languages(
    texts: pa.Array, languages: list[LanguageModel]
) -> pa.StructArray:
    data, offsets = batches.normalise_words(texts)
    sizes = np.diff(offsets)
    bits = count_phrases(data, sizes, languages) * [
        language.bits_per_phrase for language in languages
    ]
    min_bits = bits.min(axis=1)
    # Normalise by the square root of the length, since random differences between languages grow at that rate.
    odds = np.exp2((min_bits[:, None] - bits) / np.sqrt(sizes)[:, None])
    columns = [
        bits.argmin(axis=1).astype(np.int32),
        1 / odds.sum(axis=1),
        min_bits / sizes,
    ]
    return pa.StructArray.from_arrays(columns, ["winner", "score", "entropy"])


def count_phrases(
    data: np.ndarray, sizes: np.ndarray, languages: list[LanguageModel]
) -> np.ndarray:
    """Count the phrases each language needs to parse each of the non-empty texts concatenated in `data`."""
    padding = -sizes % BLOCK_BYTES
    is_text = np.repeat(
        np.tile([True, False], len(sizes)), np.column_stack([sizes, padding]).ravel()
    )
    blocks = np.zeros((len(is_text) // BLOCK_BYTES, BLOCK_BYTES), np.uint8)
    blocks.ravel()[is_text] = data
    counts = []
    for batch in np.array_split(blocks, -(-len(blocks) // _BLOCKS_PER_BATCH)):
        columns = np.ascontiguousarray(batch.T)
        counts.append(
            np.column_stack(
                [language.automaton.count_phrases(columns) for language in languages]
            )
        )
    block_offsets = batches.lengths_to_offsets((sizes + padding) // BLOCK_BYTES)[:-1]
    # Zero bytes never occur in the training data, so each padding byte was counted as one phrase.
    return (
        np.add.reduceat(np.concatenate(counts), block_offsets, dtype=np.int64)
        - padding[:, None]
    )
