"""Toxicity scoring with a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Each hashed n-gram's value is its sublinear term frequency (TF), 1 + log(count). Values are scaled by the log ratio of
the n-gram's frequency in toxic and non-toxic documents, then used as features in a logistic regression (Wang and
Manning, "Baselines and bigrams", 2012). There is no length normalisation, so long texts do not dilute toxic content.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyline.llm import batches
from tallyline.llm.sampling import bottom_k_sample
from tallyline.workspace import materialize, run_with_metrics

NGRAM_CHARS = range(3, 7)
HASH_BITS = 22

_SLICE_BYTES = 256 << 10
_CHARS_AT_ONCE = 1 << 19
# Select n-grams whose G-test statistic reaches this threshold (p < 0.0002) or ranks in the top `_MIN_FEATURES`.
_MIN_EVIDENCE = 15
_MIN_FEATURES = 64
_MAX_ITERATIONS = 60
# Values are quantised to multiples of this step so that sums do not depend on task order.
_VALUE_STEP = 1 / 64
# The type code of a sparse vector in `VectorUDT`.
_SPARSE = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose log-odds are `bias` plus the dot product of `weights` and the TFs of the hashed `ngrams`."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 5000,
    max_features: int = 1 << 15,
    regularisation: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on the full text of at most `docs_per_class` documents from each class.

    Documents are sampled by hash and reweighted to the true class proportions, so scores estimate probabilities. Any
    non-zero label is toxic. Null labels and labels with no matching document are ignored. Duplicate ids count once,
    using the lexicographically greatest text, and are toxic if any of their labels is. Null text is treated as empty.
    If a class is missing or there is no text to train on, the model always predicts the smoothed fraction of toxic
    labels, which is 1/2 when there are no labels.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), batches.text_or_empty(text_col).alias("text")
    )
    targets = labels.select(
        F.col(id_col).alias("id"),
        F.col(label_col).cast("boolean").cast("int").alias("label"),
    )
    targets = (
        targets.dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    targets, metrics = run_with_metrics(
        targets, materialize, total=F.count("*"), toxic=F.count_if(F.col("label") == 1)
    )
    class_counts = np.array([metrics["total"] - metrics["toxic"], metrics["toxic"]])
    baseline = ToxicityModel(
        np.empty(0, np.int64),
        np.empty(0),
        math.log((class_counts[1] + 1) / (class_counts[0] + 1)),
    )
    if not class_counts.all():
        return baseline

    hashed = targets.withColumn("lot", F.xxhash64(F.lit(0).cast("long"), "id"))
    sampled_labels = F.broadcast(
        materialize(
            bottom_k_sample(hashed, "label", docs_per_class).select("id", "label")
        )
    )
    sample = (
        texts.join(sampled_labels, "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
    sample_sizes = np.minimum(class_counts, docs_per_class)
    # Every training iteration scans every partition, so scale the partition count to the sample size.
    sample = materialize(sample.repartition(math.ceil(sample_sizes.sum() / 1000)))
    ngrams, ratios = _log_count_ratios(sample, max_features)
    if not len(ngrams):
        return baseline

    vectorise = partial(
        _feature_vectors,
        ngrams=ngrams,
        ratios=ratios,
        class_weights=class_counts / sample_sizes,
    )
    train_df = sample.mapInArrow(
        vectorise,
        StructType.fromDDL("label int, weight double").add("features", VectorUDT()),
    )
    # Standardisation would cancel out the log-count ratio scaling.
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=regularisation / sample_sizes.sum(),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(materialize(train_df))
    weights = lr_model.coefficients.toArray() * ratios
    return ToxicityModel(
        ngrams[weights != 0], weights[weights != 0], lr_model.intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `score` column in [0, 1], based only on the full text. Null or empty text is scored on the bias alone.

    Preserves all rows and columns, except that an existing `score` is overwritten. No shuffle is required.
    """
    batches.use_small_batches(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_index = _build_feature_index(model_bc.value.ngrams)
        for texts in text_batches:
            log_odds = np.full(len(texts), model_bc.value.bias)
            for rows in batches.slice_by_bytes(texts, _SLICE_BYTES):
                text_idx, feature_ids, tf = ngram_values(texts[rows], feature_index)
                log_odds[rows] += np.bincount(
                    text_idx,
                    tf * model_bc.value.weights[feature_ids],
                    rows.stop - rows.start,
                )
            yield pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return docs.withColumn("score", score(batches.text_or_empty(text_col)))


def ngram_values(
    texts: pa.Array, feature_index: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and sublinear TF of each distinct n-gram per text, sorted by text and n-gram.

    If `feature_index` is given, only indexed n-grams are returned, identified by feature id instead of hash.
    """
    normalised = batches.unflatten_bytes(
        *batches.normalise_words(texts, keep_digits=True)
    ).cast(pa.large_string())
    chars = np.frombuffer(
        "".join(normalised.to_pylist()).encode("utf-32-le"), np.uint32
    )
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(normalised).to_numpy()
    )
    keys = counts = np.empty(0, np.int64)
    for start in range(0, len(chars), _CHARS_AT_ONCE):
        window = slice(start, start + _CHARS_AT_ONCE + NGRAM_CHARS[-1])
        new_keys, new_counts = np.unique(
            _ngram_occurrences(chars[window], text_idx[window], feature_index),
            return_counts=True,
        )
        if start:
            new_keys, inverse = np.unique(
                np.concatenate([keys, new_keys]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        keys, counts = new_keys, new_counts
    return *np.divmod(keys, 1 << HASH_BITS), 1 + np.log(counts)


def _ngram_occurrences(
    chars: np.ndarray, text: np.ndarray, feature_index: np.ndarray | None
) -> np.ndarray:
    """Return the n-grams starting in the first `_CHARS_AT_ONCE` characters, with the text index in the high bits."""
    occurrences = []
    hashes = np.zeros(len(chars) + 1, np.uint64)
    for length in range(1, NGRAM_CHARS.stop):
        hashes = (hashes[:-1] + chars[length - 1 :]) * np.uint64(0xBF58476D1CE4E5B9)
        if length in NGRAM_CHARS:
            ngrams = (hashes[:_CHARS_AT_ONCE] >> (64 - HASH_BITS)).view(np.int64)
            ngrams = ngrams if feature_index is None else feature_index.take(ngrams)
            starts = np.flatnonzero(ngrams >= 0)
            starts = starts[text[starts] == text[starts + length - 1]]
            occurrences.append(
                text[starts].astype(np.int64) << HASH_BITS | ngrams[starts]
            )
    return np.concatenate(occurrences)


def _build_feature_index(ngrams: np.ndarray) -> np.ndarray:
    feature_index = np.full(1 << HASH_BITS, -1, np.min_scalar_type(-len(ngrams) - 1))
    feature_index[ngrams] = np.arange(len(ngrams))
    return feature_index


def _sum_values(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((1 << HASH_BITS, 2), np.int32)
    for batch in parts:
        for rows in batches.slice_by_bytes(batch["text"], _SLICE_BYTES):
            text_idx, ngrams, tf = ngram_values(batch["text"][rows])
            labels = batch["label"][rows].to_numpy()[text_idx]
            np.add.at(
                sums.ravel(),
                2 * ngrams + labels,
                np.rint(tf / _VALUE_STEP).astype(np.int32),
            )
    seen = np.flatnonzero(sums[:, 0] | sums[:, 1])
    yield pa.record_batch(
        {
            "ngram": seen,
            "other": sums[seen, 0] * _VALUE_STEP,
            "toxic": sums[seen, 1] * _VALUE_STEP,
        }
    )


def _log_count_ratios(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative n-grams and their toxic to non-toxic log-count ratios."""
    sums = {name: F.sum(name) for name in ("other", "toxic")}
    counts = sample.mapInArrow(
        _sum_values, "ngram bigint, other double, toxic double"
    ).groupBy("ngram")
    counts, totals = run_with_metrics(
        counts.agg(*(total.alias(name) for name, total in sums.items())),
        materialize,
        **sums,
    )
    if not all(totals.values()):
        return np.empty(0, np.int64), np.empty(0)

    def log_likelihood(count: Column, total: float) -> Column:
        return F.when(count > 0, count * F.log(count / total)).otherwise(0)

    per_class_loglik = sum(
        log_likelihood(F.col(name), total) for name, total in totals.items()
    )
    pooled_loglik = log_likelihood(
        F.col("other") + F.col("toxic"), sum(totals.values())
    )
    ranked = counts.withColumn(
        "evidence", 2 * (per_class_loglik - pooled_loglik)
    ).orderBy(F.desc("evidence"), "ngram")
    top = ranked.limit(max_features).toArrow()
    top = top.slice(
        0,
        max(
            _MIN_FEATURES, np.count_nonzero(top["evidence"].to_numpy() >= _MIN_EVIDENCE)
        ),
    )
    # Smooth with one pseudocount, split in proportion to class size so that rare n-grams favour neither class.
    frequencies = {
        name: top[name].to_numpy() / total + 1 / sum(totals.values())
        for name, total in totals.items()
    }
    return top["ngram"].to_numpy(), np.log(frequencies["toxic"] / frequencies["other"])


def _feature_vectors(
    parts: Iterator[pa.RecordBatch],
    ngrams: np.ndarray,
    ratios: np.ndarray,
    class_weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    feature_index = _build_feature_index(ngrams)
    vector_type = to_arrow_type(VectorUDT.sqlType())
    for batch in parts:
        for rows in batches.slice_by_bytes(batch["text"], _SLICE_BYTES):
            labels = batch["label"][rows].to_numpy()
            text_idx, feature_ids, tf = ngram_values(batch["text"][rows], feature_index)
            splits = np.searchsorted(text_idx, np.arange(1, len(labels)))
            entries = zip(
                np.split(feature_ids.astype(np.int32), splits),
                np.split(tf * ratios[feature_ids], splits),
                strict=True,
            )
            features = pa.array(
                [(_SPARSE, len(ngrams), *entry) for entry in entries], vector_type
            )
            yield pa.record_batch(
                {"label": labels, "weight": class_weights[labels], "features": features}
            )
