"""Mix data sources to target weights using entropy balancing.

Among all sampling rates that give each source its target token count, those closest in relative entropy to sampling
every document once are `exp(multiplier * size)`, with one multiplier per source (Hainmueller, "Entropy balancing for
causal effects", 2012). Rates are clipped at the maximum number of copies. Newton's method finds the multipliers on
the convex dual, with one aggregation over the corpus per step, and the rates are then rounded to copy counts.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.operators.joins import lookup_join
from tallyline.sources.readers import from_rows
from tallyline.workspace import materialize, log_metrics

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Rates are rounded in groups of about this many documents, so a large source spans many tasks.
DOCS_PER_GROUP = 5000
_TOLERANCE = 1e-7
_MAX_STEPS = 200


def word_count(text_col: str) -> Column:
    """Count words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def repeating_weights(pattern: Sequence[float]) -> Weights:
    """Return a weight function that cycles `pattern` over the sources, sorted by code point with null last."""
    return lambda sources: dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(pattern))
    )


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_copies: int,
) -> dict[Source, float]:
    """Allocate `total` by weight, capped at `max_copies` times each source's size. Redistribute excess by weight."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            max_copies * sizes[source],
        )
        targets[source], remaining_budget, remaining_weight = (
            float(target),
            remaining_budget - target,
            remaining_weight - positive_weights[source],
        )
    return targets


def compute_mixture(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    length_tilt: float = 1.0,
    seed: int = 0,
    max_sources: int = 100_000,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """Add `source_size`, the source's `target`, and each document's sampling `rate` and number of `copies`.

    The token budget is `share` of the total size, allocated by `weights` (a mapping, or a function of the list of
    sources). Sources without a weight are not sampled. `copies` is the rate rounded up or down and never exceeds
    `max_copies`. It depends on `seed`, but not on row order or partitioning.

    With `length_tilt` 1, entropy is measured over documents: as few as possible are dropped or repeated, so long ones
    absorb most of the change. With 0, it is measured over tokens, and all documents in a source get the same rate.

    Null sources and ids are treated as ordinary values. A size that is null or below 1 counts as 0 and gets no copies.
    Duplicate rows are all counted and get the same number of copies. Existing columns are preserved, except that the
    four output columns are overwritten. Per-source statistics are collected to the driver, so more than `max_sources`
    sources raise a ValueError.
    """
    size = F.greatest(F.col(size_col).cast("long"), F.lit(0))
    # A struct join key makes the join null-safe for ids and sources.
    unit_key = F.struct(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        size.alias("size"),
    )
    rows = docs.select(F.struct("*").alias("row"), unit_key.alias("unit"))
    units = materialize(
        rows.groupBy("unit").agg(F.sum("unit.size").alias("tokens"))
    ).select("*", "unit.*")
    units = units.withColumn("tilt", F.pow("size", F.lit(length_tilt)))

    source_stats = _source_statistics(units, max_sources)
    sizes = {stats.source: stats.tokens for stats in source_stats}
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = capped_targets(sizes, weights, share * sum(sizes.values()), max_copies)
    multipliers = _solve_dual(units, source_stats, targets, max_copies)

    source_params = [
        (
            s.source,
            s.tokens,
            targets[s.source],
            multipliers.get(s.source),
            -(-s.docs // DOCS_PER_GROUP),
        )
        for s in source_stats
    ]
    rates = _with_source_values(
        units,
        source_params,
        "source_size bigint, target double, multiplier double, groups bigint",
    )
    rates = rates.withColumns(
        {
            "rate": F.when(
                (F.col("size") > 0) & (F.col("target") > 0), _rate(max_copies)
            ).otherwise(0.0),
            "group": F.pmod(F.xxhash64(F.lit("group"), F.lit(seed), "unit"), "groups"),
            "lot": F.xxhash64(F.lit("lot"), F.lit(seed), "unit") / 2.0**64 + 0.5,
        }
    )
    output_cols = ["unit", "source_size", "target", "rate"]
    schema = StructType(rates.select(*output_cols).schema.fields).add("copies", "long")
    rounded = rates.groupBy("source", "group").applyInArrow(
        lambda group: _with_copies(group, output_cols), schema
    )
    row = F.col("row")
    for name in schema.names[1:]:
        row = row.withField(name, F.col(name))
    return lookup_join(rows, rounded, ["unit"]).select(row.alias("row")).select("row.*")


def resample(
    docs: DataFrame,
    weights: Weights,
    id_col: str = "doc_id",
    source_col: str = "source",
    **options,
) -> DataFrame:
    """Repeat each document as many times as `compute_mixture` specifies, using the word count of `text` as its size."""
    sized = docs.select(
        F.struct("*").alias("doc"),
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        word_count("text").alias("size"),
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        compute_mixture(sized, weights, **options)
        .select("doc", repeats)
        .select("doc.*")
    )


def _source_statistics(units: DataFrame, max_sources: int) -> list[Row]:
    tilt = F.when(F.col("size") > 0, F.col("tilt"))
    stats_df = units.groupBy("source").agg(
        F.count("*").alias("docs"),
        F.sum("tokens").alias("tokens"),
        F.min(tilt).alias("least_tilt"),
        F.max(tilt).alias("most_tilt"),
        F.try_divide(F.sum(tilt * F.col("tokens")), F.sum("tokens")).alias("mean_tilt"),
    )
    source_stats = stats_df.limit(max_sources + 1).collect()
    if len(source_stats) > max_sources:
        raise ValueError(f"There are more than max_sources = {max_sources} sources.")
    return source_stats


def _with_source_values(df: DataFrame, values: list[tuple], schema: str) -> DataFrame:
    lookup_df = from_rows(df.sparkSession, values, f"of_source string, {schema}")
    return df.join(
        F.broadcast(lookup_df), F.col("source").eqNullSafe(F.col("of_source"))
    ).drop("of_source")


def _rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("multiplier") * F.col("tilt")), F.lit(float(max_copies)))


@dataclass
class _BracketedSearch:
    """Newton search for one dual variable. Steps are bracketed because clipping makes the dual only piecewise smooth."""

    multiplier: float
    low: float
    high: float

    def step(self, gradient: float, curvature: float) -> None:
        self.low, self.high = (
            (self.low, self.multiplier)
            if gradient > 0
            else (self.multiplier, self.high)
        )
        newton_estimate = (
            self.multiplier - gradient / curvature if curvature else math.inf
        )
        self.multiplier = (
            newton_estimate
            if self.low < newton_estimate < self.high
            else (self.low + self.high) / 2
        )


def _solve_dual(
    units: DataFrame,
    source_stats: list[Row],
    targets: Mapping[Source, float],
    max_copies: int,
) -> dict[Source, float]:
    """Find the multiplier for each source with a target. Each document has one source, so the Hessian is diagonal."""
    multipliers, searches = {}, {}
    for stats in (stats for stats in source_stats if targets[stats.source]):
        if targets[stats.source] >= max_copies * stats.tokens:
            multipliers[stats.source] = math.inf
        else:
            log_ratio = math.log(targets[stats.source] / stats.tokens)
            bracket = sorted(
                [log_ratio / stats.most_tilt, log_ratio / stats.least_tilt]
            )
            searches[stats.source] = _BracketedSearch(
                log_ratio / stats.mean_tilt, *bracket
            )

    # Documents with the same source and size have the same rate, so each step only needs to read this histogram.
    histogram = materialize(
        units.filter("size > 0")
        .groupBy("source", "tilt")
        .agg(F.sum("tokens").alias("tokens"))
    )
    sampled_tokens = F.col("tokens") * _rate(max_copies)
    slope = F.when(
        _rate(max_copies) < max_copies, sampled_tokens * F.col("tilt")
    ).otherwise(0.0)
    for steps in range(_MAX_STEPS):
        if not searches:
            log_metrics("mix", sources=len(source_stats), newton_steps=steps)
            return multipliers
        estimates = [(source, search.multiplier) for source, search in searches.items()]
        by_source = _with_source_values(
            histogram, estimates, "multiplier double"
        ).groupBy("source")
        for source, expected, curvature in by_source.agg(
            F.sum(sampled_tokens), F.sum(slope)
        ).collect():
            if abs(expected - targets[source]) <= _TOLERANCE * targets[source]:
                # Drop the last digits: they depend on summation order across tasks and must not affect copy counts.
                multipliers[source] = float(f"{searches.pop(source).multiplier:.8e}")
            else:
                searches[source].step(expected - targets[source], curvature)
    raise ArithmeticError(
        f"The rates of {len(searches)} sources did not converge in {_MAX_STEPS} steps."
    )


def _with_copies(group: pa.Table, output_cols: list[str]) -> pa.Table:
    """Stochastically round rates to `copies`, largest document first, so smaller ones offset the accumulated error."""
    group = group.sort_by([("tokens", "descending"), ("lot", "ascending")])
    fractions, copies = np.modf(group["rate"].to_numpy())
    fractional_rows = np.flatnonzero(fractions)
    tokens, random_draws = (
        group[name].to_numpy()[fractional_rows] for name in ("tokens", "lot")
    )
    fractions = fractions[fractional_rows]
    needed = float(tokens @ fractions)
    available = int(tokens.sum())
    error = 0.0
    for row, size, fraction, draw in zip(
        fractional_rows,
        tokens.tolist(),
        fractions.tolist(),
        random_draws.tolist(),
        strict=True,
    ):
        available -= size
        excess = size - needed
        shortfall = needed - available
        round_up = (
            excess < shortfall
            if max(excess, shortfall) > 0
            else draw < fraction - error / size
        )
        copies[row] += round_up
        needed = needed - round_up * size
        error = error + (round_up - fraction) * size
    return group.select(output_cols).append_column(
        "copies", pa.array(copies.astype(np.int64))
    )
