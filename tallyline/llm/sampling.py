"""Fixed-size stratified sampling of training data, with task sizes independent of the corpus size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup_join
from tallyline.operators.ranking import top_per_group
from tallyline.workspace import materialize

# Added to twice the sample size, this keeps the probability of too few candidates below 1e-13 for any sample size.
_OVERSAMPLING_MARGIN = 64


def bottom_k_sample(rows: DataFrame, label: str, size: int) -> DataFrame:
    """Return the `size` rows with the lowest `lot` for each non-null `label`.

    `lot` must be a 64-bit hash that is unique within a label. Hashes are uniform, so a cutoff can be estimated from
    each label's row count. Rows above it are filtered out before the ranking shuffle, so the task that ranks a label
    receives about twice `size` rows, regardless of the number of input rows or partitions.
    """
    rows = materialize(rows)
    fractions = rows.groupBy(label).agg(
        ((2 * size + _OVERSAMPLING_MARGIN) / F.count("*")).alias("_share")
    )
    candidates = lookup_join(rows, fractions, [label]).filter(
        F.col("lot") / 2.0**64 + 0.5 <= F.col("_share")
    )
    return top_per_group(candidates.select(*rows.columns), [label], ["lot"], size)
