"""Principal component analysis (PCA) of the four measurements."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import varies
from tallyline.plans.measurements.flowers import MEASURES, filter_complete_rows
from tallyline.sources.readers import from_rows
from tallyline.sources.tables import POSITION_COLUMNS

_LOADINGS = ", ".join(f"{name}_loading double" for name in MEASURES)
COMPONENT_SCHEMA = f"component bigint, row_count bigint, variance double, explained_share double, {_LOADINGS}"


def principal_components(flowers: DataFrame, scores_path: str) -> DataFrame:
    """Compute the measurements' correlation matrix in one aggregation and return its eigenvalues and eigenvectors.

    Writes the scores of every complete row to `scores_path`. Each eigenvector is oriented so its largest-magnitude
    loading is positive. If any measurement is constant, the result is empty and nothing is written.
    """
    complete_df = filter_complete_rows(flowers)
    num_features = len(MEASURES)
    row_count, has_variance, means, covariances = complete_df.agg(
        F.count("*"),
        F.array(*map(varies, MEASURES)),
        F.array(*map(F.avg, MEASURES)),
        F.array(*(F.covar_samp(*sorted(pair)) for pair in product(MEASURES, repeat=2))),
    ).first()
    if not all(has_variance):
        return from_rows(flowers.sparkSession, [], COMPONENT_SCHEMA)

    covariance = np.reshape(covariances, (num_features, num_features))
    stddevs = np.sqrt(covariance.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    standardised = [
        (F.col(name) - means[i]) / float(stddevs[i]) for i, name in enumerate(MEASURES)
    ]
    components, scores = [], []
    for rank in range(1, num_features + 1):
        variance = max(float(eigenvalues[-rank]), 0.0)
        eigenvector = eigenvectors[:, -rank]
        loadings = (
            eigenvector * np.sign(eigenvector[np.abs(eigenvector).round(12).argmax()])
        ).tolist()
        components.append(
            (rank, row_count, variance, variance / num_features, *loadings)
        )
        scores.append(
            sum(
                z * loading for z, loading in zip(standardised, loadings, strict=True)
            ).alias(f"score_{rank}")
        )
    complete_df.select(*POSITION_COLUMNS, "class", *scores).write.parquet(scores_path)
    return from_rows(flowers.sparkSession, components, COMPONENT_SCHEMA)
