"""Per-class statistics, computed from moments that are partially aggregated before the shuffle for any class size."""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import varies
from tallyline.functions.numbers import is_finite
from tallyline.operators.joins import lookup_join
from tallyline.plans.measurements.flowers import MEASURES, filter_complete_rows

MIN_CLASS_ROWS = 30

# A predictor is collinear with the earlier ones if they leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-13


def _covariance_name(a: str, b: str) -> str:
    return "covariance_" + "_".join(sorted([a, b]))


def _covariance(a: str, b: str) -> Column:
    return F.col(_covariance_name(a, b))


def _class_moments(flowers: DataFrame, min_rows: int) -> DataFrame:
    moments = (
        filter_complete_rows(flowers.dropna(subset=["class"]))
        .groupBy("class")
        .agg(
            F.count("*").alias("row_count"),
            *(F.avg(name).alias(f"mean_{name}") for name in MEASURES),
            *(varies(name).alias(f"varies_{name}") for name in MEASURES),
            *(
                F.covar_samp(a, b).alias(_covariance_name(a, b))
                for a, b in combinations_with_replacement(MEASURES, 2)
            ),
        )
    )
    return moments.filter(F.col("row_count") >= min_rows)


def correlations(flowers: DataFrame, min_rows: int = MIN_CLASS_ROWS) -> DataFrame:
    """Compute pairwise sample covariances and Pearson correlations for each class with at least `min_rows` rows."""

    def build_pair_stats(a: str, b: str) -> Column:
        correlation = F.try_divide(
            _covariance(a, b), F.sqrt(_covariance(a, a)) * F.sqrt(_covariance(b, b))
        )
        return F.struct(
            F.lit(a).alias("measure_a"),
            F.lit(b).alias("measure_b"),
            "row_count",
            _covariance(a, b).alias("covariance"),
            F.when(F.col(f"varies_{a}") & F.col(f"varies_{b}"), correlation).alias(
                "correlation"
            ),
        )

    pair_stats = F.array(
        *(build_pair_stats(a, b) for a, b in combinations(MEASURES, 2))
    )
    return _class_moments(flowers, min_rows).select("class", F.inline(pair_stats))


def fit_linear_regressions(
    flowers: DataFrame, target: str = "petal_width", min_rows: int = MIN_CLASS_ROWS
) -> DataFrame:
    """Fit a per-class OLS regression of `target` on the other measurements, skipping classes without a unique fit."""
    predictors = [name for name in MEASURES if name != target]
    variables = [*predictors, target]
    fits = _class_moments(flowers, min_rows).filter(
        " AND ".join(f"varies_{name}" for name in MEASURES)
    )

    # After Cholesky elimination, this is the covariance of `a` and `b` left unexplained by the predictors before `a`.
    def residual_cov(a: str, b: str) -> Column:
        return F.col(f"rest_{a}_{b}")

    fits = fits.withColumns(
        {
            f"rest_{a}_{b}": _covariance(a, b)
            for a, b in combinations_with_replacement(variables, 2)
        }
    )
    for step, pivot in enumerate(predictors, start=1):
        fits = fits.filter(
            residual_cov(pivot, pivot)
            > _COLLINEARITY_TOLERANCE * _covariance(pivot, pivot)
        ).withColumns(
            {
                f"rest_{a}_{b}": residual_cov(a, b)
                - F.try_divide(residual_cov(pivot, a), residual_cov(pivot, pivot))
                * residual_cov(pivot, b)
                for a, b in combinations_with_replacement(variables[step:], 2)
            }
        )
    for step, name in reversed(list(enumerate(predictors, start=1))):
        solved_terms = sum(
            residual_cov(name, predictor) * F.col(f"{predictor}_coef")
            for predictor in predictors[step:]
        )
        fits = fits.withColumn(
            f"{name}_coef",
            F.try_divide(
                residual_cov(name, target) - solved_terms, residual_cov(name, name)
            ),
        )
    fitted_mean = sum(
        F.col(f"{name}_coef") * F.col(f"mean_{name}") for name in predictors
    )
    explained_variance = sum(
        F.col(f"{name}_coef") * _covariance(name, target) for name in predictors
    )
    return fits.select(
        "class",
        "row_count",
        (F.col(f"mean_{target}") - fitted_mean).alias("intercept"),
        *(f"{name}_coef" for name in predictors),
        F.try_divide(explained_variance, _covariance(target, target)).alias(
            "r_squared"
        ),
    )


def find_outliers(flowers: DataFrame, max_z_score: float = 3.0) -> DataFrame:
    """Return individual values more than `max_z_score` standard deviations from their class mean."""
    values = (
        flowers.dropna(subset=["class"])
        .unpivot(["file_id", "line_no", "class"], MEASURES, "measure", "value")
        .filter(is_finite("value"))
    )
    class_stats = values.groupBy("class", "measure").agg(
        F.avg("value").alias("mean"),
        F.when(varies("value"), F.stddev_samp("value")).alias("deviation"),
    )
    return (
        lookup_join(
            values, class_stats.dropna(subset=["deviation"]), ["class", "measure"]
        )
        .withColumn(
            "z_score", F.try_divide(F.col("value") - F.col("mean"), "deviation")
        )
        .filter(F.abs("z_score") > max_z_score)
        .select("file_id", "line_no", "measure", "class", "value", "z_score")
    )
