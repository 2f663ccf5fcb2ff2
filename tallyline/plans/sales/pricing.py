"""Pricing models: price elasticity of demand and price prediction from product names."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import varies, with_columns_evaluated_once
from tallyline.functions.text import UNICODE_WORD
from tallyline.workspace import materialize, run_with_metrics, log_metrics

# Product names whose length is a multiple of this form the holdout set, which makes the split deterministic.
HOLD_OUT_LENGTH = 5
# Each solver iteration scans the full training set. Further iterations only refine weights of negligibly rare words.
ITERATIONS = 20
NUM_HASH_FEATURES = 1 << 16


def price_elasticity(sales: DataFrame, min_sales: int = 30) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price per product. The slope is the elasticity.

    The fit needs only running moments, so it is a single aggregation regardless of the number of sales per product.
    """
    valid_sales = sales.filter(
        "product_id IS NOT NULL AND unit_price > 0 AND quantity > 0"
    )
    return (
        with_columns_evaluated_once(
            valid_sales, log_quantity=F.log("quantity"), log_price=F.log("unit_price")
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.regr_slope("log_quantity", "log_price").alias("elasticity"),
            F.regr_intercept("log_quantity", "log_price").alias("intercept"),
            (varies("unit_price") & varies("quantity")).alias("both_vary"),
        )
        .filter(F.col("both_vary") & (F.col("sale_count") >= min_sales))
        .drop("both_vary")
    )


def mean_log_price_by_name(sales: DataFrame) -> DataFrame:
    """Return the mean `log_price` per product name, with a `held_out` flag marking the holdout set."""
    return (
        sales.filter("product_name IS NOT NULL AND unit_price > 0")
        .groupBy("product_name")
        .agg(F.avg(F.log("unit_price")).alias("log_price"))
        .select(
            "product_name",
            (F.length("product_name") % HOLD_OUT_LENGTH == 0).alias("held_out"),
            "log_price",
        )
    )


def train_price_model(
    training_data: DataFrame,
    num_samples: int,
    num_features: int = NUM_HASH_FEATURES,
    max_iter: int = ITERATIONS,
) -> PipelineModel:
    """Fit a ridge regression of `log_price` on the words in `product_name`, so each word acts as a price multiplier.

    Feature hashing fixes the model size in advance. The L2 penalty has the weight of one training sample: it halves
    the coefficient of a word seen only once, such as a model number, and has little effect on common words.
    """
    # Tokenize in SQL because RegexTokenizer would recompile its pattern for every row.
    tokenize_sql = f'regexp_extract_all(lower(product_name), r"{UNICODE_WORD}", 0)'
    stages = [
        SQLTransformer(statement=f"SELECT *, {tokenize_sql} AS words FROM __THIS__"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LinearRegression(
            labelCol="log_price",
            predictionCol="predicted_log_price",
            regParam=1 / num_samples,
            standardization=False,
            solver="l-bfgs",
            maxIter=max_iter,
        ),
    ]
    return Pipeline(stages=stages).fit(training_data)


def load_price_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved model. Its `transform` adds `predicted_log_price` to any DataFrame with a `product_name` column."""
    return PipelineModel.read().session(spark).load(path)


def suggest_prices(
    sales: DataFrame,
    model_path: str,
    num_features: int = NUM_HASH_FEATURES,
    max_iter: int = ITERATIONS,
) -> tuple[DataFrame, dict]:
    """Train and save the price model, and return `predicted_log_price` for every product name.

    Also returns the holdout RMSE of the model and of a baseline that always predicts the training mean.
    If the training set is empty, no model is saved and every prediction is 0.
    """
    train_label = F.when(~F.col("held_out"), F.col("log_price"))
    dataset, train_stats = run_with_metrics(
        mean_log_price_by_name(sales),
        materialize,
        names=F.count(train_label),
        mean=F.avg(train_label),
    )
    if not train_stats["names"]:
        return dataset.withColumn("predicted_log_price", F.lit(0.0)), log_metrics(
            "price_model", training_names=0
        )

    model = train_price_model(
        dataset.filter("NOT held_out"), train_stats["names"], num_features, max_iter
    )
    model.save(model_path)
    predictions = model.transform(dataset).select(
        *dataset.columns, "predicted_log_price"
    )
    prediction_cols = {
        "model_error": F.col("predicted_log_price"),
        "mean_guess_error": F.lit(train_stats["mean"]),
    }
    rmse_exprs = (
        F.sqrt(F.avg((prediction - F.col("log_price")) ** 2)).alias(name)
        for name, prediction in prediction_cols.items()
    )
    holdout_metrics = predictions.filter("held_out").agg(*rmse_exprs).first()
    return predictions, log_metrics(
        "price_model", training_names=train_stats["names"], **holdout_metrics.asDict()
    )
