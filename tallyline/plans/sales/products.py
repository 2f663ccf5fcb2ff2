"""Product-level reports: rankings, trends, price history, keywords and entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.numbers import line_revenue
from tallyline.functions.text import words
from tallyline.functions.times import week_start
from tallyline.operators.graphs import link_by_shared_values, with_component_totals
from tallyline.operators.grouping import concat_values
from tallyline.operators.ranking import running_totals, with_rank, top_per_group
from tallyline.operators.sequences import validity_periods
from tallyline.plans.sales.layouts import filter_valid_sale_times
from tallyline.workspace import materialize

# A product gets the first class whose threshold exceeds the revenue share of all higher-ranked products, otherwise C.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def best_and_worst_sellers(sales: DataFrame, limit: int = 20) -> DataFrame:
    """Return the product names with the most (`side` 'top') and fewest ('bottom') units sold, ranked per side."""
    valid_sales = sales.dropna(subset=["product_name", "quantity"])
    totals = valid_sales.groupBy("product_name").agg(F.sum("quantity").alias("units"))
    totals_by_side = totals.withColumn("side", F.explode(F.lit(["top", "bottom"])))
    sort_keys = [
        F.when(F.col("side") == "top", F.col("units")).desc(),
        "units",
        "product_name",
    ]
    return top_per_group(totals_by_side, ["side"], sort_keys, limit).select(
        "side", "rank", "product_name", "units"
    )


def daily_quantities(sales: DataFrame) -> DataFrame:
    """Collect `quantities` per product and day into an ascending, comma-separated list, along with their count."""
    quantity_lists = concat_values(
        filter_valid_sale_times(sales), ["product_id", "sale_date"], "quantity", ","
    )
    return quantity_lists.withColumnRenamed("values", "quantities")


def price_history(sales: DataFrame) -> DataFrame:
    """Return the validity periods of each product's prices, using the highest price for sales in the same second."""
    valid_sales = filter_valid_sale_times(
        sales.dropna(subset=["product_id", "unit_price"])
    )
    prices = valid_sales.groupBy("product_id", "sale_time").agg(
        F.max("unit_price").alias("unit_price")
    )
    return validity_periods(prices, ["product_id"], "sale_time", "unit_price")


def weekly_trend(sales: DataFrame) -> DataFrame:
    """Return weekly revenue per product with the previous week's revenue, running total and rank within the week."""
    weekly_revenue = materialize(
        filter_valid_sale_times(
            sales.dropna(subset=["product_id", "unit_price", "quantity"])
        )
        .groupBy("product_id", week_start("sale_date").alias("week_start"))
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
    product_window = Window.partitionBy("product_id").orderBy("week_start")
    is_consecutive_week = F.lag("week_start").over(product_window) == F.date_sub(
        "week_start", 7
    )
    return with_rank(weekly_revenue, ["week_start"], "revenue", "week_rank").select(
        "product_id",
        "week_start",
        "revenue",
        F.when(is_consecutive_week, F.lag("revenue").over(product_window)).alias(
            "previous_revenue"
        ),
        F.sum("revenue").over(product_window).alias("running_revenue"),
        "week_rank",
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    product_totals = (
        sales.dropna(subset=["product_id"])
        .groupBy("product_id")
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
    ranked = running_totals(
        product_totals.filter("revenue > 0"),
        [],
        [F.desc("revenue"), "product_id"],
        rows=F.lit(1),
        revenue=F.col("revenue"),
    )
    preceding_revenue = F.col("running_revenue") - F.col("revenue")
    total_revenue = F.col("total_revenue")
    class_exprs = (
        F.when(preceding_revenue * 100 < total_revenue * threshold, label)
        for label, threshold in ABC_PERCENTAGES.items()
    )
    return ranked.select(
        "product_id",
        "revenue",
        F.col("running_rows").alias("rank"),
        (F.col("running_revenue").cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def keyword_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate sales, products and revenue per product name word. Pre-aggregates to avoid tokenizing every sale."""
    product_totals = sales.groupBy("product_name", "product_id").agg(
        F.count("*").alias("sale_count"), F.sum(line_revenue()).alias("revenue")
    )
    return (
        product_totals.withColumn(
            "word", F.explode(F.array_distinct(words("product_name")))
        )
        .groupBy("word")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.count_distinct("product_id").alias("products"),
            F.sum("revenue").alias("revenue"),
        )
    )


def identity_groups(sales: DataFrame) -> DataFrame:
    """Group ids into connected components by shared name, so a renamed or relisted product has one revenue total."""
    valid_sales = sales.dropna(subset=["product_id"])
    listings = materialize(
        valid_sales.groupBy("product_id", "product_name").agg(
            F.sum(line_revenue()).alias("revenue")
        )
    )
    return with_component_totals(
        listings.groupBy("product_id").agg(F.sum("revenue").alias("revenue")),
        "product_id",
        link_by_shared_values(
            listings.filter("product_name != ''"), "product_id", ["product_name"]
        ),
        group_id=F.min("product_id"),
        group_size=F.count("*"),
        group_revenue=F.sum("revenue"),
    ).drop("revenue")
