"""Reports that join sales with offers.

Both sides are pre-aggregated per product, so duplicate offers cannot cause join fan-out and best-selling
products do not skew the joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import line_revenue
from tallyline.operators.bags import union_all
from tallyline.operators.bloom import build_bloom_filter, apply_bloom_filter
from tallyline.operators.joins import lookup_join
from tallyline.plans.sales.layouts import filter_valid_sale_times
from tallyline.plans.sales.weekly_jobs import LARGE_SALE_MIN, tier_conditions

NO_OFFER = "(none)"


def _large_sale_count() -> Column:
    return F.count_if(F.col("quantity") >= LARGE_SALE_MIN).alias("top_sale_count")


def coverage(sales: DataFrame, offers: DataFrame) -> DataFrame:
    """Count sales and offers per product to find top sellers without offers and offers without sales."""
    tagged_inputs = [
        sales.selectExpr("product_id", "quantity", "1 AS sale"),
        offers.selectExpr("product_id", "1 AS offer"),
    ]
    status = (
        F.when(F.col("offer_count") == 0, "sold_only")
        .when(F.col("sale_count") == 0, "offered_only")
        .otherwise("sold_and_offered")
    )
    return (
        union_all(tagged_inputs, fill_missing=True)
        .dropna(subset=["product_id"])
        .groupBy("product_id")
        .agg(
            F.count("sale").alias("sale_count"),
            _large_sale_count(),
            F.count("offer").alias("offer_count"),
        )
        .withColumn("status", status)
    )


def find_near_miss_offers(
    sales: DataFrame, offers: DataFrame, min_quantity: int = LARGE_SALE_MIN
) -> DataFrame:
    """Find products with large sales that match an offer only after trimming spaces and leading zeros from both ids.

    Ids are compared as exact strings everywhere else, so the offers report omits these products. `offered_id` is the
    lexicographically smallest matching id in `offers`.
    """
    normalized_id = F.ltrim(F.trim("product_id"), F.lit("0")).alias("plain_id")
    offered_ids = offers.select("product_id").distinct()
    id_lookup = (
        offers.groupBy(normalized_id)
        .agg(F.min("product_id").alias("offered_id"))
        .filter("plain_id != ''")
    )
    unmatched = (
        _top_sellers(sales, min_quantity)
        .join(offered_ids, "product_id", "left_anti")
        .select("*", normalized_id)
    )
    return lookup_join(unmatched, id_lookup, ["plain_id"]).select(
        "product_id", "offered_id", "top_sale_count"
    )


def type_performance(sales: DataFrame, offers: DataFrame) -> DataFrame:
    """Aggregate sales by offer type, including `NO_OFFER`. A sale counts once for each of its product's offer types."""
    product_totals = sales.groupBy("product_id").agg(
        F.count("*").alias("sale_count"),
        _large_sale_count(),
        F.sum(line_revenue()).alias("revenue"),
    )
    offer_types = offers.select("product_id", "offer_type").dropna().distinct()
    return (
        product_totals.join(offer_types, "product_id", "left")
        .groupBy(F.coalesce("offer_type", F.lit(NO_OFFER)).alias("offer_type"))
        .agg(
            F.count("product_id").alias("products"),
            F.sum("sale_count").alias("sale_count"),
            (F.sum("top_sale_count") / F.sum("sale_count")).alias("top_share"),
            F.sum("revenue").alias("revenue"),
        )
    )


def discounted_revenue(sales: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute daily revenue before and after applying each product's highest valid discount (1 to 100 percent)."""
    max_discounts = (
        offers.filter("discount BETWEEN 1 AND 100")
        .groupBy("product_id")
        .agg(F.max("discount").alias("percentage"))
    )
    daily_product_totals = (
        filter_valid_sale_times(sales.dropna(subset=["unit_price", "quantity"]))
        .groupBy("product_id", "sale_date")
        .agg(F.count("*").alias("sale_count"), F.sum(line_revenue()).alias("revenue"))
    )
    discount_pct = F.coalesce("percentage", F.lit(0))
    return (
        daily_product_totals.join(max_discounts, "product_id", "left")
        .groupBy("sale_date")
        .agg(
            F.sum(F.when(discount_pct > 0, F.col("sale_count")).otherwise(0)).alias(
                "discounted_sales"
            ),
            F.sum("revenue").alias("gross_revenue"),
            (F.sum(F.col("revenue") * (100 - discount_pct)) / 100).alias("net_revenue"),
        )
    )


def subtotals(sales: DataFrame, offers: DataFrame) -> DataFrame:
    """Build a sales cube over day, seller tier and offer status. Rolled-up dimensions have the value 'all'."""
    dimensions = ["sale_day", "tier", "on_offer"]
    sum_exprs = [F.sum(name).alias(name) for name in ("sale_count", "units", "revenue")]
    tier = F.coalesce(
        *(F.when(condition, label) for label, condition in tier_conditions().items()),
        F.lit("regular")
    )
    offered_ids = (
        offers.select("product_id").distinct().withColumn("on_offer", F.lit("yes"))
    )
    base_totals = (
        filter_valid_sale_times(sales.dropna(subset=["quantity"]))
        .withColumns(
            {
                "tier": tier,
                "sale_count": F.lit(1),
                "units": F.col("quantity"),
                "revenue": line_revenue(),
            }
        )
        .groupBy("product_id", "sale_date", "tier")
        .agg(*sum_exprs)
        .join(offered_ids, "product_id", "left")
        .withColumns(
            {
                "sale_day": F.col("sale_date").cast("string"),
                "on_offer": F.coalesce("on_offer", F.lit("no")),
            }
        )
        .groupBy(*dimensions)
        .agg(*sum_exprs)
    )
    # The cube expands each row into eight grouping sets, so run it on pre-aggregated totals instead of raw sales.
    return base_totals.cube(*dimensions).agg(*sum_exprs).fillna("all", dimensions)


def save_offer_bloom_filter(offers: DataFrame, path: str) -> None:
    """Write a Bloom filter of offered product ids, which can be shared without exposing the id list."""
    build_bloom_filter(offers, "product_id").write.parquet(path)


def bloom_filter_top_sellers(
    sales: DataFrame, bloom_filter_path: str, min_quantity: int = LARGE_SALE_MIN
) -> DataFrame:
    """Filter products with large sales by a saved Bloom filter (no false negatives, about 0.4% false positive rate)."""
    bloom_filter = sales.sparkSession.read.parquet(bloom_filter_path)
    return apply_bloom_filter(
        _top_sellers(sales, min_quantity), "product_id", bloom_filter
    )


def _top_sellers(sales: DataFrame, min_quantity: int) -> DataFrame:
    large_sales = sales.filter(F.col("quantity") >= min_quantity)
    return large_sales.groupBy("product_id").agg(F.count("*").alias("top_sale_count"))
