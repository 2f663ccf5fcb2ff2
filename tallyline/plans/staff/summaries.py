"""Hiring and salary aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup_join
from tallyline.operators.ranking import running_totals
from tallyline.plans.staff.checks import parse_salary
from tallyline.workspace import materialize

# Valid values of `join_month_short`.
MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]


def hiring_counts(employees_df: DataFrame) -> DataFrame:
    """Count hires by year and gender, pivoted by month. Null and invalid months are counted in `joined_other`."""
    month = F.col("join_month_short")
    return employees_df.groupBy("join_year", "gender").agg(
        *(F.count_if(month == name).alias(f"joined_{name.lower()}") for name in MONTHS),
        (F.count("*") - F.count_if(month.isin(MONTHS))).alias("joined_other"),
        F.count("*").alias("total"),
    )


def salary_summary(employees_df: DataFrame) -> DataFrame:
    """Compute mean and exact median salary by region and gender, plus each mean's ratio to the regional mean.

    Rows are deduplicated first. The median is derived from cumulative counts per salary, which avoids collecting a
    group's salaries in a single task.
    """
    keys = ["region", "gender"]
    salaries_df = (
        employees_df.distinct()
        .select(*keys, parse_salary().alias("salary"))
        .dropna(subset=["salary"])
    )
    running_df = running_totals(
        salaries_df.groupBy(*keys, "salary").count(),
        keys,
        ["salary"],
        people=F.col("count"),
    )

    # A salary is a median value if at most half of the group earns less and at most half earns more.
    half_count = F.col("total_people") / 2
    running_count = F.col("running_people")
    is_median = (running_count - F.col("count") <= half_count) & (
        running_count >= half_count
    )
    summary_df = materialize(
        running_df.groupBy(*keys).agg(
            F.sum("count").alias("row_count"),
            F.sum(F.col("salary").cast("decimal(9,0)") * F.col("count"))
            .cast("double")
            .alias("payroll"),
            F.avg(F.when(is_median, F.col("salary"))).alias("median_salary"),
        )
        # Wrap the join key in a struct to make the join null-safe.
        .withColumn("region_key", F.struct("region"))
    )
    regions_df = summary_df.groupBy("region_key").agg(
        (F.sum("payroll") / F.sum("row_count")).alias("region_mean")
    )
    mean_salary = F.col("payroll") / F.col("row_count")
    return lookup_join(summary_df, regions_df, ["region_key"]).select(
        *keys,
        "row_count",
        mean_salary.alias("mean_salary"),
        "median_salary",
        F.try_divide(mean_salary, "region_mean").alias("ratio_to_region"),
    )
