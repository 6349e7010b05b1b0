"""Change over time, cumulative, period-over-period, segmentation and share analyses.

All of them aggregate the fact to periods (or groups) first; windows only run
over those aggregates, whose size is bounded by the number of periods and
groups, never over raw lines.  Undated lines are left out of period analyses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.codes import NOT_AVAILABLE
from starmart.functions.dialect import int_div, months_between_boundaries

GRAINS = ("month", "year")


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull())


def _period(grain: str) -> Column:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return F.trunc("order_date", grain).alias("period")


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def _trend(change: Column) -> Column:
    return F.when(change > 0, "Increase").when(change < 0, "Decrease").when(change == 0, "No Change")


def sales_over_time(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Sales, quantity and distinct buying customers per calendar month or year."""
    return (
        _dated(fact)
        .groupBy(_period(grain))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.count_distinct("customer_key").alias("total_customers"),
        )
        .orderBy("period")
    )


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Sales per calendar month of dated lines."""
    return _dated(fact).groupBy(_period("month")).agg(F.sum("sales_amount").alias("total_sales"))


def running_sales(fact: DataFrame) -> DataFrame:
    """Monthly sales with the cumulative total up to each month, never reset.

    The window has no partition, but it runs over one row per month.
    """
    cumulative = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly_sales(fact)
        .withColumn("running_sales", F.sum("total_sales").over(cumulative))
        .orderBy("period")
    )


def moving_average_sales(fact: DataFrame, n: int = 3) -> DataFrame:
    """Monthly sales with their mean over the calendar months period-(n-1)..period that have sales."""
    window = Window.orderBy(_month_index(F.col("period"))).rangeBetween(-(n - 1), 0)
    return (
        monthly_sales(fact)
        .withColumn("moving_avg_sales", F.avg("total_sales").over(window))
        .orderBy("period")
    )


def compare_periods(per_period: DataFrame, by: str, grain: str) -> DataFrame:
    """Sales per (``by``, period) compared with the same group's previous calendar period.

    ``per_period`` holds one row per (``by``, period) with ``total_sales``.
    ``previous_sales`` is NULL when the group had no lines in the period just
    before (a gap is not bridged).  The window is partitioned by group over
    one row per period.
    """
    out = _with_previous(per_period, [by], F.lit(12 if grain == "year" else 1))
    return out.withColumn("period", F.year("period")) if grain == "year" else out


def _with_previous(per_period: DataFrame, by: Sequence[str], months: Column) -> DataFrame:
    """Adds the group's sales of the period that began ``months`` earlier, the change and its trend."""
    ordered = Window.partitionBy(*by).orderBy("period")
    adjacent = F.lag("period").over(ordered) == F.add_months("period", -months)
    return (
        per_period.select(*by, "period", "total_sales", F.when(adjacent, F.lag("total_sales").over(ordered)).alias("previous_sales"))
        .withColumn("sales_change", F.col("total_sales") - F.col("previous_sales"))
        .withColumn("trend", _trend(F.col("sales_change")))
    )


def customer_country_performance(fact: DataFrame) -> DataFrame:
    """Yearly and monthly sales of every customer and country against the year or month before.

    Lines are summed once per customer, country and month; all four comparisons
    start from those sums.  ``previous_sales`` is NULL after a gap.
    """
    monthly = _dated(fact).groupBy("customer_key", "country", _period("month")).agg(F.sum("sales_amount").alias("sales"))
    views = F.array(
        *(
            F.struct(
                F.lit(subject).alias("subject"),
                F.col(member).cast("string").alias("member"),
                F.lit(grain).alias("grain"),
                F.trunc("period", grain).alias("period"),
            )
            for subject, member in (("customer", "customer_key"), ("country", "country"))
            for grain in GRAINS
        )
    )
    by = ["subject", "member", "grain"]
    totals = monthly.select("sales", F.inline(views)).groupBy(*by, "period").agg(F.sum("sales").alias("total_sales"))
    return _with_previous(totals, by, F.when(F.col("grain") == "year", 12).otherwise(1))


def sales_by_product_attribute(fact: DataFrame, prod: DataFrame, by: str, grain: str) -> DataFrame:
    """Dated sales per (product attribute, period); the fact is reduced per product key first."""
    per_key = _dated(fact).groupBy("product_key", _period(grain)).agg(F.sum("sales_amount").alias("sales"))
    return (
        per_key.join(prod.select("product_key", by), "product_key", "left")
        .groupBy(by, "period")
        .agg(F.sum("sales").alias("total_sales"))
    )


def year_over_year(fact: DataFrame, prod: DataFrame, by: str = "product_name") -> DataFrame:
    """Yearly sales per product attribute against the previous year (period is the year number)."""
    return compare_periods(sales_by_product_attribute(fact, prod, by, "year"), by, "year")


def month_over_month(fact: DataFrame, prod: DataFrame, by: str = "category") -> DataFrame:
    """Monthly sales per product attribute against the previous calendar month."""
    return compare_periods(sales_by_product_attribute(fact, prod, by, "month"), by, "month")


def segment_counts(
    df: DataFrame, measure: str, bounds: Sequence[float], labels: Sequence[str], missing: str = NOT_AVAILABLE
) -> DataFrame:
    """Members and total of ``measure`` per range; ranges include their lower bound.

    ``labels`` has one more entry than ``bounds``: values below ``bounds[0]`` get
    ``labels[0]``, and so on.  NULL goes to ``missing``.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need exactly one more label than bounds")
    value = F.col(measure)
    segment = F.when(value.isNull(), F.lit(missing))
    for bound, label in zip(bounds, labels):
        segment = segment.when(value < bound, F.lit(label))
    segment = segment.otherwise(F.lit(labels[-1]))
    return (
        df.groupBy(segment.alias("segment"))
        .agg(F.count(F.lit(1)).alias("members"), F.sum(measure).alias("total"))
        .orderBy(F.col("members").desc())
    )


def product_cost_segments(prod: DataFrame) -> DataFrame:
    """Products per cost range with the range's total cost."""
    return segment_counts(prod, "cost", [100, 500, 1000], ["Below 100", "100-500", "500-1000", "Above 1000"])


def part_to_whole(totals: DataFrame, total_col: str = "total") -> DataFrame:
    """Adds the overall total and each row's percentage share of it.

    ``totals`` holds one row per group, so the overall sum is a window over a
    group-sized table (no cross join).  NULL shares for a NULL total or a zero
    or NULL overall.
    """
    overall = F.sum(total_col).over(Window.partitionBy())
    with_overall = totals.withColumn("overall", overall)
    total, whole = F.col(total_col), F.col("overall")
    share = F.when((whole != 0) & total.isNotNull(), F.lit(100.0) * total.cast("double") / whole.cast("double"))
    return with_overall.withColumn("share_pct", share)


def category_revenue_share(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """Each category's revenue and its percentage of all revenue, highest first."""
    per_key = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("revenue"))
    per_category = (
        per_key.join(prod.select("product_key", "category"), "product_key", "left")
        .groupBy("category")
        .agg(F.sum("revenue").alias("total"))
    )
    return part_to_whole(per_category).orderBy(F.col("total").desc_nulls_last())


def country_revenue_by_year(fact: DataFrame) -> DataFrame:
    """Sales, quantity and distinct orders per customer country and year."""
    return (
        _dated(fact)
        .groupBy("country", F.year("order_date").alias("period"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.count_distinct("order_number").alias("total_orders"),
        )
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Monthly cohorts of first purchases and how many members buy in each later month.

    Lines are reduced to distinct (customer, month) pairs first; the cohort is
    the earliest of a customer's months (a window over at most one row per
    month of that customer), and counts come from one more aggregation.
    """
    active = (
        _dated(fact)
        .filter(F.col("customer_key").isNotNull())
        .select("customer_key", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_key")))
    months_since = months_between_boundaries("cohort", "month").cast("int").alias("months_since")
    counts = with_cohort.groupBy("cohort", months_since).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).orderBy("cohort", "months_since")


def customer_segment_summary(report: DataFrame) -> DataFrame:
    """Customers, total sales and whole-number mean sales per segment and age band of the report."""
    return (
        report.groupBy("customer_segment", "age_group")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("total_sales").alias("total_sales"))
        .withColumn("avg_sales", int_div(F.col("total_sales"), F.col("customers")))
    )


def shipping_lead_times(fact: DataFrame) -> DataFrame:
    """Per order month: dated lines, mean days to ship and to the due date, and lines shipped late.

    Only lines with an order date count; the means skip lines without a
    shipping (or due) date, and a line is late when it ships after its due date.
    """
    days_to_ship = F.datediff("shipping_date", "order_date")
    days_to_due = F.datediff("due_date", "order_date")
    return (
        _dated(fact)
        .groupBy(_period("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(days_to_ship).alias("avg_days_to_ship"),
            F.avg(days_to_due).alias("avg_days_to_due"),
            F.count(F.when(F.col("shipping_date") > F.col("due_date"), True)).alias("late_lines"),
        )
        .orderBy("period")
    )
