"""Products that customers buy together, and those they buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dialect import match_key, yyyymmdd_to_date
from starmart.operators.joins import left_join_split_hot
from starmart.operators.keys import assign_surrogate_keys
from starmart.session import ROWS_PER_TASK, materialize, task_count

# Products of one order that one task combines with as many others.
BLOCK = 512

# Tasks that share the customers of one product, or of one pair of products.
SHARES = 16


def _pairs(baskets: DataFrame, block: int) -> DataFrame:
    """Every two products of an order once, as (a, b) with a < b.

    The products of an order are dealt to blocks, and each two blocks meet on their own,
    so the pairs of a very large order are made by many tasks.
    """
    blocks = baskets.groupBy("order_number").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = baskets.join(blocks.filter("blocks > 1"), "order_number", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("product_number"), "blocks")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = dealt.select("order_number", F.col("product_number").alias("a"), own.alias("i"), every.alias("j"))
    right = dealt.select("order_number", F.col("product_number").alias("b"), every.alias("i"), own.alias("j"))
    return left.join(right, ["order_number", "i", "j"]).filter("a < b").select("a", "b")


def products_bought_together(sales: DataFrame, partners: int = 5, block: int = BLOCK) -> DataFrame:
    """The products most often in the same order, for each product number.

    An order counts once for two products, however many lines they have in it.  ``lift`` compares
    the orders with both to what independent purchases would give.
    """
    baskets = sales.select(F.col("sls_ord_num").alias("order_number"), match_key("sls_prd_key").alias("product_number"))
    baskets = baskets.filter(F.col("product_number").isNotNull()).distinct()
    orders = baskets.agg(F.countDistinct("order_number").alias("orders"))
    counts = baskets.groupBy("product_number").agg(F.count(F.lit(1)).alias("product_orders"))
    together = _pairs(baskets, block).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    both = together.select(
        F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"),
        "orders_together",
    ).select(F.col("pair.a").alias("product_number"), F.col("pair.b").alias("partner_number"), "orders_together")
    order = Window.partitionBy("product_number").orderBy(F.desc("orders_together"), "partner_number")
    best = both.withColumn("partner_rank", F.row_number().over(order)).filter(F.col("partner_rank") <= partners)
    partner_counts = counts.select(F.col("product_number").alias("partner_number"), F.col("product_orders").alias("_partner"))
    expected = F.col("product_orders").cast("double") * F.col("_partner")
    return (
        best.join(counts, "product_number")
        .join(partner_counts, "partner_number")
        .crossJoin(F.broadcast(orders))
        .select(
            "product_number",
            "partner_rank",
            "partner_number",
            "orders_together",
            "product_orders",
            (F.col("orders_together").cast("double") * F.col("orders") / expected).alias("lift"),
        )
    )


def _blocks(products: str, block: int) -> F.Column:
    return F.ceil(F.col(products) / block).cast("bigint")


def _every(blocks: F.Column) -> F.Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))


def _count_customers(rows: DataFrame, by: list[str], name: str, tasks: int) -> DataFrame:
    """The distinct customers of each value of ``by``, whose first column decides where the counts end."""
    share = F.pmod(F.xxhash64("customer_id"), F.lit(SHARES)).alias("_share")
    dealt = rows.select(*by, "customer_id", share).repartition(tasks, *by, "_share").distinct()
    shares = dealt.groupBy(*by, "_share").agg(F.count(F.lit(1)).alias(name))
    return shares.repartition(tasks, by[0]).groupBy(*by).agg(F.sum(name).alias(name))


def next_purchases(
    sales: DataFrame,
    customers: DataFrame,
    within_days: int = 90,
    partners: int = 5,
    block: int = BLOCK,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """The products that most customers buy in their next order, for each product number.

    An order is all lines of one order number and known customer, dated by its earliest valid order
    date; undated orders are left out.  A customer's orders follow each other by date and then order
    number, and a next order counts up to ``within_days`` later.  A customer counts once per pair of products.

    All orders are numbered in one global order instead of by a window per customer, so a customer
    with a large share of the orders is spread over many tasks; two orders then follow each other if
    their numbers do.  The products of very large orders meet in blocks.

    Rows are dealt to as many tasks as they need at about ``rows_per_task`` each, so the memory of
    a task does not grow with the tables.
    """
    spark = sales.sparkSession
    tasks = task_count(spark, sales.count(), rows_per_task)
    lines = sales.select(
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_ord_num").alias("order_number"),
        match_key("sls_prd_key").alias("product_number"),
        yyyymmdd_to_date("sls_order_dt").alias("order_date"),
    ).filter(F.col("product_number").isNotNull() & F.col("customer_id").isNotNull())
    order = ["customer_id", "order_number"]
    product = [*order, "product_number"]
    items = materialize(lines.repartition(tasks, *product).groupBy(*product).agg(F.min("order_date").alias("order_date")), "order-items")
    dated = (
        items.repartition(tasks, *order)
        .groupBy(*order)
        .agg(F.min("order_date").alias("order_date"), F.count(F.lit(1)).alias("products"))
        .filter(F.col("order_date").isNotNull())
    )
    orders = materialize(dated, "orders").repartition(tasks, "customer_id")
    ids = customers.filter(F.col("cst_id").isNotNull()).select(F.col("cst_id").alias("customer_id"))
    known = ids.repartition(tasks, "customer_id").distinct().withColumn("known", F.lit(True))
    bought = left_join_split_hot(orders, known, "customer_id").filter("known").drop("known")
    numbered = assign_surrogate_keys(bought, ["customer_id", "order_date", "order_number"], "place", tasks=tasks).df

    def neighbour(name: str, step: int) -> DataFrame:
        columns = [F.col(c).alias(f"{name}_{c}") for c in ("customer_id", "order_date", "products")]
        return numbered.select((F.col("place") - step).alias("place"), *columns).repartition(tasks, "place")

    def products_of(name: str) -> F.Column:
        near = F.abs(F.datediff(f"{name}_order_date", "order_date")) <= within_days
        return F.when((F.col(f"{name}_customer_id") == F.col("customer_id")) & near, F.col(f"{name}_products"))

    places = (
        numbered.repartition(tasks, "place")
        .join(neighbour("next", 1), "place", "left")
        .join(neighbour("previous", -1), "place", "left")
        .select(*order, "place", "products", products_of("next").alias("next"), products_of("previous").alias("previous"))
    )
    placed = materialize(
        items.select(*product).repartition(tasks, *order).join(places.repartition(tasks, *order), order).drop("order_number"),
        "placed-items",
    )
    own = F.pmod(F.xxhash64("product_number"), _blocks("products", block))
    first = placed.filter("next IS NOT NULL").select(
        "place", "customer_id", "product_number", own.alias("i"), _every(_blocks("next", block)).alias("j")
    )
    second = placed.filter("previous IS NOT NULL").select(
        (F.col("place") - 1).alias("place"),
        F.col("product_number").alias("next_number"),
        _every(_blocks("previous", block)).alias("i"),
        own.alias("j"),
    )
    meeting = ["place", "i", "j"]
    went = first.repartition(tasks, *meeting).join(second.repartition(tasks, *meeting), meeting)
    pairs = placed.agg(F.sum("next").alias("pairs")).first()["pairs"] or 0
    counts = _count_customers(went, ["product_number", "next_number"], "customers", task_count(spark, pairs, rows_per_task))
    ranked = Window.partitionBy("product_number").orderBy(F.desc("customers"), "next_number")
    best = counts.withColumn("next_rank", F.row_number().over(ranked)).filter(F.col("next_rank") <= partners)
    buyers = _count_customers(placed, ["product_number"], "buyers", tasks)
    return best.join(buyers, "product_number").select("product_number", "next_rank", "next_number", "customers", "buyers")
