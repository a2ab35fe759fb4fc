"""Product rankings, customization, add-ons and baskets.

Lines are joined to their orders on ``sale_id`` (a shuffle of both fact
tables carrying only the needed columns) and to products through a
broadcast. Add-ons are pre-aggregated per line before they meet the lines,
so the join sees at most one row per (line, item) instead of every add-on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.columns import date_literal, money_sum, ratio, round_half_even
from comanda.plans.building import counted_lines, orders_for, top_level_addons
from comanda.plans.scope import Scope, child_rows
from comanda.sources.tables import Tables, tables


def product_totals(t: Tables, scope: Scope | None = None, completed: bool = False) -> DataFrame:
    """Per product: quantity, distinct orders and line revenue of counted lines."""
    lines = counted_lines(t, [], scope, completed)
    return lines.groupBy("product_id", "product_name").agg(
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("sale_id").alias("total_sales"),
        F.sum("total_price").alias("total_revenue"),
    )


def _sellers(spark, source, scope, ascending: bool, limit: int, completed: bool,
             by: str = "total_revenue") -> DataFrame:
    totals = product_totals(tables(spark, source), scope, completed)
    order = F.asc(by) if ascending else F.desc(by)
    return (totals.select(
        "product_id", "product_name", "total_quantity", "total_sales", "total_revenue",
        ratio(F.col("total_quantity"), F.col("total_sales")).alias("avg_quantity_per_sale"),
        ratio(F.col("total_revenue"), F.col("total_sales")).alias("avg_revenue_per_sale"))
        .orderBy(order, "product_id").limit(limit))


def top_sellers(spark: SparkSession, source, scope: Scope | None = None, limit: int = 10,
                completed: bool = False) -> DataFrame:
    """Products with the highest line revenue, with per-order averages."""
    return _sellers(spark, source, scope, False, limit, completed)


def low_sellers(spark: SparkSession, source, scope: Scope | None = None, limit: int = 10,
                completed: bool = False) -> DataFrame:
    """Sold products with the lowest line revenue (unsold ones are absent)."""
    return _sellers(spark, source, scope, True, limit, completed)


def top_sellers_legacy(spark: SparkSession, source, scope: Scope | None = None,
                       limit: int = 10) -> DataFrame:
    """Legacy best sellers: completed orders, most quantity first."""
    return _sellers(spark, source, scope, False, limit, True, "total_quantity")


def low_sellers_legacy(spark: SparkSession, source, scope: Scope | None = None,
                       limit: int = 10) -> DataFrame:
    """Legacy low sellers: completed orders, least quantity first."""
    return _sellers(spark, source, scope, True, limit, True, "total_quantity")


def products_by_quantity(spark: SparkSession, source, scope: Scope | None = None,
                         limit: int = 10, offset: int = 0) -> DataFrame:
    """One page of products ranked by quantity sold, with their overall position.

    The position window runs over the per-product aggregate, whose size is
    bounded by the product dimension.
    """
    lines = counted_lines(tables(spark, source), [], scope)
    totals = lines.groupBy("product_id", "product_name").agg(
        F.sum("quantity").alias("total_quantity"), F.sum("total_price").alias("total_revenue"))
    ranked = totals.withColumn("position", F.row_number().over(
        Window.orderBy(F.desc("total_quantity"), "product_id")).cast("int"))
    return (ranked.where((F.col("position") > offset) & (F.col("position") <= offset + limit))
            .orderBy("position"))


def product_ranking(spark: SparkSession, source, scope: Scope | None = None,
                    order_by: str = "revenue", direction: str = "desc",
                    limit: int = 50, basis: str = "order", completed: bool = True) -> DataFrame:
    """Products of completed orders by revenue, quantity or orders.

    With ``basis='order'`` revenue repeats the whole order total once per
    line of the product (as the ranking page computes it); ``basis='line'``
    sums the lines' own totals instead.
    """
    if order_by not in ("revenue", "qty", "orders") or direction not in ("asc", "desc"):
        raise ValueError("order_by must be revenue, qty or orders; direction asc or desc")
    if basis not in ("order", "line"):
        raise ValueError("basis must be order or line")
    lines = counted_lines(tables(spark, source), ["total_amount"], scope, completed=completed)
    revenue = (money_sum("total_amount") if basis == "order"
               else F.sum("total_price").cast("decimal(20,2)"))
    totals = lines.groupBy("product_id", "product_name").agg(
        revenue.alias("revenue"),
        F.sum("quantity").alias("qty"),
        F.count_distinct("sale_id").alias("orders"))
    key = F.asc(order_by) if direction == "asc" else F.desc(order_by)
    return totals.orderBy(key, "product_id").limit(limit)


def product_ranking_line_revenue(spark: SparkSession, source,
                                 scope: Scope | None = None) -> DataFrame:
    """The utilities ranking: all orders, line revenue, ten products."""
    return product_ranking(spark, source, scope, limit=10, basis="line", completed=False)


def addons_per_line(t: Tables, scope: Scope | None = None) -> DataFrame:
    """Top-level add-on rows counted per line (one row per line with add-ons)."""
    return top_level_addons(t, scope).groupBy("line_id").agg(F.count(F.lit(1)).alias("addons"))


def most_customized(spark: SparkSession, source, scope: Scope | None = None,
                    limit: int = 10) -> DataFrame:
    """Products receiving the most add-ons, per customized order."""
    t = tables(spark, source)
    lines = counted_lines(t, [], scope).withColumnRenamed("id", "line_id")
    with_addons = lines.join(addons_per_line(t, scope), "line_id")
    totals = with_addons.groupBy("product_id", "product_name").agg(
        F.sum("addons").alias("total_customizations"),
        F.count_distinct("sale_id").alias("orders"))
    return (totals.select("product_id", "product_name", "total_customizations", "orders",
                          ratio(F.col("total_customizations"), F.col("orders"))
                          .alias("avg_customizations_per_order"))
            .orderBy(F.desc("total_customizations"), "product_id").limit(limit))


def most_customized_legacy(spark: SparkSession, source, scope: Scope | None = None,
                           limit: int = 10) -> DataFrame:
    """Legacy ranking: completed orders, add-ons per line of the product."""
    t = tables(spark, source)
    lines = counted_lines(t, [], scope, completed=True).withColumnRenamed("id", "line_id")
    joined = lines.join(addons_per_line(t, scope), "line_id", "left")
    totals = joined.groupBy("product_id", "product_name").agg(
        F.coalesce(F.sum("addons"), F.lit(0)).cast("bigint").alias("total_customizations"),
        F.count(F.lit(1)).alias("total_lines"))
    return (totals.where(F.col("total_customizations") > 0)
            .select("product_id", "product_name", "total_customizations", "total_lines",
                    ratio(F.col("total_customizations"), F.col("total_lines"))
                    .alias("avg_customizations_per_line"))
            .orderBy(F.desc("total_customizations"), "product_id").limit(limit))


def _addons_on_existing_lines(t: Tables, scope: Scope | None, completed: bool) -> DataFrame:
    """Top-level add-ons pre-aggregated per (line, item), kept when the line's order exists.

    They are dealt by line once, which serves both the sums and the join.
    """
    per_line_item = top_level_addons(t, scope).repartition("line_id").groupBy("line_id", "item_id").agg(
        F.sum("quantity").alias("qty"), F.sum("amount").alias("amount"),
        F.sum("price").alias("price"), F.count(F.lit(1)).alias("rows"))
    orders = orders_for(t, scope, completed).select(F.col("id").alias("sale_id"))
    lines = child_rows(t, "order_lines", scope).select(
        F.col("id").alias("line_id"), "sale_id").join(orders, "sale_id")
    return per_line_item.join(lines, "line_id")


def top_addons(spark: SparkSession, source, scope: Scope | None = None, limit: int = 10,
               completed: bool = False) -> DataFrame:
    """Add-on items with the highest summed amount, quantity and lines using them."""
    t = tables(spark, source)
    addons = _addons_on_existing_lines(t, scope, completed)
    items = t.table("addon_items").select(F.col("id").alias("item_id"),
                                        F.col("name").alias("item_name"))
    totals = addons.join(items, "item_id").groupBy("item_id", "item_name").agg(
        F.sum("qty").alias("qty"), F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("uses"))
    return totals.orderBy(F.desc_nulls_last("revenue"), "item_id").limit(limit)


def top_addons_legacy(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Legacy add-on ranking: completed orders only."""
    return top_addons(spark, source, scope, completed=True)


def top_additions(spark: SparkSession, source, scope: Scope | None = None,
                  limit: int = 5) -> DataFrame:
    """Add-on names most often added on completed orders, with summed and mean price."""
    t = tables(spark, source)
    addons = _addons_on_existing_lines(t, scope, completed=True)
    items = t.table("addon_items").select(F.col("id").alias("item_id"),
                                        F.col("name").alias("item_name"))
    totals = addons.join(items, "item_id").groupBy("item_name").agg(
        F.sum("rows").alias("times_added"), F.sum("price").alias("total_price"))
    return (totals.select("item_name", F.col("times_added").cast("bigint").alias("times_added"),
                          "total_price",
                          ratio(F.col("total_price"), F.col("times_added"), None)
                          .alias("avg_price"))
            .orderBy(F.desc("times_added"), "item_name").limit(limit))


def product_pairs(spark: SparkSession, source, scope: Scope | None = None,
                  limit: int = 20, completed: bool = False) -> DataFrame:
    """Product pairs bought in the same order, counting line pairs.

    Lines are first counted per (order, product); the self-join on the order
    then emits one row per distinct product pair of an order, weighted by
    n1 x n2. Distinct products per order are bounded by the product
    dimension, which bounds the pairs any one order can emit.
    """
    t = tables(spark, source)
    lines = counted_lines(t, [], scope, completed=completed, product_name=False)
    basket = lines.groupBy("sale_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    left = basket.select("sale_id", F.col("product_id").alias("product1_id"),
                         F.col("n").alias("n1"))
    right = basket.select("sale_id", F.col("product_id").alias("product2_id"),
                          F.col("n").alias("n2"))
    pairs = (left.join(right, "sale_id").where(F.col("product1_id") < F.col("product2_id"))
             .groupBy("product1_id", "product2_id")
             .agg(F.sum(F.col("n1") * F.col("n2")).alias("times_together")))
    top = pairs.orderBy(F.desc("times_together"), "product1_id", "product2_id").limit(limit)
    products = t.table("products")
    p1 = products.select(F.col("id").alias("product1_id"), F.col("name").alias("product1_name"))
    p2 = products.select(F.col("id").alias("product2_id"), F.col("name").alias("product2_name"))
    return (top.join(p1, "product1_id").join(p2, "product2_id")
            .select("product1_id", "product1_name", "product2_id", "product2_name",
                    "times_together")
            .orderBy(F.desc("times_together"), "product1_id", "product2_id"))


def product_pairs_legacy(spark: SparkSession, source,
                         scope: Scope | None = None) -> DataFrame:
    """Legacy pairs: completed orders, ten pairs."""
    return product_pairs(spark, source, scope, limit=10, completed=True)


def least_ordered(spark: SparkSession, source, limit: int = 5) -> DataFrame:
    """Products with the fewest order lines over all lines, whatever their order."""
    t = tables(spark, source)
    per_product = t.order_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("total_quantity"))
    products = t.table("products").select(F.col("id").alias("product_id"),
                                        F.col("name").alias("product_name"))
    return (per_product.join(products, "product_id")
            .select("product_id", "product_name", "line_count", "total_quantity")
            .orderBy("line_count", "product_id").limit(limit))


def products_from_day_rollup(product_day: DataFrame) -> DataFrame:
    """Per-product totals re-aggregated from the daily product rollup.

    Distinct orders add across days because an order falls on one day.
    """
    return product_day.groupBy("product_id", "product_name").agg(
        F.sum(F.col("revenue").cast("double")).alias("revenue"), F.sum("qty").alias("qty"),
        F.sum("orders").cast("bigint").alias("orders"))


def insight_products(spark: SparkSession, source, scope: Scope | None = None, limit: int = 5,
                     product_day: DataFrame | None = None) -> DataFrame:
    """Products with the highest line revenue on completed orders.

    With a daily product rollup and a scope that filters no store or
    channel, the rollup is re-aggregated instead of joining raw lines.
    """
    scope = scope or Scope()
    if product_day is not None and scope.rollup_can_answer("day"):
        rollup = product_day
        if scope.start is not None:
            rollup = rollup.where(F.col("bucket_day") >= date_literal(scope.start))
        if scope.end is not None:
            rollup = rollup.where(F.col("bucket_day") < date_literal(scope.end))
        totals = products_from_day_rollup(rollup)
    else:
        lines = counted_lines(tables(spark, source), [], scope, completed=True)
        totals = lines.groupBy("product_id", "product_name").agg(
            F.sum("total_price").alias("revenue"), F.sum("quantity").alias("qty"),
            F.count_distinct("sale_id").alias("orders"))
    return (totals.select("product_id", "product_name", "revenue", "qty", "orders")
            .orderBy(F.desc("revenue"), "product_id").limit(limit))


def section_products_by_quantity(spark: SparkSession, source, scope: Scope | None = None,
                                 limit: int = 20) -> DataFrame:
    """Products with the most units sold (rounded half to even), all statuses."""
    lines = counted_lines(tables(spark, source), [], scope)
    totals = lines.groupBy("product_id", "product_name").agg(
        F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
    return (totals.orderBy(F.desc(round_half_even(F.col("units"))), F.desc("units"),
                           "product_id").limit(limit)
            .select("product_id", "product_name",
                    round_half_even(F.col("units")).alias("total_sold"), "revenue"))


def section_products_by_customization(spark: SparkSession, source,
                                      scope: Scope | None = None,
                                      limit: int = 10) -> DataFrame:
    """Products with the most distinct top-level add-on rows, all statuses."""
    t = tables(spark, source)
    lines = counted_lines(t, [], scope).select(F.col("id").alias("line_id"), "product_id",
                                               "product_name")
    addons = top_level_addons(t, scope).select(F.col("id").alias("addon_id"), "line_id")
    totals = addons.join(lines, "line_id").groupBy("product_id", "product_name").agg(
        F.count_distinct("addon_id").alias("customization_count"))
    return totals.orderBy(F.desc("customization_count"), "product_id").limit(limit)


def product_kpis(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Product page headline: low-seller revenue, top add-on revenue, low-seller count."""
    t = tables(spark, source)
    low = low_sellers(spark, t, scope).agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("low_sellers_revenue"),
        F.count(F.lit(1)).alias("low_sellers_count"))
    addons = top_addons(spark, t, scope).agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("top_addons_revenue"))
    # Both sides are single-row aggregates, joined on a constant key.
    return (low.withColumn("k", F.lit(1)).join(addons.withColumn("k", F.lit(1)), "k")
            .select("low_sellers_revenue", "top_addons_revenue", "low_sellers_count"))
