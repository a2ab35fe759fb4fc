"""Customers over time: how many come back, what they spend, and what each of them prefers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.columns import MONEY, date_literal, money_sum, month_start, pct, to_day
from comanda.plans.building import orders_for
from comanda.plans.scope import Scope
from comanda.sources.tables import tables


def customer_cohorts(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Returning customers and their orders, by the month of each customer's first completed order.

    Orders are summed per customer and month first, so what is grouped by customer is
    one row per month, however often they order. Orders without a customer don't count.
    """
    orders = orders_for(tables(spark, source), scope, completed=True).where("customer_id is not null")
    months = orders.groupBy("customer_id", month_start("created_at").alias("month")).agg(
        money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    cohorts = months.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), money_sum("revenue").alias("revenue"))
    # Everyone in a cohort ordered in its first month.
    customers = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("customers", customers).select(
        "cohort_month", "months_since", "customers", "active_customers", "orders", "revenue",
        pct(F.col("active_customers"), F.col("customers")).alias("retention_pct"))


def customer_profiles(spark: SparkSession, source, as_of: dt.date | None = None) -> DataFrame:
    """Spending, rhythm and favorites of every customer, from completed orders up to ``as_of``.

    Without a date, that of the latest order counts, never the clock. A customer's days, stores,
    channels and products become (kind, value) rows with their number of orders. These are counted
    together before they meet by customer, where ties go to the smallest id.
    """
    t = tables(spark, source)
    until = t.sale_orders.agg(F.max(to_day()).alias("as_of")) if as_of is None else spark.range(1).select(date_literal(as_of).alias("as_of"))
    orders = orders_for(t, None, completed=True).where("customer_id is not null").crossJoin(until).where(to_day() <= F.col("as_of"))

    def seen(kind: str, value, amount=F.lit(None)):
        return F.struct(F.lit(kind).alias("kind"), value.cast("long").alias("value"), amount.cast(MONEY).alias("amount"))

    visits = orders.select("customer_id", "as_of", F.inline(F.array(
        seen("day", F.unix_date(to_day()), F.col("total_amount")), seen("store", F.col("store_id")), seen("channel", F.col("channel_id")))))
    products = t.table("products").select(F.col("id").alias("product_id"))
    bought = t.order_lines.select("sale_id", "product_id").join(products, "product_id").join(
        orders.select(F.col("id").alias("sale_id"), "customer_id", "as_of"), "sale_id").distinct()
    counts = visits.union(bought.select("customer_id", "as_of", F.inline(F.array(seen("product", F.col("product_id")))))).where(
        "value is not null").groupBy("customer_id", "as_of", "kind", "value").agg(F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("amount"))

    def favorite(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.struct("orders", (-F.col("value")).alias("first"), "value")))["value"].alias(f"favorite_{kind}_id")

    on_day = F.col("kind") == "day"
    customers = counts.groupBy("customer_id", "as_of").agg(
        F.sort_array(F.collect_list(F.when(on_day, F.col("value").cast("int")))).alias("days"), F.sum(F.when(on_day, F.col("orders"))).alias("orders"),
        money_sum("amount").alias("revenue"), favorite("store"), favorite("channel"), favorite("product"))
    later = F.slice("days", F.lit(2), F.size("days"))
    gaps = F.sort_array(F.transform(later, lambda day, i: day - F.get("days", i)))
    middle = [F.get("gaps", F.floor((F.size("gaps") - odd) / 2).cast("int")) for odd in (1, 0)]
    first, last = F.date_from_unix_date(F.col("days")[0]), F.date_from_unix_date(F.element_at("days", -1))
    return customers.withColumn("gaps", gaps).select(
        "customer_id", first.alias("first_day"), last.alias("last_day"), "orders", "revenue", F.date_diff("as_of", last).alias("days_since_last"),
        F.when(F.size("gaps") > 0, (middle[0] + middle[1]) / 2).alias("usual_gap_days"),
        "favorite_store_id", "favorite_channel_id", "favorite_product_id")
