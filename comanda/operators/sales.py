"""Sales figures: summaries, time buckets, channels and discount reasons.

All of them are one scan of ``sale_orders`` with partial (map-side)
aggregation; the only window runs over the already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.columns import (SAO_PAULO, WEEKDAY_NAMES, hour_start, mean, money_sum,
                                       ntz_literal, pct, ratio, shifted, to_day, weekday0)
from comanda.plans.building import orders_for
from comanda.plans.scope import Scope
from comanda.sources.tables import tables


def _headline(orders: DataFrame) -> DataFrame:
    revenue = money_sum("total_amount")
    return orders.agg(
        revenue.alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        ratio(revenue, F.count(F.lit(1))).alias("avg_ticket"),
        pct(F.sum("total_discount"), F.sum("total_amount")).alias("discount_pct"),
    )


def sales_summary(spark: SparkSession, source, scope: Scope | None = None,
                  completed: bool = False) -> DataFrame:
    """Revenue, orders, average ticket and discount share; zeros when empty.

    Every status counts unless ``completed`` (the legacy form).
    """
    return _headline(orders_for(tables(spark, source), scope, completed))


def sales_summary_legacy(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Headline figures over completed orders only."""
    return sales_summary(spark, source, scope, completed=True)


def _by(orders: DataFrame, key, name: str, ticket: bool = True) -> DataFrame:
    revenue = money_sum("total_amount")
    aggs = [revenue.alias("revenue"), F.count(F.lit(1)).alias("orders")]
    if ticket:
        aggs.append(ratio(revenue, F.count(F.lit(1))).alias("avg_ticket"))
    return orders.groupBy(key.alias(name)).agg(*aggs)


def sales_by_day(spark: SparkSession, source, scope: Scope | None = None,
                 tz: str | None = SAO_PAULO, completed: bool = False) -> DataFrame:
    """Revenue, orders and average ticket per zone-shifted day."""
    orders = orders_for(tables(spark, source), scope, completed)
    return _by(orders, F.to_date(shifted("created_at", tz)), "bucket_day")


def sales_by_day_legacy(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Legacy daily sales: completed orders on zone-shifted days."""
    return sales_by_day(spark, source, scope, completed=True)


def sales_by_hour(spark: SparkSession, source, scope: Scope | None = None,
                  tz: str | None = SAO_PAULO) -> DataFrame:
    """Revenue and orders per hour of day (0-23) of the shifted time."""
    orders = orders_for(tables(spark, source), scope)
    return _by(orders, F.hour(shifted("created_at", tz)), "hour", ticket=False)


def sales_by_weekday(spark: SparkSession, source, scope: Scope | None = None,
                     tz: str | None = SAO_PAULO, completed: bool = True) -> DataFrame:
    """Completed sales per weekday (0 Sunday .. 6 Saturday), Monday listed first."""
    orders = orders_for(tables(spark, source), scope, completed)
    day = F.to_date(shifted("created_at", tz))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    out = _by(orders, weekday0(day), "weekday")
    return (out.select("weekday", F.element_at(names, F.col("weekday") + 1).alias("weekday_name"),
                       "revenue", "orders", "avg_ticket")
            .orderBy((F.col("weekday") + 6) % 7))


def sales_by_channel(spark: SparkSession, source, scope: Scope | None = None,
                     completed: bool = False) -> DataFrame:
    """Revenue, orders, average ticket and share of all revenue per channel.

    The share divides by a window total over the per-channel aggregate, so
    the orders are scanned once and the window sees one row per channel.
    """
    t = tables(spark, source)
    per_channel = _by(orders_for(t, scope, completed), F.col("channel_id"), "channel_id")
    channels = t.table("channels").select(F.col("id").alias("channel_id"),
                                        F.col("name").alias("channel_name"))
    total = F.sum("revenue").over(Window.partitionBy())
    return (per_channel.join(channels, "channel_id", "left")
            .select("channel_id", "channel_name", "revenue", "orders", "avg_ticket",
                    pct(F.col("revenue"), total).alias("pct"))
            .orderBy(F.desc("revenue"), "channel_id"))


def sales_by_channel_legacy(spark: SparkSession, source,
                            scope: Scope | None = None) -> DataFrame:
    """Legacy channel sales: completed orders only."""
    return sales_by_channel(spark, source, scope, completed=True)


def discount_reasons(spark: SparkSession, source, scope: Scope | None = None,
                     limit: int = 10) -> DataFrame:
    """Most frequent discount reasons, grouped exactly as stored, all statuses."""
    orders = orders_for(tables(spark, source), scope)
    reasons = orders.where(F.col("discount_reason").isNotNull() & (F.col("discount_reason") != ""))
    out = reasons.groupBy("discount_reason").agg(
        F.count(F.lit(1)).alias("occurrences"),
        money_sum("total_discount").alias("total_discount_value"),
        mean("total_discount").alias("avg_discount"),
    )
    return out.orderBy(F.desc("occurrences"), "discount_reason").limit(limit)


def discount_reasons_legacy(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """All reasons of completed orders with a positive discount, no limit."""
    orders = orders_for(tables(spark, source), scope, completed=True)
    reasons = orders.where(F.col("discount_reason").isNotNull() & (F.col("total_discount") > 0))
    return reasons.groupBy("discount_reason").agg(
        F.count(F.lit(1)).alias("occurrences"),
        money_sum("total_discount").alias("total_discount_value"),
        mean("total_discount").alias("avg_discount"),
    )


def sales_hourly(spark: SparkSession, source, scope: Scope | None = None,
                 completed: bool = False) -> DataFrame:
    """Hourly sales per store and channel (unshifted hours), no row limit."""
    orders = orders_for(tables(spark, source), scope, completed)
    revenue = money_sum("total_amount")
    return orders.groupBy(hour_start("created_at").alias("bucket_hour"), "store_id",
                          "channel_id").agg(
        F.count(F.lit(1)).alias("orders"),
        revenue.alias("revenue"),
        money_sum("total_amount_items").alias("amount_items"),
        money_sum("total_discount").alias("discounts"),
        money_sum("service_tax_fee").alias("service_tax_fee"),
        ratio(revenue, F.count(F.lit(1))).alias("avg_ticket"),
    )


def sales_hourly_legacy(spark: SparkSession, source, scope: Scope | None = None,
                        sales_hour: DataFrame | None = None) -> DataFrame:
    """Legacy hourly sales: completed orders, read from the hourly rollup when given.

    Rollup buckets holding only other statuses (zero orders) are dropped so
    both paths give the same rows.
    """
    scope = scope or Scope()
    if sales_hour is None or not scope.rollup_can_answer("hour"):
        return sales_hourly(spark, source, scope, completed=True)
    rollup = sales_hour.where(F.col("orders") > 0)
    if scope.start is not None:
        rollup = rollup.where(F.col("bucket_hour") >= ntz_literal(scope.start))
    if scope.end is not None:
        rollup = rollup.where(F.col("bucket_hour") < ntz_literal(scope.end))
    return rollup.select("bucket_hour", "store_id", "channel_id", "orders", "revenue",
                         "amount_items", "discounts", "service_tax_fee",
                         ratio(F.col("revenue"), F.col("orders")).alias("avg_ticket"))


def daily_from_orders(orders: DataFrame) -> DataFrame:
    revenue = money_sum("total_amount")
    return orders.groupBy(to_day("created_at").alias("bucket_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        revenue.alias("revenue"),
        money_sum("total_amount_items").alias("items_value"),
        money_sum("total_discount").alias("discounts"),
        ratio(revenue, F.count(F.lit(1))).alias("avg_ticket"),
    )


def daily_from_sales_hour(rollup: DataFrame) -> DataFrame:
    """Daily completed sales re-aggregated from the hourly rollup.

    Buckets that hold only other statuses (zero orders) are dropped, so
    both paths give the same rows.
    """
    revenue = money_sum("revenue")
    return (rollup.where(F.col("orders") > 0)
            .groupBy(F.to_date("bucket_hour").alias("bucket_day"))
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 revenue.alias("revenue"),
                 money_sum("amount_items").alias("items_value"),
                 money_sum("discounts").alias("discounts"),
                 ratio(revenue, F.sum("orders")).alias("avg_ticket")))


def sales_daily(spark: SparkSession, source, scope: Scope | None = None,
                sales_hour: DataFrame | None = None) -> DataFrame:
    """Completed sales per unshifted day.

    When an hourly rollup is given and the scope does not filter stores or
    channels (and has whole-hour bounds), it is re-aggregated instead of
    scanning raw orders.
    """
    scope = scope or Scope()
    if sales_hour is not None and scope.rollup_can_answer("hour"):
        rollup = sales_hour
        if scope.start is not None:
            rollup = rollup.where(F.col("bucket_hour") >= ntz_literal(scope.start))
        if scope.end is not None:
            rollup = rollup.where(F.col("bucket_hour") < ntz_literal(scope.end))
        return daily_from_sales_hour(rollup)
    return daily_from_orders(orders_for(tables(spark, source), scope, completed=True))


def data_range(spark: SparkSession, source) -> DataFrame:
    """First and last order time over all orders, with their calendar dates."""
    orders = tables(spark, source).sale_orders
    return orders.agg(F.min("created_at").alias("min_created_at"),
                      F.max("created_at").alias("max_created_at")).select(
        "min_created_at", "max_created_at",
        F.to_date("min_created_at").alias("min_date"),
        F.to_date("max_created_at").alias("max_date"))

