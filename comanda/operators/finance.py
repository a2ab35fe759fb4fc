"""Payment mix, gross versus net revenue and the finance section.

Payments meet completed orders in one shuffle join on ``sale_id``; they are
aggregated per (payment type id, channel id) right after it, so the type
and channel names join on a handful of rows, and shares divide by a window
total over that small aggregate (untyped payments included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.columns import MONEY, mean, money_sum, pct, round_half_up, to_day
from comanda.plans.building import orders_for
from comanda.plans.scope import Scope, child_rows
from comanda.sources.tables import Tables, tables


def completed_payments(t: Tables, scope: Scope | None = None) -> DataFrame:
    """Payments of completed orders, with the order's channel and store."""
    orders = orders_for(t, scope, completed=True).select(F.col("id").alias("sale_id"),
                                                         "channel_id", "store_id")
    payments = child_rows(t, "payments", scope)
    return payments.select("sale_id", "payment_type_id", "value").join(orders, "sale_id")


def _per_type_channel(t: Tables, scope: Scope | None) -> DataFrame:
    """Value and count per (type id, channel id), with the total of all payments."""
    agg = completed_payments(t, scope).groupBy("payment_type_id", "channel_id").agg(
        money_sum("value").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    return agg.withColumn("all_value", F.sum("revenue").over(Window.partitionBy()))


def _types(t: Tables) -> DataFrame:
    return t.table("payment_types").select(F.col("id").alias("payment_type_id"),
                                         F.col("description").alias("payment_type"))


def _channels(t: Tables) -> DataFrame:
    return t.table("channels").select(F.col("id").alias("channel_id"),
                                    F.col("name").alias("channel_name"))


def payments_mix(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Completed payment value per (type, channel) with its share of all payment value."""
    t = tables(spark, source)
    agg = _per_type_channel(t, scope).join(_types(t), "payment_type_id")
    agg = agg.join(_channels(t), "channel_id", "left")
    out = agg.groupBy("payment_type", "channel_name").agg(
        money_sum("revenue").alias("revenue"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.first("all_value").alias("all_value"))
    return (out.select("payment_type", "channel_name", "revenue", "transactions",
                       pct(F.col("revenue"), F.col("all_value")).alias("pct"))
            .orderBy(F.desc("revenue"), "payment_type", "channel_name"))


def payments_by_type(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Completed payment value per type over all channels, share of all payment value."""
    t = tables(spark, source)
    agg = _per_type_channel(t, scope).join(_types(t), "payment_type_id")
    out = agg.groupBy("payment_type").agg(
        money_sum("revenue").alias("revenue"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.first("all_value").alias("all_value"))
    return (out.select("payment_type", "revenue", "transactions",
                       pct(F.col("revenue"), F.col("all_value")).alias("pct"))
            .orderBy(F.desc("revenue"), "payment_type"))


def payment_share_by_channel(spark: SparkSession, source,
                             scope: Scope | None = None) -> DataFrame:
    """How each channel's typed payments split across types, by count (1 decimal)."""
    t = tables(spark, source)
    agg = _per_type_channel(t, scope).join(_types(t), "payment_type_id")
    agg = agg.join(_channels(t), "channel_id", "left")
    out = agg.groupBy("channel_name", "payment_type").agg(
        F.sum("transactions").cast("bigint").alias("payments"),
        money_sum("revenue").alias("total_value"))
    in_channel = F.sum("payments").over(Window.partitionBy("channel_name"))
    return out.select("channel_name", "payment_type", "payments", "total_value",
                      round_half_up(pct(F.col("payments"), in_channel), 1).alias("share_pct"))


def top_payments_per_channel(spark: SparkSession, source, scope: Scope | None = None,
                             k: int = 3) -> DataFrame:
    """The ``k`` most used payment types of each channel."""
    share = payment_share_by_channel(spark, source, scope)
    rank = F.row_number().over(Window.partitionBy("channel_name")
                               .orderBy(F.desc("payments"), "payment_type"))
    return (share.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .orderBy(F.asc_nulls_first("channel_name"), "rank"))


def _gross(orders: DataFrame) -> list:
    gross = money_sum("total_amount")
    discounts = money_sum("total_discount")
    return [gross.alias("gross_revenue"), discounts.alias("total_discounts"),
            (gross - discounts).cast(MONEY).alias("net_revenue"),
            money_sum("service_tax_fee").alias("service_fees"),
            money_sum("delivery_fee").alias("delivery_fees")]


def net_vs_gross(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Completed gross revenue, discounts, fees and net revenue; zeros when empty.

    Net subtracts discounts from ``total_amount``, which already excludes
    them; the figure is kept as the dashboards define it.
    """
    orders = orders_for(tables(spark, source), scope, completed=True)
    out = orders.agg(*_gross(orders))
    return out.select("gross_revenue", "total_discounts", "service_fees", "delivery_fees",
                      "net_revenue",
                      pct(F.col("total_discounts"), F.col("gross_revenue")).alias("discount_pct"))


def section_finance_summary(spark: SparkSession, source,
                            scope: Scope | None = None) -> DataFrame:
    """Completed gross and net revenue, discounts, fees, mean ticket and order count."""
    orders = orders_for(tables(spark, source), scope, completed=True)
    out = orders.agg(*_gross(orders),
                     F.coalesce(mean("total_amount"), F.lit(0.0)).alias("avg_ticket"),
                     F.count(F.lit(1)).alias("total_orders"))
    return out.select("gross_revenue", "net_revenue", "total_discounts", "service_fees",
                      "delivery_fees", "avg_ticket", "total_orders")


def section_finance_payment_types(spark: SparkSession, source,
                                  scope: Scope | None = None) -> DataFrame:
    """Per typed payment description: completed orders paid with it, total and mean value."""
    t = tables(spark, source)
    paid = completed_payments(t, scope).join(_types(t), "payment_type_id")
    return paid.groupBy("payment_type").agg(
        F.count_distinct("sale_id").alias("order_count"), money_sum("value").alias("revenue"),
        mean("value").alias("avg_value"))


def section_finance_daily(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Daily completed gross revenue, net revenue and orders."""
    orders = orders_for(tables(spark, source), scope, completed=True)
    gross = money_sum("total_amount")
    return orders.groupBy(to_day("created_at").alias("date")).agg(
        gross.alias("gross_revenue"),
        (gross - money_sum("total_discount")).cast(MONEY).alias("net_revenue"),
        F.count(F.lit(1)).alias("orders"))
