"""Dashboard figures: headline totals, period comparison and chart series.

They are computed from the daily and hourly aggregates (one row per day or
per hour, store and channel), never from rows gathered on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.columns import (mean, minutes, money_sum, ntz_literal, percentile_minutes, ratio,
                                       round_half_up, to_day, weekday0)
from comanda.operators.sales import sales_daily, sales_hourly
from comanda.plans.building import deliveries_at_addresses, orders_for
from comanda.plans.scope import Scope, preset_periods
from comanda.sources.tables import tables

#: Day-area groups with the slowest deliveries that a period's delivery time is the mean of.
HOTSPOTS = 5


def totals_of_daily(daily: DataFrame) -> DataFrame:
    """Sums over daily rows; the ticket is the unweighted mean of daily tickets."""
    return daily.agg(
        money_sum("revenue").alias("revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        money_sum("items_value").alias("items_value"),
        money_sum("discounts").alias("discounts"),
        F.coalesce(F.avg("avg_ticket"), F.lit(0.0)).alias("avg_ticket"),
        F.count(F.lit(1)).alias("days"))


def dashboard_totals(spark: SparkSession, source, scope: Scope | None = None,
                     sales_hour: DataFrame | None = None) -> DataFrame:
    """Headline totals from daily completed sales; zeros when there are no days."""
    return totals_of_daily(sales_daily(spark, source, scope, sales_hour))


def default_period(spark: SparkSession, source, days: int = 30) -> tuple[dt.datetime, dt.datetime]:
    """The last ``days`` whole days of data: ending at the midnight after the latest order."""
    latest = tables(spark, source).sale_orders.agg(F.max("created_at").alias("m")).first()["m"]
    if latest is None:
        raise ValueError("no orders")
    end = dt.datetime.combine(latest.date() + dt.timedelta(days=1), dt.time())
    return end - dt.timedelta(days=days), end


def period_comparison(spark: SparkSession, source, start: dt.datetime | None = None,
                      end: dt.datetime | None = None, scope: Scope | None = None) -> DataFrame:
    """Totals and mean delivery time of ``[start, end)`` against the preceding equal period.

    ``change_pct`` is null when the previous value is 0 or null; for the
    delivery time the sign is inverted so that faster reads positive. With
    no bounds given, the last 30 days of data are compared. Both periods come
    from one pass over the orders and one over the deliveries.
    """
    t = tables(spark, source)
    if start is None or end is None:
        start, end = default_period(spark, t)
    if start >= end:
        raise ValueError("start must be before end")
    both = (scope or Scope()).with_period(start - (end - start), end)
    is_current = F.col("created_at") >= ntz_literal(start)
    day = to_day("created_at").alias("day")
    daily = orders_for(t, both, completed=True).groupBy(is_current.alias("is_current"), day).agg(
        money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    areas = deliveries_at_addresses(t, both, completed=True, cols=("created_at",)).groupBy(
        is_current.alias("is_current"), day, "city", "neighborhood").agg(
        F.count(F.lit(1)).alias("deliveries"), mean(minutes("delivery_seconds")).alias("avg_minutes"),
        percentile_minutes("delivery_seconds", 0.9).alias("p90_minutes"))
    slowest = Window.partitionBy("is_current").orderBy(
        F.desc("p90_minutes"), F.desc("deliveries"), "day", F.asc_nulls_first("city"), F.asc_nulls_first("neighborhood"))
    hotspots = areas.withColumn("place", F.row_number().over(slowest)).where(F.col("place") <= HOTSPOTS)

    def value(measure: Column, current: bool) -> Column:
        return F.when(F.col("is_current") == current, measure)

    def pair(name: str, current: Column, previous: Column) -> Column:
        return F.struct(F.lit(name).alias("measure"), current.cast("double").alias("current"),
                        previous.cast("double").alias("previous")).alias(name)

    ticket = ratio(F.col("revenue"), F.col("orders"))
    totals = daily.agg(*[
        pair(name, *[F.coalesce(total(value(column, now)), F.lit(0)) for now in (True, False)])
        for name, total, column in (("revenue", F.sum, F.col("revenue")), ("orders", F.sum, F.col("orders")),
                                    ("avg_ticket", F.avg, ticket))])
    times = hotspots.agg(pair("avg_delivery", F.coalesce(F.avg(value(F.col("avg_minutes"), True)), F.lit(0.0)),
                              F.avg(value(F.col("avg_minutes"), False))))
    # Both sides are one row.
    measures = totals.crossJoin(times).select(F.inline(F.array("revenue", "orders", "avg_ticket", "avg_delivery")))
    better_by = F.when(F.col("measure") == "avg_delivery", F.col("previous") - F.col("current")).otherwise(
        F.col("current") - F.col("previous"))
    change = F.try_divide(F.lit(100.0) * better_by, F.col("previous"))
    return measures.withColumn("change_pct", change)


def period_comparison_bounds(spark: SparkSession, source, start: dt.datetime = dt.datetime(2026, 4, 2),
                             end: dt.datetime = dt.datetime(2026, 7, 1), scope: Scope | None = None) -> DataFrame:
    """``period_comparison`` of an explicit period, by default the 90 days to the end of June 2026."""
    return period_comparison(spark, source, start, end, scope)


def dashboard_presets(spark: SparkSession, source, as_of: dt.date | None = None,
                      scope: Scope | None = None) -> DataFrame:
    """The totals of every period preset and of the equally long period before it.

    ``as_of`` is the last day of the current periods, by default that of the latest
    order. The presets overlap, so the orders are summed once per day, and each
    period adds up its days. Periods without completed orders have zeros; without
    any order and date, the eight rows have no days.
    """
    t = tables(spark, source)
    if as_of is None:
        as_of = t.sale_orders.agg(to_day(F.max("created_at"))).first()[0]
    periods = preset_periods(as_of)
    span = scope or Scope()
    if as_of is not None:
        span = span.with_period(min(p[2] for p in periods), as_of + dt.timedelta(days=1))
    daily = orders_for(t, span, completed=True).groupBy(to_day("created_at").alias("day")).agg(
        money_sum("total_amount").alias("day_revenue"), F.count(F.lit(1)).alias("day_orders"))
    known = spark.createDataFrame(periods, "preset string, period string, first_day date, last_day date")
    return known.join(daily, F.col("day").between(F.col("first_day"), F.col("last_day")), "left").groupBy(*known.columns).agg(
        money_sum("day_revenue").alias("revenue"), F.coalesce(F.sum("day_orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.avg(ratio(F.col("day_revenue"), F.col("day_orders"), None)), F.lit(0.0)).alias("avg_ticket"))


def revenue_day_by_store(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Daily revenue of every listed store, 0 where it did not sell (chart matrix, long form).

    Each day with sales becomes one row that holds its stores' revenue, so the
    orders are summed once; the grid of days and listed stores is the output itself.
    """
    t = tables(spark, source)
    per = sales_hourly(spark, t, scope).groupBy(F.to_date("bucket_hour").alias("day"), "store_id").agg(money_sum("revenue").alias("revenue"))
    days = per.where("store_id is not null").groupBy("day").agg(
        F.map_from_entries(F.collect_list(F.struct("store_id", "revenue"))).alias("revenues"))
    stores = t.table("stores").select(F.col("id").alias("store_id"))
    return days.crossJoin(stores).select(
        "day", "store_id", F.date_format("day", "dd/MM").alias("day_label"),
        F.coalesce(F.try_element_at("revenues", F.col("store_id")), F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def revenue_by_channel_store(spark: SparkSession, source,
                             scope: Scope | None = None) -> DataFrame:
    """Revenue per channel and store pair with a readable label, largest first."""
    t = tables(spark, source)
    per = sales_hourly(spark, t, scope).groupBy("channel_id", "store_id").agg(
        money_sum("revenue").alias("revenue"))
    channels = t.table("channels").select(F.col("id").alias("channel_id"),
                                        F.col("name").alias("channel_name"))
    stores = t.table("stores").select(F.col("id").alias("store_id"),
                                    F.col("name").alias("store_name"))
    channel_label = F.coalesce(F.col("channel_name"),
                               F.concat(F.lit("Canal "), F.col("channel_id").cast("string")))
    label = F.when(F.col("store_name").isNotNull(),
                   F.concat(channel_label, F.lit(" - "), F.col("store_name"))
                   ).otherwise(channel_label)
    return (per.join(channels, "channel_id", "left").join(stores, "store_id", "left")
            .select(F.concat_ws(":", F.col("channel_id").cast("string"),
                                F.col("store_id").cast("string")).alias("pair_key"),
                    "channel_id", "store_id", label.alias("label"),
                    round_half_up(F.col("revenue").cast("double"), 2).alias("revenue"))
            .orderBy(F.desc("revenue"), "channel_id", "store_id"))


def section_sales_daily(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Revenue and orders per unshifted day over all orders."""
    orders = orders_for(tables(spark, source), scope)
    return orders.groupBy(to_day("created_at").alias("sale_date")).agg(
        money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))


def section_sales_weekday(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Revenue and orders per unshifted weekday (0 Sunday .. 6 Saturday)."""
    orders = orders_for(tables(spark, source), scope)
    return orders.groupBy(weekday0(to_day("created_at")).alias("weekday")).agg(
        money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
