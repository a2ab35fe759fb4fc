"""Store scorecards, preparation time and cancellations.

Each is a single grouped scan of ``sale_orders`` with conditional
aggregates (``count_if``, ``sum(when)``), joined afterwards to the
broadcast store dimension; per-store percentiles aggregate map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.columns import (is_cancelled, is_completed, mean, money_sum, money_sum_if,
                                       month_start, pct, ratio, to_day)
from comanda.plans.building import orders_for
from comanda.plans.scope import Scope
from comanda.sources.tables import Tables, tables


def _store_names(t: Tables, *cols: str) -> DataFrame:
    return t.table("stores").select(F.col("id").alias("store_id"),
                                  F.col("name").alias("store_name"), *cols)


def _completed_prep() -> Column:
    return F.when(is_completed(), F.col("production_seconds"))


def store_performance(spark: SparkSession, source, scope: Scope | None = None,
                      include_prep_time: bool = True) -> DataFrame:
    """Per-store scorecard: completed revenue and orders, cancellations, location, prep time."""
    t = tables(spark, source)
    orders = orders_for(t, scope)
    completed = F.count_if(is_completed())
    cancelled = F.count_if(is_cancelled())
    revenue = money_sum_if(is_completed(), "total_amount")
    aggs = [revenue.alias("revenue"), completed.alias("orders"),
            ratio(revenue, completed).alias("avg_ticket"), cancelled.alias("cancelled"),
            pct(cancelled, completed + cancelled).alias("cancellation_rate")]
    if include_prep_time:
        prep = _completed_prep()
        aggs += [F.coalesce(mean(prep.cast("double") / F.lit(60.0)), F.lit(0.0))
                 .alias("avg_prep_minutes"),
                 F.coalesce(F.percentile(prep, F.lit(0.9)) / F.lit(60.0), F.lit(0.0))
                 .alias("p90_prep_minutes")]
    else:
        aggs += [F.lit(None).cast("double").alias("avg_prep_minutes"),
                 F.lit(None).cast("double").alias("p90_prep_minutes")]
    per_store = orders.groupBy("store_id").agg(*aggs)
    return (per_store.join(_store_names(t, "city", "state"), "store_id", "left")
            .select("store_id", "store_name", "city", "state", "revenue", "orders",
                    "avg_ticket", "cancelled", "cancellation_rate", "avg_prep_minutes",
                    "p90_prep_minutes")
            .orderBy(F.desc("revenue"), "store_id"))


def store_performance_legacy(spark: SparkSession, source, scope: Scope | None = None,
                             limit: int = 10) -> DataFrame:
    """Top stores by completed revenue, cancellation rate over all their orders."""
    t = tables(spark, source)
    completed = F.count_if(is_completed())
    cancelled = F.count_if(is_cancelled())
    revenue = money_sum_if(is_completed(), "total_amount")
    per_store = orders_for(t, scope).groupBy("store_id").agg(
        revenue.alias("revenue"), completed.alias("orders"),
        ratio(revenue, completed).alias("avg_ticket"), cancelled.alias("cancelled"),
        pct(cancelled, F.count(F.lit(1))).alias("cancellation_rate"))
    top = per_store.orderBy(F.desc("revenue"), "store_id").limit(limit)
    return (top.join(_store_names(t, "city", "state"), "store_id", "left")
            .select("store_id", "store_name", "city", "state", "revenue", "orders",
                    "avg_ticket", "cancelled", "cancellation_rate"))


def store_timeseries(spark: SparkSession, source, scope: Scope | None = None,
                     store_id: int | None = None) -> DataFrame:
    """Daily completed revenue and orders per store (unshifted days)."""
    orders = orders_for(tables(spark, source), scope, completed=True)
    if store_id is not None:
        orders = orders.where(F.col("store_id") == F.lit(store_id))
    return orders.groupBy("store_id", to_day("created_at").alias("bucket_day")).agg(
        money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))


def prep_time(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Per-store completed preparation time (mean, p90) with cancellations."""
    t = tables(spark, source)
    prep = _completed_prep()
    cancelled = F.count_if(is_cancelled())
    per_store = orders_for(t, scope).groupBy("store_id").agg(
        mean(prep.cast("double") / F.lit(60.0)).alias("avg_prep_minutes"),
        (F.percentile(prep, F.lit(0.9)) / F.lit(60.0)).alias("p90_prep_minutes"),
        F.count_if(is_completed()).alias("orders"),
        cancelled.alias("cancelled"),
        pct(cancelled, F.count(F.lit(1))).alias("cancellation_rate"))
    return (per_store.join(_store_names(t), "store_id", "left")
            .select("store_id", "store_name", "avg_prep_minutes", "p90_prep_minutes", "orders",
                    "cancelled", "cancellation_rate")
            .orderBy(F.desc_nulls_first("avg_prep_minutes"), "store_id"))


def cancellations_daily(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Cancelled and total orders per day, rate on a 0-100 scale."""
    orders = orders_for(tables(spark, source), scope)
    cancelled = F.count_if(is_cancelled())
    return orders.groupBy(to_day("created_at").alias("bucket_day")).agg(
        cancelled.alias("canceled"), F.count(F.lit(1)).alias("total"),
        pct(cancelled, F.count(F.lit(1))).alias("cancellation_rate"))


def store_kpis(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Chain totals over the store scorecard with weighted ticket and rate."""
    perf = store_performance(spark, source, scope, include_prep_time=False)
    revenue = money_sum("revenue")
    orders = F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint")
    cancelled = F.coalesce(F.sum("cancelled"), F.lit(0)).cast("bigint")
    return perf.agg(revenue.alias("total_revenue"), orders.alias("total_orders"),
                    ratio(revenue, orders).alias("avg_ticket"),
                    cancelled.alias("total_cancelled"),
                    pct(cancelled, orders + cancelled).alias("cancellation_rate"),
                    F.count(F.lit(1)).alias("stores"))


def operations_kpis(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Unweighted means of per-store prep averages and p90s, overall cancellation rate."""
    t = tables(spark, source)
    prep = prep_time(spark, t, scope).agg(
        F.avg("avg_prep_minutes").alias("avg_prep_minutes"),
        F.avg("p90_prep_minutes").alias("avg_p90_prep_minutes"))
    daily = cancellations_daily(spark, t, scope).agg(
        pct(F.sum("canceled"), F.sum("total")).alias("cancellation_rate"))
    # Both sides are single-row aggregates, joined on a constant key.
    return (prep.withColumn("k", F.lit(1)).join(daily.withColumn("k", F.lit(1)), "k")
            .select("avg_prep_minutes", "avg_p90_prep_minutes", "cancellation_rate"))


def section_operations(spark: SparkSession, source, scope: Scope | None = None,
                       limit: int = 10) -> DataFrame:
    """Stores with the highest cancellation rate, with completed prep time."""
    t = tables(spark, source)
    prep = F.when(is_completed(), F.col("production_seconds").cast("double") / F.lit(60.0))
    cancelled = F.count_if(is_cancelled())
    per_store = orders_for(t, scope).groupBy("store_id").agg(
        mean(prep).alias("avg_prep_time"), cancelled.alias("cancelled"),
        F.count(F.lit(1)).alias("total_orders"),
        pct(cancelled, F.count(F.lit(1))).alias("cancellation_rate"))
    return (per_store.join(_store_names(t), "store_id")
            .select("store_id", "store_name", "avg_prep_time", "cancelled", "total_orders",
                    "cancellation_rate")
            .orderBy(F.desc("cancellation_rate"), "store_id").limit(limit))


def section_stores(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Revenue, orders, ticket and cancellations of every store, largest first."""
    t = tables(spark, source)
    revenue = money_sum("total_amount")
    per_store = orders_for(t, scope).groupBy("store_id").agg(
        revenue.alias("revenue"), F.count(F.lit(1)).alias("orders"),
        ratio(revenue, F.count(F.lit(1))).alias("avg_ticket"),
        F.count_if(is_cancelled()).alias("cancelled"))
    return (per_store.join(_store_names(t), "store_id")
            .select("store_id", "store_name", "revenue", "orders", "avg_ticket", "cancelled")
            .orderBy(F.desc("revenue"), "store_id"))


def trend_store_month(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Monthly revenue and orders per store (stores sharing a name stay apart)."""
    t = tables(spark, source)
    per = orders_for(t, scope).groupBy("store_id", month_start("created_at").alias("month")).agg(
        money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    return (per.join(_store_names(t), "store_id")
            .select("store_id", "store_name", "month", "revenue", "orders"))
