"""Delivery-time metrics: exact percentiles per area, store and day.

Percentiles are Spark's exact ``percentile`` (continuous, linear
interpolation), aggregated map-side on integer seconds; a hot area or store
costs its number of distinct durations, not its rows. Address rows join on
``sale_id`` and can fan out: an order with two addresses counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.columns import (date_literal, mean, minutes, pct, percentile_minutes,
                                       to_day)
from comanda.plans.building import deliveries, deliveries_at_addresses
from comanda.plans.scope import Scope
from comanda.sources.tables import tables


def _p(q: float) -> Column:
    return percentile_minutes("delivery_seconds", q)


def _avg() -> Column:
    return mean(minutes("delivery_seconds"))


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def delivery_metrics(spark: SparkSession, source, scope: Scope | None = None,
                     sla: float = 60) -> DataFrame:
    """Count, mean, p50, p90, p95 and share within an SLA (minutes); zeros when empty."""
    d = deliveries(tables(spark, source), scope)
    within = F.count_if(minutes("delivery_seconds") <= F.lit(float(sla)))
    return d.agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        _zero(_avg()).alias("avg_delivery_minutes"),
        _zero(_p(0.5)).alias("p50_delivery_minutes"),
        _zero(_p(0.9)).alias("p90_delivery_minutes"),
        _zero(_p(0.95)).alias("p95_delivery_minutes"),
        within.alias("within_sla_count"),
        pct(within, F.count(F.lit(1))).alias("within_sla_pct"),
    )


def delivery_percentiles(spark: SparkSession, source, scope: Scope | None = None,
                         sla: float = 45, legacy: bool = False) -> DataFrame:
    """Mean and p50/p90/p95 minutes with the share within the SLA; zeros when empty."""
    d = deliveries(tables(spark, source), scope, completed=legacy)
    within = F.count_if(minutes("delivery_seconds") <= F.lit(float(sla)))
    return d.agg(
        _zero(_avg()).alias("avg_minutes"),
        _zero(_p(0.5)).alias("p50_minutes"),
        _zero(_p(0.9)).alias("p90_minutes"),
        _zero(_p(0.95)).alias("p95_minutes"),
        pct(within, F.count(F.lit(1))).alias("within_sla_pct"),
    )


def delivery_stats(spark: SparkSession, source, scope: Scope | None = None,
                   legacy: bool = False) -> DataFrame:
    """Delivery count with fastest, slowest and mean minutes; zeros when empty."""
    d = deliveries(tables(spark, source), scope, completed=legacy)
    m = minutes("delivery_seconds")
    return d.agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        _zero(F.min(m)).alias("fastest_minutes"),
        _zero(F.max(m)).alias("slowest_minutes"),
        _zero(_avg()).alias("avg_minutes"),
    )


def _area(t, scope, completed, city, how="inner"):
    d = deliveries_at_addresses(t, scope, completed, ("created_at",), how)
    if city is not None:
        d = d.where(F.col("city") == F.lit(city))
    return d


def delivery_by_city(spark: SparkSession, source, scope: Scope | None = None,
                     limit: int = 10, legacy: bool = False) -> DataFrame:
    """Cities with most deliveries, with mean and p90 minutes."""
    d = _area(tables(spark, source), scope, legacy, None)
    out = d.groupBy("city").agg(F.count(F.lit(1)).alias("total_deliveries"),
                                _avg().alias("avg_delivery_minutes"),
                                _p(0.9).alias("p90_delivery_minutes"))
    return out.orderBy(F.desc("total_deliveries"), F.asc_nulls_first("city")).limit(limit)


def delivery_by_neighborhood(spark: SparkSession, source, scope: Scope | None = None,
                             city: str | None = None, limit: int = 10) -> DataFrame:
    """City and neighborhood areas with the slowest p90."""
    d = _area(tables(spark, source), scope, False, city)
    out = d.groupBy("city", "neighborhood").agg(
        F.count(F.lit(1)).alias("total_deliveries"), _avg().alias("avg_delivery_minutes"),
        _p(0.9).alias("p90_delivery_minutes"))
    return out.orderBy(F.desc("p90_delivery_minutes"), F.desc("total_deliveries"),
                       F.asc_nulls_first("city"), F.asc_nulls_first("neighborhood")).limit(limit)


def delivery_regions(spark: SparkSession, source, scope: Scope | None = None,
                     city: str | None = None, limit: int = 50,
                     legacy: bool = False) -> DataFrame:
    """Busiest areas with mean, p50 and p90 (legacy: completed, slowest p90 first)."""
    d = _area(tables(spark, source), scope, legacy, city)
    out = d.groupBy("city", "neighborhood").agg(
        F.count(F.lit(1)).alias("deliveries"), _avg().alias("avg_minutes"),
        _p(0.5).alias("p50_minutes"), _p(0.9).alias("p90_minutes"))
    first = F.desc("p90_minutes") if legacy else F.desc("deliveries")
    return out.orderBy(first, F.asc_nulls_first("city"),
                       F.asc_nulls_first("neighborhood")).limit(limit)


def delivery_store_rank(spark: SparkSession, source, scope: Scope | None = None,
                        order: str = "slowest", limit: int = 10,
                        legacy: bool = False) -> DataFrame:
    """Stores ranked by slowest or fastest mean delivery, or by volume."""
    keys = {"slowest": F.desc("avg_minutes"), "fastest": F.asc("avg_minutes"),
            "volume": F.desc("deliveries")}
    if order not in keys:
        raise ValueError("order must be slowest, fastest or volume")
    t = tables(spark, source)
    d = deliveries(t, scope, completed=legacy, cols=("store_id",))
    per_store = d.groupBy("store_id").agg(F.count(F.lit(1)).alias("deliveries"),
                                          _avg().alias("avg_minutes"),
                                          _p(0.9).alias("p90_minutes"))
    stores = t.table("stores").select(F.col("id").alias("store_id"),
                                    F.col("name").alias("store_name"))
    return (per_store.join(stores, "store_id")
            .select("store_id", "store_name", "deliveries", "avg_minutes", "p90_minutes")
            .orderBy(keys[order], "store_id").limit(limit))


def delivery_p90_by_store(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """p90 delivery minutes and delivery count of every store with deliveries."""
    d = deliveries(tables(spark, source), scope, cols=("store_id",))
    return (d.groupBy("store_id").agg(F.count(F.lit(1)).alias("deliveries"),
                                      _p(0.9).alias("p90_minutes"))
            .orderBy(F.desc("p90_minutes"), "store_id"))


def delivery_day_groups(d: DataFrame) -> DataFrame:
    """Per (day, city, neighborhood): deliveries, mean and p90 minutes."""
    return d.groupBy(to_day("created_at").alias("bucket_day"), "city", "neighborhood").agg(
        F.count(F.lit(1)).alias("deliveries"), _avg().alias("avg_delivery_minutes"),
        _p(0.9).alias("p90_delivery_minutes"))


def delivery_p90_daily(spark: SparkSession, source, scope: Scope | None = None,
                       city: str | None = None, min_deliveries: int = 20) -> DataFrame:
    """Daily p90 per area for completed orders, areas with enough deliveries."""
    d = _area(tables(spark, source), scope, True, city)
    return delivery_day_groups(d).where(F.col("deliveries") >= min_deliveries)


def delivery_hotspots(spark: SparkSession, source, scope: Scope | None = None,
                      city: str | None = None, limit: int = 5,
                      delivery_day: DataFrame | None = None) -> DataFrame:
    """Day-area groups with the worst p90 on completed orders.

    With a daily delivery rollup and a scope that filters no store or
    channel, the rollup rows are ranked directly (p90s are never merged:
    each rollup row already is one day-area group).
    """
    scope = scope or Scope()
    if delivery_day is not None and scope.rollup_can_answer("day"):
        groups = delivery_day
        if scope.start is not None:
            groups = groups.where(F.col("bucket_day") >= date_literal(scope.start))
        if scope.end is not None:
            groups = groups.where(F.col("bucket_day") < date_literal(scope.end))
        if city is not None:
            groups = groups.where(F.col("city") == F.lit(city))
    else:
        groups = delivery_day_groups(_area(tables(spark, source), scope, True, city))
    return (groups.select("bucket_day", "city", "neighborhood", "deliveries",
                          "avg_delivery_minutes", "p90_delivery_minutes")
            .orderBy(F.desc("p90_delivery_minutes"), F.desc("deliveries"), "bucket_day",
                     F.asc_nulls_first("city"), F.asc_nulls_first("neighborhood"))
            .limit(limit))


def slow_neighborhoods(spark: SparkSession, source, scope: Scope | None = None,
                       limit: int = 10, min_orders: int = 5) -> DataFrame:
    """Neighborhoods (all cities together) with the slowest mean delivery."""
    t = tables(spark, source)
    d = deliveries_at_addresses(t, scope, completed=True)
    d = d.where((F.col("delivery_seconds") > 0) & F.col("neighborhood").isNotNull()
                & (F.char_length("neighborhood") > 3))
    m = minutes("delivery_seconds")
    out = d.groupBy("neighborhood").agg(
        _avg().alias("avg_minutes"), F.count_distinct("id").alias("deliveries"),
        F.min(m).alias("min_minutes"), F.max(m).alias("max_minutes"))
    return (out.where(F.col("deliveries") >= min_orders)
            .orderBy(F.desc("avg_minutes"), "neighborhood").limit(limit))


def section_delivery(spark: SparkSession, source, scope: Scope | None = None,
                     limit: int = 10) -> DataFrame:
    """Cities with the slowest p90, keeping deliveries without an address (null city)."""
    d = _area(tables(spark, source), scope, False, None, how="left")
    out = d.groupBy("city").agg(
        _p(0.9).alias("city_p90"), _avg().alias("avg_delivery_time"),
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_distinct("city").cast("int").alias("unique_cities"))
    return out.orderBy(F.desc("city_p90"), F.asc_nulls_first("city")).limit(limit)


def approx_delivery_percentiles_by_store_day(spark: SparkSession, source,
                                             scope: Scope | None = None,
                                             accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p95 minutes per store and day, exact counts.

    ``percentile_approx`` keeps a bounded quantile sketch per group instead
    of a value map, so memory stays flat for very large histories; each
    answer is an observed duration whose rank is within n / accuracy of the
    exact one.
    """
    d = deliveries(tables(spark, source), scope, cols=("store_id", "created_at"))
    qs = F.percentile_approx("delivery_seconds", [0.5, 0.9, 0.95], accuracy)
    out = d.groupBy(to_day("created_at").alias("bucket_day"), "store_id").agg(
        F.count(F.lit(1)).alias("deliveries"), qs.alias("q"))
    return out.select("bucket_day", "store_id", "deliveries",
                      (F.col("q")[0] / F.lit(60.0)).alias("p50_minutes"),
                      (F.col("q")[1] / F.lit(60.0)).alias("p90_minutes"),
                      (F.col("q")[2] / F.lit(60.0)).alias("p95_minutes"))


def delivery_percentiles_legacy(spark: SparkSession, source,
                                scope: Scope | None = None) -> DataFrame:
    """Legacy delivery percentiles: completed orders only."""
    return delivery_percentiles(spark, source, scope, legacy=True)


def delivery_stats_legacy(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Legacy delivery stats: completed orders only."""
    return delivery_stats(spark, source, scope, legacy=True)


def delivery_by_city_legacy(spark: SparkSession, source,
                            scope: Scope | None = None) -> DataFrame:
    """Legacy city ranking: completed orders only."""
    return delivery_by_city(spark, source, scope, legacy=True)


def delivery_regions_legacy(spark: SparkSession, source,
                            scope: Scope | None = None) -> DataFrame:
    """Legacy regions: completed orders, slowest p90 first."""
    return delivery_regions(spark, source, scope, legacy=True)


def delivery_store_rank_legacy(spark: SparkSession, source,
                               scope: Scope | None = None) -> DataFrame:
    """Legacy store ranking: completed orders, slowest mean first."""
    return delivery_store_rank(spark, source, scope, legacy=True)
