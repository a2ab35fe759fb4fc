"""Cube-style queries: the sales, product and delivery cubes and catalog metrics.

A cube query is a grouped aggregate over named dimension and measure
expressions; the metric query composes one from a small request (measure,
dimensions, time grain, filters) without any query text of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.columns import (date_literal, hour_start, is_cancelled, is_completed, money_sum,
                                       month_start, ntz_literal, ratio, to_day, week_start)
from comanda.plans.building import dealt_by, orders_for
from comanda.plans.scope import Scope, child_rows
from comanda.sources.tables import Tables, tables

SEGMENTS = {"completed": "COMPLETED", "cancelled": "CANCELLED"}


#: Dimensions of the order cube besides time, with their columns.
CUBE_DIMENSIONS = {"status": "sale_status_desc", "store": "store_id", "channel": "channel_id", "customer": "customer_id",
                   "discount_reason": "discount_reason", "origin": "origin"}


def _segment(orders: DataFrame, segment: str | None) -> DataFrame:
    """Only the completed or only the cancelled orders; all for None."""
    if segment is None:
        return orders
    if segment not in SEGMENTS:
        raise ValueError(f"unknown segment {segment!r}")
    return orders.where(F.col("sale_status_desc") == F.lit(SEGMENTS[segment]))


def _cube_measures() -> list[Column]:
    amount = money_sum("total_amount")
    return [F.count(F.lit(1)).alias("count"), amount.alias("total_amount"),
            money_sum("total_amount_items").alias("total_items_value"),
            ratio(amount, F.count(F.lit(1))).alias("average_ticket"),
            F.count_if(is_completed()).alias("completed_orders"),
            F.count_if(is_cancelled()).alias("cancelled_orders")]


def sales_cube_dimensions(spark: SparkSession, source, dimensions: Iterable[str] = tuple(CUBE_DIMENSIONS),
                          segment: str | None = None, scope: Scope | None = None) -> DataFrame:
    """The order cube's measures for every member of each chosen dimension.

    One scan answers all dimensions: an order counts once in each. The name of the
    dimension is part of the key, so a missing customer or reason is a member
    (null) of its own dimension. Every dimension adds up to the same totals.
    """
    chosen = list(dict.fromkeys(dimensions))
    unknown = [d for d in chosen if d not in CUBE_DIMENSIONS]
    if unknown or not chosen:
        raise ValueError(f"unknown dimensions: {unknown}; choose from {list(CUBE_DIMENSIONS)}")
    orders = _segment(orders_for(tables(spark, source), scope), segment)
    members = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(CUBE_DIMENSIONS[d]).cast("string").alias("member"))
                        for d in chosen])
    rows = orders.select(F.inline(members), "total_amount", "total_amount_items", "sale_status_desc")
    return rows.groupBy("dimension", "member").agg(*_cube_measures())


def sales_cube(spark: SparkSession, source, scope: Scope | None = None,
               segment: str | None = None) -> DataFrame:
    """Order cube by (day, store, channel): counts, amounts, ticket, completed and cancelled."""
    orders = _segment(orders_for(tables(spark, source), scope), segment)
    return orders.groupBy(to_day("created_at").alias("day"), "store_id", "channel_id").agg(*_cube_measures())


def completed_lines(t: Tables, order_cols: Sequence[str], scope: Scope | None = None) -> DataFrame:
    """Lines of completed orders with the order columns (product need not exist)."""
    orders = orders_for(t, scope, completed=True).select(F.col("id").alias("sale_id"),
                                                         *order_cols)
    lines = child_rows(t, "order_lines", scope).select("sale_id", "product_id", "quantity", "base_price",
                                                       "total_price")
    lines, orders = dealt_by("sale_id", lines, orders)
    return lines.join(orders, "sale_id")


def product_cube(spark: SparkSession, source, scope: Scope | None = None, by: Iterable[str] = ()) -> DataFrame:
    """Product-sales cube of completed orders by (day, product), and by ``store`` or ``channel`` where asked."""
    unknown = set(by) - {"store", "channel"}
    if unknown:
        raise ValueError(f"unknown dimensions: {sorted(unknown)}; choose from store and channel")
    t = tables(spark, source)
    more = [f"{d}_id" for d in dict.fromkeys(by)]
    lines = completed_lines(t, ["created_at", *more], scope)
    per = lines.groupBy(to_day("created_at").alias("day"), *more, "product_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("total_price").alias("revenue"),
        F.sum(F.col("base_price") * F.col("quantity")).alias("base_revenue"),
        F.count_distinct("sale_id").alias("orders"), F.count(F.lit(1)).alias("lines"))
    names = t.table("products").select(F.col("id").alias("product_id"),
                                     F.col("name").alias("product_name"))
    return (per.join(names, "product_id", "left")
            .select("day", *more, "product_id", "product_name", "quantity", "revenue", "base_revenue",
                    "orders",
                    ratio(F.col("revenue"), F.col("lines"), None).alias("avg_revenue_per_order")))


def delivery_cube(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Delivery cube of completed delivered orders by (day, city, neighborhood)."""
    t = tables(spark, source)
    orders = (orders_for(t, scope, completed=True).where(F.col("delivery_seconds").isNotNull())
              .select("id", "created_at", "delivery_seconds", "production_seconds"))
    addresses = child_rows(t, "delivery_addresses", scope).select(
        F.col("sale_id").alias("id"), "city", "neighborhood")
    joined = orders.join(addresses, "id", "left")
    # Address rows are counted per order first, so that no distinct count stands beside the percentile.
    area = [to_day("created_at").alias("day"), "city", "neighborhood"]
    orders = joined.groupBy(*area, "id", "delivery_seconds", "production_seconds").agg(F.count(F.lit(1)).alias("n"))
    prepared = F.when(F.col("production_seconds").isNotNull(), F.col("n"))
    return orders.groupBy("day", "city", "neighborhood").agg(
        F.count(F.lit(1)).alias("deliveries"),
        ratio(F.sum(F.col("delivery_seconds") * F.col("n")), F.sum("n") * 60, None).alias("avg_delivery_minutes"),
        ratio(F.sum(F.col("production_seconds") * F.col("n")), F.sum(prepared) * 60, None).alias("avg_production_minutes"),
        (F.percentile("delivery_seconds", F.lit(0.9), F.col("n")) / 60).alias("p90_delivery_minutes"))


MEASURES = ("revenue", "orders", "avg_ticket")
DIMENSIONS = ("store", "channel", "product", "city")
GRAINS = ("hour", "day", "week", "month")
OPERATORS = ("equals", "notEquals", "contains")
_DIM_COLUMN = {"store": "store_id", "channel": "channel_id", "product": "product_name",
               "city": "city"}


def bucket(ts: str, grain: str) -> Column:
    """``ts`` truncated to the grain, as a zoneless timestamp (weeks start Monday)."""
    if grain == "hour":
        return hour_start(ts)
    day = {"day": to_day(ts), "week": week_start(ts), "month": month_start(ts)}[grain]
    return day.cast("timestamp_ntz")


def _filter_column(dimension: str, op: str, value) -> Column:
    c = F.col(_DIM_COLUMN[dimension])
    if op == "equals":
        return c.cast("string") == F.lit(str(value))
    if op == "notEquals":
        return c.cast("string") != F.lit(str(value))
    return F.lower(c.cast("string")).contains(F.lower(F.lit(str(value))))


def metric_query(spark: SparkSession, source, measure: str = "revenue",
                 dimensions: Iterable[str] = ("store",), grain: str = "day",
                 date_from: dt.date | None = None, date_to: dt.date | None = None,
                 filters: Iterable[tuple[str, str, object]] = (),
                 scope: Scope | None = None) -> DataFrame:
    """Answer a metric request: a measure by up to three dimensions and a time bucket.

    Products come through order lines and cities through delivery
    addresses (null without one). Each order counts once per distinct
    (bucket, chosen dimension values) before the measure is summed, and
    ``date_to`` is inclusive.
    """
    dims = list(dict.fromkeys(dimensions))
    filters = list(filters)
    if measure not in MEASURES or grain not in GRAINS:
        raise ValueError("unknown measure or grain")
    if len(dims) > 3 or any(d not in DIMENSIONS for d in dims):
        raise ValueError("up to three dimensions of store, channel, product, city")
    for dim, op, _ in filters:
        if dim not in DIMENSIONS or op not in OPERATORS:
            raise ValueError(f"unsupported filter {dim} {op}")
    t = tables(spark, source)
    orders = orders_for(t, scope)
    if date_from is not None:
        orders = orders.where(F.col("created_at") >= ntz_literal(date_from))
    if date_to is not None:
        orders = orders.where(F.to_date("created_at") <= date_literal(date_to))
    rows = orders.select("id", "store_id", "channel_id", "created_at", "total_amount")
    needed = set(dims) | {d for d, _, _ in filters}
    repeats = bool(needed & {"product", "city"})
    if "product" in needed:
        names = t.table("products").select(F.col("id").alias("product_id"),
                                         F.col("name").alias("product_name"))
        lines = (child_rows(t, "order_lines", scope).select(F.col("sale_id").alias("id"), "product_id")
                 .join(names, "product_id", "left").select("id", "product_name"))
        rows = rows.join(lines, "id", "left")
    if "city" in needed:
        cities = child_rows(t, "delivery_addresses", scope).select(
            F.col("sale_id").alias("id"), "city")
        rows = rows.join(cities, "id", "left")
    for dim, op, value in filters:
        rows = rows.where(_filter_column(dim, op, value))
    chosen = [_DIM_COLUMN[d] for d in dims]
    rows = rows.select("id", bucket("created_at", grain).alias("bucket"), *chosen, "total_amount")
    if repeats:
        rows = rows.dropDuplicates(["id", "bucket", *chosen])
    revenue = F.sum("total_amount").cast("double")
    value = {"revenue": revenue, "orders": F.count(F.lit(1)).cast("double"),
             "avg_ticket": revenue / F.count(F.lit(1))}[measure]
    out = rows.groupBy("bucket", *chosen).agg(value.alias("value"))
    types = {"store_id": "bigint", "channel_id": "bigint", "product_name": "string",
             "city": "string"}
    cols = [F.col(c) if c in chosen else F.lit(None).cast(types[c]).alias(c) for c in types]
    return out.select("bucket", *cols, "value")


def approx_distinct_orders_by_product_month(spark: SparkSession, source,
                                            scope: Scope | None = None,
                                            rsd: float = 0.01) -> DataFrame:
    """Exact line count and estimated distinct completed orders per (product, month).

    ``approx_count_distinct`` merges fixed-size HyperLogLog++ sketches
    map-side instead of shuffling every (product, order) pair; the estimate
    is capped by the exact line count it can never exceed.
    """
    lines = completed_lines(tables(spark, source), ["created_at"], scope)
    per = lines.groupBy("product_id", month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("sale_id", rsd).alias("approx"))
    return per.select("product_id", "month", "lines",
                      F.least(F.col("approx"), F.col("lines")).alias("orders_approx"))
