"""Revenue as it was known at the time: how later changes restate a closed month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.columns import COMPLETED, MONEY, month_start
from comanda.sources.tables import tables
from comanda.streaming.changes import winners


def _counted(status: str, amount: str) -> list:
    """What an order in this state adds to the number of orders and to revenue."""
    done = F.coalesce(F.col(status) == COMPLETED, F.lit(False))
    return [done.cast("long").alias("orders"),
            F.when(done, F.coalesce(F.col(amount), F.lit(0))).otherwise(F.lit(0)).cast(MONEY).alias("revenue")]


def revenue_restatements(spark: SparkSession, source) -> DataFrame:
    """Each store's revenue of a month, as a report at every later start of a month would have given it.

    A report knows the changes that arrived before its day, and each order counts with the latest
    of them. Orders first count as they were taken. Each arrival month of an order's changes then adds
    the difference that it made, and running totals over the few months give all reports, so
    no order is repeated for every report.
    """
    t = tables(spark, source)
    orders = t.sale_orders.where("created_at is not null").select(
        F.col("id").alias("sale_id"), "store_id", month_start().alias("order_month"), *_counted("sale_status_desc", "total_amount"))
    first = F.add_months("order_month", 1)
    taken = orders.select("order_month", "store_id", first.alias("known_at"), "orders", "revenue")

    arrived = t.order_changes.withColumn("known_at", F.add_months(month_start("ingested_at"), 1))
    best = winners(arrived, ("sale_id", "known_at"))
    so_far = Window.partitionBy("sale_id").orderBy("known_at")
    state = F.max(F.struct("changed_at", "change_id", "sale_status_desc", "total_amount")).over(so_far)
    states = best.select("sale_id", "known_at", state.alias("state")).select(
        "sale_id", "known_at", *_counted("state.sale_status_desc", "state.total_amount"))
    before = [F.lag(c).over(so_far).alias(f"{c}_before") for c in ("orders", "revenue")]
    changed = states.select("*", *before).join(
        orders.select("sale_id", "store_id", "order_month", F.col("orders").alias("orders_taken"),
                      F.col("revenue").alias("revenue_taken")), "sale_id")
    differences = [(F.col(c) - F.coalesce(f"{c}_before", f"{c}_taken")).alias(c) for c in ("orders", "revenue")]
    changed = changed.select("order_month", "store_id", F.greatest("known_at", first).alias("known_at"), *differences)

    latest = t.sale_orders.agg(F.max("created_at").alias("at")).union(t.order_changes.agg(F.max("ingested_at"))).agg(
        F.add_months(month_start(F.max("at")), 1).alias("last"))
    reports = taken.select("order_month", "store_id").distinct().crossJoin(latest).select(
        "order_month", "store_id", F.explode(F.sequence(first, F.col("last"), F.expr("INTERVAL 1 MONTH"))).alias("known_at"),
        F.lit(0).cast("long").alias("orders"), F.lit(0).cast(MONEY).alias("revenue"))
    steps = taken.union(changed).union(reports).groupBy("order_month", "store_id", "known_at").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY).alias("step"))
    reported = Window.partitionBy("order_month", "store_id").orderBy("known_at")
    change = F.when(F.row_number().over(reported) > 1, F.col("step"))
    return steps.select("order_month", "store_id", "known_at", F.sum("orders").over(reported).alias("orders"),
                        F.sum("step").over(reported).cast(MONEY).alias("revenue"), change.alias("revenue_change"))
