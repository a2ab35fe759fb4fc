"""Anomaly detectors: daily peaks, weekly drops, store growth, product seasonality.

The inputs are grouped aggregates of the order history. The detectors then
run over those aggregates: one row per day, week, store-month or
product-month, so their windows (over days, weeks, or per store) see a
calendar-bounded number of rows no matter how many orders there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.columns import (cents, is_cancelled, is_completed, money_sum, money_sum_if,
                                       month_start, to_day, week_start)
from comanda.plans.building import counted_lines, orders_for
from comanda.plans.scope import Scope
from comanda.session import work_dir
from comanda.sources.tables import tables


def anomaly_daily_input(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Completed revenue and orders per (day, store, channel)."""
    orders = orders_for(tables(spark, source), scope, completed=True)
    return orders.groupBy(to_day("created_at").alias("day"), "store_id", "channel_id").agg(
        money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))


def anomaly_product_input(spark: SparkSession, source, scope: Scope | None = None,
                          min_qty: float = 100, cap: int = 500) -> DataFrame:
    """Completed quantity and revenue per (product, month), the ``cap`` largest of ``min_qty``+."""
    lines = counted_lines(tables(spark, source), ["created_at"], scope, completed=True)
    per = lines.groupBy("product_id", "product_name",
                        month_start("created_at").alias("month")).agg(
        F.sum("total_price").alias("revenue"), F.sum("quantity").alias("qty"))
    return (per.where(F.col("qty") >= F.lit(float(min_qty)))
            .orderBy(F.desc("qty"), "product_id", "month").limit(cap)
            .select("product_id", "product_name", "month", "revenue", "qty"))


def _daily(daily_input: DataFrame) -> DataFrame:
    return daily_input.groupBy("day").agg(money_sum("revenue").alias("revenue"),
                                          F.sum("orders").cast("bigint").alias("orders"))


def _daily_input(spark, source, scope, daily_input: DataFrame | None) -> DataFrame:
    if daily_input is not None:
        return daily_input
    return anomaly_daily_input(spark, source, scope)


def daily_peaks(spark: SparkSession, source, scope: Scope | None = None,
                multiple_threshold: float = 2.0,
                daily_input: DataFrame | None = None) -> DataFrame:
    """Days whose completed revenue is at least ``multiple_threshold`` x the daily mean.

    The mean and sample standard deviation run over days with completed
    orders; the z-score is reported, not tested.
    """
    days = _daily(_daily_input(spark, source, scope, daily_input))
    everything = Window.partitionBy()
    total, count = F.sum(cents(F.col("revenue"))).over(everything), F.count("revenue").over(everything)
    stats = (days.withColumn("multiple", F.try_divide(cents(F.col("revenue")) * count, total))
             .withColumn("revenue", F.col("revenue").cast("double"))
             .withColumn("mean_revenue", total / count / 100)
             .withColumn("std_revenue", F.stddev_samp("revenue").over(everything)))
    multiple = F.col("multiple")
    return stats.select(
        "day", "revenue", "orders", "mean_revenue", "std_revenue",
        F.when(F.col("std_revenue") != 0,
               (F.col("revenue") - F.col("mean_revenue")) / F.col("std_revenue"))
        .alias("z_score"),
        multiple.alias("multiple"),
        F.coalesce(multiple >= F.lit(float(multiple_threshold)), F.lit(False)).alias("flagged"),
    ).orderBy("day")


def weekly_drops(spark: SparkSession, source, scope: Scope | None = None,
                 pct: float = -20.0, daily_input: DataFrame | None = None) -> DataFrame:
    """Weeks (from Monday) whose revenue fell ``pct``% or more against the last observed week."""
    daily = _daily_input(spark, source, scope, daily_input)
    weeks = daily.groupBy(week_start("day").alias("week_start")).agg(
        money_sum("revenue").alias("revenue"))
    prev = F.lag("revenue").over(Window.orderBy("week_start"))
    with_prev = weeks.withColumn("prev_revenue", prev)
    change = F.when(F.col("prev_revenue") != 0,
                    F.lit(100.0) * cents(F.col("revenue") - F.col("prev_revenue"))
                    / cents(F.col("prev_revenue")))
    return (with_prev.withColumn("change_pct", change)
            .withColumn("flagged", F.coalesce(F.col("change_pct") <= F.lit(float(pct)),
                                              F.lit(False)))
            .select("week_start", F.col("revenue").cast("double").alias("revenue"),
                    F.col("prev_revenue").cast("double").alias("prev_revenue"), "change_pct", "flagged")
            .orderBy("week_start"))


def store_growth_candidates(spark: SparkSession, source, scope: Scope | None = None,
                            pct: float = 4.0, min_months: int = 3,
                            daily_input: DataFrame | None = None) -> DataFrame:
    """Every flagged store with its mean month-on-month growth (before the top-k cut)."""
    daily = _daily_input(spark, source, scope, daily_input)
    months = daily.groupBy("store_id", month_start("day").alias("month")).agg(
        money_sum("revenue").alias("revenue"))
    prev = F.lag("revenue").over(Window.partitionBy("store_id").orderBy("month"))
    growth = F.when(prev > 0, F.lit(100.0) * cents(F.col("revenue") - prev) / cents(prev))
    per_store = months.withColumn("growth", growth).groupBy("store_id").agg(
        F.avg("growth").alias("avg_growth_pct"), F.count(F.lit(1)).cast("int").alias("months"))
    return per_store.where((F.col("months") >= min_months) & F.col("avg_growth_pct").isNotNull()
                           & (F.col("avg_growth_pct") >= F.lit(float(pct))))


def store_growth(spark: SparkSession, source, scope: Scope | None = None, pct: float = 4.0,
                 min_months: int = 3, k: int = 5) -> DataFrame:
    """The ``k`` stores with the highest mean month-on-month growth of at least ``pct``%.

    The mean is arithmetic over consecutive present months whose earlier
    revenue is positive (not a regression).
    """
    flagged = store_growth_candidates(spark, source, scope, pct, min_months)
    return flagged.orderBy(F.desc("avg_growth_pct"), "store_id").limit(k)


def product_seasonality_candidates(spark: SparkSession, source, scope: Scope | None = None,
                                   pct: float = 80.0, min_months: int = 3,
                                   product_input: DataFrame | None = None) -> DataFrame:
    """Every flagged product with its monthly quantity range (before the top-k cut)."""
    rows = product_input if product_input is not None else anomaly_product_input(
        spark, source, scope)
    per = rows.groupBy("product_id", "product_name").agg(
        F.min("qty").alias("min_qty"), F.max("qty").alias("max_qty"),
        F.count(F.lit(1)).cast("int").alias("months"))
    variation = F.when(F.col("min_qty") > 0, F.lit(100.0) * (F.col("max_qty") - F.col("min_qty"))
                       / F.col("min_qty"))
    return (per.withColumn("variation_pct", variation)
            .where((F.col("months") >= min_months) & (F.col("variation_pct") >= F.lit(float(pct))))
            .select("product_id", "product_name", "variation_pct", "min_qty", "max_qty", "months"))


def product_seasonality(spark: SparkSession, source, scope: Scope | None = None,
                        pct: float = 80.0, min_months: int = 3, k: int = 5) -> DataFrame:
    """The ``k`` products whose monthly completed quantity varies the most (at least ``pct``%)."""
    flagged = product_seasonality_candidates(spark, source, scope, pct, min_months)
    return flagged.orderBy(F.desc("variation_pct"), "product_id").limit(k)


def _report(kind: str, flagged: DataFrame, reported: DataFrame, order_col: str,
            text) -> DataFrame:
    """One report row: findings before the top-k cut, evidence after it in output order."""
    count = flagged.agg(F.count(F.lit(1)).alias("findings"))
    evidence = reported.agg(F.sort_array(F.collect_list(
        F.struct(F.col(order_col).alias("o"), text.alias("t")))).alias("ev"))
    # Both sides are single-row aggregates, joined on a constant key.
    return (count.withColumn("k", F.lit(1)).join(evidence.withColumn("k", F.lit(1)), "k")
            .select(F.lit(kind).alias("kind"), "findings",
                    F.transform("ev", lambda x: x["t"]).alias("evidence")))


def anomaly_report(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Per detector kind: whether anything was found, how many findings, and the evidence.

    The daily and product-month inputs are small aggregates of the fact
    tables; each is materialized once with ``checkpoint()`` so the four
    detectors and their top-k cuts do not re-scan the orders and lines.
    """
    t = tables(spark, source)
    work_dir(spark)
    daily = anomaly_daily_input(spark, t, scope).checkpoint()
    peaks = daily_peaks(spark, t, scope, daily_input=daily).where("flagged")
    drops = weekly_drops(spark, t, scope, daily_input=daily).where("flagged")
    growth_all = store_growth_candidates(spark, t, scope, daily_input=daily)
    growth_top = growth_all.orderBy(F.desc("avg_growth_pct"), "store_id").limit(5).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("avg_growth_pct"), "store_id")))
    products = anomaly_product_input(spark, t, scope).checkpoint()
    seasonal_all = product_seasonality_candidates(spark, t, scope, product_input=products)
    seasonal_top = seasonal_all.orderBy(F.desc("variation_pct"), "product_id").limit(5).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("variation_pct"), "product_id")))
    parts = [
        _report("daily_peak", peaks, peaks, "day", F.col("day").cast("string")),
        _report("weekly_drop", drops, drops, "week_start", F.col("week_start").cast("string")),
        _report("store_growth", growth_all, growth_top, "rank",
                F.col("store_id").cast("string")),
        _report("product_seasonality", seasonal_all, seasonal_top, "rank",
                F.col("product_name")),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    detected = F.col("findings") > 0
    found = F.sum(detected.cast("int")).over(Window.partitionBy()).cast("int")
    return report.select("kind", detected.alias("detected"), "findings",
                         F.coalesce("evidence", F.array().cast("array<string>")).alias("evidence"),
                         found.alias("anomalies_found"))


def trend_daily(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Daily revenue, orders and average ticket over all orders."""
    orders = orders_for(tables(spark, source), scope)
    revenue = money_sum("total_amount")
    return orders.groupBy(to_day("created_at").alias("sale_date")).agg(
        revenue.alias("revenue"), F.count(F.lit(1)).alias("orders"),
        (revenue.cast("double") / F.count(F.lit(1))).alias("avg_ticket"))


def trend_weekly(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Weekly revenue and orders, weeks starting Monday."""
    orders = orders_for(tables(spark, source), scope)
    return orders.groupBy(week_start("created_at").alias("week_start")).agg(
        money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))


def trend_product_month(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Monthly quantity and order-total revenue per product, all statuses."""
    lines = counted_lines(tables(spark, source), ["created_at", "total_amount"], scope)
    per = lines.groupBy("product_id", "product_name",
                        month_start("created_at").alias("month")).agg(
        F.sum("quantity").alias("q"), money_sum("total_amount").alias("revenue"))
    return per.select("product_id", "product_name", "month",
                      F.bround("q", 0).cast("bigint").alias("quantity_sold"), "revenue")


def trend_cancellations(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Daily cancelled and total orders."""
    orders = orders_for(tables(spark, source), scope)
    return orders.groupBy(to_day("created_at").alias("cancel_date")).agg(
        F.count_if(F.col("sale_status_desc") == "CANCELLED").alias("cancelled"),
        F.count(F.lit(1)).alias("total"))


def store_anomalies(spark: SparkSession, source, scope: Scope | None = None, threshold: float = 3.5) -> DataFrame:
    """Days on which a store's figures are far from what is usual for that weekday.

    The usual value is the median over the store's same weekdays, and the spread the
    median distance from it, so that the unusual days themselves hardly move either.
    Counts and revenue have a value on every day of the data; mean preparation and
    delivery times only on days with one. A figure that hardly ever changes gives none.
    """
    done, day = is_completed(), F.col("day")
    daily = orders_for(tables(spark, source), scope).groupBy("store_id", to_day("created_at").alias("day")).agg(
        F.count_if(done).cast("double").alias("orders"), money_sum_if(done, "total_amount").cast("double").alias("revenue"),
        F.count_if(is_cancelled()).cast("double").alias("cancelled"),
        *[(F.avg(F.when(done, F.col(f"{kind}_seconds"))) / 60).alias(name)
          for kind, name in (("production", "prep_minutes"), ("delivery", "delivery_minutes"))])
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    # A row per store and calendar day; the span is one row.
    days = daily.select("store_id").distinct().crossJoin(span).select("store_id", F.explode(F.sequence("first", "last")).alias("day"))
    counts = ["orders", "revenue", "cancelled"]
    values = days.join(daily, ["store_id", "day"], "left").fillna(0.0, counts).unpivot(
        ["store_id", "day"], [*counts, "prep_minutes", "delivery_minutes"], "measure", "value").where("value is not null")
    alike = Window.partitionBy("store_id", "measure", F.dayofweek(day))
    values = values.withColumn("usual", F.median("value").over(alike))
    values = values.withColumn("spread", F.median(F.abs(F.col("value") - F.col("usual"))).over(alike)).where("spread >= 0.000001")
    score = 0.6745 * (F.col("value") - F.col("usual")) / F.col("spread")
    return values.withColumn("score", score).where(F.abs("score") >= threshold).select(
        "store_id", "day", "measure", "value", "usual", "score")
