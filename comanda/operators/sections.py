"""The dashboard's six sections as JSON documents, per store and for the whole chain.

Every fact table is read once and summed per store first. The chain's figures
then come from those sums: an order belongs to one store, so counts and amounts add
up, and delivery times keep their number of orders per duration, from which exact
percentiles of any union of stores follow. No order is handled once per document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.columns import (is_cancelled, is_completed, money_sum, money_sum_if, pct, ratio, round_half_even,
                                       to_day, weekday0)
from comanda.operators.finance import completed_payments
from comanda.operators.products import addons_per_line
from comanda.plans.building import counted_lines, deliveries_at_addresses, orders_for
from comanda.plans.scope import Scope
from comanda.session import work_dir
from comanda.sources.tables import Tables, tables

#: The arrays of each section, in the names that the dashboard gives them.
SECTIONS = {
    "entregas": ("top_slow_cities",),
    "vendas": ("daily_sales", "weekday_sales"),
    "operacoes": ("store_performance",),
    "produtos": ("top_products", "most_customized"),
    "lojas": ("stores",),
    "financeiro": ("summary", "payment_mix", "daily_trend"),
}


def _owned(sums: DataFrame, keys: list[str], *totals: Column) -> DataFrame:
    """Totals by ``keys`` for every store and, with a null ``owner``, for all stores."""
    sums = sums.withColumnRenamed("store_id", "owner")
    return sums.groupingSets([["owner", *keys], keys], "owner", *keys).agg(*totals)


def _array(name: str, rows: DataFrame, columns: list[Column | str], order: list[Column | str], limit: int | None = None) -> DataFrame:
    """Each owner's rows as one JSON array: owner, array, json, records."""
    ranked = rows.withColumn("place", F.row_number().over(Window.partitionBy("owner").orderBy(*order)))
    if limit is not None:
        ranked = ranked.where(F.col("place") <= limit)
    items = F.sort_array(F.collect_list(F.struct("place", F.struct(*columns).alias("item"))))
    return ranked.groupBy("owner").agg(items.alias("items")).select(
        "owner", F.lit(name).alias("array"),
        F.to_json(F.transform("items", lambda x: x["item"]), {"ignoreNullFields": "false"}).alias("json"),
        F.size("items").cast("bigint").alias("records"))


def _order_arrays(t: Tables, days: DataFrame) -> list[DataFrame]:
    """The arrays that follow from sums per store and day."""
    revenue, orders = money_sum("revenue").alias("revenue"), F.sum("orders").alias("orders")
    daily = _owned(days, ["sale_date"], revenue, orders)
    weekly = _owned(days.withColumn("weekday", weekday0(F.col("sale_date"))), ["weekday"], revenue, orders)
    paid = days.where("paid_orders > 0")
    net = (money_sum("gross") - money_sum("discounts")).cast("decimal(20,2)").alias("net_revenue")
    trend = _owned(paid, ["sale_date"], money_sum("gross").alias("gross_revenue"), net, F.sum("paid_orders").alias("orders"))
    summary = _owned(days, [], money_sum("gross").alias("gross_revenue"), net, money_sum("discounts").alias("total_discounts"),
                     money_sum("services").alias("service_fees"), money_sum("deliveries").alias("delivery_fees"),
                     ratio(money_sum("gross"), F.sum("paid_orders")).alias("avg_ticket"), F.sum("paid_orders").alias("total_orders"))
    names = t.table("stores").select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))
    stores = days.groupBy("store_id").agg(
        revenue, orders, F.sum("cancelled").alias("cancelled"),
        ratio(F.sum("prep_seconds"), F.sum("prepared") * 60, None).alias("avg_prep_time")).join(names, "store_id")
    # A store is listed in its own document and in the chain's.
    stores = stores.withColumn("owner", F.explode(F.array(F.col("store_id"), F.lit(None).cast("bigint"))))
    stores = stores.withColumn("cancellation_rate", pct(F.col("cancelled"), F.col("orders")))
    return [
        _array("daily_sales", daily, ["sale_date", "revenue", "orders"], ["sale_date"]),
        _array("weekday_sales", weekly, ["weekday", "revenue", "orders"], ["weekday"]),
        _array("daily_trend", trend, [F.col("sale_date").alias("date"), "gross_revenue", "net_revenue", "orders"], ["sale_date"]),
        _array("summary", summary, [c for c in summary.columns if c != "owner"], ["owner"]),
        _array("stores", stores, ["store_id", "store_name", "revenue", "orders", ratio(F.col("revenue"), F.col("orders")).alias("avg_ticket"),
                                  "cancelled"], [F.desc("revenue"), "store_id"]),
        _array("store_performance", stores, ["store_id", "store_name", "avg_prep_time", "cancelled", F.col("orders").alias("total_orders"),
                                             "cancellation_rate"], [F.desc("cancellation_rate"), "store_id"], 10)]


def _days(t: Tables, scope: Scope) -> DataFrame:
    """Everything that the sections need of the orders, summed per store and day."""
    done = is_completed()
    prepared = F.when(done, F.col("production_seconds"))
    return orders_for(t, scope).groupBy("store_id", to_day("created_at").alias("sale_date")).agg(
        money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"), F.count_if(is_cancelled()).alias("cancelled"),
        money_sum_if(done, "total_amount").alias("gross"), money_sum_if(done, "total_discount").alias("discounts"),
        money_sum_if(done, "service_tax_fee").alias("services"), money_sum_if(done, "delivery_fee").alias("deliveries"),
        F.count_if(done).alias("paid_orders"), F.sum(prepared).alias("prep_seconds"), F.count(prepared).alias("prepared"))


def _delivery_array(t: Tables, scope: Scope) -> DataFrame:
    seconds = deliveries_at_addresses(t, scope, cols=("store_id",), how="left").groupBy("store_id", "city", "delivery_seconds").agg(
        F.count(F.lit(1)).alias("n"))
    times = F.sum(F.col("delivery_seconds") * F.col("n"))
    cities = _owned(seconds, ["city"], (F.percentile("delivery_seconds", F.lit(0.9), F.col("n")) / 60.0).alias("city_p90"),
                    ratio(times, F.sum("n") * 60).alias("avg_delivery_time"), F.sum("n").alias("total_deliveries"))
    return _array("top_slow_cities", cities, ["city", "city_p90", "avg_delivery_time", "total_deliveries",
                                              F.col("city").isNotNull().cast("int").alias("unique_cities")],
                  [F.desc("city_p90"), F.asc_nulls_first("city")], 10)


def _product_arrays(t: Tables, scope: Scope) -> list[DataFrame]:
    lines = counted_lines(t, ["store_id"], scope).withColumnRenamed("id", "line_id").join(addons_per_line(t, scope), "line_id", "left")
    sold = lines.groupBy("store_id", "product_id", "product_name").agg(
        F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"), F.sum("addons").alias("addons")).checkpoint()
    products = _owned(sold, ["product_id", "product_name"], F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
                      F.sum("addons").alias("customization_count"))
    whole = round_half_even(F.col("units"))
    return [_array("top_products", products, ["product_id", "product_name", whole.alias("total_sold"), "revenue"],
                   [F.desc(whole), F.desc("units"), "product_id"], 20),
            _array("most_customized", products.where("customization_count > 0"), ["product_id", "product_name", "customization_count"],
                   [F.desc("customization_count"), "product_id"], 10)]


def _payment_array(t: Tables, scope: Scope) -> DataFrame:
    types = t.table("payment_types").select(F.col("id").alias("payment_type_id"), F.col("description").alias("payment_type"))
    paid = completed_payments(t, scope).join(types, "payment_type_id").groupBy("store_id", "payment_type").agg(
        F.count_distinct("sale_id").alias("orders"), money_sum("value").alias("revenue"), F.count("value").alias("n"))
    mix = _owned(paid, ["payment_type"], F.sum("orders").alias("order_count"), money_sum("revenue").alias("revenue"),
                 ratio(money_sum("revenue"), F.sum("n"), None).alias("avg_value"))
    return _array("payment_mix", mix, ["payment_type", "order_count", "revenue", "avg_value"], [F.desc("revenue"), "payment_type"])


def section_payloads(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """One JSON document for each section and store, and for each section over all stores (``store_id`` null).

    A document has the scope's ``period`` and the section's arrays, each with one object
    per row of the dashboard query that it is named for. Arrays without rows are empty;
    ``records`` counts the objects. Only stores with orders in scope have documents.
    """
    work_dir(spark)
    t, scope = tables(spark, source), scope or Scope()
    # Small, and read by seven arrays: written once instead of summed again for each.
    days = _days(t, scope).checkpoint()
    arrays = [*_order_arrays(t, days), _delivery_array(t, scope), *_product_arrays(t, scope), _payment_array(t, scope)]
    owners = days.select("store_id").distinct().unionByName(spark.createDataFrame([(None,)], "store_id long"))
    known = spark.createDataFrame([(s, i, a) for s, names in SECTIONS.items() for i, a in enumerate(names)],
                                  "section string, place int, array string")
    found = reduce(DataFrame.unionByName, arrays)
    every = owners.crossJoin(known).join(found, found["owner"].eqNullSafe(owners["store_id"]) & (found["array"] == known["array"]), "left")
    member = F.concat(F.lit('"'), known["array"], F.lit('":'), F.coalesce("json", F.lit("[]")))
    members = F.transform(F.sort_array(F.collect_list(F.struct("place", member.alias("text")))), lambda x: x["text"])
    bounds = F.to_json(F.struct(*[F.lit(None if d is None else str(d)).cast("string").alias(n)
                                  for n, d in (("start", scope.start), ("end", scope.end))]), {"ignoreNullFields": "false"})
    payload = F.concat(F.lit('{"period":'), bounds, F.lit(","), F.array_join(members, ","), F.lit("}"))
    return every.groupBy("section", "store_id").agg(F.coalesce(F.sum("records"), F.lit(0)).alias("records"), payload.alias("payload"))
