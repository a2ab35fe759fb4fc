"""Insight payloads: per store and for the whole chain, the CSV text sent to the insight model.

The sales and delivery sections are grouped aggregates with grouping sets, so
their per-store rows and chain-wide rows (store_id null) come from a single scan.
Products count distinct orders, so they are added up once per store and once for
the chain, each where the lines of an order lie together. The
first rows per store are picked with ``row_number() <= n``, which Spark
plans as a partial group limit before the shuffle, so even the chain-wide
group ships only ``n`` rows per task. Rows are rendered to CSV lines with
column expressions and joined per store; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.columns import mean, minutes, money_sum, percentile_minutes, ratio, to_day
from comanda.plans.building import counted_lines, dealt_by, orders_for
from comanda.plans.scope import Scope, child_rows
from comanda.sources.tables import Tables, tables

# Section titles of the payload (daily sales, top products by revenue,
# delivery performance as p90 minutes) and the line shown for an empty frame.
TITLE_SALES = "Vendas agregadas por dia"
TITLE_PRODUCTS = "Top produtos por receita"
TITLE_DELIVERY = "Performance de entrega (p90 minutos)"
NO_DATA = "Sem dados disponíveis no período."


def csv_cell(c: Column) -> Column:
    """A CSV cell: text with a comma, quote or line break is quoted, quotes doubled."""
    text = c.cast("string")
    needs = text.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def _section(rows: DataFrame, columns: list[str], order: list[Column], limit: int,
             name: str) -> DataFrame:
    """Per store: the first ``limit`` rows rendered as CSV lines, and their count."""
    rank = F.row_number().over(Window.partitionBy("store_id").orderBy(*order))
    line = F.concat_ws(",", *[csv_cell(F.col(c)) for c in columns])
    top = rows.withColumn("rn", rank).where(F.col("rn") <= limit)
    return top.groupBy("store_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rn", line.alias("l")))),
                                 lambda x: x["l"]), "\n").alias(f"{name}_lines"),
        F.count(F.lit(1)).cast("int").alias(f"{name}_rows"))


def _render(title: str, columns: list[str], lines: Column) -> Column:
    body = F.when(lines.isNull(), F.lit(NO_DATA)).otherwise(
        F.concat(F.lit(",".join(columns) + "\n"), lines))
    return F.concat(F.lit(f"## {title}\n"), body)


SALES_COLUMNS = ["bucket_day", "orders", "revenue", "items_value", "discounts", "avg_ticket"]
PRODUCT_COLUMNS = ["product_id", "product_name", "revenue", "qty", "orders"]
DELIVERY_COLUMNS = ["bucket_day", "city", "neighborhood", "deliveries", "avg_delivery_minutes",
                    "p90_delivery_minutes"]


def _daily(t: Tables, scope: Scope | None) -> DataFrame:
    orders = orders_for(t, scope, completed=True).withColumn("bucket_day", to_day("created_at"))
    revenue = money_sum("total_amount")
    return orders.groupingSets([["store_id", "bucket_day"], ["bucket_day"]], "store_id",
                               "bucket_day").agg(
        F.count(F.lit(1)).alias("orders"), revenue.alias("revenue"),
        money_sum("total_amount_items").alias("items_value"),
        money_sum("total_discount").alias("discounts"),
        ratio(revenue, F.count(F.lit(1))).alias("avg_ticket"))


def _products(t: Tables, scope: Scope | None) -> DataFrame:
    lines = counted_lines(t, ["store_id"], scope, completed=True)
    measures = [F.sum("total_price").alias("revenue"), F.sum("quantity").alias("qty"),
                F.count_distinct("sale_id").alias("orders")]
    per_store = lines.groupBy("store_id", "product_id", "product_name").agg(*measures)
    chain = lines.groupBy("product_id", "product_name").agg(*measures)
    return per_store.unionByName(chain.withColumn("store_id", F.lit(None).cast("bigint")))


def _hotspots(t: Tables, scope: Scope | None) -> DataFrame:
    orders = (orders_for(t, scope, completed=True).where(F.col("delivery_seconds").isNotNull())
              .select("id", "store_id", "delivery_seconds",
                      to_day("created_at").alias("bucket_day")))
    addresses = child_rows(t, "delivery_addresses", scope).select(
        F.col("sale_id").alias("id"), "city", "neighborhood")
    addresses, orders = dealt_by("id", addresses, orders)
    d = orders.join(addresses, "id")
    keys = ["bucket_day", "city", "neighborhood"]
    return d.groupingSets([["store_id", *keys], keys], "store_id", *keys).agg(
        F.count(F.lit(1)).alias("deliveries"),
        mean(minutes("delivery_seconds")).alias("avg_delivery_minutes"),
        percentile_minutes("delivery_seconds", 0.9).alias("p90_delivery_minutes"))


def insight_payload(spark: SparkSession, source, scope: Scope | None = None,
                    daily_rows: int = 7, product_rows: int = 5,
                    delivery_rows: int = 5) -> DataFrame:
    """Per store (and chain-wide, store_id null) the titled CSV payload of three frames."""
    t = tables(spark, source)
    sales = _section(_daily(t, scope), SALES_COLUMNS, [F.col("bucket_day")], daily_rows, "sales")
    products = _section(_products(t, scope), PRODUCT_COLUMNS,
                        [F.desc("revenue"), F.col("product_id")], product_rows, "product")
    delivery = _section(_hotspots(t, scope), DELIVERY_COLUMNS,
                        [F.desc("p90_delivery_minutes"), F.desc("deliveries"), F.col("bucket_day"),
                         F.asc_nulls_first("city"), F.asc_nulls_first("neighborhood")],
                        delivery_rows, "delivery")
    stores = orders_for(t, scope).select("store_id").distinct().unionByName(
        spark.range(1).select(F.lit(None).cast("bigint").alias("store_id")))
    out = stores
    for part in (sales, products, delivery):
        out = (out.join(part.withColumnRenamed("store_id", "sid"),
                        out["store_id"].eqNullSafe(F.col("sid")), "left").drop("sid"))
    payload = F.concat_ws("\n\n",
                          _render(TITLE_SALES, SALES_COLUMNS, F.col("sales_lines")),
                          _render(TITLE_PRODUCTS, PRODUCT_COLUMNS, F.col("product_lines")),
                          _render(TITLE_DELIVERY, DELIVERY_COLUMNS, F.col("delivery_lines")))
    return out.select("store_id",
                      F.coalesce("sales_rows", F.lit(0)).alias("sales_rows"),
                      F.coalesce("product_rows", F.lit(0)).alias("product_rows"),
                      F.coalesce("delivery_rows", F.lit(0)).alias("delivery_rows"),
                      payload.alias("payload"))
