"""Order documents: each order with its lines, add-ons, payments and address.

Every child table is grouped by its parent key on its own (add-ons per
line, lines per order, payments per order, addresses per order) and then
joined once on the key, instead of looking rows up order by order. A
document is one output row per order, as large as that order itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.plans.building import orders_for
from comanda.plans.scope import Scope, child_rows
from comanda.sources.tables import Tables, tables


def addon_kind(price: Column) -> Column:
    """Added when it costs extra, removed when it gives money back, else free."""
    return (F.when(price > 0, F.lit("added")).when(price < 0, F.lit("removed"))
            .otherwise(F.lit("free")))


def total_seconds() -> Column:
    """Preparation plus delivery time; null when either is missing or 0."""
    known = (F.col("production_seconds") != 0) & (F.col("delivery_seconds") != 0)
    return F.when(known, F.col("production_seconds") + F.col("delivery_seconds"))


def chosen_tables(t: Tables, sale_ids: Sequence[int] | None) -> Tables:
    """The tables with the given orders and the rows that can belong to them; all for None.

    In a store partitioned by order month, the orders' months are looked up first, and
    only those of lines, add-ons, payments and addresses are read.
    """
    if sale_ids is None:
        return t
    ids = list(dict.fromkeys(sale_ids))
    orders = t.sale_orders.where(F.col("id").isin(ids))
    frames = {"sale_orders": orders}
    months = [r["month"] for r in orders.select("month").distinct().collect()] if "month" in orders.columns else []
    for name in ("order_lines", "line_addons", "payments", "delivery_addresses"):
        rows = t.table(name)
        if "month" in rows.columns and "month" in orders.columns:
            rows = rows.where(F.col("month").isin(months))
        frames[name] = rows.where(F.col("sale_id").isin(ids)) if "sale_id" in rows.columns else rows
    return t.with_frames(**frames)


def sale_documents(spark: SparkSession, source, scope: Scope | None = None,
                   sale_ids: Sequence[int] | None = None) -> DataFrame:
    """One row per order in scope: header, nested lines with add-ons, payments, one address.

    Lines and add-ons are ordered by id inside the document; the address is
    the order's address row with the smallest id; ``total_seconds`` adds
    preparation and delivery time (null when either is missing or 0). With
    ``sale_ids`` only those orders are read.
    """
    t = chosen_tables(tables(spark, source), sale_ids)
    items = t.table("addon_items").select(F.col("id").alias("item_id"),
                                        F.col("name").alias("item_name"))
    addons = (child_rows(t, "line_addons", scope).where("line_id is not null").join(items, "item_id", "left")
              .groupBy("line_id").agg(F.sort_array(F.collect_list(F.struct(
                  F.col("id").alias("addon_id"), "item_name", "quantity", "price", "additional_price",
                  addon_kind(F.col("additional_price")).alias("kind"),
                  "parent_addon_id"))).alias("addons")))
    products = t.table("products").select(F.col("id").alias("product_id"),
                                        F.col("name").alias("product_name"))
    lines = (child_rows(t, "order_lines", scope).where("sale_id is not null").withColumnRenamed("id", "line_id")
             .join(addons, "line_id", "left").join(products, "product_id", "left")
             .groupBy("sale_id").agg(F.sort_array(F.collect_list(F.struct(
                 "line_id", "product_id", "product_name", "quantity", "base_price",
                 "total_price", "observations",
                 F.coalesce("addons", F.array().cast(addons.schema["addons"].dataType))
                 .alias("addons")))).alias("lines")))
    types = t.table("payment_types").select(F.col("id").alias("payment_type_id"),
                                          F.col("description").alias("payment_type"))
    payments = (child_rows(t, "payments", scope).where("sale_id is not null").join(types, "payment_type_id", "left").groupBy("sale_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("id").alias("payment_id"), "payment_type", "value", "is_online",
            "currency"))).alias("payments")))
    addresses = child_rows(t, "delivery_addresses", scope).where("sale_id is not null").groupBy("sale_id").agg(F.min(F.struct(
        F.col("id").alias("address_id"), "street", "number", "complement", "neighborhood",
        "city", "state", "postal_code", "latitude", "longitude")).alias("address"))
    stores = t.table("stores").select(F.col("id").alias("store_id"),
                                    F.col("name").alias("store_name"))
    channels = t.table("channels").select(F.col("id").alias("channel_id"),
                                        F.col("name").alias("channel_name"))
    orders = orders_for(t, scope).withColumnRenamed("id", "sale_id")
    docs = (orders.join(stores, "store_id", "left").join(channels, "channel_id", "left")
            .join(lines, "sale_id", "left").join(payments, "sale_id", "left")
            .join(addresses, "sale_id", "left"))
    return docs.select(
        "sale_id", "created_at", "store_id", "store_name", "channel_id", "channel_name",
        "sale_status_desc", "customer_name", "total_amount_items", "total_discount",
        "delivery_fee", "service_tax_fee", "total_amount",
        F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType)).alias("lines"),
        F.coalesce("payments", F.array().cast(payments.schema["payments"].dataType))
        .alias("payments"),
        "address", total_seconds().cast("bigint").alias("total_seconds"))


def _named(t: Tables, name: str, key: str, label: str) -> DataFrame:
    """A dimension as ``key`` and ``label``."""
    column = "description" if name == "payment_types" else "name"
    return t.table(name).select(F.col("id").alias(key), F.col(column).alias(label))


def sale_documents_flat(spark: SparkSession, source, sale_ids: Sequence[int] | None = None,
                        scope: Scope | None = None) -> DataFrame:
    """The parts of every order's document, one row each: header, lines, add-ons, payments and address.

    Parts of unknown products, items or payment types are left out, as are orders of
    unknown stores or channels. The parts are put together first and meet their
    order once, so each fact table is shuffled by order only once.
    """
    t = chosen_tables(tables(spark, source), sale_ids)
    known = child_rows(t, "order_lines", scope).join(_named(t, "products", "product_id", "label"), "product_id")
    lines = known.select("sale_id", F.lit("line").alias("part"), F.col("id").alias("part_id"), "label",
                         F.col("observations").alias("detail"), "quantity", F.col("total_price").alias("amount"))
    addons = (child_rows(t, "line_addons", scope).join(_named(t, "addon_items", "item_id", "label"), "item_id")
              .join(known.select("sale_id", F.col("id").alias("line_id")), "line_id"))
    addons = addons.select("sale_id", F.lit("addon").alias("part"), F.col("id").alias("part_id"),
                           F.coalesce("parent_addon_id", "line_id").alias("parent_id"), "label", "quantity",
                           F.col("additional_price").alias("amount"), addon_kind(F.col("additional_price")).alias("mark"))
    payments = child_rows(t, "payments", scope).withColumnRenamed("description", "detail").join(
        _named(t, "payment_types", "payment_type_id", "label"), "payment_type_id")
    payments = payments.select("sale_id", F.lit("payment").alias("part"), F.col("id").alias("part_id"), "label", "detail",
                               F.col("value").cast("double").alias("amount"))
    first = F.min(F.struct("id", F.col("city").alias("label"), F.col("street").alias("detail"))).alias("first")
    addresses = child_rows(t, "delivery_addresses", scope).where("sale_id is not null").groupBy("sale_id").agg(first).select(
        "sale_id", F.lit("address").alias("part"), F.col("first.id").alias("part_id"), "first.label", "first.detail")
    orders = orders_for(t, scope).withColumnRenamed("id", "sale_id")
    headers = orders.select("sale_id", F.lit("order").alias("part"), F.col("sale_id").alias("part_id"),
                            F.col("total_amount").cast("double").alias("amount"))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [addons, lines, payments, addresses, headers])
    orders = orders.join(_named(t, "stores", "store_id", "store_name"), "store_id").join(
        _named(t, "channels", "channel_id", "channel_name"), "channel_id")
    own = ["store_name", "channel_name", "customer_name", "created_at", "sale_status_desc"]
    return parts.join(orders.select("sale_id", *own, total_seconds().alias("total_seconds")), "sale_id").select(
        "sale_id", "part", "part_id", "parent_id", "label", "detail", "quantity", "amount", "mark", *own, "total_seconds")
