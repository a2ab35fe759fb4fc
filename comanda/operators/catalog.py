"""Pickers and lookups: stores, channels, channel-store pairs, sample orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.plans.building import orders_for
from comanda.plans.scope import Scope
from comanda.sources.tables import tables

# Channel names that mark in-person service (counter, in person, physical
# store, dining room); the delivery page leaves them out.
IN_PERSON_MARKERS = ["balcão", "presencial", "loja física", "salão"]


def list_stores(spark: SparkSession, source, legacy: bool = False) -> DataFrame:
    """Every store (inactive included) with its place in name order (legacy: id order)."""
    stores = tables(spark, source).stores
    order = [F.col("id")] if legacy else [F.col("name"), F.col("id")]
    # The window runs over the store dimension, whose size is fixed.
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return (stores.select("id", "name", "city", "state", "is_active",
                          position.alias("position")).orderBy("position"))


def channel_store_pairs(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Every channel and store pair that ever sold, with names and a ``channel:store`` key."""
    t = tables(spark, source)
    pairs = orders_for(t, scope).select("channel_id", "store_id").distinct()
    channels = t.table("channels").select(F.col("id").alias("channel_id"),
                                        F.col("name").alias("channel_name"))
    stores = t.table("stores").select(F.col("id").alias("store_id"),
                                    F.col("name").alias("store_name"))
    return (pairs.join(channels, "channel_id", "left").join(stores, "store_id", "left")
            .select("channel_id", "store_id", "channel_name", "store_name",
                    F.concat_ws(":", F.col("channel_id").cast("string"),
                                F.col("store_id").cast("string")).alias("pair_key")))


def list_stores_legacy(spark: SparkSession, source) -> DataFrame:
    """Every store in id order (the legacy picker)."""
    return list_stores(spark, source, legacy=True)


def list_channels(spark: SparkSession, source) -> DataFrame:
    """Every channel in id order, with its name, description and type (the legacy list)."""
    channels = tables(spark, source).channels
    return channels.select("id", "name", "description", "type").orderBy("id")


def find_channels(spark: SparkSession, source, name: str | None = None,
                  delivery_only: bool = True) -> DataFrame:
    """Channels whose lower-cased name contains a fragment; optionally delivery ones only."""
    channels = tables(spark, source).channels
    lowered = F.lower(F.col("name"))
    cond = F.lit(True)
    if name:
        cond = cond & lowered.contains(F.lower(F.lit(name)))
    if delivery_only:
        for marker in IN_PERSON_MARKERS:
            cond = cond & ~lowered.contains(F.lit(marker))
    return channels.where(cond).select("id", "name", "type")


def multi_line_sales(spark: SparkSession, source, min_lines: int = 2,
                     limit: int = 5) -> DataFrame:
    """Sample completed orders with at least ``min_lines`` lines, smallest ids first.

    With no such order, the completed order with the smallest id is given.
    One top-k pick puts the orders with enough lines first; the final choice
    runs over at most ``limit`` rows.
    """
    t = tables(spark, source)
    counts = t.order_lines.groupBy("sale_id").agg(F.count(F.lit(1)).alias("line_count"))
    completed = orders_for(t, None, completed=True).select(
        F.col("id").alias("sale_id"), "created_at", "total_amount")
    with_counts = completed.join(counts, "sale_id", "left").withColumn(
        "line_count", F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint"))
    enough = F.col("line_count") >= min_lines
    picks = with_counts.orderBy(F.desc(enough), "sale_id").limit(limit)
    smallest = F.min(F.struct(~enough, F.col("sale_id"))).over(Window.partitionBy())
    chosen = picks.withColumn("smallest", smallest).where(enough | (F.col("sale_id") == F.col("smallest.sale_id")))
    return chosen.select("sale_id", "line_count", "created_at", "total_amount").orderBy("sale_id")
