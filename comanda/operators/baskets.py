"""Cross-selling: what to offer with the products already in a basket."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.columns import ratio
from comanda.plans.building import counted_lines
from comanda.plans.scope import Scope
from comanda.session import run_dir
from comanda.sources.tables import tables


def _reaches(part: Column, whole: Column, least: float) -> Column:
    """part / whole >= least, compared exactly."""
    share = Decimal(str(least))
    return part.cast("decimal(19,0)") >= whole.cast("decimal(19,0)") * F.lit(share)


def frequent_sets(spark: SparkSession, baskets: DataFrame, least: int) -> DataFrame:
    """Every set of products (``items``, ascending) found in at least ``least`` baskets, with their number.

    The sets are written to the work folder, as the rules read them more than once.
    """
    total = baskets.count()
    if not total:
        return spark.createDataFrame([], "items array<bigint>, baskets bigint")
    # Half a basket below the bound, so that rounding can't exclude a set that just reaches it.
    growth = FPGrowth(itemsCol="items", minSupport=max(0.0, (least - 0.5) / total))
    found = growth.fit(baskets).freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").alias("baskets"))
    path = run_dir(spark, "frequent-sets")
    found.write.parquet(path)
    return spark.read.parquet(path)


def cross_sell_rules(spark: SparkSession, source, min_support: float = 0.001, min_confidence: float = 0.1,
                     scope: Scope | None = None) -> DataFrame:
    """One row for each set of products and one more product that is often bought with it.

    A basket is the set of an order's products, whatever their quantities. ``support`` is the share
    of all baskets that hold the set and the offer, ``confidence`` that share among the baskets with
    the set, and ``lift`` how many times more often than in all baskets that is. A set and its offer
    are themselves a frequent set, so every rule follows from the frequent sets and their counts.
    """
    t = tables(spark, source)
    lines = counted_lines(t, [], scope, product_name=False)
    path = run_dir(spark, "baskets")
    lines.groupBy("sale_id").agg(F.collect_set("product_id").alias("items")).select("items").write.parquet(path)
    baskets = spark.read.schema("items array<bigint>").parquet(path)
    total = baskets.count()
    least = max(1, math.ceil(Decimal(str(min_support)) * total))
    sets = frequent_sets(spark, baskets, least)
    rules = sets.where(F.size("items") > 1).select("items", F.col("baskets").alias("together"), F.explode("items").alias("offer_id"))
    rules = rules.withColumn("items", F.array_remove("items", F.col("offer_id")))
    offers = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("offer_id"), F.col("baskets").alias("offered"))
    names = t.table("products").select(F.col("id").alias("offer_id"), F.col("name").alias("offer_name"))
    rules = rules.join(sets, "items").where(_reaches(F.col("together"), F.col("baskets"), min_confidence))
    confidence = ratio(F.col("together"), F.col("baskets"))
    return rules.join(offers, "offer_id").join(names, "offer_id").select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("basket_ids"), "offer_id", "offer_name", "together",
        ratio(F.col("together"), F.lit(total)).alias("support"), confidence.alias("confidence"),
        (confidence / ratio(F.col("offered"), F.lit(total))).alias("lift"))
