"""Exact delivery percentiles of any period, from a table of counts per duration.

Percentiles of days can't be merged into those of a month, but counts can. The
table holds, for every day and status, how many deliveries took each number of
seconds, per store and per area. A delivery lasts a whole number of seconds, so the
table grows with the days, not with the orders, and every later question reads it
instead of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.columns import COMPLETED, date_literal, month_start, to_day, week_start
from comanda.plans.building import deliveries
from comanda.session import job_dir
from comanda.sources.tables import Tables, tables

_KEYS = ("day", "status", "level", "dim1", "dim2", "delivery_seconds")


def delivery_counts(t: Tables) -> DataFrame:
    """Deliveries per day, status and duration, for stores and for areas.

    A delivery counts once for its store, and once for each of its address rows.
    """
    made = deliveries(t, cols=("created_at", "sale_status_desc", "store_id"))
    made = made.withColumn("day", to_day("created_at")).withColumnRenamed("sale_status_desc", "status")
    addresses = t.table("delivery_addresses").select(F.col("sale_id").alias("id"), "city", "neighborhood")
    by_store = made.withColumn("level", F.lit("store")).withColumn("dim1", F.col("store_id").cast("string")).withColumn(
        "dim2", F.lit(None).cast("string"))
    by_area = made.join(addresses, "id").withColumn("level", F.lit("area")).withColumnRenamed("city", "dim1").withColumnRenamed(
        "neighborhood", "dim2")
    return by_store.select(*_KEYS).unionByName(by_area.select(*_KEYS)).groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("deliveries"))


def write_delivery_counts(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Replace the table of counts, in month partitions, and read it back."""
    t = tables(spark, source)
    path = f"{out_dir or job_dir(spark, 'delivery_counts', t.path)}/delivery_counts"
    (delivery_counts(t).withColumn("month", month_start("day")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("month").parquet(path))
    return spark.read.parquet(path)


def percentiles_of_counts(counts: DataFrame, status: str | None = COMPLETED, start: dt.date | None = None,
                          end: dt.date | None = None) -> DataFrame:
    """Count, mean and percentiles per day, week, month and over the whole period, from the table alone.

    ``start`` counts, ``end`` doesn't. Weeks begin on Monday. Each is given for the chain, every
    store and every area.
    """
    if status is not None:
        counts = counts.where(F.col("status") == F.lit(status))
    if start is not None:
        counts = counts.where((F.col("day") >= date_literal(start)) & (F.col("month") >= F.trunc(date_literal(start), "month")))
    if end is not None:
        counts = counts.where((F.col("day") < date_literal(end)) & (F.col("month") <= date_literal(end)))
    nothing = F.lit(None).cast("string")
    own = F.struct("level", "dim1", "dim2")
    chain = F.struct(F.lit("chain").alias("level"), nothing.alias("dim1"), nothing.alias("dim2"))
    # Stores add up to the chain; areas don't, as a delivery can have several addresses or none.
    groups = F.when(F.col("level") == "store", F.array(own, chain)).otherwise(F.array(own))
    days = counts.withColumn("group", F.explode(groups)).groupBy("day", "group", "delivery_seconds").agg(F.sum("deliveries").alias("n"))
    periods = F.array(*[F.struct(F.lit(name).alias("period"), first.alias("first_day")) for name, first in (
        ("day", F.col("day")), ("week", week_start("day")), ("month", month_start("day")), ("all", F.lit(None).cast("date")))])
    times = F.percentile("delivery_seconds", [0.5, 0.9, 0.95], F.col("n"))
    out = days.select(F.inline(periods), "group.*", "delivery_seconds", "n").groupBy(
        "period", "first_day", "level", "dim1", "dim2").agg(
        F.sum("n").alias("deliveries"), F.sum(F.col("delivery_seconds") * F.col("n")).alias("seconds"), times.alias("times"))
    return out.select("period", "first_day", "level", "dim1", "dim2", "deliveries",
                      (F.col("seconds") / F.col("deliveries") / 60).alias("avg_minutes"),
                      *[(F.col("times")[i] / 60).alias(f"p{p}_minutes") for i, p in enumerate((50, 90, 95))])


def delivery_percentile_history(spark: SparkSession, source, status: str | None = COMPLETED, start: dt.date | None = None,
                                end: dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the table of counts and answer from it; see ``percentiles_of_counts``."""
    return percentiles_of_counts(write_delivery_counts(spark, source, out_dir), status, start, end)
