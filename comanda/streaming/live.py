"""Rollups kept current while both new orders and order changes arrive.

Orders and changes are read as one stream, so one checkpoint covers both. What has
arrived is kept by order day:

- ``orders/``: every order once, as it first arrived;
- ``changes/``: the winning changes of orders that have arrived;
- ``pending-0/`` and ``pending-1/``: changes whose order has not. Each micro-batch
  reads what the one before it left and writes what still waits to the other folder.

A micro-batch stores its rows, works out the days that they touch, and replaces
just those days in every rollup from the stored orders. Each step gives the same
when it runs again: a stored order is not stored twice, a repeated change wins or
loses as before, and days are replaced whole. So batch borders, replays, any order
of arrival and a stop at any point lead to the rollups of a full rebuild.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from comanda.functions.columns import to_day
from comanda.operators.rollups import ROLLUPS
from comanda.session import at_once, run_dir, work_dir
from comanda.sources.tables import Tables, schema_of, tables
from comanda.streaming.changes import CHANGED_COLUMNS, ORDER_COLUMNS, apply_winners, winners

CHANGE_COLUMNS = ["sale_id", "changed_at", "change_id", *CHANGED_COLUMNS]
ORDER_SCHEMA = schema_of("sale_orders")
CHANGE_SCHEMA = StructType([schema_of("order_changes")[c] for c in CHANGE_COLUMNS])

#: The columns that name a row of each rollup; all others are measures.
DIMENSIONS = {"sales_hour": ("store_id", "channel_id"), "product_day": ("product_id", None),
              "delivery_day": ("city", "neighborhood")}
LABELS = ("product_name",)


def on_days(days: list) -> Column:
    """Rows of the given days; None stands for orders without a time."""
    known = F.col("day").isin([d for d in days if d is not None])
    return known | F.col("day").isNull() if None in days else known


def _with_day(schema: StructType) -> StructType:
    return StructType([*schema.fields]).add("day", DateType())


def distinct_days(df: DataFrame) -> set:
    return {row["day"] for row in df.select("day").distinct().collect()}


class LiveRollups:
    """The stored orders and changes, and the rollup tables that follow from them."""

    def __init__(self, spark: SparkSession, source, out_dir: str):
        work_dir(spark)
        self.spark, self.t, self.out_dir = spark, tables(spark, source), out_dir.rstrip("/")

    def _stored(self, name: str, schema: StructType) -> DataFrame:
        """A stored table with its day."""
        return self.spark.read.schema(_with_day(schema)).parquet(f"{self.out_dir}/{name}")

    def _create(self) -> None:
        """Make the folders that are read before anything is written to them."""
        tables = {"orders": ORDER_SCHEMA, "changes": CHANGE_SCHEMA, "pending-0": CHANGE_SCHEMA, "pending-1": CHANGE_SCHEMA}
        tables |= {name: self._rollup_schema(name) for name in ROLLUPS}
        at_once(lambda name: self._append(self.spark.createDataFrame([], _with_day(tables[name])), name), tables)

    def _rollup_schema(self, name: str) -> StructType:
        return StructType([*ROLLUPS[name][0](self.spark, self.t).schema.fields]).add("marker", "boolean")

    def _append(self, df: DataFrame, name: str) -> None:
        """Add rows to a stored table, in few files a day; a day of any size is spread over tasks."""
        df.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(f"{self.out_dir}/{name}")

    def store_orders(self, orders: DataFrame) -> set:
        """Keep the orders that are new, and return the days of all."""
        orders = orders.withColumn("day", to_day("created_at"))
        days = distinct_days(orders)
        if days:
            before = self._stored("orders", ORDER_SCHEMA).where(on_days(list(days))).select("id")
            self._append(orders.dropDuplicates(["id"]).join(before, "id", "left_anti"), "orders")
        return days

    def store_changes(self, changes: DataFrame, batch_id: int) -> set:
        """Keep the changes of known orders by day, the others for later; return the days changed."""
        waiting = self._stored(f"pending-{(batch_id + 1) % 2}", CHANGE_SCHEMA).drop("day")
        wins = winners(waiting.unionByName(changes.select(*CHANGE_COLUMNS))).select(*CHANGE_COLUMNS).persist()
        low, high = wins.agg(F.min("sale_id"), F.max("sale_id")).first()
        # Order ids follow arrival, so their range skips most of the stored files.
        known = self._stored("orders", ORDER_SCHEMA).where(F.col("id").between(low, high)).select(
            F.col("id").alias("sale_id"), "day", F.lit(True).alias("arrived"))
        placed = wins.join(known, "sale_id", "left").persist()
        arrived = placed.where("arrived").drop("arrived")
        days = distinct_days(arrived)
        if days:
            self._append(arrived, "changes")
        (placed.where("arrived is null").drop("arrived").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("day").parquet(f"{self.out_dir}/pending-{batch_id % 2}"))
        placed.unpersist()
        wins.unpersist()
        return days

    def merged(self, days: list) -> DataFrame:
        """The orders of some days with their winning changes."""
        wins = winners(self._stored("changes", CHANGE_SCHEMA).where(on_days(days)))
        return apply_winners(self._stored("orders", ORDER_SCHEMA).where(on_days(days)), wins)

    def _children(self, orders: DataFrame, days: list) -> Tables:
        """The tables as they stand, with these orders; lines and addresses without rows that can't belong to them."""
        low, high = orders.agg(F.min("id"), F.max("id")).first()
        months = [d.replace(day=1) for d in days if d is not None]
        frames = {"sale_orders": orders}
        for name in ("order_lines", "delivery_addresses"):
            rows = self.t.table(name).where(F.col("sale_id").between(low, high))
            by_month = "month" in rows.columns and None not in days
            frames[name] = rows.where(F.col("month").isin(months)) if by_month else rows
        return self.t.with_frames(**frames)

    def refresh(self, days: list) -> None:
        """Replace the given days in every rollup.

        Each day gets a marker row besides its rollup rows, so that a day whose last
        row went is replaced too.
        """
        orders = self.merged(days).persist()
        t = self._children(orders, days)
        markers = self.spark.createDataFrame([(d, True) for d in days], "day date, marker boolean")

        def replace_days(name: str) -> None:
            build, time_col = ROLLUPS[name]
            rows = build(self.spark, t).withColumn("day", F.to_date(time_col)).withColumn("marker", F.lit(False))
            (rows.unionByName(markers, allowMissingColumns=True).repartition("day").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{self.out_dir}/{name}"))

        at_once(replace_days, ROLLUPS)
        orders.unpersist()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        days = self.store_orders(batch.where("new_order is not null").select("new_order.*"))
        days |= self.store_changes(batch.where("new_change is not null").select("new_change.*"), batch_id)
        if days:
            self.refresh(list(days))

    def run(self, orders_path: str | None = None, changes_path: str | None = None, files_per_batch: int | None = None) -> None:
        """Process all orders and changes available now, then stop; a later run goes on from there."""
        def feed(name: str, path: str | None) -> DataFrame:
            reader = self.spark.readStream.schema(schema_of(name))
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            # As a pattern the path may name one file or a folder of part files.
            return reader.parquet(path or f"{self.t.path}/{{{name}.parquet}}")

        self._create()
        orders = feed("sale_orders", orders_path).select(F.struct(*ORDER_COLUMNS).alias("new_order"))
        changes = feed("order_changes", changes_path).select(F.struct(*CHANGE_COLUMNS).alias("new_change"))
        query = (orders.unionByName(changes, allowMissingColumns=True).writeStream.foreachBatch(self.apply_batch)
                 .option("checkpointLocation", f"{self.out_dir}/_checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def read(self, name: str) -> DataFrame:
        """A rollup with the columns of its full rebuild."""
        return self._stored(name, self._rollup_schema(name)).where("not marker").drop("marker", "day")


def long_form(name: str, wide: DataFrame) -> DataFrame:
    """One row for each measure of a rollup's row: rollup, bucket, dim1, dim2, measure, value."""
    time_col = ROLLUPS[name][1]
    first, second = (F.col(c) if c else F.lit(None) for c in DIMENSIONS[name])
    measures = [c for c in wide.columns if c not in (time_col, *DIMENSIONS[name], *LABELS)]
    named = wide.select(F.col(time_col).cast("timestamp_ntz").alias("bucket"), first.cast("string").alias("dim1"),
                        second.cast("string").alias("dim2"), *[F.col(m).cast("double").alias(m) for m in measures])
    return named.unpivot(["bucket", "dim1", "dim2"], measures, "measure", "value").select(
        F.lit(name).alias("rollup"), "bucket", "dim1", "dim2", "measure", "value")


def stream_live_rollups(spark: SparkSession, source, out_dir: str | None = None, orders_path: str | None = None,
                        changes_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The hourly, product and delivery rollups of all orders and changes that have arrived.

    Both feeds are streams; nothing is loaded beforehand. Lines, products and
    addresses are read as they stand. ``out_dir`` holds the state, so a second call with
    it goes on where the first stopped. Returns one row per rollup row and measure.
    """
    live = LiveRollups(spark, source, out_dir or run_dir(spark, "stream_live_rollups"))
    live.run(orders_path, changes_path, files_per_batch)
    return reduce(DataFrame.unionByName, [long_form(name, live.read(name)) for name in ROLLUPS])
