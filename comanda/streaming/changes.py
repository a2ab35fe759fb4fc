"""The order change feed: batch merge and Structured Streaming maintenance.

Each change carries the full new value of five order columns. An order's
state is decided by its winning change, the one with the greatest
``(changed_at, change_id)``. Taking that maximum is commutative and
idempotent, so arrival order, micro-batch boundaries, exact replays and a
batch re-run after a restart all give the same state.

The stream keeps one small state table, the winning changes of every batch,
partitioned by batch and the order's month. Every micro-batch (``foreachBatch``):

1. folds its changes into per-order winners (partial aggregation, so an
   order changed many times costs one row per task);
2. finds the months of the touched orders by joining the order keys,
   ignoring changes of unknown orders;
3. writes them to a folder of its own batch number, by month, so that a batch
   run again after a stop replaces only its own changes;
4. recomputes the maintained tables (merged orders and any rollups) for
   the touched months and replaces those month partitions (a month left
   without rows is emptied).

A maintained table that does not exist yet is built in full by the first
micro-batch, from the state that it leaves.

Late rows are never dropped: a change weeks late simply re-opens its month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.columns import month_start
from comanda.session import job_dir, run_dir, work_dir
from comanda.sources.tables import Tables, schema_of, tables

CHANGED_COLUMNS = ["sale_status_desc", "total_amount", "total_discount", "production_seconds",
                   "delivery_seconds"]
#: The folder in which Spark keeps the rows without a month.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
ORDER_COLUMNS = schema_of("sale_orders").fieldNames()


def winners(changes: DataFrame, keys: tuple[str, ...] = ("sale_id",)) -> DataFrame:
    """The winning change per order: greatest (changed_at, change_id); copies count once.

    ``keys`` may add columns that depend on the order alone (its month).
    """
    best = F.max(F.struct("changed_at", "change_id", *CHANGED_COLUMNS)).alias("w")
    return changes.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"w.{c}").alias(c) for c in ["changed_at", "change_id",
                                                    *CHANGED_COLUMNS]])


def apply_winners(orders: DataFrame, wins: DataFrame) -> DataFrame:
    """Orders with their winner's values (nulls included) and ``last_change_id``."""
    w = wins.select(F.col("sale_id").alias("id"), F.col("change_id").alias("last_change_id"),
                    *[F.col(c).alias(f"new_{c}") for c in CHANGED_COLUMNS])
    merged = orders.join(w, "id", "left")
    has = F.col("last_change_id").isNotNull()
    cols = [F.when(has, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c)
            if c in CHANGED_COLUMNS else F.col(c) for c in ORDER_COLUMNS]
    return merged.select(*cols, "last_change_id")


def upsert_order_changes(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Merge the whole change feed into the orders and write the merged order table.

    The table is written partitioned by order month, replacing the previous
    version; the result is read back from it (one row per order).
    """
    t = tables(spark, source)
    merged = apply_winners(t.sale_orders, winners(t.order_changes))
    out_dir = out_dir or job_dir(spark, "order_upsert", t.path)
    (merged.withColumn("month", month_start("created_at")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("month")
     .parquet(f"{out_dir}/orders"))
    return spark.read.parquet(f"{out_dir}/orders").select(*ORDER_COLUMNS, "last_change_id")


# --- streaming --------------------------------------------------------------

View = Callable[[SparkSession, Tables], DataFrame]


def merged_orders_view(spark: SparkSession, t: Tables) -> DataFrame:
    return t.sale_orders.withColumn("month", month_start("created_at"))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def in_months(month: Column, months: list) -> Column:
    """True for the given months; None stands for orders without a time."""
    known = month.isin([m for m in months if m is not None])
    return known | month.isNull() if None in months else known


def _restrict_months(t: Tables, months: list | None) -> Tables:
    """Fact tables limited to the given order months where they carry a month column."""
    if months is None:
        return t
    limited = {}
    for name in ("sale_orders", "order_lines", "line_addons", "payments", "delivery_addresses"):
        if not t.has(name):
            continue
        df = t.table(name)
        if "month" in df.columns:
            limited[name] = df.where(in_months(F.col("month"), months))
        elif name == "sale_orders":
            limited[name] = df.where(in_months(month_start("created_at"), months))
    return t.with_frames(**limited)


def _merged_tables(spark: SparkSession, t: Tables, wins_path: str,
                   months: list | None) -> Tables:
    """Tables whose orders carry the stored winners (only ``months`` when given)."""
    scoped = _restrict_months(t, months)
    if not _exists(spark, wins_path):
        # No change applied yet: the orders are their own merged state.
        unchanged = scoped.sale_orders.select(
            *ORDER_COLUMNS, F.lit(None).cast("bigint").alias("last_change_id"))
        return scoped.with_frames(sale_orders=unchanged)
    wins = spark.read.parquet(wins_path)
    if months is not None:
        wins = wins.where(in_months(F.col("month"), months))
    merged = apply_winners(scoped.sale_orders, winners(wins))
    return scoped.with_frames(sale_orders=merged)


def _write_view(df: DataFrame, path: str, dynamic: bool) -> None:
    mode = "dynamic" if dynamic else "static"
    (df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("month")
     .parquet(path))


def _replace_months(df: DataFrame, path: str, months: list) -> None:
    """Replace the given month partitions of a maintained table with ``df``'s rows.

    Each touched month is first overwritten empty, then the new rows are
    appended, so a month left without rows is emptied too (a dynamic
    overwrite would keep its old files). A failed batch is re-run by the
    stream and repeats both steps, so no rows are doubled.
    """
    empty = df.limit(0).drop("month")
    for month in months:
        folder = NO_MONTH if month is None else month.isoformat()
        empty.write.mode("overwrite").parquet(f"{path}/month={folder}")
    df.write.mode("append").partitionBy("month").parquet(path)


class ChangeFeedMaintainer:
    """Keeps month-partitioned tables current from the order change feed.

    ``views`` maps a table name to a function building it (with a ``month``
    column) from a ``Tables`` whose orders already carry the changes.
    """

    def __init__(self, spark: SparkSession, source, views: dict[str, View], out_dir: str,
                 changes_path: str | None = None, files_per_batch: int | None = None):
        self.spark = spark
        work_dir(spark)
        self.t = tables(spark, source)
        self.views = views
        self.out_dir = out_dir.rstrip("/")
        self.changes_path = changes_path
        self.files_per_batch = files_per_batch
        self.wins_path = f"{self.out_dir}/winners"

    def view_path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def initialize(self) -> None:
        """Build in full every maintained table that does not exist yet.

        The first micro-batch builds them from the state that it leaves; a feed
        without changes leaves that to the end of the run.
        """
        missing = [n for n in self.views if not _exists(self.spark, self.view_path(n))]
        if not missing:
            return
        merged = _merged_tables(self.spark, self.t, self.wins_path, None)
        if len(missing) > 1:
            merged = merged.with_frames(sale_orders=merged.sale_orders.checkpoint())
        for name in missing:
            _write_view(self.views[name](self.spark, merged), self.view_path(name), dynamic=False)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch_wins = winners(batch).checkpoint()
        low, high = batch_wins.agg(F.min("sale_id"), F.max("sale_id")).first()
        if low is None:
            return
        # Order ids follow arrival, so on a store clustered by order time the
        # id range of the batch skips most row groups of the order keys.
        order_months = (self.t.sale_orders.where(F.col("id").between(low, high))
                        .select(F.col("id").alias("sale_id"),
                                month_start("created_at").alias("month")))
        fresh = batch_wins.join(order_months, "sale_id").checkpoint()
        months = [r["month"] for r in fresh.select("month").distinct().collect()]
        if not months:
            return
        # Each batch lands in its own folder: a batch that is stopped and run again
        # replaces only its own changes, and earlier ones are never rewritten.
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month")
         .parquet(f"{self.wins_path}/batch={batch_id}"))
        existing = [n for n in self.views if _exists(spark, self.view_path(n))]
        self.initialize()
        if not existing:
            return
        merged = _merged_tables(spark, self.t, self.wins_path, months)
        if len(existing) > 1:
            # Several tables read the same merged orders: materialize them once.
            merged = merged.with_frames(sale_orders=merged.sale_orders.checkpoint())
        for name in existing:
            _replace_months(self.views[name](spark, merged), self.view_path(name), months)

    def run(self, checkpoint: str | None = None) -> None:
        """Process every change available now, then stop (re-runnable).

        Tables that do not exist yet are built in full; existing ones are
        updated month by month.
        """
        reader = self.spark.readStream.schema(schema_of("order_changes"))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.changes_path:
            stream = reader.parquet(self.changes_path)
        else:
            # As a pattern the path may name one file or a folder of part files.
            stream = reader.parquet(f"{self.t.path}/{{order_changes.parquet}}")
        query = (stream.writeStream.foreachBatch(self.apply_batch)
                 .option("checkpointLocation", checkpoint or f"{self.out_dir}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        self.initialize()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.view_path(name)).drop("month")


def maintain(spark: SparkSession, source, views: dict[str, View], job: str,
             out_dir: str | None = None, changes_path: str | None = None,
             files_per_batch: int | None = None) -> ChangeFeedMaintainer:
    t = tables(spark, source)
    out_dir = out_dir or run_dir(spark, job)
    runner = ChangeFeedMaintainer(spark, t, views, out_dir, changes_path, files_per_batch)
    runner.run()
    return runner
