"""Tables kept current from the order change feed read as a stream.

Each query runs the stream until no change is left (``availableNow``) and
returns the maintained table. The stream state (its checkpoint, the winning
changes and the tables) lives in ``out_dir``, so a second call with the same
folder resumes where the first stopped. Without one, each call starts in a
fresh folder under the shared work folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from comanda.operators import rollups
from comanda.streaming.changes import ORDER_COLUMNS, maintain, merged_orders_view


def stream_order_upsert(spark: SparkSession, source, out_dir: str | None = None,
                        changes_path: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """The order table with every change applied, kept by the stream."""
    runner = maintain(spark, source, {"orders": merged_orders_view}, "stream_order_upsert",
                      out_dir, changes_path, files_per_batch)
    return runner.read("orders").select(*ORDER_COLUMNS, "last_change_id")


def _rollup_view(name: str):
    build, time_col = rollups.ROLLUPS[name]
    return lambda spark, t: rollups.with_month(build(spark, t), time_col)


def stream_sales_hour_rollup(spark: SparkSession, source, out_dir: str | None = None,
                             changes_path: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """The hourly sales rollup kept equal to a full rebuild on the changed orders."""
    runner = maintain(spark, source, {"sales_hour": _rollup_view("sales_hour")},
                      "stream_sales_hour_rollup", out_dir, changes_path, files_per_batch)
    return runner.read("sales_hour")


def stream_product_day_rollup(spark: SparkSession, source, out_dir: str | None = None,
                              changes_path: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """The daily product rollup kept equal to a full rebuild on the changed orders."""
    runner = maintain(spark, source, {"product_day": _rollup_view("product_day")},
                      "stream_product_day_rollup", out_dir, changes_path, files_per_batch)
    return runner.read("product_day")


def stream_delivery_day_rollup(spark: SparkSession, source, out_dir: str | None = None,
                               changes_path: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """The daily delivery rollup (exact p90s) kept equal to a full rebuild."""
    runner = maintain(spark, source, {"delivery_day": _rollup_view("delivery_day")},
                      "stream_delivery_day_rollup", out_dir, changes_path, files_per_batch)
    return runner.read("delivery_day")


def _cube_view(name: str):
    return lambda spark, t: rollups.with_month(rollups.cube_rollup_frames(t)[name], "day")


def stream_cube_rollups(spark: SparkSession, source, out_dir: str | None = None,
                        changes_path: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """The six daily cube pre-aggregations kept current, in long form."""
    views = {name: _cube_view(name) for name in rollups.CUBE_ROLLUPS}
    runner = maintain(spark, source, views, "stream_cube_rollups", out_dir, changes_path,
                      files_per_batch)
    parts = [rollups.cube_long_form(name, runner.read(name)) for name in rollups.CUBE_ROLLUPS]
    return reduce(DataFrame.unionByName, parts)
