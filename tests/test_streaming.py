"""The change-feed stream equals a full rebuild, across replays, late rows and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F
from comanda.sources.tables import Tables
from comanda.streaming import changes, maintained


def _split_feed(spark, folder: str, target: str, parts: int = 4) -> list[str]:
    """Write the feed as ``parts`` files in ingestion order, plus a replay of the first."""
    feed = spark.read.parquet(f"{folder}/order_changes.parquet")
    bounds = feed.approxQuantile("change_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("change_id") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("change_id") <= edges[i + 1])
        path = f"{target}/part-{i}"
        feed.where(cond).write.parquet(path)
        paths.append(path)
    feed.where(F.col("change_id") <= edges[1]).write.parquet(f"{target}/replay")
    return paths


def _stage(spark, paths: list[str], landing: str) -> None:
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(landing)


def _same(a, b) -> None:
    assert a.count() == b.count()
    assert a.exceptAll(b.select(*a.columns)).count() == 0


def test_stream_with_restart_equals_batch_merge(spark, sf001, scratch):
    parts = _split_feed(spark, sf001, f"{scratch}/parts")
    landing = f"{scratch}/landing"
    # First run sees half the feed, in reverse arrival order.
    _stage(spark, [parts[2], parts[0]], landing)
    out = f"{scratch}/state"
    maintained.stream_order_upsert(spark, sf001, out, landing, files_per_batch=1)
    # After a stop: the rest, a late file and an exact replay of the first part.
    _stage(spark, [parts[3], parts[1], f"{scratch}/parts/replay"], landing)
    streamed = maintained.stream_order_upsert(spark, sf001, out, landing, files_per_batch=1)
    batch = changes.upsert_order_changes(spark, sf001, f"{scratch}/batch")
    _same(streamed, batch)
    assert streamed.where(F.col("last_change_id").isNotNull()).count() > 0



def test_a_month_that_loses_every_row_is_emptied(spark, scratch):
    import datetime as dt
    import os
    from decimal import Decimal

    from comanda.sources.tables import frame

    def order(i, created):
        return {"id": i, "store_id": 1, "channel_id": 1, "created_at": created,
                "sale_status_desc": "COMPLETED", "total_amount_items": Decimal("10.00"),
                "total_amount": Decimal("10.00")}

    orders = [order(1, dt.datetime(2026, 1, 10, 12)), order(2, dt.datetime(2026, 1, 11, 12)),
              order(3, dt.datetime(2026, 2, 10, 12))]
    lines = [{"id": i, "sale_id": i, "product_id": 1, "quantity": 1.0, "base_price": 10.0,
              "total_price": 10.0} for i in (1, 2, 3)]
    t = Tables.from_frames(
        spark, sale_orders=frame(spark, "sale_orders", orders),
        order_lines=frame(spark, "order_lines", lines),
        products=frame(spark, "products", [{"id": 1, "name": "A"}]))
    feed, out = f"{scratch}/feed", f"{scratch}/state"
    os.makedirs(feed)
    before = maintained.stream_product_day_rollup(spark, t, out, feed, 1)
    assert sorted(r["bucket_day"].month for r in before.collect()) == [1, 1, 2]
    cancel = [{"change_id": k, "sale_id": k, "changed_at": dt.datetime(2026, 3, 1),
               "ingested_at": dt.datetime(2026, 3, 1), "sale_status_desc": "CANCELLED",
               "total_amount": Decimal("10.00")} for k in (1, 2)]
    frame(spark, "order_changes", cancel).coalesce(1).write.mode("append").parquet(feed)
    after = maintained.stream_product_day_rollup(spark, t, out, feed, 1)
    assert [r["bucket_day"] for r in after.collect()] == [dt.date(2026, 2, 10)]


def test_default_feed_as_a_file_and_as_a_folder(spark, sf0001, scratch):
    import os
    for name in ("sale_orders", "order_changes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert os.path.isdir(f"{scratch}/order_changes.parquet")
    merged = changes.upsert_order_changes(spark, sf0001, f"{scratch}/batch")
    assert merged.where("last_change_id is not null").count() > 0
    _same(maintained.stream_order_upsert(spark, sf0001), merged)
    _same(maintained.stream_order_upsert(spark, scratch), merged)


def test_changes_of_an_order_without_a_time(spark, scratch):
    import datetime as dt
    import os
    from decimal import Decimal

    from comanda.sources.tables import frame

    def order(i, created):
        return {"id": i, "store_id": 1, "channel_id": 1, "created_at": created, "sale_status_desc": "COMPLETED",
                "total_amount_items": Decimal("10.00"), "total_amount": Decimal("10.00")}

    t = Tables.from_frames(spark, sale_orders=frame(spark, "sale_orders", [order(1, None), order(2, dt.datetime(2026, 1, 5))]))
    feed, out = f"{scratch}/feed", f"{scratch}/state"
    os.makedirs(feed)
    maintained.stream_order_upsert(spark, t, out, feed)
    when = dt.datetime(2026, 3, 1)
    frame(spark, "order_changes", [{"change_id": 1, "sale_id": 1, "changed_at": when, "ingested_at": when, "sale_status_desc": "CANCELLED",
                                    "total_amount": Decimal("10.00")}]).write.mode("append").parquet(feed)
    after = maintained.stream_order_upsert(spark, t, out, feed).collect()
    assert {r.id: r.sale_status_desc for r in after} == {1: "CANCELLED", 2: "COMPLETED"} and len(after) == 2
