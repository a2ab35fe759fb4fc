"""Rollups of arriving orders and changes equal a full rebuild, however the rows arrive."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comanda.operators import expected_sql
from comanda.sources.tables import Tables, frame
from comanda.streaming import live
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_its_sql(spark, scratch, folder):
    from conftest import data_root
    path = f"{data_root()}/{folder}"
    assert assert_same(live.stream_live_rollups(spark, path, scratch), path, expected_sql("stream_live_rollups")) > 0


def test_any_arrival_replay_and_stop_in_mid_batch(spark, sf0001, scratch, monkeypatch):
    """Changes come before their orders, files repeat, and two batches stop halfway."""
    orders, changes = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("sale_orders", "order_changes"))
    landing = {n: f"{scratch}/{n}" for n in ("orders", "changes")}

    def land(df, name):
        df.coalesce(1).write.mode("append").parquet(landing[name])

    def run():
        return live.stream_live_rollups(spark, sf0001, f"{scratch}/state", landing["orders"], landing["changes"], 1)

    os.makedirs(landing["orders"])
    land(changes.where("sale_id % 2 = 0"), "changes")
    assert run().count() == 0
    land(orders.where("id % 3 = 0"), "orders")
    land(changes.where("sale_id % 2 = 1"), "changes")
    for step in ("store_changes", "refresh"):
        kept = getattr(live.LiveRollups, step)

        def stop_after(self, *args, kept=kept):
            kept(self, *args)
            raise RuntimeError("stopped by the test")

        monkeypatch.setattr(live.LiveRollups, step, stop_after)
        with pytest.raises(Exception, match="stopped by the test"):
            run()
        monkeypatch.setattr(live.LiveRollups, step, kept)
    run()
    land(orders.where("id % 3 > 0"), "orders")
    land(changes, "changes")
    land(orders.where("id % 5 = 0"), "orders")
    assert assert_same(run(), sf0001, expected_sql("stream_live_rollups")) > 0


def test_early_changes_and_days_that_lose_every_row(spark, scratch):
    """By hand: one order is cancelled before it arrives, another after it was counted."""
    def order(i, day):
        return {"id": i, "store_id": 1, "channel_id": 2, "created_at": dt.datetime(2026, 1, day, 12, 30),
                "sale_status_desc": "COMPLETED", "total_amount_items": Decimal("10.00"), "total_amount": Decimal("10.00")}

    def cancel(i):
        return {"change_id": i, "sale_id": i, "changed_at": dt.datetime(2026, 3, 1), "ingested_at": dt.datetime(2026, 3, 1),
                "sale_status_desc": "CANCELLED", "total_amount": Decimal("10.00")}

    def land(name, rows):
        frame(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def units():
        found = live.stream_live_rollups(spark, t, f"{scratch}/state", f"{scratch}/sale_orders", f"{scratch}/order_changes")
        return {(r.rollup, r.bucket.day): r.value for r in found.where(F.col("measure") == "orders").collect()}

    lines = [{"id": i, "sale_id": i, "product_id": 1, "quantity": 1.0, "base_price": 10.0, "total_price": 10.0} for i in (1, 2, 3)]
    t = Tables.from_frames(spark, order_lines=frame(spark, "order_lines", lines), delivery_addresses=frame(spark, "delivery_addresses", []),
                           sale_orders=frame(spark, "sale_orders", []), products=frame(spark, "products", [{"id": 1, "name": "A"}]))
    land("order_changes", [cancel(1)])
    land("sale_orders", [order(1, 10), order(2, 11)])
    assert units() == {("sales_hour", 10): 0, ("sales_hour", 11): 1, ("product_day", 11): 1}
    land("order_changes", [cancel(2), cancel(3)])
    assert units() == {("sales_hour", 10): 0, ("sales_hour", 11): 0}
    land("sale_orders", [order(3, 12), order(2, 11)])
    assert units() == {("sales_hour", 10): 0, ("sales_hour", 11): 0, ("sales_hour", 12): 0}
