"""Forecasts beat the repeat of an earlier fortnight and never look at the days they are judged on."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from comanda.operators.forecasts import demand_forecast, forecast
from comanda.sources.tables import Tables, frame, tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_beats_a_repeated_fortnight(spark, folder):
    from conftest import data_root
    path = f"{data_root()}/{folder}"
    rows = demand_forecast(spark, path).toPandas()
    assert (rows.groupby("store_id").size() == 28).all() and np.isfinite(rows.forecast_orders).all() and (rows.forecast_orders >= 0).all()
    orders = spark.read.parquet(f"{path}/sale_orders.parquet").where("sale_status_desc = 'COMPLETED'")
    counts = orders.groupBy("store_id", F.to_date("created_at").alias("day")).count().toPandas()
    known = {(r.store_id, r.day): r["count"] for _, r in counts.iterrows()}
    back = rows[rows.kind == "backtest"]
    actual = np.array([known.get(key, 0) for key in zip(back.store_id, back.day)])
    earlier = np.array([known.get((s, d - dt.timedelta(days=14)), 0) for s, d in zip(back.store_id, back.day)])
    assert (back.actual_orders.astype(int) == actual).all()
    assert ((back.forecast_orders - actual) ** 2).sum() < ((earlier - actual) ** 2).sum()
    assert rows[rows.kind == "forecast"].actual_orders.isna().all()


def test_later_orders_change_no_backtest(spark, sf0001):
    t = tables(spark, sf0001)
    last = t.sale_orders.agg(F.max("created_at")).first()[0]
    begin = F.lit((last - dt.timedelta(days=13)).date().isoformat()).cast("timestamp_ntz")
    # Made-up change: no order of the backtest days completes, but for the last one's date nothing else moves.
    changed = t.sale_orders.withColumn("sale_status_desc", F.when(F.col("created_at") >= begin, "CANCELLED").otherwise(F.col("sale_status_desc")))

    def backtest(source):
        return {(r.store_id, r.day): r.forecast_orders for r in demand_forecast(spark, source).where("kind = 'backtest'").collect()}

    assert backtest(t) == backtest(t.with_frames(sale_orders=changed))


def test_growth_and_steady_weeks():
    week = np.array([3.0, 4, 5, 6, 9, 12, 8])
    assert forecast(np.tile(week, 10)) == pytest.approx(np.tile(week, 2))
    growing = np.concatenate([week * 1.1 ** n for n in range(12)])
    assert forecast(growing)[:7] == pytest.approx(week * 1.1 ** 11)
    assert (forecast(np.zeros(0)) == 0).all() and (forecast(np.array([2.0, 4.0])) == 3).all()


def test_new_and_quiet_stores(spark):
    def order(i, store, day):
        return {"id": i, "store_id": store, "created_at": day, "sale_status_desc": "COMPLETED"}
    rows = [order(1, 1, dt.datetime(2025, 1, 1)), order(2, 2, dt.datetime(2026, 3, 10, 12)), order(3, 2, dt.datetime(2026, 3, 10, 13))]
    found = demand_forecast(spark, Tables.from_frames(spark, sale_orders=frame(spark, "sale_orders", rows))).collect()
    assert len(found) == 56 and {r.forecast_orders for r in found if r.store_id == 1} == {0.0}
    assert {r.day: r.actual_orders for r in found if r.store_id == 2 and r.actual_orders} == {dt.date(2026, 3, 10): 2}
