"""Period presets and comparisons against figures worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from comanda.operators import dashboard
from comanda.plans.scope import Scope
from comanda.sources.tables import Tables, frame


def order(i, day, amount, status="COMPLETED", hour=0, seconds=None):
    return {"id": i, "store_id": 1, "channel_id": 1, "created_at": dt.datetime(2026, *day, hour), "sale_status_desc": status,
            "total_amount_items": Decimal(amount), "total_amount": Decimal(amount), "delivery_seconds": seconds}


def source(spark, orders, addresses=()):
    return Tables.from_frames(spark, sale_orders=frame(spark, "sale_orders", orders),
                              delivery_addresses=frame(spark, "delivery_addresses", list(addresses)))


def test_presets_of_an_explicit_date(spark):
    t = source(spark, [
        order(1, (3, 31), "10.00", hour=23), order(2, (3, 31), "20.00"), order(3, (3, 30), "40.00"),
        order(4, (3, 25), "5.00"), order(5, (3, 24), "7.00"), order(6, (1, 1), "9.00"), order(7, (1, 1), "1.00", hour=1),
        order(8, (3, 31), "99.00", "CANCELLED"), order(9, (4, 1), "1000.00"), order(10, (2, 28), "3.00", "Completed")])
    found = {(r.preset, r.period): r[2:] for r in dashboard.dashboard_presets(spark, t, dt.date(2026, 3, 31)).collect()}
    d, money = dt.date, Decimal
    assert found == {
        ("today", "current"): (d(2026, 3, 31), d(2026, 3, 31), money("30.00"), 2, 15.0),
        ("today", "previous"): (d(2026, 3, 30), d(2026, 3, 30), money("40.00"), 1, 40.0),
        ("7days", "current"): (d(2026, 3, 25), d(2026, 3, 31), money("75.00"), 4, 20.0),
        ("7days", "previous"): (d(2026, 3, 18), d(2026, 3, 24), money("7.00"), 1, 7.0),
        ("30days", "current"): (d(2026, 3, 2), d(2026, 3, 31), money("82.00"), 5, 16.75),
        ("30days", "previous"): (d(2026, 1, 31), d(2026, 3, 1), money("0.00"), 0, 0.0),
        ("90days", "current"): (d(2026, 1, 1), d(2026, 3, 31), money("92.00"), 7, 14.4),
        ("90days", "previous"): (d(2025, 10, 3), d(2025, 12, 31), money("0.00"), 0, 0.0)}


def test_presets_end_with_the_latest_order_of_any_status(spark):
    t = source(spark, [order(1, (3, 30), "40.00"), order(2, (3, 31), "1.00", "PENDING")])
    days = {r.last_day for r in dashboard.dashboard_presets(spark, t).where("period = 'current'").collect()}
    assert days == {dt.date(2026, 3, 31)}
    empty = dashboard.dashboard_presets(spark, source(spark, [])).collect()
    assert len(empty) == 8 and {(r.first_day, r.orders, r.avg_ticket) for r in empty} == {(None, 0, 0.0)}


def test_comparison_splits_a_day_at_the_bound(spark):
    t = source(spark, [order(1, (3, 1), "10.00", hour=11, seconds=1200), order(2, (3, 1), "30.00", hour=12, seconds=600),
                       order(3, (2, 28), "20.00", hour=12), order(4, (3, 2), "50.00", hour=12)],
               [{"id": i, "sale_id": i, "city": "A"} for i in (1, 2)])
    found = dashboard.period_comparison_bounds(spark, t, dt.datetime(2026, 3, 1, 12), dt.datetime(2026, 3, 2, 12)).collect()
    assert {r.measure: tuple(r)[1:] for r in found} == {
        "revenue": (30.0, 30.0, 0.0), "orders": (1.0, 2.0, -50.0), "avg_ticket": (30.0, 15.0, 100.0), "avg_delivery": (10.0, 20.0, 50.0)}
    with pytest.raises(ValueError):
        dashboard.period_comparison_bounds(spark, t, dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1))
    nothing = {r.measure: tuple(r)[1:] for r in dashboard.period_comparison_bounds(spark, source(spark, [])).collect()}
    assert nothing == {"revenue": (0, 0, None), "orders": (0, 0, None), "avg_ticket": (0, 0, None), "avg_delivery": (0, None, None)}


def test_a_calendar_month_reads_one_month(spark, scratch):
    (frame(spark, "sale_orders", [order(1, (2, 28), "1.00"), order(2, (3, 1), "2.00"), order(3, (4, 1), "3.00")])
     .selectExpr("*", "trunc(to_date(created_at), 'month') as month").write.partitionBy("month").parquet(f"{scratch}/orders"))
    stored = spark.read.parquet(f"{scratch}/orders")
    march = Scope(dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1))
    assert [len(march.within_months(stored).inputFiles()), march.within_months(stored).count()] == [3, 1]
    months = {r.month for r in march.within_months(stored).select("month").collect()}
    assert months == {dt.date(2026, 3, 1)}
    later = Scope(dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1, 0, 0, 1))
    assert later.within_months(stored).count() == 2
