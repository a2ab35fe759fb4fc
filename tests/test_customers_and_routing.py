"""Hand-made orders: a customer's rhythm and favorites, late changes of a month, and the nearest store."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from comanda.operators.customers import customer_profiles
from comanda.operators.restatements import revenue_restatements
from comanda.operators.routing import delivery_nearest_store
from comanda.sources.tables import Tables, frame


def order(i, day, **more):
    return {"id": i, "store_id": 1, "channel_id": 1, "created_at": dt.datetime.fromisoformat(day), "customer_id": 7,
            "sale_status_desc": "COMPLETED", "total_amount": Decimal("10.00"), **more}


def test_profile_of_a_customer(spark):
    orders = [order(1, "2026-01-05", store_id=3), order(2, "2026-01-05T20:00", store_id=2), order(3, "2026-01-08"), order(4, "2026-01-18", store_id=2),
              order(5, "2026-01-19", store_id=3, channel_id=2), order(6, "2026-02-01", sale_status_desc="CANCELLED")]
    # Product 5 is in two orders, 4 three times in one; product 9 doesn't exist.
    lines = [(1, 4), (1, 4), (1, 4), (1, 5), (2, 5), (3, 9), (4, 9), (5, 9)]
    t = Tables.from_frames(spark, sale_orders=frame(spark, "sale_orders", orders), products=frame(spark, "products", [{"id": 4}, {"id": 5}]),
                           order_lines=frame(spark, "order_lines", [{"id": i, "sale_id": s, "product_id": p} for i, (s, p) in enumerate(lines)]))
    day = dt.date
    assert [tuple(r) for r in customer_profiles(spark, t).collect()] == [
        (7, day(2026, 1, 5), day(2026, 1, 19), 5, Decimal("50.00"), 13, 3.0, 2, 1, 5)]
    assert [tuple(r) for r in customer_profiles(spark, t, as_of=day(2026, 1, 18)).collect()] == [
        (7, day(2026, 1, 5), day(2026, 1, 18), 4, Decimal("40.00"), 0, 6.5, 2, 1, 5)]
    assert [tuple(r)[5:] for r in customer_profiles(spark, t, as_of=day(2026, 1, 6)).collect()] == [(1, None, 2, 1, 5)]


def test_late_changes_restate_a_month(spark):
    def change(i, sale, changed, arrived, status="COMPLETED", amount="10.00"):
        return {"change_id": i, "sale_id": sale, "changed_at": dt.datetime.fromisoformat(changed), "ingested_at": dt.datetime.fromisoformat(arrived),
                "sale_status_desc": status, "total_amount": Decimal(amount)}
    # Order 1 is cancelled in February, and an older correction arrives only in March; order 2's arrives at midnight.
    changes = [change(1, 1, "2026-02-10", "2026-02-11", "CANCELLED"), change(2, 1, "2026-01-20", "2026-03-05", amount="99.00"),
               change(3, 2, "2026-01-30", "2026-02-01", amount="12.50"), change(3, 2, "2026-01-30", "2026-02-01", amount="12.50")]
    t = Tables.from_frames(spark, sale_orders=frame(spark, "sale_orders", [order(1, "2026-01-05"), order(2, "2026-01-31T23:59")]),
                           order_changes=frame(spark, "order_changes", changes))
    found = {r.known_at.month: (r.orders, r.revenue, r.revenue_change) for r in revenue_restatements(spark, t).collect()}
    assert found == {2: (2, Decimal("20.00"), None), 3: (1, Decimal("12.50"), Decimal("-7.50")), 4: (1, Decimal("12.50"), Decimal("0.00"))}


def test_nearest_store(spark):
    def store(i, lat, active=True):
        return {"id": i, "is_active": active, "latitude": lat and Decimal(lat), "longitude": Decimal("-46.0")}
    stores = [store(1, "-20.0"), store(2, "-21.0"), store(3, "-21.0"), store(4, "-22.0", False), store(5, None)]
    orders = [order(1, "2026-01-05", delivery_seconds=0), order(2, "2026-01-05", delivery_seconds=9, store_id=4), order(3, "2026-01-05", delivery_seconds=9),
              order(4, "2026-01-05", delivery_seconds=9, store_id=5), order(5, "2026-01-05")]
    places = [(2, 1, -20.1), (1, 1, -21.0), (3, 2, -22.0), (4, 3, 0.0), (5, 4, -20.0), (6, 5, -20.0)]
    t = Tables.from_frames(spark, stores=frame(spark, "stores", stores), sale_orders=frame(spark, "sale_orders", orders), delivery_addresses=frame(
        spark, "delivery_addresses", [{"id": i, "sale_id": s, "latitude": lat, "longitude": -46.0} for i, s, lat in places]))
    found = {(r.store_id, r.nearest_store_id): (r.deliveries, r.served_km, r.nearest_km) for r in delivery_nearest_store(spark, t).collect()}
    degree = 6371 * 3.141592653589793 / 180
    assert found == {(1, 2): (1, pytest.approx(degree), pytest.approx(0)), (4, 2): (1, pytest.approx(0), pytest.approx(degree)),
                     (1, None): (1, None, None), (5, None): (1, None, None)}
