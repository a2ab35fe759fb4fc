"""Orders made by hand: a refund due, a wrong sum of lines, a missing payment."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from comanda.operators.reconciliation import reconcile_orders
from comanda.sources.tables import Tables, frame


def test_refund_lines_and_payments(spark):
    def order(i, amount, **more):
        return {"id": i, "store_id": 4, "channel_id": 1, "created_at": dt.datetime(2026, 1, 5), "sale_status_desc": "COMPLETED",
                "total_amount_items": Decimal(amount), "total_amount": Decimal(amount), **more}

    when = dt.datetime(2026, 2, 1)
    cancelled = {"change_id": 1, "sale_id": 1, "changed_at": when, "ingested_at": when, "sale_status_desc": "CANCELLED", "total_amount": Decimal("10.00")}
    t = Tables.from_frames(
        spark, sale_orders=frame(spark, "sale_orders", [order(1, "10.00"), order(2, "12.36"), order(3, "5.00", delivery_fee=Decimal("1.00"))]),
        order_changes=frame(spark, "order_changes", [cancelled, cancelled]),
        order_lines=frame(spark, "order_lines", [{"id": i, "sale_id": s, "total_price": p} for i, s, p in
                                                 [(1, 1, 10.0), (2, 2, 6.175), (3, 2, 6.175), (4, 9, 1.0)]]),
        payments=frame(spark, "payments", [{"id": 1, "sale_id": 1, "value": Decimal("10.00")}, {"id": 2, "sale_id": 2, "value": Decimal("12.36")}]))
    found = {(r.sale_id, r.check): (r.expected, r.actual, r.difference) for r in reconcile_orders(spark, t).collect()}
    money = lambda *values: tuple(map(Decimal, values))
    assert found == {(1, "payment"): money("0.00", "10.00", "10.00"), (3, "items"): money("0.00", "5.00", "5.00"),
                     (3, "total"): money("6.00", "5.00", "-1.00"), (3, "payment"): money("5.00", "0.00", "-5.00")}
