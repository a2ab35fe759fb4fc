"""Payment shares on a few made-up orders with known results."""

from __future__ import annotations

from decimal import Decimal

from comanda.operators import finance
from comanda.sources.tables import Tables, frame


def test_share_within_each_channel(spark):
    orders = [{"id": i, "channel_id": 1 + i // 4, "sale_status_desc": status}
              for i, status in enumerate(["COMPLETED"] * 3 + ["CANCELLED", "COMPLETED"])]
    payments = [{"id": i, "sale_id": sale, "payment_type_id": kind, "value": Decimal("10.00")}
                for i, (sale, kind) in enumerate([(0, 1), (1, 1), (2, 2), (3, 2), (4, 2), (4, None)])]
    t = Tables.from_frames(
        spark, sale_orders=frame(spark, "sale_orders", orders), payments=frame(spark, "payments", payments),
        channels=frame(spark, "channels", [{"id": 1, "name": "Hall"}, {"id": 2, "name": "App"}]),
        payment_types=frame(spark, "payment_types", [{"id": 1, "description": "Cash"}, {"id": 2, "description": "Card"}]))
    shares = {tuple(r) for r in finance.payment_share_by_channel(spark, t).collect()}
    assert shares == {("Hall", "Cash", 2, Decimal("20.00"), 66.7), ("Hall", "Card", 1, Decimal("10.00"), 33.3),
                      ("App", "Card", 1, Decimal("10.00"), 100.0)}
    top = finance.top_payments_per_channel(spark, t, k=1).collect()
    assert [(r.channel_name, r.payment_type) for r in top] == [("App", "Card"), ("Hall", "Cash")]
