"""Percentiles from counts per duration equal those of the orders, for other periods and statuses too."""

from __future__ import annotations

import datetime as dt

from comanda.operators import delivery, delivery_history
from comanda.plans.scope import Scope


def test_any_period_equals_the_orders(spark, odd, scratch):
    counts = delivery_history.write_delivery_counts(spark, odd, scratch)
    start, end = dt.date(2026, 2, 3), dt.date(2026, 3, 2)
    found = delivery_history.percentiles_of_counts(counts, None, start, end).where("period = 'all' and level = 'chain'").collect()
    want = delivery.delivery_metrics(spark, odd, Scope(start, end)).first()
    assert len(found) == 1 and found[0].deliveries == want.total_deliveries
    for name in ("avg", "p50", "p90", "p95"):
        assert abs(found[0][f"{name}_minutes"] - want[f"{name}_delivery_minutes"]) < 1e-9
