"""Hand-made inputs for the corner cases: bounds, zones, percentiles, pairs, thresholds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from comanda.operators import (anomalies, dashboard, delivery, finance, products, sales,
                               stores)
from comanda.plans.scope import Scope, ScopeError, effective_stores, scoped_orders
from comanda.sources.tables import Tables, frame

T0 = dt.datetime(2025, 6, 2, 12, 0)


def order(i, created=T0, status="COMPLETED", amount="10.00", store=1, channel=1, **kw):
    row = {"id": i, "store_id": store, "channel_id": channel, "created_at": created,
           "sale_status_desc": status, "total_amount_items": Decimal(amount),
           "total_amount": Decimal(amount)}
    row.update(kw)
    return row


def tables_of(spark, orders=(), lines=(), addons=(), payments=(), payment_types=(),
              addresses=(), product_names=None):
    names = product_names or {1: "A", 2: "B", 3: "C"}
    return Tables.from_frames(
        spark,
        sale_orders=frame(spark, "sale_orders", list(orders)),
        order_lines=frame(spark, "order_lines", list(lines)),
        line_addons=frame(spark, "line_addons", list(addons)),
        payments=frame(spark, "payments", list(payments)),
        payment_types=frame(spark, "payment_types", list(payment_types)),
        delivery_addresses=frame(spark, "delivery_addresses", list(addresses)),
        products=frame(spark, "products", [{"id": k, "name": v} for k, v in names.items()]),
        stores=frame(spark, "stores", [{"id": 1, "name": "Loja 1"}, {"id": 2, "name": "Loja 2"}]),
        channels=frame(spark, "channels", [{"id": 1, "name": "iFood", "type": "D"}]),
    )


def line(i, sale, product, qty=1.0, price=10.0):
    return {"id": i, "sale_id": sale, "product_id": product, "quantity": qty,
            "base_price": price, "total_price": price * qty}


def test_period_bounds_are_half_open(spark):
    start, end = dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 2)
    t = tables_of(spark, [order(1, start), order(2, end)])
    kept = scoped_orders(spark, t, start=start, end=end).collect()
    assert [r["id"] for r in kept] == [1]


def test_sao_paulo_shift_moves_late_sunday_to_monday(spark):
    t = tables_of(spark, [order(1, dt.datetime(2025, 6, 1, 22, 30))])
    assert sales.sales_by_day(spark, t).first()["bucket_day"] == dt.date(2025, 6, 2)
    assert sales.sales_by_hour(spark, t).first()["hour"] == 1
    row = sales.sales_by_weekday(spark, t).first()
    assert (row["weekday"], row["weekday_name"]) == (1, "Segunda")
    assert sales.sales_by_day(spark, t, tz=None).first()["bucket_day"] == dt.date(2025, 6, 1)


def test_exact_interpolated_percentiles(spark):
    rows = [order(i, delivery_seconds=m * 60) for i, m in enumerate([1, 2, 3, 10], 1)]
    rows.append(order(5, delivery_seconds=None))
    m = delivery.delivery_metrics(spark, tables_of(spark, rows), sla=3).first()
    assert m["p50_delivery_minutes"] == pytest.approx(2.5)
    assert m["p90_delivery_minutes"] == pytest.approx(7.9)
    assert m["within_sla_pct"] == pytest.approx(75.0)
    assert m["total_deliveries"] == 4


def test_empty_input_gives_zeros(spark):
    t = tables_of(spark, [])
    assert tuple(sales.sales_summary(spark, t).first()) == (Decimal("0.00"), 0, 0.0, 0.0)
    assert tuple(delivery.delivery_stats(spark, t).first()) == (0, 0.0, 0.0, 0.0)
    assert tuple(dashboard.dashboard_totals(spark, t).first())[-1] == 0


def test_pairs_count_line_pairs(spark):
    t = tables_of(spark, [order(1)], [line(1, 1, 1), line(2, 1, 1), line(3, 1, 2)])
    rows = products.product_pairs(spark, t).collect()
    assert [(r["product1_id"], r["product2_id"], r["times_together"]) for r in rows] == [(1, 2, 2)]


def test_customization_per_order_and_legacy_per_line(spark):
    addons = [{"id": k, "line_id": 1, "item_id": 1, "quantity": 1.0, "additional_price": 1.0,
               "price": 1.0} for k in (1, 2)]
    t = tables_of(spark, [order(1), order(2)], [line(1, 1, 1), line(2, 2, 1)], addons)
    assert products.most_customized(spark, t).first()["avg_customizations_per_order"] == 2.0
    assert products.most_customized_legacy(spark, t).first()["avg_customizations_per_line"] == 1.0


def test_two_cancellation_denominators(spark):
    rows = [order(1), order(2), order(3, status="CANCELLED"), order(4, status="PENDING")]
    t = tables_of(spark, rows)
    assert stores.store_performance(spark, t).first()["cancellation_rate"] == pytest.approx(100 / 3)
    assert stores.prep_time(spark, t).first()["cancellation_rate"] == pytest.approx(25.0)


def test_untyped_payments_stay_in_the_denominator(spark):
    pays = [{"id": 1, "sale_id": 1, "payment_type_id": 1, "value": Decimal("75.00")},
            {"id": 2, "sale_id": 1, "payment_type_id": None, "value": Decimal("25.00")}]
    t = tables_of(spark, [order(1)], payments=pays,
                  payment_types=[{"id": 1, "description": "Pix"}])
    rows = finance.payments_mix(spark, t).collect()
    assert len(rows) == 1 and rows[0]["pct"] == pytest.approx(75.0)


def test_dashboard_ticket_is_mean_of_daily_means(spark):
    d1, d2 = dt.datetime(2025, 6, 1, 12), dt.datetime(2025, 6, 2, 12)
    t = tables_of(spark, [order(1, d1, amount="10.00"), order(2, d2, amount="20.00"),
                          order(3, d2, amount="40.00")])
    assert dashboard.dashboard_totals(spark, t).first()["avg_ticket"] == pytest.approx(20.0)


def _daily(spark, values, start=dt.datetime(2025, 6, 2, 12), step=1):
    rows = [order(i, start + dt.timedelta(days=step * i), amount=f"{v:.2f}")
            for i, v in enumerate(values)]
    return tables_of(spark, rows)


def test_peak_flags_exactly_twice_the_mean(spark):
    peaks = anomalies.daily_peaks(spark, _daily(spark, [1, 1, 4])).collect()
    flagged = [r["flagged"] for r in peaks]
    assert flagged == [False, False, True]
    assert not any(r["flagged"] for r in
                   anomalies.daily_peaks(spark, _daily(spark, [1, 1, 3.9])).collect())


def test_weekly_drop_against_previous_observed_week(spark):
    out = anomalies.weekly_drops(spark, _daily(spark, [100, 80, 65], step=7)).collect()
    assert [r["flagged"] for r in out] == [False, True, False]


def test_store_growth_threshold(spark):
    rows, i = [], 0
    for store, months in ((1, [100, 105, 110]), (2, [100, 103, 106]), (3, [100, 200])):
        for m, v in enumerate(months):
            i += 1
            rows.append(order(i, dt.datetime(2025, 1 + m, 10), amount=f"{v:.2f}", store=store))
    out = anomalies.store_growth(spark, tables_of(spark, rows)).collect()
    assert [r["store_id"] for r in out] == [1]


def test_seasonality_uses_the_capped_product_months(spark):
    rows, lines_, i = [], [], 0
    for product, months in ((1, [100, 120, 180]), (2, [99, 150, 300])):
        for m, q in enumerate(months):
            i += 1
            rows.append(order(i, dt.datetime(2025, 1 + m, 10)))
            lines_.append(line(i, i, product, qty=float(q)))
    out = anomalies.product_seasonality(spark, tables_of(spark, rows, lines_)).collect()
    assert [r["product_id"] for r in out] == [1]
    assert out[0]["variation_pct"] == pytest.approx(80.0)


def test_forbidden_store_raises(spark):
    with pytest.raises(ScopeError):
        effective_stores([1, 2], [3])
    assert effective_stores([], None).no_rows
    assert effective_stores(None, []) == Scope()


def test_scope_bounds_do_not_move_with_the_session_zone(spark, sf001):
    start, end = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 2, 10)
    before = scoped_orders(spark, sf001, start=start, end=end).count()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        shifted = scoped_orders(spark, sf001, start=start, end=end).count()
        hourly = {tuple(r) for r in sales.sales_hourly(spark, sf001).limit(50).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == shifted > 0
    assert hourly <= {tuple(r) for r in sales.sales_hourly(spark, sf001).collect()}


def test_change_merge_ties_replays_nulls_and_unknown_orders(spark, scratch):
    from comanda.streaming import changes

    at = dt.datetime(2025, 6, 3, 9)

    def change(cid, sale, when, status, amount, delivery_seconds=None):
        return {"change_id": cid, "sale_id": sale, "changed_at": when, "ingested_at": when,
                "sale_status_desc": status, "total_amount": Decimal(amount),
                "delivery_seconds": delivery_seconds}

    feed = [change(10, 1, at, "CANCELLED", "1.00"), change(11, 1, at, "COMPLETED", "2.00"),
            change(11, 1, at, "COMPLETED", "2.00"),
            change(9, 1, at - dt.timedelta(days=1), "PENDING", "3.00"),
            change(12, 99, at, "CANCELLED", "4.00"),
            change(13, 2, at, "COMPLETED", "5.00", None)]
    t = tables_of(spark, [order(1), order(2, delivery_seconds=600), order(3)])
    t = t.with_frames(order_changes=frame(spark, "order_changes", feed))
    merged = {r["id"]: r for r in changes.upsert_order_changes(spark, t, scratch).collect()}
    assert sorted(merged) == [1, 2, 3]
    assert (merged[1]["sale_status_desc"], merged[1]["total_amount"],
            merged[1]["last_change_id"]) == ("COMPLETED", Decimal("2.00"), 11)
    assert merged[2]["delivery_seconds"] is None and merged[2]["last_change_id"] == 13
    assert merged[3]["last_change_id"] is None and merged[3]["total_amount"] == Decimal("10.00")
