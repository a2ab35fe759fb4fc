"""Every array of a section's document equals its dashboard query over that store's orders."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import pytest

from comanda.operators import dashboard, delivery, finance, products, stores
from comanda.operators.sections import SECTIONS, section_payloads
from comanda.plans.scope import Scope
from comanda.sources.tables import Tables, frame

#: Each array's query, and the order of those that the query leaves open.
QUERIES = {
    "top_slow_cities": (delivery.section_delivery, None),
    "daily_sales": (dashboard.section_sales_daily, lambda r: r["sale_date"]),
    "weekday_sales": (dashboard.section_sales_weekday, lambda r: r["weekday"]),
    "store_performance": (stores.section_operations, None),
    "top_products": (products.section_products_by_quantity, None),
    "most_customized": (products.section_products_by_customization, None),
    "stores": (stores.section_stores, None),
    "summary": (finance.section_finance_summary, None),
    "payment_mix": (finance.section_finance_payment_types, lambda r: (-r["revenue"], r["payment_type"])),
    "daily_trend": (finance.section_finance_daily, lambda r: r["date"]),
}


def same(got, want):
    if isinstance(want, (float, Decimal)):
        return not isinstance(got, (str, bool)) and math.isclose(got, want, rel_tol=1e-9)
    return got == (want.isoformat() if isinstance(want, dt.date) else want)


@pytest.mark.parametrize("folder, scope", [
    ("sf0.01", Scope()), ("odd", Scope(dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1)))])
def test_arrays_equal_their_queries(spark, folder, scope):
    from conftest import data_root
    path = f"{data_root()}/{folder}"
    found = {(r.section, r.store_id): r for r in section_payloads(spark, path, scope).collect()}
    sold = {r.store_id for r in scope.apply(spark.read.parquet(f"{path}/sale_orders.parquet")).select("store_id").distinct().collect()}
    assert set(found) == {(s, i) for s in SECTIONS for i in sold | {None}}
    for store in (None, 1, 13):
        of_store = Scope(scope.start, scope.end, store_ids=(store,) if store else None)
        for section, names in SECTIONS.items():
            row = found[section, store]
            payload = json.loads(row.payload)
            assert list(payload) == ["period", *names]
            assert payload["period"] == {"start": scope.start and str(scope.start), "end": scope.end and str(scope.end)}
            assert row.records == sum(len(payload[n]) for n in names)
            for name in names:
                query, order = QUERIES[name]
                want = [r.asDict() for r in query(spark, path, of_store).collect()]
                want = sorted(want, key=order) if order else want
                assert len(payload[name]) == len(want), (name, store)
                for a, b in zip(payload[name], want):
                    assert list(a) == list(b) and all(same(a[k], b[k]) for k in b), (name, store, a, b)


def test_empty_arrays_and_nulls_stay(spark):
    order = {"id": 1, "store_id": 5, "channel_id": 1, "created_at": dt.datetime(2026, 1, 5), "sale_status_desc": "PENDING",
             "total_amount_items": Decimal("1.00"), "total_amount": Decimal("1.00"), "delivery_seconds": 60}
    names = ("order_lines", "line_addons", "products", "payments", "payment_types", "delivery_addresses")
    t = Tables.from_frames(spark, sale_orders=frame(spark, "sale_orders", [order]),
                           stores=frame(spark, "stores", [{"id": 5, "name": 'A "quoted" name\n'}]), **{n: frame(spark, n, []) for n in names})
    found = {(r.section, r.store_id): json.loads(r.payload) for r in section_payloads(spark, t).collect()}
    assert found["produtos", 5] == {"period": {"start": None, "end": None}, "top_products": [], "most_customized": []}
    assert found["entregas", None]["top_slow_cities"] == [
        {"city": None, "city_p90": 1.0, "avg_delivery_time": 1.0, "total_deliveries": 1, "unique_cities": 0}]
    assert found["lojas", 5]["stores"][0]["store_name"] == 'A "quoted" name\n'
    assert found["financeiro", 5]["summary"][0]["total_orders"] == 0 and found["financeiro", 5]["daily_trend"] == []
