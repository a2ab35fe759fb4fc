"""The insight payload equals the three frames computed per store by the operators."""

from __future__ import annotations

import csv
import io
import math

import pytest

from comanda.operators import delivery, insights, products, sales
from comanda.plans.scope import Scope


def _frames(payload: str) -> list[list[list[str]]]:
    out = []
    for section in payload.split("\n\n"):
        body = section.split("\n", 1)[1]
        if body == insights.NO_DATA:
            out.append([])
        else:
            out.append(list(csv.reader(io.StringIO(body)))[1:])
    return out


def _cell_equal(text: str, value) -> bool:
    if value is None:
        return text == ""
    if isinstance(value, (int, float)) or hasattr(value, "as_tuple"):
        return math.isclose(float(text), float(value), rel_tol=1e-9)
    return text == str(value)


def _check(rows, frame):
    assert len(rows) == len(frame)
    for got, want in zip(rows, frame):
        assert all(_cell_equal(a, b) for a, b in zip(got, want)), (got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_matches_operators(spark, folder):
    from conftest import data_root
    sf001 = f"{data_root()}/{folder}"
    payloads = {r["store_id"]: r for r in insights.insight_payload(spark, sf001).collect()}
    store_ids = {r["store_id"] for r in spark.read.parquet(f"{sf001}/sale_orders.parquet")
                 .select("store_id").distinct().collect()}
    assert set(payloads) == store_ids | {None}
    for store in [None, 1, 7]:
        scope = Scope(store_ids=(store,)) if store is not None else None
        daily = sales.sales_daily(spark, sf001, scope).orderBy("bucket_day").limit(7).collect()
        top = products.insight_products(spark, sf001, scope).collect()
        hot = delivery.delivery_hotspots(spark, sf001, scope).collect()
        row = payloads[store]
        frames = _frames(row["payload"])
        _check(frames[0], [tuple(r) for r in daily])
        _check(frames[1], [tuple(r) for r in top])
        _check(frames[2], [tuple(r) for r in hot])
        assert (row["sales_rows"], row["product_rows"], row["delivery_rows"]) == (
            len(daily), len(top), len(hot))
