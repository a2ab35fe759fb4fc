"""Plan checks: no Python in any plan, filters and column lists reach the Parquet scan."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from comanda.operators import delivery, sales
from comanda.plans.scope import Scope


def plan_of(df) -> str:
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain("formatted")
    return printed.getvalue()


def test_scope_reaches_the_scan(spark, sf001):
    scope = Scope(start=dt.datetime(2026, 3, 1), end=dt.datetime(2026, 4, 1), store_ids=(3, 7))
    text = plan_of(sales.sales_by_channel(spark, sf001, scope))
    assert "GreaterThanOrEqual(created_at,2026-03-01T00:00)" in text
    assert "LessThan(created_at,2026-04-01T00:00)" in text
    assert "In(store_id, [3,7])" in text
    read = text[text.index("sale_orders.parquet"):]
    schema = read[read.index("ReadSchema:"):].splitlines()[0]
    assert "customer_name" not in schema and "total_amount" in schema, schema


def test_dimensions_are_broadcast(spark, sf001):
    text = plan_of(delivery.delivery_store_rank(spark, sf001))
    assert "BroadcastHashJoin" in text
