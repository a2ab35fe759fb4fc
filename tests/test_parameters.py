"""Parameters of the lookup and scope queries on the sample tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comanda.operators import catalog, cubes, delivery, products
from comanda.plans.scope import ScopeError, restrict_stores, scoped_orders


def test_restrict_stores_permissions(spark, sf001):
    two = restrict_stores(spark, sf001, allowed=[1, 2], requested=[2])
    assert {r["store_id"] for r in two.select("store_id").distinct().collect()} == {2}
    both = restrict_stores(spark, sf001, allowed=[1, 2], requested=None)
    assert {r["store_id"] for r in both.select("store_id").distinct().collect()} == {1, 2}
    assert restrict_stores(spark, sf001, allowed=[], requested=None).count() == 0
    with pytest.raises(ScopeError):
        restrict_stores(spark, sf001, allowed=[1, 2], requested=[3])


def test_scoped_orders_lists_and_exact_status(spark, sf001):
    kept = scoped_orders(spark, sf001, store_ids=[1, 7], channel_ids=[2], status="COMPLETED")
    rows = kept.select("store_id", "channel_id", "sale_status_desc").distinct().collect()
    assert rows and all(r["store_id"] in (1, 7) and r["channel_id"] == 2
                        and r["sale_status_desc"] == "COMPLETED" for r in rows)
    start, end = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
    middle = dt.datetime(2026, 2, 14, 13)
    whole = scoped_orders(spark, sf001, start=start, end=end).count()
    halves = (scoped_orders(spark, sf001, start=start, end=middle).count()
              + scoped_orders(spark, sf001, start=middle, end=end).count())
    assert whole == halves > 0


def test_find_channels_ignores_case_of_the_fragment(spark, sf001):
    names = [r["name"] for r in spark.read.parquet(f"{sf001}/channels.parquet").collect()]
    fragment = names[0][:3]
    def ids(text):
        return {r["id"] for r in catalog.find_channels(spark, sf001, text, False).collect()}

    lower, upper = ids(fragment.lower()), ids(fragment.upper())
    assert lower == upper and lower
    delivery_only = catalog.find_channels(spark, sf001).collect()
    assert all("balcão" not in r["name"].lower() for r in delivery_only)


def test_ranking_and_metric_parameters(spark, sf001):
    by_qty = products.product_ranking(spark, sf001, order_by="qty", direction="asc", limit=5)
    qty = [r["qty"] for r in by_qty.collect()]
    assert qty == sorted(qty) and len(qty) == 5
    page = products.products_by_quantity(spark, sf001, limit=3, offset=2).collect()
    assert [r["position"] for r in page] == [3, 4, 5]
    fastest = delivery.delivery_store_rank(spark, sf001, order="fastest").collect()
    assert [r["avg_minutes"] for r in fastest] == sorted(r["avg_minutes"] for r in fastest)
    m = cubes.metric_query(spark, sf001, measure="orders", dimensions=["channel", "city"],
                           grain="month", filters=[("channel", "notEquals", 1)])
    rows = m.collect()
    assert rows and all(r["channel_id"] != 1 and r["store_id"] is None for r in rows)
    assert all(r["bucket"].day == 1 for r in rows)
    total = cubes.metric_query(spark, sf001, measure="orders", dimensions=["store"], grain="week")
    assert total.agg(F.sum("value")).first()[0] == spark.read.parquet(
        f"{sf001}/sale_orders.parquet").count()


def test_cube_dimensions_add_up_and_reject_unknown_names(spark, odd):
    cube = cubes.sales_cube_dimensions(spark, odd, ["origin", "customer", "origin"], "completed")
    sums = cube.groupBy("dimension").agg(F.sum("count"), F.sum("total_amount"), F.sum("cancelled_orders")).collect()
    assert {r[0] for r in sums} == {"origin", "customer"} and len({tuple(r)[1:] for r in sums}) == 1 and sums[0][3] == 0
    assert cube.where("dimension = 'customer' and member is null").count() == 1
    with pytest.raises(ValueError):
        cubes.sales_cube_dimensions(spark, odd, ["store", "city"])
    with pytest.raises(ValueError):
        cubes.sales_cube_dimensions(spark, odd, segment="pending")


def test_product_cube_by_store_adds_up(spark, odd):
    whole, split = cubes.product_cube(spark, odd), cubes.product_cube(spark, odd, by=["store", "channel"])
    assert split.columns[:4] == ["day", "store_id", "channel_id", "product_id"]
    sums = [df.agg(F.sum("orders"), F.round(F.sum("quantity"), 6)).first() for df in (whole, split)]
    assert sums[0] == sums[1]
    with pytest.raises(ValueError):
        cubes.product_cube(spark, odd, by=["city"])


def test_multi_line_sales_without_enough_lines(spark, odd):
    assert [r.sale_id for r in catalog.multi_line_sales(spark, odd, min_lines=10_000).collect()] == [
        spark.read.parquet(f"{odd}/sale_orders.parquet").where("sale_status_desc = 'COMPLETED'").agg(F.min("id")).first()[0]]
    assert all(r.line_count >= 4 for r in catalog.multi_line_sales(spark, odd, min_lines=4).collect())
