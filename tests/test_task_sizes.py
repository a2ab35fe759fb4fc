"""Large tables make more tasks, not larger ones: what a task joins and groups stays bounded."""

from __future__ import annotations

import re

import pytest

from comanda.operators import cubes, insights, products
from comanda.plans import building
from comanda.sources.tables import tables
from comanda.streaming import maintained
from oracle import _close, normalize
from test_plans import plan_of

#: What joins rows to their orders, by name.
QUERIES = {
    "product_pairs": products.product_pairs,
    "product_pairs_legacy": products.product_pairs_legacy,
    "stream_product_day_rollup": lambda spark, d: maintained._rollup_view("product_day")(spark, tables(spark, d)),
    "product_ranking": products.product_ranking,
    "insight_products": products.insight_products,
    "low_sellers_legacy": products.low_sellers_legacy,
    "top_sellers_legacy": products.top_sellers_legacy,
    "low_sellers": products.low_sellers,
    "product_ranking_line_revenue": products.product_ranking_line_revenue,
    "top_sellers": products.top_sellers,
    "product_cube": cubes.product_cube,
    "stream_cube_rollups": lambda spark, d: maintained._cube_view("delivery_area_day")(spark, tables(spark, d)),
    "insight_payload": lambda spark, d: insights._products(tables(spark, d), None),
}


@pytest.mark.parametrize("name", QUERIES)
def test_tasks_grow_in_number_with_the_rows(spark, sf0001, monkeypatch, name):
    query = QUERIES[name]
    expected = normalize(query(spark, sf0001).collect())
    cores = spark.sparkContext.defaultParallelism
    addresses = spark.read.parquet(f"{sf0001}/delivery_addresses.parquet").count()
    monkeypatch.setattr(building, "ROWS_PER_TASK", addresses // (2 * cores))
    dealt = query(spark, sf0001)
    tasks = re.findall(r"hashpartitioning\(\w+#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan_of(dealt))
    assert tasks and all(int(n) >= 2 * cores for n in tasks)
    got = normalize(dealt.collect())
    assert len(got) == len(expected)
    assert all(_close(a, b) for a, b in zip(got, expected))
