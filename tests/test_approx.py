"""Approximate queries stay within their stated error against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from comanda.operators import cubes, delivery


def test_approx_percentiles_are_observed_values_of_near_rank(spark, sf001):
    approx = {(r["bucket_day"], r["store_id"]): r for r in
              delivery.approx_delivery_percentiles_by_store_day(spark, sf001).collect()}
    orders = (spark.read.parquet(f"{sf001}/sale_orders.parquet")
              .where(F.col("delivery_seconds").isNotNull())
              .select(F.to_date("created_at").alias("d"), "store_id", "delivery_seconds")
              .toPandas())
    groups = orders.groupby(["d", "store_id"])
    assert len(approx) == groups.ngroups
    for (day, store), g in groups:
        values = sorted(g["delivery_seconds"] / 60.0)
        n = len(values)
        row = approx[(day, store)]
        assert row["deliveries"] == n
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes"), (0.95, "p95_minutes")):
            got = row[col]
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got, rel_tol=1e-12)]
            slack = max(1.0, 0.01 * n)
            assert ranks and any(abs(r - q * n) <= slack + 1 for r in ranks), (day, store, q)


def test_approx_distinct_orders_close_to_exact(spark, sf001):
    approx = cubes.approx_distinct_orders_by_product_month(spark, sf001)
    orders = spark.read.parquet(f"{sf001}/sale_orders.parquet").where(
        "sale_status_desc = 'COMPLETED'").select(
        F.col("id").alias("sale_id"), F.trunc(F.to_date("created_at"), "month").alias("month"))
    exact = (spark.read.parquet(f"{sf001}/order_lines.parquet").join(orders, "sale_id")
             .groupBy("product_id", "month").agg(F.count(F.lit(1)).alias("lines_exact"),
                                                 F.count_distinct("sale_id").alias("exact")))
    rows = approx.join(exact, ["product_id", "month"], "full").collect()
    assert rows and all(r["lines"] == r["lines_exact"] for r in rows)
    assert all(r["orders_approx"] <= r["lines"] for r in rows)
    close = sum(abs(r["orders_approx"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)
    assert close >= 0.99 * len(rows)
