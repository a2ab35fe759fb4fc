"""Order documents hold exactly their child rows (an exact round trip)."""

from __future__ import annotations

from pyspark.sql import functions as F

from comanda.operators import documents


def test_documents_round_trip(spark, odd):
    docs = documents.sale_documents(spark, odd)
    orders = spark.read.parquet(f"{odd}/sale_orders.parquet")
    lines = spark.read.parquet(f"{odd}/order_lines.parquet")
    addons = spark.read.parquet(f"{odd}/line_addons.parquet")
    payments = spark.read.parquet(f"{odd}/payments.parquet")
    assert docs.count() == orders.count()
    got_lines = docs.select(F.explode("lines").alias("l")).select("l.line_id")
    want_lines = lines.join(orders.select(F.col("id").alias("sale_id")), "sale_id").select(
        F.col("id").alias("line_id"))
    assert got_lines.exceptAll(want_lines).count() == 0
    assert want_lines.exceptAll(got_lines).count() == 0
    got_addons = docs.select(F.explode("lines").alias("l")).select(
        F.explode("l.addons").alias("a")).select("a.addon_id", "a.kind", "a.additional_price")
    assert got_addons.count() == addons.join(
        want_lines.withColumnRenamed("line_id", "line_id"), "line_id").count()
    kinds = {r["kind"]: r for r in got_addons.groupBy("kind").agg(
        F.min("additional_price").alias("lo"), F.max("additional_price").alias("hi")).collect()}
    assert kinds["added"]["lo"] > 0
    assert kinds.get("removed") is None or kinds["removed"]["hi"] < 0
    assert kinds.get("free") is None or kinds["free"]["lo"] == kinds["free"]["hi"] == 0
    got_pay = docs.select(F.explode("payments").alias("p")).agg(F.sum("p.value")).first()[0]
    want_pay = payments.join(orders.select(F.col("id").alias("sale_id")), "sale_id").agg(
        F.sum("value")).first()[0]
    assert got_pay == want_pay


def test_no_total_time_when_a_part_is_zero(spark):
    rows = spark.createDataFrame([(60, 30), (0, 30), (60, 0), (None, 30)], "production_seconds int, delivery_seconds int")
    assert [r[0] for r in rows.select(documents.total_seconds()).collect()] == [90, None, None, None]
