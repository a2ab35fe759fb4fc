"""Orders whose amounts disagree with their lines, their charges or their payments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.columns import MONEY, is_completed
from comanda.sources.tables import tables
from comanda.streaming.changes import apply_winners, winners


def _amount(*columns: str) -> Column:
    """The sum of money columns; null counts as 0."""
    return reduce(Column.__add__, [F.coalesce(F.col(c), F.lit(0)).cast(MONEY) for c in columns]).cast(MONEY)


def reconcile_orders(spark: SparkSession, source) -> DataFrame:
    """One row for each order and check whose expected and actual amounts differ by a cent or more.

    Orders first take their latest change. ``items`` compares the lines, each rounded to
    cents, with the order's items; ``total`` the items and charges with the total;
    ``payment`` what the order should bring (nothing unless completed) with what was
    paid. A paid order that was cancelled later thus shows its refund.
    """
    t = tables(spark, source)
    orders = apply_winners(t.sale_orders, winners(t.order_changes)).withColumnRenamed("id", "sale_id")
    cents = F.round(F.col("total_price").cast("decimal(28,10)"), 2)
    lines = t.order_lines.groupBy("sale_id").agg(F.sum(cents).cast(MONEY).alias("lines"))
    paid = t.payments.groupBy("sale_id").agg(F.sum("value").cast(MONEY).alias("paid"))
    charged = _amount("total_amount_items", "total_increase", "delivery_fee", "service_tax_fee") - _amount("total_discount")
    due = F.when(is_completed(), _amount("total_amount")).otherwise(F.lit(0))
    checks = [F.struct(F.lit(name).alias("check"), expected.cast(MONEY).alias("expected"), actual.alias("actual"))
              for name, expected, actual in (("items", _amount("lines"), _amount("total_amount_items")),
                                             ("total", charged, _amount("total_amount")), ("payment", due, _amount("paid")))]
    found = orders.join(lines, "sale_id", "left").join(paid, "sale_id", "left").select("sale_id", "store_id", F.inline(F.array(*checks)))
    return found.where("expected <> actual").select(
        "sale_id", "check", "store_id", "expected", "actual", (F.col("actual") - F.col("expected")).cast(MONEY).alias("difference"))
