"""Shared inputs of several operators: counted lines, deliveries, add-ons.

Fact-to-fact joins (lines to orders, addresses to orders) shuffle both sides
on ``sale_id``; only the columns an operator needs are carried into the
shuffle, and Spark broadcasts dimensions by their size. Large tables are dealt
out over more tasks, not over larger ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions.columns import is_completed
from comanda.plans.scope import Scope, child_rows, scoped
from comanda.sources.tables import Tables


#: Rows of a table hanging on orders that one task joins and groups, about.
ROWS_PER_TASK = 250_000


def dealt_by(key: str, rows: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows and their orders, both dealt out by ``key`` in tasks of about ``ROWS_PER_TASK`` rows.

    Spark merges shuffled partitions until there is about one a core, so that what a
    task sorts and groups would grow with the table. Where one task a core is enough,
    the frames stay as they are. Rows are counted from the file footers.
    """
    tasks = rows.count() // ROWS_PER_TASK
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows, orders
    return rows.repartition(tasks, key), orders.repartition(tasks, key)


def orders_for(t: Tables, scope: Scope | None = None, completed: bool = False) -> DataFrame:
    orders = scoped(t, scope)
    if completed:
        orders = orders.where(is_completed())
    return orders


def counted_lines(t: Tables, order_cols: list[str], scope: Scope | None = None,
                  completed: bool = False, product_name: bool = True) -> DataFrame:
    """Lines whose order exists (in scope) and whose product exists.

    Orphan lines drop out in the inner join to orders; a product repeated
    within an order counts once per line. ``order_cols`` are carried from
    the order (renamed ``order_<col>`` when they clash with line columns).
    """
    orders = orders_for(t, scope, completed)
    carried = [F.col("id").alias("sale_id")] + [
        F.col(c).alias(c if c not in ("id", "quantity") else f"order_{c}") for c in order_cols]
    lines = child_rows(t, "order_lines", scope).select(
        "id", "sale_id", "product_id", "quantity", "base_price", "total_price")
    lines, orders = dealt_by("sale_id", lines, orders.select(*carried))
    joined = lines.join(orders, "sale_id")
    products = t.table("products").select(F.col("id").alias("product_id"),
                                        F.col("name").alias("product_name"))
    if not product_name:
        products = products.select("product_id")
    return joined.join(products, "product_id")


def top_level_addons(t: Tables, scope: Scope | None = None) -> DataFrame:
    """Add-ons chosen on a line (nested customizations excluded)."""
    return child_rows(t, "line_addons", scope).where(F.col("parent_addon_id").isNull())


def deliveries(t: Tables, scope: Scope | None = None, completed: bool = False,
               cols: tuple[str, ...] = ()) -> DataFrame:
    """Orders with a delivery duration (any status unless ``completed``)."""
    orders = orders_for(t, scope, completed).where(F.col("delivery_seconds").isNotNull())
    return orders.select("id", "delivery_seconds", *cols)


def deliveries_at_addresses(t: Tables, scope: Scope | None = None, completed: bool = False,
                            cols: tuple[str, ...] = (), how: str = "inner") -> DataFrame:
    """Deliveries joined to every address row of their order.

    An order with two address rows counts twice; ``how='inner'`` drops one
    without an address, ``how='left'`` keeps it with a null city.
    """
    orders = deliveries(t, scope, completed, cols)
    addresses = child_rows(t, "delivery_addresses", scope).select(
        F.col("sale_id").alias("id"), "city", "neighborhood")
    addresses, orders = dealt_by("id", addresses, orders)
    return orders.join(addresses, "id", how)
