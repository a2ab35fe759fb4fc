"""Query scope: period, stores, channels and status as one predicate.

A scope only ever adds a ``where`` on ``sale_orders`` columns, so Catalyst
pushes its bounds and ``IN`` lists into the Parquet scan (and onto month
partitions when the tables are stored partitioned by order month).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.columns import aligned, date_literal, ntz_literal
from comanda.sources.tables import Tables, schema_of, tables


class ScopeError(ValueError):
    """A request asks for stores the caller may not see."""


@dataclass(frozen=True)
class Scope:
    """Half-open period ``[start, end)`` plus optional id lists and status.

    An absent bound does not limit; an absent or empty list means no filter;
    ``status`` is an exact match (case and spaces count). ``no_rows`` makes
    the scope match nothing (an empty permission list).
    """

    start: dt.datetime | None = None
    end: dt.datetime | None = None
    store_ids: tuple[int, ...] | None = None
    channel_ids: tuple[int, ...] | None = None
    status: str | None = None
    no_rows: bool = False

    def predicate(self, ts: str = "created_at") -> Column:
        cond = F.lit(True)
        if self.no_rows:
            return F.lit(False)
        if self.start is not None:
            cond = cond & (F.col(ts) >= ntz_literal(self.start))
        if self.end is not None:
            cond = cond & (F.col(ts) < ntz_literal(self.end))
        if self.store_ids:
            cond = cond & F.col("store_id").isin(list(self.store_ids))
        if self.channel_ids:
            cond = cond & F.col("channel_id").isin(list(self.channel_ids))
        if self.status is not None:
            cond = cond & (F.col("sale_status_desc") == F.lit(self.status))
        return cond

    def month_predicate(self) -> Column:
        """Bounds on the ``month`` partition column of a month-partitioned store."""
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (F.col("month") >= F.trunc(date_literal(self.start), "month"))
        if self.end is not None:
            last = F.to_date(ntz_literal(self.end) - F.expr("INTERVAL '0.000001' SECOND"))
            cond = cond & (F.col("month") <= F.trunc(last, "month"))
        return cond

    def apply(self, orders: DataFrame) -> DataFrame:
        """Keep the orders in scope; on a month-partitioned store, prune months too."""
        if self == Scope():
            return orders
        return self.within_months(orders).where(self.predicate())

    def within_months(self, table: DataFrame) -> DataFrame:
        """Prune a fact table stored by order month to the months of the period.

        Lines, add-ons, payments and addresses lie in their order's month, so
        a join to the orders in scope loses nothing. Other tables stay whole.
        """
        if "month" in table.columns and (self.start is not None or self.end is not None):
            return table.where(self.month_predicate())
        return table

    def with_period(self, start, end) -> "Scope":
        return Scope(start, end, self.store_ids, self.channel_ids, self.status, self.no_rows)

    def rollup_can_answer(self, grain: str) -> bool:
        """A rollup of ``grain`` answers when no store, channel or status filter
        applies and both bounds fall on its grain."""
        return (not self.filters_dimensions and self.status is None
                and aligned(self.start, grain) and aligned(self.end, grain))

    @property
    def filters_dimensions(self) -> bool:
        """True when stores or channels are filtered (rollups cannot answer)."""
        return bool(self.store_ids) or bool(self.channel_ids) or self.no_rows


ALL = Scope()


def scoped(t: Tables, scope: Scope | None) -> DataFrame:
    """``sale_orders`` restricted to a scope."""
    return (scope or ALL).apply(t.sale_orders)


def child_rows(t: Tables, name: str, scope: Scope | None) -> DataFrame:
    """A table that hangs on orders, without months that the scope rules out."""
    return (scope or ALL).within_months(t.table(name))


#: Days that each period preset of the dashboards covers, its last day included.
PRESETS = {"today": 1, "7days": 7, "30days": 30, "90days": 90}


def preset_periods(as_of: dt.date | None) -> list[tuple[str, str, dt.date | None, dt.date | None]]:
    """Preset, ``current`` or ``previous``, first and last day of every preset's two periods.

    The current period ends with ``as_of`` (never the wall clock), the previous one on
    the day before the current one begins. Without a date the days are None.
    """
    found = []
    for preset, days in PRESETS.items():
        for number, period in enumerate(("current", "previous")):
            last = as_of and as_of - dt.timedelta(days=number * days)
            found.append((preset, period, last and last - dt.timedelta(days=days - 1), last))
    return found


def effective_stores(allowed: list[int] | None, requested: list[int] | None) -> Scope:
    """Resolve row-level store permissions into a scope.

    A requested id outside a non-null ``allowed`` list raises. Requested
    stores win when given; else the allowed ones; ``allowed=None`` is
    unrestricted and an empty ``allowed`` list matches no rows.
    """
    if allowed is not None and requested:
        forbidden = sorted(set(requested) - set(allowed))
        if forbidden:
            raise ScopeError(f"stores not allowed: {forbidden}")
    if requested:
        return Scope(store_ids=tuple(dict.fromkeys(requested)))
    if allowed is None:
        return ALL
    if not allowed:
        return Scope(no_rows=True)
    return Scope(store_ids=tuple(dict.fromkeys(allowed)))


def scoped_orders(spark: SparkSession, source, start=None, end=None, store_ids=None,
                  channel_ids=None, status=None) -> DataFrame:
    """The ``sale_orders`` rows inside a scope, all columns unchanged."""
    t = tables(spark, source)
    scope = Scope(start, end, tuple(store_ids) if store_ids else None,
                  tuple(channel_ids) if channel_ids else None, status)
    return scope.apply(t.sale_orders).select(*schema_of("sale_orders").fieldNames())


def restrict_stores(spark: SparkSession, source, allowed=None, requested=None) -> DataFrame:
    """``sale_orders`` limited to the stores a caller may see."""
    t = tables(spark, source)
    kept = effective_stores(allowed, requested).apply(t.sale_orders)
    return kept.select(*schema_of("sale_orders").fieldNames())
