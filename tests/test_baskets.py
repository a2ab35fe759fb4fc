"""Cross-selling rules equal a count of all subsets of small baskets."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

import pytest

from comanda.operators.baskets import cross_sell_rules
from comanda.sources.tables import Tables, frame


def basket_tables(spark, baskets):
    """An order with a line per product; every line comes twice, and one line has no order."""
    products = sorted({p for b in baskets for p in b})
    lines = [(s, p) for s, b in enumerate(baskets) for p in b] * 2 + [(999_999, 1)]
    return Tables.from_frames(
        spark, sale_orders=frame(spark, "sale_orders", [{"id": i, "created_at": dt.datetime(2026, 1, 5)} for i in range(len(baskets))]),
        products=frame(spark, "products", [{"id": p, "name": "Suco"} for p in products]),
        order_lines=frame(spark, "order_lines", [{"id": i, "sale_id": s, "product_id": p, "quantity": 2.0} for i, (s, p) in enumerate(lines)]))


def expected(baskets, support, confidence):
    counts = {}
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for items in combinations(sorted(basket), size):
                counts[items] = counts.get(items, 0) + 1
    total, rules = len(baskets), {}
    for items, together in counts.items():
        for offer in items if len(items) > 1 else ():
            rest = tuple(p for p in items if p != offer)
            if Fraction(together, total) >= support and Fraction(together, counts[rest]) >= confidence:
                share = together / counts[rest]
                rules[",".join(map(str, rest)), offer] = (together, together / total, share, share / (counts[offer,] / total))
    return rules


@pytest.mark.parametrize("support, confidence", [("0.07", "0.3"), ("0.01", "0.1"), ("0.15", "0.6")])
def test_equals_all_subsets(spark, support, confidence):
    draw = random.Random(5)
    baskets = [set(draw.sample([2, 3, 5, 7, 10, 11, 100], draw.randint(1, 5))) for _ in range(100)]
    found = cross_sell_rules(spark, basket_tables(spark, baskets), float(support), float(confidence)).collect()
    rules = {(r.basket_ids, r.offer_id): tuple(r)[3:] for r in found}
    want = expected(baskets, Fraction(support), Fraction(confidence))
    assert len(found) == len(rules) and rules.keys() == want.keys() and want
    assert all(rules[key] == pytest.approx(want[key]) for key in want)


def test_bounds_count_exactly_and_no_orders_give_no_rules(spark):
    # 3 of 1,000 baskets reach a support of 0.003, and 3 of 30 a confidence of 0.1.
    baskets = [{1, 2}] * 3 + [{1}] * 27 + [{3}] * 970
    found = {(r.basket_ids, r.offer_id) for r in cross_sell_rules(spark, basket_tables(spark, baskets), 0.003, 0.1).collect()}
    assert found == {("1", 2), ("2", 1)}
    empty = Tables.from_frames(spark, **{n: frame(spark, n, []) for n in ("sale_orders", "order_lines", "products")})
    assert cross_sell_rules(spark, empty).count() == 0
