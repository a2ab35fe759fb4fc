"""Days, weeks and stores exactly at a detector's bound are flagged, near misses are not."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from comanda.operators import anomalies


def daily(spark, rows):
    return spark.createDataFrame([(day, store, 1, Decimal(revenue), 1) for day, store, revenue in rows],
                                 "day date, store_id long, channel_id long, revenue decimal(20,2), orders long")


@pytest.mark.parametrize("cents", [1, 7, 33, 101, 12_345_67])
def test_bounds(spark, cents):
    unit, monday = Decimal(cents) / 100, dt.date(2026, 1, 5)
    days = [(monday, 1, 4 * unit), (monday + dt.timedelta(1), 1, unit), (monday + dt.timedelta(2), 1, unit)]
    peaks = anomalies.daily_peaks(spark, None, daily_input=daily(spark, days)).collect()
    assert [r.flagged for r in peaks] == [True, False, False]
    weeks = [(monday, 1, 5 * unit), (monday + dt.timedelta(7), 1, 4 * unit), (monday + dt.timedelta(14), 1, 4 * unit)]
    drops = anomalies.weekly_drops(spark, None, daily_input=daily(spark, weeks)).collect()
    assert [r.flagged for r in drops] == [False, True, False]
    months = [(dt.date(2026, m, 1), s, (625 - s) * unit * 26 ** (m - 1) * 25 ** (3 - m)) for m in (1, 2, 3) for s in (0, 5)]
    growth = anomalies.store_growth_candidates(spark, None, daily_input=daily(spark, months)).collect()
    assert sorted(r.store_id for r in growth) == [0, 5]
    assert {r.avg_growth_pct for r in growth} == {4.0}
