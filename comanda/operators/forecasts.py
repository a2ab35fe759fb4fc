"""Forecasts of each store's orders, for staffing and purchasing."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.columns import is_completed, to_day
from comanda.sources.tables import tables

#: Days that are forecast at once, and days of history that a forecast looks at.
HORIZON, HISTORY = 14, 182
#: How much a week counts against the week after it. 0 repeats the last week.
WEIGHTS = (0.97, 0.9, 0.8, 0.6, 0.3, 0.0)
#: Earlier fortnights on which the weight is chosen.
TRIALS = 4


def weekly_pattern(history: np.ndarray, weight: float) -> np.ndarray:
    """The days after ``history``, each the weighted mean of the same weekday in all its weeks."""
    weeks = len(history) // 7
    if not weeks:
        return np.full(HORIZON, history.mean() if len(history) else 0.0)
    shares = weight ** np.arange(weeks - 1, -1, -1)
    week = shares @ history[-7 * weeks:].reshape(weeks, 7) / shares.sum()
    return np.tile(week, HORIZON // 7)


def forecast(history: np.ndarray) -> np.ndarray:
    """The expected demand of the next ``HORIZON`` days.

    Stores that grow need recent weeks, steady ones the calm of many. The weight that would have
    forecast the last fortnights best decides, each judged on the days before it alone.
    """
    ends = [len(history) - HORIZON * k for k in range(1, TRIALS + 1) if len(history) >= HORIZON * k + 7]

    def error(weight: float) -> float:
        return sum(float(((weekly_pattern(history[:end], weight) - history[end:end + HORIZON]) ** 2).sum()) for end in ends)

    return weekly_pattern(history, min(WEIGHTS, key=error))


def demand_forecast(spark: SparkSession, source) -> DataFrame:
    """Completed orders per store and day: two weeks ahead, and the last two as a backtest.

    Orders are counted by store and day in Spark; what reaches a store's forecast is at most
    ``HISTORY`` rows, whatever its number of orders. The backtest sees no order of its own days.
    """
    orders = tables(spark, source).sale_orders.where("created_at is not null and store_id is not null")
    days = orders.groupBy("store_id", to_day().alias("day")).agg(F.count_if(is_completed()).alias("demand"))
    last = orders.agg(F.max(to_day()).alias("last_day"))
    days = days.crossJoin(last)
    recent = F.col("day") > F.date_sub("last_day", HISTORY)
    # A store without recent orders keeps one row, so that it is forecast too.
    stores = days.groupBy("store_id", "last_day").agg(F.min("day").alias("first_day"), F.collect_list(
        F.when(recent, F.struct(F.date_diff("last_day", "day").alias("age"), "demand"))).alias("known"))

    def run(batches):
        for batch in batches:
            for store, last_day, first_day, known in zip(batch["store_id"], batch["last_day"], batch["first_day"], batch["known"]):
                demand = np.zeros(min(HISTORY, (last_day - first_day).days + 1))
                for row in known:
                    demand[-1 - row["age"]] = row["demand"]
                actual = np.r_[np.zeros(max(0, HORIZON - len(demand))), demand[-HORIZON:]]
                dates = [last_day + dt.timedelta(days=n) for n in range(1 - HORIZON, HORIZON + 1)]
                yield pd.DataFrame({
                    "store_id": store, "day": dates, "kind": ["backtest"] * HORIZON + ["forecast"] * HORIZON,
                    "forecast_orders": np.r_[forecast(demand[:-HORIZON]), forecast(demand)],
                    "actual_orders": pd.array([int(n) for n in actual] + [None] * HORIZON, dtype="Int64")})

    return stores.mapInPandas(run, "store_id bigint, day date, kind string, forecast_orders double, actual_orders bigint")
