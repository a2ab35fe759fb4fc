"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
SAO_PAULO = "America/Sao_Paulo"

MONEY = "decimal(20,2)"

# Portuguese weekday names, Sunday (0) to Saturday (6).
WEEKDAY_NAMES = ["Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado"]


def col(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def status_is(status: str, column: str = "sale_status_desc") -> Column:
    """Exact status match: case and spaces count."""
    return F.col(column) == F.lit(status)


def is_completed(column: str = "sale_status_desc") -> Column:
    return status_is(COMPLETED, column)


def is_cancelled(column: str = "sale_status_desc") -> Column:
    return status_is(CANCELLED, column)


def money_sum(c: str | Column) -> Column:
    """Sum of a money column; 0.00 (never null) over no values."""
    return F.coalesce(F.sum(col(c)), F.lit(0).cast(MONEY)).cast(MONEY)


def money_sum_if(cond: Column, c: str | Column) -> Column:
    return money_sum(F.when(cond, col(c)))


def cents(c: Column) -> Column:
    """Money as whole cents in a double: exact, so that ratios at a bound come out exactly."""
    return (c * 100).cast("decimal(38,0)").cast("double")


def ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den as double; ``default`` when den is 0 or null."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def pct(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """100 x num / den as double."""
    value = F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def mean(c: str | Column) -> Column:
    """Mean as double (decimal averages are cast before dividing)."""
    return F.try_divide(F.sum(col(c).cast("double")), F.count(col(c)).cast("double"))


def minutes(seconds_col: str = "delivery_seconds") -> Column:
    return F.col(seconds_col).cast("double") / F.lit(60.0)


def percentile_minutes(seconds_col: str, q: float) -> Column:
    """Exact continuous percentile (linear interpolation) of seconds, in minutes.

    The aggregate keeps a value -> count map per group and combines it
    map-side, so a hot group costs its number of distinct durations, not
    its rows. Interpolating seconds and dividing by 60 equals interpolating
    minutes.
    """
    return F.percentile(F.col(seconds_col), F.lit(q)) / F.lit(60.0)


def to_day(c: str | Column = "created_at") -> Column:
    """Calendar date of a zoneless timestamp."""
    return F.to_date(col(c))


def month_start(c: str | Column = "created_at") -> Column:
    return F.trunc(F.to_date(col(c)), "month")


def week_start(c: str | Column = "created_at") -> Column:
    """Monday of the week."""
    return F.trunc(F.to_date(col(c)), "week")


def hour_start(c: str | Column = "created_at") -> Column:
    """A zoneless timestamp truncated to its hour (no session-zone round trip)."""
    ts = col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def shifted(c: str | Column = "created_at", tz: str | None = SAO_PAULO) -> Column:
    """Read a zoneless local time in ``tz`` and express it in UTC; None: unchanged."""
    if tz is None:
        return col(c)
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), col(c))


def weekday0(c: Column) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return F.dayofweek(c) - 1


def round_half_up(c: Column, digits: int) -> Column:
    """Round a double half-up through decimal arithmetic."""
    return F.round(c.cast("decimal(38,10)"), digits).cast("double")


def round_half_even(c: Column) -> Column:
    """Round a double to the nearest integer, halves to even, as bigint."""
    return F.bround(c, 0).cast("bigint")


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A zoneless timestamp literal, free of any session or process time zone.

    Aware datetimes are first expressed in UTC; text is read as written.
    """
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = value.isoformat(sep=" ")
    else:
        text = f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: dt.datetime | dt.date) -> Column:
    """The calendar date of a bound as a date literal."""
    if isinstance(value, str):
        return F.to_date(F.lit(value).cast("timestamp_ntz"))
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def aligned(value: dt.datetime | dt.date | str | None, grain: str) -> bool:
    """True when a bound falls on a whole hour or day, so a rollup of that grain can answer."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value is None or not isinstance(value, dt.datetime):
        return True
    if value.minute or value.second or value.microsecond:
        return False
    return grain == "hour" or value.hour == 0
