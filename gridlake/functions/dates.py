"""Calendar and clock functions.

Column functions are pure expressions that stay inside whole-stage codegen. None
depends on the session time zone: UTC dates come from epoch arithmetic and UK
civil time from an explicit zone name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UK_ZONE = "Europe/London"
MICROS_PER_DAY = 86_400_000_000


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, spread over tasks.

    An empty range (start after end) gives no rows rather than an error.
    """
    first, last = as_date(start), as_date(end)
    n_days = max((last - first).days + 1, 0)
    return spark.range(n_days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("full_date")
    )


def date_key(day: Column) -> Column:
    """Integer yyyymmdd key of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def iso_day_of_week(day: Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(day) + 1).cast("int")


def is_weekend(day: Column) -> Column:
    return iso_day_of_week(day).isin(6, 7)


def month_name(day: Column) -> Column:
    """Full English month name, such as January."""
    return F.date_format(day, "MMMM")


def day_name(day: Column) -> Column:
    """Full English weekday name, such as Monday."""
    return F.date_format(day, "EEEE")


def financial_year(day: Column, start_month: int = 4) -> Column:
    """Year starting on the first of ``start_month``, labelled by the year it starts in."""
    return F.when(F.month(day) >= start_month, F.year(day)).otherwise(F.year(day) - 1).cast("int")


def period_label(period: Column) -> Column:
    """Settlement period to its HH:MM start: 1 -> 00:00, 48 -> 23:30, 49 -> 24:00."""
    p = period - 1
    return F.format_string("%02d:%02d", F.floor(p / 2), F.pmod(p, F.lit(2)) * 30)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (a ``timestamp`` column)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_midnight_after(day: Column) -> Column:
    """The instant at 00:00 UTC at the end of ``day``."""
    return F.timestamp_micros((F.unix_date(day) + 1).cast("long") * MICROS_PER_DAY)


def local_midnight_utc(day: Column, zone: str = UK_ZONE) -> Column:
    """UTC wall clock (zoneless) of local midnight starting ``day`` in ``zone``."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), day.cast("timestamp_ntz"))


def half_hours_in_local_day(day: Column, zone: str = UK_ZONE) -> Column:
    """Half-hours in the civil day: 46 on the spring clock change, 50 on the autumn one."""
    start = local_midnight_utc(day, zone)
    end = local_midnight_utc(F.date_add(day, 1), zone)
    return (F.timestamp_diff("MINUTE", start, end) / 30).cast("int")


def period_start_utc(day: Column, period: Column, zone: str = UK_ZONE) -> Column:
    """UTC wall clock of a settlement period's start: (period-1) half-hours after local midnight."""
    return F.timestamp_add("MINUTE", (period - 1) * 30, local_midnight_utc(day, zone))


def instant(value) -> dt.datetime:
    """A timezone-aware instant from a datetime or ISO text; naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zoneless timestamp's wall clock."""
    return F.timestamp_diff("MICROSECOND", _ntz_epoch(), ts)


def ntz_from_micros(micros: Column) -> Column:
    """The zoneless timestamp ``micros`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, _ntz_epoch())
