"""Analytical reports over the gold and silver tables.

Per-group statistics are written as aggregations that Spark computes partially
before the shuffle (``max`` over a struct for arg-max, ``percentile_approx``
sketches, moments for regression), so a busy zone never gathers its raw rows
in one task. Windows are used only where a partition is bounded by the
calendar: one zone-day (at most 50 half-hours) or one zone's daily rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions import dates as D
from gridlake.schemas import INTERCONNECTOR_FLOWS

HALF_HOUR_H = 0.5


def _argmax_period(nd: Column, period: Column) -> Column:
    """Struct (nd, -period) of the greatest nd, lowest period on ties; null when every nd is null."""
    return F.max(F.when(nd.isNotNull(), F.struct(nd.alias("nd"), (-period).alias("neg_period"))))


def daily_demand_rollup(fct: DataFrame) -> DataFrame:
    """Per zone and day: periods present, mean, min and peak demand, energy and peak period."""
    nd, p = F.col("nd"), F.col("settlement_period")
    agg = fct.groupBy("zone_id", "settlement_date", "date_key").agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.avg(nd).alias("avg_nd"),
        F.min(nd).alias("min_nd"),
        F.max(nd).alias("max_nd"),
        (F.sum(nd) * HALF_HOUR_H).alias("energy_mwh"),
        _argmax_period(nd, p).alias("_peak"),
    )
    return agg.select(
        "zone_id", "settlement_date", "date_key", "n_periods", "avg_nd", "min_nd", "max_nd", "energy_mwh",
        (-F.col("_peak.neg_period")).cast("int").alias("peak_period"),
    )


def monthly_carbon_rollup(silver_carbon_in_calendar: DataFrame) -> DataFrame:
    """Per zone and month of ``from_ts``: readings, means and extremes of actual and forecast."""
    ts = F.col("from_ts")
    a, f = F.col("actual_gco2_per_kwh"), F.col("forecast_gco2_per_kwh")
    return silver_carbon_in_calendar.groupBy(
        "zone_id", F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(a).alias("avg_actual"),
        F.avg(f).alias("avg_forecast"),
        F.min(a).alias("min_actual"),
        F.max(a).alias("max_actual"),
    )


def financial_year_demand_summary(fct_with_calendar: DataFrame) -> DataFrame:
    """Per zone and financial year: days, periods, mean demand and the peak half-hour.

    Rolled up in two steps, zone-day then zone-year, so distinct days are
    counted without a distinct aggregate and the peak is an arg-max struct.
    """
    nd = F.col("nd")
    peak = F.max(
        F.when(nd.isNotNull(), F.struct(
            nd.alias("nd"),
            (-F.unix_date("settlement_date")).alias("neg_day"),
            (-F.col("settlement_period")).alias("neg_period"),
        ))
    )
    daily = fct_with_calendar.groupBy("zone_id", "financial_year", "settlement_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(nd).alias("s"), F.count(nd).alias("c"), peak.alias("peak")
    )
    yearly = daily.groupBy("zone_id", "financial_year").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n").alias("n_periods"),
        (F.sum("s") / F.sum("c")).alias("avg_nd"),
        F.max("peak").alias("peak"),
    )
    return yearly.select(
        "zone_id", "financial_year", "n_days", "n_periods",
        F.when(F.col("avg_nd").isNotNull(), F.col("avg_nd")).cast("double").alias("avg_nd"),
        F.col("peak.nd").alias("peak_nd"),
        F.date_from_unix_date(-F.col("peak.neg_day")).alias("peak_date"),
        (-F.col("peak.neg_period")).cast("int").alias("peak_period"),
    )


def top_peak_days(fct: DataFrame, k: int = 5) -> DataFrame:
    """Per zone, the ``k`` days with the highest half-hourly peak (earlier date first on ties)."""
    days = fct.groupBy("zone_id", "settlement_date").agg(
        _argmax_period(F.col("nd"), F.col("settlement_period")).alias("_peak")
    ).where(F.col("_peak").isNotNull())
    w = Window.partitionBy("zone_id").orderBy(F.col("_peak.nd").desc(), F.col("settlement_date").asc())
    ranked = days.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "zone_id", "rank", "settlement_date", F.col("_peak.nd").alias("peak_nd"),
        (-F.col("_peak.neg_period")).cast("int").alias("peak_period"),
    )


def weekday_weekend_profile(fct_with_calendar: DataFrame) -> DataFrame:
    """Mean demand per zone, half-hour and weekday/weekend."""
    return fct_with_calendar.groupBy("zone_id", "is_weekend", "settlement_period").agg(
        F.avg("nd").alias("avg_nd"), F.count(F.lit(1)).alias("n_days")
    )


def carbon_forecast_error(silver_carbon: DataFrame) -> DataFrame:
    """Per zone and UTC day: readings with both values, mean absolute error and bias."""
    a, f = F.col("actual_gco2_per_kwh"), F.col("forecast_gco2_per_kwh")
    both = silver_carbon.where(a.isNotNull() & f.isNotNull())
    return both.groupBy("zone_id", F.to_date("from_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(F.abs(a - f)).alias("mae"),
        F.avg(a - f).alias("bias"),
    )


def greenest_periods(readings: DataFrame, k: int = 3) -> DataFrame:
    """Per zone and day, the ``k`` intervals with the lowest forecast (earlier first on ties).

    ``readings`` has one row per (zone_id, from_ts). A zone-day holds at most
    50 intervals, so the ranking window's partitions are small.
    """
    w = Window.partitionBy("zone_id", "day").orderBy("forecast_gco2_per_kwh", "from_ts")
    return (
        readings.withColumn("day", F.to_date("from_ts"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("zone_id", "day", "rank", "from_ts", "forecast_gco2_per_kwh")
    )


def carbon_band_hours(silver_carbon: DataFrame) -> DataFrame:
    """Hours per zone, UTC day and index band (exact text; null is its own band)."""
    return silver_carbon.groupBy("zone_id", F.to_date("from_ts").alias("day"), "index").agg(
        (F.count(F.lit(1)) * HALF_HOUR_H).alias("hours")
    )


def rolling_7day_carbon(agg_daily_carbon: DataFrame, days: int = 7) -> DataFrame:
    """Mean of the daily mean actual over the ``days`` calendar days ending on each day.

    Missing days are skipped, not counted as zero. A zone's window partition
    holds one row per day, bounded by the calendar.
    """
    w = Window.partitionBy("zone_id").orderBy(F.unix_date("full_date")).rangeBetween(-(days - 1), 0)
    return agg_daily_carbon.select(
        "zone_id", "full_date",
        F.avg("avg_actual_gco2_per_kwh").over(w).alias("avg_actual_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )


def demand_ramp_rates(fct: DataFrame) -> DataFrame:
    """Steepest half-hour rise and fall of demand per zone and day (steps p -> p+1 only)."""
    w = Window.partitionBy("zone_id", "settlement_date").orderBy("settlement_period")
    prev_p = F.lag("settlement_period").over(w)
    prev_nd = F.lag("nd").over(w)
    steps = fct.select(
        "zone_id", "settlement_date",
        F.when(prev_p == F.col("settlement_period") - 1, F.col("nd") - prev_nd).alias("change"),
    )
    return steps.groupBy("zone_id", "settlement_date").agg(
        F.max("change").alias("max_rise"), F.min("change").alias("max_fall")
    )


def interconnector_net_flow(fct: DataFrame) -> DataFrame:
    """Per zone and day: mean net interconnector import (MW) and its energy (MWh)."""
    net = sum((F.coalesce(F.col(c), F.lit(0)) for c in INTERCONNECTOR_FLOWS), F.lit(0)).cast("double")
    return fct.groupBy("zone_id", "settlement_date").agg(
        F.avg(net).alias("avg_net_mw"), (F.sum(net) * HALF_HOUR_H).alias("net_mwh")
    )


def renewable_share_daily(fct: DataFrame) -> DataFrame:
    """Per zone and day: embedded wind and solar energy and their share of demand energy."""
    agg = fct.groupBy("zone_id", "settlement_date").agg(
        (F.sum("embedded_wind_generation") * HALF_HOUR_H).alias("wind_mwh"),
        (F.sum("embedded_solar_generation") * HALF_HOUR_H).alias("solar_mwh"),
        (F.sum("nd") * HALF_HOUR_H).alias("demand_mwh"),
    )
    made = F.coalesce("wind_mwh", F.lit(0.0)) + F.coalesce("solar_mwh", F.lit(0.0))
    share = F.when(F.col("demand_mwh") != 0, made / F.col("demand_mwh"))
    return agg.withColumn("share", share)


def emissions_halfhourly(fct: DataFrame, silver_carbon: DataFrame) -> DataFrame:
    """Half-hourly demand matched to the measured intensity of the same zone and UTC instant.

    A period starts (p-1) half-hours of elapsed time after local midnight in UK
    civil time, so clock-change days have 46 or 50 periods. Tonnes of CO2 are
    MW x gCO2/kWh / 2000 for a half-hour.
    """
    demand = fct.select(
        "zone_id", "settlement_date", "settlement_period",
        D.period_start_utc(F.col("settlement_date"), F.col("settlement_period")).alias("start_utc"),
        "nd",
    )
    carbon = silver_carbon.select(
        "zone_id", F.col("from_ts").alias("start_utc"), "actual_gco2_per_kwh"
    )
    joined = demand.join(carbon, ["zone_id", "start_utc"], "inner")
    return joined.select(
        "zone_id", "settlement_date", "settlement_period", "start_utc", "nd", "actual_gco2_per_kwh",
        (F.col("nd") * F.col("actual_gco2_per_kwh") / 2000).alias("tonnes_co2"),
    )


def daily_emissions(emissions: DataFrame) -> DataFrame:
    """Per zone and day: matched half-hours, emitted tonnes, energy and demand-weighted intensity."""
    rows = emissions.where(F.col("tonnes_co2").isNotNull())
    agg = rows.groupBy("zone_id", "settlement_date").agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.sum("tonnes_co2").alias("tonnes_co2"),
        (F.sum("nd") * HALF_HOUR_H).alias("energy_mwh"),
    )
    weighted = F.when(F.col("energy_mwh") != 0, F.col("tonnes_co2") * 1000 / F.col("energy_mwh"))
    return agg.withColumn("weighted_gco2_per_kwh", weighted)


def monthly_emissions_account(filled: DataFrame, silver_carbon: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per zone and month, tonnes of CO2 from measured half-hours and from estimates where data is missing.

    ``filled`` is the gap-filled demand. A half-hour takes the measured intensity of its start, or else
    the forecast; it counts as measured only if its demand isn't filled either. Half-hours without any
    intensity are counted as uncovered.
    """
    key = ["zone_id", "start_utc"]
    actual = silver_carbon.select("zone_id", F.col("from_ts").alias("start_utc"), F.col("actual_gco2_per_kwh").alias("actual"))
    forecast = forecasts.select("zone_id", F.col("from_ts").alias("start_utc"), F.col("forecast_gco2_per_kwh").alias("forecast"))
    start = D.period_start_utc(F.col("settlement_date"), F.col("settlement_period"))
    rows = filled.where(F.col("nd").isNotNull()).withColumn("start_utc", start).join(actual, key, "left").join(forecast, key, "left")
    measured = ~F.col("filled") & F.col("actual").isNotNull()
    covered = F.coalesce("actual", "forecast").isNotNull()
    tonnes = F.col("nd") * F.coalesce("actual", "forecast") / 2000
    total = lambda which: F.coalesce(F.sum(F.when(which, tonnes)), F.lit(0.0))
    return rows.groupBy("zone_id", F.trunc("settlement_date", "month").alias("month")).agg(
        F.count_if(measured).alias("n_measured"), F.count_if(covered & ~measured).alias("n_estimated"),
        F.count_if(~covered).alias("n_uncovered"), total(measured).alias("measured_tonnes"),
        total(covered & ~measured).alias("estimated_tonnes"),
    )


def regional_daily_demand(daily: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily energy and peak summed over each region's zones (national zone and unassigned excluded)."""
    regional = zones.where((F.col("zone_kind") != "national") & F.col("region").isNotNull()).select(
        "zone_id", "region"
    )
    joined = daily.join(regional, "zone_id", "inner")
    return joined.groupBy("region", "settlement_date").agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.sum("energy_mwh").alias("energy_mwh"),
        F.max("max_nd").alias("max_zone_peak_nd"),
    )


def gap_fill_interpolation(fct: DataFrame, periods: int = 48) -> DataFrame:
    """All periods 1..``periods`` of each zone-day, interior gaps filled by linear interpolation.

    Each zone-day is a window partition of at most ``periods`` rows. Known
    values keep ``filled`` false; periods before the first or after the last
    known value stay null. Known values grow with the fact, so they aren't broadcast.
    """
    days = fct.select("zone_id", "settlement_date").distinct()
    grid = days.select(
        "zone_id", "settlement_date",
        F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("settlement_period"),
    )
    known = fct.where(F.col("nd").isNotNull()).select("zone_id", "settlement_date", "settlement_period", "nd")
    full = grid.join(known.hint("merge"), ["zone_id", "settlement_date", "settlement_period"], "left")
    w = Window.partitionBy("zone_id", "settlement_date").orderBy("settlement_period")
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    point = F.when(F.col("nd").isNotNull(), F.struct(F.col("settlement_period").alias("p"), F.col("nd").alias("v")))
    filled = full.withColumns(
        {"_prev": F.last(point, ignorenulls=True).over(before), "_next": F.first(point, ignorenulls=True).over(after)}
    )
    p = F.col("settlement_period")
    interp = F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * (p - F.col("_prev.p")) / (
        F.col("_next.p") - F.col("_prev.p")
    )
    gap = F.col("nd").isNull() & F.col("_prev").isNotNull() & F.col("_next").isNotNull()
    return filled.select(
        "zone_id", "settlement_date", "settlement_period",
        F.when(gap, interp).otherwise(F.col("nd")).cast("double").alias("nd"),
        gap.alias("filled"),
    )


def carbon_forecast_calibration(silver_carbon: DataFrame) -> DataFrame:
    """Per zone, the least-squares line actual = intercept + slope x forecast, with its r2.

    Built from population variances and covariance, which Spark accumulates
    with a numerically stable one-pass update and merges across partitions.
    """
    x, y = F.col("forecast_gco2_per_kwh").cast("double"), F.col("actual_gco2_per_kwh").cast("double")
    both = silver_carbon.where(x.isNotNull() & y.isNotNull())
    m = both.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("cxy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
    )
    fit = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    return m.select(
        "zone_id", "n",
        slope.alias("slope"),
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def approx_nd_quantiles(fct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per zone and month: exact count and approximate median and 95th percentile of demand."""
    rows = fct.where(F.col("nd").isNotNull())
    day = F.col("settlement_date")
    q = F.percentile_approx("nd", [0.5, 0.95], accuracy)
    agg = rows.groupBy(
        "zone_id", F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("zone_id", "year", "month", "n", F.col("_q")[0].alias("p50_nd"), F.col("_q")[1].alias("p95_nd"))


def approx_daily_carbon_percentiles(silver_carbon: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day across zones: exact count and approximate 10th, 50th and 90th percentile of actual."""
    q = F.percentile_approx("actual_gco2_per_kwh", [0.1, 0.5, 0.9], accuracy)
    agg = silver_carbon.groupBy(F.to_date("from_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("day", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def approx_distinct_landed_keys(raw_demand: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per landing day: exact row count and a HyperLogLog estimate of distinct demand keys.

    Null key parts count as values. ``rsd`` 0.01 keeps the estimate well within 5%.
    """
    key = F.struct("zone_id", "SETTLEMENT_DATE", "SETTLEMENT_PERIOD")
    return raw_demand.groupBy("target_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(key, rsd).alias("approx_keys")
    )


def iterative_outlier_trim(spark, values: DataFrame, k: float = 4.0, state_dir: str | None = None) -> DataFrame:
    """Per zone, drop values farther than ``k`` population deviations from the mean until none are.

    The values a zone keeps after any number of rounds are exactly those inside
    every band so far, which is one interval [lo, hi]; so a round is one
    aggregation over the values joined to a per-zone state row (lo, hi, count).
    The state (one row per zone) is written to ``state_dir`` each round and read
    back, which cuts the lineage; the loop runs on the driver only over rounds
    and ends when no zone removed a value, which must happen because every
    other round shrinks some zone.

    ``values`` has columns (zone_id, nd) with non-null nd. Output: zone_id,
    mean_nd, sd_nd, n_kept, n_removed, rounds.
    """
    import itertools
    import uuid

    from gridlake.session import new_workspace

    state_dir = state_dir or new_workspace(spark, "outlier_trim")
    rounds_written = itertools.count()

    def keep(df: DataFrame) -> DataFrame:
        path = f"{state_dir}/round-{next(rounds_written)}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    values = keep(values.select("zone_id", F.col("nd").cast("double").alias("v")))  # derived once, read each round
    stats = values.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n_total"), F.count(F.lit(1)).alias("n"),
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("sd"),
    )
    state = stats.select(
        "zone_id", "n_total", "n", "mean", "sd", F.lit(1).alias("rounds"),
        (F.col("mean") - k * F.col("sd")).alias("lo"), (F.col("mean") + k * F.col("sd")).alias("hi"),
        F.lit(False).alias("done"),
    )
    state = keep(state)
    while state.where(~F.col("done")).limit(1).count() > 0:
        active = state.where(~F.col("done")).select("zone_id", "lo", "hi")
        kept = values.join(active, "zone_id").where(F.col("v").between(F.col("lo"), F.col("hi")))
        nxt = kept.groupBy("zone_id").agg(
            F.count(F.lit(1)).alias("n2"), F.avg("v").alias("mean2"), F.stddev_pop("v").alias("sd2")
        )
        joined = state.join(nxt, "zone_id", "left")
        same = F.col("done") | F.col("n2").isNull() | (F.col("n2") == F.col("n"))
        state = joined.select(
            "zone_id", "n_total",
            F.when(same, F.col("n")).otherwise(F.col("n2")).alias("n"),
            F.when(same, F.col("mean")).otherwise(F.col("mean2")).alias("mean"),
            F.when(same, F.col("sd")).otherwise(F.col("sd2")).alias("sd"),
            F.when(same, F.col("rounds")).otherwise(F.col("rounds") + 1).alias("rounds"),
            F.when(same, F.col("lo")).otherwise(F.greatest(F.col("lo"), F.col("mean2") - k * F.col("sd2"))).alias("lo"),
            F.when(same, F.col("hi")).otherwise(F.least(F.col("hi"), F.col("mean2") + k * F.col("sd2"))).alias("hi"),
            same.alias("done"),
        )
        state = keep(state)
    return state.select(
        "zone_id", F.col("mean").alias("mean_nd"), F.col("sd").alias("sd_nd"),
        F.col("n").alias("n_kept"), (F.col("n_total") - F.col("n")).alias("n_removed"),
        F.col("rounds").cast("int").alias("rounds"),
    )
