"""Demand shapes and next-day forecasts, trained with Spark MLlib.

Both models see demand scaled by each zone's size, so zones of very different
size share one model: shapes are divided by the day's mean demand, forecast
inputs by the zone's typical demand.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions import dates as D
from gridlake.session import new_workspace
from gridlake.sources.storage import materialize_table

PERIODS = list(range(1, 49))


def daily_shapes(filled: DataFrame) -> DataFrame:
    """One row per zone-day with all 48 half-hours known: demand divided by the day's mean.

    ``filled`` is the gap-filled fact (zone_id, settlement_date, settlement_period, nd).
    Pivoting on the fixed period list needs no extra pass to find the values.
    """
    wide = filled.groupBy("zone_id", "settlement_date").pivot("settlement_period", PERIODS).agg(F.first("nd"))
    cols = [F.col(f"`{p}`") for p in PERIODS]
    mean = sum(cols, F.lit(0.0)) / len(PERIODS)
    complete = F.lit(True)
    for c in cols:
        complete = complete & c.isNotNull()
    return wide.where(complete & (mean > 0)).select(
        "zone_id", "settlement_date", *[(c / mean).alias(f"p{p}") for c, p in zip(cols, PERIODS)]
    )


def cluster_daily_profiles(filled: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each complete zone-day to one of ``k`` typical demand shapes (k-means).

    Output: zone_id, settlement_date, cluster, distance (Euclidean, to the
    cluster's centre, in units of the day's mean demand). There are no
    more clusters than different shapes. The shapes are derived once and stored,
    since clustering reads them many times.
    """
    spark = filled.sparkSession
    shapes = materialize_table(spark, daily_shapes(filled), new_workspace(spark, "daily_shapes"))
    different = shapes.drop("zone_id", "settlement_date").distinct().limit(k).count()
    if different < 2:
        return shapes.select("zone_id", "settlement_date", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    features = VectorAssembler(inputCols=[f"p{p}" for p in PERIODS], outputCol="features").transform(shapes)
    model = KMeans(k=different, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centres = features.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>"
    )
    assigned = model.transform(features).select(
        "zone_id", "settlement_date", F.col("cluster").cast("int").alias("cluster"),
        vector_to_array("features").alias("v"),
    )
    joined = assigned.join(F.broadcast(centres), "cluster")
    dist = F.sqrt(F.aggregate(
        F.zip_with("v", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    ))
    return joined.select("zone_id", "settlement_date", "cluster", dist.alias("distance"))


def forecast_features(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone, day and period: demand and its lags (same period 1 and 7 days before), scaled by zone size.

    The lags come from one window for each zone and period, which holds a row a day.
    """
    size = zones.select("zone_id", F.col("typical_demand_mw").alias("size")).where(F.col("size") > 0)
    days = Window.partitionBy("zone_id", "settlement_period").orderBy(F.unix_date("settlement_date"))
    lags = {f"lag{n}": F.max("nd").over(days.rangeBetween(-n, -n)) for n in (1, 7)}
    key = ["zone_id", "settlement_date", "settlement_period"]
    return history.withColumns(lags).where("lag1 IS NOT NULL").join(size, "zone_id").select(
        *key, (F.col("nd") / F.col("size")).alias("y"),
        (F.col("lag1") / F.col("size")).alias("lag1"), (F.coalesce("lag7", "lag1") / F.col("size")).alias("lag7"),
        D.is_weekend(F.col("settlement_date")).cast("double").alias("weekend"),
    )


def next_day_forecast(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Forecast each zone's 48 half-hours of demand for the day after its latest settlement date.

    A linear model on the previous day's and previous week's demand at the same
    half-hour and a weekend flag, fitted on all zones' history scaled by zone
    size. A half-hour that the last day lacks takes its latest earlier value, and
    one the zone never had takes the mean of the others. Where no zone has two days in a row to learn
    from, the last day is repeated. ``history`` has zone_id,
    settlement_date, settlement_period and nd; it is read several times, so pass
    a stored table. Output: zone_id, forecast_date, settlement_period, forecast_nd.
    """
    history = history.where(F.col("nd").isNotNull()).select("zone_id", "settlement_date", "settlement_period", "nd")
    assembler = VectorAssembler(inputCols=["lag1", "lag7", "weekend"], outputCol="features")
    features = materialize_table(history.sparkSession, forecast_features(history, zones), new_workspace(history.sparkSession, "forecast_features"))
    train = assembler.transform(features)  # stored, since fitting reads them several times
    model = None if train.isEmpty() else LinearRegression(featuresCol="features", labelCol="y", regParam=1e-6).fit(train)
    size = zones.select("zone_id", F.col("typical_demand_mw").alias("size")).where(F.col("size") > 0)
    latest = history.groupBy("zone_id", "settlement_period").agg(
        F.max(F.struct("settlement_date", "nd")).alias("latest")
    ).select("zone_id", "settlement_period", F.col("latest.nd").alias("lag1"))
    days = history.groupBy("zone_id").agg(F.date_add(F.max("settlement_date"), 1).alias("forecast_date"))
    slots = days.select("*", F.explode(F.sequence(F.lit(1), F.lit(48))).alias("settlement_period"))
    means = latest.groupBy("zone_id").agg(F.avg("lag1").alias("mean"))
    lag7 = history.select("zone_id", F.date_add("settlement_date", 7).alias("forecast_date"), "settlement_period", F.col("nd").alias("lag7"))
    rows = (
        slots.join(latest, ["zone_id", "settlement_period"], "left").join(means, "zone_id")
        .join(lag7, ["zone_id", "forecast_date", "settlement_period"], "left").join(size, "zone_id")
        .withColumn("lag1", F.coalesce("lag1", "mean"))
    )
    feats = rows.select(
        "zone_id", "forecast_date", "settlement_period", "size",
        (F.col("lag1") / F.col("size")).alias("lag1"),
        (F.coalesce("lag7", "lag1") / F.col("size")).alias("lag7"),
        D.is_weekend(F.col("forecast_date")).cast("double").alias("weekend"),
    )
    forecast = model.transform(assembler.transform(feats)) if model else feats.withColumn("prediction", F.col("lag1"))
    return forecast.select(
        "zone_id", "forecast_date", "settlement_period", (F.col("prediction") * F.col("size")).alias("forecast_nd")
    )
