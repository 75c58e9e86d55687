"""Forecast of the monthly TEU of each yard location for a coming year.

A location's level is the mean of its past months, recent ones counting more; a
month without containers counts as 0. The level is spread over the year by the
terminal's own seasons, which are known far better than those of one location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.common import open_run
from quayside.plans.transact import build_fact_transact

#: A month counts half as much as one that is so many months younger.
HALF_LIFE = 18
#: TEU a month at which the terminal's seasons count half.
SEASON_WEIGHT = 200
TESTED_YEAR, COMING_YEAR = 2023, 2025


def monthly_teu(fact: DataFrame) -> DataFrame:
    """LOC_KEY, YEAR, MONTH and TEU, received and delivered, of the throughput fact."""
    teu = F.coalesce("TOTAL_QUANTITY_R", F.lit(0)) + F.coalesce("TOTAL_QUANTITY_D", F.lit(0))
    return fact.filter("YEAR IS NOT NULL").groupBy("LOC_KEY", F.col("YEAR").cast("int").alias("YEAR"), F.col("MONTH").cast("int").alias("MONTH")).agg(
        F.sum(teu).cast("double").alias("TEU")
    )


def forecast_year(months: DataFrame, year: int) -> DataFrame:
    """PREDICTED_TEU for each month of `year` and each location that has a row
    in `months` before that year. Later rows have no influence."""
    age = (F.lit(year) - F.col("YEAR")) * 12 - F.col("MONTH") + 1  # 1 for the last December
    past = months.filter(F.col("YEAR") < year).withColumn("age", age)

    def weight(months_ago: Column) -> Column:
        return F.pow(F.lit(0.5), months_ago / HALF_LIFE)

    oldest = past.agg(F.max("age")).first()[0] or 1
    every = past.sparkSession.range(1, oldest + 1).select(F.col("id").alias("age"), F.pmod(-F.col("id"), F.lit(12)).cast("int") + 1)
    every = every.toDF("age", "MONTH")  # one row for each past month
    total = every.join(past.groupBy("age").agg(F.sum("TEU").alias("TEU")), "age", "left").fillna(0.0, ["TEU"])
    whole = total.agg(F.sum(weight(F.col("age"))).alias("weights"), (F.sum(F.col("TEU") * weight(F.col("age"))) / F.sum(weight(F.col("age")))).alias("mean"))
    season = total.groupBy("MONTH").agg((F.sum(F.col("TEU") * weight(F.col("age"))) / F.sum(weight(F.col("age")))).alias("own"))
    calendar = past.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("MONTH")).join(season, "MONTH", "left").join(whole)
    factor = (F.coalesce("own", "mean") + SEASON_WEIGHT) / (F.col("mean") + SEASON_WEIGHT)
    calendar = F.broadcast(calendar.select("MONTH", "weights", factor.alias("factor")))  # twelve rows
    level = past.groupBy("LOC_KEY").agg(F.sum(F.col("TEU") * weight(F.col("age"))).alias("weighted"))
    return level.join(calendar).select(
        "LOC_KEY", F.lit(year).alias("YEAR"), "MONTH", F.greatest(F.col("weighted") / F.col("weights") * F.col("factor"), F.lit(0.0)).alias("PREDICTED_TEU")
    )


def forecast_errors(forecast: DataFrame, months: DataFrame) -> DataFrame:
    """For each forecast year, the root mean square error of the forecast
    (RMSE) beside that of repeating the year before (RMSE_REPEATED)."""
    keys = ["LOC_KEY", "YEAR", "MONTH"]
    # Locations without a key match each other too.
    named = {c: F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in keys[:1]}
    actual = months.withColumns(named)
    before = actual.withColumn("YEAR", F.col("YEAR") + 1).withColumnRenamed("TEU", "REPEATED")
    both = forecast.withColumns(named).join(actual, keys, "left").join(before, keys, "left").fillna(0.0, ["TEU", "REPEATED"])

    def rmse(c: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(c) - F.col("TEU"), F.lit(2))))

    return both.groupBy("YEAR").agg(rmse("PREDICTED_TEU").alias("RMSE"), rmse("REPEATED").alias("RMSE_REPEATED"))


def throughput_forecast(spark: SparkSession, source: str, schema: str | None = None) -> DataFrame:
    """Publish the forecasts for a past year, as a test, and the coming one, with
    the test's errors in forecast_errors; return the forecasts."""
    warehouse = open_run(spark, "throughput_forecast", schema)
    months = warehouse.publish("monthly_teu", monthly_teu(build_fact_transact(spark, source, schema)))
    forecast = warehouse.publish("throughput_forecast", forecast_year(months, TESTED_YEAR).unionByName(forecast_year(months, COMING_YEAR)))
    warehouse.publish("forecast_errors", forecast_errors(forecast.filter(F.col("YEAR") == TESTED_YEAR), months))
    return forecast
