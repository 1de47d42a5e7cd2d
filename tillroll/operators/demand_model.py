"""One demand model for all products, learned from every product's past weeks."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.timeseries import fill_week_gaps
from tillroll.session import stored

YEAR = 52


def shared_forecasts(panel: DataFrame, origin: date, steps: int = 15) -> DataFrame:
    """Forecast each product's units for ``steps`` weeks after ``origin``, beside the actual ones.

    Each step is forecast straight from what was known at the origin: recent
    levels, and the same week a year before.  Logarithms keep the best sellers
    from deciding the fit.  Only weeks up to the origin are learned from.
    """
    known = panel.where(F.col("week") <= F.lit(origin)).select("stock_code", "week", "quantity")
    series = fill_week_gaps(known, {"quantity": F.lit(0).cast("bigint")}, ["stock_code"], last_week=F.lit(origin))
    order = Window.partitionBy("stock_code").orderBy("week")
    logs = series.withColumn("_log", F.log1p(F.greatest(F.col("quantity"), F.lit(0)).cast("double")))

    def level(weeks: int):
        return F.avg("_log").over(order.rowsBetween(1 - weeks, 0))

    states = logs.select(
        "stock_code", "week", F.col("_log").alias("_last"), level(4).alias("_month"), level(13).alias("_quarter"),
        level(YEAR).alias("_year"), F.collect_list("_log").over(order.rowsBetween(1 - YEAR, 0)).alias("_past"),
        F.collect_list("_log").over(order.rowsBetween(1, steps)).alias("_next"))
    year_before = F.get("_past", (F.size("_past") - 1 - YEAR + F.col("step")).cast("int"))
    rows = states.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps)))).withColumns({
        "_target": F.get("_next", F.col("step") - 1), "_season": F.coalesce(year_before, "_year")})
    rows = stored(rows.drop("_past", "_next").withColumn("_far", F.col("step") * (F.col("_year") - F.col("_month"))), "demand-states")

    inputs = ["_last", "_month", "_quarter", "_year", "_season", "_far"]
    rows = VectorAssembler(inputCols=inputs, outputCol="_features").transform(rows)
    learned, now = rows.where("_target IS NOT NULL"), rows.where(F.col("week") == F.lit(origin))
    if learned.isEmpty():  # every product is new
        forecasts = now.withColumn("_expected", F.col("_last"))
    else:
        forecasts = LinearRegression(featuresCol="_features", labelCol="_target", predictionCol="_expected",
                                     regParam=1e-4, solver="normal").fit(learned).transform(now)
    # Rounded, as sums in another order may change the last digits.
    units = F.round(F.greatest(F.expm1("_expected"), F.lit(0.0)), 4)
    forecasts = forecasts.select("stock_code", "step", F.date_add(F.lit(origin), F.col("step") * 7).alias("week"),
                                 units.alias("forecast"))
    actual = panel.select("stock_code", "week", F.col("quantity").alias("actual"))
    return forecasts.join(actual, ["stock_code", "week"], "left").select("stock_code", "step", "week", "actual", "forecast")
