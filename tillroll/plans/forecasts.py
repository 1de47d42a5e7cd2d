"""Forecast queries: per-product ARIMA fits and fifteen-week forecasts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import arima as A
from tillroll.plans.demand import default_code, demand_frames, history_of, product_week_panel
from tillroll.session import checkpoint_dir
from tillroll.sources.retail import load_inputs

FORECAST_COLUMNS = ["stock_code", "step", "week", "forecast"]


def arima_fits(spark: SparkSession, folder: str) -> DataFrame:
    """ARIMA(5,1,0) fit of every product's weekly units, failures reported per product."""
    return A.arima_fits(product_week_panel(spark, folder), ["stock_code"])


def arima_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen-week forecasts for every product with a successful fit."""
    return A.arima_forecasts(arima_fits(spark, folder), ["stock_code"])


def forecast_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's weekly history followed by its forecast, in one long table."""
    panel = product_week_panel(spark, folder)
    forecasts = A.arima_forecasts(A.arima_fits(panel, ["stock_code"]), ["stock_code"])
    history = panel.select("stock_code", "week", F.lit("history").alias("kind"),
                           F.col("quantity").cast("double").alias("value"))
    ahead = forecasts.select("stock_code", "week", F.lit("forecast").alias("kind"),
                             F.col("forecast").alias("value"))
    return history.unionByName(ahead)


def forecast_history(history: DataFrame) -> DataFrame:
    """Forecast rows for each product code of a modal-week history."""
    fits = A.arima_fits(history, ["stock_code"])
    return A.arima_forecasts(fits, ["stock_code"]).select(FORECAST_COLUMNS)


def dashboard_forecast(spark: SparkSession, folder: str, code: str | None = None) -> DataFrame:
    """Forecast of the product chosen on the dashboard (default: the best seller)."""
    frames = demand_frames(load_inputs(spark, folder))
    chosen = code if code is not None else default_code(frames["top"])
    return forecast_history(history_of(frames["modal"], chosen))


def top_product_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard forecasts of all ten top products at once."""
    return forecast_history(demand_frames(load_inputs(spark, folder))["modal"])


def forecast_accuracy(panel: DataFrame, origin: datetime.date) -> DataFrame:
    """Errors of every product's forecast made at week ``origin``, over the fifteen weeks after it.

    The errors of repeating the last known quantity stand beside them.
    """
    checkpoint_dir(panel.sparkSession)
    origin = F.lit(origin)
    fits = A.arima_fits(panel.where(F.col("week") <= origin), ["stock_code"]).checkpoint()  # one row per product
    forecasts = A.arima_forecasts(fits, ["stock_code"], start_offset=1).select("stock_code", "week", "forecast")
    tests = panel.where((F.col("week") > origin) & (F.col("week") <= F.date_add(origin, 7 * A.HORIZON)))
    tests = tests.select("stock_code", "week", F.col("quantity").cast("double").alias("actual"))
    compared = (fits.select("stock_code", "n_weeks", "status", "last_level").join(tests, "stock_code", "left")
                .join(forecasts, ["stock_code", "week"], "left"))
    error, naive = F.col("actual") - F.col("forecast"), F.col("actual") - F.col("last_level")
    return compared.groupBy("stock_code", "n_weeks", "status").agg(
        F.count("actual").cast("int").alias("test_weeks"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(naive * naive)).alias("naive_rmse"), F.avg(F.abs(naive)).alias("naive_mae"),
    ).select("stock_code", "n_weeks", "test_weeks", "status", "rmse", "mae", "naive_rmse", "naive_mae")


def forecast_accuracy_job(spark: SparkSession, folder: str,
                          origin: datetime.date = datetime.date(2023, 9, 3)) -> DataFrame:
    """How well the demand forecasts would have done from week ``origin`` on, for every product."""
    return forecast_accuracy(product_week_panel(spark, folder), origin)
