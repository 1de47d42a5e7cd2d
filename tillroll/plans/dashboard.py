"""The forecasting dashboard run as one job.

Consolidates the lines once, ranks products, builds the modal weeks and the
chosen product's history, backtests both tree models, computes the diagnostic
tables and forecasts the chosen product.  Intermediate tables that several
steps read are materialised once.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import autocorrelation as AC
from tillroll.operators import backtest as B
from tillroll.plans.demand import default_code, demand_frames, history_of
from tillroll.plans.forecasts import forecast_history
from tillroll.plans.models import modal_backtest_frames
from tillroll.session import checkpoint_dir
from tillroll.sources.catalog import new_database, save_table
from tillroll.sources.retail import RetailInputs, load_inputs


@dataclass
class DashboardRun:
    top_products: DataFrame
    modal_weeks: DataFrame
    history: DataFrame
    predictions: DataFrame
    fold_scores: DataFrame
    actual_vs_predicted: DataFrame
    residual_histogram: DataFrame
    acf: DataFrame
    pacf: DataFrame
    forecast: DataFrame


def run_dashboard(inputs: RetailInputs, code: str | None = None) -> DashboardRun:
    """Every table of the dashboard for one chosen product (default: the best seller)."""
    checkpoint_dir(inputs.lines_01.sparkSession)
    frames = demand_frames(inputs)
    top = frames["top"].checkpoint(eager=True)
    modal = frames["modal"].checkpoint(eager=True)
    chosen = code if code is not None else default_code(top)
    history = history_of(modal, chosen)
    backtest = modal_backtest_frames(modal)
    preds = backtest["predictions"]
    correlogram = AC.correlogram(modal, "quantity").checkpoint(eager=True)
    return DashboardRun(
        top_products=top,
        modal_weeks=modal,
        history=history,
        predictions=preds,
        fold_scores=B.fold_scores(preds),
        actual_vs_predicted=B.actual_vs_predicted(modal, preds),
        residual_histogram=B.residual_histogram(preds),
        acf=correlogram.select("lag", "acf", F.col("acf_band").alias("band")),
        pacf=correlogram.select("lag", "pacf", F.col("pacf_band").alias("band")),
        forecast=forecast_history(history),
    )


def forecast_dashboard_job(spark: SparkSession, folder: str, code: str | None = None,
                           database: str | None = None) -> DataFrame:
    """The dashboard run; returns the chosen product's fifteen-week forecast.

    Every table of the run is stored in ``database`` under its name in
    DashboardRun, replacing that of an earlier run (a fresh database when omitted).
    """
    run = run_dashboard(load_inputs(spark, folder), code)
    database = database or new_database(spark, "retail_dashboard")
    stored = {f.name: save_table(getattr(run, f.name), f.name, database) for f in fields(run)}
    return stored["forecast"]
