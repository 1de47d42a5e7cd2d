"""How the work is laid out: per-product fits over several tasks, quartiles without a sort, one pass over the lines."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import data_dir
from tillroll.operators import consolidate as C
from tillroll.operators import distribution as D
from tillroll.operators import timeseries as TS
from tillroll.plans import demand, forecasts
from tillroll.sources.retail import load_inputs


@pytest.mark.parametrize("query", [forecasts.arima_fits, demand.product_autocorrelation])
def test_per_product_work_runs_in_several_tasks(spark, query):
    tasks = query(spark, data_dir("sf0.001")).groupBy(F.spark_partition_id().alias("task")).agg(
        F.count_distinct("stock_code").alias("products")).collect()
    assert len(tasks) > 4
    assert max(t.products for t in tasks) < 0.5 * sum(t.products for t in tasks)


def column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v double").repartition(4)


def test_quartiles_of_a_column_with_mostly_equal_values(spark):
    rng = random.Random(1)
    values = [5.0] * 9000 + [rng.lognormvariate(0, 4) * rng.choice([1, -1]) for _ in range(1000)] + [None] * 10
    known = [v for v in values if v is not None]
    assert D.exact_quartiles(column(spark, values), "v") == pytest.approx(tuple(np.quantile(known, [0.25, 0.5, 0.75])))
    found = D.order_statistics(column(spark, known), "v", {0, 17, 480, 9500, 9999}, ranges=7)
    assert found == {i: sorted(known)[i] for i in (0, 17, 480, 9500, 9999)}


@pytest.mark.parametrize("values", [[], [None], [3.0], [1.0, 2.0], [-1.7e308, 0.0, 1.7e308], [0.1, 0.1 + 1e-17, 0.2]])
def test_quartiles_of_few_values(spark, values):
    known = sorted(v for v in values if v is not None)
    got = D.exact_quartiles(column(spark, values), "v")
    if not known:
        assert got is None
    elif max(known) < 1e300:
        assert got == pytest.approx(tuple(np.quantile(known, [0.25, 0.5, 0.75])))
    assert D.order_statistics(column(spark, known), "v", set(range(len(known)))) == dict(enumerate(known)) if known else True


def test_weekly_results_read_each_export_once(spark):
    inputs = load_inputs(spark, data_dir("sf0.001"))

    def scans(df):
        return df._jdf.queryExecution().executedPlan().toString().count("retail_txn_01.parquet")

    assert scans(TS.week_code_totals(C.dated_lines(inputs))) == 1
    for query in (demand.product_week_panel, demand.modal_weeks, demand.top_product_week_panel):
        assert scans(query(spark, data_dir("sf0.001"))) == 0  # they read the stored week totals
