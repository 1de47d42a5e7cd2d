"""Tree fits, forecast accuracy and the dashboard's stored tables against plain calculations."""

import datetime
from dataclasses import fields

import numpy as np
import pytest
from tillroll.operators import trees
from tillroll.operators.arima import arima_fits, arima_forecasts
from tillroll.plans import dashboard, forecasts
from tillroll.sources.catalog import new_database, read_table


def squared_error(y):
    return float(((y - y.mean()) ** 2).sum())


def test_first_split_is_the_best_of_all_and_full_trees_are_pure():
    rng = np.random.default_rng(5)
    x, y = np.column_stack([rng.integers(0, 9, 60), rng.random(60)]), rng.random(60)
    options = [(squared_error(y[x[:, f] <= v]) + squared_error(y[x[:, f] > v]), f)
               for f in (0, 1) for v in np.unique(x[:, f])[:-1]]
    feature, threshold, _, _ = trees.fit_tree(x, y, 1)
    left = x[:, feature] <= threshold
    assert squared_error(y[left]) + squared_error(y[~left]) == pytest.approx(min(options)[0])
    assert trees.predict_tree(trees.fit_tree(x, y, 30), x) == pytest.approx(y)


def test_every_boosting_round_closes_three_tenths_of_the_error():
    x, y = np.array([[0.0], [1.0]]), np.array([10.0, 20.0])
    rounds = trees.BOOSTING_ROUNDS
    expected = 15 + 5 * (1 - 0.7 ** rounds)
    assert trees.predict_boosted(x, y, x)[1] == pytest.approx(expected)
    assert trees.predict_boosted(x, np.full(2, 4.0), x) == pytest.approx([4.0, 4.0])


def test_forecast_accuracy_uses_only_weeks_up_to_the_origin(spark):
    start = datetime.date(2023, 1, 1)
    series = {"a": [5, 9, 4, 8, 6, 9, 3, 8, 5, 9, 4, 7, 6, 8, 4, 9, 5, 8], "b": [3] * 5 + [7, 8, 9] + [1] * 10}
    rows = [(code, start + datetime.timedelta(7 * (i + (code == "b") * 10)), n)
            for code, values in series.items() for i, n in enumerate(values)]
    panel = spark.createDataFrame(rows, "stock_code string, week date, quantity long")
    origin = start + datetime.timedelta(7 * 14)
    got = {r.stock_code: r for r in forecasts.forecast_accuracy(panel, origin).collect()}
    assert (got["a"].n_weeks, got["a"].test_weeks, got["b"].n_weeks, got["b"].test_weeks) == (15, 3, 5, 13)
    assert got["b"].status == "too_short" and got["b"].rmse is None
    assert got["b"].naive_mae == pytest.approx(np.mean(np.abs(np.array(series["b"][5:18]) - 3)))
    fits = arima_fits(panel.where(panel.week <= origin), ["stock_code"])
    ahead = [r.forecast for r in arima_forecasts(fits, ["stock_code"]).orderBy("step").collect()]
    error = np.array(series["a"][15:]) - np.array(ahead[:3])
    assert got["a"].rmse == pytest.approx(np.sqrt(np.mean(error ** 2)))
    assert got["a"].mae == pytest.approx(np.mean(np.abs(error)))
