"""Tree backtests of a single weekly series, one small group for each fold and model.

The series has one row per week, so its length is bounded by the calendar.  Every
distinct feature value is a possible threshold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.backtest import DECISION_TREE, MODEL_NAMES
from tillroll.session import apply_per_group, ship_code_with_tasks

BOOSTING_ROUNDS, BOOSTING_DEPTH, LEARNING_RATE = 100, 6, 0.3
TREE_DEPTH = 30


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int):
    """A squared-error regression tree: (feature, threshold, left, right), or a leaf's mean."""
    mean = float(y.mean())
    if depth == 0 or (y == y[0]).all():
        return mean
    order = np.argsort(x, axis=0, kind="stable")
    values = np.take_along_axis(x, order, axis=0)
    left_sum = np.cumsum((y - mean)[order], axis=0)[:-1]
    n = np.arange(1, len(y))[:, None]
    gain = left_sum ** 2 * (1 / n + 1 / (len(y) - n))
    gain[values[1:] == values[:-1]] = -1
    i, feature = np.unravel_index(gain.argmax(), gain.shape)
    if gain[i, feature] < 0:
        return mean
    low, high = values[i, feature], values[i + 1, feature]
    threshold = (low + high) / 2 if (low + high) / 2 < high else low
    left = x[:, feature] <= threshold
    return feature, threshold, fit_tree(x[left], y[left], depth - 1), fit_tree(x[~left], y[~left], depth - 1)


def predict_tree(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    feature, threshold, left, right = tree
    return np.where(x[:, feature] <= threshold, predict_tree(left, x), predict_tree(right, x))


def predict_boosted(x: np.ndarray, y: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Start from the mean label; every round moves by LEARNING_RATE of a tree fitted to what is left."""
    fitted, predicted = np.full(len(x), y.mean()), np.full(len(new), y.mean())
    for _ in range(BOOSTING_ROUNDS):
        tree = fit_tree(x, y - fitted, BOOSTING_DEPTH)
        fitted += LEARNING_RATE * predict_tree(tree, x)
        predicted += LEARNING_RATE * predict_tree(tree, new)
    return predicted


def backtest_weeks(data: DataFrame, folds: DataFrame) -> DataFrame:
    """Test predictions of both models on every fold: model, fold, week, actual, prediction.

    ``data`` has one row per week, with ``features`` (an array) and ``label``.
    """
    ship_code_with_tasks()

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        train, test = rows[rows.role == "train"], rows[rows.role == "test"]
        x, new = np.stack(train.features.to_list()), np.stack(test.features.to_list())
        y = train.label.to_numpy()
        predicted = (predict_tree(fit_tree(x, y, TREE_DEPTH), new) if rows.model.iloc[0] == DECISION_TREE
                     else predict_boosted(x, y, new))
        return pd.DataFrame({"model": test.model, "fold": test.fold, "week": test.week,
                             "actual": test.label, "prediction": predicted})

    rows = data.select("week", "features", "label").join(folds, "week").withColumn(
        "model", F.explode(F.array(*map(F.lit, MODEL_NAMES))))
    return apply_per_group(
        rows, ["model", "fold"], run, "model string, fold int, week date, actual double, prediction double")
