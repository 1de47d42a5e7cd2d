"""ARIMA(p,1,0) fits per series and their recursive forecasts.

The model: first differences w of a series follow a stationary zero-mean AR(p)
with Gaussian noise.  Coefficients maximise the exact likelihood of w, which
reads a series only through (p + 1)^2 sums of products.  The noise variance is
concentrated out.  Optimising over partial autocorrelations pi = tanh(u) keeps
every candidate stationary.

Spark gathers each series into one row, bounded by the calendar span, and spreads
the rows over tasks.  A task fits all series of an Arrow batch at once, so that
the cost of a search step is shared by thousands of series.  Forecasts are column
expressions over the fitted rows (higher-order array functions), so they stay in
the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.autocorrelation import acf, pacf_from_acf
from tillroll.session import ship_code_with_tasks, spread_groups

AR_ORDER = 5
MIN_POINTS = 12
HORIZON = 15

STATUS_OK = "ok"
STATUS_TOO_SHORT = "too_short"
STATUS_FAILED = "failed"


def ar_from_pacf(pacf: np.ndarray) -> np.ndarray:
    """AR coefficients phi_1..phi_p from partial autocorrelations (Levinson step-up), along the last axis."""
    phi = pacf[..., :0]
    for k in range(pacf.shape[-1]):
        a = pacf[..., k:k + 1]
        phi = np.concatenate([phi - a * phi[..., ::-1], a], axis=-1)
    return phi


def pacf_from_ar(phi: np.ndarray) -> np.ndarray | None:
    """Partial autocorrelations of a stationary AR model (step-down); None if not stationary."""
    phi = np.asarray(phi, dtype=float).copy()
    p = len(phi)
    out = np.zeros(p)
    for k in range(p, 0, -1):
        a = phi[k - 1]
        if abs(a) >= 1:
            return None
        out[k - 1] = a
        if k > 1:
            phi = (phi[: k - 1] + a * phi[k - 2::-1]) / (1 - a * a)
    return out


def product_sums(w: np.ndarray, p: int) -> np.ndarray:
    """D[i, j] = sum of w[t + i] * w[t + j] for t = 0..n - 1 - i - j; needs n > p.

    Where i + j passes n, the sum runs backwards and counts negative.
    """
    sums = np.empty((p + 1, p + 1))
    for lag in range(p + 1):
        upto = np.concatenate([[0.0], np.cumsum(w[lag:] * w[:len(w) - lag])])
        i = np.arange(p + 1 - lag)
        sums[i, i + lag] = sums[i + lag, i] = upto[len(w) - lag - i] - upto[i]
    return sums


class ExactAR:
    """Concentrated exact Gaussian likelihood of zero-mean AR(p) series: one, or a list of them."""

    def __init__(self, w, p: int):
        many = isinstance(w, list)
        self.sums = np.array([product_sums(x, p) for x in w]) if many else product_sums(w, p)
        self.n = np.array([len(x) for x in w]) if many else len(w)
        self.weights = np.arange(1, p + 1)

    def neg2_loglik(self, pacf: np.ndarray, rows=...) -> np.ndarray:
        """-2 log L up to a constant, with the noise variance concentrated out.

        With coefficients phi, the weighted squared errors are c' D c for c = (1, -phi).
        """
        n, phi = np.asarray(self.n)[rows], ar_from_pacf(pacf)
        c = np.concatenate([np.ones_like(phi[..., :1]), -phi], axis=-1)
        errors = (np.matmul(c[..., None, :], self.sums[rows])[..., 0, :] * c).sum(axis=-1)
        with np.errstate(divide="ignore", invalid="ignore"):
            value = n * np.log(errors / n) - (self.weights * np.log1p(-pacf ** 2)).sum(axis=-1)
        return np.where(np.isfinite(value), value, np.inf)


def _numeric_grad(f, x, rows, h=1e-5):
    steps = h * np.eye(x.shape[1])[:, None, :]
    return ((f(x + steps, rows) - f(x - steps, rows)) / (2 * h)).T


def minimize_bfgs(f, x0, gtol=1e-5, maxiter=200):
    """Quasi-Newton minimisation of many functions at once, with backtracking line searches.

    ``f(x, rows)`` gives the values of the functions numbered ``rows``, each at
    its row of ``x``.  Returns (x, f(x), converged), with a row for each function.
    """
    x = np.array(x0, dtype=float)
    rows, eye = np.arange(len(x)), np.eye(x.shape[1])
    fx, converged = f(x, rows), np.zeros(len(x), dtype=bool)
    rows = rows[np.isfinite(fx)]
    g, inv_h = np.zeros_like(x), np.tile(eye, (len(x), 1, 1))
    g[rows] = _numeric_grad(f, x[rows], rows)
    for _ in range(maxiter):
        flat = np.abs(g[rows]).max(axis=1) < gtol
        converged[rows[flat]] = True
        rows = rows[~flat]
        if not len(rows):
            break
        d = -np.einsum("rij,rj->ri", inv_h[rows], g[rows])
        uphill = (d * g[rows]).sum(axis=1) >= 0
        inv_h[rows[uphill]], d[uphill] = eye, -g[rows[uphill]]
        slope = (d * g[rows]).sum(axis=1)
        x_old, g_old, step, left = x[rows], g[rows], 1.0, np.arange(len(rows))
        while step > 1e-14 and len(left):
            x_new = x_old[left] + step * d[left]
            f_new = f(x_new, rows[left])
            lower = np.isfinite(f_new) & (f_new <= fx[rows[left]] + 1e-4 * step * slope[left])
            x[rows[left[lower]]], fx[rows[left[lower]]] = x_new[lower], f_new[lower]
            left, step = left[~lower], step * 0.5
        converged[rows[left]] = np.abs(g[rows[left]]).max(axis=1, initial=0) < 1e-4
        rows, x_old, g_old = (np.delete(a, left, axis=0) for a in (rows, x_old, g_old))
        g[rows] = _numeric_grad(f, x[rows], rows)
        s, y = x[rows] - x_old, g[rows] - g_old
        sy = (s * y).sum(axis=1)
        curved = sy > 1e-12
        s, y, rho = s[curved], y[curved], 1.0 / sy[curved, None, None]
        turn = eye - rho * s[:, :, None] * y[:, None, :]
        inv_h[rows[curved]] = turn @ inv_h[rows[curved]] @ turn.transpose(0, 2, 1) + rho * s[:, :, None] * s[:, None, :]
    converged[rows] |= np.abs(g[rows]).max(axis=1, initial=0) < 1e-4
    return x, fx, converged


def _yule_walker_pacf(w: np.ndarray, p: int) -> np.ndarray:
    r = acf(w, p)
    if r is None:
        return np.zeros(p)
    pac = np.nan_to_num(pacf_from_acf(r, p)[1:])
    return np.clip(pac, -0.95, 0.95)


def fit_ar_exact(w: np.ndarray, p: int = AR_ORDER):
    """Maximum-likelihood AR(p) coefficients of ``w``, or None when no maximum is found."""
    return fit_many_exact([np.asarray(w, dtype=float)], p)[0]


def fit_many_exact(series: list[np.ndarray], p: int = AR_ORDER) -> list[np.ndarray | None]:
    """``fit_ar_exact`` of every series, in one search."""
    found = [None] * len(series)
    usable = [i for i, w in enumerate(series) if len(w) > p and np.any(w != 0) and np.all(np.isfinite(w))]
    if not usable:
        return found
    model = ExactAR([series[i] for i in usable], p)
    starts = np.array([_yule_walker_pacf(series[i], p) for i in usable])
    with np.errstate(over="ignore", invalid="ignore"):  # searches without a maximum run off to infinity
        searches = [minimize_bfgs(lambda u, rows: model.neg2_loglik(np.tanh(u), rows), np.arctanh(start))
                    for start in (starts, np.zeros_like(starts))]
    values = np.array([np.where(ok, fu, np.inf) for _, fu, ok in searches])
    best = values.argmin(axis=0)
    for k, i in enumerate(usable):
        if np.isfinite(values[best[k], k]):
            phi = ar_from_pacf(np.tanh(searches[best[k]][0][k]))
            found[i] = phi if np.all(np.isfinite(phi)) else None
    return found


def fit_levels(series: list[np.ndarray], p: int = AR_ORDER, min_points: int = MIN_POINTS) -> pd.DataFrame:
    """Status, coefficients and last differences of each series of levels."""
    long_enough = [len(levels) >= min_points for levels in series]
    diffs = [np.diff(levels) for levels in series]
    fitted = iter(fit_many_exact([w for w, enough in zip(diffs, long_enough) if enough], p))
    rows = []
    for w, enough in zip(diffs, long_enough):
        phi = next(fitted) if enough else None
        status = STATUS_TOO_SHORT if not enough else STATUS_FAILED if phi is None else STATUS_OK
        rows.append((status, None if phi is None else phi.tolist(), [int(v) for v in w[-p:]] if enough else None))
    return pd.DataFrame(rows, columns=["status", "coefficients", "last_differences"])


FIT_COLUMNS = ["n_weeks", "status", "coefficients", "last_week", "last_level", "last_differences"]


def arima_fits(series: DataFrame, keys: list[str], value_col: str = "quantity",
               order_col: str = "week", p: int = AR_ORDER, min_points: int = MIN_POINTS) -> DataFrame:
    """One fit row per series: status, coefficients, last week, level and differences.

    A series that cannot be fitted gets a status instead of failing the job.
    """
    ship_code_with_tasks()
    keys = list(keys)
    points = F.sort_array(F.collect_list(F.struct(order_col, F.col(value_col).cast("long").alias("_x"))))
    rows = series.groupBy(*keys).agg(points.alias("_points"))
    last = F.element_at("_points", -1)
    rows = spread_groups(rows, keys).select(
        *keys, F.size("_points").alias("n_weeks"), last[order_col].alias("last_week"), last["_x"].alias("last_level"),
        F.col("_points._x").alias("_levels"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = fit_levels([np.asarray(x, dtype=float) for x in batch["_levels"]], p, min_points)
            yield pd.concat([batch.reset_index(drop=True), fits], axis=1)[[*keys, *FIT_COLUMNS]]

    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema.fields)
    schema = (f"{key_ddl}, n_weeks int, status string, coefficients array<double>, "
              f"last_week date, last_level bigint, last_differences array<bigint>")
    return rows.mapInPandas(fit, schema)


def arima_forecasts(fits: DataFrame, keys: list[str], steps: int = HORIZON,
                    start_offset: int = 0) -> DataFrame:
    """Recursive difference forecasts added onto the last level, floored at zero.

    Step h's difference is sum_i phi_i * d[h - i], using observed differences
    for h - i <= 0 and earlier forecasts after that; level(h) is the last level
    plus the forecast differences up to h.  The floor applies to the output
    only.  Step 1 is dated ``start_offset`` weeks after the last observed week.
    """
    ok = fits.where(F.col("status") == STATUS_OK)
    coef = F.col("coefficients")
    history = F.transform("last_differences", lambda v: v.cast("double"))

    def next_diff(acc, _):
        terms = F.aggregate(
            F.sequence(F.lit(1), F.size(coef)), F.lit(0.0),
            lambda s, i: s + F.element_at(coef, i) * F.element_at(acc, -i))
        return F.concat(acc, F.array(terms))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), history, next_diff)
    ahead = F.slice(path, F.size(history) + 1, steps)
    levels = F.transform(ahead, lambda _, i: F.col("last_level").cast("double") + F.aggregate(
        F.slice(ahead, 1, i + 1), F.lit(0.0), lambda s, v: s + v))
    exploded = ok.select(*keys, "last_week", F.posexplode(levels).alias("_pos", "_level"))
    step = (F.col("_pos") + 1).cast("int")
    return exploded.select(
        *keys,
        step.alias("step"),
        F.date_add("last_week", (step - 1 + start_offset) * 7).alias("week"),
        F.when(F.col("_level") > 0, F.col("_level")).otherwise(F.lit(0.0)).alias("forecast"),
    )
