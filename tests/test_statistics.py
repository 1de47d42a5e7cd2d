"""Correlograms, ARIMA fits and forecasts checked against brute-force versions.

Series are small frames built here, including odd ones: constant, a single
value, too short and all zero.
"""

import datetime as dt

import numpy as np
import pytest

from tillroll.operators import arima as A


def _weeks(n):
    start = dt.date(2023, 1, 1)
    return [start + dt.timedelta(days=7 * i) for i in range(n)]


def _series_frame(spark, series: dict):
    rows = [(code, w, int(v)) for code, values in series.items()
            for w, v in zip(_weeks(len(values)), values)]
    return spark.createDataFrame(rows, "stock_code string, week date, quantity bigint")


def brute_acf(x, k):
    d = np.asarray(x, float) - np.mean(x)
    return float(np.sum(d[: len(x) - k] * d[k:]) / np.sum(d * d))


def brute_pacf(x, k):
    """Last coefficient of the order-k Yule-Walker system, solved directly."""
    r = [brute_acf(x, j) for j in range(k + 1)]
    toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
    return float(np.linalg.solve(toeplitz, np.array(r[1:k + 1]))[-1])


def ar_autocovariances(phi, n, terms=4000):
    """Autocovariances 0..n-1 of a unit-noise AR model from its moving-average weights."""
    p = len(phi)
    psi = np.zeros(terms)
    psi[0] = 1.0
    for j in range(1, terms):
        psi[j] = sum(phi[i] * psi[j - i - 1] for i in range(min(p, j)))
    return np.array([np.dot(psi[: terms - k], psi[k:]) for k in range(n)])


def brute_neg2_loglik(w, phi):
    """Concentrated -2 log likelihood from the full covariance matrix of the series."""
    n = len(w)
    g = ar_autocovariances(phi, n)
    cov = np.array([[g[abs(i - j)] for j in range(n)] for i in range(n)])
    sign, logdet = np.linalg.slogdet(cov)
    q = float(w @ np.linalg.solve(cov, w))
    return n * np.log(q / n) + logdet


def test_exact_likelihood_equals_full_covariance_form():
    rng = np.random.default_rng(3)
    w = rng.normal(size=30)
    model = A.ExactAR(w, 5)
    for _ in range(5):
        pac = rng.uniform(-0.7, 0.7, 5)
        phi = A.ar_from_pacf(pac)
        assert np.allclose(A.pacf_from_ar(phi), pac)
        assert model.neg2_loglik(pac) == pytest.approx(brute_neg2_loglik(w, phi), abs=1e-6)


def test_fitted_coefficients_are_a_likelihood_maximum():
    rng = np.random.default_rng(11)
    true_phi = A.ar_from_pacf(np.array([0.5, -0.3, 0.2, 0.1, -0.1]))
    w = np.zeros(120)
    noise = rng.normal(size=120)
    for t in range(120):
        w[t] = noise[t] + sum(true_phi[i] * w[t - i - 1] for i in range(5) if t - i - 1 >= 0)
    phi = A.fit_ar_exact(w, 5)
    assert phi is not None
    best = brute_neg2_loglik(w, phi)
    for _ in range(20):
        nudged = A.pacf_from_ar(phi) + rng.normal(scale=0.02, size=5)
        if np.all(np.abs(nudged) < 1):
            assert brute_neg2_loglik(w, A.ar_from_pacf(nudged)) >= best - 1e-6


def brute_forecast(levels, phi, steps):
    d = list(np.diff(np.asarray(levels, float)))
    level, out = float(levels[-1]), []
    for _ in range(steps):
        nxt = sum(phi[i] * d[-i - 1] for i in range(len(phi)))
        d.append(nxt)
        level += nxt
        out.append(max(level, 0.0))
    return out


def test_fits_and_forecasts_per_series(spark):
    rng = np.random.default_rng(5)
    series = {
        "busy": list(np.abs(np.cumsum(rng.integers(-20, 21, 60))) + 30),
        "short": [3, 4, 5],
        "zeros": [0] * 20,
        "falling": list(range(200, 0, -10)),
    }
    frame = _series_frame(spark, series)
    fits = A.arima_fits(frame, ["stock_code"]).cache()
    by_code = {r.stock_code: r for r in fits.collect()}
    assert set(by_code) == set(series)
    assert by_code["short"].status == A.STATUS_TOO_SHORT and by_code["short"].last_differences is None
    assert by_code["zeros"].status == A.STATUS_FAILED and by_code["zeros"].coefficients is None
    busy = by_code["busy"]
    assert busy.status == A.STATUS_OK and len(busy.coefficients) == 5
    assert busy.last_differences == [int(v) for v in np.diff(series["busy"])[-5:]]
    assert busy.last_level == series["busy"][-1] and busy.n_weeks == 60
    forecasts = {}
    for r in A.arima_forecasts(fits, ["stock_code"]).collect():
        forecasts.setdefault(r.stock_code, []).append(r)
    assert set(forecasts) == {c for c, r in by_code.items() if r.status == A.STATUS_OK}
    for code, rows in forecasts.items():
        rows.sort(key=lambda r: r.step)
        assert [r.step for r in rows] == list(range(1, 16))
        want = brute_forecast(series[code], by_code[code].coefficients, 15)
        assert [r.forecast for r in rows] == pytest.approx(want, abs=1e-6)
        last = _weeks(len(series[code]))[-1]
        assert [r.week for r in rows] == [last + dt.timedelta(days=7 * i) for i in range(15)]


def test_series_fitted_together_get_their_own_maxima():
    rng = np.random.default_rng(8)
    series = [rng.normal(size=n) for n in (6, 11, 60, 140)] + [np.zeros(20), np.r_[3.0, np.zeros(30)]]
    together = A.fit_many_exact(series, 5)
    assert together[4] is None
    for w, phi in zip(series, together):
        alone = A.fit_ar_exact(w, 5)
        assert (phi is None and alone is None) or phi == pytest.approx(alone, abs=1e-6)


def test_cost_of_a_search_step_does_not_grow_with_the_number_of_series():
    calls = []

    def bowls(x, rows):
        calls.append(len(rows))
        return ((x - rows[:, None]) ** 2).sum(axis=-1)

    steps = []
    for count in (1, 1000):
        calls.clear()
        x, _, converged = A.minimize_bfgs(bowls, np.zeros((count, 2)))
        assert converged.all() and x == pytest.approx(np.repeat(np.arange(count), 2).reshape(-1, 2), abs=1e-4)
        steps.append(len(calls))
    assert steps[1] <= steps[0] + 20
