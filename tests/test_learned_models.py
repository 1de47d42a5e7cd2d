"""Segments, repurchase chances and the shared demand model: held-out quality, and no look into the future."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import data_dir
from tillroll.operators.customer_models import repurchase_chances, segments
from tillroll.operators.demand_model import shared_forecasts
from tillroll.plans import demand as DM

ORIGIN = date(2022, 9, 4)


def test_equal_customers_share_a_segment(spark):
    layout = "customer_id bigint, recency_weeks int, week_count bigint, total_revenue decimal(38,4)"
    kinds = [(0, 50, Decimal(9000)), (40, 1, Decimal(10))]
    got = segments(spark.createDataFrame([(i, *kinds[i % 2]) for i in range(20)], layout), 2)
    assert {(r.customer_id % 2, r.segment) for r in got.collect()} == {(0, 1), (1, 2)}
    assert segments(spark.createDataFrame([], layout), 2).count() == 0


def test_later_purchases_change_only_the_outcome(spark):
    """Made-up customers: even ones buy every month, odd ones stopped after a few."""
    cutoff = date(2023, 3, 5)
    rows = [(c, f"{c}-{m}", cutoff - timedelta(30 * m + c % 7)) for c in range(80)
            for m in range(24) if c % 2 == 0 or m > 6 + c % 11]
    layout = "customer_id bigint, invoice string, invoice_date date"
    later = [(c, "later", cutoff + timedelta(days)) for c, days in ((0, 1), (2, 105), (4, 106), (999, 3))]
    before = {r.customer_id: r for r in repurchase_chances(spark.createDataFrame(rows, layout), cutoff).collect()}
    after = {r.customer_id: r for r in repurchase_chances(spark.createDataFrame(rows + rows[:9] + later, layout), cutoff).collect()}
    assert before.keys() == after.keys() == set(range(80))
    assert {c for c, r in after.items() if r.bought_again} == {0, 2} and not any(r.bought_again for r in before.values())
    for c, row in before.items():
        assert after[c][:3] == row[:3] and after[c].probability == pytest.approx(row.probability, abs=1e-6)
    assert min(before[c].probability for c in range(0, 80, 2)) > max(before[c].probability for c in range(1, 80, 2))


def test_the_demand_model_beats_repeating_the_last_week_without_later_weeks(spark):
    panel = DM.product_week_panel(spark, data_dir("sf0.01")).cache()
    rows = shared_forecasts(panel, ORIGIN).toPandas()
    known = panel.where(F.col("week") <= F.lit(ORIGIN))
    last = {r.stock_code: r.quantity for r in known.where(F.col("week") == F.lit(ORIGIN)).collect()}
    assert len(rows) == 15 * known.select("stock_code").distinct().count() and (rows.forecast >= 0).all()
    scored = rows.dropna(subset=["actual"])
    naive = (scored.actual - scored.stock_code.map(last)).abs().mean()
    assert (scored.actual - scored.forecast).abs().mean() < naive
    blind = shared_forecasts(known, ORIGIN).toPandas()
    assert blind.actual.isna().all()
    both = rows.merge(blind, on=["stock_code", "step", "week"])
    assert len(both) == len(rows) and np.allclose(both.forecast_x, both.forecast_y, atol=1e-3)
    panel.unpersist()
