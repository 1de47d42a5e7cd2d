"""Repaired invoice dates and level shifts against plain Python versions."""

import re
from datetime import date, timedelta
from fractions import Fraction

import pytest

from tests.frames import data_dir, duck
from tillroll.operators import date_repair
from tillroll.plans import consolidation as LC
from tillroll.plans import demand as DM
from tillroll.sources.retail import load_inputs

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]


def readings(text):
    """Dates that a text can mean, day-first before month-first."""
    found = []
    if named := re.fullmatch(r"(\d{1,2}) ([A-Za-z]+) (\d{4})", text or "", re.ASCII):
        if named[2].title() in MONTHS:
            found = [(named[3], MONTHS.index(named[2].title()) + 1, named[1])]
    elif year_first := re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", text or "", re.ASCII):
        found = [year_first.groups()]
    elif other := re.fullmatch(r"(\d{1,2})([/-])(\d{1,2})\2(\d{4})", text or "", re.ASCII):
        found = [(other[4], other[3], other[1]), (other[4], other[1], other[3])]
    dates = []
    for parts in found:
        try:
            day = date(*map(int, parts))
        except ValueError:
            continue
        dates += [day] if day not in dates else []
    return dates


@pytest.mark.parametrize("scale,block", [("sf0.001", 100_000), ("sf0.001", 7), ("odd", 7)])
def test_dates_follow_their_neighbours(spark, monkeypatch, scale, block):
    monkeypatch.setattr(date_repair, "BLOCK", block)
    folder = data_dir(scale)
    pairs = duck(folder).execute(f"SELECT DISTINCT invoice, invoice_date_raw FROM ({LC.RAW_LINES_SQL})").fetchall()
    pairs.sort(key=lambda p: (int(re.sub("[^0-9]", "", p[0] or "") or 0), p[0] is not None, p[0] or "", p[1] is not None, p[1] or ""))
    dates = [readings(text) for _, text in pairs]
    want = {}
    for i, (pair, own) in enumerate(zip(pairs, dates)):
        before = [d[0] for d in dates[:i] if len(d) == 1][-5:]
        after = [d[0] for d in dates[i + 1:i + 400] if len(d) == 1][:5]
        near = sorted(before + after)
        expected = near[(len(near) - 1) // 2] if near else None
        chosen = min(own, key=lambda d: abs(d - expected) if expected else timedelta(0)) if own else expected
        want[pair] = (len(own), expected, chosen)
    got = LC.invoice_date_repair_job(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r.invoice, r.invoice_date_raw): (r.reading_count, r.expected_date, r.invoice_date) for r in got} == want


def best_split(values, least):
    """The first split with the smallest squared differences from both means, in exact arithmetic."""
    def spread(part):
        return sum(v * v for v in part) - Fraction(sum(part) ** 2, len(part))
    splits = [(spread(values[:k]) + spread(values[k:]), k) for k in range(least, len(values) - least + 1)]
    return min(splits) if splits and len(set(values)) > 1 else None


def test_shifts_are_the_best_splits(spark):
    folder, last = data_dir("sf0.001"), date(2023, 12, 24)
    series = {}
    for row in DM.product_week_panel(spark, folder).orderBy("week").collect():
        if row.week <= last:
            series.setdefault(row.stock_code, []).append((row.week, row.quantity))
    got = {row.stock_code: row for row in DM.demand_level_shifts(spark, folder).collect()}
    assert got.keys() == series.keys()
    for code, weeks in series.items():
        values, row = [q for _, q in weeks], got[code]
        assert row.n_weeks == len(values)
        if (best := best_split(values, 15)) is None:
            assert row[2:] == (None,) * 4
            continue
        left, k = best
        total = sum(v * v for v in values) - Fraction(sum(values) ** 2, len(values))
        assert row.shift_week == weeks[k][0]
        assert row[3:] == pytest.approx((sum(values[:k]) / k, sum(values[k:]) / (len(values) - k), float(1 - left / total)))
