"""Trend and season of made-up series whose parts are known."""

import datetime as dt
import math
import random

import pytest

from chainlens.operators.seasonality import demand_seasonality


def series(category, months, level, growth, season, odd_days=False):
    """Daily rows over whole months from 2022-03 on, in two stores."""
    rng, rows = random.Random(months), []
    for k in range(months):
        year, month = divmod(2022 * 12 + 2 + k, 12)
        day, total = dt.date(year, month + 1, 1), level + growth * k + season[month]
        odd = rng.randint(1, 28) if odd_days else 0
        while day.month == month + 1:
            today = rng.choice([0, 50 * level]) if day.day == odd else total
            rows += [(category, day, today // 3), (category, day, today - today // 3)]
            day += dt.timedelta(days=1)
    return rows


SEASON = [round(900 * math.sin(m)) for m in range(12)]
SEASON[11] -= sum(SEASON)


@pytest.mark.parametrize("odd_days", [False, True])
def test_known_parts_are_recovered(spark, odd_days):
    rows = series("up", 24, 3000, 70, SEASON, odd_days) + series("down", 31, 9000, -150, SEASON, odd_days) + series(None, 13, 100, 5, [0] * 12)
    df = spark.createDataFrame(rows, "category string, date date, demand long").repartition(6)
    got = {(r.category, r.year_month): r for r in demand_seasonality(df).collect()}
    assert len(got) == 24 + 31 + 13
    for category, months, level, growth in (("up", 24, 3000, 70), ("down", 31, 9000, -150)):
        allowed = 0.02 * (level + growth * months / 2)
        for k in range(months):
            year, month = divmod(2022 * 12 + 2 + k, 12)
            row = got[category, f"{year}-{month + 1:02d}"]
            assert row.trend_demand == pytest.approx(level + growth * k, abs=allowed)
            assert row.seasonal_demand == pytest.approx(SEASON[month], abs=allowed)
            assert row.trend_demand + row.seasonal_demand + row.rest_demand == pytest.approx(row.daily_demand)
    assert {r.seasonal_demand for (category, _), r in got.items() if category is None} == {0.0}
