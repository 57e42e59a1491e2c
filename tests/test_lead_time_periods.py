"""Lead-time quantiles from daily summaries, against all lead times of a range."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from chainlens.operators import lead_time_periods as p

START = dt.datetime(2024, 1, 30, 12)


def made_up_rows():
    """A seller with 3,000 deliveries on one day, one with few, and rows without a seller."""
    rng = random.Random(1)
    rows = [("busy", START, round(rng.lognormvariate(2, 1), 3)) for _ in range(3000)]
    rows += [("busy", START + dt.timedelta(days=rng.randrange(60)), float(rng.randrange(5))) for _ in range(900)]
    rows += [("calm", START + dt.timedelta(days=k), float(k)) for k in range(40)] + [(None, START, 1.0)] * 3
    return [(s, t, v, f"o{k}", 1) for k, (s, t, v) in enumerate(rows)]


def test_any_range_is_answered_from_the_daily_summaries(spark):
    rows = made_up_rows()
    schema = "seller_id string, order_purchase_timestamp timestamp_ntz, vlt_days double, order_id string, order_item_id long"
    daily = p.daily_lead_times(spark.createDataFrame(rows, schema).repartition(7))
    assert daily.groupBy("seller_id", "purchase_date").count().agg(F.max("count")).first()[0] == p.DAY_VALUES
    first = START.date()
    ranges = [(first, first), (first, first + dt.timedelta(days=60)), (first + dt.timedelta(days=1), first + dt.timedelta(days=30)),
              (first - dt.timedelta(days=9), first - dt.timedelta(days=1))]
    asked = spark.createDataFrame(ranges + ranges[:1], "range_start date, range_end date")
    got = {(r.range_start, r.range_end, r.seller_id): r for r in p.lead_time_periods(daily, asked).collect()}
    want = {}
    for a, b in ranges:
        for seller, time, days, *_ in rows:
            if seller and a <= time.date() <= b:
                want.setdefault((a, b, seller), []).append(days)
    assert got.keys() == want.keys()
    for key, values in want.items():
        values.sort()
        n = len(values)
        assert got[key].item_rows == n
        for q, value in ((0.5, got[key].vlt_p50_days), (0.9, got[key].vlt_p90_days)):
            if n <= 100:
                assert value == next(v for k, v in enumerate(values, 1) if k >= q * n - 1e-9)
                continue
            low, high = bisect_left(values, value) + 1, bisect_right(values, value)
            assert high >= low and low <= q * n + 0.02 * n and high >= q * n - 0.02 * n


def test_default_ranges_are_the_three_months_up_to_each_month(spark):
    daily = spark.createDataFrame([("s", dt.date(2024, 1, 31), 1.0, 1), (None, dt.date(2024, 3, 1), 1.0, 1)], p.SUMMARY)
    assert [tuple(r) for r in p.calendar_quarters(daily).orderBy("range_end").collect()] == [
        (dt.date(2023, 11, 1), dt.date(2024, 1, 31)), (dt.date(2023, 12, 1), dt.date(2024, 2, 29)), (dt.date(2024, 1, 1), dt.date(2024, 3, 31)),
    ]
    assert p.calendar_quarters(daily.where("false")).collect() == []
