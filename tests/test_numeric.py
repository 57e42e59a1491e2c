import math

import pytest

from pyspark.sql import functions as F

from chainlens.functions.numeric import (
    exact_mean,
    pearson,
    ratio,
    round_half_even,
    round_half_up,
    row_mean,
)


def test_round_half_even_ties_and_negative_zero(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.4,), (0.125,), (1.005,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 0)).collect()]
    assert got == [2.0, 4.0, 0.0, 0.0, 1.0]
    assert math.copysign(1.0, got[2]) == 1.0
    two = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert two[3] == 0.12


def test_round_half_up_is_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x", 0)).collect()] == [3.0, -3.0, 0.0]
    assert df.select(round_half_up("x", 2)).collect()[2][0] == 0.13


def test_ratio_never_raises(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (3, 2)], "a long, b long")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, None, 1.5]


def test_row_mean_skips_nulls(spark):
    df = spark.createDataFrame([(10.0, None, 20.0), (None, None, None)], "a double, b double, c double")
    assert [r[0] for r in df.select(row_mean(["a", "b", "c"])).collect()] == [15.0, None]


def test_pearson_constant_is_null_not_error(spark):
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(pearson("y", "x")).collect()[0][0] is None
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.1)], "x double, y double")
    assert line.agg(pearson("y", "x")).collect()[0][0] > 0.99


def test_exact_mean_does_not_depend_on_partitioning(spark):
    rows = [(0.01 * i,) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "x double")
    a = df.agg(exact_mean("x")).collect()[0][0]
    b = df.repartition(7).agg(exact_mean("x")).collect()[0][0]
    assert a == b
    assert df.filter(F.col("x") < 0).agg(exact_mean("x")).collect()[0][0] is None


def test_half_even_rounding_matches_numpy_on_random_values(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    values = np.concatenate([
        rng.uniform(-1000, 1000, 4000),
        np.round(rng.uniform(-100, 100, 2000), 3),
        np.arange(-2000, 2001) * 0.005,
    ])
    df = spark.createDataFrame([(float(x),) for x in values], "x double")
    for digits in (0, 2, 4):
        got = np.array([r[0] for r in df.select(round_half_even("x", digits)).collect()])
        assert np.array_equal(got, np.round(values, digits) + 0.0)


def test_row_mean_matches_nanmean(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    rows = rng.uniform(0, 50, (500, 3))
    rows[rng.random((500, 3)) < 0.3] = np.nan
    df = spark.createDataFrame(
        [tuple(None if np.isnan(v) else float(v) for v in r) for r in rows], "a double, b double, c double"
    )
    got = [r[0] for r in df.select(row_mean(["a", "b", "c"])).collect()]
    for g, r in zip(got, rows):
        if np.isnan(r).all():
            assert g is None
        else:
            assert g == pytest.approx(float(np.nanmean(r)), rel=1e-12)


def test_correlation_matches_numpy_per_group(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    rows = []
    expected = {}
    for g in range(40):
        n = int(rng.integers(2, 30))
        x = rng.integers(1, 6, n).astype(float)
        y = 3 * x + rng.normal(0, 2, n)
        rows += [(g, float(a), float(b)) for a, b in zip(x, y)]
        expected[g] = None if x.std() == 0 else float(np.corrcoef(x, y)[0, 1])
    df = spark.createDataFrame(rows, "g int, x double, y double")
    got = {r.g: r.r for r in df.groupBy("g").agg(pearson("y", "x").alias("r")).collect()}
    for g, e in expected.items():
        assert (got[g] is None) if e is None else got[g] == pytest.approx(e, rel=1e-9, abs=1e-12)
