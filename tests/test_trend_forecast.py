"""Trend fits, selection and forecasts on the five-point ownership series and edge cases."""

import pytest
from pyspark.sql import functions as F

from adoptcast.operators import forecast as fc, trend
from tests.helpers import points_frame

FIVE = [("E", "ACC_OWNERSHIP", f"R{i}", f"{y}-12-31", v)
        for i, (y, v) in enumerate([(2011, 14), (2014, 22), (2017, 35), (2020, 46), (2023, 49)])]


@pytest.fixture(scope="module")
def fits(spark):
    return trend.fit_all(points_frame(spark, FIVE))


def test_linear_fit_matches_worked_example(fits):
    r = trend.fit_linear(fits).collect()[0]
    assert r.status == "ok" and r.n == 5
    assert r.intercept == pytest.approx(14.397737, abs=1e-6)
    assert r.slope == pytest.approx(3.133282, abs=1e-6)
    assert r.r_squared == pytest.approx(0.970193, abs=1e-6)
    assert r.rmse == pytest.approx(2.330174, abs=1e-6)
    assert r.mae == pytest.approx(2.077832, abs=1e-6)


def test_exponential_and_logistic_fits(fits):
    e = trend.fit_exponential(fits).collect()[0]
    assert e.status == "ok"
    assert e.a == pytest.approx(2.718281828 ** 2.752469, rel=1e-6)
    assert e.b == pytest.approx(0.108104, abs=1e-6)
    assert e.rmse == pytest.approx(4.866817, abs=1e-6)
    lg = trend.fit_logistic(fits).collect()[0]
    assert lg.model_type == "logistic"
    assert lg.k == pytest.approx(0.155195, abs=1e-6)
    assert lg.t0 == pytest.approx(1.711367 / 0.155195, rel=1e-5)
    assert lg.rmse == pytest.approx(3.213995, abs=1e-6)


def test_selection_and_yearly_means(spark, fits):
    best = trend.select_best_trend(fits)
    assert best.collect()[0].model_type == "linear"
    base = fc.base_forecast(best)
    yearly = {r.y: r.m for r in base.groupBy(F.year("month_end").alias("y")).agg(F.avg("base").alias("m")).collect()}
    assert yearly[2025] == pytest.approx(56.826072, abs=1e-6)
    assert yearly[2026] == pytest.approx(59.957209, abs=1e-6)
    assert yearly[2027] == pytest.approx(63.088346, abs=1e-6)
    ci = fc.confidence_intervals(base, best).collect()[0]
    assert ci.margin == pytest.approx(2.042450, abs=1e-6)
    stones = {r.level: r.month for r in fc.milestones(base, value="base").collect()}
    assert stones == {50: "2025-01", 60: "2026-07"}


def test_insufficient_series_do_not_disturb_others(spark):
    rows = FIVE + [("E", "TWO", "A1", "2020-12-31", 1), ("E", "TWO", "A2", "2021-12-31", 2),
                   ("E", "ONE_DATE", "B1", "2020-12-31", 1), ("E", "ONE_DATE", "B2", "2020-12-31", 2),
                   ("E", "ONE_DATE", "B3", "2020-12-31", 3)]
    fits = trend.fit_all(points_frame(spark, rows))
    lin = {r.indicator_code: r for r in trend.fit_linear(fits).collect()}
    assert lin["TWO"].status == "insufficient data" and lin["TWO"].slope is None
    assert lin["ONE_DATE"].status == "insufficient data"
    assert lin["ACC_OWNERSHIP"].slope == pytest.approx(3.133282, abs=1e-6)
    best = trend.select_best_trend(fits).collect()
    assert [r.indicator_code for r in best] == ["ACC_OWNERSHIP"]


def test_zero_disqualifies_exponential_and_is_masked_in_logistic(spark):
    rows = [("E", "Z", f"R{i}", f"{2010 + i}-12-31", v) for i, v in enumerate([0, 10, 20, 35, 100])]
    fits = trend.fit_all(points_frame(spark, rows))
    assert trend.fit_exponential(fits).collect()[0].status == "non-positive values"
    lg = trend.fit_logistic(fits).collect()[0]
    assert lg.model_type == "logistic" and lg.rmse is not None
    best = trend.select_best_trend(fits).collect()[0]
    assert best.model_type in ("linear", "logistic")


def test_logistic_falls_back_to_linear(spark):
    rows = [("E", "Q", f"R{i}", f"{2010 + i}-12-31", v) for i, v in enumerate([0, 100, 50])]
    fits = trend.fit_all(points_frame(spark, rows))
    lg = trend.fit_logistic(fits).collect()[0]
    lin = trend.fit_linear(fits).collect()[0]
    assert lg.model_type == "linear" and lg.k is None and lg.inflection_date is None
    assert lg.rmse == pytest.approx(lin.rmse)


def test_usage_golden_selects_logistic(spark):
    rows = [("U", "USG", f"R{i}", d, v) for i, (d, v) in
            enumerate([("2015-12-31", 10), ("2018-12-31", 20), ("2021-12-31", 35)])]
    best = trend.select_best_trend(trend.fit_all(points_frame(spark, rows)))
    assert best.collect()[0].model_type == "logistic"
    base = fc.base_forecast(best)
    yearly = {r.y: r.m for r in base.groupBy(F.year("month_end").alias("y")).agg(F.avg("base").alias("m")).collect()}
    assert yearly[2025] == pytest.approx(57.899619371505, abs=1e-9)
    assert yearly[2026] == pytest.approx(64.13175540447516, abs=1e-9)
    assert yearly[2027] == pytest.approx(69.92115213426537, abs=1e-9)
    stones = {r.level: r.month for r in fc.milestones(base, value="base").collect()}
    assert stones == {50: "2025-01", 60: "2025-11", 70: "2027-07"}


def test_access_golden_linear_slope(spark):
    data = [("2014-12-31", 22), ("2017-12-31", 35), ("2021-12-31", 46), ("2021-12-31", 56), ("2021-12-31", 36),
            ("2024-11-29", 49)]
    rows = [("A", "ACC", f"R{i}", d, v) for i, (d, v) in enumerate(data)]
    best = trend.select_best_trend(trend.fit_all(points_frame(spark, rows))).collect()[0]
    assert best.model_type == "linear"
    assert best.beta == pytest.approx(2.837679529881198, abs=1e-9)


def test_fit_does_not_depend_on_partitioning(spark):
    pts = points_frame(spark, FIVE)
    a = trend.fit_linear(trend.fit_all(pts)).collect()[0]
    b = trend.fit_linear(trend.fit_all(pts.repartition(5))).collect()[0]
    assert a.slope == pytest.approx(b.slope, abs=1e-12) and a.rmse == pytest.approx(b.rmse, abs=1e-12)
