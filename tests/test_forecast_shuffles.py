"""Trends, points and effects are shuffled as they are, not as the many rows that each becomes."""

import datetime as dt

import pytest

from adoptcast.operators import backtest, forecast as fc, trend


@pytest.fixture
def without_broadcasts(spark):
    """Tables of a test are small: plan joins as for large ones."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    """(depth, text) of each operator of the physical plan, parents first."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [(len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-*()0123456789")) for line in lines]


def shuffles_above(df, operator, column):
    """How many shuffles each operator of that name that names ``column`` has above it."""
    above, counts = [], []
    for depth, text in plan(df):
        above = [(d, t) for d, t in above if d < depth]
        if text.startswith(operator) and f"{column}#" in text:
            counts.append(sum(t.startswith("Exchange ") for _, t in above))
        above.append((depth, text))
    return counts


def inputs(spark):
    points = spark.createDataFrame(
        [("A", "ACC_OWNERSHIP", f"r{y}", dt.date(y, 12, 31), 20.0 + 2 * (y - 2015)) for y in range(2015, 2021)]
        + [("B", "ACC_OWNERSHIP", f"s{y}", dt.date(y, 12, 31), 50.0 + (y - 2015)) for y in range(2015, 2021)],
        "entity_code string, indicator_code string, record_id string, observation_date date, value_numeric double")
    events = spark.createDataFrame([("e1", "A", dt.date(2025, 6, 1), "policy")],
                                   "event_id string, entity_code string, event_date date, category string")
    estimates = spark.createDataFrame([("e1", "ACC_OWNERSHIP", 5.0, 6.0)],
                                      "event_id string, indicator_code string, magnitude double, lag_months double")
    return trend.select_best_trend(trend.fit_all(points)), events, estimates


def requests(spark):
    return spark.createDataFrame([(1, 2.0, 1.0, True, ["policy"]), (2, 1.0, 1.0, False, None)],
                                 "scenario_id long, impact_factor double, lag_factor double, include_events boolean, "
                                 "categories array<string>")


@pytest.mark.parametrize("forecast", [fc.generate_forecast, fc.scenario_forecasts, fc.apply_event_impacts,
                                      lambda *a: fc.custom_scenario(*a, requests(a[0].sparkSession))])
def test_no_shuffle_carries_a_row_for_each_month(spark, without_broadcasts, forecast):
    best, events, estimates = inputs(spark)
    result = forecast(best, events, estimates)
    months = shuffles_above(result, "Generate explode(", "month_end")
    assert months and not any(months)


def test_targets_meet_scenarios_that_are_derived_once(spark, without_broadcasts):
    best, events, estimates = inputs(spark)
    targets = spark.createDataFrame([("t1", "A", "ACC_OWNERSHIP", dt.date(2026, 12, 31), 40.0)],
                                    "record_id string, entity_code string, indicator_code string, observation_date date, "
                                    "value_numeric double")
    scenarios = fc.scenario_forecasts(best, events, estimates)
    months = [len(shuffles_above(df, "Generate explode(", "month_end")) for df in (scenarios, fc.target_gap(targets, scenarios, best))]
    assert months[0] == months[1] > 0


def test_events_count_only_in_their_own_series_and_scenario(spark):
    best, events, estimates = inputs(spark)
    rows = fc.custom_scenario(best, events, estimates, requests(spark)).where("month_end = date'2027-12-31'").collect()
    got = {(r.scenario_id, r.entity_code): (r.events_applied, r.forecast > r.base) for r in rows}
    assert got == {(1, "A"): (1, True), (1, "B"): (0, False), (2, "A"): (0, False), (2, "B"): (0, False)}


def test_points_are_shuffled_once_to_fit_their_trends(spark, without_broadcasts):
    points = spark.createDataFrame(
        [("A", "ACC_OWNERSHIP", "r1", dt.date(2020, 12, 31), 20.0)],
        "entity_code string, indicator_code string, record_id string, observation_date date, value_numeric double")
    assert sum(text.startswith("Exchange ") for _, text in plan(trend.fit_all(points))) == 1


def test_points_are_shuffled_once_to_test_the_fits_of_all_years(spark, without_broadcasts):
    points = spark.createDataFrame(
        [("A", "ACC_OWNERSHIP", "r1", dt.date(2020, 12, 31), 20.0)],
        "entity_code string, indicator_code string, record_id string, observation_date date, value_numeric double")
    assert sum(text.startswith("Exchange ") for _, text in plan(backtest.forecast_backtest(points))) == 1
