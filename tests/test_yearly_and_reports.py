"""Yearly analyses, the impact report and folders of parameter files.  All records here are made up for the tests."""

import datetime as dt
import os

import pytest

from adoptcast.operators import forecast as fc, impact, records as rec, yearly
from adoptcast.plans import jobs
from adoptcast.schema import RAW_RECORDS
from tests.helpers import clean_rows, points_frame


def _series(entity, code, values, start=2010):
    return [(entity, code, f"{entity}{code}{n}", f"{start + n}-06-30", v) for n, v in enumerate(values) if v is not None]


def test_turning_point_of_a_bent_and_a_straight_series(spark):
    points = points_frame(spark, _series("E", "A", [0, 4, 8, 12, 10, 11, 12]) + _series("E", "B", [1, 2, 3, 4, 5, 6])
                          + _series("E", "C", [1, 2, 3, 4, 5]))
    events = spark.createDataFrame([("1", "E", dt.date(2013, 1, 1)), ("2", "E", dt.date(2013, 5, 1)), ("3", None, dt.date(2013, 1, 1))],
                                   "event_id string, entity_code string, event_date date")
    got = {r.indicator_code: tuple(r)[2:] for r in yearly.growth_turning_points(points, events).collect()}
    assert got == {"A": (2013, 4.0, 1.0, -3.0, "slowdown", 2), "B": (2012, 1.0, 1.0, 0.0, "steady", 0)}


def test_driver_two_years_ahead_of_ownership(spark):
    steps = [1.0, 4.0, 2.0, 7.0, 3.0, 5.0, 1.0, 6.0]
    driver, outcome = [0.0], [0.0, 0.0, 0.0]
    for s in steps:
        driver.append(driver[-1] + s)
        outcome.append(outcome[-1] + 2 * s)
    points = points_frame(spark, _series("E", "EN_X", driver) + _series("E", "ACC_OWNERSHIP", outcome) + _series("F", "EN_X", driver))
    got = {r.lag_years: r for r in yearly.enabler_lead_times(points).collect()}
    assert got[2].correlation == pytest.approx(1.0) and [k for k, r in got.items() if r.best] == [2]
    assert {k: r.pairs for k, r in got.items()} == {0: 8, 1: 8, 2: 8, 3: 7}


def test_no_estimate_of_ownership_knows_its_own_survey(spark):
    def rows(surveys):
        out = []
        for e in range(12):
            growth = [n * (1 + e / 10) for n in range(10)]
            out += _series(f"E{e}", "EN_X", growth) + _series(f"E{e}", "ACC_OWNERSHIP", surveys.get(e, [20 + 2 * g for g in growth]))
        return points_frame(spark, out + _series("NEW", "EN_X", [3.0]))

    before = {(r.entity_code, r.year): r for r in yearly.nowcast_ownership(yearly.yearly_means(rows({}))).collect()}
    assert len(before) == 121 and all(0 <= r.nowcast <= 100 for r in before.values())
    assert before["NEW", 2010].reported is None and before["NEW", 2010].nowcast == pytest.approx(20.0)
    assert before["E3", 2015].nowcast == pytest.approx(before["E3", 2015].reported)
    changed = [20 + 2 * n * 1.3 for n in range(10)]
    changed[5] = 99.0
    after = {(r.entity_code, r.year): r for r in yearly.nowcast_ownership(yearly.yearly_means(rows({3: changed}))).collect()}
    assert after["E3", 2015].reported == 99.0 and after["E3", 2015].nowcast == pytest.approx(before["E3", 2015].nowcast)
    assert after["E3", 2014].nowcast != pytest.approx(before["E3", 2014].nowcast)


def test_ownership_estimates_are_four_times_better_than_the_yearly_mean(spark, data_root):
    rows = [r for r in jobs.nowcast_ownership(spark, os.path.join(data_root, "sf0.1")).collect() if r.reported is not None]
    total = {}
    for r in rows:
        s, n = total.get(r.year, (0.0, 0))
        total[r.year] = (s + r.reported, n + 1)
    mean = sum(abs((total[r.year][0] - r.reported) / (total[r.year][1] - 1) - r.reported) for r in rows) / len(rows)
    error = sum(abs(r.nowcast - r.reported) for r in rows) / len(rows)
    assert len(rows) >= 1000 and error <= mean / 4, (error, mean)


def test_regional_forecast_weighs_districts_by_population(spark):
    forecast = spark.createDataFrame([(e, "A", dt.date(2025, m, 28), v + m) for e, v in (("d1", 10.0), ("d2", 40.0), ("d3", 90.0), ("r", 20.0))
                                      for m in (1, 3)], "entity_code string, indicator_code string, month_end date, forecast double")
    entities = spark.createDataFrame(
        [("d1", "r", "district", 100), ("d2", "r", "district", 300), ("d3", None, "district", None), ("r", "n", "region", 400),
         ("n", None, "national", 500)], "entity_code string, parent_code string, level string, adult_population long")
    got = {r.entity_code: tuple(r)[3:] for r in fc.bottom_up_forecasts(forecast, entities).collect()}
    assert got == {"r": (2, 0, 34.5, 22.0, 12.5), "n": (3, 1, 34.5, None, None)}


def test_records_that_break_the_schema(spark):
    full = dict(record_id="ok", record_type=" Observation ", pillar="a", indicator="i", indicator_code="c", value_numeric=0.0,
                observation_date="2020-01-31", source_name="s", source_url="u", confidence="high")
    rows = [full, {**full, "record_id": "gaps", "source_url": "  ", "observation_date": "2020-02-31"},
            dict(record_id="event", record_type="event", pillar="a"), dict(record_id="target", record_type="target")]
    raw = spark.createDataFrame([tuple(r.get(f.name) for f in RAW_RECORDS.fields) for r in rows], RAW_RECORDS)
    got = {r.record_id: (r.record_type, r.missing, r.unexpected) for r in rec.schema_compliance(raw).collect()}
    assert got == {"gaps": ("observation", ["observation_date", "source_url"], []), "event": ("event", ["category"], ["pillar"])}


def test_impact_report_of_one_entity(spark):
    def observed(n, date, value, code="ACC_OWNERSHIP"):
        return dict(record_id=f"o{n}", record_type="observation", entity_code="E", indicator_code=code, observation_date=date, value_numeric=value)

    def link(n, parent, code, direction, magnitude):
        return dict(record_id=f"l{n}", record_type="impact_link", entity_code="E", parent_id=parent, related_indicator=code,
                    impact_direction=direction, impact_magnitude=magnitude, lag_months=6.0)

    event = dict(record_type="event", event_name="Launch", event_date="2020-06-01", category="policy")
    cleaned = clean_rows(spark, [
        observed(1, "2020-01-01", 10.0), observed(2, "2021-01-01", 14.0), observed(3, "2020-01-01", 1.0, "USG_X"),
        observed(4, "2021-01-01", 3.0, "USG_X"), {**event, "record_id": "e1", "event_id": "EV1", "entity_code": "E"},
        {**event, "record_id": "e2", "event_id": "EV2"}, link(1, "EV1", "USG_X", "negative", 0.2), link(2, "EV1", "ACC_OWNERSHIP", None, 0.1),
        link(3, "EV1", "USG_X", "negative", 0.4), link(4, "EV1", None, "positive", 0.4)])
    events = rec.events_by_id(rec.resolve_events(cleaned))
    linked = impact.link_events(cleaned, events)
    evidence = spark.createDataFrame([], "priority int, category string, keywords array<string>, "
                                         "priors array<struct<indicator_code:string,magnitude:double,lag_months:double>>")
    pairs = spark.createDataFrame([("EV1", "ACC_OWNERSHIP", False), ("EV1", "USG_X", True)], "event_id string, indicator_code string, requested boolean")
    history = impact.historical_impact(pairs, events, rec.observation_points(cleaned))
    checks = impact.validate_impacts(history, impact.estimate_pairs(pairs, events, linked, evidence), ("confidence", "lag_months")).join(
        pairs, ["event_id", "indicator_code"])
    got = {(r.entity_code, r.event_id): r for r in impact.impact_report(cleaned, events, linked, checks).collect()}
    assert set(got) == {("E", None), ("E", "EV1"), (None, "EV2")}
    assert tuple(got["E", None])[2:] == (9, 1, 4, [], [], [])
    assert tuple(got[None, "EV2"])[2:] == (None, None, 0, [], [], [])
    r = got["E", "EV1"]
    assert (r.records, r.events, r.links) == (None, None, 4)
    assert [(a.indicator_code, round(a.mean_magnitude, 9), round(a.signed_magnitude, 9)) for a in r.associations] == [
        ("ACC_OWNERSHIP", 0.1, 0.1), ("USG_X", 0.3, -0.3)]
    assert [tuple(v) for v in r.validation] == [("USG_X", 2.0, 0.2, 1.8, "poor")]
    assert [tuple(v) for v in r.impacts] == [("ACC_OWNERSHIP", 0.1, 4.0, "medium", 6.0)]


def test_calibration_finds_the_factor_and_its_errors(spark):
    pairs = [("a", 10.0, 0.1, "positive"), ("b", -5.0, 0.1, "negative"), ("c", 0.0, 0.0, None)]
    history = spark.createDataFrame([(e, "I", "ok", o) for e, o, _, _ in pairs] + [("d", "I", "no data", None)],
                                    "event_id string, indicator_code string, status string, change double")
    estimates = spark.createDataFrame([(e, "I", m, d) for e, _, m, d in pairs] + [("d", "I", 0.5, None)],
                                      "event_id string, indicator_code string, magnitude double, direction string")
    events = spark.createDataFrame([(e, None) for e in "abcd"], "event_id string, category string")
    r, = impact.impact_calibration(history, estimates, events).collect()
    assert (r.category, r.pairs, r.factor) == ("unknown", 3, 0.75)
    assert (r.mae_before, r.mae_after) == (pytest.approx(5 / 3), pytest.approx(5 / 3))
