"""Curated tables read by jobs, forecasts from stored parameters, and the rules of equal values.  All rows are made up."""

import datetime as dt
import math

import pytest

from adoptcast.operators import forecast as fc, impact, records as rec, series, trend
from adoptcast.plans import jobs
from adoptcast.session import materialize, run_folder
from adoptcast.sources import records as src, tables
from tests.helpers import clean_rows, points_frame

MONTHS = 30.44


@pytest.fixture(scope="module")
def curated(spark, data_root):
    """The smallest tables with their records cleaned into a folder of their own."""
    folder = f"{data_root}/sf0.001"
    path = run_folder(spark, "test_curated")
    src.write_curated(tables.records(spark, folder), path)
    return folder, tables.CuratedFolder(folder, path)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_read_only_the_record_types_they_need(spark, curated):
    plan = _plan(jobs.resolve_events(spark, curated[1]))
    scan, = [line for line in plan.splitlines() if "FileScan parquet" in line]
    filters = scan.split("PartitionFilters: [")[1]
    assert "(table#" in filters and "(record_type#" in filters


@pytest.mark.parametrize("name", ["events_timeline", "forecast_all", "coverage_matrix", "zscore"])
def test_jobs_give_the_same_on_curated_and_raw_records(spark, curated, name):
    raw, stored = (getattr(jobs, name)(spark, folder) for folder in curated)
    rounded = lambda df: sorted(str(tuple(round(v, 6) if isinstance(v, float) else v for v in r)) for r in df.collect())
    assert rounded(raw) == rounded(stored)


def test_published_tables(spark, curated):
    counts = {r.table_name: (r.rows, r.entities) for r in jobs.publish_outputs(spark, curated[0]).collect()}
    assert len(counts) == 7
    for name in ("ingest_records", "build_impact_parameters", "forecast_report"):
        rows = getattr(jobs, name)(spark, curated[1] if name != "ingest_records" else curated[0])
        assert counts[name] == (rows.count(), rows.where("entity_code is not null").select("entity_code").distinct().count())


def test_published_tables_share_events_estimates_and_trends(spark, curated, monkeypatch):
    written = []
    monkeypatch.setattr(jobs, "materialize", lambda df, session, name, *more: written.append(name) or materialize(df, session, name, *more))
    jobs.publish_outputs(spark, curated[0])
    assert [written.count(name) for name in ("events_by_id", "estimates", "fits")] == [1, 1, 1]


def _event(i, date, **more):
    return {"record_id": f"V{i}", "record_type": "event", "entity_code": "D1", "event_id": f"EV-{i}", "event_name": f"Event {i}",
            "event_date": date, "category": "policy", **more}


def test_stored_parameters_keep_their_response_shapes(spark):
    days = {"sigmoid": "2025-01-01", "linear": "2024-12-01", "exponential": "2024-11-01", "step": "2025-06-15", None: "2025-03-01"}
    rows = [_event(i, day) for i, day in enumerate(days.values())]
    rows += [{"record_id": "L1", "record_type": "impact_link", "parent_id": "EV-1", "related_indicator": "ACC_OWNERSHIP",
              "impact_direction": "negative"}]
    cleaned = clean_rows(spark, rows)
    events = rec.events_by_id(rec.resolve_events(cleaned))
    stored = spark.createDataFrame(
        [(f"EV-{i}_ACC_OWNERSHIP", f"EV-{i}", "ACC_OWNERSHIP", 0.1 * (i + 1), None if shape is None else 10.0, shape)
         for i, shape in enumerate(days)],
        "key string, event_id string, indicator_code string, magnitude double, lag_months double, function_type string")
    params = impact.stored_parameters(stored, impact.link_events(cleaned, events))
    base = spark.createDataFrame([("D1", "ACC_OWNERSHIP", dt.date(2025, 5, 31), 40.0), ("D1", "ACC_OWNERSHIP", dt.date(2025, 12, 31), 40.0),
                                  ("D2", "ACC_OWNERSHIP", dt.date(2025, 5, 31), 101.0)],
                                 "entity_code string, indicator_code string, month_end date, base double")
    got = {(r.entity_code, r.month_end.month): r for r in fc.stored_parameter_forecasts(base, events, params).collect()}

    def effects(day):
        t = [(day - dt.date.fromisoformat(d)).days / MONTHS for d in days.values()]
        return [0.1 / (1 + math.exp(-0.5 * (t[0] - 10))), 0.2 * min(t[1] / 10, 1), 0.3 * (1 - math.exp(-0.3 * t[2])),
                0.4 if t[3] >= 0 else 0.0, 0.5 / (1 + math.exp(-0.5 * (t[4] - 12)))]
    for month, day, started in ((5, dt.date(2025, 5, 31), 4), (12, dt.date(2025, 12, 31), 5)):
        r, e = got["D1", month], effects(day)
        assert r.events_applied == started
        assert r.impact == pytest.approx(sum(e)) and r.forecast == pytest.approx(40 + sum(e))
        assert r.impact_points == pytest.approx(100 * (sum(e) - 2 * e[1]))
        assert r.forecast_points == pytest.approx(min(100, 40 + r.impact_points))
    other = got["D2", 5]  # no applicable events: not clipped
    assert (other.events_applied, other.impact, other.forecast, other.forecast_points) == (0, 0.0, 101.0, 101.0)


def test_magnitude_scale_and_direction(spark):
    params = spark.createDataFrame([(0.2, "positive"), (0.2, "negative"), (0.2, "neutral"), (0.2, None)], "magnitude double, direction string")
    assert [r[0] for r in fc.scaled_parameters(params, 100, signed=True).collect()] == pytest.approx([20, -20, -20, 20])
    assert [r[0] for r in fc.scaled_parameters(params).collect()] == [0.2] * 4


def test_equal_values_have_no_score_and_no_fit(spark):
    # 0.1 has no exact binary form, and the rows lie in many partitions, so merged deviations are not exactly 0.
    rows = [("D1", "A", f"R{i:03}", str(dt.date(2020, 1, 1) + dt.timedelta(days=37 * i)), 0.1) for i in range(60)]
    rows += [("D1", "B", f"S{i}", f"202{i}-12-31", 10.0 + i) for i in range(4)]
    points = points_frame(spark, rows).repartition(7)
    scores = series.zscore(points).collect()
    assert {r.value_normalized for r in scores if r.indicator_code == "A"} == {None}
    assert all(r.value_normalized is not None for r in scores if r.indicator_code == "B")
    fits = trend.fit_all(points)
    for fit in (trend.fit_linear, trend.fit_exponential, trend.fit_logistic):
        r2 = {r.indicator_code: r.r_squared for r in fit(fits).collect()}
        assert r2["A"] is None and r2["B"] > 0.99


def test_equal_history_gives_no_r_squared(spark):
    rows = [(f"EV-{i}", "A", 0.1, 0.2 + i / 100, 0.1, "good") for i in range(30)]
    schema = "event_id string, indicator_code string, historical double, estimate double, difference double, match_quality string"
    metrics = impact.validation_metrics(spark.createDataFrame(rows, schema).repartition(7)).first()
    assert metrics.pairs == 30 and metrics.r_squared is None and metrics.mae is not None


def test_series_with_an_undated_or_empty_target_are_forecast(spark):
    rows = [{"record_id": "T1", "record_type": "target", "entity_code": "D1", "indicator_code": "A"},
            {"record_id": "T2", "record_type": "target", "entity_code": "D1", "indicator_code": "A", "value_numeric": 5.0},
            {"record_id": "T3", "record_type": "target", "entity_code": None, "indicator_code": "A"},
            {"record_id": "O1", "record_type": "observation", "entity_code": "D2", "indicator_code": "A"}]
    assert [tuple(r) for r in rec.target_series(clean_rows(spark, rows)).collect()] == [("D1", "A")]


def test_keywords_select_only_priors_of_their_own_rule(spark):
    schema = ("rule_id long, priority int, category string, keywords array<string>, priors array<struct<indicator_code:string,"
              "magnitude:double,lag_months:double,description:string>>, peer_contexts array<string>, sources array<string>")
    rules = spark.createDataFrame([(1, 1, "mobile", ["wallet"], [("ACC_OWNERSHIP", 0.3, 6.0, "")], [], []),
                                   (2, 2, "mobile", ["launch"], [("ACC_OWNERSHIP", 0.1, 9.0, ""), ("ACC_MM_ACCOUNT", 0.2, 3.0, "")], [], []),
                                   (3, 3, "none", ["launch"], [], [], [])], schema)
    cleaned = clean_rows(spark, [_event(1, "2024-01-01", event_name="Big LAUNCH"), _event(2, "2024-01-01", event_name="Wallet launch")])
    found = impact.match_evidence(rec.events_by_id(rec.resolve_events(cleaned)), rules).collect()
    assert {(r.event_id, r.indicator_code): r.magnitude for r in found} == {
        ("EV-1", "ACC_OWNERSHIP"): 0.1, ("EV-1", "ACC_MM_ACCOUNT"): 0.2,
        ("EV-2", "ACC_OWNERSHIP"): 0.3, ("EV-2", "ACC_MM_ACCOUNT"): 0.2}
