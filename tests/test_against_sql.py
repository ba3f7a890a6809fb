"""Jobs compared with the independent reference SQL on the shared test tables."""

import os

import pytest

from adoptcast.plans import jobs, reference_sql as ref
from tests.sql_compare import duck, rows_equal

CASES = [
    ("ingest_records", ref.INGESTED_RECORDS, ["record_id"]),
    ("clean_dates", ref.PARSED_DATES, None),
    ("validate_records", ref.INVALID_RECORD_TYPES, ["record_type"]),
    ("validate_codes", ref.INVALID_CODES, ["field_name", "value"]),
    ("record_counts", ref.TYPE_PILLAR_COUNTS, ["record_type", "pillar"]),
    ("value_distribution", ref.CONFIDENCE_SHARES, ["value"]),
    ("extract_series", ref.SERIES_POINTS, ["record_id"]),
    ("series_summary", ref.SERIES_SUMMARIES, ["entity_code", "indicator_code"]),
    ("forward_fill", ref.FORWARD_FILLED, ["record_id"]),
    ("interpolate", ref.INTERPOLATED, ["record_id"]),
    ("growth_metrics", ref.STEP_GROWTH, ["record_id"]),
    ("events_timeline", ref.EVENT_TIMELINE, ["record_id"]),
    ("resolve_events", ref.RESOLVED_EVENTS, ["record_id"]),
    ("link_events", ref.LINKED_EVENTS, ["record_id"]),
    ("estimate_impacts", ref.EVENT_ESTIMATES, ["event_id", "indicator_code"]),
    ("historical_impact", ref.BEFORE_AFTER_CHANGE, ["event_id", "indicator_code"]),
    ("fit_linear", ref.LINEAR_TRENDS, ["entity_code", "indicator_code"]),
    ("link_summary", ref.ENTITY_LINK_COUNTS, ["entity_code"]),
    ("coverage_matrix", ref.YEARLY_COVERAGE, ["indicator_code", "year"]),
    ("eda_summary_report", ref.ENTITY_SUMMARIES, ["entity_code"]),
    ("benchmark_gap", ref.LATEST_BENCHMARK_GAPS, ["figure_id"]),
    ("select_best_trend", ref.SELECTED_TRENDS, ["entity_code", "indicator_code"]),
    ("generate_forecast", ref.MONTHLY_FORECASTS, ["entity_code", "indicator_code", "month_end"]),
    ("apply_event_impacts", ref.EVENT_ADJUSTED_FORECASTS, ["entity_code", "indicator_code", "month_end"]),
    ("stored_parameter_forecasts", ref.STORED_PARAMETER_FORECASTS, ["entity_code", "indicator_code", "month_end"]),
    ("milestones", ref.FORECAST_MILESTONES, ["entity_code", "indicator_code", "level"]),
    ("forecast_all", ref.TARGET_FORECASTS, ["entity_code", "indicator_code", "month_end"]),
    ("scenario_forecasts", ref.SCENARIO_MONTHLY, ["entity_code", "indicator_code", "scenario", "month_end"]),
    ("scenario_comparison", ref.SCENARIO_YEARLY, ["entity_code", "indicator_code", "year"]),
    ("composite_impact", ref.COMPOSITE_CURVES, ["entity_code", "indicator_code", "month_index"]),
    ("correlation_matrix", ref.PAIRWISE_CORRELATIONS, ["entity_code", "code_a", "code_b"]),
    ("period_growth", ref.PERIOD_GROWTH, ["record_id"]),
    ("zscore", ref.SERIES_ZSCORES, ["record_id"]),
    ("indicator_summary", ref.INDICATOR_CATALOGUE, ["indicator_code"]),
    ("temporal_range", ref.DATE_RANGES, ["scope", "column_name"]),
    ("cohort_series", ref.GENDER_COHORTS, ["record_id", "cohort"]),
    ("read_impact_params", ref.STORED_PARAMETERS, ["file_id", "key"]),
    ("custom_scenario", ref.CUSTOM_SCENARIOS, ["scenario_id", "entity_code", "indicator_code", "month_end"]),
    ("target_gap", ref.TARGET_GAPS, ["record_id", "scenario"]),
    ("time_series_panel", ref.DENSE_PANEL, ["entity_code", "observation_date", "indicator_code"]),
    ("prepare_analysis_dataset", ref.ANALYSIS_READY, ["record_id"]),
    ("association_matrix", ref.EVENT_ASSOCIATIONS, ["event_entity", "event_name", "event_category", "indicator_code"]),
    ("match_evidence", ref.EVIDENCE_MATCHES, ["event_id", "indicator_code"]),
    ("merge_impact_params", ref.CURRENT_PARAMETERS, ["key"]),
    ("event_impact_lookup", ref.PAIR_PARAMETER_LOOKUP, ["pair_id"]),
    ("adoption_panel_forecast", ref.NATION_ADOPTION_FORECAST, ["entity", "indicator_code", "year"]),
    ("fit_exponential", ref.EXPONENTIAL_TRENDS, ["entity_code", "indicator_code"]),
    ("fit_logistic", ref.LOGISTIC_TRENDS, ["entity_code", "indicator_code"]),
    ("trend_residuals", ref.TREND_RESIDUALS, ["record_id", "model_type"]),
    ("forecast_rollup", ref.FORECAST_ROLLUPS, ["entity_code", "indicator_code", "year", "quarter"]),
    ("uncertainty_summary", ref.INTERVAL_WIDTHS, ["entity_code", "indicator_code", "year"]),
    ("growth_from_baseline", ref.GROWTH_FROM_LATEST, ["entity_code", "indicator_code", "year"]),
    ("target_outlook", ref.OUTLOOKS, ["entity_code", "indicator_code"]),
    ("impact_decomposition", ref.EVENT_CONTRIBUTIONS, ["entity_code", "indicator_code", "event_id"]),
    ("top_correlates", ref.TOP_CORRELATES, ["entity_code", "code_b"]),
    ("strong_pairs", ref.STRONG_PAIRS, ["entity_code", "code_a", "code_b"]),
    ("distinct_catalog", ref.CATALOG_VALUES, ["kind", "value"]),
    ("filter_observations", ref.SELECTED_OBSERVATIONS, ["record_id"]),
    ("validate_impacts", ref.HISTORY_VALIDATION, ["event_id", "indicator_code"]),
    ("composite_summary", ref.COMPOSITE_SUMMARIES, ["entity_code", "indicator_code"]),
    ("composite_by_year", ref.COMPOSITE_AVERAGES, ["entity_code", "indicator_code", "year_index"]),
    ("cumulative_impact", ref.COMPOSITE_RUNNING, ["entity_code", "indicator_code", "month_index"]),
    ("moving_average", ref.COMPOSITE_MOVING, ["entity_code", "indicator_code", "month_index"]),
    ("standardize_indicators", ref.STANDARD_NAMES, ["record_id"]),
    ("drop_incomplete", ref.COMPLETE_RECORDS, ["record_id"]),
    ("records_of_type", ref.EVENT_RECORDS, ["record_id"]),
    ("filter_by_pillar", ref.ACCESS_PILLAR_RECORDS, ["record_id"]),
    ("filter_by_indicator", ref.OWNERSHIP_RECORDS, ["record_id"]),
    ("preview_records", ref.FIRST_EVENT_RECORDS, ["record_id"]),
    ("calendar_features", ref.CALENDAR_PARTS, ["record_id"]),
    ("indicator_pivot", ref.YEARLY_PANEL, ["entity_code", "year"]),
    ("comparable_evidence", ref.FLAT_EVIDENCE, ["category", "indicator_code"]),
    ("impact_estimate_matrix", ref.ESTIMATE_MATRIX, ["event_id"]),
    ("impact_curves", ref.RESPONSE_CURVES, ["event_id", "indicator_code", "shape", "t"]),
    ("sensitivity_grid", ref.SENSITIVITY_CELLS, ["event_id", "indicator_code", "magnitude_factor", "lag_factor"]),
    ("scenario_parameters", ref.SCENARIO_PARAMETERS, ["event_id", "indicator_code", "scenario"]),
    ("confidence_intervals", ref.INTERVAL_BANDS, ["entity_code", "indicator_code", "month_end"]),
    ("base_forecast", ref.TREND_PROJECTIONS, ["entity_code", "indicator_code", "month_end"]),
    ("build_impact_parameters", ref.STORED_ESTIMATES, ["event_id", "indicator_code"]),
    ("data_quality_report", ref.QUALITY_PROFILE, ["column_name", "metric"]),
    ("series_overview", ref.SERIES_OVERVIEW, ["entity_code", "indicator_code"]),
    ("append_records", ref.RECORDS_WITH_PEERS, None),
    ("peer_benchmark_ranking", ref.PEER_RANKS, ["entity_code", "indicator_code"]),
    ("record_change_log", ref.RECORD_CHANGES, ["record_id", "ingested_at"]),
    ("source_agreement", ref.SOURCE_DIFFERENCES, ["indicator_code", "source_a", "source_b"]),
    ("gender_gap", ref.GENDER_GAPS, ["entity_code", "year"]),
    ("forecast_backtest", ref.YEARLY_BACKTESTS, ["entity_code", "indicator_code", "year"]),
    ("event_study", ref.EVENT_DEPARTURES, ["category", "indicator_code", "year_after"]),
    ("growth_turning_points", ref.TURNING_POINTS, ["entity_code", "indicator_code"]),
    ("enabler_lead_times", ref.LEAD_TIMES, ["driver_code", "outcome_code", "lag_years"]),
    ("forecast_revisions", ref.FORECAST_REVISIONS, ["entity_code", "indicator_code", "vintage"]),
    ("bottom_up_forecasts", ref.BOTTOM_UP_FORECASTS, ["entity_code", "indicator_code", "year"]),
    ("impact_calibration", ref.IMPACT_CALIBRATION, ["category", "indicator_code"]),
    ("schema_compliance", ref.SCHEMA_BREACHES, ["record_id"]),
    ("stream_ingest_records", ref.INGESTED_RECORDS, ["record_id"]),
    ("refresh_forecasts_incremental", ref.TARGET_FORECASTS, ["entity_code", "indicator_code", "month_end"]),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param) if request.param != "odd" else os.path.join(
        os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip(f"no folder {path}")
    return path


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, sql, keys):
    result = getattr(jobs, name)(spark, folder)
    problems = rows_equal(result, duck(folder), sql, keys)
    assert not problems, "\n".join(problems)


def test_csv_export_round_trip_is_exact(spark, folder):
    from adoptcast.sources import records as src, tables
    back = jobs.export_records_csv(spark, folder)
    want = src.clean_records(tables.records(spark, folder)).select(*back.columns)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_approximate_quantiles_are_within_rank_tolerance(spark, folder):
    got = {r.indicator_code: r for r in jobs.approx_indicator_quantiles(spark, folder).collect()}
    con = duck(folder)
    rows = con.execute("WITH " + ref.CLEANED_RECORDS.strip() + ", " + ref._POINTS.strip()
                       + " SELECT indicator_code, list(value_numeric ORDER BY value_numeric) FROM points GROUP BY 1"
                       ).fetchall()
    assert set(got) == {code for code, _ in rows}
    import math
    for code, values in rows:
        n, r = len(values), got[code]
        assert r.points == n and r.min_value == values[0] and r.max_value == values[-1]
        for q, v in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{code} q{q}: {v} is not an observed value"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (code, q)


def test_approximate_entity_counts_are_within_five_percent(spark, folder):
    got = {(r.indicator_code, r.year): r for r in jobs.approx_reporting_entities(spark, folder).collect()}
    con = duck(folder)
    rows = con.execute("WITH " + ref.CLEANED_RECORDS.strip() + ", " + ref._POINTS.strip()
                       + " SELECT indicator_code, year(observation_date), count(*), count(DISTINCT entity_code)"
                       + " FROM points GROUP BY 1, 2").fetchall()
    assert set(got) == {(c, y) for c, y, _, _ in rows}
    for c, y, points, entities in rows:
        r = got[(c, y)]
        assert r.points == points
        assert abs(r.entities - entities) <= 0.05 * entities
