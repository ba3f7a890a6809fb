"""Hand-computed cases of the cross-checks and backtests.  All records here are made up for the tests."""

import datetime as dt

import pytest

from adoptcast.operators import backtest, crosscheck
from adoptcast.schema import RAW_RECORDS
from adoptcast.sources import records as src
from adoptcast.streaming import ingest
from tests.helpers import clean_rows, points_frame


def _observation(record_id, date, value, **more):
    return dict(record_id=record_id, record_type="observation", observation_date=date, value_numeric=value,
                **{"entity_code": "E", "indicator_code": "ACC_OWNERSHIP", **more})


def _raw(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in RAW_RECORDS.fields) for r in rows], RAW_RECORDS)


def test_change_log_shuffles_the_records_once(spark, capsys):
    crosscheck.record_changes(_raw(spark, [dict(record_id="a", ingested_at=dt.datetime(2024, 1, 1))])).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_change_log_names_what_a_correction_changed(spark):
    first, second, third = (dt.datetime(2024, 1, day) for day in (1, 2, 3))
    a = dict(record_id="a", ingested_at=first, value_numeric=1.0, notes=None, unit="%")
    rows = [a, a, {**a, "ingested_at": second, "value_numeric": 2.0, "notes": ""}, {**a, "ingested_at": third,
            "value_numeric": 2.0, "notes": ""}, dict(record_id="b", ingested_at=third)]
    got = {(r.record_id, r.version): r for r in crosscheck.record_changes(_raw(spark, rows)).collect()}
    assert (got["a", 1].change, got["a", 1].changed_columns, got["a", 1].copies) == ("added", [], 2)
    assert (got["a", 2].change, got["a", 2].changed_columns) == ("corrected", ["notes", "value_numeric"])
    assert (got["a", 2].old_value, got["a", 2].new_value) == (1.0, 2.0)
    assert (got["a", 3].change, got["a", 3].changed_columns) == ("resent", [])
    assert got["b", 1].old_value is None and len(got) == 4


def test_sources_are_compared_cell_by_cell(spark):
    rows = [_observation("1", "2020-01-01", 10.0, source_name=" Bank "), _observation("2", "2020-06-01", 20.0, source_name="bank"),
            _observation("3", "2020-12-31", 12.0, source_name="Office"), _observation("4", "2021-12-31", 9.0, source_name="office"),
            _observation("5", "2021-12-31", 4.0, source_name="BANK"), _observation("6", "2021-12-31", 4.0, source_name="  ")]
    r, = crosscheck.source_agreement(clean_rows(spark, rows)).collect()
    assert (r.source_a, r.source_b, r.cells, r.mean_difference, r.mean_abs_difference) == ("bank", "office", 2, -1.0, 4.0)


def test_gender_gap_skips_years_with_one_cohort(spark):
    rows = [_observation("1", "2019-12-31", 40.0, indicator="Owners, women"), _observation("2", "2019-12-31", 50.0, indicator="Owners, men"),
            _observation("3", "2020-12-31", 55.0, indicator="Owners, MEN"),
            _observation("4", "2021-12-31", 60.0, indicator="Female owners"), _observation("5", "2021-12-31", 58.0, indicator="Male owners")]
    got = [(r.year, r.gap, r.change) for r in crosscheck.gender_gap(clean_rows(spark, rows)).orderBy("year").collect()]
    assert got == [(2019, 10.0, None), (2021, -2.0, -12.0)]


def test_rank_among_peers_with_ties_and_without_peers(spark):
    cleaned = clean_rows(spark, [_observation("1", "2019-12-31", 90.0), _observation("2", "2020-12-31", 50.0),
                                 _observation("3", "2018-12-31", 1.0, entity_code="F")])
    peers = spark.createDataFrame([("ACC_OWNERSHIP", 2020, v) for v in (70.0, 50.0, 50.0, 10.0, None)],
                                  "indicator_code string, reference_year int, benchmark_value double")
    got = {r.entity_code: r for r in crosscheck.peer_ranking(cleaned, peers).collect()}
    assert (got["E"].latest_value, got["E"].peers, got["E"].rank, got["E"].percent_below) == (50.0, 4, 2, 25.0)
    assert (got["F"].peers, got["F"].rank, got["F"].percent_below) == (0, None, None)


def test_backtest_uses_only_earlier_years(spark):
    line = [("E", "A", f"r{y}", f"{y}-01-01", 10.0 + (dt.date(y, 1, 1) - dt.date(2015, 1, 1)).days / 365.25) for y in range(2015, 2019)]
    points = points_frame(spark, [*line, ("E", "A", "late", "2019-01-01", 0.0)])
    got = {r.year: r for r in backtest.forecast_backtest(points).collect()}
    assert set(got) == {2018, 2019}  # earlier years have fewer than three points before them
    assert got[2018].train_points == 3 and got[2018].mae == pytest.approx(0, abs=1e-9)
    assert got[2019].train_points == 4 and got[2019].bias == pytest.approx(-14.0, abs=0.01)
    assert got[2019].naive_mae == pytest.approx(line[-1][4])


def test_event_study_takes_the_exact_median(spark):
    rows = [(e, "A", f"{e}{k}", d, v + (shift if k > 2 else 0))
            for e, shift in (("E", 1.0), ("F", 5.0), ("G", 9.0))
            for k, (d, v) in enumerate([("2020-01-01", 1.0), ("2020-01-11", 2.0), ("2020-01-21", 3.0), ("2020-02-10", 5.0)])]
    events = spark.createDataFrame(
        [(f"ev{i}", e, dt.date(2020, 2, 1), c) for i, (e, c) in enumerate([("E", None), ("F", None), ("G", None), ("G", None), ("G", "policy")])],
        "event_id string, entity_code string, event_date date, category string")
    got = {r.category: r for r in backtest.event_study(events, points_frame(spark, rows)).collect()}
    assert got["unknown"].events == 4 and got["unknown"].median_effect == pytest.approx(7.0)
    assert got["policy"].events == 1 and got["policy"].median_effect == pytest.approx(9.0)
    assert {r.year_after for r in got.values()} == {1}


def test_quarantine_keeps_replaced_deliveries(spark, tmp_path):
    table = str(tmp_path / "records")
    bad = dict(record_id="a", record_type="obs", notes="as sent", ingested_at=dt.datetime(2024, 1, 1))
    src.write_deliveries(_raw(spark, [bad, bad]), table)
    src.write_deliveries(_raw(spark, [{**bad, "record_type": "event", "ingested_at": dt.datetime(2024, 1, 2)}]), table)
    kept, = ingest.quarantine(spark, table).collect()
    assert kept.reason == "invalid record_type: obs" and '"notes":"as sent"' in kept.raw
    assert [r.record_type for r in ingest.current_records(spark, table).collect()] == ["event"]


def test_quarantine_is_empty_when_all_rows_are_valid(spark, tmp_path):
    src.write_deliveries(_raw(spark, [dict(record_id="a", record_type="event")]), str(tmp_path / "records"))
    assert ingest.quarantine(spark, str(tmp_path / "records")).isEmpty()


def test_ingested_table_parts_valid_from_invalid_records(spark, tmp_path):
    rows = [dict(record_id="a", record_type=" Event "), dict(record_id="b", record_type="quarantine"), dict(record_id="c")]
    src.write_curated(_raw(spark, rows), str(tmp_path / "some"))
    assert [(r.record_id, r.record_type) for r in src.read_curated(spark, str(tmp_path / "some")).collect()] == [("a", "event")]
    assert {r.record_id: r.raw_record_type for r in src.read_quarantine(spark, str(tmp_path / "some")).collect()} == {"b": "quarantine", "c": None}
    # Read on its own, the folder of valid records holds nothing else.
    assert [r.record_id for r in spark.read.parquet(str(tmp_path / "some" / "table=records")).collect()] == ["a"]
    src.write_curated(_raw(spark, []), str(tmp_path / "none"))
    assert src.read_curated(spark, str(tmp_path / "none")).isEmpty()
