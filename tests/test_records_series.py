"""Cleaning, record operators and series windows on small built inputs with odd rows."""

import datetime as dt

import pytest

from adoptcast.operators import records as rec, scan, series
from adoptcast.schema import CLEAN_RECORDS, RAW_RECORDS
from adoptcast.sources import records as src, writers
from adoptcast.session import run_folder
from tests.helpers import clean_rows, points_frame


def raw_frame(spark, rows):
    names = [f.name for f in RAW_RECORDS.fields]
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("ingested_at", dt.datetime(2026, 1, 1))
        out.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(out, RAW_RECORDS)


def test_parse_dates(spark):
    raw = raw_frame(spark, [dict(record_id=str(i), observation_date=s) for i, s in enumerate(
        ["2021-01-01", "x", "31/12/2019", "2019-02-30", "", None, "2019", " 2020-02-29 "])])
    got = {r.record_id: r.observation_date for r in rec.clean_dates(raw).collect()}
    assert got["0"] == dt.date(2021, 1, 1) and got["7"] == dt.date(2020, 2, 29)
    assert all(got[str(i)] is None for i in range(1, 7))


def _plan(df, capsys):
    """The physical plan with all columns, split at its shuffles from the last one down to the scan."""
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", 1000)
    df.explain()
    df.sparkSession.conf.unset("spark.sql.debug.maxToStringFields")
    return capsys.readouterr().out.split("Exchange")


def test_records_are_sorted_after_the_shuffle_only(spark, capsys):
    raw = raw_frame(spark, [dict(record_id="A", record_type="event")])
    for df in (src.clean_records(raw), rec.schema_compliance(src.latest_per_record(raw))):
        after, scan_part = _plan(df, capsys)
        assert "Sort [" in after and "Sort [" not in scan_part


def test_only_invalid_rows_take_their_delivered_columns_through_the_shuffle(spark, capsys):
    raw = raw_frame(spark, [dict(record_id="A", record_type="event", notes="n")])
    after, scan_part = _plan(src.latest_deliveries(raw), capsys)
    assert "notes#" not in after and "notes#" in scan_part


def test_ingest_keeps_latest_and_quarantines(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    raw = raw_frame(spark, [
        dict(record_id="A", record_type=" Observation", indicator_code=" acc_x", value_numeric=1.0, ingested_at=t0),
        dict(record_id="A", record_type="observation", indicator_code="ACC_X", value_numeric=2.0, ingested_at=t1),
        dict(record_id="A", record_type="observation", indicator_code="ACC_X", value_numeric=2.0, ingested_at=t1),
        dict(record_id="B", record_type="obs", ingested_at=t0),
        dict(record_id="C", record_type=None, ingested_at=t0),
        dict(record_id="D", record_type="event", entity_code=" ", pillar=" USAGE ", event_id=" EV1 ", ingested_at=t0),
    ])
    cleaned = {r.record_id: r for r in src.clean_records(raw).collect()}
    assert set(cleaned) == {"A", "D"}
    assert cleaned["A"].value_numeric == 2.0 and cleaned["A"].indicator_code == "ACC_X"
    assert cleaned["D"].entity_code is None and cleaned["D"].pillar == "usage" and cleaned["D"].event_id == "EV1"
    q = {r.record_id: r.reason for r in src.quarantined_records(raw).collect()}
    assert q == {"B": "invalid record_type: obs", "C": "missing record_type"}
    counts = {r.record_type: r.rows for r in rec.validate_records(raw).collect()}
    assert counts == {" Observation": 1, "obs": 1, None: 1}


def test_missing_required_column_is_an_error(spark):
    df = spark.createDataFrame([("a", "observation")], "record_id string, record_type string")
    with pytest.raises(ValueError):
        rec.validate_records(df)


def test_interpolate_by_position(spark):
    vals = [None, 1, None, None, 7, None]
    rows = [dict(record_id=f"R{i}", record_type="observation", entity_code="E", indicator_code="C",
                 observation_date=f"2020-01-0{i + 1}", value_numeric=None if v is None else float(v))
            for i, v in enumerate(vals)]
    out = series.interpolate(clean_rows(spark, rows)).orderBy("record_id").collect()
    assert [r.value_interpolated for r in out] == [None, 1.0, 3.0, 5.0, 7.0, 7.0]


def test_interpolate_across_shared_dates(spark):
    # Several rows on one date are ordered by record id; positions run across dates.
    vals = [("2020-01-01", "a", 2.0), ("2020-01-01", "b", None), ("2020-01-02", "a2", None),
            ("2020-01-03", "c", 8.0)]
    rows = [dict(record_id=rid, record_type="observation", entity_code="E", indicator_code="C",
                 observation_date=d, value_numeric=v) for d, rid, v in vals]
    out = {r.record_id: r.value_interpolated for r in series.interpolate(clean_rows(spark, rows)).collect()}
    assert out == {"a": 2.0, "b": 4.0, "a2": 6.0, "c": 8.0}


def test_forward_fill(spark):
    rows = [dict(record_id="1", entity_code="E", indicator_code="C", observation_date="2020-01-01", value_numeric=None),
            dict(record_id="2", entity_code="E", indicator_code="C", observation_date="2020-01-02", value_numeric=5.0),
            dict(record_id="3", entity_code="E", indicator_code="C", observation_date="2020-01-03", value_numeric=None),
            dict(record_id="4", entity_code="E", indicator_code="C", observation_date=None, value_numeric=None),
            dict(record_id="5", entity_code="E", indicator_code=None, observation_date="2020-01-04", value_numeric=3.0)]
    for r in rows:
        r["record_type"] = "observation"
    out = {r.record_id: r.value_filled for r in series.forward_fill(clean_rows(spark, rows)).collect()}
    assert out == {"1": None, "2": 5.0, "3": 5.0, "4": 5.0, "5": None}


def test_running_number_and_previous_row_across_dates(spark):
    pts = points_frame(spark, [("E", "C", "r2", "2020-01-01", 1), ("E", "C", "r1", "2020-01-01", 2),
                               ("E", "C", "r0", "2020-02-01", 4), ("E", "D", "x", "2020-01-01", 9)])
    pos = {r.record_id: r.position for r in
           scan.running_number(pts, rec.SERIES_KEYS, "observation_date", ["record_id"]).collect()}
    assert pos == {"r1": 1, "r2": 2, "r0": 3, "x": 1}
    g = {r.record_id: r for r in series.growth_metrics(pts).collect()}
    assert set(g) == {"r2", "r0"}
    assert g["r2"].absolute_growth == -1.0 and g["r2"].days_between == 0 and g["r2"].annualized_growth is None
    assert g["r0"].absolute_growth == 3.0 and g["r0"].growth_rate == pytest.approx(300.0)
    assert g["r0"].annualized_growth == pytest.approx(300.0 * 365 / 31)


def test_growth_from_zero_keeps_row(spark):
    pts = points_frame(spark, [("E", "C", "a", "2020-01-01", 0), ("E", "C", "b", "2021-01-01", 5)])
    r = series.growth_metrics(pts).collect()[0]
    assert r.growth_rate is None and r.annualized_growth is None and r.absolute_growth == 5.0


def test_zscore_constant_series_is_null(spark):
    pts = points_frame(spark, [("E", "C", "a", "2020-01-01", 3), ("E", "C", "b", "2021-01-01", 3)])
    assert [r.value_normalized for r in series.zscore(pts).collect()] == [None, None]


def test_cohorts_use_whole_words(spark):
    names = ["Female account ownership", "Digital payment", "Account ownership, men", "Women and men"]
    rows = [dict(record_id=str(i), record_type="observation", indicator=n) for i, n in enumerate(names)]
    got = sorted((r.record_id, r.cohort) for r in rec.cohort_series(clean_rows(spark, rows)).collect())
    assert got == [("0", "female"), ("2", "male"), ("3", "female"), ("3", "male")]


def test_standardize_indicators(spark):
    rows = [dict(record_id="1", indicator="  Account  ownership  rate ", indicator_code="acc_x"),
            dict(record_id="2", indicator=None, indicator_code=None),
            dict(record_id="3", indicator="x", indicator_code="TRX_Y")]
    got = {r.record_id: (r.indicator, r.indicator_category)
           for r in rec.standardize_indicators(clean_rows(spark, rows)).collect()}
    assert got == {"1": ("Account ownership rate", "access"), "2": (None, "other"), "3": ("x", "other")}


def test_resolve_events_dialects(spark):
    rows = [dict(record_id="1", record_type="event", event_id="E1", event_name="  Launch ", event_date="2020-01-01"),
            dict(record_id="2", record_type="event", event_id="E2", indicator=" Alt name", observation_date="2021-01-01"),
            dict(record_id="3", record_type="event", event_id="E3", event_name="No date")]
    got = {r.record_id: (r.event_name, r.event_date) for r in rec.resolve_events(clean_rows(spark, rows)).collect()}
    assert got == {"1": ("Launch", dt.date(2020, 1, 1)), "2": ("Alt name", dt.date(2021, 1, 1))}


def test_sample_is_exact_and_repeatable(spark):
    rows = [dict(record_id=f"R{i:04d}", record_type="observation") for i in range(500)]
    df = clean_rows(spark, rows)
    a = [r.record_id for r in rec.sample_records(df, 37, seed=1).collect()]
    b = [r.record_id for r in rec.sample_records(df.repartition(7), 37, seed=1).collect()]
    c = [r.record_id for r in rec.sample_records(df, 37, seed=2).collect()]
    assert len(a) == len(set(a)) == 37 and sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert rec.sample_records(df, 1000).count() == 500


def test_csv_round_trip(spark):
    text = '  quote " comma, line\nbreak é ' + "x" * 5000 + " "
    rows = [dict(record_id="1", record_type="observation", indicator=text, source_name="", event_name=" padded ",
                 value_numeric=1.5, observation_date="2020-02-29",
                 ingested_at=dt.datetime(2026, 1, 2, 3, 4, 5, 678901))]
    df = clean_rows(spark, rows)
    folder = run_folder(spark, "test_csv")
    writers.write_csv(df, folder)
    back = writers.read_csv(spark, folder, CLEAN_RECORDS).collect()[0]
    assert back.asDict() == df.collect()[0].asDict()


def test_extract_series_needs_two_points(spark):
    rows = [dict(record_id="a", record_type="observation", entity_code="E", indicator_code="C",
                 observation_date="2020-01-01", value_numeric=1.0),
            dict(record_id="b", record_type="observation", entity_code="E", indicator_code="C",
                 observation_date="2020-01-01", value_numeric=2.0),
            dict(record_id="c", record_type="observation", entity_code="E", indicator_code="D",
                 observation_date="2020-01-01", value_numeric=2.0)]
    assert sorted(r.record_id for r in rec.extract_series(clean_rows(spark, rows)).collect()) == ["a", "b"]


def test_raw_records_round_trip_through_csv(spark):
    from adoptcast.sources import tables
    rows = [dict(record_id="A", record_type=" Observation", indicator="Name, with comma\nand a line", value_numeric=1.25,
                 observation_date="2020-02-29", notes='say "hi"', ingested_at=dt.datetime(2026, 1, 2, 3, 4, 5)),
            dict(record_id="B", record_type=None, indicator="", value_numeric=None, observation_date="n/a")]
    raw = raw_frame(spark, rows)
    folder = run_folder(spark, "test_raw_csv")
    raw.write.option("header", "true").option("escape", '"').option("nullValue", "").option("emptyValue", '""') \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(folder)
    back = tables.read_raw_records_csv(spark, folder)
    assert sorted(back.collect()) == sorted(raw.collect())
    no_type = raw.drop("indicator_code")
    bad = run_folder(spark, "test_raw_csv_bad")
    no_type.write.option("header", "true").csv(bad)
    with pytest.raises(ValueError):
        tables.read_raw_records_csv(spark, bad)


def test_hierarchy_rollup_by_brute_force(spark):
    from adoptcast.operators import profile
    # Invented hierarchy: two districts in one region, one district with unknown population.
    ents = spark.createDataFrame(
        [("D1", "district", "R1", 100), ("D2", "district", "R1", None), ("D3", "district", "R2", 300),
         ("R1", "region", "N", None), ("R2", "Region ", "N", None), ("N", "national", None, None)],
        "entity_code string, level string, parent_code string, adult_population long")
    pts = points_frame(spark, [("D1", "C", "a", "2020-01-01", 10), ("D1", "C", "b", "2021-01-01", 20),
                               ("D2", "C", "c", "2020-01-01", 40), ("D2", "C", "d", "2022-01-01", 30),
                               ("D3", "C", "e", "2019-01-01", 50), ("D3", "C", "f", "2020-01-01", 60),
                               ("X9", "C", "g", "2020-01-01", 1), ("X9", "C", "h", "2021-01-01", 2)])
    got = {(r.parent_code, r.indicator_code): r for r in
           profile.hierarchy_rollup(profile.series_summary(pts), ents).collect()}
    assert set(got) == {("R1", "C"), ("R2", "C"), ("N", "C")}
    r1 = got[("R1", "C")]
    assert (r1.districts, r1.mean_latest, r1.weighted_latest, r1.population_covered) == (2, 25.0, 20.0, 100)
    assert r1.latest_date == dt.date(2022, 1, 1) and r1.parent_level == "region"
    n = got[("N", "C")]
    assert (n.districts, n.mean_latest, n.population_covered) == (3, (20 + 30 + 60) / 3, 400)
    assert n.weighted_latest == pytest.approx((20 * 100 + 60 * 300) / 400)


def test_value_distribution_shares_and_column_check(spark):
    from adoptcast.operators import profile
    rows = [dict(record_id=str(i), record_type="observation", confidence=c)
            for i, c in enumerate(["high", "high", "low", None, "medium", "high"])]
    got = {r.value: (r.records, r.pct) for r in profile.value_distribution(clean_rows(spark, rows)).collect()}
    assert got == {"high": (3, 60.0), "low": (1, 20.0), "medium": (1, 20.0)}
    with pytest.raises(ValueError):
        profile.value_distribution(clean_rows(spark, rows), "notes")


def test_entity_coverage_gaps(spark):
    from adoptcast.operators import profile

    def row(entity, date, value=1.0, kind="observation"):
        return {"record_type": kind, "entity_code": entity, "observation_date": date, "value_numeric": value}
    cleaned = clean_rows(spark, [row("A", "2024-05-01"), row("A", "2030-01-01"), row("B", "2023-05-01"),
                                 row("C", None, None, "event"), row("X", "2024-01-01"), row(None, "2025-01-01")])
    entities = spark.createDataFrame([(c, c.lower(), "district") for c in "ABCD"], "entity_code string, entity_name string, level string")
    got = {(r.entity_code, r.gap, r.records, str(r.last_report)) for r in profile.entity_coverage_gaps(cleaned, entities).collect()}
    assert got == {("B", "silent", 1, "2023-05-01"), ("C", "silent", 1, "None"), ("D", "silent", 0, "None"),
                   ("X", "unlisted", 1, "2024-01-01")}


def test_zero_filled_counts_and_constant_series(spark):
    from adoptcast.operators import profile
    rows = spark.createDataFrame([("event", "a.b"), ("event", "a.b"), ("target", "c")], "record_type string, pillar string")
    assert {tuple(r) for r in profile.record_counts(rows).collect()} == {
        ("event", "a.b", 2), ("event", "c", 0), ("target", "a.b", 0), ("target", "c", 1)}
    points = points_frame(spark, [("E", "ACC_OWNERSHIP", f"r{i}", d, 0.1) for i, d in enumerate(
        ("2020-01-01", "2020-02-01", "2020-03-01", "2021-01-01"))])
    assert [r.correlation for r in profile.correlation_matrix(points).collect()] == [None]
