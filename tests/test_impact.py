"""Event-impact operators on the three-event fixture and the estimate cascade."""

import datetime as dt

import pytest
from pyspark.sql import functions as F, types as T

from adoptcast.operators import impact, records as rec
from tests.helpers import clean_rows

# Events, links and observations made up for the test (the names are only labels).
EVENTS = [("EV001", "Telebirr Launch", "2021-05-01", "product_launch"),
          ("EV002", "M-Pesa Launch", "2023-08-01", "product_launch"),
          ("EV003", "Interoperability", "2024-01-01", "infrastructure")]
LINKS = [("EV001", "ACC_MM_ACCOUNT", "positive", 0.15, 12.0), ("EV001", "ACC_OWNERSHIP", "positive", 0.10, 18.0),
         ("EV002", "ACC_MM_ACCOUNT", "positive", 0.08, 12.0)]
OBS = [("ACC_MM_ACCOUNT", 4.7, "2021-01-01"), ("ACC_MM_ACCOUNT", 9.45, "2024-01-01"),
       ("ACC_OWNERSHIP", 46.0, "2021-01-01"), ("ACC_OWNERSHIP", 49.0, "2024-01-01")]

# Keyword rules and comparable-context priors, in priority order: category, keywords,
# then (indicator, magnitude, lag) priors.
RULES = [
    ("mobile_money_launch", ["telebirr", "m-pesa", "safaricom"],
     [("ACC_OWNERSHIP", 0.15, 24.0), ("ACC_MM_ACCOUNT", 0.25, 12.0), ("USG_DIGITAL_PAYMENT", 0.20, 18.0)]),
    ("interoperability_launch", ["interoperability", "ethswitch"],
     [("ACC_OWNERSHIP", 0.08, 18.0), ("USG_DIGITAL_PAYMENT", 0.12, 12.0)]),
    ("agent_network_expansion", ["agent"], [("ACC_OWNERSHIP", 0.10, 12.0), ("USG_DIGITAL_PAYMENT", 0.08, 6.0)]),
    ("digital_id_rollout", ["fayda"], [("ACC_OWNERSHIP", 0.20, 24.0), ("USG_DIGITAL_PAYMENT", 0.15, 18.0)]),
    ("smartphone_penetration", ["smartphone"], [("ACC_MM_ACCOUNT", 0.25, 12.0), ("USG_DIGITAL_PAYMENT", 0.30, 12.0)]),
    ("infrastructure", ["4g"], []),
    ("policy_change", ["policy"], []),
]

EVIDENCE_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()), T.StructField("priority", T.IntegerType()),
    T.StructField("category", T.StringType()), T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("priors", T.ArrayType(T.StructType([
        T.StructField("indicator_code", T.StringType()), T.StructField("magnitude", T.DoubleType()),
        T.StructField("lag_months", T.DoubleType()), T.StructField("description", T.StringType())]))),
    T.StructField("peer_contexts", T.ArrayType(T.StringType())), T.StructField("sources", T.ArrayType(T.StringType())),
])


@pytest.fixture(scope="module")
def evidence(spark):
    rows = [(100 + i, i + 1, cat, kws, [(c, m, lag, None) for c, m, lag in priors], [], [])
            for i, (cat, kws, priors) in enumerate(RULES)]
    return spark.createDataFrame(rows, EVIDENCE_SCHEMA)


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = []
    for i, (eid, name, d, cat) in enumerate(EVENTS):
        rows.append(dict(record_id=f"E{i}", record_type="event", entity_code="E", event_id=eid, event_name=name,
                         event_date=d, category=cat))
    for i, (parent, code, direction, m, lag) in enumerate(LINKS):
        rows.append(dict(record_id=f"L{i}", record_type="impact_link", entity_code="E", parent_id=parent,
                         related_indicator=code, impact_direction=direction, impact_magnitude=m, lag_months=lag))
    for i, (code, v, d) in enumerate(OBS):
        rows.append(dict(record_id=f"O{i}", record_type="observation", entity_code="E", indicator_code=code,
                         value_numeric=v, observation_date=d))
    return clean_rows(spark, rows)


@pytest.fixture(scope="module")
def parts(cleaned, evidence):
    events = rec.events_by_id(rec.resolve_events(cleaned))
    linked = impact.link_events(cleaned, events)
    est = impact.estimate_impacts(events, linked, evidence)
    return events, linked, est


def _pairs(spark, pairs):
    return spark.createDataFrame(pairs, "event_id string, indicator_code string")


def test_historical_impact(spark, cleaned, parts):
    events, _, _ = parts
    pairs = _pairs(spark, [("EV001", "ACC_MM_ACCOUNT"), ("EV001", "ACC_OWNERSHIP"), ("EV003", "ACC_OWNERSHIP"),
                           ("EV404", "ACC_OWNERSHIP"), ("EV002", "USG_NONE")])
    h = {(r.event_id, r.indicator_code): r for r in
         impact.historical_impact(pairs, events, rec.observation_points(cleaned)).collect()}
    mm = h[("EV001", "ACC_MM_ACCOUNT")]
    assert mm.status == "ok" and mm.change == pytest.approx(4.75) and mm.months == pytest.approx(36.5)
    assert mm.monthly_rate == pytest.approx(0.130137, abs=1e-6)
    assert mm.annualized == pytest.approx(1.561644, abs=1e-6)
    assert mm.confidence == "medium"
    own = h[("EV001", "ACC_OWNERSHIP")]
    assert own.change == pytest.approx(3.0) and own.monthly_rate == pytest.approx(0.082192, abs=1e-6)
    assert h[("EV003", "ACC_OWNERSHIP")].status == "insufficient data"
    assert h[("EV003", "ACC_OWNERSHIP")].change is None
    assert h[("EV404", "ACC_OWNERSHIP")].status == "unknown event"
    assert h[("EV002", "USG_NONE")].status == "no data"


def test_validation_against_history(spark, cleaned, parts, evidence):
    events, linked, _ = parts
    pairs = _pairs(spark, [("EV001", "ACC_MM_ACCOUNT"), ("EV001", "ACC_OWNERSHIP")])
    hist = impact.historical_impact(pairs, events, rec.observation_points(cleaned))
    est = impact.estimate_pairs(pairs, events, linked, evidence)
    v = impact.validate_impacts(hist, est)
    assert {r.match_quality for r in v.collect()} == {"poor"}
    m = impact.validation_metrics(v).collect()[0]
    assert m.pairs == 2
    assert m.mae == pytest.approx(3.75) and m.rmse == pytest.approx(3.845127, abs=1e-6)
    assert m.r_squared == pytest.approx(-18.311020, abs=1e-6)
    assert m.fit == "poor" and m.poor == 2 and m.good_rate == 0.0


def test_curves_worked_example(spark):
    est = spark.createDataFrame([("EV", "X", 0.15, 12.0)], "event_id string, indicator_code string, "
                                                           "magnitude double, lag_months double")
    c = {(r.shape, r.t): r.effect for r in impact.impact_curves(est).where(F.col("t").isin(0, 6, 12)).collect()}
    assert c[("sigmoid", 0)] == pytest.approx(0.000371, abs=1e-6)
    assert c[("sigmoid", 6)] == pytest.approx(0.007114, abs=1e-6)
    assert c[("sigmoid", 12)] == pytest.approx(0.075, abs=1e-9)
    assert (c[("linear", 0)], c[("linear", 6)], c[("linear", 12)]) == pytest.approx((0, 0.075, 0.15))
    assert c[("exponential", 6)] == pytest.approx(0.116530, abs=1e-6)
    assert c[("exponential", 12)] == pytest.approx(0.142532, abs=1e-6)
    assert c[("immediate", 0)] == pytest.approx(0.15)
    s = {(r.magnitude_factor, r.lag_factor): r for r in impact.sensitivity_grid(est).collect()}
    assert [s[(1.0, f)].effect for f in (0.5, 1.0, 1.5, 2.0)] == pytest.approx(
        [0.149981, 0.149629, 0.142886, 0.075], abs=1e-6)
    assert s[(1.0, 1.0)].variation_from_base == 0.0


def test_zero_lag_is_immediate(spark):
    est = spark.createDataFrame([("EV", "X", 0.2, 0.0)], "event_id string, indicator_code string, "
                                                          "magnitude double, lag_months double")
    c = {(r.shape, r.t): r.effect for r in impact.impact_curves(est).where("t = 0").collect()}
    assert c[("linear", 0)] == pytest.approx(0.2) and c[("exponential", 0)] == pytest.approx(0.2)


def test_composite_worked_example(parts):
    events, _, est = parts
    comp = impact.composite_impact(events, est, horizon=24).where("indicator_code = 'ACC_MM_ACCOUNT'")
    rows = sorted(comp.collect(), key=lambda r: r.month_index)
    assert len(rows) == 24
    assert rows[0].month_end == dt.date(2021, 5, 31) and rows[-1].month_end == dt.date(2023, 4, 30)
    assert rows[0].total == pytest.approx(0.000606, abs=1e-6)
    assert rows[-1].total == pytest.approx(0.149620, abs=1e-6)
    assert max(r.events_applied for r in rows) == 1
    summary = impact.composite_summary(comp).collect()[0]
    assert summary.half_peak_index == 12
    assert summary.final == pytest.approx(0.149620, abs=1e-6)
    cum = impact.cumulative_impact(comp).orderBy("month_index").collect()
    assert cum[-1].cumulative == pytest.approx(sum(r.total for r in rows))
    ma = impact.moving_average(comp).orderBy("month_index").collect()
    assert ma[4].moving_average is None and ma[5].moving_average == pytest.approx(
        sum(r.total for r in rows[0:6]) / 6)


def test_estimate_cascade_without_links(spark, evidence):
    # Event names made up for the test; only their keywords matter.
    names = ["Telebirr Launch", "Safaricom Ethiopia License", "M-Pesa Ethiopia Launch", "EthSwitch Interoperability"]
    rows = [dict(record_id=f"E{i}", record_type="event", entity_code="E", event_id=f"EV{i}", event_name=n,
                 event_date="2022-01-01") for i, n in enumerate(names)]
    cleaned = clean_rows(spark, rows)
    events = rec.events_by_id(rec.resolve_events(cleaned))
    est = impact.estimate_impacts(events, impact.link_events(cleaned, events), evidence)
    got = {(r.event_id, r.indicator_code): (r.magnitude, r.lag_months, r.confidence) for r in est.collect()}
    money = {"ACC_OWNERSHIP": (0.15, 24.0, "medium"), "ACC_MM_ACCOUNT": (0.25, 12.0, "medium"),
             "USG_DIGITAL_PAYMENT": (0.20, 18.0, "medium"), "USG_RECEIVE_WAGES": (0.08, 12.0, "low")}
    switch = {"ACC_OWNERSHIP": (0.08, 18.0, "medium"), "ACC_MM_ACCOUNT": (0.15, 12.0, "low"),
              "USG_DIGITAL_PAYMENT": (0.12, 12.0, "medium"), "USG_RECEIVE_WAGES": (0.08, 12.0, "low")}
    for i in range(3):
        for code, want in money.items():
            assert got[(f"EV{i}", code)] == want
    for code, want in switch.items():
        assert got[("EV3", code)] == want
    assert len(got) == 16


def test_direct_link_wins_and_orphans_default(spark, cleaned, parts):
    events, linked, est = parts
    e = {(r.event_id, r.indicator_code): r for r in est.collect()}
    assert e[("EV001", "ACC_MM_ACCOUNT")].evidence == "direct_link"
    assert e[("EV001", "ACC_MM_ACCOUNT")].magnitude == 0.15
    assert e[("EV002", "ACC_OWNERSHIP")].evidence == "Comparable: mobile_money_launch"
    orphan = clean_rows(spark, [dict(record_id="L9", record_type="impact_link", parent_id="NOPE",
                                     related_indicator="ACC_OWNERSHIP")])
    r = impact.link_events(orphan, events).collect()[0]
    assert (r.event_name, r.event_category, r.event_entity, r.magnitude, r.lag_months) == \
        ("Unknown", "unknown", None, 0.1, 12.0)


def test_association_sign_ties_to_negative(spark):
    linked = spark.createDataFrame(
        [("L1", "EV", "N", "c", "E", "X", "positive", 0.2, 12.0), ("L2", "EV", "N", "c", "E", "X", "negative", 0.4, 12.0)],
        "record_id string, parent_id string, event_name string, event_category string, event_entity string, "
        "indicator_code string, direction string, magnitude double, lag_months double")
    r = impact.association_matrix(linked).collect()[0]
    assert r.modal_direction == "negative" and r.signed_magnitude == pytest.approx(-0.3)


def test_history_is_the_same_when_a_series_is_split(spark, cleaned, parts):
    events, _, _ = parts
    pairs = _pairs(spark, [("EV001", "ACC_MM_ACCOUNT"), ("EV002", "ACC_MM_ACCOUNT"), ("EV003", "ACC_MM_ACCOUNT"),
                           ("EV001", "ACC_OWNERSHIP"), ("EV002", "ACC_OWNERSHIP")])
    pts = rec.observation_points(cleaned)
    whole = impact.historical_impact(pairs, events, pts).collect()
    split = impact.historical_impact(pairs, events, pts, pairs_per_task=1).collect()
    def key(r):
        return (r.event_id, r.indicator_code)
    assert sorted(whole, key=key) == sorted(split, key=key)


def test_parameter_documents_read_back_to_the_same_rows(spark, parts):
    from adoptcast.session import run_folder
    from adoptcast.sources import writers
    _, _, est = parts
    rows = est.select("entity_code", "event_id", "indicator_code",
                      F.concat_ws("_", "event_id", "indicator_code").alias("key"), "magnitude", "lag_months",
                      F.lit("sigmoid").alias("function_type"), "confidence")
    folder = run_folder(spark, "test_param_docs")
    documents = impact.parameter_documents(rows)
    assert documents.count() == rows.select("event_id").distinct().count()
    writers.write_parameter_documents(documents, folder)
    back = impact.read_impact_params(spark.read.parquet(folder))
    cols = ["event_id", "indicator_code", "key", "magnitude", "lag_months", "function_type", "confidence"]
    assert back.count() == rows.count()
    assert back.select(*cols).exceptAll(rows.select(*cols)).count() == 0


def test_only_complete_objects_and_fitting_kinds_are_read(spark):
    # Made-up parameter files: trailing text, two objects, and fields of the wrong kind.
    entry = '{"E_X": {"magnitude": 0.2, "lag_months": 6, "function_type": 5, "confidence": {"a": 1}}}'
    files = spark.createDataFrame([(1, entry), (2, entry + " trailing"), (3, entry + "," + entry), (4, "[]"), (5, None)],
                                  "file_id long, body string").withColumn("written_at", F.current_timestamp())
    row, = impact.read_impact_params(files).collect()
    assert (row.file_id, row.magnitude, row.lag_months, row.function_type, row.confidence) == (1, 0.2, 6.0, None, None)


def test_unreadable_parameter_files_give_no_rows(spark):
    # Made-up parameter files: one valid, one truncated, one empty, one with a field of the wrong kind.
    files = spark.createDataFrame(
        [(1, "a", '{"EV-1_ACC_X": {"magnitude": 0.2, "lag_months": 6.0, "function_type": "linear", "confidence": "low"}}'),
         (2, "b", '{"EV-2_ACC_X": {"magnitude": 0.2, "lag'),
         (3, "c", ""),
         (4, "d", '{"EV-3_USG_Y": {"magnitude": "high", "function_type": "sigmoid"}, "nounderscore": {}}')],
        "file_id long, path string, body string").withColumn("written_at", F.current_timestamp())
    got = {(r.file_id, r.key): r for r in impact.read_impact_params(files).collect()}
    assert set(got) == {(1, "EV-1_ACC_X"), (4, "EV-3_USG_Y"), (4, "nounderscore")}
    assert got[(1, "EV-1_ACC_X")].indicator_code == "ACC_X" and got[(1, "EV-1_ACC_X")].lag_months == 6.0
    assert got[(4, "EV-3_USG_Y")].magnitude is None and got[(4, "EV-3_USG_Y")].function_type == "sigmoid"
    assert got[(4, "nounderscore")].event_id is None
    assert sorted(r.file_id for r in impact.unreadable_param_files(files).collect()) == [2, 3]
