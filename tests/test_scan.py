"""Ordered scans must not depend on how a series is spread over ranges."""

import datetime as dt

import pytest
from pyspark.sql import Window, functions as F

from adoptcast.operators import scan

KEYS, DATE, TIES = ["entity_code", "indicator_code"], "observation_date", ["record_id"]


@pytest.fixture
def one_date(spark):
    """Rows of one series on one date, undated rows of the same series, a small series and rows without a key."""
    rows = [("E", "A", f"r{i:04d}", dt.date(2020, 12, 31), float(i) if i % 7 == 3 else None) for i in range(300)]
    rows += [("E", "A", f"u{i:04d}", None, float(i) if i % 50 == 20 else None) for i in range(100)]
    rows += [("F", "A", "x1", dt.date(2020, 1, 1), None), ("F", "A", "x2", dt.date(2021, 1, 1), 5.0)]
    rows += [(None, "A", f"n{i}", dt.date(2020, 1, 1), 1.0) for i in range(5)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.createDataFrame(rows, "entity_code string, indicator_code string, record_id string, "
                                      "observation_date date, v double").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def _order():
    return Window.partitionBy(*KEYS).orderBy(F.col(DATE).asc_nulls_last(), "record_id")


def _by_id(df, column):
    return {r.record_id: r[column] for r in df.collect()}


def test_one_date_is_spread_over_several_ranges(one_date):
    ranged = scan.in_ranges(one_date, KEYS, scan._place(DATE, TIES))
    assert ranged.where("entity_code = 'E' and observation_date is not null").select("_range").distinct().count() > 1


def test_forward_fill_over_ranges(one_date):
    got = _by_id(scan.forward_fill(one_date, KEYS, DATE, TIES, "v", "out"), "out")
    want = one_date.withColumn("out", F.when(F.col("entity_code").isNotNull(), F.last("v", True).over(_order())))
    assert got == _by_id(want, "out")
    assert got["r0002"] is None and got["r0009"] == 3.0 and got["u0000"] == 297.0


def test_numbers_and_previous_rows_over_ranges(one_date):
    keyed = one_date.dropna(subset=KEYS)
    assert (_by_id(scan.running_number(keyed, KEYS, DATE, TIES), "position")
            == _by_id(keyed.withColumn("position", F.row_number().over(_order())), "position"))
    previous = scan.previous_row(keyed, KEYS, DATE, TIES, ["record_id"], "before")
    want = keyed.withColumn("before", F.struct(F.lag("record_id").over(_order()).alias("record_id")))
    got = {k: v and v.record_id for k, v in _by_id(previous, "before").items()}
    assert got == {k: v.record_id for k, v in _by_id(want, "before").items()}


def test_interpolation_over_ranges(one_date):
    got = _by_id(scan.interpolate_by_position(one_date.dropna(subset=KEYS), KEYS, DATE, TIES, "v", "out"), "out")
    assert got["r0002"] is None and got["r0003"] == 3.0
    assert all(got[f"r{i:04d}"] == pytest.approx(i) for i in range(3, 298))  # values equal their position
    assert got["u0020"] == 20.0 and got["u0099"] == 70.0
    assert got["r0299"] == pytest.approx(297 + (20 - 297) * 2 / 23)


def test_running_total_leaves_the_row_itself_out(spark):
    df = spark.createDataFrame([("a", float(i), i) for i in range(50)] + [("b", 1.0, 9)], "k string, v double, n int")
    got = {(r.k, r.v): r.before for r in scan.running_total(df, ["k"], ["v"], "n").collect()}
    assert got[("b", 1.0)] == 0 and all(got[("a", float(i))] == i * (i - 1) // 2 for i in range(50))
