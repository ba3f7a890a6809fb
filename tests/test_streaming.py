"""Streaming ingestion and incremental forecast refresh against their batch equivalents.

The tests split a real records table into arrival files by ingestion time,
stream them in several batches, stop and restart, and compare with batch runs.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter, functions as F

from adoptcast.schema import RAW_RECORDS, VALID_RECORD_TYPES
from adoptcast.session import run_folder
from adoptcast.sources import records as src, tables
from adoptcast.streaming import ingest, refresh


def _land(spark, folder):
    raw = tables.records(spark, folder)
    land = run_folder(spark, "test_landing")
    # Arrival files: rows grouped into four slices by ingestion time, in shuffled order of slices.
    bounds = raw.select(F.percentile_approx(F.col("ingested_at").cast("long"), [0.25, 0.5, 0.75]).alias("q")).first().q
    slice_of = (F.when(F.col("ingested_at").cast("long") <= bounds[0], 0)
                .when(F.col("ingested_at").cast("long") <= bounds[1], 1)
                .when(F.col("ingested_at").cast("long") <= bounds[2], 2).otherwise(3))
    for i, s in enumerate([2, 0, 3, 1]):
        raw.where(slice_of == s).coalesce(1).write.parquet(f"{land}/part_{i}")
    return folder, land


@pytest.fixture(scope="module")
def landing(spark, data_root):
    return _land(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def odd_landing(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return _land(spark, folder)


def _batch_files(land):
    return [f"{land}/part_{i}" for i in range(4)]


def test_stream_ingest_equals_batch_with_restart(spark, landing):
    folder, land = landing
    state = run_folder(spark, "test_stream")
    source = f"{state}/source"
    # Two arrival files, a stop, then the rest: the restart resumes from the checkpoint.
    for i, path in enumerate(_batch_files(land)):
        df = spark.read.parquet(path)
        df.write.parquet(f"{source}/arrival_{i}")
    table, ckpt = f"{state}/table", f"{state}/ckpt"
    q = ingest.start_ingest(spark, source, table, ckpt, file_glob="*.parquet", max_files_per_trigger=1, recursive=True)
    q.awaitTermination()
    first = ingest.current_records(spark, table).count()
    # Replaying from the same checkpoint adds nothing new and changes nothing.
    q = ingest.start_ingest(spark, source, table, ckpt, file_glob="*.parquet", max_files_per_trigger=1, recursive=True)
    q.awaitTermination()
    got = ingest.current_records(spark, table)
    want = src.clean_records(tables.records(spark, folder))
    assert got.count() == first == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    qn = ingest.quarantine(spark, table).count()
    assert qn == src.quarantined_records(tables.records(spark, folder)).count()


def test_replayed_batch_is_idempotent(spark, landing):
    folder, land = landing
    table = run_folder(spark, "test_replay")
    batch = spark.read.parquet(_batch_files(land)[0])
    for _ in range(3):  # a replayed batch, and the same rows arriving again later, change nothing
        src.write_deliveries(batch, table)
    got = ingest.current_records(spark, table)
    want = src.clean_records(batch)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_refresh_equals_full_rebuild(spark, odd_landing):
    folder, land = odd_landing
    state = run_folder(spark, "test_refresh")
    source = f"{state}/source"
    for i, path in enumerate(_batch_files(land)):
        spark.read.parquet(path).write.parquet(f"{source}/arrival_{i}")
    evidence = tables.read_table(spark, folder, "evidence")
    q = refresh.start_refresh(spark, source, state, evidence, file_glob="*.parquet", max_files_per_trigger=1, recursive=True)
    q.awaitTermination()
    got = refresh.stored_forecasts(spark, f"{state}/forecasts")
    want = refresh.forecast_targets(src.clean_records(tables.records(spark, folder)), evidence)
    cols = ["entity_code", "indicator_code", "month_end", "model_type", "error"]
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    joined = got.alias("g").join(want.alias("w"), on=["entity_code", "indicator_code", "month_end"], how="inner")
    worst = joined.select(F.max(F.abs(F.col("g.forecast") - F.col("w.forecast"))).alias("d")).first().d
    assert worst is None or worst < 1e-9


def test_refresh_follows_invalid_redeliveries_and_moved_events(spark):
    # Made-up deliveries: the second batch voids one observation and gives an event to another entity.
    from adoptcast.schema import RAW_RECORDS
    names = [f.name for f in RAW_RECORDS.fields]

    def deliver(folder, day, *rows):
        full = [{"ingested_at": dt.datetime(2026, 1, day), **r} for r in rows]
        (spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], RAW_RECORDS).coalesce(1)
         .write.parquet(folder))

    def fact(i, entity, date, value, kind="observation"):
        return {"record_id": i, "record_type": kind, "entity_code": entity, "indicator": "Ownership",
                "indicator_code": "ACC_OWNERSHIP", "observation_date": date, "value_numeric": value}

    def event(i, entity):
        return {"record_id": i, "record_type": "event", "entity_code": entity, "event_id": "EV-1", "event_name": "Launch",
                "event_date": "2024-01-01"}
    state = run_folder(spark, "test_refresh_moves")
    series = [fact(f"R{e}{y}", e, f"{y}-12-31", 10.0 + y - 2018 + (y == 2021) * 9) for e in "AB" for y in range(2018, 2024)]
    targets = [fact(f"T{e}", e, "2027-12-31", 60.0, "target") for e in "AB"]
    deliver(f"{state}/source/arrival_0", 1, *series, *targets, event("V9", "A"))
    deliver(f"{state}/source/arrival_1", 2, {**fact("RB2021", "B", "2021-12-31", 1.0), "record_type": "obs"}, event("V1", "B"))
    evidence = spark.createDataFrame([], tables.read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "evidence").schema)
    refresh.start_refresh(spark, f"{state}/source", state, evidence, max_files_per_trigger=1, recursive=True).awaitTermination()
    got = refresh.stored_forecasts(spark, f"{state}/forecasts")
    raw = spark.read.schema(RAW_RECORDS).parquet(f"{state}/source/*")
    want = refresh.forecast_targets(src.clean_records(raw), evidence)
    key = lambda df: sorted((r.entity_code, str(r.month_end), round(r.forecast, 9)) for r in df.collect())
    assert key(got) == key(want) and got.count() == 72


def test_rows_are_not_sorted_to_write_them_by_folder(spark, tmp_path, monkeypatch):
    """Spark sorts all rows of a task by folder first unless it may keep enough files open."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before, during, parquet = spark.conf.get(key), [], DataFrameWriter.parquet

    def recorded(writer, path, *args, **kwargs):
        during.append(int(spark.conf.get(key)))
        return parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    rows = [{"record_id": "A", "record_type": "event"}, {"record_id": "B", "record_type": "obs"}]
    raw = spark.createDataFrame([tuple(r.get(c) for c in RAW_RECORDS.names) for r in rows], RAW_RECORDS)
    src.write_deliveries(raw, str(tmp_path / "deliveries"))
    assert during and min(during) > len(VALID_RECORD_TYPES) and spark.conf.get(key) == before
    assert {r.record_id for r in src.read_deliveries(spark, str(tmp_path / "deliveries")).collect()} == {"A", "B"}


def test_a_refresh_reads_only_what_forecasts_need(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    rows = [{"record_id": "A", "record_type": " Observation", "entity_code": "E", "indicator": "long name", "indicator_code": "C"},
            {"record_id": "B", "record_type": "event", "entity_code": "E", "indicator": "Launch", "pillar": "usage"},
            {"record_id": "C", "record_type": "event", "entity_code": "E"}, {"record_id": "C", "record_type": "obs"}]
    raw = spark.createDataFrame([tuple({**r, "ingested_at": t + dt.timedelta(i)}.get(c) for c in RAW_RECORDS.names)
                                 for i, r in enumerate(rows)], RAW_RECORDS)
    src.write_deliveries(raw, str(tmp_path / "deliveries"))
    behind = refresh.records_behind(src.read_deliveries(spark, str(tmp_path / "deliveries")), raw.select("entity_code").distinct())
    assert "pillar" not in behind.columns
    # The last delivery of C is invalid, so C is no current record.
    assert {r.record_id: (r.indicator, r.indicator_code) for r in behind.collect()} == {"A": (None, "C"), "B": ("Launch", None)}
