"""Incremental forecast refresh: recompute only the series that new records touch.

Runs as the ``on_batch`` step of the ingestion stream.  For each micro-batch:

1. all deliveries of the records that arrived name what is affected: an observation or target its series; an event or
   impact link every series of its entity, and of the entities that have the event it names;
2. the affected entities' records are read, with the events and links that share an event with them, and their series
   are forecast anew;
3. the new forecast rows, then the affected keys, are appended under a version of their own.

A series keeps the rows of the last version that affected it, so one that can no longer be forecast disappears.  A series'
forecast depends on nothing but the records read in step 2, so the result equals a full rebuild over the same records,
whatever the batch boundaries.  Rows of an attempt that failed before its keys were written are never read.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from adoptcast.operators import forecast as fc, impact, records as rec, trend
from adoptcast.session import materialize
from adoptcast.sources.records import latest_per_record, read_deliveries
from adoptcast.streaming.ingest import start_ingest

SERIES = rec.SERIES_KEYS
FORECAST_COLUMNS = ["entity_code", "indicator_code", "month_end", "model_type", "forecast", "lower", "upper", "error"]
_IS_EVENT = "record_type = 'event'"


def affected_keys(deliveries: DataFrame, record_ids: DataFrame) -> DataFrame:
    """(entity_code, indicator_code or null for all of the entity's) that deliveries of the given records touch.

    All deliveries of a record count, so one that moved between series or entities touches both.
    """
    rows = deliveries.join(record_ids, on="record_id", how="left_semi")
    is_fact = F.col("record_type").isin("observation", "target")
    series = rows.where(is_fact).select(*SERIES).dropna()
    own = rows.where(~is_fact).select("entity_code")
    named = rows.where(~is_fact).select(F.when(F.expr(_IS_EVENT), F.col("event_id")).otherwise(F.col("parent_id")).alias("event_id"))
    sharing = deliveries.where(_IS_EVENT).join(named, on="event_id", how="left_semi").select("entity_code")
    whole = own.unionByName(sharing).dropna().withColumn("indicator_code", F.lit(None).cast("string"))
    return series.unionByName(whole).distinct()


def records_behind(deliveries: DataFrame, entities: DataFrame) -> DataFrame:
    """The current records that the forecasts of ``entities`` depend on: their own, and events and links of the same events."""
    own = deliveries.join(entities, on="entity_code", how="left_semi")
    events = own.where(_IS_EVENT).select("event_id").dropna().distinct()
    sharing = deliveries.where(_IS_EVENT).join(events, on="event_id", how="left_semi")
    links = (deliveries.where(F.col("record_type") == "impact_link")
             .join(events.withColumnRenamed("event_id", "parent_id"), on="parent_id", how="left_semi"))
    ids = own.select("record_id").unionByName(sharing.select("record_id")).unionByName(links.select("record_id")).distinct()
    columns = ["record_id", "record_type", *rec.columns_read()]
    read = rec.only_read(deliveries).select(*columns, "ingested_at", "reason")
    latest = latest_per_record(read.join(ids, on="record_id", how="left_semi"))
    return latest.where(F.col("reason").isNull()).select(*columns)


def forecast_targets(cleaned: DataFrame, evidence: DataFrame, years=fc.DEFAULT_YEARS,
                     entities: DataFrame | None = None) -> DataFrame:
    """Forecast rows of every series with a target (error row when it cannot be fitted), or only those of ``entities``."""
    spark = cleaned.sparkSession
    events = materialize(rec.events_by_id(rec.resolve_events(cleaned)), spark, "events_by_id")
    linked = impact.link_events(cleaned, events)
    estimates = materialize(impact.estimate_impacts(events, linked, evidence), spark, "estimates")
    facts = cleaned if entities is None else cleaned.join(entities, on="entity_code", how="left_semi")
    best = materialize(trend.select_best_trend(trend.fit_all(rec.observation_points(facts).repartition(*SERIES))), spark, "trends")
    forecast = fc.generate_forecast(best, events, estimates, years)
    return fc.forecast_all(rec.target_series(facts), forecast).select(*FORECAST_COLUMNS)


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, state_path: str,
                  evidence: DataFrame, years=fc.DEFAULT_YEARS) -> None:
    """Forecast the series touched by one batch anew and append the rows and the touched keys."""
    # Versions sort by batch, then by attempt.
    version = F.lit(f"{int(batch_id):012d}.{time.time_ns():020d}")
    deliveries = read_deliveries(spark, table_path)
    keys = materialize(affected_keys(deliveries, batch.select("record_id").distinct()), spark, "affected_series")
    entities = keys.select("entity_code").distinct()
    behind = materialize(records_behind(deliveries, entities), spark, "affected_records", ["record_type"])
    rows = forecast_targets(behind, evidence, years, entities)
    whole = keys.where("indicator_code is null").select("entity_code", F.lit(True).alias("_whole"))
    single = keys.dropna().withColumn("_single", F.lit(True))
    touched = (rows.join(whole, on="entity_code", how="left").join(single, on=SERIES, how="left")
               .where("_whole or _single").select(*FORECAST_COLUMNS))
    touched.withColumn("version", version).write.mode("append").parquet(f"{state_path}/rows")
    keys.withColumn("version", version).write.mode("append").parquet(f"{state_path}/affected")


def stored_forecasts(spark: SparkSession, state_path: str) -> DataFrame:
    """The stored forecast table: each series' rows of the last version that affected it."""
    affected, rows = (spark.read.parquet(f"{state_path}/{name}") for name in ("affected", "rows"))
    by_series = affected.dropna().groupBy(*SERIES).agg(F.max("version").alias("_series"))
    by_entity = affected.where("indicator_code is null").groupBy("entity_code").agg(F.max("version").alias("_entity"))
    x = rows.join(by_series, on=SERIES, how="left").join(by_entity, on="entity_code", how="left")
    return x.where(F.col("version") == F.greatest("_series", "_entity")).select(*FORECAST_COLUMNS)


def start_refresh(spark: SparkSession, source_dir: str, state_path: str, evidence: DataFrame,
                  file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                  available_now: bool = True, years=fc.DEFAULT_YEARS, recursive: bool = False):
    """Ingest arriving records and keep the stored forecasts current; returns the ``StreamingQuery``."""
    table_path = f"{state_path}/records"
    forecasts_path = f"{state_path}/forecasts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(spark, batch, batch_id, table_path, forecasts_path, evidence, years)

    return start_ingest(spark, source_dir, table_path, f"{state_path}/_stream", file_glob,
                        max_files_per_trigger, available_now, on_batch, recursive)
