"""Cleaning raw records into the curated records table.

Cleaning is row-local except for one step, keeping the latest delivery of each
``record_id``.  That step is a window over the deliveries of each record.  Rows
are sorted after the shuffle only, in partitions of bounded size, never in the
scan, where a task would hold its whole part of a file in memory.  Columns not
used downstream are pruned through the window down to the Parquet scan, and the
string normalisation runs after the shuffle, on kept rows only.  The curated
table keeps invalid rows as delivered, so its rows are normalised before the
shuffle: then only invalid rows carry the columns that cleaned records lack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from adoptcast.functions.text import blank_to_null, lower_code, parse_iso_date, strip, upper_code
from adoptcast.schema import CLEAN_COLUMNS, CLEAN_RECORDS, VALID_RECORD_TYPES
from adoptcast.session import write_by_folder
from adoptcast.sources.tables import check_required_columns

QUARANTINE_COLUMNS = ["record_id", "ingested_at", "reason", "raw_record_type", "raw"]


def normalize_rows(raw: DataFrame, keep_raw: bool = False, also=()) -> DataFrame:
    """Row-level cleaning of raw records; adds ``reason`` (null when the row is valid).

    With ``keep_raw`` an invalid row also keeps its delivered form, as JSON.  ``also`` names columns to pass on unchanged.

    ``record_type``, ``pillar``, ``category``, ``confidence`` and
    ``impact_direction`` are trimmed and lower-cased; ``indicator_code`` and
    ``related_indicator`` trimmed and upper-cased; ids trimmed; empty strings
    become null.  Dates become dates only when written as valid yyyy-MM-dd.
    """
    check_required_columns(raw.columns)
    rtype = lower_code("record_type")
    reason = (F.when(rtype.isNull(), F.lit("missing record_type"))
              .when(~rtype.isin(*VALID_RECORD_TYPES), F.concat(F.lit("invalid record_type: "), F.col("record_type"))))
    cols = {
        "record_id": F.col("record_id"),
        "record_type": rtype,
        "entity_code": blank_to_null(strip("entity_code")),
        "pillar": lower_code("pillar"),
        "indicator": F.col("indicator"),
        "indicator_code": upper_code("indicator_code"),
        "value_numeric": F.col("value_numeric"),
        "observation_date": parse_iso_date("observation_date"),
        "event_id": blank_to_null(strip("event_id")),
        "event_name": F.col("event_name"),
        "event_date": parse_iso_date("event_date"),
        "category": lower_code("category"),
        "parent_id": blank_to_null(strip("parent_id")),
        "related_indicator": upper_code("related_indicator"),
        "impact_direction": lower_code("impact_direction"),
        "impact_magnitude": F.col("impact_magnitude"),
        "lag_months": F.col("lag_months"),
        "confidence": lower_code("confidence"),
        "source_name": F.col("source_name"),
        "collection_date": parse_iso_date("collection_date"),
        "ingested_at": F.col("ingested_at"),
    }
    out = [cols[c].alias(c) for c in CLEAN_COLUMNS]
    out += [reason.alias("reason"), F.col("record_type").alias("raw_record_type"), *also]
    if keep_raw:
        out.append(F.when(reason.isNotNull(), F.to_json(F.struct(*[F.col(c) for c in raw.columns]))).alias("raw"))
    return raw.select(*out)


def latest_per_record(df: DataFrame) -> DataFrame:
    """One row per ``record_id``: the delivery with the latest ``ingested_at``.

    Rows equal in ``record_id`` and ``ingested_at`` are identical, so the pick
    does not depend on input order or partitioning.
    """
    w = Window.partitionBy("record_id").orderBy(F.col("ingested_at").desc())
    # A limit on row_number() would make Spark sort the rows in the scan as well.
    return df.withColumn("_later", F.lag(F.lit(True)).over(w)).where(F.col("_later").isNull()).drop("_later")


def clean_records(raw: DataFrame) -> DataFrame:
    """The cleaned records: latest delivery per ``record_id`` with a valid type."""
    check_required_columns(raw.columns)
    cleaned = normalize_rows(latest_per_record(raw))
    return cleaned.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """The latest delivery of every record, normalised; invalid ones with reason and raw row."""
    return latest_per_record(normalize_rows(raw, keep_raw=True))


def quarantined_records(raw: DataFrame) -> DataFrame:
    """Latest deliveries whose record type is missing or invalid, with the raw row and reason."""
    check_required_columns(raw.columns)
    return latest_deliveries(raw).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def write_deliveries(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Normalise raw rows and write them in one pass: valid ones to ``path/table=records`` in a folder for each
    ``record_type``, invalid ones with reason and raw row to ``path/table=quarantine``."""
    _write_normalized(normalize_rows(rows, keep_raw=True), path, mode)


def _write_normalized(rows: DataFrame, path: str, mode: str) -> None:
    valid = F.col("reason").isNull()
    placed = (rows.withColumn("table", F.when(valid, "records").otherwise("quarantine"))
              .withColumn("record_type", F.when(valid, F.col("record_type"))))
    write_by_folder(placed, path, ["table", "record_type"], mode)


def write_curated(raw: DataFrame, path: str) -> None:
    """Write the curated table: the latest delivery of every record, the invalid ones in quarantine."""
    check_required_columns(raw.columns)
    _write_normalized(latest_deliveries(raw), path, "errorifexists")


def read_deliveries(spark, path: str) -> DataFrame:
    """All rows written to ``path``, valid or not; filters on ``table`` and ``record_type`` skip whole folders."""
    extra = [T.StructField(c, T.StringType()) for c in ("reason", "raw_record_type", "raw", "table")]
    return spark.read.schema(T.StructType([*CLEAN_RECORDS.fields, *extra])).parquet(path)


def read_curated(spark, path: str) -> DataFrame:
    """The valid records of a curated table, in the cleaned column order."""
    return read_deliveries(spark, path).where(F.col("table") == "records").select(*CLEAN_COLUMNS)


def read_quarantine(spark, path: str) -> DataFrame:
    """The invalid records of a curated table, with the reason and the raw row."""
    return read_deliveries(spark, path).where(F.col("table") == "quarantine").select(*QUARANTINE_COLUMNS)
