"""Continuous ingestion of records with upsert-by-``record_id`` semantics.

Every micro-batch appends its normalised rows to one Parquet table.  The current records are the latest delivery of each
``record_id`` in it.  That reduction does not depend on batch boundaries, arrival order or repeats, so a batch that is
replayed after a failure changes nothing, and the result equals a batch ingestion of the same rows.

The stream's checkpoint lies in the caller's folder, which should be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adoptcast.schema import CLEAN_COLUMNS, RAW_RECORDS
from adoptcast.sources.records import latest_per_record, read_deliveries, read_quarantine, write_deliveries


def current_records(spark: SparkSession, table_path: str) -> DataFrame:
    """The curated table as of the last batch: every record's latest delivery, if that is valid."""
    latest = latest_per_record(read_deliveries(spark, table_path))
    return latest.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Invalid deliveries, each (record_id, ingested_at) once, with the reason and the raw row as JSON."""
    return read_quarantine(spark, table_path).dropDuplicates(["record_id", "ingested_at"])


def record_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Raw records arriving as Parquet files in ``source_dir``, read with the declared schema."""
    reader = spark.readStream.schema(RAW_RECORDS).option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                 file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                 available_now: bool = True, on_batch=None, recursive: bool = False):
    """Start the ingestion stream; returns the ``StreamingQuery``.

    ``on_batch(batch_df, batch_id)`` runs after a batch is written (used by the incremental forecast refresh).  With
    ``available_now`` the stream processes everything present and stops; otherwise it keeps running.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        write_deliveries(batch, table_path)
        if on_batch is not None:
            on_batch(batch, batch_id)

    writer = (record_stream(spark, source_dir, file_glob, max_files_per_trigger, recursive).writeStream
              .foreachBatch(process).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
