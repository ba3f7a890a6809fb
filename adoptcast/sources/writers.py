"""Writing reports, CSV exports and parameter documents; reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def write_json_report(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines (nested columns stay nested)."""
    df.write.mode("errorifexists").json(path)


def read_json_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON report back with the schema it was written from."""
    return spark.read.schema(schema).json(path)


def written_json_report(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a report as JSON and return what reading it back gives."""
    write_json_report(df, path)
    return read_json_report(spark, path, df.schema)


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


# CSV dialect of the export: RFC 4180 quoting with doubled quotes, null as an
# empty unquoted field and the empty string as a quoted empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    # Spark's CSV writer trims outer white space by default; texts must come back intact.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """A folder of CSV files, each with one header line, quoting fields that need it."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV folder back with its declared schema."""
    # Spark's reader maps both an unquoted and a quoted empty field to ``nullValue``
    # when it is "", so it reads with a marker that cannot occur: then an unquoted
    # empty field is null and a quoted one the empty string.
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", "\u0001")
            .option("emptyValue", "").option("mode", "FAILFAST").csv(path))


def write_parameter_documents(docs: DataFrame, path: str, written_at=None) -> None:
    """Store keyed parameter documents in the shape of the parameter-file table."""
    ts = F.current_timestamp() if written_at is None else F.lit(written_at).cast("timestamp")
    out = docs.select(
        F.xxhash64("entity_code", "event_id").alias("file_id"),
        F.concat_ws("/", F.lit("params"), F.coalesce("entity_code", F.lit("none")),
                    F.concat("event_id", F.lit(".json"))).alias("path"),
        ts.alias("written_at"), "body", "entity_code")
    out.write.mode("errorifexists").parquet(path)
