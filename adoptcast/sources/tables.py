"""Reading the input tables of a data folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from adoptcast.schema import RAW_RECORDS, REQUIRED_RECORD_COLUMNS


@dataclass(frozen=True)
class CuratedFolder:
    """A data folder whose records were cleaned before.

    Every job takes one in place of the folder's path.  It then reads the curated table at ``records`` instead of
    cleaning the raw records again, and only the record types that it needs.

    Jobs that are given a folder with a dictionary in ``shared`` keep the events, estimates and fitted trends there,
    so that the first job that needs them derives them for all.
    """

    tables: str
    records: str
    shared: dict[str, DataFrame] | None = field(default=None, compare=False, repr=False)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file pattern) for streaming a table that is one file or a folder of part files."""
    table = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    status = table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table)
    return (table_path(data_dir, name), "*.parquet") if status.isDirectory() else (data_dir, f"{name}.parquet")


def check_required_columns(columns, required=REQUIRED_RECORD_COLUMNS) -> None:
    """Raise when a column the records must carry is missing."""
    missing = [c for c in required if c not in set(columns)]
    if missing:
        raise ValueError(f"records are missing required columns: {', '.join(missing)}")


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw records read with the declared schema.

    The stored file's own schema is checked first (a metadata read), so a file
    lacking ``record_type``, ``indicator`` or ``indicator_code`` is an error
    rather than a table of nulls.  Columns the declared schema does not know are
    not read.
    """
    stored = spark.read.parquet(path)
    check_required_columns(stored.columns)
    present = set(stored.columns)
    schema = RAW_RECORDS
    if all(f.name in present for f in schema.fields):
        return spark.read.schema(schema).parquet(path)
    # Optional columns absent from the file read as null of their declared type.
    from pyspark.sql import functions as F
    return stored.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_raw_records_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw records from CSV files with a header, read with the declared schema.

    The header is checked first (a small read of the first line of each file),
    so a missing required column is an error.  Quoted fields may span lines;
    an unquoted empty field is null, a quoted one the empty string.
    """
    header = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path)
    check_required_columns(header.columns)
    present = set(header.columns)
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    text = T.StructType([T.StructField(c, T.StringType()) for c in header.columns])
    raw = (spark.read.schema(text).option("header", "true").option("multiLine", "true").option("escape", '"')
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("nullValue", "\u0001").option("emptyValue", "").option("enforceSchema", "false").csv(path))
    # Numbers and times are cast after reading, so a malformed one becomes null instead of failing the file.
    return raw.select([
        (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        if f.dataType != T.StringType() else
        (F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in RAW_RECORDS.fields
    ])


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of a data folder."""
    return read_raw_records(spark, table_path(data_dir, "records"))
