"""Session helpers: a tuned local session and the shared folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the operators are designed around: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions; dates are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "adoptcast",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables and reliable checkpoints go there, never to a machine-local
    temporary folder, so a lost executor cannot take them with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for written tables")
    return root.rstrip("/")


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return "/".join([checkpoint_root(spark), "adoptcast", *parts, uuid.uuid4().hex])


OPEN_FOLDERS = 16  # folders that one task writes to side by side; beyond that Spark sorts the rest


def write_by_folder(df, path: str, columns, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet, in a folder for each value of ``columns``.

    A task keeps a file open for each folder.  Otherwise Spark would sort the task's rows by folder first, and hold in
    memory or spill all it has read.
    """
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, str(OPEN_FOLDERS))
    try:
        df.write.mode(mode).partitionBy(*columns).parquet(path)
    finally:
        conf.set(key, before)


def materialize(df, spark: SparkSession, name: str, partition_by=None):
    """Write ``df`` once to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    A job whose plan would otherwise recompute the same input in many branches
    stages it here: every branch then scans the written table (with column and
    partition pruning), the lineage is cut, and a lost executor costs a re-read,
    not a recomputation of the whole chain.
    """
    path = run_folder(spark, "stage", name)
    if partition_by:
        write_by_folder(df, path, partition_by)
    else:
        df.write.mode("errorifexists").parquet(path)
    # With its schema given, an empty table reads back too, and no file is opened to infer one.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
