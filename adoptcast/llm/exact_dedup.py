"""Exact de-duplication by a tree-merge of sorted digest runs.

Each input partition yields one sorted run of (digest, smallest owner, copies).  Runs are merged
several at a time, round after round, each merge keeping the smallest owner of a digest, until one
run is left.  A merge is spread over tasks by digest, and a digest reaches it at most once from each
run, so neither a huge group of copies nor a huge run lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptcast.llm import common
from adoptcast.session import materialize

MERGE_WAYS = 8


def normalised(text) -> F.Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def merge_runs(runs: DataFrame, ways: int = MERGE_WAYS) -> DataFrame:
    """Merge runs of (run, digest, check, owner, copies) into one: a row for each distinct text.

    ``check`` verifies a digest: texts count as equal only if digest, length and a second hash agree.
    """
    last = runs.agg(F.max("run")).first()[0] or 0
    while True:
        last //= ways
        run = F.floor(F.col("run") / ways)
        runs = (runs.withColumn("run", run if last else F.lit(0).cast("long"))
                .groupBy("run", "digest", "check")
                .agg(F.min("owner").alias("owner"), F.sum("copies").alias("copies")))
        if not last:
            return runs.drop("run")


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None,
                 ways: int = MERGE_WAYS) -> DataFrame:
    """For every row the group of equal texts it belongs to.

    Returns ``id``, ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` (exactly one row of a
    group), ``text_sha256`` and ``row``.  Null and empty texts are equal.  A null id is larger than any other.
    Rows that repeat an id and its text are told apart by ``row_col``, or by their place in the input.
    """
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    text = F.col("text")
    digests = materialize(
        docs.select(row.alias("row"), F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"),
                    F.spark_partition_id().cast("long").alias("run"))
        .select("row", "id", "run", F.unhex(F.sha2(text, 256)).alias("digest"),
                F.struct(F.length(text), F.xxhash64(text)).alias("check")),
        docs.sparkSession, "text_digests")
    owner = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    kept = merge_runs(digests.select("run", "digest", "check", owner.alias("owner"), F.lit(1).cast("long").alias("copies")),
                      ways)
    return digests.join(kept, ["digest", "check"]).select(
        "id", F.col("owner.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("owner.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"), "row")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id, with its columns unchanged."""
    row = common.free_name(docs, "row_number")
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), docs.sparkSession, "numbered_documents")
    dropped = materialize(group_copies(numbered, id_col, text_col, row_col=row).where("not kept")
                          .select(F.col("row").alias(row)), docs.sparkSession, "dropped_copies")
    return numbered.join(dropped, row, "left_anti").select(*docs.columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents: which row stays, and how many copies it stands for."""
    docs = common.columns(common.table(spark, data_dir, "documents"), doc_id="doc_id", text="text")
    return group_copies(docs).select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
