"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps.  ``run`` writes every stage's result
as Parquet and reads it again for the next one, so a failure costs one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from adoptcast.llm import common, decontamination, exact_dedup, packing, similarity_join, toxicity
from adoptcast.session import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, takes for toxic."""
    return toxicity.drop_toxic(docs, common.table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word n-grams."""
    return similarity_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, or that consist mostly of a short item."""
    return decontamination.drop_contaminated(docs, common.table(spark, data_dir, "benchmark"), short_share=0.5)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the tokens of all documents out in training sequences of one length."""
    return packing.pack_documents(docs, packing.read_ranks()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = common.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), spark, name.replace(" ", "_"))
    return docs
