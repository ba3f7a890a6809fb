"""Checks of the records against each other and against outside figures.

What one delivery changed from the one before, how far sources differ on the same
cell, how far women's and men's figures differ, and where an entity ranks among peers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from adoptcast.functions.text import lower_code
from adoptcast.operators import scan
from adoptcast.operators.records import SERIES_KEYS, cohort_series, observation_points


def record_changes(raw: DataFrame) -> DataFrame:
    """What each delivery of a record added or changed, from the records as delivered.

    Copies of a delivery (equal in ``record_id`` and ``ingested_at``) are one row.  Rows are
    shuffled once, by record, which serves both the copies and the order of the deliveries.
    Texts are compared by a 64-bit hash of their exact bytes, so long notes never leave the scan.
    """
    kept = ("record_id", "ingested_at")
    compared = sorted(f.name for f in raw.schema.fields if f.name not in kept)
    # A null hashes like a constant, so it equals null only.
    marks = [F.xxhash64(F.col(c)).alias(f"_{c}") for c in compared]
    deliveries = (raw.select(*kept, F.col("value_numeric").alias("_value"), *marks).repartition("record_id").groupBy(*kept).agg(
        F.count(F.lit(1)).alias("copies"), F.max("_value").alias("new_value"),
        *[F.max(f"_{c}").alias(f"_{c}") for c in compared]))
    w = Window.partitionBy("record_id").orderBy("ingested_at")
    before = F.lag(F.struct("new_value", *[f"_{c}" for c in compared])).over(w)
    x = deliveries.withColumn("version", F.row_number().over(w).cast("long")).withColumn("_before", before)
    changed = F.array_compact(F.array(*[
        F.when(F.col(f"_before._{c}") != F.col(f"_{c}"), F.lit(c)) for c in compared]))
    x = x.withColumn("changed_columns", changed)
    return x.select(
        *kept, "version",
        F.when(F.col("version") == 1, "added").when(F.size("changed_columns") > 0, "corrected")
        .otherwise("resent").alias("change"),
        "changed_columns", F.col("_before.new_value").alias("old_value"), "new_value", "copies")


def source_agreement(cleaned: DataFrame) -> DataFrame:
    """Per indicator and pair of sources: how far their yearly means differ where both report an entity.

    Observations are averaged per source and cell (entity, indicator, year) first, so a
    cell holds one value for each source, and pairs are formed within a cell only.
    """
    x = (cleaned.where(F.col("record_type") == "observation")
         .dropna(subset=[*SERIES_KEYS, "value_numeric", "observation_date"])
         .withColumn("source", lower_code("source_name")).where(F.col("source").isNotNull()))
    cell = [*SERIES_KEYS, F.year("observation_date").alias("year")]
    means = x.groupBy(*cell, "source").agg(F.avg("value_numeric").alias("mean"))
    sources = means.groupBy(*SERIES_KEYS, "year").agg(F.array_sort(F.collect_list(F.struct("source", "mean"))).alias("s"))
    pairs = (sources.where(F.size("s") > 1).select("indicator_code", "s", F.posexplode("s").alias("at", "a"))
             .select("indicator_code", "a", F.explode(F.expr("slice(s, at + 2, size(s))")).alias("b")))
    difference = F.col("a.mean") - F.col("b.mean")
    return pairs.groupBy("indicator_code", F.col("a.source").alias("source_a"), F.col("b.source").alias("source_b")).agg(
        F.count(F.lit(1)).alias("cells"), F.avg(difference).alias("mean_difference"),
        F.avg(F.abs(difference)).alias("mean_abs_difference"))


def gender_gap(cleaned: DataFrame, code_prefix: str = "ACC_OWNERSHIP") -> DataFrame:
    """Men's minus women's mean per entity and year that has both, and its change from the year before it in the table."""
    x = (cohort_series(cleaned).where(F.col("indicator_code").startswith(code_prefix))
         .dropna(subset=["entity_code", "observation_date", "value_numeric"]))
    mean = {c: F.avg(F.when(F.col("cohort") == c, F.col("value_numeric"))).alias(c) for c in ("female", "male")}
    both = (x.groupBy("entity_code", F.year("observation_date").alias("year")).agg(*mean.values())
            .dropna(subset=["female", "male"]).withColumn("gap", F.col("male") - F.col("female")))
    w = Window.partitionBy("entity_code").orderBy("year")
    return both.withColumn("change", F.col("gap") - F.lag("gap").over(w))


def peer_ranking(cleaned: DataFrame, peer_figures: DataFrame) -> DataFrame:
    """The latest value of each series ranked among the peer figures of its indicator and year.

    Figures and latest values are counted per distinct value and meet in one ordered scan,
    so no entity is compared with every peer.
    """
    group = ["indicator_code", "year"]
    last = F.max_by(F.struct("observation_date", "value_numeric"), F.struct("observation_date", "record_id"))
    latest = observation_points(cleaned).groupBy(*SERIES_KEYS).agg(last.alias("l")).select(
        *SERIES_KEYS, F.col("l.observation_date").alias("latest_date"), F.col("l.value_numeric").alias("value"),
        F.year("l.observation_date").alias("year"))
    peers = peer_figures.where(F.col("benchmark_value").isNotNull() & F.col("indicator_code").isNotNull()).select(
        "indicator_code", F.col("reference_year").alias("year"), F.col("benchmark_value").alias("value"),
        F.lit(1).alias("n"))
    values = (peers.unionByName(latest.select(*group, "value", F.lit(0).alias("n")))
              .groupBy(*group, "value").agg(F.sum("n").alias("equal")))
    placed = scan.running_total(values, group, ["value"], "equal", "smaller")
    totals = values.groupBy(*group).agg(F.sum("equal").alias("peers"))
    greater = F.col("peers") - F.col("smaller") - F.col("equal")
    some = F.col("peers") > 0
    return (latest.join(placed, on=[*group, "value"], how="inner").join(totals, on=group, how="inner")
            .select(*SERIES_KEYS, "latest_date", F.col("value").alias("latest_value"), "peers",
                    F.when(some, greater + 1).alias("rank"),
                    F.when(some, 100.0 * F.col("smaller") / F.col("peers")).alias("percent_below")))
