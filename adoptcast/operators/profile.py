"""Profiles and catalogues: counts, distributions, coverage, summaries, correlations.

Everything here is a partial (map-side combined) aggregation, so hot groups are
pre-aggregated before the shuffle.  Zero-filled grids use ``pivot`` rather than
a cross join; pivot values are either given or bounded (years, record types).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from adoptcast.operators.records import SERIES_KEYS
from adoptcast.session import materialize

DAYS_PER_YEAR = 365.25

# Indicators compared in the yearly panel and correlations, in column order.
PANEL_CODES = ("ACC_OWNERSHIP", "ACC_MM_ACCOUNT", "USG_DIGITAL_PAYMENT", "EN_SMARTPHONE", "INF_AGENTS")

DATE_COLUMNS = ("observation_date", "event_date", "collection_date")


def _fill_zeros(counts: DataFrame, key: str, name: str, value: str) -> DataFrame:
    """A row for every ``key`` and every ``name`` seen, with 0 where ``counts`` has none.

    ``name`` has few values at any size (record types, years); ``key`` may have any number.
    """
    counts = materialize(counts, counts.sparkSession, "counts")
    names = counts.agg(F.array_sort(F.collect_set(name))).scalar()
    held = counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(name, value))).alias("_held"))
    return (held.withColumn(name, F.explode(names))
            .select(key, name, F.coalesce(F.element_at("_held", F.col(name)), F.lit(0)).cast("long").alias(value)))


def record_counts(cleaned: DataFrame) -> DataFrame:
    """Counts per (record_type, pillar) over the types and pillars that occur, zero-filled."""
    counts = (cleaned.where(F.col("pillar").isNotNull() & F.col("record_type").isNotNull())
              .groupBy("record_type", "pillar").agg(F.count(F.lit(1)).alias("records")))
    return _fill_zeros(counts, "pillar", "record_type", "records").select("record_type", "pillar", "records")


DESCRIPTIVE_COLUMNS = ("record_type", "pillar", "confidence", "category")


def value_distribution(cleaned: DataFrame, column: str = "confidence") -> DataFrame:
    """Frequency and share (percent of non-null, half-even to 2 dp) of each value of a column.

    ``column`` is one of the descriptive columns; their values are few, so the
    total over the aggregated rows is a window over a handful of rows.
    """
    if column not in DESCRIPTIVE_COLUMNS:
        raise ValueError(f"column must be one of {', '.join(DESCRIPTIVE_COLUMNS)}, not {column!r}")
    counts = (cleaned.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("records")))
    total = F.sum("records").over(Window.partitionBy())
    return counts.withColumn("pct", F.bround(100.0 * F.col("records") / total, 2))


def indicator_summary(cleaned: DataFrame, max_sources: int = 3) -> DataFrame:
    """Per indicator code: first name, record types, value statistics and first sources."""
    coded = cleaned.where(F.col("indicator_code").isNotNull())
    first_key = F.struct(F.col("observation_date").isNull(), F.col("observation_date"), F.col("record_id"))
    stats = coded.groupBy("indicator_code").agg(
        F.min_by("indicator", F.when(F.col("indicator").isNotNull(), first_key)).alias("indicator_name"),
        F.array_join(F.array_sort(F.collect_set("record_type")), ", ").alias("record_types"),
        F.count("value_numeric").alias("count"),
        F.bround(F.avg("value_numeric"), 2).alias("mean"),
        F.bround(F.min("value_numeric"), 2).alias("min"),
        F.bround(F.max("value_numeric"), 2).alias("max"),
    )
    # Distinct sources first, then the top few per code: never a whole set per code in memory.
    sources = coded.where(F.col("source_name").isNotNull()).select("indicator_code", "source_name").distinct()
    w = Window.partitionBy("indicator_code").orderBy("source_name")
    top = (sources.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= max_sources)
           .groupBy("indicator_code")
           .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_rank", "source_name"))),
                                         lambda s: s["source_name"]), ", ").alias("sources")))
    return (stats.join(top, on="indicator_code", how="left")
            .withColumn("sources", F.coalesce("sources", F.lit(""))))


def temporal_range(cleaned: DataFrame) -> DataFrame:
    """Least and greatest value and day span of each date column, overall ('*') and per record type."""
    stacked = cleaned.select(
        "record_type",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("d")) for c in DATE_COLUMNS]))
        .alias("kv"),
    ).select("record_type", "kv.column_name", "kv.d").where(F.col("d").isNotNull())
    agg = stacked.groupingSets([["record_type", "column_name"], ["column_name"]], "record_type", "column_name") \
        .agg(F.min("d").alias("min_date"), F.max("d").alias("max_date"), F.grouping("record_type").alias("_g"))
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("*")).otherwise(F.col("record_type")).alias("scope"),
        "column_name", "min_date", "max_date",
        F.datediff("max_date", "min_date").cast("int").alias("span_days"),
    )


def coverage_matrix(cleaned: DataFrame) -> DataFrame:
    """Non-null value counts per (indicator_code, year) over all codes and years seen, zero-filled."""
    obs = cleaned.where((F.col("record_type") == "observation") & F.col("indicator_code").isNotNull()
                        & F.col("observation_date").isNotNull())
    counts = (obs.groupBy("indicator_code", F.year("observation_date").alias("year"))
              .agg(F.count("value_numeric").alias("values")))
    return _fill_zeros(counts, "indicator_code", "year", "values")


def yearly_means(points: DataFrame, codes=PANEL_CODES) -> DataFrame:
    """Long form (entity_code, year, indicator_code, mean) of the listed codes."""
    return (points.where(F.col("indicator_code").isin(*codes))
            .groupBy("entity_code", F.year("observation_date").alias("year"), "indicator_code")
            .agg(F.avg("value_numeric").alias("mean")))


def indicator_pivot(points: DataFrame, codes=PANEL_CODES) -> DataFrame:
    """Yearly mean per entity, one column per listed code (explicit pivot values), gaps null."""
    return (yearly_means(points, codes).groupBy("entity_code", "year")
            .pivot("indicator_code", list(codes)).agg(F.first("mean")))


def series_summary(points: DataFrame) -> DataFrame:
    """Per series: points, range, first and latest value and date, total and yearly growth."""
    order = F.struct("observation_date", "record_id")
    s = points.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("points"),
        F.min("value_numeric").alias("min_value"), F.max("value_numeric").alias("max_value"),
        F.min_by(F.struct("observation_date", "value_numeric"), order).alias("_first"),
        F.max_by(F.struct("observation_date", "value_numeric"), order).alias("_last"),
    )
    days = F.datediff("latest_date", "first_date")
    total = F.col("latest_value") - F.col("first_value")
    return (s.select(*SERIES_KEYS, "points", "min_value", "max_value",
                     F.col("_first.observation_date").alias("first_date"),
                     F.col("_first.value_numeric").alias("first_value"),
                     F.col("_last.observation_date").alias("latest_date"),
                     F.col("_last.value_numeric").alias("latest_value"))
            .withColumn("total_growth", total)
            .withColumn("annual_growth", F.when(days == 0, F.lit(0.0)).otherwise(total / (days / DAYS_PER_YEAR))))


def correlation_matrix(points: DataFrame, codes=PANEL_CODES) -> DataFrame:
    """Pairwise-complete Pearson correlation of yearly means within each entity.

    The self-join is on (entity, year) of already aggregated means, so it grows
    with the square of the listed codes only.  Each unordered pair is computed
    once and mirrored, which makes the matrix exactly symmetric.
    """
    means = yearly_means(points, codes)
    a = means.select("entity_code", "year", F.col("indicator_code").alias("code_a"), F.col("mean").alias("x"))
    b = means.select("entity_code", "year", F.col("indicator_code").alias("code_b"), F.col("mean").alias("y"))
    pairs = a.join(b, on=["entity_code", "year"], how="inner").where(F.col("code_a") <= F.col("code_b"))
    # Means of equal values can differ by rounding; such a side is constant.
    varies = lambda c: F.max(c) - F.min(c) > 1e-12 * F.max(F.abs(c))
    agg = pairs.groupBy("entity_code", "code_a", "code_b").agg(
        F.count(F.lit(1)).alias("common_years"),
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        varies("x").alias("x_varies"), varies("y").alias("y_varies"))
    corr = F.when((F.col("common_years") >= 2) & F.col("x_varies") & F.col("y_varies"),
                  F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    upper = agg.select("entity_code", "code_a", "code_b", "common_years", corr.alias("correlation"))
    mirrored = upper.where(F.col("code_a") != F.col("code_b")).select(
        "entity_code", F.col("code_b").alias("code_a"), F.col("code_a").alias("code_b"), "common_years", "correlation")
    return upper.unionByName(mirrored)


def strength_label(c, strong: float, moderate: float | None):
    a = F.abs(c)
    if moderate is None:
        return F.when(a > strong, "Strong").otherwise("Moderate")
    return F.when(a > strong, "Strong").when(a > moderate, "Moderate").otherwise("Weak")


def top_correlates(corr: DataFrame, target: str = "ACC_OWNERSHIP", k: int = 6) -> DataFrame:
    """Per entity, the k codes most positively correlated with ``target`` (self included)."""
    rows = corr.where((F.col("code_a") == target) & F.col("correlation").isNotNull())
    w = Window.partitionBy("entity_code").orderBy(F.col("correlation").desc(), F.col("code_b").asc())
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("entity_code", "rank", "code_b", "correlation",
                    strength_label(F.col("correlation"), 0.7, 0.4).alias("strength")))


def strong_pairs(corr: DataFrame, threshold: float = 0.7, strong: float = 0.8) -> DataFrame:
    """Upper-triangle pairs with |correlation| above ``threshold``, labelled by strength and sign."""
    c = F.col("correlation")
    return (corr.where((F.col("code_a") < F.col("code_b")) & (F.abs(c) > threshold))
            .select("entity_code", "code_a", "code_b", "correlation",
                    strength_label(c, strong, None).alias("strength"),
                    F.when(c > 0, "positive").otherwise("negative").alias("sign")))


def link_summary(cleaned: DataFrame) -> DataFrame:
    """Per entity (null its own group): links, distinct affected indicators, counts by direction."""
    links = cleaned.where(F.col("record_type") == "impact_link")
    d = F.col("impact_direction")
    return links.groupBy("entity_code").agg(
        F.count(F.lit(1)).alias("links"),
        F.countDistinct("related_indicator").alias("indicators"),
        F.count_if(d == "positive").alias("positive"),
        F.count_if(d == "negative").alias("negative"),
        F.count_if(d == "neutral").alias("neutral"),
        F.count_if(d.isNull() | ~d.isin("positive", "negative", "neutral")).alias("no_direction"),
    )


def distinct_catalog(events: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Distinct event names and distinct observed indicator codes, tagged by kind."""
    names = events.where(F.col("event_name").isNotNull()).select(
        F.lit("event_name").alias("kind"), F.col("event_name").alias("value")).distinct()
    codes = cleaned.where((F.col("record_type") == "observation") & F.col("indicator_code").isNotNull()).select(
        F.lit("indicator_code").alias("kind"), F.col("indicator_code").alias("value")).distinct()
    return names.unionByName(codes)


NUMERIC_PROFILE_COLUMNS = ("value_numeric", "value_normalized", "year", "month", "quarter")


def data_quality_report(prepared: DataFrame) -> DataFrame:
    """(column_name, metric, value) rows: null counts and shares, numeric ranges, confidence shares."""
    cols = prepared.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}::null_count"))
    for c in NUMERIC_PROFILE_COLUMNS:
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"{c}::min"), F.max(v).alias(f"{c}::max"),
                 F.avg(v).alias(f"{c}::mean"), F.stddev_samp(v).alias(f"{c}::std")]
    one = prepared.agg(*aggs)
    metrics = [F.struct(F.lit("*").alias("column_name"), F.lit("rows").alias("metric"),
                        F.col("rows").cast("double").alias("value"))]
    for c in cols:
        nulls = F.col(f"`{c}::null_count`")
        metrics.append(F.struct(F.lit(c).alias("column_name"), F.lit("null_count").alias("metric"),
                                nulls.cast("double").alias("value")))
        metrics.append(F.struct(F.lit(c).alias("column_name"), F.lit("null_pct").alias("metric"),
                                F.bround(100.0 * nulls / F.col("rows"), 2).alias("value")))
    for c in NUMERIC_PROFILE_COLUMNS:
        for m in ("min", "max", "mean", "std"):
            metrics.append(F.struct(F.lit(c).alias("column_name"), F.lit(m).alias("metric"),
                                    F.col(f"`{c}::{m}`").cast("double").alias("value")))
    profile = one.select(F.explode(F.array(*metrics)).alias("m")).select("m.*")
    shares = value_distribution(prepared, "confidence").select(
        F.lit("confidence").alias("column_name"), F.concat(F.lit("share:"), F.col("value")).alias("metric"),
        F.col("pct").alias("value"))
    return profile.unionByName(shares)


def eda_summary(cleaned: DataFrame, ownership_code: str = "ACC_OWNERSHIP") -> DataFrame:
    """Per entity: totals by type, distinct codes, year span and mean step of account ownership.

    The mean of consecutive differences telescopes to (last - first) / (n - 1),
    so no ordered scan is needed.
    """
    rt = F.col("record_type")
    x = cleaned.where(F.col("entity_code").isNotNull())
    own = ((rt == "observation") & (F.col("indicator_code") == ownership_code)
           & F.col("value_numeric").isNotNull() & F.col("observation_date").isNotNull())
    order = F.when(own, F.struct("observation_date", "record_id"))
    s = x.groupBy("entity_code").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(rt == "observation").alias("observations"),
        F.count_if(rt == "event").alias("events"),
        F.count_if(rt == "impact_link").alias("impact_links"),
        F.count_if(rt == "target").alias("targets"),
        F.countDistinct("indicator_code").alias("distinct_codes"),
        F.min(F.year("observation_date")).alias("first_year"),
        F.max(F.year("observation_date")).alias("last_year"),
        F.count_if(own).alias("_own_n"),
        F.min_by("value_numeric", order).alias("_own_first"),
        F.max_by("value_numeric", order).alias("_own_last"),
    )
    step = F.when(F.col("_own_n") >= 2, (F.col("_own_last") - F.col("_own_first")) / (F.col("_own_n") - 1))
    return s.withColumn("mean_ownership_step", step).drop("_own_n", "_own_first", "_own_last")


def latest_points(points: DataFrame, min_points: int = 2) -> DataFrame:
    """Last point of each series with at least ``min_points`` points, by date then record id."""
    return (points.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct("observation_date", "value_numeric"), F.struct("observation_date", "record_id"))
        .alias("_last"))
        .where(F.col("_n") >= min_points)
        .select(*SERIES_KEYS, F.col("_last.observation_date").alias("latest_date"),
                F.col("_last.value_numeric").alias("latest_value")))


def benchmark_gap(peer_figures: DataFrame, points: DataFrame) -> DataFrame:
    """Each external figure minus the latest value of its series; figures without a series drop out."""
    latest = latest_points(points)
    return (peer_figures.join(latest, on=SERIES_KEYS, how="inner")
            .select("figure_id", *SERIES_KEYS, "reference_year", "benchmark_value", "latest_date", "latest_value",
                    (F.col("benchmark_value") - F.col("latest_value")).alias("gap")))


def approx_indicator_quantiles(points: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per code: exact count, min and max; quartiles and median from a mergeable quantile sketch."""
    q = F.percentile_approx("value_numeric", [0.25, 0.5, 0.75], accuracy)
    return (points.groupBy("indicator_code").agg(
        F.count(F.lit(1)).alias("points"), F.min("value_numeric").alias("min_value"),
        q.alias("_q"), F.max("value_numeric").alias("max_value"))
        .select("indicator_code", "points", "min_value", F.col("_q")[0].alias("q25"),
                F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max_value"))


def approx_reporting_entities(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (code, year): exact point count and a HyperLogLog++ estimate of distinct entities."""
    return points.groupBy("indicator_code", F.year("observation_date").alias("year")).agg(
        F.count(F.lit(1)).alias("points"),
        F.approx_count_distinct("entity_code", rsd).alias("entities"))


def hierarchy_rollup(summary: DataFrame, entities: DataFrame) -> DataFrame:
    """Latest values of district series rolled up to their region and to the national level.

    ``summary`` is the per-series output of :func:`series_summary`.  Each
    district reports to its parent region and, through the region's parent, to
    the national entity; the hierarchy is two self-joins of ``entities`` on
    ``parent_code``, not a recursive walk.  Per (parent, indicator): the number
    of reporting districts, their simple mean latest value, the mean weighted
    by adult population over districts whose population is known, the
    population covered and the most recent date.
    """
    ent = entities.select("entity_code", F.lower(F.trim("level")).alias("level"), "parent_code", "adult_population")
    districts = ent.where(F.col("level") == "district")
    regions = ent.where(F.col("level") == "region").select(
        F.col("entity_code").alias("region_code"), F.col("parent_code").alias("national_code"))
    links = (districts.join(regions, districts["parent_code"] == regions["region_code"], "left")
             .select("entity_code", "adult_population",
                     F.array_compact(F.array(
                         F.struct(F.col("parent_code").alias("parent"), F.lit("region").alias("parent_level")),
                         F.when(F.col("national_code").isNotNull(),
                                F.struct(F.col("national_code").alias("parent"),
                                         F.lit("national").alias("parent_level"))))).alias("ups")))
    x = (summary.select("entity_code", "indicator_code", "latest_date", "latest_value")
         .join(links, on="entity_code", how="inner")
         .withColumn("up", F.explode("ups"))
         .where(F.col("up.parent").isNotNull()))
    pop = F.col("adult_population").cast("double")
    known = pop.isNotNull() & (pop > 0)
    g = x.groupBy(F.col("up.parent").alias("parent_code"), F.col("up.parent_level").alias("parent_level"),
                  "indicator_code").agg(
        F.count(F.lit(1)).alias("districts"),
        F.avg("latest_value").alias("mean_latest"),
        F.sum(F.when(known, pop * F.col("latest_value"))).alias("_wsum"),
        F.sum(F.when(known, pop)).alias("population_covered"),
        F.max("latest_date").alias("latest_date"))
    return (g.withColumn("weighted_latest", F.when(F.col("population_covered") > 0,
                                                   F.col("_wsum") / F.col("population_covered")))
            .drop("_wsum")
            .withColumn("population_covered", F.col("population_covered").cast("long")))


def entity_coverage_gaps(cleaned: DataFrame, entities: DataFrame) -> DataFrame:
    """Entities missing from the entity list, and entities silent in the last reported year.

    A report is a dated, valued observation that is not dated after its arrival.  One
    row per entity and gap (``unlisted``, ``silent``); an entity can have both.
    """
    arrived = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("ingested_at").cast("timestamp_ntz")))
    reported = ((F.col("record_type") == "observation") & F.col("value_numeric").isNotNull()
                & (F.col("observation_date") <= arrived))
    seen = cleaned.where(F.col("entity_code").isNotNull()).groupBy("entity_code").agg(
        F.count(F.lit(1)).alias("records"), F.max(F.when(reported, F.col("observation_date"))).alias("last_report"))
    seen = materialize(seen, cleaned.sparkSession, "entities_seen")
    last_year = seen.agg(F.max(F.year("last_report"))).scalar()
    listed = entities.select("entity_code", "entity_name", "level", F.lit(True).alias("_listed")).distinct()
    silent = F.coalesce(F.year("last_report") < last_year, F.lit(True))
    gaps = F.array_compact(F.array(F.when(F.col("_listed").isNull(), F.lit("unlisted")), F.when(silent, F.lit("silent"))))
    return (seen.join(listed, on="entity_code", how="full").withColumn("gap", F.explode(gaps))
            .select("entity_code", "gap", "entity_name", "level",
                    F.coalesce("records", F.lit(0)).cast("long").alias("records"), "last_report"))
