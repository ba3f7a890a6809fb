"""Event-impact operators: link resolution, estimates, history checks, response curves.

Events, links and observations grow with the data; the evidence and keyword
rules are a fixed-size dimension and are the only side broadcast without a
runtime size check.  Everything else joins on keys and lets adaptive execution
pick broadcast (by measured size) or a shuffle join, splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from adoptcast.functions.curves import SHAPES, response, sigmoid_effect
from adoptcast.functions.text import strip

# Indicators every event is estimated against, in report order.
TARGET_INDICATORS = ("ACC_OWNERSHIP", "ACC_MM_ACCOUNT", "USG_DIGITAL_PAYMENT", "USG_RECEIVE_WAGES")

# Indicators whose estimates the impact report sets against what was observed.
REPORTED_INDICATORS = ("ACC_OWNERSHIP", "ACC_MM_ACCOUNT", "USG_DIGITAL_PAYMENT")

# Default magnitudes (fractions) when neither a link nor comparable evidence applies;
# any other indicator defaults to 0.10.  The default lag is 12 months.
DEFAULT_MAGNITUDES = (("ACC_OWNERSHIP", 0.10), ("ACC_MM_ACCOUNT", 0.15),
                      ("USG_DIGITAL_PAYMENT", 0.12), ("USG_RECEIVE_WAGES", 0.08))
FALLBACK_MAGNITUDE = 0.10
DEFAULT_LAG_MONTHS = 12.0

# Link defaults for a missing magnitude or lag.
LINK_DEFAULT_MAGNITUDE = 0.1
LINK_DEFAULT_LAG = 12.0

# Day counts: 30 days per month for before/after spans, 30.44 for months since an event.
DAYS_PER_MONTH_SPAN = 30.0
DAYS_PER_MONTH = 30.44

SENSITIVITY_FACTORS = (0.5, 1.0, 1.5, 2.0)
SENSITIVITY_MONTH = 24


def link_events(cleaned: DataFrame, events_by_id: DataFrame) -> DataFrame:
    """Each impact link with its parent event; orphans get 'Unknown' / 'unknown' and defaults."""
    links = cleaned.where(F.col("record_type") == "impact_link")
    ev = events_by_id.select(F.col("event_id").alias("_eid"), F.col("event_name").alias("_ename"),
                             F.col("category").alias("_ecat"), F.col("entity_code").alias("_eentity"),
                             F.lit(True).alias("_matched"))
    x = links.join(ev, links["parent_id"] == ev["_eid"], "left")
    matched = F.col("_matched").isNotNull()
    return x.select(
        "record_id", "parent_id",
        F.when(matched, F.col("_ename")).otherwise(F.lit("Unknown")).alias("event_name"),
        F.when(matched, F.col("_ecat")).otherwise(F.lit("unknown")).alias("event_category"),
        F.when(matched, F.col("_eentity")).alias("event_entity"),
        F.col("related_indicator").alias("indicator_code"),
        F.col("impact_direction").alias("direction"),
        F.coalesce("impact_magnitude", F.lit(LINK_DEFAULT_MAGNITUDE)).alias("magnitude"),
        F.coalesce("lag_months", F.lit(LINK_DEFAULT_LAG)).alias("lag_months"),
    )


def association_matrix(linked: DataFrame) -> DataFrame:
    """Mean magnitude per (entity, event name, category, indicator), signed by the modal direction.

    Ties in the mode go to the alphabetically first direction, so 'negative'
    beats 'positive'.
    """
    return _associations(linked.where(F.col("indicator_code").isNotNull()), "event_entity", "event_name", "event_category")


def _associations(linked: DataFrame, *by: str) -> DataFrame:
    g = linked.groupBy(*by, "indicator_code").agg(
        F.count(F.lit(1)).alias("links"),
        F.avg("magnitude").alias("mean_magnitude"),
        F.mode("direction", deterministic=True).alias("modal_direction"),
    )
    m = F.col("modal_direction")
    return g.withColumn("signed_magnitude",
                        F.when(m.isNull() | (m == "positive"), F.col("mean_magnitude"))
                        .otherwise(-F.col("mean_magnitude")))


def comparable_evidence(evidence: DataFrame) -> DataFrame:
    """One prior per (category, indicator) from the nested evidence rows."""
    return evidence.select("category", "priority", F.explode("priors").alias("p"), "peer_contexts", "sources") \
        .select("category", "priority", F.col("p.indicator_code").alias("indicator_code"),
                F.col("p.magnitude").alias("magnitude"), F.col("p.lag_months").alias("lag_months"),
                F.col("p.description").alias("description"), "peer_contexts", "sources")


def _keyword_hit(name: Column, keywords: Column) -> Column:
    low = F.lower(name)
    return F.exists(keywords, lambda k: F.instr(low, F.lower(k)) > 0)


def with_evidence(pairs: DataFrame, evidence: DataFrame) -> DataFrame:
    """Add ``evidence``: (category, magnitude, lag_months) of the comparable evidence for each pair, or null.

    A rule fits when one of its keywords is in the event name (any case) and it has a prior for the indicator; the
    smallest priority wins.  The rules are a fixed-size dimension: they are gathered per indicator and broadcast, so
    each pair picks its own without being grouped or joined again.
    """
    prior = evidence.select("priority", "category", "keywords", F.explode("priors").alias("p"))
    rules = prior.groupBy(F.col("p.indicator_code").alias("indicator_code")).agg(F.array_sort(F.collect_list(F.struct(
        "priority", "category", "keywords", F.col("p.magnitude").alias("magnitude"), F.col("p.lag_months").alias("lag_months"))))
        .alias("_rules"))
    fitting = F.filter("_rules", lambda r: _keyword_hit(F.col("event_name"), r["keywords"]))
    first = F.get(fitting, 0)
    return (pairs.join(F.broadcast(rules), on="indicator_code", how="left")
            .withColumn("evidence", F.when(first.isNotNull(), F.struct(first["category"].alias("category"),
                        first["magnitude"].alias("magnitude"), first["lag_months"].alias("lag_months"))))
            .drop("_rules"))


def event_indicator_pairs(events_by_id: DataFrame, indicators=TARGET_INDICATORS) -> DataFrame:
    """Every event with each listed indicator (an explode of a literal list, not a join)."""
    return events_by_id.select("event_id", "entity_code", "event_name",
                               F.explode(F.array(*[F.lit(c) for c in indicators])).alias("indicator_code"))


def match_evidence(events_by_id: DataFrame, evidence: DataFrame, indicators=TARGET_INDICATORS) -> DataFrame:
    """Comparable evidence of every event and indicator that has some."""
    found = with_evidence(event_indicator_pairs(events_by_id, indicators), evidence).where(F.col("evidence").isNotNull())
    return found.select("event_id", "indicator_code", "event_name", "evidence.*")


def _default_magnitude(code: Column) -> Column:
    expr = None
    for c, m in DEFAULT_MAGNITUDES:
        expr = F.when(code == c, F.lit(m)) if expr is None else expr.when(code == c, F.lit(m))
    return expr.otherwise(F.lit(FALLBACK_MAGNITUDE))


def first_links(linked: DataFrame) -> DataFrame:
    """Per (parent event, indicator): the link with the smallest record id."""
    return (linked.where(F.col("parent_id").isNotNull() & F.col("indicator_code").isNotNull())
            .groupBy(F.col("parent_id").alias("event_id"), "indicator_code")
            .agg(F.min_by(F.struct("magnitude", "lag_months", "direction"), F.col("record_id")).alias("l")))


def estimate_pairs(pairs: DataFrame, events_by_id: DataFrame, linked: DataFrame, evidence: DataFrame,
                   use_comparable: bool = True) -> DataFrame:
    """Three-tier estimate for (event_id, indicator_code) pairs: direct link, comparable evidence, default.

    Pairs that carry their event's entity and name are not joined with the events again.

    Tier 1 is the event's first link to the indicator; tier 2 (if enabled) the
    keyword match; tier 3 the indicator's default with a 12-month lag.
    """
    p = pairs if "event_name" in pairs.columns else pairs.select("event_id", "indicator_code").join(
        events_by_id.select("event_id", "entity_code", "event_name"), on="event_id", how="left")
    p = p.join(first_links(linked), on=["event_id", "indicator_code"], how="left")
    if use_comparable:
        p = with_evidence(p, evidence).withColumnRenamed("evidence", "c")
    else:
        p = p.withColumn("c", F.lit(None).cast("struct<category:string,magnitude:double,lag_months:double>"))
    tier1, tier2 = F.col("l").isNotNull(), F.col("c").isNotNull()
    return p.select(
        "event_id", "entity_code", "indicator_code",
        F.when(tier1, F.col("l.magnitude")).when(tier2, F.col("c.magnitude"))
        .otherwise(_default_magnitude(F.col("indicator_code"))).alias("magnitude"),
        F.when(tier1, F.col("l.lag_months")).when(tier2, F.col("c.lag_months"))
        .otherwise(F.lit(DEFAULT_LAG_MONTHS)).alias("lag_months"),
        F.when(tier1, F.col("l.direction")).otherwise(F.lit("positive")).alias("direction"),
        F.when(tier1 | tier2, F.lit("medium")).otherwise(F.lit("low")).alias("confidence"),
        F.when(tier1, F.lit("direct_link")).when(tier2, F.concat(F.lit("Comparable: "), F.col("c.category")))
        .otherwise(F.lit("modeled")).alias("evidence"),
    )


def estimate_impacts(events_by_id: DataFrame, linked: DataFrame, evidence: DataFrame,
                     use_comparable: bool = True, indicators=TARGET_INDICATORS) -> DataFrame:
    """Estimates for every event against each target indicator."""
    pairs = event_indicator_pairs(events_by_id, indicators)
    return estimate_pairs(pairs, events_by_id, linked, evidence, use_comparable)


def impact_estimate_matrix(estimates: DataFrame, events_by_id: DataFrame,
                           indicators=TARGET_INDICATORS) -> DataFrame:
    """Event by indicator matrix of estimated magnitudes (explicit pivot values)."""
    wide = estimates.groupBy("event_id").pivot("indicator_code", list(indicators)).agg(F.first("magnitude"))
    ev = events_by_id.select("event_id", "entity_code", "event_name")
    return ev.join(wide, on="event_id", how="inner").select("event_id", "entity_code", "event_name",
                                                              *indicators)


# ---------------------------------------------------------------- stored parameters

def read_impact_params(param_files: DataFrame) -> DataFrame:
    """One row per (file, key) of stored parameter documents; unreadable bodies give no rows.

    Keys are ``{event_id}_{indicator_code}``, split at the first underscore.
    A field that is absent or not of the expected kind is null.
    """
    entries = (param_files.select("file_id", "written_at", F.explode(_complete_object(F.col("body"))).alias("key", "entry"))
               .withColumn("e", F.try_parse_json("entry")))
    has_sep = F.instr("key", "_") > 0

    def field(name: str, type_: str) -> F.Column:
        kind = F.schema_of_variant(F.try_variant_get("e", f"$.{name}", "variant"))
        fits = kind == "STRING" if type_ == "string" else kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
        return F.when(fits, F.try_variant_get("e", f"$.{name}", type_)).alias(name)

    return entries.select(
        "file_id", "key",
        F.when(has_sep, F.substring_index("key", "_", 1)).alias("event_id"),
        F.when(has_sep, F.expr("substr(key, instr(key, '_') + 1)")).alias("indicator_code"),
        field("magnitude", "double"), field("lag_months", "double"), field("function_type", "string"),
        field("confidence", "string"), "written_at",
    )


def _complete_object(body) -> F.Column:
    """The top-level entries of a body that is exactly one JSON object, else null."""
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>")
    return F.when(F.size(parsed) == 1, parsed[0])


def unreadable_param_files(param_files: DataFrame) -> DataFrame:
    """Files whose body is empty or not one complete JSON object (reported, not fatal)."""
    return param_files.where(_complete_object(F.col("body")).isNull()).select("file_id", "path")


def parameter_file_report(param_files: DataFrame) -> DataFrame:
    """What each parameter file holds and how many of its entries are still in force.

    A file is ``empty`` (nothing but white space), ``damaged`` (not one complete JSON object) or ``loaded``.
    """
    entries = F.size(F.array_distinct(F.map_keys(_complete_object(F.col("body")))))
    in_force = merge_impact_params(read_impact_params(param_files)).groupBy("file_id").agg(F.count(F.lit(1)).alias("current"))
    files = param_files.select(
        "file_id", "path", "written_at",
        F.when(strip("body") == "", "empty").when(entries.isNull(), "damaged").otherwise("loaded").alias("status"),
        F.coalesce(entries, F.lit(0)).cast("long").alias("entries"))
    return files.join(in_force, on="file_id", how="left").withColumn("current", F.coalesce("current", F.lit(0)).cast("long"))


def merge_impact_params(params: DataFrame) -> DataFrame:
    """Current parameter store: per key the entry of the latest file (written_at, then file_id).

    The reduction is a max over (written_at, file_id), which is associative and
    commutative, so upserting files one at a time in any order ends in the same
    store as one batch.
    """
    entry = F.struct("event_id", "indicator_code", "magnitude", "lag_months", "function_type", "confidence",
                     "file_id", "written_at")
    return (params.groupBy("key").agg(F.max_by(entry, F.struct("written_at", "file_id")).alias("e"))
            .select("key", "e.*"))


def upsert_impact_params(store: DataFrame, arriving: DataFrame) -> DataFrame:
    """Apply newly read parameter rows to a stored store; same result in any order."""
    cols = ["key", "event_id", "indicator_code", "magnitude", "lag_months", "function_type", "confidence",
            "file_id", "written_at"]
    return merge_impact_params(store.select(*cols).unionByName(arriving.select(*cols)))


def stored_parameters(current: DataFrame, linked: DataFrame) -> DataFrame:
    """The parameters in force, ready for forecasts: defaults for what is missing, and the direction of the pair's first link."""
    return (current.where(F.col("event_id").isNotNull()).select(
                "event_id", "indicator_code", F.coalesce("magnitude", F.lit(0.0)).alias("magnitude"),
                F.coalesce("lag_months", F.lit(DEFAULT_LAG_MONTHS)).alias("lag_months"),
                F.coalesce("function_type", F.lit("sigmoid")).alias("function_type"))
            .join(first_links(linked).select("event_id", "indicator_code", "l.direction"),
                  on=["event_id", "indicator_code"], how="left"))


def event_impact_lookup(review_pairs: DataFrame, events_by_id: DataFrame, params: DataFrame) -> DataFrame:
    """Per requested pair: event details and the newest stored parameters for it, if any."""
    current = (params.where(F.col("event_id").isNotNull())
               .groupBy("event_id", "indicator_code")
               .agg(F.max_by(F.struct("magnitude", "lag_months", "function_type", "confidence"),
                             F.struct("written_at", "file_id")).alias("p")))
    ev = events_by_id.select("event_id", "entity_code", "event_name", "event_date", "category")
    x = (review_pairs.select("pair_id", "event_id", "indicator_code")
         .join(ev, on="event_id", how="left")
         .join(current, on=["event_id", "indicator_code"], how="left"))
    return x.select("pair_id", "event_id", "indicator_code", "entity_code", "event_name", "event_date", "category",
                    "p.magnitude", "p.lag_months", "p.function_type", "p.confidence")


def parameter_documents(params: DataFrame) -> DataFrame:
    """Keyed JSON documents ``{key: {magnitude, lag_months, function_type, confidence}}``, one per event.

    An event has one key per target indicator, so no document grows with the data.
    """
    entry = F.struct("magnitude", "lag_months", "function_type", "confidence")
    return (params.groupBy("entity_code", "event_id")
            .agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("key", entry)))).alias("body")))


# ---------------------------------------------------------------- history

def series_dates(points: DataFrame) -> DataFrame:
    """Per (series, date): point count and the first and last value by record id.

    Its size per series is bounded by the calendar, whatever the row count.
    """
    return points.groupBy("entity_code", "indicator_code", "observation_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("value_numeric", "record_id").alias("first_value"),
        F.max_by("value_numeric", "record_id").alias("last_value"),
    )


def historical_impact(pairs: DataFrame, events_by_id: DataFrame, points: DataFrame,
                      pairs_per_task: int = 200_000) -> DataFrame:
    """Nearest observation strictly before and strictly after each pair's event, with rates.

    A two-sided as-of join written as a scan: each series' per-date summary
    (bounded by the calendar) is unioned with the requested pairs of that
    series, keyed by event date, and running ``last`` windows ordered forward
    and backward pick the neighbouring dates.  On equal dates a pair sorts
    before the points, so points on the event date count on neither side.  A
    series with many requests is split into salted buckets of about
    ``pairs_per_task`` pairs, and its date summary is copied into each bucket,
    so no task holds a hot series' requests whole and no pair meets every date.
    """
    keys = ["entity_code", "indicator_code"]
    p = pairs.select("event_id", "indicator_code").distinct()
    ev = events_by_id.select("event_id", "entity_code", "event_date", F.lit(True).alias("_known"))
    p = p.join(ev, on="event_id", how="left")
    known = p.where(F.col("_known").isNotNull())
    d = series_dates(points)
    load = (known.groupBy(*keys).agg(F.count(F.lit(1)).alias("_pairs"))
            .join(d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_dates")), on=keys, how="left")
            .withColumn("_buckets", F.greatest(F.lit(1), F.ceil(F.col("_pairs") / F.lit(pairs_per_task))).cast("int")))
    pk = (known.join(load.select(*keys, "_buckets", "_dates"), on=keys, how="inner")
          .withColumn("_salt", F.pmod(F.xxhash64("event_id"), F.col("_buckets")).cast("int")))
    dk = (d.join(load.select(*keys, "_buckets"), on=keys, how="inner")
          .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))))
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    u = pk.select(*keys, "_salt", F.col("event_date").alias("_d"), F.lit(0).alias("_kind"), "event_id",
                  F.col("_dates"), F.lit(None).cast("long").alias("n"), null_d.alias("first_value"),
                  null_d.alias("last_value")).unionByName(
        dk.select(*keys, "_salt", F.col("observation_date").alias("_d"), F.lit(1).alias("_kind"),
                  null_s.alias("event_id"), F.lit(None).cast("long").alias("_dates"), "n", "first_value",
                  "last_value"))
    part = Window.partitionBy(*keys, "_salt")
    fwd = part.orderBy(F.col("_d").asc(), F.col("_kind").asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd = part.orderBy(F.col("_d").desc(), F.col("_kind").asc()).rowsBetween(Window.unboundedPreceding, 0)
    is_point = F.col("_kind") == 1
    u = (u.withColumn("pre", F.last(F.when(is_point, F.struct(F.col("_d").alias("d"), F.col("last_value").alias("v"))),
                                    ignorenulls=True).over(fwd))
          .withColumn("_pre_n", F.sum(F.when(is_point, F.col("n"))).over(fwd))
          .withColumn("post", F.last(F.when(is_point, F.struct(F.col("_d").alias("d"), F.col("first_value").alias("v"))),
                                     ignorenulls=True).over(bwd))
          .withColumn("_post_n", F.sum(F.when(is_point, F.col("n"))).over(bwd)))
    found = u.where(~is_point).select("event_id", "indicator_code", "_dates", "pre", "post", "_pre_n", "_post_n")
    g = p.select("event_id", "indicator_code", "_known").join(found, on=["event_id", "indicator_code"], how="left")
    status = (F.when(F.col("_known").isNull(), "unknown event")
              .when(F.coalesce(F.col("_dates"), F.lit(0)) == 0, "no data")
              .when(F.col("pre").isNull() | F.col("post").isNull(), "insufficient data")
              .otherwise("ok"))
    g = g.withColumn("status", status)
    ok = F.col("status") == "ok"
    months = F.datediff("post.d", "pre.d") / DAYS_PER_MONTH_SPAN
    change = F.col("post.v") - F.col("pre.v")
    monthly = change / months

    def keep(c):
        return F.when(ok, c)

    return g.select(
        "event_id", "indicator_code", "status",
        keep(F.col("pre.d")).alias("pre_date"), keep(F.col("pre.v")).alias("pre_value"),
        keep(F.col("post.d")).alias("post_date"), keep(F.col("post.v")).alias("post_value"),
        keep(change).alias("change"), keep(F.bround(months, 1)).alias("months"),
        keep(monthly).alias("monthly_rate"), keep(monthly * 12.0).alias("annualized"),
        keep(F.col("_pre_n")).cast("long").alias("pre_points"),
        keep(F.col("_post_n")).cast("long").alias("post_points"),
        keep(F.when((F.col("_pre_n") >= 2) & (F.col("_post_n") >= 2), "high").otherwise("medium")).alias("confidence"),
    )


def validate_impacts(history: DataFrame, estimates: DataFrame, also=()) -> DataFrame:
    """Estimated against observed change for pairs with history, graded good / moderate / poor.

    ``also`` names columns of the estimates to keep."""
    h = history.where(F.col("status") == "ok").select("event_id", "indicator_code",
                                                        F.col("change").alias("historical"))
    e = estimates.select("event_id", "indicator_code", F.col("magnitude").alias("estimate"), *also)
    x = h.join(e, on=["event_id", "indicator_code"], how="inner")
    diff = F.abs(F.col("historical") - F.col("estimate"))
    rel = diff / F.greatest(F.abs(F.col("historical")), F.lit(0.01))
    return x.select("event_id", "indicator_code", "historical", "estimate", diff.alias("difference"),
                    F.when(rel < 0.3, "good").when(rel < 0.5, "moderate").otherwise("poor").alias("match_quality"), *also)


def impact_calibration(history: DataFrame, estimates: DataFrame, events_by_id: DataFrame) -> DataFrame:
    """The factor by which estimates must be scaled to fit the changes seen after events, per category and indicator.

    It has the least squared error over all pairs with history; both errors are in percentage points.
    """
    group = ["category", "indicator_code"]
    m = 100.0 * F.col("magnitude")
    expected = F.when(F.coalesce("direction", F.lit("positive")) == "positive", m).otherwise(-m)
    x = (history.where(F.col("status") == "ok").select("event_id", "indicator_code", F.col("change").alias("observed"))
         .join(estimates.select("event_id", "indicator_code", expected.alias("expected")), on=["event_id", "indicator_code"], how="inner")
         .join(events_by_id.select("event_id", F.coalesce("category", F.lit("unknown")).alias("category")), on="event_id", how="inner"))
    factors = x.groupBy(*group).agg(
        F.try_divide(F.sum(F.col("expected") * F.col("observed")), F.sum(F.col("expected") * F.col("expected"))).alias("factor"))
    error = F.abs(F.col("observed") - F.col("factor") * F.col("expected"))
    return x.join(factors, on=group, how="inner").groupBy(*group, "factor").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(F.col("observed") - F.col("expected"))).alias("mae_before"),
        F.avg(error).alias("mae_after")).select(*group, "pairs", "factor", "mae_before", "mae_after")


def impact_report(cleaned: DataFrame, events_by_id: DataFrame, linked: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per entity with its record counts, and one per event with what is known of its impacts.

    ``checks`` holds the graded pairs with history: event_id, indicator_code, the columns of ``validate_impacts``,
    confidence, lag_months and ``requested``, true for pairs on the review list.  Arrays are in order of the indicator
    code and hold at most one element for each indicator, so no row grows with an entity's events.
    """
    kind = F.col("record_type")
    entities = cleaned.where(F.col("entity_code").isNotNull()).groupBy("entity_code").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(kind == "event").alias("events"),
        F.count_if(kind == "impact_link").alias("links"))

    def elements(condition, *fields):
        return F.array_sort(F.collect_list(F.when(condition, F.struct("indicator_code", *fields))))

    code = F.col("indicator_code")
    links = (_associations(linked.where(F.col("parent_id").isNotNull()), "parent_id")
             .groupBy(F.col("parent_id").alias("event_id")).agg(
                 F.sum("links").alias("links"), elements(code.isNotNull(), "mean_magnitude", "signed_magnitude").alias("associations")))
    checked = checks.groupBy("event_id").agg(
        elements(F.col("requested"), "historical", "estimate", "difference", "match_quality").alias("validation"),
        elements(code.isin(*REPORTED_INDICATORS), "estimate", F.col("historical").alias("actual"), "confidence", "lag_months").alias("impacts"))
    events = (events_by_id.select("entity_code", "event_id").join(links, on="event_id", how="left")
              .join(checked, on="event_id", how="left").withColumn("links", F.coalesce("links", F.lit(0))))
    both = entities.unionByName(events, allowMissingColumns=True)
    return both.select("entity_code", "event_id", "records", "events", "links", *[
        F.coalesce(c, F.array().cast(both.schema[c].dataType)).alias(c) for c in ("associations", "validation", "impacts")])


def validation_metrics(validation: DataFrame) -> DataFrame:
    """One row: MAE, RMSE, R² (1 - SSE / SST), grade counts and rates, and a fit label."""
    r = F.col("historical") - F.col("estimate")
    g = validation.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(r)).alias("_mae"), F.sqrt(F.avg(r * r)).alias("_rmse"),
        F.sum(r * r).alias("_sse"), F.var_pop("historical").alias("_var"),
        (F.max("historical") > F.min("historical")).alias("_varies"),
        F.count_if(F.col("match_quality") == "good").alias("good"),
        F.count_if(F.col("match_quality") == "moderate").alias("moderate"),
        F.count_if(F.col("match_quality") == "poor").alias("poor"),
    )
    enough = F.col("pairs") >= 2
    sst = F.col("_var") * F.col("pairs")
    r2 = F.when(enough & F.col("_varies"), 1.0 - F.col("_sse") / sst)
    some = F.col("pairs") > 0
    return g.select(
        "pairs", F.when(enough, F.col("_mae")).alias("mae"), F.when(enough, F.col("_rmse")).alias("rmse"),
        r2.alias("r_squared"), "good", "moderate", "poor",
        F.when(some, F.col("good") / F.col("pairs")).alias("good_rate"),
        F.when(some, (F.col("good") + F.col("moderate")) / F.col("pairs")).alias("good_or_moderate_rate"),
    ).withColumn("fit", F.when(F.col("r_squared") > 0.7, "good").when(F.col("r_squared") > 0.5, "moderate")
                 .otherwise("poor"))


# ---------------------------------------------------------------- curves and composites

def impact_curves(estimates: DataFrame, months: int = 36) -> DataFrame:
    """Every pair's response over t = 0..months for each shape (direction ignored)."""
    x = estimates.select("event_id", "indicator_code", "magnitude", "lag_months",
                         F.explode(F.array(*[F.lit(s) for s in SHAPES])).alias("shape"))
    x = x.withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(months))))
    t = F.col("t").cast("double")
    return x.select("event_id", "indicator_code", "shape", "t",
                    response(F.col("shape"), F.col("magnitude"), F.col("lag_months"), t).alias("effect"))


def composite_impact(events_by_id: DataFrame, estimates: DataFrame, horizon: int = 36,
                     cap: float = 1.0) -> DataFrame:
    """Summed sigmoid effect of an entity's events per indicator over a month-end grid, capped.

    The grid starts at the month end of the entity's earliest event.  Each
    estimate contributes to every grid month on its own row, and the sum is a
    partial aggregation per (entity, indicator, month): events of a hot entity
    are pre-summed map-side.
    """
    ev = events_by_id.where(F.col("entity_code").isNotNull()).select("event_id", "entity_code", "event_date")
    start = ev.groupBy("entity_code").agg(F.last_day(F.min("event_date")).alias("_start"))
    x = (estimates.select("event_id", "indicator_code", "magnitude", "lag_months")
         .join(ev, on="event_id", how="inner")
         .join(start, on="entity_code", how="inner")
         .withColumn("month_index", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))))
    month_end = F.last_day(F.add_months(F.col("_start"), F.col("month_index")))
    x = x.withColumn("month_end", month_end)
    t = F.datediff("month_end", "event_date") / DAYS_PER_MONTH
    x = x.withColumn("_t", t).withColumn("_effect", sigmoid_effect(F.col("magnitude"), F.col("lag_months"), F.col("_t")))
    g = x.groupBy("entity_code", "indicator_code", "month_index", "month_end").agg(
        F.count_if(F.col("_t") >= 0).alias("events_applied"), F.sum("_effect").alias("_sum"))
    return g.select("entity_code", "indicator_code", F.col("month_index").cast("int").alias("month_index"),
                    "month_end", "events_applied", F.least(F.lit(cap), F.col("_sum")).alias("total"))


def composite_summary(composite: DataFrame) -> DataFrame:
    """Final, peak, mean, std, min, exact quartiles and first index at half the peak, per curve."""
    keys = ["entity_code", "indicator_code"]
    s = composite.groupBy(*keys).agg(
        F.max_by("total", "month_index").alias("final"), F.max("total").alias("peak"),
        F.avg("total").alias("mean"), F.stddev_samp("total").alias("std"), F.min("total").alias("min"),
        F.percentile("total", [0.25, 0.5, 0.75]).alias("_q"),
        # A curve has as many points as its grid has months, so it fits an array.
        F.collect_list(F.struct("month_index", "total")).alias("_curve"))
    half = F.array_min(F.transform(F.filter("_curve", lambda p: p["total"] >= F.col("peak") / 2), lambda p: p["month_index"]))
    return s.select(*keys, "final", "peak", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"),
                    F.coalesce(half, F.lit(0)).cast("int").alias("half_peak_index"))


def composite_by_year(composite: DataFrame) -> DataFrame:
    """Mean total per block of 12 grid months."""
    return (composite.groupBy("entity_code", "indicator_code",
                              (F.floor(F.col("month_index") / 12) + 1).cast("int").alias("year_index"))
            .agg(F.avg("total").alias("mean_total")))


def moving_average(composite: DataFrame, max_width: int = 6) -> DataFrame:
    """Trailing mean of width min(max_width, n // 4) over each grid; null until the frame is full."""
    keys = ["entity_code", "indicator_code"]
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    x = composite.withColumn("_k", F.least(F.lit(max_width), F.floor(n / 4)))
    out = None
    # The width is one of a few small values; each gets its own fixed frame.
    for k in range(2, max_width + 1):
        w = Window.partitionBy(*keys).orderBy("month_index").rowsBetween(1 - k, 0)
        avg_k = F.when(F.col("month_index") >= k - 1, F.avg("total").over(w))
        out = F.when(F.col("_k") == k, avg_k) if out is None else out.when(F.col("_k") == k, avg_k)
    return x.withColumn("moving_average", out).drop("_k")


def cumulative_impact(composite: DataFrame) -> DataFrame:
    """Running sum of the composite total in month order."""
    w = Window.partitionBy("entity_code", "indicator_code").orderBy("month_index") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return composite.withColumn("cumulative", F.sum("total").over(w))


def sensitivity_grid(estimates: DataFrame, factors=SENSITIVITY_FACTORS, month: int = SENSITIVITY_MONTH) -> DataFrame:
    """Sigmoid at ``month`` under scaled magnitude and lag, and its change from the unscaled cell."""
    fs = F.array(*[F.lit(float(f)) for f in factors])
    x = (estimates.select("event_id", "indicator_code", "magnitude", "lag_months")
         .withColumn("magnitude_factor", F.explode(fs)).withColumn("lag_factor", F.explode(fs)))
    t = F.lit(float(month))
    effect = sigmoid_effect(F.col("magnitude") * F.col("magnitude_factor"),
                            F.col("lag_months") * F.col("lag_factor"), t)
    base = sigmoid_effect(F.col("magnitude"), F.col("lag_months"), t)
    return x.select("event_id", "indicator_code", "magnitude_factor", "lag_factor", effect.alias("effect"),
                    (effect - base).alias("variation_from_base"))
