"""Record-level operators: validation, filters, event resolution, series points.

All take the cleaned records (see ``adoptcast.sources.records.clean_records``)
unless they say they read records as delivered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from adoptcast.functions.text import has_word, lower_code, parse_iso_date, squeeze_spaces, trimmed
from adoptcast.operators import scan
from adoptcast.schema import CLEAN_COLUMNS, EMPTY_FIELDS, REQUIRED_FIELDS, VALID_RECORD_TYPES
from adoptcast.sources.tables import check_required_columns

SERIES_KEYS = ["entity_code", "indicator_code"]

# Fields whose values are checked against the valid code list.
CODED_FIELDS = ("record_type", "pillar", "confidence", "category", "impact_direction", "indicator_code")

# Indicator-code prefixes and the category each one names.
CATEGORY_PREFIXES = (("ACC_", "access"), ("USG_", "usage"), ("EN_", "enabler"), ("INF_", "infrastructure"))

# Whole words that place an indicator in a gender cohort.
COHORT_WORDS = (("female", ("female", "females", "women")), ("male", ("male", "males", "men")))


# Columns that series, events and their effects need of each record type, next to ``record_id`` and ``record_type``.
READ_COLUMNS = {
    "observation": ("entity_code", "indicator_code", "value_numeric", "observation_date"),
    "target": ("entity_code", "indicator_code", "value_numeric", "observation_date"),
    "event": ("entity_code", "event_id", "event_name", "indicator", "category", "event_date", "observation_date",
              "source_name", "confidence"),
    "impact_link": ("entity_code", "parent_id", "related_indicator", "impact_direction", "impact_magnitude",
                    "lag_months"),
}


def columns_read(types=tuple(READ_COLUMNS)) -> list[str]:
    """The columns read of any of these record types."""
    return [c for c in CLEAN_COLUMNS if any(c in READ_COLUMNS[t] for t in types)]


def only_read(records: DataFrame, types=tuple(READ_COLUMNS)) -> DataFrame:
    """All ``records``, raw or cleaned, with null in the columns that are not read of a record's type."""
    kind = lower_code("record_type")
    readers = {c: [t for t in types if c in READ_COLUMNS[t]] for c in columns_read(types)}
    return records.withColumns({c: F.when(kind.isin(*r), F.col(c)) for c, r in readers.items() if len(r) < len(types)})


def validate_records(raw: DataFrame) -> DataFrame:
    """Rows per missing or invalid raw ``record_type`` (exact, case-sensitive); rows are not removed."""
    check_required_columns(raw.columns)
    rt = F.col("record_type")
    return (raw.where(rt.isNull() | ~rt.isin(*VALID_RECORD_TYPES))
            .groupBy("record_type").agg(F.count(F.lit(1)).alias("rows")))


def validate_codes(cleaned: DataFrame, reference_codes: DataFrame) -> DataFrame:
    """Non-null values of coded fields missing from the valid code list, with counts and an example.

    The code list is a fixed-size dimension, so it is broadcast to the anti-join.
    """
    stacked = cleaned.select(
        "record_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field_name"), F.col(f).alias("value"))
                            for f in CODED_FIELDS])).alias("kv"),
    ).select("record_id", "kv.field_name", "kv.value").where(F.col("value").isNotNull())
    codes = reference_codes.select("field_name", F.col("code").alias("value")).distinct()
    bad = stacked.join(F.broadcast(codes), on=["field_name", "value"], how="left_anti")
    return bad.groupBy("field_name", "value").agg(
        F.count(F.lit(1)).alias("records"), F.min("record_id").alias("example_record_id"))


def schema_compliance(latest: DataFrame) -> DataFrame:
    """Records that lack a field their type requires or fill one it must leave empty.

    ``latest`` holds the latest delivery of each record with all its raw columns.  A text of white space counts as
    empty, and so does an observation date that is none.
    """
    kind = lower_code("record_type")

    def empty(name: str) -> Column:
        if name == "observation_date":
            return parse_iso_date(name).isNull()
        return trimmed(name).isNull() if latest.schema[name].dataType == StringType() else F.col(name).isNull()

    def named(rules: dict, broken) -> Column:
        fields = [F.when((kind == t) & broken(f), F.lit(f)) for f in sorted({f for r in rules.values() for f in r})
                  for t in rules if f in rules[t]]
        return F.array_compact(F.array(*fields))

    return latest.select(
        "record_id", kind.alias("record_type"), named(REQUIRED_FIELDS, empty).alias("missing"),
        named(EMPTY_FIELDS, lambda f: ~empty(f)).alias("unexpected")).where((F.size("missing") > 0) | (F.size("unexpected") > 0))


def records_of_type(cleaned: DataFrame, record_type: str = "event") -> DataFrame:
    return cleaned.where(F.col("record_type") == record_type)


def filter_by_pillar(cleaned: DataFrame, pillar: str = "access") -> DataFrame:
    """Records whose cleaned pillar equals ``pillar`` exactly (case-sensitive)."""
    return cleaned.where(F.col("pillar") == pillar)


def filter_by_indicator(cleaned: DataFrame, indicator_code: str = "ACC_OWNERSHIP") -> DataFrame:
    return cleaned.where(F.col("indicator_code") == indicator_code)


def filter_observations(cleaned: DataFrame, codes=(), prefixes=("EN_", "INF_"),
                        start_year: int = 2011, end_year: int = 2025) -> DataFrame:
    """Observations by code list or code prefix, dated within the inclusive year range."""
    code = F.col("indicator_code")
    picks = [code.isin(*codes)] if codes else []
    picks += [code.startswith(p) for p in prefixes]
    chosen = reduce(lambda a, b: a | b, picks) if picks else F.lit(False)
    start = F.make_date(F.lit(start_year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(end_year), F.lit(12), F.lit(31))
    return cleaned.where((F.col("record_type") == "observation") & code.isNotNull() & chosen
                         & F.col("observation_date").between(start, end))


def cohort_series(cleaned: DataFrame) -> DataFrame:
    """Gender-cohort observations: one row per (record, cohort) whose whole word appears in the name."""
    obs = cleaned.where(F.col("record_type") == "observation")
    tags = F.array(*[F.when(has_word("indicator", words), F.lit(cohort)) for cohort, words in COHORT_WORDS])
    return (obs.select("*", F.explode(F.array_compact(tags)).alias("cohort")))


def clean_dates(raw: DataFrame) -> DataFrame:
    """Dates parsed from raw text (bad text to null) with their years; one row per input row."""
    obs = parse_iso_date("observation_date")
    ev = parse_iso_date("event_date")
    return raw.select("record_id", "ingested_at", obs.alias("observation_date"), ev.alias("event_date"),
                      F.year(obs).alias("year"), F.year(ev).alias("event_year"))


def indicator_category(code_col="indicator_code"):
    code = F.upper(F.col(code_col) if isinstance(code_col, str) else code_col)
    expr = None
    for prefix, category in CATEGORY_PREFIXES:
        expr = (F.when(code.startswith(prefix), category) if expr is None
                else expr.when(code.startswith(prefix), category))
    return expr.otherwise("other")


def standardize_indicators(cleaned: DataFrame) -> DataFrame:
    """Names with white space squeezed, and the category of the code prefix."""
    return cleaned.withColumn("indicator", squeeze_spaces("indicator")) \
                  .withColumn("indicator_category", indicator_category())


def drop_incomplete(cleaned: DataFrame) -> DataFrame:
    """Records with an indicator code, a value and an observation date (all types)."""
    return cleaned.dropna(subset=["indicator_code", "value_numeric", "observation_date"])


def calendar_features(df: DataFrame, date: str = "observation_date") -> DataFrame:
    d = F.col(date)
    return df.withColumn("year", F.year(d)).withColumn("month", F.month(d)).withColumn("quarter", F.quarter(d))


def resolve_events(cleaned: DataFrame) -> DataFrame:
    """One canonical row per event record, unifying the two event dialects.

    Name: the first non-empty trimmed value of ``event_name``, ``indicator``,
    ``category``; date: ``event_date``, else ``observation_date``.  Undated
    events are dropped.
    """
    ev = cleaned.where(F.col("record_type") == "event")
    name = F.coalesce(trimmed("event_name"), trimmed("indicator"), trimmed("category"))
    date = F.coalesce("event_date", "observation_date")
    return (ev.select("record_id", "event_id", "entity_code", name.alias("event_name"), date.alias("event_date"),
                      "category", "source_name", "confidence")
            .where(F.col("event_date").isNotNull()))


def events_by_id(events: DataFrame) -> DataFrame:
    """One row per non-null ``event_id``: the record with the smallest ``record_id`` stands for it."""
    w = Window.partitionBy("event_id").orderBy("record_id")
    return (events.where(F.col("event_id").isNotNull())
            .withColumn("_first", F.row_number().over(w)).where("_first = 1").drop("_first"))


def observation_points(cleaned: DataFrame, also=()) -> DataFrame:
    """Observations with entity, code, value and date all present; ``also`` names further columns to keep."""
    return (cleaned.where(F.col("record_type") == "observation")
            .dropna(subset=["entity_code", "indicator_code", "value_numeric", "observation_date"])
            .select("entity_code", "indicator_code", "record_id", "observation_date", "value_numeric", *also))


def target_series(cleaned: DataFrame) -> DataFrame:
    """The series (entity_code, indicator_code) with a target record, whether or not that has a value and a date."""
    return cleaned.where(F.col("record_type") == "target").select(*SERIES_KEYS).dropna().distinct()


def extract_series(cleaned: DataFrame, min_points: int = 2) -> DataFrame:
    """Points of every series (entity_code, indicator_code) with at least ``min_points`` points.

    The per-series count is a partial aggregate joined back on the series key;
    adaptive execution splits a hot series' partition in that join.
    """
    points = observation_points(cleaned)
    counts = (points.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("_points"))
              .where(F.col("_points") >= min_points).drop("_points"))
    return points.join(counts, on=SERIES_KEYS, how="left_semi")


def append_records(base: DataFrame, additions: DataFrame) -> DataFrame:
    """Union by column name, null-padded to the base schema, with no de-duplication."""
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in base.schema.fields
               if f.name not in additions.columns]
    aligned = additions.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in base.schema.fields
                                 if f.name in additions.columns], *missing)
    return base.unionByName(aligned.select(*base.columns))


def peer_observations(peer_figures: DataFrame) -> DataFrame:
    """Observation rows built from external benchmark figures (one per figure)."""
    return peer_figures.select(
        F.concat(F.lit("PEER_"), F.col("figure_id").cast("string")).alias("record_id"),
        F.lit("observation").alias("record_type"),
        "entity_code", "indicator_code",
        F.col("benchmark_value").alias("value_numeric"),
        F.format_string("%04d-12-31", F.col("reference_year")).alias("observation_date"),
        F.col("benchmark_source").alias("source_name"),
    )


def preview_records(cleaned: DataFrame, record_type: str = "event", n: int = 10) -> DataFrame:
    """The ``n`` records of a type with the smallest ``record_id`` (a top-k, not a full sort)."""
    return cleaned.where(F.col("record_type") == record_type).orderBy("record_id").limit(n)


def events_timeline(events: DataFrame) -> DataFrame:
    """Events of each entity numbered from 1 by date, event id and record id.

    Events without an entity form one group of their own: cleaned entity codes
    are never empty, so the empty string keys that group.
    """
    keyed = events.withColumn("_entity_key", F.coalesce(F.col("entity_code"), F.lit("")))
    numbered = scan.running_number(keyed, ["_entity_key"], "event_date", ["event_id", "record_id"], name="ordinal")
    return numbered.drop("_entity_key")


def sample_records(cleaned: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct records, each equally likely, repeatable by seed.

    Each record gets a pseudo-random key from a hash of the seed and its id;
    the ``n`` smallest keys are a uniform sample without replacement, found
    with a distributed top-k instead of a full sort.
    """
    key = F.xxhash64(F.lit(int(seed)), F.col("record_id"))
    return cleaned.withColumn("_key", key).orderBy("_key", "record_id").limit(n).drop("_key")
