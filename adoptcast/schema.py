"""Declared schemas of the input tables and of the cleaned records."""

from pyspark.sql import types as T

S, D, TS, L, I = T.StringType(), T.DoubleType(), T.TimestampType(), T.LongType(), T.IntegerType()

# Raw records as delivered: dates are still text.
RAW_RECORDS = T.StructType([
    T.StructField("record_id", S), T.StructField("record_type", S),
    T.StructField("entity_code", S), T.StructField("pillar", S),
    T.StructField("indicator", S), T.StructField("indicator_code", S),
    T.StructField("value_numeric", D), T.StructField("value_type", S),
    T.StructField("unit", S), T.StructField("observation_date", S),
    T.StructField("event_id", S), T.StructField("event_name", S),
    T.StructField("event_date", S), T.StructField("category", S),
    T.StructField("parent_id", S), T.StructField("related_indicator", S),
    T.StructField("impact_direction", S), T.StructField("impact_magnitude", D),
    T.StructField("lag_months", D), T.StructField("evidence_basis", S),
    T.StructField("source_name", S), T.StructField("source_url", S),
    T.StructField("confidence", S), T.StructField("collected_by", S),
    T.StructField("collection_date", S), T.StructField("notes", S),
    T.StructField("ingested_at", TS),
])

# Columns a records file must carry; anything else may be absent.
REQUIRED_RECORD_COLUMNS = ("record_type", "indicator", "indicator_code")

VALID_RECORD_TYPES = ("observation", "event", "impact_link", "target")

# Fields that a record of each type must fill, and those it must leave empty.
REQUIRED_FIELDS = {
    "observation": ("pillar", "indicator", "indicator_code", "value_numeric", "observation_date", "source_name", "source_url",
                    "confidence"),
    "event": ("category",),
    "impact_link": ("parent_id", "pillar", "related_indicator", "impact_direction", "impact_magnitude", "lag_months",
                    "evidence_basis"),
}
EMPTY_FIELDS = {"event": ("pillar",)}

# Cleaned (curated) records, in output order.
CLEAN_RECORDS = T.StructType([
    T.StructField("record_id", S), T.StructField("record_type", S),
    T.StructField("entity_code", S), T.StructField("pillar", S),
    T.StructField("indicator", S), T.StructField("indicator_code", S),
    T.StructField("value_numeric", D), T.StructField("observation_date", T.DateType()),
    T.StructField("event_id", S), T.StructField("event_name", S),
    T.StructField("event_date", T.DateType()), T.StructField("category", S),
    T.StructField("parent_id", S), T.StructField("related_indicator", S),
    T.StructField("impact_direction", S), T.StructField("impact_magnitude", D),
    T.StructField("lag_months", D), T.StructField("confidence", S),
    T.StructField("source_name", S), T.StructField("collection_date", T.DateType()),
    T.StructField("ingested_at", TS),
])
CLEAN_COLUMNS = [f.name for f in CLEAN_RECORDS.fields]
