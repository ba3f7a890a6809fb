"""Small builders shared by the tests."""

import datetime as dt

from pyspark.sql import types as T

from adoptcast.schema import CLEAN_RECORDS


def clean_rows(spark, rows):
    """Cleaned-records frame from dicts; missing columns are null."""
    names = [f.name for f in CLEAN_RECORDS.fields]
    full = []
    for r in rows:
        r = dict(r)
        for k in ("observation_date", "event_date", "collection_date"):
            if isinstance(r.get(k), str):
                r[k] = dt.date.fromisoformat(r[k])
        r.setdefault("ingested_at", dt.datetime(2026, 1, 1))
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, CLEAN_RECORDS)


def points_frame(spark, rows):
    """Series points (entity_code, indicator_code, record_id, observation_date, value_numeric)."""
    schema = T.StructType([
        T.StructField("entity_code", T.StringType()), T.StructField("indicator_code", T.StringType()),
        T.StructField("record_id", T.StringType()), T.StructField("observation_date", T.DateType()),
        T.StructField("value_numeric", T.DoubleType()),
    ])
    out = [(e, c, rid, dt.date.fromisoformat(d) if isinstance(d, str) else d, None if v is None else float(v))
           for e, c, rid, d, v in rows]
    return spark.createDataFrame(out, schema)
