"""Series operators: fills, z-scores, growth between points, dense panels.

A series is ``(entity_code, indicator_code)``; rows are ordered by
``observation_date`` then ``record_id`` (undated rows last).  Ordered scans go
through :mod:`adoptcast.operators.scan`, which spreads a hot series over ranges
of rows; per-series statistics are partial aggregates joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from adoptcast.functions.text import squeeze_spaces
from adoptcast.operators import scan
from adoptcast.operators.records import SERIES_KEYS, calendar_features, indicator_category

ORDER_TIES = ["record_id"]

# Day counts: 365 for simple annualised percent growth, 365.25 for years of elapsed time.
DAYS_PER_YEAR_SIMPLE = 365.0
DAYS_PER_YEAR = 365.25


def forward_fill(cleaned: DataFrame, value: str = "value_numeric", name: str = "value_filled") -> DataFrame:
    """Carry the last known value forward within each series; rows with a null key get null."""
    return scan.forward_fill(cleaned, SERIES_KEYS, "observation_date", ORDER_TIES, value, name)


def interpolate(cleaned: DataFrame, value: str = "value_numeric", name: str = "value_interpolated") -> DataFrame:
    """Linear fill of null observation values by row position between known neighbours."""
    obs = (cleaned.where(F.col("record_type") == "observation")
           .dropna(subset=["entity_code", "indicator_code", "observation_date"])
           .select("record_id", *SERIES_KEYS, "observation_date", value))
    return scan.interpolate_by_position(obs, SERIES_KEYS, "observation_date", ORDER_TIES, value, name)


def _standardized(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` less its series' mean, over the sample deviation; null for a series of equal values.

    Deviations merged from several partitions can be above 0 for equal values, so the range decides.
    """
    stats = df.where(F.col(value).isNotNull()).groupBy(*SERIES_KEYS).agg(
        (F.max(value) > F.min(value)).alias("_varies"), F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_std"))
    z = F.when(F.col("_varies"), (F.col(value) - F.col("_mean")) / F.col("_std"))
    return df.join(stats, on=SERIES_KEYS, how="left").withColumn(name, z).drop("_varies", "_mean", "_std")


def zscore(points: DataFrame, value: str = "value_numeric", name: str = "value_normalized") -> DataFrame:
    """(value - series mean) / series sample deviation; null for a zero or undefined deviation."""
    return _standardized(points, value, name)


def _with_previous_point(points: DataFrame) -> DataFrame:
    prev = scan.previous_row(points, SERIES_KEYS, "observation_date", ORDER_TIES,
                             ["observation_date", "value_numeric"], name="_prev")
    return prev.where(F.col("_prev").isNotNull())


def growth_metrics(points: DataFrame) -> DataFrame:
    """Step change, percent change and simple annualised percent change from the previous point."""
    x = _with_previous_point(points)
    prev_v, prev_d = F.col("_prev.value_numeric"), F.col("_prev.observation_date")
    absolute = F.col("value_numeric") - prev_v
    rate = F.when(prev_v != 0, 100.0 * absolute / prev_v)
    days = F.datediff("observation_date", prev_d)
    x = (x.withColumn("absolute_growth", absolute).withColumn("growth_rate", rate)
         .withColumn("days_between", days.cast("int")))
    annual = F.when((F.col("days_between") != 0) & F.col("growth_rate").isNotNull(),
                    F.col("growth_rate") * DAYS_PER_YEAR_SIMPLE / F.col("days_between"))
    return x.withColumn("annualized_growth", annual).drop("_prev")


def period_growth(points: DataFrame) -> DataFrame:
    """Per step: 'yyyy-yyyy' period, start and end values, change, yearly rate; and the series mean rate."""
    x = _with_previous_point(points)
    prev_v, prev_d = F.col("_prev.value_numeric"), F.col("_prev.observation_date")
    days = F.datediff("observation_date", prev_d)
    change = F.col("value_numeric") - prev_v
    x = x.select(
        "record_id", *SERIES_KEYS,
        F.concat_ws("-", F.year(prev_d).cast("string"), F.year("observation_date").cast("string")).alias("period"),
        prev_v.alias("start_value"), F.col("value_numeric").alias("end_value"), change.alias("change"),
        F.when(days == 0, F.lit(0.0)).otherwise(change / (days / DAYS_PER_YEAR)).alias("annual_rate"),
    )
    means = x.groupBy(*SERIES_KEYS).agg(F.avg("annual_rate").alias("mean_annual_rate"))
    return x.join(means, on=SERIES_KEYS, how="inner")


def time_series_panel(points: DataFrame, codes=None) -> DataFrame:
    """Dense (entity, date, code) panel: mean per date, forward then backward filled along dates.

    The grid is the entity's distinct dates times its codes.  Dates per entity
    are bounded by the calendar, so the fill windows over ``(entity, code)``
    stay small whatever the number of rows.
    """
    if codes:
        points = points.where(F.col("indicator_code").isin(*codes))
    raw = points.groupBy("entity_code", "observation_date", "indicator_code").agg(
        F.avg("value_numeric").alias("raw"))
    dates = raw.select("entity_code", "observation_date").distinct()
    entity_codes = raw.select("entity_code", "indicator_code").distinct()
    grid = dates.join(entity_codes, on="entity_code", how="inner")
    dense = grid.join(raw, on=["entity_code", "observation_date", "indicator_code"], how="left")
    w = Window.partitionBy("entity_code", "indicator_code")
    fwd = w.orderBy("observation_date").rowsBetween(Window.unboundedPreceding, 0)
    bwd = w.orderBy(F.col("observation_date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (dense.withColumn("_ffill", F.last("raw", ignorenulls=True).over(fwd))
            .withColumn("_bfill", F.last("raw", ignorenulls=True).over(bwd))
            .select("entity_code", "observation_date", "indicator_code",
                    F.coalesce("_ffill", "_bfill").alias("value")))


def prepare_analysis_dataset(cleaned: DataFrame) -> DataFrame:
    """Analysis-ready records: forward-filled values, standard names and categories, z-scores, calendar parts."""
    filled = forward_fill(cleaned.select("record_id", "record_type", *SERIES_KEYS, "indicator", "observation_date",
                                         "value_numeric", "confidence"), name="_filled")
    out = (_standardized(filled, "_filled", "value_normalized")
           .withColumn("value_numeric", F.col("_filled"))
           .withColumn("indicator", squeeze_spaces("indicator"))
           .withColumn("indicator_category", indicator_category()))
    out = calendar_features(out)
    return out.select("record_id", "record_type", "entity_code", "indicator_code", "indicator",
                      "indicator_category", "observation_date", "value_numeric", "value_normalized",
                      "confidence", "year", "month", "quarter")
