"""Questions answered on the yearly means of the series: turning points, lead times and years without a survey.

A series has at most one row for each calendar year here, so windows over a series, or over all
codes of an entity, stay small however many observations there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from adoptcast.operators.records import SERIES_KEYS

LEAST_YEARS_A_SIDE = 3
DRIVER_PREFIXES = ("EN_", "INF_")
OUTCOMES = ("ACC_OWNERSHIP", "USG_DIGITAL_PAYMENT")
LAG_YEARS = (0, 1, 2, 3)
OWNERSHIP = "ACC_OWNERSHIP"
FOLDS = 5


def yearly_means(points: DataFrame) -> DataFrame:
    """Mean value of each series in every calendar year that it has points in."""
    return points.groupBy(*SERIES_KEYS, F.year("observation_date").alias("year")).agg(F.avg("value_numeric").alias("value"))


def growth_turning_points(points: DataFrame, events_by_id: DataFrame) -> DataFrame:
    """The year in which each series' growth changed most, and how many of its entity's events fell in that year.

    Each year that leaves enough years on both sides splits the series into two straight lines; the split with the
    smallest total squared error (9 decimals, ties to the earliest year) is the turning point.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    sides = {"before": w.rowsBetween(Window.unboundedPreceding, 0), "after": w.rowsBetween(1, Window.unboundedFollowing)}
    x = yearly_means(points).select(*SERIES_KEYS, "year", *[
        F.struct(F.count("value").over(side).alias("n"), F.regr_slope("value", "year").over(side).alias("slope"),
                 F.regr_sxx("value", "year").over(side).alias("sxx"), F.regr_syy("value", "year").over(side).alias("syy"),
                 F.regr_sxy("value", "year").over(side).alias("sxy")).alias(name) for name, side in sides.items()])
    splits = x.where((F.col("before.n") >= LEAST_YEARS_A_SIDE) & (F.col("after.n") >= LEAST_YEARS_A_SIDE))
    error = sum(F.greatest(F.lit(0.0), F.col(f"{s}.syy") - F.col(f"{s}.sxy") * F.col(f"{s}.sxy") / F.col(f"{s}.sxx")) for s in sides)
    chosen = splits.groupBy(*SERIES_KEYS).agg(F.min_by(
        F.struct("year", F.col("before.slope").alias("a"), F.col("after.slope").alias("b")),
        F.struct(F.round(error, 9), "year")).alias("s"))
    events = (events_by_id.where(F.col("entity_code").isNotNull())
              .groupBy("entity_code", F.year("event_date").alias("turning_year")).agg(F.count(F.lit(1)).alias("events")))
    # Rounded twice, so that the last bits of a sum do not decide a value halfway between two results.
    change = F.round(F.round(F.col("s.b") - F.col("s.a"), 9), 6)
    return (chosen.select(*SERIES_KEYS, F.col("s.year").alias("turning_year"), F.round("s.a", 6).alias("slope_before"),
                          F.round("s.b", 6).alias("slope_after"), change.alias("change"))
            .join(events, on=["entity_code", "turning_year"], how="left")
            .select(*SERIES_KEYS, "turning_year", "slope_before", "slope_after", "change",
                    F.when(F.col("change") < 0, "slowdown").when(F.col("change") > 0, "speed-up").otherwise("steady").alias("pattern"),
                    F.coalesce("events", F.lit(0)).cast("long").alias("events")))


def yearly_changes(points: DataFrame) -> DataFrame:
    """Change of each series' yearly mean from the calendar year before, where both years have one."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    follows = F.lag("year").over(w) == F.col("year") - 1
    return (yearly_means(points).withColumn("change", F.when(follows, F.round(F.col("value") - F.lag("value").over(w), 9)))
            .where(F.col("change").isNotNull()).select(*SERIES_KEYS, "year", "change"))


def enabler_lead_times(points: DataFrame, drivers=DRIVER_PREFIXES, outcomes=OUTCOMES, lags=LAG_YEARS) -> DataFrame:
    """How well the changes of each driver go with those of each outcome, the same year and some years later.

    All entities' pairs of changes count alike.  ``best`` marks the lag at which a driver and an outcome correlate most.
    """
    changes = yearly_changes(points)
    code = F.col("indicator_code")
    is_driver = F.lit(False)
    for prefix in drivers:
        is_driver = is_driver | code.startswith(prefix)
    led = (changes.where(is_driver).withColumn("lag_years", F.explode(F.array(*[F.lit(k) for k in lags])))
           .select("entity_code", code.alias("driver_code"), "lag_years", (F.col("year") + F.col("lag_years")).alias("year"),
                   F.col("change").alias("driver")))
    followed = changes.where(code.isin(*outcomes)).select("entity_code", "year", code.alias("outcome_code"), F.col("change").alias("outcome"))
    varies = (F.max("driver") > F.min("driver")) & (F.max("outcome") > F.min("outcome"))
    x = led.join(followed, on=["entity_code", "year"], how="inner").groupBy("driver_code", "outcome_code", "lag_years").agg(
        F.count(F.lit(1)).alias("pairs"), F.when(varies, F.corr("driver", "outcome")).alias("correlation"))
    order = Window.partitionBy("driver_code", "outcome_code").orderBy(F.round("correlation", 9).desc_nulls_last(), "lag_years")
    return x.withColumn("best", (F.row_number().over(order) == 1) & F.col("correlation").isNotNull())


def nowcast_ownership(values: DataFrame, code: str = OWNERSHIP) -> DataFrame:
    """Estimate of account ownership for every entity and year in which anything else was reported, from ``yearly_means``.

    The estimate starts from the straight line between the entity's nearest other surveys (before the first and after the
    last one, from the nearest) and adds a share of how far the entity's other indicators then were from their own
    straight line.  That share is learned from the surveys of other entities: entities are dealt into folds, and each fold
    uses what the other folds teach.  An entity without another survey gets the mean of the other entities in that year,
    or else that of its own other indicators.

    No estimate uses a value of its own entity and year whose code starts with ``code``, so it can fairly be compared with
    ``reported``.
    """
    own = values.where(F.col("indicator_code") == code).select("entity_code", "year", F.col("value").alias("reported"))
    # The movement of the other indicators: the mean of their changes, summed up over the years.
    w = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    others = (values.where(~F.col("indicator_code").startswith(code)).withColumn("_step", F.col("value") - F.lag("value").over(w))
              .groupBy("entity_code", "year").agg(F.avg("value").alias("level"), F.coalesce(F.avg("_step"), F.lit(0.0)).alias("step")))
    years = Window.partitionBy("entity_code").orderBy("year")
    x = others.join(own, on=["entity_code", "year"], how="full").withColumn(
        "moved", F.coalesce(F.sum("step").over(years.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0)))
    survey = F.when(F.col("reported").isNotNull(), F.struct("year", "reported", "moved"))
    x = (x.withColumn("p", F.last(survey, ignorenulls=True).over(years.rowsBetween(Window.unboundedPreceding, -1)))
         .withColumn("n", F.first(survey, ignorenulls=True).over(years.rowsBetween(1, Window.unboundedFollowing))))
    share = (F.col("year") - F.col("p.year")) / (F.col("n.year") - F.col("p.year"))

    def between(field: str):
        return F.coalesce(F.col(f"p.{field}") + share * (F.col(f"n.{field}") - F.col(f"p.{field}")), F.col(f"p.{field}"), F.col(f"n.{field}"))

    x = (x.withColumn("line", between("reported")).withColumn("lead", F.col("moved") - between("moved"))
         .withColumn("fold", F.pmod(F.xxhash64("entity_code"), F.lit(FOLDS)))
         .withColumn("inside", F.col("p").isNotNull() & F.col("n").isNotNull()))
    lesson = x.where(F.col("reported").isNotNull() & F.col("line").isNotNull()).groupBy("inside", "fold").agg(
        F.sum(F.col("lead") * (F.col("reported") - F.col("line"))).alias("xy"), F.sum(F.col("lead") * F.col("lead")).alias("xx"))
    # Each fold learns from all folds but itself; what it gives is dealt to the others.
    taught = (lesson.withColumn("to", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))).where(F.col("to") != F.col("fold"))
              .groupBy("inside", F.col("to").cast("long").alias("fold")).agg(F.try_divide(F.sum("xy"), F.sum("xx")).alias("weight")))
    in_year = own.groupBy("year").agg(F.sum("reported").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    rest = F.try_divide(F.col("_sum") - F.coalesce("reported", F.lit(0.0)), F.col("_n") - F.col("reported").isNotNull().cast("int"))
    estimate = F.coalesce(F.col("line") + F.coalesce("weight", F.lit(0.0)) * F.col("lead"), rest, F.col("level"))
    return (x.where(F.col("level").isNotNull()).join(taught, on=["inside", "fold"], how="left").join(in_year, on="year", how="left")
            .select("entity_code", "year", "reported", F.least(F.lit(100.0), F.greatest(F.lit(0.0), estimate)).alias("nowcast")))
