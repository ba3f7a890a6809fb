"""Tests of trends on data they were not fitted on: each year against its past, forecasts
as they stood in earlier years, and each event's aftermath."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from adoptcast.operators import scan, trend
from adoptcast.operators.forecast import month_ends
from adoptcast.operators.records import SERIES_KEYS, observation_points
from adoptcast.sources.records import normalize_rows

LEAST_POINTS = 3
VINTAGES = (2020, 2021, 2022, 2023, 2024, 2025)
FORECAST_YEAR = 2027
DAYS_AFTER = ((1, 1, 365), (2, 366, 730), (3, 731, 1095))  # year after an event, first and last day


def forecast_backtest(points: DataFrame) -> DataFrame:
    """Error of the trend fitted before each year on that year's points, per series and year.

    A window that runs over the years of a series sums up what came before each of them, so no point is summed once for
    each later year.  The fits of a series are then a list, one for each of its years, beside every point: points meet
    the fits of their own and later years without a join, and are shuffled once.
    """
    fold = [*SERIES_KEYS, "year"]
    series = Window.partitionBy(*SERIES_KEYS)
    by_year = series.orderBy("_own")
    own = points.repartition(*SERIES_KEYS).withColumn("_own", F.year("observation_date"))
    marked = own.withColumn("_first", F.coalesce(F.lag("_own").over(by_year) < F.col("_own"), F.lit(True)))
    past = by_year.rangeBetween(Window.unboundedPreceding, -1)
    x = trend.with_status(trend.with_moments(marked, over=past, also=("_own", "_first")))
    # Per fit: what tells it apart, and its coefficients.
    of_fit = ("n", "first_date", "last_value", "exp_status", "lgt_model")
    fit = F.struct(F.col("_own").alias("year"), *of_fit, *[f"{p}_{c}" for p in trend.MODELS for c in ("alpha", "beta")])
    fits = F.collect_list(F.when(F.col("_first") & (F.col("lin_status") == "ok"), fit)).over(series)
    x = x.select(*SERIES_KEYS, "_own", "observation_date", "value_numeric", fits.alias("_fits"))
    x = x.select(*SERIES_KEYS, "_own", "observation_date", "value_numeric", F.inline("_fits")).where("year >= _own")
    v, t, tested = F.col("value_numeric"), trend.years_since_first(), F.col("year") == F.col("_own")
    sums = [F.count_if(tested).alias("test_points"), F.avg(F.when(tested, F.abs(v - F.col("last_value")))).alias("naive_mae")]
    for p, model in trend.MODELS.items():
        e = v - trend.predict(F.lit(model), F.col(f"{p}_alpha"), F.col(f"{p}_beta"), t)
        sums += [F.sqrt(F.avg(F.when(~tested, e * e))).alias(f"{p}_rmse"), F.avg(F.when(tested, F.abs(e))).alias(f"{p}_test_mae"),
                 F.sqrt(F.avg(F.when(tested, e * e))).alias(f"{p}_test_rmse"), F.avg(F.when(tested, e)).alias(f"{p}_bias")]
    return x.groupBy(*fold, *of_fit).agg(*sums).withColumn("_b", trend.best_model(("test_mae", "test_rmse", "bias"))).select(
        *fold, F.col("n").alias("train_points"), "test_points", "_b.model_type", F.col("_b.test_mae").alias("mae"),
        F.col("_b.test_rmse").alias("rmse"), "_b.bias", "naive_mae")


def known_points(raw: DataFrame, vintages=VINTAGES) -> DataFrame:
    """The series points as known at the end of each year, in ``vintage``, from the records as delivered.

    Of each record the latest delivery by then (UTC) counts.  It stays in force until the year of the next one, so a
    delivery is cleaned once and its point repeated at most once for each vintage, after points are dealt by series.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    w = Window.partitionBy("record_id").orderBy("ingested_at")
    dated = raw.withColumn("_from", F.year(day)).where(F.col("_from") <= max(vintages))
    last = dated.withColumn("_until", F.coalesce(F.lead("_from").over(w) - 1, F.lit(max(vintages)))).where("_from <= _until")
    valid = normalize_rows(last, also=("_from", "_until")).where(F.col("reason").isNull())
    in_force = F.filter(F.array(*[F.lit(v) for v in vintages]), lambda v: v.between(F.col("_from"), F.col("_until")))
    points = observation_points(valid, ("_from", "_until")).repartition(*SERIES_KEYS)
    return points.withColumn("vintage", F.explode(in_force)).drop("_from", "_until")


def forecast_revisions(points: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Each series' forecast of one year as it stood at every vintage of ``known_points``, and its change since the one before."""
    keys = [*SERIES_KEYS, "vintage"]
    best = trend.select_best_trend(trend.fit_all(points, keys), keys)
    months = F.transform(month_ends((year,)), lambda day: trend.predict(
        F.col("model_type"), F.col("alpha"), F.col("beta"), F.datediff(day, "first_date") / trend.DAYS_PER_YEAR))
    mean = F.aggregate(months, F.lit(0.0), lambda total, v: total + v) / F.size(months)
    w = Window.partitionBy(*SERIES_KEYS).orderBy("vintage")
    return best.select(*keys, F.col("n").alias("points"), "model_type", mean.alias("forecast")).withColumn(
        "revision", F.round(F.col("forecast") - F.lag("forecast").over(w), 4))


def departures(events_by_id: DataFrame, points: DataFrame) -> DataFrame:
    """Mean departure of each series from its earlier straight line, per event date and year after it.

    Points are summed per day and event days join them as rows without points; range frames
    over the days then give the sums before and after each event.  A series never has more rows
    than the calendar has days, however many points and events it has.
    """
    day, v = F.datediff("observation_date", F.lit("1970-01-01").cast("date")), F.col("value_numeric")
    series = points.groupBy(*SERIES_KEYS).agg(F.min(day).alias("_d0"), F.avg(v).alias("_v0"))
    dates = events_by_id.where(F.col("entity_code").isNotNull()).select(
        "entity_code", F.datediff("event_date", F.lit("1970-01-01").cast("date")).alias("day")).distinct()
    # Sums are taken around each series' first day and mean value, which keeps them accurate.
    centred = points.join(series, on=SERIES_KEYS, how="inner").withColumn("day", day).select(
        *SERIES_KEYS, "day", (F.col("day") - F.col("_d0")).cast("double").alias("t"), (v - F.col("_v0")).alias("v"))
    daily = centred.groupBy(*SERIES_KEYS, "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("t"), F.sum("v").alias("v"),
        F.sum(F.col("t") * F.col("t")).alias("tt"), F.sum(F.col("t") * F.col("v")).alias("tv"))
    marks = series.select(*SERIES_KEYS).join(dates, on="entity_code", how="inner").withColumn("_event", F.lit(True))
    x = daily.unionByName(marks, allowMissingColumns=True)
    w = Window.partitionBy(*SERIES_KEYS).orderBy("day")
    past = w.rangeBetween(Window.unboundedPreceding, -1)
    x = x.select(
        *SERIES_KEYS, "day", "_event", *[F.sum(c).over(past).alias(c) for c in ("n", "t", "v", "tt", "tv")],
        (F.max(F.when(F.col("n") > 0, F.col("day"))).over(past)
         > F.min(F.when(F.col("n") > 0, F.col("day"))).over(past)).alias("_two_dates"),
        F.array(*[F.struct(F.lit(k).alias("year_after"), *[
            F.sum(c).over(w.rangeBetween(a, b)).alias(c) for c in ("n", "t", "v")]) for k, a, b in DAYS_AFTER]).alias("_after"))
    x = x.where(F.col("_event") & (F.col("n") >= LEAST_POINTS) & F.col("_two_dates"))
    n = F.col("n")
    slope = (F.col("tv") - F.col("t") * F.col("v") / n) / (F.col("tt") - F.col("t") * F.col("t") / n)
    x = x.withColumn("_slope", slope).withColumn("a", F.explode("_after")).where(F.col("a.n") > 0)
    effect = (F.col("a.v") / F.col("a.n") - F.col("v") / n) - F.col("_slope") * (F.col("a.t") / F.col("a.n") - F.col("t") / n)
    return x.select(*SERIES_KEYS, F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("event_date"),
                    F.col("a.year_after").alias("year_after"), effect.alias("effect"))


def event_study(events_by_id: DataFrame, points: DataFrame) -> DataFrame:
    """Exact median departure from the earlier trend, per event category, indicator and year after the event."""
    group = ["category", "indicator_code", "year_after"]
    # Events of one entity, category and date share their effects, so they are counted first.
    events = events_by_id.where(F.col("entity_code").isNotNull()).groupBy(
        "entity_code", "event_date", F.coalesce("category", F.lit("unknown")).alias("category")).agg(
        F.count(F.lit(1)).alias("events"))
    effects = (departures(events_by_id, points).join(events, on=["entity_code", "event_date"], how="inner")
               .groupBy(*group, "effect").agg(F.sum("events").alias("events")))
    placed = scan.running_total(effects, group, ["effect"], "events", "before")
    totals = placed.groupBy(*group).agg(F.sum("events").alias("total"))
    x = placed.join(totals, on=group, how="inner")

    def at(place):  # the effect at a 1-based place in the order of all effects
        return F.max(F.when((F.col("before") < place) & (place <= F.col("before") + F.col("events")), F.col("effect")))

    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return x.groupBy(*group, F.col("total").alias("events")).agg(((at(low) + at(high)) / 2).alias("median_effect")).select(
        *group, "events", "median_effect")
