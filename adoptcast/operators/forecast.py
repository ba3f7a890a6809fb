"""Monthly forecasts with event effects, intervals, scenarios, milestones and target gaps.

The selected trend of every series is projected to each month end of the
forecast years.  Event effects are summed per event date and lag first, so a
series with very many events is small, and then over the same month grid.  The
range condition "every event on or before the month" never becomes a range join.
Trends and effects meet as one row per series, and become a row for each month
and scenario only after that join, so no shuffle carries monthly rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, functions as F

from adoptcast.functions.curves import response, sigmoid_effect
from adoptcast.operators.records import SERIES_KEYS
from adoptcast.operators.trend import DAYS_PER_YEAR, annual_growth, predict

DEFAULT_YEARS = (2025, 2026, 2027)
DAYS_PER_MONTH = 30.44
Z_95 = 1.959964  # two-sided 95% normal quantile
MILESTONE_LEVELS = (50, 60, 70, 80)

# Built-in scenarios: (name, magnitude factor, lag factor, events applied).
SCENARIOS = (("optimistic", 1.25, 0.75, True), ("base", 1.0, 1.0, True), ("pessimistic", 0.75, 1.25, False))


def _clip(c: Column, low: float = 0.0, high: float = 100.0) -> Column:
    # least/greatest skip nulls, so a null stays null explicitly.
    return F.when(c.isNotNull(), F.least(F.lit(high), F.greatest(F.lit(low), c)))


def month_end_dates(years=DEFAULT_YEARS) -> list:
    """Month ends from January of the first year to December of the last, as dates."""
    out = []
    for y in range(min(years), max(years) + 1):
        for m in range(1, 13):
            nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
            out.append(nxt - _dt.timedelta(days=1))
    return out


def month_ends(years=DEFAULT_YEARS) -> Column:
    """The forecast month ends as a literal array (computed from the years, not from data)."""
    return F.array(*[F.lit(d) for d in month_end_dates(years)])


def base_forecast(best: DataFrame, years=DEFAULT_YEARS, also=()) -> DataFrame:
    """The selected trend at every month end of the forecast years (no clipping); ``also`` names columns to pass on."""
    x = best.select(*SERIES_KEYS, "model_type", "alpha", "beta", "first_date", *also,
                    F.explode(month_ends(years)).alias("month_end"))
    t = F.datediff("month_end", "first_date") / DAYS_PER_YEAR
    return x.select(*SERIES_KEYS, "month_end", "model_type",
                    predict(F.col("model_type"), F.col("alpha"), F.col("beta"), t).alias("base"), *also)


def scenario_parameters(estimates: DataFrame, scenarios=SCENARIOS) -> DataFrame:
    """Each estimate scaled per scenario, always from the original magnitude and lag."""
    sc = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(float(mf)).alias("mf"), F.lit(float(lf)).alias("lf"),
                            F.lit(inc).alias("include_events")) for n, mf, lf, inc in scenarios])
    x = estimates.withColumn("_s", F.explode(sc))
    return x.select("event_id", "indicator_code", F.col("_s.scenario").alias("scenario"),
                    (F.col("magnitude") * F.col("_s.mf")).alias("magnitude"),
                    (F.col("lag_months") * F.col("_s.lf")).alias("lag_months"),
                    F.col("_s.include_events").alias("include_events"))


def scaled_parameters(params: DataFrame, magnitude_scale: float = 1.0, signed: bool = False) -> DataFrame:
    """Impact parameters with their magnitudes times ``magnitude_scale``: 100 makes fractions percentage points.

    With ``signed`` an effect counts as negative when its pair has a direction other than positive.
    """
    m = F.col("magnitude") * F.lit(float(magnitude_scale))
    if signed:
        m = F.when(F.coalesce(F.col("direction"), F.lit("positive")) == "positive", m).otherwise(-m)
    return params.withColumn("magnitude", m)


def dated_effects(params: DataFrame, events_by_id: DataFrame, series: DataFrame | None = None, by=(),
                  amounts=("magnitude",)) -> DataFrame:
    """The summed magnitudes of a series' events for each date, lag and response shape.

    ``params`` holds (event_id, indicator_code, lag_months, the amounts and maybe function_type); an event applies to
    its own entity's series of that indicator.  An effect is proportional to its magnitude, so events that share the
    rest are one row from here on, however many they are.  ``by`` names event columns that tell further rows apart.
    With ``series`` only parameters of these series count.
    """
    ev = events_by_id.where(F.col("entity_code").isNotNull()).select("event_id", "entity_code", "event_date", *by)
    shape = ["function_type"] if "function_type" in params.columns else []
    x = params.select("event_id", "indicator_code", "lag_months", *shape, *amounts).join(ev, on="event_id", how="inner")
    if series is not None:
        x = x.join(series.select(*SERIES_KEYS), on=SERIES_KEYS, how="left_semi")
    return x.groupBy(*SERIES_KEYS, *by, *shape, "event_date", "lag_months").agg(
        *[F.sum(a).alias(a) for a in amounts], F.count(F.lit(1)).alias("events"))


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to all shuffle partitions.

    Each row becomes many afterwards, so adaptive execution must not merge partitions by the size they have before.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def monthly_effects(dated: DataFrame, years=DEFAULT_YEARS, group=(), amounts=(("magnitude", "impact"),)) -> DataFrame:
    """Per (group, series), from ``dated_effects``: ``effects``, a map from each month end to the events started by then
    (``events_applied``) and their summed effect.

    Effects follow each row's ``function_type``, or a sigmoid without one.  A row adds to every month (0 before its
    event), so a series is here exactly when it has applicable events.  ``amounts`` pairs magnitudes with results.
    Rows that were dealt by series, or by group and series, are not shuffled again.
    """
    keys = [*group, *SERIES_KEYS]
    x = dated.withColumn("month_end", F.explode(month_ends(years)))
    x = x.withColumn("_t", F.datediff("month_end", "event_date") / DAYS_PER_MONTH)

    def effect(amount: str) -> Column:
        if "function_type" in dated.columns:
            return response(F.col("function_type"), F.col(amount), F.col("lag_months"), F.col("_t"))
        return sigmoid_effect(F.col(amount), F.col("lag_months"), F.col("_t"))

    monthly = x.groupBy(*keys, "month_end").agg(
        F.sum(F.when(F.col("_t") >= 0, F.col("events")).otherwise(0)).alias("events_applied"),
        *[F.sum(effect(amount)).alias(name) for amount, name in amounts])
    month = F.struct("month_end", F.struct("events_applied", *[name for _, name in amounts]))
    return monthly.groupBy(*keys).agg(F.map_from_entries(F.collect_list(month)).alias("effects"))


def _with_effects(base: DataFrame, results=(("impact", "forecast"),)) -> DataFrame:
    """``base`` plus each impact of its month in ``effects``, clipped to 0..100 where a series has applicable events."""
    x = base.withColumn("_now", F.col("effects")[F.col("month_end")])
    x = x.withColumn("events_applied", F.coalesce("_now.events_applied", F.lit(0)).cast("long"))
    for impact, name in results:
        x = x.withColumn(impact, F.coalesce(f"_now.{impact}", F.lit(0.0)))
        x = x.withColumn(name, F.when(F.col("_now").isNotNull(), _clip(F.col("base") + F.col(impact))).otherwise(F.col("base")))
    return x.drop("_now", "effects")


def apply_event_impacts(best: DataFrame, events_by_id: DataFrame, estimates: DataFrame,
                        years=DEFAULT_YEARS) -> DataFrame:
    """Base forecast plus the effects of started events, clipped to 0..100 where events apply."""
    eff = monthly_effects(_dealt(dated_effects(estimates, events_by_id, best), *SERIES_KEYS), years)
    base = base_forecast(_dealt(best, *SERIES_KEYS).join(eff, on=SERIES_KEYS, how="left"), years, ("effects",))
    return _with_effects(base).select(*SERIES_KEYS, "month_end", "base", "events_applied", "impact", "forecast")


def stored_parameter_forecasts(best: DataFrame, events_by_id: DataFrame, params: DataFrame,
                               years=DEFAULT_YEARS) -> DataFrame:
    """Base forecast plus event effects by stored parameters, each pair with its own response shape.

    ``params`` comes from ``impact.stored_parameters``.  ``impact`` and ``forecast`` take magnitudes as stored, that is
    as fractions; ``impact_points`` and ``forecast_points`` as signed percentage points.
    In place of trends ``best`` may hold a base forecast, with ``month_end`` and ``base``.
    """
    both = scaled_parameters(params.withColumn("stored", F.col("magnitude")), 100.0, signed=True)
    dated = _dealt(dated_effects(both, events_by_id, best, amounts=("stored", "magnitude")), *SERIES_KEYS)
    eff = monthly_effects(dated, years, amounts=(("stored", "impact"), ("magnitude", "impact_points")))
    base = _dealt(best, *SERIES_KEYS).join(eff, on=SERIES_KEYS, how="left")
    if "month_end" not in best.columns:
        base = base_forecast(base, years, ("effects",))
    return _with_effects(base, (("impact", "forecast"), ("impact_points", "forecast_points"))).select(
        *SERIES_KEYS, "month_end", "base", "events_applied", "impact", "forecast", "impact_points", "forecast_points")


def confidence_intervals(base: DataFrame, best: DataFrame, z: float = Z_95) -> DataFrame:
    """Constant band ``base ± z * rmse / sqrt(n)`` per series, clipped to 0..100."""
    m = best.select(*SERIES_KEYS, (F.lit(z) * F.col("rmse") / F.sqrt("n")).alias("margin"))
    x = base.join(m, on=SERIES_KEYS, how="inner")
    return x.select(*SERIES_KEYS, "month_end", "margin", _clip(F.col("base") - F.col("margin")).alias("lower"),
                    _clip(F.col("base") + F.col("margin")).alias("upper"))


def generate_forecast(best: DataFrame, events_by_id: DataFrame, estimates: DataFrame,
                      years=DEFAULT_YEARS, include_events: bool = True) -> DataFrame:
    """Monthly forecast per series: trend, event effects, interval around the trend, last observation.

    ``estimates`` are fresh estimates or stored parameters; the latter keep their response shapes.

    The interval margin and the last observation are per-series constants, so
    they ride along with each series' months from the selected trend; the only
    join is with the event effects, one row per series.
    """
    x = best.withColumn("_margin", F.lit(Z_95) * F.col("rmse") / F.sqrt("n"))
    constants = ("_margin", "last_value", "last_date")
    if include_events:
        eff = monthly_effects(_dealt(dated_effects(estimates, events_by_id, best), *SERIES_KEYS), years)
        x = _dealt(x, *SERIES_KEYS).join(eff, on=SERIES_KEYS, how="left")
        x = _with_effects(base_forecast(x, years, (*constants, "effects")))
    else:
        x = base_forecast(x, years, constants).withColumn("forecast", F.col("base"))
    return x.select(*SERIES_KEYS, "month_end", "model_type", "base", "forecast",
                    _clip(F.col("base") - F.col("_margin")).alias("lower"),
                    _clip(F.col("base") + F.col("_margin")).alias("upper"), "last_value", "last_date")


def forecast_rollup(forecast: DataFrame, value: str = "forecast") -> DataFrame:
    """Yearly (quarter null) and quarterly mean, min and max of the monthly values."""
    x = forecast.withColumn("year", F.year("month_end")).withColumn("quarter", F.quarter("month_end"))
    g = x.groupingSets([[*SERIES_KEYS, "year"], [*SERIES_KEYS, "year", "quarter"]], *SERIES_KEYS, "year", "quarter")
    return g.agg(F.avg(value).alias("mean"), F.min(value).alias("min"), F.max(value).alias("max"))


def scenario_forecasts(best: DataFrame, events_by_id: DataFrame, estimates: DataFrame,
                       years=DEFAULT_YEARS, scenarios=SCENARIOS) -> DataFrame:
    """Monthly forecast per scenario from one trend fit; a scenario without events equals the trend."""
    names = F.array(*[F.lit(n) for n, *_ in scenarios])
    scaled = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(float(m)).alias("m"), F.lit(float(lag)).alias("lag"))
                       for n, m, lag, events in scenarios if events])
    dated = _dealt(dated_effects(estimates, events_by_id, best), *SERIES_KEYS).withColumn("_s", F.explode(scaled)).withColumns({
        "scenario": F.col("_s.scenario"), "magnitude": F.col("magnitude") * F.col("_s.m"),
        "lag_months": F.col("lag_months") * F.col("_s.lag")})
    eff = monthly_effects(dated, years, group=("scenario",)).groupBy(*SERIES_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("scenario", "effects"))).alias("effects"))
    base = base_forecast(_dealt(best, *SERIES_KEYS).join(eff, on=SERIES_KEYS, how="left"), years, ("effects",))
    based = base.withColumn("scenario", F.explode(names)).withColumn("effects", F.col("effects")[F.col("scenario")])
    return _with_effects(based).select(*SERIES_KEYS, "scenario", "month_end", "base", "forecast")


REQUEST_COPIES = 64  # parts of the trends that meet the requests side by side


def custom_scenario(best: DataFrame, events_by_id: DataFrame, estimates: DataFrame, requests: DataFrame,
                    years=DEFAULT_YEARS) -> DataFrame:
    """Monthly forecasts under caller-defined scenarios (factors, events on or off, categories).

    Events are summed per series, date, lag and category first, so what requests meet does not grow with
    the events of a day.  They meet on an equi-join of a category key: a request lists its categories, or
    '*' for all; an event offers its category and '*'.  Trends
    are dealt into ``REQUEST_COPIES`` parts by series and each part joins its
    own copy of the requests, so any number of either is spread over tasks.
    """
    req = requests.select("scenario_id", "impact_factor", "lag_factor", "include_events", "categories")
    req_keys = (req.where(F.col("include_events"))
                .select("scenario_id", "impact_factor", "lag_factor",
                        F.explode(F.coalesce(F.array_distinct("categories"), F.array(F.lit("*")))).alias("_cat")))
    keys = ["scenario_id", *SERIES_KEYS]
    # Request categories are made distinct, so each event meets a request at most once.
    met = (dated_effects(estimates, events_by_id, best, by=("category",))
           .withColumn("_cat", F.explode(F.array_compact(F.array(F.col("category"), F.lit("*")))))
           .join(req_keys, on="_cat", how="inner")
           .withColumns({"magnitude": F.col("magnitude") * F.col("impact_factor"),
                         "lag_months": F.col("lag_months") * F.col("lag_factor")}))
    # Summed over categories before every row becomes a row for each month.
    dated = _dealt(met, *keys).groupBy(*keys, "event_date", "lag_months").agg(
        F.sum("magnitude").alias("magnitude"), F.sum("events").alias("events"))
    eff = monthly_effects(dated, years, group=("scenario_id",))
    copies = req.select("scenario_id", F.explode(F.sequence(F.lit(0), F.lit(REQUEST_COPIES - 1))).alias("_part"))
    asked = (best.withColumn("_part", F.pmod(F.xxhash64(*SERIES_KEYS), F.lit(REQUEST_COPIES)).cast("int"))
             .join(copies, on="_part", how="inner").drop("_part"))
    base = base_forecast(_dealt(asked, *keys).join(eff, on=keys, how="left"), years, ("scenario_id", "effects"))
    return _with_effects(base).select("scenario_id", *SERIES_KEYS, "month_end", "base", "events_applied", "forecast")


def scenario_yearly(scen: DataFrame) -> DataFrame:
    """Yearly mean forecast per series, scenario and year (long form)."""
    return scen.groupBy(*SERIES_KEYS, "scenario", F.year("month_end").alias("year")).agg(
        F.avg("forecast").alias("mean"))


def scenario_comparison(scen: DataFrame, best: DataFrame) -> DataFrame:
    """Yearly scenario means side by side, spread, 'P - O%' label, model and yearly growth."""
    wide = (scenario_yearly(scen).groupBy(*SERIES_KEYS, "year")
            .pivot("scenario", [n for n, *_ in SCENARIOS]).agg(F.first("mean")))
    b = best.select(*SERIES_KEYS, "model_type",
                    annual_growth(F.col("model_type"), F.col("beta")).alias("annual_growth"))
    label = F.format_string("%.1f - %.1f%%", F.bround("pessimistic", 1), F.bround("optimistic", 1))
    return (wide.join(b, on=SERIES_KEYS, how="inner")
            .select(*SERIES_KEYS, "year", "model_type", "annual_growth", "optimistic", "base", "pessimistic",
                    (F.col("optimistic") - F.col("pessimistic")).alias("spread"), label.alias("range_label")))


def milestones(forecast: DataFrame, levels=MILESTONE_LEVELS, value: str = "forecast") -> DataFrame:
    """First month end at which each series' forecast reaches each level ('yyyy-MM'); unreached omitted."""
    x = forecast.withColumn("level", F.explode(F.array(*[F.lit(int(v)) for v in levels])))
    g = (x.where(F.col(value) >= F.col("level")).groupBy(*SERIES_KEYS, "level")
         .agg(F.min("month_end").alias("_first")))
    return g.select(*SERIES_KEYS, "level", F.date_format("_first", "yyyy-MM").alias("month"),
                    F.lit("base").alias("scenario"))


def impact_decomposition(best: DataFrame, events_by_id: DataFrame, estimates: DataFrame,
                         at_date: str = "2027-12-31") -> DataFrame:
    """Each applicable event's own sigmoid contribution to a series at ``at_date``."""
    at = F.lit(at_date).cast("date")
    ev = events_by_id.where(F.col("entity_code").isNotNull()).select("event_id", "entity_code", "event_name",
                                                                      "event_date")
    x = (estimates.select("event_id", "indicator_code", "magnitude", "lag_months")
         .join(ev, on="event_id", how="inner")
         .join(best.select(*SERIES_KEYS), on=SERIES_KEYS, how="left_semi")
         .where(F.col("event_date") <= at))
    months = F.datediff(at, "event_date") / DAYS_PER_MONTH
    return x.select(*SERIES_KEYS, "event_id", "event_name", months.alias("months_since"),
                    sigmoid_effect(F.col("magnitude"), F.col("lag_months"), months).alias("contribution"))


def uncertainty_summary(forecast: DataFrame) -> DataFrame:
    """Yearly means of forecast and bounds, interval width and width relative to the mean."""
    g = forecast.groupBy(*SERIES_KEYS, F.year("month_end").alias("year")).agg(
        F.avg("forecast").alias("mean_forecast"), F.avg("lower").alias("mean_lower"),
        F.avg("upper").alias("mean_upper"))
    width = F.col("mean_upper") - F.col("mean_lower")
    return g.withColumn("width", width).withColumn(
        "relative_width", F.when(F.col("mean_forecast") > 0, 100.0 * width / F.col("mean_forecast"))
        .otherwise(F.lit(0.0)))


def target_gap(targets: DataFrame, scen: DataFrame, best: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Forecast minus each target per scenario; past the horizon the forecast is extended straight."""
    first_year, final_year = min(years), max(years)
    yearly = scenario_yearly(scen)
    t = (targets.select("record_id", *SERIES_KEYS, F.year("observation_date").alias("target_year"),
                        F.col("value_numeric").alias("target_value"))
         .where(F.col("target_year") >= first_year))
    t = t.join(best.select(*SERIES_KEYS, "last_value", F.year("last_date").alias("last_year")),
               on=SERIES_KEYS, how="inner")
    t = t.withColumn("scenario", F.explode(F.array(*[F.lit(n) for n, *_ in SCENARIOS])))
    # All years of a series in one row, so that the forecasts are derived and joined once.
    means = yearly.groupBy(*SERIES_KEYS, "scenario").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "mean"))).alias("_means"))
    x = t.join(means, on=[*SERIES_KEYS, "scenario"], how="inner")
    f, last, ly = F.col("_means")[F.lit(final_year)], F.col("last_value"), F.col("last_year")
    extended = F.when(ly != final_year, f + (f - last) / (F.lit(final_year) - ly)
                      * (F.col("target_year") - F.lit(final_year)))
    projected = F.when(F.col("target_year") <= final_year, F.col("_means")[F.col("target_year")]).otherwise(extended)
    gap = projected - F.col("target_value")
    return x.select("record_id", "scenario", *SERIES_KEYS, "target_year", "target_value",
                    projected.alias("projected"), gap.alias("gap"),
                    F.when(gap >= 0, "Above target").when(gap < 0, "Below target").alias("status"))


def growth_from_baseline(rollup: DataFrame, summary: DataFrame) -> DataFrame:
    """Yearly forecast mean minus the latest observed value of each series."""
    yearly = rollup.where(F.col("quarter").isNull()).select(*SERIES_KEYS, "year", F.col("mean").alias("forecast_mean"))
    return (yearly.join(summary.select(*SERIES_KEYS, "latest_value"), on=SERIES_KEYS, how="inner")
            .withColumn("growth", F.col("forecast_mean") - F.col("latest_value")))


def target_outlook(comparison: DataFrame, final_year: int = 2027, exceed: float = 60.0,
                   approach: float = 55.0) -> DataFrame:
    """Final-year base mean against policy thresholds."""
    b = F.col("base")
    return (comparison.where(F.col("year") == final_year)
            .select(*SERIES_KEYS, b.alias("base_mean"),
                    F.when(b >= exceed, "exceeds target").when(b >= approach, "approaches target")
                    .otherwise("needs intervention").alias("outlook")))


def forecast_all(target_series: DataFrame, forecast: DataFrame) -> DataFrame:
    """Forecast rows of every target series; a series that cannot be fitted gets one error row.

    One left join from the target series: a series without forecast rows
    comes through once with null months and values, which is its error row.
    """
    fc = forecast.select(*SERIES_KEYS, "month_end", "model_type", "forecast", "lower", "upper")
    x = target_series.select(*SERIES_KEYS).join(fc, on=SERIES_KEYS, how="left")
    return x.withColumn("error", F.when(F.col("month_end").isNull(), F.lit("insufficient data")))


def base_scenario(scen: DataFrame) -> DataFrame:
    """The monthly forecast among the scenarios: the one with unscaled event effects."""
    return scen.where(F.col("scenario") == "base").drop("scenario")


def forecast_report(scen: DataFrame, best: DataFrame, final_year: int = 2027) -> DataFrame:
    """One nested row per series of ``best``: model, yearly scenario means, base milestones, outlook.

    The nested arrays are bounded by the forecast years and milestone levels.
    """
    comp = scenario_comparison(scen, best)
    yearly = (comp.groupBy(*SERIES_KEYS)
              .agg(F.array_sort(F.collect_list(F.struct(F.col("year").cast("int").alias("year"), "optimistic",
                                                        "base", "pessimistic"))).alias("yearly")))
    ms = (milestones(base_scenario(scen)).groupBy(*SERIES_KEYS)
          .agg(F.array_sort(F.collect_list(F.struct(F.col("level").cast("int").alias("level"), "month")))
               .alias("milestones")))
    outlook = target_outlook(comp, final_year).select(*SERIES_KEYS, "outlook")
    models = best.select(*SERIES_KEYS, "model_type")
    return (models.join(yearly, on=SERIES_KEYS, how="left")
            .join(ms, on=SERIES_KEYS, how="left")
            .join(outlook, on=SERIES_KEYS, how="left")
            .withColumn("milestones", F.coalesce("milestones", F.array().cast(
                "array<struct<level:int,month:string>>")))
            .select(*SERIES_KEYS, "model_type", "yearly", "milestones", "outlook"))


def series_overview(summary: DataFrame, best: DataFrame, comparison: DataFrame, stones: DataFrame,
                    outlook: DataFrame, final_year: int = 2027) -> DataFrame:
    """One row per series: history, chosen trend, final-year base and spread, milestones, outlook."""
    comp = comparison.where(F.col("year") == final_year).select(
        *SERIES_KEYS, F.col("base").alias(f"base_{final_year}"), F.col("spread").alias(f"spread_{final_year}"))
    counts = stones.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("milestones_reached"))
    return (summary.select(*SERIES_KEYS, "points", "latest_date", "latest_value", "annual_growth")
            .join(best.select(*SERIES_KEYS, "model_type", "rmse"), on=SERIES_KEYS, how="left")
            .join(comp, on=SERIES_KEYS, how="left")
            .join(counts, on=SERIES_KEYS, how="left")
            .join(outlook.select(*SERIES_KEYS, "outlook"), on=SERIES_KEYS, how="left")
            .withColumn("milestones_reached", F.coalesce("milestones_reached", F.lit(0)).cast("long")))


def bottom_up_forecasts(forecast: DataFrame, entities: DataFrame) -> DataFrame:
    """Yearly forecasts of regions and nations built from their districts', weighted by adult population, beside their own.

    Districts without a known population count as ``unweighted`` and stay out of the mean.  The national sums are taken
    from the regional ones, so the districts are shuffled once.
    """
    key = ["indicator_code", "year"]
    yearly = forecast.groupBy(*SERIES_KEYS, F.year("month_end").alias("year")).agg(F.avg("forecast").alias("own_forecast"))
    level, people = F.col("level"), F.col("adult_population")
    weight = F.when(people > 0, people.cast("double"))
    districts = entities.where(level == "district").select("entity_code", "parent_code", weight.alias("_w"))
    regional = yearly.join(districts, on="entity_code", how="inner").groupBy("parent_code", *key).agg(
        F.count(F.lit(1)).alias("districts"), F.count_if(F.col("_w").isNull()).alias("unweighted"),
        F.sum(F.col("_w") * F.col("own_forecast")).alias("_wf"), F.sum("_w").alias("_w"))
    national = regional.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("districts", "unweighted", "_wf", "_w")])
    nations = entities.where(level == "national").agg(F.collect_list("entity_code"))
    areas = regional.withColumnRenamed("parent_code", "entity_code").join(
        entities.where(level == "region").select("entity_code"), on="entity_code", how="inner").unionByName(
        national.withColumn("entity_code", F.explode(nations.scalar())))
    x = areas.join(yearly, on=["entity_code", *key], how="left").withColumn("bottom_up", F.try_divide("_wf", "_w"))
    return x.select("entity_code", *key, "districts", "unweighted", "bottom_up", "own_forecast",
                    (F.col("bottom_up") - F.col("own_forecast")).alias("difference"))
