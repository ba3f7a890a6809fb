"""One job per named query: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables (``records.parquet``,
``evidence.parquet``, ...).  Jobs that also write a table, report or export
write it to a fresh folder under ``spark.checkpoint.dir`` and, where the
written form matters, return what reading it back gives.

Plans are lazy: a job builds one logical plan from the operators and Spark
optimises it as a whole (column pruning reaches the Parquet scan, filters are
pushed down, shuffles are shared).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from adoptcast.operators import (adoption, backtest, crosscheck, forecast as fc, impact, profile, records as rec,
                                 series, trend, yearly)
from adoptcast.schema import CLEAN_COLUMNS, CLEAN_RECORDS
from adoptcast.session import materialize, run_folder
from adoptcast.sources import parameter_store, records as src, tables, writers
from adoptcast.streaming import ingest as stream_ingest, refresh as stream_refresh

SERIES = rec.SERIES_KEYS


OBSERVED = ("observation",)
HAPPENED = ("event",)
LINKED = ("event", "impact_link")
ALL_BUT_TARGETS = ("observation", "event", "impact_link")
ALL_TYPES = tuple(rec.READ_COLUMNS)


class Inputs:
    """Inputs shared by the jobs of one data folder.

    Without ``types`` everything is one lazy plan, which suits jobs that use the
    cleaned records once.  A job whose plan branches names the record types it
    reads: their rows, with only the columns read of each type, are written once,
    partitioned by record type, and so are the small shared intermediates (events,
    estimates, fitted trends), so no branch recomputes them.  ``columns`` replaces the columns read.

    A ``CuratedFolder`` has cleaned records already: jobs read the record types they need from it and clean nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str | tables.CuratedFolder, types: tuple[str, ...] = (),
                 columns: tuple[str, ...] = ()):
        self.curated = self.shared = None
        if isinstance(data_dir, tables.CuratedFolder):
            data_dir, self.curated, self.shared = data_dir.tables, data_dir.records, data_dir.shared
        self.spark, self.data_dir, self.types, self.columns = spark, data_dir, types, columns

    def staged(self, df: DataFrame, name: str, partition_by=None) -> DataFrame:
        return materialize(df, self.spark, name, partition_by) if self.types else df

    def staged_for_all(self, build: Callable[[], DataFrame], name: str) -> DataFrame:
        """``build()`` written once: for this job or, where jobs share a curated folder, for all of them."""
        if self.shared is None or not self.types:
            return self.staged(build(), name)
        if name not in self.shared:
            self.shared[name] = self.staged(build(), name)
        return self.shared[name]

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return tables.records(self.spark, self.data_dir)

    @cached_property
    def cleaned(self) -> DataFrame:
        if self.curated:
            stored = src.read_curated(self.spark, self.curated)
            return stored.where(F.col("record_type").isin(*self.types)) if self.types else stored
        if not self.types:
            return src.clean_records(self.raw)
        # What a record's type does not need is left out before records are shuffled.
        columns = ("record_id", "record_type", *(self.columns or rec.columns_read(self.types)))
        raw = self.raw if self.columns else rec.only_read(self.raw, self.types)
        cleaned = src.clean_records(raw).where(F.col("record_type").isin(*self.types)).select(*columns)
        return self.staged(cleaned, "cleaned", ["record_type"])

    @cached_property
    def events(self) -> DataFrame:
        return rec.resolve_events(self.cleaned)

    @cached_property
    def events_by_id(self) -> DataFrame:
        return self.staged_for_all(lambda: rec.events_by_id(self.events), "events_by_id")

    @cached_property
    def points(self) -> DataFrame:
        """Observation points of series with at least two points."""
        return rec.extract_series(self.cleaned)

    @cached_property
    def linked(self) -> DataFrame:
        return impact.link_events(self.cleaned, self.events_by_id)

    @cached_property
    def estimates(self) -> DataFrame:
        return self.staged_for_all(
            lambda: impact.estimate_impacts(self.events_by_id, self.linked, self.table("evidence")), "estimates")

    @cached_property
    def fits(self) -> DataFrame:
        """Trends of every series with at least two points."""
        # Dealt first, so that points are shuffled without what the window derives from them.
        return self.staged_for_all(
            lambda: trend.fit_all(rec.observation_points(self.cleaned).repartition(*SERIES)).where("n >= 2"), "fits")

    @cached_property
    def best(self) -> DataFrame:
        return trend.select_best_trend(self.fits)

    @cached_property
    def forecast(self) -> DataFrame:
        return fc.generate_forecast(self.best, self.events_by_id, self.estimates)

    @cached_property
    def scenarios(self) -> DataFrame:
        return fc.scenario_forecasts(self.best, self.events_by_id, self.estimates)

    @cached_property
    def comparison(self) -> DataFrame:
        return fc.scenario_comparison(self.scenarios, self.best)

    @cached_property
    def history(self) -> DataFrame:
        pts = rec.observation_points(self.cleaned)
        return self.staged(impact.historical_impact(self.table("review_pairs"), self.events_by_id, pts), "history")

    @cached_property
    def validation(self) -> DataFrame:
        pairs = self.table("review_pairs").select("event_id", "indicator_code").distinct()
        est = impact.estimate_pairs(pairs, self.events_by_id, self.linked, self.table("evidence"))
        return impact.validate_impacts(self.history, est)

    @cached_property
    def composite(self) -> DataFrame:
        return impact.composite_impact(self.events_by_id, self.estimates)

    @cached_property
    def params(self) -> DataFrame:
        return impact.read_impact_params(self.table("param_files"))

    @cached_property
    def stored_parameters(self) -> DataFrame:
        return self.staged(impact.stored_parameters(impact.merge_impact_params(self.params), self.linked), "stored_parameters")

    @cached_property
    def correlations(self) -> DataFrame:
        return profile.correlation_matrix(self.points)

    @cached_property
    def targets(self) -> DataFrame:
        """Target records with a value and a date."""
        return (self.cleaned.where(F.col("record_type") == "target")
                .dropna(subset=["entity_code", "indicator_code", "value_numeric", "observation_date"]))

    @cached_property
    def targeted(self) -> DataFrame:
        """Selected trends of the series that have a target."""
        return self.best.join(rec.target_series(self.cleaned), on=SERIES, how="left_semi")


def _cols(df: DataFrame, names: str) -> DataFrame:
    return df.select(*names.split())


# ---------------------------------------------------------------- ingest and records

def ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, de-duplicate and quarantine raw records; return the curated table as written, by record type.

    The report of invalid codes goes to the same run folder.  Other jobs read the curated table when they are given
    ``CuratedFolder(data_dir, that folder)`` in place of ``data_dir``.
    """
    x = Inputs(spark, data_dir)
    out = run_folder(spark, "ingest_records")
    src.write_curated(x.raw, f"{out}/records")
    curated = src.read_curated(spark, f"{out}/records")
    writers.write_table(rec.validate_codes(curated, x.table("reference_codes")), f"{out}/invalid_codes")
    return curated


def clean_dates(spark, data_dir):
    """Observation and event dates parsed from raw text (bad text to null) with their years, per delivered row."""
    return rec.clean_dates(Inputs(spark, data_dir).raw)


def standardize_indicators(spark, data_dir):
    """Indicator names with white space squeezed and the category named by the code prefix."""
    return _cols(rec.standardize_indicators(Inputs(spark, data_dir).cleaned), "record_id indicator indicator_category")


def drop_incomplete(spark, data_dir):
    """Cleaned records that have an indicator code, a value and an observation date."""
    return _cols(rec.drop_incomplete(Inputs(spark, data_dir).cleaned),
                 "record_id record_type entity_code indicator_code value_numeric observation_date")


def validate_codes(spark, data_dir):
    """Values of coded fields missing from the valid code list, with counts and an example record; the report is written."""
    x = Inputs(spark, data_dir)
    folder = run_folder(spark, "validate_codes")
    writers.write_table(rec.validate_codes(x.cleaned, x.table("reference_codes")), folder)
    return spark.read.parquet(folder)


def validate_records(spark, data_dir):
    """Rows per missing or invalid record type as delivered; a missing required column is an error."""
    return rec.validate_records(Inputs(spark, data_dir).raw)


def records_of_type(spark, data_dir, record_type: str = "event"):
    """Cleaned records of one record type."""
    return _cols(rec.records_of_type(Inputs(spark, data_dir).cleaned, record_type),
                 "record_id record_type entity_code ingested_at")


def filter_by_pillar(spark, data_dir, pillar: str = "access"):
    """Cleaned records of one pillar (exact, case-sensitive match on the cleaned value)."""
    return _cols(rec.filter_by_pillar(Inputs(spark, data_dir).cleaned, pillar),
                 "record_id record_type entity_code pillar indicator_code")


def filter_by_indicator(spark, data_dir, indicator_code: str = "ACC_OWNERSHIP"):
    """Cleaned records of one indicator code, whatever their record type."""
    return _cols(rec.filter_by_indicator(Inputs(spark, data_dir).cleaned, indicator_code),
                 "record_id record_type entity_code value_numeric observation_date")


def filter_observations(spark, data_dir, codes=(), prefixes=("EN_", "INF_"), start_year=2011, end_year=2025):
    """Observations selected by code list or prefix and an inclusive year range."""
    return _cols(rec.filter_observations(Inputs(spark, data_dir).cleaned, codes, prefixes, start_year, end_year),
                 "record_id entity_code indicator_code observation_date value_numeric")


def cohort_series(spark, data_dir):
    """Observations tagged female or male by whole words in the indicator name."""
    return _cols(rec.cohort_series(Inputs(spark, data_dir).cleaned),
                 "record_id cohort entity_code indicator_code observation_date value_numeric")


def resolve_events(spark, data_dir):
    """One canonical row per event record: name and date unified across the two event layouts."""
    return Inputs(spark, data_dir).events


def extract_series(spark, data_dir):
    """Points of every (entity, indicator) series with at least two usable points."""
    return Inputs(spark, data_dir, OBSERVED).points


def append_records(spark, data_dir):
    """Records as delivered followed by observations built from peer figures; the result is written."""
    x = Inputs(spark, data_dir)
    out = rec.append_records(x.raw, rec.peer_observations(x.table("peer_figures")))
    folder = run_folder(spark, "append_records")
    writers.write_table(out, folder)
    return _cols(spark.read.parquet(folder),
                 "record_id record_type entity_code indicator_code value_numeric observation_date source_name ingested_at")


def preview_records(spark, data_dir, record_type: str = "event", n: int = 10):
    """The first records of one type by record id."""
    return _cols(rec.preview_records(Inputs(spark, data_dir).cleaned, record_type, n),
                 "record_id record_type entity_code indicator_code")


def events_timeline(spark, data_dir):
    """Events of each entity numbered in date order."""
    return _cols(rec.events_timeline(Inputs(spark, data_dir).events),
                 "entity_code ordinal record_id event_id event_name event_date category source_name confidence")


def calendar_features(spark, data_dir):
    """Year, month and quarter of each record's observation date."""
    return _cols(rec.calendar_features(Inputs(spark, data_dir).cleaned), "record_id observation_date year month quarter")


def sample_records(spark, data_dir, n: int = 100, seed: int = 7):
    """An exact-size, seed-repeatable uniform sample of cleaned records without replacement."""
    return _cols(rec.sample_records(Inputs(spark, data_dir).cleaned, n, seed),
                 "record_id record_type entity_code indicator_code")


def export_records_csv(spark, data_dir):
    """Write the cleaned records as a CSV folder with header and return them read back."""
    x = Inputs(spark, data_dir)
    folder = run_folder(spark, "export_records_csv")
    writers.write_csv(x.cleaned, folder)
    back = writers.read_csv(spark, folder, CLEAN_RECORDS)
    return _cols(back, "record_id record_type entity_code indicator_code indicator value_numeric observation_date "
                       "event_name source_name ingested_at")


# ---------------------------------------------------------------- series

def forward_fill(spark, data_dir):
    """Each record's value, or the latest earlier known value of its series."""
    return _cols(series.forward_fill(Inputs(spark, data_dir).cleaned),
                 "record_id entity_code indicator_code observation_date value_filled")


def interpolate(spark, data_dir):
    """Missing observation values filled on straight lines between known neighbours, by row position."""
    return _cols(series.interpolate(Inputs(spark, data_dir).cleaned),
                 "record_id entity_code indicator_code observation_date value_interpolated")


def zscore(spark, data_dir):
    """Each point standardised against its own series."""
    return _cols(series.zscore(Inputs(spark, data_dir, OBSERVED).points),
                 "record_id entity_code indicator_code value_numeric value_normalized")


def growth_metrics(spark, data_dir):
    """Step change, percent change and simple annualised percent change between consecutive points."""
    return _cols(series.growth_metrics(Inputs(spark, data_dir, OBSERVED).points),
                 "record_id entity_code indicator_code observation_date value_numeric absolute_growth growth_rate "
                 "days_between annualized_growth")


def period_growth(spark, data_dir):
    """Per step between points: a year-span label, values, change, yearly rate and the series' mean rate."""
    return _cols(series.period_growth(Inputs(spark, data_dir, OBSERVED).points),
                 "record_id entity_code indicator_code period start_value end_value change annual_rate mean_annual_rate")


def time_series_panel(spark, data_dir, codes=None):
    """Dense per-entity panel of dates by indicators, forward then backward filled, in long form."""
    return series.time_series_panel(Inputs(spark, data_dir, OBSERVED).points, codes)


def prepare_analysis_dataset(spark, data_dir):
    """The analysis-ready table, written and read back."""
    prepared = series.prepare_analysis_dataset(Inputs(spark, data_dir).cleaned)
    folder = run_folder(spark, "prepare_analysis_dataset")
    writers.write_table(prepared, folder)
    return spark.read.parquet(folder).select(*prepared.columns)


def data_quality_report(spark, data_dir):
    """Profile of the analysis-ready table (null counts and shares, numeric ranges, confidence shares) as JSON."""
    prepared = series.prepare_analysis_dataset(Inputs(spark, data_dir).cleaned)
    report = profile.data_quality_report(prepared)
    return writers.written_json_report(spark, report, run_folder(spark, "data_quality_report"))


def eda_summary_report(spark, data_dir):
    """Per-entity summary (totals by type, codes, year span, mean ownership step) written as JSON."""
    report = profile.eda_summary(Inputs(spark, data_dir).cleaned)
    return writers.written_json_report(spark, report, run_folder(spark, "eda_summary_report"))


# ---------------------------------------------------------------- profiles

def record_counts(spark, data_dir):
    """Record counts by record type and pillar, zero-filled over the pairs seen."""
    return profile.record_counts(Inputs(spark, data_dir).cleaned)


def value_distribution(spark, data_dir, column: str = "confidence"):
    """Count and share of each value of one descriptive column."""
    return profile.value_distribution(Inputs(spark, data_dir).cleaned, column)


def indicator_summary(spark, data_dir):
    """Catalogue of indicator codes: first name, record types, value statistics, first sources."""
    columns = ("indicator", "indicator_code", "observation_date", "value_numeric", "source_name")
    return profile.indicator_summary(Inputs(spark, data_dir, ALL_TYPES, columns).cleaned)


def temporal_range(spark, data_dir):
    """Earliest and latest date and day span of each date column, overall and per record type."""
    return profile.temporal_range(Inputs(spark, data_dir).cleaned)


def coverage_matrix(spark, data_dir):
    """Non-null value counts per indicator code and year, zero-filled."""
    return profile.coverage_matrix(Inputs(spark, data_dir).cleaned)


def indicator_pivot(spark, data_dir, codes=profile.PANEL_CODES):
    """Yearly mean per entity, one column per selected indicator."""
    return profile.indicator_pivot(Inputs(spark, data_dir, OBSERVED).points, codes)


def series_summary(spark, data_dir):
    """Per series: points, range, first and latest value and growth."""
    return profile.series_summary(Inputs(spark, data_dir, OBSERVED).points)


def correlation_matrix(spark, data_dir):
    """Pairwise-complete Pearson correlation of yearly means within each entity."""
    return Inputs(spark, data_dir, OBSERVED).correlations


def top_correlates(spark, data_dir, target: str = "ACC_OWNERSHIP", k: int = 6):
    """The indicators most positively correlated with a target indicator in each entity."""
    return profile.top_correlates(Inputs(spark, data_dir, OBSERVED).correlations, target, k)


def strong_pairs(spark, data_dir):
    """Strongly correlated indicator pairs within each entity, with strength and sign."""
    return profile.strong_pairs(Inputs(spark, data_dir, OBSERVED).correlations)


def link_summary(spark, data_dir):
    """Impact-link counts per entity: links, affected indicators and counts by direction."""
    return profile.link_summary(Inputs(spark, data_dir).cleaned)


def distinct_catalog(spark, data_dir):
    """Distinct event names and observed indicator codes."""
    x = Inputs(spark, data_dir, OBSERVED + HAPPENED)
    return profile.distinct_catalog(x.events, x.cleaned)


def benchmark_gap(spark, data_dir):
    """Each external benchmark figure against the latest value of its series."""
    x = Inputs(spark, data_dir, OBSERVED)
    return profile.benchmark_gap(x.table("peer_figures"), x.points)


def approx_indicator_quantiles(spark, data_dir):
    """Per indicator: exact count and range, sketched quartiles and median."""
    return profile.approx_indicator_quantiles(Inputs(spark, data_dir, OBSERVED).points)


def approx_reporting_entities(spark, data_dir):
    """Per indicator and year: exact point count and a sketched count of reporting entities."""
    return profile.approx_reporting_entities(Inputs(spark, data_dir, OBSERVED).points)


# ---------------------------------------------------------------- impacts

def link_events(spark, data_dir):
    """Each impact link with its parent event and defaults for orphans and missing parameters."""
    return Inputs(spark, data_dir, LINKED).linked


def association_matrix(spark, data_dir):
    """Mean link magnitude per event and indicator, signed by the most common direction."""
    return impact.association_matrix(Inputs(spark, data_dir, LINKED).linked)


def comparable_evidence(spark, data_dir):
    """The nested comparable-context evidence as one prior per category and indicator."""
    return impact.comparable_evidence(Inputs(spark, data_dir).table("evidence"))


def match_evidence(spark, data_dir):
    """Comparable evidence matched to each event and target indicator by keywords in the event name."""
    x = Inputs(spark, data_dir, HAPPENED)
    return impact.match_evidence(x.events_by_id, x.table("evidence"))


def estimate_impacts(spark, data_dir, use_comparable: bool = True):
    """Impact estimate of every event on each target indicator: direct link, evidence, or default."""
    x = Inputs(spark, data_dir, LINKED)
    return impact.estimate_impacts(x.events_by_id, x.linked, x.table("evidence"), use_comparable)


def impact_estimate_matrix(spark, data_dir):
    """Event by indicator matrix of estimated magnitudes."""
    x = Inputs(spark, data_dir, LINKED)
    return impact.impact_estimate_matrix(x.estimates, x.events_by_id)


def read_impact_params(spark, data_dir):
    """Stored parameter rows; the unreadable files are listed in a side report, not raised."""
    x = Inputs(spark, data_dir)
    files = x.table("param_files")
    writers.write_json_report(impact.unreadable_param_files(files), run_folder(spark, "read_impact_params"))
    return _cols(x.params, "file_id key event_id indicator_code magnitude lag_months function_type confidence")


def merge_impact_params(spark, data_dir, store: str | None = None):
    """Upsert the stored parameter files into the parameter store; per key the newest file's entry is in force.

    ``store`` is the folder of a lasting store; without it the store starts empty.
    """
    store = store or run_folder(spark, "merge_impact_params")
    return parameter_store.update(spark, store, Inputs(spark, data_dir).params)


def event_impact_lookup(spark, data_dir):
    """Per requested pair: event details and the newest stored parameters for it."""
    x = Inputs(spark, data_dir, HAPPENED)
    return impact.event_impact_lookup(x.table("review_pairs"), x.events_by_id, x.params)


def historical_impact(spark, data_dir):
    """Observed change across each requested event: nearest points before and after, with rates."""
    return Inputs(spark, data_dir, OBSERVED + HAPPENED).history


def validate_impacts(spark, data_dir):
    """Estimated against observed change for requested pairs, graded good, moderate or poor."""
    return Inputs(spark, data_dir, ALL_BUT_TARGETS).validation


def validation_metrics(spark, data_dir):
    """Error metrics and grade counts of the impact validation."""
    return impact.validation_metrics(Inputs(spark, data_dir, ALL_BUT_TARGETS).validation)


def impact_curves(spark, data_dir):
    """Response of every estimated pair over months since its event, for each curve shape."""
    return impact.impact_curves(Inputs(spark, data_dir, LINKED).estimates)


def composite_impact(spark, data_dir, horizon: int = 36):
    """Summed, capped sigmoid effect of each entity's events per indicator over a month grid."""
    x = Inputs(spark, data_dir, LINKED)
    return impact.composite_impact(x.events_by_id, x.estimates, horizon)


def composite_summary(spark, data_dir):
    """Summary statistics of each composite curve, with the first month at half its peak."""
    return impact.composite_summary(Inputs(spark, data_dir, LINKED).composite)


def composite_by_year(spark, data_dir):
    """Mean composite effect per twelve-month block."""
    return impact.composite_by_year(Inputs(spark, data_dir, LINKED).composite)


def moving_average(spark, data_dir):
    """Trailing moving average of each composite curve."""
    return _cols(impact.moving_average(Inputs(spark, data_dir, LINKED).composite),
                 "entity_code indicator_code month_index month_end total moving_average")


def cumulative_impact(spark, data_dir):
    """Running sum of each composite curve."""
    return _cols(impact.cumulative_impact(Inputs(spark, data_dir, LINKED).composite),
                 "entity_code indicator_code month_index month_end total cumulative")


def sensitivity_grid(spark, data_dir):
    """Sigmoid effect at month 24 under scaled magnitude and lag, against the unscaled cell."""
    return impact.sensitivity_grid(Inputs(spark, data_dir, LINKED).estimates)


def build_impact_parameters(spark, data_dir):
    """Estimated parameters per event and target indicator, stored as keyed JSON documents per entity."""
    x = Inputs(spark, data_dir, LINKED)
    rows = x.estimates.select(
        "entity_code", "event_id", "indicator_code",
        F.concat_ws("_", "event_id", "indicator_code").alias("key"),
        "magnitude", "lag_months", F.lit("sigmoid").alias("function_type"), "confidence")
    folder = run_folder(spark, "build_impact_parameters")
    writers.write_parameter_documents(impact.parameter_documents(rows), folder)
    return rows


def impact_report(spark, data_dir):
    """Record counts per entity, and per event its associations, its check against history and its estimates, as JSON."""
    x = Inputs(spark, data_dir, ALL_TYPES)
    pair = ["event_id", "indicator_code"]
    requested = x.table("review_pairs").select(*pair).distinct().withColumn("requested", F.lit(True))
    pairs = requested.select(*pair).unionByName(
        impact.event_indicator_pairs(x.events_by_id, impact.REPORTED_INDICATORS).select(*pair))
    history = x.staged(impact.historical_impact(pairs, x.events_by_id, rec.observation_points(x.cleaned))
                       .where(F.col("status") == "ok").select(*pair, "status", "change"), "history")
    estimates = impact.estimate_pairs(history.select(*pair), x.events_by_id, x.linked, x.table("evidence"))
    checks = (impact.validate_impacts(history, estimates, also=("confidence", "lag_months"))
              .join(requested, on=pair, how="left").withColumn("requested", F.coalesce("requested", F.lit(False))))
    report = impact.impact_report(x.cleaned, x.events_by_id, x.linked, checks)
    return writers.written_json_report(spark, report, run_folder(spark, "impact_report"))


def impact_calibration(spark, data_dir):
    """By what factor estimated impacts must be scaled to match what was observed after the events."""
    x = Inputs(spark, data_dir, ALL_BUT_TARGETS)
    history = impact.historical_impact(x.estimates, x.events_by_id, rec.observation_points(x.cleaned))
    return impact.impact_calibration(history, x.estimates, x.events_by_id)


# ---------------------------------------------------------------- trends and forecasts

def fit_linear(spark, data_dir):
    """Least-squares linear trend of every series."""
    return trend.fit_linear(Inputs(spark, data_dir, OBSERVED).fits)


def fit_exponential(spark, data_dir):
    """Exponential trend of every series, fitted on the logarithm of its values."""
    return trend.fit_exponential(Inputs(spark, data_dir, OBSERVED).fits)


def fit_logistic(spark, data_dir):
    """Logistic trend (ceiling 100) of every series, with inflection date and linear fallback."""
    return trend.fit_logistic(Inputs(spark, data_dir, OBSERVED).fits)


def trend_residuals(spark, data_dir):
    """Fitted value and residual of each usable trend model at every point."""
    x = Inputs(spark, data_dir, OBSERVED)
    return trend.trend_residuals(rec.observation_points(x.cleaned), x.fits)


def select_best_trend(spark, data_dir):
    """The trend model with the lowest error for each series."""
    return Inputs(spark, data_dir, OBSERVED).best


def base_forecast(spark, data_dir, years=fc.DEFAULT_YEARS):
    """The selected trend at every month end of the forecast years."""
    return fc.base_forecast(Inputs(spark, data_dir, OBSERVED).best, years)


def apply_event_impacts(spark, data_dir):
    """Base forecast plus the effects of every event already started, clipped where events apply."""
    x = Inputs(spark, data_dir, ALL_BUT_TARGETS)
    return fc.apply_event_impacts(x.best, x.events_by_id, x.estimates)


def confidence_intervals(spark, data_dir):
    """Constant-width 95% band around each series' base forecast."""
    x = Inputs(spark, data_dir, OBSERVED)
    return fc.confidence_intervals(fc.base_forecast(x.best), x.best)


def forecast_rollup(spark, data_dir):
    """Yearly and quarterly mean, min and max of the monthly forecasts."""
    return fc.forecast_rollup(Inputs(spark, data_dir, ALL_BUT_TARGETS).forecast)


def generate_forecast(spark, data_dir, years=fc.DEFAULT_YEARS, include_events: bool = True, stored: bool = False,
                      magnitude_scale: float = 1.0, signed: bool = False):
    """Monthly forecast per series with event effects, interval and last observation.

    With ``stored`` effects follow the stored parameters and their response shapes instead of fresh estimates.
    ``magnitude_scale`` and ``signed``: see ``forecast.scaled_parameters``.
    """
    x = Inputs(spark, data_dir, ALL_BUT_TARGETS)
    params = fc.scaled_parameters(x.stored_parameters if stored else x.estimates, magnitude_scale, signed)
    return fc.generate_forecast(x.best, x.events_by_id, params, years, include_events)


def stored_parameter_forecasts(spark, data_dir):
    """Every series' forecast with the stored impact parameters, as stored and as signed percentage points."""
    x = Inputs(spark, data_dir, ALL_BUT_TARGETS)
    return fc.stored_parameter_forecasts(x.best, x.events_by_id, x.stored_parameters)


def scenario_parameters(spark, data_dir):
    """Estimated parameters scaled for the optimistic, base and pessimistic scenarios."""
    return fc.scenario_parameters(Inputs(spark, data_dir, LINKED).estimates)


def scenario_forecasts(spark, data_dir):
    """Monthly forecasts under the three built-in scenarios from one trend fit."""
    return Inputs(spark, data_dir, ALL_BUT_TARGETS).scenarios


def custom_scenario(spark, data_dir):
    """Monthly forecasts under caller-defined scenarios from the scenario request table."""
    x = Inputs(spark, data_dir, ALL_BUT_TARGETS)
    return fc.custom_scenario(x.best, x.events_by_id, x.estimates, x.table("scenario_requests"))


def scenario_comparison(spark, data_dir):
    """Yearly scenario means side by side with spread and range label."""
    return Inputs(spark, data_dir, ALL_BUT_TARGETS).comparison


def milestones(spark, data_dir):
    """First forecast month at which each series reaches 50, 60, 70 and 80."""
    return fc.milestones(Inputs(spark, data_dir, ALL_BUT_TARGETS).forecast)


def impact_decomposition(spark, data_dir, at_date: str = "2027-12-31"):
    """Each event's own contribution to a series at a chosen future date."""
    x = Inputs(spark, data_dir, ALL_BUT_TARGETS)
    return fc.impact_decomposition(x.best, x.events_by_id, x.estimates, at_date)


def uncertainty_summary(spark, data_dir):
    """Yearly mean forecast, interval bounds and relative interval width."""
    return fc.uncertainty_summary(Inputs(spark, data_dir, ALL_BUT_TARGETS).forecast)


def target_gap(spark, data_dir):
    """Forecast against each recorded target per scenario, extended straight past the horizon."""
    x = Inputs(spark, data_dir, ALL_TYPES)
    return fc.target_gap(x.targets, x.scenarios, x.best)


def growth_from_baseline(spark, data_dir):
    """Yearly forecast mean minus each series' latest observed value."""
    x = Inputs(spark, data_dir, ALL_BUT_TARGETS)
    return fc.growth_from_baseline(fc.forecast_rollup(x.forecast), profile.series_summary(x.points))


def target_outlook(spark, data_dir, final_year: int = 2027, exceed: float = 60.0, approach: float = 55.0):
    """Each series' final-year base forecast classified against policy thresholds."""
    return fc.target_outlook(Inputs(spark, data_dir, ALL_BUT_TARGETS).comparison, final_year, exceed, approach)


def forecast_all(spark, data_dir):
    """Forecasts of every series with a target; an error row for series that cannot be fitted."""
    x = Inputs(spark, data_dir, ALL_TYPES)
    forecast = fc.generate_forecast(x.targeted, x.events_by_id, x.estimates)
    return fc.forecast_all(rec.target_series(x.cleaned), forecast)


def forecast_report(spark, data_dir):
    """Per-series forecast report (model, yearly scenario means, milestones, outlook), written as JSON."""
    x = Inputs(spark, data_dir, ALL_TYPES)
    scenarios = x.staged(fc.scenario_forecasts(x.targeted, x.events_by_id, x.estimates), "scenarios")
    report = fc.forecast_report(scenarios, x.targeted)
    return writers.written_json_report(spark, report, run_folder(spark, "forecast_report"))


def series_overview(spark, data_dir):
    """One overview row per series: history, trend, final-year forecast, milestones, outlook."""
    x = Inputs(spark, data_dir, ALL_BUT_TARGETS)
    scenarios = x.staged(x.scenarios, "scenarios")
    comparison = fc.scenario_comparison(scenarios, x.best)
    return fc.series_overview(profile.series_summary(x.points), x.best, comparison,
                              fc.milestones(fc.base_scenario(scenarios)), fc.target_outlook(comparison))


def publish_outputs(spark, data_dir):
    """Clean the records once and rebuild every stored output from the curated table; count what was stored.

    One row per table.  A run writes to a folder of its own, so a rerun never adds to the tables of the run before.
    """
    out = run_folder(spark, "publish_outputs")
    src.write_curated(Inputs(spark, data_dir).raw, f"{out}/records")
    folder = tables.CuratedFolder(data_dir, f"{out}/records", shared={})
    stored = {"ingest_records": src.read_curated(spark, folder.records)}
    for job in (prepare_analysis_dataset, eda_summary_report, build_impact_parameters, impact_report, forecast_all, forecast_report):
        rows = job(spark, folder)
        writers.write_table(rows, f"{out}/{job.__name__}")
        stored[job.__name__] = spark.read.schema(rows.schema).parquet(f"{out}/{job.__name__}")
    counts = [rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                       F.count_distinct("entity_code").alias("entities")) for name, rows in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def stream_ingest_records(spark, data_dir):
    """Ingest the records file as a stream into a table of deliveries and return the current records.

    The stream's checkpoint and table sit in a fresh run folder; rerunning the
    stream on the same folder picks up where it stopped.
    """
    state = run_folder(spark, "stream_ingest_records")
    source, files = tables.stream_source(spark, data_dir, "records")
    q = stream_ingest.start_ingest(spark, source, f"{state}/records", f"{state}/_stream", file_glob=files)
    q.awaitTermination()
    return stream_ingest.current_records(spark, f"{state}/records")


def refresh_forecasts_incremental(spark, data_dir):
    """Keep stored forecasts current as records arrive; return the stored forecast table."""
    state = run_folder(spark, "refresh_forecasts_incremental")
    source, files = tables.stream_source(spark, data_dir, "records")
    evidence = tables.read_table(spark, data_dir, "evidence")
    q = stream_refresh.start_refresh(spark, source, state, evidence, file_glob=files)
    q.awaitTermination()
    return stream_refresh.stored_forecasts(spark, f"{state}/forecasts")


def regional_overview(spark, data_dir):
    """Latest district values per indicator rolled up to regions and the national level."""
    x = Inputs(spark, data_dir, OBSERVED)
    return profile.hierarchy_rollup(profile.series_summary(x.points), x.table("entities")).select(
        "parent_code", "parent_level", "indicator_code", "districts", "mean_latest", "weighted_latest",
        "population_covered", "latest_date")


def entity_coverage_gaps(spark, data_dir):
    """Entities that the entity list lacks, and entities without a report in the last reported year."""
    x = Inputs(spark, data_dir)
    return profile.entity_coverage_gaps(x.cleaned, x.table("entities"))


def peer_benchmark_ranking(spark, data_dir):
    """Each entity's latest value of every indicator ranked among the peer figures of its code and year."""
    x = Inputs(spark, data_dir)
    return crosscheck.peer_ranking(x.cleaned, x.table("peer_figures"))


def record_change_log(spark, data_dir):
    """What every delivery added to the records or corrected in them, written as a table."""
    folder = run_folder(spark, "record_change_log")
    writers.write_table(crosscheck.record_changes(Inputs(spark, data_dir).raw), folder)
    return spark.read.parquet(folder)


def source_agreement(spark, data_dir):
    """How far any two sources differ where both report an indicator for the same entity and year."""
    return crosscheck.source_agreement(Inputs(spark, data_dir).cleaned)


def gender_gap(spark, data_dir):
    """Gap between men's and women's account ownership per entity and year, and how it changed."""
    return crosscheck.gender_gap(Inputs(spark, data_dir).cleaned)


def forecast_backtest(spark, data_dir):
    """Each year's points against the trend fitted on the years before, per series."""
    return backtest.forecast_backtest(rec.observation_points(Inputs(spark, data_dir).cleaned))


def event_study(spark, data_dir):
    """How far indicators depart from their earlier trend after events, by event category."""
    x = Inputs(spark, data_dir, OBSERVED + HAPPENED)
    return backtest.event_study(x.events_by_id, x.points)


def forecast_revisions(spark, data_dir):
    """How the 2027 forecast of each series changed from year to year as records arrived and were corrected."""
    return backtest.forecast_revisions(backtest.known_points(Inputs(spark, data_dir).raw))


def bottom_up_forecasts(spark, data_dir):
    """Regional and national forecasts built up from the districts' by adult population, beside the area's own."""
    x = Inputs(spark, data_dir, ALL_BUT_TARGETS)
    return fc.bottom_up_forecasts(x.staged(x.forecast.select(*SERIES, "month_end", "forecast"), "forecast"), x.table("entities"))


def growth_turning_points(spark, data_dir):
    """The year in which the growth of each series changed most, and the events of that year."""
    x = Inputs(spark, data_dir, OBSERVED + HAPPENED)
    return yearly.growth_turning_points(x.points, x.events_by_id)


def enabler_lead_times(spark, data_dir):
    """Which enabler and infrastructure indicators run ahead of ownership and digital payments, and by how many years."""
    return yearly.enabler_lead_times(Inputs(spark, data_dir, OBSERVED).points)


def nowcast_ownership(spark, data_dir):
    """Account ownership estimated for every year in which anything else was reported."""
    x = Inputs(spark, data_dir, OBSERVED)
    return yearly.nowcast_ownership(x.staged(yearly.yearly_means(x.points), "yearly_means"))


def schema_compliance(spark, data_dir):
    """Records that lack a field their type requires, or fill one that it must leave empty."""
    return rec.schema_compliance(src.latest_per_record(Inputs(spark, data_dir).raw))


def adoption_panel_forecast(spark, data_dir, years=(2002, 2003, 2004)):
    """Yearly adoption series per nation from orders, fitted and projected over ``years``."""
    x = Inputs(spark, data_dir)
    points = adoption.adoption_panel(x.table("orders"), x.table("customer"), x.table("nation"))
    best = trend.select_best_trend(trend.fit_all(points))
    base = fc.base_forecast(best, years)
    return (base.groupBy(F.col("entity_code").alias("entity"), "indicator_code",
                         F.year("month_end").alias("year"), "model_type")
            .agg(F.avg("base").alias("mean"), F.min("base").alias("min"), F.max("base").alias("max"))
            .select("entity", "indicator_code", "year", "model_type", "mean", "min", "max"))

