"""Trend fitting for every series at once: linear, exponential and logistic least squares.

Time is ``t = days since the series' first date / 365.25``.  Each model is a
least-squares line on its own scale:

linear       y = v                        prediction  alpha + beta t
exponential  y = ln v        (all v > 0)  prediction  exp(alpha + beta t)
logistic     y = ln((100 - v) / v), 0 < v < 100
                                          prediction  100 / (1 + exp(-k (t - t0))),
                                          k = -beta, t0 = alpha / k (0 when k = 0)

Fitting has no per-series loop: a window gives every point the regression moments
of all three models over its series (``regr_*`` on absolute time, shifted to the
series origin afterwards), and an aggregation over the same series takes the
original-scale RMSE and MAE.  Both use one shuffle of the points by series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from adoptcast.operators.records import SERIES_KEYS

DAYS_PER_YEAR = 365.25
CEILING = 100.0
MODELS = {"lin": "linear", "exp": "exponential", "lgt": "logistic"}  # in order of preference, by column prefix
MIN_POINTS = 3



def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def _years(date_col) -> Column:
    return F.datediff(F.col(date_col) if isinstance(date_col, str) else date_col, _epoch()) / DAYS_PER_YEAR


def _logit_ok(v: Column) -> Column:
    return (v > 0) & (v < CEILING)


def _sums(y: Column, u: Column) -> dict[str, Column]:
    """What a least-squares line of ``y`` on absolute time ``u`` needs; slope and intercept follow from it."""
    return {"n": F.count(y), "x": F.regr_avgx(y, u), "y": F.regr_avgy(y, u), "sxx": F.regr_sxx(y, u),
            "syy": F.regr_syy(y, u), "sxy": F.regr_sxy(y, u), "low": F.min(y), "high": F.max(y)}


def with_moments(points: DataFrame, keys=SERIES_KEYS, over: WindowSpec | None = None, also=()) -> DataFrame:
    """Every point with its series' point count, first and last point, and the regression moments of each model.

    ``over`` limits what is summed for a point to a part of its series; ``also`` names columns to pass on.
    """
    v, u, date = F.col("value_numeric"), _years("observation_date"), F.col("observation_date")
    ys = {"lin": v, "exp": F.when(v > 0, F.log(v)), "lgt": F.when(_logit_ok(v), F.log((CEILING - v) / v))}
    on = F.when(_logit_ok(v), date)
    sums = {"n": F.count(F.lit(1)), "first_date": F.min(date), "last_date": F.max(date), "non_positive": F.count_if(v <= 0),
            "last_value": F.max_by(v, F.struct("observation_date", "record_id")), "lgt_from": F.min(on), "lgt_to": F.max(on),
            **{f"{p}_{name}": total for p, y in ys.items() for name, total in _sums(y, u).items()}}
    series = over or Window.partitionBy(*keys)
    x = points.select(*keys, *also, date, v, *[total.over(series).alias(name) for name, total in sums.items()])
    u0 = F.datediff("first_date", _epoch()) / DAYS_PER_YEAR
    slope = {p: F.try_divide(f"{p}_sxy", f"{p}_sxx") for p in ys}
    # Intercepts at the series' first date instead of at the epoch.
    return x.select(*keys, *also, date, v, "n", "first_date", "last_date", "last_value", "non_positive",
                    (F.col("last_date") > F.col("first_date")).alias("two_dates"),
                    (F.col("lgt_to") > F.col("lgt_from")).alias("lgt_two_dates"), *[c for p in ys for c in (
                        f"{p}_n", f"{p}_sxx", f"{p}_syy", f"{p}_sxy", slope[p].alias(f"{p}_beta"),
                        (F.col(f"{p}_y") + slope[p] * (u0 - F.col(f"{p}_x"))).alias(f"{p}_alpha"),
                        (F.col(f"{p}_high") > F.col(f"{p}_low")).alias(f"{p}_varies"))])


def _r_squared(p: str) -> Column:
    """Null for equal values: moments merged from several partitions can be above 0 for these, so the range decides."""
    sxx, syy, sxy = F.col(f"{p}_sxx"), F.col(f"{p}_syy"), F.col(f"{p}_sxy")
    return F.when(F.col(f"{p}_varies") & (sxx > 0), sxy * sxy / (sxx * syy))


def _std_err(p: str, n: Column) -> Column:
    r2 = F.coalesce(_r_squared(p), F.lit(0.0))
    return F.when((F.col(f"{p}_sxx") > 0) & (n > 2),
                  F.sqrt(F.greatest(F.lit(0.0), 1.0 - r2) * F.col(f"{p}_syy") / F.col(f"{p}_sxx") / (n - 2)))


def years_since_first(date_col="observation_date") -> Column:
    return F.datediff(date_col, "first_date") / DAYS_PER_YEAR


def predict(model: Column, alpha: Column, beta: Column, t: Column) -> Column:
    """Prediction of a fitted model at ``t`` years after its series' first date."""
    k = -beta
    t0 = F.when(k != 0, alpha / k).otherwise(F.lit(0.0))
    return (F.when(model == "linear", alpha + beta * t)
            .when(model == "exponential", F.exp(alpha + beta * t))
            .when(model == "logistic", CEILING / (1.0 + F.exp(-k * (t - t0)))))


def with_status(m: DataFrame) -> DataFrame:
    enough = (F.col("n") >= MIN_POINTS) & F.col("two_dates")
    lgt_ok = (F.col("lgt_n") >= 2) & F.coalesce(F.col("lgt_two_dates"), F.lit(False))
    return (m.withColumn("lin_status", F.when(enough, "ok").otherwise("insufficient data"))
             .withColumn("exp_status", F.when(~enough, "insufficient data")
                         .when(F.col("non_positive") > 0, "non-positive values").otherwise("ok"))
             .withColumn("lgt_model", F.when(enough & lgt_ok, "logistic").otherwise("linear")))


def fit_all(points: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One wide row per series with every model's coefficients, status and original-scale errors.

    ``keys`` tell the series apart.
    """
    x = with_moments(points, keys)
    constant = [c for c in x.columns if c not in (*keys, "observation_date", "value_numeric")]
    t, v = years_since_first(), F.col("value_numeric")
    errors = {p: v - predict(F.lit(model), F.col(f"{p}_alpha"), F.col(f"{p}_beta"), t) for p, model in MODELS.items()}
    # The moments are equal in all rows of a series, so their maximum is their value.
    return with_status(x.groupBy(*keys).agg(*[F.max(c).alias(c) for c in constant], *[c for p, e in errors.items() for c in (
        F.sqrt(F.avg(e * e)).alias(f"{p}_rmse"), F.avg(F.abs(e)).alias(f"{p}_mae"))]))


def _ok(status: str, c: Column) -> Column:
    return F.when(F.col(status) == "ok", c)


def fit_linear(fits: DataFrame) -> DataFrame:
    s = "lin_status"
    return fits.select(
        *SERIES_KEYS, F.col(s).alias("status"), "n", "first_date",
        _ok(s, F.col("lin_alpha")).alias("intercept"), _ok(s, F.col("lin_beta")).alias("slope"),
        _ok(s, _r_squared("lin")).alias("r_squared"), _ok(s, _std_err("lin", F.col("n"))).alias("std_err"),
        _ok(s, F.col("lin_rmse")).alias("rmse"), _ok(s, F.col("lin_mae")).alias("mae"),
        _ok(s, F.col("lin_beta")).alias("annual_growth_rate"))


def fit_exponential(fits: DataFrame) -> DataFrame:
    s = "exp_status"
    return fits.select(
        *SERIES_KEYS, F.col(s).alias("status"), "n", "first_date",
        _ok(s, F.exp("exp_alpha")).alias("a"), _ok(s, F.col("exp_beta")).alias("b"),
        _ok(s, _r_squared("exp")).alias("r_squared"), _ok(s, _std_err("exp", F.col("n"))).alias("std_err"),
        _ok(s, F.col("exp_rmse")).alias("rmse"), _ok(s, F.col("exp_mae")).alias("mae"),
        _ok(s, (F.exp("exp_beta") - 1.0) * 100.0).alias("annual_growth_rate"))


_MIN_DAY, _MAX_DAY = -719162, 2932896  # 0001-01-01 and 9999-12-31 as days since the epoch


def fit_logistic(fits: DataFrame) -> DataFrame:
    """Logistic fit; falls back to the linear row when fewer than 2 usable points or one date."""
    logistic = F.col("lgt_model") == "logistic"
    s = "lin_status"
    k = -F.col("lgt_beta")
    t0 = F.when(k != 0, F.col("lgt_alpha") / k).otherwise(F.lit(0.0))
    days = t0 * DAYS_PER_YEAR
    # Far-off inflections (a nearly flat curve) fall outside the calendar: no date, no overflow.
    shift = F.when(F.abs(days) < 4.0e6, days.cast("long"))
    day = F.datediff("first_date", _epoch()) + shift
    inflection = F.when(day.between(_MIN_DAY, _MAX_DAY), F.date_add("first_date", shift.cast("int")))
    ok = F.col(s) == "ok"

    def pick(lg: Column, ln: Column) -> Column:
        return F.when(ok, F.when(logistic, lg).otherwise(ln))

    return fits.select(
        *SERIES_KEYS, F.col(s).alias("status"), F.col("lgt_model").alias("model_type"), "n", "first_date",
        pick(k, F.lit(None)).cast("double").alias("k"), pick(t0, F.lit(None)).cast("double").alias("t0"),
        pick(inflection, F.lit(None)).cast("date").alias("inflection_date"),
        pick(_r_squared("lgt"), _r_squared("lin")).alias("r_squared"),
        pick(F.col("lgt_rmse"), F.col("lin_rmse")).alias("rmse"),
        pick(F.col("lgt_mae"), F.col("lin_mae")).alias("mae"),
        pick(F.lit(0.0), F.col("lin_beta")).alias("annual_growth_rate"))


def best_model(figures=("alpha", "beta", "rmse", "mae")) -> Column:
    """The usable model with the smallest RMSE (9 dp), ties in model order, as ``model_type`` and its ``figures``."""
    usable = {"lin": F.lit(True), "exp": F.col("exp_status") == "ok", "lgt": F.col("lgt_model") == "logistic"}
    cands = F.array(*[F.when(usable[p], F.struct(
        F.round(f"{p}_rmse", 9).alias("r"), F.lit(place).alias("o"), F.lit(model).alias("model_type"),
        *[F.col(f"{p}_{name}").alias(name) for name in figures])) for place, (p, model) in enumerate(MODELS.items())])
    return F.array_min(F.filter(cands, lambda c: c.isNotNull() & c["r"].isNotNull()))


def select_best_trend(fits: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series with an ok linear fit: the model with the smallest RMSE (9 dp), ties in model order."""
    return fits.where(F.col("lin_status") == "ok").withColumn("_b", best_model()).select(
        *keys, "_b.model_type", "_b.alpha", "_b.beta", "_b.rmse", "_b.mae", "n", "first_date",
        "last_date", "last_value")


def annual_growth(model: Column, beta: Column) -> Column:
    """Reported yearly growth of a selected trend: slope, percent for exponential, 0 for logistic."""
    return (F.when(model == "linear", beta).when(model == "exponential", (F.exp(beta) - 1.0) * 100.0)
            .otherwise(F.lit(0.0)))


def trend_residuals(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Fitted value and residual of each ok model at every point."""
    models = F.array(
        F.when(F.col("lin_status") == "ok", F.struct(F.lit("linear").alias("m"), F.col("lin_alpha").alias("a"),
                                                     F.col("lin_beta").alias("b"))),
        F.when(F.col("exp_status") == "ok", F.struct(F.lit("exponential").alias("m"), F.col("exp_alpha").alias("a"),
                                                     F.col("exp_beta").alias("b"))),
        F.when((F.col("lin_status") == "ok") & (F.col("lgt_model") == "logistic"),
               F.struct(F.lit("logistic").alias("m"), F.col("lgt_alpha").alias("a"), F.col("lgt_beta").alias("b"))),
    )
    coef = fits.select(*SERIES_KEYS, "first_date", F.array_compact(models).alias("_models"))
    x = points.join(coef, on=SERIES_KEYS, how="inner").withColumn("_m", F.explode("_models"))
    fitted = predict(F.col("_m.m"), F.col("_m.a"), F.col("_m.b"), years_since_first())
    return x.select("record_id", *SERIES_KEYS, F.col("_m.m").alias("model_type"), "observation_date",
                    "value_numeric", fitted.alias("fitted"), (F.col("value_numeric") - fitted).alias("residual"))
