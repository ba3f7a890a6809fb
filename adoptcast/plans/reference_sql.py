"""Reference SQL (DuckDB dialect) stating what several jobs return, for tests.

Each constant is one query over the input tables registered as views under
their own names (``records``, ``evidence``, ``review_pairs``, ...).  The SQL is
written independently of the Spark operators: straightforward windows and
joins that are easy to read but would not scale, which is exactly why the jobs
are built differently.
"""

_WS = r"[\s\x{00A0}\x{2007}\x{202F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _date(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({s}, '%Y-%m-%d')::DATE END)"


def _low(x: str) -> str:
    return f"nullif(lower({_strip(x)}), '')"


def _up(x: str) -> str:
    return f"nullif(upper({_strip(x)}), '')"


def _trim(x: str) -> str:
    return f"nullif({_strip(x)}, '')"


# The cleaned records: latest delivery per record_id, valid record types only.
CLEANED_RECORDS = f"""
cleaned AS (
  SELECT * FROM (
    SELECT record_id, {_low('record_type')} AS record_type, {_trim('entity_code')} AS entity_code,
           {_low('pillar')} AS pillar, indicator, {_up('indicator_code')} AS indicator_code, value_numeric,
           {_date('observation_date')} AS observation_date, {_trim('event_id')} AS event_id, event_name,
           {_date('event_date')} AS event_date, {_low('category')} AS category, {_trim('parent_id')} AS parent_id,
           {_up('related_indicator')} AS related_indicator, {_low('impact_direction')} AS impact_direction,
           impact_magnitude, lag_months, {_low('confidence')} AS confidence, source_name,
           {_date('collection_date')} AS collection_date, ingested_at
    FROM records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1
  ) WHERE record_type IN ('observation', 'event', 'impact_link', 'target')
)"""

_EVENTS = """
events AS (
  SELECT record_id, event_id, entity_code,
         coalesce(nullif(trim(event_name), ''), nullif(trim(indicator), ''), nullif(trim(category), '')) AS event_name,
         coalesce(event_date, observation_date) AS event_date, category, source_name, confidence
  FROM cleaned WHERE record_type = 'event' AND coalesce(event_date, observation_date) IS NOT NULL
),
events_by_id AS (
  SELECT * FROM events WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_id) = 1
)"""

_POINTS = """
obs_points AS (
  SELECT entity_code, indicator_code, record_id, observation_date, value_numeric FROM cleaned
  WHERE record_type = 'observation' AND entity_code IS NOT NULL AND indicator_code IS NOT NULL
    AND value_numeric IS NOT NULL AND observation_date IS NOT NULL
),
points AS (
  SELECT * FROM obs_points
  QUALIFY count(*) OVER (PARTITION BY entity_code, indicator_code) >= 2
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


INGESTED_RECORDS = _with(CLEANED_RECORDS) + "\nSELECT * FROM cleaned"

PARSED_DATES = f"""
SELECT record_id, ingested_at, {_date('observation_date')} AS observation_date, {_date('event_date')} AS event_date,
       year({_date('observation_date')}) AS year, year({_date('event_date')}) AS event_year
FROM records"""

INVALID_RECORD_TYPES = """
SELECT record_type, count(*) AS rows FROM records
WHERE record_type IS NULL OR record_type NOT IN ('observation', 'event', 'impact_link', 'target')
GROUP BY record_type"""

INVALID_CODES = _with(CLEANED_RECORDS) + """
, stacked AS (
  SELECT record_id, field_name, value FROM cleaned
  UNPIVOT (value FOR field_name IN (record_type, pillar, confidence, category, impact_direction, indicator_code))
)
SELECT s.field_name, s.value, count(*) AS records, min(s.record_id) AS example_record_id
FROM stacked s
WHERE s.value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM reference_codes r WHERE r.field_name = s.field_name AND r.code = s.value)
GROUP BY s.field_name, s.value"""

TYPE_PILLAR_COUNTS = _with(CLEANED_RECORDS) + """
, kept AS (SELECT * FROM cleaned WHERE pillar IS NOT NULL)
SELECT t.record_type, p.pillar, count(k.record_id) AS records
FROM (SELECT DISTINCT record_type FROM kept) t CROSS JOIN (SELECT DISTINCT pillar FROM kept) p
LEFT JOIN kept k ON k.record_type = t.record_type AND k.pillar = p.pillar
GROUP BY t.record_type, p.pillar"""

CONFIDENCE_SHARES = _with(CLEANED_RECORDS) + """
SELECT confidence AS value, count(*) AS records,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM cleaned WHERE confidence IS NOT NULL GROUP BY confidence"""

SERIES_POINTS = _with(CLEANED_RECORDS, _POINTS) + "\nSELECT * FROM points"

SERIES_SUMMARIES = _with(CLEANED_RECORDS, _POINTS) + """
, ends AS (
  SELECT entity_code, indicator_code, count(*) AS points, min(value_numeric) AS min_value,
         max(value_numeric) AS max_value,
         arg_min(observation_date, (observation_date, record_id)) AS first_date,
         arg_min(value_numeric, (observation_date, record_id)) AS first_value,
         arg_max(observation_date, (observation_date, record_id)) AS latest_date,
         arg_max(value_numeric, (observation_date, record_id)) AS latest_value
  FROM points GROUP BY entity_code, indicator_code
)
SELECT *, latest_value - first_value AS total_growth,
       CASE WHEN latest_date = first_date THEN 0.0
            ELSE (latest_value - first_value) / (date_diff('day', first_date, latest_date) / 365.25) END AS annual_growth
FROM ends"""

FORWARD_FILLED = _with(CLEANED_RECORDS) + """
SELECT record_id, entity_code, indicator_code, observation_date,
       CASE WHEN entity_code IS NULL OR indicator_code IS NULL THEN NULL
            ELSE last_value(value_numeric IGNORE NULLS) OVER (
              PARTITION BY entity_code, indicator_code ORDER BY observation_date ASC NULLS LAST, record_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS value_filled
FROM cleaned"""

INTERPOLATED = _with(CLEANED_RECORDS) + """
, o AS (
  SELECT record_id, entity_code, indicator_code, observation_date, value_numeric AS v,
         row_number() OVER (PARTITION BY entity_code, indicator_code ORDER BY observation_date, record_id) AS pos
  FROM cleaned WHERE record_type = 'observation' AND entity_code IS NOT NULL AND indicator_code IS NOT NULL
    AND observation_date IS NOT NULL
), n AS (
  SELECT *,
    max(CASE WHEN v IS NOT NULL THEN pos END) OVER (PARTITION BY entity_code, indicator_code ORDER BY pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
    min(CASE WHEN v IS NOT NULL THEN pos END) OVER (PARTITION BY entity_code, indicator_code ORDER BY pos
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS q
  FROM o
)
SELECT a.record_id, a.entity_code, a.indicator_code, a.observation_date,
  CASE WHEN a.v IS NOT NULL THEN a.v
       WHEN a.p IS NULL THEN NULL
       WHEN a.q IS NULL THEN pv.v
       ELSE pv.v + (qv.v - pv.v) * (a.pos - a.p) / (a.q - a.p) END AS value_interpolated
FROM n a
LEFT JOIN o pv ON pv.entity_code = a.entity_code AND pv.indicator_code = a.indicator_code AND pv.pos = a.p
LEFT JOIN o qv ON qv.entity_code = a.entity_code AND qv.indicator_code = a.indicator_code AND qv.pos = a.q"""

STEP_GROWTH = _with(CLEANED_RECORDS, _POINTS) + """
, s AS (
  SELECT *, lag(value_numeric) OVER w AS pv, lag(observation_date) OVER w AS pd
  FROM points WINDOW w AS (PARTITION BY entity_code, indicator_code ORDER BY observation_date, record_id)
)
SELECT record_id, entity_code, indicator_code, observation_date, value_numeric,
       value_numeric - pv AS absolute_growth,
       CASE WHEN pv <> 0 THEN 100.0 * (value_numeric - pv) / pv END AS growth_rate,
       date_diff('day', pd, observation_date)::INTEGER AS days_between,
       CASE WHEN pv <> 0 AND date_diff('day', pd, observation_date) <> 0
            THEN 100.0 * (value_numeric - pv) / pv * 365.0 / date_diff('day', pd, observation_date) END
         AS annualized_growth
FROM s WHERE pd IS NOT NULL"""

EVENT_TIMELINE = _with(CLEANED_RECORDS, _EVENTS) + """
SELECT entity_code,
       row_number() OVER (PARTITION BY entity_code ORDER BY event_date, event_id, record_id)::INTEGER AS ordinal,
       record_id, event_id, event_name, event_date, category, source_name, confidence
FROM events"""

LINKED_EVENTS = _with(CLEANED_RECORDS, _EVENTS) + """
SELECT l.record_id, l.parent_id,
       CASE WHEN e.event_id IS NULL THEN 'Unknown' ELSE e.event_name END AS event_name,
       CASE WHEN e.event_id IS NULL THEN 'unknown' ELSE e.category END AS event_category,
       e.entity_code AS event_entity, l.related_indicator AS indicator_code, l.impact_direction AS direction,
       coalesce(l.impact_magnitude, 0.1) AS magnitude, coalesce(l.lag_months, 12.0) AS lag_months
FROM cleaned l LEFT JOIN events_by_id e ON e.event_id = l.parent_id
WHERE l.record_type = 'impact_link'"""

_LINKED = """
linked AS (
  SELECT l.record_id, l.parent_id, l.related_indicator AS indicator_code, l.impact_direction AS direction,
         coalesce(l.impact_magnitude, 0.1) AS magnitude, coalesce(l.lag_months, 12.0) AS lag_months
  FROM cleaned l WHERE l.record_type = 'impact_link'
)"""

EVENT_ESTIMATES = _with(CLEANED_RECORDS, _EVENTS, _LINKED) + """
, pairs AS (
  SELECT e.event_id, e.entity_code, e.event_name, c.code AS indicator_code
  FROM events_by_id e,
       (VALUES ('ACC_OWNERSHIP'), ('ACC_MM_ACCOUNT'), ('USG_DIGITAL_PAYMENT'), ('USG_RECEIVE_WAGES')) c(code)
), tier1 AS (
  SELECT event_id, indicator_code, f.m, f.l, f.d FROM (
    SELECT parent_id AS event_id, indicator_code,
           arg_min({'m': magnitude, 'l': lag_months, 'd': direction}, record_id) AS f
    FROM linked WHERE parent_id IS NOT NULL AND indicator_code IS NOT NULL GROUP BY 1, 2)
), priors AS (
  SELECT ev.priority, ev.category, ev.keywords, p.indicator_code, p.magnitude, p.lag_months
  FROM evidence ev, unnest(ev.priors) t(p)
), tier2 AS (
  SELECT pr.event_id, pr.indicator_code,
         arg_min(x.category, x.priority) AS cat, arg_min(x.magnitude, x.priority) AS m,
         arg_min(x.lag_months, x.priority) AS l
  FROM pairs pr JOIN priors x ON x.indicator_code = pr.indicator_code
   AND len(list_filter(x.keywords, lambda k: contains(lower(pr.event_name), lower(k)))) > 0
  GROUP BY 1, 2
)
SELECT p.event_id, p.entity_code, p.indicator_code,
  CASE WHEN t1.event_id IS NOT NULL THEN t1.m WHEN t2.event_id IS NOT NULL THEN t2.m
       ELSE CASE p.indicator_code WHEN 'ACC_OWNERSHIP' THEN 0.10 WHEN 'ACC_MM_ACCOUNT' THEN 0.15
            WHEN 'USG_DIGITAL_PAYMENT' THEN 0.12 WHEN 'USG_RECEIVE_WAGES' THEN 0.08 ELSE 0.10 END END AS magnitude,
  CASE WHEN t1.event_id IS NOT NULL THEN t1.l WHEN t2.event_id IS NOT NULL THEN t2.l ELSE 12.0 END AS lag_months,
  CASE WHEN t1.event_id IS NOT NULL THEN t1.d ELSE 'positive' END AS direction,
  CASE WHEN t1.event_id IS NOT NULL OR t2.event_id IS NOT NULL THEN 'medium' ELSE 'low' END AS confidence,
  CASE WHEN t1.event_id IS NOT NULL THEN 'direct_link' WHEN t2.event_id IS NOT NULL THEN 'Comparable: ' || t2.cat
       ELSE 'modeled' END AS evidence
FROM pairs p
LEFT JOIN tier1 t1 ON t1.event_id = p.event_id AND t1.indicator_code = p.indicator_code
LEFT JOIN tier2 t2 ON t2.event_id = p.event_id AND t2.indicator_code = p.indicator_code"""

BEFORE_AFTER_CHANGE = _with(CLEANED_RECORDS, _EVENTS) + """
, pts AS (
  SELECT entity_code, indicator_code, record_id, observation_date AS d, value_numeric AS v FROM cleaned
  WHERE record_type = 'observation' AND value_numeric IS NOT NULL AND observation_date IS NOT NULL
    AND entity_code IS NOT NULL AND indicator_code IS NOT NULL
), p AS (
  SELECT DISTINCT r.event_id, r.indicator_code, e.entity_code, e.event_date, e.event_id IS NOT NULL AS known
  FROM review_pairs r LEFT JOIN events_by_id e ON e.event_id = r.event_id
), g AS (
  SELECT p.event_id, p.indicator_code, any_value(p.known) AS known, count(x.d) AS n_all,
         arg_max(x.v, (x.d, x.record_id)) FILTER (WHERE x.d < p.event_date) AS pre_value,
         max(x.d) FILTER (WHERE x.d < p.event_date) AS pre_date,
         arg_min(x.v, (x.d, x.record_id)) FILTER (WHERE x.d > p.event_date) AS post_value,
         min(x.d) FILTER (WHERE x.d > p.event_date) AS post_date,
         count(*) FILTER (WHERE x.d < p.event_date) AS pre_points,
         count(*) FILTER (WHERE x.d > p.event_date) AS post_points
  FROM p LEFT JOIN pts x ON x.entity_code = p.entity_code AND x.indicator_code = p.indicator_code
  GROUP BY p.event_id, p.indicator_code
), s AS (
  SELECT *, CASE WHEN NOT known THEN 'unknown event' WHEN n_all = 0 THEN 'no data'
                 WHEN pre_date IS NULL OR post_date IS NULL THEN 'insufficient data' ELSE 'ok' END AS status
  FROM g
)
SELECT event_id, indicator_code, status,
  CASE WHEN status = 'ok' THEN pre_date END AS pre_date, CASE WHEN status = 'ok' THEN pre_value END AS pre_value,
  CASE WHEN status = 'ok' THEN post_date END AS post_date, CASE WHEN status = 'ok' THEN post_value END AS post_value,
  CASE WHEN status = 'ok' THEN post_value - pre_value END AS change,
  CASE WHEN status = 'ok' THEN round_even(date_diff('day', pre_date, post_date) / 30.0, 1) END AS months,
  CASE WHEN status = 'ok' THEN (post_value - pre_value) / (date_diff('day', pre_date, post_date) / 30.0) END
    AS monthly_rate,
  CASE WHEN status = 'ok' THEN 12 * (post_value - pre_value) / (date_diff('day', pre_date, post_date) / 30.0) END
    AS annualized,
  CASE WHEN status = 'ok' THEN pre_points END AS pre_points,
  CASE WHEN status = 'ok' THEN post_points END AS post_points,
  CASE WHEN status = 'ok' THEN CASE WHEN pre_points >= 2 AND post_points >= 2 THEN 'high' ELSE 'medium' END END
    AS confidence
FROM s"""

LINEAR_TRENDS = _with(CLEANED_RECORDS) + """
, o AS (
  SELECT entity_code, indicator_code, record_id, observation_date, value_numeric AS v,
         min(observation_date) OVER (PARTITION BY entity_code, indicator_code) AS first_date
  FROM cleaned WHERE record_type = 'observation' AND entity_code IS NOT NULL AND indicator_code IS NOT NULL
    AND value_numeric IS NOT NULL AND observation_date IS NOT NULL
), t AS (SELECT *, date_diff('day', first_date, observation_date) / 365.25 AS t FROM o),
f AS (
  SELECT entity_code, indicator_code, count(*) AS n, min(first_date) AS first_date,
         count(DISTINCT observation_date) AS dates,
         regr_intercept(v, t) AS intercept, regr_slope(v, t) AS slope,
         regr_sxx(v, t) AS sxx, regr_syy(v, t) AS syy, regr_sxy(v, t) AS sxy,
         max(v) > min(v) AS varies
  FROM t GROUP BY 1, 2 HAVING count(*) >= 2
), e AS (
  SELECT t.entity_code, t.indicator_code, sqrt(avg(power(t.v - (f.intercept + f.slope * t.t), 2))) AS rmse,
         avg(abs(t.v - (f.intercept + f.slope * t.t))) AS mae
  FROM t JOIN f USING (entity_code, indicator_code) GROUP BY 1, 2
)
SELECT f.entity_code, f.indicator_code,
  CASE WHEN n >= 3 AND dates >= 2 THEN 'ok' ELSE 'insufficient data' END AS status, n, first_date,
  CASE WHEN n >= 3 AND dates >= 2 THEN intercept END AS intercept,
  CASE WHEN n >= 3 AND dates >= 2 THEN slope END AS slope,
  CASE WHEN n >= 3 AND dates >= 2 AND varies THEN sxy * sxy / (sxx * syy) END AS r_squared,
  CASE WHEN n >= 3 AND dates >= 2 THEN
    sqrt(greatest(0, 1 - coalesce(CASE WHEN varies THEN sxy * sxy / (sxx * syy) END, 0)) * syy / sxx / (n - 2))
  END AS std_err,
  CASE WHEN n >= 3 AND dates >= 2 THEN rmse END AS rmse, CASE WHEN n >= 3 AND dates >= 2 THEN mae END AS mae,
  CASE WHEN n >= 3 AND dates >= 2 THEN slope END AS annual_growth_rate
FROM f JOIN e USING (entity_code, indicator_code)"""

ENTITY_LINK_COUNTS = _with(CLEANED_RECORDS) + """
SELECT entity_code, count(*) AS links, count(DISTINCT related_indicator) AS indicators,
  count(*) FILTER (WHERE impact_direction = 'positive') AS positive,
  count(*) FILTER (WHERE impact_direction = 'negative') AS negative,
  count(*) FILTER (WHERE impact_direction = 'neutral') AS neutral,
  count(*) FILTER (WHERE impact_direction IS NULL OR impact_direction NOT IN ('positive', 'negative', 'neutral'))
    AS no_direction
FROM cleaned WHERE record_type = 'impact_link' GROUP BY entity_code"""

YEARLY_COVERAGE = _with(CLEANED_RECORDS) + """
, o AS (SELECT * FROM cleaned WHERE record_type = 'observation' AND indicator_code IS NOT NULL
          AND observation_date IS NOT NULL)
SELECT c.indicator_code, y.year::INTEGER AS year,
       count(o.value_numeric) AS "values"
FROM (SELECT DISTINCT indicator_code FROM o) c CROSS JOIN (SELECT DISTINCT year(observation_date) AS year FROM o) y
LEFT JOIN o ON o.indicator_code = c.indicator_code AND year(o.observation_date) = y.year
GROUP BY 1, 2"""

ENTITY_SUMMARIES = _with(CLEANED_RECORDS) + """
, own AS (
  SELECT entity_code, value_numeric - lag(value_numeric) OVER (PARTITION BY entity_code
           ORDER BY observation_date, record_id) AS step
  FROM cleaned WHERE record_type = 'observation' AND indicator_code = 'ACC_OWNERSHIP'
    AND value_numeric IS NOT NULL AND observation_date IS NOT NULL AND entity_code IS NOT NULL
), steps AS (SELECT entity_code, avg(step) AS mean_ownership_step FROM own GROUP BY 1)
SELECT c.entity_code, count(*) AS total_records,
  count(*) FILTER (WHERE record_type = 'observation') AS observations,
  count(*) FILTER (WHERE record_type = 'event') AS events,
  count(*) FILTER (WHERE record_type = 'impact_link') AS impact_links,
  count(*) FILTER (WHERE record_type = 'target') AS targets,
  count(DISTINCT indicator_code) AS distinct_codes,
  min(year(observation_date))::INTEGER AS first_year, max(year(observation_date))::INTEGER AS last_year,
  any_value(s.mean_ownership_step) AS mean_ownership_step
FROM cleaned c LEFT JOIN steps s ON s.entity_code = c.entity_code
WHERE c.entity_code IS NOT NULL GROUP BY c.entity_code"""

LATEST_BENCHMARK_GAPS = _with(CLEANED_RECORDS, _POINTS) + """
, latest AS (
  SELECT entity_code, indicator_code, arg_max(observation_date, (observation_date, record_id)) AS latest_date,
         arg_max(value_numeric, (observation_date, record_id)) AS latest_value
  FROM points GROUP BY 1, 2
)
SELECT f.figure_id, f.entity_code, f.indicator_code, f.reference_year, f.benchmark_value, l.latest_date,
       l.latest_value, f.benchmark_value - l.latest_value AS gap
FROM peer_figures f JOIN latest l USING (entity_code, indicator_code)"""

RESOLVED_EVENTS = _with(CLEANED_RECORDS, _EVENTS) + "\nSELECT * FROM events"


# ---------------------------------------------------------------- trends and forecasts

_EST_TAIL = EVENT_ESTIMATES.split("\n, pairs AS (", 1)[1]
_ESTIMATES = (_LINKED + ",\npairs AS (" + _EST_TAIL.split("\nSELECT p.event_id", 1)[0]
              + ",\nestimates AS (\nSELECT p.event_id" + _EST_TAIL.split("\nSELECT p.event_id", 1)[1] + "\n)")

_TRENDS = """
tpts AS (
  SELECT entity_code, indicator_code, record_id, observation_date, value_numeric AS v,
         min(observation_date) OVER (PARTITION BY entity_code, indicator_code) AS first_date
  FROM cleaned WHERE record_type = 'observation' AND entity_code IS NOT NULL AND indicator_code IS NOT NULL
    AND value_numeric IS NOT NULL AND observation_date IS NOT NULL
),
tt AS (
  SELECT *, date_diff('day', first_date, observation_date) / 365.25 AS t,
         CASE WHEN v > 0 THEN ln(v) END AS lv,
         CASE WHEN v > 0 AND v < 100 THEN ln((100 - v) / v) END AS gv
  FROM tpts
),
coef AS (
  SELECT entity_code, indicator_code, count(*) AS n, min(first_date) AS first_date,
         count(DISTINCT observation_date) AS dates, count(*) FILTER (WHERE v <= 0) AS nonpos,
         count(gv) AS gn, count(DISTINCT observation_date) FILTER (WHERE gv IS NOT NULL) AS gdates,
         regr_intercept(v, t) AS la, regr_slope(v, t) AS lb,
         regr_intercept(lv, t) AS ea, regr_slope(lv, t) AS eb,
         regr_intercept(gv, t) AS ga, regr_slope(gv, t) AS gb,
         arg_max(v, (observation_date, record_id)) AS last_value, max(observation_date) AS last_date
  FROM tt GROUP BY 1, 2 HAVING count(*) >= 2
),
errs AS (
  SELECT c.entity_code, c.indicator_code,
    sqrt(avg(power(x.v - (c.la + c.lb * x.t), 2))) AS lrmse, avg(abs(x.v - (c.la + c.lb * x.t))) AS lmae,
    sqrt(avg(power(x.v - exp(c.ea + c.eb * x.t), 2))) AS ermse, avg(abs(x.v - exp(c.ea + c.eb * x.t))) AS emae,
    sqrt(avg(power(x.v - 100 / (1 + exp(c.gb * (x.t - CASE WHEN c.gb <> 0 THEN c.ga / -c.gb ELSE 0 END))), 2)))
      AS grmse,
    avg(abs(x.v - 100 / (1 + exp(c.gb * (x.t - CASE WHEN c.gb <> 0 THEN c.ga / -c.gb ELSE 0 END))))) AS gmae
  FROM tt x JOIN coef c USING (entity_code, indicator_code) GROUP BY 1, 2
),
cands AS (
  SELECT c.entity_code, c.indicator_code, 'linear' AS model_type, 0 AS o, c.la AS alpha, c.lb AS beta,
         e.lrmse AS rmse, e.lmae AS mae, c.n, c.first_date, c.last_date, c.last_value
  FROM coef c JOIN errs e USING (entity_code, indicator_code) WHERE c.n >= 3 AND c.dates >= 2
  UNION ALL
  SELECT c.entity_code, c.indicator_code, 'exponential', 1, c.ea, c.eb, e.ermse, e.emae, c.n, c.first_date,
         c.last_date, c.last_value
  FROM coef c JOIN errs e USING (entity_code, indicator_code) WHERE c.n >= 3 AND c.dates >= 2 AND c.nonpos = 0
  UNION ALL
  SELECT c.entity_code, c.indicator_code, 'logistic', 2, c.ga, c.gb, e.grmse, e.gmae, c.n, c.first_date,
         c.last_date, c.last_value
  FROM coef c JOIN errs e USING (entity_code, indicator_code)
  WHERE c.n >= 3 AND c.dates >= 2 AND c.gn >= 2 AND c.gdates >= 2
),
best AS (
  SELECT * EXCLUDE (o) FROM cands
  QUALIFY row_number() OVER (PARTITION BY entity_code, indicator_code ORDER BY round(rmse, 9), o) = 1
),
months AS (
  SELECT last_day(DATE '2025-01-01' + to_months(i::INTEGER)) AS month_end FROM range(36) r(i)
),
base AS (
  SELECT b.entity_code, b.indicator_code, m.month_end, b.model_type,
    CASE b.model_type
      WHEN 'linear' THEN b.alpha + b.beta * (date_diff('day', b.first_date, m.month_end) / 365.25)
      WHEN 'exponential' THEN exp(b.alpha + b.beta * (date_diff('day', b.first_date, m.month_end) / 365.25))
      ELSE 100 / (1 + exp(b.beta * (date_diff('day', b.first_date, m.month_end) / 365.25
                                    - CASE WHEN b.beta <> 0 THEN b.alpha / -b.beta ELSE 0 END)))
    END AS base,
    b.rmse, b.n, b.last_value, b.last_date
  FROM best b CROSS JOIN months m
),
effects AS (
  SELECT ev.entity_code, es.indicator_code, m.month_end,
         count(*) FILTER (WHERE m.month_end >= ev.event_date) AS events_applied,
         sum(CASE WHEN m.month_end >= ev.event_date
                  THEN es.magnitude / (1 + exp(-0.5 * (date_diff('day', ev.event_date, m.month_end) / 30.44
                                                       - es.lag_months))) ELSE 0 END) AS impact
  FROM estimates es JOIN events_by_id ev ON ev.event_id = es.event_id AND ev.entity_code IS NOT NULL
  CROSS JOIN months m
  GROUP BY 1, 2, 3
),
fc AS (
  SELECT b.*, coalesce(e.events_applied, 0) AS events_applied, coalesce(e.impact, 0.0) AS impact,
    CASE WHEN e.entity_code IS NOT NULL THEN least(100, greatest(0, b.base + e.impact)) ELSE b.base END AS forecast,
    least(100, greatest(0, b.base - 1.959964 * b.rmse / sqrt(b.n))) AS lower,
    least(100, greatest(0, b.base + 1.959964 * b.rmse / sqrt(b.n))) AS upper
  FROM base b LEFT JOIN effects e USING (entity_code, indicator_code, month_end)
)"""

_FORECAST = _with(CLEANED_RECORDS, _EVENTS, _ESTIMATES, _TRENDS)

SELECTED_TRENDS = _FORECAST + """
SELECT entity_code, indicator_code, model_type, alpha, beta, rmse, mae, n, first_date, last_date, last_value
FROM best"""

MONTHLY_FORECASTS = _FORECAST + """
SELECT entity_code, indicator_code, month_end, model_type, base, forecast, lower, upper, last_value, last_date
FROM fc"""

EVENT_ADJUSTED_FORECASTS = _FORECAST + """
SELECT entity_code, indicator_code, month_end, base, events_applied, impact, forecast FROM fc"""

FORECAST_MILESTONES = _FORECAST + """
SELECT entity_code, indicator_code, l.level, strftime(min(month_end), '%Y-%m') AS month, 'base' AS scenario
FROM fc, (VALUES (50), (60), (70), (80)) l(level)
WHERE forecast >= l.level GROUP BY entity_code, indicator_code, l.level"""

TARGET_FORECASTS = _FORECAST + """
, tseries AS (
  SELECT DISTINCT entity_code, indicator_code FROM cleaned
  WHERE record_type = 'target' AND entity_code IS NOT NULL AND indicator_code IS NOT NULL
)
SELECT s.entity_code, s.indicator_code, f.month_end, f.model_type, f.forecast, f.lower, f.upper,
       CASE WHEN f.entity_code IS NULL THEN 'insufficient data' END AS error
FROM tseries s LEFT JOIN fc f USING (entity_code, indicator_code)"""

_SCENARIOS = """
, sc AS (SELECT * FROM (VALUES ('optimistic', 1.25, 0.75, true), ('base', 1.0, 1.0, true),
                               ('pessimistic', 0.75, 1.25, false)) s(scenario, mf, lf, inc)),
seff AS (
  SELECT s.scenario, ev.entity_code, es.indicator_code, m.month_end,
         sum(CASE WHEN m.month_end >= ev.event_date
                  THEN es.magnitude * s.mf / (1 + exp(-0.5 * (date_diff('day', ev.event_date, m.month_end) / 30.44
                                                       - es.lag_months * s.lf))) ELSE 0 END) AS impact
  FROM estimates es JOIN events_by_id ev ON ev.event_id = es.event_id AND ev.entity_code IS NOT NULL
  CROSS JOIN months m CROSS JOIN sc s WHERE s.inc
  GROUP BY 1, 2, 3, 4
),
sfc AS (
  SELECT b.entity_code, b.indicator_code, s.scenario, b.month_end, b.base,
    CASE WHEN e.entity_code IS NOT NULL THEN least(100, greatest(0, b.base + e.impact)) ELSE b.base END AS forecast
  FROM base b CROSS JOIN sc s
  LEFT JOIN seff e ON e.scenario = s.scenario AND e.entity_code = b.entity_code
   AND e.indicator_code = b.indicator_code AND e.month_end = b.month_end
)"""

SCENARIO_MONTHLY = _FORECAST + _SCENARIOS + """
SELECT entity_code, indicator_code, scenario, month_end, base, forecast FROM sfc"""

SCENARIO_YEARLY = _FORECAST + _SCENARIOS + """
, y AS (
  SELECT entity_code, indicator_code, year(month_end)::INTEGER AS year,
         avg(forecast) FILTER (WHERE scenario = 'optimistic') AS optimistic,
         avg(forecast) FILTER (WHERE scenario = 'base') AS base,
         avg(forecast) FILTER (WHERE scenario = 'pessimistic') AS pessimistic
  FROM sfc GROUP BY 1, 2, 3
)
SELECT y.entity_code, y.indicator_code, y.year, b.model_type,
  CASE b.model_type WHEN 'linear' THEN b.beta WHEN 'exponential' THEN (exp(b.beta) - 1) * 100 ELSE 0.0 END
    AS annual_growth,
  y.optimistic, y.base, y.pessimistic, y.optimistic - y.pessimistic AS spread,
  printf('%.1f - %.1f%%', round_even(y.pessimistic, 1), round_even(y.optimistic, 1)) AS range_label
FROM y JOIN best b USING (entity_code, indicator_code)"""

COMPOSITE_CURVES = _with(CLEANED_RECORDS, _EVENTS, _ESTIMATES) + """
, ev AS (SELECT * FROM events_by_id WHERE entity_code IS NOT NULL),
starts AS (SELECT entity_code, last_day(min(event_date)) AS start FROM ev GROUP BY 1),
grid AS (
  SELECT s.entity_code, i::INTEGER AS month_index, last_day(s.start + to_months(i::INTEGER)) AS month_end
  FROM starts s, range(36) r(i)
)
SELECT g.entity_code, es.indicator_code, g.month_index, g.month_end,
  count(*) FILTER (WHERE g.month_end >= e.event_date) AS events_applied,
  least(1.0, sum(CASE WHEN date_diff('day', e.event_date, g.month_end) >= 0
       THEN es.magnitude / (1 + exp(-0.5 * (date_diff('day', e.event_date, g.month_end) / 30.44 - es.lag_months)))
       ELSE 0 END)) AS total
FROM grid g JOIN ev e ON e.entity_code = g.entity_code JOIN estimates es ON es.event_id = e.event_id
GROUP BY 1, 2, 3, 4"""

PAIRWISE_CORRELATIONS = _with(CLEANED_RECORDS, _POINTS) + """
, ym AS (
  SELECT entity_code, year(observation_date) AS year, indicator_code, avg(value_numeric) AS m FROM points
  WHERE indicator_code IN ('ACC_OWNERSHIP', 'ACC_MM_ACCOUNT', 'USG_DIGITAL_PAYMENT', 'EN_SMARTPHONE', 'INF_AGENTS')
  GROUP BY 1, 2, 3
)
SELECT a.entity_code, a.indicator_code AS code_a, b.indicator_code AS code_b, count(*) AS common_years,
  CASE WHEN count(*) >= 2 AND var_pop(a.m) > 0 AND var_pop(b.m) > 0 THEN corr(a.m, b.m) END AS correlation
FROM ym a JOIN ym b ON a.entity_code = b.entity_code AND a.year = b.year
GROUP BY 1, 2, 3"""

PERIOD_GROWTH = _with(CLEANED_RECORDS, _POINTS) + """
, s AS (
  SELECT *, lag(value_numeric) OVER w AS pv, lag(observation_date) OVER w AS pd
  FROM points WINDOW w AS (PARTITION BY entity_code, indicator_code ORDER BY observation_date, record_id)
), r AS (
  SELECT record_id, entity_code, indicator_code, year(pd) || '-' || year(observation_date) AS period,
         pv AS start_value, value_numeric AS end_value, value_numeric - pv AS change,
         CASE WHEN date_diff('day', pd, observation_date) = 0 THEN 0.0
              ELSE (value_numeric - pv) / (date_diff('day', pd, observation_date) / 365.25) END AS annual_rate
  FROM s WHERE pd IS NOT NULL
)
SELECT *, avg(annual_rate) OVER (PARTITION BY entity_code, indicator_code) AS mean_annual_rate FROM r"""

SERIES_ZSCORES = _with(CLEANED_RECORDS, _POINTS) + """
SELECT record_id, entity_code, indicator_code, value_numeric,
  CASE WHEN max(value_numeric) OVER w > min(value_numeric) OVER w
       THEN (value_numeric - avg(value_numeric) OVER w) / stddev_samp(value_numeric) OVER w END AS value_normalized
FROM points WINDOW w AS (PARTITION BY entity_code, indicator_code)"""

INDICATOR_CATALOGUE = _with(CLEANED_RECORDS) + """
, c AS (SELECT * FROM cleaned WHERE indicator_code IS NOT NULL),
src AS (
  SELECT indicator_code, string_agg(source_name, ', ' ORDER BY source_name) AS sources FROM (
    SELECT * FROM (SELECT DISTINCT indicator_code, source_name FROM c WHERE source_name IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY indicator_code ORDER BY source_name) <= 3) GROUP BY 1
)
SELECT c.indicator_code,
  arg_min(indicator, (observation_date IS NULL, observation_date, record_id)) FILTER (WHERE indicator IS NOT NULL)
    AS indicator_name,
  string_agg(DISTINCT record_type, ', ' ORDER BY record_type) AS record_types,
  count(value_numeric) AS count, round_even(avg(value_numeric), 2) AS mean,
  round_even(min(value_numeric), 2) AS min, round_even(max(value_numeric), 2) AS max,
  coalesce(any_value(s.sources), '') AS sources
FROM c LEFT JOIN src s USING (indicator_code) GROUP BY c.indicator_code"""

DATE_RANGES = _with(CLEANED_RECORDS) + """
, d AS (
  SELECT record_type, 'observation_date' AS column_name, observation_date AS d FROM cleaned
  UNION ALL SELECT record_type, 'event_date', event_date FROM cleaned
  UNION ALL SELECT record_type, 'collection_date', collection_date FROM cleaned
)
SELECT coalesce(record_type, '*') AS scope, column_name, min(d) AS min_date, max(d) AS max_date,
       date_diff('day', min(d), max(d))::INTEGER AS span_days
FROM d WHERE d IS NOT NULL GROUP BY GROUPING SETS ((record_type, column_name), (column_name))"""

GENDER_COHORTS = _with(CLEANED_RECORDS) + """
, o AS (SELECT * FROM cleaned WHERE record_type = 'observation'),
t AS (
  SELECT o.*, 'female' AS cohort FROM o
  WHERE regexp_matches(lower(indicator), '(^|[^\\p{L}])(female|females|women)([^\\p{L}]|$)')
  UNION ALL
  SELECT o.*, 'male' FROM o
  WHERE regexp_matches(lower(indicator), '(^|[^\\p{L}])(male|males|men)([^\\p{L}]|$)')
)
SELECT record_id, cohort, entity_code, indicator_code, observation_date, value_numeric FROM t"""

STORED_PARAMETERS = """
WITH f AS (
  SELECT file_id, written_at, try_cast(body AS JSON) AS j FROM param_files
), kv AS (
  SELECT file_id, written_at, unnest(json_keys(j)) AS key, j FROM f
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), e AS (SELECT file_id, written_at, key, json_extract(j, '$."' || key || '"') AS v FROM kv)
SELECT file_id, key,
  CASE WHEN strpos(key, '_') > 0 THEN split_part(key, '_', 1) END AS event_id,
  CASE WHEN strpos(key, '_') > 0 THEN substr(key, strpos(key, '_') + 1) END AS indicator_code,
  CASE WHEN json_type(v, '$.magnitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(v, '$.magnitude')::DOUBLE END
    AS magnitude,
  CASE WHEN json_type(v, '$.lag_months') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(v, '$.lag_months')::DOUBLE END
    AS lag_months,
  CASE WHEN json_type(v, '$.function_type') = 'VARCHAR' THEN json_extract_string(v, '$.function_type') END
    AS function_type,
  CASE WHEN json_type(v, '$.confidence') = 'VARCHAR' THEN json_extract_string(v, '$.confidence') END AS confidence
FROM e"""

CUSTOM_SCENARIOS = _FORECAST + """
, ceff AS (
  SELECT r.scenario_id, ev.entity_code, es.indicator_code, m.month_end,
    count(*) FILTER (WHERE m.month_end >= ev.event_date) AS events_applied,
    sum(CASE WHEN m.month_end >= ev.event_date
             THEN es.magnitude * r.impact_factor / (1 + exp(-0.5 * (date_diff('day', ev.event_date, m.month_end) / 30.44
                                                            - es.lag_months * r.lag_factor))) ELSE 0 END) AS impact
  FROM estimates es JOIN events_by_id ev ON ev.event_id = es.event_id AND ev.entity_code IS NOT NULL
  JOIN scenario_requests r ON r.include_events AND (r.categories IS NULL OR list_contains(r.categories, ev.category))
  CROSS JOIN months m
  GROUP BY 1, 2, 3, 4
)
SELECT r.scenario_id, b.entity_code, b.indicator_code, b.month_end, b.base,
  coalesce(e.events_applied, 0) AS events_applied,
  CASE WHEN e.scenario_id IS NOT NULL THEN least(100, greatest(0, b.base + e.impact)) ELSE b.base END AS forecast
FROM base b CROSS JOIN scenario_requests r
LEFT JOIN ceff e ON e.scenario_id = r.scenario_id AND e.entity_code = b.entity_code
 AND e.indicator_code = b.indicator_code AND e.month_end = b.month_end"""

TARGET_GAPS = _FORECAST + _SCENARIOS + """
, y AS (
  SELECT entity_code, indicator_code, scenario, year(month_end) AS year, avg(forecast) AS mean
  FROM sfc GROUP BY 1, 2, 3, 4
), t AS (
  SELECT record_id, entity_code, indicator_code, year(observation_date) AS target_year, value_numeric AS target_value
  FROM cleaned WHERE record_type = 'target' AND entity_code IS NOT NULL AND indicator_code IS NOT NULL
    AND value_numeric IS NOT NULL AND observation_date IS NOT NULL AND year(observation_date) >= 2025
), g AS (
  SELECT t.record_id, s.scenario, t.entity_code, t.indicator_code, t.target_year::INTEGER AS target_year,
    t.target_value,
    CASE WHEN t.target_year <= 2027 THEN yi.mean
         WHEN year(b.last_date) <> 2027
         THEN yf.mean + (yf.mean - b.last_value) / (2027 - year(b.last_date)) * (t.target_year - 2027) END
      AS projected
  FROM t JOIN best b USING (entity_code, indicator_code)
  CROSS JOIN (VALUES ('optimistic'), ('base'), ('pessimistic')) s(scenario)
  LEFT JOIN y yi ON yi.entity_code = t.entity_code AND yi.indicator_code = t.indicator_code
   AND yi.scenario = s.scenario AND yi.year = t.target_year
  JOIN y yf ON yf.entity_code = t.entity_code AND yf.indicator_code = t.indicator_code
   AND yf.scenario = s.scenario AND yf.year = 2027
)
SELECT *, projected - target_value AS gap,
  CASE WHEN projected - target_value >= 0 THEN 'Above target'
       WHEN projected - target_value < 0 THEN 'Below target' END AS status
FROM g"""

DENSE_PANEL = _with(CLEANED_RECORDS, _POINTS) + """
, raw AS (SELECT entity_code, observation_date, indicator_code, avg(value_numeric) AS raw FROM points GROUP BY 1, 2, 3),
grid AS (
  SELECT d.entity_code, d.observation_date, c.indicator_code
  FROM (SELECT DISTINCT entity_code, observation_date FROM raw) d
  JOIN (SELECT DISTINCT entity_code, indicator_code FROM raw) c USING (entity_code)
), f AS (
  SELECT g.*, r.raw,
    last_value(r.raw IGNORE NULLS) OVER (PARTITION BY g.entity_code, g.indicator_code ORDER BY g.observation_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff,
    first_value(r.raw IGNORE NULLS) OVER (PARTITION BY g.entity_code, g.indicator_code ORDER BY g.observation_date
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bf
  FROM grid g LEFT JOIN raw r USING (entity_code, observation_date, indicator_code)
)
SELECT entity_code, observation_date, indicator_code, coalesce(ff, bf) AS value FROM f"""

ANALYSIS_READY = _with(CLEANED_RECORDS) + """
, f AS (
  SELECT *, CASE WHEN entity_code IS NULL OR indicator_code IS NULL THEN NULL
       ELSE last_value(value_numeric IGNORE NULLS) OVER (PARTITION BY entity_code, indicator_code
         ORDER BY observation_date ASC NULLS LAST, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS fv
  FROM cleaned
), s AS (
  SELECT *, count(fv) OVER w AS n, avg(fv) OVER w AS m, stddev_samp(fv) OVER w AS sd,
         max(fv) OVER w > min(fv) OVER w AS varies
  FROM f WINDOW w AS (PARTITION BY entity_code, indicator_code)
)
SELECT record_id, record_type, entity_code, indicator_code,
  regexp_replace(regexp_replace(indicator, '[\\s\\x{00A0}\\x{2007}\\x{202F}\\x{3000}]+', ' ', 'g'),
                 '^ | $', '', 'g') AS indicator,
  CASE WHEN upper(indicator_code) LIKE 'ACC\\_%' ESCAPE '\\' THEN 'access'
       WHEN upper(indicator_code) LIKE 'USG\\_%' ESCAPE '\\' THEN 'usage'
       WHEN upper(indicator_code) LIKE 'EN\\_%' ESCAPE '\\' THEN 'enabler'
       WHEN upper(indicator_code) LIKE 'INF\\_%' ESCAPE '\\' THEN 'infrastructure' ELSE 'other' END
    AS indicator_category,
  observation_date, fv AS value_numeric,
  CASE WHEN entity_code IS NOT NULL AND indicator_code IS NOT NULL AND varies THEN (fv - m) / sd END
    AS value_normalized,
  confidence, year(observation_date)::INTEGER AS year, month(observation_date)::INTEGER AS month,
  quarter(observation_date)::INTEGER AS quarter
FROM s"""

EVENT_ASSOCIATIONS = _with(CLEANED_RECORDS, _EVENTS) + """
, l AS (
  SELECT l.record_id, CASE WHEN e.event_id IS NULL THEN 'Unknown' ELSE e.event_name END AS event_name,
         CASE WHEN e.event_id IS NULL THEN 'unknown' ELSE e.category END AS event_category,
         e.entity_code AS event_entity, l.related_indicator AS indicator_code, l.impact_direction AS direction,
         coalesce(l.impact_magnitude, 0.1) AS magnitude
  FROM cleaned l LEFT JOIN events_by_id e ON e.event_id = l.parent_id
  WHERE l.record_type = 'impact_link' AND l.related_indicator IS NOT NULL
), modal AS (
  SELECT event_entity, event_name, event_category, indicator_code, direction FROM (
    SELECT event_entity, event_name, event_category, indicator_code, direction, count(*) AS c FROM l
    WHERE direction IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY event_entity, event_name, event_category, indicator_code
                             ORDER BY c DESC, direction) = 1
), g AS (
  SELECT event_entity, event_name, event_category, indicator_code, count(*) AS links, avg(magnitude) AS mean_magnitude
  FROM l GROUP BY ALL
)
SELECT g.*, m.direction AS modal_direction,
  CASE WHEN m.direction IS NULL OR m.direction = 'positive' THEN g.mean_magnitude ELSE -g.mean_magnitude END
    AS signed_magnitude
FROM g LEFT JOIN modal m ON m.event_entity IS NOT DISTINCT FROM g.event_entity AND m.event_name = g.event_name
  AND m.event_category IS NOT DISTINCT FROM g.event_category AND m.indicator_code = g.indicator_code"""

EVIDENCE_MATCHES = _with(CLEANED_RECORDS, _EVENTS) + """
, pairs AS (
  SELECT e.event_id, e.event_name, c.code AS indicator_code FROM events_by_id e,
    (VALUES ('ACC_OWNERSHIP'), ('ACC_MM_ACCOUNT'), ('USG_DIGITAL_PAYMENT'), ('USG_RECEIVE_WAGES')) c(code)
), priors AS (
  SELECT ev.priority, ev.category, ev.keywords, p.indicator_code, p.magnitude, p.lag_months
  FROM evidence ev, unnest(ev.priors) t(p)
)
SELECT pr.event_id, pr.indicator_code, any_value(pr.event_name) AS event_name,
       arg_min(x.category, x.priority) AS category, arg_min(x.magnitude, x.priority) AS magnitude,
       arg_min(x.lag_months, x.priority) AS lag_months
FROM pairs pr JOIN priors x ON x.indicator_code = pr.indicator_code
 AND len(list_filter(x.keywords, lambda k: contains(lower(pr.event_name), lower(k)))) > 0
GROUP BY 1, 2"""

_PARAMS = "stored AS (" + STORED_PARAMETERS.strip().replace("WITH f AS (", "SELECT * FROM (WITH f AS (", 1) + "))"
_PARAMS = _PARAMS.replace("SELECT file_id, key,", "SELECT file_id, written_at, key,", 1)

CURRENT_PARAMETERS = "WITH " + _PARAMS + """
SELECT key, s.e.event_id, s.e.indicator_code, s.e.magnitude, s.e.lag_months, s.e.function_type, s.e.confidence,
       s.e.file_id, s.e.written_at
FROM (SELECT key, arg_max({'event_id': event_id, 'indicator_code': indicator_code, 'magnitude': magnitude,
        'lag_months': lag_months, 'function_type': function_type, 'confidence': confidence, 'file_id': file_id,
        'written_at': written_at}, (written_at, file_id)) AS e FROM stored GROUP BY key) s"""

STORED_PARAMETER_FORECASTS = _FORECAST + ", " + _PARAMS + """
, cur AS (
  SELECT key, arg_max({'e': event_id, 'i': indicator_code, 'm': magnitude, 'l': lag_months, 'f': function_type},
                      (written_at, file_id)) AS p
  FROM stored GROUP BY key
), direction AS (
  SELECT parent_id, related_indicator, arg_min({'d': impact_direction}, record_id) AS d
  FROM cleaned WHERE record_type = 'impact_link' GROUP BY 1, 2
), pairs2 AS (
  SELECT ev.entity_code, c.p.i AS indicator_code, ev.event_date, coalesce(c.p.m, 0) AS m, coalesce(c.p.l, 12) AS l,
         coalesce(c.p.f, 'sigmoid') AS f, coalesce(d.d.d, 'positive') AS direction
  FROM cur c JOIN events_by_id ev ON ev.event_id = c.p.e
  LEFT JOIN direction d ON d.parent_id = c.p.e AND d.related_indicator = c.p.i
), timed AS (
  SELECT p.*, m.month_end, date_diff('day', p.event_date, m.month_end) / 30.44 AS t FROM pairs2 p CROSS JOIN months m
), shaped AS (
  SELECT *, CASE WHEN t < 0 THEN 0 WHEN f = 'sigmoid' THEN m / (1 + exp(-0.5 * (t - l)))
                 WHEN f = 'linear' THEN CASE WHEN t < l THEN m * t / l ELSE m END
                 WHEN f = 'exponential' THEN CASE WHEN l <= 0 THEN m ELSE m * (1 - exp(-3 * t / l)) END
                 ELSE m END AS effect
  FROM timed
), summed AS (
  SELECT entity_code, indicator_code, month_end, count(*) FILTER (WHERE t >= 0) AS n, sum(effect) AS impact,
         sum(CASE WHEN direction = 'positive' THEN 100 * effect ELSE -100 * effect END) AS points
  FROM shaped GROUP BY 1, 2, 3
)
SELECT b.entity_code, b.indicator_code, b.month_end, b.base, coalesce(s.n, 0) AS events_applied,
  coalesce(s.impact, 0) AS impact,
  CASE WHEN s.n IS NULL THEN b.base ELSE least(100, greatest(0, b.base + s.impact)) END AS forecast,
  coalesce(s.points, 0) AS impact_points,
  CASE WHEN s.n IS NULL THEN b.base ELSE least(100, greatest(0, b.base + s.points)) END AS forecast_points
FROM base b LEFT JOIN summed s USING (entity_code, indicator_code, month_end)"""

PAIR_PARAMETER_LOOKUP = _with(CLEANED_RECORDS, _EVENTS, _PARAMS) + """
, cur AS (
  SELECT event_id, indicator_code, arg_max({'m': magnitude, 'l': lag_months, 'f': function_type, 'c': confidence},
                                           (written_at, file_id)) AS p
  FROM stored WHERE event_id IS NOT NULL GROUP BY 1, 2
)
SELECT r.pair_id, r.event_id, r.indicator_code, e.entity_code, e.event_name, e.event_date, e.category,
       c.p.m AS magnitude, c.p.l AS lag_months, c.p.f AS function_type, c.p.c AS confidence
FROM review_pairs r LEFT JOIN events_by_id e ON e.event_id = r.event_id
LEFT JOIN cur c ON c.event_id = r.event_id AND c.indicator_code = r.indicator_code"""

NATION_ADOPTION_FORECAST = """
WITH codes AS (SELECT * FROM (VALUES ('1-URGENT', 'ACC_OWNERSHIP'), ('2-HIGH', 'ACC_MM_ACCOUNT'),
    ('3-MEDIUM', 'USG_DIGITAL_PAYMENT'), ('4-NOT SPECIFIED', 'EN_SMARTPHONE'), ('5-LOW', 'INF_AGENTS')) t(p, code)),
cust AS (SELECT c_custkey, c_nationkey FROM customer),
sizes AS (SELECT c_nationkey, count(*) AS customers FROM cust GROUP BY 1),
nat AS (SELECT n.n_nationkey, n.n_name, s.customers FROM nation n JOIN sizes s ON s.c_nationkey = n.n_nationkey),
years AS (SELECT y::INTEGER AS y FROM range(1995, 2002) r(y)),
firsts AS (
  SELECT o.o_custkey, k.code, min(o.o_orderdate::DATE) AS d
  FROM orders o JOIN codes k ON k.p = o.o_orderpriority GROUP BY 1, 2
),
pts AS (
  SELECT n.n_name AS entity_code, k.code AS indicator_code, make_date(y.y, 12, 31) AS observation_date,
    100.0 * (SELECT count(*) FROM firsts f JOIN cust c ON c.c_custkey = f.o_custkey
             WHERE c.c_nationkey = n.n_nationkey AND f.code = k.code AND f.d <= make_date(y.y, 12, 31))
      / n.customers AS v
  FROM nat n, codes k, years y
),
tt AS (
  SELECT *, date_diff('day', DATE '1995-12-31', observation_date) / 365.25 AS t,
         CASE WHEN v > 0 THEN ln(v) END AS lv, CASE WHEN v > 0 AND v < 100 THEN ln((100 - v) / v) END AS gv
  FROM pts
),
coef AS (
  SELECT entity_code, indicator_code, count(*) FILTER (WHERE v <= 0) AS nonpos,
         count(gv) AS gn, count(DISTINCT observation_date) FILTER (WHERE gv IS NOT NULL) AS gdates,
         regr_intercept(v, t) AS la, regr_slope(v, t) AS lb, regr_intercept(lv, t) AS ea, regr_slope(lv, t) AS eb,
         regr_intercept(gv, t) AS ga, regr_slope(gv, t) AS gb
  FROM tt GROUP BY 1, 2
),
errs AS (
  SELECT c.entity_code, c.indicator_code,
    sqrt(avg(power(x.v - (c.la + c.lb * x.t), 2))) AS lr,
    sqrt(avg(power(x.v - exp(c.ea + c.eb * x.t), 2))) AS er,
    sqrt(avg(power(x.v - 100 / (1 + exp(c.gb * (x.t - CASE WHEN c.gb <> 0 THEN c.ga / -c.gb ELSE 0 END))), 2))) AS gr
  FROM tt x JOIN coef c USING (entity_code, indicator_code) GROUP BY 1, 2
),
cands AS (
  SELECT entity_code, indicator_code, 'linear' AS model_type, 0 AS o, la AS a, lb AS b, lr AS r FROM coef JOIN errs USING (entity_code, indicator_code)
  UNION ALL SELECT entity_code, indicator_code, 'exponential', 1, ea, eb, er FROM coef JOIN errs USING (entity_code, indicator_code) WHERE nonpos = 0
  UNION ALL SELECT entity_code, indicator_code, 'logistic', 2, ga, gb, gr FROM coef JOIN errs USING (entity_code, indicator_code) WHERE gn >= 2 AND gdates >= 2
),
best AS (
  SELECT * FROM cands QUALIFY row_number() OVER (PARTITION BY entity_code, indicator_code ORDER BY round(r, 9), o) = 1
),
m AS (SELECT last_day(DATE '2002-01-01' + to_months(i::INTEGER)) AS month_end FROM range(36) r(i)),
f AS (
  SELECT b.entity_code, b.indicator_code, b.model_type, m.month_end,
    CASE b.model_type WHEN 'linear' THEN b.a + b.b * (date_diff('day', DATE '1995-12-31', m.month_end) / 365.25)
      WHEN 'exponential' THEN exp(b.a + b.b * (date_diff('day', DATE '1995-12-31', m.month_end) / 365.25))
      ELSE 100 / (1 + exp(b.b * (date_diff('day', DATE '1995-12-31', m.month_end) / 365.25
                                 - CASE WHEN b.b <> 0 THEN b.a / -b.b ELSE 0 END))) END AS base
  FROM best b CROSS JOIN m
)
SELECT entity_code AS entity, indicator_code, year(month_end)::INTEGER AS year, model_type,
       avg(base) AS mean, min(base) AS min, max(base) AS max
FROM f GROUP BY 1, 2, 3, 4"""

# ---------------------------------------------------------------- further derived jobs

_FITS = """
fits AS (
  SELECT c.entity_code, c.indicator_code, c.n, c.first_date, c.dates, c.nonpos, c.gn, c.gdates,
    c.la, c.lb, c.ea, c.eb, c.ga, c.gb, e.lrmse, e.lmae, e.ermse, e.emae, e.grmse, e.gmae,
    CASE WHEN c.n >= 3 AND c.dates >= 2 THEN 'ok' ELSE 'insufficient data' END AS lstatus,
    CASE WHEN NOT (c.n >= 3 AND c.dates >= 2) THEN 'insufficient data' WHEN c.nonpos > 0 THEN 'non-positive values'
         ELSE 'ok' END AS estatus,
    c.n >= 3 AND c.dates >= 2 AND c.gn >= 2 AND c.gdates >= 2 AS is_logistic
  FROM coef c JOIN errs e USING (entity_code, indicator_code)
), moments AS (
  SELECT entity_code, indicator_code, regr_r2(lv, t) AS er2, regr_sxx(lv, t) AS esxx, regr_syy(lv, t) AS esyy,
         regr_sxy(lv, t) AS esxy, regr_sxx(gv, t) AS gsxx, regr_syy(gv, t) AS gsyy, regr_sxy(gv, t) AS gsxy,
         regr_sxx(v, t) AS lsxx, regr_syy(v, t) AS lsyy, regr_sxy(v, t) AS lsxy,
         max(v) > min(v) AS varies, max(gv) > min(gv) AS gvaries
  FROM tt GROUP BY 1, 2
)"""

EXPONENTIAL_TRENDS = _with(CLEANED_RECORDS, _EVENTS, _ESTIMATES, _TRENDS, _FITS) + """
SELECT f.entity_code, f.indicator_code, f.estatus AS status, f.n, f.first_date,
  CASE WHEN f.estatus = 'ok' THEN exp(f.ea) END AS a, CASE WHEN f.estatus = 'ok' THEN f.eb END AS b,
  CASE WHEN f.estatus = 'ok' AND m.varies THEN m.esxy * m.esxy / (m.esxx * m.esyy) END AS r_squared,
  CASE WHEN f.estatus = 'ok' THEN sqrt(greatest(0, 1 - coalesce(CASE WHEN m.varies THEN m.esxy * m.esxy /
       (m.esxx * m.esyy) END, 0)) * m.esyy / m.esxx / (f.n - 2)) END AS std_err,
  CASE WHEN f.estatus = 'ok' THEN f.ermse END AS rmse, CASE WHEN f.estatus = 'ok' THEN f.emae END AS mae,
  CASE WHEN f.estatus = 'ok' THEN (exp(f.eb) - 1) * 100 END AS annual_growth_rate
FROM fits f JOIN moments m USING (entity_code, indicator_code)"""

LOGISTIC_TRENDS = _with(CLEANED_RECORDS, _EVENTS, _ESTIMATES, _TRENDS, _FITS) + """
, k AS (
  SELECT f.*, m.*, -f.gb AS kk, CASE WHEN f.gb <> 0 THEN f.ga / -f.gb ELSE 0 END AS t0 FROM fits f
  JOIN moments m USING (entity_code, indicator_code)
)
SELECT entity_code, indicator_code, lstatus AS status,
  CASE WHEN is_logistic THEN 'logistic' ELSE 'linear' END AS model_type, n, first_date,
  CASE WHEN is_logistic THEN kk END AS k, CASE WHEN is_logistic THEN t0 END AS t0,
  CASE WHEN is_logistic THEN (first_date + to_days(trunc(t0 * 365.25)::INTEGER))::DATE END AS inflection_date,
  CASE WHEN lstatus <> 'ok' THEN NULL WHEN is_logistic THEN
       CASE WHEN gvaries THEN gsxy * gsxy / (gsxx * gsyy) END
       ELSE CASE WHEN varies THEN lsxy * lsxy / (lsxx * lsyy) END END AS r_squared,
  CASE WHEN lstatus <> 'ok' THEN NULL WHEN is_logistic THEN grmse ELSE lrmse END AS rmse,
  CASE WHEN lstatus <> 'ok' THEN NULL WHEN is_logistic THEN gmae ELSE lmae END AS mae,
  CASE WHEN lstatus <> 'ok' THEN NULL WHEN is_logistic THEN 0.0 ELSE lb END AS annual_growth_rate
FROM k"""

TREND_RESIDUALS = _with(CLEANED_RECORDS, _EVENTS, _ESTIMATES, _TRENDS, _FITS) + """
, r AS (
  SELECT x.record_id, x.entity_code, x.indicator_code, 'linear' AS model_type, x.observation_date, x.v,
         f.la + f.lb * x.t AS fitted FROM tt x JOIN fits f USING (entity_code, indicator_code) WHERE f.lstatus = 'ok'
  UNION ALL
  SELECT x.record_id, x.entity_code, x.indicator_code, 'exponential', x.observation_date, x.v, exp(f.ea + f.eb * x.t)
  FROM tt x JOIN fits f USING (entity_code, indicator_code) WHERE f.estatus = 'ok'
  UNION ALL
  SELECT x.record_id, x.entity_code, x.indicator_code, 'logistic', x.observation_date, x.v,
         100 / (1 + exp(f.gb * (x.t - CASE WHEN f.gb <> 0 THEN f.ga / -f.gb ELSE 0 END)))
  FROM tt x JOIN fits f USING (entity_code, indicator_code) WHERE f.is_logistic
)
SELECT record_id, entity_code, indicator_code, model_type, observation_date, v AS value_numeric, fitted,
       v - fitted AS residual FROM r"""

FORECAST_ROLLUPS = _FORECAST + """
SELECT entity_code, indicator_code, year(month_end)::INTEGER AS year, quarter(month_end)::INTEGER AS quarter,
       avg(forecast) AS mean, min(forecast) AS min, max(forecast) AS max
FROM fc GROUP BY GROUPING SETS ((entity_code, indicator_code, year(month_end)),
                                (entity_code, indicator_code, year(month_end), quarter(month_end)))"""

INTERVAL_WIDTHS = _FORECAST + """
SELECT entity_code, indicator_code, year(month_end)::INTEGER AS year, avg(forecast) AS mean_forecast,
  avg(lower) AS mean_lower, avg(upper) AS mean_upper, avg(upper) - avg(lower) AS width,
  CASE WHEN avg(forecast) > 0 THEN 100 * (avg(upper) - avg(lower)) / avg(forecast) ELSE 0.0 END AS relative_width
FROM fc GROUP BY 1, 2, 3"""

GROWTH_FROM_LATEST = _FORECAST + """
, latest AS (
  SELECT entity_code, indicator_code, arg_max(value_numeric, (observation_date, record_id)) AS latest_value
  FROM cleaned WHERE record_type = 'observation' AND entity_code IS NOT NULL AND indicator_code IS NOT NULL
    AND value_numeric IS NOT NULL AND observation_date IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT f.entity_code, f.indicator_code, year(f.month_end)::INTEGER AS year, avg(f.forecast) AS forecast_mean,
       any_value(l.latest_value) AS latest_value, avg(f.forecast) - any_value(l.latest_value) AS growth
FROM fc f JOIN latest l USING (entity_code, indicator_code) GROUP BY 1, 2, 3"""

OUTLOOKS = _FORECAST + _SCENARIOS + """
SELECT entity_code, indicator_code, avg(forecast) AS base_mean,
  CASE WHEN avg(forecast) >= 60 THEN 'exceeds target' WHEN avg(forecast) >= 55 THEN 'approaches target'
       ELSE 'needs intervention' END AS outlook
FROM sfc WHERE scenario = 'base' AND year(month_end) = 2027 GROUP BY 1, 2"""

EVENT_CONTRIBUTIONS = _FORECAST + """
SELECT b.entity_code, b.indicator_code, ev.event_id, ev.event_name,
  date_diff('day', ev.event_date, DATE '2027-12-31') / 30.44 AS months_since,
  es.magnitude / (1 + exp(-0.5 * (date_diff('day', ev.event_date, DATE '2027-12-31') / 30.44 - es.lag_months)))
    AS contribution
FROM best b JOIN events_by_id ev ON ev.entity_code = b.entity_code
JOIN estimates es ON es.event_id = ev.event_id AND es.indicator_code = b.indicator_code
WHERE ev.event_date <= DATE '2027-12-31'"""

TOP_CORRELATES = "WITH cm AS (" + PAIRWISE_CORRELATIONS + """)
SELECT entity_code, rank::INTEGER AS rank, code_b, correlation,
  CASE WHEN abs(correlation) > 0.7 THEN 'Strong' WHEN abs(correlation) > 0.4 THEN 'Moderate' ELSE 'Weak' END AS strength
FROM (SELECT *, row_number() OVER (PARTITION BY entity_code ORDER BY correlation DESC, code_b) AS rank
      FROM cm WHERE code_a = 'ACC_OWNERSHIP' AND correlation IS NOT NULL)
WHERE rank <= 6"""

STRONG_PAIRS = "WITH cm AS (" + PAIRWISE_CORRELATIONS + """)
SELECT entity_code, code_a, code_b, correlation,
  CASE WHEN abs(correlation) > 0.8 THEN 'Strong' ELSE 'Moderate' END AS strength,
  CASE WHEN correlation > 0 THEN 'positive' ELSE 'negative' END AS sign
FROM cm WHERE code_a < code_b AND abs(correlation) > 0.7"""

CATALOG_VALUES = _with(CLEANED_RECORDS, _EVENTS) + """
SELECT DISTINCT 'event_name' AS kind, event_name AS value FROM events WHERE event_name IS NOT NULL
UNION
SELECT DISTINCT 'indicator_code', indicator_code FROM cleaned
WHERE record_type = 'observation' AND indicator_code IS NOT NULL"""

SELECTED_OBSERVATIONS = _with(CLEANED_RECORDS) + """
SELECT record_id, entity_code, indicator_code, observation_date, value_numeric FROM cleaned
WHERE record_type = 'observation' AND indicator_code IS NOT NULL
  AND (starts_with(indicator_code, 'EN_') OR starts_with(indicator_code, 'INF_'))
  AND year(observation_date) BETWEEN 2011 AND 2025"""

HISTORY_VALIDATION = BEFORE_AFTER_CHANGE.replace(
    "\nSELECT event_id, indicator_code, status,", "\n, hist AS (SELECT event_id, indicator_code, status,", 1
) + """)
, rp AS (SELECT DISTINCT event_id, indicator_code FROM review_pairs),
""" + _LINKED + """,
t1 AS (
  SELECT event_id, indicator_code, f.m FROM (
    SELECT parent_id AS event_id, indicator_code, arg_min({'m': magnitude}, record_id) AS f
    FROM linked WHERE parent_id IS NOT NULL AND indicator_code IS NOT NULL GROUP BY 1, 2)
), priors AS (
  SELECT ev.priority, ev.keywords, p.indicator_code, p.magnitude FROM evidence ev, unnest(ev.priors) t(p)
), t2 AS (
  SELECT rp.event_id, rp.indicator_code, arg_min(x.magnitude, x.priority) AS m
  FROM rp JOIN events_by_id e ON e.event_id = rp.event_id
  JOIN priors x ON x.indicator_code = rp.indicator_code
   AND len(list_filter(x.keywords, lambda k: contains(lower(e.event_name), lower(k)))) > 0
  GROUP BY 1, 2
), est AS (
  SELECT rp.event_id, rp.indicator_code,
    coalesce(t1.m, t2.m, CASE rp.indicator_code WHEN 'ACC_OWNERSHIP' THEN 0.10 WHEN 'ACC_MM_ACCOUNT' THEN 0.15
      WHEN 'USG_DIGITAL_PAYMENT' THEN 0.12 WHEN 'USG_RECEIVE_WAGES' THEN 0.08 ELSE 0.10 END) AS estimate
  FROM rp LEFT JOIN t1 USING (event_id, indicator_code) LEFT JOIN t2 USING (event_id, indicator_code)
)
SELECT h.event_id, h.indicator_code, h.change AS historical, e.estimate, abs(h.change - e.estimate) AS difference,
  CASE WHEN abs(h.change - e.estimate) / greatest(abs(h.change), 0.01) < 0.3 THEN 'good'
       WHEN abs(h.change - e.estimate) / greatest(abs(h.change), 0.01) < 0.5 THEN 'moderate' ELSE 'poor' END
    AS match_quality
FROM hist h JOIN est e USING (event_id, indicator_code) WHERE h.status = 'ok'"""

COMPOSITE_SUMMARIES = "WITH c AS (" + COMPOSITE_CURVES + """)
, s AS (
  SELECT entity_code, indicator_code, arg_max(total, month_index) AS final, max(total) AS peak, avg(total) AS mean,
    stddev_samp(total) AS std, min(total) AS min, quantile_cont(total, 0.25) AS q25, quantile_cont(total, 0.5) AS median,
    quantile_cont(total, 0.75) AS q75
  FROM c GROUP BY 1, 2
)
SELECT s.*, (SELECT min(month_index) FROM c WHERE c.entity_code = s.entity_code
             AND c.indicator_code = s.indicator_code AND c.total >= s.peak / 2)::INTEGER AS half_peak_index
FROM s"""

COMPOSITE_AVERAGES = "WITH c AS (" + COMPOSITE_CURVES + """)
SELECT entity_code, indicator_code, (floor(month_index / 12) + 1)::INTEGER AS year_index, avg(total) AS mean_total
FROM c GROUP BY 1, 2, 3"""

COMPOSITE_RUNNING = "WITH c AS (" + COMPOSITE_CURVES + """)
SELECT entity_code, indicator_code, month_index, month_end, total,
  sum(total) OVER (PARTITION BY entity_code, indicator_code ORDER BY month_index) AS cumulative
FROM c"""

COMPOSITE_MOVING = "WITH c AS (" + COMPOSITE_CURVES + """)
SELECT entity_code, indicator_code, month_index, month_end, total,
  CASE WHEN month_index >= 5 THEN avg(total) OVER (PARTITION BY entity_code, indicator_code ORDER BY month_index
       ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS moving_average
FROM c"""

# ---------------------------------------------------------------- record-level selections

STANDARD_NAMES = _with(CLEANED_RECORDS) + """
SELECT record_id,
  regexp_replace(regexp_replace(indicator, '[\\s\\x{00A0}\\x{2007}\\x{202F}\\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')
    AS indicator,
  CASE WHEN upper(indicator_code) LIKE 'ACC\\_%' ESCAPE '\\' THEN 'access'
       WHEN upper(indicator_code) LIKE 'USG\\_%' ESCAPE '\\' THEN 'usage'
       WHEN upper(indicator_code) LIKE 'EN\\_%' ESCAPE '\\' THEN 'enabler'
       WHEN upper(indicator_code) LIKE 'INF\\_%' ESCAPE '\\' THEN 'infrastructure' ELSE 'other' END
    AS indicator_category
FROM cleaned"""

COMPLETE_RECORDS = _with(CLEANED_RECORDS) + """
SELECT record_id, record_type, entity_code, indicator_code, value_numeric, observation_date FROM cleaned
WHERE indicator_code IS NOT NULL AND value_numeric IS NOT NULL AND observation_date IS NOT NULL"""

EVENT_RECORDS = _with(CLEANED_RECORDS) + """
SELECT record_id, record_type, entity_code, ingested_at FROM cleaned WHERE record_type = 'event'"""

ACCESS_PILLAR_RECORDS = _with(CLEANED_RECORDS) + """
SELECT record_id, record_type, entity_code, pillar, indicator_code FROM cleaned WHERE pillar = 'access'"""

OWNERSHIP_RECORDS = _with(CLEANED_RECORDS) + """
SELECT record_id, record_type, entity_code, value_numeric, observation_date FROM cleaned
WHERE indicator_code = 'ACC_OWNERSHIP'"""

FIRST_EVENT_RECORDS = _with(CLEANED_RECORDS) + """
SELECT record_id, record_type, entity_code, indicator_code FROM cleaned WHERE record_type = 'event'
ORDER BY record_id LIMIT 10"""

CALENDAR_PARTS = _with(CLEANED_RECORDS) + """
SELECT record_id, observation_date, year(observation_date)::INTEGER AS year, month(observation_date)::INTEGER AS month,
       quarter(observation_date)::INTEGER AS quarter FROM cleaned"""

YEARLY_PANEL = _with(CLEANED_RECORDS, _POINTS) + """
SELECT entity_code, year(observation_date)::INTEGER AS year,
  avg(value_numeric) FILTER (WHERE indicator_code = 'ACC_OWNERSHIP') AS ACC_OWNERSHIP,
  avg(value_numeric) FILTER (WHERE indicator_code = 'ACC_MM_ACCOUNT') AS ACC_MM_ACCOUNT,
  avg(value_numeric) FILTER (WHERE indicator_code = 'USG_DIGITAL_PAYMENT') AS USG_DIGITAL_PAYMENT,
  avg(value_numeric) FILTER (WHERE indicator_code = 'EN_SMARTPHONE') AS EN_SMARTPHONE,
  avg(value_numeric) FILTER (WHERE indicator_code = 'INF_AGENTS') AS INF_AGENTS
FROM points
WHERE indicator_code IN ('ACC_OWNERSHIP', 'ACC_MM_ACCOUNT', 'USG_DIGITAL_PAYMENT', 'EN_SMARTPHONE', 'INF_AGENTS')
GROUP BY 1, 2"""

FLAT_EVIDENCE = """
SELECT ev.category, ev.priority, p.indicator_code, p.magnitude, p.lag_months, p.description, ev.peer_contexts,
       ev.sources
FROM evidence ev, unnest(ev.priors) t(p)"""

ESTIMATE_MATRIX = _with(CLEANED_RECORDS, _EVENTS, _ESTIMATES) + """
SELECT e.event_id, e.entity_code, e.event_name,
  max(es.magnitude) FILTER (WHERE es.indicator_code = 'ACC_OWNERSHIP') AS ACC_OWNERSHIP,
  max(es.magnitude) FILTER (WHERE es.indicator_code = 'ACC_MM_ACCOUNT') AS ACC_MM_ACCOUNT,
  max(es.magnitude) FILTER (WHERE es.indicator_code = 'USG_DIGITAL_PAYMENT') AS USG_DIGITAL_PAYMENT,
  max(es.magnitude) FILTER (WHERE es.indicator_code = 'USG_RECEIVE_WAGES') AS USG_RECEIVE_WAGES
FROM events_by_id e JOIN estimates es ON es.event_id = e.event_id GROUP BY 1, 2, 3"""

RESPONSE_CURVES = _with(CLEANED_RECORDS, _EVENTS, _ESTIMATES) + """
SELECT es.event_id, es.indicator_code, s.shape, t.t::INTEGER AS t,
  CASE s.shape
    WHEN 'sigmoid' THEN es.magnitude / (1 + exp(-0.5 * (t.t - es.lag_months)))
    WHEN 'linear' THEN CASE WHEN es.lag_months <= 0 OR t.t >= es.lag_months THEN es.magnitude
                            ELSE es.magnitude * t.t / es.lag_months END
    WHEN 'exponential' THEN CASE WHEN es.lag_months <= 0 THEN es.magnitude
                                 ELSE es.magnitude * (1 - exp(-3.0 * t.t / es.lag_months)) END
    ELSE es.magnitude END AS effect
FROM estimates es, (VALUES ('sigmoid'), ('linear'), ('exponential'), ('immediate')) s(shape), range(37) t(t)"""

SENSITIVITY_CELLS = _with(CLEANED_RECORDS, _EVENTS, _ESTIMATES) + """
, f AS (SELECT * FROM (VALUES (0.5), (1.0), (1.5), (2.0)) v(f))
SELECT es.event_id, es.indicator_code, mf.f AS magnitude_factor, lf.f AS lag_factor,
  es.magnitude * mf.f / (1 + exp(-0.5 * (24 - es.lag_months * lf.f))) AS effect,
  es.magnitude * mf.f / (1 + exp(-0.5 * (24 - es.lag_months * lf.f)))
    - es.magnitude / (1 + exp(-0.5 * (24 - es.lag_months))) AS variation_from_base
FROM estimates es, f mf, f lf"""

SCENARIO_PARAMETERS = _with(CLEANED_RECORDS, _EVENTS, _ESTIMATES) + """
SELECT es.event_id, es.indicator_code, s.scenario, es.magnitude * s.mf AS magnitude, es.lag_months * s.lf AS lag_months,
       s.inc AS include_events
FROM estimates es, (VALUES ('optimistic', 1.25, 0.75, true), ('base', 1.0, 1.0, true),
                           ('pessimistic', 0.75, 1.25, false)) s(scenario, mf, lf, inc)"""

INTERVAL_BANDS = _FORECAST + """
SELECT entity_code, indicator_code, month_end, 1.959964 * rmse / sqrt(n) AS margin, lower, upper FROM fc"""

TREND_PROJECTIONS = _FORECAST + """
SELECT entity_code, indicator_code, month_end, model_type, base FROM base"""

STORED_ESTIMATES = _with(CLEANED_RECORDS, _EVENTS, _ESTIMATES) + """
SELECT entity_code, event_id, indicator_code, event_id || '_' || indicator_code AS key, magnitude, lag_months,
       'sigmoid' AS function_type, confidence FROM estimates"""

QUALITY_PROFILE = "WITH p AS (" + ANALYSIS_READY + """)
, cols AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE record_id IS NULL) AS c1, count(*) FILTER (WHERE record_type IS NULL) AS c2,
    count(*) FILTER (WHERE entity_code IS NULL) AS c3, count(*) FILTER (WHERE indicator_code IS NULL) AS c4,
    count(*) FILTER (WHERE indicator IS NULL) AS c5, count(*) FILTER (WHERE indicator_category IS NULL) AS c6,
    count(*) FILTER (WHERE observation_date IS NULL) AS c7, count(*) FILTER (WHERE value_numeric IS NULL) AS c8,
    count(*) FILTER (WHERE value_normalized IS NULL) AS c9, count(*) FILTER (WHERE confidence IS NULL) AS c10,
    count(*) FILTER (WHERE year IS NULL) AS c11, count(*) FILTER (WHERE month IS NULL) AS c12,
    count(*) FILTER (WHERE quarter IS NULL) AS c13
  FROM p
), nulls AS (
  SELECT * FROM (VALUES ('record_id', 1), ('record_type', 2), ('entity_code', 3), ('indicator_code', 4),
    ('indicator', 5), ('indicator_category', 6), ('observation_date', 7), ('value_numeric', 8),
    ('value_normalized', 9), ('confidence', 10), ('year', 11), ('month', 12), ('quarter', 13)) v(column_name, i)
), counted AS (
  SELECT n.column_name, [c.c1, c.c2, c.c3, c.c4, c.c5, c.c6, c.c7, c.c8, c.c9, c.c10, c.c11, c.c12, c.c13][n.i] AS k,
         c.n FROM nulls n, cols c
), numeric AS (
  SELECT 'value_numeric' AS column_name, min(value_numeric) AS mn, max(value_numeric) AS mx,
         avg(value_numeric) AS me, stddev_samp(value_numeric) AS sd FROM p
  UNION ALL SELECT 'value_normalized', min(value_normalized), max(value_normalized), avg(value_normalized),
         stddev_samp(value_normalized) FROM p
  UNION ALL SELECT 'year', min(year), max(year), avg(year), stddev_samp(year) FROM p
  UNION ALL SELECT 'month', min(month), max(month), avg(month), stddev_samp(month) FROM p
  UNION ALL SELECT 'quarter', min(quarter), max(quarter), avg(quarter), stddev_samp(quarter) FROM p
)
SELECT '*' AS column_name, 'rows' AS metric, n::DOUBLE AS value FROM cols
UNION ALL SELECT column_name, 'null_count', k::DOUBLE FROM counted
UNION ALL SELECT column_name, 'null_pct', round_even(100.0 * k / n, 2) FROM counted
UNION ALL SELECT column_name, 'min', mn::DOUBLE FROM numeric
UNION ALL SELECT column_name, 'max', mx::DOUBLE FROM numeric
UNION ALL SELECT column_name, 'mean', me FROM numeric
UNION ALL SELECT column_name, 'std', sd FROM numeric
UNION ALL SELECT 'confidence', 'share:' || confidence,
  round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) FROM p WHERE confidence IS NOT NULL GROUP BY confidence"""

SERIES_OVERVIEW = _FORECAST + _SCENARIOS + """
, pts AS (
  SELECT * FROM cleaned WHERE record_type = 'observation' AND entity_code IS NOT NULL AND indicator_code IS NOT NULL
    AND value_numeric IS NOT NULL AND observation_date IS NOT NULL
), summ AS (
  SELECT entity_code, indicator_code, count(*) AS points,
    arg_max(observation_date, (observation_date, record_id)) AS latest_date,
    arg_max(value_numeric, (observation_date, record_id)) AS latest_value,
    arg_min(observation_date, (observation_date, record_id)) AS first_date,
    arg_min(value_numeric, (observation_date, record_id)) AS first_value
  FROM pts GROUP BY 1, 2 HAVING count(*) >= 2
), y27 AS (
  SELECT entity_code, indicator_code, avg(forecast) FILTER (WHERE scenario = 'base') AS base_2027,
    avg(forecast) FILTER (WHERE scenario = 'optimistic') - avg(forecast) FILTER (WHERE scenario = 'pessimistic')
      AS spread_2027
  FROM sfc WHERE year(month_end) = 2027 GROUP BY 1, 2
), ms AS (
  SELECT entity_code, indicator_code, count(DISTINCT l.level) AS milestones_reached
  FROM fc, (VALUES (50), (60), (70), (80)) l(level) WHERE forecast >= l.level GROUP BY 1, 2
)
SELECT s.entity_code, s.indicator_code, s.points, s.latest_date, s.latest_value,
  CASE WHEN s.latest_date = s.first_date THEN 0.0
       ELSE (s.latest_value - s.first_value) / (date_diff('day', s.first_date, s.latest_date) / 365.25) END
    AS annual_growth,
  b.model_type, b.rmse, y.base_2027, y.spread_2027, coalesce(m.milestones_reached, 0) AS milestones_reached,
  CASE WHEN y.base_2027 IS NULL THEN NULL WHEN y.base_2027 >= 60 THEN 'exceeds target'
       WHEN y.base_2027 >= 55 THEN 'approaches target' ELSE 'needs intervention' END AS outlook
FROM summ s LEFT JOIN best b USING (entity_code, indicator_code)
LEFT JOIN y27 y USING (entity_code, indicator_code) LEFT JOIN ms m USING (entity_code, indicator_code)"""

RECORDS_WITH_PEERS = """
SELECT record_id, record_type, entity_code, indicator_code, value_numeric, observation_date, source_name, ingested_at
FROM records
UNION ALL
SELECT 'PEER_' || figure_id, 'observation', entity_code, indicator_code, benchmark_value,
       printf('%04d-12-31', reference_year), benchmark_source, NULL::TIMESTAMPTZ
FROM peer_figures"""

PEER_RANKS = _with(CLEANED_RECORDS, _POINTS) + """
, latest AS (
  SELECT * FROM obs_points
  QUALIFY row_number() OVER (PARTITION BY entity_code, indicator_code ORDER BY observation_date DESC, record_id DESC) = 1
)
SELECT l.entity_code, l.indicator_code, l.observation_date AS latest_date, l.value_numeric AS latest_value,
       count(p.figure_id) AS peers,
       CASE WHEN count(p.figure_id) > 0
            THEN 1 + count(*) FILTER (WHERE p.benchmark_value > l.value_numeric) END AS rank,
       100.0 * count(*) FILTER (WHERE p.benchmark_value < l.value_numeric) / nullif(count(p.figure_id), 0) AS percent_below
FROM latest l LEFT JOIN peer_figures p
  ON p.indicator_code = l.indicator_code AND p.reference_year = year(l.observation_date) AND p.benchmark_value IS NOT NULL
GROUP BY ALL"""

_COMPARED = ("category", "collected_by", "collection_date", "confidence", "entity_code", "event_date", "event_id",
             "event_name", "evidence_basis", "impact_direction", "impact_magnitude", "indicator", "indicator_code",
             "lag_months", "notes", "observation_date", "parent_id", "pillar", "record_type", "related_indicator",
             "source_name", "source_url", "unit", "value_numeric", "value_type")
RECORD_CHANGES = """
WITH deliveries AS (
  SELECT *, count(*) OVER (PARTITION BY record_id, ingested_at) AS copies FROM records
  QUALIFY row_number() OVER (PARTITION BY record_id, ingested_at) = 1
), compared AS (
  SELECT record_id, ingested_at, copies, value_numeric AS new_value, lag(value_numeric) OVER w AS old_value,
         row_number() OVER w AS version,
         list_filter([""" + ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _COMPARED) + """], lambda x: x IS NOT NULL) AS differ
  FROM deliveries WINDOW w AS (PARTITION BY record_id ORDER BY ingested_at)
)
SELECT record_id, ingested_at, version,
       CASE WHEN version = 1 THEN 'added' WHEN len(differ) > 0 THEN 'corrected' ELSE 'resent' END AS change,
       CASE WHEN version = 1 THEN [] ELSE differ END AS changed_columns, old_value, new_value, copies
FROM compared"""

SOURCE_DIFFERENCES = _with(CLEANED_RECORDS, _POINTS) + f"""
, sourced AS (
  SELECT p.indicator_code, p.entity_code, year(p.observation_date) AS year, {_low('c.source_name')} AS source,
         avg(p.value_numeric) AS mean
  FROM obs_points p JOIN cleaned c USING (record_id) WHERE {_low('c.source_name')} IS NOT NULL GROUP BY ALL
)
SELECT indicator_code, a.source AS source_a, b.source AS source_b, count(*) AS cells,
       avg(a.mean - b.mean) AS mean_difference, avg(abs(a.mean - b.mean)) AS mean_abs_difference
FROM sourced a JOIN sourced b USING (indicator_code, entity_code, year) WHERE a.source < b.source
GROUP BY ALL"""

GENDER_GAPS = "WITH c AS (" + GENDER_COHORTS + """)
, means AS (
  SELECT entity_code, year(observation_date) AS year, avg(value_numeric) FILTER (WHERE cohort = 'female') AS female,
         avg(value_numeric) FILTER (WHERE cohort = 'male') AS male
  FROM c WHERE indicator_code LIKE 'ACC\\_OWNERSHIP%' ESCAPE '\\' AND entity_code IS NOT NULL AND observation_date IS NOT NULL
  GROUP BY ALL
)
SELECT *, male - female AS gap,
       male - female - lag(male - female) OVER (PARTITION BY entity_code ORDER BY year) AS change
FROM means WHERE female IS NOT NULL AND male IS NOT NULL"""

# Each series is repeated for every year it reports in, with only the points before that year, and
# the trends are then selected as for whole series; ``#`` parts the entity from the year.
YEARLY_BACKTESTS = _with(CLEANED_RECORDS, _POINTS) + """
, folds AS (SELECT DISTINCT entity_code, indicator_code, year(observation_date) AS year FROM points)
""" + "," + _TRENDS.split("months AS (")[0].rstrip().rstrip(",").replace(
    "FROM cleaned WHERE record_type = 'observation' AND entity_code IS NOT NULL AND indicator_code IS NOT NULL\n"
    "    AND value_numeric IS NOT NULL AND observation_date IS NOT NULL",
    "FROM (SELECT p.* REPLACE (p.entity_code || '#' || f.year AS entity_code) FROM points p JOIN folds f\n"
    "        ON f.entity_code = p.entity_code AND f.indicator_code = p.indicator_code AND year(p.observation_date) < f.year)") + """
, tested AS (
  SELECT p.entity_code, p.indicator_code, year(p.observation_date) AS year, b.n, b.model_type, b.last_value,
         p.value_numeric AS v, date_diff('day', b.first_date, p.observation_date) / 365.25 AS t, b.alpha, b.beta
  FROM points p JOIN best b
    ON b.entity_code = p.entity_code || '#' || year(p.observation_date) AND b.indicator_code = p.indicator_code
), errors AS (
  SELECT *, v - CASE model_type WHEN 'linear' THEN alpha + beta * t WHEN 'exponential' THEN exp(alpha + beta * t)
                ELSE 100 / (1 + exp(beta * (t - CASE WHEN beta <> 0 THEN alpha / -beta ELSE 0 END))) END AS e
  FROM tested
)
SELECT entity_code, indicator_code, year, n AS train_points, count(*) AS test_points, model_type,
       avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e) AS bias, avg(abs(v - last_value)) AS naive_mae
FROM errors GROUP BY entity_code, indicator_code, year, n, model_type"""

EVENT_DEPARTURES = _with(CLEANED_RECORDS, _EVENTS, _POINTS) + """
, lines AS (
  SELECT e.event_id, p.indicator_code, regr_slope(value_numeric, date_diff('day', e.event_date, observation_date)) AS b,
         regr_intercept(value_numeric, date_diff('day', e.event_date, observation_date)) AS a
  FROM events_by_id e JOIN points p ON p.entity_code = e.entity_code AND p.observation_date < e.event_date
  GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT observation_date) > 1
), effects AS (
  SELECT coalesce(e.category, 'unknown') AS category, l.indicator_code, e.event_id,
         (date_diff('day', e.event_date, p.observation_date) - 1) // 365 + 1 AS year_after,
         avg(p.value_numeric - l.a - l.b * date_diff('day', e.event_date, p.observation_date)) AS effect
  FROM lines l JOIN events_by_id e USING (event_id)
  JOIN points p ON p.entity_code = e.entity_code AND p.indicator_code = l.indicator_code
   AND date_diff('day', e.event_date, p.observation_date) BETWEEN 1 AND 1095
  GROUP BY ALL
)
SELECT category, indicator_code, year_after::INTEGER AS year_after, count(*) AS events, median(effect) AS median_effect
FROM effects GROUP BY ALL"""

_YEARLY = """
yearly AS (
  SELECT entity_code, indicator_code, year(observation_date) AS year, avg(value_numeric) AS value
  FROM points GROUP BY ALL
)"""

TURNING_POINTS = _with(CLEANED_RECORDS, _EVENTS, _POINTS, _YEARLY) + """
, splits AS (
  SELECT s.entity_code, s.indicator_code, s.year,
         regr_slope(y.value, y.year) FILTER (WHERE y.year <= s.year) AS a,
         regr_slope(y.value, y.year) FILTER (WHERE y.year > s.year) AS b,
         regr_syy(y.value, y.year) FILTER (WHERE y.year <= s.year)
           - a * regr_sxy(y.value, y.year) FILTER (WHERE y.year <= s.year)
           + regr_syy(y.value, y.year) FILTER (WHERE y.year > s.year)
           - b * regr_sxy(y.value, y.year) FILTER (WHERE y.year > s.year) AS error
  FROM yearly s JOIN yearly y USING (entity_code, indicator_code) GROUP BY ALL
  HAVING count(*) FILTER (WHERE y.year <= s.year) >= 3 AND count(*) FILTER (WHERE y.year > s.year) >= 3
), chosen AS (
  SELECT * FROM splits
  QUALIFY row_number() OVER (PARTITION BY entity_code, indicator_code ORDER BY round(error, 9), year) = 1
)
SELECT entity_code, indicator_code, year AS turning_year, round(a, 6) AS slope_before, round(b, 6) AS slope_after,
       round(round(b - a, 9), 6) AS change,
       CASE sign(round(round(b - a, 9), 6)) WHEN -1 THEN 'slowdown' WHEN 1 THEN 'speed-up' ELSE 'steady' END AS pattern,
       (SELECT count(*) FROM events_by_id e WHERE e.entity_code = c.entity_code AND year(e.event_date) = c.year) AS events
FROM chosen c"""

LEAD_TIMES = _with(CLEANED_RECORDS, _POINTS, _YEARLY) + """
, changes AS (
  SELECT y.entity_code, y.indicator_code, y.year, round(y.value - b.value, 9) AS change
  FROM yearly y JOIN yearly b ON b.entity_code = y.entity_code AND b.indicator_code = y.indicator_code AND b.year = y.year - 1
), pairs AS (
  SELECT d.indicator_code AS driver_code, o.indicator_code AS outcome_code, o.year - d.year AS lag_years,
         d.change AS driver, o.change AS outcome
  FROM changes d JOIN changes o ON o.entity_code = d.entity_code AND o.year - d.year BETWEEN 0 AND 3
  WHERE (d.indicator_code LIKE 'EN\\_%' ESCAPE '\\' OR d.indicator_code LIKE 'INF\\_%' ESCAPE '\\')
    AND o.indicator_code IN ('ACC_OWNERSHIP', 'USG_DIGITAL_PAYMENT')
), c AS (
  SELECT driver_code, outcome_code, lag_years, count(*) AS pairs,
         CASE WHEN max(driver) > min(driver) AND max(outcome) > min(outcome) THEN corr(driver, outcome) END AS correlation
  FROM pairs GROUP BY ALL
)
SELECT *, correlation IS NOT NULL AND row_number() OVER (
  PARTITION BY driver_code, outcome_code ORDER BY round(correlation, 9) DESC NULLS LAST, lag_years) = 1 AS best
FROM c"""

# Each vintage is cleaned as a copy of the records of its own, told apart by the beginning of the entity code.
FORECAST_REVISIONS = _with(CLEANED_RECORDS.replace("FROM records", f"""FROM (
      SELECT * REPLACE (v || '|' || record_id AS record_id, v || '|' || {_trim('entity_code')} AS entity_code)
      FROM records, range(2020, 2026) t(v) WHERE year(ingested_at) <= v)"""), _TRENDS.split(",\neffects AS (")[0]) + """
, yearly AS (
  SELECT left(entity_code, 4)::INTEGER AS vintage, substr(entity_code, 6) AS entity_code, indicator_code, n AS points,
         model_type, avg(base) AS forecast
  FROM base WHERE year(month_end) = 2027 GROUP BY ALL
)
SELECT *, round(forecast - lag(forecast) OVER (PARTITION BY entity_code, indicator_code ORDER BY vintage), 4) AS revision
FROM yearly"""

BOTTOM_UP_FORECASTS = _FORECAST + """
, yearly AS (
  SELECT entity_code, indicator_code, year(month_end) AS year, avg(forecast) AS forecast FROM fc GROUP BY ALL
), up AS (
  SELECT a.entity_code, y.indicator_code, y.year, count(*) AS districts,
         count(*) FILTER (WHERE coalesce(d.adult_population, 0) <= 0) AS unweighted,
         sum(y.forecast * d.adult_population) FILTER (WHERE d.adult_population > 0)
           / sum(d.adult_population) FILTER (WHERE d.adult_population > 0) AS bottom_up
  FROM entities a JOIN entities d ON d.level = 'district' AND (a.level = 'national' OR d.parent_code = a.entity_code)
  JOIN yearly y ON y.entity_code = d.entity_code
  WHERE a.level IN ('region', 'national') GROUP BY ALL
)
SELECT up.*, y.forecast AS own_forecast, up.bottom_up - y.forecast AS difference
FROM up LEFT JOIN yearly y USING (entity_code, indicator_code, year)"""

IMPACT_CALIBRATION = _with(CLEANED_RECORDS, _EVENTS, _ESTIMATES) + ", pts AS (" + BEFORE_AFTER_CHANGE.split(
    "\n, pts AS (", 1)[1].split("\nSELECT event_id, indicator_code, status,", 1)[0].replace("review_pairs", "estimates") + """
, x AS (
  SELECT coalesce(e.category, 'unknown') AS category, indicator_code, s.post_value - s.pre_value AS observed,
         100 * m.magnitude * CASE WHEN coalesce(m.direction, 'positive') = 'positive' THEN 1 ELSE -1 END AS expected
  FROM s JOIN estimates m USING (event_id, indicator_code) JOIN events_by_id e USING (event_id) WHERE s.status = 'ok'
), f AS (
  SELECT category, indicator_code, sum(expected * observed) / nullif(sum(expected * expected), 0) AS factor
  FROM x GROUP BY ALL
)
SELECT category, indicator_code, count(*) AS pairs, any_value(factor) AS factor,
       avg(abs(observed - expected)) AS mae_before, avg(abs(observed - factor * expected)) AS mae_after
FROM x JOIN f USING (category, indicator_code) GROUP BY category, indicator_code"""


def _breach(kind: str, column: str, empty: str, wanted: bool = True) -> str:
    return f"CASE WHEN kind = '{kind}' AND {'' if wanted else 'NOT '}({empty}) THEN '{column}' END"


_TEXT_EMPTY = {c: f"{_trim(c)} IS NULL" for c in (
    "pillar", "indicator", "indicator_code", "source_name", "source_url", "confidence", "category", "parent_id",
    "related_indicator", "impact_direction", "evidence_basis")}
_EMPTY = {**_TEXT_EMPTY, "observation_date": f"{_date('observation_date')} IS NULL",
          **{c: f"{c} IS NULL" for c in ("value_numeric", "impact_magnitude", "lag_months")}}
_NEEDED = (
    ("observation", "pillar indicator indicator_code value_numeric observation_date source_name source_url confidence"),
    ("event", "category"),
    ("impact_link", "parent_id pillar related_indicator impact_direction impact_magnitude lag_months evidence_basis"))

SCHEMA_BREACHES = f"""
WITH latest AS (
  SELECT *, {_low('record_type')} AS kind FROM records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1
), x AS (
  SELECT record_id, kind AS record_type,
    list_sort(list_filter([{', '.join(_breach(k, c, _EMPTY[c]) for k, cs in _NEEDED for c in cs.split())}],
                          lambda c: c IS NOT NULL)) AS missing,
    list_filter([{_breach('event', 'pillar', _EMPTY['pillar'], wanted=False)}], lambda c: c IS NOT NULL) AS unexpected
  FROM latest
)
SELECT * FROM x WHERE len(missing) + len(unexpected) > 0"""
