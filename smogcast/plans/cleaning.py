"""Cleaning and feature jobs and their audits, as queries over one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogcast.functions import standards as S
from smogcast.operators import audits, checks
from smogcast.operators import split as splits
from smogcast.operators.features import FEATURE_COLUMNS, add_features
from smogcast.operators.series import city_day_steps
from smogcast.plans import stage_sql as Q
from smogcast.plans.stages import Stages

CUTOFF = S.CUTOFF_DATE.isoformat()


def city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning job: pooled, gap-free daily city series from 2018 for cities with >= 730 labelled days."""
    return Stages(spark, data_dir).city_day()


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature job: targets, lags, rolling statistics and calendar fields with complete history."""
    return Stages(spark, data_dir).features()


def _steps(spark: SparkSession, data_dir: str):
    return city_day_steps(Stages(spark, data_dir).station_day_since())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage validation as (stage, check, violations)."""
    st = Stages(spark, data_dir, enforce=False)
    f = st.features()
    return (checks.check_hourly(st.hourly())
            .unionByName(checks.check_station_day(st.station_day()))
            .unionByName(checks.check_city_day(st.city_day()))
            .unionByName(checks.check_features(f))
            .unionByName(checks.check_split(f)))


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table against an independent rebuild by date lookups, per column."""
    st = Stages(spark, data_dir)
    return audits.table_diff(st.features(), audits.dated_features(st.city_day()))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets, lags and 3-day means of every feature row checked against dated lookups."""
    st = Stages(spark, data_dir)
    return audits.leakage_audit(st.features(), st.city_day())


def check_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of the feature table checked for range, nulls and agreement with the date."""
    return checks.check_calendar(Stages(spark, data_dir).features())


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of Poor, Very Poor or Severe days per city, with their length and peak."""
    return audits.pollution_episodes(Stages(spark, data_dir).city_day())


def grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected, present and missing days per modelled city before the grid is filled in."""
    return audits.grid_gaps(_steps(spark, data_dir).thick)


def worst_gap_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cities with the most missing days, and the city with the most days."""
    return audits.worst_gap_cities(audits.grid_gaps(_steps(spark, data_dir).thick))


def fill_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent null per pollutant before and after the three-day carry-forward."""
    steps = _steps(spark, data_dir)
    return audits.fill_effect(steps.gridded, steps.city_day)


def null_run_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive null days per city and column in the gridded series."""
    return audits.null_run_lengths(_steps(spark, data_dir).gridded)


def drop_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why feature rows are dropped: nulls per column, structural and pollutant gaps, cities kept."""
    return audits.drop_attribution(add_features(Stages(spark, data_dir).city_day()))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and cities after each cleaning, feature and split step."""
    st = Stages(spark, data_dir)
    return audits.stage_funnel(st.station_day(), city_day_steps(st.station_day_since()), st.features())


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, cities and date range of the station-day, city-day and feature tables."""
    st = Stages(spark, data_dir, enforce=False)
    return audits.table_summary(st.station_day(), st.city_day(), st.features())


def series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last feature row of each city."""
    return audits.series_endpoints(Stages(spark, data_dir).features())


def calendar_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per season and the weekend share within each."""
    return audits.calendar_distribution(Stages(spark, data_dir).features())


def city_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last forecastable date of each city."""
    return audits.city_date_range(Stages(spark, data_dir).features())


def city_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted list of the cities a forecast can be asked for."""
    return audits.city_options(Stages(spark, data_dir).features())


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test sizes and dates at the 2022-04-01 wall; fails if a training date reaches it."""
    f = Stages(spark, data_dir).features()
    checks.enforce(checks.check_split(f), "chronological split")
    return splits.split_summary(f)


def unseen_test_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities present in the test part but absent from training."""
    return splits.unseen_test_cities(Stages(spark, data_dir).features())


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding folds over the training rows, cut by position, with sizes and dates."""
    return splits.fold_summary(splits.train_rows(Stages(spark, data_dir).features()))


# ---------------------------------------------------------------- reference SQL

CITY_DAY_SQL = Q.with_stages(Q.CITY_DAY_CTE, "SELECT * FROM city_day")

FEATURES_SQL = Q.with_stages(Q.FEATURES_CTE, "SELECT * FROM features")

_STRUCT_NULL = " OR ".join(f"{c} IS NULL" for c in S.STRUCTURAL_COLUMNS)
_POLL_NULL = " OR ".join(f"{c} IS NULL" for c in S.MODELLED_POLLUTANTS)

QUALITY_REPORT_SQL = Q.with_stages(Q.FEATURES_CTE, f"""
SELECT 'hourly' AS stage, 'empty' AS "check", CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM hourly
UNION ALL SELECT 'hourly', 'null_city', CAST(count_if(city IS NULL) AS BIGINT) FROM hourly
UNION ALL SELECT 'hourly', 'duplicate_key', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT station, datetime FROM hourly)) AS BIGINT) FROM hourly
UNION ALL SELECT 'station_day', 'empty', CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) FROM station_day
UNION ALL SELECT 'station_day', 'null_city', CAST(count_if(city IS NULL) AS BIGINT) FROM station_day
UNION ALL SELECT 'station_day', 'duplicate_key', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT station, date FROM station_day)) AS BIGINT) FROM station_day
UNION ALL SELECT 'station_day', 'aqi_out_of_range', CAST(count_if(aqi < 0 OR aqi > 500) AS BIGINT) FROM station_day
UNION ALL SELECT 'city_day', 'empty', CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) FROM city_day
UNION ALL SELECT 'city_day', 'duplicate_key', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT city_id, date FROM city_day)) AS BIGINT) FROM city_day
UNION ALL SELECT 'city_day', 'thin_city', CAST(count(*) AS BIGINT) FROM (SELECT city_id FROM city_day GROUP BY city_id HAVING count(aqi) < {S.MIN_LABELLED_DAYS})
UNION ALL SELECT 'city_day', 'missing_dates', CAST(coalesce(sum(span - n), 0) AS BIGINT) FROM (SELECT city_id, date_diff('day', min(date), max(date)) + 1 AS span, count(DISTINCT date) AS n FROM city_day GROUP BY city_id)
UNION ALL SELECT 'city_day', 'label_mismatch', CAST(count_if((aqi IS NULL) <> (aqi_bucket IS NULL)) AS BIGINT) FROM city_day
UNION ALL SELECT 'features', 'empty', CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) FROM features
UNION ALL SELECT 'features', 'duplicate_key', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT city_id, date FROM features)) AS BIGINT) FROM features
UNION ALL SELECT 'features', 'structural_nulls', CAST(count_if({_STRUCT_NULL}) AS BIGINT) FROM features
UNION ALL SELECT 'features', 'pollutant_nulls', CAST(count_if({_POLL_NULL}) AS BIGINT) FROM features
UNION ALL SELECT 'split', 'misplaced', CAST(0 AS BIGINT)
""")

_DATED_LAGS = ", ".join(
    f"(SELECT l.aqi FROM city_day l WHERE l.city_id = c.city_id AND l.date = c.date - INTERVAL {k} DAY) AS aqi_lag_{k}"
    for k in S.LAGS
)
_DATED_ROLLS = ", ".join(
    f"CASE WHEN count(aqi) OVER r{w} = {w} THEN {fn}(aqi) OVER r{w} END AS aqi_roll_{stat}_{w}"
    for w in S.ROLLING_WINDOWS for stat, fn in (("mean", "avg"), ("std", "stddev_samp"))
)
_DATED_WINDOWS = ", ".join(
    f"r{w} AS (PARTITION BY city_id ORDER BY date RANGE BETWEEN INTERVAL {w - 1} DAY PRECEDING AND CURRENT ROW)"
    for w in S.ROLLING_WINDOWS
)
_DIFF_COLS = [c for c in FEATURE_COLUMNS if c not in ("city_id", "date")]
_DOUBLE_COLS = set(S.MODELLED_POLLUTANTS + S.LAG_COLUMNS + S.ROLLING_COLUMNS + ("aqi", "target_aqi"))


def _diff_sql(c: str) -> str:
    a, b = f"a.{c}", f"b.{c}"
    if c in _DOUBLE_COLS:
        value = f"abs({a} - {b}) > 1e-9 * greatest(abs({a}), abs({b}))"
    else:
        value = f"{a} <> {b}"
    return f"count_if(a.city_id IS NOT NULL AND b.city_id IS NOT NULL AND (({a} IS NULL) <> ({b} IS NULL) OR ({value})))"


DATED_FEATURES_CTE = Q.FEATURES_CTE + f""",
dated_pre AS (
  SELECT c.*,
         (SELECT t.aqi FROM city_day t WHERE t.city_id = c.city_id AND t.date = c.date + INTERVAL 1 DAY) AS target_aqi,
         (SELECT t.aqi_bucket FROM city_day t WHERE t.city_id = c.city_id AND t.date = c.date + INTERVAL 1 DAY) AS target_bucket,
         {_DATED_LAGS}, {_DATED_ROLLS},
         CAST(month(c.date) AS INTEGER) AS month, CAST(dayofyear(c.date) AS INTEGER) AS day_of_year,
         CAST(isodow(c.date) - 1 AS INTEGER) AS day_of_week,
         CAST(CASE WHEN isodow(c.date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         {Q.season_sql('month(c.date)')} AS season
  FROM city_day c
  WINDOW {_DATED_WINDOWS}
),
dated AS (SELECT {Q.FEATURE_COLUMNS_SQL} FROM dated_pre WHERE {' AND '.join(f'{c} IS NOT NULL' for c in S.STRUCTURAL_COLUMNS)}),
diff AS (
  SELECT count_if(b.city_id IS NULL) AS only_in_a, count_if(a.city_id IS NULL) AS only_in_b,
         {', '.join(_diff_sql(c) + ' AS m_' + c for c in _DIFF_COLS)}
  FROM features a FULL OUTER JOIN dated b ON a.city_id = b.city_id AND a.date = b.date
)"""

TABLE_DIFF_SQL = Q.with_stages(DATED_FEATURES_CTE, "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS \"column\", CAST(only_in_a AS BIGINT) AS only_in_a, CAST(only_in_b AS BIGINT) AS only_in_b, "
     f"CAST({'m_' + c if c in _DIFF_COLS else '0'} AS BIGINT) AS mismatched FROM diff" for c in FEATURE_COLUMNS]
    + ["SELECT '*schema*', CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT)"]
))


def _lookup(offset_days: int) -> str:
    sign = "+" if offset_days >= 0 else "-"
    return (f"(SELECT c.aqi FROM city_day c WHERE c.city_id = f.city_id AND c.date = f.date {sign} "
            f"INTERVAL {abs(offset_days)} DAY)")


def _bad(a: str, b: str) -> str:
    return f"({a} IS NULL OR {b} IS NULL OR abs({a} - {b}) > 1e-9 * greatest(abs({a}), abs({b})))"


LEAKAGE_AUDIT_SQL = Q.with_stages(Q.FEATURES_CTE, f"""
SELECT CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count_if({_bad('target_aqi', '_t')}) AS BIGINT) AS target_mismatch,
       CAST(count_if({' OR '.join(_bad(f'aqi_lag_{k}', f'_l{k}') for k in S.LAGS)}) AS BIGINT) AS lag_mismatch,
       CAST(count_if({_bad('aqi_roll_mean_3', '(_d0 + _d1 + _d2) / 3.0')}) AS BIGINT) AS roll_mismatch
FROM (SELECT f.*, {_lookup(1)} AS _t, {', '.join(f'{_lookup(-k)} AS _l{k}' for k in S.LAGS)},
             {_lookup(0)} AS _d0, {_lookup(-1)} AS _d1, {_lookup(-2)} AS _d2
      FROM features f)
""")

CHECK_CALENDAR_SQL = Q.with_stages(Q.FEATURES_CTE, f"""
SELECT 'month_range' AS "check", CAST(count_if(month IS NULL OR month < 1 OR month > 12) AS BIGINT) AS violations FROM features
UNION ALL SELECT 'day_of_year_range', CAST(count_if(day_of_year IS NULL OR day_of_year < 1 OR day_of_year > 366) AS BIGINT) FROM features
UNION ALL SELECT 'day_of_week_range', CAST(count_if(day_of_week IS NULL OR day_of_week < 0 OR day_of_week > 6) AS BIGINT) FROM features
UNION ALL SELECT 'weekend_flag', CAST(count_if(is_weekend IS NULL OR day_of_week IS NULL OR is_weekend <> CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END) AS BIGINT) FROM features
UNION ALL SELECT 'season_map', CAST(count_if(season IS NULL OR month IS NULL OR season <> {Q.season_sql('month')}) AS BIGINT) FROM features
UNION ALL SELECT 'date_agreement', CAST(count_if(NOT (month IS NOT DISTINCT FROM CAST(month(date) AS INTEGER)
    AND day_of_year IS NOT DISTINCT FROM CAST(dayofyear(date) AS INTEGER)
    AND day_of_week IS NOT DISTINCT FROM CAST(isodow(date) - 1 AS INTEGER)
    AND is_weekend IS NOT DISTINCT FROM CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER)
    AND season IS NOT DISTINCT FROM {Q.season_sql('month(date)')})) AS BIGINT) FROM features
""")

GRID_GAPS_CTE = Q.FEATURES_CTE + """,
grid_gaps AS (
  SELECT city_id, min(date) AS first_date, max(date) AS last_date,
         CAST(date_diff('day', min(date), max(date)) + 1 AS BIGINT) AS expected,
         CAST(count(DISTINCT date) AS BIGINT) AS actual,
         CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS missing,
         (date_diff('day', min(date), max(date)) + 1 = count(DISTINCT date)) AS complete
  FROM thick GROUP BY city_id
)"""

GRID_GAPS_SQL = Q.with_stages(GRID_GAPS_CTE, "SELECT * FROM grid_gaps")

WORST_GAP_CITIES_SQL = Q.with_stages(GRID_GAPS_CTE, """
SELECT 'missing' AS list, CAST(rank AS INTEGER) AS rank, city_id, value FROM (
  SELECT city_id, missing AS value, row_number() OVER (ORDER BY missing DESC, city_id) AS rank FROM grid_gaps) WHERE rank <= 5
UNION ALL
SELECT 'rows', CAST(rank AS INTEGER), city_id, value FROM (
  SELECT city_id, actual AS value, row_number() OVER (ORDER BY actual DESC, city_id) AS rank FROM grid_gaps) WHERE rank <= 1
""")

FILL_EFFECT_SQL = Q.with_stages(Q.FEATURES_CTE, "\nUNION ALL\n".join(
    f"SELECT '{p}' AS pollutant, 100.0 * (SELECT count_if({p} IS NULL) FROM gridded) / (SELECT count(*) FROM gridded) AS pct_before, "
    f"100.0 * (SELECT count_if({p} IS NULL) FROM city_day) / (SELECT count(*) FROM city_day) AS pct_after, "
    f"CAST((SELECT count_if({p} IS NULL) FROM gridded) - (SELECT count_if({p} IS NULL) FROM city_day) AS BIGINT) AS recovered"
    for p in S.MODELLED_POLLUTANTS
))

_RUN_COLS = S.MODELLED_POLLUTANTS + ("aqi",)
NULL_RUN_LENGTHS_SQL = Q.with_stages(Q.FEATURES_CTE + f""",
long_nulls AS (
  {' UNION ALL '.join(f"SELECT city_id, date, '{c}' AS col, ({c} IS NULL) AS is_null FROM gridded" for c in _RUN_COLS)}
),
islands AS (
  SELECT *, sum(CASE WHEN is_null THEN 0 ELSE 1 END) OVER (PARTITION BY city_id, col ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id FROM long_nulls
),
runs AS (SELECT city_id, col, run_id, count(*) AS length FROM islands WHERE is_null GROUP BY ALL),
stats AS (SELECT city_id, col, count(*) AS runs, max(length) AS longest, count_if(length > 3) AS over_3 FROM runs GROUP BY ALL)""", """
SELECT k.city_id, k.col AS "column", CAST(coalesce(runs, 0) AS BIGINT) AS runs,
       CAST(coalesce(longest, 0) AS BIGINT) AS longest, CAST(coalesce(over_3, 0) AS BIGINT) AS over_3
FROM (SELECT DISTINCT city_id, col FROM long_nulls) k LEFT JOIN stats s USING (city_id, col)
""")

_DROP_ITEMS = [(c, f"count_if({c} IS NULL)") for c in S.STRUCTURAL_COLUMNS + S.MODELLED_POLLUTANTS] + [
    ("structural", f"count_if({_STRUCT_NULL})"),
    ("pollutant", f"count_if({_POLL_NULL})"),
    ("either", f"count_if({_STRUCT_NULL} OR {_POLL_NULL})"),
    ("rows_before", "count(*)"),
    ("rows_after", f"count_if(NOT ({_STRUCT_NULL}))"),
    ("cities_before", "count(DISTINCT city_id)"),
    ("cities_after", f"count(DISTINCT CASE WHEN NOT ({_STRUCT_NULL}) THEN city_id END)"),
]
DROP_ATTRIBUTION_SQL = Q.with_stages(Q.FEATURES_CTE, "\nUNION ALL\n".join(
    f"SELECT '{name}' AS item, CAST({expr} AS BIGINT) AS count FROM pre_drop_features" for name, expr in _DROP_ITEMS
))

STAGE_FUNNEL_SQL = Q.with_stages(Q.FEATURES_CTE, f"""
SELECT 1 AS step_no, 'station_day' AS step, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT (city, state)) AS BIGINT) AS cities FROM station_day
UNION ALL SELECT 2, 'from_2018', count(*), count(DISTINCT (city, state)) FROM station_day WHERE date >= DATE '{S.START_DATE.isoformat()}'
UNION ALL SELECT 3, 'pooled', count(*), count(DISTINCT city_id) FROM pooled
UNION ALL SELECT 4, 'labelled', count(*), count(DISTINCT city_id) FROM labelled
UNION ALL SELECT 5, 'thick', count(*), count(DISTINCT city_id) FROM thick
UNION ALL SELECT 6, 'gridded', count(*), count(DISTINCT city_id) FROM gridded
UNION ALL SELECT 7, 'features', count(*), count(DISTINCT city_id) FROM features
UNION ALL SELECT 8, 'train', count(*), count(DISTINCT city_id) FROM features WHERE date < DATE '{CUTOFF}'
UNION ALL SELECT 9, 'test', count(*), count(DISTINCT city_id) FROM features WHERE date >= DATE '{CUTOFF}'
""")

TABLE_SUMMARY_SQL = Q.with_stages(Q.FEATURES_CTE, """
SELECT 'station_day' AS stage, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT city) AS BIGINT) AS cities, min(date) AS first_date, max(date) AS last_date FROM station_day
UNION ALL SELECT 'city_day', count(*), count(DISTINCT city_id), min(date), max(date) FROM city_day
UNION ALL SELECT 'features', count(*), count(DISTINCT city_id), min(date), max(date) FROM features
""")

SERIES_ENDPOINTS_SQL = Q.with_stages(Q.FEATURES_CTE, """
SELECT city_id, min(date) AS first_date, arg_min(aqi, date) AS first_aqi, arg_min(aqi_lag_1, date) AS first_lag_1,
       max(date) AS last_date, arg_max(aqi, date) AS last_aqi, arg_max(target_aqi, date) AS last_target
FROM features GROUP BY city_id
""")

CALENDAR_DISTRIBUTION_SQL = Q.with_stages(Q.FEATURES_CTE, """
SELECT season, CAST(count(*) AS BIGINT) AS rows, count(*) / (SELECT count(*) FROM features) AS share,
       avg(is_weekend) AS weekend_share
FROM features GROUP BY season
""")

CITY_DATE_RANGE_SQL = Q.with_stages(Q.FEATURES_CTE, """
SELECT city_id, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS rows FROM features GROUP BY city_id
""")

CITY_OPTIONS_SQL = Q.with_stages(Q.FEATURES_CTE, """
SELECT city_id, CAST(row_number() OVER (ORDER BY city_id) AS INTEGER) AS position
FROM (SELECT DISTINCT city_id FROM features)
""")

CHRONOLOGICAL_SPLIT_SQL = Q.with_stages(Q.FEATURES_CTE, f"""
SELECT p.part, CAST(coalesce(s.rows, 0) AS BIGINT) AS rows, CAST(coalesce(s.cities, 0) AS BIGINT) AS cities, s.first_date, s.last_date
FROM (VALUES ('train'), ('test')) p(part) LEFT JOIN (
  SELECT CASE WHEN date < DATE '{CUTOFF}' THEN 'train' ELSE 'test' END AS part, count(*) AS rows,
         count(DISTINCT city_id) AS cities, min(date) AS first_date, max(date) AS last_date
  FROM features GROUP BY 1) s USING (part)
""")

UNSEEN_TEST_CITIES_SQL = Q.with_stages(Q.FEATURES_CTE, f"""
SELECT city_id, CAST(count(*) AS BIGINT) AS test_rows FROM features
WHERE date >= DATE '{CUTOFF}' AND city_id NOT IN (SELECT city_id FROM features WHERE date < DATE '{CUTOFF}')
GROUP BY city_id
""")

TRAIN_POSITIONS_CTE = Q.FEATURES_CTE + f""",
train_positions AS (
  SELECT *, row_number() OVER (ORDER BY date, city_id) - 1 AS position, count(*) OVER () AS n
  FROM features WHERE date < DATE '{CUTOFF}'
)"""

TIME_SERIES_FOLDS_SQL = Q.with_stages(TRAIN_POSITIONS_CTE + f""",
folds AS (SELECT CAST(range AS INTEGER) AS fold FROM range({S.CV_FOLDS})),
bounds AS (
  SELECT fold, (SELECT any_value(n) FROM train_positions) AS n,
         (SELECT any_value(n) FROM train_positions) // {S.CV_FOLDS + 1} AS s
  FROM folds
)""", f"""
SELECT b.fold,
       CAST((SELECT count(*) FROM train_positions t WHERE t.position < b.n - ({S.CV_FOLDS} - b.fold) * b.s) AS BIGINT) AS train_rows,
       CAST((SELECT count(*) FROM train_positions t WHERE t.position >= b.n - ({S.CV_FOLDS} - b.fold) * b.s
                                                 AND t.position < b.n - ({S.CV_FOLDS - 1} - b.fold) * b.s) AS BIGINT) AS valid_rows,
       (SELECT min(date) FROM train_positions t WHERE t.position < b.n - ({S.CV_FOLDS} - b.fold) * b.s) AS train_first,
       (SELECT max(date) FROM train_positions t WHERE t.position < b.n - ({S.CV_FOLDS} - b.fold) * b.s) AS train_last,
       (SELECT min(date) FROM train_positions t WHERE t.position >= b.n - ({S.CV_FOLDS} - b.fold) * b.s
                                           AND t.position < b.n - ({S.CV_FOLDS - 1} - b.fold) * b.s) AS valid_first,
       (SELECT max(date) FROM train_positions t WHERE t.position >= b.n - ({S.CV_FOLDS} - b.fold) * b.s
                                           AND t.position < b.n - ({S.CV_FOLDS - 1} - b.fold) * b.s) AS valid_last
FROM bounds b
""")
