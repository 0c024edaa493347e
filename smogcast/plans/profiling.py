"""Profiling queries over the station-day table of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogcast.functions import standards as S
from smogcast.operators import profile as P
from smogcast.plans import stage_sql as Q
from smogcast.plans.stages import Stages


def _sd(spark: SparkSession, data_dir: str) -> DataFrame:
    return Stages(spark, data_dir).station_day()


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and completeness per city name."""
    return P.city_coverage(_sd(spark, data_dir))


def coverage_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities reaching 100, 365, 730, 1825 and 3650 distinct days."""
    return P.coverage_thresholds(P.city_coverage(_sd(spark, data_dir)))


def history_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """History length of cities in 50 equal-width bins."""
    return P.histogram(P.city_coverage(_sd(spark, data_dir)), "n_unique_days", 50)


def aqi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day AQI in 60 equal-width bins."""
    return P.histogram(_sd(spark, data_dir), "aqi", 60)


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent missing per column of the station-day table."""
    return P.missingness(_sd(spark, data_dir))


def aqi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, exact quartiles, extremes and skew of station-day AQI."""
    return P.value_summary(_sd(spark, data_dir), "aqi")


def approx_aqi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """As aqi_summary with approximate quartiles (rank within 1% of the count)."""
    return P.value_summary(_sd(spark, data_dir), "aqi", approximate=True)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share per AQI category in severity order."""
    return P.class_balance(_sd(spark, data_dir))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.monthly_profile(_sd(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.seasonal_profile(_sd(spark, data_dir))


def yearly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.yearly_profile(_sd(spark, data_dir))


def consecutive_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled station-days paired with the station's next labelled, consecutive day."""
    return P.consecutive_day_pairs(_sd(spark, data_dir))


def persistence_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and correlation of today's against tomorrow's AQI over consecutive pairs."""
    return P.persistence_signal(P.consecutive_day_pairs(_sd(spark, data_dir)))


def sample_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of 20,000 consecutive-day pairs."""
    return P.sample_pairs(P.consecutive_day_pairs(_sd(spark, data_dir)))


def eligible_city_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled station-days of city names with at least 730 distinct labelled dates."""
    return P.eligible_city_rows(_sd(spark, data_dir))


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median AQI per eligible city."""
    return P.city_ranking(P.eligible_city_rows(_sd(spark, data_dir)))


def approx_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and approximate median AQI per eligible city."""
    return P.city_ranking(P.eligible_city_rows(_sd(spark, data_dir)), approximate=True)


def stations_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.stations_per_city(P.eligible_city_rows(_sd(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations among the twelve pollutants and AQI on labelled station-days."""
    sd = _sd(spark, data_dir)
    return P.correlation_matrix(sd.where(sd["aqi"].isNotNull()))


def aqi_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollutants ranked by their correlation with AQI."""
    sd = _sd(spark, data_dir)
    return P.aqi_drivers(sd.where(sd["aqi"].isNotNull()))


def extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top and bottom ten cities by history length and by mean AQI."""
    sd = _sd(spark, data_dir)
    return P.extreme_cities(P.city_coverage(sd), P.city_means(P.eligible_city_rows(sd)))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names used in more than one state, with their days and shared days."""
    return P.key_collisions(_sd(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

_SD = Q.STATION_DAY_CTE

COVERAGE_CTE = _SD + """,
coverage AS (
  SELECT city, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT date) AS BIGINT) AS n_unique_days,
         CAST(count(DISTINCT station) AS BIGINT) AS n_stations, min(date) AS first_day, max(date) AS last_day,
         CAST(date_diff('day', min(date), max(date)) + 1 AS BIGINT) AS span_days,
         count(DISTINCT date) / (date_diff('day', min(date), max(date)) + 1) AS completeness
  FROM station_day GROUP BY city
)"""

CITY_COVERAGE_SQL = Q.with_stages(COVERAGE_CTE, "SELECT * FROM coverage")

COVERAGE_THRESHOLDS_SQL = Q.with_stages(COVERAGE_CTE, "\nUNION ALL\n".join(
    f"SELECT CAST({t} AS INTEGER) AS threshold, CAST(count_if(n_unique_days >= {t}) AS BIGINT) AS cities FROM coverage"
    for t in P.COVERAGE_THRESHOLDS))


def _histogram_sql(source: str, column: str, bins: int) -> tuple[str, str]:
    """(extra CTEs, final SELECT) of an equal-width histogram of ``source.column``."""
    ctes = f""",
hx AS (SELECT CAST({column} AS DOUBLE) AS x FROM {source} WHERE {column} IS NOT NULL),
hr AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM hx),
hw AS (SELECT lo, hi, (hi - lo) / {bins} AS w FROM hr WHERE lo IS NOT NULL),
hb AS (SELECT CAST(b.range AS INTEGER) AS bin, lo + (b.range - 1) * w AS lower, lo + b.range * w AS upper
       FROM hw, range(1, {bins + 1}) b),
hc AS (SELECT hb.bin, count(hx.x) AS c FROM hb LEFT JOIN hx
       ON hx.x >= hb.lower AND (hx.x < hb.upper OR hb.bin = {bins})
       GROUP BY hb.bin)"""
    select = "SELECT hb.bin, hb.lower, hb.upper, CAST(coalesce(hc.c, 0) AS BIGINT) AS count FROM hb LEFT JOIN hc USING (bin)"
    return ctes, select


_HH = _histogram_sql("coverage", "n_unique_days", 50)
HISTORY_HISTOGRAM_SQL = Q.with_stages(COVERAGE_CTE + _HH[0], _HH[1])
_AH = _histogram_sql("station_day", "aqi", 60)
AQI_HISTOGRAM_SQL = Q.with_stages(_SD + _AH[0], _AH[1])

_SD_COLUMNS = ("city", "state", "station", "date") + S.POLLUTANTS + tuple(f"{p}_n" for p in S.INDEX_POLLUTANTS) + ("aqi", "aqi_bucket")
MISSINGNESS_SQL = Q.with_stages(_SD, "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", 100.0 * count_if(\"{c}\" IS NULL) / count(*) AS missing_pct FROM station_day"
    for c in _SD_COLUMNS))

AQI_SUMMARY_SQL = Q.with_stages(_SD, """
SELECT CAST(count(aqi) AS BIGINT) AS count, avg(aqi) AS mean, stddev_samp(aqi) AS std, min(aqi) AS min,
       quantile_cont(aqi, 0.25) AS q25, quantile_cont(aqi, 0.5) AS median, quantile_cont(aqi, 0.75) AS q75,
       max(aqi) AS max, CASE WHEN count(aqi) >= 3 AND stddev_samp(aqi) > 0 THEN skewness(aqi) END AS skew
FROM station_day
""")

CLASS_BALANCE_SQL = Q.with_stages(_SD + """,
cats AS (SELECT * FROM (VALUES """ + ", ".join(f"({i}, '{c}')" for i, c in enumerate(S.CATEGORIES)) + """) t(ordinal, category)),
cnt AS (SELECT c.ordinal, c.category, CAST(count(s.aqi_bucket) AS BIGINT) AS count
        FROM cats c LEFT JOIN station_day s ON s.aqi_bucket = c.category GROUP BY ALL)""", """
SELECT CAST(ordinal AS INTEGER) AS ordinal, category, count,
       100.0 * count / (SELECT sum(count) FROM cnt) AS share_pct,
       CASE WHEN (SELECT min(count) FROM cnt) > 0 THEN (SELECT max(count) FROM cnt) / (SELECT min(count) FROM cnt) END AS imbalance_ratio
FROM cnt
""")

MONTHLY_PROFILE_SQL = Q.with_stages(_SD, """
SELECT CAST(month(date) AS INTEGER) AS month, avg(aqi) AS mean_aqi, CAST(count(*) AS BIGINT) AS rows
FROM station_day WHERE aqi IS NOT NULL GROUP BY 1
""")

SEASONAL_PROFILE_SQL = Q.with_stages(_SD, f"""
SELECT {Q.season_sql('month(date)')} AS season, avg(aqi) AS mean_aqi, CAST(count(*) AS BIGINT) AS rows
FROM station_day WHERE aqi IS NOT NULL GROUP BY 1
""")

YEARLY_PROFILE_SQL = Q.with_stages(_SD, """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS rows, CAST(count(aqi) AS BIGINT) AS labelled,
       avg(aqi) AS mean_aqi
FROM station_day GROUP BY 1
""")

PAIRS_CTE = _SD + """,
pairs AS (
  SELECT station, city, date, aqi, next_date, aqi_tomorrow FROM (
    SELECT station, city, date, aqi, lead(date) OVER w AS next_date, lead(aqi) OVER w AS aqi_tomorrow
    FROM station_day WHERE aqi IS NOT NULL WINDOW w AS (PARTITION BY station ORDER BY date))
  WHERE next_date = date + INTERVAL 1 DAY
)"""

CONSECUTIVE_DAY_PAIRS_SQL = Q.with_stages(PAIRS_CTE, "SELECT station, city, date, aqi, CAST(next_date AS DATE) AS next_date, aqi_tomorrow FROM pairs")

PERSISTENCE_SIGNAL_SQL = Q.with_stages(PAIRS_CTE, """
SELECT CAST(count(*) AS BIGINT) AS pairs, avg(abs(aqi_tomorrow - aqi)) AS mae,
       sqrt(avg((aqi_tomorrow - aqi) * (aqi_tomorrow - aqi))) AS rmse,
       CASE WHEN count(*) >= 2 AND var_pop(aqi) > 0 AND var_pop(aqi_tomorrow) > 0 THEN corr(aqi, aqi_tomorrow) END AS corr
FROM pairs
""")

ELIGIBLE_CTE = _SD + f""",
eligible AS (
  SELECT station, city, state, date, aqi, aqi_bucket FROM station_day
  WHERE aqi IS NOT NULL AND city IN (
    SELECT city FROM station_day WHERE aqi IS NOT NULL GROUP BY city HAVING count(DISTINCT date) >= {S.MIN_LABELLED_DAYS})
)"""

ELIGIBLE_CITY_ROWS_SQL = Q.with_stages(ELIGIBLE_CTE, "SELECT * FROM eligible")

CITY_RANKING_SQL = Q.with_stages(ELIGIBLE_CTE, """
SELECT city, avg(aqi) AS mean_aqi, quantile_cont(aqi, 0.5) AS median_aqi, CAST(count(*) AS BIGINT) AS n_days
FROM eligible GROUP BY city
""")

STATIONS_PER_CITY_SQL = Q.with_stages(ELIGIBLE_CTE, """
SELECT city, CAST(count(DISTINCT station) AS BIGINT) AS stations, count(DISTINCT station) > 1 AS multi_station
FROM eligible GROUP BY city
""")

_CORR_COLS = P.CORRELATION_COLUMNS


def _corr_sql(a: str, b: str) -> str:
    both = f'"{a}" IS NOT NULL AND "{b}" IS NOT NULL'
    n = f"count(CASE WHEN {both} THEN 1 END)"
    if a == b:
        r = f"CASE WHEN {n} >= 2 AND var_pop(\"{a}\") > 0 THEN 1.0 END"
    else:
        xa = f'CASE WHEN {both} THEN "{a}" END'
        xb = f'CASE WHEN {both} THEN "{b}" END'
        r = (f"CASE WHEN {n} >= 2 AND var_pop({xa}) > 0 AND var_pop({xb}) > 0 "
             f"THEN greatest(-1.0, least(1.0, corr({xa}, {xb}))) END")
    return f"SELECT '{a}' AS a, '{b}' AS b, {r} AS r, CAST({n} AS BIGINT) AS n FROM labelled_sd"


CORRELATION_CTE = _SD + """,
labelled_sd AS (SELECT * FROM station_day WHERE aqi IS NOT NULL),
matrix AS (
""" + "\nUNION ALL\n".join(_corr_sql(a, b) for a in _CORR_COLS for b in _CORR_COLS) + "\n)"

CORRELATION_MATRIX_SQL = Q.with_stages(CORRELATION_CTE, "SELECT * FROM matrix")

AQI_DRIVERS_SQL = Q.with_stages(CORRELATION_CTE, """
SELECT a AS pollutant, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, a) AS INTEGER) AS rank
FROM matrix WHERE b = 'aqi' AND a <> 'aqi'
""")

EXTREME_CITIES_SQL = Q.with_stages(COVERAGE_CTE.replace(_SD, ELIGIBLE_CTE) + """,
ranking AS (SELECT city, avg(aqi) AS mean_aqi FROM eligible GROUP BY city),
vals AS (
  SELECT 'coverage' AS ranking, city, CAST(n_unique_days AS DOUBLE) AS value FROM coverage
  UNION ALL SELECT 'mean_aqi', city, mean_aqi FROM ranking
),
ranked AS (
  SELECT ranking, 'top' AS "end", CAST(row_number() OVER (PARTITION BY ranking ORDER BY value DESC NULLS LAST, city) AS INTEGER) AS rank, city, value FROM vals
  UNION ALL
  SELECT ranking, 'bottom', CAST(row_number() OVER (PARTITION BY ranking ORDER BY value ASC NULLS LAST, city) AS INTEGER), city, value FROM vals
)""", "SELECT * FROM ranked WHERE rank <= 10")

KEY_COLLISIONS_SQL = Q.with_stages(_SD + f""",
kd AS (SELECT DISTINCT city, state, date FROM station_day WHERE date >= DATE '{S.START_DATE.isoformat()}' AND state IS NOT NULL),
multi AS (SELECT city FROM kd GROUP BY city HAVING count(DISTINCT state) >= 2),
per_date AS (SELECT city, date, count(*) AS n_states FROM kd GROUP BY ALL)""", """
SELECT k.city, k.state, k.city || ', ' || k.state AS city_id, CAST(count(*) AS BIGINT) AS city_days,
       CAST(count_if(p.n_states > 1) AS BIGINT) AS shared_days
FROM kd k JOIN per_date p USING (city, date) WHERE k.city IN (SELECT city FROM multi)
GROUP BY k.city, k.state
""")
