"""Reference SQL (DuckDB dialect) for the stage tables, used to cross-check the Spark jobs.

Each constant is a comma-separated list of common table expressions over the delivered
tables ``stations``, ``readings`` and ``station_files``; a query's reference SQL is
``WITH <stages> SELECT ...``. The SQL restates the rules in the simplest form (station-wide
windows, row_number dedup), independent of how the Spark jobs partition the work.
"""

from __future__ import annotations

from smogcast.functions import standards as S
from smogcast.functions.aqi import aqi_category_sql, composite_aqi_sql, sub_index_sql
from smogcast.functions.calendar import season_sql

_P12 = ", ".join(S.POLLUTANTS)
_P9 = ", ".join(S.MODELLED_POLLUTANTS)


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


def _cell_value(pos: str) -> str:
    cell = f"(CASE WHEN {pos} IS NOT NULL THEN cells[{pos}] END)"
    num = f"try_cast({cell} AS DOUBLE)"
    return (f"CASE WHEN {cell} IS NULL OR {cell} IN ('', 'NA', 'NaN') THEN NULL "
            f"WHEN isnan({num}) THEN NULL ELSE {num} END")


_TS = ("CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
       "THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END")

_POS = ",\n    ".join(
    f"list_position(names, '{raw}') AS pos_{name}" for raw, name in S.RAW_HEADERS.items()
)

CATALOG_CTE = """
catalog AS (
  SELECT station, city, state FROM (
    SELECT file_name AS station, city, state,
           row_number() OVER (PARTITION BY file_name ORDER BY row_no DESC) AS rn
    FROM stations) WHERE rn = 1
)"""

HOURLY_CTE = CATALOG_CTE + f""",
conformed_readings AS (
  SELECT station, {_TS.format(x='from_date')} AS datetime,
         {', '.join(_nan_null(p) for p in S.POLLUTANTS)}, line_no
  FROM readings
),
file_headers AS (
  SELECT file_name, {_POS}
  FROM (SELECT file_name, string_split(line, ',') AS names FROM station_files WHERE line_no = 1)
),
file_cells AS (
  SELECT f.file_name, f.line_no, string_split(f.line, ',') AS cells, h.*
  FROM station_files f JOIN file_headers h USING (file_name) WHERE f.line_no > 1
),
conformed_files AS (
  SELECT file_name AS station,
         {_TS.format(x='(CASE WHEN pos_datetime IS NOT NULL THEN cells[pos_datetime] END)')} AS datetime,
         {', '.join(_cell_value('pos_' + p) + ' AS ' + p for p in S.POLLUTANTS)},
         line_no
  FROM file_cells
),
all_lines AS (
  SELECT * FROM conformed_readings UNION ALL SELECT * FROM conformed_files
),
hourly AS (
  SELECT datetime, station, city, state, {_P12} FROM (
    SELECT l.*, c.city, c.state,
           row_number() OVER (PARTITION BY l.station, l.datetime ORDER BY l.line_no) AS rn
    FROM all_lines l JOIN catalog c USING (station)
    WHERE l.datetime IS NOT NULL) WHERE rn = 1
)"""

_SI = {p: f"si_{p}" for p in S.INDEX_POLLUTANTS}
_MEAN_AGGS = ", ".join(f"avg({p}) AS {p}" for p in S.MEAN_POLLUTANTS)
_ROLL = ", ".join(
    f"CASE WHEN count({p}) OVER w8 >= {S.ROLLING_MIN_VALID} THEN avg({p}) OVER w8 END AS {p}_8h"
    for p in S.ROLLING_POLLUTANTS
)
_ROLL_AGGS = ", ".join(f"max({p}_8h) AS {p}" for p in S.ROLLING_POLLUTANTS)
_COUNTS = ", ".join(f"count({p}) AS {p}_n" for p in S.INDEX_POLLUTANTS)
_SUBS = ", ".join(f"{sub_index_sql(p, p)} AS si_{p}" for p in S.INDEX_POLLUTANTS)
_N_COLS = ", ".join(f"{p}_n" for p in S.INDEX_POLLUTANTS)


def aqi_ctes(name: str, source: str, keep: str) -> str:
    """CTEs ``<name>_si`` and ``<name>``: sub-indices, then AQI and category, of ``source``."""
    return f""",
{name}_si AS (
  SELECT *, {_SUBS} FROM {source}
),
{name} AS (
  SELECT {keep}, aqi, {aqi_category_sql('aqi')} AS aqi_bucket
  FROM (SELECT *, {composite_aqi_sql(_SI)} AS aqi FROM {name}_si)
)"""


STATION_DAY_CTE = HOURLY_CTE + f""",
hourly_dated AS (
  SELECT *, CAST(datetime AS DATE) AS date FROM hourly WHERE city IS NOT NULL AND state IS NOT NULL
),
hourly_rolled AS (
  SELECT *, {_ROLL} FROM hourly_dated
  WINDOW w8 AS (PARTITION BY station ORDER BY datetime ROWS BETWEEN {S.ROLLING_ROWS - 1} PRECEDING AND CURRENT ROW)
),
daily_values AS (
  SELECT city, state, station, date, {_MEAN_AGGS}, {_ROLL_AGGS}, {_COUNTS}
  FROM hourly_rolled GROUP BY city, state, station, date
)""" + aqi_ctes("station_day", "daily_values", f"city, state, station, date, {_P12}, {_N_COLS}")

_BOTH_SOURCES = "SELECT * FROM conformed_readings UNION ALL SELECT * FROM conformed_files"
assert _BOTH_SOURCES in STATION_DAY_CTE
# The station-day table built from delivered readings alone (no legacy station files).
STATION_DAY_READINGS_CTE = STATION_DAY_CTE.replace(_BOTH_SOURCES, "SELECT * FROM conformed_readings")

CITY_DAY_CTE = STATION_DAY_CTE + f""",
pooled_values AS (
  SELECT city, state, date, {', '.join(f'avg({p}) AS {p}' for p in S.MODELLED_POLLUTANTS)}
  FROM station_day WHERE date >= DATE '{S.START_DATE.isoformat()}'
  GROUP BY city, state, date
)""" + aqi_ctes("pooled", "pooled_values", f"city || ', ' || state AS city_id, city, state, date, {_P9}") + f""",
labelled AS (SELECT * FROM pooled WHERE aqi IS NOT NULL),
thick AS (
  SELECT * FROM labelled
  WHERE city_id IN (SELECT city_id FROM labelled GROUP BY city_id HAVING count(*) >= {S.MIN_LABELLED_DAYS})
),
city_span AS (
  SELECT city_id, any_value(city) AS city, any_value(state) AS state, min(date) AS first_date, max(date) AS last_date
  FROM thick GROUP BY city_id
),
gridded AS (
  SELECT s.city_id, s.city, s.state, CAST(g.d AS DATE) AS date,
         {', '.join('t.' + m for m in S.MODELLED_POLLUTANTS)}, t.aqi, t.aqi_bucket
  FROM city_span s
  CROSS JOIN LATERAL (SELECT unnest(generate_series(s.first_date, s.last_date, INTERVAL 1 DAY)) AS d) g
  LEFT JOIN thick t ON t.city_id = s.city_id AND t.date = CAST(g.d AS DATE)
),
city_day AS (
  SELECT city_id, city, state, date,
         {', '.join(f'last({p} IGNORE NULLS) OVER wf AS {p}' for p in S.MODELLED_POLLUTANTS)},
         aqi, aqi_bucket
  FROM gridded
  WINDOW wf AS (PARTITION BY city_id ORDER BY date ROWS BETWEEN {S.FILL_LIMIT_DAYS} PRECEDING AND CURRENT ROW)
)"""

_LAGS = ", ".join(f"lag(aqi, {k}) OVER ws AS aqi_lag_{k}" for k in S.LAGS)
_ROLLS = ", ".join(
    f"CASE WHEN count(aqi) OVER w{w} = {w} THEN {fn}(aqi) OVER w{w} END AS aqi_roll_{stat}_{w}"
    for w in S.ROLLING_WINDOWS for stat, fn in (("mean", "avg"), ("std", "stddev_samp"))
)
_WINDOWS = ", ".join(
    f"w{w} AS (PARTITION BY city_id ORDER BY date ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"
    for w in S.ROLLING_WINDOWS
)
FEATURE_COLUMNS_SQL = ", ".join(
    ("city_id", "city", "state", "date", "aqi", "aqi_bucket", "season")
    + S.MODELLED_POLLUTANTS + S.LAG_COLUMNS + S.ROLLING_COLUMNS + S.CALENDAR_COLUMNS + S.TARGET_COLUMNS
)
_STRUCTURAL = " AND ".join(f"{c} IS NOT NULL" for c in S.STRUCTURAL_COLUMNS)

FEATURES_CTE = CITY_DAY_CTE + f""",
pre_drop AS (
  SELECT *,
         lead(aqi, 1) OVER ws AS target_aqi, lead(aqi_bucket, 1) OVER ws AS target_bucket,
         {_LAGS}, {_ROLLS},
         CAST(month(date) AS INTEGER) AS month, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
         CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
         CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         {season_sql('month(date)')} AS season
  FROM city_day
  WINDOW ws AS (PARTITION BY city_id ORDER BY date), {_WINDOWS}
),
pre_drop_features AS (SELECT {FEATURE_COLUMNS_SQL} FROM pre_drop),
features AS (SELECT * FROM pre_drop_features WHERE {_STRUCTURAL})"""


def with_stages(stages_cte: str, select: str) -> str:
    """``WITH <stages> <select>``."""
    return f"WITH {stages_cte.strip()}\n{select}"
