"""Reference SQL for the queries, written for DuckDB over the raw tables registered as
views under their own names (``travel_records``, ``port_codes``, ...).

Each constant states what one query returns in plain SQL, independently of the Spark
plan, and the tests compare the two. The common building blocks (the curated tables)
are written once as CTE fragments.

Dialect notes: DuckDB rounds when casting a double to an integer, so ``trunc`` comes
first; its ``dayofweek`` counts Sunday as 0; its lists count from 1; NULLs sort last
unless told otherwise.
"""

from __future__ import annotations

GASES = ("no2", "o3", "so2", "co")
MEASURES = ("mean", "1st_max_value", "1st_max_hour", "aqi")


def _sas_date(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NOT NULL AND NOT isnan({x}) AND {x} <> 0 "
        f"AND {x} >= -715509 AND {x} < 2936550 "
        f"THEN CAST(DATE '1960-01-01' + CAST(floor({x}) AS INTEGER) AS DATE) END"
    )


def _date_text(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"AND NOT starts_with({t}, '0000') THEN TRY_CAST({t} AS DATE) END"
    )


def _valid_text(t: str) -> str:
    return f"coalesce(({_date_text(t)}) IS NOT NULL, false)"


def _whole(x: str, typ: str) -> str:
    return f"TRY_CAST(trunc({x}) AS {typ})"


def _text_int(x: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS INTEGER)"


# Travel rows decoded, de-duplicated within each batch file (src_file kept).
_DECODED = f"""
imm_file AS (
  SELECT DISTINCT
    t.src_file,
    {_whole('t.cicid', 'BIGINT')} AS cicid,
    {_whole('t.i94yr', 'INTEGER')} AS i94yr,
    {_whole('t.i94mon', 'INTEGER')} AS i94mon,
    c1.i94cntyl AS i94cit,
    c2.i94cntyl AS i94res,
    trim(p.i94prtl) AS i94port,
    trim(string_split(p.i94prtl, ',')[1]) AS i94port_city,
    trim(string_split(p.i94prtl, ',')[2]) AS i94port_statecode,
    {_sas_date('t.arrdate')} AS arrdate_todate,
    m.i94model AS i94mode,
    s.i94addrl AS i94addr,
    {_sas_date('t.depdate')} AS depdate_todate,
    {_whole('t.i94bir', 'INTEGER')} AS i94bir,
    v.I94VISA AS i94visa,
    {_whole('t.biryear', 'INTEGER')} AS biryear,
    t.gender, t.airline, t.fltno
  FROM travel_records t
  LEFT JOIN (SELECT TRY_CAST(value AS DOUBLE) AS k, i94cntyl FROM country_codes) c1 ON t.i94cit = c1.k
  LEFT JOIN (SELECT TRY_CAST(value AS DOUBLE) AS k, i94cntyl FROM country_codes) c2 ON t.i94res = c2.k
  LEFT JOIN (SELECT TRY_CAST(value AS DOUBLE) AS k, i94model FROM mode_codes) m ON t.i94mode = m.k
  LEFT JOIN (SELECT TRY_CAST(value AS DOUBLE) AS k, I94VISA FROM visa_codes) v ON t.i94visa = v.k
  LEFT JOIN state_codes s ON t.i94addr = s.value
  LEFT JOIN port_codes p ON t.i94port = p.value
)"""

_IMM_COLS = (
    "cicid, i94yr, i94mon, i94cit, i94res, i94port, i94port_city, i94port_statecode, "
    "arrdate_todate, i94mode, i94addr, depdate_todate, i94bir, i94visa, biryear, gender, "
    "airline, fltno"
)

IMMIGRATION_CTE = (
    _DECODED
    + f""",
imm AS (
  SELECT {_IMM_COLS},
    CAST(year(arrdate_todate) AS INTEGER) AS year,
    CAST(month(arrdate_todate) AS INTEGER) AS month
  FROM imm_file
)"""
)

WORLDTEMP_CTE = f"""
wt AS (
  SELECT {_date_text('dt')} AS record_date,
    TRY_CAST(AverageTemperature AS DOUBLE) AS averagetemperature,
    TRY_CAST(AverageTemperatureUncertainty AS DOUBLE) AS averagetemperatureuncertainty,
    city, country,
    CAST(year({_date_text('dt')}) AS INTEGER) AS year,
    CAST(month({_date_text('dt')}) AS INTEGER) AS month
  FROM (
    SELECT DISTINCT dt, AverageTemperature, AverageTemperatureUncertainty,
      upper(City) AS city, upper(Country) AS country
    FROM city_temperature
    WHERE AverageTemperature IS NOT NULL OR AverageTemperatureUncertainty IS NOT NULL
  )
)"""

DEMOGRAPHIC_CTE = f"""
demo AS (
  SELECT city, state,
    TRY_CAST(median_age AS DOUBLE) AS median_age,
    {_text_int('male_population')} AS male_population,
    {_text_int('female_population')} AS female_population,
    {_text_int('total_population')} AS total_population,
    {_text_int('number_of_veterans')} AS numberofveterans,
    {_text_int('foreign_born')} AS foreign_born,
    TRY_CAST(average_household_size AS DOUBLE) AS average_household_size,
    state_code, race,
    {_text_int('count')} AS count
  FROM (
    SELECT DISTINCT upper(city) AS city, upper(state) AS state, median_age, male_population,
      female_population, total_population, number_of_veterans, foreign_born,
      average_household_size, state_code, race, count
    FROM city_demographics
  )
)"""

_POL_TEXT = ["no", "state_code", "county_code", "site_num", "address", "state", "county", "city", "date_local"]
_POL_SELECT = ",\n      ".join(
    ["source_row AS no", "state_code", "county_code", "site_num", "address",
     "upper(state) AS state", "upper(county) AS county", "upper(city) AS city", "date_local"]
    + [
        item
        for g in GASES
        for item in [f"{g}_units"] + [f"TRY_CAST({g}_{m} AS DOUBLE) AS {g}_{m}" for m in MEASURES]
    ]
)
_POL_DOUBLES = [f"{g}_{m}" for g in GASES for m in MEASURES]
_POL_ALL = _POL_TEXT + [f"{g}_units" for g in GASES] + _POL_DOUBLES
_POL_COMPLETE = " AND ".join(
    [f"{c} IS NOT NULL" for c in _POL_ALL] + [f"NOT isnan({c})" for c in _POL_DOUBLES]
)
_POL_OUT = ", ".join(
    ["no", "state_code", "county_code", "site_num", "address", "state", "county", "city",
     f"{_date_text('date_local')} AS date_local"]
    + [c for g in GASES for c in [f"{g}_units"] + [f"{g}_{m}" for m in MEASURES]]
)

POLLUTION_CTE = f"""
pol AS (
  SELECT *, CAST(year(date_local) AS INTEGER) AS year, CAST(month(date_local) AS INTEGER) AS month
  FROM (
    SELECT {_POL_OUT}
    FROM (SELECT DISTINCT
      {_POL_SELECT}
      FROM air_quality)
    WHERE {_POL_COMPLETE}
  )
)"""

AIRLINE_CTE = r"""
air AS (
  SELECT DISTINCT
    NULLIF(AirlineID, '\N') AS airline_id, NULLIF(Name, '\N') AS name,
    NULLIF(Alias, '\N') AS alias, NULLIF(IATA, '\N') AS iata, NULLIF(ICAO, '\N') AS icao,
    NULLIF(Callsign, '\N') AS callsign, upper(NULLIF(Country, '\N')) AS country,
    NULLIF(Active, '\N') AS active
  FROM airline_registry
  WHERE NULLIF(IATA, '\N') IS NOT NULL
)"""

TIME_CTE = """
cal AS (
  SELECT date_ref,
    CAST(day(date_ref) AS INTEGER) AS day, CAST(week(date_ref) AS INTEGER) AS week,
    CAST(month(date_ref) AS INTEGER) AS month, CAST(year(date_ref) AS INTEGER) AS year,
    CAST(dayofweek(date_ref) + 1 AS INTEGER) AS weekday
  FROM (
    SELECT arrdate_todate AS date_ref FROM imm WHERE arrdate_todate IS NOT NULL
    UNION SELECT depdate_todate FROM imm WHERE depdate_todate IS NOT NULL
    UNION SELECT record_date FROM wt WHERE record_date IS NOT NULL
    UNION SELECT date_local FROM pol WHERE date_local IS NOT NULL
  )
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_POL_COLS = ", ".join(
    ["no", "state_code", "county_code", "site_num", "address", "state", "county", "city", "date_local"]
    + [c for g in GASES for c in [f"{g}_units"] + [f"{g}_{m}" for m in MEASURES]]
    + ["year", "month"]
)

# --- table builders -------------------------------------------------------------------

BUILD_IMMIGRATION_TABLE_SQL = _with(IMMIGRATION_CTE) + "SELECT * FROM imm"
BUILD_WORLDTEMP_TABLE_SQL = _with(WORLDTEMP_CTE) + "SELECT * FROM wt"
BUILD_DEMOGRAPHIC_TABLE_SQL = _with(DEMOGRAPHIC_CTE) + "SELECT * FROM demo"
BUILD_POLLUTION_TABLE_SQL = _with(POLLUTION_CTE) + f"SELECT {_POL_COLS} FROM pol"
BUILD_AIRLINE_TABLE_SQL = _with(AIRLINE_CTE) + "SELECT * FROM air"
BUILD_TIME_TABLE_SQL = _with(IMMIGRATION_CTE, WORLDTEMP_CTE, POLLUTION_CTE, TIME_CTE) + "SELECT * FROM cal"

LAKE_ROW_COUNTS_SQL = _with(
    IMMIGRATION_CTE, WORLDTEMP_CTE, DEMOGRAPHIC_CTE, POLLUTION_CTE, AIRLINE_CTE, TIME_CTE
) + """
SELECT 'Immigration' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM imm
UNION ALL SELECT 'WorldTemp', count(*) FROM wt
UNION ALL SELECT 'Demographic', count(*) FROM demo
UNION ALL SELECT 'Pollution', count(*) FROM pol
UNION ALL SELECT 'Airline', count(*) FROM air
UNION ALL SELECT 'Time', count(*) FROM cal"""

LAKE_REQUIRED_KEYS_SQL = _with(
    IMMIGRATION_CTE, WORLDTEMP_CTE, DEMOGRAPHIC_CTE, POLLUTION_CTE, AIRLINE_CTE, TIME_CTE
) + """
SELECT 'Immigration' AS table_name, 'cicid' AS column_name, CAST(count(*) FILTER (WHERE cicid IS NULL) AS BIGINT) AS violations FROM imm
UNION ALL SELECT 'WorldTemp', 'record_date', count(*) FILTER (WHERE record_date IS NULL) FROM wt
UNION ALL SELECT 'WorldTemp', 'city', count(*) FILTER (WHERE city IS NULL) FROM wt
UNION ALL SELECT 'Demographic', 'city', count(*) FILTER (WHERE city IS NULL) FROM demo
UNION ALL SELECT 'Pollution', 'no', count(*) FILTER (WHERE no IS NULL) FROM pol
UNION ALL SELECT 'Pollution', 'city', count(*) FILTER (WHERE city IS NULL) FROM pol
UNION ALL SELECT 'Pollution', 'date_local', count(*) FILTER (WHERE date_local IS NULL) FROM pol
UNION ALL SELECT 'Airline', 'airline_id', count(*) FILTER (WHERE airline_id IS NULL) FROM air
UNION ALL SELECT 'Airline', 'iata', count(*) FILTER (WHERE iata IS NULL) FROM air
UNION ALL SELECT 'Time', 'date_ref', count(*) FILTER (WHERE date_ref IS NULL) FROM cal"""

CONVERT_TRAVEL_DATES_SQL = f"""
SELECT {_whole('cicid', 'BIGINT')} AS cicid, src_file,
  {_sas_date('arrdate')} AS arrdate_todate, {_sas_date('depdate')} AS depdate_todate
FROM travel_records"""

PORT_DIMENSION_SQL = """
SELECT value, trim(i94prtl) AS i94port,
  trim(string_split(i94prtl, ',')[1]) AS i94port_city,
  trim(string_split(i94prtl, ',')[2]) AS i94port_statecode
FROM port_codes"""

# --- flows and the flagship -------------------------------------------------------------

_ARR_DEP = """
arr AS (
  SELECT {by}arrdate_todate AS d, i94port, i94port_city AS c, i94port_statecode AS s, count(*) AS n
  FROM {src} GROUP BY ALL
),
dep AS (
  SELECT {by}depdate_todate AS d, i94port, i94port_city AS c, i94port_statecode AS s, count(*) AS n
  FROM {src} GROUP BY ALL
)"""

DAILY_PORT_FLOWS_SQL = _with(IMMIGRATION_CTE, _ARR_DEP.format(by="", src="imm")) + """
SELECT coalesce(arr.d, dep.d) AS flow_date, coalesce(arr.i94port, dep.i94port) AS i94port,
  coalesce(arr.c, dep.c) AS i94port_city, coalesce(arr.s, dep.s) AS i94port_statecode,
  CAST(coalesce(arr.n, 0) AS BIGINT) AS cntarr, CAST(coalesce(dep.n, 0) AS BIGINT) AS cntdep
FROM arr FULL OUTER JOIN dep ON arr.d = dep.d AND arr.i94port = dep.i94port"""

_PANEL = """
panel AS (
  SELECT {by_x}d.city, d.state, d.total_population, x.i94port, x.date_arr, x.date_dep,
    CAST(x.cntarr AS INTEGER) AS cntarr, CAST(coalesce(x.cntdep, 0) AS INTEGER) AS cntdep,
    p.no2_aqi, p.o3_aqi, p.so2_aqi, p.co_aqi,
    CAST(x.cntarr - coalesce(x.cntdep, 0) AS INTEGER) AS summ_io
  FROM (SELECT DISTINCT city, state, total_population FROM demo) d
  JOIN (
    SELECT {by_a}arr.d AS date_arr, dep.d AS date_dep, arr.i94port, arr.c AS i94port_city,
      arr.n AS cntarr, dep.n AS cntdep
    FROM arr LEFT JOIN dep ON arr.d = dep.d AND arr.i94port = dep.i94port {join_by}
  ) x ON d.city = x.i94port_city
  JOIN (
    SELECT city, date_local, avg(no2_aqi) AS no2_aqi, avg(o3_aqi) AS o3_aqi,
      avg(so2_aqi) AS so2_aqi, avg(co_aqi) AS co_aqi
    FROM {pol} GROUP BY city, date_local
  ) p ON p.city = x.i94port_city AND p.date_local = x.date_arr
)"""

_PANEL_COLS = (
    "city, state, total_population, i94port, date_arr, date_dep, cntarr, cntdep, "
    "no2_aqi, o3_aqi, so2_aqi, co_aqi, summ_io"
)

CITY_DAY_PANEL_SQL = _with(
    IMMIGRATION_CTE, DEMOGRAPHIC_CTE, POLLUTION_CTE,
    _ARR_DEP.format(by="", src="imm"),
    _PANEL.format(by_x="", by_a="", join_by="", pol="pol"),
) + f"SELECT {_PANEL_COLS} FROM panel"


def _trend_select(part: str) -> str:
    order = "date_arr, state NULLS FIRST, total_population NULLS FIRST, i94port NULLS FIRST"
    return f"""
SELECT {part.replace('PARTITION BY', '').strip() + ', ' if part else ''}{_PANEL_COLS},
  CAST(cum_io AS BIGINT) AS cum_io,
  CAST(total_population + cum_io AS BIGINT) AS current_population,
  prev_no2_aqi,
  coalesce(no2_aqi - prev_no2_aqi, 0) AS diff_no2_aqi,
  CASE WHEN prev_no2_aqi IS NULL OR prev_no2_aqi = 0 THEN 0
       ELSE coalesce(no2_aqi - prev_no2_aqi, 0) / prev_no2_aqi * 100 END AS roc_no2_aqi
FROM (
  SELECT *,
    sum(summ_io) OVER (PARTITION BY {part.replace('PARTITION BY', '').strip() + ', ' if part else ''}city ORDER BY date_arr
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_io,
    lag(no2_aqi) OVER (PARTITION BY {part.replace('PARTITION BY', '').strip() + ', ' if part else ''}city ORDER BY {order}) AS prev_no2_aqi
  FROM panel
)"""


POPULATION_AIR_TREND_SQL = _with(
    IMMIGRATION_CTE, DEMOGRAPHIC_CTE, POLLUTION_CTE,
    "\nimm_m AS (SELECT * FROM imm WHERE year = 2016 AND month = 1)",
    "\npol_m AS (SELECT * FROM pol WHERE year = 2016 AND month = 1)",
    _ARR_DEP.format(by="", src="imm_m"),
    _PANEL.format(by_x="", by_a="", join_by="", pol="pol_m"),
) + _trend_select("")

POPULATION_AIR_TREND_YEAR_SQL = _with(
    IMMIGRATION_CTE, DEMOGRAPHIC_CTE, POLLUTION_CTE,
    "\nimm_y AS (SELECT * FROM imm WHERE year = 2016)",
    "\npol_y AS (SELECT * FROM pol WHERE year = 2016)",
    _ARR_DEP.format(by="year, month, ", src="imm_y"),
    _PANEL.format(
        by_x="x.year, x.month, ",
        by_a="arr.year, arr.month, ",
        join_by="AND arr.year = dep.year AND arr.month = dep.month",
        pol="pol_y",
    ),
) + _trend_select("PARTITION BY year, month")

FLOW_AIR_CORRELATION_SQL = _with(
    IMMIGRATION_CTE, DEMOGRAPHIC_CTE, POLLUTION_CTE,
    _ARR_DEP.format(by="", src="imm"),
    _PANEL.format(by_x="", by_a="", join_by="", pol="pol"),
) + """
SELECT city, state, CAST(count(*) AS BIGINT) AS days,
  CASE WHEN count(*) >= 2 AND var_pop(net_flow) > 0 AND var_pop(no2) > 0
       THEN covar_pop(net_flow, no2) / (stddev_pop(net_flow) * stddev_pop(no2)) END AS correlation
FROM (
  SELECT city, state, date_arr, CAST(sum(summ_io) AS DOUBLE) AS net_flow, avg(no2_aqi) AS no2
  FROM panel GROUP BY city, state, date_arr
) GROUP BY city, state"""

PORT_CITY_MATCH_REPORT_SQL = _with(DEMOGRAPHIC_CTE, POLLUTION_CTE) + """,
ports AS (
  SELECT trim(string_split(i94prtl, ',')[1]) AS port_city, value FROM port_codes
)
SELECT port_city, CAST(count(DISTINCT value) AS BIGINT) AS ports,
  EXISTS (SELECT 1 FROM demo WHERE demo.city = ports.port_city) AS in_demographic,
  EXISTS (SELECT 1 FROM pol WHERE pol.city = ports.port_city) AS in_pollution,
  CAST((SELECT count(DISTINCT state) FROM demo WHERE demo.city = ports.port_city) AS BIGINT) AS states
FROM ports WHERE port_city IS NOT NULL GROUP BY port_city"""

# --- air quality ----------------------------------------------------------------------

_DAILY = """
daily AS (
  SELECT city, date_local, avg(no2_aqi) AS no2_aqi, avg(o3_aqi) AS o3_aqi,
    avg(so2_aqi) AS so2_aqi, avg(co_aqi) AS co_aqi, CAST(count(*) AS BIGINT) AS readings
  FROM pol GROUP BY city, date_local
)"""

CITY_DAILY_AIR_QUALITY_SQL = _with(POLLUTION_CTE, _DAILY) + "SELECT * FROM daily"

POLLUTION_MONTHLY_CITY_SQL = _with(POLLUTION_CTE) + """
SELECT city, year, month, avg(no2_aqi) AS no2_aqi, avg(o3_aqi) AS o3_aqi, avg(so2_aqi) AS so2_aqi,
  avg(co_aqi) AS co_aqi, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(DISTINCT (state_code, county_code, site_num)) AS BIGINT) AS sites
FROM pol GROUP BY city, year, month"""

POLLUTION_STATE_YEARLY_SQL = _with(POLLUTION_CTE) + """
SELECT state, year, avg(no2_mean) AS mean_no2, max(no2_1st_max_value) AS peak_no2,
  avg(o3_mean) AS mean_o3, max(o3_1st_max_value) AS peak_o3, CAST(count(*) AS BIGINT) AS readings
FROM pol GROUP BY state, year"""

CITY_AIR_RANK_SQL = _with(POLLUTION_CTE) + """
SELECT year, CAST(rank AS INTEGER) AS rank, city, mean_no2_aqi FROM (
  SELECT year, city, mean_no2_aqi,
    row_number() OVER (PARTITION BY year ORDER BY mean_no2_aqi DESC, city COLLATE "C" ASC) AS rank
  FROM (SELECT year, city, avg(no2_aqi) AS mean_no2_aqi FROM pol
        WHERE year IS NOT NULL AND city IS NOT NULL GROUP BY year, city)
) WHERE rank <= 10"""

NO2_ROLLING_7DAY_SQL = _with(POLLUTION_CTE, _DAILY) + """
SELECT city, date_local, no2_aqi,
  avg(no2_aqi) OVER w AS no2_7day, CAST(count(no2_aqi) OVER w AS INTEGER) AS days
FROM daily WHERE date_local IS NOT NULL
WINDOW w AS (PARTITION BY city ORDER BY date_local RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

POLLUTION_UNITS_INVENTORY_SQL = """
SELECT gas, units, CAST(count(*) AS BIGINT) AS readings FROM (
  SELECT 'NO2' AS gas, no2_units AS units FROM air_quality
  UNION ALL SELECT 'O3', o3_units FROM air_quality
  UNION ALL SELECT 'SO2', so2_units FROM air_quality
  UNION ALL SELECT 'CO', co_units FROM air_quality
) GROUP BY gas, units"""

# --- demographics -----------------------------------------------------------------------

CITY_POPULATION_SQL = _with(DEMOGRAPHIC_CTE) + "SELECT DISTINCT city, state, total_population FROM demo"

NAMESAKE_CITIES_SQL = _with(DEMOGRAPHIC_CTE) + """
SELECT city, CAST(count(DISTINCT state) AS INTEGER) AS states FROM demo
WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY city HAVING count(DISTINCT state) >= 2"""

STATE_DEMOGRAPHIC_SUMMARY_SQL = _with(DEMOGRAPHIC_CTE) + """
SELECT state_code, CAST(count(DISTINCT city) AS BIGINT) AS cities,
  CAST(sum(total_population) AS BIGINT) AS population,
  CAST(sum(foreign_born) AS BIGINT) AS foreign_born,
  CAST(sum(numberofveterans) AS BIGINT) AS veterans,
  CAST(sum(foreign_born) AS DOUBLE) / NULLIF(sum(total_population), 0) AS foreign_share
FROM (SELECT DISTINCT state_code, city, total_population, foreign_born, numberofveterans FROM demo)
GROUP BY state_code"""

DEMOGRAPHIC_RACE_SHARES_SQL = _with(DEMOGRAPHIC_CTE) + """
SELECT city, state, race, count, total_population,
  CAST(count AS DOUBLE) / NULLIF(total_population, 0) AS share
FROM (SELECT DISTINCT city, state, race, count, total_population FROM demo)"""

# --- climate ----------------------------------------------------------------------------

CITY_MONTHLY_TEMPERATURE_SQL = _with(WORLDTEMP_CTE) + """
SELECT city, country, month, avg(averagetemperature) AS mean_temperature,
  CAST(count(*) AS BIGINT) AS readings, min(year) AS first_year, max(year) AS last_year
FROM wt WHERE averagetemperature IS NOT NULL GROUP BY city, country, month"""

COUNTRY_YEARLY_TEMPERATURE_SQL = _with(WORLDTEMP_CTE) + """
SELECT country, year, avg(averagetemperature) AS mean_temperature,
  avg(averagetemperatureuncertainty) AS mean_uncertainty,
  CAST(count(averagetemperature) AS BIGINT) AS readings,
  CAST(count(DISTINCT city) FILTER (WHERE averagetemperature IS NOT NULL) AS BIGINT) AS cities
FROM wt GROUP BY country, year HAVING count(averagetemperature) > 0"""

TEMPERATURE_ANOMALY_SQL = _with(WORLDTEMP_CTE) + """
SELECT city, country, record_date, averagetemperature, baseline,
  averagetemperature - baseline AS anomaly
FROM (
  SELECT *, avg(averagetemperature) OVER (PARTITION BY city, country, month) AS baseline
  FROM wt WHERE averagetemperature IS NOT NULL
)"""

TEMPERATURE_GAP_MONTHS_SQL = _with(WORLDTEMP_CTE) + """
SELECT city, country, first_date, last_date, months_span, observed, months_span - observed AS missing
FROM (
  SELECT city, country, min(record_date) AS first_date, max(record_date) AS last_date,
    CAST(year(max(record_date)) * 12 + month(max(record_date))
         - year(min(record_date)) * 12 - month(min(record_date)) + 1 AS INTEGER) AS months_span,
    CAST(count(DISTINCT year(record_date) * 12 + month(record_date)) AS INTEGER) AS observed
  FROM wt GROUP BY city, country
)"""

# --- travel -----------------------------------------------------------------------------

PORT_MONTHLY_ARRIVALS_SQL = _with(IMMIGRATION_CTE) + """
SELECT year, month, i94port, any_value(i94port_city) AS i94port_city,
  any_value(i94port_statecode) AS i94port_statecode,
  CAST(count(*) AS BIGINT) AS arrivals, CAST(count(depdate_todate) AS BIGINT) AS with_departure
FROM imm GROUP BY year, month, i94port"""

TOP_PORTS_BY_MONTH_SQL = _with(IMMIGRATION_CTE) + """
SELECT year, month, CAST(rank AS INTEGER) AS rank, i94port, arrivals FROM (
  SELECT year, month, i94port, arrivals,
    row_number() OVER (PARTITION BY year, month ORDER BY arrivals DESC, i94port COLLATE "C") AS rank
  FROM (SELECT year, month, i94port, CAST(count(*) AS BIGINT) AS arrivals FROM imm
        WHERE year IS NOT NULL AND month IS NOT NULL AND i94port IS NOT NULL
        GROUP BY year, month, i94port)
) WHERE rank <= 10"""

ARRIVALS_BY_CITIZENSHIP_SQL = _with(IMMIGRATION_CTE) + """
SELECT year, month, i94cit, CAST(count(*) AS BIGINT) AS arrivals FROM imm GROUP BY year, month, i94cit"""

ARRIVALS_BY_VISA_MODE_SQL = _with(IMMIGRATION_CTE) + """
SELECT 'detail' AS level, i94visa, i94mode, CAST(count(*) AS BIGINT) AS arrivals FROM imm GROUP BY i94visa, i94mode
UNION ALL SELECT 'visa', i94visa, NULL, count(*) FROM imm GROUP BY i94visa
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM imm"""

_STAYS = """
stays AS (
  SELECT i94visa, CAST(depdate_todate - arrdate_todate AS INTEGER) AS stay FROM imm
  WHERE depdate_todate IS NOT NULL AND arrdate_todate IS NOT NULL AND depdate_todate >= arrdate_todate
)"""

STAY_LENGTH_BY_VISA_SQL = _with(IMMIGRATION_CTE, _STAYS) + """
SELECT i94visa, CAST(count(*) AS BIGINT) AS travelers, avg(stay) AS avg_stay,
  min(stay) AS min_stay, max(stay) AS max_stay
FROM stays GROUP BY i94visa"""

OPEN_DEPARTURES_BY_PORT_SQL = _with(IMMIGRATION_CTE) + """
SELECT i94port, CAST(count(*) AS BIGINT) AS arrivals,
  CAST(count(*) FILTER (WHERE depdate_todate IS NULL) AS BIGINT) AS open,
  count(*) FILTER (WHERE depdate_todate IS NULL) / count(*) AS open_share
FROM imm GROUP BY i94port"""

AIRLINE_ARRIVAL_SHARE_SQL = _with(IMMIGRATION_CTE, AIRLINE_CTE) + """
SELECT airline, arrivals, arrivals / sum(arrivals) OVER () AS share,
  EXISTS (SELECT 1 FROM air WHERE air.iata = c.airline) AS known
FROM (SELECT airline, CAST(count(*) AS BIGINT) AS arrivals FROM imm
      WHERE airline IS NOT NULL GROUP BY airline) c"""

TRAVELER_AGE_GENDER_SQL = _with(IMMIGRATION_CTE) + """
SELECT gender, CAST(floor(i94bir / 10) * 10 AS INTEGER) AS age_band, CAST(count(*) AS BIGINT) AS arrivals
FROM imm GROUP BY ALL"""

WEEKDAY_ARRIVALS_SQL = _with(IMMIGRATION_CTE, WORLDTEMP_CTE, POLLUTION_CTE, TIME_CTE) + """
SELECT i94port, weekday, CAST(count(*) AS BIGINT) AS arrivals
FROM imm JOIN cal ON imm.arrdate_todate = cal.date_ref GROUP BY i94port, weekday"""

ARRIVALS_BY_DESTINATION_STATE_SQL = _with(IMMIGRATION_CTE) + """
SELECT i94addr, CAST(count(*) AS BIGINT) AS arrivals, CAST(count(DISTINCT i94port) AS BIGINT) AS ports
FROM imm GROUP BY i94addr"""


def _unmapped(role: str, col: str, table: str, numeric: bool) -> str:
    if numeric:
        code = (
            f"CASE WHEN NOT isnan({col}) AND {col} = floor({col}) "
            f"THEN CAST(CAST({col} AS BIGINT) AS VARCHAR) ELSE CAST({col} AS VARCHAR) END"
        )
        match = f"TRY_CAST(c.value AS DOUBLE) = t.{col}"
    else:
        code = col
        match = f"c.value = t.{col}"
    return (
        f"SELECT '{role}' AS role, {code} AS code, CAST(count(*) AS BIGINT) AS records "
        f"FROM travel_records t WHERE {col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {table} c WHERE {match}) GROUP BY {col}"
    )


UNMAPPED_TRAVEL_CODES_SQL = "\nUNION ALL\n".join(
    [
        _unmapped("citizenship", "i94cit", "country_codes", True),
        _unmapped("residence", "i94res", "country_codes", True),
        _unmapped("port", "i94port", "port_codes", False),
        _unmapped("state", "i94addr", "state_codes", False),
        _unmapped("mode", "i94mode", "mode_codes", True),
        _unmapped("visa", "i94visa", "visa_codes", True),
    ]
)

_TRAVEL_OTHER = (
    "i94yr, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir, i94visa, "
    "count, dtadfile, visapost, occup, entdepa, entdepd, entdepu, matflag, biryear, dtaddto, "
    "gender, insnum, airline, admnum, fltno, visatype"
)

DUPLICATE_TRAVEL_RECORDS_SQL = f"""
SELECT {_whole('cicid', 'BIGINT')} AS cicid, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT src_file) AS INTEGER) AS files,
  count(DISTINCT ({_TRAVEL_OTHER})) = 1 AS identical
FROM travel_records GROUP BY cicid HAVING count(*) > 1"""

LATE_TRAVEL_RECORDS_SQL = f"""
SELECT src_file, arr_year, arr_month, CAST(count(*) AS BIGINT) AS records FROM (
  SELECT src_file, CAST(year({_sas_date('arrdate')}) AS INTEGER) AS arr_year,
    CAST(month({_sas_date('arrdate')}) AS INTEGER) AS arr_month, i94yr, i94mon
  FROM travel_records
) WHERE arr_year IS NOT NULL AND (arr_year <> i94yr OR arr_month <> i94mon)
GROUP BY ALL"""

TRAVEL_RECORD_ISSUES_SQL = f"""
WITH t AS (SELECT * FROM travel_records),
flags AS (
  SELECT
    count(*) FILTER (WHERE arrdate IS NULL OR isnan(arrdate) OR arrdate = 0) AS null_arrival,
    count(*) FILTER (WHERE depdate = 0) AS zero_departure,
    count(*) FILTER (WHERE arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate <> 0
                       AND depdate IS NOT NULL AND NOT isnan(depdate) AND depdate <> 0
                       AND depdate < arrdate) AS departure_before_arrival,
    count(*) FILTER (WHERE i94port IS NOT NULL AND i94port NOT IN (SELECT value FROM port_codes)) AS unmapped_port,
    count(*) FILTER (WHERE i94addr IS NOT NULL AND i94addr NOT IN (SELECT value FROM state_codes)) AS unmapped_state,
    count(*) FILTER (WHERE i94cit IS NOT NULL AND i94cit NOT IN
      (SELECT TRY_CAST(value AS DOUBLE) FROM country_codes WHERE TRY_CAST(value AS DOUBLE) IS NOT NULL)) AS unmapped_citizenship,
    count(*) FILTER (WHERE i94res IS NOT NULL AND i94res NOT IN
      (SELECT TRY_CAST(value AS DOUBLE) FROM country_codes WHERE TRY_CAST(value AS DOUBLE) IS NOT NULL)) AS unmapped_residence,
    count(*) FILTER (WHERE {_sas_date('arrdate')} IS NOT NULL
      AND (year({_sas_date('arrdate')}) <> i94yr OR month({_sas_date('arrdate')}) <> i94mon)) AS late_record
  FROM t
),
rep AS (SELECT coalesce(sum(n - 1), 0) AS repeated_in_file FROM (SELECT count(*) AS n FROM t GROUP BY ALL_COLUMNS_PLACEHOLDER)),
across AS (
  SELECT coalesce(sum(n), 0) AS repeated_across_files FROM (
    SELECT cicid, count(*) AS n, count(DISTINCT src_file) AS files FROM t GROUP BY cicid
  ) WHERE files > 1
)
SELECT issue, CAST(records AS BIGINT) AS records FROM (
  SELECT 'null_arrival' AS issue, null_arrival AS records FROM flags
  UNION ALL SELECT 'zero_departure', zero_departure FROM flags
  UNION ALL SELECT 'departure_before_arrival', departure_before_arrival FROM flags
  UNION ALL SELECT 'unmapped_port', unmapped_port FROM flags
  UNION ALL SELECT 'unmapped_state', unmapped_state FROM flags
  UNION ALL SELECT 'unmapped_citizenship', unmapped_citizenship FROM flags
  UNION ALL SELECT 'unmapped_residence', unmapped_residence FROM flags
  UNION ALL SELECT 'repeated_in_file', repeated_in_file FROM rep
  UNION ALL SELECT 'repeated_across_files', repeated_across_files FROM across
  UNION ALL SELECT 'late_record', late_record FROM flags
)""".replace(
    "ALL_COLUMNS_PLACEHOLDER", "cicid, i94mon, src_file, " + _TRAVEL_OTHER
)

RECONCILE_TRAVEL_COUNTS_SQL = _with(_DECODED) + """
SELECT r.src_file, r.received, coalesce(d.distinct_received, 0) AS distinct_received,
  coalesce(p.processed, 0) AS processed, coalesce(p.processed, 0) - r.received AS difference
FROM (SELECT src_file, CAST(count(*) AS BIGINT) AS received FROM travel_records GROUP BY src_file) r
LEFT JOIN (SELECT src_file, CAST(count(*) AS BIGINT) AS distinct_received
           FROM (SELECT DISTINCT * FROM travel_records) GROUP BY src_file) d ON r.src_file IS NOT DISTINCT FROM d.src_file
LEFT JOIN (SELECT src_file, CAST(count(*) AS BIGINT) AS processed FROM imm_file GROUP BY src_file) p
  ON r.src_file IS NOT DISTINCT FROM p.src_file"""

# --- quality profiles -------------------------------------------------------------------

INVALID_ARRIVAL_DATES_SQL = f"""
SELECT t AS arrdate_todate, false AS chkdate, CAST(count(*) AS BIGINT) AS cnt FROM (
  SELECT CAST({_sas_date('arrdate')} AS VARCHAR) AS t FROM travel_records
) WHERE NOT {_valid_text('t')} GROUP BY t"""

INVALID_POLLUTION_DATES_SQL = f"""
SELECT date_local, false AS chkdate, CAST(count(*) AS BIGINT) AS cnt FROM air_quality
WHERE NOT {_valid_text('date_local')} GROUP BY date_local"""

INVALID_CALENDAR_DATES_SQL = f"""
SELECT t AS date_ref, CAST(count(*) AS BIGINT) AS cnt FROM (
  SELECT CAST({_sas_date('arrdate')} AS VARCHAR) AS t FROM travel_records
  UNION ALL SELECT CAST({_sas_date('depdate')} AS VARCHAR) FROM travel_records
  UNION ALL SELECT dt FROM city_temperature
  UNION ALL SELECT date_local FROM air_quality
) WHERE NOT {_valid_text('t')} GROUP BY t"""

VALIDATE_DATE_TEXT_SQL = f"""
SELECT t AS date_text, {_valid_text('t')} AS is_valid FROM (
  SELECT dt AS t FROM city_temperature UNION SELECT date_local FROM air_quality
)"""

DATE_NULL_PRESENCE_SQL = f"""
SELECT 'arrival' AS source, count(*) FILTER (WHERE ({_sas_date('arrdate')}) IS NULL) > 0 AS has_null FROM travel_records
UNION ALL SELECT 'departure', count(*) FILTER (WHERE ({_sas_date('depdate')}) IS NULL) > 0 FROM travel_records
UNION ALL SELECT 'temperature', count(*) FILTER (WHERE dt IS NULL) > 0 FROM city_temperature
UNION ALL SELECT 'pollution', count(*) FILTER (WHERE date_local IS NULL) > 0 FROM air_quality"""

TEMPERATURE_NULL_PAIRS_SQL = """
SELECT AverageTemperature AS averagetemperature,
  AverageTemperatureUncertainty AS averagetemperatureuncertainty, CAST(count(*) AS BIGINT) AS cnt
FROM city_temperature
WHERE AverageTemperature IS NULL OR AverageTemperatureUncertainty IS NULL
GROUP BY ALL"""

BLANK_TEMPERATURE_COUNTRIES_SQL = """
SELECT Country AS country, CAST(count(*) AS BIGINT) AS cnt FROM city_temperature
WHERE Country IS NULL OR Country = '' GROUP BY Country"""

BLANK_DEMOGRAPHIC_CITIES_SQL = """
SELECT city, CAST(count(*) AS BIGINT) AS cnt FROM city_demographics
WHERE city IS NULL OR city = '' GROUP BY city"""

BLANK_POLLUTION_CITIES_SQL = """
SELECT city, CAST(count(*) AS BIGINT) AS cnt FROM air_quality
WHERE city IS NULL OR city = '' GROUP BY city"""

AIRLINE_PLACEHOLDER_CODES_SQL = r"""
SELECT iata, CAST(count(*) AS BIGINT) AS cnt FROM (
  SELECT NULLIF(IATA, '\N') AS iata FROM airline_registry
) WHERE iata IS NULL OR iata = '-' GROUP BY iata"""

AMBIGUOUS_CODE_LABELS_SQL = """
SELECT list_name, value, CAST(labels AS INTEGER) AS labels FROM (
  SELECT 'port' AS list_name, value, count(DISTINCT i94prtl) AS labels FROM port_codes GROUP BY value
  UNION ALL SELECT 'state', value, count(DISTINCT i94addrl) FROM state_codes GROUP BY value
  UNION ALL SELECT 'country', value, count(DISTINCT i94cntyl) FROM country_codes GROUP BY value
  UNION ALL SELECT 'mode', value, count(DISTINCT i94model) FROM mode_codes GROUP BY value
  UNION ALL SELECT 'visa', value, count(DISTINCT I94VISA) FROM visa_codes GROUP BY value
) WHERE labels >= 2"""

SOURCE_DATE_COVERAGE_SQL = _with(IMMIGRATION_CTE, WORLDTEMP_CTE, POLLUTION_CTE) + """
SELECT source, CAST(year(d) AS INTEGER) AS year, CAST(count(DISTINCT d) AS BIGINT) AS days,
  min(d) AS first_date, max(d) AS last_date
FROM (
  SELECT 'arrival' AS source, arrdate_todate AS d FROM imm
  UNION ALL SELECT 'departure', depdate_todate FROM imm
  UNION ALL SELECT 'temperature', record_date FROM wt
  UNION ALL SELECT 'pollution', date_local FROM pol
) WHERE d IS NOT NULL GROUP BY ALL"""

# Query name -> reference SQL, for every query whose result can be stated exactly.
# --- comparisons over time and space ------------------------------------------------------

CITY_DAY_LATEST_AIR_SQL = f"""
WITH flows AS ({DAILY_PORT_FLOWS_SQL}), daily AS ({CITY_DAILY_AIR_QUALITY_SQL}),
city_flows AS (
  SELECT i94port_city, flow_date, CAST(sum(cntarr) AS BIGINT) AS cntarr, CAST(sum(cntdep) AS BIGINT) AS cntdep
  FROM flows WHERE i94port_city IS NOT NULL AND flow_date IS NOT NULL GROUP BY ALL
),
latest AS (
  SELECT f.*, (
    SELECT max(date_local) FROM daily d
    WHERE d.city = f.i94port_city AND date_local <= flow_date AND date_local >= flow_date - 7
  ) AS air_date
  FROM city_flows f
)
SELECT i94port_city, flow_date, cntarr, cntdep, air_date, CAST(flow_date - air_date AS INTEGER) AS age_days,
  no2_aqi, o3_aqi, so2_aqi, co_aqi
FROM latest LEFT JOIN daily ON city = i94port_city AND date_local = air_date"""

TRAVELER_AIR_EXPOSURE_SQL = f"""
WITH daily AS ({CITY_DAILY_AIR_QUALITY_SQL}),
latest AS (
  SELECT DISTINCT ON (cicid) cicid, i94port, {_sas_date('arrdate')} AS a, {_sas_date('depdate')} AS d
  FROM travel_records ORDER BY cicid, i94yr DESC, i94mon DESC, src_file DESC
),
cities AS (SELECT DISTINCT value, trim(string_split(i94prtl, ',')[1]) AS city FROM port_codes),
stays AS (SELECT cicid, city, a, d FROM latest JOIN cities ON i94port = value WHERE a <= d AND city IS NOT NULL)
SELECT s.cicid, s.city AS i94port_city, a AS arrdate_todate, d AS depdate_todate, CAST(d - a + 1 AS INTEGER) AS days,
  CAST(count(date_local) AS INTEGER) AS days_read, avg(no2_aqi) AS no2_aqi, avg(o3_aqi) AS o3_aqi, avg(so2_aqi) AS so2_aqi,
  avg(co_aqi) AS co_aqi, max(no2_aqi) AS peak_no2_aqi
FROM stays s LEFT JOIN daily ON daily.city = s.city AND date_local BETWEEN a AND d
GROUP BY s.cicid, s.city, a, d"""

CITY_WARMING_TREND_SQL = f"""
WITH yearly AS (
  SELECT city, country, year(record_date) AS y, avg(anomaly) AS v FROM ({TEMPERATURE_ANOMALY_SQL}) GROUP BY ALL
)
SELECT a.city, a.country, CAST(count(DISTINCT a.y) + 1 AS INTEGER) AS years, CAST(min(a.y) AS INTEGER) AS first_year,
  CAST(max(b.y) AS INTEGER) AS last_year, 10 * quantile_cont((b.v - a.v) / (b.y - a.y), 0.5) AS trend_per_decade,
  avg(CASE WHEN b.v - a.v > 1e-6 THEN 1.0 ELSE 0 END) AS rising_share
FROM yearly a JOIN yearly b ON a.city = b.city AND a.country IS NOT DISTINCT FROM b.country AND a.y < b.y
GROUP BY a.city, a.country"""

TEMPERATURE_NEIGHBOR_CHECK_SQL = f"""
WITH raw AS (
  SELECT upper(City) AS city, Latitude AS latitude, Longitude AS longitude, {_date_text('dt')} AS record_date,
    TRY_CAST(AverageTemperature AS DOUBLE) AS t,
    radians(TRY_CAST(regexp_extract(Latitude, '^([0-9.]+)[NS]$', 1) AS DOUBLE)) * CASE WHEN Latitude LIKE '%S' THEN -1 ELSE 1 END AS lat,
    radians(TRY_CAST(regexp_extract(Longitude, '^([0-9.]+)[EW]$', 1) AS DOUBLE)) * CASE WHEN Longitude LIKE '%W' THEN -1 ELSE 1 END AS lon
  FROM city_temperature
),
monthly AS (
  SELECT city, latitude, longitude, lat, lon, record_date, avg(t) AS value FROM raw
  WHERE t IS NOT NULL AND NOT isnan(t) AND record_date IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, value - avg(value) OVER (PARTITION BY city, latitude, longitude, month(record_date)) AS departure FROM monthly
),
places AS (SELECT DISTINCT city, latitude, longitude, lat, lon FROM r),
pairs AS (
  SELECT a.city, a.latitude, a.longitude, b.city AS city2, b.latitude AS latitude2, b.longitude AS longitude2
  FROM places a JOIN places b ON (a.lat, a.lon) <> (b.lat, b.lon)
    AND 6371 * acos(least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lon - b.lon))) <= 1200
),
around AS (
  SELECT p.city, p.latitude, p.longitude, r.record_date, count(*) AS n, quantile_cont(r.departure, 0.5) AS m
  FROM pairs p JOIN r ON r.city = city2 AND r.latitude = latitude2 AND r.longitude = longitude2 GROUP BY ALL
)
SELECT r.city, r.latitude, r.longitude, r.record_date, r.value AS averagetemperature, r.departure,
  CAST(coalesce(n, 0) AS INTEGER) AS neighbors, m AS neighbor_departure, r.departure - m AS difference
FROM r LEFT JOIN around USING (city, latitude, longitude, record_date)"""

MATCH_PORT_CITIES_SQL = _with(DEMOGRAPHIC_CTE) + """,
ports AS (SELECT DISTINCT value, trim(i94prtl) AS i94port FROM port_codes),
named AS (
  SELECT *, upper(trim(string_split(i94port, ',')[1])) AS name,
    CASE WHEN contains(i94port, ',') THEN trim(string_split(i94port, ',')[-1]) END AS port_state
  FROM ports
),
cities AS (SELECT DISTINCT city, state_code FROM demo WHERE trim(city) <> ''),
near AS (
  SELECT value, i94port, city, state_code, levenshtein(name, upper(trim(city))) AS distance
  FROM named JOIN cities ON port_state IS NULL OR port_state = state_code
  WHERE 5 * levenshtein(name, upper(trim(city))) <= length(name)
),
best AS (SELECT * FROM near QUALIFY distance = min(distance) OVER (PARTITION BY value, i94port))
SELECT n.value, n.i94port, city, state_code, CAST(distance AS INTEGER) AS distance
FROM named n LEFT JOIN best b ON n.value = b.value AND n.i94port IS NOT DISTINCT FROM b.i94port"""

_CODES = "i94cit i94res i94port i94mode i94addr i94visa gender airline".split()

TRAVEL_BATCH_DRIFT_SQL = f"""
WITH raw AS (
  SELECT i94yr, i94mon, nullif(i94bir, 'nan'::DOUBLE) AS i94bir, ({_sas_date('depdate')}) - ({_sas_date('arrdate')}) AS stay,
    {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _CODES)}
  FROM travel_records
),
long AS (
  {" UNION ALL ".join(f"SELECT i94yr, i94mon, '{c}' AS column_name, nullif({c}, 'nan') AS code, NULL::DOUBLE AS number FROM raw" for c in _CODES)}
  UNION ALL SELECT i94yr, i94mon, 'i94bir', NULL, i94bir FROM raw
  UNION ALL SELECT i94yr, i94mon, 'stay', NULL, stay FROM raw
),
profile AS (SELECT i94yr, i94mon, column_name, code, number, count(*) AS n FROM long GROUP BY ALL),
batches AS (SELECT DISTINCT i94yr, i94mon FROM raw),
sides AS (
  SELECT b.i94yr, b.i94mon, column_name, code, number,
    sum(CASE WHEN (p.i94yr, p.i94mon) = (b.i94yr, b.i94mon) THEN n ELSE 0 END) AS now,
    sum(CASE WHEN (p.i94yr, p.i94mon) < (b.i94yr, b.i94mon) THEN n ELSE 0 END) AS before
  FROM batches b JOIN profile p ON (p.i94yr, p.i94mon) <= (b.i94yr, b.i94mon) GROUP BY ALL
),
known AS (
  SELECT i94yr, i94mon, column_name,
    sum(now) OVER up / nullif(sum(now) OVER whole, 0) - sum(before) OVER up / nullif(sum(before) OVER whole, 0) AS gap
  FROM sides WHERE number IS NOT NULL
  WINDOW whole AS (PARTITION BY i94yr, i94mon, column_name), up AS (PARTITION BY i94yr, i94mon, column_name ORDER BY number)
),
gaps AS (SELECT i94yr, i94mon, column_name, max(abs(gap)) AS gap FROM known GROUP BY ALL),
shares AS (
  SELECT *, now / sum(now) OVER w - before / sum(before) OVER w AS moved FROM sides WINDOW w AS (PARTITION BY i94yr, i94mon, column_name)
)
SELECT i94yr, i94mon, column_name, CAST(sum(now) AS BIGINT) AS records,
  sum(CASE WHEN code IS NULL AND number IS NULL THEN now ELSE 0 END) / sum(now) AS null_share,
  sum(CASE WHEN code IS NULL AND number IS NULL THEN before ELSE 0 END) / sum(before) AS null_share_before,
  CASE WHEN column_name IN ('i94bir', 'stay') THEN any_value(gap) ELSE sum(abs(moved)) / 2 END AS shift
FROM shares LEFT JOIN gaps USING (i94yr, i94mon, column_name)
GROUP BY i94yr, i94mon, column_name HAVING sum(before) > 0"""

REFERENCE_SQL = {
    "city_day_latest_air": CITY_DAY_LATEST_AIR_SQL,
    "city_warming_trend": CITY_WARMING_TREND_SQL,
    "match_port_cities": MATCH_PORT_CITIES_SQL,
    "temperature_neighbor_check": TEMPERATURE_NEIGHBOR_CHECK_SQL,
    "travel_batch_drift": TRAVEL_BATCH_DRIFT_SQL,
    "traveler_air_exposure": TRAVELER_AIR_EXPOSURE_SQL,
    "build_immigration_table": BUILD_IMMIGRATION_TABLE_SQL,
    "build_worldtemp_table": BUILD_WORLDTEMP_TABLE_SQL,
    "build_demographic_table": BUILD_DEMOGRAPHIC_TABLE_SQL,
    "build_pollution_table": BUILD_POLLUTION_TABLE_SQL,
    "build_airline_table": BUILD_AIRLINE_TABLE_SQL,
    "build_time_table": BUILD_TIME_TABLE_SQL,
    "build_lake": LAKE_ROW_COUNTS_SQL,
    "check_lake_row_counts": LAKE_ROW_COUNTS_SQL,
    "check_lake_required_keys": LAKE_REQUIRED_KEYS_SQL,
    "convert_travel_dates": CONVERT_TRAVEL_DATES_SQL,
    "port_dimension": PORT_DIMENSION_SQL,
    "daily_port_flows": DAILY_PORT_FLOWS_SQL,
    "city_day_panel": CITY_DAY_PANEL_SQL,
    "population_air_trend": POPULATION_AIR_TREND_SQL,
    "population_air_trend_year": POPULATION_AIR_TREND_YEAR_SQL,
    "flow_air_correlation": FLOW_AIR_CORRELATION_SQL,
    "port_city_match_report": PORT_CITY_MATCH_REPORT_SQL,
    "city_daily_air_quality": CITY_DAILY_AIR_QUALITY_SQL,
    "pollution_monthly_city": POLLUTION_MONTHLY_CITY_SQL,
    "pollution_state_yearly": POLLUTION_STATE_YEARLY_SQL,
    "city_air_rank": CITY_AIR_RANK_SQL,
    "no2_rolling_7day": NO2_ROLLING_7DAY_SQL,
    "pollution_units_inventory": POLLUTION_UNITS_INVENTORY_SQL,
    "city_population": CITY_POPULATION_SQL,
    "namesake_cities": NAMESAKE_CITIES_SQL,
    "state_demographic_summary": STATE_DEMOGRAPHIC_SUMMARY_SQL,
    "demographic_race_shares": DEMOGRAPHIC_RACE_SHARES_SQL,
    "city_monthly_temperature": CITY_MONTHLY_TEMPERATURE_SQL,
    "country_yearly_temperature": COUNTRY_YEARLY_TEMPERATURE_SQL,
    "temperature_anomaly": TEMPERATURE_ANOMALY_SQL,
    "temperature_gap_months": TEMPERATURE_GAP_MONTHS_SQL,
    "port_monthly_arrivals": PORT_MONTHLY_ARRIVALS_SQL,
    "top_ports_by_month": TOP_PORTS_BY_MONTH_SQL,
    "arrivals_by_citizenship": ARRIVALS_BY_CITIZENSHIP_SQL,
    "arrivals_by_visa_mode": ARRIVALS_BY_VISA_MODE_SQL,
    "stay_length_by_visa": STAY_LENGTH_BY_VISA_SQL,
    "open_departures_by_port": OPEN_DEPARTURES_BY_PORT_SQL,
    "airline_arrival_share": AIRLINE_ARRIVAL_SHARE_SQL,
    "traveler_age_gender": TRAVELER_AGE_GENDER_SQL,
    "arrivals_by_destination_state": ARRIVALS_BY_DESTINATION_STATE_SQL,
    "weekday_arrivals": WEEKDAY_ARRIVALS_SQL,
    "unmapped_travel_codes": UNMAPPED_TRAVEL_CODES_SQL,
    "duplicate_travel_records": DUPLICATE_TRAVEL_RECORDS_SQL,
    "late_travel_records": LATE_TRAVEL_RECORDS_SQL,
    "travel_record_issues": TRAVEL_RECORD_ISSUES_SQL,
    "reconcile_travel_counts": RECONCILE_TRAVEL_COUNTS_SQL,
    "invalid_arrival_dates": INVALID_ARRIVAL_DATES_SQL,
    "invalid_pollution_dates": INVALID_POLLUTION_DATES_SQL,
    "invalid_calendar_dates": INVALID_CALENDAR_DATES_SQL,
    "validate_date_text": VALIDATE_DATE_TEXT_SQL,
    "date_null_presence": DATE_NULL_PRESENCE_SQL,
    "temperature_null_pairs": TEMPERATURE_NULL_PAIRS_SQL,
    "blank_temperature_countries": BLANK_TEMPERATURE_COUNTRIES_SQL,
    "blank_demographic_cities": BLANK_DEMOGRAPHIC_CITIES_SQL,
    "blank_pollution_cities": BLANK_POLLUTION_CITIES_SQL,
    "airline_placeholder_codes": AIRLINE_PLACEHOLDER_CODES_SQL,
    "ambiguous_code_labels": AMBIGUOUS_CODE_LABELS_SQL,
    "source_date_coverage": SOURCE_DATE_COVERAGE_SQL,
}
