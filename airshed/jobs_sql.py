"""Independent DuckDB statements of what the jobs in ``airshed.jobs`` return.

Each statement runs over views named after the tables of a data folder. They
are written as plain SQL, without the Spark operators, and tests compare them
with the jobs. Band limits come from the same breakpoint constants.
"""

from __future__ import annotations

from airshed.functions.aqi import BREAKPOINTS, RATED_POLLUTANTS
from airshed.schema import LAG_SOURCES, LAG_STEPS


def _num(x) -> str:
    return repr(float(x))


def _sub_index_sql(col: str, pollutant: str) -> str:
    parts = []
    for c_lo, c_hi, i_lo, i_hi in BREAKPOINTS[pollutant]:
        parts.append(
            f"WHEN {col} >= {_num(c_lo)} AND {col} <= {_num(c_hi)} THEN "
            f"(({_num(i_hi)} - {_num(i_lo)}) / ({_num(c_hi)} - {_num(c_lo)})) * ({col} - {_num(c_lo)}) + {_num(i_lo)}"
        )
    return "CASE " + " ".join(parts) + " END"


def _band_sql(col: str, pollutant: str) -> str:
    parts = [
        f"WHEN {col} >= {_num(lo)} AND {col} <= {_num(hi)} THEN {i}"
        for i, (lo, hi, _, _) in enumerate(BREAKPOINTS[pollutant], start=1)
    ]
    return "CASE " + " ".join(parts) + " END"


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


_US_AQI = "greatest(" + ", ".join(_sub_index_sql(p, p) for p in RATED_POLLUTANTS) + ")"

_M = "temp, humidity, wind_speed, aqi, co, no2, o3, so2, pm2_5, pm10, nh3"
_D = _M + ", us_aqi"

HOURLY_CTE = f"""
w AS (SELECT station_id, dt, {_clean('temp')}, {_clean('humidity')}, {_clean('wind_speed')} FROM weather_hourly),
p AS (SELECT station_id, dt, {_clean('aqi')}, {_clean('co')}, {_clean('no2')}, {_clean('o3')}, {_clean('so2')},
             {_clean('pm2_5')}, {_clean('pm10')}, {_clean('nh3')} FROM pollution_hourly),
h AS (SELECT w.station_id, w.dt, temp, humidity, wind_speed, aqi, co, no2, o3, so2, pm2_5, pm10, nh3
      FROM w JOIN p ON w.station_id = p.station_id AND w.dt = p.dt)
"""

DAILY_CTE = HOURLY_CTE + f""",
m AS (SELECT station_id, CAST(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER) AS DATE) AS date,
             avg(temp) AS temp, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed, avg(aqi) AS aqi,
             avg(co) AS co, avg(no2) AS no2, avg(o3) AS o3, avg(so2) AS so2, avg(pm2_5) AS pm2_5,
             avg(pm10) AS pm10, avg(nh3) AS nh3
      FROM h GROUP BY 1, 2),
d AS (SELECT station_id, date, {_M}, {_US_AQI} AS us_aqi FROM m)
"""

HOURLY_JOIN = f"WITH {HOURLY_CTE} SELECT * FROM h"

DAILY_AQI = f"WITH {DAILY_CTE} SELECT * FROM d"

POLLUTANT_SUB_INDEX = f"WITH {DAILY_CTE} " + " UNION ALL ".join(
    f"SELECT station_id, date, '{p}' AS pollutant, {p} AS concentration, {_band_sql(p, p)} AS band, "
    f"{_sub_index_sql(p, p)} AS sub_index FROM d"
    for p in RATED_POLLUTANTS
)

DOMINANT_POLLUTANT = f"WITH {DAILY_CTE}, s AS (" + " UNION ALL ".join(
    f"SELECT station_id, date, '{p}' AS pollutant, {_sub_index_sql(p, p)} AS sub_index, us_aqi FROM d"
    for p in RATED_POLLUTANTS
) + ") SELECT station_id, date, pollutant, us_aqi FROM s WHERE us_aqi IS NOT NULL AND sub_index = us_aqi"

_CAL_LAGS = ", ".join(
    f"(SELECT e.{src} FROM d e WHERE e.station_id = d.station_id AND e.date = d.date - {k}) AS {p}_lag_{k}_day"
    for p, src in LAG_SOURCES for k in LAG_STEPS
)
CALENDAR_LAG_FEATURES = f"WITH {DAILY_CTE} SELECT station_id, date, {_D}, {_CAL_LAGS} FROM d"

_ROW_LAGS = ", ".join(
    f"lag({src}, {k}) OVER (PARTITION BY station_id ORDER BY date) AS {p}_lag_{k}_day"
    for p, src in LAG_SOURCES for k in LAG_STEPS
)

BACKFILL_FEATURE_ROWS = f"""WITH {DAILY_CTE},
f AS (SELECT station_id, date, {_D}, {_ROW_LAGS}, CAST(month(date) AS BIGINT) AS month FROM d)
SELECT * FROM f WHERE COLUMNS(*) IS NOT NULL"""

LAG_MISMATCH = f"""WITH {DAILY_CTE},
r AS (SELECT station_id, date, k,
             CASE k WHEN 1 THEN lag(us_aqi, 1) OVER win WHEN 3 THEN lag(us_aqi, 3) OVER win
                    ELSE lag(us_aqi, 7) OVER win END AS row_lag
      FROM d, (VALUES (1), (3), (7)) ks(k)
      WINDOW win AS (PARTITION BY station_id, k ORDER BY date)),
c AS (SELECT r.*, e.us_aqi AS calendar_lag FROM r LEFT JOIN d e
      ON e.station_id = r.station_id AND e.date = r.date - r.k)
SELECT station_id, date, k, row_lag, calendar_lag FROM c WHERE row_lag IS DISTINCT FROM calendar_lag"""

_FILL = ", ".join(
    f"coalesce({c}, last({c} IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
    f"first({c} IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"
    for c in _D.split(", ")
)
GAP_FILL_DAILY = f"WITH {DAILY_CTE} SELECT station_id, date, {_FILL} FROM d"

TRAILING_MEAN = f"""WITH {DAILY_CTE}
SELECT station_id, date,
  avg(pm2_5) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS pm2_5_7_day_avg,
  avg(temp) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS temp_7_day_avg
FROM d"""

ORDERED_SERIES = f"""WITH {DAILY_CTE}
SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS position, date, us_aqi FROM d"""

FIRST_ROWS = f"""WITH {DAILY_CTE},
o AS (SELECT CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS position, * FROM d)
SELECT station_id, position, date, {_D} FROM o WHERE position <= 5"""

LAST_ROWS = f"""WITH {DAILY_CTE},
o AS (SELECT row_number() OVER (PARTITION BY station_id ORDER BY date DESC) AS rd, * FROM d WHERE true),
t AS (SELECT * FROM o WHERE rd <= 10)
SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS position, date, {_D} FROM t"""

MISSING_STATION_DAYS = f"""WITH {DAILY_CTE},
s AS (SELECT station_id, min(date) AS lo, max(date) AS hi FROM d GROUP BY 1),
g AS (SELECT station_id, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS date
      FROM s WHERE hi - lo > 1)
SELECT station_id, date FROM g WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.station_id = g.station_id AND d.date = g.date)"""

MONTHLY_AQI_SUMMARY = f"""WITH {DAILY_CTE}
SELECT station_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS days, count(us_aqi) AS index_days, avg(us_aqi) AS mean_us_aqi, max(us_aqi) AS max_us_aqi
FROM d GROUP BY 1, 2, 3"""

AQI_BAND_DAYS = f"""WITH {DAILY_CTE}
SELECT station_id, CAST(CASE WHEN us_aqi <= 50 THEN 1 WHEN us_aqi <= 100 THEN 2 WHEN us_aqi <= 150 THEN 3
  WHEN us_aqi <= 200 THEN 4 WHEN us_aqi <= 300 THEN 5 WHEN us_aqi <= 400 THEN 6 WHEN us_aqi <= 500 THEN 7 ELSE 8 END AS INTEGER) AS band,
  count(*) AS days
FROM d WHERE us_aqi IS NOT NULL GROUP BY 1, 2"""

WORST_STATIONS = f"""WITH {DAILY_CTE},
s AS (SELECT station_id, avg(us_aqi) AS mean_us_aqi, count(*) AS days FROM d
      WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AND us_aqi IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mean_us_aqi DESC, station_id) AS INTEGER) AS rank, station_id, mean_us_aqi, days
FROM s QUALIFY rank <= 10"""

_CORR_COLS = _D.split(", ")
CORRELATION_MATRIX = f"WITH {DAILY_CTE} " + " UNION ALL ".join(
    f"SELECT station_id, '{x}' AS x, '{y}' AS y, "
    + (
        f"CASE WHEN var_pop({x}) FILTER (WHERE {x} IS NOT NULL) > 0 THEN 1.0 END AS r FROM d GROUP BY 1"
        if x == y
        else f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN corr({y}, {x}) END AS r FROM d GROUP BY 1"
    )
    for x in _CORR_COLS for y in _CORR_COLS
)

TARGET_CORRELATIONS = f"""WITH cm AS ({CORRELATION_MATRIX})
SELECT station_id, x AS column_name, r,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY r ASC NULLS LAST, x) AS INTEGER) AS rank
FROM cm WHERE y = 'us_aqi'"""

AUTOCORRELATION = f"""WITH {DAILY_CTE},
x AS (SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY date) AS t, us_aqi AS v
      FROM d WHERE us_aqi IS NOT NULL),
mu AS (SELECT station_id, avg(v) AS m, count(*) AS n FROM x GROUP BY 1),
den AS (SELECT x.station_id, sum((v - m) * (v - m)) AS s0 FROM x JOIN mu USING (station_id) GROUP BY 1),
ks AS (SELECT station_id, k FROM mu, range(0, 15) r(k) WHERE k < n),
full_k AS (SELECT ks.station_id, ks.k, sum((a.v - mu.m) * (b.v - mu.m)) AS s
           FROM ks JOIN mu USING (station_id)
           JOIN x a ON a.station_id = ks.station_id
           JOIN x b ON b.station_id = a.station_id AND b.t = a.t - ks.k
           GROUP BY 1, 2),
acf AS (SELECT f.station_id, f.k, CASE WHEN den.s0 <> 0 THEN f.s / den.s0 END AS acf, mu.n
        FROM full_k f JOIN den USING (station_id) JOIN mu USING (station_id))
SELECT station_id, CAST(k AS INTEGER) AS lag, acf,
       CASE WHEN k >= 1 THEN 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN k >= 1 THEN acf * acf END)
            OVER (PARTITION BY station_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM acf"""

STATION_DAILY_COVERAGE = f"""WITH
wc AS (SELECT station_id, dt, count(*) AS c FROM weather_hourly GROUP BY 1, 2),
pc AS (SELECT station_id, dt, count(*) AS c FROM pollution_hourly GROUP BY 1, 2),
k AS (SELECT coalesce(wc.station_id, pc.station_id) AS station_id, coalesce(wc.dt, pc.dt) AS dt,
             coalesce(wc.c, 0) AS wn, coalesce(pc.c, 0) AS pn
      FROM wc FULL OUTER JOIN pc ON wc.station_id = pc.station_id AND wc.dt = pc.dt)
SELECT station_id, CAST(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER) AS DATE) AS date,
       CAST(sum(wn) AS BIGINT) AS weather_rows, CAST(sum(pn) AS BIGINT) AS pollution_rows,
       CAST(sum(wn * pn) AS BIGINT) AS joined_pairs
FROM k GROUP BY 1, 2"""

STATION_HEALTH_REPORT = """WITH
wc AS (SELECT station_id, dt, count(*) AS c FROM weather_hourly GROUP BY 1, 2),
pc AS (SELECT station_id, dt, count(*) AS c FROM pollution_hourly GROUP BY 1, 2),
k AS (SELECT coalesce(wc.station_id, pc.station_id) AS station_id, coalesce(wc.dt, pc.dt) AS dt, wc.c AS wn, pc.c AS pn
      FROM wc FULL OUTER JOIN pc ON wc.station_id = pc.station_id AND wc.dt = pc.dt),
d AS (SELECT *, CAST(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER) AS DATE) AS date FROM k)
SELECT station_id, CAST(date_trunc('month', date) AS DATE) AS month,
       count(wn) AS weather_seconds, count(pn) AS pollution_seconds,
       count(*) FILTER (WHERE wn IS NOT NULL AND pn IS NOT NULL) AS paired_seconds,
       (count(*) FILTER (WHERE wn IS NOT NULL AND pn IS NOT NULL)) / count(*) AS paired_share,
       CAST(count(*) FILTER (WHERE wn > 1) + count(*) FILTER (WHERE pn > 1) AS BIGINT) AS repeated_seconds,
       count(DISTINCT date) FILTER (WHERE wn IS NOT NULL AND pn IS NOT NULL) AS paired_days
FROM d GROUP BY 1, 2"""

UNMATCHED_HOURS = """
SELECT 'weather' AS feed, station_id, dt, count(*) AS rows FROM weather_hourly w
WHERE NOT EXISTS (SELECT 1 FROM pollution_hourly p WHERE p.station_id = w.station_id AND p.dt = w.dt) GROUP BY 1, 2, 3
UNION ALL
SELECT 'pollution' AS feed, station_id, dt, count(*) AS rows FROM pollution_hourly p
WHERE NOT EXISTS (SELECT 1 FROM weather_hourly w WHERE p.station_id = w.station_id AND p.dt = w.dt) GROUP BY 1, 2, 3"""

UNKNOWN_STATION_READINGS = """
SELECT 'weather' AS feed, station_id, count(*) AS readings, min(dt) AS first_dt, max(dt) AS last_dt FROM weather_hourly
WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY 1, 2
UNION ALL
SELECT 'pollution' AS feed, station_id, count(*) AS readings, min(dt) AS first_dt, max(dt) AS last_dt FROM pollution_hourly
WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY 1, 2"""

DUPLICATE_READINGS = """
SELECT 'weather' AS feed, station_id, dt, count(*) AS copies,
       count(DISTINCT [CAST(temp AS VARCHAR), CAST(humidity AS VARCHAR), CAST(wind_speed AS VARCHAR)]) AS versions,
       max(ingested_at) AS last_ingested
FROM weather_hourly GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'pollution', station_id, dt, count(*),
       count(DISTINCT [CAST(aqi AS VARCHAR), CAST(co AS VARCHAR), CAST(no2 AS VARCHAR), CAST(o3 AS VARCHAR),
                       CAST(so2 AS VARCHAR), CAST(pm2_5 AS VARCHAR), CAST(pm10 AS VARCHAR), CAST(nh3 AS VARCHAR)]),
       max(ingested_at)
FROM pollution_hourly GROUP BY 1, 2, 3 HAVING count(*) > 1"""

LATE_READING_RERUNS = """WITH r AS (
  SELECT station_id, dt, ingested_at FROM weather_hourly UNION ALL SELECT station_id, dt, ingested_at FROM pollution_hourly),
l AS (SELECT DISTINCT station_id, CAST(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER) AS DATE) AS d FROM r
      WHERE ingested_at > to_timestamp((floor(dt / 86400) + 1) * 86400 + 3600))
SELECT DISTINCT station_id, CAST(d + CAST(k AS INTEGER) AS DATE) AS date FROM l, range(0, 8) t(k)"""

FEATURE_KEY_VIOLATIONS = """
SELECT station_id, date, count(*) AS copies, min(written_at) AS first_written, max(written_at) AS last_written
FROM daily_features GROUP BY 1, 2 HAVING count(*) > 1"""

CURRENT_CTE = """cur AS (SELECT * FROM daily_features
  QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY written_at DESC) = 1)"""

HISTORY_SUMMARY = f"""WITH {CURRENT_CTE}
SELECT station_id, max(date) AS last_date, count(*) AS n_rows,
       count(*) FILTER (WHERE COLUMNS(*) IS NOT NULL) AS complete_rows
FROM cur GROUP BY 1"""

TRAIN_TEST_SPLIT_ROWS = f"""WITH {CURRENT_CTE},
c AS (SELECT station_id, date FROM cur WHERE COLUMNS(*) IS NOT NULL),
o AS (SELECT station_id, date, CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS position,
             count(*) OVER (PARTITION BY station_id) AS n FROM c)
SELECT station_id, date, position, position > n - CAST(ceil(n * 2 / 10.0) AS BIGINT) AS is_test FROM o"""

STALE_STATIONS = """WITH o AS (SELECT station_id FROM stations
  WHERE opened_on <= DATE '2025-10-26' AND (closed_on IS NULL OR closed_on >= DATE '2025-10-26')),
l AS (SELECT station_id, max(date) AS last_date FROM daily_features GROUP BY 1)
SELECT o.station_id, l.last_date, CAST(DATE '2025-10-26' - l.last_date AS INTEGER) AS days_behind
FROM o LEFT JOIN l USING (station_id) WHERE l.last_date IS NULL OR l.last_date < DATE '2025-10-26'"""

DAILY_RUN_STATUS = """WITH o AS (SELECT station_id FROM stations
  WHERE opened_on <= DATE '2025-10-26' AND (closed_on IS NULL OR closed_on >= DATE '2025-10-26')),
w AS (SELECT * FROM weather_hourly WHERE dt BETWEEN 1761436800 AND 1761523199),
p AS (SELECT * FROM pollution_hourly WHERE dt BETWEEN 1761436800 AND 1761523199)
SELECT station_id, CASE
  WHEN NOT EXISTS (SELECT 1 FROM w WHERE w.station_id = o.station_id) THEN 'no_weather'
  WHEN NOT EXISTS (SELECT 1 FROM p WHERE p.station_id = o.station_id) THEN 'no_pollution'
  WHEN NOT EXISTS (SELECT 1 FROM w JOIN p ON w.station_id = p.station_id AND w.dt = p.dt WHERE w.station_id = o.station_id)
    THEN 'no_match'
  ELSE 'ok' END AS status
FROM o"""

RECENT_HISTORY = f"""WITH {CURRENT_CTE} SELECT * FROM cur WHERE date > DATE '2025-10-16'"""


def _payload_sql(table: str, kind: str | None, fields: list[tuple[str, str, str]]) -> str:
    """Entries of usable responses (status 200, valid JSON, every entry holding every key) as readings."""
    objects = sorted({o for _, o, _ in fields})
    has = " AND ".join(
        ["list_contains(json_keys(e), 'dt')"]
        + [f"json_type(e, '$.{o}') = 'OBJECT'" for o in objects]
        + [f"list_contains(json_keys(json_extract(e, '$.{o}')), '{k}')" for _, o, k in fields]
    )
    vals = ", ".join(
        f"CASE WHEN isnan(TRY_CAST(json_extract_string(e, '$.{o}.{k}') AS DOUBLE)) THEN NULL "
        f"ELSE TRY_CAST(json_extract_string(e, '$.{o}.{k}') AS DOUBLE) END AS {c}"
        for c, o, k in fields
    )
    where_kind = f"kind = '{kind}' AND " if kind else ""
    return f"""WITH r AS (SELECT * FROM {table} WHERE {where_kind}http_status = 200 AND body IS NOT NULL AND json_valid(body)),
e AS (SELECT response_id, station_id, fetched_at, unnest(CAST(coalesce(json_extract(body, '$.list'), '[]') AS JSON[])) AS e FROM r),
bad AS (SELECT DISTINCT response_id FROM e WHERE NOT coalesce(json_type(e) = 'OBJECT' AND {has}, false)),
ok AS (SELECT * FROM e WHERE response_id NOT IN (SELECT response_id FROM bad))
SELECT response_id, station_id, fetched_at, CAST(TRY_CAST(json_extract_string(e, '$.dt') AS DOUBLE) AS BIGINT) AS dt, {vals} FROM ok"""


_WEATHER_FIELDS = [("temp", "main", "temp"), ("humidity", "main", "humidity"), ("wind_speed", "wind", "speed")]
_POLLUTION_FIELDS = [("aqi", "main", "aqi")] + [(c, "components", c) for c in ["co", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]]

INGEST_WEATHER_HISTORY = f"""SELECT response_id, station_id, dt, temp, humidity, wind_speed FROM (
{_payload_sql('weather_responses', 'history', _WEATHER_FIELDS)})"""
INGEST_POLLUTION_HISTORY = f"""SELECT response_id, station_id, dt, aqi, co, no2, o3, so2, pm2_5, pm10, nh3 FROM (
{_payload_sql('pollution_responses', 'history', _POLLUTION_FIELDS)})"""
PARSE_WEATHER_FORECASTS = _payload_sql("weather_responses", "forecast", _WEATHER_FIELDS)
PARSE_POLLUTION_FORECASTS = _payload_sql("pollution_responses", "forecast", _POLLUTION_FIELDS)


def _bad_sql(table: str, feed: str, fields) -> str:
    objects = sorted({o for _, o, _ in fields})
    has = " AND ".join(
        ["list_contains(json_keys(e), 'dt')"]
        + [f"json_type(e, '$.{o}') = 'OBJECT'" for o in objects]
        + [f"list_contains(json_keys(json_extract(e, '$.{o}')), '{k}')" for _, o, k in fields]
    )
    return f"""SELECT '{feed}' AS feed, response_id, station_id, kind,
  CASE WHEN http_status <> 200 THEN 'status'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
       WHEN EXISTS (SELECT 1 FROM (SELECT unnest(CAST(coalesce(json_extract(
                      CASE WHEN http_status = 200 AND json_valid(t.body) THEN t.body END, '$.list'), '[]') AS JSON[])) AS e) x
                    WHERE NOT coalesce(json_type(e) = 'OBJECT' AND {has}, false)) THEN 'missing_field' END AS reason
FROM {table} t"""


BAD_RESPONSES = f"""SELECT * FROM ({_bad_sql('weather_responses', 'weather', _WEATHER_FIELDS)}
UNION ALL {_bad_sql('pollution_responses', 'pollution', _POLLUTION_FIELDS)}) WHERE reason IS NOT NULL"""

CHUNKED_RANGE_PLAN = """SELECT station_id, CAST(i + 1 AS INTEGER) AS piece, 1730073600 + i * 604801 AS piece_start,
  least(1730073600 + i * 604801 + 604800, 1761436800) AS piece_end
FROM stations, range(0, 1000) t(i) WHERE 1730073600 + i * 604801 < 1761436800"""

BACKFILL_MISSING_PIECES = f"""WITH plan AS ({CHUNKED_RANGE_PLAN}),
bad AS ({_bad_sql('weather_responses', 'weather', _WEATHER_FIELDS)}),
done AS (SELECT DISTINCT w.station_id, w.range_start, w.range_end FROM weather_responses w
         JOIN bad b ON b.response_id = w.response_id WHERE w.kind = 'history' AND b.reason IS NULL)
SELECT * FROM plan WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.station_id = plan.station_id
  AND d.range_start = plan.piece_start AND d.range_end = plan.piece_end)"""


_DAILY_OF_CUR = "station_id, date, " + _D

DAILY_FEATURE_UPDATE = f"""WITH {DAILY_CTE}, {CURRENT_CTE},
n AS (SELECT * FROM d WHERE date = DATE '2025-10-26'),
hist AS (SELECT {_DAILY_OF_CUR} FROM cur WHERE date > DATE '2025-10-16' AND date < DATE '2025-10-26'
         AND station_id IN (SELECT station_id FROM n)),
u AS (SELECT * FROM hist UNION ALL SELECT * FROM n),
f AS (SELECT station_id, date, {_D}, {_ROW_LAGS}, CAST(month(date) AS BIGINT) AS month FROM u)
SELECT * FROM f WHERE date = DATE '2025-10-26'"""

_BOUNDED_LAGS = ", ".join(
    f"CASE WHEN lag(date, {k}) OVER (PARTITION BY station_id ORDER BY date) > date - 10 "
    f"THEN lag({src}, {k}) OVER (PARTITION BY station_id ORDER BY date) END AS {p}_lag_{k}_day"
    for p, src in LAG_SOURCES for k in LAG_STEPS
)

FEATURE_CATCHUP = f"""WITH {DAILY_CTE}, {CURRENT_CTE},
l AS (SELECT station_id, max(date) AS last_date FROM cur GROUP BY 1 HAVING max(date) < DATE '2025-10-26'),
n AS (SELECT d.* FROM d JOIN l USING (station_id) WHERE d.date > l.last_date AND d.date <= DATE '2025-10-26'),
hist AS (SELECT {', '.join('cur.' + c for c in _DAILY_OF_CUR.split(', '))} FROM cur JOIN l USING (station_id)
         WHERE cur.date > l.last_date - 10),
u AS (SELECT *, false AS is_new FROM hist UNION ALL SELECT *, true AS is_new FROM n),
f AS (SELECT station_id, date, {_D}, {_BOUNDED_LAGS}, CAST(month(date) AS BIGINT) AS month, is_new FROM u)
SELECT * EXCLUDE (is_new) FROM f WHERE is_new"""

STREAM_DAILY_FEATURES = f"""WITH {DAILY_CTE}
SELECT station_id, date, {_D}, {_ROW_LAGS}, CAST(month(date) AS BIGINT) AS month FROM d"""

EXPORT_HOURLY_CSV = f"WITH {HOURLY_CTE} SELECT *, make_timestamp(dt * 1000000) AS datetime FROM h"

_FILL_M = ", ".join(
    f"coalesce({c}, last({c} IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
    f"first({c} IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"
    for c in _M.split(", ")
)


def _forecast_sql(table: str, fields, as_of: str) -> str:
    return f"""SELECT * FROM ({_payload_sql(table, 'forecast', fields)}) x WHERE response_id IN (
  SELECT response_id FROM (SELECT station_id, response_id, row_number() OVER (PARTITION BY station_id
     ORDER BY fetched_at DESC, response_id DESC) AS rn FROM ({_bad_sql(table, 'f', fields)}) b
     JOIN {table} USING (response_id, station_id, kind)
     WHERE b.reason IS NULL AND kind = 'forecast' AND fetched_at <= TIMESTAMPTZ '{as_of}+00') WHERE rn = 1)"""


FORECAST_INPUTS = f"""WITH
fw AS ({_forecast_sql('weather_responses', _WEATHER_FIELDS, '2025-10-26 12:00:00')}),
fp AS ({_forecast_sql('pollution_responses', _POLLUTION_FIELDS, '2025-10-26 12:00:00')}),
wd AS (SELECT station_id, CAST(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER) AS DATE) AS date,
              avg(temp) AS temp, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed FROM fw GROUP BY 1, 2),
pd AS (SELECT station_id, CAST(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER) AS DATE) AS date,
              avg(aqi) AS aqi, avg(co) AS co, avg(no2) AS no2, avg(o3) AS o3, avg(so2) AS so2, avg(pm2_5) AS pm2_5,
              avg(pm10) AS pm10, avg(nh3) AS nh3 FROM fp GROUP BY 1, 2),
j AS (SELECT * FROM wd JOIN pd USING (station_id, date))
SELECT station_id, date, {_FILL_M}, CAST(NULL AS DOUBLE) AS us_aqi FROM j"""

TODAY_ESTIMATE = f"""WITH {HOURLY_CTE.replace('FROM weather_hourly', 'FROM weather_hourly WHERE dt BETWEEN 1761436800 AND 1761480000').replace('FROM pollution_hourly', 'FROM pollution_hourly WHERE dt BETWEEN 1761436800 AND 1761480000')},
m AS (SELECT station_id, DATE '2025-10-26' AS date, avg(temp) AS temp, avg(humidity) AS humidity,
             avg(wind_speed) AS wind_speed, avg(aqi) AS aqi, avg(co) AS co, avg(no2) AS no2, avg(o3) AS o3,
             avg(so2) AS so2, avg(pm2_5) AS pm2_5, avg(pm10) AS pm10, avg(nh3) AS nh3 FROM h GROUP BY 1),
d AS (SELECT station_id, date, {_M}, {_US_AQI} AS us_aqi, false AS estimated FROM m),
{CURRENT_CTE},
fb AS (SELECT station_id, DATE '2025-10-26' AS date, {_D}, true AS estimated FROM cur
       WHERE COLUMNS(*) IS NOT NULL AND date > DATE '2025-10-16' AND date < DATE '2025-10-26'
       QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date DESC) = 1)
SELECT * FROM d UNION ALL SELECT * FROM fb WHERE station_id NOT IN (SELECT station_id FROM d)"""

FEATURE_TABLE_CURRENT = f"""WITH {CURRENT_CTE} SELECT * FROM cur"""

LATEST_FEATURE_ROW = f"""WITH {CURRENT_CTE}
SELECT * FROM cur QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date DESC) = 1"""

# Straight-line fill over row positions: the nearest non-null value before and after each row, with
# their positions; after the last non-null the last value is carried, before the first it stays null.
_INTERP = ", ".join(
    f"""CASE WHEN {c} IS NOT NULL THEN {c}
         WHEN prev_{c} IS NULL THEN NULL
         WHEN next_{c} IS NULL THEN prev_{c}
         ELSE prev_{c} + (next_{c} - prev_{c}) * (pos - prev_pos_{c}) / (next_pos_{c} - prev_pos_{c}) END AS {c}"""
    for c in _D.split(", ")
)
_INTERP_EDGES = ", ".join(
    f"last({c} IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_{c}, "
    f"last(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_pos_{c}, "
    f"first({c} IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_{c}, "
    f"first(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos "
    f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_pos_{c}"
    for c in _D.split(", ")
)
LINEAR_INTERPOLATE = f"""WITH {DAILY_CTE},
n AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date) AS pos FROM d),
e AS (SELECT *, {_INTERP_EDGES} FROM n)
SELECT station_id, date, {_INTERP} FROM e"""

MODEL_LOAD_LATEST = """SELECT name, version, path, metrics['mse'] AS mse, metrics['r2'] AS r2, features FROM model_versions
QUALIFY row_number() OVER (PARTITION BY name ORDER BY version DESC) = 1"""

_GRAMS = {"o3": ("48.00", 1000), "no2": ("46.01", 1), "so2": ("64.07", 1), "co": ("28.01", 1000), "pm2_5": None, "pm10": None}
_KEPT = {"pm2_5": 10, "co": 10, "o3": 1000, "no2": 1, "so2": 1, "pm10": 1}


def _restated_sql(p: str) -> str:
    unit = f"{p} * 24.45 / {_GRAMS[p][0]} / {_GRAMS[p][1]}" if _GRAMS[p] else p
    top = _num(BREAKPOINTS[p][-1][1])
    return f"CASE WHEN {p} >= 0 THEN least(floor({unit} * {_KEPT[p]} + 1e-9) / {_KEPT[p]}, {top}) END AS {p}"


def _index_band_sql(c: str) -> str:
    return f"CAST(CASE WHEN {c} IS NOT NULL THEN 1 + " + " + ".join(f"({c} > {i})::INT" for i in (50, 100, 150, 200, 300, 400, 500)) + " END AS INTEGER)"


RESTATE_INDEX = f"""WITH {DAILY_CTE},
u AS (SELECT station_id, date, us_aqi, {", ".join(_restated_sql(p) for p in RATED_POLLUTANTS)} FROM d),
s AS (SELECT station_id, date, us_aqi, {", ".join(f"{_sub_index_sql(p, p)} AS {p}" for p in RATED_POLLUTANTS)} FROM u),
r AS (SELECT *, greatest({", ".join(RATED_POLLUTANTS)}) AS restated_aqi FROM s)
SELECT station_id, date, us_aqi, {_index_band_sql("us_aqi")} AS band, restated_aqi, {_index_band_sql("round(restated_aqi, 9)")} AS restated_band,
       list_filter([{", ".join(f"CASE WHEN {p} >= restated_aqi - 1e-6 THEN '{p}' END" for p in sorted(RATED_POLLUTANTS))}], lambda x: x IS NOT NULL) AS pollutants
FROM r"""


def _settled_sql(table: str, c: str) -> str:
    top = " AND v <= 100" if c == "humidity" else ""
    return f"""SELECT station_id, dt, '{c}' AS measure, v FROM (SELECT station_id, dt, ingested_at, {c} AS v FROM {table})
WHERE v >= 0 AND isfinite(v){top} QUALIFY row_number() OVER (PARTITION BY station_id, dt ORDER BY ingested_at DESC, v DESC) = 1"""


_FEED_OF = {c: "weather_hourly" if c in ("temp", "humidity", "wind_speed") else "pollution_hourly" for c in _M.split(", ")}
CLEAN_HOURLY_TABLE = f"""WITH s AS ({" UNION ALL ".join(f"({_settled_sql(t, c)})" for c, t in _FEED_OF.items())}
UNION ALL SELECT station_id, dt, NULL, NULL FROM weather_hourly UNION ALL SELECT station_id, dt, NULL, NULL FROM pollution_hourly)
SELECT station_id, make_timestamp((dt - dt % 3600) * 1000000) AS hour,
       {", ".join(f"avg(v) FILTER (WHERE measure = '{c}') AS {c}" for c in _FEED_OF)}
FROM s GROUP BY 1, 2"""

_FEATURES = "date, " + _D + ", " + ", ".join(f"{p}_lag_{k}_day" for p, _ in LAG_SOURCES for k in LAG_STEPS) + ", month"
POINT_IN_TIME_TRAINING_SET = f"""WITH {CURRENT_CTE},
t AS (SELECT DISTINCT station_id, CAST(date + CAST(i AS INTEGER) AS DATE) AS issued_on FROM daily_features, range(1, 10) r(i)),
k AS (SELECT t.issued_on, f.* FROM t JOIN daily_features f ON f.station_id = t.station_id AND f.date < t.issued_on
        AND f.date > t.issued_on - 10 AND f.written_at <= t.issued_on + INTERVAL 12 HOUR
      QUALIFY row_number() OVER (PARTITION BY t.station_id, t.issued_on, f.date ORDER BY f.written_at DESC) = 1),
c AS (SELECT * FROM k WHERE COLUMNS(*) IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY station_id, issued_on ORDER BY date DESC) = 1)
SELECT c.station_id, c.issued_on, {", ".join("c." + x for x in _FEATURES.split(", "))},
       l1.us_aqi AS label_1_day, l2.us_aqi AS label_2_day, l3.us_aqi AS label_3_day
FROM c {" ".join(f"LEFT JOIN cur l{h} ON l{h}.station_id = c.station_id AND l{h}.date = c.issued_on + {h}" for h in (1, 2, 3))}
WHERE coalesce(l1.us_aqi, l2.us_aqi, l3.us_aqi) IS NOT NULL"""

DUCKDB_STATEMENTS: dict[str, str] = {
    "hourly_join": HOURLY_JOIN,
    "daily_aqi": DAILY_AQI,
    "pollutant_sub_index": POLLUTANT_SUB_INDEX,
    "dominant_pollutant": DOMINANT_POLLUTANT,
    "calendar_lag_features": CALENDAR_LAG_FEATURES,
    "lag_mismatch": LAG_MISMATCH,
    "gap_fill_daily": GAP_FILL_DAILY,
    "trailing_mean": TRAILING_MEAN,
    "ordered_series": ORDERED_SERIES,
    "first_rows": FIRST_ROWS,
    "last_rows": LAST_ROWS,
    "missing_station_days": MISSING_STATION_DAYS,
    "monthly_aqi_summary": MONTHLY_AQI_SUMMARY,
    "aqi_band_days": AQI_BAND_DAYS,
    "worst_stations": WORST_STATIONS,
    "correlation_matrix": CORRELATION_MATRIX,
    "target_correlations": TARGET_CORRELATIONS,
    "autocorrelation": AUTOCORRELATION,
    "station_daily_coverage": STATION_DAILY_COVERAGE,
    "station_health_report": STATION_HEALTH_REPORT,
    "unmatched_hours": UNMATCHED_HOURS,
    "unknown_station_readings": UNKNOWN_STATION_READINGS,
    "duplicate_readings": DUPLICATE_READINGS,
    "late_reading_reruns": LATE_READING_RERUNS,
    "feature_key_violations": FEATURE_KEY_VIOLATIONS,
    "history_summary": HISTORY_SUMMARY,
    "train_test_split_rows": TRAIN_TEST_SPLIT_ROWS,
    "stale_stations": STALE_STATIONS,
    "daily_run_status": DAILY_RUN_STATUS,
    "recent_history": RECENT_HISTORY,
    "backfill_features": BACKFILL_FEATURE_ROWS,
    "ingest_weather_history": INGEST_WEATHER_HISTORY,
    "ingest_pollution_history": INGEST_POLLUTION_HISTORY,
    "parse_weather_forecasts": PARSE_WEATHER_FORECASTS,
    "parse_pollution_forecasts": PARSE_POLLUTION_FORECASTS,
    "bad_responses": BAD_RESPONSES,
    "chunked_range_plan": CHUNKED_RANGE_PLAN,
    "backfill_missing_pieces": BACKFILL_MISSING_PIECES,
    "daily_feature_update": DAILY_FEATURE_UPDATE,
    "feature_catchup": FEATURE_CATCHUP,
    "stream_daily_features": STREAM_DAILY_FEATURES,
    "export_hourly_csv": EXPORT_HOURLY_CSV,
    "export_daily_csv": DAILY_AQI,
    "forecast_inputs": FORECAST_INPUTS,
    "today_estimate": TODAY_ESTIMATE,
    "model_load_latest": MODEL_LOAD_LATEST,
    "feature_table_current": FEATURE_TABLE_CURRENT,
    "latest_feature_row": LATEST_FEATURE_ROW,
    "linear_interpolate": LINEAR_INTERPOLATE,
    "restate_index": RESTATE_INDEX,
    "clean_hourly_table": CLEAN_HOURLY_TABLE,
    "point_in_time_training_set": POINT_IN_TIME_TRAINING_SET,
}
