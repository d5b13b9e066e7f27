"""SQL statements (DuckDB dialect) that state what each job returns.

They run over the source tables registered as views under their own names
and serve as an independent check of the Spark jobs: the jobs are written
with the DataFrame API and these are written as plain SQL. Times are
compared as UTC instants and days as UTC calendar dates.
"""

# White space as Python's str.strip() sees it, as an RE2 character class.
_WS = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUMBER = (
    r"^" + _WS + r"*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))"
    + _WS + r"*$"
)
_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})$"
)


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '{_NUMBER}') "
        f"THEN CAST(TRY_CAST({_strip(expr)} AS DOUBLE) AS FLOAT) END"
    )


def _instant(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '{_INSTANT}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


# Storable landed rows, last write per reading key (greatest seq).
LATEST_LANDED = """
SELECT seq, station_id, name, value, unit, parameter, measure_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY station_id, parameter, measure_date ORDER BY seq DESC) AS rn
  FROM landed_readings WHERE value IS NOT NULL)
WHERE rn = 1
"""

LATEST_LANDED_STATION_KEY = """
SELECT seq, station_id, name, value, unit, parameter, measure_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY station_id, measure_date ORDER BY seq DESC) AS rn
  FROM landed_readings WHERE value IS NOT NULL)
WHERE rn = 1
"""


def _daily(measurements: str, day_expr: str) -> str:
    return f"""
SELECT station_id, name, {day_expr} AS day,
       CAST(avg(CAST(value AS DOUBLE)) AS FLOAT) AS avg_value, unit, parameter
FROM ({measurements})
WHERE value >= 0 AND value <= 1000 AND NOT isnan(value)
GROUP BY station_id, {day_expr}, name, parameter, unit
"""


UTC_DAY = "CAST(timezone('UTC', measure_date) AS DATE)"

DAILY_AVERAGES = _daily(LATEST_LANDED, UTC_DAY)
DAILY_AVERAGES_LOCAL_TIME = _daily(LATEST_LANDED, "CAST(timezone('Europe/Warsaw', measure_date) AS DATE)")
DAILY_AVERAGES_STATION_KEY = _daily(LATEST_LANDED_STATION_KEY, UTC_DAY)

LATEST_PER_KEY = LATEST_LANDED

MEASUREMENTS_UPSERT = f"""
SELECT station_id, name, value, unit, parameter, measure_date FROM ({LATEST_LANDED})
"""

MEASUREMENTS_UPSERT_STATION_KEY = f"""
SELECT station_id, name, value, unit, parameter, measure_date FROM ({LATEST_LANDED_STATION_KEY})
"""

VALID_READINGS = f"""
SELECT station_id, name, value, unit, parameter, measure_date FROM ({LATEST_LANDED})
WHERE value >= 0 AND value <= 1000 AND NOT isnan(value)
"""

STATION_HISTORY = f"""
SELECT station_id, name, value, unit, parameter, measure_date FROM ({LATEST_LANDED})
WHERE station_id = '3117'
ORDER BY measure_date DESC, parameter ASC NULLS LAST
LIMIT 20
"""

STATION_BACKFILL = f"""
SELECT station_id, name, value, unit, parameter, measure_date FROM ({LATEST_LANDED})
WHERE station_id = '3117' AND measure_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
"""

# New daily means upserted into the stored daily table.
def _daily_upsert(fresh: str) -> str:
    return f"""
WITH fresh AS ({fresh}),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, parameter, day
                                 ORDER BY name DESC NULLS LAST, unit DESC NULLS LAST) AS rn
    FROM fresh) WHERE rn = 1)
SELECT station_id, name, day, avg_value, unit, parameter FROM winners
UNION ALL
SELECT s.station_id, s.name, s.day, s.avg_value, s.unit, s.parameter FROM stored_daily s
WHERE NOT EXISTS (
  SELECT 1 FROM winners w
  WHERE w.station_id = s.station_id AND w.parameter IS NOT DISTINCT FROM s.parameter AND w.day = s.day)
"""


DAILY_UPSERT = _daily_upsert(DAILY_AVERAGES)

DAILY_AGGREGATION = DAILY_UPSERT

# Runs in the latest tenth of the landed run-id span, as the job picks by default.
TOUCHED_DAY_REFRESH = f"""
WITH span AS (SELECT max(run_id) AS hi, max(run_id) - (max(run_id) - min(run_id)) // 10 AS lo
              FROM landed_readings),
touched AS (
  SELECT DISTINCT station_id, parameter, {UTC_DAY} AS day
  FROM landed_readings, span WHERE run_id BETWEEN lo AND hi),
latest AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY station_id, parameter, measure_date ORDER BY seq DESC) AS rn
    FROM landed_readings l, span WHERE value IS NOT NULL AND run_id <= hi)
  WHERE rn = 1),
fresh AS (
  {_daily("SELECT * FROM latest", UTC_DAY)}),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, row_number() OVER (PARTITION BY f.station_id, f.parameter, f.day
                                   ORDER BY f.name DESC NULLS LAST, f.unit DESC NULLS LAST) AS rn
    FROM fresh f JOIN touched t
      ON t.station_id = f.station_id AND t.parameter IS NOT DISTINCT FROM f.parameter AND t.day = f.day)
  WHERE rn = 1)
SELECT station_id, name, day, avg_value, unit, parameter FROM winners
UNION ALL
SELECT s.station_id, s.name, s.day, s.avg_value, s.unit, s.parameter FROM stored_daily s
WHERE NOT EXISTS (
  SELECT 1 FROM winners w
  WHERE w.station_id = s.station_id AND w.parameter IS NOT DISTINCT FROM s.parameter AND w.day = s.day)
"""

CATALOG_SCAN = "SELECT id, name, locality, country_id, page FROM station_catalog"

_TOWNS = (
    "'Brzezina Dolna', 'Kępnica Zdrój', 'Żarnowiec Górny', 'Łękawa Stara', 'Ościsłowo', "
    "'Grądy Wielkie', 'Wierzbno Śląskie', 'Dąbrówka Leśna'"
)

STATION_SELECT = f"""
SELECT id, name FROM station_catalog WHERE country_id = 77 AND locality IN ({_TOWNS})
"""

STATION_DISCOVERY = f"""
SELECT CAST(id AS VARCHAR) AS station_id, name FROM station_catalog
WHERE country_id = 77 AND locality IN ({_TOWNS})
"""

_CLASSIFIED_LINES = f"""
SELECT line_id, list_name, line, fields, fields[1] AS first,
       CASE WHEN line IS NULL OR regexp_matches(line, '^{_WS}*$') OR starts_with(line, '#') THEN 'ignored'
            WHEN len(fields) = 2 AND regexp_matches(fields[1], '^[0-9]+$') THEN 'accepted'
            ELSE 'rejected' END AS status
FROM (SELECT *, string_split({_strip('line')}, ';') AS fields FROM station_list_lines)
"""

STATION_LIST_PARSE = f"""
SELECT line_id, fields[1] AS station_id, fields[2] AS name
FROM ({_CLASSIFIED_LINES}) WHERE status = 'accepted' AND list_name = 'primary'
"""

STATION_LIST_REJECTS = f"""
SELECT line_id, list_name, line, 'rejected' AS reason
FROM ({_CLASSIFIED_LINES}) WHERE status = 'rejected'
"""

STATION_LIST_WRITE = f"""
SELECT station_id, name FROM ({STATION_LIST_PARSE}) WHERE NOT contains(name, ';')
"""

CURSOR_IMPORT = f"""
WITH files AS (
  SELECT body FROM cursor_files
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
entries AS (
  SELECT k AS station_id, json_extract_string(body, '$."' || k || '"') AS text
  FROM (SELECT body, unnest(json_keys(body)) AS k FROM files))
SELECT station_id, max({_instant('text')}) AS cursor
FROM entries WHERE {_instant('text')} IS NOT NULL
GROUP BY station_id
"""

_LISTED = f"""
SELECT station_id, first(name ORDER BY line_id DESC) AS name FROM ({STATION_LIST_PARSE}) GROUP BY station_id
"""

FETCH_PLAN = f"""
SELECT s.station_id, s.name,
       coalesce(c.cursor, TIMESTAMPTZ '2016-01-01 00:00:00+00') AS start_from
FROM ({_LISTED}) s LEFT JOIN ({CURSOR_IMPORT}) c ON c.station_id = s.station_id
"""

# Every record of every page with a results list, with its position.
_RECORDS = """
SELECT page_id, run_id, station_id, page, fetched_at,
       CAST(pos - 1 AS INTEGER) AS position, results[pos] AS record
FROM (SELECT *, generate_subscripts(results, 1) AS pos FROM reading_pages WHERE results IS NOT NULL)
"""

_CLASSIFIED_RECORDS = f"""
SELECT *,
  {_number('record.value')} AS num,
  {_instant('record.period.datetime_from.utc')} AS ts,
  (record IS NOT NULL AND record.value IS NOT NULL AND {_number('record.value')} IS NOT NULL
   AND record.parameter IS NOT NULL AND record.period IS NOT NULL
   AND record.period.datetime_from IS NOT NULL
   AND {_instant('record.period.datetime_from.utc')} IS NOT NULL) AS ok
FROM ({_RECORDS})
"""

READINGS_NORMALIZED = f"""
SELECT page_id, position, station_id, num AS value, record.parameter.units AS unit,
       record.parameter.name AS parameter, ts AS measure_date
FROM ({_CLASSIFIED_RECORDS}) WHERE ok
"""


def accepted_records(pages: str) -> str:
    """The accepted records of a table of pages, with what orders their arrival."""
    return f"""
SELECT page_id, position, fetched_at, station_id, num AS value, record.parameter.units AS unit,
       record.parameter.name AS parameter, ts AS measure_date
FROM ({_CLASSIFIED_RECORDS.replace('reading_pages', pages)}) WHERE ok
"""


READINGS_REJECTED = f"""
SELECT page_id, position, station_id, 'rejected' AS reason
FROM ({_CLASSIFIED_RECORDS}) WHERE NOT ok
"""

NEWEST_ACCEPTED_READING = f"""
SELECT station_id, max(measure_date) AS newest FROM ({READINGS_NORMALIZED}) GROUP BY station_id
"""

CURSOR_ADVANCE = f"""
SELECT station_id, max(cursor) AS cursor FROM (
  SELECT station_id, cursor FROM ({CURSOR_IMPORT})
  UNION ALL
  SELECT station_id, newest FROM ({NEWEST_ACCEPTED_READING}))
GROUP BY station_id
"""

_COUNTED_PAGES = """
SELECT p.* FROM reading_pages p
LEFT JOIN (
  SELECT run_id, station_id,
         min(page) FILTER (WHERE error IS NOT NULL OR results IS NULL OR len(results) = 0) AS stop
  FROM reading_pages GROUP BY run_id, station_id) s
ON s.run_id = p.run_id AND s.station_id = p.station_id
WHERE p.page <= 50 AND (s.stop IS NULL OR p.page < s.stop)
"""

PAGED_READINGS = f"""
SELECT page_id, CAST(pos - 1 AS INTEGER) AS position, run_id, station_id, page,
       results[pos].value AS value, results[pos].parameter.name AS parameter_name,
       results[pos].parameter.units AS units,
       results[pos].period.datetime_from.utc AS datetime_from_utc
FROM (SELECT *, generate_subscripts(results, 1) AS pos FROM ({_COUNTED_PAGES}))
"""

PAGE_COUNTS = """
SELECT page_id, station_id, page, CAST(len(results) AS INTEGER) AS records,
       CAST(sum(len(results)) OVER (PARTITION BY station_id) AS BIGINT) AS station_total
FROM reading_pages
"""

FETCH_FAILURES = """
SELECT f.page_id, f.run_id, f.station_id, f.page, f.error,
       CAST((SELECT count(*) FROM reading_pages p
             WHERE p.run_id = f.run_id AND p.station_id = f.station_id
               AND p.page < f.page AND len(p.results) > 0) AS INTEGER) AS pages_kept
FROM reading_pages f WHERE f.error IS NOT NULL
"""

INGEST_RUN_SUMMARY = f"""
WITH pages AS (
  SELECT run_id, station_id,
         CAST(count(*) FILTER (WHERE len(results) > 0) AS INTEGER) AS pages,
         bool_or(error IS NOT NULL) AS failed
  FROM reading_pages GROUP BY run_id, station_id),
recs AS (
  SELECT run_id, station_id, count(*) FILTER (WHERE ok) AS accepted,
         count(*) FILTER (WHERE NOT ok) AS rejected, max(ts) FILTER (WHERE ok) AS newest
  FROM ({_CLASSIFIED_RECORDS}) GROUP BY run_id, station_id)
SELECT p.run_id, p.station_id, p.pages, coalesce(r.accepted, 0) AS accepted,
       coalesce(r.rejected, 0) AS rejected, r.newest, p.failed
FROM pages p LEFT JOIN recs r ON r.run_id = p.run_id AND r.station_id = p.station_id
"""

# Accepted records of counted pages of listed stations; the latest arrival per key wins.
def _hourly_ingest(listed: str) -> str:
    return f"""
WITH listed AS ({listed}),
counted AS (SELECT * FROM ({_COUNTED_PAGES}) WHERE station_id IN (SELECT station_id FROM listed)),
recs AS (
  SELECT c.page_id, c.fetched_at, c.station_id, CAST(c.pos - 1 AS INTEGER) AS position,
         c.results[c.pos] AS record
  FROM (SELECT *, generate_subscripts(results, 1) AS pos FROM counted) c),
ok AS (
  SELECT r.*, {_number('record.value')} AS num, {_instant('record.period.datetime_from.utc')} AS ts
  FROM recs r
  WHERE record IS NOT NULL AND record.value IS NOT NULL AND record.parameter IS NOT NULL
    AND record.period IS NOT NULL AND record.period.datetime_from IS NOT NULL),
accepted AS (SELECT * FROM ok WHERE num IS NOT NULL AND ts IS NOT NULL),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, record.parameter.name, ts
                                 ORDER BY fetched_at DESC, page_id DESC, position DESC) AS rn
    FROM accepted) WHERE rn = 1)
SELECT l.station_id, s.name, l.num AS value, l.record.parameter.units AS unit,
       l.record.parameter.name AS parameter, l.ts AS measure_date
FROM latest l JOIN listed s ON s.station_id = l.station_id
"""


HOURLY_INGEST = _hourly_ingest(_LISTED)

INGEST_RESUME_AFTER_STOP = HOURLY_INGEST

INCREMENTAL_EXTRACT = f"""
WITH plan AS ({FETCH_PLAN}),
rows AS (
  SELECT DISTINCT l.seq, l.station_id, p.name, l.value, l.unit, l.parameter, l.measure_date
  FROM landed_readings l JOIN plan p ON p.station_id = l.station_id
  WHERE l.value IS NOT NULL AND l.measure_date >= p.start_from)
SELECT seq, station_id, name, value, unit, parameter, measure_date FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY measure_date, seq) AS rn FROM rows)
WHERE rn <= 50000
"""

CATCH_UP_INGEST = f"""
WITH plan AS ({FETCH_PLAN}),
rows AS (
  SELECT l.*, p.name AS list_name FROM landed_readings l JOIN plan p ON p.station_id = l.station_id
  WHERE l.value IS NOT NULL AND l.measure_date >= p.start_from),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, parameter, measure_date ORDER BY seq DESC) AS rn
    FROM rows) WHERE rn = 1)
SELECT station_id, list_name AS name, value, unit, parameter, measure_date FROM latest
"""

_REPORT_ORDER = "station_id ASC NULLS LAST, parameter ASC NULLS LAST, day ASC NULLS LAST"

DAILY_PREVIEW = f"""
SELECT station_id, name, day, avg_value, unit, parameter FROM stored_daily
ORDER BY {_REPORT_ORDER}, name ASC NULLS LAST, unit ASC NULLS LAST
LIMIT 5
"""

REPORT_SUMMARY = """
SELECT count(*) AS rows, count(DISTINCT station_id) AS stations,
       count(DISTINCT parameter) AS parameters
FROM stored_daily
"""

DISTINCT_STATIONS_PARAMETERS = f"""
WITH ordered AS (
  SELECT station_id, parameter, row_number() OVER (ORDER BY {_REPORT_ORDER}) AS pos FROM stored_daily)
SELECT 'station' AS kind, station_id AS value,
       CAST(row_number() OVER (ORDER BY min(pos)) AS INTEGER) AS rank
FROM ordered GROUP BY station_id
UNION ALL
SELECT 'parameter' AS kind, parameter AS value,
       CAST(row_number() OVER (ORDER BY min(pos)) AS INTEGER) AS rank
FROM ordered GROUP BY parameter
"""

_GUIDELINE = """
CASE parameter WHEN 'pm25' THEN 5.0 WHEN 'pm10' THEN 15.0 WHEN 'o3' THEN 100.0
               WHEN 'no2' THEN 10.0 WHEN 'so2' THEN 40.0 WHEN 'co' THEN 4000.0 END
"""

GUIDELINE_OVERLAY = f"""
SELECT station_id, name, day, avg_value, unit, parameter, CAST({_GUIDELINE} AS DOUBLE) AS guideline
FROM stored_daily
"""

def _station_display_name(daily: str) -> str:
    return f"""
SELECT station_id, first(name ORDER BY parameter ASC NULLS LAST, day ASC) AS name
FROM ({daily}) GROUP BY station_id
"""


def _series_unit(daily: str) -> str:
    return f"""
SELECT station_id, parameter, first(unit ORDER BY day) AS unit FROM ({daily}) GROUP BY station_id, parameter
"""


def _series_attrs(daily: str) -> str:
    return f"""
SELECT u.station_id, u.parameter, n.name AS station_name, u.unit,
       CAST({_GUIDELINE.replace('parameter', 'u.parameter')} AS DOUBLE) AS guideline
FROM ({_series_unit(daily)}) u JOIN ({_station_display_name(daily)}) n ON n.station_id = u.station_id
WHERE u.parameter IS NOT NULL
"""


def _daily_report(daily: str) -> str:
    return f"""
SELECT d.station_id, d.parameter, d.day, d.avg_value, a.station_name, a.unit,
       d.parameter || ' (' || coalesce(a.unit, 'null') || ')' AS label, a.guideline
FROM ({daily}) d JOIN ({_series_attrs(daily)}) a
  ON a.station_id = d.station_id AND a.parameter = d.parameter
ORDER BY d.station_id, d.parameter, d.day
"""


_STORED = "SELECT * FROM stored_daily"
STATION_DISPLAY_NAME = _station_display_name(_STORED)
SERIES_UNIT = _series_unit(_STORED)
_SERIES_ATTRS = _series_attrs(_STORED)

SINGLE_SERIES = """
SELECT day, avg_value, name, unit FROM stored_daily
WHERE station_id = '3117' AND parameter = 'pm10' ORDER BY day
"""

SERIES_LABELS = f"""
SELECT station_id, parameter,
       parameter || ' (' || coalesce(unit, 'null') || ')' AS series_label,
       CASE WHEN guideline IS NOT NULL THEN 'WHO guideline (' || parameter || ')' END AS guideline_label,
       'Daily pollutant means for station: ' || coalesce(station_name, 'null') || ' (ID: ' || station_id || ')' AS title
FROM ({_SERIES_ATTRS})
"""

REPORT_SERIES = f"""
SELECT a.station_id, a.parameter, a.station_name, a.unit, a.guideline,
       list({{'day': d.day, 'avg_value': d.avg_value}} ORDER BY d.day) AS points
FROM ({_SERIES_ATTRS}) a JOIN stored_daily d ON d.station_id = a.station_id AND d.parameter = a.parameter
GROUP BY a.station_id, a.parameter, a.station_name, a.unit, a.guideline
"""

DAILY_REPORT = _daily_report(_STORED)

REPORT_EXPORT = f"""
SELECT '2025-01-01' AS report_date, station_id, parameter, day, strftime(day, '%Y-%m-%d') AS day_text,
       avg_value, label, guideline
FROM ({DAILY_REPORT})
"""

# Discovery (one row per station id: its last catalogue row by page, then scan
# time), ingest with that list, daily means upserted into the stored table, report.
FULL_REFRESH_STATIONS = f"""
SELECT CAST(id AS VARCHAR) AS station_id, first(name ORDER BY page DESC, scanned_at DESC) AS name
FROM station_catalog
WHERE country_id = 77 AND locality IN ({_TOWNS})
GROUP BY id
"""

FULL_REFRESH = _daily_report(
    _daily_upsert(_daily(_hourly_ingest(FULL_REFRESH_STATIONS), UTC_DAY))
)
