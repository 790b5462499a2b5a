r"""Reference SQL for DuckDB stating what each exact job returns.

The statements run over views named after the tables (``access_lines``,
``status_codes``, ``documents``) and restate the extraction rules with RE2
patterns.  Java's ``\s`` also matches a vertical tab while RE2's does not, so
the classes are spelled out.  The tests compare each job with its statement.
"""

_S = r"[\t\n\v\f\r ]"
_NS = r"[^\t\n\v\f\r ]"

HOST_RE = rf"^({_NS}+\.{_NS}{{2,}}){_S}"
TIMESTAMP_RE = r"\[(\d\d/\w{3}/\d{4}(?::\d\d){3} [+-]\d{4})\]"
REQUEST_RE = rf'"({_NS}+){_S}({_NS}+)(?:{_S}+({_NS}*))?"'
STATUS_RE = rf'"{_S}(\d{{3}})(?:{_S}|$)'
SIZE_RE = rf'"{_S}\d{{3}}{_S}(\d+){_S}*$'

_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

# Every access line with its seven parsed fields, in parse order.
PARSED = f"""
SELECT *, TRY_CAST(NULLIF(regexp_extract(value, '{STATUS_RE}', 1), '') AS INTEGER) AS status,
       TRY_CAST(NULLIF(regexp_extract(value, '{SIZE_RE}', 1), '') AS BIGINT) AS content_size,
       regexp_extract(value, '{HOST_RE}', 1) AS host,
       regexp_extract(value, '{TIMESTAMP_RE}', 1) AS timestamp,
       regexp_extract(value, '{REQUEST_RE}', 1) AS method,
       regexp_extract(value, '{REQUEST_RE}', 2) AS endpoint,
       regexp_extract(value, '{REQUEST_RE}', 3) AS protocol
FROM access_lines
"""

_CLOCK = """
CASE WHEN coalesce(list_position({months}, substr({ts}, 4, 3)), 0) > 0
      AND TRY_CAST(substr({ts}, 13, 2) AS INTEGER) < 24
      AND TRY_CAST(substr({ts}, 16, 2) AS INTEGER) < 60
      AND TRY_CAST(substr({ts}, 19, 2) AS INTEGER) < 60
THEN TRY_CAST(substr({ts}, 8, 4) || '-' || lpad(CAST(list_position({months}, substr({ts}, 4, 3)) AS VARCHAR), 2, '0')
              || '-' || substr({ts}, 1, 2) || ' ' || substr({ts}, 13, 2) || ':' || substr({ts}, 16, 2)
              || ':' || substr({ts}, 19, 2) AS TIMESTAMP)
END
"""


def clock(ts: str) -> str:
    return _CLOCK.format(months=_MONTHS, ts=ts)


# Parsed rows with the clock converted, no row dropped.
TIMED = f"""
SELECT *, {clock('timestamp')} AS time FROM ({PARSED})
"""

# The clean event table, with the source columns alongside.
CLEAN_WIDE = f"""
SELECT status, coalesce(content_size, 0) AS content_size, host, method, endpoint, protocol, time,
       value, log_file, line_no, timestamp
FROM ({TIMED}) WHERE status IS NOT NULL
"""

CLEAN_COLS = "status, content_size, host, method, endpoint, protocol, time"


def _with_clean(body: str) -> str:
    return f"WITH clean AS (SELECT {CLEAN_COLS} FROM ({CLEAN_WIDE}))\n{body}"


def _top(key: str, where: str, k: int) -> str:
    return _with_clean(
        f"SELECT {key}, count(*) AS count FROM clean {where} GROUP BY {key} ORDER BY count DESC, {key} LIMIT {k}"
    )


def _top_bytes(key: str, k: int) -> str:
    return _with_clean(
        f"SELECT {key}, CAST(sum(content_size) AS BIGINT) AS total_bytes, count(*) AS requests FROM clean "
        f"GROUP BY {key} ORDER BY total_bytes DESC, {key} LIMIT {k}"
    )


CLEAN_ACCESS_LOG = _with_clean("SELECT * FROM clean")
EXTRACT_HOST = f"SELECT value, host FROM ({PARSED})"
EXTRACT_TIMESTAMP = f"SELECT value, timestamp FROM ({PARSED})"
EXTRACT_REQUEST = f"SELECT value, method, endpoint, protocol FROM ({PARSED})"
EXTRACT_STATUS = f"SELECT value, status FROM ({PARSED})"
EXTRACT_CONTENT_SIZE = f"SELECT value, content_size FROM ({PARSED})"
PARSE_LOG_LINES = f"SELECT status, content_size, host, timestamp, method, endpoint, protocol FROM ({PARSED})"
PARSE_EVENT_TIME = f"SELECT status, content_size, host, method, endpoint, protocol, time FROM ({TIMED})"
PREVIEW_PATTERN = f"""
SELECT value, CASE WHEN regexp_matches(value, '{HOST_RE}') THEN regexp_extract(value, '{HOST_RE}', 1)
                   ELSE 'no match' END AS group_1
FROM access_lines
"""
FIND_ALL_MATCHES = """
SELECT doc_id, CAST(i - 1 AS INTEGER) AS match_index, m[i] AS matched
FROM (SELECT doc_id, regexp_extract_all(text, '[Ll][Ii][Cc][Ee][Nn][Ss][Ee]') AS m FROM documents)
CROSS JOIN LATERAL (SELECT unnest(range(1, len(m) + 1)) AS i)
"""
HOST_TIME_PARTS = _with_clean(
    "SELECT host, CAST(day(time) AS INTEGER) AS day, CAST(hour(time) AS INTEGER) AS hour FROM clean"
)
NULL_LINE_COUNT = "SELECT count(*) FILTER (WHERE value IS NULL) AS null_lines FROM access_lines"
INCOMPLETE_ROWS = f"""
SELECT status, content_size, host, timestamp, method, endpoint, protocol FROM ({PARSED})
WHERE status IS NULL OR content_size IS NULL OR host IS NULL OR timestamp IS NULL
   OR method IS NULL OR endpoint IS NULL OR protocol IS NULL
"""
LINES_MISSING_STATUS = f"SELECT value FROM ({PARSED}) WHERE value IS NOT NULL AND status IS NULL"
REPARSE_REJECTS = f"""
SELECT status, content_size, host, timestamp, method, endpoint, protocol FROM ({PARSED})
WHERE value IS NOT NULL AND status IS NULL
"""
LINES_MISSING_SIZE = f"SELECT value FROM ({PARSED}) WHERE value IS NOT NULL AND content_size IS NULL"
NON_200_REQUESTS = _with_clean("SELECT * FROM clean WHERE status <> 200")
NOT_FOUND_REQUESTS = _with_clean("SELECT * FROM clean WHERE status = 404")
TABLE_SHAPE = f"""
SELECT 'raw' AS stage, count(*) AS n_rows, 1 AS n_columns FROM access_lines
UNION ALL SELECT 'parsed', count(*), 7 FROM access_lines
UNION ALL SELECT 'clean', count(*) FILTER (WHERE status IS NOT NULL), 7 FROM ({PARSED})
"""
NULL_AND_EMPTY_COUNTS = _with_clean("""
SELECT count(*) FILTER (WHERE status IS NULL) AS status,
       count(*) FILTER (WHERE content_size IS NULL) AS content_size,
       count(*) FILTER (WHERE host IS NULL OR host = '') AS host,
       count(*) FILTER (WHERE method IS NULL OR method = '') AS method,
       count(*) FILTER (WHERE endpoint IS NULL OR endpoint = '') AS endpoint,
       count(*) FILTER (WHERE protocol IS NULL OR protocol = '') AS protocol,
       count(*) FILTER (WHERE time IS NULL) AS time
FROM clean
""")
TIME_PARSE_FAILURES = f"SELECT log_file, line_no, value, timestamp FROM ({CLEAN_WIDE}) WHERE time IS NULL"
STATUS_FREQUENCY = _with_clean("SELECT status, count(*) AS count FROM clean GROUP BY status ORDER BY status")
DISTINCT_STATUS_COUNT = _with_clean("SELECT count(DISTINCT status) AS distinct_statuses FROM clean")
STATUS_LOG_FREQUENCY = _with_clean(
    "SELECT status, count(*) AS count, ln(count(*)) AS log_count FROM clean GROUP BY status ORDER BY status"
)
DISTINCT_HOST_DAYS = _with_clean("SELECT DISTINCT host, CAST(day(time) AS INTEGER) AS day FROM clean")
DAILY_UNIQUE_HOSTS = _with_clean(
    "SELECT CAST(day(time) AS INTEGER) AS day, count(DISTINCT host) AS count FROM clean GROUP BY 1 ORDER BY 1"
)
DAILY_UNIQUE_HOSTS_BY_DATE = _with_clean(
    "SELECT CAST(time AS DATE) AS date, count(DISTINCT host) AS count FROM clean GROUP BY 1 ORDER BY 1"
)
UNIQUE_HOSTS_TOTAL = _with_clean("SELECT count(DISTINCT host) AS hosts FROM clean")
NOT_FOUND_COUNT = _with_clean("SELECT count(*) AS count FROM clean WHERE status = 404")
NOT_FOUND_BY_DAY = _with_clean(
    "SELECT CAST(day(time) AS INTEGER) AS day, count(*) AS count FROM clean WHERE status = 404 GROUP BY 1 ORDER BY 1"
)
NOT_FOUND_BY_HOUR = _with_clean(
    "SELECT CAST(hour(time) AS INTEGER) AS hour, count(*) AS count FROM clean WHERE status = 404 GROUP BY 1 ORDER BY 1"
)
NOT_FOUND_BY_DATE = _with_clean(
    "SELECT CAST(time AS DATE) AS date, count(*) AS count FROM clean WHERE status = 404 GROUP BY 1 ORDER BY 1"
)
NOT_FOUND_BY_DATE_HOUR = _with_clean(
    "SELECT CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour, count(*) AS count "
    "FROM clean WHERE status = 404 GROUP BY 1, 2"
)
PREVIEW_ROWS = "SELECT value FROM access_lines ORDER BY value ASC NULLS FIRST LIMIT 10"
TOP_HOSTS = _top("host", "", 10)
NTH_HOST = _with_clean(
    "SELECT host, count(*) AS count FROM clean GROUP BY host ORDER BY count DESC, host LIMIT 1 OFFSET 8"
)
TOP_ENDPOINTS = _top("endpoint", "", 20)
TOP_ERROR_ENDPOINTS = _top("endpoint", "WHERE status <> 200", 20)
TOP_NOT_FOUND_ENDPOINTS = _top("endpoint", "WHERE status = 404", 20)
TOP_NOT_FOUND_HOSTS = _top("host", "WHERE status = 404", 10)
TOP_HOSTS_BY_BYTES = _top_bytes("host", 10)
TOP_ENDPOINTS_BY_BYTES = _top_bytes("endpoint", 20)
STATUS_FREQUENCY_WITH_REASON = _with_clean("""
SELECT f.status, f.count, s.reason, s.status_class
FROM (SELECT status, count(*) AS count FROM clean GROUP BY status) f
LEFT JOIN status_codes s ON s.status = f.status ORDER BY f.status
""")
STATUS_CLASS_BY_DATE = _with_clean("""
SELECT CAST(c.time AS DATE) AS date, s.status_class, count(*) AS count
FROM clean c LEFT JOIN status_codes s ON s.status = c.status GROUP BY 1, 2
""")
HOURLY_TRAFFIC_BY_DATE = _with_clean("""
SELECT CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour, count(*) AS requests,
       CAST(sum(content_size) AS BIGINT) AS total_bytes
FROM clean GROUP BY 1, 2
""")
ERROR_RATE_BY_DATE = _with_clean("""
SELECT CAST(time AS DATE) AS date, count(*) AS requests, count(*) FILTER (WHERE status <> 200) AS non_200,
       CAST(count(*) FILTER (WHERE status <> 200) AS DOUBLE) / count(*) AS error_rate
FROM clean GROUP BY 1
""")
AVG_DAILY_REQUESTS_PER_HOST = _with_clean("""
SELECT CAST(time AS DATE) AS date, count(*) AS requests, count(DISTINCT host) AS hosts,
       CAST(count(*) AS DOUBLE) / count(DISTINCT host) AS avg_requests
FROM clean GROUP BY 1 ORDER BY 1
""")
REQUEST_METHOD_FREQUENCY = _with_clean("SELECT method, protocol, count(*) AS count FROM clean GROUP BY 1, 2")
CONTENT_SIZE_BY_STATUS = _with_clean("""
SELECT status, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS total_bytes,
       CAST(sum(content_size) AS DOUBLE) / count(*) AS mean_bytes, max(content_size) AS max_bytes
FROM clean GROUP BY status ORDER BY status
""")
HOST_SESSIONS = _with_clean("""
SELECT host, min(time) AS session_start, max(time) AS session_end, count(*) AS requests
FROM (
  SELECT host, time, sum(CASE WHEN prev IS NULL OR time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY host ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid
  FROM (SELECT host, time, lag(time) OVER (PARTITION BY host ORDER BY time) AS prev
        FROM clean WHERE host <> '' AND time IS NOT NULL)
) GROUP BY host, sid
""")
HOST_SESSION_STATS = HOST_SESSIONS.replace(
    "SELECT host, min(time) AS session_start", "SELECT host, count(*) AS visits, avg(date_diff('second', session_start, session_end)) AS mean_visit_seconds, "
    "avg(requests) AS mean_requests FROM (\nSELECT host, min(time) AS session_start", 1
) + ") GROUP BY host\n"
ENDPOINT_ERROR_RATIO = _with_clean("""
SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors,
       CAST(count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS DOUBLE) / count(*) AS error_ratio
FROM clean GROUP BY endpoint
""")
HOURLY_UNIQUE_HOSTS_BY_DATE = _with_clean("""
SELECT CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour, count(DISTINCT host) AS count FROM clean GROUP BY 1, 2
""")
PEAK_OPEN_VISITS = f"""
WITH visits AS ({HOST_SESSIONS}),
days AS (
  SELECT session_start, session_end, CAST(unnest(range(date_trunc('day', session_start), session_end + INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS DATE) AS date
  FROM visits
),
moments AS (SELECT DISTINCT date, greatest(session_start, CAST(date AS TIMESTAMP)) AS moment FROM days),
counted AS (
  SELECT m.date, m.moment, count(*) AS visits FROM moments m JOIN days v
  ON v.date = m.date AND v.session_start <= m.moment AND v.session_end >= m.moment GROUP BY 1, 2
)
SELECT date, max(visits) AS peak_visits, arg_max(moment, (visits, -epoch_us(moment))) AS peak_start FROM counted GROUP BY date
"""
PAGE_BEFORE_NOT_FOUND = _with_clean("""
, seen AS (SELECT * FROM clean WHERE host <> '' AND time IS NOT NULL),
pages AS (SELECT host, time, min(endpoint) AS endpoint FROM seen WHERE status = 200 GROUP BY host, time)
SELECT m.host, m.time, m.endpoint, p.time AS previous_time, p.endpoint AS previous_endpoint
FROM (SELECT * FROM seen WHERE status = 404) m ASOF LEFT JOIN pages p ON m.host = p.host AND m.time > p.time
""")
UPDATE_DATED_EVENT_TABLE = f"""
SELECT CAST(time AS DATE) AS date, log_file, line_no, {CLEAN_COLS}
FROM (SELECT DISTINCT log_file, line_no, {CLEAN_COLS} FROM ({CLEAN_WIDE}))
"""
_QUOTED = r'"((?:[^"\\]|\\.)*)"'
COMBINED_RE = rf'(?s)^(.*?") (\d{{3}}) (\d+|-) {_QUOTED} {_QUOTED}'
CLEAN_MIXED_FORMAT_LOGS = f"""
WITH lines AS (
  SELECT value, regexp_matches(value, '{COMBINED_RE}') AS combined,
         regexp_extract(value, '{COMBINED_RE}', ['part', 'status', 'size', 'referrer', 'agent']) AS c
  FROM (SELECT value FROM access_lines UNION ALL SELECT value FROM combined_lines)
), placed AS (
  SELECT value, combined, c, CASE WHEN combined THEN c.part ELSE value END AS request,
         regexp_extract(value, '{TIMESTAMP_RE}', 1) AS stamp FROM lines
), read AS (
  SELECT CASE WHEN combined THEN TRY_CAST(c.status AS INTEGER)
              ELSE TRY_CAST(NULLIF(regexp_extract(value, '{STATUS_RE}', 1), '') AS INTEGER) END AS status,
         coalesce(TRY_CAST(NULLIF(CASE WHEN combined THEN c.size ELSE regexp_extract(value, '{SIZE_RE}', 1) END, '') AS BIGINT), 0) AS content_size,
         regexp_extract(value, '{HOST_RE}', 1) AS host,
         regexp_extract(request, '{REQUEST_RE}', 1) AS method,
         regexp_extract(request, '{REQUEST_RE}', 2) AS endpoint,
         regexp_extract(request, '{REQUEST_RE}', 3) AS protocol,
         {clock('stamp')} AS time,
         CASE WHEN combined THEN c.referrer END AS referrer, CASE WHEN combined THEN c.agent END AS user_agent
  FROM placed
)
SELECT * FROM read WHERE status IS NOT NULL
"""
REJECT_QUARANTINE = f"""
SELECT log_file, line_no, value, CASE WHEN status IS NULL THEN 'no_status' ELSE 'no_size' END AS reason
FROM ({PARSED}) WHERE status IS NULL OR content_size IS NULL
"""
DROP_RESENT_LINES = """
SELECT DISTINCT value, log_file, line_no, received_at FROM access_lines
"""
LOG_QUALITY_AUDIT = f"""
WITH p AS ({PARSED}),
stages AS (
  SELECT 'parsed' AS stage, status, content_size, host, timestamp, method, endpoint, protocol FROM p
  UNION ALL SELECT 'status_dropped', status, content_size, host, timestamp, method, endpoint, protocol
            FROM p WHERE status IS NOT NULL
  UNION ALL SELECT 'size_filled', status, coalesce(content_size, 0), host, timestamp, method, endpoint, protocol
            FROM p WHERE status IS NOT NULL
),
names AS (SELECT * FROM (VALUES ('parsed'), ('status_dropped'), ('size_filled')) t(stage)),
counts AS (
  SELECT n.stage,
         count(s.stage) AS stage_rows,
         count(s.stage) FILTER (WHERE s.status IS NULL) AS status,
         count(s.stage) FILTER (WHERE s.content_size IS NULL) AS content_size,
         count(s.stage) FILTER (WHERE s.host IS NULL) AS host,
         count(s.stage) FILTER (WHERE s.timestamp IS NULL) AS timestamp,
         count(s.stage) FILTER (WHERE s.method IS NULL) AS method,
         count(s.stage) FILTER (WHERE s.endpoint IS NULL) AS endpoint,
         count(s.stage) FILTER (WHERE s.protocol IS NULL) AS protocol
  FROM names n LEFT JOIN stages s ON s.stage = n.stage GROUP BY n.stage
)
SELECT stage, column_name, null_count, stage_rows,
       (SELECT count(*) FILTER (WHERE value IS NULL) FROM access_lines) AS null_lines
FROM counts UNPIVOT (null_count FOR column_name IN
     (status, content_size, host, timestamp, method, endpoint, protocol))
"""
