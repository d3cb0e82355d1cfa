"""Plain-SQL statements of the access-log jobs in DuckDB SQL.

Each constant states, over the raw tables registered as views under their own names, what
one job in :mod:`logweave.plans.weblog` returns. The tests run both and compare; the
statements are deliberately written the straightforward way (count distinct, joins), not the
way the Spark jobs are planned.
"""

# Requests of the complete log files: the line split at single spaces, at least 12 fields,
# fields 0 and 1 a real date-time; local time is UTC+8 with an unpadded hour.
_REQUESTS = r"""
src AS (
  SELECT file_name, file_time, line_no, coalesce(line, '') AS line FROM weblog_lines
  WHERE NOT (regexp_matches(file_name, '(^|/)[._][^/]*$') OR suffix(file_name, '._COPYING_'))
), cls AS (
  SELECT file_name, line_no, line, string_split(line, ' ') AS f FROM src
), parsed AS (
  SELECT file_name, line_no, line, f,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND regexp_full_match(f[2], '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M:%S') END AS ts
  FROM cls WHERE NOT starts_with(line, '#')
), requests AS (
  SELECT file_name, line_no, f[10] AS ip, ts,
         ts + INTERVAL 8 HOUR AS local_ts,
         strftime(ts + INTERVAL 8 HOUR, '%Y-%m-%d %-H:%M:%S') AS visit_time,
         CAST(hour(ts + INTERVAL 8 HOUR) AS INTEGER) AS hour,
         f[5] AS method, f[6] AS url, f[7] AS query, f[12] AS status,
         lower(right(f[6], 5)) = '.aspx' AS is_page
  FROM parsed WHERE len(f) >= 12 AND ts IS NOT NULL
)"""

ACCESS_LOG_REQUESTS_SQL = f"""WITH {_REQUESTS}
SELECT file_name, line_no, ip, ts, visit_time, hour, method, url, query, status FROM requests"""

ACCESS_LOG_REJECTS_SQL = f"""WITH {_REQUESTS}
SELECT file_name, line_no, line,
       CASE WHEN line = '' THEN 'blank' WHEN len(f) < 12 THEN 'short' ELSE 'bad_time' END AS reason
FROM parsed WHERE len(f) < 12 OR ts IS NULL"""

LOG_DIRECTIVES_SQL = r"""
SELECT file_name, line_no,
       CASE WHEN strpos(line, ':') > 0 THEN substr(line, 2, strpos(line, ':') - 2) ELSE substr(line, 2) END AS directive,
       CASE WHEN strpos(line, ':') > 0 THEN ltrim(substr(line, strpos(line, ':') + 1), ' ') END AS value
FROM weblog_lines
WHERE NOT (regexp_matches(file_name, '(^|/)[._][^/]*$') OR suffix(file_name, '._COPYING_'))
  AND starts_with(line, '#')"""

LOG_FILE_AUDIT_SQL = r"""
WITH cls AS (
  SELECT file_name, file_time, coalesce(line, '') AS line, string_split(coalesce(line, ''), ' ') AS f
  FROM weblog_lines
), parsed AS (
  SELECT *, starts_with(line, '#') AS directive,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND regexp_full_match(f[2], '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M:%S') END AS ts0
  FROM cls
), k AS (
  SELECT *, NOT directive AND len(f) >= 12 AND ts0 IS NOT NULL AS request FROM parsed
)
SELECT file_name, timezone('UTC', max(file_time)) AS file_time,
       regexp_matches(file_name, '(^|/)[._][^/]*$') OR suffix(file_name, '._COPYING_') AS staging,
       count(*) AS lines,
       count(*) FILTER (WHERE directive) AS directives,
       count(*) FILTER (WHERE request) AS requests,
       count(*) FILTER (WHERE NOT directive AND NOT request) AS rejects,
       min(ts0) FILTER (WHERE request) AS first_ts,
       max(ts0) FILTER (WHERE request) AS last_ts
FROM k GROUP BY file_name"""

PAGE_RESOURCE_SPLIT_SQL = f"""WITH {_REQUESTS}
SELECT file_name, line_no, url, is_page FROM requests"""

DISTINCT_CLIENT_PAGES_SQL = f"""WITH {_REQUESTS}
SELECT DISTINCT ip, url FROM requests WHERE is_page"""

PAGES_PER_CLIENT_SQL = f"""WITH {_REQUESTS}
SELECT ip, count(DISTINCT url) AS page_count FROM requests WHERE is_page GROUP BY ip"""

TOTAL_DISTINCT_PAGES_SQL = f"""WITH {_REQUESTS}
SELECT count(DISTINCT url) FILTER (WHERE is_page) AS total_pages FROM requests"""

ACTIVE_HOURS_PER_CLIENT_SQL = f"""WITH {_REQUESTS}
SELECT ip, count(DISTINCT hour) AS active_hours FROM requests WHERE is_page GROUP BY ip"""

RESOURCE_FLAG_PER_CLIENT_SQL = f"""WITH {_REQUESTS}
SELECT ip, 1 AS has_resource FROM requests WHERE NOT is_page GROUP BY ip"""

FEATURE_LEFT_JOIN_SQL = f"""WITH {_REQUESTS},
pages AS (SELECT ip, count(DISTINCT url) AS page_count FROM requests WHERE is_page GROUP BY ip),
flags AS (SELECT ip, 1 AS has_resource FROM requests WHERE NOT is_page GROUP BY ip),
hours AS (SELECT ip, count(DISTINCT hour) AS active_hours FROM requests WHERE is_page GROUP BY ip)
SELECT p.ip, p.page_count, CAST(coalesce(f.has_resource, 0) AS INTEGER) AS has_resource,
       coalesce(h.active_hours, 0) AS active_hours
FROM pages p LEFT JOIN flags f ON p.ip = f.ip LEFT JOIN hours h ON p.ip = h.ip"""

PAGE_COVERAGE_SQL = f"""WITH {_REQUESTS},
pages AS (SELECT ip, count(DISTINCT url) AS page_count FROM requests WHERE is_page GROUP BY ip),
total AS (SELECT count(DISTINCT url) AS total_pages FROM requests WHERE is_page)
SELECT ip, page_count / CAST(total_pages AS DOUBLE) AS page_ratio FROM pages, total"""

CLIENT_FEATURES_SQL = f"""WITH {_REQUESTS},
total AS (SELECT count(DISTINCT url) AS total_pages FROM requests WHERE is_page)
SELECT ip,
       count(DISTINCT url) FILTER (WHERE is_page) / CAST((SELECT total_pages FROM total) AS DOUBLE) AS page_ratio,
       CAST(max(CASE WHEN is_page THEN 0 ELSE 1 END) AS INTEGER) AS has_resource,
       count(DISTINCT hour) FILTER (WHERE is_page) AS active_hours
FROM requests GROUP BY ip HAVING count(*) FILTER (WHERE is_page) > 0"""

CLIENT_FEATURES_PER_FILE_SQL = f"""WITH {_REQUESTS},
files AS (
  SELECT file_name, row_number() OVER (ORDER BY max(file_time), file_name) - 1 AS batch_id
  FROM src GROUP BY file_name
),
total AS (SELECT file_name, count(DISTINCT url) AS total_pages FROM requests WHERE is_page GROUP BY file_name),
feat AS (
  SELECT file_name, ip,
         count(DISTINCT url) FILTER (WHERE is_page) AS page_count,
         CAST(max(CASE WHEN is_page THEN 0 ELSE 1 END) AS INTEGER) AS has_resource,
         count(DISTINCT hour) FILTER (WHERE is_page) AS active_hours
  FROM requests GROUP BY file_name, ip HAVING count(*) FILTER (WHERE is_page) > 0
)
SELECT CAST(b.batch_id AS BIGINT) AS batch_id, f.file_name, f.ip,
       f.page_count / CAST(t.total_pages AS DOUBLE) AS page_ratio, f.has_resource, f.active_hours
FROM feat f JOIN total t USING (file_name) JOIN files b USING (file_name)"""

CLIENT_REQUEST_SUMMARY_SQL = f"""WITH {_REQUESTS}
SELECT ip, count(*) AS requests, count(*) FILTER (WHERE is_page) AS page_requests,
       count(*) FILTER (WHERE NOT is_page) AS resource_requests,
       count(DISTINCT url) FILTER (WHERE is_page) AS distinct_pages,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM requests GROUP BY ip"""

PAGE_POPULARITY_SQL = f"""WITH {_REQUESTS}
SELECT url, count(*) AS requests, count(DISTINCT ip) AS clients FROM requests WHERE is_page GROUP BY url"""

HOURLY_PAGE_ACTIVITY_SQL = f"""WITH {_REQUESTS}
SELECT hour, count(*) AS page_requests, count(DISTINCT ip) AS clients FROM requests WHERE is_page GROUP BY hour"""

RESOURCE_ONLY_CLIENTS_SQL = f"""WITH {_REQUESTS}
SELECT ip, count(*) AS requests FROM requests GROUP BY ip HAVING count(*) FILTER (WHERE is_page) = 0"""

FACT_KEY_CONFLICTS_SQL = f"""WITH {_REQUESTS}
SELECT ip || visit_time || url AS row_key, count(*) AS n_requests,
       count(DISTINCT (method, status, query)) AS n_variants
FROM requests GROUP BY 1 HAVING count(DISTINCT (method, status, query)) > 1"""

FACT_STORE_CURRENT_SQL = r"""
SELECT row_key,
       arg_max(ip, written_at) FILTER (WHERE ip IS NOT NULL) AS ip,
       arg_max(visit_time, written_at) FILTER (WHERE visit_time IS NOT NULL) AS visit_time,
       arg_max(status, written_at) FILTER (WHERE status IS NOT NULL) AS status,
       arg_max(method, written_at) FILTER (WHERE method IS NOT NULL) AS method,
       arg_max(url, written_at) FILTER (WHERE url IS NOT NULL) AS url,
       arg_max(query, written_at) FILTER (WHERE query IS NOT NULL) AS query,
       timezone('UTC', max(written_at)) AS written_at
FROM fact_store GROUP BY row_key"""

# The last request of a key in (file_name, line_no) order supplies its values.
_LOG_FACTS = r"""
log AS (
  SELECT row_key, ip, visit_time, status, method, url, query FROM (
    SELECT ip || visit_time || url AS row_key, ip, visit_time, status, method, url, query,
           row_number() OVER (PARTITION BY ip || visit_time || url ORDER BY file_name DESC, line_no DESC) AS rn
    FROM requests
  ) WHERE rn = 1
)"""

REQUEST_FACT_REBUILD_SQL = f"""WITH {_REQUESTS}, {_LOG_FACTS}
SELECT * FROM log"""

LOG_FACT_MERGE_SQL = f"""WITH {_REQUESTS}, {_LOG_FACTS},
store AS ({FACT_STORE_CURRENT_SQL})
SELECT row_key, ip, visit_time, status, method, url, query, true AS from_log FROM log
UNION ALL
SELECT row_key, ip, visit_time, status, method, url, query, false AS from_log FROM store
WHERE row_key NOT IN (SELECT row_key FROM log)"""

LOG_DROP_DIRECTIVES_SQL = r"""
SELECT file_name, line_no, line FROM weblog_lines
WHERE NOT (regexp_matches(file_name, '(^|/)[._][^/]*$') OR suffix(file_name, '._COPYING_'))
  AND NOT starts_with(coalesce(line, ''), '#')"""

LOG_LOCAL_TIME_SQL = f"""WITH {_REQUESTS}
SELECT file_name, line_no, local_ts, visit_time, hour FROM requests"""

COMPOSITE_ROW_KEY_SQL = f"""WITH {_REQUESTS}
SELECT file_name, line_no, ip || visit_time || url AS row_key FROM requests"""

FACT_UPSERT_SQL = f"""WITH {_REQUESTS}, {_LOG_FACTS},
store AS ({FACT_STORE_CURRENT_SQL})
SELECT row_key, ip, visit_time, status, method, url, query FROM log
UNION ALL
SELECT row_key, ip, visit_time, status, method, url, query FROM store
WHERE row_key NOT IN (SELECT row_key FROM log)"""

# Sessions break at gaps of more than 30 minutes between a client's consecutive requests.
CLIENT_SESSIONS_SQL = f"""WITH {_REQUESTS},
o AS (
  SELECT ip, ts, is_page,
         CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS new_s,
         file_name, line_no
  FROM requests WINDOW w AS (PARTITION BY ip ORDER BY ts, file_name, line_no)
), s AS (
  SELECT *, sum(new_s) OVER (PARTITION BY ip ORDER BY ts, file_name, line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS session
  FROM o
)
SELECT ip, CAST(session AS BIGINT) AS session, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS requests, count(*) FILTER (WHERE is_page) AS page_requests
FROM s GROUP BY ip, session"""

STATUS_MIX_PER_CLIENT_SQL = f"""WITH {_REQUESTS}
SELECT ip, count(*) AS requests,
       count(*) FILTER (WHERE regexp_full_match(status, '4[0-9]{{2}}')) AS client_errors,
       count(*) FILTER (WHERE regexp_full_match(status, '5[0-9]{{2}}')) AS server_errors,
       count(*) FILTER (WHERE regexp_full_match(status, '4[0-9]{{2}}')) / count(*) AS client_error_share,
       count(*) FILTER (WHERE regexp_full_match(status, '5[0-9]{{2}}')) / count(*) AS server_error_share
FROM requests GROUP BY ip"""

CLIENT_PEAK_MINUTE_SQL = f"""WITH {_REQUESTS},
hits AS (SELECT DISTINCT ip, ts, url FROM requests),
windows AS (
  SELECT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n FROM hits
)
SELECT ip, max(n) AS peak_requests, arg_min(ts, (-n, ts)) AS peak_start FROM windows GROUP BY ip"""

PAGE_TRANSITIONS_SQL = f"""WITH {_REQUESTS},
  pages AS (SELECT DISTINCT ip, ts, url FROM requests WHERE is_page),
  steps AS (SELECT ip, url AS from_url, ts, lead(url) OVER w AS to_url, lead(ts) OVER w AS next_ts FROM pages WINDOW w AS (PARTITION BY ip ORDER BY ts, url))
SELECT from_url, to_url, count(*) AS transitions, count(DISTINCT ip) AS clients
FROM steps WHERE next_ts <= ts + INTERVAL 30 MINUTE GROUP BY ALL"""

REDELIVERED_FILES_SQL = f"""WITH {_REQUESTS.replace("WHERE NOT (regexp_matches(file_name, '(^|/)[._][^/]*$') OR suffix(file_name, '._COPYING_'))", "")},
  held AS (SELECT DISTINCT file_name, line FROM parsed WHERE len(f) >= 12 AND ts IS NOT NULL),
  files AS (SELECT file_name, count(*) AS n, (SELECT max(file_time) FROM weblog_lines w WHERE w.file_name = h.file_name) AS t FROM held h GROUP BY file_name)
SELECT a.file_name AS first_file, b.file_name AS again_file, a.n AS first_lines, b.n AS again_lines, count(*) AS shared_lines
FROM held x JOIN held y ON x.line = y.line JOIN files a ON a.file_name = x.file_name JOIN files b ON b.file_name = y.file_name
WHERE (a.t, a.file_name) < (b.t, b.file_name) GROUP BY ALL"""

PAGE_RESPONSE_TIMES_SQL = f"""WITH {_REQUESTS},
  timed AS (SELECT r.url, CAST(p.f[-1] AS BIGINT) AS ms FROM requests r JOIN parsed p USING (file_name, line_no)
            WHERE r.is_page AND len(p.f) >= 15 AND regexp_full_match(p.f[-1], '[0-9]{{1,9}}'))
SELECT url, count(*) AS requests, CAST(sum(ms) AS BIGINT) AS total_ms, quantile_disc(ms, 0.5) AS median_ms, quantile_disc(ms, 0.95) AS p95_ms FROM timed GROUP BY url"""

REQUEST_PREFIX_SCAN_SQL = f"""SELECT * FROM ({LOG_FACT_MERGE_SQL}) WHERE ip = '198.51.100.23'"""

LOG_ARCHIVE_SQL = f"""WITH {_REQUESTS},
  held AS (SELECT DISTINCT split_part(file_name, '/', 1) AS host, CAST(ts AS DATE) AS day, ts, line FROM parsed WHERE len(f) >= 12 AND ts IS NOT NULL)
SELECT host, day, row_number() OVER (PARTITION BY host, day ORDER BY ts, line) AS pos, line FROM held"""
