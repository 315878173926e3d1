"""Plain-SQL statements of what the analyses return, for cross-checking.

Each constant states one analysis in portable SQL over the raw tables
(``auth_lines``, ``firewall_lines``, ``web_lines``, ``port_services``), so
the Spark plans can be compared with an independent SQL engine (DuckDB in
the test suite).  They reuse the line patterns of
:mod:`loglens.functions.patterns`, which are valid for both Java and RE2.
"""

from __future__ import annotations

from loglens.functions.patterns import (
    AUTH_LINE, ATTACK_TOOLS, FIREWALL_LINE, SQL_INJECTION_LINE_SIGNATURES, SQL_INJECTION_SIGNATURES,
    STATUS_MEANINGS, TIMESTAMP_SHAPE, TOKEN_PATTERNS, WEB_LINE,
)


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _ts(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, {_q(TIMESTAMP_SHAPE)}) "
            f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END")


def _any(expr: str, needles) -> str:
    return "(" + " OR ".join(f"coalesce(contains({expr}, {_q(n)}), false)" for n in needles) + ")"


def _x(pattern: str, group: int) -> str:
    return f"regexp_extract(value, {_q(pattern)}, {group})"


PARSE_AUTH_SQL = f"""
SELECT line_id, CAST({_ts(_x(AUTH_LINE, 1))} AS TIMESTAMP) AS timestamp,
       {_x(AUTH_LINE, 2)} AS status, {_x(AUTH_LINE, 3)} AS username,
       {_x(AUTH_LINE, 4)} AS ip_address, TRY_CAST({_x(AUTH_LINE, 5)} AS INTEGER) AS port
FROM auth_lines WHERE regexp_matches(value, {_q(AUTH_LINE)})
"""

PARSE_FIREWALL_SQL = f"""
SELECT line_id, CAST({_ts(_x(FIREWALL_LINE, 1))} AS TIMESTAMP) AS timestamp,
       {_x(FIREWALL_LINE, 2)} AS action, {_x(FIREWALL_LINE, 3)} AS protocol,
       {_x(FIREWALL_LINE, 4)} AS src_ip, {_x(FIREWALL_LINE, 5)} AS dst_ip,
       TRY_CAST({_x(FIREWALL_LINE, 6)} AS INTEGER) AS dst_port
FROM firewall_lines WHERE regexp_matches(value, {_q(FIREWALL_LINE)})
"""

PARSE_WEB_SQL = f"""
SELECT line_id, {_x(WEB_LINE, 1)} AS ip_address, CAST({_ts(_x(WEB_LINE, 2))} AS TIMESTAMP) AS timestamp,
       {_x(WEB_LINE, 3)} AS method, {_x(WEB_LINE, 4)} AS path,
       TRY_CAST({_x(WEB_LINE, 5)} AS INTEGER) AS status_code,
       TRY_CAST({_x(WEB_LINE, 6)} AS BIGINT) AS response_size, {_x(WEB_LINE, 7)} AS user_agent
FROM web_lines WHERE regexp_matches(value, {_q(WEB_LINE)})
"""

_AUTH = f"WITH auth AS ({PARSE_AUTH_SQL}) "
_FW = f"WITH fw AS ({PARSE_FIREWALL_SQL}) "
_WEB = f"WITH web AS ({PARSE_WEB_SQL}) "
_INJ = _any("lower(path)", SQL_INJECTION_SIGNATURES)
_TOOL = _any("lower(user_agent)", ATTACK_TOOLS)
_MEANINGS = "(VALUES " + ", ".join(f"({c}, {_q(m)})" for c, m in sorted(STATUS_MEANINGS.items())) + \
    ") AS m(status_code, meaning)"

FAILED_LOGINS_SQL = _AUTH + "SELECT * FROM auth WHERE status = 'Failed'"

FAILED_LOGINS_BY_IP_SQL = _AUTH + """
SELECT ip_address, count(*) AS failed_attempts FROM auth WHERE status = 'Failed'
GROUP BY ip_address ORDER BY failed_attempts DESC, ip_address"""

BRUTE_FORCE_IPS_SQL = _AUTH + """
SELECT ip_address, count(*) AS failed_attempts FROM auth WHERE status = 'Failed'
GROUP BY ip_address HAVING count(*) > 50 ORDER BY failed_attempts DESC, ip_address"""

TARGETED_USERS_SQL = _AUTH + """
SELECT username, count(*) AS attack_count FROM auth WHERE status = 'Failed'
GROUP BY username ORDER BY attack_count DESC, username"""

ATTACKS_BY_HOUR_SQL = _AUTH + """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour_of_day, count(*) AS attack_count FROM auth
WHERE status = 'Failed' GROUP BY 1 ORDER BY 1 NULLS LAST"""

ATTACKS_BY_WEEKDAY_SQL = _AUTH + """
SELECT CAST(dayofweek(timestamp) + 1 AS INTEGER) AS day_of_week, count(*) AS attack_count FROM auth
WHERE status = 'Failed' GROUP BY 1 ORDER BY 1 NULLS LAST"""

LOGIN_STATUS_COUNTS_SQL = _AUTH + """
SELECT status, count(*) AS count FROM auth GROUP BY status ORDER BY count DESC, status"""

LOGIN_RATES_SQL = _AUTH + """
SELECT total, failed, accepted,
       CASE WHEN total > 0 THEN 100 * CAST(failed AS DOUBLE) / total END AS failed_pct,
       CASE WHEN total > 0 THEN 100 * CAST(accepted AS DOUBLE) / total END AS accepted_pct
FROM (SELECT count(*) AS total,
             CAST(count(*) FILTER (WHERE status = 'Failed') AS BIGINT) AS failed,
             CAST(count(*) FILTER (WHERE status = 'Accepted') AS BIGINT) AS accepted FROM auth)"""

DOTTED_USERNAMES_SQL = _AUTH + """
SELECT DISTINCT username FROM auth WHERE status = 'Failed' AND contains(username, '.')
ORDER BY username LIMIT 5"""

TOP_ATTACKERS_SQL = _FW + """
SELECT src_ip, count(*) AS blocked_attempts FROM fw GROUP BY src_ip ORDER BY blocked_attempts DESC, src_ip"""

TOP_TARGETS_SQL = _FW + """
SELECT dst_ip, count(*) AS times_targeted FROM fw GROUP BY dst_ip ORDER BY times_targeted DESC, dst_ip"""

PORT_SCANNERS_SQL = _FW + """
SELECT src_ip, count(DISTINCT dst_port) AS unique_ports_scanned, count(*) AS total_attempts FROM fw
GROUP BY src_ip HAVING count(DISTINCT dst_port) > 50 ORDER BY unique_ports_scanned DESC, src_ip"""

TARGETED_PORTS_SQL = _FW + """
SELECT dst_port, count(*) AS attack_count FROM fw GROUP BY dst_port ORDER BY attack_count DESC, dst_port NULLS LAST"""

PROTOCOL_DISTRIBUTION_SQL = _FW + "SELECT protocol, count(*) AS count FROM fw GROUP BY protocol"

COORDINATED_ATTACKS_SQL = _FW + """
SELECT dst_ip, count(DISTINCT src_ip) AS unique_attackers, count(*) AS total_attacks FROM fw
GROUP BY dst_ip HAVING count(DISTINCT src_ip) > 10 ORDER BY unique_attackers DESC, dst_ip"""

SERVICE_PORT_HITS_SQL = _FW + """
SELECT f.dst_port, p.service, count(*) AS attack_count FROM fw f JOIN port_services p ON f.dst_port = p.port
GROUP BY f.dst_port, p.service ORDER BY attack_count DESC, f.dst_port"""

LABEL_PORTS_SQL = _FW + """
SELECT t.dst_port, t.attack_count, coalesce(p.service, 'Other') AS service
FROM (SELECT dst_port, count(*) AS attack_count FROM fw GROUP BY dst_port) t
LEFT JOIN port_services p ON t.dst_port = p.port ORDER BY t.attack_count DESC, t.dst_port NULLS LAST"""

FLAG_SQL_INJECTION_SQL = _WEB + f"SELECT *, {_INJ} AS is_sql_injection FROM web"

SQL_INJECTION_ATTEMPTS_SQL = _WEB + f"SELECT ip_address, timestamp, path, status_code FROM web WHERE {_INJ}"

FLAG_SQL_INJECTION_LINES_SQL = f"""
SELECT line_id, value, {_any("lower(value)", SQL_INJECTION_LINE_SIGNATURES)} AS is_sql_injection FROM web_lines"""

ATTACK_TOOL_REQUESTS_SQL = _WEB + f"SELECT * FROM web WHERE {_TOOL}"

FAILED_REQUESTS_SQL = _WEB + "SELECT * FROM web WHERE status_code BETWEEN 400 AND 599"

WITH_BASE_PATH_SQL = _WEB + "SELECT line_id, path, split_part(path, '?', 1) AS base_path FROM web"

SQL_INJECTION_RATE_SQL = _WEB + f"""
SELECT total_requests, injection_attempts,
       CASE WHEN total_requests > 0 THEN 100 * CAST(injection_attempts AS DOUBLE) / total_requests END AS pct
FROM (SELECT count(*) AS total_requests, CAST(count(*) FILTER (WHERE {_INJ}) AS BIGINT) AS injection_attempts
      FROM web)"""

SQL_ATTACKERS_SQL = _WEB + f"""
SELECT ip_address, count(*) AS injection_attempts FROM web WHERE {_INJ}
GROUP BY ip_address ORDER BY injection_attempts DESC, ip_address"""

STATUS_DISTRIBUTION_SQL = _WEB + """
SELECT status_code, count(*) AS count FROM web GROUP BY status_code ORDER BY count DESC, status_code"""

TOP_FULL_PATHS_SQL = _WEB + """
SELECT path, count(*) AS request_count FROM web GROUP BY path ORDER BY request_count DESC, path"""

TOP_PATHS_SQL = _WEB + """
SELECT split_part(path, '?', 1) AS base_path, count(*) AS request_count FROM web GROUP BY 1
ORDER BY request_count DESC, base_path"""

ATTACK_TOOL_AGENTS_SQL = _WEB + f"""
SELECT user_agent, count(*) AS count FROM web WHERE {_TOOL} GROUP BY user_agent ORDER BY count DESC, user_agent"""

METHOD_DISTRIBUTION_SQL = _WEB + """
SELECT method, count(*) AS count FROM web GROUP BY method ORDER BY count DESC, method"""

TOP_CLIENTS_SQL = _WEB + """
SELECT ip_address, count(*) AS request_count FROM web GROUP BY ip_address ORDER BY request_count DESC, ip_address"""

FAILED_REQUEST_RATE_SQL = _WEB + """
SELECT total_requests, failed_requests,
       CASE WHEN total_requests > 0 THEN 100 * CAST(failed_requests AS DOUBLE) / total_requests END AS pct
FROM (SELECT count(*) AS total_requests,
             CAST(count(*) FILTER (WHERE status_code BETWEEN 400 AND 599) AS BIGINT) AS failed_requests FROM web)"""

STATUS_SHARES_SQL = _WEB + """
SELECT status_code, count, 100 * CAST(count AS DOUBLE) / sum(count) OVER () AS pct,
       count = max(count) OVER () AS is_max
FROM (SELECT status_code, count(*) AS count FROM web GROUP BY status_code) ORDER BY count DESC, status_code"""

STATUS_MEANINGS_SQL = _WEB + f"""
SELECT s.status_code, m.meaning, s.count, 100 * CAST(s.count AS DOUBLE) / s.total AS pct
FROM (SELECT status_code, count(*) AS count, sum(count(*)) OVER () AS total FROM web GROUP BY status_code) s
JOIN {_MEANINGS} ON s.status_code = m.status_code ORDER BY s.status_code"""

LABEL_STATUS_CODES_SQL = _WEB + f"""
SELECT s.status_code, s.count, coalesce(m.meaning, 'Unknown') AS meaning
FROM (SELECT status_code, count(*) AS count FROM web GROUP BY status_code) s
LEFT JOIN {_MEANINGS} ON s.status_code = m.status_code ORDER BY s.status_code"""

AUTH_USER_ACTIVITY_SQL = f"""
SELECT username, count(*) AS attempts
FROM (SELECT unnest(regexp_extract_all(value, {_q(TOKEN_PATTERNS["username"])}, 1)) AS username
      FROM auth_lines WHERE value IS NOT NULL)
GROUP BY username ORDER BY attempts DESC, username"""

AUTH_PORT_ACTIVITY_SQL = f"""
SELECT t.port, coalesce(p.service, 'Other') AS service, t.attempts
FROM (SELECT TRY_CAST(tok AS INTEGER) AS port, count(*) AS attempts
      FROM (SELECT unnest(regexp_extract_all(value, {_q(TOKEN_PATTERNS["port"])}, 1)) AS tok
            FROM auth_lines WHERE value IS NOT NULL)
      WHERE TRY_CAST(tok AS INTEGER) IS NOT NULL GROUP BY 1) t
LEFT JOIN port_services p ON t.port = p.port ORDER BY t.attempts DESC, t.port"""

CROSS_FAMILY_ATTACKERS_SQL = f"""
WITH auth AS ({PARSE_AUTH_SQL}), fw AS ({PARSE_FIREWALL_SQL}), web AS ({PARSE_WEB_SQL}),
a AS (SELECT ip_address, count(*) AS n FROM auth WHERE status = 'Failed' GROUP BY 1),
b AS (SELECT src_ip AS ip_address, count(*) AS n FROM fw GROUP BY 1),
c AS (SELECT ip_address, count(*) AS n FROM web WHERE {_INJ} GROUP BY 1),
ips AS (SELECT ip_address FROM a UNION SELECT ip_address FROM b UNION SELECT ip_address FROM c),
p AS (SELECT ips.ip_address, coalesce(a.n, 0) AS failed_logins, coalesce(b.n, 0) AS firewall_events,
             coalesce(c.n, 0) AS injection_attempts
      FROM ips LEFT JOIN a USING (ip_address) LEFT JOIN b USING (ip_address) LEFT JOIN c USING (ip_address))
SELECT ip_address, failed_logins, firewall_events, injection_attempts,
       CAST((failed_logins > 0)::INT + (firewall_events > 0)::INT + (injection_attempts > 0)::INT AS INTEGER)
         AS families
FROM p WHERE (failed_logins > 0)::INT + (firewall_events > 0)::INT + (injection_attempts > 0)::INT >= 2
ORDER BY families DESC, failed_logins + firewall_events + injection_attempts DESC, ip_address"""

LOG_FILE_INVENTORY_SQL = """
WITH r AS (SELECT source_file, value FROM auth_lines UNION ALL SELECT source_file, value FROM firewall_lines
           UNION ALL SELECT source_file, value FROM web_lines)
SELECT source_file AS file_name, count(*) AS line_count,
       CAST(sum(coalesce(strlen(value), 0) + 1) AS BIGINT) AS size_bytes,
       sum(coalesce(strlen(value), 0) + 1) / 1048576.0 AS size_mb,
       sum(coalesce(strlen(value), 0) + 1) / 1073741824.0 AS size_gb
FROM r GROUP BY ROLLUP (source_file) ORDER BY file_name NULLS LAST"""

DATASET_MANIFEST_SQL = f"""
WITH auth AS ({PARSE_AUTH_SQL}), fw AS ({PARSE_FIREWALL_SQL}), web AS ({PARSE_WEB_SQL}),
t AS (SELECT timestamp, 'auth' AS family FROM auth UNION ALL SELECT timestamp, 'firewall' FROM fw
      UNION ALL SELECT timestamp, 'web' FROM web)
SELECT min(timestamp) AS start, max(timestamp) AS "end",
       CAST(count(*) FILTER (WHERE family = 'auth') AS BIGINT) AS authentication,
       CAST(count(*) FILTER (WHERE family = 'firewall') AS BIGINT) AS firewall,
       CAST(count(*) FILTER (WHERE family = 'web') AS BIGINT) AS web_server,
       CAST(count(*) AS BIGINT) AS total
FROM t"""

BRUTE_FORCE_SEVERITY_SQL = _AUTH + """
SELECT ip_address, failed_attempts, CASE WHEN failed_attempts > 1000 THEN 'high' ELSE 'elevated' END AS severity
FROM (SELECT ip_address, count(*) AS failed_attempts FROM auth WHERE status = 'Failed'
      GROUP BY ip_address HAVING count(*) > 50 ORDER BY failed_attempts DESC, ip_address LIMIT 20)
ORDER BY failed_attempts DESC, ip_address"""

HOURLY_ATTACK_SERIES_SQL = _AUTH + """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour_of_day, count(*) AS attack_count,
       CAST(hour(timestamp) AS INTEGER) BETWEEN 0 AND 6 AS is_night
FROM auth WHERE status = 'Failed' GROUP BY 1 ORDER BY 1 NULLS LAST"""

LOGIN_BURSTS_SQL = _AUTH + """
, f AS (SELECT ip_address, CAST(epoch(timestamp) AS BIGINT) AS s FROM auth
        WHERE status = 'Failed' AND timestamp IS NOT NULL),
c AS (SELECT ip_address, count(*) OVER (PARTITION BY ip_address ORDER BY s
                                          RANGE BETWEEN CURRENT ROW AND 1800 FOLLOWING) AS n FROM f)
SELECT ip_address, max(n) AS peak_attempts FROM c GROUP BY ip_address HAVING max(n) >= 100"""

_FINDINGS_AUTH = f"""
WITH auth AS ({PARSE_AUTH_SQL}),
u AS (SELECT username, count(*) AS n FROM auth WHERE status = 'Failed' GROUP BY 1)
SELECT (SELECT count(*) FROM auth_lines) AS total_lines, (SELECT count(*) FROM auth) AS parsed_lines,
       (SELECT count(*) FROM (SELECT ip_address FROM auth WHERE status = 'Failed' GROUP BY 1 HAVING count(*) > 50))
         AS brute_force_sources,
       (SELECT count(*) FROM auth WHERE status = 'Failed') AS failed,
       (SELECT username FROM u ORDER BY n DESC, username LIMIT 1) AS top_username,
       (SELECT CASE WHEN count(*) > 0 THEN 100 * CAST(count(*) FILTER (WHERE status = 'Accepted') AS DOUBLE)
                    / count(*) END FROM auth) AS accepted_pct"""

SSH_BRUTEFORCE_JOB_SQL = _FINDINGS_AUTH

FIREWALL_THREAT_JOB_SQL = f"""
WITH fw AS ({PARSE_FIREWALL_SQL})
SELECT (SELECT count(*) FROM firewall_lines) AS total_lines, (SELECT count(*) FROM fw) AS parsed_lines,
       (SELECT count(DISTINCT src_ip) FROM fw) AS attacking_ips,
       (SELECT count(*) FROM (SELECT src_ip FROM fw GROUP BY 1 HAVING count(DISTINCT dst_port) > 50)) AS port_scanners,
       (SELECT dst_port FROM (SELECT dst_port, count(*) AS n FROM fw GROUP BY 1) ORDER BY n DESC, dst_port LIMIT 1)
         AS top_port,
       (SELECT count(*) FROM (SELECT dst_ip FROM fw GROUP BY 1 HAVING count(DISTINCT src_ip) > 10))
         AS coordinated_targets"""

WEB_ATTACK_JOB_SQL = f"""
WITH web AS ({PARSE_WEB_SQL})
SELECT (SELECT count(*) FROM web_lines) AS total_lines, (SELECT count(*) FROM web) AS parsed_lines,
       (SELECT count(*) FROM web WHERE {_INJ}) AS injection_attempts,
       (SELECT count(DISTINCT ip_address) FROM web WHERE {_INJ}) AS attacking_ips,
       (SELECT count(*) FROM web WHERE status_code BETWEEN 400 AND 599) AS failed_requests,
       (SELECT base_path FROM (SELECT split_part(path, '?', 1) AS base_path, count(*) AS n FROM web GROUP BY 1)
        ORDER BY n DESC, base_path LIMIT 1) AS top_path"""

FULL_LOG_ANALYSIS_JOB_SQL = f"""
WITH auth AS ({PARSE_AUTH_SQL}), fw AS ({PARSE_FIREWALL_SQL}), web AS ({PARSE_WEB_SQL})
SELECT 'auth' AS family, (SELECT count(*) FROM auth_lines) AS total_lines, (SELECT count(*) FROM auth) AS parsed_lines,
       (SELECT count(*) FROM auth_lines) - (SELECT count(*) FROM auth) AS rejected_lines
UNION ALL
SELECT 'firewall', (SELECT count(*) FROM firewall_lines), (SELECT count(*) FROM fw),
       (SELECT count(*) FROM firewall_lines) - (SELECT count(*) FROM fw)
UNION ALL
SELECT 'web', (SELECT count(*) FROM web_lines), (SELECT count(*) FROM web),
       (SELECT count(*) FROM web_lines) - (SELECT count(*) FROM web)"""

AUTH_FINDINGS_SQL = _AUTH + """
, u AS (SELECT username, count(*) AS n FROM auth WHERE status = 'Failed' GROUP BY 1)
SELECT (SELECT count(*) FROM (SELECT ip_address FROM auth WHERE status = 'Failed' GROUP BY 1 HAVING count(*) > 50))
         AS brute_force_sources,
       (SELECT count(*) FROM auth WHERE status = 'Failed') AS failed,
       (SELECT username FROM u ORDER BY n DESC, username LIMIT 1) AS top_username,
       (SELECT CASE WHEN count(*) > 0 THEN 100 * CAST(count(*) FILTER (WHERE status = 'Accepted') AS DOUBLE)
                    / count(*) END FROM auth) AS accepted_pct"""

FIREWALL_FINDINGS_SQL = _FW + """
SELECT (SELECT count(DISTINCT src_ip) FROM fw) AS attacking_ips,
       (SELECT count(*) FROM (SELECT src_ip FROM fw GROUP BY 1 HAVING count(DISTINCT dst_port) > 50)) AS port_scanners,
       (SELECT dst_port FROM (SELECT dst_port, count(*) AS n FROM fw GROUP BY 1) ORDER BY n DESC, dst_port LIMIT 1)
         AS top_port,
       (SELECT count(*) FROM (SELECT dst_ip FROM fw GROUP BY 1 HAVING count(DISTINCT src_ip) > 10))
         AS coordinated_targets"""

WEB_FINDINGS_SQL = _WEB + f"""
SELECT (SELECT count(*) FROM web WHERE {_INJ}) AS injection_attempts,
       (SELECT count(DISTINCT ip_address) FROM web WHERE {_INJ}) AS attacking_ips,
       (SELECT count(*) FROM web WHERE status_code BETWEEN 400 AND 599) AS failed_requests,
       (SELECT base_path FROM (SELECT split_part(path, '?', 1) AS base_path, count(*) AS n FROM web GROUP BY 1)
        ORDER BY n DESC, base_path LIMIT 1) AS top_path"""

PARSE_COVERAGE_SQL = FULL_LOG_ANALYSIS_JOB_SQL


def _json_text(key: str) -> str:
    return f"json_extract_string(j, '$.{key}')"


def _json_int(key: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{key}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(j, '$.{key}') AS INTEGER) END")


DECODE_EVENTS_SQL = f"""
WITH v AS (
  SELECT topic, partition_id, msg_offset, arrived_at,
         CASE WHEN coalesce(json_valid(value), false) THEN value END AS j
  FROM log_messages),
m AS (
  SELECT topic, partition_id, msg_offset, arrived_at,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j,
         CASE WHEN contains(coalesce(topic, ''), 'auth') THEN 'auth'
              WHEN contains(coalesce(topic, ''), 'firewall') THEN 'firewall'
              WHEN contains(coalesce(topic, ''), 'web') THEN 'web' ELSE 'other' END AS family,
         coalesce(json_type(j) <> 'OBJECT', true) AS is_corrupt
  FROM v)
SELECT topic, partition_id, msg_offset, arrived_at, family, is_corrupt,
       CASE WHEN NOT is_corrupt AND family IN ('auth', 'firewall', 'web')
            THEN TRY_CAST({_json_text("timestamp")} AS TIMESTAMP) END AS event_time,
       CASE WHEN NOT is_corrupt AND family = 'auth' THEN {_json_text("status")} END AS status,
       CASE WHEN NOT is_corrupt AND family = 'auth' THEN {_json_text("user")} END AS "user",
       CASE WHEN NOT is_corrupt AND family IN ('auth', 'web') THEN {_json_text("ip")} END AS ip,
       CASE WHEN NOT is_corrupt AND family = 'auth' THEN {_json_int("port")} END AS port,
       CASE WHEN NOT is_corrupt AND family = 'firewall' THEN {_json_text("action")} END AS action,
       CASE WHEN NOT is_corrupt AND family = 'firewall' THEN {_json_text("protocol")} END AS protocol,
       CASE WHEN NOT is_corrupt AND family = 'firewall' THEN {_json_text("src_ip")} END AS src_ip,
       CASE WHEN NOT is_corrupt AND family = 'firewall' THEN {_json_text("dst_ip")} END AS dst_ip,
       CASE WHEN NOT is_corrupt AND family = 'firewall' THEN {_json_int("dst_port")} END AS dst_port,
       CASE WHEN NOT is_corrupt AND family = 'web' THEN {_json_text("attack_type")} END AS attack_type,
       CASE WHEN NOT is_corrupt AND family = 'web' THEN {_json_text("path")} END AS path,
       CASE WHEN NOT is_corrupt AND family = 'web' THEN {_json_int("status")} END AS http_status
FROM m"""

_ALERTS = f"WITH e AS ({DECODE_EVENTS_SQL.replace('SELECT topic, partition_id, msg_offset, arrived_at, family', 'SELECT topic, partition_id, msg_offset, arrived_at, ' + _json_text('timestamp') + ' AS ts_text, family', 1)}) "

FAILED_LOGIN_ALERTS_SQL = _ALERTS + """
SELECT topic, partition_id, msg_offset, ts_text AS timestamp, "user", ip FROM e
WHERE family = 'auth' AND NOT is_corrupt AND status = 'failed'"""

SQL_INJECTION_ALERTS_SQL = _ALERTS + """
SELECT topic, partition_id, msg_offset, ts_text AS timestamp, ip, path FROM e
WHERE family = 'web' AND NOT is_corrupt AND attack_type = 'sql_injection'"""

STREAM_BRUTE_FORCE_IPS_SQL = _ALERTS + """
SELECT ip, count(*) AS failed_attempts FROM e
WHERE family = 'auth' AND NOT is_corrupt AND status = 'failed' AND ip IS NOT NULL GROUP BY ip HAVING count(*) > 50"""

STREAM_PORT_SCANNERS_SQL = _ALERTS + """
SELECT src_ip, count(DISTINCT dst_port) AS unique_ports, count(*) AS total_attempts FROM e
WHERE family = 'firewall' AND NOT is_corrupt AND src_ip IS NOT NULL GROUP BY src_ip
HAVING count(DISTINCT dst_port) > 50"""

STREAM_SQL_ATTACKERS_SQL = _ALERTS + """
SELECT ip, count(*) AS injection_attempts FROM e
WHERE family = 'web' AND NOT is_corrupt AND attack_type = 'sql_injection' AND ip IS NOT NULL GROUP BY ip"""

STREAM_LOGIN_BURSTS_SQL = _ALERTS + """
, f AS (SELECT DISTINCT topic, partition_id, msg_offset, ip, CAST(floor(epoch(event_time)) AS BIGINT) AS s FROM e
        WHERE family = 'auth' AND NOT is_corrupt AND status = 'failed' AND ip IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT ip, count(*) OVER (PARTITION BY ip ORDER BY s RANGE BETWEEN CURRENT ROW AND 1800 FOLLOWING) AS n FROM f)
SELECT ip AS ip_address, max(n) AS peak_attempts FROM c GROUP BY ip HAVING max(n) >= 3"""

FIREWALL_MILESTONES_SQL = """
SELECT CAST(50 * k AS BIGINT) AS blocked_count
FROM range(1, CAST((SELECT count(*) FROM log_messages WHERE contains(coalesce(topic, ''), 'firewall')
                    AND NOT contains(coalesce(topic, ''), 'auth')) / 50 AS BIGINT) + 1) AS t(k)"""

_COUNTED = _ALERTS + """
, f AS (SELECT arrived_at, topic, partition_id, msg_offset,
               CAST(family = 'auth' AS INTEGER) AS a, CAST(family = 'firewall' AS INTEGER) AS fw,
               CAST(family = 'web' AS INTEGER) AS w,
               CAST(coalesce(family = 'auth' AND status = 'failed', false) AS INTEGER) AS fl,
               CAST(coalesce(family = 'web' AND attack_type = 'sql_injection', false) AS INTEGER) AS si
        FROM e) """

STATS_SNAPSHOTS_SQL = _COUNTED + """
, c AS (SELECT row_number() OVER w AS message_count,
               CAST(sum(a) OVER w AS BIGINT) AS auth, CAST(sum(fw) OVER w AS BIGINT) AS firewall,
               CAST(sum(w) OVER w AS BIGINT) AS web, CAST(sum(fl) OVER w AS BIGINT) AS failed_logins,
               CAST(sum(si) OVER w AS BIGINT) AS sql_injections,
               epoch_us(arrived_at) - epoch_us(min(arrived_at) OVER ()) AS us
        FROM f WINDOW w AS (ORDER BY arrived_at, topic, partition_id, msg_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT message_count, auth, firewall, web, failed_logins, sql_injections,
       CASE WHEN us > 0 THEN message_count / (us / 1e6) END AS events_per_sec
FROM c WHERE message_count % 100 = 0 ORDER BY message_count"""

LIVE_SECURITY_MONITOR_SQL = _COUNTED + """
, t AS (SELECT count(*) AS total, CAST(sum(a) AS BIGINT) AS auth, CAST(sum(fw) AS BIGINT) AS firewall,
               CAST(sum(w) AS BIGINT) AS web, CAST(sum(fl) AS BIGINT) AS failed_logins,
               CAST(sum(si) AS BIGINT) AS sql_injections,
               (epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) / 1e6 AS duration_sec FROM f)
SELECT total, auth, firewall, web, failed_logins, sql_injections, duration_sec,
       CASE WHEN duration_sec > 0 THEN total / duration_sec END AS events_per_sec FROM t"""

LOGIN_BURST_SPANS_SQL = _AUTH + """
, f AS (SELECT ip_address, CAST(epoch(timestamp) AS BIGINT) AS s FROM auth
        WHERE status = 'Failed' AND timestamp IS NOT NULL),
c AS (SELECT ip_address, s, count(*) OVER (PARTITION BY ip_address ORDER BY s
                                             RANGE BETWEEN CURRENT ROW AND 1800 FOLLOWING) AS n FROM f),
b AS (SELECT ip_address, max(n) AS peak_attempts, arg_min(s, (-n, s)) AS start_sec FROM c GROUP BY ip_address)
SELECT ip_address, peak_attempts, make_timestamp(start_sec * 1000000) AS span_start,
       make_timestamp((start_sec + 1800) * 1000000) AS span_end
FROM b WHERE peak_attempts >= 100"""

SCAN_TARGETS_SQL = _FW + """
, s AS (SELECT src_ip FROM fw GROUP BY src_ip HAVING count(DISTINCT dst_port) > 50)
SELECT src_ip, dst_ip, count(DISTINCT dst_port) AS ports_on_target, count(*) AS events_on_target
FROM fw WHERE src_ip IN (SELECT src_ip FROM s) GROUP BY src_ip, dst_ip
ORDER BY src_ip, ports_on_target DESC, dst_ip"""

ATTACKER_TIMELINE_SQL = f"""
WITH auth AS ({PARSE_AUTH_SQL}), fw AS ({PARSE_FIREWALL_SQL}), web AS ({PARSE_WEB_SQL}),
e AS (SELECT ip_address, 'auth' AS family, timestamp FROM auth WHERE status = 'Failed'
      UNION ALL SELECT src_ip, 'firewall', timestamp FROM fw
      UNION ALL SELECT ip_address, 'web', timestamp FROM web WHERE {_INJ})
SELECT ip_address, family, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS events
FROM e GROUP BY ip_address, family ORDER BY first_seen NULLS LAST, ip_address, family"""

BRUTE_FORCE_SUCCESSES_SQL = _AUTH + """
, p AS (SELECT ip_address, username, CAST(epoch(timestamp) AS BIGINT) AS s,
               count(*) FILTER (WHERE status = 'Failed') AS failed,
               count(*) FILTER (WHERE status = 'Accepted') AS accepted
        FROM auth WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT *, sum(failed) OVER (PARTITION BY ip_address, username ORDER BY s
                                  RANGE BETWEEN 1800 PRECEDING AND CURRENT ROW) AS failures_before FROM p)
SELECT ip_address, username, make_timestamp(s * 1000000) AS success_time,
       CAST(failures_before AS BIGINT) AS failures_before
FROM w WHERE accepted > 0 AND failures_before >= 20"""

_CLOSE = r"^([^ ]+ [^ ]+) sshd\[(\d+)\]: pam_unix\(sshd:session\): session closed for user (\S+)"
_PROCESS = r"\[(\d+)\]: (?:Failed|Accepted) "

SESSION_DURATIONS_SQL = _AUTH + f"""
, place AS (SELECT line_id, any_value(regexp_replace(source_file, '/[^/]*$', '')) AS host,
                   any_value({_x(_PROCESS, 1)}) AS process FROM auth_lines WHERE value IS NOT NULL GROUP BY line_id),
l AS (SELECT DISTINCT line_id, username, ip_address, timestamp AS t, host, process
      FROM auth JOIN place USING (line_id) WHERE status = 'Accepted'),
c AS (SELECT regexp_replace(source_file, '/[^/]*$', '') AS host, {_x(_CLOSE, 2)} AS process, {_x(_CLOSE, 3)} AS username,
             CAST({_ts(_x(_CLOSE, 1))} AS TIMESTAMP) AS t
      FROM session_lines WHERE regexp_matches(value, {_q(_CLOSE)})),
f AS (SELECT l.line_id, min(c.t) AS closed FROM l JOIN c ON l.host = c.host AND l.process = c.process
      AND l.username = c.username AND c.t >= l.t GROUP BY l.line_id),
s AS (SELECT l.*, CASE WHEN NOT EXISTS (SELECT 1 FROM l AS o WHERE o.host = l.host AND o.process = l.process
                                        AND o.t > l.t AND o.t < f.closed) THEN f.closed END AS closed_at
      FROM l LEFT JOIN f USING (line_id))
SELECT line_id, username, ip_address, t AS opened_at, closed_at, date_diff('second', t, closed_at) AS duration_sec FROM s"""

_LOGS = f"WITH auth AS ({PARSE_AUTH_SQL}), fw AS ({PARSE_FIREWALL_SQL}), web AS ({PARSE_WEB_SQL}) "

ATTACK_INCIDENTS_JOB_SQL = _LOGS + f"""
, e AS (SELECT ip_address AS ip, timestamp AS t, 'f' AS kind, NULL AS port FROM auth WHERE status = 'Failed'
        UNION ALL SELECT src_ip, timestamp, 'w', dst_port FROM fw
        UNION ALL SELECT ip_address, timestamp, 'i', NULL FROM web WHERE {_INJ}),
g AS (SELECT *, coalesce(date_diff('second', lag(t) OVER (PARTITION BY ip ORDER BY t), t) > 1800, true) AS starts
      FROM e WHERE t IS NOT NULL),
n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT ip AS ip_address, min(t) AS started_at, max(t) AS ended_at, count(*) FILTER (kind = 'f') AS failed_logins,
       count(*) FILTER (kind = 'w') AS firewall_events, count(*) FILTER (kind = 'i') AS injection_attempts,
       count(DISTINCT port) AS distinct_ports
FROM n GROUP BY ip, k HAVING count(*) >= 100"""

SECURITY_RECOMMENDATIONS_JOB_SQL = _LOGS + f"""
, inj AS (SELECT *, split_part(path, '?', 1) AS base_path FROM web WHERE {_INJ}),
a AS (SELECT ip_address AS ip FROM auth WHERE status = 'Failed' GROUP BY 1 HAVING count(*) > 50
      UNION SELECT src_ip FROM fw GROUP BY 1 HAVING count(DISTINCT dst_port) > 50
      UNION SELECT ip_address FROM inj GROUP BY 1 HAVING count(*) > 50),
e AS (SELECT ip_address AS ip FROM auth WHERE status = 'Failed' UNION ALL SELECT src_ip FROM fw
      UNION ALL SELECT ip_address FROM inj)
SELECT 'block_ip' AS category, ip AS subject, count(*) AS evidence FROM e SEMI JOIN a USING (ip) GROUP BY ip
UNION ALL SELECT 'strengthen_authentication', username, count(*) FROM auth
          WHERE status = 'Accepted' AND ip_address IN (SELECT ip FROM a) GROUP BY username
UNION ALL SELECT 'improve_firewall', CAST(dst_port AS VARCHAR), count(*) FROM fw
          WHERE action = 'ALLOW' AND dst_port IS NOT NULL AND src_ip IN (SELECT ip FROM a) GROUP BY dst_port
UNION ALL SELECT 'fix_vulnerability', base_path, count(*) FROM inj
          WHERE status_code NOT BETWEEN 400 AND 499 GROUP BY base_path"""

EVENT_ARCHIVE_JOB_SQL = _LOGS + """
, e AS (SELECT 'auth' AS family, line_id, timestamp AS t, ip_address AS ip, status AS o, username AS g, port FROM auth
        UNION ALL SELECT 'firewall', line_id, timestamp, src_ip, action, dst_ip, dst_port FROM fw
        UNION ALL SELECT 'web', line_id, timestamp, ip_address, CAST(status_code AS VARCHAR), path, NULL FROM web)
SELECT DISTINCT ON (family, line_id) family, line_id, CAST(t AS DATE) AS event_date, t AS event_time, ip AS source_ip,
       o AS outcome, g AS target, port FROM e"""

DASHBOARD_ROLLUP_JOB_SQL = _LOGS + f"""
, e AS (SELECT 'auth' AS family, timestamp AS t, status = 'Failed' AS attack, ip_address AS ip FROM auth
        UNION ALL SELECT 'firewall', timestamp, true, src_ip FROM fw
        UNION ALL SELECT 'web', timestamp, {_INJ}, ip_address FROM web),
b AS (SELECT * FROM e UNION ALL SELECT 'all', t, attack, ip FROM e),
p AS (SELECT family, 'all' AS period, CAST(NULL AS DATE) AS period_start, attack, ip FROM b
      UNION ALL SELECT family, 'day', CAST(t AS DATE), attack, ip FROM b WHERE t IS NOT NULL
      UNION ALL SELECT family, 'month', CAST(date_trunc('month', t) AS DATE), attack, ip FROM b WHERE t IS NOT NULL)
SELECT family, period, period_start, count(*) AS events, count(*) FILTER (attack) AS attack_events,
       count(DISTINCT ip) FILTER (attack) AS attack_sources
FROM p GROUP BY family, period, period_start"""

KNOWN_ATTACKER_ALERTS_SQL = _ALERTS + f"""
, auth AS ({PARSE_AUTH_SQL}), fw AS ({PARSE_FIREWALL_SQL}), web AS ({PARSE_WEB_SQL}),
b AS (SELECT ip_address AS a FROM auth WHERE status = 'Failed' GROUP BY 1 HAVING count(*) > 50),
s AS (SELECT src_ip AS a FROM fw GROUP BY 1 HAVING count(DISTINCT dst_port) > 50),
i AS (SELECT DISTINCT ip_address AS a FROM web WHERE {_INJ}),
m AS (SELECT topic, partition_id, msg_offset, family, CASE WHEN family = 'firewall' THEN src_ip ELSE ip END AS ip
      FROM e WHERE NOT is_corrupt),
r AS (SELECT *, ip IN (SELECT a FROM b) AS brute_force, ip IN (SELECT a FROM s) AS port_scan,
             ip IN (SELECT a FROM i) AS sql_injection FROM m WHERE ip IS NOT NULL)
SELECT * FROM r WHERE brute_force OR port_scan OR sql_injection"""

# Pairs of source and target with at least 100 distinct ports within 120 seconds, and when that was first complete.
_SCANS = """
scan_hits AS (SELECT DISTINCT src_ip, dst_ip, epoch(timestamp)::BIGINT AS sec, dst_port FROM fw WHERE timestamp IS NOT NULL AND dst_port IS NOT NULL),
scans AS (
  SELECT src_ip, dst_ip, min(sec) AS sec FROM (
    SELECT e.src_ip, e.dst_ip, e.sec FROM (SELECT DISTINCT src_ip, dst_ip, sec FROM scan_hits) e
    JOIN scan_hits h ON h.src_ip = e.src_ip AND h.dst_ip = e.dst_ip AND h.sec BETWEEN e.sec - 120 AND e.sec
    GROUP BY ALL HAVING count(DISTINCT h.dst_port) >= 100)
  GROUP BY ALL)
"""

ATTACK_CAMPAIGNS_SQL = _LOGS.replace("WITH", "WITH RECURSIVE", 1) + f""", {_SCANS},
shared AS (SELECT dst_ip FROM scans GROUP BY dst_ip HAVING count(*) <= 50),
links AS (SELECT DISTINCT a.src_ip AS a, b.src_ip AS b FROM scans a JOIN scans b USING (dst_ip) JOIN shared USING (dst_ip) WHERE a.src_ip <> b.src_ip),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
member AS (SELECT a AS ip_address, min(b) AS campaign_id FROM reach GROUP BY a)
SELECT ip_address, campaign_id,
  (SELECT count(*) FROM member n WHERE n.campaign_id = m.campaign_id) AS campaign_sources,
  (SELECT count(DISTINCT dst_ip) FROM scans JOIN member n ON n.ip_address = src_ip WHERE n.campaign_id = m.campaign_id) AS campaign_targets
FROM member m
"""

ATTACK_SEQUENCES_SQL = _LOGS + f""", {_SCANS},
steps AS (
  SELECT *,
    (SELECT min(timestamp) FROM auth WHERE ip_address = src_ip AND status = 'Failed'
       AND epoch(timestamp) > sec AND epoch(timestamp) <= sec + 604800) AS failed_login_at,
    (SELECT min(timestamp) FROM web WHERE ip_address = src_ip AND {_INJ}
       AND epoch(timestamp) > sec AND epoch(timestamp) <= sec + 604800) AS injection_at
  FROM scans)
SELECT src_ip, dst_ip, TIMESTAMP '1970-01-01' + to_seconds(sec) AS scanned_at, failed_login_at, injection_at,
  (SELECT min(timestamp) FROM auth WHERE ip_address = src_ip AND status = 'Accepted'
     AND timestamp > failed_login_at AND timestamp <= failed_login_at + INTERVAL 7 DAY) AS logged_in_at
FROM steps
"""

_ATTACKS = _LOGS + f""", attacks AS (
  SELECT 'auth' AS family, ip_address, timestamp FROM auth WHERE status = 'Failed'
  UNION ALL SELECT 'firewall', src_ip, timestamp FROM fw
  UNION ALL SELECT 'web', ip_address, timestamp FROM web WHERE {_INJ})
"""

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

ATTACKING_NETWORKS_SQL = _ATTACKS + f""",
one AS (SELECT ip_address, string_split(ip_address, '.') AS p, count(*) AS n FROM attacks
        WHERE regexp_full_match(ip_address, '{_OCTET}([.]{_OCTET}){{3}}') GROUP BY ALL),
total AS (SELECT sum(n) AS total FROM one),
a AS (SELECT *, n * 100 >= total AS r32 FROM one, total),
b AS (SELECT *, sum(CASE WHEN r32 THEN 0 ELSE n END) OVER (PARTITION BY p[:3]) AS u24 FROM a),
c AS (SELECT *, sum(CASE WHEN r32 OR u24 * 100 >= total THEN 0 ELSE n END) OVER (PARTITION BY p[:2]) AS u16 FROM b),
d AS (SELECT *, sum(CASE WHEN r32 OR u24 * 100 >= total OR u16 * 100 >= total THEN 0 ELSE n END) OVER (PARTITION BY p[:1]) AS u8 FROM c)
SELECT ip_address || '/32' AS network, n::BIGINT AS events, n::BIGINT AS unexplained_events, 1::BIGINT AS sources FROM d WHERE r32
UNION ALL SELECT array_to_string(p[:3], '.') || '.0/24', sum(n)::BIGINT, max(u24)::BIGINT, count(*) FROM d GROUP BY p[:3] HAVING max(u24) * 100 >= max(total)
UNION ALL SELECT array_to_string(p[:2], '.') || '.0.0/16', sum(n)::BIGINT, max(u16)::BIGINT, count(*) FROM d GROUP BY p[:2] HAVING max(u16) * 100 >= max(total)
UNION ALL SELECT p[1] || '.0.0.0/8', sum(n)::BIGINT, max(u8)::BIGINT, count(*) FROM d GROUP BY p[1] HAVING max(u8) * 100 >= max(total)
"""

ATTACK_SURGES_SQL = _ATTACKS + """,
hours AS (SELECT family, date_trunc('hour', timestamp) AS hour, count(*) AS n FROM attacks WHERE timestamp IS NOT NULL GROUP BY ALL),
levels AS (SELECT *, median(n) OVER (PARTITION BY family, dayofweek(hour), hour(hour)) AS usual FROM hours),
high AS (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY family ORDER BY hour)) AS run FROM levels WHERE n >= 100 AND n > 5 * usual)
SELECT family, min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at, sum(n)::BIGINT AS events, sum(usual)::DOUBLE AS usual_events
FROM high GROUP BY family, run
"""

# A failure ends a span of 100 if the one 99 places before it is recent enough; after a ban, that one must lie beyond its end.
LOGIN_BAN_SIMULATION_JOB_SQL = _AUTH.replace("WITH", "WITH RECURSIVE", 1) + """
, e AS (SELECT ip_address, status, epoch(timestamp)::BIGINT AS t FROM auth WHERE timestamp IS NOT NULL),
f AS (SELECT ip_address, t, lag(t, 99) OVER (PARTITION BY ip_address ORDER BY t) AS since FROM e WHERE status = 'Failed'),
full_spans AS (SELECT DISTINCT * FROM f WHERE t - since <= 1800),
bans AS (
  SELECT ip_address, min(t) AS t FROM full_spans GROUP BY ip_address
  UNION ALL
  SELECT s.ip_address, min(s.t) FROM bans b JOIN full_spans s ON s.ip_address = b.ip_address AND s.since > b.t + 86400
  GROUP BY s.ip_address)
SELECT b.ip_address, make_timestamp(b.t * 1000000) AS banned_at,
       count(*) FILTER (e.status = 'Failed') AS stopped_failures, count(*) FILTER (e.status = 'Accepted') AS refused_logins
FROM bans b LEFT JOIN e ON e.ip_address = b.ip_address AND e.t > b.t AND e.t <= b.t + 86400
GROUP BY b.ip_address, b.t"""

STREAM_COMPROMISED_ACCOUNTS_SQL = f"""
WITH m AS (SELECT DISTINCT topic, partition_id, msg_offset, "user", ip, event_time, status FROM ({DECODE_EVENTS_SQL})
           WHERE family = 'auth' AND NOT is_corrupt AND "user" IS NOT NULL AND event_time IS NOT NULL)
SELECT s.topic, s.partition_id, s.msg_offset, s."user", s.ip, s.event_time
FROM m s JOIN m f ON f."user" = s."user" AND f.status = 'failed' AND f.event_time BETWEEN s.event_time - INTERVAL 1800 SECOND AND s.event_time
WHERE s.status = 'success' GROUP BY ALL HAVING count(*) >= 3"""
