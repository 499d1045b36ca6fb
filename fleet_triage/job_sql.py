"""Reference SQL for the jobs in ``fleet_triage.jobs``, in DuckDB's dialect.

Each constant states, as plain SQL over the tables registered as views under
their own names, what the job of the same name returns. Tests run these
statements in DuckDB and compare the rows with the Spark job's result. Default
text matching is written ``lower(rtrim(col, ' '))``; the job parameters are
the defaults of ``fleet_triage.jobs``.
"""

SESSION_COLUMNS_SQL = 'server_id, captured_at, id, "user", host, db, command, "time", state, info'

_KILL = "'KILL ' || CAST(id AS VARCHAR) || ';'"
_IS_SLEEPING = "lower(rtrim(command, ' ')) = 'sleep'"
_IS_ACCOUNT = "lower(rtrim(\"user\", ' ')) = 'svc_checkout'"
_ACTIVITY = f'server_id, captured_at, {_KILL} AS kill_cmd, id, "time" AS running_seconds, state, info AS query'
_IDLE = f'server_id, captured_at, {_KILL} AS kill_cmd, id, "user", "time" AS running_seconds'
_ORDER = "ORDER BY running_seconds DESC, server_id, captured_at, id"
_LATEST = "(SELECT server_id, max(captured_at) AS captured_at FROM proc_snapshots GROUP BY server_id)"
_TARGETED = f'{_IS_SLEEPING} AND {_IS_ACCOUNT} AND "time" > 3600'

SNAPSHOT_SCAN_SQL = f"SELECT {SESSION_COLUMNS_SQL} FROM proc_snapshots"
DISTINCT_SESSIONS_SQL = f"SELECT DISTINCT {SESSION_COLUMNS_SQL} FROM proc_snapshots"

ACTIVITY_COLUMNS_SQL = f"SELECT {_ACTIVITY} FROM proc_snapshots"
IDLE_COLUMNS_SQL = f"SELECT {_IDLE} FROM proc_snapshots"
KILL_COMMAND_SQL = f"SELECT server_id, captured_at, id, {_KILL} AS kill_cmd FROM proc_snapshots"

FILTER_SLEEPING_SQL = f"SELECT {SESSION_COLUMNS_SQL} FROM proc_snapshots WHERE {_IS_SLEEPING}"
FILTER_SLEEPING_EXACT_SQL = f"SELECT {SESSION_COLUMNS_SQL} FROM proc_snapshots WHERE command = 'Sleep'"
FILTER_USER_SQL = f"SELECT {SESSION_COLUMNS_SQL} FROM proc_snapshots WHERE {_IS_ACCOUNT}"
FILTER_USER_EXACT_SQL = f"SELECT {SESSION_COLUMNS_SQL} FROM proc_snapshots WHERE \"user\" = 'svc_checkout'"
FILTER_LONGER_THAN_SQL = f'SELECT {SESSION_COLUMNS_SQL} FROM proc_snapshots WHERE "time" > 3600'
LONGEST_FIRST_SQL = (f'SELECT {SESSION_COLUMNS_SQL} FROM proc_snapshots '
                     'ORDER BY "time" DESC, server_id, captured_at, id')

ACTIVITY_REPORT_SQL = f"SELECT DISTINCT {_ACTIVITY} FROM proc_snapshots {_ORDER}"
ACTIVITY_REPORT_FOR_USER_SQL = f"SELECT DISTINCT {_ACTIVITY} FROM proc_snapshots WHERE {_IS_ACCOUNT} {_ORDER}"
IDLE_REPORT_SQL = f"SELECT DISTINCT {_IDLE} FROM proc_snapshots WHERE {_IS_SLEEPING} AND {_IS_ACCOUNT} {_ORDER}"
IDLE_REPORT_EXACT_SQL = (f"SELECT DISTINCT {_IDLE} FROM proc_snapshots "
                         f"WHERE command = 'Sleep' AND \"user\" = 'svc_checkout' {_ORDER}")
IDLE_REPORT_OVER_THRESHOLD_SQL = f"SELECT DISTINCT {_IDLE} FROM proc_snapshots WHERE {_TARGETED} {_ORDER}"

LATEST_ACTIVITY_REPORT_SQL = (f"SELECT DISTINCT {_ACTIVITY} FROM proc_snapshots "
                              f"WHERE (server_id, captured_at) IN (SELECT server_id, captured_at FROM {_LATEST} l) {_ORDER}")
LATEST_IDLE_REPORT_SQL = (f"SELECT DISTINCT {_IDLE} FROM proc_snapshots WHERE {_TARGETED} "
                          f"AND (server_id, captured_at) IN (SELECT server_id, captured_at FROM {_LATEST} l) {_ORDER}")

IDLE_REPORT_PER_ACCOUNT_SQL = f"""
SELECT DISTINCT a."user" AS account, p.server_id, p.captured_at, 'KILL ' || CAST(p.id AS VARCHAR) || ';' AS kill_cmd,
       p.id, p."user", p."time" AS running_seconds
FROM proc_snapshots p JOIN db_accounts a ON lower(rtrim(p."user", ' ')) = lower(rtrim(a."user", ' '))
WHERE lower(rtrim(p.command, ' ')) = 'sleep' AND p."time" > 3600
ORDER BY account, running_seconds DESC, server_id, captured_at, id
"""

ACTIVITY_REPORT_FOR_CLUSTER_SQL = (f"SELECT DISTINCT {_ACTIVITY} FROM proc_snapshots WHERE server_id IN "
                                   f"(SELECT server_id FROM db_servers WHERE cluster = 'search') {_ORDER}")

LONGEST_SESSIONS_TOP100_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY "time" DESC, server_id, captured_at, id) AS INTEGER) AS rank,
         server_id, captured_at, {_KILL} AS kill_cmd, id, "time" AS running_seconds, state, info AS query
  FROM (SELECT DISTINCT server_id, captured_at, id, "time", state, info FROM proc_snapshots) d
) r WHERE rank <= 100 ORDER BY rank
"""

SESSIONS_AFTER_KILL_SQL = f"SELECT DISTINCT {SESSION_COLUMNS_SQL} FROM proc_snapshots WHERE NOT ({_TARGETED})"

KILL_SCRIPTS_SQL = f"""
SELECT server_id, captured_at,
       CAST(row_number() OVER (PARTITION BY server_id, captured_at ORDER BY "time" DESC, id) AS INTEGER) AS line,
       {_KILL} AS kill_cmd
FROM (SELECT DISTINCT server_id, captured_at, id, "time" FROM proc_snapshots WHERE {_TARGETED}) t
"""

_NAMED = ("EXISTS (SELECT 1 FROM kill_requests k WHERE k.server_id = p.server_id "
          "AND k.captured_at = p.captured_at AND k.id = p.id)")
APPLY_KILL_REQUESTS_SQL = f"SELECT DISTINCT {SESSION_COLUMNS_SQL} FROM proc_snapshots p WHERE NOT {_NAMED}"
MATCHED_KILL_TARGETS_SQL = f"SELECT DISTINCT {SESSION_COLUMNS_SQL} FROM proc_snapshots p WHERE {_NAMED}"

KILL_REQUEST_OUTCOME_SQL = """
SELECT k.request_id, k.server_id, k.captured_at, k.id, k.requested_by,
       m.id IS NOT NULL AS matched, m."user" AS target_user, m.command AS target_command
FROM kill_requests k
LEFT JOIN (SELECT DISTINCT server_id, captured_at, id, "user", command FROM proc_snapshots) m
  ON k.server_id = m.server_id AND k.captured_at = m.captured_at AND k.id = m.id
"""

SNAPSHOT_COMPLETENESS_CHECK_SQL = """
WITH stored AS (
  SELECT server_id, captured_at, count(DISTINCT id) AS rows_stored FROM proc_snapshots GROUP BY ALL
), reported AS (
  SELECT server_id, captured_at, max(rows_reported) AS rows_reported FROM collector_runs
  WHERE status = 'ok' AND captured_at IS NOT NULL GROUP BY ALL
)
SELECT coalesce(s.server_id, r.server_id) AS server_id, coalesce(s.captured_at, r.captured_at) AS captured_at,
       CAST(coalesce(s.rows_stored, 0) AS BIGINT) AS rows_stored, CAST(r.rows_reported AS INTEGER) AS rows_reported,
       coalesce(r.rows_reported = coalesce(s.rows_stored, 0), false) AS consistent
FROM stored s FULL OUTER JOIN reported r ON s.server_id = r.server_id AND s.captured_at = r.captured_at
"""

_VALID_LINES = """
SELECT line_no, server_id, captured_at, received_at,
       CAST(json_extract_string(body, '$.id') AS BIGINT) AS id,
       json_extract_string(body, '$.user') AS "user", json_extract_string(body, '$.host') AS host,
       json_extract_string(body, '$.db') AS db, json_extract_string(body, '$.command') AS command,
       CAST(json_extract_string(body, '$.time') AS INTEGER) AS "time",
       json_extract_string(body, '$.state') AS state, json_extract_string(body, '$.info') AS info
FROM (SELECT DISTINCT * FROM proc_snapshot_lines) l
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) IS NOT NULL
  AND json_type(body, '$.user') = 'VARCHAR' AND json_type(body, '$.host') = 'VARCHAR'
  AND json_type(body, '$.command') = 'VARCHAR'
  AND json_type(body, '$.time') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(body, '$.time') AS INTEGER) IS NOT NULL
  AND coalesce(json_type(body, '$.db'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(body, '$.state'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(body, '$.info'), 'NULL') IN ('VARCHAR', 'NULL')
"""

INGEST_SNAPSHOT_LINES_SQL = (
    f'SELECT line_no, server_id, captured_at, id, "user", host, db, command, "time", state, info FROM ({_VALID_LINES}) v'
)

SNAPSHOT_HISTORY_MERGE_SQL = f"""
WITH updates AS (
  SELECT {SESSION_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id, captured_at, id ORDER BY received_at DESC, line_no DESC) AS pick
    FROM ({_VALID_LINES}) v
  ) w WHERE pick = 1
), history AS (SELECT DISTINCT {SESSION_COLUMNS_SQL} FROM proc_snapshots)
SELECT * FROM history h WHERE NOT EXISTS (
  SELECT 1 FROM updates u WHERE u.server_id = h.server_id AND u.captured_at = h.captured_at AND u.id = h.id)
UNION ALL SELECT * FROM updates
"""

CONNECTION_PRESSURE_SQL = """
WITH counts AS (
    SELECT server_id, captured_at, count(DISTINCT id) AS sessions
    FROM proc_snapshots GROUP BY server_id, captured_at
)
SELECT c.server_id, c.captured_at, s.cluster, c.sessions, s.max_connections,
       CASE WHEN s.max_connections > 0 THEN c.sessions / s.max_connections END AS usage
FROM counts c LEFT JOIN db_servers s ON c.server_id = s.server_id
ORDER BY usage DESC NULLS LAST, c.server_id, c.captured_at
"""

IDLE_SESSIONS_BY_ACCOUNT_SQL = f"""
WITH idle AS (
    SELECT server_id, id, lower(rtrim("user", ' ')) AS account, max("time") AS "time"
    FROM proc_snapshots WHERE {_IS_SLEEPING} AND "time" > 3600 GROUP BY ALL
)
SELECT i.account, s.cluster, count(*) AS idle_sessions, count(DISTINCT i.server_id) AS servers,
       max(i."time") AS longest_idle_seconds
FROM idle i LEFT JOIN db_servers s ON i.server_id = s.server_id
GROUP BY i.account, s.cluster
ORDER BY idle_sessions DESC, i.account, s.cluster NULLS LAST
"""

KILL_REQUEST_FOLLOWUP_SQL = """
WITH snapshots AS (SELECT DISTINCT server_id, captured_at FROM proc_snapshots),
following AS (
    SELECT r.request_id, min(s.captured_at) AS next_captured_at
    FROM kill_requests r
    LEFT JOIN snapshots s ON s.server_id = r.server_id AND s.captured_at > r.requested_at
    GROUP BY r.request_id
)
SELECT r.request_id, r.server_id, r.captured_at, r.id, r.requested_at, f.next_captured_at,
       CASE WHEN f.next_captured_at IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM proc_snapshots p
                         WHERE p.server_id = r.server_id AND p.captured_at = f.next_captured_at
                           AND p.id = r.id) END AS still_present
FROM kill_requests r JOIN following f USING (request_id)
"""

_IS_LOCK_WAIT = ("coalesce(lower(rtrim(p.state, ' ')) LIKE 'waiting for %lock' "
                 "OR lower(rtrim(p.state, ' ')) = 'locked', false)")

LOCK_WAIT_REPORT_SQL = f"""
SELECT DISTINCT p.server_id, p.captured_at, 'KILL ' || CAST(p.id AS VARCHAR) || ';' AS kill_cmd, p.id, p."user", p.db,
       p."time" AS running_seconds, p.state, p.info AS query
FROM proc_snapshots p WHERE {_IS_LOCK_WAIT}
{_ORDER}
"""

LOCK_BLOCKER_CANDIDATES_SQL = f"""
WITH waits AS (
    SELECT p.server_id, p.captured_at, count(DISTINCT p.id) AS waiting_sessions, max(p."time") AS longest_wait_seconds
    FROM proc_snapshots p WHERE {_IS_LOCK_WAIT} GROUP BY p.server_id, p.captured_at
)
SELECT DISTINCT p.server_id, p.captured_at, 'KILL ' || CAST(p.id AS VARCHAR) || ';' AS kill_cmd, p.id, p."user",
       p.command, p."time" AS running_seconds, p.state, p.info AS query, w.waiting_sessions, w.longest_wait_seconds
FROM proc_snapshots p JOIN waits w ON p.server_id = w.server_id AND p.captured_at = w.captured_at
WHERE NOT {_IS_LOCK_WAIT}
  AND NOT coalesce(lower(rtrim(p.command, ' ')) IN ('daemon', 'binlog dump', 'binlog dump gtid'), false)
  AND NOT coalesce(lower(rtrim(p."user", ' ')) = 'system user', false)
  AND p."time" >= w.longest_wait_seconds
{_ORDER}
"""

_LIFETIMES_SQL = """
WITH ordinals AS (
    SELECT server_id, captured_at, row_number() OVER (PARTITION BY server_id ORDER BY captured_at) AS ordinal
    FROM (SELECT DISTINCT server_id, captured_at FROM proc_snapshots) s
), seen AS (
    SELECT DISTINCT p.server_id, p.captured_at, p.id, p."user", p.command, p."time", o.ordinal
    FROM proc_snapshots p JOIN ordinals o ON p.server_id = o.server_id AND p.captured_at = o.captured_at
    WHERE {rows}
), islands AS (
    SELECT *, ordinal - row_number() OVER (PARTITION BY server_id, id, "user" ORDER BY ordinal) AS run
    FROM seen
)
SELECT server_id, id, "user", min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       count(*) AS snapshots, arg_max(command, ordinal) AS last_command, arg_max("time", ordinal) AS last_seconds
FROM islands GROUP BY server_id, id, "user", run
ORDER BY snapshots DESC, server_id, id, first_seen
"""

SESSION_LIFETIMES_SQL = _LIFETIMES_SQL.format(rows="true")
IDLE_CONNECTION_RUNS_SQL = _LIFETIMES_SQL.format(rows="lower(rtrim(p.command, ' ')) = 'sleep'")

LOCKED_ACCOUNT_SESSIONS_SQL = """
SELECT DISTINCT a."user" AS account, p.server_id, p.captured_at, 'KILL ' || CAST(p.id AS VARCHAR) || ';' AS kill_cmd,
       p.id, p."user", p.command, p."time" AS running_seconds
FROM proc_snapshots p JOIN db_accounts a ON lower(rtrim(p."user", ' ')) = lower(rtrim(a."user", ' '))
WHERE a.locked
ORDER BY running_seconds DESC, server_id, captured_at, id, account
"""

RETIRED_SERVER_SESSIONS_SQL = """
SELECT DISTINCT p.server_id, p.captured_at, s.retired_at, 'KILL ' || CAST(p.id AS VARCHAR) || ';' AS kill_cmd,
       p.id, p."user", p.command, p."time" AS running_seconds
FROM proc_snapshots p JOIN db_servers s ON p.server_id = s.server_id
WHERE s.retired_at IS NOT NULL AND p.captured_at > s.retired_at
ORDER BY running_seconds DESC, server_id, captured_at, id
"""

IDLE_SESSIONS_BY_CLIENT_SQL = f"""
WITH idle AS (
    SELECT server_id, id, regexp_replace(host, ':[0-9]+$', '') AS client_host,
           lower(rtrim("user", ' ')) AS account, max("time") AS "time"
    FROM proc_snapshots WHERE {_IS_SLEEPING} AND "time" > 3600 GROUP BY ALL
)
SELECT client_host, count(*) AS idle_sessions, count(DISTINCT server_id) AS servers,
       count(DISTINCT account) AS accounts, max("time") AS longest_idle_seconds
FROM idle GROUP BY client_host
ORDER BY idle_sessions DESC, client_host NULLS LAST
"""

COLLECTOR_RUN_HEALTH_SQL = """
WITH latest_failure AS (
    SELECT server_id, error FROM (
        SELECT server_id, error,
               row_number() OVER (PARTITION BY server_id ORDER BY started_at DESC, run_id DESC) AS pick
        FROM collector_runs WHERE status <> 'ok'
    ) f WHERE pick = 1
)
SELECT r.server_id, count(*) AS runs, count(*) FILTER (WHERE r.status <> 'ok') AS failed_runs,
       count(*) FILTER (WHERE r.attempt > 1) AS retried_runs,
       max(r.started_at) FILTER (WHERE r.status <> 'ok') AS last_failure_at, any_value(l.error) AS last_error
FROM collector_runs r LEFT JOIN latest_failure l ON r.server_id = l.server_id
GROUP BY r.server_id
ORDER BY failed_runs DESC, r.server_id
"""

KILL_REQUESTS_BY_OPERATOR_SQL = f"""
WITH outcome AS ({KILL_REQUEST_OUTCOME_SQL}), followup AS ({KILL_REQUEST_FOLLOWUP_SQL})
SELECT o.requested_by, count(*) AS requests, count(*) FILTER (WHERE o.matched) AS matched,
       count(f.next_captured_at) AS followed_up, count(*) FILTER (WHERE f.still_present) AS still_present
FROM outcome o JOIN followup f ON o.request_id = f.request_id
GROUP BY o.requested_by
ORDER BY requests DESC, o.requested_by
"""
