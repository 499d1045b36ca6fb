"""Reference SQL, in DuckDB's dialect, for the jobs that read statements by shape and for connection trends.

Written independently of the jobs: tokens are kept in lists here, and lists of
literals are shortened by looking at neighbouring tokens.
"""

_TOKENS = r"""regexp_extract_all(translate(info, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '(?s)/\*.*?(?:\*/|\z)|#[^\n]*|-- [^\n]*|(?:[a-z0-9_$.\x{80}-\x{10FFFF}]|`[^`]*(?:`|\z))+'
    || '|''(?:[^''\\]|\\.|'''')*(?:''|\\?\z)|"(?:[^"\\]|\\.|"")*(?:"|\\?\z)|.')"""

DIGESTS_CTE = rf"""
sessions AS (SELECT DISTINCT * FROM proc_snapshots),
statements AS (SELECT DISTINCT info FROM sessions WHERE info IS NOT NULL),
lexed AS (
    SELECT info, list_transform(
        list_filter({_TOKENS}, lambda t: NOT (regexp_full_match(t, '[ \t\n\x0B\f\r]') OR starts_with(t, '#')
                                              OR starts_with(t, '/*') OR starts_with(t, '-- '))),
        lambda t: CASE WHEN regexp_matches(t, '^(?:\.?[0-9]|''|")') THEN '?' ELSE t END) AS t
    FROM statements),
shorter AS (
    SELECT info, list_filter(t, lambda x, i:
        NOT (coalesce(x = ',' AND i > 1 AND t[i - 1] = '?' AND t[i + 1] = '?', false)
             OR coalesce(x = '?' AND i > 2 AND t[i - 1] = ',' AND t[i - 2] = '?', false))) AS t
    FROM lexed),
pairs AS (
    SELECT info, t, list_transform(t, lambda x, i: coalesce(
        i > 3 AND x = ',' AND t[i - 3:i + 3] = ['(', '?', ')', ',', '(', '?', ')'], false)) AS joint
    FROM shorter),
tokens AS (
    SELECT info, list_filter(t, lambda x, i: NOT (
        joint[i] OR coalesce(i > 1 AND joint[i - 1], false) OR coalesce(i > 2 AND joint[i - 2], false)
        OR coalesce(i > 3 AND joint[i - 3], false))) AS t
    FROM pairs),
digests AS (SELECT info, t, coalesce(array_to_string(t, ' '), '') AS digest FROM tokens),
busy AS (SELECT s.*, d.t, d.digest FROM sessions s JOIN digests d ON s.info = d.info),
server_snapshots AS (
    SELECT server_id, count(DISTINCT captured_at) AS snapshots FROM sessions GROUP BY server_id)
"""

STATEMENT_DIGEST_REPORT_SQL = f"""
WITH {DIGESTS_CTE},
loads AS (
    SELECT digest, server_id, count(*) / any_value(snapshots) AS load
    FROM busy JOIN server_snapshots USING (server_id) GROUP BY digest, server_id),
total AS (SELECT digest, sum(load) AS load, count(*) AS servers FROM loads GROUP BY digest)
SELECT digest, load, servers, first_seen, longest_seconds, example
FROM total JOIN (
    SELECT digest, min(captured_at) AS first_seen, max("time") AS longest_seconds,
           first(info ORDER BY "time" DESC, server_id, captured_at, id) AS example
    FROM busy GROUP BY digest) USING (digest)
ORDER BY load DESC, digest
"""

NAMED_TABLES_CTE = r"""
words AS (SELECT DISTINCT info, t FROM digests),
places AS (SELECT info, t, unnest(range(1, len(t) + 1)) AS i FROM words),
keywords AS (
    SELECT info, t, i + 1 AS i FROM places
    WHERE t[i] IN ('from', 'join', 'into', 'table')
       OR (t[i] = 'update' AND (i = 1 OR t[i - 1] NOT IN ('for', 'key')))),
first_skip AS (
    SELECT info, t, CASE WHEN t[i] IN ('low_priority', 'ignore') THEN i + 1
                         WHEN t[i:i + 1] = ['if', 'exists'] THEN i + 2
                         WHEN t[i:i + 2] = ['if', 'not', 'exists'] THEN i + 3 ELSE i END AS i FROM keywords),
second_skip AS (
    SELECT info, t, CASE WHEN t[i] IN ('low_priority', 'ignore') THEN i + 1
                         WHEN t[i:i + 1] = ['if', 'exists'] THEN i + 2
                         WHEN t[i:i + 2] = ['if', 'not', 'exists'] THEN i + 3 ELSE i END AS i FROM first_skip),
names AS (
    SELECT DISTINCT info, replace(t[i], '`', '') AS name FROM second_skip
    WHERE regexp_matches(t[i], '^[a-z0-9_$.`\x{80}-\x{10FFFF}]')),
naming AS (
    SELECT DISTINCT b.server_id, b.captured_at, b.id, b."time", b.digest,
           CASE WHEN contains(name, '.') THEN regexp_extract(name, '(?s)^(.*)\.[^.]*$', 1)
                ELSE translate(db, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS table_schema,
           regexp_extract(name, '[^.]*$') AS table_name,
           coalesce(lower(rtrim(state, ' ')) LIKE 'waiting for %' AND lower(rtrim(state, ' ')) LIKE '% lock', false)
               AS waiting
    FROM busy b JOIN names n ON b.info = n.info)
"""

LOCK_CONTENTION_BY_TABLE_SQL = f"""
WITH {DIGESTS_CTE}, {NAMED_TABLES_CTE},
queues AS (
    SELECT server_id, table_schema, table_name, captured_at, count(*) AS waiting, max("time") AS wait
    FROM naming WHERE waiting GROUP BY ALL),
running AS (
    SELECT n.server_id, n.table_schema, n.table_name, n.digest, count(*) AS n
    FROM naming n JOIN queues q ON n.server_id = q.server_id AND n.captured_at = q.captured_at
         AND n.table_schema IS NOT DISTINCT FROM q.table_schema AND n.table_name = q.table_name
    WHERE NOT n.waiting GROUP BY ALL),
most AS (
    SELECT server_id, table_schema, table_name, first(digest ORDER BY n DESC, digest) AS running_digest
    FROM running GROUP BY ALL),
totals AS (
    SELECT server_id, table_schema, table_name, count(*) AS snapshots_waiting, max(waiting) AS peak_waiting,
           max(wait) AS longest_wait
    FROM queues GROUP BY ALL)
SELECT q.server_id, q.table_schema, q.table_name, snapshots_waiting, peak_waiting, longest_wait, running_digest
FROM totals q LEFT JOIN most m ON q.server_id = m.server_id
     AND q.table_schema IS NOT DISTINCT FROM m.table_schema AND q.table_name = m.table_name
"""

OVERLOAD_INCIDENTS_SQL = f"""
WITH {DIGESTS_CTE},
counts AS (SELECT server_id, captured_at, count(info) AS running FROM sessions GROUP BY ALL),
levels AS (SELECT server_id, greatest(median(running), 1.0) AS usual_running FROM counts GROUP BY server_id),
flagged AS (
    SELECT *, running > 1.5 * usual_running AS overloaded,
           row_number() OVER (PARTITION BY server_id ORDER BY captured_at) AS place
    FROM counts JOIN levels USING (server_id)),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY server_id ORDER BY captured_at) AS run
    FROM flagged WHERE overloaded),
shapes AS (
    SELECT r.server_id, r.run, b.digest, count(*) AS n
    FROM runs r JOIN busy b ON r.server_id = b.server_id AND r.captured_at = b.captured_at GROUP BY ALL),
most AS (SELECT server_id, run, first(digest ORDER BY n DESC, digest) AS main_digest FROM shapes GROUP BY ALL)
SELECT server_id, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS snapshots,
       any_value(usual_running) AS usual_running, max(running) AS peak_running, any_value(main_digest) AS main_digest
FROM runs JOIN most USING (server_id, run) GROUP BY server_id, run
"""

CONNECTION_LEAK_TRENDS_SQL = """
WITH sessions AS (SELECT DISTINCT * FROM proc_snapshots),
snapshots AS (SELECT DISTINCT server_id, captured_at FROM sessions),
idle AS (
    SELECT server_id, captured_at, lower(rtrim("user", ' ')) AS account, count(*) AS n
    FROM sessions WHERE lower(rtrim(command, ' ')) = 'sleep' GROUP BY ALL),
series AS (
    SELECT a.server_id, a.account, s.captured_at, coalesce(i.n, 0) AS n,
           (epoch_us(s.captured_at) - min(epoch_us(s.captured_at)) OVER (PARTITION BY a.server_id)) / 864e8 AS day
    FROM (SELECT DISTINCT server_id, account FROM idle) a JOIN snapshots s USING (server_id)
    LEFT JOIN idle i ON i.server_id = a.server_id AND i.account = a.account AND i.captured_at = s.captured_at)
SELECT server_id, account, count(*) AS snapshots, avg(n) AS average_idle, max(n) AS peak_idle,
       CASE WHEN count(*) = 1 THEN NULL WHEN min(n) = max(n) THEN 0 ELSE round(regr_slope(n, day), 4) + 0.0 END
           AS growth_per_day
FROM series GROUP BY server_id, account
ORDER BY growth_per_day DESC NULLS LAST, server_id, account
"""

RUNAWAY_STATEMENTS_SQL = f"""
WITH {DIGESTS_CTE},
usual AS (SELECT digest, greatest(median("time"), 1.0) AS usual_seconds FROM busy GROUP BY digest)
SELECT server_id, captured_at, 'KILL ' || id || ';' AS kill_cmd, id, "user", "time" AS running_seconds, usual_seconds,
       "time" / usual_seconds AS times_usual, state, info AS query
FROM busy JOIN usual USING (digest) WHERE "time" > 60 AND "time" > 10 * usual_seconds
ORDER BY times_usual DESC, server_id, captured_at, id
"""

IDLE_TIMEOUT_EFFECTS_SQL = """
WITH sessions AS (
    SELECT DISTINCT server_id, captured_at, id, lower(rtrim("user", ' ')) AS account, "time",
           lower(rtrim(command, ' ')) = 'sleep' AS idle
    FROM proc_snapshots),
servers AS (SELECT server_id, count(DISTINCT captured_at) AS snapshots FROM sessions GROUP BY server_id),
limits AS (SELECT unnest([60, 600, 3600, 28800])::INT AS limit_seconds),
over AS (SELECT * FROM sessions JOIN limits ON idle AND "time" > limit_seconds),
needed AS (
    SELECT DISTINCT o.limit_seconds, o.server_id, o.id, o.account
    FROM over o JOIN sessions s ON s.server_id = o.server_id AND s.id = o.id AND s.account = o.account
         AND s.captured_at > o.captured_at AND s.captured_at - to_seconds(s."time") > o.captured_at),
accounts AS (SELECT account, count(DISTINCT (server_id, id)) AS connections FROM sessions WHERE idle GROUP BY account)
SELECT account, limit_seconds, connections,
       (SELECT count(DISTINCT (server_id, id)) FROM over o
        WHERE o.account = a.account AND o.limit_seconds = l.limit_seconds) AS closed,
       (SELECT count(*) FROM needed n WHERE n.account = a.account AND n.limit_seconds = l.limit_seconds) AS needed,
       coalesce((SELECT sum(1.0::DOUBLE / snapshots) FROM over o JOIN servers USING (server_id)
        WHERE o.account = a.account AND o.limit_seconds = l.limit_seconds), 0.0::DOUBLE) AS average_freed
FROM accounts a CROSS JOIN limits l
"""

QUIET_HOURS_BY_TABLE_SQL = f"""
WITH {DIGESTS_CTE}, {NAMED_TABLES_CTE},
hours AS (
    SELECT server_id, hour(captured_at) AS h, count(DISTINCT captured_at) AS snapshots,
           count(info) / count(DISTINCT captured_at) AS running
    FROM sessions GROUP BY ALL),
tables AS (SELECT DISTINCT server_id, table_schema, table_name FROM naming),
loads AS (
    SELECT t.server_id, t.table_schema, t.table_name, h, running, count(n.id) / any_value(snapshots) AS load,
           max(n."time") AS longest
    FROM tables t JOIN hours USING (server_id)
    LEFT JOIN naming n ON n.server_id = t.server_id AND n.table_schema IS NOT DISTINCT FROM t.table_schema
         AND n.table_name = t.table_name AND hour(n.captured_at) = h
    GROUP BY ALL)
SELECT server_id, table_schema, table_name, first(h ORDER BY load, running, h) AS quiet_hour, min(load) AS quiet_load,
       max(load) AS busy_load, first(longest ORDER BY load, running, h) AS longest_seconds
FROM loads GROUP BY server_id, table_schema, table_name
"""
