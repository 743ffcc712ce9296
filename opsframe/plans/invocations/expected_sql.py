"""DuckDB reference queries that compute the expected invocation results from the input tables."""


def _json_string_sql(path: str) -> str:
    return f"CASE WHEN json_type(j, '$.{path}') = 'VARCHAR' THEN j ->> '$.{path}' END"


def _json_integer_sql(path: str) -> str:
    return f"CASE WHEN json_type(j, '$.{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.{path}' AS BIGINT) END"


STRUCTURED_LINES = f"""
    SELECT event_id, log_group, ts, {_json_string_sql("event")} AS event, {_json_string_sql("request_id")} AS request_id,
           coalesce({_json_string_sql("trigger")}, if(event = 'invocation_start', 'manual', NULL)) AS trigger_source,
           {_json_string_sql("namespace")} AS metric_namespace, {_json_string_sql("region")} AS region_name,
           {_json_string_sql("error_type")} AS error_type, {_json_string_sql("error_message")} AS error_message,
           {_json_integer_sql("metrics_sent")} AS metrics_sent,
           {_json_integer_sql("metrics.UnattachedVolumes")} AS unattached_volumes,
           {_json_integer_sql("metrics.UnattachedVolumesTotalSizeGiB")} AS unattached_gib,
           {_json_integer_sql("metrics.UnencryptedVolumes")} AS unencrypted_volumes,
           {_json_integer_sql("metrics.UnencryptedSnapshots")} AS unencrypted_snapshots
    FROM (
        SELECT DISTINCT event_id, log_group, ts, substr(message, nullif(strpos(message, '{{'), 0)) AS tail,
               CASE WHEN json_valid(tail) THEN tail END AS j
        FROM function_logs)
    WHERE event IS NOT NULL AND request_id IS NOT NULL"""

ATTEMPTS = f"""
    SELECT log_group, request_id, attempt_no::INT AS attempt_no,
           min(ts) FILTER (event = 'invocation_start') AS started_at,
           max(ts) FILTER (event IN ('metrics_published', 'invocation_error')) AS ended_at,
           date_diff('microsecond', started_at, ended_at) // 1000 AS duration_ms,
           CASE WHEN bool_or(event = 'invocation_error') THEN 'error'
                WHEN bool_or(event = 'metrics_published') THEN 'published' ELSE 'unfinished' END AS outcome,
           concat_ws(',',
               if(bool_or(event = 'invocation_start'), NULL, 'invocation_start'),
               if(bool_or(event = 'metrics_collected'), NULL, 'metrics_collected'),
               if(bool_or(event = 'metrics_published'), NULL, 'metrics_published')) AS missing_stages
    FROM (
        SELECT *, count(DISTINCT ts) FILTER (event = 'invocation_start')
                      OVER (PARTITION BY log_group, request_id ORDER BY ts) AS attempt_no
        FROM ({STRUCTURED_LINES})
        WHERE event IN ('invocation_start', 'metrics_collected', 'metrics_published', 'invocation_error'))
    GROUP BY log_group, request_id, attempt_no"""

DEAD_LETTERS = f"""
    SELECT * FROM (
        SELECT log_group, request_id, (count(DISTINCT ts) FILTER (event = 'invocation_start'))::INT AS attempts,
               min(ts) AS first_ts, max(ts) AS last_ts,
               CASE WHEN attempts >= 3 THEN 'retries_exhausted'
                    WHEN first_ts < latest - INTERVAL 1 HOUR THEN 'too_old' END AS reason,
               last(error_type ORDER BY ts, event_id) FILTER (event = 'invocation_error') AS last_error_type,
               last_ts >= latest - INTERVAL 14 DAY AS in_queue
        FROM ({STRUCTURED_LINES}), (SELECT max(ts) AS latest FROM function_logs)
        GROUP BY log_group, request_id, latest HAVING NOT bool_or(event = 'metrics_published'))
    WHERE reason IS NOT NULL"""

QUEUE_DEPTH = f"""
    WITH letters AS ({DEAD_LETTERS}),
    starts AS (
        SELECT log_group, request_id, list(DISTINCT ts ORDER BY ts)[3] AS third_start FROM ({STRUCTURED_LINES})
        WHERE event = 'invocation_start' GROUP BY ALL)
    SELECT log_group, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start, count(*) FILTER (change > 0) AS arrived,
           count(*) FILTER (change < 0) AS expired,
           (sum(sum(change)) OVER (PARTITION BY log_group ORDER BY period_start))::BIGINT AS depth
    FROM (
        SELECT log_group, least(third_start, first_ts + INTERVAL 1 HOUR) AS ts, 1 AS change
        FROM letters LEFT JOIN starts USING (log_group, request_id)
        UNION ALL SELECT log_group, last_ts + INTERVAL 14 DAY, -1 FROM letters WHERE NOT in_queue)
    GROUP BY log_group, period_start"""

START_END_PAIRS = f"""
    WITH lines AS ({STRUCTURED_LINES})
    SELECT s.event_id AS start_event_id, e.event_id AS end_event_id, s.log_group, s.request_id,
           s.ts AS started_at, e.ts AS ended_at, e.event AS end_event
    FROM lines s LEFT JOIN lines e
        ON e.log_group = s.log_group AND e.request_id = s.request_id
       AND e.event IN ('metrics_published', 'invocation_error') AND e.ts BETWEEN s.ts AND s.ts + INTERVAL 60 SECOND
    WHERE s.event = 'invocation_start'"""

RECENT_PUBLISHES = """
    SELECT event_id, log_group, row_number() OVER (PARTITION BY log_group ORDER BY ts, event_id) AS position,
           ts, message
    FROM (SELECT DISTINCT * FROM function_logs)
    WHERE contains(message, 'metrics_published') AND ts >= (SELECT max(ts) FROM function_logs) - INTERVAL 30 MINUTE"""

FUNCTION_STATS = """
    SELECT periods.*, 800 * coalesce(timeout::BIGINT, 60) AS threshold_ms,
           coalesce(max_duration_ms > threshold_ms, false) AS near_timeout
    FROM (
        SELECT map_from_entries(dims)['FunctionName'] AS function_name,
               time_bucket(INTERVAL 5 MINUTE, ts) AS period_start,
               sum(metric_value) FILTER (metric_name = 'Invocations') AS invocations,
               sum(metric_value) FILTER (metric_name = 'Errors') AS errors,
               sum(metric_value) FILTER (metric_name = 'Throttles') AS throttles,
               avg(metric_value) FILTER (metric_name = 'Duration') AS avg_duration_ms,
               max(metric_value) FILTER (metric_name = 'Duration') AS max_duration_ms,
               max(metric_value) FILTER (metric_name = 'ConcurrentExecutions') AS max_concurrency
        FROM metric_points WHERE metric_namespace = 'Cloud/Function' AND function_name IS NOT NULL
        GROUP BY ALL) periods
    LEFT JOIN (
        SELECT resource_id, map_from_entries(attrs)['timeout'] AS timeout FROM resource_states
        WHERE side = 'actual' AND resource_type = 'function' AND regexp_full_match(timeout, '[0-9]{1,5}'))
        ON resource_id = function_name"""

RETENTION_STATS = """
    WITH lines AS (
        SELECT DISTINCT 'flow_logs' AS source_table, event_id, log_group, ts, message FROM flow_logs
        UNION ALL SELECT DISTINCT 'function_logs', event_id, log_group, ts, message FROM function_logs),
    periods AS (
        SELECT resource_id AS log_group, map_from_entries(attrs)['retention_in_days'] AS days,
               if(regexp_full_match(days, '[0-9]{1,5}'), nullif(TRY_CAST(days AS INT), 0), NULL) AS retention_days
        FROM resource_states WHERE side = 'actual' AND resource_type = 'log_group')
    SELECT source_table, log_group, retention_days, count(*) FILTER (kept) AS kept_rows,
           count(*) FILTER (NOT kept) AS expired_rows,
           coalesce(sum(strlen(message)) FILTER (NOT kept), 0)::BIGINT AS expired_bytes,
           min(ts) FILTER (kept) AS oldest_kept_ts
    FROM (
        SELECT *, coalesce(ts >= max(ts) OVER () - to_days(retention_days), true) AS kept
        FROM lines LEFT JOIN periods USING (log_group))
    GROUP BY ALL"""

DAILY_SCAN_OUTCOMES = f"""
    WITH clock AS (SELECT max(ts) AS now FROM function_logs),
    due AS (
        SELECT log_group, now,
               unnest(generate_series(date_trunc('day', min(ts)) + INTERVAL 9 HOUR, now, INTERVAL 1 DAY)) AS due_at
        FROM function_logs, clock GROUP BY log_group, now),
    run AS (
        SELECT log_group, min(ts) FILTER (event = 'invocation_start' AND trigger_source = 'schedule') AS began,
               bool_or(event = 'metrics_published') AS published
        FROM ({STRUCTURED_LINES}) GROUP BY log_group, request_id),
    judged AS (
        SELECT due.log_group, due_at, count(began) AS runs, min(began) AS started_at,
               CASE WHEN bool_or(published) THEN 'published' WHEN now <= due_at + INTERVAL 1 HOUR THEN 'pending'
                    WHEN runs > 0 THEN 'failed' ELSE 'missed' END AS outcome
        FROM due LEFT JOIN run ON run.log_group = due.log_group AND began BETWEEN due_at AND due_at + INTERVAL 1 HOUR
        GROUP BY due.log_group, due_at, now),
    stretches AS (
        SELECT *, outcome IN ('failed', 'missed') AS is_bad,
               count(*) FILTER (NOT is_bad) OVER (PARTITION BY log_group ORDER BY due_at) AS stretch
        FROM judged)
    SELECT * EXCLUDE (is_bad, stretch),
           count(*) FILTER (is_bad) OVER (PARTITION BY log_group, stretch ORDER BY due_at) AS bad_streak
    FROM stretches"""
