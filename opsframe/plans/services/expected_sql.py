"""DuckDB reference queries that compute the expected service results from the input tables."""

_REQUESTS = "(SELECT DISTINCT * FROM app_requests)"

REQUEST_POINTS = f"""
    SELECT request_id, 'RequestLatencyMs' AS metric_name, ts, service, endpoint, 'Milliseconds' AS unit,
           round_even(latency_ms, 2) AS metric_value
    FROM {_REQUESTS} WHERE latency_ms IS NOT NULL
    UNION ALL
    SELECT request_id, 'ErrorCount', ts, service, endpoint, 'Count', 1 FROM {_REQUESTS} WHERE http_status >= 400
    UNION ALL
    SELECT request_id, counter, ts, service, NULL, 'Count', 1
    FROM {_REQUESTS} JOIN (
        VALUES ('/orders', 'OrdersCount'), ('/auth/login', 'UserLoginCount'), ('/auth/signup', 'UserSignupCount')
    ) counters(endpoint, counter) USING (endpoint)
    WHERE http_status < 400"""

MINUTE_DASHBOARD = f"""
    SELECT service, date_trunc('minute', ts) AS period_start, count(latency_ms) AS samples,
           count(*) FILTER (http_status >= 400) AS errors, 100 * errors / nullif(samples, 0) AS error_rate_pct,
           count(*) FILTER (http_status < 400 AND endpoint = '/orders') AS orders,
           count(*) FILTER (http_status < 400 AND endpoint = '/auth/login') AS logins,
           count(*) FILTER (http_status < 400 AND endpoint = '/auth/signup') AS signups,
           avg(latency_ms) FILTER (endpoint = '/') AS latency_root,
           avg(latency_ms) FILTER (endpoint = '/Welcome') AS latency_welcome,
           avg(latency_ms) FILTER (endpoint = '/error') AS latency_error,
           avg(latency_ms) FILTER (endpoint = '/orders') AS latency_orders,
           avg(latency_ms) FILTER (endpoint = '/auth/login') AS latency_login,
           avg(latency_ms) FILTER (endpoint = '/auth/signup') AS latency_signup,
           avg(latency_ms) FILTER (endpoint = '/slow') AS latency_slow
    FROM {_REQUESTS} GROUP BY service, period_start"""

ERROR_RATES = f"""
    SELECT service, period_start, samples, errors, error_rate_pct, samples > 0 AND 10 * errors > samples AS breaching
    FROM ({MINUTE_DASHBOARD})"""

ERROR_ALERTS = f"""
    SELECT service, time_bucket(INTERVAL 2 MINUTE, ts) AS period_start
    FROM {_REQUESTS} WHERE http_status >= 400 GROUP BY ALL HAVING count(*) >= 5"""

DIMENSION_ROLLUP = f"""
    SELECT CASE grouping(service, endpoint) WHEN 0 THEN 'endpoint' WHEN 1 THEN 'service' ELSE 'all' END AS level,
           time_bucket(INTERVAL 5 MINUTE, ts) AS period_start, service, endpoint, count(*) AS requests,
           count(*) FILTER (http_status >= 400) AS errors, avg(latency_ms) AS avg_latency_ms,
           max(latency_ms) AS max_latency_ms
    FROM {_REQUESTS} GROUP BY period_start, ROLLUP (service, endpoint)"""

THRESHOLD_EPISODES = f"""
    WITH periods AS (
        SELECT service, alarm_name, span, time_bucket(span, ts, TIMESTAMP '1970-01-01') AS period_start,
               CASE alarm_name
                   WHEN 'high_error_count' THEN count(*) FILTER (http_status >= 400)
                   WHEN 'high_orders_volume' THEN count(*) FILTER (http_status < 400 AND endpoint = '/orders')
                   ELSE 100 * count(*) FILTER (http_status >= 400) / nullif(count(latency_ms), 0) END AS value
        FROM {_REQUESTS}, (VALUES
            ('high_error_count', INTERVAL 2 MINUTE), ('high_orders_volume', INTERVAL 5 MINUTE),
            ('high_error_rate', INTERVAL 1 MINUTE)) alarms(alarm_name, span)
        GROUP BY service, alarm_name, span, period_start),
    breaches AS (
        SELECT *,
               period_start - span * row_number() OVER (PARTITION BY service, alarm_name ORDER BY period_start) AS run
        FROM periods
        WHERE CASE alarm_name
            WHEN 'high_error_count' THEN value >= 5 WHEN 'high_orders_volume' THEN value > 40 ELSE value > 10 END)
    SELECT service, alarm_name, min(period_start) + span AS raised_at, max(period_start) + 2 * span AS cleared_at,
           count(*) AS periods, max(value) AS peak_value
    FROM breaches GROUP BY service, alarm_name, span, run"""

LOGIN_ANOMALY_EPISODES = f"""
    WITH minutes AS (
        SELECT service, period_start, logins, count(*) OVER baseline AS n, sum(logins) OVER baseline AS total,
               sum(logins * logins) OVER baseline AS squares
        FROM ({MINUTE_DASHBOARD}) WHERE logins > 0
        WINDOW baseline AS (
            PARTITION BY service ORDER BY period_start
            RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)),
    breaches AS (
        SELECT *,
               period_start - INTERVAL 1 MINUTE * row_number() OVER (PARTITION BY service ORDER BY period_start) AS run
        FROM minutes
        WHERE n >= 10 AND (n * logins - total) * (n * logins - total) * (n - 1) > 4 * n * (n * squares - total * total))
    SELECT service, min(period_start) + INTERVAL 3 MINUTE AS raised_at,
           max(period_start) + INTERVAL 2 MINUTE AS cleared_at, count(*) AS breaching_minutes,
           max(logins) AS peak_logins
    FROM breaches GROUP BY service, run HAVING count(*) >= 3"""

DEGRADED_EPISODES = f"""
    SELECT *, date_diff('second', raised_at, cleared_at) AS duration_s
    FROM (
        SELECT service, greatest(e.raised_at, l.raised_at) AS raised_at, least(e.cleared_at, l.cleared_at) AS cleared_at
        FROM ({THRESHOLD_EPISODES}) e JOIN ({LOGIN_ANOMALY_EPISODES}) l USING (service)
        WHERE alarm_name = 'high_error_count')
    WHERE raised_at < cleared_at"""

ALL_EPISODES = f"""
    SELECT service, alarm_name, raised_at, cleared_at, if(alarm_name = 'high_orders_volume', 'LOW', 'HIGH') AS severity
    FROM ({THRESHOLD_EPISODES})
    UNION ALL SELECT service, 'user_login_anomaly', raised_at, cleared_at, 'MEDIUM' FROM ({LOGIN_ANOMALY_EPISODES})
    UNION ALL SELECT service, 'service_degraded', raised_at, cleared_at, 'HIGH' FROM ({DEGRADED_EPISODES})"""
