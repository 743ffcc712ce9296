"""Reference DuckDB queries that compute the expected metric results from the input tables."""

SERIES_POINTS = """
    SELECT *, coalesce(array_to_string([d.name || '=' || d.value FOR d IN list_sort(dims)], ','), '') AS dims_text
    FROM metric_points"""

PERIOD_STATISTICS = f"""
    SELECT metric_namespace, metric_name, dims_text, period_s,
           time_bucket(to_seconds(period_s), ts, TIMESTAMP '1970-01-01') AS period_start,
           count(*) AS sample_count, sum(metric_value) AS sum_value, avg(metric_value) AS avg_value,
           min(metric_value) AS min_value, max(metric_value) AS max_value
    FROM ({SERIES_POINTS}), (VALUES (60), (120), (300)) periods(period_s)
    GROUP BY ALL"""

MINUTE_STATISTICS = (
    f"SELECT * EXCLUDE (period_s) FROM ({PERIOD_STATISTICS}) WHERE period_s = 60"
)

PERIOD_CALENDAR = f"""
    WITH filled AS (SELECT * FROM ({PERIOD_STATISTICS}) WHERE period_s = 300),
    calendar AS (
        SELECT metric_namespace, metric_name, dims_text,
               unnest(generate_series(min(period_start), max(period_start), INTERVAL 5 MINUTE)) AS period_start
        FROM filled GROUP BY metric_namespace, metric_name, dims_text)
    SELECT calendar.*, coalesce(filled.sample_count, 0) AS sample_count, sum_value,
           date_diff('minute', max(filled.period_start) OVER series, calendar.period_start) // 5 AS missing_run
    FROM calendar LEFT JOIN filled USING (metric_namespace, metric_name, dims_text, period_start)
    WINDOW series AS (PARTITION BY metric_namespace, metric_name, dims_text ORDER BY calendar.period_start)"""

CATALOG = """
    SELECT metric_namespace, metric_name, count(DISTINCT list_sort(coalesce(dims, []))) AS series_count,
           coalesce(array_to_string(list_sort(list_distinct(flatten(list([d.name FOR d IN dims])))), ','), '')
               AS dimension_names,
           count(*) AS sample_count, min(ts) AS first_ts, max(ts) AS last_ts
    FROM metric_points GROUP BY metric_namespace, metric_name"""

TAIL_PERCENTILES = f"""
    SELECT metric_name, dims_text, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start, 90 AS percentile,
           count(*) AS sample_count, quantile_cont(metric_value, 0.9) AS percentile_value
    FROM ({SERIES_POINTS}) WHERE metric_namespace = 'Cloud/Function' AND metric_name = 'Duration' GROUP BY ALL
    UNION ALL
    SELECT metric_name, dims_text, date_trunc('minute', ts), 99, count(*), quantile_cont(metric_value, 0.99)
    FROM ({SERIES_POINTS}) WHERE metric_namespace = 'Cloud/LoadBalancer' AND metric_name = 'TargetResponseTime'
    GROUP BY ALL"""
