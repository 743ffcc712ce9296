"""DuckDB reference queries that compute the expected alarm results from the input tables."""

_METRIC_JOIN_CONDITION = """
    p.metric_namespace = a.metric_namespace AND p.metric_name = a.metric_name
    AND list_has_all(coalesce(p.dims, []), coalesce(a.dims, []))"""

# Evaluate every period up to `evaluation_periods` after an alarm's last data point; its state is constant after that.
_HISTORY = """
    WITH alarms AS (
        SELECT * FROM {rules}
        WHERE kind = 'metric' AND statistic IS NOT NULL AND period_s IS NOT NULL AND comparison IS NOT NULL
          AND threshold IS NOT NULL AND evaluation_periods IS NOT NULL),
    periods AS (
        SELECT alarm_name, floor(epoch(ts) / period_s)::BIGINT AS period, round(CASE statistic
                   WHEN 'Sum' THEN sum(metric_value) WHEN 'Average' THEN avg(metric_value)
                   WHEN 'Minimum' THEN min(metric_value) WHEN 'Maximum' THEN max(metric_value)
                   ELSE count(*) END, 6) AS value
        FROM alarms a JOIN metric_points p ON {feeds}
        GROUP BY alarm_name, statistic, period),
    calendar AS (
        SELECT alarm_name, unnest(generate_series(min(period), max(period) + max(evaluation_periods))) AS period
        FROM periods JOIN alarms USING (alarm_name) GROUP BY alarm_name),
    windows AS (
        SELECT alarm_name, period, period_s, evaluation_periods, treat_missing, count(*) OVER recent AS seen,
               count(value) OVER recent AS present,
               count(*) FILTER (CASE comparison
                   WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold
                   WHEN '<' THEN value < threshold ELSE value <= threshold END) OVER recent AS breaching
        FROM calendar JOIN alarms USING (alarm_name) LEFT JOIN periods USING (alarm_name, period)
        WINDOW recent AS (PARTITION BY alarm_name ORDER BY period ROWS evaluation_periods - 1 PRECEDING)),
    states AS (
        SELECT alarm_name, make_timestamp((period + 1) * period_s * 1000000) AS changed_at, CASE
                   WHEN treat_missing = 'notBreaching' THEN if(breaching = evaluation_periods, 'ALARM', 'OK')
                   WHEN present = 0 THEN 'INSUFFICIENT_DATA'
                   WHEN breaching = present THEN 'ALARM' ELSE 'OK' END AS new_state
        FROM windows
        WHERE seen = evaluation_periods AND period * period_s <= (SELECT epoch(max(ts)) FROM metric_points))
    SELECT alarm_name, changed_at,
           lag(new_state, 1, 'INSUFFICIENT_DATA') OVER (PARTITION BY alarm_name ORDER BY changed_at) AS old_state,
           new_state
    FROM states QUALIFY old_state != new_state"""

STATE_HISTORY = _HISTORY.format(rules="alarm_rules", feeds=_METRIC_JOIN_CONDITION)

EXACT_MATCH_HISTORY = _HISTORY.format(
    rules="alarm_rules",
    feeds=f"{_METRIC_JOIN_CONDITION} AND len(coalesce(p.dims, [])) = len(coalesce(a.dims, []))",
)

_TIMEOUT_RULES = """(
    SELECT resource_id || '-near-timeout' AS alarm_name, 'metric' AS kind, 'Cloud/Function' AS metric_namespace,
           'Duration' AS metric_name, [{'name': 'FunctionName', 'value': resource_id}] AS dims, 'Maximum' AS statistic,
           300 AS period_s, '>' AS comparison, 1 AS evaluation_periods, 'notBreaching' AS treat_missing,
           800 * coalesce(TRY_CAST(regexp_extract(map_from_entries(attrs)['timeout'], '^[0-9]{1,5}$') AS INT), 60)
               AS threshold
    FROM resource_states WHERE side = 'actual' AND resource_type = 'function')"""

TIMEOUT_ALARM_HISTORY = _HISTORY.format(
    rules=_TIMEOUT_RULES, feeds=_METRIC_JOIN_CONDITION
)

NOTIFICATIONS = f"""
    SELECT DISTINCT alarm_name, changed_at, target, old_state, new_state, severity
    FROM ({STATE_HISTORY}) JOIN alarm_rules USING (alarm_name),
         unnest(CASE new_state WHEN 'ALARM' THEN alarm_actions WHEN 'OK' THEN ok_actions END) targets(target)
    WHERE target IS NOT NULL"""

STATUS_BOARD = f"""
    SELECT *, count(*) OVER (PARTITION BY state) AS alarms_in_state
    FROM (
        SELECT alarm_name, metric_name, threshold,
               coalesce(arg_max(new_state, changed_at), if(treat_missing = 'notBreaching', 'OK', 'INSUFFICIENT_DATA'))
                   AS state,
               max(changed_at) AS state_since, count(*) FILTER (new_state = 'ALARM') AS times_raised
        FROM alarm_rules LEFT JOIN ({STATE_HISTORY}) USING (alarm_name)
        WHERE kind = 'metric' GROUP BY alarm_name, metric_name, threshold, treat_missing)"""

OVERRIDE_SPANS = f"""
    WITH history AS ({STATE_HISTORY}),
    overrides AS (
        SELECT event_id, alarm_name, ts AS forced_at, status_text AS forced_state, detail AS reason,
               time_bucket(to_seconds(period_s), ts, TIMESTAMP '1970-01-01') + to_seconds(period_s) AS evaluated_at,
               least(evaluated_at, lead(ts) OVER alarm) AS ends_at, lead(status_text) OVER alarm AS next_forced
        FROM (SELECT DISTINCT * FROM audit_events) JOIN alarm_rules ON alarm_name = resource_id
        WHERE action_name = 'monitoring:SetAlarmState' AND status_text IN ('OK', 'ALARM', 'INSUFFICIENT_DATA')
          AND kind = 'metric' AND period_s IS NOT NULL
        WINDOW alarm AS (PARTITION BY alarm_name ORDER BY ts, event_id))
    SELECT event_id, o.alarm_name, forced_at, forced_state, reason, ends_at,
           coalesce(covered.new_state, 'INSUFFICIENT_DATA') AS computed_state,
           if(ends_at < evaluated_at, next_forced, coalesce(resumed.new_state, 'INSUFFICIENT_DATA')) AS next_state
    FROM overrides o
    ASOF LEFT JOIN history covered ON covered.alarm_name = o.alarm_name AND covered.changed_at <= forced_at
    ASOF LEFT JOIN history resumed ON resumed.alarm_name = o.alarm_name AND resumed.changed_at <= ends_at"""

DIMENSION_AUDIT = f"""
    SELECT alarm_name, count(metric_value) AS rollup_samples, count(metric_value) FILTER (is_exact) AS exact_samples,
           count(DISTINCT series) FILTER (metric_value IS NOT NULL) AS rollup_series,
           sum(metric_value) AS rollup_sum, sum(metric_value) FILTER (is_exact) AS exact_sum,
           CASE WHEN rollup_samples = 0 THEN 'no_data' WHEN exact_samples = 0 THEN 'rollup_only'
                WHEN exact_samples = rollup_samples THEN 'exact' ELSE 'mixed' END AS verdict
    FROM (
        SELECT alarm_name, metric_value, list_sort(coalesce(p.dims, [])) AS series,
               len(coalesce(p.dims, [])) = len(coalesce(a.dims, [])) AS is_exact
        FROM alarm_rules a LEFT JOIN metric_points p ON {_METRIC_JOIN_CONDITION} WHERE kind = 'metric')
    GROUP BY alarm_name"""


def _service_history_sql(
    period_s: int,
    metrics: str,
    value_expr: str,
    breach_condition: str,
    periods: int = 1,
) -> str:
    """Build a per-service state history query. It evaluates `periods` past the last point, after which state is OK."""
    return f"""
    WITH valued AS (
        SELECT map_from_entries(dims)['Service'] AS service, floor(epoch(ts) / {period_s})::BIGINT AS period,
               {value_expr} AS value
        FROM metric_points WHERE metric_namespace = 'Custom/App' AND metric_name IN ({metrics}) AND service IS NOT NULL
        GROUP BY service, period),
    judged AS (
        SELECT *, {breach_condition} AS breaches FROM valued
        WINDOW days AS (
            PARTITION BY service, period % 24 ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    calendar AS (
        SELECT service, min(period) AS first, unnest(generate_series(min(period), max(period) + {periods})) AS period
        FROM valued GROUP BY service),
    states AS (
        SELECT *, if(count(*) FILTER (breaches) OVER recent = {periods}, 'ALARM', 'OK') AS new_state
        FROM calendar LEFT JOIN judged USING (service, period)
        WHERE period * {period_s} <= (SELECT epoch(max(ts)) FROM metric_points)
        WINDOW recent AS (PARTITION BY service ORDER BY period ROWS {periods - 1} PRECEDING)
        QUALIFY period >= first + {periods - 1})
    SELECT service, make_timestamp((period + 1) * {period_s} * 1000000) AS changed_at,
           lag(new_state, 1, 'INSUFFICIENT_DATA') OVER (PARTITION BY service ORDER BY period) AS old_state,
           new_state, value
    FROM states QUALIFY old_state != new_state"""


_SERVICE_HISTORIES = {
    "high_error_count": _service_history_sql(
        120, "'ErrorCount'", "sum(metric_value)", "round(value, 6) >= 5"
    ),
    "high_orders_volume": _service_history_sql(
        300, "'OrdersCount'", "sum(metric_value)", "round(value, 6) > 40"
    ),
    "high_error_rate": _service_history_sql(
        60,
        "'ErrorCount', 'RequestLatencyMs'",
        """sum(metric_value) FILTER (metric_name = 'ErrorCount')
           / nullif(count(*) FILTER (metric_name = 'RequestLatencyMs'), 0) * 100""",
        "round(value, 6) > 10",
    ),
    "user_login_anomaly": _service_history_sql(
        3600,
        "'UserLoginCount'",
        "sum(metric_value)",
        "count(*) OVER days >= 5 AND abs(value - avg(value) OVER days) > 2 * stddev_samp(value) OVER days + 0.000001",
        periods=3,
    ),
}

ERROR_RATE_HISTORY = f"SELECT * RENAME (value AS expression_value) FROM ({_SERVICE_HISTORIES['high_error_rate']})"

LOGIN_BAND_HISTORY = f"SELECT * RENAME (value AS logins) FROM ({_SERVICE_HISTORIES['user_login_anomaly']})"

_SERVICE_CHANGES = " UNION ALL ".join(
    f"SELECT service, '{name}' AS alarm_name, changed_at, new_state FROM ({history})"
    for name, history in _SERVICE_HISTORIES.items()
)


def _service_composite_sql(composite_name: str, input_alarm: str, operator: str) -> str:
    def in_alarm_sql(alarm: str) -> str:
        latest_state = f"last(if(alarm_name = '{alarm}', new_state, NULL) IGNORE NULLS) OVER so_far"
        return f"coalesce({latest_state} = 'ALARM', false)"

    return f"""
        SELECT service, '{composite_name}', changed_at,
               if({in_alarm_sql(input_alarm)} {operator} {in_alarm_sql("user_login_anomaly")}, 'ALARM', 'OK')
        FROM changes WHERE alarm_name IN ('{input_alarm}', 'user_login_anomaly')
        WINDOW so_far AS (PARTITION BY service ORDER BY changed_at)"""


MONITOR_HISTORY = f"""
    WITH changes AS MATERIALIZED ({_SERVICE_CHANGES})
    SELECT service, alarm_name, changed_at,
           lag(new_state, 1, 'INSUFFICIENT_DATA') OVER (PARTITION BY service, alarm_name ORDER BY changed_at)
               AS old_state,
           new_state,
           CASE alarm_name WHEN 'high_orders_volume' THEN 'LOW' WHEN 'user_login_anomaly' THEN 'MEDIUM' ELSE 'HIGH' END
               AS severity
    FROM (
        FROM changes UNION {_service_composite_sql("service_degraded", "high_error_count", "AND")}
        UNION {_service_composite_sql("service_attention", "high_error_rate", "OR")})
    QUALIFY old_state != new_state"""
