"""DuckDB reference queries that compute the expected scaling results from the input tables."""

TARGET_GROUP_MINUTES = """
    SELECT map_from_entries(dims)['TargetGroup'] AS target_group, date_trunc('minute', ts) AS period_start,
           sum(metric_value) FILTER (metric_name = 'RequestCount') AS requests,
           avg(metric_value) FILTER (metric_name = 'HealthyHostCount') AS healthy_hosts,
           avg(metric_value) FILTER (metric_name = 'UnHealthyHostCount') AS unhealthy_hosts,
           avg(metric_value) FILTER (metric_name = 'TargetResponseTime') AS avg_response_s,
           requests / nullif(healthy_hosts, 0) AS requests_per_target
    FROM metric_points
    WHERE metric_namespace = 'Cloud/LoadBalancer' AND target_group IS NOT NULL
      AND metric_name IN ('RequestCount', 'HealthyHostCount', 'UnHealthyHostCount', 'TargetResponseTime')
    GROUP BY target_group, period_start"""

STEP_DECISIONS = f"""
    SELECT target_group, decided_at, load, adjustment,
           least(greatest(ceil(healthy_hosts) + adjustment,
                          if(isodow(decided_at) <= 5 AND hour(decided_at) BETWEEN 7 AND 16, 2, 1)), 4)::INT
               AS proposed_capacity
    FROM (
        SELECT *, period_start + INTERVAL 1 MINUTE AS decided_at, CASE
            WHEN count(*) FILTER (load > 100) OVER (minutes RANGE INTERVAL 1 MINUTE PRECEDING) = 2
                THEN if(load >= 200, 2, 1)
            WHEN count(*) FILTER (load < 20) OVER (minutes RANGE INTERVAL 4 MINUTE PRECEDING) = 5 THEN -1
            END AS adjustment
        FROM (SELECT *, round(requests_per_target, 6) AS load FROM ({TARGET_GROUP_MINUTES}))
        WINDOW minutes AS (PARTITION BY target_group ORDER BY period_start))
    WHERE adjustment IS NOT NULL"""

_GROUP_MINUTES = """
    SELECT metric_namespace, metric_name, map_from_entries(dims)['AutoScalingGroupName'] AS group_name,
           date_trunc('minute', ts) AS period_start, avg(metric_value) AS mean
    FROM metric_points WHERE group_name IS NOT NULL GROUP BY ALL"""

SCHEDULE_BOUNDS = f"""
    SELECT group_name, period_start,
           if(isodow(period_start) <= 5 AND hour(period_start) BETWEEN 7 AND 16, 'business_hours', 'after_hours')
               AS schedule_name,
           if(schedule_name = 'business_hours', 2, 1) AS min_size, 4 AS max_size, mean AS desired,
           least(greatest(mean, min_size), 4) AS clamped,
           CASE WHEN mean < min_size THEN 'below' WHEN mean > 4 THEN 'above' ELSE 'within' END AS standing
    FROM ({_GROUP_MINUTES}) WHERE metric_namespace = 'Cloud/Scaling' AND metric_name = 'GroupDesiredCapacity'"""

CPU_DEVIATION = f"""
    SELECT group_name, count(*) AS minutes, avg(mean) AS mean_cpu, avg(abs(mean - 50)) AS mean_abs_deviation,
           avg((round(mean, 6) > 50)::INT) AS over_share, avg((round(mean, 6) < 50)::INT) AS under_share
    FROM ({_GROUP_MINUTES}) WHERE metric_namespace = 'Cloud/Compute' AND metric_name = 'CPUUtilization'
    GROUP BY group_name"""

TRACKING_DECISIONS = f"""
    SELECT *, least(greatest(ceil(round(in_service * cpu / 50, 6)),
                             if(isodow(decided_at) <= 5 AND hour(decided_at) BETWEEN 7 AND 16, 2, 1)), 4)::INT
                  AS proposed_capacity
    FROM (
        SELECT group_name, period_start + INTERVAL 1 MINUTE AS decided_at,
               max(mean) FILTER (metric_namespace = 'Cloud/Compute' AND metric_name = 'CPUUtilization') AS cpu,
               max(mean) FILTER (metric_namespace = 'Cloud/Scaling' AND metric_name = 'GroupInServiceInstances')
                   AS in_service
        FROM ({_GROUP_MINUTES}) GROUP BY ALL)
    WHERE cpu IS NOT NULL AND in_service IS NOT NULL"""

COOLDOWN_DECISIONS = """
    WITH RECURSIVE request AS (
        SELECT DISTINCT event_id, resource_id AS group_name, ts FROM audit_events
        WHERE action_name = 'autoscaling:ExecutePolicy' AND resource_id IS NOT NULL),
    taken AS (
        SELECT group_name, min({'ts': ts, 'id': event_id}) AS event FROM request GROUP BY group_name
        UNION ALL
        SELECT group_name, min({'ts': ts, 'id': event_id}) FROM taken JOIN request USING (group_name)
        WHERE ts >= event.ts + INTERVAL 300 SECOND GROUP BY group_name)
    SELECT r.*, t.id = r.event_id AS accepted, nullif(t.id, r.event_id) AS blocked_by
    FROM request r ASOF JOIN (SELECT group_name, event.* FROM taken) t
        ON t.group_name = r.group_name AND t.ts <= r.ts"""

_ACTIVITIES = """
    SELECT DISTINCT resource_id AS group_name, event_id, ts, action_name, status_text, detail FROM audit_events
    WHERE resource_id IS NOT NULL
      AND regexp_full_match(action_name, 'autoscaling:EC2_INSTANCE_(LAUNCH|TERMINATE)(_ERROR)?')"""

RECENT_ACTIVITIES = f"""
    SELECT group_name, (row_number() OVER (PARTITION BY group_name ORDER BY ts DESC, event_id DESC))::INT AS position,
           event_id, ts, action_name, status_text, detail
    FROM ({_ACTIVITIES}) QUALIFY position <= 5"""

ACTIVITY_COUNTS = f"""
    SELECT group_name, split_part(action_name, ':', 2) AS kind, coalesce(status_text, 'N/A') AS status,
           count(*) AS activities, min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({_ACTIVITIES}) GROUP BY ALL"""

HEALTH_CHANGES = """
    WITH checks AS (
        SELECT map_from_entries(dims)['TargetGroup'] AS target_group, map_from_entries(dims)['Target'] AS target, ts,
               if(bool_and(metric_value = 200), 'healthy', 'unhealthy') AS new_state
        FROM metric_points
        WHERE metric_namespace = 'Cloud/LoadBalancer' AND metric_name = 'HealthCheckStatus'
          AND target_group IS NOT NULL AND target IS NOT NULL
        GROUP BY ALL),
    confirmed AS (
        SELECT * FROM checks WINDOW w AS (PARTITION BY target_group, target ORDER BY ts)
        QUALIFY new_state = lag(new_state) OVER w AND new_state = lag(new_state, 2) OVER w)
    SELECT target_group, target, ts AS changed_at,
           lag(new_state, 1, 'initial') OVER (PARTITION BY target_group, target ORDER BY ts) AS old_state, new_state
    FROM confirmed QUALIFY old_state != new_state"""

GROUP_STATUS = """
    SELECT resource_id AS group_name,
           TRY_CAST(regexp_extract(attr['min_size'], '^[0-9]{1,9}$') AS INT) AS min_size,
           TRY_CAST(regexp_extract(attr['max_size'], '^[0-9]{1,9}$') AS INT) AS max_size,
           TRY_CAST(regexp_extract(attr['desired_capacity'], '^[0-9]{1,9}$') AS INT) AS desired_capacity,
           attr['health_check_type'] AS health_check_type, len(instances)::INT AS instance_count,
           len([1 FOR i IN instances IF (i ->> 'LifecycleState') = 'InService'])::INT AS in_service,
           len([1 FOR i IN instances IF (i ->> 'HealthStatus') = 'Healthy'])::INT AS healthy,
           coalesce(array_to_string([
               concat_ws('|', coalesce(i ->> 'InstanceId', 'N/A'), coalesce(i ->> 'AvailabilityZone', 'N/A'),
                         coalesce(i ->> 'LifecycleState', 'N/A'), coalesce(i ->> 'HealthStatus', 'N/A'))
               FOR i IN instances], ','), '') AS instance_list
    FROM (
        SELECT resource_id, map_from_entries(attrs) AS attr,
               json_extract(coalesce(attr['instances'], '[]'), '$[*]') AS instances
        FROM resource_states WHERE side = 'actual' AND resource_type = 'scaling_group')"""

CAPACITY_SHORTFALLS = """
    WITH measured AS (
        SELECT map_from_entries(dims)['AutoScalingGroupName'] AS group_name, date_trunc('minute', ts) AS minute,
               avg(metric_value) FILTER (metric_name = 'GroupDesiredCapacity')
                   - avg(metric_value) FILTER (metric_name = 'GroupInServiceInstances') AS shortfall
        FROM metric_points WHERE metric_namespace = 'Cloud/Scaling' AND group_name IS NOT NULL
        GROUP BY group_name, minute HAVING shortfall IS NOT NULL),
    runs AS (
        SELECT group_name, min(minute) AS started_at, max(minute) + INTERVAL 1 MINUTE AS ended_at, count(*) AS minutes,
               max(shortfall) AS peak_shortfall, sum(shortfall) AS missing_instance_minutes
        FROM (
            SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY group_name ORDER BY minute)) AS run
            FROM measured WHERE round(shortfall, 6) > 0)
        GROUP BY group_name, run)
    SELECT runs.*, minute IS NOT NULL AS recovered
    FROM runs LEFT JOIN measured ON measured.group_name = runs.group_name AND minute = ended_at"""

MINUTES_OUTSIDE_SCHEDULE = f"""
    WITH minutes AS ({SCHEDULE_BOUNDS}),
    clock AS (
        SELECT DISTINCT unnest(range(day - INTERVAL 4 DAY, day + INTERVAL 5 DAY, INTERVAL 1 MINUTE)) AS fired_at
        FROM (SELECT DISTINCT date_trunc('day', period_start) AS day FROM minutes)),
    fired AS (
        SELECT fired_at, CASE
            WHEN minute(fired_at) % 20 = 0 AND hour(fired_at) IN (9, 16, 17)
                 AND (day(fired_at) IN (4, 15) OR isodow(fired_at) = 3) THEN 3
            WHEN isodow(fired_at) <= 5 AND fired_at::TIME = '07:00' THEN 2
            WHEN isodow(fired_at) <= 5 AND fired_at::TIME = '17:00' THEN 1 END AS least
        FROM clock WHERE least IS NOT NULL),
    spans AS (SELECT *, if(least = 3, 6, 4) AS most, lead(fired_at) OVER (ORDER BY fired_at) AS ends_at FROM fired)
    SELECT group_name, fired_at, ends_at, ['after_hours', 'business_hours', 'batch'][least] AS action_name,
           least AS min_size, most AS max_size, count(*) AS minutes,
           count(*) FILTER (round(desired, 6) < least) AS minutes_below,
           count(*) FILTER (round(desired, 6) > most) AS minutes_above
    FROM minutes ASOF JOIN spans ON period_start >= fired_at GROUP BY ALL"""
