"""DuckDB reference queries that compute the expected governance results from the input tables."""

_OBSERVED_RESOURCES = "(SELECT *, map_from_entries(attrs) AS attr FROM resource_states WHERE side = 'actual')"

DRIFT = """
    WITH sides AS (SELECT resource_id, count(*) AS sides, min(side) AS only_side FROM resource_states GROUP BY ALL),
    fields AS (
        SELECT resource_id, side, 'attrs.' || pair.name AS field, pair.value, 1 AS weight
        FROM resource_states, unnest(attrs) pairs(pair)
        UNION ALL
        SELECT resource_id, side, 'tags.' || pair.name, pair.value, 1 FROM resource_states, unnest(tags) pairs(pair)
        UNION ALL
        SELECT resource_id, side, 'tags.' || pair.name, pair.value, 0
        FROM resource_states, unnest(default_tags) pairs(pair) WHERE side = 'desired')
    SELECT resource_id, field, 'changed' AS drift, arg_max(value, weight) FILTER (side = 'desired') AS desired_value,
           max(value) FILTER (side = 'actual') AS actual_value
    FROM fields JOIN sides USING (resource_id) WHERE sides = 2 GROUP BY resource_id, field
    HAVING desired_value IS DISTINCT FROM actual_value AND (desired_value IS NOT NULL OR field LIKE 'tags.%')
    UNION ALL
    SELECT resource_id, '', if(only_side = 'desired', 'missing', 'unmanaged'), NULL, NULL FROM sides WHERE sides = 1"""

INDEX_STATUS = f"""
    SELECT resource_id, len(indexes)::INT AS index_count,
           coalesce([(i ->> 'IndexStatus') FOR i IN indexes IF (i ->> 'IndexName') = 'PriceIndex'][1], 'N/A')
               AS index_status,
           index_status = 'ACTIVE' AS ready
    FROM (
        SELECT resource_id, json_extract(coalesce(attr['indexes'], '[]'), '$[*]') AS indexes
        FROM {_OBSERVED_RESOURCES} WHERE resource_type = 'doc_table')"""

ENCRYPTION_LISTING = f"""
    SELECT resource_id AS secret_id, account_id, coalesce(nullif(attr['kms_key_id'], ''), 'default') AS kms_key_id,
           coalesce(attr['kms_key_id'] != '', false) AS own_key
    FROM {_OBSERVED_RESOURCES} WHERE resource_type = 'secret' AND contains(resource_id, 'prod')"""

PURGE_STATS = f"""
    SELECT secret_id, CASE WHEN purge_at IS NULL THEN 'active'
                           WHEN purge_at <= TIMESTAMP '2025-03-19 09:20:00' THEN 'purged' ELSE 'pending' END AS state,
           purge_at, if(state = 'purged', 0, count(version_id)) AS versions_kept,
           count(version_id) - versions_kept AS versions_purged
    FROM (
        SELECT resource_id AS secret_id,
               make_timestamp(TRY_CAST(regexp_extract(attr['deleted_epoch'], '^[0-9]{{1,10}}$') AS BIGINT) * 1000000)
                   + INTERVAL 7 DAY AS purge_at
        FROM {_OBSERVED_RESOURCES} WHERE resource_type = 'secret')
    LEFT JOIN secret_versions USING (secret_id) GROUP BY secret_id, purge_at"""


def _matches_any_sql(text_expr: str, field: str, normalize_fn: str = "") -> str:
    patterns = f"if(json_type(s, '$.{field}') = 'ARRAY', s ->> '$.{field}[*]', [s ->> '$.{field}'])"
    regex = rf"replace(regexp_escape({normalize_fn}(pattern)), '\*', '.*')"
    return f"list_bool_or([regexp_full_match({normalize_fn}({text_expr}), {regex}, 's') FOR pattern IN {patterns}])"


def _policy_condition_sql(column: str, key: str) -> str:
    required, excluded = (
        f"""(s ->> '$.Condition.{operator}."{key}"')"""
        for operator in ("StringEquals", "StringNotEquals")
    )
    return f"({required} IS NULL OR {required} = {column}) AND coalesce({excluded} != {column}, true)"


def _access_decisions_sql(attempts_sql: str) -> str:
    return f"""
    WITH attempt AS ({attempts_sql}),
    policy AS (
        SELECT resource_id AS owner, resource_type, unnest(json_extract(attr['policy'], '$.Statement[*]')) AS s
        FROM {_OBSERVED_RESOURCES} WHERE resource_type IN ('role', 'secret')),
    applying AS (
        SELECT event_id, s ->> 'Effect' AS effect
        FROM (
            FROM attempt JOIN policy ON resource_type = 'role' AND owner = principal_id
            UNION ALL FROM attempt JOIN policy ON resource_type = 'secret' AND owner = resource_id)
        WHERE {_matches_any_sql("action_name", "Action", "lower")} AND {_matches_any_sql("coalesce(resource_id, '')", "Resource")}
          AND {_policy_condition_sql("region_name", "aws:RequestedRegion")} AND {_policy_condition_sql("principal_account", "aws:PrincipalAccount")})
    SELECT event_id, CASE WHEN bool_or(effect = 'Deny') THEN 'explicit_deny'
                          WHEN bool_or(effect = 'Allow') THEN 'allow' ELSE 'default_deny' END AS decision,
           (count(*) FILTER (effect = 'Allow'))::INT AS allow_statements,
           (count(*) FILTER (effect = 'Deny'))::INT AS deny_statements
    FROM attempt LEFT JOIN applying USING (event_id) GROUP BY event_id"""


_ATTEMPTS = "SELECT DISTINCT * FROM audit_events WHERE starts_with(action_name, 'secretsmanager:')"

ACCESS_DECISIONS = _access_decisions_sql(_ATTEMPTS)

GRANT_REVIEW = f"""
    WITH conceivable AS MATERIALIZED (
        SELECT row_number() OVER () AS event_id, r.account_id AS principal_account, r.resource_id AS principal_id,
               s.resource_id, 'secretsmanager:' || call AS action_name, 'xa-central-1' AS region_name
        FROM {_OBSERVED_RESOURCES} r JOIN {_OBSERVED_RESOURCES} s USING (account_id),
             unnest(['GetSecretValue', 'DescribeSecret', 'PutSecretValue', 'DeleteSecret']) calls(call)
        WHERE r.resource_type = 'role' AND s.resource_type = 'secret'),
    granted AS (FROM conceivable JOIN ({_access_decisions_sql("FROM conceivable")}) USING (event_id) WHERE decision = 'allow'),
    allowed AS (FROM ({_ATTEMPTS}) JOIN ({ACCESS_DECISIONS}) USING (event_id) WHERE decision = 'allow')
    SELECT g.principal_account AS account_id, g.principal_id AS role_id, g.resource_id AS secret_id, g.action_name,
           count(a.event_id) AS uses, max(a.ts) AS last_used_at
    FROM granted g LEFT JOIN allowed a
        ON a.principal_id = g.principal_id AND a.resource_id = g.resource_id
       AND lower(a.action_name) = lower(g.action_name)
    GROUP BY ALL"""

CREDENTIAL_FINDINGS = r"""
    SELECT source, count(*) AS doc_count, count(*) FILTER (len(hits) > 0) AS matching_docs,
           coalesce(sum(len(hits)), 0)::BIGINT AS matching_lines, coalesce(sum(list_sum(hits)), 0)::BIGINT AS findings,
           min(doc_id) FILTER (len(hits) > 0) AS first_doc_id
    FROM (
        SELECT doc_id, source, [n FOR n IN [
            len(regexp_extract_all(line, '(?:password|api_key|secret|token)[ \t]*[=:][ \t]*"[!#-~]{8,}"'))
            FOR line IN string_split(lowered, chr(10))] IF n > 0] AS hits
        FROM (
            SELECT *, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
            FROM documents))
    GROUP BY source"""

LOG_LEAKS = """
    WITH version AS (
        SELECT secret_id, CASE WHEN json_valid(payload) THEN payload END AS j,
               row_number() OVER (PARTITION BY secret_id ORDER BY created_at DESC, version_id DESC) = 1 AS is_latest
        FROM secret_versions),
    held AS (
        SELECT secret_id, j ->> path AS value, bool_or(is_latest) AS still_current
        FROM version, unnest(['$.password', '$.api_key', '$.jwt_secret', '$.session_secret']) paths(path)
        WHERE json_type(j, path) = 'VARCHAR' GROUP BY ALL)
    SELECT DISTINCT event_id, secret_id, 'sha256-' || left(sha256(value), 8) AS fingerprint,
           log_group, ts, still_current
    FROM (SELECT *, unnest(regexp_extract_all(message, '[A-Za-z0-9_-]+')) AS value FROM function_logs)
    JOIN held USING (value)"""

_CREDENTIAL_FIELDS = "['password', 'api_key', 'private_key', 'jwt_secret', 'encryption_key', 'session_secret']"

CREDENTIAL_OCCURRENCES = f"""
    WITH held AS (
        SELECT version_id, member_name, secret_id, j ->> member_name AS value
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM secret_versions),
             unnest({_CREDENTIAL_FIELDS}) members(member_name)
        WHERE json_type(j, '$.' || member_name) = 'VARCHAR' AND value != ''),
    seen AS (
        SELECT held.*, event_id, log_group, ts,
               len([place FOR place IN range(1, length(message) + 1) IF substr(message, place, length(value)) = value])
                   AS places
        FROM held LEFT JOIN (SELECT DISTINCT * FROM function_logs) ON contains(message, value))
    SELECT version_id, member_name, secret_id, coalesce(sum(places), 0)::BIGINT AS occurrences,
           count(event_id) AS matching_lines, count(DISTINCT log_group) AS matching_groups,
           min(ts) AS first_seen_at, max(ts) AS last_seen_at
    FROM seen GROUP BY ALL"""

ROTATION_STATUS = f"""
    WITH held AS (
        SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM secret_versions
        WHERE payload IS NOT NULL AND created_at <= TIMESTAMP '2025-04-12'),
    listed AS (
        SELECT *, to_json(if(json_type(j) = 'OBJECT',
            [if(json_type(j, '$.' || name) = 'VARCHAR', j ->> name, NULL) FOR name IN {_CREDENTIAL_FIELDS}],
            [payload]))::VARCHAR AS credentials
        FROM held),
    compared AS (
        SELECT *, lag(credentials) OVER (PARTITION BY secret_id ORDER BY created_at, version_id) AS before FROM listed)
    SELECT resource_id AS secret_id, account_id, count(*) FILTER (credentials != before) AS rotations,
           coalesce(max(created_at) FILTER (credentials != before), min(created_at)) AS changed_at,
           changed_at + INTERVAL 30 DAY AS due_at,
           CASE WHEN due_at IS NULL THEN 'unknown' WHEN due_at < TIMESTAMP '2025-04-12' THEN 'overdue' ELSE 'fresh' END
               AS status
    FROM {_OBSERVED_RESOURCES} LEFT JOIN compared ON compared.secret_id = resource_id
    WHERE resource_type = 'secret' AND NOT regexp_full_match(coalesce(attr['deleted_epoch'], ''), '[0-9]{{1,10}}')
    GROUP BY resource_id, account_id"""
