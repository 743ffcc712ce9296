"""Reference DuckDB queries that compute the expected network results from the input tables."""

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(\.{_OCTET}){{3}}"


def _ip_to_number_sql(address: str) -> str:
    """Build SQL that converts an IPv4 address, or the first address of a CIDR block, to an integer."""
    octets = (
        f"TRY_CAST(split_part(split_part({address}, '/', 1), '.', {n}) AS BIGINT)"
        for n in (1, 2, 3, 4)
    )
    return "({} * 16777216 + {} * 65536 + {} * 256 + {})".format(*octets)


def _cidr_bounds_sql(cidr: str) -> str:
    return f"{_ip_to_number_sql(cidr)} AS lo, lo + (1::BIGINT << (32 - split_part({cidr}, '/', 2)::INT)) - 1 AS hi"


def _fits(direction: str, protocol: str, port: str) -> str:
    return f"""r.direction = {direction} AND r.protocol IN (-1, {protocol})
        AND (r.from_port IS NULL OR {port} BETWEEN r.from_port AND r.to_port)"""


def _acl_action_sql(
    subnet: str, direction: str, protocol: str, port: str, peer: str
) -> str:
    return f"""coalesce((
        SELECT arg_min(r.action, r.rule_no) FROM acl r
        WHERE r.subnet_id = {subnet} AND {_fits(direction, protocol, port)}
          AND {peer} BETWEEN r.lo AND r.hi), 'deny')"""


def _allowing_group_sql(
    interface: str, direction: str, protocol: str, port: str, peer: str
) -> str:
    return f"""(
        SELECT min(r.group_id) FROM admitted r
        WHERE r.interface_id = {interface} AND {_fits(direction, protocol, port)} AND {peer} BETWEEN r.lo AND r.hi)"""


_TIMED_RECORDS = """
    SELECT event_id, f[1]::INT AS version, f[2] AS account_id, f[3] AS interface_id, f[4] AS src_addr,
           f[5] AS dst_addr, f[6]::INT AS src_port, f[7]::INT AS dst_port, f[8]::INT AS protocol,
           f[9]::BIGINT AS packets, f[10]::BIGINT AS bytes, make_timestamp(f[11]::BIGINT * 1000000) AS start_at,
           make_timestamp(f[12]::BIGINT * 1000000) AS end_at, f[13] AS action, f[14] AS log_status, ts
    FROM (
        WITH valid AS MATERIALIZED (
            SELECT event_id, ts, [nullif(field, '-') FOR field IN string_split(message, ' ') IF field != ''] AS f
            FROM (SELECT DISTINCT * FROM flow_logs)
            WHERE len(f) = 14 AND list_bool_and([
                coalesce(regexp_full_match(f[rule[1]], '[0-9]+') AND length(f[rule[1]]) <= rule[2], true)
                FOR rule IN [[1, 5], [6, 5], [7, 5], [8, 5], [9, 15], [10, 15], [11, 10], [12, 10]]]))
        FROM valid)"""

FLOW_RECORDS = f"SELECT * EXCLUDE (ts) FROM ({_TIMED_RECORDS})"

# `admitted` has one address range per interface and security group rule; peer group rules expand to one per member.
_TOPOLOGY = f"""
    WITH subnet AS (SELECT *, {_cidr_bounds_sql("cidr")} FROM (SELECT vpc_id, unnest(subnets, max_depth := 2) FROM vpc_configs)),
    interface AS (
        SELECT *, {_ip_to_number_sql("address")} AS ip FROM (SELECT vpc_id, unnest(interfaces, max_depth := 2) FROM vpc_configs)),
    acl AS (SELECT *, {_cidr_bounds_sql("cidr")} FROM (SELECT subnet_id, unnest(acl, max_depth := 2) FROM subnet)),
    group_rule AS (
        SELECT *, {_cidr_bounds_sql("cidr")} FROM (
            SELECT vpc_id, group_id, unnest(rules, max_depth := 2)
            FROM (SELECT vpc_id, unnest(security_groups, max_depth := 2) FROM vpc_configs))),
    membership AS (SELECT interface_id, ip, unnest(group_ids) AS group_id FROM interface),
    admitted AS (
        SELECT own.interface_id, r.group_id, direction, protocol, from_port, to_port,
               coalesce(lo, peer.ip) AS lo, coalesce(hi, peer.ip) AS hi
        FROM membership own JOIN group_rule r ON r.group_id = own.group_id
        LEFT JOIN membership peer ON peer.group_id = r.peer_group)"""

_FLOWS = f"""{_TOPOLOGY},
    flow AS MATERIALIZED (
        SELECT r.*, i.vpc_id, i.subnet_id, tier, zone, if(dst_addr = address, 'ingress', 'egress') AS direction,
               if(dst_addr = address, src_addr, dst_addr) AS peer_addr, {_ip_to_number_sql("peer_addr")} AS peer,
               peer BETWEEN lo AND hi AS is_local
        FROM ({_TIMED_RECORDS}) r JOIN interface i USING (interface_id) JOIN subnet s ON s.subnet_id = i.subnet_id
        WHERE src_port IS NOT NULL AND dst_port IS NOT NULL AND protocol IS NOT NULL AND address IN (src_addr, dst_addr)
          AND regexp_full_match(src_addr, '{_IPV4}') AND regexp_full_match(dst_addr, '{_IPV4}')),
    acl_match AS (
        SELECT event_id, r.* FROM flow f JOIN acl r ON r.subnet_id = f.subnet_id
        WHERE NOT is_local AND {_fits("f.direction", "f.protocol", "dst_port")} AND peer BETWEEN lo AND hi),
    judged AS (
        SELECT f.*, rule_no, if(is_local, 'allow', coalesce(decided, 'deny')) AS acl_verdict,
               {_allowing_group_sql("f.interface_id", "f.direction", "f.protocol", "f.dst_port", "f.peer")} AS group_id
        FROM flow f LEFT JOIN (
            SELECT event_id, min(rule_no) AS rule_no, arg_min(action, rule_no) AS decided FROM acl_match GROUP BY ALL)
            USING (event_id)),
    layered AS (
        SELECT *, CASE WHEN acl_verdict = 'allow' THEN if(group_id IS NULL, 'blocked_by_group', 'allowed')
                       ELSE if(group_id IS NULL, 'blocked_by_both', 'blocked_by_acl') END AS outcome
        FROM judged)"""

ATTRIBUTED_FLOWS = f"""{_FLOWS}
    SELECT event_id, f.vpc_id, interface_id, f.subnet_id, f.tier, f.zone, direction, peer_addr,
           s.subnet_id AS peer_subnet_id, s.tier AS peer_tier, s.zone AS peer_zone
    FROM flow f LEFT JOIN subnet s ON s.vpc_id = f.vpc_id AND peer BETWEEN lo AND hi"""

ACL_VERDICTS = f"{_FLOWS} SELECT event_id, subnet_id, direction, rule_no, acl_verdict AS verdict FROM judged"

GROUP_VERDICTS = f"""{_FLOWS}
    SELECT event_id, interface_id, direction, group_id, if(group_id IS NULL, 'deny', 'allow') AS verdict FROM judged"""

LAYERED_VERDICTS = f"""{_FLOWS}
    SELECT vpc_id, direction, protocol, dst_port, outcome, count(*) AS flows, coalesce(sum(bytes), 0)::BIGINT AS bytes,
           count(*) FILTER (action = if(outcome = 'allowed', 'REJECT', 'ACCEPT')) AS log_mismatches
    FROM layered GROUP BY ALL"""

VERDICT_COUNTS = f"""{_FLOWS}
    SELECT vpc_id, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start, outcome, count(*) AS flows,
           coalesce(sum(bytes), 0)::BIGINT AS bytes
    FROM layered GROUP BY ALL"""

_REPLY_ACL_ACTION = _acl_action_sql(
    "f.subnet_id",
    "if(f.direction = 'egress', 'ingress', 'egress')",
    "f.protocol",
    "src_port",
    "peer",
)

BLOCKED_REPLIES = f"""{_FLOWS}
    SELECT subnet_id, direction, protocol, dst_port, count(*) AS flows, count(*) FILTER (blocked) AS blocked_replies,
           min(src_port) FILTER (blocked) AS lowest_blocked_port, max(src_port) FILTER (blocked) AS highest_blocked_port
    FROM (SELECT *, {_REPLY_ACL_ACTION} = 'deny' AS blocked FROM judged f WHERE acl_verdict = 'allow' AND NOT is_local)
    GROUP BY ALL"""

RULE_USAGE = f"""{_FLOWS}
    SELECT subnet_id, direction, rule_no, acl.action, count(event_id) AS matched_flows,
           count(*) FILTER (decides) AS decided_flows,
           CASE WHEN decided_flows > 0 THEN 'used' WHEN matched_flows > 0 THEN 'shadowed'
                ELSE 'unused' END AS rule_usage
    FROM acl LEFT JOIN (SELECT *, rule_no = min(rule_no) OVER (PARTITION BY event_id) AS decides FROM acl_match)
        USING (subnet_id, direction, rule_no)
    GROUP BY subnet_id, direction, rule_no, acl.action"""

TRAFFIC_BY_ROUTE = f"""{_FLOWS},
    route AS (SELECT *, {_cidr_bounds_sql("cidr")} FROM (SELECT subnet_id, unnest(routes, max_depth := 2) FROM subnet))
    SELECT vpc_id, subnet_id, coalesce(cidr, 'none') AS route_cidr, target, count(*) AS flows,
           coalesce(sum(packets), 0)::BIGINT AS packets, coalesce(sum(bytes), 0)::BIGINT AS bytes
    FROM (
        SELECT f.*, cidr, target FROM flow f LEFT JOIN route r ON r.subnet_id = f.subnet_id AND peer BETWEEN lo AND hi
        WHERE direction = 'egress' QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY hi - lo) = 1)
    GROUP BY ALL"""

CONNECTIVITY = f"""{_TOPOLOGY}
    SELECT * EXCLUDE (blocked_at), blocked_at IS NULL AS reachable, blocked_at
    FROM (
        SELECT c.vpc_id, c.interface_id AS client_id, s.interface_id AS server_id, port, CASE
            WHEN {_allowing_group_sql("c.interface_id", "'egress'", "6", "port", "s.ip")} IS NULL THEN 'client_group'
            WHEN c.subnet_id != s.subnet_id AND {_acl_action_sql("c.subnet_id", "'egress'", "6", "port", "s.ip")} = 'deny'
                THEN 'client_acl'
            WHEN c.subnet_id != s.subnet_id AND {_acl_action_sql("s.subnet_id", "'ingress'", "6", "port", "c.ip")} = 'deny'
                THEN 'server_acl'
            WHEN {_allowing_group_sql("s.interface_id", "'ingress'", "6", "port", "c.ip")} IS NULL THEN 'server_group'
            WHEN c.subnet_id = s.subnet_id THEN NULL
            WHEN {_acl_action_sql("s.subnet_id", "'egress'", "6", "40000", "c.ip")} = 'deny' THEN 'server_acl_reply'
            WHEN {_acl_action_sql("c.subnet_id", "'ingress'", "6", "40000", "s.ip")} = 'deny' THEN 'client_acl_reply'
            END AS blocked_at
        FROM interface c JOIN interface s ON s.vpc_id = c.vpc_id AND s.interface_id != c.interface_id,
             (VALUES (8080), (9090)) ports(port))"""

GROUP_REACH = f"""{_TOPOLOGY.replace("WITH", "WITH RECURSIVE", 1)},
    step AS (
        SELECT vpc_id, peer_group AS from_group, group_id AS to_group, count(*) OVER (PARTITION BY vpc_id) AS steps
        FROM group_rule WHERE direction = 'ingress' AND peer_group IS NOT NULL),
    walk AS (
        SELECT vpc_id, from_group, to_group, 1 AS hops FROM step
        UNION
        SELECT walk.vpc_id, walk.from_group, step.to_group, hops + 1
        FROM walk JOIN step ON step.from_group = walk.to_group WHERE hops < steps)
    SELECT vpc_id, from_group, to_group, min(hops) AS hops,
           from_group IN (SELECT group_id FROM group_rule WHERE direction = 'ingress' AND cidr = '0.0.0.0/0') AS exposed
    FROM walk WHERE from_group != to_group GROUP BY vpc_id, from_group, to_group"""

VALIDATED_SETTINGS = f"""
    SELECT vpc_id,
           CASE WHEN regexp_full_match(admin, '{_IPV4}/(3[0-2]|[12]?[0-9])') THEN admin
                WHEN regexp_full_match(admin, '{_IPV4}') THEN admin || '/32' END AS admin_block,
           allow_port, deny_port,
           concat_ws(',',
               if(admin != '' AND admin_block IS NULL, 'bad_admin_cidr', NULL),
               if(enable_ssh AND admin = '', 'ssh_without_cidr', NULL),
               if(allow_port BETWEEN 1 AND 65535, NULL, 'bad_allow_port'),
               if(deny_port BETWEEN 1 AND 65535, NULL, 'bad_deny_port'),
               if(allow_port = deny_port, 'equal_ports', NULL)) AS problems,
           problems = '' AS is_valid
    FROM (
        SELECT vpc_id, coalesce(admin_cidr, '') AS admin, enable_ssh, coalesce(allow_port, 8080) AS allow_port,
               coalesce(deny_port, 9090) AS deny_port
        FROM vpc_configs)"""

SUBNET_PLAN = f"""{_TOPOLOGY},
    planned AS (
        SELECT vpc_id, slot::INT AS slot, if(slot < 2, 'public', 'private') AS tier,
               coalesce(netnum_start, 210)::BIGINT + slot AS netnum, split_part(cidr, '/', 2)::INT + 8 AS prefix,
               if(netnum BETWEEN 0 AND 255 AND prefix <= 32, (2 ** (32 - prefix))::BIGINT, NULL) AS size,
               {_ip_to_number_sql("cidr")} + netnum * size AS ip
        FROM vpc_configs, range(4) slots(slot))
    SELECT vpc_id, slot, tier, netnum,
           (ip // 16777216) || '.' || (ip // 65536 % 256) || '.' || (ip // 256 % 256) || '.' || (ip % 256)
               || '/' || prefix AS planned_cidr,
           if(ip IS NULL, NULL, (
               SELECT count(*)::INT FROM subnet s WHERE s.vpc_id = p.vpc_id AND lo < ip + size AND hi >= ip))
               AS collisions
    FROM planned p"""

OVERLAPPING_NETWORKS = f"""
    WITH network AS (SELECT account_id, vpc_id, cidr, {_cidr_bounds_sql("cidr")}, hi - lo + 1 AS size FROM vpc_configs)
    SELECT a.account_id, a.vpc_id AS vpc_a, b.vpc_id AS vpc_b,
           CASE WHEN a.size = b.size THEN 'equal' WHEN a.size > b.size THEN 'a_contains_b' ELSE 'b_contains_a' END
               AS relation,
           if(a.size < b.size, a.cidr, b.cidr) AS shared_cidr, least(a.size, b.size) AS shared_addresses
    FROM network a JOIN network b
        ON a.account_id = b.account_id AND a.vpc_id < b.vpc_id AND a.lo <= b.hi AND b.lo <= a.hi"""

DATABASE_SUBNETS = f"""{_TOPOLOGY}
    SELECT vpc_id, zone, (row_number() OVER (PARTITION BY vpc_id ORDER BY zone))::INT AS zone_rank,
           string_agg(subnet_id, ',' ORDER BY subnet_id) AS subnet_ids,
           if(zone_rank <= 2, min(subnet_id), NULL) AS chosen_subnet
    FROM subnet GROUP BY vpc_id, zone"""

LOG_TAIL = """
    SELECT log_group, (row_number() OVER (PARTITION BY log_group ORDER BY ts, event_id))::INT AS position,
           event_id, ts, message
    FROM (SELECT DISTINCT * FROM flow_logs) WHERE ts >= (SELECT max(ts) FROM flow_logs) - INTERVAL 15 MINUTE
    QUALIFY position <= 25"""

CONNECTIONS = f"""{_FLOWS},
    sided AS (
        SELECT *, if(direction = 'ingress', dst_port, src_port) AS local_port,
               if(direction = 'ingress', src_port, dst_port) AS peer_port,
               (interface_id, peer_addr, protocol, local_port, peer_port) AS sockets
        FROM flow WHERE start_at IS NOT NULL),
    gapped AS (
        SELECT *, start_at - lag(start_at) OVER (PARTITION BY sockets ORDER BY start_at, event_id) AS gap FROM sided),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 600 SECOND) OVER (PARTITION BY sockets ORDER BY start_at, event_id)
                      AS connection
        FROM gapped)
    SELECT vpc_id, interface_id, peer_addr, protocol, local_port, peer_port, min(start_at) AS started_at,
           max(start_at) AS last_start_at, first(direction ORDER BY start_at, event_id) AS first_direction,
           count(*) AS flows, coalesce(sum(bytes) FILTER (direction = 'ingress'), 0)::BIGINT AS bytes_in,
           coalesce(sum(bytes) FILTER (direction = 'egress'), 0)::BIGINT AS bytes_out,
           CASE count(DISTINCT direction) FILTER (action = 'ACCEPT') WHEN 2 THEN 'answered' WHEN 1 THEN 'one_way'
                ELSE if(bool_or(action = 'REJECT'), 'rejected', 'unknown') END AS outcome
    FROM numbered GROUP BY vpc_id, interface_id, peer_addr, protocol, local_port, peer_port, connection"""

CONNECTIVITY_SUMMARY = f"""{_TOPOLOGY},
    member AS (
        SELECT *, count(*) OVER (PARTITION BY subnet_id, group_list) AS interfaces
        FROM (
            SELECT interface_id, subnet_id,
                   coalesce(array_to_string(list_sort(list_distinct(group_ids)), ','), '') AS group_list
            FROM interface))
    SELECT vpc_id, c.subnet_id AS client_subnet_id, c.group_list AS client_groups, s.subnet_id AS server_subnet_id,
           s.group_list AS server_groups, port, coalesce(blocked_at, 'reachable') AS outcome, count(*) AS pairs,
           c.interfaces AS client_interfaces, s.interfaces AS server_interfaces
    FROM ({CONNECTIVITY}) JOIN member c ON c.interface_id = client_id JOIN member s ON s.interface_id = server_id
    GROUP BY ALL"""

# Each interface's address and port spaces are split at the boundaries of every CIDR block and port range in its VPC.
INTERNET_EXPOSURE = f"""{_TOPOLOGY},
    network AS (SELECT vpc_id, {_cidr_bounds_sql("cidr")} FROM vpc_configs),
    route AS (SELECT *, {_cidr_bounds_sql("cidr")} FROM (SELECT vpc_id, subnet_id, unnest(routes, max_depth := 2) FROM subnet)),
    ranges AS (
        SELECT vpc_id, acl.lo, acl.hi, from_port, to_port FROM acl JOIN subnet USING (subnet_id)
        UNION SELECT vpc_id, lo, hi, from_port, to_port FROM group_rule
        UNION SELECT vpc_id, lo, hi, 1, 65535 FROM (
            FROM network UNION SELECT vpc_id, lo, hi FROM route UNION SELECT vpc_id, lo, hi FROM subnet
            UNION SELECT vpc_id, ip, ip FROM interface UNION SELECT vpc_id, 0, 4294967295 FROM network)),
    peers AS (
        SELECT *, lead(peer) OVER (PARTITION BY vpc_id ORDER BY peer) - peer AS addresses
        FROM (SELECT DISTINCT vpc_id, unnest([lo, hi + 1]) AS peer FROM ranges) QUALIFY addresses > 0),
    ports AS (
        SELECT *, lead(port, 1, 65536) OVER (PARTITION BY vpc_id ORDER BY port) AS stop
        FROM (SELECT DISTINCT vpc_id, unnest([from_port, to_port + 1::BIGINT]) AS port FROM ranges)
        WHERE port BETWEEN 1 AND 65535),
    answerable AS MATERIALIZED (
        SELECT i.vpc_id, interface_id, i.subnet_id, peer, addresses, peer BETWEEN s.lo AND s.hi AS is_local
        FROM interface i JOIN subnet s USING (vpc_id, subnet_id) JOIN network n USING (vpc_id) JOIN peers USING (vpc_id)
        WHERE peer NOT BETWEEN n.lo AND n.hi AND 'igw-' = (
                  SELECT arg_min(target, r.hi - r.lo)[:4] FROM route r
                  WHERE r.subnet_id = i.subnet_id AND peer BETWEEN r.lo AND r.hi)
          AND (is_local OR {_acl_action_sql("i.subnet_id", "'egress'", "6", "40000", "peer")} = 'allow')),
    reached AS (
        SELECT vpc_id, interface_id, port, stop, sum(addresses)::BIGINT AS sources
        FROM answerable a JOIN ports USING (vpc_id)
        WHERE (is_local OR {_acl_action_sql("a.subnet_id", "'ingress'", "6", "port", "peer")} = 'allow')
          AND {_allowing_group_sql("a.interface_id", "'ingress'", "6", "port", "peer")} IS NOT NULL
        GROUP BY ALL)
    SELECT vpc_id, interface_id, min(port)::INT AS from_port, max(stop - 1)::INT AS to_port, sources
    FROM (SELECT *, stop - sum(stop - port) OVER (PARTITION BY interface_id, sources ORDER BY port) AS run FROM reached)
    GROUP BY vpc_id, interface_id, sources, run"""
