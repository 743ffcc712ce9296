"""Declared schemas of the raw input tables. All timestamps are UTC."""

_NAME_VALUE_ARRAY_TYPE = "array<struct<name: string, value: string>>"

SCHEMAS = {
    "flow_logs": """
        event_id bigint, log_group string, log_stream string, ts timestamp_ntz, received_at timestamp_ntz,
        message string""",
    "vpc_configs": """
        vpc_id string, account_id string, region_name string, cidr string,
        subnets array<struct<
            subnet_id: string, cidr: string, tier: string, zone: string,
            acl: array<struct<
                direction: string, rule_no: int, protocol: int, cidr: string, from_port: int, to_port: int,
                action: string>>,
            routes: array<struct<cidr: string, target: string>>>>,
        security_groups array<struct<
            group_id: string,
            rules: array<struct<
                direction: string, protocol: int, from_port: int, to_port: int, cidr: string, peer_group: string>>>>,
        interfaces array<struct<interface_id: string, subnet_id: string, address: string, group_ids: array<string>>>,
        admin_cidr string, enable_ssh boolean, netnum_start int, allow_port int, deny_port int""",
    "app_requests": """
        request_id bigint, ts timestamp_ntz, received_at timestamp_ntz, service string, endpoint string,
        http_status int, latency_ms double""",
    "metric_points": f"""
        metric_namespace string, metric_name string, dims {_NAME_VALUE_ARRAY_TYPE}, unit string, metric_value double,
        ts timestamp_ntz, received_at timestamp_ntz""",
    "alarm_rules": f"""
        alarm_name string, kind string, severity string, alarm_actions array<string>, ok_actions array<string>,
        metric_namespace string, metric_name string, dims {_NAME_VALUE_ARRAY_TYPE}, statistic string, period_s int,
        comparison string, threshold double, evaluation_periods int, treat_missing string, rule_text string""",
    "function_logs": """
        event_id bigint, log_group string, ts timestamp_ntz, received_at timestamp_ntz, message string""",
    "inventory_pages": f"""
        page_id bigint, account_id string, region_name string, scanned_at timestamp_ntz, page_no int,
        volumes array<struct<volume_id: string, state: string, size_gib: int, encrypted: boolean>>,
        snapshots array<struct<snapshot_id: string, owner_id: string, size_gib: int, encrypted: boolean>>,
        images array<struct<
            image_id: string, name: string, owner_id: string, state: string, created_at: timestamp_ntz,
            architecture: string, root_device_type: string, virtualization_type: string, tags: {_NAME_VALUE_ARRAY_TYPE},
            block_devices: array<struct<device_name: string, ebs: struct<snapshot_id: string>>>>>""",
    "product_calls": "seq bigint, call_type string, body string",
    "shop_feed": """
        seq bigint, submitted_at timestamp_ntz, kind string, email string, customer_name string, product_sku string,
        quantity int, total_cents int, stated_at timestamp_ntz""",
    "audit_events": """
        event_id bigint, ts timestamp_ntz, received_at timestamp_ntz, action_name string, principal_id string,
        principal_account string, region_name string, resource_id string, status_text string, detail string""",
    "secret_versions": "version_id bigint, secret_id string, created_at timestamp_ntz, payload string",
    "resource_states": f"""
        resource_id string, side string, resource_type string, account_id string,
        attrs {_NAME_VALUE_ARRAY_TYPE}, tags {_NAME_VALUE_ARRAY_TYPE}, default_tags {_NAME_VALUE_ARRAY_TYPE}""",
}
