"""DuckDB reference queries that compute the expected inventory results from the input tables."""

_PAGES = "(SELECT DISTINCT ON (page_id) * FROM inventory_pages)"

_FINDING_OCCURRENCES = f"""
    SELECT account_id, region_name, scanned_at, v.volume_id AS resource_id, 'unattached_volume' AS finding, v.size_gib
    FROM {_PAGES}, unnest(volumes) entries(v) WHERE v.state IS DISTINCT FROM 'in-use'
    UNION ALL
    SELECT account_id, region_name, scanned_at, v.volume_id, 'unencrypted_volume', v.size_gib
    FROM {_PAGES}, unnest(volumes) entries(v) WHERE v.encrypted IS NOT TRUE
    UNION ALL
    SELECT account_id, region_name, scanned_at, s.snapshot_id, 'unencrypted_snapshot', s.size_gib
    FROM {_PAGES}, unnest(snapshots) entries(s) WHERE s.encrypted IS NOT TRUE AND s.owner_id = account_id"""

SCAN_METRICS = f"""
    SELECT account_id, region_name, scanned_at, metric_name, unit,
           if(unit = 'Count', count(resource_id), coalesce(sum(size_gib), 0))::BIGINT AS metric_value
    FROM (SELECT DISTINCT account_id, region_name, scanned_at FROM inventory_pages)
    CROSS JOIN (VALUES
        ('UnattachedVolumes', 'Count', 'unattached_volume'),
        ('UnattachedVolumesTotalSizeGiB', 'Gigabytes', 'unattached_volume'),
        ('UnencryptedVolumes', 'Count', 'unencrypted_volume'),
        ('UnencryptedSnapshots', 'Count', 'unencrypted_snapshot')) metrics(metric_name, unit, finding)
    LEFT JOIN ({_FINDING_OCCURRENCES}) USING (account_id, region_name, scanned_at, finding)
    GROUP BY account_id, region_name, scanned_at, metric_name, unit"""

SCAN_TREND = f"""
    SELECT *, unattached_volumes - lag(unattached_volumes) OVER w AS unattached_volumes_change,
           unattached_gib - lag(unattached_gib) OVER w AS unattached_gib_change,
           unencrypted_volumes - lag(unencrypted_volumes) OVER w AS unencrypted_volumes_change,
           unencrypted_snapshots - lag(unencrypted_snapshots) OVER w AS unencrypted_snapshots_change
    FROM (
        SELECT account_id, region_name, scanned_at,
               max(metric_value) FILTER (metric_name = 'UnattachedVolumes') AS unattached_volumes,
               max(metric_value) FILTER (unit = 'Gigabytes') AS unattached_gib,
               max(metric_value) FILTER (metric_name = 'UnencryptedVolumes') AS unencrypted_volumes,
               max(metric_value) FILTER (metric_name = 'UnencryptedSnapshots') AS unencrypted_snapshots
        FROM ({SCAN_METRICS}) GROUP BY ALL)
    WINDOW w AS (PARTITION BY account_id, region_name ORDER BY scanned_at)"""

FINDINGS = f"""
    SELECT account_id, region_name, resource_id, finding,
           (max(coalesce(size_gib, 0)) FILTER (scanned_at = latest))::BIGINT AS size_gib,
           min(scanned_at) AS first_seen_at
    FROM ({_FINDING_OCCURRENCES})
    JOIN (SELECT account_id, region_name, max(scanned_at) AS latest FROM inventory_pages GROUP BY ALL)
        USING (account_id, region_name)
    GROUP BY ALL HAVING bool_or(scanned_at = latest)"""

_IMAGES = """
    SELECT *, map_from_entries(tags)['Project'] AS project, map_from_entries(tags)['Environment'] AS environment,
           owner_id = account_id AND map_from_entries(tags)['ManagedBy'] = 'packer' AS is_own_build
    FROM (
        SELECT account_id, region_name, unnest(images, max_depth := 2)
        FROM (FROM inventory_pages QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY account_id, region_name)))"""

_LATEST_IMAGE_AGGREGATES = """
    first(image_id ORDER BY created_at DESC NULLS LAST, image_id DESC) AS image_id, max(created_at) AS created_at,
    count(DISTINCT image_id) AS candidates"""

LATEST_IMAGES = f"""
    SELECT account_id, region_name, project, environment, {_LATEST_IMAGE_AGGREGATES}
    FROM ({_IMAGES}) WHERE is_own_build AND state = 'available' AND project IS NOT NULL AND environment IS NOT NULL
    GROUP BY ALL"""

BASE_IMAGES = f"""
    SELECT account_id, region_name, {_LATEST_IMAGE_AGGREGATES}
    FROM ({_IMAGES})
    WHERE starts_with(name, 'base/quill-7.04-amd64-server-') AND owner_id = '009999999999'
      AND architecture = 'x86_64' AND root_device_type = 'ebs' AND virtualization_type = 'hvm'
    GROUP BY ALL"""

CLEANUP_PLAN = f"""
    SELECT * EXCLUDE (snapshots), unnest(if(len(snapshots) > 0, snapshots, [NULL])) AS snapshot_id
    FROM (
        SELECT account_id, region_name, project,
               row_number() OVER (
                   PARTITION BY account_id, region_name, project ORDER BY min(created_at) NULLS FIRST, image_id)
                   AS position,
               image_id, min(created_at) AS created_at,
               list_distinct(flatten(list([device.ebs.snapshot_id FOR device IN block_devices]))) AS snapshots
        FROM ({_IMAGES}) WHERE is_own_build AND project IS NOT NULL
        GROUP BY account_id, region_name, project, image_id)"""

BUILD_RESULTS = """
    SELECT resource_id, json_array_length(builds)::INT AS build_count,
           if(len(pieces) > 1, pieces[1], NULL) AS region_name, pieces[2] AS image_id,
           make_timestamp((builds ->> '$[#-1].build_time')::BIGINT * 1000000) AS built_at
    FROM (
        SELECT resource_id, coalesce(map_from_entries(attrs)['builds'], '[]') AS builds,
               string_split(builds ->> '$[#-1].artifact_id', ':') AS pieces
        FROM resource_states WHERE side = 'actual' AND resource_type = 'image_build')"""
