"""DuckDB reference queries that compute the expected product job results from the input tables."""

_CALLS = r"""
    SELECT seq, call_type, j ->> '$.ProductID.S' AS product_id, j ->> '$.Category.S' AS category,
           TRY_CAST(j ->> '$.Price.N' AS DECIMAL(18, 2)) AS price, TRY_CAST(j ->> '$.Stock.N' AS BIGINT) AS stock,
           TRY_CAST(j ->> '$.Decrement.N' AS BIGINT) AS decrement,
           j ->> '$.Name.S' AS name, j ->> '$.Description.S' AS description, j ->> '$.Genre.S' AS genre,
           list_sum([strlen(text) FOR text IN list_concat(json_keys(j), j ->> '$.*.S', j ->> '$.*.N')])::BIGINT
               AS item_bytes,
           coalesce(
               json_type(j, '$.ProductID.S') = 'VARCHAR' AND product_id != ''
               AND json_type(j, '$.Category.S') = 'VARCHAR' AND category != ''
               AND (NOT json_exists(j, '$.Price')
                    OR regexp_full_match(j -> '$.Price.N', '"-?[0-9]{1,16}(\.[0-9]{1,2})?"'))
               AND (NOT json_exists(j, '$.Stock') OR regexp_full_match(j -> '$.Stock.N', '"-?[0-9]{1,9}"'))
               AND (NOT json_exists(j, '$.Decrement') OR regexp_full_match(j -> '$.Decrement.N', '"-?[0-9]{1,9}"')),
               false) AS is_valid
    FROM (SELECT DISTINCT seq, call_type, CASE WHEN json_valid(body) THEN body END AS j FROM product_calls)"""

LOADED_ITEMS = f"""
    SELECT product_id, category, price, stock, name, description, genre, item_bytes
    FROM ({_CALLS}) WHERE is_valid AND call_type = 'load'
    QUALIFY row_number() OVER (PARTITION BY product_id, category ORDER BY seq DESC) = 1"""

FINAL_ITEMS = f"""
    WITH writes AS (
        SELECT *, max(seq) FILTER (call_type != 'update') OVER item AS reset_seq,
               arg_max(call_type != 'delete' AND stock IS NOT NULL, seq) FILTER (call_type != 'update') OVER item
                   AS has_stock
        FROM ({_CALLS}) WHERE is_valid AND call_type IN ('load', 'put', 'update', 'delete')
        WINDOW item AS (PARTITION BY product_id, category))
    SELECT product_id, category, arg_max(price, seq) AS price,
           (max(stock) FILTER (call_type != 'update')
            - coalesce(sum(decrement) FILTER (call_type = 'update'), 0))::BIGINT AS stock,
           arg_max(name, seq) AS name, arg_max(description, seq) AS description, arg_max(genre, seq) AS genre
    FROM writes
    WHERE (reset_seq IS NULL OR seq >= reset_seq) AND call_type != 'delete'
      AND (call_type != 'update' OR decrement IS NULL OR has_stock)
    GROUP BY ALL"""

GENRE_ENTRIES = f"""
    SELECT genre, product_id, category, name, price, stock, count(*) OVER (PARTITION BY genre) AS genre_items
    FROM ({FINAL_ITEMS}) WHERE genre != ''"""

DELIVERY_BATCHES = f"""
    SELECT batch_no, min(seq) AS first_seq, count(*)::INT AS item_count, least(max(refusals) + 1, 6)::INT AS attempts,
           (2 ** least(max(refusals), 5) - 1)::INT AS wait_seconds, count_if(refusals = 6)::INT AS unprocessed,
           if(max(refusals) = 6, 'failed', 'ok') AS status
    FROM (
        SELECT seq, (row_number() OVER (ORDER BY seq) + 24) // 25 AS batch_no,
               if(seq % 31 = 0, (seq % 7 + 7) % 7, 0) AS refusals
        FROM ({_CALLS}) WHERE is_valid AND call_type = 'load')
    GROUP BY batch_no"""

CLEANUP_STATS = f"""
    SELECT count(*) AS keys_scanned, count(price) AS index_rows_before, (count(*) + 24) // 25 AS delete_batches,
           0::BIGINT AS rows_after, 0::BIGINT AS index_rows_after, true AS structure_kept
    FROM ({LOADED_ITEMS})"""

LIFECYCLE_STATS = (
    "".join(
        f"""
    SELECT '{stage}' AS stage,
           (SELECT count(*) FROM ({_CALLS}) WHERE call_type IN ({call_types})) AS calls,
           (SELECT count(*) FROM ({_CALLS}) WHERE call_type IN ({call_types}) AND NOT is_valid) AS invalid_calls,
           count(*) AS table_rows, count(price) AS index_rows, count(*) FILTER (stock < 10) AS low_stock_rows
    FROM ({items})
    UNION ALL"""
        for stage, call_types, items in (
            ("load", "'load'", LOADED_ITEMS),
            ("changes", "'put', 'update', 'delete'", FINAL_ITEMS),
        )
    )
    + " SELECT 'cleanup', 0, 0, 0, 0, 0"
)

_QUERY_READS = f"""
    SELECT query_no::INT AS query_no, items.*, count(*) OVER (PARTITION BY query_no) AS matches,
           row_number() OVER (PARTITION BY query_no ORDER BY price, product_id) AS place
    FROM range(1, 7) queries(query_no) JOIN ({LOADED_ITEMS}) items ON CASE query_no
        WHEN 2 THEN category = 'Electronics' AND price BETWEEN 100 AND 500
        WHEN 3 THEN category = 'Books' AND price >= 25
        WHEN 4 THEN category = 'Home'
        WHEN 5 THEN category = 'Clothing'
        ELSE category = 'Electronics' END
    WHERE price IS NOT NULL
    QUALIFY query_no != 6 OR place <= 3"""

QUERY_RESULTS = f"""
    SELECT query_no, if(query_no = 4, matches + 1 - place, place) AS position,
           if(query_no = 5, NULL, product_id) AS product_id, name, price, if(query_no = 5, NULL, stock) AS stock,
           query_no = 6 AND matches > 3 AS has_more
    FROM ({_QUERY_READS})"""

READ_COSTS = f"""
    WITH costs AS (
        SELECT 'query_' || query_no AS operation, count(product_id) AS scanned_count,
               count(product_id) AS returned_count, coalesce(sum(item_bytes), 0)::BIGINT AS bytes_read
        FROM range(1, 7) queries(query_no) LEFT JOIN ({_QUERY_READS}) USING (query_no) GROUP BY query_no
        UNION ALL
        SELECT 'scan', count(*), count(*) FILTER (stock < 10), coalesce(sum(item_bytes), 0)::BIGINT
        FROM ({LOADED_ITEMS})),
    priced AS (SELECT *, ceil(bytes_read / 4096) / 2 AS read_units FROM costs)
    SELECT * FROM priced
    UNION ALL
    SELECT 'queries_total', sum(scanned_count)::BIGINT, sum(returned_count)::BIGINT, sum(bytes_read)::BIGINT,
           sum(read_units)
    FROM priced WHERE operation != 'scan'"""

LOW_STOCK_ITEMS = f"""
    SELECT product_id, category, name, stock, count(*) OVER () AS scanned_count,
           count(*) FILTER (stock < 10) OVER () AS returned_count
    FROM ({LOADED_ITEMS}) QUALIFY stock < 10"""

CAPACITY_UNITS = f"""
    SELECT category, count(*) AS item_count, sum(item_bytes)::BIGINT AS total_bytes, max(item_bytes) AS max_bytes,
           sum(ceil(item_bytes / 1024))::BIGINT AS table_write_units,
           sum(if(price IS NULL, 0, ceil(item_bytes / 1024)))::BIGINT AS index_write_units,
           sum(ceil(item_bytes / 4096))::BIGINT AS strong_read_units,
           sum(ceil(item_bytes / 4096)) / 2 AS eventual_read_units
    FROM ({LOADED_ITEMS}) GROUP BY category"""

LOOKUP_RESULTS = f"""
    SELECT seq, call_type, (row_number() OVER (PARTITION BY seq ORDER BY item.category))::INT AS position,
           item.product_id, item.category, item.name, item.price, item.stock
    FROM ({_CALLS}) asked JOIN ({LOADED_ITEMS}) item ON item.product_id = asked.product_id
    WHERE is_valid AND CASE call_type
        WHEN 'get' THEN item.category = asked.category
        WHEN 'query' THEN starts_with(item.category, asked.category) END"""

INDEX_PAGES = f"""
    SELECT category, (place + 2) // 3 AS page_no, count(*)::INT AS item_count,
           arg_min(product_id, place) AS first_product_id, arg_max(price, place) AS last_price,
           arg_max(product_id, place) AS last_product_id, max(place) < max(entries) AS has_more
    FROM (
        SELECT *, row_number() OVER (PARTITION BY category ORDER BY price, product_id) AS place,
               count(*) OVER (PARTITION BY category) AS entries
        FROM ({LOADED_ITEMS}) WHERE price IS NOT NULL)
    GROUP BY category, page_no"""
