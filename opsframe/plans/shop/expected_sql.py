"""DuckDB reference queries that compute the expected shop results from the input tables."""

SEEDED_CUSTOMERS = """
    SELECT row_number() OVER (ORDER BY seq) AS customer_id, email, customer_name,
           coalesce(stated_at, submitted_at) AS created_at
    FROM (
        SELECT * FROM shop_feed
        WHERE kind = 'customer' AND length(email) <= 255 AND length(customer_name) <= 255
        QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq) = 1)"""

SEEDED_ORDERS = f"""
    SELECT row_number() OVER (ORDER BY seq) AS order_id, customer_id, product_sku, quantity,
           total_cents::BIGINT AS total_cents, coalesce(stated_at, submitted_at) AS ordered_at
    FROM (
        SELECT f.*, c.customer_id FROM shop_feed f JOIN ({SEEDED_CUSTOMERS}) c ON c.email = f.email
        WHERE kind = 'order' AND length(product_sku) <= 64 AND quantity > 0 AND total_cents >= 0
        QUALIFY row_number() OVER (PARTITION BY f.email, product_sku ORDER BY seq) = 1)"""

CUSTOMER_LISTING = f"""
    SELECT row_number() OVER (ORDER BY customer_name, customer_id) AS position, * FROM ({SEEDED_CUSTOMERS})"""

LARGE_ORDERS = f"""
    SELECT row_number() OVER (ORDER BY ordered_at DESC, customer_name, order_id) AS position,
           order_id, customer_name, email, product_sku, quantity, total_cents, ordered_at
    FROM ({SEEDED_ORDERS}) JOIN ({SEEDED_CUSTOMERS}) USING (customer_id)
    WHERE total_cents > 1000"""

CUSTOMER_TOTALS = f"""
    SELECT row_number() OVER (ORDER BY sum_total_cents DESC, customer_id) AS position, *
    FROM (
        SELECT customer_id, customer_name, count(order_id) AS order_count,
               coalesce(sum(total_cents), 0)::BIGINT AS sum_total_cents
        FROM ({SEEDED_CUSTOMERS}) LEFT JOIN ({SEEDED_ORDERS}) USING (customer_id)
        GROUP BY ALL)"""

BUILD_STATS = f"""
    SELECT unnest(['customers', 'customer_listing', 'snapshot_customers']) AS output_name,
           count(*) AS row_count, NULL::BIGINT AS cents
    FROM ({SEEDED_CUSTOMERS})
    UNION ALL
    SELECT unnest(['orders', 'snapshot_orders']), count(*), coalesce(sum(total_cents), 0)::BIGINT FROM ({SEEDED_ORDERS})
    UNION ALL
    SELECT 'large_orders', count(*), coalesce(sum(total_cents), 0)::BIGINT FROM ({LARGE_ORDERS})
    UNION ALL
    SELECT 'customer_totals', count(*), coalesce(sum(sum_total_cents), 0)::BIGINT FROM ({CUSTOMER_TOTALS})"""

CONSTRAINT_VIOLATIONS = f"""
    WITH feed AS (SELECT DISTINCT * FROM shop_feed),
    constraints(constraint_name, kind) AS (VALUES
        ('email_not_null', 'customer'), ('name_not_null', 'customer'), ('email_length', 'customer'),
        ('name_length', 'customer'), ('email_unique', 'customer'), ('sku_not_null', 'order'),
        ('quantity_not_null', 'order'), ('total_not_null', 'order'), ('sku_length', 'order'),
        ('quantity_positive', 'order'), ('total_not_negative', 'order'), ('customer_exists', 'order')),
    checked AS (
        SELECT constraint_name, seq, CASE constraint_name
            WHEN 'email_not_null' THEN email IS NULL
            WHEN 'name_not_null' THEN customer_name IS NULL
            WHEN 'email_length' THEN length(email) > 255
            WHEN 'name_length' THEN length(customer_name) > 255
            WHEN 'email_unique' THEN email IS NOT NULL AND seq > min(seq) OVER (PARTITION BY constraint_name, email)
            WHEN 'sku_not_null' THEN product_sku IS NULL
            WHEN 'quantity_not_null' THEN quantity IS NULL
            WHEN 'total_not_null' THEN total_cents IS NULL
            WHEN 'sku_length' THEN length(product_sku) > 64
            WHEN 'quantity_positive' THEN quantity <= 0
            WHEN 'total_not_negative' THEN total_cents < 0
            ELSE email IS NULL OR email NOT IN (SELECT email FROM ({SEEDED_CUSTOMERS}))
            END AS violates
        FROM constraints LEFT JOIN feed USING (kind))
    SELECT constraint_name, count(seq) AS checked_rows, count(seq) FILTER (violates) AS violations,
           min(seq) FILTER (violates) AS first_seq
    FROM checked GROUP BY ALL"""

RESTORED_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS source_rows, count(*) AS restored_rows,
           coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT AS null_cells, 0::BIGINT AS differing_rows
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM {table})"""
    for table in ("customer", "orders", "shop_feed")
)

ORDER_HISTORY = """
    SELECT c_custkey, c_name, count(o_orderkey) AS order_count,
           min(o_orderdate) AS first_order_at, max(o_orderdate) AS last_order_at
    FROM customer LEFT JOIN orders ON o_custkey = c_custkey
    GROUP BY ALL"""

ORDERS_NEWEST_FIRST = """
    SELECT c_custkey, c_name,
           if(o_orderkey IS NULL, NULL,
              row_number() OVER (PARTITION BY c_custkey ORDER BY o_orderdate DESC NULLS FIRST, o_orderkey)) AS position,
           o_orderkey, o_orderdate, o_totalprice
    FROM customer LEFT JOIN orders ON o_custkey = c_custkey"""

CUSTOMERS_BY_ORDER_VALUE = """
SELECT row_number() OVER (ORDER BY total_price DESC, c_custkey) AS position, *
FROM (
    SELECT c_custkey, c_name, count(o_orderkey) AS order_count,
        coalesce(sum(TRY_CAST(o_totalprice AS DECIMAL(18, 2))), 0) AS total_price
    FROM customer LEFT JOIN orders ON o_custkey = c_custkey GROUP BY ALL)"""

HIGHEST_VALUE_ORDERS = """
SELECT row_number() OVER (ORDER BY o_orderdate DESC NULLS FIRST, c_name NULLS LAST, o_orderkey) AS position,
    c_custkey, c_name, o_orderkey, o_orderdate, o_totalprice
FROM customer JOIN orders ON o_custkey = c_custkey WHERE o_totalprice > 400000"""

LOW_BALANCE_CUSTOMER_ORDERS = """
SELECT o_custkey, o_orderkey, o_orderdate, o_totalprice FROM orders
WHERE o_custkey IN (SELECT c_custkey FROM customer WHERE c_acctbal < 1000)"""
