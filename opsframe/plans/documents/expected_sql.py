"""DuckDB SQL for the expected results of the schemaless table jobs, replaying each key's calls sequentially."""

_NUMBER = "DECIMAL(38, 10)"
_NUMBER_TEXT = r"-?[0-9]{1,20}(\.[0-9]{1,10})?"
_ITEM_TYPE = f"STRUCT(name VARCHAR, text VARCHAR, number {_NUMBER})[]"

_CALL_ATTRIBUTES_CTE = f"""
objects AS MATERIALIZED (
    SELECT DISTINCT seq, call_type, body FROM product_calls
    WHERE call_type IN ('load', 'put', 'update', 'delete') AND if(json_valid(body), json_type(body), '') = 'OBJECT'),
members AS (
    SELECT seq, call_type, member.key AS name, arg_max(member.value, member.id) AS typed
    FROM objects, json_each(body) AS member GROUP BY ALL),
tags AS (
    SELECT seq, call_type, name, count(DISTINCT tag.key) = 1 AND arg_max(tag.type, tag.id) = 'VARCHAR' AS is_typed,
        max(tag.key) AS kind, arg_max(tag.value, tag.id) ->> '$' AS content
    FROM members, json_each(if(json_keys(typed) != [], typed, '{{"": 0}}')) AS tag GROUP BY seq, call_type, name),
carried AS MATERIALIZED (
    SELECT seq, call_type, name, if(is_typed AND kind = 'S', content, NULL) AS text,
        if(is_typed AND kind = 'N' AND regexp_full_match(content, '{_NUMBER_TEXT}'), content, NULL)::{_NUMBER} AS number,
        max(text) FILTER (name = 'ProductID') OVER whole_call AS item_key
    FROM tags WINDOW whole_call AS (PARTITION BY seq)
    QUALIFY item_key != '' AND bool_and(text IS NOT NULL OR number IS NOT NULL) OVER whole_call)"""

_PLAIN_ASSIGNMENTS = """
    SELECT seq, name, text, number, false AS is_delta FROM carried
    WHERE name NOT IN ('Stock', 'Decrement')
        OR seq NOT IN (SELECT seq FROM carried WHERE call_type = 'update' AND name = 'Decrement')
    UNION ALL
    SELECT taken.seq, 'Stock', NULL, if(stock.seq IS NULL, 0, stock.number) - taken.number,
        stock.number - taken.number IS NULL
    FROM carried AS taken LEFT JOIN carried AS stock ON stock.seq = taken.seq AND stock.name = 'Stock'
    WHERE taken.call_type = 'update' AND taken.name = 'Decrement'"""

_EXPRESSION_ASSIGNMENTS = """
    SELECT seq, name, text, number, false AS is_delta FROM carried WHERE call_type != 'update' OR name = 'ProductID'
    UNION ALL
    SELECT seq, changed, text, if(name = 'Decrement', -number, number), is_delta
    FROM carried JOIN (
        VALUES ('Decrement', 'Stock', true), ('Price', 'Price', true), ('Name', 'Name', false),
            ('Genre', 'Shelf.Genre', false)) AS clauses(name, changed, is_delta) USING (name)
    WHERE call_type = 'update'"""

_ATTRIBUTE_COLUMNS = (
    "each.name AS attribute_name, each.text AS text_value, each.number AS number_value"
)


def _replay_sql(assignments: str) -> str:
    """Build the replay CTEs: `images` has the `item` after each valid call, and `items` has the latest per key."""
    return f"""
WITH RECURSIVE {_CALL_ATTRIBUTES_CTE},
steps AS MATERIALIZED (
    SELECT item_key, seq, call_type, row_number() OVER (PARTITION BY item_key ORDER BY seq) AS step, list(name) AS names,
        list(struct_pack(name, text, number, is_delta)) AS assigned
    FROM ({assignments}) JOIN (SELECT DISTINCT item_key, seq, call_type FROM carried) USING (seq)
    GROUP BY item_key, seq, call_type),
images AS (
    SELECT DISTINCT item_key, 0::BIGINT AS step, 0::BIGINT AS seq, '' AS call_type, false AS failed, []::{_ITEM_TYPE} AS item
    FROM steps
    UNION ALL
    SELECT item_key, step, seq, call_type, list_bool_or([a.text IS NULL AND a.number IS NULL FOR a IN written]) AS fails,
        CASE WHEN fails THEN item WHEN call_type = 'delete' THEN [] WHEN call_type != 'update' THEN written
            ELSE written || [a FOR a IN item IF NOT list_contains(names, a.name)] END
    FROM (
        SELECT steps.*, item, [
            struct_pack(
                name := a.name,
                text := if(a.is_delta, NULL, a.text),
                number := a.number + if(a.is_delta, list_max([b.number FOR b IN item IF b.name = a.name]), 0))
            FOR a IN assigned] AS written
        FROM images JOIN steps ON steps.item_key = images.item_key AND steps.step = images.step + 1)),
items AS (SELECT item_key, arg_max(item, step) AS item FROM images GROUP BY item_key)"""


FINAL_ATTRIBUTES = f"""{_replay_sql(_PLAIN_ASSIGNMENTS)}
SELECT item_key, {_ATTRIBUTE_COLUMNS} FROM (SELECT item_key, unnest(item) AS each FROM items)"""

NEW_IMAGES = f"""{_replay_sql(_EXPRESSION_ASSIGNMENTS)}
SELECT seq, item_key, if(failed, 'failed', 'ok') AS outcome, {_ATTRIBUTE_COLUMNS}
FROM (SELECT seq, item_key, failed, unnest(if(failed, [NULL], item)) AS each FROM images WHERE call_type = 'update')"""

INDEX_ENTRIES = f"""{_replay_sql(_PLAIN_ASSIGNMENTS)},
entries AS (
    SELECT index_name, list_max([a.text FOR a IN item IF a.name = hash_key]) AS hash_value,
        list_max([a.number FOR a IN item IF a.name = range_key]) AS range_value, range_key, item_key, item
    FROM items, (VALUES ('genre-index', 'Genre', NULL), ('PriceIndex', 'Category', 'Price'))
        AS definitions(index_name, hash_key, range_key)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY index_name, hash_value ORDER BY range_value, item_key) AS position
    FROM entries WHERE hash_value != '' AND (range_key IS NULL OR range_value IS NOT NULL))
SELECT index_name, hash_value, range_value, position, item_key, {_ATTRIBUTE_COLUMNS}
FROM (SELECT *, unnest(item) AS each FROM numbered)"""

MID_PRICED_ELECTRONICS = f"""
SELECT dense_rank() OVER (ORDER BY position) AS position, item_key, attribute_name, text_value, number_value
FROM ({INDEX_ENTRIES})
WHERE hash_value = 'Electronics' AND range_value BETWEEN 100 AND 500 AND attribute_name IN ('Name', 'Price')"""

ATTRIBUTE_CHANGES = f"""{_replay_sql(_PLAIN_ASSIGNMENTS)},
held AS (SELECT item_key, step, unnest(item, recursive := true) FROM images),
compared AS (
    SELECT item_key, step, name AS attribute_name,
        CASE WHEN earlier.name IS NULL THEN 'added' WHEN later.name IS NULL THEN 'removed' ELSE 'changed' END AS change,
        earlier.text AS old_text, earlier.number AS old_number, later.text AS new_text, later.number AS new_number
    FROM (SELECT * REPLACE (step + 1 AS step) FROM held) AS earlier
    FULL JOIN held AS later USING (item_key, step, name))
SELECT seq, call_type, compared.* EXCLUDE (step) FROM compared JOIN steps USING (item_key, step)
WHERE old_text IS DISTINCT FROM new_text OR old_number IS DISTINCT FROM new_number"""

ITEMS_TO_RESTOCK = f"""{_replay_sql(_PLAIN_ASSIGNMENTS)},
found AS (
    SELECT item_key, [a FOR a IN item IF a.name IN ('Name', 'Price', 'Stock')] AS shown FROM items
    WHERE list_max([a.number FOR a IN item IF a.name = 'Stock']) < 10
            AND list_max([a.number FOR a IN item IF a.name = 'Price']) >= 20
        OR len(item) > 0 AND NOT list_contains([a.name FOR a IN item], 'Stock'))
SELECT item_key, {_ATTRIBUTE_COLUMNS}, (SELECT count(*) FROM items WHERE len(item) > 0) AS scanned_count,
    (SELECT count(*) FROM found) AS returned_count
FROM (SELECT item_key, unnest(if(len(shown) > 0, shown, [NULL])) AS each FROM found)"""
