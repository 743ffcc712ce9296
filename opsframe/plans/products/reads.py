"""Product table reads: index key queries, pagination, batch lookups and scans."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    left,
    length,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from opsframe.functions.columns import ceil_div
from opsframe.jobs import job
from opsframe.operators.joins import lookup_join
from opsframe.operators.ordering import add_row_number
from opsframe.operators.summary import union_all
from opsframe.plans.products.calls import KEY_COLUMNS, read_valid_calls
from opsframe.plans.products.changes import read_loaded_items
from opsframe.plans.products.store import PRICE_INDEX, SecondaryIndex, ProductStore
from opsframe.scratch import materialize, resolve_output_dir, stage
from opsframe.sinks.files import Folder
from opsframe.sinks.keyed import KeyedTable
from opsframe.sources.tables import read_table

LOW_STOCK_THRESHOLD = 10
PAGE_SIZE = 3

_DEFAULT_PROJECTION = ("product_id", "name", "price", "stock")


@dataclass(frozen=True)
class KeyQuery:
    """A query for a single hash key value of an index.

    Clauses apply in this order: `key_condition` (SQL on the range key), `start_after` (a cursor holding the index's
    sort column values from the previous page's last row), sort direction, `limit`, `filter` (SQL on any attribute)
    and `projection`. The filter runs after the limit, so it reduces the rows returned but not the read cost.
    """

    hash_value: str
    key_condition: str | None = None
    start_after: Sequence | None = None
    descending: bool = False
    limit: int | None = None
    filter: str | None = None
    projection: Sequence[str] | None = None


# Price index access patterns: full category, range, comparison, descending order, projection and limit.
STANDARD_QUERIES = (
    KeyQuery("Electronics"),
    KeyQuery("Electronics", "price BETWEEN 100 AND 500"),
    KeyQuery("Books", "price >= 25"),
    KeyQuery("Home", descending=True),
    KeyQuery("Clothing", projection=("name", "price")),
    KeyQuery("Electronics", limit=PAGE_SIZE),
)


def is_low_stock(below: int = LOW_STOCK_THRESHOLD) -> Column:
    """Return a predicate for stock below the threshold. A null stock never matches."""
    return col("stock") < below


def scan_index_entries(
    entries: DataFrame, index: SecondaryIndex, query: KeyQuery
) -> DataFrame:
    """Return the index entries a query scans, flagged with `returned` (passes the filter) and `has_more`."""
    df = entries.filter(col(index.hash_key) == query.hash_value).filter(
        query.key_condition or "true"
    )
    if query.start_after is not None:
        cursor_fields = zip(index.order, query.start_after, strict=True)
        cursor = struct(
            *(
                lit(value).cast(entries.schema[name].dataType).alias(name)
                for name, value in cursor_fields
            )
        )
        df = df.filter(
            struct(*index.order) < cursor
            if query.descending
            else struct(*index.order) > cursor
        )
    df = df.withColumn("returned", expr(f"({query.filter or 'true'}) IS TRUE"))
    if query.limit is None:
        return df.withColumn("has_more", lit(False))
    sort_order = [desc(name) if query.descending else asc(name) for name in index.order]
    has_more = count("*").over(Window.partitionBy(index.hash_key)) > query.limit
    page_with_lookahead = (
        df.orderBy(*sort_order).limit(query.limit + 1).withColumn("has_more", has_more)
    )
    return page_with_lookahead.orderBy(*sort_order).limit(query.limit)


def run_queries(
    table: KeyedTable,
    index: SecondaryIndex,
    queries: Sequence[KeyQuery],
    output_columns: Sequence[str] = _DEFAULT_PROJECTION,
) -> DataFrame:
    """Run queries against a stored index and return `query_no`, `position`, the `output_columns` and `has_more`.

    Each query reads only the partition for its hash key. Attributes outside a query's projection are null.
    """

    def run_query(query_no: int, query: KeyQuery) -> DataFrame:
        df = scan_index_entries(
            table.read_key(**{index.hash_key: query.hash_value}), index, query
        ).filter("returned")
        projection = output_columns if query.projection is None else query.projection
        return df.select(
            lit(query_no).alias("query_no"),
            when(lit(not query.descending), struct(*index.order)).alias("forward"),
            when(lit(query.descending), struct(*index.order)).alias("backward"),
            *(
                when(lit(name in projection), col(name)).alias(name)
                for name in output_columns
            ),
            "has_more",
        )

    results = union_all(
        run_query(query_no, query) for query_no, query in enumerate(queries, start=1)
    )
    numbered = add_row_number(
        results, ["query_no"], ["forward", desc("backward")], "position"
    )
    return numbered.select("query_no", "position", *output_columns, "has_more")


def paginate_index(items: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate the price index by category, returning one row per page with the cursor for the next page."""
    entries = PRICE_INDEX.entries(items).select("category", *PRICE_INDEX.order)
    numbered = add_row_number(entries, ["category"], PRICE_INDEX.order, "position")
    # Copy each page's first entry to the previous page as a lookahead row that sets `has_more`.
    page = ceil_div("position", page_size)
    is_page_boundary = (col("position") > page_size) & (
        (col("position") - 1) % page_size == 0
    )
    page_entries = numbered.withColumn(
        "page_no",
        explode(when(is_page_boundary, array(page, page - 1)).otherwise(array(page))),
    )
    position = when(col("page_no") == page, col("position"))
    return page_entries.groupBy("category", "page_no").agg(
        count(position).cast("int").alias("item_count"),
        min_by("product_id", position).alias("first_product_id"),
        max_by("price", position).alias("last_price"),
        max_by("product_id", position).alias("last_product_id"),
        bool_or(position.isNull()).alias("has_more"),
    )


def run_lookups(items: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join gets (full key) and queries (product ID and category prefix) to items, numbered in category order.

    Each distinct lookup is evaluated once. Categories are truncated to the prefix lengths requested for their
    product, which allows an equi-join and avoids a per-product cross join of lookups and items.
    """
    lookup_keys = ["call_type", "product_id", "asked"]
    lookups = materialize(
        lookups.select("seq", "call_type", "product_id", col("category").alias("asked"))
    )
    prefix_lengths = lookups.groupBy("product_id").agg(
        collect_set(length("asked")).alias("lengths")
    )
    prefixes = (
        lookup_join(
            items.select(*KEY_COLUMNS, "name", "price", "stock"),
            prefix_lengths,
            ["product_id"],
        )
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length("category"))
        .withColumn("asked", left("category", "length"))
        .drop("lengths", "length")
    )
    matches = lookup_join(
        prefixes, lookups.select(*lookup_keys).distinct(), ["product_id", "asked"]
    ).filter((col("call_type") == "query") | (col("asked") == col("category")))
    return lookup_join(
        lookups,
        add_row_number(matches, lookup_keys, ["category"], "position"),
        lookup_keys,
    ).select(
        "seq",
        "call_type",
        col("position").cast("int"),
        *KEY_COLUMNS,
        "name",
        "price",
        "stock",
    )


def scan(items: DataFrame, condition: Column) -> DataFrame:
    """Return the items matching a condition, with the total `scanned_count` and `returned_count` on each row.

    Both counts are observed in the same pass that stages the matches, so non-matching items are never stored.
    """
    metrics = {"scanned_count": count("*"), "returned_count": count_if(condition)}
    observation = Observation()
    observed_items = items.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    matches = stage(observed_items.filter(condition))
    return matches.withColumns(
        {name: lit(observation.get.get(name, 0)).cast("long") for name in metrics}
    )


@job
def product_index_queries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the six standard key queries on a stored price index.

    Use the product store's index if the output directory has a store; otherwise build one from the load calls.
    """
    output_path = resolve_output_dir(spark, output_dir)
    if Folder(spark, output_path).exists("items"):
        index = ProductStore(spark, output_path).add_index(PRICE_INDEX)
    else:
        index = PRICE_INDEX.open(spark, f"{output_path}/loaded_price_index")
        index.sync(
            index.read(),
            materialize(PRICE_INDEX.entries(read_loaded_items(spark, data_dir))),
        )
    return run_queries(index, PRICE_INDEX, STANDARD_QUERIES)


@job
def product_index_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Split the price index into pages with cursors, so that a client can paginate any category."""
    return paginate_index(read_loaded_items(spark, data_dir), page_size)


@job
def product_key_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all point reads and category-prefix queries against the loaded items."""
    return run_lookups(
        read_loaded_items(spark, data_dir),
        read_valid_calls(spark, data_dir, "get", "query"),
    )


@job
def product_low_stock_scan(
    spark: SparkSession, data_dir: str, below: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Scan all loaded items and return those with stock below the threshold."""
    return scan(
        read_loaded_items(spark, data_dir).select(*KEY_COLUMNS, "name", "stock"),
        is_low_stock(below),
    )
