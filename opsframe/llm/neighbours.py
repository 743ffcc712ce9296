"""Nearest neighbour search by inner product, using collision-counting LSH within blocks of vectors.

Each query first probes the block most likely to contain its neighbours. The k-th best score found there becomes its
score threshold. It then probes only the blocks whose upper bound reaches that threshold, and uses the threshold to
prune the search within them.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from opsframe.functions.columns import ceil_div
from opsframe.llm.collision_index import CollisionIndex, LshConfig
from opsframe.llm.vector_blocks import SAMPLE_COMPONENTS, VectorBlocks, as_matrix
from opsframe.operators.joins import SideTable
from opsframe.operators.ordering import top_n_per_group
from opsframe.scratch import materialize

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Bounds on queries per tile: enough to amortize rebuilding the block's index, but few enough to avoid long tasks.
_LEAST_TILE_QUERIES = 256
_MOST_TILE_QUERIES = 16_384


class SearchMetrics:
    """Accumulators for tuning: block probes (`visits`), table entries scanned (`counted`) and vectors `verified`."""

    def __init__(self, spark: SparkSession):
        self.visits, self.counted, self.verified = (
            spark.sparkContext.accumulator(0) for _ in range(3)
        )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    lsh_config: LshConfig = LshConfig(),
    block_rows: int = 8192,
    sample_components: int = SAMPLE_COMPONENTS,
    costs: SearchMetrics | None = None,
) -> DataFrame:
    """Return each query's approximate top `k` vectors by inner product, as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Scores are exact, in double precision, and
    ties go to the smaller id. A query never matches its own id, and matches all vectors if there are at most `k`.
    Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or non-finite component.
    Rows are deduplicated by id, keeping the smallest vector. Only vectors of the same dimension are compared. If
    either input is empty, the result is empty.

    All vectors are indexed, in blocks of about `block_rows` rows. Block centroids are fitted on a sample of about
    `sample_components` vector components. Each task searches one block for a subset of the queries routed to it.
    """
    blocks = VectorBlocks(
        materialize(_clean_vectors(vectors)), block_rows, sample_components
    )
    costs, embedding = costs or SearchMetrics(vectors.sparkSession), col("embedding")

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_block(query_table, vector_table, k, lsh_config, costs)

    def probe_blocks(routed: DataFrame) -> DataFrame:
        tiled_queries, tiled_vectors = _assign_tiles(
            routed.withColumn("block", explode("blocks")).drop("blocks"), blocks.vectors
        )
        tiles = tiled_queries.groupBy("block", "tile").cogroup(
            tiled_vectors.groupBy("block", "tile")
        )
        return tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )

    queries = materialize(
        _clean_vectors(queries).withColumn(
            "blocks", blocks.likeliest(col("vec_id"), embedding, k)
        )
    )
    initial_matches = materialize(
        probe_blocks(queries.withColumn("floor", lit(-math.inf)))
    )
    kth_score = when(count("*") == k, F.min("score")).alias("floor")
    thresholds = initial_matches.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
    with_thresholds = queries.join(thresholds, "vec_id", "left").withColumn(
        "floor", coalesce("floor", lit(-math.inf))
    )
    remaining_blocks = array_except(blocks.reaching(embedding, col("floor")), "blocks")
    candidates = initial_matches.union(
        probe_blocks(
            materialize(with_thresholds.withColumn("blocks", remaining_blocks))
        )
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    valid_df = df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _assign_tiles(probes: DataFrame, vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each block's queries into tiles and replicate the block's vectors to every tile.

    Blocks with no queries are not shuffled.
    """
    parallelism = probes.sparkSession.sparkContext.defaultParallelism
    num_probes = probes.count()
    queries_per_tile = min(
        max(num_probes // parallelism, _LEAST_TILE_QUERIES), _MOST_TILE_QUERIES
    )
    tile_counts = SideTable(
        probes.groupBy("block").agg(
            ceil_div(count("*"), queries_per_tile).alias("tiles")
        )
    )
    num_partitions = max(
        2 * parallelism, tile_counts.rows.agg(F.sum("tiles")).first()[0] or 0
    )
    query_tile = pmod(xxhash64("vec_id", "block"), "tiles")
    all_tiles = explode(sequence(expr("0L"), col("tiles") - 1))
    return tuple(
        tile_counts.join_to(df, ["block"], "inner", salt_by=["vec_id"])
        .select(*df.columns, tile.alias("tile"))
        .repartition(num_partitions, "block", "tile")
        for df, tile in ((probes, query_tile), (vectors, all_tiles))
    )


def _search_block(
    query_table: pa.Table,
    vector_table: pa.Table,
    k: int,
    lsh_config: LshConfig,
    costs: SearchMetrics,
) -> pa.Table:
    if not query_table.num_rows or not vector_table.num_rows:
        return _RESULT_SCHEMA.empty_table()
    index = CollisionIndex(
        *_extract_ids_and_vectors(vector_table.sort_by("vec_id")), lsh_config
    )
    query_ids, queries = _extract_ids_and_vectors(query_table)
    neighbour_ids, scores = zip(
        *index.search(query_ids, queries, k, query_table["floor"].to_numpy())
    )
    costs.visits.add(len(queries))
    costs.counted.add(index.counted)
    costs.verified.add(index.verified)
    repeated_query_ids = np.repeat(query_ids, list(map(len, neighbour_ids)))
    return pa.table(
        [repeated_query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)],
        schema=_RESULT_SCHEMA,
    )


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), as_matrix(table["embedding"].combine_chunks())
