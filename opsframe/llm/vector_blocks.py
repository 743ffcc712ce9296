"""Partitioning of vectors into blocks that a query can prune without reading them.

A *cell* holds the vectors that share a dimension, a norm band and a nearest centre. Its maximum angle from that centre
and its minimum and maximum norms bound every inner product with its vectors. Only the centres are fitted on a sample;
cell statistics cover all vectors, so the bounds always hold.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from opsframe.llm.arrays import mix64, concat_ranges
from opsframe.llm.collision_index import normalize_vectors
from opsframe.llm.frames import add_fields
from opsframe.llm.workers import cache_per_worker
from opsframe.scratch import materialize

# Approximate total number of vector components in the sample used to fit the centres.
SAMPLE_COMPONENTS = 2_000_000

# These limits allow at most 33 bands and 33,792 cells per dimension, regardless of the number of vectors.
_MAX_CENTRES = 1024
_BANDS_PER_DOUBLING = 2
_OUTERMOST_BAND = 16
_CELLS_PER_BLOCK = 32
# Small tables use smaller blocks, down to this size, so that every core gets a block.
_MIN_BLOCK_ROWS = 1024
_CELL_KEYS = ["dimension", "band", "centre"]
_PRODUCTS_PER_BATCH = 2**20
_ROUNDING_TOLERANCE = 1e-7


class VectorBlocks:
    """An index that assigns each row of `vectors` (`vec_id`, `embedding`) to a `block` and routes queries to blocks.

    A block holds about `block_rows` vectors from one norm band, so a large-norm outlier does not slow down searches
    of the others. Small cells share a block. A large cell, such as many duplicates of a vector, is split by id.
    """

    def __init__(
        self,
        vectors: DataFrame,
        block_rows: int,
        sample_components: int = SAMPLE_COMPONENTS,
    ):
        spark = vectors.sparkSession
        row_count, component_count = vectors.agg(
            F.count("*"), F.sum(size("embedding"))
        ).first()
        block_rows = min(
            block_rows,
            max(row_count // spark.sparkContext.defaultParallelism, _MIN_BLOCK_ROWS),
        )
        fits = _fit_centres(
            vectors,
            block_rows,
            step=math.ceil((component_count or 1) / sample_components),
        )
        get_fits = cache_per_worker(spark, dict, fits)

        @arrow_udf(
            "struct<dimension: long, band: long, centre: long, cosine: double, length: double>"
        )
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            cells = np.zeros((3, len(embeddings)), np.int64)
            metrics = np.zeros((2, len(embeddings)))
            for rows, unit_vectors, norms in _batch_by_dimension(
                embeddings, _PRODUCTS_PER_BATCH // _MAX_CENTRES
            ):
                centres, median_norm = _get_dimension_fit(
                    get_fits(), unit_vectors.shape[1]
                )
                bands = np.round(
                    _BANDS_PER_DOUBLING * (np.log2(norms) - math.log2(median_norm))
                )
                cosines = unit_vectors @ centres.T
                cells[0, rows], cells[1, rows] = unit_vectors.shape[1], bands.clip(
                    -_OUTERMOST_BAND, _OUTERMOST_BAND
                )
                cells[2, rows], metrics[:, rows] = cosines.argmax(axis=1), (
                    cosines.max(axis=1),
                    norms,
                )
            return pa.StructArray.from_arrays(
                [*cells, *metrics], [*_CELL_KEYS, "cosine", "length"]
            )

        assigned = materialize(add_fields(vectors, assign_cells("embedding")))
        aggs = (
            "count(*) AS rows",
            "min(cosine) AS cosine",
            "min(length) AS shortest",
            "max(length) AS longest",
        )
        cells = (
            assigned.groupBy(*_CELL_KEYS)
            .agg(*map(expr, aggs))
            .toArrow()
            .to_pandas()
            .sort_values(_CELL_KEYS)
        )
        cells = _assign_blocks(cells, block_rows)
        block_ranges = spark.createDataFrame(
            pa.Table.from_pandas(
                cells[[*_CELL_KEYS, "first", "count"]], preserve_index=False
            )
        )
        block = (col("first") + pmod(xxhash64("vec_id"), "count")).alias("block")
        self.vectors = assigned.join(broadcast(block_ranges), _CELL_KEYS).select(
            "vec_id", "embedding", block
        )

        by_dimension = {
            dim: (_get_dimension_fit(fits, dim)[0], group)
            for dim, group in cells.groupby("dimension")
        }
        self._cells = cache_per_worker(spark, dict, by_dimension)
        self._rows_at_once = _PRODUCTS_PER_BATCH // (len(cells) + 1)

    def likeliest(self, query_id: Column, query: Column, k: int) -> Column:
        """Return a one-element array with the best block to probe for `k` matches, or null for an unseen dimension."""
        get_cells = self._cells
        batch_size = self._rows_at_once

        @arrow_udf("array<long>")
        def select_best_block(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
            blocks = [None] * len(ids)
            salts = (mix64(ids.to_numpy().view(np.uint64)) >> 1).view(np.int64)
            for rows, _, cosines, cells in _iter_cell_similarities(
                embeddings, get_cells(), batch_size
            ):
                has_enough_rows = cells["block_rows"].to_numpy() >= min(
                    k + 1, cells["block_rows"].max()
                )
                best = cells.iloc[
                    np.where(
                        has_enough_rows, cosines * cells["longest"].to_numpy(), -np.inf
                    ).argmax(axis=1)
                ]
                for row, block in zip(
                    rows, best["first"] + salts[rows] % best["count"]
                ):
                    blocks[row] = [block]
            return pa.array(blocks, pa.list_(pa.int64()))

        return select_best_block(query_id, query)

    def reaching(self, query: Column, min_score: Column) -> Column:
        """Return the blocks that may hold a vector whose inner product with the query is at least `min_score`."""
        get_cells = self._cells
        batch_size = self._rows_at_once

        @arrow_udf("array<long>")
        def find_candidate_blocks(
            embeddings: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            blocks = [None] * len(min_scores)
            for rows, norms, cosines, cells in _iter_cell_similarities(
                embeddings, get_cells(), batch_size
            ):
                angle_gaps = np.arccos(cosines.clip(-1, 1)) - np.arccos(
                    cells["cosine"].to_numpy().clip(-1, 1)
                )
                max_cosines = np.cos(angle_gaps.clip(min=0)) + _ROUNDING_TOLERANCE
                upper_bounds = max_cosines * np.where(
                    max_cosines > 0, cells["longest"], cells["shortest"]
                )
                first_blocks = cells["first"].to_numpy()
                counts = cells["count"].to_numpy()
                for row, is_pruned in zip(
                    rows, upper_bounds < (min_scores.to_numpy()[rows] / norms)[:, None]
                ):
                    blocks[row] = np.unique(
                        concat_ranges(first_blocks[~is_pruned], counts[~is_pruned])
                    )
            return pa.array(blocks, pa.list_(pa.int64()))

        return find_candidate_blocks(query, min_score)


def as_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    return (
        embeddings.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(embeddings), -1)
    )


def _fit_centres(
    vectors: DataFrame, block_rows: int, step: int
) -> dict[int, tuple[np.ndarray, float]]:
    """Return the centres and median norm per dimension, choosing centres by farthest-first traversal of a sample."""
    sample = (
        vectors.where(xxhash64("vec_id", lit("sample")) % step == 0)
        .toArrow()
        .sort_by("vec_id")
    )
    fits = {}
    for _, unit_vectors, norms in _batch_by_dimension(
        sample["embedding"].combine_chunks(), len(sample)
    ):
        selected = [0]
        max_cosines = np.full(len(unit_vectors), -1.0)
        while len(selected) < min(
            _CELLS_PER_BLOCK * step * len(unit_vectors) / block_rows,
            _MAX_CENTRES,
            len(unit_vectors),
        ):
            max_cosines = np.maximum(
                max_cosines, unit_vectors @ unit_vectors[selected[-1]]
            )
            selected.append(max_cosines.argmin())
        fits[unit_vectors.shape[1]] = _order_by_proximity(
            unit_vectors[selected]
        ), float(np.median(norms))
    return fits


def _order_by_proximity(centres: np.ndarray) -> np.ndarray:
    """Order centres by a greedy nearest-neighbour tour, so that cells sharing a block are close together."""
    cosines, tour = centres @ centres.T, [0]
    while len(tour) < len(centres):
        cosines[:, tour[-1]] = -np.inf
        tour.append(cosines[tour[-1]].argmax())
    return centres[tour]


def _get_dimension_fit(
    fits: dict[int, tuple[np.ndarray, float]], dimension: int
) -> tuple[np.ndarray, float]:
    """Return a dimension's centres and median norm, defaulting to one arbitrary centre if it was not sampled."""
    return fits.get(dimension) or (np.eye(1, dimension), 1.0)


def _assign_blocks(cells: pd.DataFrame, block_rows: int) -> pd.DataFrame:
    """Pack sorted cells into blocks, adding each cell's `first` block, block `count` and block size `block_rows`."""
    first_blocks = []
    counts = -(-cells["rows"] // block_rows)
    last_band, filled_rows, next_block = None, 0, 0
    for *band, row_count, count in zip(
        cells["dimension"], cells["band"], cells["rows"], counts
    ):
        if band != last_band or filled_rows + row_count > block_rows:
            last_band = band
            filled_rows = 0
            next_block = next_block + count
        filled_rows += row_count
        first_blocks.append(next_block - count)
    cells = cells.assign(first=np.array(first_blocks, np.int64), count=counts)
    return cells.assign(
        block_rows=cells.groupby("first")["rows"].transform("sum") // counts
    )


def _batch_by_dimension(
    embeddings: pa.Array, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, unit vectors, norms) for batches of vectors of equal dimension."""
    dimensions = embeddings.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        for rows in np.array_split(
            indices, math.ceil(len(indices) / max(batch_size, 1))
        ):
            yield rows, *normalize_vectors(as_matrix(embeddings.take(rows)))


def _iter_cell_similarities(
    embeddings: pa.Array, by_dimension: dict, batch_size: int
) -> Iterator[tuple]:
    """Yield (row indices, norms, cosine similarities to each cell's centre, cells) for batches of queries."""
    for rows, unit_vectors, norms in _batch_by_dimension(
        embeddings, min(batch_size, _PRODUCTS_PER_BATCH // _MAX_CENTRES)
    ):
        if unit_vectors.shape[1] in by_dimension:
            centres, cells = by_dimension[unit_vectors.shape[1]]
            yield rows, norms, (unit_vectors @ centres.T)[:, cells["centre"]], cells
