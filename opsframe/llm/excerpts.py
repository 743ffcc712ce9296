"""Distributed lookups in hash arrays that are too large for a single machine.

Texts are grouped into bundles. Each bundle sends its distinct hashes to the tasks that memory-map the corresponding
shards, one shard at a time, and receives a table subset with the matching rows. A bundle requests each hash only once,
regardless of its frequency.

Requests and responses are many times larger than the texts, so bundles are processed one slice at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from opsframe.llm.arrays import rebatch_by_size, mix64, run_starts
from opsframe.llm.hash_arrays import HashArrays
from opsframe.llm.parcels import SHUFFLE_BLOCK_SCHEMA, Exchange
from opsframe.operators.summary import create_summary_df
from opsframe.scratch import stage

_FRAGMENT_SCHEMA = "bundle long, table long, records binary"
_SLICE_BUNDLES = 32
# Every slice reads all shards, so cap the slice count and use larger slices beyond this limit.
_MAX_SLICES = 64


class TableSubset:
    """A subset of a table, built from compressed fragments. Lookups of the requested hashes match the full table."""

    def __init__(self, pieces: Iterable[bytes], width: int):
        records = np.frombuffer(
            b"".join(map(zstandard.decompress, pieces)), np.uint64
        ).reshape(-1, 1 + width)
        self._hashes = pd.Index(records[:, 0])
        self._rows = np.vstack(
            [records[:, 1:].view(np.int64), np.zeros(width, np.int64)]
        )

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return a matrix with one row per hash. Missing hashes get a row of zeros."""
        return self._rows[self._hashes.get_indexer(hashes)]


TableSubsets = Mapping[int, TableSubset]


@dataclass(frozen=True)
class Bundles:
    """Staged rows with a `text` column, grouped into `count` single-batch bundles, and the fragments fetched so far."""

    rows: DataFrame
    count: int
    pieces: DataFrame
    widths: Mapping[int, int]

    @classmethod
    def of(cls, texts_df: DataFrame) -> "Bundles":
        """Group rows into bundles, staging the result so that bundle assignments are stable across task retries."""

        def assign_bundle_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bundle_id, batch in enumerate(
                rebatch_by_size(batches), TaskContext.get().partitionId() << 32
            ):
                yield batch.append_column("bundle", pa.repeat(bundle_id, len(batch)))

        bundled_df = stage(
            texts_df.mapInArrow(
                assign_bundle_ids,
                f"{texts_df.schema.toNullable().toDDL()}, bundle long",
            )
        )
        num_bundles = max(bundled_df.select("bundle").distinct().count(), 1)
        return cls(
            bundled_df,
            num_bundles,
            create_summary_df(texts_df.sparkSession, [], _FRAGMENT_SCHEMA),
            {},
        )

    def apply(
        self,
        step: Callable[[pa.RecordBatch, TableSubsets], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply `step` to each bundle and its table subsets, keyed by table ID. `step` must yield at least one batch."""
        widths = self.widths

        def apply_step(rows: pa.Table, fragments: pa.Table) -> pa.Table:
            fragment_rows = fragments.to_pylist()
            subsets = {
                table_id: TableSubset(
                    (
                        row["records"]
                        for row in fragment_rows
                        if row["table"] == table_id
                    ),
                    width,
                )
                for table_id, width in widths.items()
            }
            return pa.Table.from_batches(
                step(pa.concat_batches(rows.to_batches()), subsets)
            )

        return (
            self.rows.groupBy("bundle")
            .cogroup(self.pieces.groupBy("bundle"))
            .applyInArrow(apply_step, schema)
        )

    def fetch(
        self,
        tables: Mapping[int, HashArrays],
        get_hashes: Callable[[pa.Array, TableSubsets], Mapping[int, np.ndarray]],
    ) -> "Bundles":
        """Add subsets of identically sharded tables. `get_hashes` returns the hashes a bundle's texts need per table."""
        widths = {table_id: table.width for table_id, table in tables.items()}
        to_shards = Exchange(2 ** max(table.shard_bits for table in tables.values()))
        to_bundles = Exchange(self.count)

        def build_requests(
            batch: pa.RecordBatch, subsets: TableSubsets
        ) -> Iterator[pa.RecordBatch]:
            for table_id, hashes in get_hashes(batch["text"], subsets).items():
                hashes = np.sort(pd.unique(hashes))
                routing_cols = (
                    np.full(len(hashes), value)
                    for value in (batch["bundle"][0].as_py(), table_id)
                )
                yield from to_shards.scatter(
                    tables[table_id].shard_of(hashes), [*routing_cols, hashes]
                )

        def serve_requests(
            _: int, chunks: Iterator[np.ndarray]
        ) -> Iterator[pa.RecordBatch]:
            mapped_tables = {
                table_id: table.in_passing() for table_id, table in tables.items()
            }
            for requests in chunks:
                values = np.zeros((max(widths.values()), requests.shape[1]), np.uint64)
                for table_id, table in mapped_tables.items():
                    table_mask = requests[1] == table_id
                    values[: table.width, table_mask] = table.get(
                        requests[2, table_mask]
                    ).T
                responses = np.vstack([requests, values])[:, values.any(axis=0)]
                yield from to_bundles.scatter(
                    mix64(responses[0]) % np.uint64(to_bundles.groups), responses
                )

        def build_fragments(
            _: int, chunks: Iterator[np.ndarray]
        ) -> Iterator[pa.RecordBatch]:
            for responses in chunks:
                for table_id, width in widths.items():
                    matches = responses[:, responses[1] == table_id]
                    matches = matches[:, np.argsort(matches[0], kind="stable")]
                    for fragment in np.split(matches, run_starts(matches[0]), axis=1)[
                        1:
                    ]:
                        records = zstandard.compress(
                            fragment[2 : 3 + width].T.tobytes(), level=1
                        )
                        yield pa.record_batch(
                            {
                                "bundle": [int(fragment[0, 0])],
                                "table": [table_id],
                                "records": [records],
                            }
                        )

        responses_df = to_shards.per_group(
            self.apply(build_requests, SHUFFLE_BLOCK_SCHEMA),
            3,
            serve_requests,
            SHUFFLE_BLOCK_SCHEMA,
        )
        fragments_df = to_bundles.per_group(
            responses_df, 3 + max(widths.values()), build_fragments, _FRAGMENT_SCHEMA
        )
        return replace(
            self,
            pieces=self.pieces.union(fragments_df),
            widths={**self.widths, **widths},
        )

    def in_slices(self, transform: Callable[["Bundles"], DataFrame]) -> DataFrame:
        """Apply `transform` to each slice of bundles and union the results, staging each to free its shuffle data."""
        num_slices = min(math.ceil(self.count / _SLICE_BUNDLES), _MAX_SLICES)
        quantiles = [(i + 1) / num_slices for i in range(num_slices)]
        upper_bounds = (
            self.rows.select("bundle")
            .distinct()
            .agg(percentile_approx("bundle", quantiles))
            .first()[0]
            or []
        )
        result_dfs = []
        # Each file holds consecutive bundles, so the range filter skips files that belong to other slices.
        for lower, upper in pairwise([-1, *upper_bounds[:-1], 2**63 - 1]):
            rows_df, fragments_df = (
                df.where(col("bundle").between(lower + 1, upper))
                for df in (self.rows, self.pieces)
            )
            result_dfs.append(
                stage(
                    transform(
                        Bundles(
                            rows_df,
                            math.ceil(self.count / num_slices),
                            fragments_df,
                            self.widths,
                        )
                    )
                )
            )
        return reduce(DataFrame.union, result_dfs)
