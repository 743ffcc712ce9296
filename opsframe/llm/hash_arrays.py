"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd

from opsframe.llm.arrays import downcast_unsigned, lengths_to_offsets, run_starts
from opsframe.llm.workers import folder_bytes, map_arrays, save_arrays

_SLOT_BITS = 4
# Small enough that the probed keys stay in the CPU cache between binary search steps.
_SEARCH_BATCH_SIZE = 8192


@dataclass
class HashArrays:
    """A lookup table sharded into `2 ** shard_bits` files by the leading bits of the hash.

    The next bits select a slot in the shard's directory, which points to about a dozen sorted keys. Shard and slot bits
    need not be stored, so 32 `key_bits` give one false positive per 300 million lookups, and 64 give none.
    Most rows of counts are duplicates, so they are dictionary-encoded per shard and each key stores only a short code.
    """

    path: str
    shard_bits: int
    width: int
    key_bits: int = 32
    is_shared: bool = True
    _mapped: dict[int, dict[str, np.ndarray]] = field(default_factory=dict, repr=False)

    def in_passing(self) -> "HashArrays":
        """Return a temporary, unshared view of the table whose memory maps and copies are released with it."""
        return replace(self, is_shared=False, _mapped={})

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard index of each hash."""
        return _leading_bits(hashes, self.shard_bits)

    def stored_bytes(self) -> int:
        """Return the total size of all shards in bytes."""
        return folder_bytes(self.path)

    def write(self, shard: int, hashes: np.ndarray, columns: np.ndarray) -> None:
        """Write one shard from hashes in ascending order and a matrix with one row per count column."""
        slot_bits = max(0, len(hashes).bit_length() - _SLOT_BITS)
        slots, keys = self._split(hashes, slot_bits)
        codes = np.zeros(len(hashes), np.int64)
        for column in columns:
            column_codes, uniques = pd.factorize(column)
            codes, _ = pd.factorize(codes * len(uniques) + column_codes)
        row_idx_by_code = np.zeros(codes.max(initial=-1) + 1, np.int64)
        row_idx_by_code[codes] = np.arange(len(codes))
        directory = lengths_to_offsets(np.bincount(slots, minlength=2**slot_bits))
        arrays = {
            "directory": downcast_unsigned(directory),
            "keys": keys,
            "codes": downcast_unsigned(codes),
        }
        save_arrays(
            self._file(shard),
            arrays | {"rows": downcast_unsigned(columns[:, row_idx_by_code].T.ravel())},
        )

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return a matrix with one row of counts per hash, with all zeros for missing hashes."""
        order = np.argsort(downcast_unsigned(self.shard_of(hashes)), kind="stable")
        counts = np.zeros((len(hashes), self.width), np.int64)
        for start in range(0, len(hashes), _SEARCH_BATCH_SIZE):
            batch_idx = order[start : start + _SEARCH_BATCH_SIZE]
            matched_idx, rows = self._search(hashes.take(batch_idx))
            counts[batch_idx[matched_idx]] = rows
        return counts

    def distinct_rows(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows of counts and the number of keys that map to each."""
        arrays = self._arrays(shard)
        return arrays["rows"].astype(np.int64), np.bincount(arrays["codes"])

    def _search(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and rows of matched hashes. Shards are searched together, as each may get few lookups."""
        shards = self.shard_of(hashes)
        starts = run_starts(shards)
        slot_bits = [
            (len(self._arrays(shard)["directory"]) - 1).bit_length() - 1
            for shard in shards[starts].tolist()
        ]
        slots, lookup_keys = self._split(
            hashes,
            np.array(slot_bits, np.uint64).repeat(np.diff(starts, append=len(shards))),
        )
        positions, stops = (
            self._reader("directory", shards)(slots[:, None] + [0, 1])
            .astype(np.int64)
            .T
        )
        non_empty = np.flatnonzero(positions < stops)
        shards, lookup_keys, positions, last_positions = (
            shards[non_empty],
            lookup_keys[non_empty],
            positions[non_empty],
            stops[non_empty] - 1,
        )
        read_keys = self._reader("keys", shards)
        for power in reversed(
            range(int((last_positions - positions).max(initial=0)).bit_length())
        ):
            probes = np.minimum(positions + 2**power, last_positions)
            positions += (probes - positions) * (read_keys(probes) <= lookup_keys)
        matched_idx = np.flatnonzero(read_keys(positions) == lookup_keys)
        codes = self._reader("codes", shards[matched_idx])(positions[matched_idx])
        return non_empty[matched_idx], self._reader("rows", shards[matched_idx])(
            codes
        ).reshape(-1, self.width)

    def _reader(
        self, name: str, shards: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that reads array `name` at one position per entry of `shards`, which must be sorted."""
        starts = run_starts(shards).tolist()
        arrays = [self._arrays(shard)[name] for shard in shards[starts].tolist()]
        runs = list(zip(arrays, map(slice, starts, [*starts[1:], None])))
        return lambda positions: np.concatenate(
            [array.take(positions[run], 0) for array, run in runs] or [positions]
        )

    def _split(
        self, hashes: np.ndarray, slot_bits: int | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        suffixes = hashes << self.shard_bits
        return _leading_bits(suffixes, slot_bits), _leading_bits(
            suffixes << slot_bits, self.key_bits
        ).astype(f"uint{self.key_bits}")

    def _arrays(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self._mapped:
            arrays = map_arrays(self._file(shard), self.is_shared)
            self._mapped[shard] = arrays | {
                "rows": arrays["rows"].reshape(-1, self.width)
            }
        return self._mapped[shard]

    def _file(self, shard: int) -> str:
        return f"{self.path}/{shard:08d}.arrow"


def _leading_bits(hashes: np.ndarray, bits: int | np.ndarray) -> np.ndarray:
    return (hashes >> 64 - bits).view(np.int64)
