"""Lookups and grouping for arrays of 64-bit hashes, whose high bits are uniformly distributed.

Most keys are resolved by indexing an array with those bits. Slot collisions fall back to pandas.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class HashIndex:
    """An index of distinct hashes with ``pandas.Index``-style lookups."""

    keys: np.ndarray

    def get_indexer(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of each target key, or -1 if it is missing."""
        if not len(self.keys):
            return np.full(len(targets), -1)
        table, collision_index, positions = self._tables
        indexer = table[_slot_indices(targets, table)].astype(np.int64)
        unresolved = np.flatnonzero(indexer < 0)
        indexer = (indexer + 1) * (self.keys[indexer] == targets) - 1
        indexer[unresolved] = positions[
            collision_index.get_indexer(targets[unresolved])
        ]
        return indexer

    @cached_property
    def _tables(self) -> tuple[np.ndarray, pd.Index, np.ndarray]:
        table, slots = _build_hash_table(self.keys, max(4 * len(self.keys), 1 << 15))
        table[slots[table[slots] != np.arange(len(slots))]] = -1
        collisions = np.flatnonzero(table[slots] < 0)
        return table, pd.Index(self.keys[collisions]), np.append(collisions, -1)


def find_representative_indices(keys: np.ndarray) -> np.ndarray:
    """Return, for each hash, the index of one representative shared by all equal hashes."""
    table, slots = _build_hash_table(keys, 2 * len(keys) + 1)
    representatives = table[slots].astype(np.int64)
    collisions = np.flatnonzero(keys[representatives] != keys)
    codes, uniques = pd.factorize(keys[collisions])
    index_by_code = np.empty(len(uniques), np.int64)
    index_by_code[codes] = collisions
    representatives[collisions] = index_by_code[codes]
    return representatives


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode hashes as ``(codes, uniques)``, with the unique values in no particular order."""
    representatives = find_representative_indices(keys)
    unique_idx = np.flatnonzero(representatives == np.arange(len(keys)))
    codes = np.empty(len(keys), "i4")
    codes[unique_idx] = np.arange(len(unique_idx))
    return codes[representatives], keys[unique_idx]


def _build_hash_table(
    keys: np.ndarray, min_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a table holding one key's position per occupied slot, and the slot of every key."""
    table = np.zeros(1 << min_slots.bit_length(), np.int32)
    slots = _slot_indices(keys, table)
    table[slots] = np.arange(len(keys), dtype=np.int32)
    return table, slots


def _slot_indices(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (keys >> (65 - len(table).bit_length())).view(np.int64)
