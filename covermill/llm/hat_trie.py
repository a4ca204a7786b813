"""Batched counting of short word ID sequences (n-grams) within a single task.

The data structure is from Askitis and Sinha, "HAT-trie: A Cache-conscious Trie-based Data Structure
for Strings" (2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from covermill.llm.batches import splitmix64

Counts = tuple[np.ndarray, np.ndarray]


class HatTrie:
    """A trie node that maps each range of word IDs to a hash container or a child node.

    A key packs up to `words` IDs of `bits` bits each, with the first word in the most significant
    bits, and is zero-padded. A container that exceeds `capacity` keys is split on the word at this
    level, and a single word that exceeds it bursts into its own node. This keeps containers small
    enough for the CPU cache, and only frequent prefixes add a level.
    """

    def __init__(self, words: int, bits: int, capacity: int = 1 << 15) -> None:
        self._words = words
        self._bits = bits
        self._capacity = capacity
        self._lows: list[int] = [0]
        self._children: list[HatTrie | _HashContainer] = [_HashContainer()]

    def __len__(self) -> int:
        return sum(map(len, self._children))

    @property
    def height(self) -> int:
        """The number of trie nodes on the longest path to a container."""
        return 1 + max(child.height for child in self._children)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment the counts for `keys`, which must be sorted, distinct and non-zero."""
        child_ranges = pairwise(
            [*keys.searchsorted(np.uint64(self._lows)).tolist(), len(keys)]
        )
        for child_idx, (start, end) in reversed(list(enumerate(child_ranges))):
            if start == end:
                continue
            child = self._children[child_idx]
            child_slice = slice(child_idx, child_idx + 1)
            child.add(keys[start:end], counts[start:end])
            if isinstance(child, _HashContainer) and len(child) > self._capacity:
                splits = self._burst(self._lows[child_idx], *child.entries())
                self._lows[child_slice], self._children[child_slice] = zip(
                    *splits, strict=True
                )

    def entries(self) -> Counts:
        """Return all keys in sorted order with their counts. Sorting is only needed per container."""
        keys, counts = zip(*(child.entries() for child in self._children), strict=True)
        return np.concatenate(keys), np.concatenate(counts)

    def prefix_counts(self) -> Counts:
        """Return every key prefix, from the empty prefix to the full key, with its subtree total."""
        (keys, counts), levels = self.entries(), []
        for shift in range(0, (self._words + 1) * self._bits, self._bits):
            keys = keys >> shift << shift
            group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            keys = keys[group_starts]
            counts = np.add.reduceat(counts, group_starts)
            is_valid_prefix = (keys == 0) | ((keys >> shift) % (1 << self._bits) > 0)
            levels.append((keys[is_valid_prefix], counts[is_valid_prefix]))
        keys, counts = zip(*levels, strict=True)
        return np.concatenate(keys), np.concatenate(counts)

    def _burst(
        self, lower_bound: int, keys: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, HatTrie | _HashContainer]]:
        """Split sorted keys into children, yielding each with the lower bound of its key range."""
        if len(keys) <= self._capacity:
            yield lower_bound, _populate_child(_HashContainer(), keys, counts)
            return
        shift = (self._words - 1) * self._bits
        pivot_word = int(keys[len(keys) // 2]) >> shift
        pivot_low = pivot_word << shift
        pivot_high = (pivot_word + 1) << shift
        start, stop = keys.searchsorted(np.uint64([pivot_low, pivot_high]))
        exceeds_capacity = stop - start > self._capacity
        pivot_child = (
            HatTrie(self._words - 1, self._bits, self._capacity)
            if exceeds_capacity
            else _HashContainer()
        )
        yield from self._burst(lower_bound, keys[:start], counts[:start])
        yield pivot_low, _populate_child(
            pivot_child, keys[start:stop], counts[start:stop]
        )
        yield from self._burst(pivot_high, keys[stop:], counts[stop:])


class _HashContainer:
    """A linear-probing hash table with a maximum load factor of 0.5. Key 0 marks an empty slot."""

    height = 0

    def __init__(self) -> None:
        self._clear(0)

    def __len__(self) -> int:
        return self._size

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        required_slots = 2 * (self._size + len(keys))
        if required_slots > len(self._keys):
            existing_entries = self._held()
            self._clear(1 << (required_slots - 1).bit_length())
            self.add(*existing_entries)
        slots = splitmix64(keys).view(np.int64)
        while len(keys):
            slots &= len(self._keys) - 1
            is_empty = self._keys[slots] == 0
            self._keys[slots[is_empty]] = keys[is_empty]
            is_match = self._keys[slots] == keys
            self._counts[slots[is_match]] += counts[is_match]
            self._size += int(np.count_nonzero(is_empty & is_match))
            keys = keys[~is_match]
            counts = counts[~is_match]
            slots = slots[~is_match] + 1

    def entries(self) -> Counts:
        keys, counts = self._held()
        order = keys.argsort()
        return keys[order], counts[order]

    def _held(self) -> Counts:
        occupied_slots = np.flatnonzero(self._keys)
        return self._keys[occupied_slots], self._counts[occupied_slots]

    def _clear(self, num_slots: int) -> None:
        self._keys, self._counts = np.zeros(num_slots, np.uint64), np.zeros(
            num_slots, np.int64
        )
        self._size = 0


def _populate_child(
    child: HatTrie | _HashContainer, keys: np.ndarray, counts: np.ndarray
) -> HatTrie | _HashContainer:
    child.add(keys, counts)
    return child
