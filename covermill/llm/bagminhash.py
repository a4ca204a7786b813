"""MinHash signatures whose components match with probability equal to weighted Jaccard similarity.

The method is from Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from covermill.llm.batches import splitmix64
from covermill.llm.words import segment_unspaced_texts

_STRIDE = np.uint64(0x9E3779B97F4A7C15)


class Multisets(NamedTuple):
    """Non-empty multisets stored contiguously as sorted element hashes and their counts."""

    elements: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def build_shingle_multisets(texts: pa.Array, width: int) -> Multisets:
    """Count each text's shingles of `width` lowercased words. A shorter text is a single shingle."""
    words = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(segment_unspaced_texts(pc.utf8_lower(texts)))
    )
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = np.append(hashes[encoded.indices.to_numpy()], np.zeros(width, np.uint64))
    offsets = words.offsets.to_numpy()
    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])

    shingles = np.zeros(len(remaining_words), np.uint64)
    for position in range(width):
        shingles *= _STRIDE
        shingles += hashes[position : position + len(shingles)] * (
            remaining_words > position
        )
    sizes = np.maximum(np.diff(offsets) - width + 1, 1)
    spans = zip(offsets.tolist(), sizes.tolist(), strict=False)
    sorted_shingles = np.concatenate(
        [np.sort(shingles[start : start + size]) for start, size in spans]
    )
    starts = np.append(0, np.cumsum(sizes))
    is_run_start = np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
    is_run_start[starts[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return Multisets(
        sorted_shingles[run_starts],
        np.diff(run_starts, append=len(sorted_shingles)),
        run_starts.searchsorted(starts),
    )


def bag_minhash(bags: Multisets, size: int, seed: int = 0) -> np.ndarray:
    """Compute a signature of `size` 64-bit components for each bag.

    Every element has a rate-1 Poisson process per weight level, whose arrivals are assigned to
    random components. Each component keeps the earliest arrival from the levels covered by the
    bag's weights. Levels are merged into the tiers (0, 1], (1, 2], (2, 4], (4, 8] and so on. A tier
    runs as one process and assigns each arrival to one of its levels, so a weight of w needs about
    log2(w) processes. A process stops once it exceeds the largest component of its signature,
    usually on its first arrival. The cost is therefore roughly elements + size * log(size), rather
    than their product.
    """
    num_tiers = np.frexp(bags.counts - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(num_tiers)), num_tiers)
    tier = np.arange(len(element_idx)) - (np.cumsum(num_tiers) - num_tiers)[element_idx]
    lower_bound = (1 << tier) >> 1
    num_levels = np.maximum(lower_bound, 1)
    # Fraction of the tier's levels covered by the element's weight, scaled by 2**16.
    accept_threshold = np.ceil(
        (bags.counts[element_idx] - lower_bound) / num_levels * 2**16
    )
    bag_idx = np.repeat(np.arange(len(bags.offsets) - 1), np.diff(bags.offsets))[
        element_idx
    ]
    process_seeds = splitmix64(
        splitmix64(bags.elements + np.uint64(seed))[element_idx]
        + tier.astype(np.uint64)
    )

    min_times = np.full((len(bags.offsets) - 1, size), np.inf)
    active_idx = np.arange(len(element_idx))
    last_arrival = np.zeros(len(element_idx))
    num_draws = 0
    while len(active_idx):
        counters = np.arange(
            num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64
        ) + np.uint64(1)
        bits = splitmix64(process_seeds[active_idx] + counters[:, None] * _STRIDE)
        interarrivals = -np.log(((bits >> np.uint64(32)).view(np.int64) + 0.5) / 2**32)
        arrivals = last_arrival + interarrivals.cumsum(axis=0) / num_levels[active_idx]
        components = (bits.astype(np.uint16).astype(np.int64) * size) >> 16
        accepted = (bits >> np.uint64(16)).astype(np.uint16) < accept_threshold[
            active_idx
        ]
        flat_idx = bag_idx[active_idx] * size + components
        np.minimum.at(
            min_times.ravel(),
            flat_idx.ravel(),
            np.where(accepted, arrivals, np.inf).ravel(),
        )
        is_active = arrivals[-1] < min_times.max(axis=1)[bag_idx[active_idx]]
        active_idx = active_idx[is_active]
        last_arrival = arrivals[-1][is_active]
        num_draws = num_draws + len(counters)
    # Rounding to float32 masks last-digit differences in `np.log` across CPUs.
    return splitmix64(min_times.astype(np.float32).view(np.uint32).astype(np.uint64))
