"""A single shard of a cuckoo filter.

The data structure is from Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

from __future__ import annotations

import random

import numpy as np

_BUCKETS, _SLOTS, _MAX_KICKS = 2048, 4, 200

# Target capacity of a filter. It accepts more keys, but then grows in size.
KEYS_PER_FILTER = 7000


class CuckooFilter:
    """A multiset of 64-bit hashes, each stored as a 16-bit fingerprint in one of two buckets.

    Lookups have no false negatives and a false positive rate of about 1 in 10,000. Fingerprints
    that do not fit go to an overflow list, so insertion never fails. Only remove hashes that were
    added, or a colliding hash's fingerprint may be deleted.
    """

    def __init__(self, data: bytes | None = None) -> None:
        words = np.frombuffer(data or bytes(2 * _BUCKETS * _SLOTS), "<u2")
        self._table = words[: _BUCKETS * _SLOTS].reshape(_BUCKETS, _SLOTS)
        self._overflow = words[_BUCKETS * _SLOTS :].reshape(-1, 2).tolist()

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self._table.tobytes() + np.array(self._overflow, "<u2").tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        buckets, fingerprints = _get_bucket_and_fingerprint(hashes)
        found = np.isin(
            fingerprints, [fingerprint for _, fingerprint in self._overflow]
        )
        for candidate_buckets in (
            buckets,
            _get_alternate_bucket(buckets, fingerprints),
        ):
            found |= (self._table[candidate_buckets] == fingerprints[:, None]).any(
                axis=1
            )
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Insert each hash, evicting fingerprints to their alternate bucket as needed."""
        table = self._table.tolist()
        randrange = random.Random(0).randrange
        for bucket, fingerprint in np.stack(
            _get_bucket_and_fingerprint(hashes), axis=1
        ).tolist():
            if 0 not in table[bucket]:
                bucket = _get_alternate_bucket(bucket, fingerprint)
            for _ in range(_MAX_KICKS):
                slot = (
                    table[bucket].index(0) if 0 in table[bucket] else randrange(_SLOTS)
                )
                table[bucket][slot], fingerprint = fingerprint, table[bucket][slot]
                if not fingerprint:
                    break
                bucket = _get_alternate_bucket(bucket, fingerprint)
            else:
                self._overflow.append([bucket, fingerprint])
        self._table = np.array(table, "<u2")

    def remove(self, hashes: np.ndarray) -> None:
        """Remove one fingerprint for each hash."""
        table = self._table.tolist()
        for primary_bucket, fingerprint in np.stack(
            _get_bucket_and_fingerprint(hashes), axis=1
        ).tolist():
            for bucket in (
                primary_bucket,
                _get_alternate_bucket(primary_bucket, fingerprint),
            ):
                if [bucket, fingerprint] in self._overflow:
                    self._overflow.remove([bucket, fingerprint])
                    break
                if fingerprint in table[bucket]:
                    table[bucket][table[bucket].index(fingerprint)] = 0
                    break
            else:
                raise KeyError("The filter doesn't hold a hash that is to be removed")
        self._table = np.array(table, "<u2")


def _get_bucket_and_fingerprint(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's primary bucket and nonzero fingerprint (0 marks an empty slot)."""
    return (hashes % _BUCKETS).astype(np.int64), ((hashes >> 32) % 0xFFFF).astype(
        np.int64
    ) + 1


def _get_alternate_bucket(bucket, fingerprint):
    """Map either candidate bucket to the other, using only the fingerprint."""
    return bucket ^ (((fingerprint * 0x9E3779B1) >> 16) % (_BUCKETS - 1) + 1)
