"""Static membership filters using about nine bits per key (Graf and Lemire, "Binary Fuse Filters", 2022)."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

_ARITY = 3
_MAX_SEGMENT_BITS = 16


@dataclass(frozen=True)
class FuseFilter:
    """A filter that maps each key to three slots in consecutive segments whose bytes XOR to its fingerprint.

    There are no false negatives, and the false positive rate is 1/256.
    """

    seed: int
    segment_bits: int
    slots: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from a non-empty array of 64-bit keys."""
        keys = np.unique(keys)
        log_n_keys = math.log(max(len(keys), 2))
        # With the paper's sizing parameters, construction almost always succeeds on the first attempt.
        segment_bits = min(int(log_n_keys / math.log(3.33) + 2.25), _MAX_SEGMENT_BITS)
        slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_n_keys)
        n_segments = max(math.ceil(len(keys) * slots_per_key / 2**segment_bits), _ARITY)
        for seed in count():
            slots = np.zeros((n_segments + seed // 4) << segment_bits, np.uint8)
            slot_idx, fingerprints = _locate(keys, seed, segment_bits, len(slots))
            layers = _peel(slot_idx, len(slots))
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                for peeled, target_idx in reversed(layers):
                    slots[target_idx] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                        slots[slot_idx[peeled]], axis=1
                    )
                return cls(seed, segment_bits, slots.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slot_idx, fingerprints = _locate(
            keys, self.seed, self.segment_bits, len(self.slots)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.slots, np.uint8)[slot_idx], axis=1)
            == fingerprints
        )


def _locate(
    keys: np.ndarray, seed: int, segment_bits: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three slot indices and the fingerprint of each key."""
    hashes = _mix(keys.astype(np.uint64) + np.uint64(seed))
    first_segment = (hashes >> np.uint64(8)).astype(np.int64) % (
        (n_slots >> segment_bits) - _ARITY + 1
    )
    segment_offsets = np.arange(_ARITY)
    offsets = _mix(hashes).view(np.int64)[:, None] >> (
        segment_offsets * _MAX_SEGMENT_BITS
    ) & (2**segment_bits - 1)
    return (
        first_segment[:, None] + segment_offsets
    ) << segment_bits | offsets, hashes.astype(np.uint8)


def _peel(slot_idx: np.ndarray, n_slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively peel keys that occupy a singleton slot, and return each layer's key and slot indices."""
    degrees = np.bincount(slot_idx.ravel(), minlength=n_slots)
    key_idx_sums = np.zeros(n_slots, np.int64)
    np.add.at(
        key_idx_sums, slot_idx.ravel(), np.repeat(np.arange(len(slot_idx)), _ARITY)
    )
    layers = []
    singletons = np.flatnonzero(degrees == 1)
    while len(singletons):
        peeled, first_idx = np.unique(key_idx_sums[singletons], return_index=True)
        layers.append((peeled, singletons[first_idx]))
        affected_slots = slot_idx[peeled].ravel()
        np.subtract.at(degrees, affected_slots, 1)
        np.subtract.at(key_idx_sums, affected_slots, np.repeat(peeled, _ARITY))
        singletons = affected_slots[degrees[affected_slots] == 1]
    return layers


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the 64-bit MurmurHash3 finalizer."""
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ values >> np.uint64(33)) * np.uint64(multiplier)
    return values ^ values >> np.uint64(33)
