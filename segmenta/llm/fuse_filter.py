"""Static binary-fuse filters: about nine bits per key, no false negatives, one false positive in 256.

Each key owns three slots, one in each of three neighbouring segments, and
its fingerprint is the XOR of those slots.
"""
from __future__ import annotations

import math
import struct

import numpy as np

from segmenta.llm.textops import mix

_HEADER = "<QQQ"  # seed, segment length, number of first slots


def _slots(hashes: np.ndarray, segment: int, starts: int) -> np.ndarray:
    first = (((hashes >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)).astype(np.int64)
    low = hashes.astype(np.int64)
    return np.stack([first, (first + segment) ^ ((low >> 15) & (segment - 1)), (first + 2 * segment) ^ (low & (segment - 1))])


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter that contains every key of a uint64 array; keys may repeat."""
    keys = np.unique(keys)
    n = len(keys)
    if not n:
        return struct.pack(_HEADER, 0, 0, 0)
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    starts = max(1, math.ceil(room / segment) - 2) * segment
    seed = 0
    while True:
        seed += 1
        hashes = mix(keys + np.uint64(seed))
        slots = _slots(hashes, segment, starts)
        peeled = _peel(slots, starts + 2 * segment)
        if peeled is not None:
            break
    table, prints = np.zeros(starts + 2 * segment, np.uint8), _fingerprints(hashes)
    for owners, own_slots in reversed(peeled):
        table[own_slots] = 0
        table[own_slots] = prints[owners] ^ np.bitwise_xor.reduce(table[slots[:, owners]], axis=0)
    return struct.pack(_HEADER, seed, segment, starts) + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Keys that are alone in some slot, round after round; None if a core of keys remains."""
    n = slots.shape[1]
    users = np.bincount(slots.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)
    np.bitwise_xor.at(owner, slots.ravel(), np.tile(np.arange(n), 3))
    order, left = [], n
    alone = np.flatnonzero(users == 1)
    while len(alone):
        keys, at = np.unique(owner[alone], return_index=True)
        order.append((keys, alone[at]))
        left -= len(keys)
        touched = slots[:, keys].ravel()
        np.subtract.at(users, touched, 1)
        np.bitwise_xor.at(owner, touched, np.tile(keys, 3))
        touched = np.unique(touched)
        alone = touched[users[touched] == 1]
    return None if left else order


def contains(held: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key in the filter, and for one in 256 of all others."""
    seed, segment, starts = struct.unpack_from(_HEADER, held)
    if not segment:
        return np.zeros(len(keys), bool)
    hashes = mix(keys + np.uint64(seed))
    table = np.frombuffer(held, np.uint8, offset=struct.calcsize(_HEADER))
    return np.bitwise_xor.reduce(table[_slots(hashes, segment, starts)], axis=0) == _fingerprints(hashes)
