"""Hashes that other systems place rows by."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SEED, _FACTOR = np.uint32(0x9747B28C), np.uint32(0x5BD1E995)


def murmur2(keys: pa.Array) -> np.ndarray:
    """32-bit MurmurHash2 of texts as Kafka's producers take it for their partitions; 0 for null.

    Texts of one length are hashed together, four bytes at a time.
    """
    keys = keys.fill_null("").cast(pa.binary())
    size = np.diff(np.frombuffer(keys.buffers()[1], np.int32)[keys.offset:keys.offset + len(keys) + 1])
    result = np.zeros(len(keys), np.int64)
    for length in np.unique(size):
        rows = np.flatnonzero(size == length)
        data = np.frombuffer(b"".join(keys.take(pa.array(rows)).to_pylist()), np.uint8).reshape(len(rows), length)
        whole = length // 4 * 4
        words = np.ascontiguousarray(data[:, :whole]).view("<u4")
        with np.errstate(over="ignore"):
            h = np.full(len(rows), _SEED ^ np.uint32(length), np.uint32)
            for i in range(whole // 4):
                k = words[:, i] * _FACTOR
                h = h * _FACTOR ^ (k ^ k >> np.uint32(24)) * _FACTOR
            for i in range(whole, length):
                h = h ^ data[:, i].astype(np.uint32) << np.uint32(8 * (i - whole))
            if length > whole:
                h = h * _FACTOR
            h = (h ^ h >> np.uint32(13)) * _FACTOR
            h = h ^ h >> np.uint32(15)
        result[rows] = h.view(np.int32)
    return result
