"""Arrays as compressed binary values, so that a shuffled row can hold thousands of entries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CODEC = pa.Codec("zstd", compression_level=5)


def pack(*arrays: np.ndarray) -> bytes:
    """The arrays of non-negative integers in one value, each at the narrowest type that holds it."""
    narrow = [a.astype(np.min_scalar_type(int(a.max())) if len(a) else np.uint8) for a in arrays]
    head = np.array([[a.itemsize, a.nbytes] for a in narrow], np.int64)
    raw = b"".join([head.tobytes(), *(a.tobytes() for a in narrow)])
    return len(raw).to_bytes(8, "little") + CODEC.compress(raw, asbytes=True)


def unpack(data: bytes, count: int) -> list[np.ndarray]:
    """The ``count`` arrays that ``pack`` was given, as unsigned integers."""
    raw = CODEC.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), asbytes=True)
    head = np.frombuffer(raw, np.int64, 2 * count).reshape(count, 2)
    ends = head.nbytes + np.cumsum(head[:, 1])
    return [np.frombuffer(raw[end - size : end], f"u{item}") for (item, size), end in zip(head.tolist(), ends.tolist(), strict=True)]
