"""Integer arrays as binary values that compress well in shuffles and files."""

from __future__ import annotations

import numpy as np


def pack(values: np.ndarray) -> bytes:
    """Bytes of an integer array, all first bytes before all second ones: they compress better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()
