"""Number arrays as compressed bytes, for moving millions of them in few rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def packed(values: np.ndarray) -> bytes:
    """The lowest byte of all values, then the next of all, and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T.copy().view(kind).ravel()


def dense(values: np.ndarray) -> bytes:
    """Packed and compressed, after the size that this had; nothing for no values."""
    data = packed(values)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True) if data else b""


def read_dense(data: bytes, kind: type) -> np.ndarray:
    """The values of ``dense``."""
    return unpacked(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), kind) if data else np.zeros(0, kind)


def split_dense(values: np.ndarray, cuts: np.ndarray, form: Callable[[np.ndarray], bytes] = dense) -> pa.Array:
    """The pieces between ``cuts`` in the given form."""
    at = [0, *cuts.tolist(), len(values)]
    return pa.array([form(values[low:high]) for low, high in zip(at, at[1:])], pa.binary())
