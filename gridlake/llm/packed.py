"""Number arrays as bytes that shuffle files compress well."""

from __future__ import annotations

import numpy as np
import pandas as pd


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers as differences, byte by byte: of slowly changing numbers most bytes are zero."""
    return np.diff(numbers.astype(np.int64), prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def joined(column, read) -> np.ndarray:
    """All arrays of a column of bytes in one."""
    return np.concatenate([read(x) for x in column])


def lists(numbers: np.ndarray, cuts: np.ndarray) -> pd.Series:
    """A column of arrays: the numbers cut before each of the places, of which the first is 0."""
    return pd.Series(np.split(numbers, cuts[1:]) if len(cuts) else [], dtype=object)
