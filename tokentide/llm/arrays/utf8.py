"""Character-level helpers for byte arrays containing valid UTF-8."""

import numpy as np


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the code point and byte length of each character."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, np.diff(
        np.flatnonzero(~is_continuation_byte(data)), append=len(data)
    )
