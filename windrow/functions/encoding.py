"""Sinusoidal positional encoding.

Component j of position p is sin(a) for even j and cos(a) for odd j, where
a = p / base ** (exponent_scale * i / dim) and i is j rounded down to even.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from windrow.settings import WindowSettings


def _divisors(dim: int, window: WindowSettings) -> np.ndarray:
    return window.encoding_base ** (
        window.exponent_scale * (np.arange(dim) // 2 * 2) / dim
    )


def positional_encoding(
    position_col: str, dim: int, window: WindowSettings = WindowSettings()
) -> Column:
    """Return the positional encoding of ``position_col`` as a vector of ``dim`` components."""
    components = (
        f"{'cos' if index % 2 else 'sin'}(`{position_col}` / {divisor!r}D)"
        for index, divisor in enumerate(_divisors(dim, window).tolist())
    )
    return expr(f"array({', '.join(components)})")


def slot_encodings(dim: int, window: WindowSettings = WindowSettings()) -> np.ndarray:
    """Return the positional encoding matrix, with one row per window slot."""
    angles = np.arange(window.size)[:, None] / _divisors(dim, window)
    return np.where(np.arange(dim) % 2 == 0, np.sin(angles), np.cos(angles))
