"""Vectorized letter and digit substitution, for long text.

The native ``substitute`` masker evaluates a lambda per character, which Spark
interprets rather than compiles. This variant runs the same masking on Arrow batches
with NumPy: the batch's strings are decoded into one array of code points, classified
with a lookup table, and letters and digits are replaced in bulk.

Each row brings a 64-bit seed computed by Spark (a hash of seed, column and row key in
keyed mode, ``rand`` bits otherwise); the draw at a character position is a SplitMix64
hash of the row seed and the position. The output therefore depends only on the row's
seed and value: it is the same on a retried task and on any partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lethe.functions.maskers import ASCII_DIGITS, ASCII_LETTERS

_LETTER_CODES = np.array([ord(c) for c in ASCII_LETTERS], dtype=np.uint32)
_DIGIT_CODES = np.array([ord(c) for c in ASCII_DIGITS], dtype=np.uint32)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)

_bmp_classes: np.ndarray | None = None
_astral_classes: dict[int, int] = {}


def _class_of(cp: int) -> int:
    ch = chr(cp)
    return 1 if ch.isalpha() else 2 if ch.isdecimal() else 0


def _classes(codes: np.ndarray) -> np.ndarray:
    """0 for other characters, 1 for Unicode letters, 2 for Unicode decimal digits."""
    global _bmp_classes
    if _bmp_classes is None:
        _bmp_classes = np.fromiter((_class_of(i) for i in range(0x10000)), dtype=np.uint8, count=0x10000)
    out = np.zeros(codes.shape, dtype=np.uint8)
    bmp = codes < 0x10000
    out[bmp] = _bmp_classes[codes[bmp]]
    if not bmp.all():
        astral = codes[~bmp]
        uniq = np.unique(astral)
        table = {int(c): _astral_classes.setdefault(int(c), _class_of(int(c))) for c in uniq}
        out[~bmp] = np.array([table[int(c)] for c in astral], dtype=np.uint8)
    return out


def _splitmix64(x: np.ndarray) -> np.ndarray:
    z = x + _GOLDEN
    z = (z ^ (z >> np.uint64(30))) * _MIX1
    z = (z ^ (z >> np.uint64(27))) * _MIX2
    return z ^ (z >> np.uint64(31))


def _below(r: np.ndarray, n: int) -> np.ndarray:
    """Map 64 random bits to [0, n) by the high bits (no modulo bias worth the name)."""
    return ((r >> np.uint64(11)).astype(np.float64) * (n / float(1 << 53))).astype(np.int64)


def substitute_values(values: pd.Series, seeds: pd.Series) -> pd.Series:
    """Letters to random ASCII letters, digits to random ASCII digits, others kept."""
    present = values.notna().to_numpy()
    out = pd.Series([None] * len(values), index=values.index, dtype=object)
    if not present.any():
        return out
    texts = values[present].tolist()
    lengths = np.fromiter((len(t) for t in texts), dtype=np.int64, count=len(texts))
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).copy()
    if codes.size:
        starts = np.cumsum(lengths) - lengths
        row = np.repeat(np.arange(len(texts)), lengths)
        position = np.arange(codes.size, dtype=np.int64) - np.repeat(starts, lengths)
        row_seeds = seeds[present].to_numpy(dtype=np.int64).view(np.uint64)
        with np.errstate(over="ignore"):
            r = _splitmix64(row_seeds[row] ^ ((position.astype(np.uint64) + np.uint64(1)) * _GOLDEN))
        cls = _classes(codes)
        letters, digits = cls == 1, cls == 2
        codes[letters] = _LETTER_CODES[_below(r[letters], 52)]
        codes[digits] = _DIGIT_CODES[_below(r[digits], 10)]
    masked = codes.tobytes().decode("utf-32-le")
    ends = np.cumsum(lengths)
    out[present] = [masked[a:b] for a, b in zip(ends - lengths, ends)]
    return out


substitute_values.__annotations__ = {"values": pd.Series, "seeds": pd.Series, "return": pd.Series}
_substitute_udf = None


def substitute_column(values: Column, seeds: Column) -> Column:
    """Arrow-batched substitution of ``values`` using per-row ``seeds`` (bigint)."""
    global _substitute_udf
    if _substitute_udf is None:
        _substitute_udf = F.pandas_udf(substitute_values, "string")
    return _substitute_udf(values, seeds)
