"""Random draws for the maskers, as native Spark expressions.

Two modes share one interface:

* **Unkeyed**: ``rand(seed)``. Spark seeds ``rand`` per partition from the expression's
  seed and the partition index, so a retried task recomputes the same values as long as
  the scan order is the same; different draws use different derived seeds.
* **Keyed**: ``xxhash64(seed, column, key..., lane)``. The value depends only on the seed,
  the column name, the row key and the lane (for example the character position), never
  on partitioning or row order, and never on the personal value itself.

All results are ``bigint`` columns in ``[0, n)`` unless stated otherwise.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_53 = 1 << 53
TWO_32 = 1 << 32


class Draws:
    """Factory of random expressions for one table and one run."""

    def __init__(self, seed: int | None = None, key: Sequence[str | Column] = ()):
        self.key = tuple(key)
        self.seed = seed if seed is not None else random.SystemRandom().randrange(1 << 62)

    def within(self, place: Column) -> Draws:
        """Draws for one element of a list, which differ from those of the others."""
        return Draws(self.seed, (*self.key, place)) if self.keyed else self

    def _key_columns(self) -> list[Column]:
        return [k if isinstance(k, Column) else F.col(k) for k in self.key]

    @property
    def keyed(self) -> bool:
        return bool(self.key)

    def _derived_seed(self, column: str, lane: int | str) -> int:
        return (self.seed * 1_000_003 + zlib.crc32(f"{column}|{lane}".encode())) % (1 << 62)

    def _hash(self, column: str, lane: Column | int | str, stream: str = "") -> Column:
        lane_col = lane if isinstance(lane, Column) else F.lit(lane)
        extra = [F.lit(stream)] if stream else []
        return F.xxhash64(F.lit(self.seed), F.lit(column), *self._key_columns(), lane_col, *extra)

    def bits64(self, column: str, lane: int | str = 0) -> Column:
        """A uniform ``bigint`` over the whole 64-bit range."""
        if self.keyed:
            return self._hash(column, lane)
        hi = F.floor(F.rand(self._derived_seed(column, f"{lane}/hi")) * TWO_32).cast("bigint")
        lo = F.floor(F.rand(self._derived_seed(column, f"{lane}/lo")) * TWO_32).cast("bigint")
        return (hi - F.lit(1 << 31)) * F.lit(TWO_32) + lo

    def row_seed(self, column: str, stream: str = "") -> Column:
        """A 64-bit seed per row and column, from which vectorized code derives its draws."""
        if self.keyed:
            return F.xxhash64(F.lit(self.seed), F.lit(column), F.lit(stream), *self._key_columns())
        return self.bits64(column, f"seed/{stream}")

    def uniform(self, n: int | Column, column: str, lane: Column | int | str = 0, stream: str = "") -> Column:
        """A uniform ``bigint`` in ``[0, n)``; ``n`` is at most 2^53.

        ``stream`` separates draws that share a lane (for example a letter and a digit
        draw at the same character position).
        """
        if self.keyed:
            # 53 high-quality bits scaled to [0, n): no modulo bias worth the name.
            unit = F.shiftrightunsigned(self._hash(column, lane, stream), 11) / F.lit(float(TWO_53))
        else:
            label = "lambda" if isinstance(lane, Column) else lane
            unit = F.rand(self._derived_seed(column, f"{label}/{stream}"))
        n_col = n if isinstance(n, Column) else F.lit(n)
        # unit * n may round up to n in floating point when n is not a power of two.
        return F.least(F.floor(unit * n_col).cast("bigint"), n_col.cast("bigint") - F.lit(1))

    def unit_double(self, column: str, lane: int | str = 0) -> Column:
        """A uniform ``double`` in ``[0, 1)`` with 53 random bits."""
        return self.uniform(TWO_53, column, lane) / F.lit(float(TWO_53))
