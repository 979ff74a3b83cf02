"""Deterministic random values derived from row keys.

``rand()`` and ``randomSplit`` depend on partitioning, so a rerun, or a task retried on another
executor, can produce different results. Values here are hashes of a seed, a salt and the key
columns: the same row always gets the same value, and different salts give independent values.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import expr, pmod, shiftrightunsigned, xxhash64

from trainyard.functions.core import ColumnOrName, quoted

DEFAULT_SEED = 42

# The top 52 bits of a hash plus 0.5 are exact in a double, and the scaled value is never 0 or 1.
_UNUSED_BITS = 12
_UNIFORM_SCALE = 2.0**-52


class KeyedRandom:
    """Hash-based random generator that produces one value per combination of the ``key_cols``.

    Pass ``extra_cols``, such as an array index, to generate multiple values for one row.
    """

    def __init__(self, seed: int, salt: str, *key_cols: str):
        self._seed = seed
        self._purpose = salt
        self._keys = key_cols
        digest = hashlib.blake2b(f"{seed}/{salt}".encode(), digest_size=7).digest()
        hash_args = [f"{int.from_bytes(digest, 'big')}L", *map(quoted, key_cols)]
        self._hash = f"xxhash64({', '.join(hash_args)})"

    def fork(self, label: str | int) -> KeyedRandom:
        """Return an independent generator over the same key columns."""
        return KeyedRandom(self._seed, f"{self._purpose}/{label}", *self._keys)

    def bits(self, *extra_cols: ColumnOrName) -> Column:
        """Return 64 random bits. Sorting by them puts the rows in random order."""
        key_hash = expr(self._hash)
        return xxhash64(key_hash, *extra_cols) if extra_cols else key_hash

    def bits_of_each(self, array_col: str) -> Column:
        """Return ``bits`` for each element of ``array_col``, used as the single key column's value."""
        (key_col,) = self._keys
        return expr(
            f"transform({quoted(array_col)}, {quoted(key_col)} -> {self._hash})"
        )

    def below(self, upper_bound: Column | int, *extra_cols: ColumnOrName) -> Column:
        """Return a random integer in ``[0, upper_bound)``."""
        return pmod(self.bits(*extra_cols), upper_bound)

    def uniform(self, *extra_cols: ColumnOrName) -> Column:
        """Return a uniform sample from the open interval (0, 1)."""
        return (
            shiftrightunsigned(self.bits(*extra_cols), _UNUSED_BITS) + 0.5
        ) * _UNIFORM_SCALE

    def normal(self, mean: float = 0.0, deviation: float = 1.0) -> Column:
        """Return a normally distributed sample, using the Box-Muller transform."""
        u1, u2 = (
            f"(shiftrightunsigned({self.fork(label)._hash}, {_UNUSED_BITS}) + 0.5D) * {_UNIFORM_SCALE}D"
            for label in ("radius", "turn")
        )
        return expr(
            f"{mean}D + {deviation}D * sqrt(-2 * ln({u1})) * cos(2 * pi() * {u2})"
        )
