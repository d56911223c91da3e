"""Deterministic pseudo-random column expressions.

Each value is a hash of the seed, a stream name and the row key. Unlike ``rand()``, it does not
depend on partitioning, so results are reproducible across clusters and task retries.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


class RowRandom:
    """Generates random values per row ``key``, with an independent stream for each name."""

    def __init__(self, seed: int, *key: Column | str):
        self._seed = seed
        self._key = key

    def bits(self, name: str) -> Column:
        """Return a random 64-bit integer."""
        return F.xxhash64(F.lit(f"{self._seed}/{name}"), *self._key)

    def below(self, name: str, bound: Column | int) -> Column:
        """Return a random integer in ``[0, bound)``."""
        return F.pmod(self.bits(name), F.lit(bound))

    def fraction(self, name: str) -> Column:
        """Return a random double in ``[0, 1)``."""
        return F.shiftrightunsigned(self.bits(name), 11) / float(2**53)

    def choice(self, name: str, choices: Sequence[str]) -> Column:
        """Return a random element from a small list of strings."""
        return F.get(F.lit(list(choices)), self.below(name, len(choices)).cast("int"))

    def day(self, name: str, start: date, end: date) -> Column:
        """Return a random date between ``start`` and ``end``, inclusive."""
        if end < start:
            raise ValueError(f"The period ends on {end}, before it starts on {start}.")
        return F.date_add(
            F.lit(start), self.below(name, (end - start).days + 1).cast("int")
        )
