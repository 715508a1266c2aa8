"""Reproducible random draws from a hash key.

All randomness comes from ``md5(concat_ws(':', seed, purpose, id))``: the same
seed, purpose and id give the same draw on any cluster and any partitioning,
and a task that is re-run after an executor loss draws the same values. A
uniform draw is the first eight hex digits of the key divided by 2**32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key(seed: int, purpose: str, ident: Column) -> Column:
    """Hex MD5 key of ``seed:purpose:id``; sorts uniformly at random."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), ident))


def uniform(seed: int, purpose: str, ident: Column) -> Column:
    """A double drawn uniformly from [0, 1)."""
    head = F.substring(key(seed, purpose, ident), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def uniform_between(seed: int, purpose: str, ident: Column, low: float, high: float) -> Column:
    """A double drawn uniformly from [low, high)."""
    return F.lit(float(low)) + uniform(seed, purpose, ident) * F.lit(float(high - low))


def coin(seed: int, purpose: str, ident: Column, p: float = 0.5) -> Column:
    """True with probability ``p``."""
    return uniform(seed, purpose, ident) < F.lit(float(p))


def choice(seed: int, purpose: str, ident: Column, n: int) -> Column:
    """An int drawn uniformly from 0..n-1."""
    return F.floor(uniform(seed, purpose, ident) * n).cast("int")
