"""Repeatable pseudo-random values keyed by row content.

``F.rand(seed)`` depends on how rows fall into partitions, so a rerun on a
different cluster layout draws different values. Here every value is a hash of
(seed, stream name, row key): the same row always gets the same draw, whatever
the partitioning, and different streams are independent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 52  # doubles carry 52 fraction bits; keep draws exact


def uniform(seed: int, stream: str, *keys: Column) -> Column:
    """A uniform double in [0, 1) from the 64-bit xxHash of (seed, stream, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *keys)
    return h.bitwiseAND(F.lit(_MANTISSA - 1)).cast("double") / F.lit(float(_MANTISSA))


def weighted_choice(u: Column, values: Sequence, weights: Sequence[float]) -> Column:
    """Pick ``values[i]`` with probability ``weights[i] / sum(weights)`` given a uniform ``u``."""
    total = float(sum(weights))
    expr = None
    running = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        running += weight / total
        expr = (F.when(u < running, F.lit(value)) if expr is None
                else expr.when(u < running, F.lit(value)))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def uniform_int(u: Column, low: int, high: int) -> Column:
    """A whole number from ``low`` to ``high``, both included, each equally likely."""
    return (F.lit(low) + F.floor(u * F.lit(high - low + 1))).cast("int")


def uniform_date(u: Column, low: dt.date | Column, days: int) -> Column:
    """A day from ``low`` to ``low + days``, both included, each equally likely."""
    base = F.lit(low) if isinstance(low, dt.date) else low
    return F.date_add(base, uniform_int(u, 0, days))


def pareto(u: Column, alpha: float) -> Column:
    """Pareto weight with minimum 1: P(weight > x) = x ** -alpha for x >= 1."""
    return F.pow(F.lit(1.0) - u, F.lit(-1.0 / alpha))
