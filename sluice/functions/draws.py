"""Reproducible random draws as pure column expressions.

``rand(seed)`` depends on how rows are split into partitions, so a re-run
with another layout draws differently.  These draws hash the seed together
with stable identifiers (column name, output row number), so every row gets
the same value however the work is partitioned or retried.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def uniform(seed: int, *parts) -> Column:
    """A uniform number in [0, 1) from the first 53 bits of a hash."""
    hashed = F.xxhash64(F.lit(seed), *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts])
    return F.shiftrightunsigned(hashed, 11).cast("double") / F.lit(_TWO_POW_53)


def normal(seed: int, *parts) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = uniform(seed, *parts, "n1")
    u2 = uniform(seed, *parts, "n2")
    radius = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1))
    return radius * F.cos(F.lit(2.0 * math.pi) * u2)


def index_below(seed: int, bound: Column, *parts) -> Column:
    """A uniform whole number in [0, bound)."""
    return F.least(F.floor(uniform(seed, *parts) * bound), bound - 1).cast("bigint")


def hashed_numbers(numbers: np.ndarray, seed=42) -> np.ndarray:
    """64-bit xxHash of each whole number, bit for bit as ``F.xxhash64`` gives it.

    For a hash of several numbers pass the hash of the ones before as ``seed``.
    """
    u = np.uint64
    first, second = u(0x9E3779B185EBCA87), u(0xC2B2AE3D27D4EB4F)
    x = np.atleast_1d(np.asarray(numbers, np.int64)).view(u) * second
    x = ((x << u(31)) | (x >> u(33))) * first
    x = x ^ (np.asarray(seed, np.int64).view(u) + u(0x27D4EB2F165667CD))
    x = ((x << u(27)) | (x >> u(37))) * first + u(0x85EBCA77C2B2AE63)
    x ^= x >> u(33)
    x *= second
    x ^= x >> u(29)
    x *= u(0x165667B19E3779F9)
    x ^= x >> u(32)
    return x.view(np.int64)
