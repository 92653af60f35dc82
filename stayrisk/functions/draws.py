"""Seeded random values derived from a row's key, independent of partitioning, row order and retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 0


def random_int64(key: str | Column, namespace: str, seed: int) -> Column:
    """Return a uniform random 64-bit integer per key. Values in different namespaces are independent.

    xxHash64 is a bijection on 64-bit integers, so distinct integer keys never collide.
    """
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), key)


def random_int_below(
    upper_bound: int, key: str | Column, namespace: str, seed: int
) -> Column:
    """Return a uniform random integer in ``[0, upper_bound)``."""
    return F.pmod(random_int64(key, namespace, seed), F.lit(upper_bound))


def random_fraction(key: str | Column, namespace: str, seed: int) -> Column:
    """Return a uniform random double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_int64(key, namespace, seed), 11) / float(2**53)
