"""Deterministic pseudorandom values derived by hashing a seed and a row key.

Unlike ``rand()``, these are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_sort_key(seed: int, *key: Column | str) -> Column:
    """Return a sort key that puts rows in a deterministic pseudorandom order."""
    return F.xxhash64(F.lit(seed), *key)


def uniform(seed: int, *key: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(random_sort_key(seed, *key), 11) / float(2**53)


def random_index(seed: int, n: Column | int, *key: Column | str) -> Column:
    """Return a uniformly distributed integer in [0, n)."""
    return F.pmod(random_sort_key(seed, *key), F.lit(n))


def set_digest(*columns: str) -> Column:
    """Aggregate function: order-independent 128-bit fingerprint of a set of distinct rows, without collecting them."""
    return F.struct(
        *(
            F.bit_xor(random_sort_key(seed, *columns)).alias(f"half{seed}")
            for seed in (1, 2)
        )
    )
