"""Deterministic random values. Unlike `rand`, a seeded key hash is stable across repartitioning and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from larkspur.functions.arithmetic import as_column


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit hash that depends only on the seed and the keys."""
    return xxhash64(lit(seed), *map(as_column, keys))


def random_int(upper_bound: Column | int, seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom integer in [0, `upper_bound`)."""
    return pmod(seeded_hash(seed, *keys), lit(upper_bound))


def random_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that increases monotonically with `seeded_hash` of the same arguments."""
    return shiftright(seeded_hash(seed, *keys), 11) / float(2**53) + 0.5
