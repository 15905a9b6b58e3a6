"""Deterministic, hash-based random numbers.

Each number is a hash of a salt and the row's key. Unlike `rand`, it does not depend on row order
or partitioning, so a task retried after executor loss generates the same numbers.
Arguments given as strings are SQL expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import expr

DEFAULT_SEED = 42


def derive_salt(seed: int, *namespace: object) -> int:
    """Derive a 63-bit salt. Different namespaces give independent random numbers."""
    text = ":".join(map(str, (seed, *namespace)))
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest()) >> 1


def random_bits(salt: int | str, *key: str) -> Column:
    """Return a uniformly distributed 64-bit integer for each value of `key`."""
    return expr(_bits_sql(salt, key))


def uniform(salt: int | str, *key: str) -> Column:
    """Return a uniformly distributed double in the open interval (0, 1)."""
    return expr(_uniform_sql(salt, key))


def weighted_sampling_score(weight: str, salt: int | str, *key: str) -> Column:
    """Return a score that ranks each row highest with probability proportional to its `weight`.

    The score is the weight divided by an exponential variate (Efraimidis and Spirakis, 2006). This
    reduces weighted sampling to a max aggregation, which needs no cumulative sum over the rows.
    """
    return expr(f"({weight}) / -ln({_uniform_sql(salt, key)})")


def _bits_sql(salt: int | str, key: tuple[str, ...]) -> str:
    return f"xxhash64(bigint({salt}), {', '.join(key)})"


def _uniform_sql(salt: int | str, key: tuple[str, ...]) -> str:
    return f"(shiftrightunsigned({_bits_sql(salt, key)}, 12) + 0.5D) / {2**52}D"
