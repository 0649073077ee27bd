"""Deterministic hash-based sampling. Values depend only on a row's key, never on row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def hash_uniform(
    key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniform value in [0, 1): the first 32 bits of the MD5 of ``seed|salt|key``, divided by 2^32.

    The result is reproducible in any engine with MD5. Different salts give independent values.
    """
    hash_input = F.concat_ws(
        "|", F.lit(f"{seed}|{salt}"), *(F.col(key).cast("string") for key in key_cols)
    )
    return F.conv(F.substring(F.md5(hash_input), 1, 8), 16, 10).cast("bigint") / float(
        2**32
    )


def shuffle_key(key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a 64-bit hash for random ordering or sampling when cross-engine reproducibility is not required."""
    return F.xxhash64(F.lit(f"{seed}|{salt}"), *key_cols)


def assign_category(
    key_cols: Sequence[str],
    categories: Sequence[str],
    salt: str,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Assign each key one of ``categories`` with equal probability."""
    return F.get(
        F.lit(list(categories)),
        (hash_uniform(key_cols, salt, seed) * len(categories)).cast("int"),
    )
