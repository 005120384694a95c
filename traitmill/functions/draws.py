"""Random draws that depend only on a row's key.

Unlike `rand()`, they are the same after a repartition, a retried task or a rerun. The `purpose`
keeps the draws of different steps independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, shiftrightunsigned, xxhash64

_FRACTION_BITS = 53


def seeded_md5(seed: int, purpose: str, key: Column) -> Column:
    """The MD5 hex digest of `seed:purpose:key`, which any other tool can reproduce."""
    return md5(concat(lit(f"{seed}:{purpose}:"), key.cast("string")))


def seeded_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A 64-bit integer."""
    return xxhash64(lit(f"{seed}:{purpose}"), *keys)


def seeded_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A double in [0, 1)."""
    bits = shiftrightunsigned(seeded_hash(seed, purpose, *keys), 64 - _FRACTION_BITS)
    return bits / float(2**_FRACTION_BITS)
