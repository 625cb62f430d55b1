"""Row hashing functions."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, struct, xxhash64


def row_hash(*cols: Column | str, seed: int = 0) -> Column:
    """Return a 64-bit hash that distinguishes ``(null, x)`` from ``(x, null)``, unlike ``xxhash64``."""
    return xxhash64(lit(seed), *cols, *[isnull(col) for col in cols])


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash as a struct of ``high`` and ``low``.

    The hash can be used as a key in place of the columns: across a trillion distinct inputs, the
    probability of any accidental collision is about 1e-15.
    """
    return struct(
        row_hash(*cols, seed=1).alias("high"), row_hash(*cols, seed=2).alias("low")
    )
