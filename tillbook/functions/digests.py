"""Row hashes for comparing rows without shuffling their full contents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_COLUMNS = ("digest_high", "digest_low")


def row_digest(columns: Sequence[str]) -> dict[str, Column]:
    """Return a null-safe 128-bit row hash, split across the two ``DIGEST_COLUMNS``."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return {name: F.xxhash64(F.lit(name), *hash_inputs) for name in DIGEST_COLUMNS}
