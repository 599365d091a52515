"""Record-level hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64

from fareline.schema import TRIP_COLUMNS


def record_hash(columns: Sequence[str] = TRIP_COLUMNS, seed: int = 0) -> Column:
    """Return a 64-bit hash for sketches and sampling. Records that Spark would group together get the same hash."""
    # Spark's hash skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    return xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))
