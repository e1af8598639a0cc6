"""Size-bounded sampling for training classifiers and auditing searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 2**40


def bounded_sample(df: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically by hashing ``key``."""
    hash_bucket = pmod(xxhash64(key), lit(_HASH_BUCKETS))
    # Without this filter every partition would send max_rows candidates to the final task.
    fraction = min(1, (2 * max_rows + 100) / max(1, df.count()))
    return (
        df.filter(hash_bucket < fraction * _HASH_BUCKETS)
        .orderBy(hash_bucket, key)
        .limit(max_rows)
    )
