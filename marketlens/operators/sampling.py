"""Deterministic hash-based sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_RANDOM_BITS = 53


def sample_by_id(
    df: DataFrame, row_id: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample each row independently with probability `fraction`.

    Rows are selected by a hash of the seed and row id. Unlike `DataFrame.sample`, this does not
    depend on input order or partitioning, and the optimizer can push the filter down to the scan.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    row_hash = shiftrightunsigned(xxhash64(lit(seed), row_id), 64 - _RANDOM_BITS)
    return df.filter(row_hash < int(fraction * 2**_RANDOM_BITS))
