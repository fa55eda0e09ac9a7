"""A bitmap pre-filter on document ids, used to avoid shuffling texts that cannot match a join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
)

# The broadcast bitmap has at most 2**20 64-bit words, regardless of the number of ids. It saturates
# beyond a few tens of millions of ids, which only increases the false positive rate.
_FILTER_BITS = 2**26


def flag_candidate_ids(docs: DataFrame, ids: DataFrame, flag_col: str) -> DataFrame:
    """Add a `flag_col` column that is true for every `doc_id` in `ids`, with a few false positives."""
    slot = pmod(F.hash(col("doc_id").cast("long")), lit(_FILTER_BITS))
    word_index = shiftright(slot, 6)
    bit_index = slot % 64
    bitmap = (
        ids.groupBy(word_index.alias("word"))
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
                "bits"
            )
        )
        .select(struct("word", "bits").alias(flag_col))
    )
    is_set = getbit(col(flag_col)["bits"], bit_index).eqNullSafe(1)
    joined = docs.join(broadcast(bitmap), word_index == col(flag_col)["word"], "left")
    return joined.withColumn(flag_col, is_set & col("doc_id").isNotNull())
