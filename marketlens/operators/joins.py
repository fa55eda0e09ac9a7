"""Salted joins for skewed data, where one key holds a large share of the rows.

Most joins do not need salting. Either both sides are aggregated by the join key first, as in
`flag_matches`, or AQE splits the skewed partition. AQE cannot do so on the right side of a left
join, or when the other side is an aggregate on the key. For those cases, `skew_join_children` and
`skew_join` spread the rows of each hot key across salt buckets and replicate the other side's row
to every bucket. The plans are lazy and do not depend on the data size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marketlens.functions.columns import ColumnLike

# Session config: target rows per salt bucket. Keys with more rows than this are treated as hot.
ROWS_PER_SALT_BUCKET_KEY = "spark.marketlens.join.rowsPerSlice"
_DEFAULT_ROWS_PER_SALT_BUCKET = 10_000

# Minimum target bucket size as a fraction of all rows. At most 2**20 keys can exceed this
# fraction, which bounds the broadcast of their hashes without omitting any hot key.
_MIN_FRACTION = 2.0**-20


class HotKeys:
    """Salt bucket counts per hot key. These affect a join's partitioning, not its result."""

    def __init__(
        self,
        df: DataFrame,
        on: str | Sequence[str],
        size: Column | None = None,
        rows_per_bucket: int | None = None,
    ):
        """Detect hot keys from the join keys of `df`. `size` optionally weights each row."""
        self._key_hash = xxhash64(*_as_list(on))
        row_count = count("*") if size is None else F.sum(size)
        rows_per_bucket = rows_per_bucket or int(
            df.sparkSession.conf.get(
                ROWS_PER_SALT_BUCKET_KEY, str(_DEFAULT_ROWS_PER_SALT_BUCKET)
            )
        )
        bucket_size = greatest(
            lit(rows_per_bucket), df.agg(row_count).scalar() * _MIN_FRACTION
        )
        self._slices = broadcast(
            df.groupBy(self._key_hash.alias("_key_hash"))
            .agg(row_count.alias("_rows"))
            .select(
                "_key_hash",
                ceil(col("_rows") / bucket_size).cast("int").alias("_slices"),
            )
            .filter(col("_slices") > 1)
        )

    def deal(self, df: DataFrame, row_id: ColumnLike) -> DataFrame:
        """Assign each row a salt bucket, `_slice`, by hashing `row_id`."""
        salt = pmod(F.hash(row_id), "_slices")
        return self._with_slices(df).select(*df.columns, salt.alias("_slice"))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket (`_slice`) of its key; `_slices` is the count."""
        salts = explode(sequence(lit(0), col("_slices") - 1))
        return self._with_slices(df).select(
            *df.columns, "_slices", salts.alias("_slice")
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_key_hash", self._key_hash)
        return hashed.join(self._slices, "_key_hash", "left").fillna({"_slices": 1})


def flag_matches(
    df: DataFrame, other_df: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a non-null `flag_col` indicating whether `other_df` has a row with the same join key."""
    other_keys = other_df.select(on).distinct().withColumn(flag_col, lit(True))
    return df.join(other_keys, on, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    row_id: ColumnLike,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the equivalent of `df.join(lookup_df, on, how)`, salting the hot keys of `df`.

    `row_id` distinguishes rows that share a join key. Detecting hot keys evaluates `df`, so if it
    is itself a join result, pass `hot` computed from the underlying table instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = _validate_join_keys(df, lookup_df, on)
    hot = hot or HotKeys(df, join_keys)
    joined = hot.deal(df, row_id).join(
        hot.repeat(lookup_df), [*join_keys, "_slice"], how
    )
    return joined.drop("_slice", "_slices")


def skew_join_children(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    child_id: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the equivalent of `parents.join(children, on, "left")`, salting skewed `children`.

    `child_id` must not be null. See `skew_join` for `hot`.
    """
    join_keys = _validate_join_keys(parents, children, on)
    children = children.filter(col(on).isNotNull())
    hot = hot or HotKeys(children, join_keys)
    joined = hot.repeat(parents).join(
        hot.deal(children, child_id), [*join_keys, "_slice"], "left"
    )
    # A parent with a hot key has children, so drop the unmatched rows from its empty salt buckets.
    filtered = joined.filter(col(child_id).isNotNull() | (col("_slices") == 1))
    return filtered.drop("_slice", "_slices")


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _validate_join_keys(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> list[str]:
    """Return the join keys, requiring matching types because hot keys are identified by hash."""
    join_keys = _as_list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in join_keys:
        if left_types[key] != right_types[key]:
            raise TypeError(f"{key} is both {left_types[key]} and {right_types[key]}")
    return join_keys
