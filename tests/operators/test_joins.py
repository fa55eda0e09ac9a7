import pytest
from pyspark.sql.functions import col, count_distinct, spark_partition_id, when

from marketlens.operators.joins import (
    ROWS_PER_SALT_BUCKET_KEY,
    HotKeys,
    flag_matches,
    skew_join,
    skew_join_children,
)
from tests.support import create_df, get_physical_plan, collect_rows, session_settings


@pytest.fixture
def children(spark):
    """Return skewed child rows with three hot keys: 1, the orphan key 99 and null."""
    keys = [1] * 40 + [99] * 7 + [None] * 12 + [2] * 6 + [3, 3, 4]
    return create_df(spark, "id long, key long", enumerate(keys))


@pytest.fixture
def parents(spark):
    return create_df(
        spark, "key long, name string", [(key, f"p{key}") for key in (1, 2, 3, 5, None)]
    )


def max_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_unsalted_join(large_data_plans, children, parents, how):
    joined_df = skew_join(children, parents, "key", "id", how)
    assert "_slice" in get_physical_plan(joined_df)
    assert collect_rows(joined_df) == collect_rows(children.join(parents, "key", how))


def test_skew_join_rejects_join_types_that_duplicate_lookup_rows(children, parents):
    with pytest.raises(ValueError):
        skew_join(children, parents, "key", "id", "full")


def test_empty_salt_buckets_of_hot_parent_yield_no_rows(
    large_data_plans, children, parents
):
    expected = collect_rows(parents.join(children, "key", "left"))
    assert collect_rows(skew_join_children(parents, children, "key", "id")) == expected


def test_skew_join_children_handles_skew_on_both_sides(large_data_plans, children):
    left_df = children.selectExpr("id AS other_id", "if(key = 99, 77, key) AS key")
    joined_df = skew_join_children(left_df, children, "key", "id")
    assert collect_rows(joined_df) == collect_rows(
        left_df.join(children, "key", "left")
    )


def test_skew_join_rejects_mismatched_join_key_types(children, parents):
    with pytest.raises(TypeError):
        skew_join(
            children, parents.withColumn("key", col("key").cast("int")), "key", "id"
        )


def test_hot_key_is_distributed_across_partitions(spark, large_data_plans):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    fact_df = spark.range(60_000).select("id", skewed_key)
    lookup_df = spark.range(60_000).select(
        col("id").alias("key"), col("id").alias("value")
    )
    with session_settings(
        spark, {ROWS_PER_SALT_BUCKET_KEY: "500", "spark.sql.shuffle.partitions": "16"}
    ):
        assert max_partition_fraction(fact_df.join(lookup_df, "key")) > 0.33
        assert (
            max_partition_fraction(skew_join(fact_df, lookup_df, "key", "id", "inner"))
            < 0.12
        )
        assert (
            max_partition_fraction(skew_join_children(lookup_df, fact_df, "key", "id"))
            < 0.12
        )


def test_all_hot_keys_are_salted_at_high_cardinality(spark, large_data_plans):
    fact_df = spark.range(48_000).select("id", (col("id") % 1200).alias("key"))
    lookup_df = spark.range(1200).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    salt_counts_df = (
        HotKeys(fact_df, "key")
        .deal(fact_df, "id")
        .groupBy("key")
        .agg(count_distinct("_slice"))
    )
    assert sum(count > 1 for _, count in salt_counts_df.collect()) == 1200
    assert collect_rows(
        skew_join(fact_df, lookup_df, "key", "id", "inner")
    ) == collect_rows(fact_df.join(lookup_df, "key"))


def test_small_tables_also_use_salted_plan(children, parents):
    assert "_slice" in get_physical_plan(skew_join(children, parents, "key", "id"))


def test_flag_matches_adds_non_null_flag_without_duplicating_rows(children, parents):
    flagged_df = flag_matches(parents, children, "key", "found")
    expected = [(1, True), (2, True), (3, True), (5, False), (None, False)]
    assert collect_rows(flagged_df, "key", "found") == expected
