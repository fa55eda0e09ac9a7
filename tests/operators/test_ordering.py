import random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from marketlens.operators.ordering import (
    top_n_rows,
    with_row_number,
    with_rank,
    with_running_total,
)
from tests.support import create_df, collect_rows

pytestmark = pytest.mark.usefixtures("large_data_plans")
SCHEMA = "id long, team string, score double"


@pytest.fixture
def scores():
    """Return rows skewed to one team, with a null team and about a third of scores tied at zero."""
    rng = random.Random(0)
    teams = ["big"] * 6 + ["small", None]
    return [
        (row_id, rng.choice(teams), rng.choice([0.0, rng.random(), rng.randint(-9, 9)]))
        for row_id in range(601)
    ]


def test_row_numbers_follow_sort_order_across_partitions(spark, scores):
    numbered_df = with_row_number(
        create_df(spark, SCHEMA, scores), [desc("score"), "id"], "place"
    )
    expected = sorted(scores, key=lambda row: (-row[2], row[0]))
    assert collect_rows(numbered_df, "place", "id") == [
        (i + 1, row[0]) for i, row in enumerate(expected)
    ]
    assert numbered_df.select(spark_partition_id()).distinct().count() > 4


def test_rank_counts_greater_values_within_group(spark, scores):
    ranked_df = with_rank(
        create_df(spark, SCHEMA, scores), ["team"], "score", "id", "rank"
    )
    expected = [
        (
            row_id,
            1
            + sum(
                other_team == team and other_score > score
                for _, other_team, other_score in scores
            ),
        )
        for row_id, team, score in scores
    ]
    assert collect_rows(ranked_df, "id", "rank") == expected


def test_running_total_accumulates_across_partitions(spark):
    totals_df = with_running_total(spark.range(500), ["id"], "id", "before")
    assert collect_rows(totals_df) == [
        (row_id, sum(range(row_id))) for row_id in range(500)
    ]
    assert with_running_total(spark.range(0), ["id"], "id", "before").count() == 0


def test_top_n_rows_returns_at_most_n_numbered_rows(spark):
    assert collect_rows(top_n_rows(spark.range(100), [desc("id")], 2)) == [
        (98, 2),
        (99, 1),
    ]
    assert collect_rows(top_n_rows(spark.range(1), ["id"], 5)) == [(0, 1)]
