"""Check that results can be recomputed after executors lose shuffle output and cached blocks."""

import pytest

from marketlens.definitions import get_sql_definitions
from marketlens.queries import QUERIES
from marketlens.streaming import job
from tests.support import assert_matches_sql


def simulate_executor_loss(spark):
    """Unregister all shuffle output and remove cached partitions to simulate a host failure."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    block_manager = spark_env.blockManager()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        block_manager.blockManagerId().host()
    )
    for rdd_id in jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "event_log_from_state",
        "seller_scorecard",
        "time_to_deal",
        "duplicate_source_groups",
    ],
)
def test_result_can_be_recomputed_after_executor_loss(
    spark, awkward_tables, large_data_plans, name
):
    result = QUERIES[name](spark, awkward_tables)
    result.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result, get_sql_definitions()[name], awkward_tables)
