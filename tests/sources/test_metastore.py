from marketlens.definitions import get_sql_definitions
from marketlens.plans.markets import market_comparison
from marketlens.sources.metastore import Metastore
from tests.support import assert_matches_sql, get_physical_plan


def test_bucketing_reduces_shuffles_without_changing_results(
    spark, awkward_tables, large_data_plans
):
    metastore = Metastore(spark, "bucketed")
    metastore.load(awkward_tables, buckets=8)
    unbucketed_df, bucketed_df = (
        market_comparison(spark, source) for source in (awkward_tables, metastore)
    )
    assert (
        get_physical_plan(bucketed_df).count(") Exchange")
        == get_physical_plan(unbucketed_df).count(") Exchange") - 3
    )
    assert_matches_sql(
        bucketed_df, get_sql_definitions()["market_comparison"], awkward_tables
    )
