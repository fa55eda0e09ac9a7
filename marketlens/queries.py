"""Registry of all queries and jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlens.jobs.adhoc import adhoc_sql_run
from marketlens.jobs.analysis import product_analysis
from marketlens.jobs.backfill import event_log_backfill
from marketlens.jobs.cleanup import catalog_cleanup
from marketlens.jobs.history import booking_status_history
from marketlens.jobs.imports import listing_import_upsert
from marketlens.jobs.mirror import warehouse_load_resume
from marketlens.jobs.publish import listing_fact_publish
from marketlens.jobs.report import stored_sql_report
from marketlens.jobs.warehouse import warehouse_load
from marketlens.models.cancellations import booking_cancellation_model
from marketlens.models.deals import deal_prediction_model
from marketlens.models.misfiled import misfiled_listing_model
from marketlens.models.uplift import promotion_uplift_model
from marketlens.plans.catalog import (
    active_listing_sample,
    catalog_problem_summary,
    listing_quality_score,
    stale_listings,
)
from marketlens.plans.cohorts import cohort_lifetime_value, ordered_onboarding_cohorts
from marketlens.plans.comparisons import comparison_significance
from marketlens.plans.consistency import (
    chronology_check,
    consistency_audit,
    deals_on_cancelled,
    zero_view_bookings,
)
from marketlens.plans.demand import (
    booking_city_flows,
    booking_outcomes,
    deal_amount_regression,
    demand_funnel,
    funnel_dropoff,
    price_deal_correlation,
    views_conversion_buckets,
)
from marketlens.plans.duplicates import (
    duplicate_clusters,
    duplicate_copies,
    duplicate_source_groups,
)
from marketlens.plans.facts import join_fanout_check, listing_deal_fact
from marketlens.plans.liquidity import (
    approx_time_to_deal,
    city_liquidity,
    city_liquidity_bootstrap,
    clean_catalog_liquidity,
    dead_share,
    time_to_deal,
)
from marketlens.plans.markets import (
    bootstrap_histogram,
    bootstrap_interval,
    bootstrap_replicates,
    gmv_per_user,
    market_comparison,
    seller_scorecard,
)
from marketlens.plans.moderation import (
    complaints_by_duplicate,
    moderation_backlog,
    moderation_coverage,
    moderation_priority_queue,
)
from marketlens.plans.onboarding import (
    funnel_long,
    market_summary_lines,
    onboarding_funnel,
    partner_reach,
    pet_type_segment,
    profile_activity,
    two_proportion_ztest,
    user_journey,
)
from marketlens.plans.promotions import (
    first_listings,
    promotion_adjusted_effect,
    promotion_segment,
    promotion_seller_churn,
    promotion_trial_effect,
)
from marketlens.plans.revenue import (
    double_charges,
    realized_take_rate,
    revenue_mix,
    revenue_sources,
    take_rate,
)
from marketlens.plans.segments import (
    category_consistency,
    category_segment,
    category_tree_rollup,
    city_category_liquidity,
    city_category_spread,
    liquidity_extremes,
    segment_gap,
    segment_significance,
)
from marketlens.plans.tracking import (
    approx_event_reach,
    event_coverage,
    event_log_from_state,
    event_type_inventory,
    registration_audit,
    tracking_gaps,
)
from marketlens.plans.validation import (
    conform_schema,
    foreign_key_check,
    not_null_check,
    primary_key_check,
    type_bounds_check,
)
from marketlens.plans.waits import booking_cancellation_timing, moderation_response_time
from marketlens.streaming.clickstream import stream_clickstream_ingest
from marketlens.streaming.duplicate_gate import stream_duplicate_gate
from marketlens.streaming.funnel import stream_onboarding_funnel
from marketlens.streaming.matching import stream_booking_deal_match
from marketlens.streaming.revenue import stream_daily_revenue

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query
    for query in (
        stale_listings,
        listing_quality_score,
        catalog_problem_summary,
        active_listing_sample,
        ordered_onboarding_cohorts,
        cohort_lifetime_value,
        comparison_significance,
        consistency_audit,
        zero_view_bookings,
        chronology_check,
        deals_on_cancelled,
        demand_funnel,
        funnel_dropoff,
        booking_outcomes,
        views_conversion_buckets,
        booking_city_flows,
        price_deal_correlation,
        deal_amount_regression,
        duplicate_copies,
        duplicate_clusters,
        duplicate_source_groups,
        listing_deal_fact,
        join_fanout_check,
        city_liquidity,
        time_to_deal,
        approx_time_to_deal,
        dead_share,
        clean_catalog_liquidity,
        city_liquidity_bootstrap,
        market_comparison,
        gmv_per_user,
        seller_scorecard,
        bootstrap_replicates,
        bootstrap_interval,
        bootstrap_histogram,
        moderation_backlog,
        moderation_coverage,
        complaints_by_duplicate,
        moderation_priority_queue,
        user_journey,
        onboarding_funnel,
        funnel_long,
        market_summary_lines,
        two_proportion_ztest,
        pet_type_segment,
        profile_activity,
        partner_reach,
        promotion_segment,
        promotion_adjusted_effect,
        promotion_seller_churn,
        first_listings,
        revenue_sources,
        revenue_mix,
        take_rate,
        realized_take_rate,
        double_charges,
        category_segment,
        category_tree_rollup,
        city_category_liquidity,
        liquidity_extremes,
        segment_gap,
        city_category_spread,
        segment_significance,
        category_consistency,
        registration_audit,
        event_type_inventory,
        event_coverage,
        tracking_gaps,
        approx_event_reach,
        event_log_from_state,
        primary_key_check,
        foreign_key_check,
        not_null_check,
        type_bounds_check,
        conform_schema,
        promotion_trial_effect,
        moderation_response_time,
        booking_cancellation_timing,
        booking_status_history,
        adhoc_sql_run,
        product_analysis,
        event_log_backfill,
        catalog_cleanup,
        listing_import_upsert,
        warehouse_load_resume,
        listing_fact_publish,
        stored_sql_report,
        warehouse_load,
        stream_clickstream_ingest,
        stream_duplicate_gate,
        stream_onboarding_funnel,
        stream_booking_deal_match,
        stream_daily_revenue,
        booking_cancellation_model,
        deal_prediction_model,
        misfiled_listing_model,
        promotion_uplift_model,
    )
}
