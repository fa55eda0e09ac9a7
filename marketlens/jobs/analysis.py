"""Run the full product analysis: funnels, segments, markets, revenue and sanity checks."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketlens.jobs.parallel import run_together
from marketlens.jobs.report import write_sections
from marketlens.operators.reshape import union_by_name
from marketlens.plans import (
    consistency,
    demand,
    facts,
    markets,
    onboarding,
    promotions,
    revenue,
    segments,
    tracking,
)
from marketlens.plans.rollups import with_demand_metrics
from marketlens.sources.schema import (
    BOOKINGS,
    CATEGORIES,
    DEALS,
    LISTINGS,
    PROMOTIONS,
    USERS,
)
from marketlens.sources.store import open_store
from marketlens.sources.tables import Source, read_tables
from marketlens.workspace import materialize

# Sections that share no intermediate results with other sections.
_STANDALONE_SECTIONS = (
    facts.join_fanout_check,
    tracking.event_type_inventory,
    onboarding.pet_type_segment,
    onboarding.profile_activity,
    demand.demand_funnel,
    demand.booking_outcomes,
    demand.price_deal_correlation,
    revenue.revenue_sources,
    revenue.realized_take_rate,
    consistency.chronology_check,
    consistency.deals_on_cancelled,
)

# Maps single-row sections to the columns reported as headline metrics.
_HEADLINE_METRICS = {
    "registration_audit": ["missing_users"],
    "two_proportion_ztest": ["z"],
    "booking_outcomes": ["cancelled_pct", "close_pct"],
    "price_deal_correlation": ["correlation"],
    "bootstrap_interval": ["observed_difference", "ci_low", "ci_high"],
    "realized_take_rate": ["accrued_take_pct", "realized_take_pct"],
}


def product_analysis(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write every section of the product analysis to a store and return the headline metrics.

    User journeys, listing demand and bootstrap resamples are each materialized once and reused.
    """
    target = open_store(spark, output)

    def build_and_write(
        builder: Callable[[SparkSession, Source], dict[str, DataFrame]],
    ) -> None:
        sections = builder(spark, source).items()
        run_together(
            spark, (partial(target.replace, name, df) for name, df in sections)
        )

    tasks = (
        partial(build_and_write, builder)
        for builder in (_build_journey_sections, _build_demand_sections)
    )
    run_together(
        spark, [*tasks, partial(write_sections, _STANDALONE_SECTIONS, source, target)]
    )
    return union_by_name(
        target.read(section)
        .select(
            lit(section).alias("section"),
            *(col(name).cast("double") for name in metrics)
        )
        .unpivot("section", metrics, "metric", "value")
        for section, metrics in _HEADLINE_METRICS.items()
    )


def _build_journey_sections(
    spark: SparkSession, source: Source
) -> dict[str, DataFrame]:
    journeys = materialize(onboarding.user_journey(spark, source))
    return {
        "registration_audit": tracking.count_registrations(journeys),
        "onboarding_funnel": onboarding.funnel_by_market(journeys),
        "two_proportion_ztest": onboarding.compare_profile_rates(journeys),
    }


def _build_demand_sections(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    listings, bookings, deals, users, categories, promotion_purchases = read_tables(
        spark, source, LISTINGS, BOOKINGS, DEALS, USERS, CATEGORIES, PROMOTIONS
    )
    listings = materialize(
        with_demand_metrics(listings.drop("title", "description"), bookings, deals)
    )
    resampled = materialize(
        markets.resample_markets(markets.with_seller_gmv(users, listings))
    )
    return {
        "promotion_segment": promotions.demand_by_promotion(
            listings, promotion_purchases
        ),
        "category_segment": segments.demand_by_category(listings, categories),
        "market_comparison": markets.demand_by_market(listings, users),
        "bootstrap_interval": markets.difference_interval(resampled),
        "bootstrap_histogram": markets.difference_histogram(resampled),
    }
