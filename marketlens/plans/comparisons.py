"""Statistical significance tests for the differences reported by the other analyses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from marketlens.functions.statistics import proportion_test
from marketlens.operators.joins import flag_matches
from marketlens.operators.reshape import aggregate_and_unpivot, union_by_name
from marketlens.plans.rollups import (
    flag_booked,
    flag_pet_owners,
    flag_paid,
    flag_duplicate_titles,
    flag_buyers_and_sellers,
)
from marketlens.sources.schema import (
    BOOKINGS,
    COMPLAINTS,
    LISTINGS,
    PROFILES,
    PROMOTIONS,
    USERS,
)
from marketlens.sources.tables import Source, read_tables


def comparison_significance(spark: SparkSession, source: Source) -> DataFrame:
    """Run four two-proportion z-tests, each comparing a group's outcome rate against the rest.

    The tests cover purchase and selling rates for pet owners, the booking rate for promoted
    listings, and the complaint rate for duplicate listings.
    """
    users, profiles, listings, promotions, bookings, complaints = read_tables(
        spark, source, USERS, PROFILES, LISTINGS, PROMOTIONS, BOOKINGS, COMPLAINTS
    )
    user_flags = flag_buyers_and_sellers(
        flag_pet_owners(users, profiles), bookings, listings
    )
    listing_flags = flag_booked(
        flag_paid(flag_duplicate_titles(listings), promotions), bookings
    )
    listing_flags = flag_matches(listing_flags, complaints, "listing_id", "reported")
    user_tests = {"owners_buy": ("owner", "buyer"), "owners_sell": ("owner", "seller")}
    listing_tests = {
        "promoted_are_booked": ("paid", "booked"),
        "copies_are_reported": ("is_copy", "reported"),
    }
    counts = union_by_name(
        [
            _count_outcomes(user_flags, user_tests),
            _count_outcomes(listing_flags, listing_tests),
        ]
    )
    z_test = proportion_test("group_hits", "group_size", "rest_hits", "rest_size")
    return counts.select(
        "*",
        z_test.rate_a.alias("group_rate"),
        z_test.rate_b.alias("rest_rate"),
        z_test.z.alias("z"),
        z_test.significant.alias("significant"),
    )


def _count_outcomes(df: DataFrame, tests: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Return sample sizes and outcome counts per test, given its group and outcome flag columns."""
    templates = (
        {
            "question": name,
            "group_size": count_if(group_col),
            "group_hits": count_if(col(group_col) & col(outcome_col)),
            "rest_size": count_if(~col(group_col)),
            "rest_hits": count_if(~col(group_col) & col(outcome_col)),
        }
        for name, (group_col, outcome_col) in tests.items()
    )
    return aggregate_and_unpivot(df, templates)
