"""Predict booking cancellations, the costliest drop-off in the demand funnel."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens.functions.times import elapsed_hours
from marketlens.models.training import (
    ModelFolder,
    evaluate_classifier,
    fit_classifier,
    is_held_out,
    log_features,
    with_probability,
)
from marketlens.plans.rules import is_cancelled, is_confirmed
from marketlens.sources.schema import BOOKINGS, LISTINGS, USERS
from marketlens.sources.tables import Source, read_tables
from marketlens.workspace import checkpoint


def booking_cancellation_model(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Train a model and predict the cancellation probability of confirmed and cancelled bookings.

    The features are the booking fee, the listing's price, category and age, and whether the buyer
    lives in the listing's city.
    """
    bookings, listings, users = read_tables(spark, source, BOOKINGS, LISTINGS, USERS)
    feature_cols = list(_build_features())
    resolved_bookings = bookings.filter(is_confirmed() | is_cancelled())
    examples = checkpoint(
        _with_features(resolved_bookings, listings, users).select(
            "booking_id",
            is_cancelled().alias("label"),
            is_held_out(bookings, "booked_at").alias("held_out"),
            *feature_cols,
        )
    )
    model_folder = ModelFolder(spark, folder)
    model = model_folder.save(
        fit_classifier(examples.filter("NOT held_out"), feature_cols)
    )
    scored = with_probability(model, examples).drop(*feature_cols)
    model_folder.report(evaluate_classifier(scored))
    return scored


def score_bookings(
    model: PipelineModel, bookings: DataFrame, listings: DataFrame, users: DataFrame
) -> DataFrame:
    """Add the cancellation `probability` to bookings of any status, including pending ones."""
    scored = with_probability(model, _with_features(bookings, listings, users))
    return scored.select(*bookings.columns, "probability")


def _with_features(
    bookings: DataFrame, listings: DataFrame, users: DataFrame
) -> DataFrame:
    listing_attrs = listings.select(
        "listing_id", "category_id", "city_id", "price", "created_at"
    )
    buyers = users.select(
        col("user_id").alias("buyer_id"), col("city_id").alias("home_id")
    )
    joined = bookings.join(listing_attrs, "listing_id", "left")
    return joined.join(buyers, "buyer_id", "left").withColumns(_build_features())


def _build_features() -> dict[str, Column]:
    return {
        "category": col("category_id").cast("string"),
        "is_local": col("city_id") == col("home_id"),
        **log_features("fee", "booking_fee"),
        **log_features("price", "price"),
        **log_features("listing_age", elapsed_hours("created_at", "booked_at")),
    }
