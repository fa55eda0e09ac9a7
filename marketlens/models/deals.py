"""Predict the probability that a listing results in a deal."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from marketlens.functions.text import normalize_text
from marketlens.models.training import (
    ModelFolder,
    evaluate_classifier,
    fit_classifier,
    is_held_out,
    log_features,
    with_probability,
)
from marketlens.plans.rollups import with_sales
from marketlens.sources.schema import BOOKINGS, DEALS, LISTINGS
from marketlens.sources.tables import Source, read_tables
from marketlens.workspace import checkpoint


def deal_prediction_model(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Train a model on listing features only and predict each listing's deal probability."""
    listings, bookings, deals = read_tables(spark, source, LISTINGS, BOOKINGS, DEALS)
    features = _build_features()
    examples = checkpoint(
        with_sales(listings.withColumns(features), bookings, deals).select(
            "listing_id",
            (col("deals") > 0).alias("label"),
            is_held_out(listings, "created_at").alias("held_out"),
            *features,
        )
    )
    model_folder = ModelFolder(spark, folder)
    model = model_folder.save(
        fit_classifier(examples.filter("NOT held_out"), list(features))
    )
    scored = with_probability(model, examples).drop(*features)
    model_folder.report(evaluate_classifier(scored))
    return scored


def score_listings(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Add the deal `probability` to listings using a previously saved model."""
    return with_probability(model, listings.withColumns(_build_features())).drop(
        *_build_features()
    )


def build_offer_features() -> dict[str, Column]:
    """Build the features that are available when a listing is published."""
    return {
        "category": col("category_id").cast("string"),
        "city": col("city_id").cast("string"),
        **log_features("price", "price"),
        **log_features("description", length("description")),
    }


def _build_features() -> dict[str, Column]:
    return {
        **build_offer_features(),
        **log_features("views", "view_count"),
        "state": normalize_text("status"),
    }
