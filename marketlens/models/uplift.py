"""Estimate the uplift in each listing's booking probability from paid promotion."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from marketlens.models.deals import build_offer_features
from marketlens.models.training import (
    ModelFolder,
    evaluate_classifier,
    fit_classifier,
    is_held_out,
    with_probability,
)
from marketlens.plans.rules import is_active, is_paid
from marketlens.sources.schema import BOOKINGS, LISTINGS, PROMOTIONS
from marketlens.sources.tables import Source, read_tables
from marketlens.workspace import checkpoint

MIN_UPLIFT = 0.05


def promotion_uplift_model(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    min_uplift: float = MIN_UPLIFT,
) -> DataFrame:
    """Predict booking probability with and without promotion, and flag the listings to target.

    A single model (S-learner) is trained on listing features, promotion and, for active listings,
    its interactions with category, city and price. Each listing is then scored under both
    treatments. For promoted listings, `booked` ignores bookings before the first paid promotion.
    `offer` is true for active, unpromoted listings with an uplift of at least `min_uplift`.

    Views are excluded because promotion affects them. Sellers self-select into promotion, so the
    uplift is causal only to the extent that the listing features explain that choice. Validate it
    against the randomized estimates from `promotion_trial_effect`.
    """
    listings, promotions, bookings = read_tables(
        spark, source, LISTINGS, PROMOTIONS, BOOKINGS
    )
    covariates = build_offer_features()
    treatment_features = _build_treatment_features(col("promoted"))
    examples = checkpoint(
        _with_outcome(listings.withColumns(covariates), promotions, bookings).select(
            "listing_id",
            coalesce(is_active(), lit(False)).alias("active"),
            "promoted",
            "label",
            is_held_out(listings, "created_at").alias("held_out"),
            *covariates,
        )
    )
    model_folder = ModelFolder(spark, folder)
    train_df = examples.filter("NOT held_out").withColumns(treatment_features)
    model = model_folder.save(
        fit_classifier(train_df, ["active", *covariates, *treatment_features])
    )

    scored = _with_counterfactual_probability(
        model, examples, False, "probability_unpromoted"
    )
    scored = _with_counterfactual_probability(
        model, scored, True, "probability_promoted"
    )
    uplift = col("probability_promoted") - col("probability_unpromoted")
    is_target = col("active") & (uplift >= min_uplift)
    should_offer = is_target & ~col("promoted")
    scored = scored.drop(*covariates).withColumns(
        {"uplift": uplift, "offer": should_offer}
    )
    model_folder.report(_evaluate_model(scored, is_target))
    return scored.withColumnRenamed("label", "booked")


def _with_outcome(
    listings: DataFrame, promotions: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Add `promoted` and `label` (true if any booking is not known to predate promotion)."""
    first_promotions = (
        promotions.filter(is_paid())
        .groupBy("listing_id")
        .agg(lit(True).alias("promoted"), F.min("purchased_at").alias("promoted_at"))
    )
    has_all_dates = count("booked_at") == count("*")
    latest_bookings = bookings.groupBy("listing_id").agg(
        lit(True).alias("booked"),
        when(has_all_dates, F.max("booked_at")).alias("last_booked_at"),
    )
    is_attributable = coalesce(col("last_booked_at") >= col("promoted_at"), lit(True))
    return (
        listings.join(first_promotions, "listing_id", "left")
        .join(latest_bookings, "listing_id", "left")
        .fillna(False, ["promoted", "booked"])
        .withColumn("label", col("booked") & is_attributable)
    )


def _build_treatment_features(promoted: Column) -> dict[str, Column]:
    promoted_active = promoted & col("active")
    return {
        "effect": promoted_active.cast("double"),
        **{
            f"effect_{name}": when(promoted_active, col(name))
            for name in ("category", "city")
        },
        "effect_price": when(promoted_active, col("log_price")),
        "effect_off_offer": (promoted & ~col("active")).cast("double"),
    }


def _with_counterfactual_probability(
    model: PipelineModel, df: DataFrame, promoted: bool, output_col: str
) -> DataFrame:
    counterfactual_df = df.withColumns(_build_treatment_features(lit(promoted)))
    return with_probability(model, counterfactual_df, output_col).select(
        *df.columns, output_col
    )


def _evaluate_model(scored: DataFrame, is_target: Column) -> dict[str, float | None]:
    """Compute holdout classifier metrics and uplift, both overall and split by `is_target`.

    `is_target` must include already promoted listings, or it would have no treatment group.
    """
    promoted = col("promoted")
    booked = col("label").cast("int")

    def observed_uplift(cohort: Column) -> Column:
        return avg(when(cohort & promoted, booked)) - avg(
            when(cohort & ~promoted, booked)
        )

    uplift_metrics = scored.filter("held_out").agg(
        avg("uplift").alias("predicted_uplift"),
        observed_uplift(lit(True)).alias("observed_uplift"),
        observed_uplift(is_target).alias("observed_uplift_where_offered"),
        observed_uplift(~is_target).alias("observed_uplift_elsewhere"),
    )
    factual_probability = when(promoted, col("probability_promoted")).otherwise(
        col("probability_unpromoted")
    )
    classifier_metrics = evaluate_classifier(
        scored.withColumn("probability", factual_probability)
    )
    return {**classifier_metrics, **uplift_metrics.first().asDict()}
