"""Detect miscategorized listings with a text classifier."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    lower,
    regexp_extract_all,
)

from marketlens.models.training import ModelFolder, is_held_out
from marketlens.sources.schema import LISTINGS
from marketlens.sources.tables import Source, read_table

NUM_WORD_FEATURES = 2**15


def misfiled_listing_model(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    hashed_words: int = NUM_WORD_FEATURES,
) -> DataFrame:
    """Predict each listing's category from its title and description, and flag mismatches.

    The model is complement naive Bayes (Rennie et al., 2003). It trains in one pass and, unlike
    standard naive Bayes, is not biased towards large categories.
    """
    listings = read_table(spark, source, LISTINGS)
    listings = listings.withColumn("held_out", is_held_out(listings, "created_at"))
    model_folder = ModelFolder(spark, folder)
    model = model_folder.save(
        _fit_pipeline(listings.filter("NOT held_out"), hashed_words)
    )
    is_mismatch = col("predicted_category_id") != col("category_id")
    scored = suggest_categories(model, listings).select(
        "listing_id",
        "category_id",
        "held_out",
        "predicted_category_id",
        coalesce(is_mismatch, lit(False)).alias("suspect"),
    )
    metrics = scored.filter("held_out").agg(
        count("*").alias("held_out_rows"),
        avg((~is_mismatch).cast("int")).alias("accuracy"),
    )
    model_folder.report(metrics.first().asDict())
    return scored


def suggest_categories(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Add `predicted_category_id` to a DataFrame with `title` and `description` columns."""
    return model.transform(_with_words(listings)).select(
        *listings.columns, col("predicted").cast("long").alias("predicted_category_id")
    )


def _with_words(listings: DataFrame) -> DataFrame:
    text = lower(concat_ws(" ", "title", "description"))
    return listings.withColumn(
        "words", regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _fit_pipeline(train_df: DataFrame, hashed_words: int) -> PipelineModel:
    indexer = StringIndexer(inputCol="category_id", outputCol="label").fit(train_df)
    if not indexer.labels:
        null_predictor = SQLTransformer(
            statement="SELECT *, NULL AS predicted FROM __THIS__"
        )
        return PipelineModel([null_predictor])
    # Exclude the indexer from the saved pipeline so that scoring never reads the actual category.
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=hashed_words),
        NaiveBayes(modelType="complement", rawPredictionCol="", probabilityCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(_with_words(train_df)))
