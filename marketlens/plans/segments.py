"""Demand metrics by category and by city-category segment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    min_by,
    sqrt,
    struct,
)

from marketlens.functions.numbers import to_money, sum_money, percent, ratio, total
from marketlens.functions.statistics import (
    is_significant,
    is_significant_bonferroni,
    proportion_test,
)
from marketlens.operators.hierarchy import roll_up
from marketlens.operators.ordering import top_n_rows
from marketlens.operators.reshape import union_by_name
from marketlens.plans.onboarding import pet_type_segment
from marketlens.plans.rollups import with_demand_metrics, with_sales
from marketlens.sources.schema import BOOKINGS, CATEGORIES, CITIES, DEALS, LISTINGS
from marketlens.sources.tables import Source, read_table, read_tables


def category_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return supply, demand and mean price per category name, excluding unknown categories."""
    listings, categories, bookings, deals = read_tables(
        spark, source, LISTINGS, CATEGORIES, BOOKINGS, DEALS
    )
    return demand_by_category(
        with_demand_metrics(listings, bookings, deals), categories
    )


def demand_by_category(listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute `category_segment` from listings that already have `bookings` and `deals` columns."""
    demand_aggs = [total("bookings").alias("bookings"), total("deals").alias("deals")]
    return (
        listings.groupBy("category_id")
        .agg(
            count("*").alias("listings"),
            *demand_aggs,
            F.sum("price").alias("price_sum"),
            count("price").alias("prices"),
        )
        .join(categories, "category_id")
        .groupBy("category_name")
        .agg(
            total("listings").alias("listings"),
            *demand_aggs,
            ratio(F.sum("price_sum"), F.sum("prices")).alias("mean_price"),
        )
        .withColumn("deal_pct", percent("deals", "listings"))
    )


def category_tree_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up listings, deals and GMV for each category, including all its descendants.

    `root_id` is null if the category's ancestor chain contains a cycle.
    """
    direct_totals = (
        _listings_with_sales(spark, source)
        .groupBy("category_id")
        .agg(
            count("*").alias("listings"),
            total("deals").alias("deals"),
            sum_money("gmv").alias("gmv"),
        )
    )
    categories = (
        read_table(spark, source, CATEGORIES)
        .join(direct_totals, "category_id", "left")
        .fillna(0, ["listings", "deals"])
        .withColumns({"gmv": to_money("gmv"), "subtree_size": lit(1).cast("long")})
    )
    measures = ["subtree_size", "listings", "deals", "gmv"]
    return roll_up(categories, "category_id", "parent_id", measures).withColumn(
        "liquidity_pct", percent("deals", "listings")
    )


def city_category_liquidity(spark: SparkSession, source: Source) -> DataFrame:
    """Return listings, deals and liquidity per city and category, including their names."""
    cities, categories = read_tables(spark, source, CITIES, CATEGORIES)
    return (
        _liquidity_by_city_category(spark, source)
        .join(cities, "city_id", "left")
        .join(categories, "category_id", "left")
        .select(
            "city_id",
            "category_id",
            "city_name",
            "category_name",
            "listings",
            "deals",
            "liquidity_pct",
        )
    )


def liquidity_extremes(
    spark: SparkSession, source: Source, worst: int = 3, best: int = 2
) -> DataFrame:
    """Return the least and most liquid city-category segments.

    Ties are broken by lowest city id, then lowest category id.
    """
    segments = _liquidity_by_city_category(spark, source)
    sides = (("worst", asc, worst), ("best", desc, best))
    return union_by_name(
        top_n_rows(
            segments, [direction("liquidity_pct"), "city_id", "category_id"], limit
        ).select(lit(side).alias("side"), "position", *segments.columns)
        for side, direction, limit in sides
    )


def segment_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the best and worst segments of each dimension, as a difference and a ratio.

    Pet types are compared on discount usage; cities and city-category segments on liquidity.
    Ties are broken by label in ascending order.
    """
    liquidity = _liquidity_by_city_category(spark, source)
    dimensions = {
        "pet_type": pet_type_segment(spark, source)
        .filter(col("pet_type").isNotNull())
        .select("pet_type", "discount_pct"),
        "city": liquidity.groupBy(col("city_id").cast("string")).agg(
            percent(F.sum("deals"), F.sum("listings"))
        ),
        "city_category": liquidity.select(
            concat_ws("/", "city_id", "category_id"), "liquidity_pct"
        ),
    }
    segments = union_by_name(
        df.toDF("segment", "pct").withColumn("cut", lit(name))
        for name, df in dimensions.items()
    )
    return segments.groupBy("cut").agg(*_best_and_worst_aggregates("segment", "pct"))


def city_category_spread(
    spark: SparkSession, source: Source, prior_listings: int = 100
) -> DataFrame:
    """Return each city's average liquidity and compare its most and least liquid categories.

    Categories are ranked by a rate smoothed toward the city average with a weight of
    `prior_listings`, so small samples do not rank first or last by chance. Reported values are
    unsmoothed. `z` compares the two proportions of sold listings, and `significant` applies a
    Bonferroni correction because the pair is the most extreme of all the city's category pairs.
    """
    city_window = Window.partitionBy("city_id")
    city_size = F.sum("listings").over(city_window)
    city_deals = F.sum("deals").over(city_window)
    # Scale by the city's listing count so that equal rates compare as equal.
    smoothed_score = ratio(
        col("deals").cast("double") * city_size + prior_listings * city_deals,
        col("listings") + prior_listings,
    )
    output_cols = ["category_id", "listings", "deals", "pct"]
    segment_struct = struct(*output_cols, "sold_listings")
    z_test = proportion_test(
        "best.sold_listings", "best.listings", "worst.sold_listings", "worst.listings"
    )
    num_pairs = col("categories") * (col("categories") - 1) / 2
    return (
        _counts_by_city_category(spark, source)
        .withColumns({"shrunken": smoothed_score, "pct": percent("deals", "listings")})
        .groupBy("city_id")
        .agg(
            count("*").alias("categories"),
            F.sum("listings").alias("listings"),
            percent(F.sum("deals"), F.sum("listings")).alias("city_pct"),
            min_by(segment_struct, struct(-col("shrunken"), "category_id")).alias(
                "best"
            ),
            min_by(segment_struct, struct("shrunken", "category_id")).alias("worst"),
        )
        .select(
            "city_id",
            "categories",
            "listings",
            "city_pct",
            *(
                col(side)[c].alias(f"{side}_{c}")
                for side in ("best", "worst")
                for c in output_cols
            ),
            (col("best.pct") - col("worst.pct")).alias("gap_points"),
            ratio("best.pct", "worst.pct").alias("gap_ratio"),
            z_test.z.alias("z"),
            is_significant_bonferroni(z_test.z, num_pairs).alias("significant"),
        )
    )


def segment_significance(spark: SparkSession, source: Source) -> DataFrame:
    """Z-test each city-category segment's share of sold listings against the rest of the catalog.

    No multiple-testing correction is applied, so about 5% of segments are significant by chance.
    """
    segments = _sold_by_city_category(spark, source)
    catalog_totals = segments.agg(
        struct(F.sum("listings").alias("size"), F.sum("sold_listings").alias("sold"))
    )
    z_test = proportion_test(
        "sold_listings",
        "listings",
        col("catalog.sold") - col("sold_listings"),
        col("catalog.size") - col("listings"),
    )
    return segments.withColumn("catalog", catalog_totals.scalar()).select(
        *segments.columns,
        z_test.rate_a.alias("rate"),
        z_test.rate_b.alias("rest_rate"),
        z_test.z.alias("z"),
        z_test.significant.alias("significant"),
    )


def category_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether each category outsells the others after controlling for city.

    The Cochran-Mantel-Haenszel test compares its sold listings with the count expected at each
    city's overall rate. Cities with a single category have no comparison group and are excluded.
    """
    city_window = Window.partitionBy("city_id")
    size = col("listings")
    sold = col("sold_listings")
    city_size = col("city_size")
    city_rate = ratio("city_sold", "city_size")
    expected = F.sum(size * city_rate)
    variance = F.sum(
        size * city_rate * (1 - city_rate) * ratio(city_size - size, city_size - 1)
    )
    z = ratio(F.sum(sold) - expected, sqrt(variance))
    return (
        _sold_by_city_category(spark, source)
        .withColumns(
            {
                "city_size": F.sum(size).over(city_window),
                "city_sold": F.sum(sold).over(city_window),
            }
        )
        .filter(size < city_size)
        .groupBy("category_id")
        .agg(
            count("*").alias("cities"),
            count_if(ratio(sold, size) > city_rate).alias("cities_ahead"),
            F.sum(sold).alias("sold_listings"),
            expected.alias("expected_sold"),
            ratio(F.sum(sold), expected).alias("lift"),
            z.alias("z"),
            is_significant(z).alias("significant"),
        )
    )


def _best_and_worst_aggregates(label_col: str, pct_col: str) -> list[Column]:
    return [
        min_by(label_col, struct(-col(pct_col), label_col)).alias(f"best_{label_col}"),
        F.max(pct_col).alias("best_pct"),
        min_by(label_col, struct(pct_col, label_col)).alias(f"worst_{label_col}"),
        F.min(pct_col).alias("worst_pct"),
        (F.max(pct_col) - F.min(pct_col)).alias("gap_points"),
        ratio(F.max(pct_col), F.min(pct_col)).alias("gap_ratio"),
    ]


def _listings_with_sales(spark: SparkSession, source: Source) -> DataFrame:
    return with_sales(*read_tables(spark, source, LISTINGS, BOOKINGS, DEALS))


def _counts_by_city_category(spark: SparkSession, source: Source) -> DataFrame:
    return (
        _listings_with_sales(spark, source)
        .groupBy("city_id", "category_id")
        .agg(
            count("*").alias("listings"),
            total("deals").alias("deals"),
            count_if(col("deals") > 0).alias("sold_listings"),
        )
    )


def _sold_by_city_category(spark: SparkSession, source: Source) -> DataFrame:
    return _counts_by_city_category(spark, source).drop("deals")


def _liquidity_by_city_category(spark: SparkSession, source: Source) -> DataFrame:
    segments = _counts_by_city_category(spark, source).drop("sold_listings")
    return segments.withColumn("liquidity_pct", percent("deals", "listings"))
