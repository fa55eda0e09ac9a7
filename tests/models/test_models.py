import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from marketlens.models.cancellations import booking_cancellation_model, score_bookings
from marketlens.models.deals import deal_prediction_model, score_listings
from marketlens.models.misfiled import misfiled_listing_model, suggest_categories
from marketlens.models.training import ModelFolder
from marketlens.models.uplift import promotion_uplift_model
from marketlens.sources.schema import BOOKINGS, LISTINGS, USERS
from marketlens.sources.tables import read_table, read_tables
from tests.builders import after_start, make_edge_case_tables
from tests.support import collect_by_key, create_df, collect_rows


def held_out_auc(scored):
    """Return the held-out ROC AUC: the probability that a positive ranks above a negative."""
    held_out = scored[scored.held_out]
    ranks = held_out.probability.rank()
    n_pos = held_out.label.sum()
    return (ranks[held_out.label].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(held_out) - n_pos)
    )


def assert_same_probabilities(first, second, key):
    first, second = (
        df.toPandas().set_index(key).sort_index() for df in (first, second)
    )
    assert (first.label != second.label).any()
    assert first.probability.between(0, 1).all()
    pd.testing.assert_series_equal(first.probability, second.probability, rtol=1e-9)


@pytest.fixture
def run(spark, tmp_path):
    return ModelFolder(spark, str(tmp_path / "run"))


def test_deal_model_meets_auc_threshold_and_is_calibrated(spark, data_root, run):
    folder = str(data_root / "sf0.1")
    scored = deal_prediction_model(spark, folder, run.path).toPandas()
    training = scored[~scored.held_out]
    assert held_out_auc(scored) >= 0.72
    assert training.probability.mean() == pytest.approx(
        training.label.mean(), abs=0.005
    )
    assert run.quality()["roc_auc"] == pytest.approx(held_out_auc(scored))

    rescored = score_listings(run.load(), read_table(spark, folder, LISTINGS))
    count, mean = rescored.agg(F.count("probability"), avg("probability")).first()
    assert (count, mean) == (len(scored), pytest.approx(scored.probability.mean()))


def test_held_out_deals_do_not_leak_into_predictions(
    spark, awkward_tables, marketplace
):
    baseline_df = deal_prediction_model(spark, awkward_tables)
    held_out_ids = {row.listing_id for row in baseline_df.where("held_out").collect()}
    tables = make_edge_case_tables(seed=1)
    training_bookings = [
        row
        for row in tables.pop("view_bookings")
        if row["listing_id"] not in held_out_ids
    ]
    relabelled_df = deal_prediction_model(
        spark, marketplace(**tables, view_bookings=training_bookings)
    )
    assert_same_probabilities(baseline_df, relabelled_df, "listing_id")


@pytest.mark.parametrize(
    ("newest_day", "deals", "share"), [(28, [{}], 1), (28, [], 0), (27, [{}], 0)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(
    spark, marketplace, newest_day, deals, share
):
    listings = [{}, {"created_at": after_start(days=newest_day)}]
    folder = marketplace(listings=listings, view_bookings=[{}], deals=deals)
    assert (
        collect_rows(deal_prediction_model(spark, folder), "probability")
        == [(share,)] * 2
    )


@pytest.mark.parametrize("views_if_sold", [10, 10**9])
def test_deal_model_is_calibrated_with_uninformative_or_separating_features(
    spark, marketplace, views_if_sold
):
    listings = (
        [{"view_count": views_if_sold}] * 30
        + [{}] * 970
        + [{"created_at": after_start(days=99)}]
    )
    folder = marketplace(
        listings=listings,
        view_bookings=[{"listing_id": key} for key in range(1, 31)],
        deals=[{"booking_id": key} for key in range(1, 31)],
    )
    training = deal_prediction_model(spark, folder).where("NOT held_out").toPandas()
    assert training.probability.mean() == pytest.approx(0.03, abs=0.005)


@pytest.mark.parametrize(("size", "auc"), [("sf0.01", 0.57), ("sf0.1", 0.64)])
def test_cancellation_model_meets_auc_threshold(spark, data_root, size, auc):
    assert (
        held_out_auc(
            booking_cancellation_model(spark, str(data_root / size)).toPandas()
        )
        >= auc
    )


def test_held_out_statuses_do_not_leak_into_predictions(
    spark, awkward_tables, marketplace, run
):
    baseline_df = booking_cancellation_model(spark, awkward_tables, run.path)
    scored = collect_by_key(baseline_df, "booking_id")
    tables = make_edge_case_tables(seed=1)
    opposite_status = {"confirmed": "cancelled", "cancelled": "confirmed"}
    labelled_bookings = [
        booking
        for booking in tables["view_bookings"]
        if booking["status"] in opposite_status
    ]
    assert set(scored) == {booking["booking_id"] for booking in labelled_bookings}
    for booking in labelled_bookings:
        row = scored[booking["booking_id"]]
        assert row.label == (booking["status"] == "cancelled")
        assert row.held_out == (
            (booking["booked_at"] or after_start()) > after_start(days=100)
        )
        if row.held_out:
            booking["status"] = opposite_status[booking["status"]]
    relabelled_df = booking_cancellation_model(spark, marketplace(**tables))
    assert_same_probabilities(baseline_df, relabelled_df, "booking_id")

    inputs = read_tables(spark, awkward_tables, BOOKINGS, LISTINGS, USERS)
    assert score_bookings(run.load(), *inputs).where("probability > 0").count() == 150


def test_categories_are_learned_from_text(spark, data_root, run):
    scored = misfiled_listing_model(
        spark, str(data_root / "sf0.01"), run.path
    ).toPandas()
    accuracy = 1 - scored.suspect[scored.held_out].mean()
    assert accuracy >= 0.72
    assert run.quality()["accuracy"] == pytest.approx(accuracy)


def test_flags_misfiled_listings_using_only_text_features(spark, marketplace, run):
    large_id = 2**60 + 1
    training = [{"title": "сухий корм", "category_id": 4}] * 5
    training += [{"title": "młody kot", "category_id": large_id}] * 5
    recent = [
        {"title": " СУХИЙ\tКорм", "category_id": large_id},
        {"title": "", "description": "filler " * 3000 + "kot", "category_id": large_id},
        {"title": " ", "category_id": 77},
    ]
    held_out = [row | {"created_at": after_start(days=40)} for row in recent]
    folder = marketplace(listings=training + held_out)
    scored = collect_by_key(
        misfiled_listing_model(spark, folder, run.path), "listing_id"
    )
    assert [key for key in sorted(scored) if scored[key].suspect] == [11, 13]
    assert (scored[11].predicted_category_id, scored[12].predicted_category_id) == (
        4,
        large_id,
    )
    assert scored[13].predicted_category_id in (4, large_id)

    draft_df = create_df(spark, "title string, description string", [("Kot", None)])
    assert (
        suggest_categories(run.load(), draft_df).first().predicted_category_id
        == large_id
    )


@pytest.mark.parametrize(("newest_day", "predicted"), [(1, None), (40, 1)])
def test_text_model_with_zero_or_one_training_category(
    spark, marketplace, newest_day, predicted
):
    folder = marketplace(listings=[{}, {"created_at": after_start(days=newest_day)}])
    scored = misfiled_listing_model(spark, folder)
    assert (
        collect_rows(scored, "predicted_category_id", "suspect")
        == [(predicted, False)] * 2
    )


def test_uplift_recovers_treatment_effect_despite_selection_bias(
    spark, marketplace, run
):
    # Promotion lifts category 1's booking rate by 30 percentage points. Category 2 has no uplift
    # but is promoted and booked more often, so a naive comparison would be confounded.
    rng = random.Random(0)
    listings, promotions, bookings = [], [], []
    for listing_id in range(1, 20_001):
        category = 1 + listing_id % 2
        promoted = rng.random() < (0.2 if category == 1 else 0.6)
        listings.append(
            {
                "category_id": category,
                "created_at": after_start(days=rng.randint(0, 99)),
            }
        )
        if promoted:
            promotions.append({"listing_id": listing_id})
        if rng.random() < (0.2 + 0.3 * promoted if category == 1 else 0.6):
            bookings.append({"listing_id": listing_id})
    folder = marketplace(
        listings=listings, listing_promotions=promotions, view_bookings=bookings
    )

    scored = promotion_uplift_model(spark, folder, run.path).toPandas()
    has_uplift = scored.listing_id % 2 == 0
    assert len(scored) == len(listings)
    assert scored.uplift[has_uplift].mean() == pytest.approx(0.3, abs=0.04)
    assert scored.uplift[~has_uplift].mean() == pytest.approx(0, abs=0.04)
    assert (scored.offer == (has_uplift & ~scored.promoted)).all()
    assert run.quality()["observed_uplift_where_offered"] == pytest.approx(
        0.3, abs=0.06
    )
    assert run.quality()["observed_uplift_elsewhere"] == pytest.approx(0, abs=0.06)


def test_only_active_unpromoted_listings_get_an_offer(spark, marketplace):
    # Regardless of status, all 100 promoted listings are booked and the other 100 are not.
    listings = [
        {"status": status} for status in ["active", "active", "inactive", None] * 50
    ]
    promoted = [{"listing_id": key} for key in range(1, 101)]
    folder = marketplace(
        listings=[*listings, {"created_at": after_start(days=99)}],
        listing_promotions=promoted,
        view_bookings=promoted,
    )
    offered = collect_rows(
        promotion_uplift_model(spark, folder).where("offer"), "listing_id"
    )
    assert offered == [(key,) for key in range(101, 202) if key % 4 in (1, 2)]


def test_booking_before_purchase_is_not_attributed_to_promotion(spark, marketplace):
    promotions = [
        {"listing_id": key, "purchased_at": after_start(days=1)}
        for key in range(1, 101)
    ]
    bookings = [{"listing_id": key} for key in range(1, 101)] + [
        {"booked_at": after_start(days=1)}
    ]
    listings = [{}] * 200 + [{"created_at": after_start(days=99)}]
    folder = marketplace(
        listings=listings, listing_promotions=promotions, view_bookings=bookings
    )
    scored = promotion_uplift_model(spark, folder)
    assert collect_rows(
        scored.where("booked OR offer OR uplift > 0.01"), "listing_id"
    ) == [(1,)]


@pytest.mark.parametrize(
    "model",
    [
        deal_prediction_model,
        booking_cancellation_model,
        misfiled_listing_model,
        promotion_uplift_model,
    ],
)
def test_empty_tables_return_no_rows(spark, marketplace, model):
    assert model(spark, marketplace()).count() == 0
