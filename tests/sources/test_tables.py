from decimal import Decimal

import pandas as pd
import pytest

from marketlens.jobs.extracts import load_extract
from marketlens.sources.schema import DEALS, PROFILES
from marketlens.sources.tables import MissingColumnError, read_table
from tests.builders import after_start
from tests.support import create_df, collect_rows


def test_pandas_input_is_cast_to_declared_schema(spark):
    pandas_df = pd.DataFrame(
        [
            {
                "note": "x",
                "closed_at": after_start(),
                "deal_amount": 19.99,
                "booking_id": 2.0,
                "deal_id": 1,
            }
        ]
    )
    deals_df = read_table(spark, {"deals": spark.createDataFrame(pandas_df)}, DEALS)
    assert deals_df.schema.simpleString() == DEALS.struct.simpleString()
    assert collect_rows(deals_df) == [(1, 2, Decimal("19.99"), after_start())]


@pytest.mark.parametrize("layout", ["frames", "folder", "partitioned folder"])
def test_columns_are_renamed_defaulted_or_reported_missing(
    spark, store, tmp_path, layout
):
    extract_df = create_df(
        spark, "pet_type string, owner_id long, profile_id long", [("dog", 7, 1)]
    )
    source = {PROFILES.name: extract_df}
    if layout != "frames":
        source = str(tmp_path)
        partition_cols = ["profile_id"] if "partitioned" in layout else None
        extract_df.write.parquet(
            f"{source}/{PROFILES.name}.parquet", partitionBy=partition_cols
        )

    with pytest.raises(
        MissingColumnError, match="user_profiles lacks the required column user_id$"
    ):
        read_table(spark, source, PROFILES)
    with pytest.raises(MissingColumnError, match="no column owner to rename"):
        load_extract(source, PROFILES, store, {"owner": "user_id"})
    assert store.names() == []
    load_extract(source, PROFILES, store, {"owner_id": "user_id"})
    assert collect_rows(store[PROFILES.name]) == [(1, 7, False, "dog", None, None)]
