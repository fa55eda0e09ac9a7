from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit

from marketlens.functions.numbers import (
    bucket_start,
    sum_money,
    percent,
    rounded_percent,
)
from marketlens.functions.parsing import parse_money, parse_timestamp
from marketlens.functions.statistics import fit_linear_regression, proportion_test
from marketlens.functions.text import fingerprint, has_content, normalize_text
from marketlens.functions.times import (
    elapsed_days,
    hours,
    to_month_start,
    to_week_start,
)
from tests.support import create_df, session_settings


def evaluate(spark, data_type, expression, values):
    """Evaluate an expression over column `x` and return a dict of input value to result."""
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return dict(df.select("x", expression).collect())


def test_normalize_text_changes_only_case_and_ascii_whitespace(spark):
    expected = {
        "  Їжак \t\r\n\x0b\x0cŻÓŁTY ": "їжак żółty",
        "plain text": "plain text",
        "a  b": "a b",
        "a\x0bb\x0cc": "a b c",
        "a\xa0b c": "a\xa0b c",
        "Café, 🐾!": "café, 🐾!",
        " \n": "",
        None: None,
    }
    assert evaluate(spark, "string", normalize_text("x"), expected) == expected


def test_has_content_is_false_only_for_blank_text(spark):
    expected = {"": False, " \t\n": False, "\xa0": True, " a": True, None: None}
    assert evaluate(spark, "string", has_content("x"), expected) == expected


def test_fingerprint_hashes_full_text(spark):
    prefix = "word " * 5000
    hashes = evaluate(
        spark, "string", fingerprint("x"), [prefix + "a", prefix + "b", prefix + " A "]
    )
    assert hashes[prefix + "a"] == hashes[prefix + " A "] != hashes[prefix + "b"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_money_enforces_strict_format(spark, ansi):
    valid = {
        " 12.5 ": Decimal("12.50"),
        "-7": -7,
        "99999999.99": Decimal("99999999.99"),
    }
    invalid = [
        "",
        "12,50",
        "1e3",
        "NaN",
        "1.005",
        "123456789",
        "+5",
        ".5",
        "5.",
        "5\n",
        "\t5",
        "٣",
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, "string", parse_money("x"), expected) == expected


def test_parse_timestamp_returns_null_for_invalid_or_incomplete_values(spark):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-01",
        "2025-01-01T00:00:00",
        "2025-1-1 0:00:00",
    ]
    invalid += [
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:00.5",
        "0000-01-01 00:00:00",
        "today",
    ]
    expected = {
        " 2024-02-29 23:59:59 ": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(invalid),
    }
    assert evaluate(spark, "string", parse_timestamp("x"), expected) == expected


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    # DST begins in this time zone on the start date, so clocks skip from 03:00 to 04:00.
    start = datetime(2025, 3, 30, 3, 30)
    end = datetime(2025, 3, 31, 15, 30)
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Kyiv"}):
        df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", [(start, end)])
        actual = df.select(
            elapsed_days("a", "b"),
            col("a") + hours(2),
            to_week_start("a"),
            to_week_start("b"),
            to_month_start("a"),
        ).first()
    two_hours_later = datetime(2025, 3, 30, 5, 30)
    assert actual == (
        1.5,
        two_hours_later,
        date(2025, 3, 24),
        date(2025, 3, 31),
        date(2025, 3, 1),
    )


def test_bucket_start_floors_positive_and_negative_values(spark):
    expected = {-31: -60, -1: -30, 0: 0, 29: 0, 30: 30, 149: 120, 150: 150}
    assert evaluate(spark, "long", bucket_start("x", 30), expected) == expected


def test_rounded_percent_matches_exact_half_even_rounding(spark):
    pairs = [
        (part, total)
        for total in (3, 32, 160, 20_000)
        for part in range(min(total, 300))
    ]
    rounded_df = create_df(spark, "a long, b long", pairs).select(
        "*", rounded_percent("a", "b")
    )
    for part, total, actual in rounded_df.collect():
        assert actual == (Decimal(100 * part) / total).quantize(
            Decimal("0.01"), ROUND_HALF_EVEN
        )


def test_all_null_sum_is_zero_and_division_by_zero_is_null(spark):
    amounts_df = create_df(spark, "x decimal(10,2)", [(None,)])
    assert amounts_df.agg(sum_money("x"), percent(count("*"), count("x"))).first() == (
        0,
        None,
    )


def test_proportion_test_is_inconclusive_for_empty_sample_or_zero_variance(spark):
    counts_df = create_df(
        spark, "a int, n int, b int, m int", [(0, 0, 1, 2), (0, 5, 0, 9), (5, 5, 9, 9)]
    )
    z_test = proportion_test("a", "n", "b", "m")
    assert (
        counts_df.select(z_test.z, z_test.significant).collect() == [(None, False)] * 3
    )


def test_linear_regression_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(1e7, 1e7 + 50, 200)
    y = 0.9 * x + rng.normal(0, 5, 200)
    df = create_df(spark, "x double, y double", zip(x, y))
    slope, intercept, correlation = df.agg(*fit_linear_regression("x", "y")).first()
    assert (slope, intercept) == pytest.approx(np.polyfit(x, y, 1))
    assert correlation == pytest.approx(np.corrcoef(x, y)[0, 1])


def test_linear_regression_detects_constant_column_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("flat", lit(0.1))
    assert df.agg(*fit_linear_regression("flat", "id")).first() == (None, None, None)
    assert df.agg(*fit_linear_regression("id", "flat")).first() == (
        0,
        pytest.approx(0.1),
        None,
    )
