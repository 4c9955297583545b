"""Boundary tests for column expressions. The malformed strings are synthetic."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparison import settings
from tests.hospital import iso_timestamp, iso_date
from wardstar.functions import clinical, dates, money, text

TIMESTAMP_PAIR_SCHEMA = "a timestamp_ntz, b timestamp_ntz"


def assert_expression_results(spark, schema, expression, cases):
    """Check the expression against each case, given as `(*inputs, expected)`."""
    df = spark.createDataFrame([case[:-1] for case in cases], schema)
    assert [value for (value,) in df.select(expression).collect()] == [
        c[-1] for c in cases
    ]


def test_age_truncates_years_toward_zero(spark):
    cases = [
        (iso_date("2000-02-29"), iso_date("2025-02-28"), 24),
        (iso_date("2000-02-29"), iso_date("2025-03-01"), 25),
        (iso_date("1980-02-28"), iso_date("2025-02-28"), 45),
        (iso_date("2026-02-27"), iso_date("2025-02-28"), 0),
        (iso_date("2026-02-28"), iso_date("2025-02-28"), -1),
        (None, iso_date("2025-02-28"), None),
    ]
    assert_expression_results(spark, "a date, b date", dates.age_years("a", "b"), cases)


def test_length_of_stay_rounds_half_away_from_zero(spark):
    start = iso_timestamp("2024-01-10")
    cases = [
        (start, iso_timestamp("2024-01-10 11:59:59"), 0),
        (start, iso_timestamp("2024-01-10 12:00"), 1),
        (start, iso_timestamp("2024-01-12 12:00"), 3),
        (start, iso_timestamp("2024-01-09 12:00:01"), 0),
        (start, iso_timestamp("2024-01-09 12:00"), -1),
        (start, None, 0),
        (None, None, 0),
        (None, start, None),
    ]
    assert_expression_results(
        spark, TIMESTAMP_PAIR_SCHEMA, clinical.length_of_stay("a", "b"), cases
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_date_functions_ignore_session_time_zone(spark, zone):
    skipped_hour = iso_timestamp("2024-03-10 02:30")
    skipped_day = iso_timestamp("2011-12-30 12:00")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        cases = [(skipped_hour, iso_timestamp("2024-03-10 04:30"), 7_200)]
        assert_expression_results(
            spark, TIMESTAMP_PAIR_SCHEMA, dates.elapsed_seconds("a", "b"), cases
        )
        assert_expression_results(
            spark, "a timestamp_ntz", dates.date_key("a"), [(skipped_day, 20111230)]
        )
        cases = [(iso_timestamp("2024-02-09 02:30"), skipped_hour)]
        assert_expression_results(
            spark, "a timestamp_ntz", dates.add_days("a", 30), cases
        )


def test_date_key_round_trip(spark):
    cases = [
        (day, day)
        for day in (
            iso_date("1000-01-01"),
            iso_date("2024-02-29"),
            iso_date("9999-12-31"),
            None,
        )
    ]
    assert_expression_results(
        spark, "a date", dates.date_from_key(dates.date_key("a")), cases
    )


def test_percentage_is_exact_for_rounding_ties_and_large_counts(spark):
    cases = [
        (1, 3, 33.3333),
        (1, 128, 0.7813),
        (3, 2, 150.0),
        (0, 0, None),
        (2**61, 2**62, 50.0),
    ]
    assert_expression_results(
        spark, "a long, b long", money.percentage("a", "b"), cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amount_overflow_raises(spark, ansi):
    max_amount = Decimal("9999999999.99")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark,
            "a decimal(22,2)",
            money.as_amount("a"),
            [(-max_amount, -max_amount), (None, None)],
        )
        with pytest.raises(SparkRuntimeException, match="does not fit"):
            assert_expression_results(
                spark,
                "a decimal(22,2)",
                money.as_amount("a"),
                [(Decimal(10**10), None)],
            )


def test_only_well_formed_amounts_and_dates_parse(spark):
    amount_cases = [(valid, Decimal(valid)) for valid in ("0", "-7.5", "9999999999.99")]
    amount_cases += [
        (invalid, None)
        for invalid in ("", "1.", "+1", "1e3", " 1", "1\n", "1.234", "４", "1" * 11)
    ]
    assert_expression_results(spark, "a string", text.parse_amount("a"), amount_cases)
    date_cases = [
        (valid, iso_date(valid)) for valid in ("2024-02-29", "1000-01-01", "1582-10-10")
    ]
    date_cases += [
        (invalid, None)
        for invalid in ("2025-02-29", "0999-12-31", "2025-1-01", "2025-01-01\n", "")
    ]
    assert_expression_results(spark, "a string", text.parse_date("a"), date_cases)


def test_full_name_requires_both_parts(spark):
    cases = [("Ada", "Stone", "Ada Stone"), ("", "", " "), ("Ada", None, None)]
    assert_expression_results(
        spark, "a string, b string", text.full_name("a", "b"), cases
    )
