"""Tests for scalar expressions against hand-computed values and exact rational arithmetic."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stakebook.functions import dates, money
from stakebook.functions.keys import (
    date_key,
    natural_key,
    coalesce_unknown_key,
    surrogate_key,
)
from stakebook.functions.parsing import (
    normalize_code_sql,
    parse_date_sql,
    parse_number_sql,
    string_literal,
    clean_text_sql,
)
from stakebook.functions.statistics import deterministic_sum
from stakebook.settings import DEFAULT_SETTINGS, Settings
from tests.support import create_df, collect_sorted_tuples

NUMBER_PARSING_CASES = {
    " 1,250,400.75 ": Decimal("1250400.75"),
    "-82,000.00 ": Decimal("-82000.00"),
    "+ 7": Decimal("7.00"),
    "0.125": Decimal("0.13"),
    "-0.125": Decimal("-0.13"),
    "0.124" + "9" * 50: Decimal("0.12"),
    "0" * 50 + "1": Decimal("1.00"),
    "9999999999999999.994": Decimal("9999999999999999.99"),
    **dict.fromkeys(
        [
            "9999999999999999.995",
            "9" * 60,
            "1.2E+07",
            "(1.00)",
            "NaN",
            "1.",
            ".5",
            "1\n",
            "\t1",
            "",
            None,
        ]
    ),
}
DATE_PARSING_CASES = {
    "31/12/2020": date(2020, 12, 31),
    " 1/2/2021 ": date(2021, 2, 1),
    "29/02/2000": date(2000, 2, 29),
    "10/10/1582": date(1582, 10, 10),
    "30/12/2011": date(2011, 12, 30),
    "01/01/0001": date(1, 1, 1),
    **dict.fromkeys(["29/02/1900", "31/04/2021", "0/1/2021", "1/13/2021", "1/1/0000"]),
    **dict.fromkeys(["1/1/21", "2021-01-01", "", None]),
}


def apply(spark, sql_expr, values):
    return dict(
        create_df(spark, "raw string", zip(values))
        .selectExpr("raw", sql_expr)
        .collect()
    )


def test_number_parsing_is_strict_and_rounds_half_away_from_zero(spark):
    assert (
        apply(spark, parse_number_sql("raw", money.AMOUNT_TYPE), NUMBER_PARSING_CASES)
        == NUMBER_PARSING_CASES
    )


def test_date_parsing_is_independent_of_session_time_zone(spark):
    session = spark.newSession()
    # This time zone skipped 30 December 2011.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    assert (
        apply(session, parse_date_sql("raw"), DATE_PARSING_CASES) == DATE_PARSING_CASES
    )


def test_only_ascii_spaces_are_trimmed(spark):
    cases = {
        " a b ": "a b",
        "a\t": "a\t",
        "a\N{NO-BREAK SPACE}": "a\N{NO-BREAK SPACE}",
        "  ": None,
        None: None,
    }
    assert apply(spark, clean_text_sql("raw"), cases) == cases
    assert apply(spark, normalize_code_sql("raw"), [" straße é"]) == {
        " straße é": "STRASSE É"
    }


def test_string_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\n \\' path"
    assert spark.sql(f"SELECT {string_literal(text)}").first()[0] == text


def test_natural_surrogate_and_date_keys(spark):
    df = create_df(
        spark,
        "name string, day date",
        [("abc", date(2019, 12, 31)), (None, date(2021, 2, 3))],
    )
    keys_df = df.select(
        natural_key("name"),
        coalesce_unknown_key(surrogate_key("name")),
        date_key("day", DEFAULT_SETTINGS).isNotNull(),
    )
    assert collect_sorted_tuples(keys_df) == [
        (None, "_UNKNOWN", True),
        ("ABC", "900150983cd24fb0d6963f7d28e17f72", False),
    ]


def generate_share_cases():
    """Generate (amount, numerator, denominator) in cents, covering all magnitudes and shares at or near a half cent."""
    rng = random.Random(7)

    def random_signed_int(max_digits):
        return rng.choice([1, -1]) * rng.randrange(1, 10 ** rng.randint(1, max_digits))

    cases = [
        (random_signed_int(18), random_signed_int(19), random_signed_int(24))
        for _ in range(2000)
    ]
    for _ in range(500):
        half_denominator, odd_multiplier = (
            abs(random_signed_int(16)),
            2 * random_signed_int(2) + 1,
        )
        cases += [
            (1, odd_multiplier * half_denominator + offset, 2 * half_denominator)
            for offset in (-1, 0, 1)
        ]
    return cases


def evaluate_shares(spark, *columns):
    cases = [
        [Decimal(cents).scaleb(-2) for cents in case] for case in generate_share_cases()
    ]
    df = create_df(
        spark,
        f"a {money.AMOUNT_TYPE}, n {money.TOTAL_TYPE}, d {money.TOTAL_TYPE}",
        cases,
    ).select("*", *columns)
    return [
        (Fraction(a) * Fraction(n) / Fraction(d) * 100, d, *results)
        for a, n, d, *results in df.collect()
    ]


def test_share_is_rounded_once_from_exact_fraction(spark):
    for exact, _, result in evaluate_shares(
        spark, money.share(F.col("a"), F.col("n"), F.col("d"))
    ):
        cents = math.floor(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1)
        assert result == (Decimal(cents).scaleb(-2) if abs(cents) < 10**18 else None)


def test_floored_share_and_remainder_match_exact_fraction(spark):
    for exact, denominator, floor, remainder in evaluate_shares(
        spark, *money.floored_share(*map(F.col, "and"))
    ):
        if abs(exact) < 10**32:
            assert Fraction(floor) * 100 == math.floor(exact)
            assert Fraction(remainder) / abs(Fraction(denominator) * 100) == exact % 1


def test_share_handles_zero_null_and_very_large_denominators(spark):
    df = create_df(
        spark, f"size {money.WHOLE_NUMBER_TYPE}", [(0,), (None,), (Decimal("9" * 38),)]
    )
    amount = F.lit(5).cast(money.AMOUNT_TYPE)
    assert collect_sorted_tuples(
        df.select(money.share(amount, amount, F.col("size")))
    ) == [(None,), (None,), (0,)]


def test_share_avoids_intermediate_product_overflow(spark):
    cases = [
        (9 * 10**15, 2 * 10**18, 4 * 10**18),
        (Decimal("-9999999999999999.99"), 10**30 + 1, 2 * 10**30 + 2),
    ]
    df = create_df(
        spark,
        f"a {money.AMOUNT_TYPE}, n {money.TOTAL_TYPE}, d {money.TOTAL_TYPE}",
        (map(Decimal, case) for case in cases),
    )
    assert collect_sorted_tuples(df.select(money.share(*map(F.col, "and")))) == [
        (-5 * 10**15,),
        (45 * 10**14,),
    ]


def test_equivalent_fractions_give_same_ratio(spark):
    df = create_df(
        spark,
        "n decimal(38,2), d decimal(38,2)",
        [(Decimal("0.3"), Decimal("0.1")), (3, 1), (1, 0)],
    )
    assert collect_sorted_tuples(df.select(money.ratio(F.col("n"), F.col("d")))) == [
        (None,),
        (3.0,),
        (3.0,),
    ]


def test_periods_and_fiscal_years(spark):
    days = [date(2019, 12, 1) + timedelta(offset) for offset in range(800)]
    quarter = dates.period_number("day", dates.MONTHS_PER_QUARTER)
    df = create_df(spark, "day date", zip(days)).select(
        "day",
        dates.period_start(quarter, dates.MONTHS_PER_QUARTER),
        dates.period_end(quarter, dates.MONTHS_PER_QUARTER),
        dates.quarter_end("day"),
        dates.fiscal_year("day", 11),
        dates.fiscal_quarter("day", 11),
    )
    for day, start, end, quarter_end, fiscal_year, fiscal_quarter in df.collect():
        assert start == date(day.year, (day.month - 1) // 3 * 3 + 1, 1)
        assert (
            end == quarter_end == (start + timedelta(95)).replace(day=1) - timedelta(1)
        )
        assert (fiscal_year, fiscal_quarter) == (
            day.year - (day.month < 11),
            (day.month - 11) % 12 // 3 + 1,
        )


def test_deterministic_sum_is_independent_of_partitioning(spark):
    sums = {
        spark.range(5000, numPartitions=n)
        .agg(deterministic_sum(F.sin("id")))
        .first()[0]
        for n in (1, 3, 7)
    }
    assert len(sums) == 1
    assert sums.pop() == pytest.approx(sum(map(math.sin, range(5000))))


@pytest.mark.parametrize(
    "wrong", [{"fiscal_start_month": 13}, {"calendar_end": date(2000, 1, 1)}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
