"""Exact arithmetic on monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"
WHOLE_NUMBER_TYPE = "decimal(38,0)"

CENT = Decimal("0.01")

_MAX_WHOLE_NUMBER = Decimal("9" * 38)
# Conservative bound on the relative error of a few double-precision operations.
_DOUBLE_ERROR = 1e-14
# In cents: larger than any AMOUNT_TYPE value, but small enough to fit in a long.
_AMOUNT_OVERFLOW_BOUND = 2e18

# SQL for one step of the long division of `digits * factor` by `divisor`, and for the final half-up rounding.
_DIVIDEND_SQL = (
    "try_add(try_multiply(so_far.rest, 10), try_multiply(so_far.factor, int(digit)))"
)
_DIVISION_STEP_SQL = f"""(so_far, digit) -> struct(
    so_far.quotient * 10 + {_DIVIDEND_SQL} div so_far.divisor AS quotient,
    {_DIVIDEND_SQL} % so_far.divisor AS rest,
    so_far.factor,
    so_far.divisor
)"""
_ROUND_QUOTIENT_SQL = (
    "done -> done.quotient + bigint(done.rest >= done.divisor - done.rest)"
)


def coalesce_zero(amount: Column | str) -> Column:
    """Cast the amount to `TOTAL_TYPE`, replacing null with zero."""
    return F.coalesce(amount, F.lit(0).cast(TOTAL_TYPE)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate function: sum the amounts, returning zero if there are none."""
    return coalesce_zero(F.sum(amount))


def to_cents(amount: Column) -> Column:
    """Convert the amount to integer cents, saturating at 38 digits.

    Use this to compare totals with fund sizes, because Spark drops the cents when coercing them to a common type.
    """
    max_value = F.lit(_MAX_WHOLE_NUMBER)
    saturated = F.when(amount > 0, max_value).when(amount < 0, -max_value)
    return F.coalesce(
        F.try_multiply(amount, F.lit(100)).cast(WHOLE_NUMBER_TYPE), saturated
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two amounts as a double, or null if the denominator is zero.

    Dividing integer cents yields identical doubles for equal fractions, so ratios can be ranked and compared.
    """
    return F.try_divide(
        F.rint(numerator.cast("double") * 100), F.rint(denominator.cast("double") * 100)
    )


def share(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Compute `amount * numerator / denominator` exactly and round once to cents, half away from zero.

    Returns null if the denominator is zero or the result overflows `AMOUNT_TYPE`. Uses doubles as a fast path and
    falls back to long division only for results that are very large or within floating-point error of a half cent.
    """
    estimate = F.try_divide(
        amount.cast("double") * numerator.cast("double") * 100,
        denominator.cast("double"),
    )
    is_safe_to_round = (
        F.abs(estimate - F.rint(estimate)) + F.abs(estimate) * _DOUBLE_ERROR < 0.5
    )
    nearest_cent = (
        F.rint(estimate).cast("bigint").cast("decimal(15,0)") * F.lit(CENT)
    ).cast(AMOUNT_TYPE)
    exact = (
        _long_division(amount, numerator, denominator) * F.signum(estimate).cast("int")
    ).cast(AMOUNT_TYPE)
    return F.when(is_safe_to_round, nearest_cent).when(
        F.abs(estimate) < _AMOUNT_OVERFLOW_BOUND, exact
    )


def _long_division(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Compute the absolute value of a `share` digit by digit, avoiding a product that may exceed 38 digits."""
    factor, divisor = (
        F.try_multiply(F.abs(term), F.lit(100)).cast(WHOLE_NUMBER_TYPE)
        for term in (numerator, denominator)
    )
    zero_fields = F.expr("0L AS quotient"), F.expr(
        f"CAST(0 AS {WHOLE_NUMBER_TYPE}) AS rest"
    )
    initial_state = F.struct(
        *zero_fields, factor.alias("factor"), divisor.alias("divisor")
    )
    digits = F.regexp_extract_all(
        amount.cast(TOTAL_TYPE).cast("string"), F.lit("[0-9]"), 0
    )
    cents = F.call_function(
        "aggregate",
        digits,
        initial_state,
        F.expr(_DIVISION_STEP_SQL),
        F.expr(_ROUND_QUOTIENT_SQL),
    )
    return (cents * F.lit(CENT)).try_cast(AMOUNT_TYPE)


def floored_share(
    amount: Column, numerator: Column, denominator: Column
) -> tuple[Column, Column]:
    """Return `amount * numerator / denominator` floored to cents, and the remainder.

    The remainder is an integer that exactly ranks the rounding loss among shares with the same denominator.
    """
    signed_numerator = F.when(denominator < 0, -numerator).otherwise(numerator)
    product = F.try_multiply(to_cents(amount), to_cents(signed_numerator))
    divisor = to_cents(F.when(denominator != 0, F.abs(denominator)))
    # The quotient is rounded to six decimal places, so its floor can be one too high, leaving a negative remainder.
    quotient = F.floor(F.try_divide(product, divisor))
    remainder = product - quotient * divisor
    correction = (remainder < 0).cast("int")
    return ((quotient - correction) * F.lit(CENT)).cast(
        TOTAL_TYPE
    ), remainder + correction * divisor
