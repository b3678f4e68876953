"""Internal rate of return (IRR) for dated cash flows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search bounds for the annual rate.
LOWEST_RATE, HIGHEST_RATE = -0.99, 10.0

_DAYS_PER_YEAR = 365
# Enough iterations to converge to within 1e-12.
_BISECTION_ITERATIONS = 43
# Compounding at the highest rate for longer than this would overflow a double.
_SAFE_YEARS = 250


def cash_flow(age_in_days: Column, amount: Column) -> Column:
    """Build a cash flow struct for the array passed to `internal_rate_of_return`."""
    return F.struct(
        (age_in_days / _DAYS_PER_YEAR).alias("years"),
        amount.cast("double").alias("amount"),
    )


def internal_rate_of_return(cash_flows: Column) -> Column:
    """Return the annual rate at which an array of non-zero `cash_flow`s, most recent first, has zero future value.

    Solved by bisection. Returns null unless the future value has opposite signs at the two search bounds.
    """
    min_years, max_years = (
        F.try_element_at(cash_flows, F.lit(position))["years"] for position in (1, -1)
    )

    def future_value(candidate: Column) -> Column:
        def add_flow(acc: Column, flow: Column) -> Column:
            return acc + flow["amount"] * F.pow(
                candidate["growth"], flow["years"] - candidate["shift"]
            )

        return F.aggregate(cash_flows, F.lit(0.0), add_flow)

    def sign_at(rate: Column) -> Column:
        # Only the sign matters, so rescale all terms equally to avoid overflow or underflow from mistyped years.
        shift = F.when(
            rate > 0, F.greatest(max_years - _SAFE_YEARS, F.lit(0.0))
        ).otherwise(min_years)
        # Wrap the candidate in a one-element array so it is evaluated once instead of once per cash flow.
        candidate = F.struct((1 + rate).alias("growth"), shift.alias("shift"))
        return F.signum(F.transform(F.array(candidate), future_value)[0])

    def bisect(state: Column, _: Column) -> Column:
        rate = state["rate"] + state["step"] * sign_at(state["rate"])
        return F.struct(rate.alias("rate"), (state["step"] / 2).alias("step"))

    lower_bound_sign = sign_at(F.lit(LOWEST_RATE))
    initial_state = F.struct(
        F.lit((LOWEST_RATE + HIGHEST_RATE) / 2).alias("rate"),
        (lower_bound_sign * (HIGHEST_RATE - LOWEST_RATE) / 4).alias("step"),
    )
    irr = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)),
        initial_state,
        bisect,
        lambda state: state["rate"],
    )
    return F.when(lower_bound_sign * sign_at(F.lit(HIGHEST_RATE)) < 0, irr)
