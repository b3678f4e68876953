"""Data quality check suites for each warehouse layer. All checks are warn-only and never fail the build."""

from stakebook.models.staging import EVENT_TYPES, EVENT_WARNINGS, STAGED_SQL
from stakebook.models.valuations import VALUATION_KEY
from stakebook.quality.checks import (
    Check,
    Suite,
    accepted_values,
    expression_is_true,
    not_null,
    unique_per_day,
    relationships,
    unique,
)


def parseable(column: str) -> Check:
    """Build a check that counts raw rows where `column` is missing or cannot be parsed in staging."""
    return expression_is_true(
        column, f"{STAGED_SQL[column]} IS NOT NULL", name="parses"
    )


RAW_CHECKS: Suite = {
    "fund_extract": [
        *map(
            not_null,
            ["fund_name", "fund_size", "transaction_date", "transaction_amount"],
        ),
        accepted_values(
            "transaction_type", ["Commitment", "Valuation", "Call", "Distribution"]
        ),
        *map(parseable, ["fund_size", "transaction_index", "transaction_date"]),
    ],
    "company_extract": [
        *map(not_null, ["company_name", "transaction_amount"]),
        accepted_values("transaction_type", ["Valuation"]),
        parseable("transaction_date"),
    ],
}

SILVER_CHECKS: Suite = {
    "fund_events_checked": [
        *map(
            not_null,
            ["fund_name", "transaction_date", "transaction_type", "transaction_amount"],
        ),
        accepted_values("transaction_type", EVENT_TYPES),
    ],
    "company_valuations": [
        *map(not_null, [*VALUATION_KEY, "valuation_amount"]),
        unique_per_day(*VALUATION_KEY),
    ],
    "fund_ownership": [
        *map(not_null, ["fund_name", "asof_date", "ownership_pct"]),
        unique_per_day("fund_name", "asof_date"),
    ],
}


def _unique_key_checks(*columns: str) -> list[Check]:
    return [check(column) for column in columns for check in (not_null, unique)]


DIMENSION_CHECKS: Suite = {
    "dim_funds": _unique_key_checks("fund_key", "fund_name"),
    "dim_company": _unique_key_checks("company_key", "company_id"),
    "dim_date": [*_unique_key_checks("date_key", "date_id"), unique("date")],
}

_FOREIGN_KEY_CHECKS = {
    "fund_key": relationships("fund_key", "dim_funds"),
    "company_key": relationships("company_key", "dim_company"),
    "nav_date_key": relationships("nav_date_key", "dim_date", "date_key"),
}


def _grain_checks(*keys: str) -> list[Check]:
    return [
        *map(not_null, keys),
        *(_FOREIGN_KEY_CHECKS[key] for key in keys),
        unique_per_day(*keys),
    ]


_COMPANY_FACT_CHECKS = [
    *_grain_checks(*_FOREIGN_KEY_CHECKS),
    accepted_values("is_current_company", [True, False]),
]

FACT_CHECKS: Suite = {
    "fact_fund_nav": _grain_checks("fund_key", "nav_date_key"),
    "fact_company_nav_owned": _COMPANY_FACT_CHECKS,
    "fact_company_nav_scaled": _COMPANY_FACT_CHECKS,
    "fact_company_nav_compared": [
        *_FOREIGN_KEY_CHECKS.values(),
        not_null("company_nav_m1"),
    ],
}

ALL_CHECKS: Suite = {**RAW_CHECKS, **SILVER_CHECKS, **DIMENSION_CHECKS, **FACT_CHECKS}

# Monitors that run on every build in addition to the checks above. The ownership check compares the
# numerator with the denominator, because the ratio is a double and may round to 1.
MONITORS: Suite = {
    "fund_extract": [parseable("transaction_amount")],
    "company_extract": [parseable("transaction_amount")],
    "fund_events_checked": [
        expression_is_true(
            "transaction_amount",
            f"NOT ({EVENT_WARNINGS['wrong_sign']})",
            name="in_range",
        )
    ],
    "fund_ownership": [
        expression_is_true(
            "ownership_pct",
            "ownership_pct IS NULL OR ownership_pct >= 0 AND ceil(abs(committed)) <= abs(fund_size)",
            name="in_range",
        )
    ],
}
