"""Test reports against hand-calculated results for a small synthetic portfolio."""

from datetime import date, datetime

import pytest

from stakebook.jobs import JOBS
from tests.support import collect_sorted_tuples, write_tables

DECEMBER = date(2020, 12, 31)
MARCH = date(2021, 3, 31)


def make_fund_event(fund, transaction_type, transaction_date, amount):
    return fund, "1000", transaction_type, "1", transaction_date, amount


def make_holding(fund, company, transaction_date, amount, sector=None, country=None):
    return (
        fund,
        company,
        f"Company {company}",
        "Valuation",
        "1",
        transaction_date,
        amount,
        sector,
        country,
        "North",
    )


FUND_EVENTS = [
    make_fund_event("Oak", "Commitment", "1/6/2020", "400"),
    make_fund_event("Oak", "Call", "1/7/2020", "70"),
    make_fund_event("Oak", "Valuation", "31/12/2020", "100"),
    make_fund_event("Oak", "Call", "30/1/2021", "15"),
    make_fund_event("Oak", "Call", "30/1/2021", "15"),
    make_fund_event("Oak", "Distribution", "1/3/2021", "-60"),
    make_fund_event("Oak", "Valuation", "31/3/2021", "90"),
    make_fund_event("Elm", "Commitment", "1/2/2020", "200"),
    make_fund_event("Elm", "Call", "1/3/2020", "200"),
    make_fund_event("Elm", "Valuation", "31/12/2020", "200"),
    make_fund_event("Elm", "Valuation", "31/12/2022", "242"),
    make_fund_event("Elm", "Valuation", "31/12/2042", "1"),
]
HOLDINGS = [
    make_holding("Oak", "1", "31/12/2020", "300", "Mining", "Arden"),
    make_holding("Oak", "2", "31/12/2020", "100", "Retail", "Bree"),
    make_holding("Oak", "1", "31/3/2021", "pending"),
    make_holding("Oak", "3", "31/3/2021", "50", "Retail", "Bree"),
    make_holding("Elm", "1", "31/12/2020", "40"),
    make_holding("Elm", "0", "30/6/2021", "5"),
]
MESSAGES = [
    (
        1,
        datetime(2025, 2, 15, 12),
        None,
        *make_fund_event("Oak", "Call", "1/4/2021", "5"),
    ),
    (
        2,
        datetime(2025, 2, 15, 12, 0, 1),
        None,
        *make_fund_event("oak", "Valuation", "31/3/2021", "95"),
    ),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    tables = {
        "fund_extract": FUND_EVENTS,
        "company_extract": HOLDINGS,
        "fund_feed": MESSAGES * 2,
    }
    data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), tables)
    return lambda job, condition="true": JOBS[job](spark, data_dir).filter(condition)


def test_nav_bridge_reconciles_opening_and_closing_nav(report):
    # Opening NAV 100 + calls 30 - distributions 60 + revaluation 20 = closing NAV 90.
    assert collect_sorted_tuples(
        report("nav_bridge", f"fund_name = 'OAK' AND quarter_end = '{MARCH}'")
    ) == [("OAK", MARCH, 100, 30, -60, 20, 90)]


def test_period_return_weights_cash_flows_by_time_invested(report):
    # Modified Dietz: a gain of 20 on average capital of 100 + 30 * 60/90 - 60 * 30/90.
    returns_df = report("fund_period_returns", "fund_name = 'OAK'")
    assert collect_sorted_tuples(returns_df) == [
        ("OAK", DECEMBER, MARCH, 100, 90, -30, 20, 0.2)
    ]


def test_annual_returns_split_multi_year_periods_and_exclude_future_dates(report):
    assert collect_sorted_tuples(
        report("fund_annual_returns"),
        "fund_name",
        "year",
        "time_weighted_return",
        "whole_year",
    ) == [
        ("ELM", 2021, pytest.approx(0.1), True),
        ("ELM", 2022, pytest.approx(0.1), True),
        ("OAK", 2021, pytest.approx(0.2), False),
    ]


def test_fund_multiples_and_vintage_rank(report):
    assert collect_sorted_tuples(report("fund_multiples")) == [
        ("ELM", 2020, 200, 200, 0, 0, 242, 0, 1.21, 2),
        ("OAK", 2020, 400, 100, 60, 300, 90, 0.6, 1.5, 1),
    ]


def test_month_end_nav_uses_latest_report(report):
    month_end_df = report(
        "company_nav_month_end",
        "fund_name = 'OAK' AND nav_date BETWEEN '2021-01-01' AND '2021-03-31'",
    )
    assert collect_sorted_tuples(
        month_end_df, "nav_date", "company_id", "company_nav"
    ) == [
        *((date(2021, 1, 31), "1", 97.5), (date(2021, 1, 31), "2", 32.5)),
        *((date(2021, 2, 28), "1", 97.5), (date(2021, 2, 28), "2", 32.5)),
        *((MARCH, "1", None), (MARCH, "3", 90)),
    ]


def test_exposure_counts_company_held_by_multiple_funds_once(report):
    rollup_df = report("exposure_rollup", f"nav_date = '{DECEMBER}'")
    assert collect_sorted_tuples(
        rollup_df,
        "level",
        "country",
        "sector",
        "exposure",
        "fund_count",
        "company_count",
    ) == [
        *(("country", "Arden", None, 275, 2, 1), ("country", "Bree", None, 25, 1, 1)),
        ("region", None, None, 300, 2, 2),
        *(("sector", None, "Mining", 275, 2, 1), ("sector", None, "Retail", 25, 1, 1)),
        ("total", None, None, 300, 2, 2),
    ]


def test_fund_concentration_with_three_to_one_holding_ratio(report):
    assert collect_sorted_tuples(report("fund_concentration", "fund_name = 'OAK'")) == [
        ("OAK", DECEMBER, 2, 400, 0.75, 1.6),
        ("OAK", MARCH, 1, 50, 1, 1),
    ]


def test_holding_in_latest_report_is_still_held_even_without_amount(report):
    # Elm's latest report contains only the residual row.
    holdings_df = report("holding_lifecycles")
    assert collect_sorted_tuples(
        holdings_df,
        "fund_name",
        "company_id",
        "last_amount",
        "last_reported",
        "still_held",
    ) == [
        ("ELM", "1", 40, DECEMBER, False),
        ("OAK", "1", 300, MARCH, True),
        ("OAK", "2", 100, DECEMBER, False),
        ("OAK", "3", 50, MARCH, True),
    ]


def test_detects_duplicate_capital_call(report):
    assert collect_sorted_tuples(report("repeated_cash_flows")) == [
        ("OAK", "CALL", date(2021, 1, 30), 15, 1, 2, 15)
    ]


def test_restatement_is_visible_only_once_received(report):
    nav_history_df = report(
        "nav_as_known_on", f"valuation_date_anchor = '{MARCH}' AND month(known_on) <= 5"
    )
    assert [
        (known_on.month, nav)
        for known_on, _, nav in collect_sorted_tuples(
            nav_history_df, "known_on", "nav_date", "nav"
        )
    ] == [
        *((2, 90), (2, 95)),
        *((5, 95), (5, 100)),
    ]
