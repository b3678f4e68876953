"""Compare jobs that have no exact SQL spec with brute-force results, within their error tolerances."""

import decimal
from bisect import bisect_left, bisect_right
from decimal import Decimal
from itertools import combinations

import pytest

from stakebook.jobs import JOBS
from tests.support import (
    assert_same_rows,
    edit_distance,
    get_expected_rows,
    records,
    collect_sorted_tuples,
)

parametrize_datasets = pytest.mark.parametrize("data", ["awkward", "ordinary", "empty"])


def index_by(rows, *key_columns):
    return {tuple(row[column] for column in key_columns): row for row in rows}


@parametrize_datasets
def test_extract_profile(spark, data_dirs, data):
    profiles = index_by(
        records(JOBS["extract_profile"](spark, data_dirs[data])),
        "dataset",
        "column_name",
    )
    assert len(profiles) == 19
    for key, exact in index_by(
        get_expected_rows("exact_extract_profile", data_dirs[data]),
        "dataset",
        "column_name",
    ).items():
        assert profiles[key] == exact | {
            "distinct_values": pytest.approx(exact["distinct_values"], rel=0.05, abs=2)
        }


@parametrize_datasets
def test_valuation_distribution(spark, data_dirs, data):
    estimates = index_by(
        records(JOBS["valuation_distribution"](spark, data_dirs[data])),
        "sector",
        "quarter_end",
    )
    groups = index_by(
        get_expected_rows("sector_quarter_amounts", data_dirs[data]),
        "sector",
        "quarter_end",
    )
    assert estimates.keys() == groups.keys()
    for key, estimate in estimates.items():
        amounts = groups[key]["amounts"]
        assert estimate["valuation_count"] == len(amounts)
        assert estimate["p05"] <= estimate["p50"] <= estimate["p95"]
        for column, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            min_rank = bisect_left(amounts, estimate[column]) + 1
            max_rank = bisect_right(amounts, estimate[column])
            tolerance = 0.01 * len(amounts) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def bisect_irr(nav, ages, cash_flows):
    """Solve for the IRR by bisection, using Decimal to avoid overflow on centuries-old cash flows."""

    def residual(rate):
        daily_log_rate = (1 + rate).ln() / 365
        return nav - sum(
            cash_flow * (daily_log_rate * age).exp()
            for age, cash_flow in zip(ages, cash_flows)
        )

    with decimal.localcontext(prec=30):
        low, high = Decimal("-0.99"), Decimal(10)
        low_residual = residual(low)
        if low_residual * residual(high) >= 0:
            return None
        for _ in range(40):
            mid = (low + high) / 2
            low, high = (mid, high) if residual(mid) * low_residual > 0 else (low, mid)
        return float(low)


@parametrize_datasets
def test_fund_irr(spark, data_dirs, data):
    expected = [
        (
            fund["fund_name"],
            len(fund["ages"]),
            fund["nav"],
            bisect_irr(fund["nav"], fund["ages"], fund["flows"]),
        )
        for fund in get_expected_rows("fund_cash_flows", data_dirs[data])
    ]
    expected_approx = [
        (*fund, pytest.approx(rate, abs=1e-9)) for *fund, rate in sorted(expected)
    ]
    assert (
        collect_sorted_tuples(JOBS["fund_irr"](spark, data_dirs[data]))
        == expected_approx
    )


@parametrize_datasets
def test_similar_company_names(spark, data_dirs, data):
    companies = get_expected_rows("known_companies", data_dirs[data])
    names = sorted(
        (row["company_id"], row["company_name"].upper())
        for row in companies
        if row["company_name"]
    )
    char_sets = {name: set(name) for _, name in names}
    expected = [
        {
            "company_id_a": id_a,
            "company_id_b": id_b,
            "name_a": a,
            "name_b": b,
            "edit_distance": distance,
        }
        for (id_a, a), (id_b, b) in combinations(names, 2)
        # Prefilter on a lower bound: each edit changes the length by at most one and adds at most one new character.
        if max(
            abs(len(a) - len(b)),
            len(char_sets[a] - char_sets[b]),
            len(char_sets[b] - char_sets[a]),
        )
        <= 2
        and (distance := edit_distance(a, b)) <= 2
    ]
    assert_same_rows(
        records(JOBS["similar_company_names"](spark, data_dirs[data])), expected
    )
