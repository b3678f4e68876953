"""Test on synthetic data that slot-partitioned valuations avoid a reshuffle and give the same facts and check results."""

import re

import pytest
from stakebook.models import company_nav
from stakebook.plans.catalog import run_warehouse_catalog
from stakebook.plans.checking import run_checks_facts
from stakebook.quality import checks
from tests.support import get_final_plan, create_df, collect_sorted_tuples, write_tables


def make_event(fund, transaction_type, transaction_date, amount, **extra_fields):
    return {
        "fund_name": fund,
        "transaction_type": transaction_type,
        "transaction_date": transaction_date,
        "transaction_amount": amount,
        **extra_fields,
    }


@pytest.fixture
def data_dir(tmp_path):
    """Write source tables where Oak's ownership covers only 31 March and Elm's covers 31 March through 30 June."""
    quarter_ends = ["31/12/2020", "31/03/2021", "30/06/2021", "30/09/2021"]
    commitments = [
        ("Oak", quarter_ends[1]),
        ("Elm", quarter_ends[1]),
        ("Elm", quarter_ends[2]),
    ]
    fund_events = [
        make_event(fund, "Commitment", day, "100", fund_size="1000")
        for fund, day in commitments
    ]
    fund_events += [
        make_event(fund, "Valuation", quarter_ends[1], "500")
        for fund in ("Oak", "Elm", None)
    ]
    company_events = [
        make_event(
            fund, "Valuation", day, "70", company_id=company, company_name="Acorn"
        )
        for fund in ("Oak", "Elm", "Ash", None)
        for company in ("A", None)
        for day in (*quarter_ends, None)
    ]
    return write_tables(
        tmp_path,
        {
            "fund_extract": fund_events,
            "company_extract": company_events,
            "holidays": [],
        },
    )


def test_owned_and_scaled_facts_are_checked_without_reshuffle(
    cluster, data_dir, monkeypatch
):
    plans = []
    original_materialize = checks.materialize
    monkeypatch.setattr(
        checks,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or original_materialize(df),
    )
    failed_df = run_checks_facts(cluster, data_dir).filter(
        "failures > 0 AND dataset != 'fact_company_nav_compared'"
    )
    assert collect_sorted_tuples(failed_df, "dataset", "check_name", "failures") == [
        ("fact_company_nav_owned", "unique_combination", 4)
    ]
    assert len(plans) == 4
    assert not re.search(
        r"Exchange hashpartitioning\(fund_key#\d+, company_key#\d+, \d+\)",
        "".join(plans),
    )


def test_binary_key_encoding_preserves_equality_without_collisions(spark):
    raw_key = "jklmnopqrstuvwxy"
    digest = raw_key.encode().hex()
    collision_candidates = [
        raw_key,
        f"{raw_key}\0",
        raw_key[:-1],
        digest.upper(),
        f"{digest}\n",
        f"{digest}00",
        "",
    ]
    datasets = {
        "rows": create_df(
            spark,
            "k string, n string",
            [(key, "01") for key in (digest, digest, None, *collision_candidates)],
        ),
        "parents": create_df(spark, "k string, n int", [(digest, 1), ("", 2)]),
    }
    suite = [
        checks.unique("k"),
        *(checks.relationships(column, "parents") for column in "kn"),
    ]
    results = collect_sorted_tuples(
        checks.evaluate_suite({"rows": suite}, datasets),
        "check_name",
        "column_name",
        "failures",
    )
    assert results == [
        ("relationships", "k", 6),
        ("relationships", "n", 0),
        ("unique", "k", 1),
    ]
    assert collect_sorted_tuples(
        datasets["parents"].selectExpr(f"length({checks._binary_key_sql('k')})")
    ) == [(0,), (16,)]


def test_compared_fact_filters_valuations_to_ownership_days_before_join(
    cluster, data_dir, monkeypatch
):
    join_inputs = []
    original_join = company_nav.join_periods
    monkeypatch.setattr(
        company_nav,
        "join_periods",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    catalog_df = run_warehouse_catalog(cluster, data_dir).filter(
        "model = 'fact_company_nav_compared'"
    )
    assert collect_sorted_tuples(catalog_df.select("row_count").distinct()) == [(6,)]
    assert [df.count() for df in join_inputs] == [6]
