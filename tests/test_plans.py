"""Test physical plans under cluster settings: scanned columns, scan and shuffle counts, and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from stakebook import Book
from stakebook.jobs import JOBS
from stakebook.models import company_nav
from stakebook.operators.allocation import allocate_pro_rata
from stakebook.operators.joins import lookup_join
from stakebook.plans.layers import GOLD_TABLES
from stakebook.storage.files import materialize
from tests.support import get_final_plan, create_df

COSTLY_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|Python"


def get_scanned_columns(plan):
    """Return the columns read by each Parquet scan in the plan."""
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def count_scan_stages(plan, *required_columns):
    """Count the stages that scan all the given columns. A stage whose exchange is reused counts once."""
    return sum(
        set(required_columns) <= set(columns) for columns in get_scanned_columns(plan)
    )


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def unpruned(cluster):
    """Return the cluster session with AQE empty relation propagation disabled, so all scans stay in the plan."""
    rule = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    cluster.conf.set("spark.sql.adaptive.optimizer.excludedRules", rule)
    return cluster


@pytest.fixture
def plans_of_fact(unpruned, data_dirs, monkeypatch):
    """Return a function that concatenates the plans of a fact table and its materialized intermediates."""
    materialized_dfs = []
    monkeypatch.setattr(
        company_nav,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    book = Book.open(unpruned, data_dirs["awkward"])
    return lambda model: "\n".join(
        map(get_final_plan, [GOLD_TABLES[model](book), *materialized_dfs])
    )


@pytest.mark.parametrize(
    "model",
    ["fact_company_nav_scaled", "fact_company_nav_owned", "fact_company_nav_compared"],
)
def test_facts_scan_company_extract_once(plans_of_fact, model):
    plan = plans_of_fact(model)
    assert count_scan_stages(plan, "company_id", "transaction_amount") == 1
    assert not re.search(COSTLY_OPERATORS, plan)


@pytest.mark.parametrize(
    "job, column",
    [
        ("company_nav_asof", "company_id"),
        ("company_nav_month_end", "company_id"),
        ("method_gap", "company_id"),
        ("top_holdings", "company_id"),
        ("fund_nav_daily", "fund_name"),
        ("nav_bridge", "fund_name"),
        ("fund_irr", "fund_name"),
    ],
)
def test_reports_scan_main_extract_once(unpruned, data_dirs, job, column):
    plan = get_final_plan(JOBS[job](unpruned, data_dirs["awkward"]))
    assert count_scan_stages(plan, column) == 1
    assert count_scan_stages(plan, "sector") == 0
    assert not re.search(COSTLY_OPERATORS, plan)


@pytest.mark.parametrize(
    "model, shuffles",
    [("fact_company_nav_scaled", 7), ("fact_company_nav_compared", 11)],
)
def test_allocated_facts_limit_shuffles_and_do_not_explode_ownership_days(
    plans_of_fact, model, shuffles
):
    plan = plans_of_fact(model)
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) == shuffles
    assert "sequence(first_day" not in plan


def test_fund_nav_uses_two_shuffles_and_does_not_explode_days(cluster, data_dirs):
    plan = get_final_plan(Book.open(cluster, data_dirs["awkward"]).fund_nav)
    assert plan.count("Exchange") == 2
    assert "Generate" not in plan


def test_lookup_join_uses_skew_join_against_unmaterialized_aggregate(cluster):
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    df = cluster.range(30_000, numPartitions=8).select(
        "id", F.expr("if(id % 3 = 0, 0, id % 1000) AS k")
    )
    assert "skew=true" in get_final_plan(
        lookup_join(df, df.groupBy("k").count(), ["k"])
    )


def test_allocate_pro_rata_spreads_hot_key_across_partitions(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    weights_df = cluster.range(900_000).select(
        F.expr("if(id % 3 = 0, 0, id % 1000) AS k"),
        F.col("id").cast("decimal(18,2)").alias("weight"),
    )
    totals_df = cluster.range(1000).select(
        F.col("id").alias("k"), F.lit(100).cast("decimal(38,2)").alias("pot")
    )
    assert (
        get_largest_partition_fraction(
            allocate_pro_rata(weights_df, totals_df, ["k"], "weight", "pot")
        )
        < 0.12
    )


def test_duplicate_events_are_partially_aggregated_before_shuffle(cluster):
    event = {
        "fund_name": "Oak",
        "transaction_type": "Call",
        "transaction_date": "1/1/2021",
        "transaction_amount": "1",
    }
    duplicates_df = create_df(cluster, "fund_extract", [event] * 5000)
    fund_days_df = Book(cluster, lambda _: duplicates_df).fund_days
    assert re.search(
        r"Exchange hashpartitioning.*\n.*Aggregate.*partial_",
        get_final_plan(fund_days_df),
    )
    assert fund_days_df.select("day", "net_flow").collect() == [
        (date(2021, 1, 1), 5000)
    ]
