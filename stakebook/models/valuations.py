"""Silver: valuations deduplicated by fund, company and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.models.staging import VALUATION
from stakebook.operators.joins import (
    MAX_SALTED_KEYS,
    ROWS_PER_SALT,
    SALT_BUCKET,
    lookup_join,
    get_shuffle_partitions,
    compute_salt_bucket,
)
from stakebook.storage.files import materialize_bucketed
from stakebook.storage.tables import COMPRESSION

HOLDING_KEY = ["fund_name", "company_id"]
VALUATION_KEY = [*HOLDING_KEY, "valuation_date"]

# The company id under which funds report their cash and accruals. It is a report line item, not a company.
RESIDUAL_COMPANY_ID = "0"

# Deduplication policies: the maximum struct is selected. Nulls sort lowest, so each field prefers non-null values.
LOWEST_INDEX_POLICY = "struct(-transaction_index AS precedence, transaction_amount AS valuation_amount, company_name)"
HIGHEST_AMOUNT_POLICY = "struct(transaction_amount AS valuation_amount, -transaction_index AS precedence, company_name)"

_SALT_SQL = "pmod(xxhash64(upper(company_id)), coalesce(slices, 1))"


def _skewed_funds_sql(events: str) -> str:
    return f"""
        SELECT upper(fund_name) AS large_fund, ceil(count(*) / {ROWS_PER_SALT}) AS slices
        FROM {events}
        GROUP BY 1
        HAVING slices > 1
        ORDER BY slices DESC, large_fund
        LIMIT {MAX_SALTED_KEYS}
    """


def _select_valuations_by_policy_sql(events: str, **policies: str) -> str:
    """Build the deduplication SQL, partitioning by fund and salting skewed funds by company id.

    Repeated names then compress well, here and downstream, and report totals can be aggregated within partitions.
    """
    agg_exprs = ", ".join(
        f"max({policy}) AS {name}" for name, policy in policies.items()
    )
    return f"""
        WITH large_funds AS ({_skewed_funds_sql(events)}),
        rivals AS (
            SELECT /*+ BROADCAST(large_funds) */ * EXCEPT (fund_name, company_id),
                   upper(fund_name) AS fund_name, upper(company_id) AS company_id, {_SALT_SQL} AS slice
            FROM {events} LEFT JOIN large_funds ON upper(fund_name) <=> large_fund
            WHERE transaction_type = '{VALUATION}'
        )
        SELECT fund_name, company_id, transaction_date AS valuation_date, {agg_exprs}
        FROM (SELECT * FROM rivals DISTRIBUTE BY fund_name, slice)
        GROUP BY fund_name, slice, company_id, transaction_date
    """


def select_valuations_by_policy(events: DataFrame, **policies: str) -> DataFrame:
    """Return one row per fund, company and day, with a struct column for the valuation each named policy selects."""
    return events.sparkSession.sql(
        _select_valuations_by_policy_sql("{events}", **policies), events=events
    )


def company_valuations_sql(events: str, policy: str = LOWEST_INDEX_POLICY) -> str:
    """Build the SQL for `company_valuations` over the relation named `events`."""
    return f"""
        SELECT fund_name, company_id, winner.company_name, valuation_date, winner.valuation_amount
        FROM ({_select_valuations_by_policy_sql(events, winner=policy)})
    """


def company_valuations(
    events: DataFrame, policy: str = LOWEST_INDEX_POLICY
) -> DataFrame:
    """Deduplicate valuations by fund, company and day. Null keys are grouped like any other value."""
    return events.sparkSession.sql(
        company_valuations_sql("{events}", policy), events=events
    )


def materialize_salted_valuations(
    valuations: DataFrame, events: DataFrame
) -> DataFrame:
    """Materialize the `company_valuations` of `events`, bucketed by `SALT_BUCKET` to preserve their partitioning.

    Each holding maps to one salt bucket. Salted joins by fund then shuffle the other side, not the valuations.
    """
    skewed_funds = events.sparkSession.sql(
        _skewed_funds_sql("{events}"), events=events
    ).toDF("fund_name", "slices")
    with_salt_counts = lookup_join(
        valuations, F.broadcast(skewed_funds), ["fund_name"], "left"
    )
    salted = with_salt_counts.withColumn(
        SALT_BUCKET, compute_salt_bucket(["fund_name"], F.expr(_SALT_SQL))
    ).drop("slices")
    return materialize_bucketed(
        salted, SALT_BUCKET, get_shuffle_partitions(salted), VALUATION_KEY, COMPRESSION
    )


def filter_valid_holdings(valuations: DataFrame) -> DataFrame:
    """Keep valuations that have a fund name and a non-null, non-residual company id."""
    return valuations.filter(
        F.col("fund_name").isNotNull() & (F.col("company_id") != RESIDUAL_COMPANY_ID)
    )
