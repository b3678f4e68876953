"""Bronze: parse raw text into typed events and flag data quality issues in the event log."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.functions.money import AMOUNT_TYPE, WHOLE_NUMBER_TYPE
from stakebook.functions.parsing import (
    normalize_code_sql,
    parse_date_sql,
    parse_number_sql,
    clean_text_sql,
)

# Fund transaction types, as normalized by staging. Companies have valuations only.
COMMITMENT = "COMMITMENT"
CALL = "CALL"
DISTRIBUTION = "DISTRIBUTION"
VALUATION = "VALUATION"
EVENT_TYPES = (COMMITMENT, CALL, DISTRIBUTION, VALUATION)

# Parsing expression for each extract column. The index is a decimal because 1.5 must rank above 1.
STAGED_SQL = {
    "fund_name": clean_text_sql("fund_name"),
    "fund_size": parse_number_sql("fund_size", WHOLE_NUMBER_TYPE),
    "company_id": clean_text_sql("company_id"),
    "company_name": clean_text_sql("company_name"),
    "transaction_type": normalize_code_sql("transaction_type"),
    "transaction_index": parse_number_sql("transaction_index", "decimal(18,6)"),
    "transaction_date": parse_date_sql("transaction_date"),
    "transaction_amount": parse_number_sql("transaction_amount", AMOUNT_TYPE),
    "sector": clean_text_sql("sector"),
    "country": clean_text_sql("country"),
    "region": clean_text_sql("region"),
}

# Data quality rules for staged fund events, in the order their warnings are reported.
EVENT_WARNINGS = {
    "no_fund": "fund_name IS NULL",
    "no_date": "transaction_date IS NULL",
    "no_type": "transaction_type IS NULL",
    "unknown_type": f"transaction_type NOT IN {EVENT_TYPES}",
    "no_amount": "transaction_amount IS NULL",
    "wrong_sign": (
        f"transaction_type = '{CALL}' AND transaction_amount < 0"
        f" OR transaction_type = '{DISTRIBUTION}' AND transaction_amount > 0"
    ),
}


def _staged_column_exprs(columns: Iterable[str]) -> list[str]:
    return [
        f"{STAGED_SQL[column]} AS {column}" if column in STAGED_SQL else column
        for column in columns
    ]


def stage_sql(raw_table: str, columns: Iterable[str]) -> str:
    """Build the SQL for `stage` over `raw_table`."""
    return f"SELECT {', '.join(_staged_column_exprs(columns))} FROM {raw_table}"


def stage(raw: DataFrame) -> DataFrame:
    """Cast and trim the known columns of either extract or feed, batch or streaming. Other columns pass through.

    No rows are dropped: unparseable values become null.
    """
    return raw.selectExpr(*_staged_column_exprs(raw.columns))


def with_matching_keys(events: DataFrame) -> DataFrame:
    """Normalize fund names and company ids in staged events to upper case for use as join keys."""
    return events.withColumns(
        {
            key: F.upper(key)
            for key in ("fund_name", "company_id")
            if key in events.columns
        }
    )


def flag_invalid_fund_events_sql(events: str) -> str:
    """Build the SQL for `flag_invalid_fund_events` over the relation named `events`."""
    warning_exprs = ", ".join(
        f"CASE WHEN {rule} THEN '{code}' END" for code, rule in EVENT_WARNINGS.items()
    )
    return f"SELECT *, nullif(concat_ws(',', {warning_exprs}), '') AS warnings FROM {events}"


def flag_invalid_fund_events(events: DataFrame) -> DataFrame:
    """Add a `warnings` column listing the rules each staged fund event violates, or null if there are none."""
    return events.sparkSession.sql(
        flag_invalid_fund_events_sql("{events}"), events=events
    )


def find_duplicate_company_names_sql(raw_table: str) -> str:
    """Build the SQL for `find_duplicate_company_names` over `raw_table`."""
    return f"""
        SELECT company_id, count(DISTINCT company_name) AS name_variants
        FROM {raw_table}
        GROUP BY company_id
        HAVING name_variants > 1
    """


def find_duplicate_company_names(raw: DataFrame) -> DataFrame:
    """Return company ids that have more than one name. Raw values are compared without normalization."""
    return raw.sparkSession.sql(find_duplicate_company_names_sql("{raw}"), raw=raw)
