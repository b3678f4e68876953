"""Registry of warehouse models: each model's layer and the query or function that builds it."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stakebook.models import company_nav, ownership, staging, valuations
from stakebook.models.book import Book
from stakebook.models.calendar import dim_date
from stakebook.models.dimensions import DIM_COMPANY, DIM_FUNDS
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.sources.tables import COMPANY_COLUMNS, FUND_COLUMNS
from stakebook.storage.tables import StoredTable
from stakebook.storage.targets import BRONZE, GOLD, SEEDS, SILVER, Area
from stakebook.storage.warehouse import Warehouse


class View(NamedTuple):
    """A model published as a view. `query` builds its SQL from the published name of `source` and the run's settings."""

    area: Area
    source: str
    query: Callable[[str, Settings], str]


EXTRACTS = ("fund_extract", "company_extract")

# Listed in dependency order: each view comes after its source.
VIEWS = {
    "stage_fund_events": View(
        BRONZE, "fund_extract", lambda raw, _: staging.stage_sql(raw, FUND_COLUMNS)
    ),
    "stage_company_events": View(
        BRONZE,
        "company_extract",
        lambda raw, _: staging.stage_sql(raw, COMPANY_COLUMNS),
    ),
    "duplicate_company_names": View(
        BRONZE,
        "company_extract",
        lambda raw, _: staging.find_duplicate_company_names_sql(raw),
    ),
    "fund_events_checked": View(
        SILVER,
        "stage_fund_events",
        lambda staged, _: staging.flag_invalid_fund_events_sql(staged),
    ),
    "company_valuations": View(
        SILVER,
        "stage_company_events",
        lambda staged, _: valuations.company_valuations_sql(staged),
    ),
    "fund_ownership": View(SILVER, "stage_fund_events", ownership.fund_ownership_sql),
}

# Gold tables with no upstream models other than staged events.
BASE_TABLES: dict[str, Callable[[Book], DataFrame]] = {
    "dim_date": lambda book: dim_date(book.spark, book.settings, book.holidays),
    "dim_funds": lambda book: DIM_FUNDS.build(book.fund_events),
    "dim_company": lambda book: DIM_COMPANY.build(book.company_events),
    "fact_fund_nav": lambda book: book.fund_nav,
}

# Gold tables that depend on company valuations, ownership and fund NAV.
COMPANY_FACTS: dict[str, Callable[[Book], DataFrame]] = {
    "fact_company_nav_scaled": lambda book: company_nav.fact_company_nav_scaled(
        book.valuations_for_facts, book.fund_nav, book.settings
    ),
    "fact_company_nav_owned": lambda book: company_nav.fact_company_nav_owned(
        book.valuations_for_facts,
        book.ownership_periods,
        book.settings,
        sized_by=book.company_events,
    ),
    "fact_company_nav_compared": lambda book: company_nav.fact_company_nav_compared(
        book.valuations_for_facts, book.ownership_periods, book.fund_nav, book.settings
    ),
}

GOLD_TABLES = BASE_TABLES | COMPANY_FACTS

AREAS = {
    **dict.fromkeys(EXTRACTS, SEEDS),
    **{model: view.area for model, view in VIEWS.items()},
    **dict.fromkeys(GOLD_TABLES, GOLD),
}


class ModelDocumentation(NamedTuple):
    """A model's catalog description, source tables and unique key columns."""

    description: str
    sources: tuple[str, ...]
    key: tuple[str, ...] = ()


_FUNDS = ("fund_extract",)
_COMPANIES = ("company_extract",)

DOCUMENTATION = {
    "fund_extract": ModelDocumentation(
        "Fund transactions as they were delivered, every value as text.", _FUNDS
    ),
    "company_extract": ModelDocumentation(
        "Company valuations as they were delivered, every value as text.", _COMPANIES
    ),
    "stage_fund_events": ModelDocumentation(
        "Fund transactions, typed and trimmed; unreadable values are null.", _FUNDS
    ),
    "stage_company_events": ModelDocumentation(
        "Company rows, typed and trimmed; unreadable values are null.", _COMPANIES
    ),
    "duplicate_company_names": ModelDocumentation(
        "Company ids that were delivered under more than one name.",
        _COMPANIES,
        ("company_id",),
    ),
    "fund_events_checked": ModelDocumentation(
        "The fund event log, with the rules that each event breaks.", _FUNDS
    ),
    "company_valuations": ModelDocumentation(
        "The one valuation that counts for each fund, company and day.",
        _COMPANIES,
        tuple(valuations.VALUATION_KEY),
    ),
    "fund_ownership": ModelDocumentation(
        "The investor's share of each fund by day: commitments over its size.",
        _FUNDS,
        ("fund_name", "asof_date"),
    ),
    "dim_date": ModelDocumentation(
        "Days with their ISO, fiscal and business calendar.",
        ("holidays",),
        ("date_key",),
    ),
    "dim_funds": ModelDocumentation(
        "Each fund with its greatest size, sector and home.", _FUNDS, ("fund_key",)
    ),
    "dim_company": ModelDocumentation(
        "Each company id with its name, sector and home.", _COMPANIES, ("company_key",)
    ),
    "fact_fund_nav": ModelDocumentation(
        "Each fund's NAV where it changes: the last valuation plus the flows since.",
        _FUNDS,
        ("fund_key", "nav_date"),
    ),
    "fact_company_nav_owned": ModelDocumentation(
        "Company valuations times the investor's share, once for each earlier ownership day.",
        EXTRACTS,
    ),
    "fact_company_nav_scaled": ModelDocumentation(
        "Fund NAV spread over companies by their valuations.",
        EXTRACTS,
        ("fund_key", "company_key", "nav_date"),
    ),
    "fact_company_nav_compared": ModelDocumentation(
        "Company NAV by ownership and by scaling, side by side.",
        EXTRACTS,
        ("fund_name", "company_id", "nav_date"),
    ),
}


def get_materialization(model: str) -> str:
    """Return the model's materialization: 'view' or 'table'."""
    return "view" if model in VIEWS else "table"


def publish_view(
    warehouse: Warehouse, model: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish one of the `VIEWS`. Its source must already be published."""
    view = VIEWS[model]
    source = warehouse.name(AREAS[view.source], view.source)
    return warehouse.publish_view(
        view.area, model, view.query(source, settings), DOCUMENTATION[model].description
    )


def publish_table(
    warehouse: Warehouse, model: str, df: DataFrame, label: str = ""
) -> DataFrame:
    """Write and publish a seed or gold table."""
    return warehouse.publish_table(
        AREAS[model], model, df, label, DOCUMENTATION[model].description
    )


def publish_stored(
    warehouse: Warehouse, model: str, table: StoredTable, without: Sequence[str] = ()
) -> DataFrame:
    """Publish the current snapshot of an incrementally updated table under the model's name."""
    return warehouse.publish_stored(
        AREAS[model], model, table, DOCUMENTATION[model].description, without
    )
