"""Gold: the fund and company dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.functions.keys import UNKNOWN_KEY, UNKNOWN_NAME, surrogate_key
from stakebook.operators.dimensions import (
    deduplicate_by_natural_key,
    append_literal_row,
)
from stakebook.sources.tables import CLASSIFICATION_COLUMNS


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension derived from staged events."""

    name: str
    key: str
    natural: str
    # Maps each dimension column to its source event column, which is aggregated with max.
    attributes: Mapping[str, str]
    # The columns set to `UNKNOWN_NAME` for the unknown member.
    captions: tuple[str, ...]

    def members(self, events: DataFrame) -> DataFrame:
        """Return the regular members: one row per natural key, across events of any type and date."""
        attributes = (
            F.col(source).alias(name) for name, source in self.attributes.items()
        )
        rows = events.select(F.upper(self.natural).alias(self.natural), *attributes)
        members = deduplicate_by_natural_key(rows, self.natural, list(self.attributes))
        return members.select(surrogate_key(self.natural).alias(self.key), "*")

    def build(self, events: DataFrame) -> DataFrame:
        """Build the dimension from the regular members plus the unknown member that unmatched facts reference."""
        unknown_member = {self.key: UNKNOWN_KEY} | dict.fromkeys(
            self.captions, UNKNOWN_NAME
        )
        return append_literal_row(self.members(events), unknown_member)


_CLASSIFICATION = {column: column for column in CLASSIFICATION_COLUMNS}

DIM_FUNDS = Dimension(
    name="dim_funds",
    key="fund_key",
    natural="fund_name",
    attributes={"fund_size_latest": "fund_size", **_CLASSIFICATION},
    captions=("fund_name",),
)
DIM_COMPANY = Dimension(
    name="dim_company",
    key="company_key",
    natural="company_id",
    attributes={"company_name": "company_name", **_CLASSIFICATION},
    captions=("company_id", "company_name"),
)

# Placeholder that data suppliers use when a sector, country or region does not apply.
NOT_APPLICABLE = "N/A"
