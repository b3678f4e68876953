"""Resolve the database and schema that a model is published to for each deployment target."""

from dataclasses import dataclass
from typing import NamedTuple

TARGET_NAMES = ("dev", "prod", "ci_dev", "ci_prod", "ops_dev", "ops_prod")

# Fallback schema for CI runs that do not specify a pull request.
DEFAULT_CI_SCHEMA = "UNKNOWN_PR"


class Area(NamedTuple):
    """A warehouse area, defined by an optional medallion layer and a default schema."""

    layer: str | None
    schema: str


SEEDS = Area("bronze", "SEEDS")
BRONZE = Area("bronze", "RAW")
SILVER = Area("silver", "ANALYTICS_STAGING")
GOLD = Area("gold", "ANALYTICS")
# Data quality check results, quarantined rows and streaming progress.
OPERATIONS = Area(None, "MONITORING")


@dataclass(frozen=True)
class Target:
    """A deployment target with its default database and schema, plus the schema to use for CI runs."""

    name: str = "dev"
    database: str | None = None
    schema: str | None = None
    ci_schema: str | None = None

    def __post_init__(self) -> None:
        if self.name not in TARGET_NAMES:
            raise ValueError(
                f"unknown target {self.name!r}; choose from {', '.join(TARGET_NAMES)}"
            )
        if self.name.startswith("ops_") and not _normalize_name(self.schema):
            raise ValueError(f"target {self.name!r} needs a schema")

    def database_name(self, area: Area) -> str:
        """Return the database for `area`. Only 'prod' uses a layer's production database; all others use its dev one."""
        if area.layer:
            return _normalize_name(
                f"{area.layer}_{'prod' if self.name == 'prod' else 'dev'}"
            )
        if self.name in ("dev", "prod") and _normalize_name(self.database):
            return _normalize_name(self.database)
        return "OPERATIONS_PROD" if self.name.endswith("prod") else "OPERATIONS_DEV"

    def schema_name(self, area: Area) -> str:
        """Return the schema for `area`. CI and operations targets use one dedicated schema for all areas."""
        if self.name.startswith("ci_"):
            return _normalize_name(self.ci_schema) or DEFAULT_CI_SCHEMA
        return _normalize_name(
            self.schema if self.name.startswith("ops_") else area.schema
        )


def _normalize_name(name: str | None) -> str:
    return (name or "").strip().upper()


DEV = Target()
