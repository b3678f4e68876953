"""The models wired together over one set of input tables."""

from collections.abc import Callable
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stakebook.models import company_nav, fund_nav, ownership, staging, valuations
from stakebook.models.dimensions import DIM_COMPANY, DIM_FUNDS
from stakebook.operators.joins import SALT_BUCKET
from stakebook.session import run_concurrently
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.sources.tables import read_table
from stakebook.storage.files import materialize
from stakebook.storage.tables import COMPRESSION


class Book:
    """The models that reports build on, as lazy DataFrames. Nothing is read or materialized until a model is used.

    `source` is a callable that returns an input table by name, for example `spark.table`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Callable[[str], DataFrame],
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.spark = spark
        self.source = source
        self.settings = settings
        self._valuations_in_slots: DataFrame | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Self:
        """Create a book backed by the Parquet tables in `data_dir`."""
        return cls(spark, partial(read_table, spark, data_dir), settings)

    def keep(self, *models: str) -> None:
        """Materialize the given models now, so that consumers do not each recompute them from the raw text."""
        writes = (
            partial(materialize, getattr(self, model), COMPRESSION) for model in models
        )
        materialized = run_concurrently(self.spark, *writes)
        for model, df in zip(models, materialized):
            setattr(self, model, df)

    def keep_for_facts(self, *models: str) -> None:
        """Materialize the given models, plus the valuations by salt bucket so the company facts avoid another shuffle."""
        materialize_valuations = partial(
            valuations.materialize_salted_valuations,
            self.valuations,
            self.company_events,
        )
        self._valuations_in_slots, _ = run_concurrently(
            self.spark, materialize_valuations, partial(self.keep, *models)
        )
        self.valuations = self._valuations_in_slots.drop(SALT_BUCKET)

    @property
    def valuations_for_facts(self) -> DataFrame:
        """The `valuations`, including their `SALT_BUCKET` column once `keep_for_facts` has run."""
        return (
            self.valuations
            if self._valuations_in_slots is None
            else self._valuations_in_slots
        )

    @cached_property
    def holidays(self) -> DataFrame | None:
        """The holiday list, or None if disabled in the settings."""
        return self.source("holidays") if self.settings.include_holidays else None

    @cached_property
    def fund_events(self) -> DataFrame:
        """The staged fund extract."""
        return staging.stage(self.source("fund_extract"))

    @cached_property
    def company_events(self) -> DataFrame:
        """The staged company extract."""
        return staging.stage(self.source("company_extract"))

    @cached_property
    def funds(self) -> DataFrame:
        """The fund dimension, excluding the unknown member."""
        return DIM_FUNDS.members(self.fund_events)

    @cached_property
    def companies(self) -> DataFrame:
        """The company dimension, excluding the unknown member."""
        return DIM_COMPANY.members(self.company_events)

    @cached_property
    def valuations(self) -> DataFrame:
        """One valuation per fund, company and day."""
        return valuations.company_valuations(self.company_events)

    @cached_property
    def ownership_periods(self) -> DataFrame:
        """The investor's share of each fund between commitments."""
        return ownership.ownership_periods(self.fund_events, self.settings)

    @cached_property
    def ownership(self) -> DataFrame:
        """The investor's daily share of each fund."""
        return ownership.fund_ownership(self.fund_events, self.settings)

    @cached_property
    def fund_days(self) -> DataFrame:
        """Each fund's daily valuation and cash flows, for days that have either."""
        return fund_nav.fund_days(self.fund_events)

    @cached_property
    def fund_nav(self) -> DataFrame:
        """The change points of each fund's NAV."""
        return fund_nav.fact_fund_nav(self.fund_days, self.settings)

    @cached_property
    def scaled_holdings(self) -> DataFrame:
        """Each fund's NAV allocated across its companies."""
        return company_nav.scaled_holdings(self.valuations, self.fund_nav)
