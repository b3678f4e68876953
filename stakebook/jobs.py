"""Job registry, keyed by name. A job is a function `run_<name>(spark, data_dir, ...)` that returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stakebook.learning import anomalies, forecast, peers, sectors
from stakebook.matching import duplicates, mastered, orphans
from stakebook.plans import (
    build,
    catalog,
    checking,
    incremental,
    loading,
    publishing,
    refresh,
    releases,
)
from stakebook.quality import funds, history, holdings, profiling
from stakebook.reports import company_nav, exposure, fund_nav, master_data, performance
from stakebook.streaming import alerts, deliveries, enrichment, inbox, nav

_MODULES = (
    *(build, loading, publishing, checking, incremental, refresh, catalog, releases),
    *(history, profiling, funds, holdings),
    *(fund_nav, company_nav, exposure, performance, master_data),
    *(orphans, duplicates, mastered),
    *(enrichment, nav, alerts, deliveries, inbox),
    *(sectors, forecast, peers, anomalies),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name.removeprefix("run_"): function
    for module in _MODULES
    for name, function in vars(module).items()
    if name.startswith("run_") and inspect.isfunction(function)
}
