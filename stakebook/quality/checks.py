"""Declarative data quality checks. All checks on a dataset are evaluated in a single scan."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.functions.parsing import string_literal
from stakebook.operators.joins import (
    repartition_by_keys,
    flag_exists,
    get_salt_bucket_columns,
)
from stakebook.session import run_concurrently
from stakebook.storage.files import materialize

logger = logging.getLogger(__name__)

WARN, ERROR = "warn", "error"


class CheckFailed(Exception):
    """Raised when a check with severity 'error' fails."""


@dataclass(frozen=True)
class Check:
    """A data quality rule on one or more columns. Create one with the factory functions below.

    The SQL predicate `suspects` selects candidate failures. These rows fail unless their values are unique
    (when `distinct` is set) or exist in `parent_column` of the `parent` dataset (when `parent` is set).
    """

    name: str
    columns: tuple[str, ...]
    severity: str
    suspects: str
    distinct: bool = False
    parent: str | None = None
    parent_column: str | None = None
    together: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"severity must be {WARN!r} or {ERROR!r}, not {self.severity!r}"
            )

    @property
    def column_name(self) -> str:
        """The checked column names, comma-separated for reporting."""
        return ",".join(self.columns)

    @property
    def row_by_row(self) -> bool:
        """Whether this is a row-level check, which evaluates each row independently."""
        return not self.distinct and self.parent is None


Suite = Mapping[str, Sequence[Check]]


def not_null(column: str, severity: str = WARN) -> Check:
    """Create a check that counts rows where the column is null."""
    return Check("not_null", (column,), severity, f"{column} IS NULL")


def accepted_values(
    column: str, values: Sequence[str | int | bool], severity: str = WARN
) -> Check:
    """Create a check that counts rows whose value is neither null nor one of `values`."""
    values_sql = ", ".join(
        string_literal(value) if isinstance(value, str) else str(value)
        for value in values
    )
    return Check(
        "accepted_values", (column,), severity, f"{column} NOT IN ({values_sql})"
    )


def expression_is_true(
    column: str, predicate: str, name: str = "expression_is_true", severity: str = WARN
) -> Check:
    """Create a check that counts rows where a SQL predicate is false. A null result passes."""
    return Check(name, (column,), severity, f"NOT ({predicate})")


def unique(column: str, severity: str = WARN) -> Check:
    """Create a check that counts non-null values that occur more than once."""
    return Check("unique", (column,), severity, f"{column} IS NOT NULL", distinct=True)


def unique_combination(
    *columns: str, where: str = "true", severity: str = WARN
) -> Check:
    """Create a check that counts duplicated combinations among rows matching `where`. Nulls compare as equal."""
    return Check("unique_combination", columns, severity, where, distinct=True)


def unique_per_day(*columns: str, severity: str = WARN) -> Check:
    """Create a `unique_combination` check partitioned by timeline key. Pass the key columns first and the date last.

    Data with a `SALT_BUCKET` column is not repartitioned; the bucket must be constant within each timeline.
    """
    return replace(
        unique_combination(*columns, severity=severity), together=columns[:-1]
    )


def relationships(
    column: str, parent: str, parent_column: str | None = None, severity: str = WARN
) -> Check:
    """Create a check that counts rows whose non-null foreign key is not in `parent`. `parent_column` defaults to `column`."""
    predicate = f"{column} IS NOT NULL"
    return Check(
        "relationships",
        (column,),
        severity,
        predicate,
        parent=parent,
        parent_column=parent_column or column,
    )


def evaluate_suite(suite: Suite, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check in `suite`: `dataset`, `column_name`, `check_name`, `severity`, `rows_checked`, `failures`.

    Each dataset runs as a separate query, since a combined query would be fully replanned whenever any stage finishes.
    """
    spark = next(iter(datasets.values())).sparkSession
    results = run_concurrently(
        spark,
        *(
            partial(_evaluate_dataset, name, checks, datasets)
            for name, checks in suite.items()
        ),
    )
    return reduce(DataFrame.union, results).coalesce(1)


def check_result_sql(
    dataset: str, check: Check, rows_checked_sql: str, failures_sql: str
) -> str:
    """Build a SQL struct with the `evaluate_suite` columns from two aggregates. Counts are zero for an empty dataset."""
    labels = {
        "dataset": dataset,
        "column_name": check.column_name,
        "check_name": check.name,
        "severity": check.severity,
    }
    labels_sql = ", ".join(
        f"{string_literal(value)} AS {name}" for name, value in labels.items()
    )
    return f"struct({labels_sql}, coalesce({rows_checked_sql}, 0) AS rows_checked, coalesce({failures_sql}, 0) AS failures)"


def evaluate_by_group(
    rows: DataFrame, checks: Sequence[Check], group_col: str
) -> DataFrame:
    """Run row-level checks grouped by `group_col`, returning `rows_checked` and `failures` per group and check."""
    if not all(check.row_by_row for check in checks):
        raise ValueError(
            "only checks that look at one row at a time can be run per group"
        )
    results = (
        F.struct(
            F.lit(check.column_name).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(F.expr(check.suspects)).alias("failures"),
        )
        for check in checks
    )
    return (
        rows.groupBy(group_col)
        .agg(F.array(*results).alias("results"))
        .select(group_col, F.inline("results"))
    )


def report_failures(results: DataFrame) -> None:
    """Log each failed check as a warning, then raise `CheckFailed` if any of them has severity 'error'."""
    errors = []
    for result in sorted(results.filter(F.col("failures") > 0).collect()):
        message = f"{result.check_name} on {result.dataset}.{result.column_name}: {result.failures} failures"
        logger.warning(message)
        if result.severity == ERROR:
            errors.append(message)
    if errors:
        raise CheckFailed("; ".join(errors))


def _get_string_columns(rows: DataFrame) -> set[str]:
    return {column for column, data_type in rows.dtypes if data_type == "string"}


def _binary_key_sql(key: str) -> str:
    """Encode a string key as binary without collisions. This halves the size of hex MD5 keys, which do not compress."""
    fallback_sql = (
        f"concat(CAST({key} AS binary), if(octet_length({key}) < 16, X'', X'00'))"
    )
    return rf"CASE WHEN {key} RLIKE r'^[0-9a-f]{{32}}\z' THEN unhex({key}) ELSE {fallback_sql} END"


def _evaluate_dataset(
    dataset: str, checks: Sequence[Check], datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Aggregate a dataset once by its grain, counting each check's candidate failures, and derive all results from that.

    The counts are then rolled up by each foreign key column, so each distinct value is looked up in its parent only once.
    """
    foreign_keys = frozenset(
        column for check in checks if check.parent for column in check.columns
    )
    grains = [frozenset(check.columns) for check in checks if check.distinct]
    base_grain = next(
        (grain for grain in grains if foreign_keys <= grain), foreign_keys
    )
    grains = list(dict.fromkeys([base_grain, *grains]))
    keys = sorted(frozenset().union(*grains))

    def grain_filter_sql(grain: frozenset[str]) -> str:
        return f"_grain = {sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain)}"

    rows = datasets[dataset]
    partition_keys = next((check.together for check in checks if check.together), ())
    salt_cols = get_salt_bucket_columns(rows) if partition_keys else []
    binary_keys = foreign_keys & _get_string_columns(rows)
    for check in checks:
        if check.parent and check.parent_column not in _get_string_columns(
            datasets[check.parent]
        ):
            binary_keys -= {check.column_name}

    def comparison_key_sql(key: str) -> str:
        return f"{_binary_key_sql(key)} AS {key}" if key in binary_keys else key

    flag_exprs = (f"{check.suspects} AS _{n}" for n, check in enumerate(checks))
    flagged = rows.selectExpr(*salt_cols, *map(comparison_key_sql, keys), *flag_exprs)
    count_exprs = [
        F.count("*").alias("_rows"),
        *(F.expr(f"count_if(_{n}) AS _{n}") for n in range(len(checks))),
    ]
    if len(grains) > 1:
        group_counts = flagged.groupingSets(list(map(sorted, grains)), *keys).agg(
            F.grouping_id().alias("_grain"), *count_exprs
        )
    else:
        partitioned = (
            flagged if salt_cols else repartition_by_keys(flagged, partition_keys)
        )
        group_counts = partitioned.groupBy(*keys, *salt_cols).agg(
            F.lit(0).alias("_grain"), *count_exprs
        )

    total_exprs = [f"sum(_rows) FILTER (WHERE {grain_filter_sql(base_grain)}) AS _rows"]
    for n, check in enumerate(checks):
        if check.distinct:
            total_exprs.append(
                f"count_if({grain_filter_sql(frozenset(check.columns))} AND _{n} > 1) AS _{n}"
            )
        else:
            total_exprs.append(
                f"sum(_{n}) FILTER (WHERE {grain_filter_sql(base_grain)}) AS _{n}"
            )
    fk_cols = sorted(foreign_keys)
    if fk_cols:
        grouping_flags = (
            (F.grouping(column) == 0).alias(f"_by_{index}")
            for index, column in enumerate(fk_cols)
        )
        totals = group_counts.groupingSets(
            [[column] for column in fk_cols], *fk_cols
        ).agg(*grouping_flags, *map(F.expr, total_exprs))
    else:
        totals = group_counts.selectExpr("true AS _by_0", *total_exprs)

    result_exprs = []
    for n, check in enumerate(checks):
        failure_filter = "_by_0"
        if check.parent:
            parent = (
                datasets[check.parent].select(check.parent_column).toDF(*check.columns)
            )
            totals = flag_exists(
                totals,
                parent.selectExpr(comparison_key_sql(check.column_name)),
                check.columns,
                f"_found_{n}",
            )
            failure_filter = (
                f"_by_{fk_cols.index(check.column_name)} AND NOT _found_{n}"
            )
        metric_exprs = (
            "sum(_rows) FILTER (WHERE _by_0)",
            f"sum(_{n}) FILTER (WHERE {failure_filter})",
        )
        result_exprs.append(check_result_sql(dataset, check, *metric_exprs))
    return materialize(
        totals.selectExpr(f"array({', '.join(result_exprs)}) AS outcomes").select(
            F.inline("outcomes")
        )
    )
