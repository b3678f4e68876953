"""Test helpers for building small input tables and comparing results."""

import math
import threading
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.sources.tables import SCHEMAS, table_path
from stakebook.specs import resolve_spec_queries

_DATABASE_LOCK = threading.Lock()


def create_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Create an Arrow table from a Spark DDL schema and tuple or dict rows. Dicts may omit columns."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE shape ({schema.replace('timestamp_ntz', 'timestamp')})"
        )
        arrow_schema = pa.table(connection.sql("FROM shape")).schema
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def append_input_file(
    data_dir: Path | str, table: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Append `rows` to an input table as a new Parquet part file."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(SCHEMAS[table], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Iterable[Mapping | Sequence]]
) -> str:
    for table, rows in tables.items():
        append_input_file(data_dir, table, rows)
    return str(data_dir)


def get_expected_rows(spec: str, data_dir: Path | str) -> list[dict]:
    """Run a SQL spec against the input tables in `data_dir` and return its rows.

    Specs share most of their intermediate queries, so each is materialized once per set of input files.
    """
    with _DATABASE_LOCK:
        connection = _get_cached_database(
            str(data_dir), frozenset(Path(data_dir).rglob("*.parquet"))
        )
        for name, query in resolve_spec_queries(spec).items():
            connection.execute(f"CREATE TABLE IF NOT EXISTS {name} AS {query}")
        return fetch_dicts(connection, f"FROM {spec}")


def open_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(table_path(data_dir, table))
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch_dicts(connection: duckdb.DuckDBPyConnection, query: str) -> list[dict]:
    result = connection.sql(query)
    columns = result.columns
    return [dict(zip(columns, row)) for row in result.fetchall()]


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return _sort_rows(
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    if actual and expected:
        assert list(actual[0]) == list(
            expected[0]
        ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    for got, want in zip(
        *(
            _sort_rows(tuple(row.values()) for row in rows)
            for rows in (actual, expected)
        )
    ):
        assert got == want or all(
            map(_values_match, got, want)
        ), f"got {got}\nbut wanted {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def inject_executor_failure(rows: DataFrame) -> DataFrame:
    """Add a filter that raises an error on the executors when the DataFrame is evaluated."""
    return rows.filter(
        F.raise_error(
            F.concat(F.lit("cut off"), F.left(rows.columns[0], F.lit(0)))
        ).isNull()
    )


def get_final_plan(rows: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@lru_cache(maxsize=8)
def _get_cached_database(
    data_dir: str, files: frozenset[Path]
) -> duckdb.DuckDBPyConnection:
    return open_database(data_dir)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (
                value is not None,
                float(f"{value:.6g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
