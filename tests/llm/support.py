"""Small test corpora and shared helpers for the LLM tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.sources.tables import table_path
from stakebook.specs import spec_sql
from tests.support import fetch_dicts, create_df

# Column names that the operators use internally, added to inputs to detect name collisions.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "text_key",
        "hash",
        "bytes",
        "bucket",
        "kept",
        "chosen",
        "fingerprint",
        "rank",
        "start",
        "end",
        "size",
    ),
    *(
        "draw",
        "copies",
        "score",
        "toxic",
        "spans",
        "kind",
        "value",
        "length",
        "index",
        "digest",
        "stored",
        "odd.name",
    ),
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of doc_id, text and optional source, plus the conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", rows)
    ).repartition(3)


def random_text(num_words: int, seed: int) -> str:
    """Generate random words, some containing multi-byte characters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuwéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    duplicate_row = 905, random_text(120, 905)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\v\f\r"),
        (903, random_text(70_000, 903)),
        (-904, "ÀB 𝔘nicode 😀  x\x00y İ. <|endoftext|> it's é"),
        duplicate_row,
        duplicate_row,
        (906, random_text(90, 1906)),
        (906, random_text(90, 2906)),
        (None, random_text(90, 907)),
        (None, None),
    ]


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter[tuple]:
    return Counter(map(tuple, df.select(*columns).collect()))


def run_sql_spec(spec_name: str, data_dir: str, table: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
        return fetch_dicts(conn, spec_sql(spec_name))
