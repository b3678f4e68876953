"""Source data profiling: column statistics, invalid values, file audits and valuation distributions."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.dates import quarter_end
from stakebook.functions.keys import composite_key
from stakebook.functions.money import AMOUNT_TYPE
from stakebook.functions.parsing import string_literal, clean_text_sql
from stakebook.models.book import Book
from stakebook.models.staging import STAGED_SQL, with_matching_keys
from stakebook.operators.joins import lookup_join
from stakebook.session import run_concurrently
from stakebook.sources.csv_files import content_digest, is_accepted, parse_lines
from stakebook.sources.tables import read_table
from stakebook.storage.files import materialize
from stakebook.storage.targets import OPERATIONS
from stakebook.storage.warehouse import Warehouse

_ALWAYS_REQUIRED = [
    "fund_name",
    "transaction_type",
    "transaction_index",
    "transaction_date",
    "transaction_amount",
]
REQUIRED_COLUMNS = {
    "fund_extract": [*_ALWAYS_REQUIRED, "fund_size"],
    "company_extract": [*_ALWAYS_REQUIRED, "company_id"],
}

# Natural key of an event; not guaranteed to be unique. Fund events have no company_id.
EVENT_KEY = (
    "fund_name",
    "company_id",
    "transaction_type",
    "transaction_date",
    "transaction_index",
)

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14
# Limits the quantile rank error to 0.1% of the group's row count.
_QUANTILE_ACCURACY = 1000
# A double preserves cent precision for amounts below this threshold.
_MAX_EXACT_DOUBLE = 10**13


def profile_columns(raw: DataFrame, dataset: str) -> DataFrame:
    """Return one row per string column with null, blank and padded counts, max length and estimated cardinality."""
    profiles_sql = ", ".join(f"""struct(
            {string_literal(column)} AS column_name,
            count(*) AS row_count,
            count_if(`{column}` IS NULL) AS null_count,
            count_if(trim(`{column}`) = '') AS blank_count,
            count_if(trim(`{column}`) NOT IN ('', `{column}`)) AS padded_count,
            max(length(`{column}`)) AS max_length,
            hll_sketch_estimate(
                hll_sketch_agg(xxhash64(`{column}`), {_SKETCH_BITS}) FILTER (WHERE `{column}` IS NOT NULL)
            ) AS distinct_values
        )""" for column in raw.columns)
    profiled = raw.selectExpr(f"array({profiles_sql}) AS profiles")
    return profiled.select(F.lit(dataset).alias("dataset"), F.inline("profiles"))


def find_invalid_rows(raw: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return raw rows with missing or unparseable required values, listing those columns in `bad_columns`."""
    invalid_columns = (
        F.when(F.expr(STAGED_SQL[column]).isNull(), column) for column in required
    )
    flagged = raw.withColumn("bad_columns", F.concat_ws(",", *invalid_columns)).filter(
        F.col("bad_columns") != ""
    )
    return flagged.withColumn("bad_columns", F.split("bad_columns", ","))


def count_invalid_values(
    invalid_rows: DataFrame, required: Sequence[str], dataset: str
) -> DataFrame:
    """Count the occurrences of each invalid value per column in the output of `find_invalid_rows`."""
    unpivoted = invalid_rows.unpivot(
        "bad_columns", list(required), "column_name", "raw_value"
    )
    invalid_values = unpivoted.filter(
        F.array_contains("bad_columns", F.col("column_name"))
    )
    problem = F.when(F.expr(clean_text_sql("raw_value")).isNull(), "missing").otherwise(
        "unreadable"
    )
    grouped = invalid_values.groupBy(
        F.lit(dataset).alias("dataset"),
        "column_name",
        "raw_value",
        problem.alias("problem"),
    )
    return grouped.agg(F.count("*").alias("row_count"))


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status, loaded and rejected record counts, and the first file it duplicates, if any."""
    digest = F.when(F.col("csv_text") != "", content_digest())
    lines = parse_lines(files.withColumn("digest", digest), "file_name", "digest")
    by_file = lines.groupBy("file_id", "file_name", "status", "extract_kind", "digest")
    record_count = F.count_if(F.col("record_number") > 0)
    loaded_count = F.count_if(is_accepted())
    file_stats = materialize(
        by_file.agg(
            record_count.alias("record_count"), loaded_count.alias("loaded_count")
        )
    )

    originals = file_stats.groupBy("extract_kind", "digest").agg(
        F.min("file_id").alias("original")
    )
    is_duplicate = F.col("digest").isNotNull() & (F.col("original") < F.col("file_id"))
    return lookup_join(file_stats, originals, ["extract_kind", "digest"]).select(
        "file_id",
        "file_name",
        "status",
        "record_count",
        "loaded_count",
        (F.col("record_count") - F.col("loaded_count")).alias("rejected_count"),
        F.when(is_duplicate, F.col("original")).alias("repeat_of"),
    )


def valuation_distribution(valuations: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the valuation count and approximate `QUANTILES` per sector and quarter.

    Each task builds a partial sketch, so the merge cost does not grow with the size of a sector.
    """
    group_keys = ["sector", "quarter_end"]
    valid_valuations = valuations.dropna(
        subset=["company_id", "valuation_date", "valuation_amount"]
    )
    amounts = lookup_join(
        valid_valuations, companies.select("company_id", "sector"), ["company_id"]
    ).select(
        "sector",
        quarter_end("valuation_date").alias("quarter_end"),
        F.col("valuation_amount").alias("amount"),
        F.col("valuation_amount").cast("double").alias("estimate"),
    )
    group_stats = amounts.groupBy(*group_keys).agg(
        F.count("*").alias("valuation_count"),
        F.percentile_approx(
            "estimate", list(QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    estimates = group_stats.select(
        *group_keys,
        "valuation_count",
        F.posexplode("estimates").alias("position", "estimate"),
    )

    # The sketch uses doubles, which lose precision on rare, very large amounts. Join back to recover the exact values.
    large_amounts = amounts.filter(F.abs("amount") >= _MAX_EXACT_DOUBLE)
    exact_amounts = large_amounts.groupBy(*group_keys, "estimate").agg(
        F.max("amount").alias("amount")
    )
    amount = F.coalesce("amount", F.col("estimate").try_cast(AMOUNT_TYPE))
    quantiles = (
        F.max(F.when(F.col("position") == i, amount)).alias(name)
        for i, name in enumerate(QUANTILES)
    )
    return (
        lookup_join(estimates, exact_amounts, [*group_keys, "estimate"], "left")
        .groupBy(*group_keys, "valuation_count")
        .agg(*quantiles)
    )


def event_surrogate_keys(events: DataFrame, entity: str) -> DataFrame:
    """Return the hash key, row count and distinct amount count for each `EVENT_KEY` in the staged events."""
    key_columns = [column for column in EVENT_KEY if column in events.columns]
    grouped = with_matching_keys(events).groupBy(*key_columns)
    return grouped.agg(
        F.count("*").alias("rows"),
        F.count_distinct("transaction_amount").alias("amounts"),
    ).select(
        F.lit(entity).alias("entity"),
        composite_key(*key_columns).alias("event_key"),
        *(
            (
                column
                if column in key_columns
                else F.lit(None).cast("string").alias(column)
            )
            for column in EVENT_KEY
        ),
        F.col("rows").alias("row_count"),
        F.col("amounts").alias("distinct_amounts"),
    )


def run_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both raw extracts."""
    profiles = (
        profile_columns(read_table(spark, data_dir, table), table)
        for table in REQUIRED_COLUMNS
    )
    return reduce(DataFrame.unionByName, profiles)


def run_unreadable_values(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine extract rows with invalid required values, and summarize those values for the data provider."""
    warehouse = warehouse or Warehouse.sandbox(spark)

    def quarantine(table: str, required: Sequence[str]) -> DataFrame:
        invalid_rows = find_invalid_rows(read_table(spark, data_dir, table), required)
        return count_invalid_values(
            warehouse.publish_table(OPERATIONS, f"{table}_quarantine", invalid_rows),
            required,
            table,
        )

    counts = run_concurrently(
        spark, *(partial(quarantine, *extract) for extract in REQUIRED_COLUMNS.items())
    )
    return reduce(DataFrame.unionByName, counts)


def run_extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every delivered extract file."""
    return audit_files(read_table(spark, data_dir, "extract_files"))


def run_valuation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of company valuations as a baseline for range checks."""
    book = Book.open(spark, data_dir)
    return valuation_distribution(book.valuations, book.companies)


def run_event_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic surrogate keys for the events in both extracts, with row counts to expose duplicates."""
    book = Book.open(spark, data_dir)
    return event_surrogate_keys(book.fund_events, "fund").union(
        event_surrogate_keys(book.company_events, "company")
    )
