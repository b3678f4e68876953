"""Fuzzy matching for fund names in the company extract that match no known fund."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.keys import surrogate_key
from stakebook.models.book import Book
from stakebook.models.fund_nav import FUND_KEY, filter_named_funds
from stakebook.models.staging import with_matching_keys
from stakebook.operators.edit_distance import edit_distance_join
from stakebook.storage.files import materialize


def match_orphan_funds(
    company_events: DataFrame, funds: DataFrame, max_edits: int = 1
) -> DataFrame:
    """Return each unknown fund name with its row count and the alphabetically first known name within `max_edits`."""
    fund_row_counts = (
        filter_named_funds(with_matching_keys(company_events))
        .groupBy(*FUND_KEY)
        .agg(F.count("*").alias("row_count"))
    )
    orphans = materialize(fund_row_counts.join(funds, FUND_KEY, "anti"))
    candidates = edit_distance_join(orphans, funds, "fund_name", max_edits).groupBy(
        F.col("left").alias("fund_name")
    )
    suggestions = candidates.agg(
        F.count("*").alias("candidate_count"), F.min("right").alias("suggested_name")
    )
    matched = orphans.join(suggestions, FUND_KEY, "left").fillna({"candidate_count": 0})
    return matched.withColumn("suggested_key", surrogate_key("suggested_name"))


def run_match_orphan_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each misspelt fund name in the company extract."""
    book = Book.open(spark, data_dir)
    return match_orphan_funds(book.company_events, book.funds)
