"""Corpus table readers and column helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.operators.joins import lookup_join
from stakebook.sources.tables import table_path
from stakebook.storage.files import materialize, materialize_and_clean_up

# Word delimiters: space and the control characters from tab to carriage return.
WHITE_SPACE = " \t\n\v\f\r"

# Composite document key. The text hash distinguishes rows with duplicate or null ids.
DOCUMENT_KEY = ["doc_id", "text_key"]


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def coalesce_empty(column: str) -> Column:
    """Cast `column` to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, so that other input columns cannot collide with an operator's."""
    return docs.select(
        F.col("doc_id").cast("long"), coalesce_empty("text").alias("text")
    )


def text_key() -> Column:
    """Return the text hash used in `DOCUMENT_KEY`."""
    return F.xxhash64(coalesce_empty("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and `text`."""
    return select_texts(docs).select("doc_id", text_key().alias("text_key"), "text")


def filter_documents(
    docs: DataFrame, decision_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each retained `DOCUMENT_KEY`.

    `decision_fn` returns each row's `DOCUMENT_KEY` and a `kept` flag. Only the keys of dropped documents and of retained
    documents with duplicate rows are joined back. They are materialized first so that Spark knows their size and can
    avoid shuffling the text when they are small enough to broadcast.
    """

    def find_affected_keys() -> DataFrame:
        decisions = (
            decision_fn(docs)
            .groupBy(*DOCUMENT_KEY)
            .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        )
        return decisions.filter("NOT kept OR rows > 1").drop("rows")

    affected_keys = materialize_and_clean_up(docs.sparkSession, find_affected_keys)
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        text_key().alias("text_key"),
        F.struct("*").alias("row"),
    )
    unaffected_docs = lookup_join(keyed_docs, affected_keys, DOCUMENT_KEY, "anti")
    duplicate_docs = lookup_join(
        keyed_docs, materialize(affected_keys.filter("kept")), DOCUMENT_KEY, "semi"
    )
    return unaffected_docs.union(duplicate_docs.dropDuplicates(DOCUMENT_KEY)).select(
        "row.*"
    )
