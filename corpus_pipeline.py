"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last return
a DataFrame with the `documents` schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.llm.corpus import read_corpus_table
from stakebook.llm.exact_dedup import drop_exact_duplicates
from stakebook.llm.jobs import (
    load_corpus_vocabulary,
    build_source_mixture,
    build_toxicity_model,
)
from stakebook.llm.packing import split_into_pieces, pack_pieces
from stakebook.llm.simhash import drop_near_duplicates
from stakebook.llm.toxicity import drop_toxic
from stakebook.storage.files import materialize_and_clean_up


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the `labels` table and drop the documents it flags."""
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of 3-word shingles, Hamming distance at most 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. An upsampled document has one row per copy."""
    return build_source_mixture(docs).documents()


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its pieces with their token IDs, checksum and position in a packed sequence."""
    return pack_pieces(split_into_pieces(docs, load_corpus_vocabulary())).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mix_sources),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
