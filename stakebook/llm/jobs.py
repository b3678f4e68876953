"""Corpus job entry points. Each applies one operator with its production settings to a full table in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.llm.corpus import read_corpus_table
from stakebook.llm.exact_dedup import exact_duplicates
from stakebook.llm.mixing import Mixture, assign_cyclic_weights
from stakebook.llm.neighbours import find_nearest_neighbours
from stakebook.llm.packing import split_into_pieces, pack_pieces
from stakebook.llm.pii import PiiDetector
from stakebook.llm.pii_candidates import KINDS
from stakebook.llm.pii_examples import generate_synthetic_examples
from stakebook.llm.simhash import find_near_duplicates
from stakebook.llm.substring_dedup import remove_repeated_substrings
from stakebook.llm.subword_model import SubwordModel
from stakebook.llm.token_store import read_token_store, write_token_store
from stakebook.llm.tokenizing import Vocabulary
from stakebook.llm.toxicity import THRESHOLD, toxicity_score, train_toxicity
from stakebook.llm.warc import (
    normalize_archives,
    extract_page_id,
    read_records,
    write_archives,
)
from stakebook.settings import Settings
from stakebook.storage.files import create_scratch_dir, scratch_scope

SOURCE_WEIGHTS = (5, 2, 1)


def load_corpus_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary used to encode the corpus."""
    return Vocabulary.from_file("word_bpe_49k.json", end_id=2, folder=folder)


def build_source_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture the same size as `docs`, assigning `SOURCE_WEIGHTS` to sources round-robin."""
    return Mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def held_out() -> Column:
    """Return whether a document is in the toxicity model's test split (one third of documents)."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def build_toxicity_model(docs: DataFrame, data_dir: str) -> SubwordModel:
    """Train the toxicity model on `docs`, excluding held-out labels."""
    return train_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~held_out()),
    )


def run_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, then read back each one's offset, token count and checksum."""
    store_path = create_scratch_dir(spark)
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        store_path,
        load_corpus_vocabulary(),
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding and report the measured recall."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    result = find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0)
    )
    return result.neighbours.withColumns(
        {"window": F.lit(result.window), "sample_recall": F.lit(result.recall)}
    )


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = toxicity_score(build_toxicity_model(docs, data_dir))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with per-kind counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = PiiDetector.fit(generate_synthetic_examples(spark)).find(
        read_corpus_table(spark, data_dir, "documents")
    )
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.base)
    ).select(
        "doc_id",
        *map(count_base_spans, KINDS),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much substring deduplication removes from each document, with a digest of the remaining text."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    pieces = split_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), load_corpus_vocabulary()
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_key"
    )


def run_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture."""
    return build_source_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).decisions()


def run_web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalize them, then read back each record by offset and summarize it."""
    pages = read_corpus_table(spark, data_dir, "pages")
    normalized_dir = create_scratch_dir(spark)
    with scratch_scope():
        archives = write_archives(
            pages,
            create_scratch_dir(spark),
            captured_at=f"{Settings().run_date}T00:00:00Z",
        )
        first_failure = (
            normalize_archives(archives, normalized_dir)
            .filter("error IS NOT NULL")
            .first()
        )
    if first_failure:
        raise OSError(
            f"{first_failure.source} was not read back whole: {first_failure.error}"
        )

    # A revisit record has no payload; its headers declare the size and digest of the original.
    is_response = F.col("record_type") == "response"
    declared_size = F.regexp_extract(
        "http_headers", "Content-Length: ([0-9]+)", 1
    ).cast("long")
    declared_digest = F.substring_index("payload_digest", ":", -1)
    return read_records(spark, normalized_dir).select(
        extract_page_id("record_id").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )
