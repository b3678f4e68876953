"""Impute missing company sectors with naive Bayes on company name tokens and the funds that hold the company."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakebook.functions.statistics import deterministic_sum
from stakebook.models.book import Book
from stakebook.models.dimensions import NOT_APPLICABLE
from stakebook.models.staging import with_matching_keys
from stakebook.models.valuations import RESIDUAL_COMPANY_ID
from stakebook.operators.joins import lookup_join, salted_join
from stakebook.session import run_concurrently
from stakebook.storage.files import materialize
from stakebook.storage.targets import OPERATIONS
from stakebook.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Companies whose key starts with one of these hex digits form the test set (3/16 of labelled companies).
TEST_KEY_DIGITS = ("0", "1", "2")
# Pseudo-count added to each feature, distributed across sectors according to their priors.
SMOOTHING = 4.0

_COMPANY_KEY = ["company_id"]
# Fixed-point scale for log-odds weights. Summing integers keeps the result independent of row order.
_VOTE_SCALE = 1e6


def impute_company_sector(companies: DataFrame, events: DataFrame) -> DataFrame:
    """Return each company's `split`, `known_sector`, `predicted_sector` and `confidence`."""
    labels, features = run_concurrently(
        companies.sparkSession,
        lambda: materialize(_build_labels(companies)),
        lambda: materialize(_extract_features(events)),
    )
    train_df = labels.filter(F.col("split") == "train").select(
        "company_id", F.col("known_sector").alias("sector")
    )
    sector_counts = train_df.groupBy("sector").count()
    train_size, majority_sector = sector_counts.agg(
        F.sum("count"), F.max(F.struct("count", "sector"))["sector"]
    ).first()
    priors = sector_counts.select(
        "sector", (F.col("count") / F.lit(train_size)).alias("prior")
    )

    # A feature only contributes to sectors it co-occurs with in training. Among the rest, the majority sector
    # scores highest, so it is the only fallback candidate a company needs.
    cooccurrences = (
        lookup_join(features, train_df, _COMPANY_KEY).groupBy("clue", "sector").count()
    )
    weight = (
        (F.log1p(F.col("count") / (SMOOTHING * F.col("prior"))) * _VOTE_SCALE)
        .cast("bigint")
        .alias("vote")
    )
    feature_weights = materialize(
        lookup_join(cooccurrences, priors, ["sector"]).select("clue", "sector", weight)
    )
    # Frequent tokens match many companies and many sectors, so salt the skewed join by the product of those counts.
    sectors_per_feature = feature_weights.groupBy("clue").agg(
        F.count("*").alias("sectors")
    )
    join_sizes = (
        features.groupBy("clue")
        .count()
        .join(sectors_per_feature, "clue")
        .selectExpr("clue", "count * sectors AS output_rows")
    )
    contributions = salted_join(features, feature_weights, ["clue"], join_sizes).drop(
        "clue"
    )
    fallback = labels.select(
        "company_id",
        F.lit(majority_sector).cast("string").alias("sector"),
        F.lit(0).alias("vote"),
    )
    candidates = contributions.unionByName(fallback).groupBy("company_id", "sector")
    lifts = candidates.agg((F.sum("vote") / _VOTE_SCALE).alias("lift"))
    return labels.join(
        _select_most_likely_sector(lookup_join(lifts, priors, ["sector"])),
        _COMPANY_KEY,
        "left",
    )


def compute_sector_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the test set's size (`companies`) and `accuracy`."""
    is_correct = (F.col("predicted_sector") == F.col("known_sector")).cast("int")
    test_df = predictions.filter(F.col("split") == "test")
    return test_df.agg(
        F.count("*").alias("companies"), F.avg(is_correct).alias("accuracy")
    )


def _build_labels(companies: DataFrame) -> DataFrame:
    known_sector = F.nullif("sector", F.lit(NOT_APPLICABLE))
    is_test = F.substring("company_key", 1, 1).isin(*TEST_KEY_DIGITS)
    split = (
        F.when(known_sector.isNull(), "missing")
        .when(is_test, "test")
        .otherwise("train")
    )
    non_residual = companies.filter(F.col("company_id") != RESIDUAL_COMPANY_ID)
    return non_residual.select(
        "company_id", split.alias("split"), known_sector.alias("known_sector")
    )


def _extract_features(events: DataFrame) -> DataFrame:
    """Return each company's distinct hashed features: tokens from all its names, and the funds that hold it."""
    mentions = (
        with_matching_keys(events)
        .select("company_id", "fund_name", "company_name")
        .distinct()
    )
    tokens = F.regexp_extract_all(
        F.upper(F.coalesce("company_name", F.lit(""))), F.lit(r"([\p{L}\p{N}]+)")
    )
    raw_features = F.array_append(tokens, F.concat(F.lit("held by "), "fund_name"))
    exploded = mentions.filter(F.col("company_id") != RESIDUAL_COMPANY_ID).select(
        "company_id", F.explode(raw_features).alias("text")
    )
    return (
        exploded.dropna()
        .select("company_id", F.xxhash64("text").alias("clue"))
        .distinct()
    )


def _select_most_likely_sector(candidates: DataFrame) -> DataFrame:
    """Return each company's top sector and its posterior. Non-candidate sectors contribute only their prior."""
    scored = candidates.withColumn("score", F.log("prior") + F.col("lift"))
    scored = scored.withColumn(
        "best", F.max("score").over(Window.partitionBy(*_COMPANY_KEY))
    )
    candidate_mass = deterministic_sum(F.exp(F.col("score") - F.col("best")))
    remaining_mass = F.greatest(
        1 - deterministic_sum(F.col("prior")), F.lit(0.0)
    ) * F.exp(-F.max("best"))
    return scored.groupBy(*_COMPANY_KEY).agg(
        F.max(F.struct("score", "sector"))["sector"].alias("predicted_sector"),
        (1 / (candidate_mass + remaining_mass)).alias("confidence"),
    )


def run_impute_company_sector(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict every company's sector and publish the test accuracy as `sector_model_accuracy`."""
    book = Book.open(spark, data_dir)
    warehouse = warehouse or Warehouse.sandbox(spark)
    predictions = materialize(
        impute_company_sector(book.companies, book.company_events)
    )
    accuracy = warehouse.publish_table(
        OPERATIONS, "sector_model_accuracy", compute_sector_accuracy(predictions)
    )
    logger.info("sector model on %d test companies: accuracy %s", *accuracy.first())
    return predictions
