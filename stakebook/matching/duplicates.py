"""Duplicate company detection by exact and fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.models.book import Book
from stakebook.operators.components import connected_components
from stakebook.operators.edit_distance import find_similar_text_pairs
from stakebook.operators.joins import lookup_join
from stakebook.operators.pairs import (
    generate_linked_group_pairs,
    generate_within_group_pairs,
)
from stakebook.storage.files import materialize


def build_company_identity_groups(events: DataFrame) -> DataFrame:
    """Assign each company id to a group: the connected component of ids linked by shared names.

    Ids that share a name are linked to the smallest of them rather than pairwise, so common names stay cheap.
    """
    aliases = events.select(
        F.upper("company_id").alias("company_id"), F.upper("company_name").alias("name")
    )
    aliases = materialize(aliases.dropna(subset="company_id").distinct())
    min_ids = (
        aliases.dropna(subset="name")
        .groupBy("name")
        .agg(F.min("company_id").alias("first_id"))
    )
    roots = connected_components(
        lookup_join(aliases, min_ids, ["name"]), "company_id", "first_id"
    )

    ids = (
        aliases.select("company_id")
        .distinct()
        .join(roots.toDF("company_id", "root"), "company_id", "left")
    )
    grouped = ids.select(
        "company_id", F.coalesce("root", "company_id").alias("group_id")
    )
    group_sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    return lookup_join(grouped, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )


def similar_company_names(companies: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return all company pairs whose upper-cased names are within edit distance `max_edits`. No pair is missed.

    Distinct names are matched first and only then expanded to their ids.
    """
    names = materialize(
        companies.select("company_id", F.upper("company_name").alias("name")).dropna()
    )
    exact_matches = generate_within_group_pairs(names, "name", "company_id").withColumn(
        "edit_distance", F.lit(0)
    )
    similar_names = find_similar_text_pairs(
        names.select("name").distinct(), "name", max_edits
    )
    pairs = exact_matches.unionByName(
        generate_linked_group_pairs(names, "name", "company_id", similar_names)
    )

    pair_members = [
        F.struct(F.col(f"{side}_member").alias("id"), F.col(side).alias("name"))
        for side in ("left", "right")
    ]
    a = F.least(*pair_members)
    b = F.greatest(*pair_members)
    ordered_pairs = pairs.select(
        a["id"], b["id"], a["name"], b["name"], "edit_distance"
    )
    return ordered_pairs.toDF(
        "company_id_a", "company_id_b", "name_a", "name_b", "edit_distance"
    )


def run_company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the company ids that refer to the same company, across name and id changes."""
    return build_company_identity_groups(Book.open(spark, data_dir).company_events)


def run_similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates in the company dimension by name similarity."""
    return similar_company_names(Book.open(spark, data_dir).companies)
