"""Helpers for building dimension tables and looking up surrogate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakebook.functions.keys import UNKNOWN_KEY, coalesce_unknown_key
from stakebook.operators.joins import lookup_join


def deduplicate_by_natural_key(
    df: DataFrame, natural_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per non-null natural key, taking the maximum of each attribute independently.

    The result is unaffected by row order or duplicates, so it can be updated incrementally.
    """
    grouped = df.filter(F.col(natural_key).isNotNull()).groupBy(natural_key)
    return grouped.agg(*(F.max(attribute).alias(attribute) for attribute in attributes))


def append_literal_row(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Append one row containing `values`, with typed nulls in the remaining columns."""
    literals = (F.lit(value).alias(column) for column, value in values.items())
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(*literals),
        allowMissingColumns=True,
    )


def exclude_unknown_member(dimension: DataFrame, surrogate_key: str) -> DataFrame:
    """Return the dimension without its unknown member."""
    return dimension.filter(F.col(surrogate_key) != UNKNOWN_KEY)


def lookup_surrogate_key(
    df: DataFrame, dimension: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Add `surrogate_key` by joining to the dimension on `natural_key`. Unmatched rows get the unknown member's key."""
    members = exclude_unknown_member(dimension, surrogate_key).select(
        natural_key, surrogate_key
    )
    return lookup_join(df, members, [natural_key], "left").withColumn(
        surrogate_key, coalesce_unknown_key(F.col(surrogate_key))
    )


def dimension_sort_order(surrogate_key: str, natural_key: str) -> list[Column]:
    """Return a dimension's display order: the unknown member first, then the rest by natural key."""
    return [F.col(surrogate_key) != UNKNOWN_KEY, F.col(natural_key)]
