"""Aggregate functions for model fitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_sum(value: Column, digits: int = 12) -> Column:
    """Aggregate function: sum doubles with a result independent of row order and partitioning.

    Values are truncated to `digits` decimal places and summed as integers, so each magnitude must be below 10^(18 - digits).
    """
    scale = 10.0**digits
    return (
        F.sum((value * scale).cast("bigint").cast("decimal(20,0)")).cast("double")
        / scale
    )
