"""Join operators for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

# `salted_join` salts at most this many keys, which bounds the broadcast size. Any remaining key accounts for less
# than 1 / MAX_SALTED_KEYS of the output, and is joined without salting.
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 20_000

# The partitioning column of salted rows. A window that also partitions by it needs no extra shuffle.
# Rows stored bucketed by this column retain it, and are reshuffled only if their salt bucket changes.
SALT_BUCKET = "_slot"


def lookup_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed, to `other`, which has few rows per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts `other` if it is small, and otherwise splits a hot key across tasks.
    It only splits when both sides are shuffled for the join itself, which is not the case for a side just aggregated
    by the same keys. Null-safe equality uses different join key expressions and so forces that shuffle, unless a side
    comes directly from another `lookup_join` on the same keys. Use `salted_join` in that case.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    if where is not None:
        condition &= where
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def null_safe_join_condition_sql(
    schema: StructType, keys: Sequence[str], base: str, other: str
) -> str:
    """Build a null-safe join condition on `keys`. `base` and `other` are format strings for each side's column names.

    Dates are compared with `datediff`, so the join shuffles only by the non-date keys. Each time series then stays in
    one partition, where its repeated names compress well. A row is compared with at most one row per day in its series.
    """
    date_keys = [key for key in keys if schema[key].dataType == DateType()]

    def build_key_condition(key: str) -> str:
        left, right = base.format(key), other.format(key)
        if key in date_keys and len(date_keys) < len(keys):
            return f"coalesce(datediff({left}, {right}) = 0, {left} IS NULL AND {right} IS NULL)"
        return f"{left} <=> {right}"

    return " AND ".join(map(build_key_condition, keys))


def lookup_join_by_date(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join`, but keep each time series in one partition. See `null_safe_join_condition_sql`."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        null_safe_join_condition_sql(rows.schema, keys, "`{}`", "`_other_{}`")
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def flag_exists(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column `name` for whether the row's keys exist in `other`. Duplicates there cause no fan-out."""
    existing_keys = other.select(*keys).distinct().withColumn(name, F.lit(True))
    return lookup_join(rows, existing_keys, keys, "left").withColumn(
        name, F.col(name).isNotNull()
    )


def join_periods(
    rows: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    day: Column,
    first: str,
    last: str,
    how: str = "inner",
) -> DataFrame:
    """Range join `rows` to `periods` on `keys`, where `day` is between `first` and `last`, inclusive.

    The year is added to the join key, which avoids comparisons with periods in other years and distributes a
    hot key's rows by year.
    """
    periods_by_year = periods.withColumn(
        "_year", F.explode(F.sequence(F.year(first), F.year(last)))
    )
    in_period = day.between(F.col(first), F.col(last))
    return lookup_join(
        rows.withColumn("_year", F.year(day)),
        periods_by_year,
        [*keys, "_year"],
        how,
        in_period,
    ).drop("_year")


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    size_estimates: DataFrame,
    where: Column | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    together: Sequence[str] = (),
) -> DataFrame:
    """Run an inner `lookup_join`, salted by output size. `size_estimates` holds the estimated `output_rows` per key.

    AQE sizes tasks by their input, so a key with high fan-out would run on only a few of them. Here that key's rows
    are distributed over salts in proportion to its output, and its rows in `other` are replicated to each salt.
    If `together` lists columns, a key's rows with equal values in them share a salt, and the result has `SALT_BUCKET`.
    """
    salted_inputs = _salt_join_inputs(
        rows, other, keys, size_estimates, rows_per_salt, together
    )
    if not together:
        return lookup_join(*salted_inputs, [*keys, "_salt"], where=where).drop("_salt")
    salted, replicated = (
        _repartition_by_salt_bucket(side, keys) for side in salted_inputs
    )
    joined = salted.join(replicated.drop(*keys).hint("shuffle_hash"), SALT_BUCKET)
    return joined if where is None else joined.filter(where)


def salted_lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    size_estimates: DataFrame,
    together: Sequence[str] = (),
) -> DataFrame:
    """Join like `salted_join`, but shuffle by only the first of `keys`. `other` must have at most one row per key.

    Both sides are unioned and sorted with each key's lookup row first. A window then copies its columns to the rest.
    """
    partition_keys = keys[:1]
    # Reference every column so that an aggregate shared by `size_estimates` and `other` is computed only once.
    column_counts = map(F.count, size_estimates.drop(*keys, "output_rows").columns)
    key_sizes = size_estimates.groupBy(*partition_keys).agg(
        F.sum("output_rows").alias("output_rows"), *column_counts
    )
    lookup_rows = other.select(
        *keys, F.struct(*other.drop(*keys).columns).alias("_partner")
    )
    salted, replicated = _salt_join_inputs(
        rows, lookup_rows, partition_keys, key_sizes, ROWS_PER_SALT, together
    )
    if SALT_BUCKET in rows.columns:
        combined = _repartition_by_salt_bucket(salted, partition_keys).unionByName(
            _repartition_by_salt_bucket(replicated, partition_keys),
            allowMissingColumns=True,
        )
    else:
        combined = salted.unionByName(replicated, allowMissingColumns=True)
        combined = repartition_by_keys(
            combined.withColumn(SALT_BUCKET, F.xxhash64(*partition_keys, "_salt")),
            [SALT_BUCKET],
        )

    is_input_row = F.col("_partner").isNull()
    lookup_window = (
        Window.partitionBy(SALT_BUCKET, *keys)
        .orderBy(is_input_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_lookup = combined.withColumn("_found", F.first("_partner").over(lookup_window))
    input_columns = rows.drop(SALT_BUCKET).columns
    matched = with_lookup.filter(
        F.when(is_input_row, F.col("_found")).isNotNull()
    ).select(*input_columns, "_found.*", SALT_BUCKET)
    return matched if together else matched.drop(SALT_BUCKET)


def compute_salt_bucket(keys: Sequence[str], salt: Column) -> Column:
    """Build a row's `SALT_BUCKET`. It hashes like the keys followed by the salt, so both give the same partitioning."""
    return F.struct(*keys, salt.alias("_salt"))


def get_salt_bucket_columns(rows: DataFrame) -> list[str]:
    """Return `[SALT_BUCKET]` if the column is present, otherwise an empty list."""
    return [SALT_BUCKET] if SALT_BUCKET in rows.columns else []


def _repartition_by_salt_bucket(salted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partition the rows by `SALT_BUCKET`, which replaces the `_salt` column."""
    salt_bucket = compute_salt_bucket(keys, F.col("_salt"))
    # Make every field nullable to match a stored salt bucket. Mismatched types would make a join shuffle again.
    salt_bucket = salt_bucket.cast(salted.select(*keys, "_salt").schema.toNullable())
    if SALT_BUCKET not in salted.columns:
        return repartition_by_keys(
            salted.withColumn(SALT_BUCKET, salt_bucket).drop("_salt"), [SALT_BUCKET]
        )
    is_same_bucket = F.col(SALT_BUCKET) == salt_bucket
    # Spark unions co-partitioned inputs partition by partition, which preserves their partitioning.
    return (
        salted.filter(is_same_bucket)
        .drop("_salt")
        .unionByName(
            _repartition_by_salt_bucket(
                salted.filter(~is_same_bucket).drop(SALT_BUCKET), keys
            )
        )
    )


def _salt_join_inputs(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    size_estimates: DataFrame,
    rows_per_salt: int,
    together: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Assign a `_salt` to each row of `rows`, and replicate each row of `other` for every salt of its key."""
    required_salts = F.least(
        F.ceil(F.col("output_rows") / rows_per_salt),
        F.lit(16 * get_shuffle_partitions(rows)),
    )
    # Ordering by all columns breaks ties, and lets Spark reuse an aggregate shared by `size_estimates` and `other`.
    skewed_keys = size_estimates.filter(F.col("output_rows") > rows_per_salt).orderBy(
        F.desc("output_rows"), *size_estimates.columns
    )
    salted_keys = F.broadcast(
        skewed_keys.limit(MAX_SALTED_KEYS).select(*keys, required_salts.alias("_salts"))
    )

    num_salts = F.coalesce("_salts", F.lit(1))
    salt = F.pmod(F.xxhash64(*(together or rows.columns)), num_salts)
    salted = lookup_join(rows, salted_keys, keys, "left").withColumn("_salt", salt)
    replicated = lookup_join(other, salted_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.drop("_salts"), replicated.drop("_salts")


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, so that grouping by these and any additional columns needs no further shuffle.

    Co-locating rows with the same names makes the shuffle data compress very well. The partition count is fixed,
    because AQE would coalesce by compressed size and give a task more rows than fit in its memory.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys) if keys else rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
