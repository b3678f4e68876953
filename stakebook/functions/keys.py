"""Natural and surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakebook.settings import Settings

# Key and name of the unknown member, used when a dimension has no matching row.
UNKNOWN_KEY = "_UNKNOWN"
UNKNOWN_NAME = "UNKNOWN"


def natural_key(column: Column | str) -> Column:
    """Normalize a name or ID for use as a join key: trimmed, uppercased, and null if blank."""
    return F.upper(F.nullif(F.trim(column), F.lit("")))


def surrogate_key(natural_key_col: str) -> Column:
    """Return the MD5 hash of a natural key cast to string, or null if the key is null.

    It depends only on the natural key, so it is stable across rebuilds and facts can derive it without a dimension join.
    """
    return F.md5(F.col(natural_key_col).cast("string"))


def composite_key(*columns: str) -> Column:
    """Return the MD5 hash of the columns concatenated with '-', using '_null_' for nulls. Values are not escaped."""
    return F.md5(
        F.concat_ws(
            "-",
            *(
                F.coalesce(F.col(column).cast("string"), F.lit("_null_"))
                for column in columns
            )
        )
    )


def date_key(date_col: str, settings: Settings) -> Column:
    """Return the date dimension key for `date_col`, or null if it is outside the calendar range."""
    return F.when(
        F.col(date_col).between(settings.calendar_start, settings.calendar_end),
        surrogate_key(date_col),
    )


def coalesce_unknown_key(key: Column) -> Column:
    """Replace a null `key` with the unknown member's key."""
    return F.coalesce(key, F.lit(UNKNOWN_KEY))
