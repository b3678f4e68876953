"""Parsers for spreadsheet text values.

The rules are SQL strings so that catalog views and DataFrames share one definition. Each takes a SQL
expression, usually a column name, and yields null for unparseable input instead of failing the job.
"""

NUMBER_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"
DAY_MONTH_YEAR_PATTERN = r"^ *[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} *\z"


def clean_text_sql(expr: str) -> str:
    """Return SQL that trims surrounding spaces and converts empty strings to null."""
    return f"nullif(trim({expr}), '')"


def normalize_code_sql(expr: str) -> str:
    """Return SQL that trims and uppercases a case-insensitive value."""
    return f"upper({clean_text_sql(expr)})"


def parse_number_sql(expr: str, decimal_type: str) -> str:
    """Return SQL that parses numbers like ' 1,250.75 ', rounding half away from zero. Exponents, brackets and NaN yield null."""
    cleaned = f"replace(replace({expr}, ',', ''), ' ', '')"
    return f"CASE WHEN {cleaned} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({cleaned} AS {decimal_type}) END"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a day/month/year date, with or without leading zeros.

    The parts are put in ISO order and cast, which is faster than format-based parsing and independent of time zones.
    """
    day = f"ltrim(substring_index({expr}, '/', 1))"
    month = f"substring_index(substring_index({expr}, '/', 2), '/', -1)"
    year = f"rtrim(substring_index({expr}, '/', -1))"
    iso_text = f"concat_ws('-', {year}, {month}, {day})"
    return f"CASE WHEN {expr} RLIKE r'{DAY_MONTH_YEAR_PATTERN}' THEN try_cast({iso_text} AS date) END"


def string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
