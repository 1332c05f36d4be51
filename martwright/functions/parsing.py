"""Parse staged text into integers, decimals and dates.

Blank (null or empty) and unparseable text both become null, regardless of the session's ANSI, time
zone and parser settings. Expressions are built as SQL strings because jobs apply them to dozens of
columns at once and each `Column` operation is a call into the JVM.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType

from martwright.model.spec import SourceColumn

# Accepted formats. Spark's casts alone would also accept tabs, non-ASCII digits and ISO dates.
_INTEGER = r"\A *[+-]?[0-9]++ *\z"
_MANTISSA = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_DECIMAL = _MANTISSA + r" *\z"
_SCIENTIFIC_DECIMAL = _MANTISSA + r"[eE][+-]?[0-9]++ *\z"
_MONTH_DAY_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def _integer_sql(column_sql: str) -> str:
    return f"CASE WHEN {column_sql} RLIKE r'{_INTEGER}' THEN try_cast({column_sql} AS int) END"


def _decimal_sql(column_sql: str, target_type: DecimalType) -> str:
    """Return SQL that casts text directly to a decimal, rounding half away from zero.

    The double cast only checks the magnitude of values in scientific notation, so that
    `1e-999999999` is never expanded.
    """
    decimal_cast = f"try_cast({column_sql} AS {target_type.simpleString()})"
    magnitude = f"abs(try_cast({column_sql} AS double))"
    return f"""CASE
        WHEN {column_sql} RLIKE r'{_PLAIN_DECIMAL}' THEN {decimal_cast}
        WHEN NOT {column_sql} RLIKE r'{_SCIENTIFIC_DECIMAL}' THEN NULL
        WHEN {magnitude} < 1e-{target_type.scale + 1} THEN CAST(0 AS {target_type.simpleString()})
        WHEN {magnitude} < 1e{target_type.precision + 1} THEN {decimal_cast}
    END"""


def _date_sql(column_sql: str) -> str:
    iso_date = f"concat(substr({column_sql}, -4), '-', replace(substring_index({column_sql}, '/', 2), '/', '-'))"
    return f"CASE WHEN {column_sql} RLIKE r'{_MONTH_DAY_YEAR}' THEN try_cast({iso_date} AS date) END"


def value_sql(source: SourceColumn) -> str:
    """Return SQL that parses the column to its target type. Strings only have '' set to null."""
    column_sql = f"`{source.name}`"
    match source.type:
        case StringType():
            return f"CASE WHEN {column_sql} <> '' THEN {column_sql} END"
        case IntegerType():
            return _integer_sql(column_sql)
        case DecimalType():
            return _decimal_sql(column_sql, source.type)
        case DateType():
            return _date_sql(column_sql)
    raise TypeError(
        f"{source.name}: text cannot be read as {source.type.simpleString()}"
    )


def unreadable_sql(source: SourceColumn) -> str:
    """Return a SQL predicate for non-blank values that cannot be parsed as the target type."""
    return f"(`{source.name}` <> '' AND {value_sql(source)} IS NULL)"


def stored_length_sql(source: SourceColumn) -> str:
    """Return SQL for the length used in limit checks: code points, excluding trailing spaces."""
    return f"length(rtrim(`{source.name}`))"


def too_long_sql(source: SourceColumn) -> str:
    """Return a SQL predicate for values that exceed the column's length limit.

    Checking the byte length first avoids counting characters for most values.
    """
    limit = source.limit
    return f"(octet_length(`{source.name}`) > {limit} AND {stored_length_sql(source)} > {limit})"


def value(source: SourceColumn) -> Column:
    """Parse the column to its target type, keeping its name."""
    return expr(f"{value_sql(source)} AS `{source.name}`")


def values(sources: Iterable[SourceColumn]) -> list[Column]:
    return [value(source) for source in sources]


def all_values_present(sources: Iterable[SourceColumn]) -> Column:
    """Return true where all of the columns are non-blank and parseable; never null."""
    conditions = [
        (
            f"`{source.name}` IS NOT NULL AND `{source.name}` <> ''"
            if source.is_text
            else f"{value_sql(source)} IS NOT NULL"
        )
        for source in sources
    ]
    return expr(" AND ".join(conditions) or "true")
