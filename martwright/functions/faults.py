"""Validate record values against the types and length limits of their target columns."""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import expr

from martwright.functions.parsing import too_long_sql, unreadable_sql
from martwright.model.spec import SourceColumn

UNREADABLE = "unreadable"
TOO_LONG = "too_long"


def _validation_checks(
    sources: Iterable[SourceColumn],
) -> Iterator[tuple[str, str, str]]:
    """Yield (column name, error type, SQL failure condition) for each applicable check."""
    for source in sources:
        if not source.is_text:
            yield source.name, UNREADABLE, unreadable_sql(source)
        elif source.limit:
            yield source.name, TOO_LONG, too_long_sql(source)


def has_validation_error(sources: Iterable[SourceColumn]) -> Column:
    """Return true where any of the columns is unparseable or too long; never null."""
    return expr(
        f"({' OR '.join(condition for _, _, condition in _validation_checks(sources))}) IS TRUE"
    )


def invalid_column_names(sources: Iterable[SourceColumn], error_type: str) -> Column:
    """Return the comma-separated names of columns with the given error type, or '' if none."""
    name_exprs = [
        f"if({condition}, '{name}', NULL)"
        for name, check_type, condition in _validation_checks(sources)
        if check_type == error_type
    ]
    return expr(f"concat_ws(',', {', '.join(name_exprs)})")


def validation_errors(sources: Iterable[SourceColumn]) -> Column:
    """Return an array with one (column_name, fault, value) struct per error in the record."""
    error_exprs = [
        f"if({condition}, struct('{name}' AS column_name, '{error_type}' AS fault, `{name}` AS value), NULL)"
        for name, error_type, condition in _validation_checks(sources)
    ]
    return expr(f"array_compact(array({', '.join(error_exprs)}))")
