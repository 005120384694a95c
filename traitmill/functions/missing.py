"""Predicates for detecting missing values."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from traitmill.functions.names import column, quote_identifier

# Strings containing any of these substrings (case-sensitive) are treated as missing.
PLACEHOLDERS = ("Unknown", "N/A")

MISSING_KINDS = ("null", "nan", "empty", "placeholder")


def missing_conditions(
    field: StructField, placeholders: Sequence[str] = PLACEHOLDERS
) -> dict[str, Column]:
    """Return a predicate for each kind of missing value that applies to the field's data type."""
    name = quote_identifier(field.name)
    conditions = {"null": expr(f"{name} IS NULL")}
    if isinstance(field.dataType, (DoubleType, FloatType)):
        conditions["nan"] = expr(f"isnan({name})")
    elif isinstance(field.dataType, StringType):
        conditions["nan"] = expr(
            f"octet_length(trim({name})) = 3 AND trim({name}) RLIKE '(?i)nan'"
        )
        conditions["empty"] = expr(f"{name} = ''")
        if placeholders:
            conditions["placeholder"] = reduce(
                or_, map(column(field.name).contains, placeholders)
            )
    return conditions


def is_missing(
    field: StructField, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Check whether the value is null, NaN, empty or a placeholder. Never evaluates to null."""
    return reduce(or_, missing_conditions(field, placeholders).values())


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all given columns are non-null. NaN and placeholders count as non-null."""
    return expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
        or "true"
    )
