"""Column names as they come from files, with spaces, dots and other punctuation."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """The name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """The column of exactly this name; a dot does not reach into a struct."""
    return col(quote_identifier(name))
