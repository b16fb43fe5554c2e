"""Number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PLACEHOLDER = "n/a"


def _format_nullable(pattern: str, value: Column) -> Column:
    return F.when(value.isNull(), NULL_PLACEHOLDER).otherwise(
        F.format_string(pattern, value)
    )


def format_decimal(name: str, decimal_places: int) -> Column:
    """Format the named column with a fixed number of decimal places."""
    return _format_nullable(f"%.{decimal_places}f", F.col(name)).alias(name)


def percent(name: str) -> Column:
    """Format the named column, a fraction, as a percentage with two decimal places."""
    return _format_nullable("%.2f%%", F.col(name) * 100).alias(name)
