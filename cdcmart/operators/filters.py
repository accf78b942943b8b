"""Row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_equal(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Rows whose ``column`` equals ``value``; all rows when the value is null or empty."""
    return df.filter(F.col(column) == F.lit(value)) if value else df
