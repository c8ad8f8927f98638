"""String formatting for numbers and arrays."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_double(value: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, such as ``8.0``, ``2.5E-4`` or ``1.25E7``.

    Casting to string gives this format, but before Java 19 it emits extra digits for some values (2e23 becomes
    ``1.9999999999999998E23``). No two decimals of up to 15 digits parse to the same normal double, so results that
    short are correct. All other values are reformatted with the Jackson library bundled with Spark.
    """
    cast_value = value.cast("string")
    needs_reformat = (F.length(F.substring_index(cast_value, "E", 1)) > 16) | (
        F.abs(value) < sys.float_info.min
    )
    formatter = F.lit("com.fasterxml.jackson.core.io.NumberOutput")
    return F.when(
        needs_reformat, F.java_method(formatter, F.lit("toString"), value, F.lit(True))
    ).otherwise(cast_value)


def join_integers(values: str | Column, separator: str = ",") -> Column:
    """Join an integer array into a delimited string, preserving order."""
    column = F.col(values) if isinstance(values, str) else values
    return F.array_join(column.cast("array<string>"), separator)
