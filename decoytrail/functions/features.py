"""Column expressions for comparing nodes by feature set or attribute by attribute."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from decoytrail.schemas import ATTRIBUTES, INTEGER_ATTRIBUTES


def round_half_up(column: str) -> Column:
    """Round to the nearest 64-bit integer, with ties toward positive infinity. NaN and out-of-range values give null.

    Spark's built-in rounding maps -2.5 to -3, and ``floor(x + 0.5)`` is incorrect for values just below 0.5.
    """
    return F.expr(f"""CASE WHEN {column} >= {-2.0**63}D AND {column} < {2.0**63}D
                 THEN floor({column}) + int({column} - floor({column}) >= 0.5D) END""")


def value_set() -> Column:
    """Return a node's feature set as a sorted array of distinct values.

    The values are the seven integer attributes, the rounded ``stored_value`` and ``valuable_data`` as 0 or 1. They are
    not tagged with field names, so equal values are deduplicated and swapping two attributes gives the same set.
    """
    valuable_flag = F.expr("bigint(valuable_data)")
    rounded_value = F.coalesce(round_half_up("stored_value"), valuable_flag)
    return F.sort_array(
        F.array_distinct(F.array(*INTEGER_ATTRIBUTES, rounded_value, valuable_flag))
    )


def jaccard(intersection_size: str, union_size: str) -> Column:
    """Return the Jaccard similarity, or 0 if both sets are empty."""
    return F.expr(f"coalesce(try_divide({intersection_size}, {union_size}), 0D)")


def attributes(struct_col: str | None = None) -> Column:
    """Return the nine attributes as a struct, read from ``struct_col`` if given or from top-level columns otherwise."""
    return F.struct(
        *(f"{struct_col}.{name}" if struct_col else name for name in ATTRIBUTES)
    )


def differing_attributes(left: str, right: str) -> Column:
    """Return the comma-separated names of the attributes that differ between two structs. NaN equals NaN."""
    diff_exprs = ", ".join(
        f"IF({left}.{name} <=> {right}.{name}, NULL, '{name}')" for name in ATTRIBUTES
    )
    return F.expr(f"concat_ws(',', {diff_exprs})")
