"""Parse and format node text records, such as ``NodeObject(88,3,5120,1,700415,6,40,91000,2.50031E7,false)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoytrail.functions.text import format_double
from decoytrail.schemas import INTEGER_ATTRIBUTES, NODE_TYPES

# Record format: an id, seven integers, a decimal and a boolean. Numbers are unsigned and whitespace is not allowed.
LINE_PREFIX = "NodeObject("
LINE_PATTERN = r"\ANodeObject\((?:[0-9]++,){8}(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[Ee][+-]?[0-9]++)?,(?i:true|false)\)\z"

FIELDS_SQL = f"split(substring(line, {len(LINE_PREFIX) + 1}, length(line) - {len(LINE_PREFIX) + 1}), ',')"


class MalformedLineError(ValueError):
    """Raised in strict mode when a line is not a valid node record."""


def _get_malformed_reason() -> Column:
    """Return a column with the reason ``line`` is malformed, or null if it is valid."""
    integer_fields_sql = f"transform(slice({FIELDS_SQL}, 1, 8), (f, i) -> IF(i = 0, try_cast(f AS BIGINT), try_cast(f AS INT)))"
    return F.expr(
        f"""CASE WHEN line IS NULL OR line = '' THEN 'empty'
                 WHEN line NOT RLIKE r'{LINE_PATTERN}' THEN 'bad_format'
                 WHEN exists({integer_fields_sql}, number -> number IS NULL) THEN 'number_too_large' END"""
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the rows whose ``line`` is not a valid node record, with a ``reason`` column."""
    return lines.withColumn("reason", _get_malformed_reason()).filter(
        "reason IS NOT NULL"
    )


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``line`` into the ten node columns. Malformed lines are dropped, or raise an error if ``strict`` is set."""
    if strict and (
        malformed_row := find_malformed_lines(lines)
        .withColumn("line", F.left("line", F.lit(200)))
        .first()
    ):
        raise MalformedLineError(f"not a node record: {malformed_row.asDict()}")
    passthrough_columns = [name for name in lines.columns if name != "line"]
    cast_exprs = (
        f"try_cast(get(fields, {i}) AS {data_type}) AS {name}"
        for i, (name, data_type) in enumerate(NODE_TYPES.items())
    )
    return (
        lines.filter(_get_malformed_reason().isNull())
        .selectExpr(*passthrough_columns, f"{FIELDS_SQL} AS fields")
        .selectExpr(*passthrough_columns, *cast_exprs)
    )


def format_lines(nodes: DataFrame) -> DataFrame:
    """Format each node as ``(id, line)``. Negative and non-finite numbers are written but do not round-trip."""
    fields = F.concat_ws(
        ",",
        "id",
        *INTEGER_ATTRIBUTES,
        format_double(F.col("stored_value")),
        "valuable_data",
    )
    return nodes.select(
        "id", F.concat(F.lit(LINE_PREFIX), fields, F.lit(")")).alias("line")
    )
