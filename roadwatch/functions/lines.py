"""Validation and parsing of raw report lines.

A line is a valid position report when its whole text matches

    ^[+-]?[0-9]+(,[+-]?[0-9]+){7}(,.*)?$

with ASCII digits only and the dot matching any character, and each of the
first eight fields fits a 32-bit signed integer. Fields after the eighth are
ignored. Java regular expressions let ``$`` match before a final line
terminator and keep ``.`` off line terminators, so the pattern below uses
DOTALL and ``\\z`` to match the rule exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_COLUMNS

LINE_PATTERN = r"(?s)^[+-]?[0-9]+(,[+-]?[0-9]+){7}(,.*)?\z"
FIELD_PATTERN = r"^[+-]?[0-9]+\z"


def line_fields(line: Column) -> Column:
    """The first eight comma-separated fields, then the rest of the line as a ninth."""
    return F.split(line, ",", 9)


def field_ints(line: Column) -> list[Column]:
    """The first eight fields as ints; null where a field is not a 32-bit integer."""
    fields = line_fields(line)
    return [F.get(fields, i).try_cast("int") for i in range(8)]


def is_valid_line(line: Column) -> Column:
    """True when the line is a well-formed position report (never null)."""
    ints = field_ints(line)
    all_fit = ints[0].isNotNull()
    for value in ints[1:]:
        all_fit = all_fit & value.isNotNull()
    return F.coalesce(line.rlike(LINE_PATTERN) & all_fit, F.lit(False))


def parsed_report(line: Column) -> list[Column]:
    """The eight report columns of a valid line, named as in the report schema."""
    return [value.alias(name) for value, name in zip(field_ints(line), REPORT_COLUMNS)]


def invalid_reason(line: Column) -> Column:
    """A short description of the first defect of a line; null for a valid line."""
    fields = line_fields(line)
    first8 = F.slice(fields, 1, 8)
    bad_syntax = F.array_position(F.transform(first8, lambda f: f.rlike(FIELD_PATTERN)), False)
    out_of_range = F.array_position(F.transform(first8, lambda f: f.try_cast("int").isNull()), True)
    return (
        F.when(is_valid_line(line), F.lit(None).cast("string"))
        .when(line.isNull(), F.lit("null line"))
        .when(line == "", F.lit("empty line"))
        .when(line.rlike(r"^\s*\z"), F.lit("blank line"))
        .when(F.size(fields) < 8, F.format_string("%d fields, need 8", F.size(fields)))
        .when(bad_syntax > 0, F.format_string("field %d is not an integer", bad_syntax))
        .when(out_of_range > 0, F.format_string("field %d is outside the 32-bit range", out_of_range))
        .otherwise(F.lit("malformed line"))
    )
