"""Strict field splitting and type casting for individual CSV lines.

Spark's CSV parser repairs broken quoting and accepts ``inf`` or non-ASCII digits as numbers, so
malformed lines would go undetected. The patterns here use possessive quantifiers, so a line of any
length is matched in a single pass.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)

from panelcast.functions.numeric import finite_or_null

# Strings that are parsed as null.
NULL_TOKENS = ["", "NA", "NaN"]

FIELD_PATTERN = r'(?: *+"(?:[^"]++|"")*+" *+|[^",]*+)'
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column, n_fields: int) -> Column:
    """Split a line into fields, preserving quotes. Return null unless it has ``n_fields`` fields and valid quoting."""
    is_well_formed = line.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),")
    )
    return when(
        is_well_formed,
        when(line.contains('"'), quoted_fields).otherwise(split(line, ",")),
    )


def unquote_field(field: Column) -> Column:
    """Strip a field's quotes and surrounding spaces. Return null if the result is a null token."""
    trimmed = trim(field)
    unquoted = trim(
        replace(trimmed.substr(lit(2), length(trimmed) - 2), lit('""'), lit('"'))
    )
    text = when(trimmed.startswith('"'), unquoted).otherwise(trimmed)
    return when(~text.isin(NULL_TOKENS), text)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse text as a ``string``, ``int``, ``bigint`` or finite ``double``. Return null if it is invalid."""
    if data_type == "string":
        return text
    if data_type == "double":
        return finite_or_null(
            when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))
        )
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
