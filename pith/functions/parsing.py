"""Column expressions for parsing vertex and edge lines.

Every expression returns null for unparseable text, regardless of the session's ANSI mode, so
callers decide whether a malformed line fails the job or is quarantined.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    replace,
    substring_index,
    trim,
    when,
)

_INTEGER = r"^[+-]?[0-9]+\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long names.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_FIRST_TWO_FIELDS = rf"^{_FIELD}(?:\z|,{_FIELD}(?:,|\z))"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null on whitespace or overflow."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_plain_field(line: Column, position: int) -> Column:
    """Extract comma-separated field 1 or 2; empty if missing. Quotes are treated as literals."""
    prefix = substring_index(concat(line, lit(",")), ",", position)
    return substring_index(prefix, ",", -1)


def parse_plain_id(line: Column, position: int) -> Column:
    """Parse the vertex id in comma-separated field 1 or 2."""
    return parse_integer(parse_plain_field(line, position))


def parse_plain_name(line: Column) -> Column:
    """Extract field 2 verbatim. Trailing empty fields are ignored, so ``7,`` yields null."""
    return when(line.rlike(",[^,]"), parse_plain_field(line, 2))


def has_valid_quoting(line: Column) -> Column:
    """Return whether each opening quote in the first two fields closes at the end of its field."""
    return line.rlike(_FIRST_TWO_FIELDS)


def parse_quoted_field(line: Column, position: int) -> Column:
    """Extract and unquote field 1 or 2 of a validly quoted line; empty if the field is missing."""
    field = regexp_extract(line, _FIRST_TWO_FIELDS, position)
    inner_text = field.substr(lit(2), length(field) - 2)
    unescaped = replace(inner_text, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_quoted_id(line: Column, position: int) -> Column:
    """Parse the vertex id in field 1 or 2, which may be quoted and padded with spaces."""
    return parse_integer(trim(parse_quoted_field(line, position)))
