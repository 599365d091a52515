"""Split one line of CSV text into fields.

Spark's CSV reader cannot distinguish a short line from one with a malformed value, and it converts empty fields to
null, so lines are parsed here. A field is quoted only if its first character is a double quote. Inside quotes, commas
are literal and a doubled quote is an escaped quote. Text after the closing quote is kept, and an unclosed quote
consumes the rest of the line.

A line never contains a line feed, so that character is safe to use as a temporary delimiter.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    split,
    when,
)

# Matches a field and its trailing comma. Possessive quantifiers keep matching linear on very long lines.
_FIELD_AND_COMMA_PATTERN = r'\G((?:"[^"]*+"?)*+[^,]*+),'

# Matches a quoted section. In a doubled quote, the first quote is kept and the second opens the next section.
_QUOTED_SECTION_PATTERN = r'(?:(?<=\n)|\G)"([^"]*+)(?:(")(?=")|"?)'


def split_fields(line: Column) -> Column:
    """Split ``line`` into an array of strings without trimming. An empty line gives an empty array."""
    unquoted = regexp_replace(_mark_separators(line), _QUOTED_SECTION_PATTERN, "$1$2")
    return (
        when(line == "", array().cast("array<string>"))
        .when(line.contains('"'), split(unquoted, "\n"))
        .otherwise(split(line, ","))
    )


def count_fields(line: Column, separator: str = ",") -> Column:
    """Count the fields that :func:`split_fields` would return, without building the array."""
    return (
        when(line == "", 0)
        .when(
            line.contains('"'),
            regexp_count(line, lit(_FIELD_AND_COMMA_PATTERN.replace(",", separator)))
            + 1,
        )
        .otherwise(octet_length(line) - octet_length(replace(line, lit(separator))) + 1)
        .cast("long")
    )


def semicolons_to_commas(line: Column) -> Column:
    """Replace semicolon delimiters with commas, leaving semicolons inside quotes unchanged."""
    return regexp_replace(line, _FIELD_AND_COMMA_PATTERN.replace(",", ";"), "$1,")


def _mark_separators(line: Column) -> Column:
    return regexp_replace(line, _FIELD_AND_COMMA_PATTERN, "$1\n")
