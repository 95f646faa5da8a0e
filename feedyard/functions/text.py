"""String predicates, match key normalisation, CSV field parsing and strict casts."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted format for each type. Spark's own casts would also accept "2024-6", " 12 " or "1e3".
_TYPE_PATTERNS = {
    "date": r"(?!0000)\d{4}-\d{2}-\d{2}",
    "int": r"\d{1,9}",
    "double": r"\d+(?:\.\d+)?",
}

# Matches a comma and the following field. Possessive quantifiers avoid a regex stack overflow on very long fields.
_CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'

# Matches a record up to the opening quote of an unterminated field.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?<![^,])"[^"]*+(?:""[^"]*+)*+"|[^"]++|(?<=[^,])")*+"'


def quoted(name: str) -> str:
    """Quote a SQL identifier with backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def is_non_empty(text: Column) -> Column:
    """Return whether a string is neither null nor empty. The result is never null."""
    return F.coalesce(text != "", F.lit(False))


def match_key(text: Column) -> Column:
    """Normalise user-entered text for matching: trim spaces, lower-case A-Z, and return null if empty."""
    trimmed = F.trim(text)
    return F.when(
        trimmed != "",
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase),
    )


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def parse_strict(text: Column, type_name: str) -> Column:
    """Cast a string to a type, returning null unless it matches that type's accepted format."""
    value = text.try_cast(type_name)
    if type_name not in _TYPE_PATTERNS:
        return value
    return F.when(text.rlike(rf"^{_TYPE_PATTERNS[type_name]}\z"), value)


def split_csv_fields(line: Column) -> Column:
    """Split a CSV record into raw fields, preserving quotes. Use ``csv_value`` to unquote them."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def has_unclosed_quote(record: Column) -> Column:
    """Return whether a CSV record runs into the following lines because of an unclosed quote."""
    return record.contains("\n") & record.rlike(_UNCLOSED_QUOTE_PATTERN)


def csv_value(token: Column) -> Column:
    """Unquote a CSV field without trimming it, returning null if it is empty."""
    is_quoted = token.startswith('"') & token.endswith('"') & (token != '"')
    unquoted = F.replace(
        F.substring(token, 2, F.length(token) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(token.isin("", '""'), None).when(is_quoted, unquoted).otherwise(token)
