"""Typed access to JSON string columns.

A *ref* is the telematics service's reference to a user or device: either an object such as
``{"id":"b1"}`` or a bare string such as ``"b1"``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fast path: nearly all refs use one of these two compact forms, which can be read without a JSON parser.
_SIMPLE_REF_PATTERN = r'^(?:\{"id":"[\w-]*"\}|"[\w-]*")\z'


def parse_json_variant(
    text: Column, field_names: Sequence[str], *, listed: bool = False
) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one JSON value.

    Variants do not support duplicate keys. An object with a duplicate key at any depth (or, if ``listed``, an array
    of such objects) is therefore reduced to ``field_names``, keeping the last value of each.
    """
    wrapped = F.try_parse_json(_append_end_sentinel(text))
    is_complete = F.try_variant_get(wrapped, "$[1]", "string") == _end_sentinel(text)
    # Indexing instead of branching lets Spark share one parse between the value and the check.
    parsed = F.get(
        F.array(F.try_variant_get(wrapped, "$[0]", "variant")), F.when(is_complete, 0)
    )

    schema = "struct<" + ",".join(f"`{name}`:variant" for name in field_names) + ">"
    has_expected_prefix = text.rlike(r"^\s*\[") if listed else _starts_with_brace(text)
    fallback = F.to_variant_object(
        F.from_json(
            text, f"array<{schema}>" if listed else schema, _STRICT_JSON_OPTIONS
        )
    )
    return F.coalesce(
        parsed, F.when(has_expected_prefix & _is_valid_json(text), fallback)
    )


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def get_typed_field(
    document: Column,
    name: str,
    as_type: str = "string",
    extra_types: tuple[str, ...] = (),
) -> Column:
    """Return a variant's top-level field as ``as_type``, or null unless it has that type or one of ``extra_types``."""
    value = F.try_variant_get(document, f'$["{name}"]', "variant")
    accepted_types = [type_name.upper() for type_name in (as_type, *extra_types)]
    return F.when(
        F.schema_of_variant(value).isin(accepted_types), value.try_cast(as_type)
    )


def get_ref_type(ref: Column) -> Column:
    """Return the JSON type of a ref, ``object`` or ``string``, or null for anything else."""
    is_valid = ref.rlike(_SIMPLE_REF_PATTERN) | _is_valid_json(ref)
    return F.when(
        is_valid,
        F.when(_starts_with_brace(ref), "object").when(
            _starts_with_quote(ref), "string"
        ),
    )


def extract_ref_id(ref: Column) -> Column:
    """Return the top-level ``id`` of an object ref, the value of a string ref, or null for anything else."""
    document = parse_json_variant(ref, ["id"])
    return (
        F.when(
            ref.rlike(_SIMPLE_REF_PATTERN),
            F.substring_index(F.substring_index(ref, '"', -2), '"', 1),
        )
        .when(_starts_with_brace(ref), F.try_variant_get(document, "$.id", "string"))
        .when(_starts_with_quote(ref), document.try_cast("string"))
    )


def _end_sentinel(text: Column) -> Column:
    """Return the text's own hash as a sentinel, so that the text cannot spoof it."""
    return F.xxhash64(text).cast("string")


def _append_end_sentinel(text: Column) -> Column:
    """Wrap the text in a JSON array that ends with the sentinel.

    Spark's parsers stop after the first value and ignore the rest. Reaching the sentinel shows that the whole text
    was parsed.
    """
    return F.concat(F.lit("["), text, F.lit(","), _end_sentinel(text), F.lit("]"))


def _is_valid_json(text: Column) -> Column:
    return F.get(
        F.from_json(_append_end_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS),
        1,
    ) == _end_sentinel(text)


def _starts_with_brace(text: Column) -> Column:
    return text.startswith("{") | text.rlike(r"^\s+\{")


def _starts_with_quote(text: Column) -> Column:
    return text.startswith('"') | text.rlike(r'^\s+"')
