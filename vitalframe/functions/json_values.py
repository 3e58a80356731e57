"""Strict JSON parsing and type coercion for loosely typed JSON values.

The upstream services may send the same field as a number, a string or any other type. Payload
schemas therefore declare such leaf fields as VARIANT, which preserves the JSON type, and the
functions here convert them to typed columns. Failed conversions return null instead of raising.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.session import setting

# Spark builds a VARIANT recursively, so deeper nesting could cause a stack overflow in a task.
MAX_DEPTH = 1_000

_UNLIMITED = 2**31 - 1
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(_UNLIMITED),
}
# Match serialized JSON that is either a quoted integer with optional surrounding whitespace, or any
# unquoted value except the one double outside the bigint range that Spark's cast accepts.
_WHITESPACE_PATTERN = r"(?: |\\[tnrf]|\\u000B)*+"
_INTEGER_TOKEN_PATTERN = rf'^(?:"{_WHITESPACE_PATTERN}[+-]?[0-9]+{_WHITESPACE_PATTERN}"|(?!"|9\.223372036854776E18))'


def parse_object(text: Column, fields: str, max_depth: int = MAX_DEPTH) -> Column:
    """Parse text as ``STRUCT<fields>``; return null unless it is exactly one matching JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array followed by a sentinel, which is the second element only if nothing comes between.
    The wrapper's field names are random so that the input cannot spoof them.
    """
    values_field, sentinel_field, corrupt_field = (
        f"_{uuid.uuid4().hex}" for _ in range(3)
    )
    parsed_wrapper = F.from_json(
        F.concat(
            F.lit(f'{{"{values_field}":['),
            text,
            F.lit(f',{{"{sentinel_field}":true}}]}}'),
        ),
        f"{values_field} ARRAY<STRUCT<{fields}, {sentinel_field}: BOOLEAN>>, {corrupt_field} STRING",
        _STRICT_JSON_OPTIONS
        | {
            "columnNameOfCorruptRecord": corrupt_field,
            "maxNestingDepth": str(max_depth),
        },
    )

    def unwrap(wrapper: Column) -> Column:
        is_valid = (
            wrapper[corrupt_field].isNull()
            & F.get(wrapper[values_field], 1)[sentinel_field]
        )
        return F.when(
            is_valid, F.get(wrapper[values_field], 0).dropFields(sentinel_field)
        )

    # Bind the wrapper to a lambda variable so that its three references share a single parse.
    return F.get(F.transform(F.array(parsed_wrapper), unwrap), 0)


def parse_payload(text: Column, fields: str) -> Column:
    """Parse text with ``parse_object``, with a fallback for valid JSON that it rejects.

    Duplicate keys resolve to the last value, and fields outside the schema may be nested to any
    depth. Add the resulting column with ``with_json_columns``.
    """
    deduplicated_json = F.to_json(F.try_parse_json(text))
    projected_text = parse_object(
        text, fields.replace("VARIANT", "STRING"), _UNLIMITED
    ).cast("string")
    # The number of opening brackets is an upper bound on the nesting depth of the projected fields.
    shallow_text = F.when(
        F.regexp_count(projected_text, F.lit(r"[\[{]")) <= MAX_DEPTH, text
    )
    fallback_text = F.when(
        is_json_object(text), F.coalesce(deduplicated_json, shallow_text)
    )
    return F.coalesce(
        parse_object(text, fields), parse_object(fallback_text, fields, _UNLIMITED)
    )


def with_json_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that use ``parse_payload``, regardless of how the session is configured.

    Spark reads the duplicate-key setting from the DataFrame's session when a column is resolved.
    """
    with setting(df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        return df.withColumns(dict(columns))


def is_json_object(text: Column, max_depth: int = _UNLIMITED) -> Column:
    """Check whether the text is a single well-formed JSON object, regardless of its fields."""
    return parse_object(text, f"_{uuid.uuid4().hex}: STRING", max_depth).isNotNull()


def is_present(value: Column) -> Column:
    """Return false for a missing field or a JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def get_json_field(value: Column, path: str) -> Column:
    """Return the value at a JSON path, or null if it is missing or a parent is not an object."""
    return F.try_variant_get(value, path, "variant")


def as_text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def as_integer(value: Column, data_type: str, path: str = "$") -> Column:
    """Convert the value to ``int`` or ``bigint``.

    Numbers are truncated toward zero, booleans become 1 or 0, and strings must be digits with an
    optional sign after trimming.
    """
    is_castable = F.to_json(
        value if path == "$" else get_json_field(value, path)
    ).rlike(_INTEGER_TOKEN_PATTERN)
    return F.when(
        is_castable, F.try_variant_get(value, path, "bigint").try_cast(data_type)
    )


def as_double(value: Column) -> Column:
    """Convert a number, boolean or numeric string to a double."""
    has_java_only_notation = F.to_json(value).rlike(r'^".*([xX]|[0-9.][dDfF])')
    return F.when(~has_java_only_notation, F.try_variant_get(value, "$", "double"))


def equals_number(value: Column, number: int) -> Column:
    """Check for this integer in any JSON number notation, excluding strings. Never returns null."""
    return _to_json_text(value).isin(_json_number_literals(number))


def is_non_empty(value: Column) -> Column:
    """Return false for the services' placeholders for an unset date: missing, null, '' or 0."""
    return ~_to_json_text(value).isin("null", '""', *_json_number_literals(0))


def is_truthy(value: Column) -> Column:
    """Like ``is_non_empty``, but also return false for JSON false and empty arrays or objects."""
    return ~_to_json_text(value).isin(
        "null", '""', "false", "[]", "{}", *_json_number_literals(0)
    )


def _to_json_text(value: Column) -> Column:
    """Serialize the value to a JSON string, which is several times cheaper than any cast."""
    return F.coalesce(F.to_json(value), F.lit("null"))


def _json_number_literals(number: int) -> list[str]:
    return [str(number), f"{number}.0", *(["-0.0"] if number == 0 else [])]
