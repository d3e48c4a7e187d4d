"""Strict JSON parsing that requires the input to be exactly one JSON value."""

from uuid import uuid4

from pyspark.sql import DataFrame

from tokentide.functions.sql import literal

_END_SENTINEL = uuid4().hex


def parse_json_strict(df: DataFrame, text_column: str) -> DataFrame:
    """Add an ``is_json`` flag and, for JSON objects, a ``fields`` map of the top-level keys and values.

    Spark's JSON functions ignore any content after the first value. To detect trailing content, the
    text is wrapped in an array and followed by a random sentinel that producers cannot predict.
    The sentinel is the second element only if the text is exactly one complete value.

    Both columns are emitted through ``inline`` to block predicate pushdown. Otherwise a downstream
    filter would reparse the text for every reference to them.
    """
    wrapped = f"""concat('[', {text_column}, ',"{_END_SENTINEL}"]')"""
    is_json = f"try_variant_get(parsed, '$[1]', 'string') <=> '{_END_SENTINEL}'"
    fields = (
        f"IF({is_json}, try_variant_get(parsed, '$[0]', 'map<string, variant>'), NULL)"
    )
    parsed_df = df.selectExpr(
        "*",
        f"IF(is_valid_utf8({text_column}), try_parse_json({wrapped}), NULL) AS parsed",
    )
    return parsed_df.selectExpr(
        "* EXCEPT (parsed)",
        f"inline(array(struct({is_json} AS is_json, {fields} AS fields)))",
    )


def has_key(key: str) -> str:
    """Return SQL that checks whether the parsed object contains ``key``, even with a null value."""
    return f"fields[{literal(key)}] IS NOT NULL"


def field_text(key: str) -> str:
    """Return SQL for a top-level value as text: strings unescaped, other values as JSON, null if null or missing.

    Parsing does not preserve number formatting, so ``2.0`` becomes ``2``.
    """
    return f"CAST(fields[{literal(key)}] AS STRING)"


def is_string(key: str) -> str:
    """Return SQL that checks whether a top-level value is a JSON string."""
    return f"{json_kind(f'fields[{literal(key)}]')} = 'string'"


def json_kind(value: str) -> str:
    """Return SQL that classifies a parsed value as ``null``, ``string``, ``number`` or ``other``."""
    type_map = "map('VOID', 'null', 'STRING', 'string', 'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number')"
    return f"coalesce({type_map}[substring_index(schema_of_variant({value}), '(', 1)], 'other')"
