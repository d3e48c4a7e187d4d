"""Keys that identify documents even when ids are null or duplicated."""

from pyspark.sql import DataFrame

from tokentide.functions.sql import named_columns
from tokentide.operators.dedup import first_per_key

TEXT = "coalesce(CAST(text AS STRING), '')"

# For character-level operators: invalid UTF-8 bytes are replaced with U+FFFD.
VALID_TEXT = f"make_valid_utf8({TEXT})"

# Non-null key derived from the id; documents with a null id sort last.
DOC_NO = f"coalesce(CAST(doc_id AS BIGINT), {2**63 - 1})"
TEXT_KEY = f"xxhash64({TEXT})"

# Composite key: rows that match on both columns are the same document.
DOC_KEY_COLUMNS = ["doc_no", "text_key"]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and the ``DOC_KEY_COLUMNS``."""
    return docs.select(
        "doc_id", *named_columns(text=TEXT, doc_no=DOC_NO, text_key=TEXT_KEY)
    )


def nest_rows_with_keys(docs: DataFrame, text_key: str = TEXT_KEY) -> DataFrame:
    """Add the ``DOC_KEY_COLUMNS``, nesting all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        *named_columns(row="struct(*)", doc_no=DOC_NO, text_key=text_key)
    )


def filter_documents_by_keys(
    docs: DataFrame, keys: DataFrame, text_key: str = TEXT_KEY
) -> DataFrame:
    """Deterministically keep one row of ``docs`` per document key in ``keys``. Texts are shuffled once."""
    deduplicated = first_per_key(
        nest_rows_with_keys(docs, text_key),
        DOC_KEY_COLUMNS,
        ["xxhash64(CAST(row AS STRING))"],
    )
    return deduplicated.join(keys, DOC_KEY_COLUMNS, "left_semi").select("row.*")
