"""Exact deduplication by three-stage aggregation: per partition, per salted digest, then globally.

Texts are compared after ASCII lowercasing, with null treated as empty. All three stages group by the
full content, so the digest only affects how rows are partitioned. Uses only built-in SQL functions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from tokentide.functions.sql import named_columns
from tokentide.llm.documents import DOC_NO, TEXT, filter_documents_by_keys
from tokentide.runtime import stored

# For ASCII-only text, ``lower`` is equivalent to ``translate`` and much faster.
_NORMALIZED_TEXT = f"""CAST(IF(
    octet_length({TEXT}) = char_length({TEXT}),
    lower({TEXT}),
    translate({TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')
) AS BINARY)"""


def exact_duplicates(
    docs: DataFrame, salts: int = 64, digest_digits: int = 64
) -> DataFrame:
    """Group exact duplicates and flag the row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the lowercased
    text) for each input row. Other columns are ignored, and empty input produces empty output.

    The row with the largest id is kept. Null ids rank last, so ``keep_id`` is null only if every id
    in the group is. Identical rows are all counted, and exactly one row per group is marked ``kept``.

    ``salts`` is the number of salt buckets that a text's duplicates are spread across, and
    ``digest_digits`` is the length of the digest in the shuffle key. Neither affects the result.
    """
    texts = _hash_documents(docs, digest_digits)
    groups = _aggregate_by_content(texts, salts)
    group_summaries = stored(groups.drop("content"))
    if group_summaries.groupBy("digest").count().filter("count > 1").isEmpty():
        # Grouping by content found no digest collisions, so join on the digest to avoid reshuffling the text.
        members = texts.join(group_summaries, "digest")
    else:
        members = texts.join(stored(groups), ["digest", "content"])
    is_first_copy = (
        "row_number() OVER (PARTITION BY doc_id, text_sha256 ORDER BY doc_id) = 1"
    )
    return members.select(
        "doc_id",
        "keep_id",
        "group_size",
        *named_columns(kept=f"doc_id <=> keep_id AND {is_first_copy}"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = 64) -> DataFrame:
    """Return the rows that ``exact_duplicates`` marks as kept, preserving all input columns."""
    groups = _aggregate_by_content(
        _hash_documents(docs, digest_digits=64), salts
    ).withColumnRenamed("keep_id", "doc_id")
    return filter_documents_by_keys(
        docs,
        stored(groups.select(*named_columns(doc_no=DOC_NO, text_key="digest"))),
        _sha256(_NORMALIZED_TEXT),
    )


def _sha256(content_expr: str) -> str:
    """Build a non-nullable SHA-256 expression, so joins don't add a null check that hashes every text twice."""
    return f"coalesce(sha2({content_expr}, 256), '')"


def _hash_documents(docs: DataFrame, digest_digits: int) -> DataFrame:
    return (
        docs.select("doc_id", *named_columns(content=_NORMALIZED_TEXT))
        .select("*", *named_columns(text_sha256=_sha256("content")))
        .select(
            "*", *named_columns(digest=f"substring(text_sha256, 1, {digest_digits})")
        )
    )


def _aggregate_by_content(texts: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per distinct content, using salting to limit skew.

    The salt is constant within a partition, so Spark's partial aggregation before the first shuffle
    emits one row per text and partition. Regardless of a text's frequency, a second-stage task receives
    at most one row for it per partition with that salt, and a third-stage task at most one per salt.
    """
    salted_groups = (
        texts.select("*", *named_columns(salt=f"spark_partition_id() % {salts}"))
        .groupBy("digest", "salt", "content")
        .agg(*named_columns(keep_id="max(doc_id)", group_size="count(*)"))
    )
    return salted_groups.groupBy("digest", "content").agg(
        *named_columns(keep_id="max(keep_id)", group_size="sum(group_size)")
    )
