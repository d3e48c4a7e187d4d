"""Pack documents into training sequences with few splits and little padding.

``chunk_documents`` tokenizes and splits documents, ``pack_pieces`` assigns each chunk to a sequence,
and ``assemble_sequences`` concatenates the token ids of each sequence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokentide.functions.sql import named_columns
from tokentide.llm.arrays.batches import map_batches
from tokentide.llm.arrays.ragged import Ragged, lengths_to_offsets, concat_ranges
from tokentide.llm.best_fit import Placement, plan_best_fit
from tokentide.llm.documents import VALID_TEXT
from tokentide.llm.tokenizers.byte_bpe import load_byte_bpe
from tokentide.llm.tokenizers.files import BYTE_BPE, read_vocabulary
from tokentide.operators.sequences import (
    apply_sliced_windows,
    assign_range_slices,
    sum_preceding,
)
from tokentide.runtime import stored

SEQUENCE_TOKENS = 1024


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 2,
) -> DataFrame:
    """Tokenize documents into chunks: ``doc_id``, zero-based ``piece``, ``start`` offset, ``length`` and ``ids``.

    Each document is encoded as byte-level BPE ids followed by ``eos_token_id``, so a null or empty text
    yields a one-token chunk. Only documents longer than ``capacity`` are split, and only their first chunk
    may be partial. ``ids`` holds little-endian unsigned 32-bit integers. Every row is a document, even if
    its id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    definition = read_vocabulary(tokenizer_path, BYTE_BPE)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids = load_byte_bpe(definition).encode(Ragged.of_bytes(batch["text"]))
            n_full_chunks, remainders = np.divmod(ids.lengths, capacity)
            doc_indices = np.repeat(np.arange(len(ids)), n_full_chunks + 1)
            chunk_indices = concat_ranges(0, n_full_chunks + 1)
            stops = remainders[doc_indices] + 1 + capacity * chunk_indices
            lengths = np.minimum(stops, capacity)
            chunks = Ragged(
                np.insert(ids.values, ids.stops, eos_token_id),
                lengths_to_offsets(lengths),
            )
            yield batch["doc_id"].take(
                doc_indices
            ), chunk_indices, stops - lengths, lengths, chunks.to_binary()

    texts = docs.select(
        *named_columns(doc_id="CAST(doc_id AS BIGINT)", text=VALID_TEXT)
    )
    return map_batches(
        texts,
        chunk_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Equivalent to best-fit decreasing bin packing over the whole table, with ties broken by ``doc_id``
    and ``piece``, regardless of partitioning. Only a count per length is collected, and only the plan,
    whose size is bounded by ``capacity``, is broadcast. A chunk is placed by its rank among chunks of
    the same length; ranking a frequent length is split into range slices across many tasks.
    """
    indexed = stored(
        chunks.select(
            *named_columns(row="struct(*)", piece_no="monotonically_increasing_id()")
        )
    )
    sizes = indexed.select("row.length", "row.doc_id", "row.piece", "piece_no")
    placements = plan_best_fit(
        dict(sizes.groupBy("length").count().collect()), capacity
    )
    plan_columns = (
        np.array(list(placements), np.int64).reshape(-1, len(Placement._fields)).T
    )
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(plan_columns), names=Placement._fields)
    )

    order_cols = ["doc_id", "piece", "piece_no"]
    ranked = apply_sliced_windows(
        assign_range_slices(sizes, ["length", *order_cols]),
        ["length"],
        order_cols,
        rank=sum_preceding("1"),
    )
    assignments = (
        ranked.join(F.broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < first_rank + items")
        .select(
            "piece_no",
            *named_columns(
                sequence_id="first_bin + (rank - first_rank) div per_bin",
                offset="first_offset + (rank - first_rank) % per_bin * length",
            ),
        )
    )
    output_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed.join(assignments, "piece_no")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate each sequence into ``n_tokens``, unpadded ``ids`` and ordered ``pieces`` for attention masks."""
    return packed.groupBy("sequence_id").agg(
        *named_columns(
            n_tokens="sum(length)",
            ids="listagg(ids) WITHIN GROUP (ORDER BY offset)",
            pieces="sort_array(collect_list(struct(offset, length, doc_id, piece)))",
        )
    )
