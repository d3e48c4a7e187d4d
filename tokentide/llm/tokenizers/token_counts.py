"""Exact token counting without materialising the tokens.

Texts are split into fixed-size chunks regardless of word boundaries, and a counting transducer processes
all chunks in parallel. A chunk's entry state is not known in advance, so each chunk produces a map from
entry state to exit state and token count. A parallel prefix scan composes the maps. One very large text
is therefore counted as fast as many small ones, even if it is a single word.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tokentide.llm.arrays.batches import with_computed_columns
from tokentide.llm.arrays.ragged import Ragged, lengths_to_offsets, concat_ranges
from tokentide.llm.documents import VALID_TEXT
from tokentide.llm.tokenizers.byte_bpe import PreTokenizedBatch
from tokentide.llm.tokenizers.files import BYTE_BPE, read_vocabulary
from tokentide.llm.tokenizers.transducer import CountingTransducer, load_transducer


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, limit: int = 1024
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit``, using a byte-level BPE file in ``tokenizers`` format.

    BOS and EOS tokens are not counted, and an added token in the text counts as one. Null or empty text has zero
    tokens. Rows are counted independently, regardless of document id. Empty input returns an empty DataFrame.
    """
    definition = read_vocabulary(tokenizer_path, BYTE_BPE)

    def count_batch(column: pa.Array) -> tuple[np.ndarray, ...]:
        texts = Ragged.of_bytes(column)
        counts = token_counts(load_transducer(definition), texts)
        return texts.lengths, counts, counts > limit

    return with_computed_columns(
        docs,
        VALID_TEXT,
        count_batch,
        "n_bytes BIGINT, n_tokens BIGINT, over_limit BOOLEAN",
    )


def token_counts(
    transducer: CountingTransducer, texts: Ragged, chunk_bytes: int = 256
) -> np.ndarray:
    """Return the number of tokens in each text of a batch."""
    words = transducer.tokenizer.split(texts)
    chunks_per_text = -(-words.texts.lengths // chunk_bytes)
    starts = np.repeat(
        words.texts.starts, chunks_per_text
    ) + chunk_bytes * concat_ranges(0, chunks_per_text)
    stops = np.minimum(
        starts + chunk_bytes, np.repeat(words.texts.stops, chunks_per_text)
    )
    exit_states, counts = _build_state_maps(transducer, words, starts, stops)
    _compose_prefixes(exit_states, counts)
    running_total = np.append(0, counts[:, 0])
    return np.diff(running_total[lengths_to_offsets(chunks_per_text)])


def _build_state_maps(
    transducer: CountingTransducer,
    words: PreTokenizedBatch,
    starts: np.ndarray,
    stops: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return exit states and token counts, indexed by chunk and entry state. State 0 is the start state.

    An entry state is the run of pending bytes just before the chunk, so its length identifies it. Only
    the chunk's head, up to the first word boundary, depends on that state; the rest is processed once.
    Lengths are evaluated until every exit state is also an entry state.
    """
    boundaries = np.flatnonzero(words.boundaries)
    offset_in_word = (
        starts - boundaries[np.searchsorted(boundaries, starts, side="right") - 1]
    )
    first_boundary = boundaries[np.searchsorted(boundaries, starts)]
    head_stops = np.minimum(first_boundary, stops)
    rest_exit_states, rest_counts = transducer.run(words, head_stops, stops)

    entry_states = np.zeros(0, np.int64)
    exit_states = counts = np.zeros((len(starts), 0), np.int64)
    unvisited = np.union1d(0, rest_exit_states)
    while len(unvisited):
        chunk_idx, entry_idx = np.nonzero(unvisited <= offset_in_word[:, None])
        head_results = np.zeros((2, len(starts), len(unvisited)), np.int64)
        head_results[:, chunk_idx, entry_idx] = transducer.run(
            words, starts[chunk_idx] - unvisited[entry_idx], head_stops[chunk_idx]
        )
        # Summing is safe: a head either ends its word, leaving no pending bytes, or spans the whole chunk.
        exit_states = np.hstack(
            [exit_states, head_results[0] + rest_exit_states[:, None]]
        )
        counts = np.hstack([counts, head_results[1] + rest_counts[:, None]])
        entry_states = np.append(entry_states, unvisited)
        unvisited = np.setdiff1d(head_results[0, chunk_idx, entry_idx], entry_states)

    state_indices = np.zeros(entry_states.max() + 1, np.int64)
    state_indices[entry_states] = np.arange(len(entry_states))
    return state_indices[exit_states], counts


def _compose_prefixes(exit_states: np.ndarray, counts: np.ndarray) -> None:
    """Compose the chunks' state maps in place with an inclusive prefix scan, doubling the stride each pass."""
    stride = 1
    while stride < len(exit_states):
        entry_states = exit_states[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_states, axis=1
        )
        exit_states[stride:] = np.take_along_axis(
            exit_states[stride:], entry_states, axis=1
        )
        stride *= 2
