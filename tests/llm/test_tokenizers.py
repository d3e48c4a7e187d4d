"""Test token IDs, token counts and decoded text against the reference tokenizer libraries."""

from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    load_sample_corpus,
    create_docs_df,
    with_conflicting_columns,
)
from tokentide.llm import queries
from tokentide.llm.arrays.int_map import MISSING, IntMap
from tokentide.llm.arrays.ragged import Ragged, lengths_to_offsets
from tokentide.llm.tokenizers.byte_bpe import ByteBpe, load_byte_bpe
from tokentide.llm.tokenizers.files import BYTE_BPE, PIECE_BPE, read_vocabulary
from tokentide.llm.tokenizers.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from tokentide.llm.tokenizers.token_counts import count_tokens, token_counts
from tokentide.llm.tokenizers.transducer import CountingTransducer, load_transducer

FRAGMENTS = [
    "'",
    "s",
    "re",
    "'ll",
    " ",
    "  ",
    "\n",
    "\r",
    " ",
    "　",
    "\x1c",
    "the",
    "é",
    "日本",
    "1",
    "!",
    "▁",
]
FRAGMENTS += ["<|endoftext|>", "<|", "<s>", "😀", "\x00", "-" * 40]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
        "".join
    ),
    max_size=30,
)
LONG_WORDS = [
    "".join(Random(0).choices(alphabet, k=6000))
    for alphabet in ("ACGT", "ab", "日本語の", "=-")
]


def to_ragged_bytes(texts):
    return Ragged.of_bytes(pa.array(texts, pa.string()))


def encode_with_reference(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_sample_token_counts_match_reference(spark, samples, byte_library):
    doc_ids, texts = zip(*load_sample_corpus(samples / "sf0.01"))
    counts = map(len, encode_with_reference(byte_library, texts))
    expected = [
        (doc_id, len(text.encode()), n, n > 1024)
        for doc_id, text, n in zip(doc_ids, texts, counts)
    ]
    assert sorted(
        queries.token_counts(spark, str(samples / "sf0.01")).collect()
    ) == sorted(expected)


def test_sample_round_trip_matches_reference(spark, samples, piece_library):
    doc_ids, texts = zip(*load_sample_corpus(samples / "sf0.01"))
    encoded = piece_library.encode(list(texts), add_bos=True, add_eos=True)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, ids, decoded in zip(doc_ids, encoded, piece_library.decode(encoded))
    ]
    assert sorted(
        queries.sentence_piece_round_trip(spark, str(samples / "sf0.01")).collect()
    ) == sorted(expected)


def test_edge_case_rows_are_tokenized_independently(spark, byte_library, piece_library):
    texts = [*EDGE_CASE_TEXTS, *LONG_WORDS, " a" * 1024, " a" * 1025]
    docs = with_conflicting_columns(
        create_docs_df(
            spark, [(doc_id, text) for doc_id in (1, 1, None) for text in texts]
        )
    )

    count_rows = count_tokens(docs).collect()
    assert len(count_rows) == 3 * len(texts)
    for row, ids in zip(
        count_rows,
        encode_with_reference(byte_library, [row.text for row in count_rows]),
    ):
        assert (row.n_tokens, row.over_limit, row.ids) == (
            len(ids),
            len(ids) > 1024,
            "extra",
        )

    for row in decode_pieces(encode_pieces(docs)).collect():
        ids = piece_library.encode(row.text or "", add_bos=True, add_eos=True)
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) == (ids, len(ids))
        assert row.decoded == piece_library.decode(ids)


def test_invalid_utf8_decodes_to_replacement_characters(spark, byte_library):
    # Synthetic text containing a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert count_tokens(docs).select("n_tokens").first()[0] == len(
        encode_with_reference(byte_library, ["a�b"])[0]
    )
    assert decode_pieces(encode_pieces(docs)).select("decoded").first()[0] == "a�b"


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(create_docs_df(spark, [])).collect()
        == decode_pieces(encode_pieces(create_docs_df(spark, []))).collect()
        == []
    )


@given(TEXTS, st.sampled_from([1, 2, 5, 256]))
def test_byte_bpe_ids_and_counts_match_reference_across_chunk_sizes(
    byte_library, texts, chunk_bytes
):
    transducer = load_transducer(read_vocabulary(None, BYTE_BPE))
    expected = encode_with_reference(byte_library, texts)
    assert [
        ids.tolist() for ids in transducer.tokenizer.encode(to_ragged_bytes(texts))
    ] == expected
    assert token_counts(
        transducer, to_ragged_bytes(texts), chunk_bytes
    ).tolist() == list(map(len, expected))


def test_counts_match_reference_when_transition_table_overflows(byte_library):
    texts = [generate_text(Random(seed), 200) for seed in range(20)] + LONG_WORDS[:2]
    transducer = CountingTransducer(
        load_byte_bpe(read_vocabulary(None, BYTE_BPE)), most_transitions=64
    )
    assert token_counts(transducer, to_ragged_bytes(texts)).tolist() == list(
        map(len, encode_with_reference(byte_library, texts))
    )


@given(TEXTS)
def test_sentencepiece_ids_match_reference(piece_library, texts):
    ids = load_piece_model(read_vocabulary(None, PIECE_BPE)).encode(
        pa.array(texts, pa.string()), begin_and_end=False
    )
    assert [row.tolist() for row in ids] == [
        piece_library.encode(text) for text in texts
    ]


@given(
    st.lists(
        st.lists(
            st.integers(0, 3) | st.integers(0, 300) | st.integers(0, 31_999), max_size=8
        ),
        max_size=30,
    )
)
def test_decoding_arbitrary_ids_matches_reference(piece_library, rows):
    ids = Ragged(
        np.array(sum(rows, []), np.uint32),
        lengths_to_offsets(np.array(list(map(len, rows)), np.int64)),
    )
    assert load_piece_model(read_vocabulary(None, PIECE_BPE)).decode(ids) == [
        piece_library.decode(row) for row in rows
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(read_vocabulary(None, "word_bpe_49k.json"))


@given(st.dictionaries(st.integers(0, 99), st.integers(0, 2**62)))
def test_int_map_lookups_match_dict(entries):
    int_map = IntMap(len(entries))
    int_map.add(np.fromiter(entries, np.int64), np.fromiter(entries.values(), np.int64))
    assert int_map.get(np.arange(100)).tolist() == [
        entries.get(key, MISSING) for key in range(100)
    ]
