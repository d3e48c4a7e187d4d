"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

Token ids are stored as one binary value per row, packed as little-endian unsigned 32-bit integers.
Trainers memory-map this format, and it is much cheaper for Spark to transfer than an array column.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tokentide.llm.arrays.batches import with_computed_columns
from tokentide.llm.arrays.ragged import Ragged
from tokentide.llm.arrays.utf8 import decode_code_points, is_continuation_byte
from tokentide.llm.documents import VALID_TEXT
from tokentide.llm.tokenizers.files import PIECE_BPE, read_vocabulary
from tokentide.llm.tokenizers.merge_rounds import Merge, MergeTable

_SPACE_MARK = "▁"
_NO_PIECE = -1

# Sentinels that never occur in UTF-8. In decoding, the first marks a control id and the second a raw 0xFE or 0xFF.
_CONTROL_BYTE, _STRAY_BYTE = b"\xff", b"\xfe"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

# Detects unsupported models: any normalisation or non-BPE model encodes this text differently.
_PROBE_TEXT = "  Unquestionably   interchangeable ﬁligree,\tＡ\U000f0000 12345\n"


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, begin_and_end: bool = True
) -> DataFrame:
    """Encode ``text`` and add ``ids`` and ``n_tokens``, exactly matching sentencepiece without sampling.

    Null or empty text produces only the BOS and EOS ids. Rows are encoded independently, regardless
    of document id. Empty input returns an empty DataFrame.
    """
    definition = read_vocabulary(model_path, PIECE_BPE)

    def encode(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        ids = load_piece_model(definition).encode(column, begin_and_end)
        return ids.to_binary(), ids.lengths

    return with_computed_columns(
        docs, VALID_TEXT, encode, "ids BINARY, n_tokens BIGINT"
    )


def decode_pieces(rows: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` and add ``decoded``, exactly matching sentencepiece. Null or empty ids give an empty string.

    Accepts any sequence of vocabulary ids, not just encoder output. Out-of-vocabulary ids raise an error.
    """
    definition = read_vocabulary(model_path, PIECE_BPE)

    def decode(column: pa.Array) -> tuple[list[str]]:
        packed = Ragged.of_bytes(column)
        return (
            load_piece_model(definition).decode(
                Ragged(packed.values.view("<u4"), packed.offsets // 4)
            ),
        )

    return with_computed_columns(rows, "ids", decode, "decoded STRING")


def round_trip(
    docs: DataFrame, model_path: str | None = None, begin_and_end: bool = True
) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces``, using one Python process per task instead of two."""
    definition = read_vocabulary(model_path, PIECE_BPE)

    def encode_and_decode(column: pa.Array) -> tuple[pa.Array, np.ndarray, list[str]]:
        model = load_piece_model(definition)
        ids = model.encode(column, begin_and_end)
        return ids.to_binary(), ids.lengths, model.decode(ids)

    return with_computed_columns(
        docs,
        VALID_TEXT,
        encode_and_decode,
        "ids BINARY, n_tokens BIGINT, decoded STRING",
    )


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no normalisation other than a dummy prefix space."""

    def __init__(self, definition: bytes):
        processor = SentencePieceProcessor(model_proto=definition)
        self._begin = processor.bos_id()
        self._end = processor.eos_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )

        vocab_ids = range(processor.get_piece_size())
        self._surfaces = Ragged.of_bytes(
            pa.array([_get_surface_bytes(processor, id_) for id_ in vocab_ids])
        )
        self._is_control = np.array([processor.is_control(id_) for id_ in vocab_ids])
        piece_ids = {
            _get_surface_bytes(processor, id_).decode(): id_
            for id_ in vocab_ids
            if _is_normal_piece(processor, id_)
        }
        self._opens_word = np.isin(
            vocab_ids,
            [id_ for piece, id_ in piece_ids.items() if piece.startswith(" ")],
        )

        characters = [piece for piece in piece_ids if len(piece) == 1]
        self._character_ids = np.full(0x110000, _NO_PIECE, np.int32)
        self._character_ids[list(map(ord, characters))] = [
            piece_ids[character] for character in characters
        ]

        ranks = np.unique(
            [-processor.get_score(id_) for id_ in vocab_ids], return_inverse=True
        )[1].tolist()
        self._merges = MergeTable(
            Merge(piece_ids[piece[:split]], piece_ids[piece[split:]], ranks[id_], id_)
            for piece, id_ in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        )

        crosses_words = any(" " in piece.lstrip(" ") for piece in piece_ids)
        if crosses_words or self.encode(
            pa.array([_PROBE_TEXT]), False
        ).values.tolist() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                "Only BPE models with byte fallback, word-bound pieces and no normaliser are supported."
            )

    def encode(self, column: pa.Array, begin_and_end: bool) -> Ragged:
        """Encode each text to token ids. Words include their leading spaces and are deduplicated before merging."""
        prefixed_texts = [
            f" {text}".replace(_SPACE_MARK, " ") if text else ""
            for text in column.to_pylist()
        ]
        texts = Ragged.of_bytes(pa.array(prefixed_texts, pa.large_string()))
        is_space = texts.values == ord(" ")
        boundaries = np.zeros(len(is_space) + 1, bool)
        boundaries[1:-1] = is_space[1:] & ~is_space[:-1]
        boundaries[texts.offsets] = True
        word_offsets = np.flatnonzero(boundaries)

        unique_words, inverse_indices = Ragged(texts.values, word_offsets).distinct()
        ids = self._merges.merge(self._symbols(unique_words)).take(inverse_indices)
        offsets = ids.offsets[np.searchsorted(word_offsets, texts.offsets)]
        if not begin_and_end:
            return Ragged(ids.values, offsets)
        ids_with_bos_eos = np.insert(
            ids.values,
            np.repeat(offsets, 2)[1:-1],
            np.tile([self._begin, self._end], len(texts)),
        )
        return Ragged(ids_with_bos_eos, offsets + 2 * np.arange(len(offsets)))

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of token ids to text, removing the dummy prefix space added by encoding."""
        pieces = self._surfaces.take(ids.values)
        texts = []
        for row, content in zip(
            ids, Ragged(pieces.values, pieces.offsets[ids.offsets])
        ):
            text = "".join(
                map(_decode_with_replacement, content.tobytes().split(_CONTROL_BYTE))
            )
            is_prefixed = text and self._opens_word[row[self._is_control[row].argmin()]]
            texts.append(text[1:] if is_prefixed else text)
        return texts

    def _symbols(self, words: Ragged) -> Ragged:
        """Map each character to its id, falling back to byte ids for out-of-vocabulary characters."""
        code_points, byte_widths = decode_code_points(words.values)
        ids = np.repeat(self._character_ids[code_points], byte_widths)
        needs_fallback = ids == _NO_PIECE
        ids[needs_fallback] = self._byte_ids[words.values[needs_fallback]]
        return Ragged(ids, words.offsets).keep(
            needs_fallback | ~is_continuation_byte(words.values)
        )


@lru_cache(maxsize=1)
def load_piece_model(definition: bytes) -> PieceModel:
    """Build a model from the contents of a model file, cached per worker process."""
    return PieceModel(definition)


def _is_normal_piece(processor: SentencePieceProcessor, id_: int) -> bool:
    return not (
        processor.is_control(id_) or processor.is_unknown(id_) or processor.is_byte(id_)
    )


def _get_surface_bytes(processor: SentencePieceProcessor, id_: int) -> bytes:
    piece = processor.id_to_piece(id_)
    if processor.is_control(id_):
        return _CONTROL_BYTE
    if processor.is_byte(id_):
        return bytes.fromhex(piece[3:5]).replace(_CONTROL_BYTE, _STRAY_BYTE)
    return (
        processor.decode([id_])
        if processor.is_unknown(id_)
        else piece.replace(_SPACE_MARK, " ")
    ).encode()


def _decode_with_replacement(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))
