"""A batched byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file."""

import json
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
from tokenizers import Tokenizer

from tokentide.llm.arrays.ragged import Ragged, run_start_mask
from tokentide.llm.arrays.utf8 import decode_code_points, is_continuation_byte
from tokentide.llm.tokenizers.merge_rounds import Merge, MergeTable

_UNSEEN, _LETTER, _NUMBER, _OTHER, _WHITE_SPACE = range(5)

# Contraction suffixes that the byte-level split pattern treats as one word after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = {byte: byte for byte in range(256)} | {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)
}


@dataclass(frozen=True)
class PreTokenizedBatch:
    """Texts split into words. BPE merges never cross word boundaries.

    ``boundaries`` has an entry before each byte of ``texts`` and one after the last. Each added token
    is collapsed to a one-byte word; ``added_ids`` maps that byte's position to the token id.
    """

    texts: Ragged
    boundaries: np.ndarray
    added_ids: dict[int, int]


class ByteBpe:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        _require_byte_level(config)
        hf_tokenizer = Tokenizer.from_buffer(definition)
        self._model = hf_tokenizer.model
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer

        vocab = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._merges = MergeTable(
            Merge(vocab[a], vocab[b], rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        )
        self._byte_ids = np.array(
            [vocab[chr(_BYTE_TO_CODEPOINT[byte])] for byte in range(256)]
        )
        byte_decoder = {
            code_point: byte for byte, code_point in _BYTE_TO_CODEPOINT.items()
        }
        self.tokens = [
            token.translate(byte_decoder).encode("latin-1", "ignore") for token in vocab
        ]

        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._ascii_kinds = (
            self._kinds_of(np.arange(128)).tobytes() + bytes([_UNSEEN]) * 128
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text as little-endian unsigned 32-bit integers."""
        words = self.split(texts)
        word_offsets = np.flatnonzero(words.boundaries)
        unique_words, inverse = Ragged(words.texts.values, word_offsets).distinct()
        ids = self._merges.merge(
            Ragged(self._byte_ids[unique_words.values], unique_words.offsets)
        ).take(inverse)
        ids.values[
            ids.offsets[np.searchsorted(word_offsets, list(words.added_ids))]
        ] = list(words.added_ids.values())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(word_offsets, words.texts.offsets)]
        )

    def token_stops(self, word: bytes) -> list[int]:
        """Return the end offset of each token in a single word."""
        tokens = self._model.tokenize(
            word.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
        )
        return list(accumulate(len(token.value) for token in tokens))

    def split(self, texts: Ragged) -> PreTokenizedBatch:
        """Pre-tokenize valid UTF-8 texts as the split pattern does. Each boundary depends on only a few nearby bytes."""
        texts, added_ids = self._shorten_added_tokens(texts)
        data = texts.values
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[texts.offsets] = True
        hard_boundaries[
            [edge for position in added_ids for edge in (position, position + 1)]
        ] = True

        char_classes = self._kinds_by_byte(data)
        boundaries = np.append(run_start_mask(char_classes), True)
        # Split the last whitespace character before a word from its run; a plain space attaches to that word.
        last_space = np.flatnonzero(
            (char_classes == _WHITE_SPACE) & boundaries[1:] & ~hard_boundaries[1:]
        )
        boundaries[last_space + 1] = data[last_space] != ord(" ")
        while (is_continuation := is_continuation_byte(data[last_space])).any():
            last_space -= is_continuation
        boundaries[last_space] = True
        boundaries |= hard_boundaries

        apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for step, byte in enumerate(suffix, start=1):
                positions = positions[~hard_boundaries[positions + step]]
                positions = positions[data[positions + step] == byte]
            boundaries[positions + 1] = False
            boundaries[positions + 1 + len(suffix)] = True
        return PreTokenizedBatch(texts, boundaries, added_ids)

    def _shorten_added_tokens(self, texts: Ragged) -> tuple[Ragged, dict[int, int]]:
        content = texts.values.tobytes()
        keep_mask = np.ones(len(texts.values), bool)
        added_ids, n_dropped = {}, 0
        for start, stop in pairwise(texts.offsets.tolist()):
            for match in self._added_pattern.finditer(content, start, stop):
                added_ids[match.start() - n_dropped] = self._added[match[0]]
                keep_mask[match.start() + 1 : match.end()] = False
                n_dropped += len(match[0]) - 1
        return texts.keep(keep_mask) if n_dropped else texts, added_ids

    def _kinds_by_byte(self, data: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            bytearray(data).translate(self._ascii_kinds), np.uint8
        )
        non_ascii = np.flatnonzero(char_classes == _UNSEEN)
        code_points, widths = decode_code_points(data[non_ascii])
        char_classes[non_ascii] = np.repeat(self._kinds_of(code_points), widths)
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing ``tokenizers`` for uncached ones so both use the same Unicode version."""
        for code_point in set(
            code_points[self._kinds[code_points] == _UNSEEN].tolist()
        ):
            matching_classes = (
                char_class
                for char_class, example in (
                    (_LETTER, "a"),
                    (_NUMBER, "1"),
                    (_OTHER, "!"),
                )
                if len(self._pre_tokenizer.pre_tokenize_str(example + chr(code_point)))
                == 1
            )
            self._kinds[code_point] = next(matching_classes, _WHITE_SPACE)
        return self._kinds[code_points]


@lru_cache(maxsize=1)
def load_byte_bpe(definition: bytes) -> ByteBpe:
    """Build a tokenizer from the contents of its JSON file, cached per worker process."""
    return ByteBpe(definition)


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        model["type"] != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        config["normalizer"],
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_options):
        raise ValueError(
            "Only plain byte-level BPE, without a normalizer, is supported."
        )
