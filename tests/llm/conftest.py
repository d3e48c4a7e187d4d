"""Reference tokenizer fixtures from the Hugging Face Tokenizers and SentencePiece libraries."""

import pytest
from hypothesis import settings
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tokentide.llm.tokenizers.files import BYTE_BPE, PIECE_BPE, read_vocabulary

settings.register_profile("repeatable", deadline=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def byte_library() -> Tokenizer:
    return Tokenizer.from_buffer(read_vocabulary(None, BYTE_BPE))


@pytest.fixture(scope="session")
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_vocabulary(None, PIECE_BPE))
