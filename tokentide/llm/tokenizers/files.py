"""Locate and read vocabulary files."""

import os
from pathlib import Path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in the ``TOKENIZER_DIR`` directory.

    The contents are serialised with the tasks, so executors do not need a local copy of the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
