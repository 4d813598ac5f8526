"""Locate the vocabulary files of public tokenizers. The files are only needed on the driver."""

import os

from flowlens.errors import SettingError

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SettingError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(tokenizer_dir, filename)
