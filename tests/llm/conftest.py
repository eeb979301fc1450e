import os
from base64 import b64decode
from functools import cache
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tillhouse.llm.encoding import RANKS_PATTERN


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text with the tokenizer's native library to get reference token IDs."""

    @cache
    def load_encoder(name: str):
        path = str(Path(os.environ["TOKENIZER_DIR"], name))
        if name.endswith(".model"):
            return SentencePieceProcessor(model_file=path).encode
        if name.endswith(".tiktoken"):
            lines = map(bytes.split, Path(path).read_bytes().splitlines())
            ranks = {b64decode(token): int(rank) for token, rank in lines}
            return Encoding(
                name, pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary
        tokenizer = Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    return lambda name, text: load_encoder(name)(text or "")
