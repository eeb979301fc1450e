"""Batch text encoding with a pretrained tokenizer inside Spark tasks.

Texts are split at safe boundaries that no token spans: before a space or newline that follows a visible character, and
before punctuation that follows a letter. The resulting chunks are encoded in batches of about equal byte size,
regardless of text length. Most chunks recur, so they are deduplicated within each batch and stored in a bounded
per-worker cache. The token ids are identical to those from encoding the whole text.
"""

import os
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tillhouse.llm.batches import pack_binary, unpack_binary
from tillhouse.llm.chunk_memory import ChunkCache

_BATCH_BYTES = 2_500_000
_CHUNKS_PER_CALL = 4096
_CHUNKS_PER_INPUT = 32
_REMEMBERED_CHUNKS = 1_500_000
_ID_BYTES = 4
# Serialized protobuf "normalizer_spec { add_dummy_prefix: false }". Appending it to a model overrides that field.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
# Rank files do not include a pre-tokenization pattern. This is the one used by the 50k byte-level encodings.
RANKS_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Covers every boundary type in a range of contexts, to check whether a tokenizer respects safe boundaries.
_PROBE_PARTS = (
    ["The", "it's", "7", "é", "語", "?", " "],
    [" ", "\n", ".", ", ", "\n\n"],
    ["a", "B", "3", " "],
)
_PROBE_TEXT = "".join(map("".join, product(*_PROBE_PARTS)))


def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_SEPARATOR = _byte_lookup_table(b" \n")
_IS_PUNCTUATION = _byte_lookup_table(b".,;:!?")
_IS_LETTER = _byte_lookup_table(
    bytes(byte for byte in range(128) if chr(byte).isalpha())
)
# Lead bytes of three-byte UTF-8 whitespace. Two-byte whitespace starts with 0xC2.
_IS_UNICODE_SPACE_LEAD = _byte_lookup_table(b"\xe1\xe2\xe3")


def find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted byte positions where the UTF-8 texts in ``data`` can be split, including their ``offsets``."""
    candidates = np.flatnonzero((_IS_SEPARATOR | _IS_PUNCTUATION)[data])
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    follows_visible = (prev1 > 0x20) & (prev2 != 0xC2) & ~_IS_UNICODE_SPACE_LEAD[prev3]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _IS_SEPARATOR[data[candidates]], follows_visible, _IS_LETTER[prev1]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes binary arrays of UTF-8 text. Texts are only chunked if the tokenizer respects safe boundaries."""

    def __init__(self, suffix: str, model: bytes, *loader_args: str):
        self._encode, self.size, self._prefix = _LOADERS[suffix](model, *loader_args)
        self._known = ChunkCache(_REMEMBERED_CHUNKS)
        probe = self._prefix + _PROBE_TEXT.encode()
        boundaries = find_safe_boundaries(*unpack_binary(pa.array([probe])))
        encoded_chunks = self._encode(
            [probe[start:stop] for start, stop in pairwise(boundaries)]
        )
        self.splits = [b"".join(encoded_chunks)] == self._encode([probe])

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        data, boundaries, chunk_offsets = self._split(texts)
        counts = [
            _id_counts(dictionary)[indices]
            for dictionary, indices in self._batches(data, boundaries)
        ]
        return np.diff(_cumulative_offsets(counts)[chunk_offsets])

    def ids(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, boundaries, chunk_offsets = self._split(texts)
        encoded = [
            dictionary.take(indices)
            for dictionary, indices in self._batches(data, boundaries)
        ]
        ids = np.concatenate(
            [np.empty(0, np.uint8), *(unpack_binary(batch)[0] for batch in encoded)]
        ).view("<u4")
        offsets = _cumulative_offsets([_id_counts(batch) for batch in encoded])[
            chunk_offsets
        ]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self._prefix:
            texts = pa.array(
                [text and self._prefix + text for text in texts.to_pylist()],
                pa.binary(),
            )
        data, offsets = unpack_binary(texts)
        boundaries = (
            find_safe_boundaries(data, offsets) if self.splits else np.unique(offsets)
        )
        return data, boundaries, np.searchsorted(boundaries, offsets)

    def _batches(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield dictionary-encoded batches: the packed ids of the distinct chunks, and each chunk's index into them."""
        edges = np.searchsorted(
            boundaries,
            np.linspace(0, len(data), len(data) // _BATCH_BYTES + 2, dtype=np.int64),
        )
        for start, stop in pairwise(np.unique(edges)):
            chunks = pack_binary(data, boundaries[start : stop + 1]).dictionary_encode()
            yield self._known.look_up(
                chunks.dictionary, self._encode_new
            ), chunks.indices.to_numpy()
        pa.default_memory_pool().release_unused()

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.to_numpy(zero_copy_only=False).tolist()
        batches = (
            texts[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(texts), _CHUNKS_PER_CALL)
        )
        return pa.array(
            list(chain.from_iterable(map(self._encode, batches))), pa.binary()
        )


def _id_counts(packed: pa.Array) -> np.ndarray:
    return np.diff(unpack_binary(packed)[1]) // _ID_BYTES


def _cumulative_offsets(counts: list[np.ndarray]) -> np.ndarray:
    return np.cumsum(np.concatenate([[0], *counts]))


def _pack_ids(ids: Iterable[list[int]]) -> list[bytes]:
    return [np.array(token_ids, "<u4").tobytes() for token_ids in ids]


_LoadedTokenizer = tuple[Callable[[list[bytes]], list[bytes]], int, bytes]
"""The batch encode function (texts to packed ids), the vocabulary size, and the prefix to prepend to each full text."""


def _load_json(model: bytes) -> _LoadedTokenizer:
    from tokenizers import Tokenizer

    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    separators = [
        (token.content.encode(), token_id)
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
        if token.special
        and not (token.lstrip or token.rstrip or token.single_word or token.normalized)
    ]

    def tokenize(texts: Iterable[bytes]) -> Iterator[list[int]]:
        inputs = [text.decode(errors="replace") for text in texts]
        return (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            )
        )

    def encode(texts: list[bytes]) -> list[bytes]:
        """Encode texts joined by a special token to amortize per-input overhead, which dominates for short texts.

        Falls back to one input per text if no separator is available or a text contains it.
        """
        for separator, separator_id in separators[:1]:
            groups = (
                texts[start : start + _CHUNKS_PER_INPUT]
                for start in range(0, len(texts), _CHUNKS_PER_INPUT)
            )
            ids = np.fromiter(
                chain.from_iterable(
                    tokenize(separator.join([*group, b""]) for group in groups)
                ),
                "<u4",
            )
            ends = np.flatnonzero(ids == separator_id)
            if len(ends) == len(texts):
                packed = pack_binary(
                    np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
                )
                return packed.to_numpy(zero_copy_only=False).tolist()
        return _pack_ids(tokenize(texts))

    return encode, tokenizer.get_vocab_size(), b""


def _load_sentencepiece(model: bytes) -> _LoadedTokenizer:
    from sentencepiece import SentencePieceProcessor

    # SentencePiece may prepend a space (the dummy prefix) to every input, but only a text's first chunk should get it.
    base, no_prefix = (
        SentencePieceProcessor(model_proto=model + override)
        for override in (b"", _NO_DUMMY_PREFIX)
    )
    processor, prefix = (
        (no_prefix, b" ")
        if no_prefix.encode(" " + _PROBE_TEXT) == base.encode(_PROBE_TEXT)
        else (base, b"")
    )
    return (
        lambda texts: _pack_ids(processor.encode(texts, num_threads=1)),
        processor.vocab_size(),
        prefix,
    )


def _load_tiktoken(model: bytes, pattern: str) -> _LoadedTokenizer:
    from tiktoken import Encoding

    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, model.splitlines()))
    }
    tokenize = Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary

    def encode(texts: list[bytes]) -> list[bytes]:
        return _pack_ids(tokenize(text.decode(errors="replace")) for text in texts)

    return encode, max(ranks.values()) + 1, b""


_LOADERS = {
    ".json": _load_json,
    ".model": _load_sentencepiece,
    ".tiktoken": _load_tiktoken,
}


class BroadcastTokenizer:
    """A tokenizer file broadcast to all executors.

    ``.json`` is loaded by tokenizers, ``.model`` by sentencepiece, and ``.tiktoken`` by tiktoken with
    ``split_pattern``. A relative ``name`` is resolved against ``folder``, which defaults to the ``TOKENIZER_DIR``
    environment variable. No BOS, EOS or other special tokens are added; special token strings within a text get the
    library's default handling.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str | None = None,
        split_pattern: str = RANKS_PATTERN,
    ):
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
        if path.suffix not in _LOADERS:
            raise ValueError(
                f"Expected a .json, .model or .tiktoken file, not {path.name}"
            )
        self.name = path.name
        loader_args = [split_pattern] if path.suffix == ".tiktoken" else []
        self._shared = spark.sparkContext.broadcast(
            {"file": (path.suffix, path.read_bytes(), *loader_args)}
        )

    def encoder(self) -> Encoder:
        """Return this process's encoder, cached in the broadcast value that a worker retains while its tasks use it."""
        cache = self._shared.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(*cache["file"])
        return cache["encoder"]
