"""Compute token count and token id columns."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import pack_binary
from tillhouse.llm.corpus import text_bytes, text_or_empty
from tillhouse.llm.encoding import BroadcastTokenizer


def count_tokens(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, without a shuffle. Both are 0 for null or empty text.

    The Python UDF returns only the counts. Very long texts use the same batched encoding; see :mod:`encoding`.
    """

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(tokenizer.encoder().lengths(texts))

    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_tokens": token_count(text_bytes()),
        }
    )


def encode_token_ids(
    tokenizer: BroadcastTokenizer, column: str = "text", end_id: int | None = None
) -> Column:
    """Tokenize text into a binary column of little-endian uint32 ids, appending ``end_id`` if given."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pack_binary(*tokenizer.encoder().ids(texts, end_id))

    return encode(text_bytes(column))
