"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, KDD 2017).

Two texts compress well together if their Lempel-Ziv dictionaries are similar. A fingerprint is a bottom-k sketch of a
text's dictionary, and comparing two fingerprints estimates the Jaccard similarity of the dictionaries. No word
tokenization is needed, so this works for any writing system, as well as source code and tables.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tillhouse.llm.corpus import text_bytes

SIGNATURE_SIZE = 128


def extract_lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by scanning left to right and adding the shortest unseen phrase at each step."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def phrase_fingerprint(column: str = "text", size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest 32-bit phrase hashes of the full text, ascending, as eight hex digits each.

    If there are fewer than ``size`` hashes, all are included. Null or empty text yields the empty string.
    """

    def compute_signature(text: bytes) -> str:
        dictionary = extract_lz78_phrases(text.decode(errors="replace"))
        hashes = np.fromiter(
            map(xxh32_intdigest, map(str.encode, dictionary)),
            np.uint32,
            len(dictionary),
        )
        hashes.sort()
        unique_hashes = np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        return unique_hashes[:size].astype(">u4").tobytes().hex()

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_signature, texts.to_pylist()), pa.string())

    return fingerprint(text_bytes(column))


def with_fingerprints(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add a ``fingerprint`` column using :func:`phrase_fingerprint`. Identical texts get identical fingerprints."""
    return docs.withColumn("fingerprint", phrase_fingerprint(size=size))


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from fingerprints of the given ``size``.

    The smallest hashes of the union are a uniform sample of both texts' phrases, and each fingerprint shows which of
    them its text contains. Returns 1 for two empty texts, and null if either fingerprint is null.
    """

    def estimate(*fingerprints: str | None) -> float | None:
        if None in fingerprints:
            return None
        hashes = np.sort(
            np.frombuffer(bytes.fromhex("".join(fingerprints)), ">u4").astype(np.uint32)
        )
        if not len(hashes):
            return 1.0
        is_shared = np.append(hashes[:-1] == hashes[1:], False)
        is_first = np.append(True, ~is_shared[:-1])
        return is_shared[is_first][:size].mean()

    @F.arrow_udf("double")
    def fingerprint_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(estimate, left_batch.to_pylist(), right_batch.to_pylist()), pa.float64()
        )

    return fingerprint_similarity(left, right)
