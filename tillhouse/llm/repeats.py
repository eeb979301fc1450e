"""Exact substring deduplication using a sparse suffix array (based on Lee et al., ACL 2022).

A full suffix array would shuffle on the order of a hundred times the corpus size. The same duplicates can be found from
a content-defined sample of the suffixes, as described in :mod:`stretches`:

1. Suffixes with a unique prefix are discarded up front, and identical stretches are collapsed into one row with a
   count, so a passage that appears in a third of all documents costs no more than its distinct contexts.
2. :mod:`prefix_doubling` ranks the remaining suffixes until they are unique or tied on half a window.
3. A final doubling step, on both sides of the anchor, resolves every window of the stretches that are still tied.

Hashing causes no false negatives. A false positive requires a 64-bit digest collision between two different stretches
with the same ``opening``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import unpack_binary, align_batches_to_groups
from tillhouse.llm.corpus import (
    left_join_as_struct,
    doc_id,
    unique_column_name,
    text_bytes,
    text_hash,
)
from tillhouse.llm.prefix_doubling import find_tied_suffixes
from tillhouse.llm.stretches import (
    STRETCH_FIELDS,
    WindowGeometry,
    find_duplicate_windows,
    sample_spans,
)
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.storage.scratch import materialize_and_cleanup, materialize, release

_TEXT_KEYS = ["doc_id", "text_hash"]
_STRETCH_KEYS = ["opening", "digest"]
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, *, name: str = "spans", tie_size: int = 4096
) -> DataFrame:
    """Add column ``name`` with the maximal byte spans covered by repeated substrings of at least ``min_bytes``.

    A substring is repeated if it also starts at another position in the same row or any other, even if the occurrences
    overlap. All occurrences are marked, so duplicate rows are marked in full. Substrings never cross document
    boundaries. Spans are ascending ``start`` and ``stop`` UTF-8 byte offsets; null, empty and short texts have none.

    Groups of up to ``tie_size`` tied stretches are compared within one task. Larger groups are distributed across the
    cluster by window, with the same result.
    """
    geometry = WindowGeometry(min_bytes)
    texts = docs.select(
        doc_id(), text_hash().alias("text_hash"), text_bytes().alias("text")
    )
    texts = texts.filter(F.length("text") >= min_bytes)

    def compute_spans() -> DataFrame:
        occurrences = _find_shared_prefixes(texts, geometry)
        ranges = materialize_and_cleanup(
            lambda: _find_repeated_ranges(
                _find_tied_stretches(occurrences, texts, geometry), geometry, tie_size
            )
        )
        # In a run of consecutive copies, each starts one byte after the start of the previous copy's last window.
        stop = f"start + part_stop + (copies - 1) * (size - {min_bytes - 1}) AS stop"
        return _merge_spans(
            occurrences.join(ranges, _STRETCH_KEYS).selectExpr(
                *_TEXT_KEYS, "start + part_start AS start", stop
            )
        )

    temp_col = unique_column_name(docs, f"_{name.lower()}")
    joined = left_join_as_struct(
        docs,
        materialize_and_cleanup(compute_spans),
        temp_col,
        doc_id=F.col("doc_id").cast("long"),
        text_hash=text_hash(),
    )
    return joined.withColumn(
        name, F.coalesce(F.col(temp_col)["spans"], F.array().cast(_SPANS_TYPE))
    ).drop(temp_col)


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping all rows.

    A character is removed if any of its bytes is in a span. Text without repeats, including null, is unchanged; fully
    repeated text becomes empty.
    """
    spans_col = unique_column_name(docs, "_spans")
    deduplicated_text = F.when(
        F.col("text").isNotNull(),
        remove_spans(spans_col, whole_characters=True).cast("string"),
    )
    return (
        find_repeats(docs, min_bytes, name=spans_col)
        .withColumn("text", deduplicated_text)
        .drop(spans_col)
    )


def remove_spans(spans_col: str = "spans", whole_characters: bool = False) -> Column:
    """Return the text as bytes, with the spans in ``spans_col`` removed."""

    def strip_spans(text: bytes, starts: list[int], stops: list[int]) -> bytes:
        parts = (
            text[start:stop] for start, stop in zip([0, *stops], [*starts, len(text)])
        )
        if whole_characters and starts:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    @F.arrow_udf("binary")
    def without_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        return pa.array(
            map(strip_spans, texts.to_pylist(), starts.to_pylist(), stops.to_pylist()),
            pa.binary(),
        )

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on its result.
    return without_spans.asNondeterministic()(
        text_bytes(), F.col(spans_col)["start"], F.col(spans_col)["stop"]
    )


def _find_shared_prefixes(texts: DataFrame, geometry: WindowGeometry) -> DataFrame:
    """Return occurrences of stretches whose suffix shares a prefix with another. Only numeric columns are shuffled."""

    def sample_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            samples = [
                np.hstack(list(sample_spans(text, geometry)))
                for text in batch["text"].to_pylist()
            ]
            text_keys = batch.select(_TEXT_KEYS).take(
                np.repeat(
                    np.arange(len(samples)), [sample.shape[1] for sample in samples]
                )
            )
            yield pa.record_batch(
                [*text_keys.columns, *np.hstack(samples)],
                [*_TEXT_KEYS, *STRETCH_FIELDS],
            )

    sampled = materialize(
        texts.mapInArrow(
            sample_stretches,
            ", ".join(f"{name} long" for name in [*_TEXT_KEYS, *STRETCH_FIELDS]),
        )
    )
    shared_prefixes = (
        sampled.groupBy("opening")
        .agg(F.sum("copies").alias("weight"))
        .filter("weight > 1")
        .select("opening")
    )
    occurrences = materialize(
        sampled.join(prepare_for_skew_join(shared_prefixes), "opening", "left_semi")
    )
    release(sampled)
    return occurrences


def _deduplicate_stretches(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate stretches and sum their ``copies``. ``bytes`` comes from the first occurrence, even on task retries."""
    first = F.min(F.struct(*_TEXT_KEYS, "start", "size", "lead")).alias("first")
    distinct = (
        occurrences.groupBy(*_STRETCH_KEYS)
        .agg(F.sum("copies").alias("copies"), first)
        .select("*", "first.*")
    )
    to_extract = F.sort_array(
        F.collect_list(F.struct("start", "size", "lead", "copies", *_STRETCH_KEYS))
    ).alias("wanted")
    join_key = F.struct(*_TEXT_KEYS).alias("key")
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy("key")).alias("copy")
    )
    texts = texts.select(join_key, "text").select("*", row_number).filter("copy = 1")

    def extract_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = unpack_binary(batch["text"])
            stretches = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            starts = (
                np.repeat(offsets[:-1], batch["wanted"].value_lengths())
                + stretches["start"].to_numpy()
            )
            data, stops = data.tobytes(), starts + stretches["size"].to_numpy()
            slices = pa.array(
                [
                    data[start:stop]
                    for start, stop in zip(starts.tolist(), stops.tolist())
                ],
                pa.binary(),
            )
            yield stretches.drop_columns(["start", "size"]).append_column(
                "bytes", slices
            )

    joined = texts.join(
        distinct.select(join_key, "*").groupBy("key").agg(to_extract), "key"
    ).select("text", "wanted")
    return joined.mapInArrow(
        extract_bytes, "lead long, copies long, opening long, digest long, bytes binary"
    )


def _find_tied_stretches(
    occurrences: DataFrame, texts: DataFrame, geometry: WindowGeometry
) -> DataFrame:
    """Return stretches with a non-unique core, along with its ``rank`` and its ``left`` and ``right`` context bytes."""

    def compute() -> DataFrame:
        with_ids = _deduplicate_stretches(occurrences, texts).withColumn(
            "suffix", F.monotonically_increasing_id()
        )
        stretches = materialize(with_ids, compression="zstd")
        suffixes = stretches.selectExpr(
            "suffix",
            "copies",
            f"substring(bytes, int(lead) + 1, {geometry.core}) AS prefix",
        )
        contexts = stretches.select(
            "suffix",
            "copies",
            *_STRETCH_KEYS,
            F.expr("substring(bytes, 1, int(lead))").alias("left"),
            F.expr(f"substring(bytes, int(lead) + {geometry.core + 1})").alias("right"),
        )
        return contexts.join(
            find_tied_suffixes(suffixes, geometry.seed, geometry.core), "suffix"
        ).drop("suffix")

    return materialize_and_cleanup(compute, compression="zstd")


def _find_repeated_ranges(
    tied: DataFrame, geometry: WindowGeometry, tie_size: int
) -> DataFrame:
    """Return the byte range covered by each stretch's repeated windows. They all overlap, so the range is contiguous."""
    is_small = F.col("members") <= tie_size
    return _compare_within_partitions(tied.filter(is_small), geometry).union(
        _compare_by_shuffle(tied.filter(~is_small), geometry)
    )


def _compare_within_partitions(tied: DataFrame, geometry: WindowGeometry) -> DataFrame:
    def compare_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "rank"):
            ranks, copies, left_lengths, right_lengths = (
                batch[name].to_numpy() for name in ("rank", "copies", "lead", "rest")
            )
            left, right = (
                unpack_binary(batch[name])[0].reshape(-1, geometry.slack)
                for name in ("left", "right")
            )
            is_repeated = find_duplicate_windows(
                ranks, copies, left[:, ::-1], right, left_lengths, right_lengths
            )
            starts = left_lengths - (
                geometry.slack - is_repeated[:, ::-1].argmax(axis=1)
            )
            stops = left_lengths - is_repeated.argmax(axis=1) + geometry.window
            columns = [*batch.select(_STRETCH_KEYS).columns, starts, stops]
            yield pa.record_batch(
                columns, [*_STRETCH_KEYS, "part_start", "part_stop"]
            ).filter(is_repeated.any(axis=1))

    padded_cols = {
        "lead": F.length("left"),
        "rest": F.length("right"),
        "left": F.lpad("left", geometry.slack, F.lit(b"\0")),
        "right": F.rpad("right", geometry.slack, F.lit(b"\0")),
    }
    sorted_ties = (
        tied.drop("members")
        .repartition("rank")
        .sortWithinPartitions("rank")
        .withColumns(padded_cols)
    )
    return sorted_ties.mapInArrow(
        compare_windows, "opening long, digest long, part_start long, part_stop long"
    )


def _compare_by_shuffle(tied: DataFrame, geometry: WindowGeometry) -> DataFrame:
    contexts = tied.withColumns(
        {"lead": F.length("left"), "sides": F.concat("left", "right")}
    )
    windows = contexts.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.length("sides") - geometry.slack)).alias(
            "start"
        ),
    ).select(
        *_STRETCH_KEYS,
        "copies",
        "rank",
        F.col("start").cast("long"),
        (F.col("lead") - F.col("start")).alias("before"),
        F.substring("sides", F.col("start") + 1, geometry.slack).alias("sides"),
    )
    window_keys = ["rank", "before", "sides"]
    repeated = (
        windows.groupBy(*window_keys)
        .agg(F.sum("copies").alias("weight"))
        .filter("weight > 1")
        .select(*window_keys)
    )
    return (
        windows.join(prepare_for_skew_join(repeated), window_keys, "left_semi")
        .groupBy(*_STRETCH_KEYS)
        .agg(
            F.min("start").alias("part_start"),
            (F.max("start") + geometry.window).alias("part_stop"),
        )
    )


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into one ``spans`` array per text."""
    window_spec = Window.partitionBy(*_TEXT_KEYS).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn(
            "opens", F.when(F.col("start") <= prev_max_stop, 0).otherwise(1)
        )
        .withColumn(
            "run",
            F.sum("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*_TEXT_KEYS, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*_TEXT_KEYS)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
