"""Weighted source mixing with exact word budgets, implemented with DataFrame functions only.

Each source gets a word budget, filled first with as many full epochs as fit. For the remainder, its documents are
range-sorted by a pseudo-random hash key and selected until a distributed prefix sum of their sizes reaches the budget.
Only keys and sizes are sorted, and a large source is spread across tasks in proportion to its row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    left_join_as_struct,
    doc_id,
    unique_column_name,
    text_or_empty,
)
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.ordered import with_window_columns
from tillhouse.storage.scratch import materialize_and_cleanup, materialize

Weights = Mapping[str | None, float] | Sequence[float]
"""A source-to-weight mapping (0 if missing), or a sequence cycled over the sources in code point order, null last."""

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]++"


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long")


def _truncate_to_words(num_words: Column) -> Column:
    # A possessive quantifier is matched iteratively; any other kind would recurse once per word.
    pattern = F.concat(
        F.lit(f"^(?:{_SPACE}*+{_WORD}){{"), num_words.cast("string"), F.lit("}+")
    )
    return F.regexp_substr(text_or_empty(), pattern)


class Mixture:
    """A weighted mixture of ``docs`` by ``source``, with null treated as its own source.

    The total budget, ``share`` times the corpus word count, is allocated by ``weights``. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight to the other sources, up to their
    caps. A source's budget is its target rounded to whole words. The result is deterministic for the same rows and
    ``seed``, regardless of partitioning. Duplicate rows count separately, and documents with no words are never sampled.

    To budget in another unit, such as tokens, set ``size`` to the column holding that count; nulls count as 0.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        *,
        share: float = 1.0,
        max_epochs: int = 3,
        size: str | None = None,
        seed: int = 0,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if not weight_values or min(weight_values) < 0 or share < 0 or max_epochs < 1:
            raise ValueError(
                "Give at least one weight, no negative weight or share, and at least one epoch"
            )
        self._docs = docs
        self._source = F.col("source").cast("string")
        self._key = F.xxhash64(F.lit(seed), doc_id(), text_or_empty())
        doc_size = (
            F.greatest(F.col(size).cast("long"), F.lit(0)) if size else word_count()
        )
        self._has_size = doc_size > 0 if size else text_or_empty().rlike(_WORD)
        doc_metadata = docs.select(
            doc_id(), self._source, doc_size, self._key, F.monotonically_increasing_id()
        )
        self._sized = materialize(
            doc_metadata.toDF("doc_id", "source", "size", "key", "row")
        )
        sources = self._sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        self._budgets = materialize_and_cleanup(
            lambda: _budgets(_with_source_weights(sources, weights), share, max_epochs)
        )

    def plan(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        partial_epoch_size = F.greatest(F.lit(0), F.least("size", "unspent"))
        taken = (F.col("budget.epochs") * F.col("size") + partial_epoch_size).alias(
            "taken"
        )
        return self._in_order().select(
            "doc_id", "size", "budget.source_size", "budget.target", taken, "source"
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document copy. At most one copy per source is truncated, at a word boundary.

        Documents are only compared with their source's cutoff, so text is not shuffled unless there are very many sources.
        """
        last_sampled = F.max(F.struct("key", "unspent", "size")).alias("last")
        last_docs = (
            self._in_order()
            .filter("unspent > 0 AND size > 0")
            .groupBy("source")
            .agg(last_sampled)
        )
        cutoffs = left_join_as_struct(
            self._budgets, last_docs, "cut", source=F.col("source")
        ).select("source", "epochs", "cut.last.*")
        cutoff_col = unique_column_name(self._docs, "_cut")
        copy_col = unique_column_name(self._docs, "_copy")
        cutoff = F.col(cutoff_col)
        docs = left_join_as_struct(
            self._docs, materialize(cutoffs), cutoff_col, source=self._source
        ).filter(self._has_size)

        num_copies = cutoff["epochs"] + F.when(self._key < cutoff["key"], 1).otherwise(
            0
        )
        full_copies = docs.withColumn(
            copy_col, F.explode(F.array_repeat(F.lit(0), num_copies.cast("int")))
        )

        # Rows with the cutoff key are duplicates, so keep one and replicate it to fill the remaining budget.
        cutoff_docs = docs.filter(self._key == cutoff["key"]).dropDuplicates(
            [cutoff_col]
        )
        cutoff_docs = cutoff_docs.withColumn(
            copy_col,
            F.explode(F.sequence(cutoff["unspent"], F.lit(1), -cutoff["size"])),
        )
        num_words = F.ceil(F.col(copy_col) * word_count() / cutoff["size"])
        truncated = F.when(
            F.col(copy_col) < cutoff["size"], _truncate_to_words(num_words)
        ).otherwise(F.col("text"))
        return full_copies.union(cutoff_docs.withColumn("text", truncated)).drop(
            cutoff_col, copy_col
        )

    def _in_order(self) -> DataFrame:
        """Return each document with its source's ``budget`` and ``unspent``, the partial-epoch budget left before it."""
        cumulative = with_window_columns(
            self._sized,
            ["source"],
            ["key", "doc_id", "row"],
            totals={"reach": F.col("size")},
        )
        with_budget = left_join_as_struct(
            cumulative, self._budgets, "budget", source=F.col("source")
        )
        return with_budget.withColumn(
            "unspent", F.expr("budget.remainder - (reach - size)")
        )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        joined = left_join_as_struct(
            sources, weights_df, "named", source=F.col("source")
        )
        return joined.select(
            *sources.columns, F.coalesce("named.weight", F.lit(0.0)).alias("weight")
        )
    numbered = with_window_columns(
        sources, [], [F.isnull("source"), "source"], totals={"number": F.lit(1)}
    )
    index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        *sources.columns,
        F.get(F.lit([float(weight) for weight in weights]), index).alias("weight"),
    )


def _budgets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute each source's ``target`` and split its budget into full ``epochs`` and a ``remainder`` in words.

    Redistributing the excess (water-filling) converges to a level of words per unit weight. Sources reach their caps in
    order of cap-to-weight ratio, so the level is the maximum obtained by capping a prefix of that order and allocating
    the remaining budget by weight.
    """
    cap = F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(0)
    # Sort by descending cap-to-weight ratio so the running totals cover the sources that are still uncapped.
    sort_keys = [-F.try_divide("cap", "weight"), "source"]
    totals = {"open_cap": F.col("cap"), "open_weight": F.col("weight")}
    sources = materialize(
        with_window_columns(
            sources.withColumn("cap", cap), [], sort_keys, totals=totals
        )
    )
    total_size, total_cap = sources.agg(F.sum("source_size"), F.sum("cap")).first()
    uncapped_budget = F.lit(float(share) * (total_size or 0)) - (
        F.lit(total_cap or 0) - F.col("open_cap")
    )
    level = (
        sources.agg(F.max(F.try_divide(uncapped_budget, "open_weight"))).first()[0]
        or 0.0
    )

    budget = "CAST(round(target) AS BIGINT)"
    return sources.withColumn(
        "target", F.least(F.col("cap").cast("double"), F.col("weight") * level)
    ).selectExpr(
        "source",
        "source_size",
        "target",
        f"{budget} DIV greatest(source_size, 1) AS epochs",
        f"{budget} % greatest(source_size, 1) AS remainder",
    )
