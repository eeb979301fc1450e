"""Quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., KDD 2013) uses per-feature learning rates, and its L1 penalty keeps the
weights of rare n-grams at exactly zero. Shards are trained in parallel and their weights are averaged. Scores are
computed from the sparse dot product of a text's features and those weights; no other document fields are used.
"""

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import iter_text_blocks
from tillhouse.llm.corpus import doc_id, text_bytes
from tillhouse.operators.joins import semi_join
from tillhouse.storage.scratch import materialize, scratch_scope

# Matches a word or a run of symbols. Case and symbols are preserved because all caps and noise signal low quality.
_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+")
# Replaces any token equal to the previous one, so repetition is learned as one feature rather than per word.
_REPEAT_MARKER = 1
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class NgramHasher:
    """Hashes word n-grams up to ``order`` into ``2 ** bits`` features, plus a constant intercept feature."""

    order: int = 2
    bits: int = 20

    @property
    def size(self) -> int:
        return (1 << self.bits) + 1

    def features(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return unique feature indices and values. Counts are normalized and square-rooted to reduce length bias."""
        blocks = [
            np.fromiter(map(crc32, _TOKEN.findall(block)), np.uint64)
            for block in iter_text_blocks(text)
        ]
        token_hashes = np.concatenate(blocks)
        token_hashes[1:][token_hashes[1:] == token_hashes[:-1]] = _REPEAT_MARKER
        ngrams = [token_hashes * _GOLDEN_RATIO]
        for offset in range(1, self.order):
            ngrams.append((ngrams[-1][:-1] + token_hashes[offset:]) * _GOLDEN_RATIO)
        indices, counts = np.unique(
            (np.concatenate(ngrams) >> 64 - self.bits).astype(np.int32),
            return_counts=True,
        )
        return np.append(indices, 1 << self.bits), np.append(
            np.sqrt(counts / max(counts.sum(), 1)), 1.0
        )


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001
    epochs: int = 3

    def fit(
        self,
        examples: Iterable[tuple[np.ndarray, np.ndarray, float]],
        num_features: int,
    ) -> np.ndarray:
        """Train on ``(indices, values, label)`` examples in input order and return the weights.

        As in the paper, ``z`` accumulates adjusted gradients and ``n`` accumulates squared gradients.
        """
        z = np.zeros(num_features)
        n = np.zeros(num_features)
        for indices, values, label in list(examples) * self.epochs:
            old_z, old_n = z[indices], n[indices]
            weights = self._leader(old_z, old_n)
            gradient = (_sigmoid(weights @ values) - label) * values
            n[indices] = new_n = old_n + gradient**2
            z[indices] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )
        return self._leader(z, n)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per hashed feature, so its size is independent of the corpus."""

    hasher: NgramHasher
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` and ``predicted`` columns without a shuffle.

        ``score`` is the probability of label 1 given the full text, and ``predicted`` is 1 if ``score >= threshold``.
        Null or empty text is scored using only the intercept.
        """
        hasher = self.hasher
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            features = map(hasher.features, texts.to_pylist())
            return pa.array(
                [
                    _sigmoid(weights.value[indices] @ values)
                    for indices, values in features
                ],
                pa.float64(),
            )

        # Marked nondeterministic only to stop Spark from evaluating the UDF again for a filter on the result.
        scored = docs.withColumn(
            "score", probability.asNondeterministic()(text_bytes())
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Filter to documents that score at least ``threshold``, preserving the input columns."""
        wrapped = docs.select(F.struct("*").alias("document"), "text")
        return (
            self.score(wrapped, threshold).filter("predicted = 1").select("document.*")
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    hasher: NgramHasher = NgramHasher(),
    optimizer: FtrlConfig = FtrlConfig(),
    max_examples: int = 32_000,
    shard_size: int = 4_000,
) -> QualityModel:
    """Train a classifier on ``docs`` joined to ``labels`` on ``doc_id``, using the 0/1 target in ``label_col``.

    The model is fitted on a hash-based sample of at most ``max_examples`` labelled documents, about ``shard_size`` per
    task, and is independent of partitioning. Null ids and labels are dropped. For duplicate ids, labels are averaged
    and the lexicographically largest text is used. With no training examples, every text scores 0.5.
    """
    texts = docs.select(doc_id(), text_bytes().alias("text"))
    valid_labels = labels.select(
        doc_id(), F.col(label_col).cast("double").alias("label")
    ).dropna()
    valid_labels = semi_join(
        valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label")),
        texts,
        "doc_id",
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by("draw").to_pylist()
        weights = optimizer.fit(
            ((*hasher.features(row["text"]), row["label"]) for row in rows), hasher.size
        )
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero_indices, "weight": weights[nonzero_indices] * len(rows)}
        )

    with scratch_scope():
        sample = materialize(
            valid_labels.withColumn("draw", F.xxhash64("doc_id"))
            .orderBy("draw")
            .limit(max_examples)
        )
        num_examples = sample.count()
        weight_sums = (
            texts.join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id", "label", "draw")
            .agg(F.max("text").alias("text"))
            .withColumn(
                "shard",
                F.pmod("draw", F.lit(max(1, math.ceil(num_examples / shard_size)))),
            )
            .groupBy("shard")
            .applyInArrow(fit_shard, "feature long, weight double")
            .groupBy("feature")
            .agg(
                F.sum(F.col("weight").cast("decimal(28, 9)"))
                .cast("double")
                .alias("weight")
            )
            .toArrow()
        )
    weights = np.zeros(hasher.size, np.float32)
    weights[weight_sums["feature"].to_numpy()] = weight_sums["weight"].to_numpy() / max(
        num_examples, 1
    )
    return QualityModel(hasher, weights)
