"""Tests for the quality classifier, including evaluation on held-out labels."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.making import (
    assert_columns_untouched,
    documents,
    executed_plan,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import jobs
from tillhouse.llm.classifier import FtrlConfig, NgramHasher, train
from tillhouse.llm.corpus import read_table


def low_quality_text(seed: int) -> str:
    # Deliberately corrupted synthetic text.
    return random_text(seed).upper().replace(" ", "!! ")


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_ftrl_matches_published_per_coordinate_algorithm():
    hasher = NgramHasher(bits=8)
    ftrl = FtrlConfig(l1=0.05, l2=0.3, epochs=2)
    examples = [
        (
            *hasher.features(
                (random_text(n) if n % 2 else low_quality_text(n)).encode()
            ),
            n % 2,
        )
        for n in range(12)
    ]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i: int) -> float:
        if abs(z[i]) <= ftrl.l1:
            return 0.0
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / (
            (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        )

    for indices, values, label in examples * 2:
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_weight(i) * x for i, x in zip(indices, values)))
            )
            - label
        )
        for i, x in zip(indices, values):
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / ftrl.alpha * compute_weight(i)
            n[i] += (error * x) ** 2
    fitted_weights = ftrl.fit(examples, hasher.size)
    assert fitted_weights == pytest.approx(
        [compute_weight(i) for i in range(hasher.size)]
    )
    assert 0 < np.count_nonzero(fitted_weights) < hasher.size


def test_classifies_held_out_documents_with_high_recall(spark, large):
    predictions_df = (
        jobs.quality_scores(spark, large)
        .filter("held_out")
        .join(read_table(spark, large, "labels"), "doc_id")
    )
    recall_by_label = dict(
        predictions_df.groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert recall_by_label[1] > 0.99 and recall_by_label[0] > 0.95


def test_weights_are_independent_of_held_out_labels_and_partitioning(
    spark, sample, tmp_path
):
    docs = read_table(spark, sample, "documents")
    labels_df = read_table(spark, sample, "labels")
    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    retrained_model = jobs.train_quality_model(docs.repartition(5), str(tmp_path))
    assert np.array_equal(
        jobs.train_quality_model(docs, sample).weights, retrained_model.weights
    )


def test_sharded_training_handles_edge_case_rows_and_labels(spark):
    rows = [
        (100 + n, random_text(100 + n) if n % 2 else low_quality_text(n), "a")
        for n in range(80)
    ] + edge_case_rows()
    label_rows = [(100 + n, n % 2) for n in range(70)] + [
        (None, 1),
        (4, None),
        (1, 0),
        (6, 1),
        (6, 0),
        (6, 1),
        (999, 1),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "score", F.lit("mine")
    )
    model = train(docs, labels(spark, label_rows), max_examples=60, shard_size=20)

    scored_rows = model.score(docs).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    filtered_df = model.keep(docs)
    assert (
        filtered_df.dtypes == docs.dtypes
        and executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert {
        row.doc_id for row in filtered_df.filter("doc_id BETWEEN 100 AND 179").collect()
    } == set(range(101, 180, 2))
    assert_columns_untouched(filtered_df)


def test_score_is_one_half_without_training_data(spark):
    model = train(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert [
        (row.score, row.predicted)
        for row in model.score(documents(spark, [(1, "text")])).collect()
    ] == [(0.5, 0)]
