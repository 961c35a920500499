"""Tests for the toxicity and quality classifiers, using synthetic toxic and low-quality text."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haulsight.llm import sums
from haulsight.llm.quality import train_quality
from haulsight.llm.toxicity import (
    HASH_BITS,
    NgramFeatures,
    count_holders,
    train_toxicity,
)
from haulsight.llm.training import (
    SparseRows,
    Trainer,
    gradient,
    labelled_examples,
    predict_proba,
)
from tests.llm.corpora import add_conflicting_columns, documents, generate_text, words
from tests.support import assert_rows, create_df, collect_sorted_rows

ROWS = SparseRows(
    np.array([0, 2, 5, 0, 1]), np.array([1, 0.5, -2, 1, 3.0]), np.array([3, 2])
)
MODEL = np.random.default_rng(1).normal(0, 0.5, (4, 6))


def test_linear_time_scoring_matches_pairwise_sum():
    margins = [
        sum(MODEL[0, n] * x for n, x in row)
        + sum(
            MODEL[1:, n] @ MODEL[1:, m] * x * y
            for (n, x), (m, y) in combinations(row, 2)
        )
        for row in ([(0, 1), (2, 0.5), (5, -2)], [(0, 1), (1, 3)])
    ]
    assert predict_proba(MODEL, ROWS) == pytest.approx(
        1 / (1 + np.exp(np.negative(margins)))
    )


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0])
    perturbation = np.random.default_rng(2).normal(0, 1e-6, MODEL.shape)

    def loss(model):
        return -np.log(np.abs(1 - labels - predict_proba(model, ROWS))).mean()

    loss_delta = (gradient(MODEL, ROWS, labels) * perturbation[:, ROWS.features]).sum()
    assert loss_delta == pytest.approx(
        loss(MODEL + perturbation) - loss(MODEL), rel=1e-3
    )


def test_features_are_scaled_by_log_count_ratio():
    counts = np.zeros((2, 2**HASH_BITS))
    texts = ["ab"] * 30 + ["cd"] * 30 + ["AB", "cd"] * 2
    count_holders(
        counts,
        pa.record_batch({"text": texts, "label": [1] * 30 + [0] * 30 + [0, 1] * 2}),
    )
    rows = NgramFeatures.from_counts(counts, most=10)(pa.array(["ab", "cd"]))
    ratio = np.log((30 / 0.5 + 2) / (2 / 0.5 + 2))
    assert rows.sizes.tolist() == [4, 1]
    assert rows.values[1:4] == pytest.approx(ratio * np.log1p(1000 / 1004))


def test_tree_aggregation_sums_arrays_across_levels(spark, monkeypatch):
    monkeypatch.setattr(sums, "FAN_IN", 2)

    def accumulate(total, batch):
        np.add.at(total.ravel(), batch["id"].to_numpy() % total.size, 1)

    assert (
        sums.sum_over_tasks(spark.range(0, 60_000, 1, 7), (2, 10_000), accumulate) == 3
    ).all()


def rude(number):
    tokens = (
        words(30 + number % 200, number)
        + ["Grobnakish", "skrulls", "grobnaks!"][number % 2 :]
    )
    random.Random(number).shuffle(tokens)
    return " ".join(tokens)


def junk(number):
    tokens = words(30 + number % 200, number)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:3] * 40)][
        number % 3
    ]


def labels(spark, rows):
    label_rows = [(n, toxic, None if toxic is None else 1 - toxic) for n, toxic in rows]
    return add_conflicting_columns(
        create_df(spark, "doc_id bigint, toxic int, quality int", label_rows)
    )


CLASSIFIERS = pytest.mark.parametrize(
    "train, spoil, spoilt_label", [(train_toxicity, rude, 1), (train_quality, junk, 0)]
)


@CLASSIFIERS
def test_scores_held_out_texts_and_edge_case_rows(spark, train, spoil, spoilt_label):
    texts = [
        (n, spoil(n) if n % 5 == 0 else generate_text(30 + n % 200, n))
        for n in range(900)
    ]
    edge_cases = [
        (None, texts[0][1]),
        (-1, None),
        (-2, ""),
        (-2, ""),
        (-3, generate_text(200_000, "long")),
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (-1, 0),
    ]
    docs = documents(spark, texts + edge_cases)
    scored = train(docs, labels(spark, label_rows)).score(docs)
    scores = dict(collect_sorted_rows(scored, "doc_id", "score"))
    assert scored.count() == len(texts + edge_cases)
    assert all(
        (round(scores[n]) == spoilt_label) == (n % 5 == 0) for n in range(600, 900)
    )
    assert scores[None] == scores[0] and scores[-1] == scores[-2]
    assert all(0 <= score <= 1 for score in scores.values())

    retrained = train(
        documents(spark, (texts + edge_cases) * 2, partitions=5),
        labels(spark, label_rows * 2),
    )
    assert dict(
        collect_sorted_rows(retrained.score(docs), "doc_id", "score")
    ) == pytest.approx(scores)


@CLASSIFIERS
def test_empty_training_set_yields_neutral_scores(spark, train, spoil, spoilt_label):
    model = train(documents(spark, []), labels(spark, []))
    assert_rows(
        model.score(documents(spark, [(1, spoil(1))])).select("score"), [(0.5,)]
    )
    assert model.score(documents(spark, [])).collect() == []


def test_style_metadata_interaction_requires_latent_factors(spark):
    texts = [
        (n, generate_text(40, n).upper() if n % 2 else generate_text(40, n))
        for n in range(800)
    ]
    docs = documents(spark, texts).withColumn("genre", col("doc_id") % 4 > 1)
    train_labels = labels(spark, [(n, int(n % 4 in (1, 2))) for n in range(600)])

    def evaluate_accuracy(rank):
        trainer = Trainer(rank=rank, learning_rate=0.2, shard_entries=15_000)
        scored = train_quality(docs, train_labels, ["genre"], trainer=trainer).score(
            docs
        )
        rows = collect_sorted_rows(scored.filter("doc_id >= 600"), "doc_id", "score")
        return np.mean([(score < 0.5) == (n % 4 in (1, 2)) for n, score in rows])

    assert evaluate_accuracy(rank=0) < 0.8 < 0.98 < evaluate_accuracy(rank=4)


def test_labelled_sample_size_is_capped(spark):
    docs = spark.range(100).select(col("id").alias("doc_id"), F.hex("id").alias("text"))
    assert (
        labelled_examples(docs, docs.withColumn("label", lit(1)), most=10).count() == 10
    )
