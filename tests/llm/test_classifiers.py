"""Test the quality and toxicity classifiers: held-out accuracy, scoring formulas and edge cases."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    random_words,
)
from tests.support.brute_force import read_table_rows
from tests.support.frames import assert_same_rows, make_df, collect_rows
from wakeline.llm import quality, queries, toxicity
from wakeline.llm.factorization import FactorizationMachine, TrainingConfig

LABELS_SCHEMA = "doc_id bigint, label bigint"


def score_toxicity(given, labels):
    return toxicity.score_toxicity(given, toxicity.fit_toxicity(given, labels))


@pytest.mark.parametrize(
    ("query", "column", "folds", "remainder", "threshold"),
    [(queries.quality_scores, 1, 4, 2, 0.7), (queries.toxicity_scores, 2, 5, 0, 0.5)],
)
def test_held_out_recall_is_high_for_both_classes(
    spark, test_data, query, column, folds, remainder, threshold
):
    sf_dir = str(test_data / "sf0.1")
    labels = {row[0]: row[column] for row in read_table_rows(sf_dir, "labels")}
    rows = collect_rows(query(spark, sf_dir))
    assert len(rows) == 10_000
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == remainder)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    for label in (0, 1):
        is_correct = [
            row[3] == label for row in rows if row[1] and labels.get(row[0]) == label
        ]
        assert len(is_correct) > 50 and np.mean(is_correct) > 0.9


def test_held_out_labels_are_excluded_from_training(spark):
    labels = make_df(
        spark, "doc_id bigint, toxic bigint", [(n, 1) for n in range(-50, 50)]
    )
    expected = [(n, 1) for n in range(-50, 50) if zlib.crc32(str(n).encode()) % 5]
    assert_same_rows(queries.TOXICITY_SPLIT.training_labels(labels, "toxic"), expected)


@pytest.mark.parametrize("score", [quality.score_quality, score_toxicity])
def test_edge_case_rows_are_scored_by_text_only(any_scale, score):
    rows = [
        (n, random_text(n, 50) + " BUY!! NOW!!" * 20 * (n % 2), "a") for n in range(40)
    ] + edge_case_rows()
    labels = [(n, n % 2) for n in range(30)] + [
        (None, 1),
        (31, None),
        (32, 7),
        (1, 1),
        (404, 0),
    ]
    scored_rows = collect_rows(
        score(
            make_documents_df(any_scale, rows),
            make_df(any_scale, LABELS_SCHEMA, labels),
        )
    )

    assert_same_rows([row[:1] for row in scored_rows], [row[:1] for row in rows])
    assert all(0 <= value <= 1 for _, value in scored_rows)
    scores_by_id = dict(scored_rows)
    assert scores_by_id[9001] == scores_by_id[9002]
    assert [round(scores_by_id[n]) for n in range(30, 40)] == [0, 1] * 5


@pytest.mark.parametrize("score", [quality.score_quality, score_toxicity])
@pytest.mark.parametrize(
    ("count", "labels", "share"),
    [(0, [(0, 1)], None), (3, [], 0.5), (3, [(0, 1), (1, 1)], 0.75)],
)
def test_missing_class_falls_back_to_smoothed_prior(spark, score, count, labels, share):
    input_df = make_documents_df(
        spark, [(n, random_text(n, 9), "a") for n in range(count)]
    )
    scored_df = score(input_df, make_df(spark, LABELS_SCHEMA, labels))
    assert_same_rows(scored_df, [(n, share) for n in range(count)], tolerance=1e-6)


def test_discriminant_score_matches_gaussian_posterior(spark):
    rng = np.random.default_rng(1)
    num_features = len(quality.STATISTICS)
    classes = [
        rng.normal(0, 1.4, (60, num_features)),
        rng.normal(0.1, 1, (90, num_features)),
    ]
    rows = [
        (point.tolist(), label)
        for label, points in enumerate(classes)
        for point in points
    ]
    train_df = spark.createDataFrame(rows, "statistics array<double>, label int")
    model = quality.fit_quality(train_df, pooling=0.3, shrinkage=0.1)

    all_points = np.vstack(classes)
    pooled_covariance = (
        sum(np.cov(points.T, bias=True) * len(points) for points in classes) / 150
    )
    densities = []
    for points in classes:
        covariance = 0.7 * np.cov(points.T, bias=True) + 0.3 * pooled_covariance
        covariance = 0.9 * covariance + 0.1 * np.diag(all_points.var(axis=0) + 1e-4)
        centered = all_points - points.mean(axis=0)
        exponent = -np.sum(centered @ np.linalg.inv(covariance) * centered, axis=1) / 2
        densities.append(
            (len(points) + 1) * np.exp(exponent) / np.linalg.det(covariance) ** 0.5
        )
    expected = [(value,) for value in (densities[1] / sum(densities)).tolist()]
    assert_same_rows(train_df.select(model.score("statistics")), expected)


def test_factorization_machine_sums_all_pairwise_interactions():
    terms = np.array([1, 2, 3, 4, 1, 2, 3, 4], np.int32)
    bounds = np.array([0, 4, 8])
    model = FactorizationMachine.fit(terms, bounds, np.array([1, 0]), TrainingConfig())
    scaled_params = model.parameters / 2
    interaction_sum = sum(a[1:] @ b[1:] for a, b in combinations(scaled_params, 2))
    expected = 1 / (
        1 + np.exp(-model.bias - scaled_params[:, 0].sum() - interaction_sum)
    )
    assert model.predict(terms, bounds)[0] == pytest.approx(expected, rel=1e-5)


def test_toxicity_model_learns_term_interactions(spark):
    # Each synthetic insult is toxic for only one synthetic group, so no term is predictive alone.
    rng = random.Random(2)
    filler = random_words(0, 30)
    insults = ["zorp", "blag"]
    groups = ["quux", "fnord"]
    rows = [
        (n, " ".join([insults[n % 2], groups[n // 2 % 2], *rng.sample(filler, 4)]), "a")
        for n in range(800)
    ]
    labels = [(n, int(n % 2 == n // 2 % 2)) for n in range(800)]
    scores = dict(
        collect_rows(
            score_toxicity(
                make_documents_df(spark, rows),
                make_df(spark, LABELS_SCHEMA, labels[:600]),
            )
        )
    )
    assert np.mean([round(scores[n]) == label for n, label in labels[600:]]) > 0.95


def test_model_trained_on_small_sample_detects_toxicity_at_end_of_long_text(
    spark, monkeypatch
):
    original_fit = FactorizationMachine.fit
    sample_sizes = []

    def fit_spy(terms, bounds, labels, training):
        sample_sizes.append((len(labels), len(terms)))
        return original_fit(terms, bounds, labels, training)

    rows = [
        (n, random_text(n, 20) + " zorp blag" * (n % 10 == 0), "a") for n in range(2000)
    ]
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n % 10 == 0)) for n in range(2000)])
    with monkeypatch.context() as patch:
        patch.setattr(FactorizationMachine, "fit", fit_spy)
        model = toxicity.fit_toxicity(
            make_documents_df(spark, rows), labels, max_examples=400, max_terms=12_000
        )
    assert 300 < sample_sizes[0][0] <= 400 and sample_sizes[0][1] <= 12_000

    long_text = random_text("long", 120_000)
    input_df = make_documents_df(
        spark, [(1, long_text, "a"), (2, f"{long_text} Zorp, blag!", "a")]
    )
    filtered_df = toxicity.drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert collect_rows(filtered_df.select("doc_id", col("score"))) == [(1, "theirs")]


def test_weakly_correlated_common_terms_do_not_cause_false_positives():
    rng = np.random.default_rng(3)
    labels = np.arange(4000) % 2
    term_lists = [
        [*np.flatnonzero(rng.random(200) < 0.5 + 0.1 * label), *[-1, -2][: 2 * label]]
        for label in labels
    ]
    terms = np.concatenate(term_lists).astype(np.int32)
    bounds = np.cumsum([0, *map(len, term_lists)])
    model = FactorizationMachine.fit(terms, bounds, labels, TrainingConfig())
    assert set(model.vocabulary[model.telling]) == {-1, -2}
    assert model.predict(np.arange(200, dtype=np.int32), np.array([0, 200]))[0] < 0.5
