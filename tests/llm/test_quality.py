"""Tests that the pairwise ranker recovers known weights and that its threshold is a quantile of all document scores."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bannerlake.llm.quality import (
    fit_pairwise_logistic,
    keep_good_documents,
    extract_document_features,
    train_quality_model,
)
from bannerlake.llm.text_features import FEATURES, compute_features
from bannerlake.workspace import create_local_df
from tests.comparing import collect_rows
from tests.llm.corpus import make_documents_df, random_prose, with_conflicting_columns


def low_quality_text(rng: Random) -> str:
    """Generate synthetic prose corrupted in one of four ways."""
    words = random_prose(rng, rng.randint(3, 20)).split()
    return rng.choice(
        [
            "!! ".join(words).upper(),
            "### ".join(words),
            " | ".join(words),
            " ".join(words[:1] * 90),
        ]
    )


RANDOM = Random(0)
ROWS = [
    (
        doc_id,
        (
            random_prose(RANDOM, RANDOM.randint(3, 20))
            if doc_id % 4
            else low_quality_text(RANDOM)
        ),
    )
    for doc_id in range(400)
]
EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, random_prose(RANDOM, 5000)),
    (None, random_prose(RANDOM, 9)),
    ROWS[1],
]
LABELS = [
    *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)),
    (0, 1),
    (201, None),
    (None, 0),
    (9999, 0),
]


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, quality int")
    )


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, ROWS + EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def measured(docs):
    return extract_document_features(docs)


@pytest.fixture(scope="module")
def model(spark, measured):
    return train_quality_model(measured, make_labels_df(spark, LABELS))


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([1.5, -0.7, 0.0])
    differences = rng.normal(size=(40_000, 3))
    prefers_first = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    fitted_weights = fit_pairwise_logistic(
        np.where(prefers_first[:, None], differences, -differences), ridge=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.05)


def test_filters_unlabeled_documents_by_quality(docs, model):
    filtered_df = keep_good_documents(docs, model)
    ids = [doc_id for (doc_id,) in collect_rows(filtered_df.select("doc_id"))]
    assert set(ids) & set(range(200, 400)) == {
        doc_id for doc_id in range(200, 400) if doc_id % 4
    }
    assert (
        filtered_df.columns == docs.columns
        and ids.count(1) == 2
        and {None, 1003} <= set(ids)
    )


def test_scores_are_between_0_and_1_and_null_text_scores_as_empty(measured, model):
    scores = collect_rows(measured.select("doc_id", model.score(F.col("features"))))
    assert len(scores) == len(ROWS + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1001] == dict(scores)[1002]


def test_reject_share_controls_fraction_of_documents_dropped(spark, docs, measured):
    model = train_quality_model(
        measured, make_labels_df(spark, LABELS), reject_share=0.6, max_examples=30
    )
    rejection_rate = 1 - keep_good_documents(docs, model).count() / len(
        ROWS + EDGE_CASE_ROWS
    )
    assert 0.57 < rejection_rate <= 0.6 and rejection_rate == pytest.approx(
        model.reject_share
    )


def test_keeps_all_documents_when_labels_have_one_class(spark, docs, measured):
    model = train_quality_model(measured, make_labels_df(spark, [(1, 1)]))
    assert keep_good_documents(docs, model).count() == len(ROWS + EDGE_CASE_ROWS)


def test_empty_input_returns_empty_output(spark):
    docs = make_documents_df(spark, [])
    assert keep_good_documents(
        docs,
        train_quality_model(extract_document_features(docs), make_labels_df(spark, [])),
    ).isEmpty()


def test_feature_extraction_does_not_truncate_long_text():
    features = dict(zip(FEATURES, compute_features(b"ab " * 100_000 + b"#" * 100_000)))
    assert (
        features["symbols"]
        == pytest.approx(dict(zip(FEATURES, compute_features(b"ab #")))["symbols"])
        != 0
    )
