"""Test positive-unlabelled learning on known mixtures and check accuracy on held-out labels."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest

from tablewarden.llm import pu_learning, queries
from tablewarden.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_no_shuffle,
    collect_sorted_by_id,
    junk,
    prose,
    read_rows,
    create_df,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import values


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, (prose if n % 4 else junk)(rng, rng.randrange(20, 400)))
        for n in range(1200)
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, [*rows, *rows[:9], (None, "x"), (-1, None)])
    )
    trusted_ids = create_df(
        spark, "doc_id long", [(None,), (-1,), *[(n,) for n in range(1, 1300, 2)]]
    )
    return fit_quality_model(docs, trusted_ids, sample_size=600)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < prior
    unlabelled = rng.normal(size=(4000, 4))
    unlabelled[~is_positive, 0] += rng.choice([-7, 7], (~is_positive).sum())
    fitted_model = pu_learning.fit(rng.normal(size=(2000, 4)), unlabelled)
    assert fitted_model.prior == pytest.approx(prior, abs=0.04)
    assert np.mean((fitted_model.score(unlabelled) >= 0.5) == is_positive) > 0.98


@pytest.mark.parametrize("prior", [0.1, 0.95])
def test_risk_and_gradient_match_reference_and_finite_differences(prior):
    rng = np.random.default_rng(1)
    positives = rng.normal(1, size=(30, 3))
    unlabelled = rng.normal(size=(40, 3))

    def reference_risk(weights: np.ndarray) -> float:
        def loss(rows: np.ndarray, label: int) -> float:
            return sum(1 / (1 + np.exp(label * row @ weights)) for row in rows) / len(
                rows
            )

        negative_class_risk = loss(unlabelled, -1) - prior * loss(positives, -1)
        assert (negative_class_risk < 0) == (prior > 0.5)
        return prior * loss(positives, 1) + max(negative_class_risk, 0)

    weights = np.array([0.5, 1, 0.2])
    steps = 1e-6 * np.eye(3)
    risk, gradient = pu_learning.risk_and_gradient(
        positives, unlabelled, weights, prior
    )
    numerical_grad = [
        (reference_risk(weights + step) - reference_risk(weights - step)) / 2e-6
        for step in steps
    ]
    assert risk == pytest.approx(reference_risk(weights)) and gradient == pytest.approx(
        numerical_grad
    )


def corrupt_text(rng: random.Random, text: str) -> str:
    """Replace lowercase ASCII letters with random consonants, preserving the text's structure."""
    return re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text)


def test_rejects_noise_with_prose_structure(spark, model, sample_dir):
    rng = random.Random(4)
    docs = queries.read_table(spark, sample_dir, "documents")
    trusted_ids = queries.read_trusted_ids(spark, sample_dir)
    trusted_texts = values(
        docs.join(trusted_ids, "doc_id").filter("length(text) > 200"), "text"
    )
    for fitted_model, texts in (model, [prose(rng, 80)] * 20), (
        fit_quality_model(docs, trusted_ids),
        trusted_texts,
    ):
        corrupted_docs = create_text_df(
            spark, [corrupt_text(rng, text) for text in texts]
        )
        assert not any(values(score_quality(corrupted_docs, fitted_model), "predicted"))


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    texts = [generate(rng, 80) for _ in range(50) for generate in (prose, junk)]
    scored = score_quality(create_text_df(spark, texts), model)
    assert model.prior == pytest.approx(0.75, abs=0.08)
    assert [row.predicted for row in collect_sorted_by_id(scored)] == [1, 0] * 50
    assert_no_shuffle(scored)


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(3)
    clean_text = prose(rng, 2000)
    texts = [
        None,
        "",
        " \n",
        clean_text,
        clean_text,
        clean_text + " SPAM!! ###" * 200_000,
    ]
    scored = collect_sorted_by_id(
        score_quality(
            with_conflicting_columns(create_text_df(spark, texts), "score"), model
        )
    )
    assert [row.score for row in scored[:3]] == [0, 0, 0] and scored[3].score == scored[
        4
    ].score
    assert [row.predicted for row in scored] == [0, 0, 0, 1, 1, 0]


@pytest.mark.parametrize("texts", [[], [None], ["Some words."]])
def test_rejects_only_blank_texts_without_trusted_documents(spark, texts):
    docs = create_text_df(spark, texts)
    scored = score_quality(docs, fit_quality_model(docs, docs.limit(0)))
    assert values(scored, "predicted") == [int(bool(text)) for text in texts]


def test_held_out_accuracy(spark, sample_dir):
    labels = read_rows(sample_dir, "labels")
    expected = {
        r["doc_id"]: r["quality"]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    }
    assert expected.keys().isdisjoint(
        values(queries.read_trusted_ids(spark, sample_dir), "doc_id")
    )
    scored = queries.document_quality(spark, sample_dir).collect()
    predictions = {row.doc_id: row.predicted for row in scored if row.held_out}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert len(predictions.items() & expected.items()) >= 0.97 * len(expected)
