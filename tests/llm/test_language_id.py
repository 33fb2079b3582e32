"""Test the GRU against numerical gradients and check its accuracy on held-out texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tablewarden.llm import gru, queries
from tablewarden.llm.language_id import (
    WINDOW_BYTES,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    assert_no_shuffle,
    collect_sorted_by_id,
    prose,
    read_rows,
    create_df,
    create_text_df,
    with_conflicting_columns,
    write_table,
)


def training_rows() -> list[tuple]:
    rng = random.Random(1)
    languages = [*SYLLABLES] * 30 + ["aa"] * 300
    rows = [
        (n, prose(rng, 30, language), language) for n, language in enumerate(languages)
    ]
    invalid_rows = [
        (900, None, "aa"),
        (901, "1 2", "zz"),
        (902, "x", None),
        (None, "x", "y"),
    ]
    return rows + rows[:5] + invalid_rows


@pytest.fixture(scope="module")
def model(spark):
    docs = create_df(spark, DOCUMENTS_SCHEMA, training_rows())
    return fit_language_model(docs, sample_size=100, steps=120)


def test_backpropagation_through_time_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.init_weights(3, 4, rng))
    )
    windows, labels = gru.split_into_windows([b"abcab", "äb".encode(), b"cabbacabb"], 6)
    _, gradient = gru.loss_and_gradient(weights, windows, labels)
    for param, param_grad in zip(weights, gradient):
        for index in zip(*np.nonzero(param_grad)):
            losses = []
            for step in (1e-6, -2e-6):
                param[index] += step
                losses.append(gru.loss_and_gradient(weights, windows, labels)[0])
            param[index] += 1e-6
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                param_grad[index], abs=1e-7
            )
    assert gradient.recurrent.all() and gradient.inputs[:, :, ord("a")].all()


def test_padding_does_not_change_probabilities():
    weights = gru.init_weights(3, 4, np.random.default_rng(0))
    unpadded, padded = (
        gru.label_positions(weights, gru.split_into_windows([b"abcd"], w)[0])
        for w in (4, 9)
    )
    assert np.allclose(unpadded[1], padded[1]) and unpadded[1].sum() == pytest.approx(4)


def reference_probabilities(weights: gru.Weights, window: bytes) -> np.ndarray:
    """Compute class probabilities by running the bidirectional GRU one byte at a time."""
    logits = np.tile(weights.bias.astype(float), (len(window), 1))
    for direction, positions in enumerate(
        [range(len(window)), reversed(range(len(window)))]
    ):
        state = np.zeros(weights.recurrent.shape[-1])
        for pos in positions:
            input_proj = weights.inputs[direction, :, window[pos]]
            hidden_proj = state @ weights.recurrent[direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[pos] += weights.outputs[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_predictions_match_reference_forward_pass_and_pooling(spark, model):
    rng = random.Random(4)
    texts = [prose(rng, n, "aa") + prose(rng, 40 - n, "dd") for n in (1, 10, 25, 39)]
    for text, row in zip(
        texts,
        collect_sorted_by_id(identify_languages(create_text_df(spark, texts), model)),
    ):
        data = text.lower().encode()
        windows = [
            data[i : i + WINDOW_BYTES] for i in range(0, len(data), WINDOW_BYTES)
        ]
        probs = np.vstack(
            [reference_probabilities(model.weights, window) for window in windows]
        )
        top_class = probs.mean(axis=0).argmax()
        assert row.lang_pred == model.languages[top_class]
        assert row.score == pytest.approx(probs[:, top_class].mean(), abs=1e-4)
        assert row.lang_share == pytest.approx(
            np.mean(probs.argmax(axis=1) == top_class)
        )


def test_training_samples_from_entire_text(spark):
    rng = random.Random(5)
    mixtures = {"x": ("aa", "bb"), "y": ("cc", "dd")}
    rows = [
        (n, prose(rng, 2000, first) + prose(rng, 2000, second), label)
        for n, (label, (first, second)) in enumerate(mixtures.items())
    ]
    fitted_model = fit_language_model(
        create_df(spark, DOCUMENTS_SCHEMA, rows), steps=120
    )
    result = identify_languages(
        create_text_df(spark, [prose(rng, 50, lang) for lang in SYLLABLES]),
        fitted_model,
    )
    assert [
        (row.lang_pred, row.score > 0.9) for row in collect_sorted_by_id(result)
    ] == [(label, True) for label in "xxyy"]


def test_rare_languages_are_learned_from_a_small_sample(spark, model):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 25
    texts = [prose(rng, 12, language) for language in languages]
    result = identify_languages(create_text_df(spark, texts), model)
    assert model.languages == tuple(SYLLABLES)
    assert [row.lang_pred for row in collect_sorted_by_id(result)] == languages
    assert_no_shuffle(result)


def test_long_mixed_language_text_is_scored_without_truncation(spark, model):
    rng = random.Random(3)
    text = prose(rng, 60_000, "aa") + prose(rng, 140_000, "bb")
    (row,) = identify_languages(create_text_df(spark, [text]), model).collect()
    assert (
        row.lang_pred == "bb" and 0.6 < row.score < 0.8 and 0.6 < row.lang_share < 0.8
    )


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 3 🏠", "中", "x", "x"]
    docs = with_conflicting_columns(create_text_df(spark, texts), "score", "lang_pred")
    result = collect_sorted_by_id(identify_languages(docs, model))
    assert [(row.lang_pred, row.score) for row in result[:4]] == [("und", 0)] * 4
    assert all(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in result[4:])
    assert result[5][1:] == result[6][1:] and result[0]["_record"] == "extra"


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    shuffled = create_df(spark, DOCUMENTS_SCHEMA, training_rows()[::-1]).repartition(5)
    refitted_model = fit_language_model(shuffled, sample_size=100, steps=120)
    assert all(map(np.array_equal, refitted_model.weights, model.weights))


@pytest.mark.parametrize(
    "rows", [[], [(1, "text", None)], [(1, "123", "aa"), (2, "text", None)]]
)
def test_predicts_undetermined_without_valid_training_rows(spark, rows):
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    result = identify_languages(docs, fit_language_model(docs)).collect()
    assert [row.lang_pred for row in result] == ["und"] * len(rows)


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = read_rows(sample_dir, "documents")
    expected = {
        d["doc_id"]: d["lang"] for d in docs if zlib.crc32(b"%d" % d["doc_id"]) % 4 == 2
    }
    masked_rows = [
        (
            doc["doc_id"],
            doc["text"],
            "hidden" if doc["doc_id"] in expected else doc["lang"],
        )
        for doc in docs
    ]
    result = queries.document_languages(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, masked_rows)
    )
    predictions = {
        row.doc_id: row.lang_pred for row in result.collect() if row.held_out
    }
    assert (
        predictions.keys() == expected.keys() and "hidden" not in predictions.values()
    )
    assert len(predictions.items() & expected.items()) >= 0.98 * len(expected)
