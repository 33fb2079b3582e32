"""Language identification with a byte-level bidirectional GRU."""

from __future__ import annotations

import math
import zlib
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm import gru
from tablewarden.llm.batches import to_utf8_bytes, with_computed_columns
from tablewarden.llm.sampling import bounded_sample

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Number of bytes the network reads in each direction before its hidden state is reset.
WINDOW_BYTES = 64


class LanguageModel(NamedTuple):
    """Sorted language labels and network weights. ``weights`` is None if there are no labels."""

    languages: tuple[str, ...]
    weights: gru.Weights | None


def fit_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    sample_size: int = 8000,
    hidden_size: int = 8,
    steps: int = 300,
) -> LanguageModel:
    """Train on at most ``sample_size`` documents, stratified equally by language.

    Training runs for ``steps`` minibatches of byte windows. Executors sample windows uniformly from
    each sampled text, so long texts are never collected to the driver. ``hidden_size`` is the state
    size per direction; increase it and ``steps`` for many languages. Rows with no id, language or
    letters are ignored, and duplicate ids count once. The model is deterministic and independent
    of row order.
    """
    labelled = docs.select(
        F.col(id_column).alias("id"),
        F.col(language).alias("language"),
        F.col(text).alias("text"),
    ).dropna(subset=["id", "language"])
    counts = dict(
        labelled.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{language} has over {MAX_LANGUAGES} values, so it can't be a language."
        )
    if not counts:
        return LanguageModel((), None)

    count_map = F.create_map(
        *[F.lit(item) for entry in counts.items() for item in entry]
    )
    sampled_ids = bounded_sample(
        labelled.drop("text"), sample_size, count_map[F.col("language")]
    )
    windows_per_doc = math.ceil(
        2 * steps * gru.MINIBATCH_SIZE / min(sample_size, sum(counts.values()))
    )
    sampled_docs = labelled.join(F.broadcast(sampled_ids), ["id", "language"])
    window_sampler = partial(_sample_windows, draws=windows_per_doc)
    sample = (
        with_computed_columns(
            sampled_docs,
            _text_if_has_letters(F.col("text")),
            "windows binary",
            window_sampler,
        )
        .groupBy("id", "language")
        .agg(F.min("windows").alias("windows"))
        .dropna()
        .toArrow()
        .sort_by([("language", "ascending"), ("windows", "ascending")])
    )
    if not sample.num_rows:
        return LanguageModel((), None)
    languages, labels = np.unique(sample["language"].to_numpy(), return_inverse=True)
    windows, doc_indices = gru.split_into_windows(
        to_utf8_bytes(sample["windows"]), WINDOW_BYTES
    )
    return LanguageModel(
        tuple(languages), gru.train(windows, labels[doc_indices], hidden_size, steps)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Predict a language for each byte and pool the predictions per document, without a shuffle.

    Adds ``lang_pred`` (the language with the highest mean probability over all positions, with
    ties broken by sort order), ``score`` (that mean probability) and ``lang_share`` (the fraction
    of positions assigned to that language, which is low for mixed-language text).

    Text that is null, empty or has no letters is labelled ``und`` with score and share 0, as is
    all text if the model is untrained. Long texts are not truncated, and invalid UTF-8 is read as
    U+FFFD. Returns one row per input row, including duplicates. Existing columns are preserved
    unless an output column has the same name.
    """
    output_schema = "lang_pred string, score double, lang_share double"
    return with_computed_columns(
        docs,
        _text_if_has_letters(F.col(text)),
        output_schema,
        partial(_pool_predictions, model),
    )


def _text_if_has_letters(text: Column) -> Column:
    return F.when(text.rlike(r"\p{L}"), F.make_valid_utf8(text))


def _to_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return gru.split_into_windows(to_utf8_bytes(pc.utf8_lower(texts)), WINDOW_BYTES)


def _sample_windows(texts: pa.Array, draws: int) -> list[pa.Array]:
    samples = []
    for text in to_utf8_bytes(pc.utf8_lower(texts)):
        windows, _ = gru.split_into_windows([text], WINDOW_BYTES)
        indices = np.random.default_rng(zlib.crc32(text)).permutation(len(windows))[
            :draws
        ]
        samples.append(windows[indices].tobytes() or None)
    return [pa.array(samples, pa.binary())]


def _pool_predictions(model: LanguageModel, texts: pa.Array) -> list[pa.Array]:
    languages = [UNDETERMINED, *model.languages]
    doc_scores = np.zeros((len(texts), len(languages)))
    match_counts = np.zeros(len(texts))
    byte_counts = np.ones(len(texts))
    if model.languages:
        windows, doc_indices = _to_byte_windows(texts)
        labels, window_scores = gru.label_positions(model.weights, windows)
        np.add.at(doc_scores[:, 1:], doc_indices, window_scores)
        non_padding = windows != gru.PAD
        matches_prediction = non_padding & (
            labels == doc_scores.argmax(axis=1)[doc_indices, None] - 1
        )
        match_counts = np.bincount(
            doc_indices, matches_prediction.sum(axis=1), len(texts)
        )
        byte_counts = np.bincount(
            doc_indices, non_padding.sum(axis=1), len(texts)
        ).clip(min=1)
    return [
        pa.array(languages).take(doc_scores.argmax(axis=1)),
        pa.array((doc_scores.max(axis=1) / byte_counts).clip(max=1).round(5)),
        pa.array(match_counts / byte_counts),
    ]
