"""Score text quality with a classifier trained only on trusted and unlabelled documents."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm import pu_learning
from tablewarden.llm.batches import to_utf8_bytes, with_computed_columns
from tablewarden.llm.ngram_profile import (
    BYTE_KINDS,
    KINDS,
    find_common_ngrams,
    rare_ngram_ratios,
)
from tablewarden.llm.pu_learning import PuModel
from tablewarden.llm.sampling import bounded_sample
from tablewarden.llm.text_features import NUM_FEATURES, extract_features
from tablewarden.operators.relational import union_all
from tablewarden.plans.staging import stage, staging_scope

NEUTRAL_SCORE = 0.5
# The classifier tolerates differences of half a percent. Rare n-grams need a tolerance of a few
# percent, since a name, a code or a foreign sentence can add that much to any good text.
_RARE_NGRAM_SCALE = 0.15


class QualityModel(NamedTuple):
    """The ``common`` n-grams of the trusted texts, and the fitted ``classifier``."""

    common: np.ndarray
    classifier: PuModel

    @property
    def prior(self) -> float:
        """The fraction of good documents assumed by the classifier."""
        return self.classifier.prior


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_size: int = 10_000,
    prior: float | None = None,
) -> QualityModel | None:
    """Fit a model that separates the ``trusted`` documents, given by id, from the rest of ``docs``.

    Up to ``sample_size`` trusted documents are sampled as positives, and up to as many from all
    documents as the unlabelled set; only their features are collected. ``prior``, the fraction of
    good documents in the corpus, is estimated unless given. Null ids are never sampled, and
    duplicate ids count once. Returns None if no non-blank trusted document is found.

    The features are a text's surface statistics and the fractions of its hashed byte and word
    n-grams that are rare among the positives. The latter distinguish prose-like gibberish from prose.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    trusted_ids = trusted.select(F.col(id_column).alias("id"))
    sampled_ids = union_all(
        bounded_sample(ids.dropna(), sample_size).withColumn(
            "positive", F.lit(is_positive)
        )
        for ids, is_positive in ((trusted_ids, True), (texts.select("id"), False))
    )
    with staging_scope(docs.sparkSession):
        sampled_docs = texts.join(F.broadcast(sampled_ids), "id").groupBy(
            "positive", "id"
        )
        sampled_docs = stage(sampled_docs.agg(F.max("text").alias("text")))
        common = find_common_ngrams(sampled_docs.filter("positive"))
        featurized = with_computed_columns(
            sampled_docs,
            "text",
            "features array<double>",
            partial(_featurize_batch, common),
        )
        sample = featurized.select("positive", "features").dropna().toArrow()

    features = sample["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, KINDS + NUM_FEATURES)
    order = np.lexsort(features.T)
    features = features[order]
    is_positive = sample["positive"].to_numpy()[order]
    if is_positive.all() or not is_positive.any():
        return None
    classifier = pu_learning.fit(
        features[is_positive], features[~is_positive], prior, range(BYTE_KINDS)
    )
    return QualityModel(common, classifier)


def score_quality(
    docs: DataFrame,
    model: QualityModel | None,
    text_column: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    Texts are never truncated, and no shuffle is needed. Null or blank texts score 0. Without a
    model all others score 0.5, so none is rejected without evidence. Identical texts get identical
    scores. Each input row yields one output row, including duplicates; existing columns are
    preserved unless an added column has the same name.
    """

    def score_batch(batch: pa.Array) -> list[pa.Array]:
        texts = to_utf8_bytes(batch)
        scores = NEUTRAL_SCORE
        if model is not None:
            scores = model.classifier.score(
                _build_feature_matrix(model.common, texts)
            ).round(9)
        scores = np.where(_blank_mask(texts), 0.0, scores)
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return with_computed_columns(
        docs, text_column, "score double, predicted int", score_batch
    )


def _blank_mask(texts: list[bytes]) -> np.ndarray:
    return np.array([not text or text.isspace() for text in texts], dtype=bool)


def _build_feature_matrix(common: np.ndarray, texts: list[bytes]) -> np.ndarray:
    return np.hstack(
        [_RARE_NGRAM_SCALE * rare_ngram_ratios(texts, common), extract_features(texts)]
    )


def _featurize_batch(common: np.ndarray, batch: pa.Array) -> list[pa.Array]:
    texts = to_utf8_bytes(batch)
    return [
        pa.array(
            list(_build_feature_matrix(common, texts)),
            pa.list_(pa.float64()),
            mask=_blank_mask(texts),
        )
    ]
