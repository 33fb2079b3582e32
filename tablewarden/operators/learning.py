"""Lightweight models trained on full tables: token classification and out-of-fold scoring."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.relational import lookup
from tablewarden.plans.staging import run_concurrently

# Every row must contain this token exactly once, so that its counts equal the class sizes.
ALL_ROWS_TOKEN = ""
SCORE_BINS = 1_000
RIDGE_PENALTY = 0.001
MAX_ITERATIONS = 30


@dataclass(frozen=True)
class TokenClassifier:
    """Multinomial naive Bayes with add-one smoothing, stored as a table of token counts.

    Training is one aggregation and scoring is one join, so the vocabulary can be of any size.
    """

    counts: DataFrame
    classes: Sequence[int]

    @classmethod
    def train(
        cls, tokens: DataFrame, label_column: str, classes: Sequence[int]
    ) -> TokenClassifier:
        """Count occurrences of each ``token`` per class, ignoring labels not in ``classes``."""
        train_df = tokens.filter(F.col(label_column).isin(*classes))
        count_exprs = [
            F.count_if(F.col(label_column) == label).alias(f"in_{label}")
            for label in classes
        ]
        return cls(train_df.groupBy("token").agg(*count_exprs), classes)

    def predict(self, tokens: DataFrame, row_id: str) -> DataFrame:
        """Return each row's most likely class as ``predicted``, with its ``probability``."""
        vocab_counts = self.counts.filter(F.col("token") != ALL_ROWS_TOKEN)
        sum_exprs = [F.sum(f"in_{label}") for label in self.classes]
        vocab_size, *class_totals = vocab_counts.agg(F.count("*"), *sum_exprs).first()
        scores = []
        for label, total in zip(self.classes, class_totals):
            log_denominator = math.log(max((total or 0) + vocab_size, 1))
            log_prob = (
                F.log1p(f"in_{label}")
                - (F.col("token") != ALL_ROWS_TOKEN).cast("int") * log_denominator
            )
            scores.append(F.coalesce(F.sum(log_prob), F.lit(0.0)))
        joined = lookup(tokens, self.counts, "token")
        scored = joined.groupBy(row_id).agg(F.array(scores).alias("scores"))
        best_position = F.expr("int(array_position(scores, array_max(scores)))")
        sum_exp = F.expr(
            "aggregate(scores, 0D, (sum, score) -> sum + exp(score - array_max(scores)))"
        )
        predicted = F.element_at(F.lit(list(self.classes)), best_position)
        return scored.select(
            row_id, predicted.alias("predicted"), (1 / sum_exp).alias("probability")
        )


def add_out_of_fold_scores(
    df: DataFrame,
    row_id: str,
    feature_columns: Sequence[str],
    label_column: str,
    num_folds: int,
) -> DataFrame:
    """Add an out-of-fold logistic regression ``score`` for a boolean label.

    Rows are assigned to folds by a hash of their ID, and each fold is scored by a model fitted
    on the others. ``df`` is read once per fold, so stage it if it is expensive to compute.
    """
    if num_folds < 2:
        raise ValueError("Scoring unseen rows takes at least two folds.")
    fold = F.pmod(F.xxhash64(row_id), F.lit(num_folds)).cast("int")
    fold_labels = df.select(fold, label_column).distinct().collect()
    vector = array_to_vector(F.array(*feature_columns).cast("array<double>"))
    examples = df.select(
        fold.alias("fold"),
        vector.alias("features"),
        F.col(label_column).cast("double").alias("label"),
    )

    def fit_fold(held_out_fold: int) -> Column:
        labels = {label for fold_id, label in fold_labels if fold_id != held_out_fold}
        if len(labels) < 2:
            return F.lit(float(labels.pop()) if labels else 0.5)
        estimator = LogisticRegression(
            regParam=RIDGE_PENALTY, maxIter=MAX_ITERATIONS, tol=1e-4
        )
        model = estimator.fit(examples.filter(F.col("fold") != held_out_fold))
        terms = [
            F.col(name) * float(weight)
            for name, weight in zip(feature_columns, model.coefficients)
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))

    score_exprs = run_concurrently(df.sparkSession, fit_fold, range(num_folds))
    return df.withColumn("score", F.array(score_exprs)[fold])


def compute_roc_auc(
    df: DataFrame, score_column: str, label_column: str
) -> float | None:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half.

    Scores between 0 and 1 are binned to three decimals to limit the rows collected to the driver.
    Returns None unless both classes are present.
    """
    bins = df.groupBy(F.floor(F.col(score_column) * SCORE_BINS).alias("level"))
    counts = bins.agg(
        F.count_if(F.col(label_column)), F.count_if(~F.col(label_column))
    ).collect()
    u_statistic = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(counts):
        u_statistic += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return u_statistic / (positives * negatives) if positives and negatives else None
