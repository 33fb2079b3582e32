"""Train models on stored tables to predict missing device types and upgrade propensity."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import is_true, in_list
from tablewarden.operators.learning import (
    ALL_ROWS_TOKEN,
    TokenClassifier,
    add_out_of_fold_scores,
    compute_roc_auc,
)
from tablewarden.operators.relational import (
    with_child_counts,
    union_all,
    with_match_flag,
    with_child_aggregates,
)
from tablewarden.operators.spec import Field, TableSpec
from tablewarden.plans.staging import stage
from tablewarden.smarthome.model import DEVICE_TYPES
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources.literals import from_rows
from tablewarden.sources.store import Append

log = logging.getLogger(__name__)

TYPE_MODEL = "device_type_model"
MODEL_METRICS = TableSpec(
    "model_quality",
    (Field("model", "string"), Field("measure", "string"), Field("value", "double")),
)

# Upgrade propensity features based on an account's usage and limits.
UPGRADE_FEATURES = {
    "log_members": "log1p(members)",
    "log_devices": "log1p(devices)",
    "log_user_limit": "log1p(greatest(users_count_limit, 0))",
    "log_device_limit": "log1p(greatest(devices_limit, 0))",
    "no_user_limit": "users_count_limit IS NULL",
    "no_device_limit": "devices_limit IS NULL",
    "at_user_limit": "members >= users_count_limit",
    "over_user_limit": "members > users_count_limit",
    "at_device_limit": "devices >= devices_limit",
}


def tokenize_devices(devices: DataFrame, passthrough_col: str) -> DataFrame:
    """Extract tokens from each device's chip ID, name, description and power source.

    Manufacturer codes appear at fixed offsets in a chip ID, so chip tokens include their position.
    """
    chip_chunks_expr = (
        "posexplode(regexp_extract_all(chip_id, '(?s).{1,3}', 0)) AS (place, piece)"
    )
    token_exprs = {chip_chunks_expr: "concat('chip ', place, ' ', piece)"}
    for text_col in ("device_name", "description"):
        words_expr = rf"explode(regexp_extract_all({text_col}, r'\p{{L}}+', 0)) AS word"
        token_exprs[words_expr] = f"concat('{text_col} ', word)"
    token_exprs[
        f"explode(array('{ALL_ROWS_TOKEN}', concat('battery ', powered_by))) AS fact"
    ] = "fact"
    tokens = union_all(
        devices.selectExpr(passthrough_col, explode_expr).selectExpr(
            passthrough_col, f"{token_expr} AS token"
        )
        for explode_expr, token_expr in token_exprs.items()
    )
    return tokens.filter("token IS NOT NULL")


def _build_metric_append(
    run: Run, metric: str, value: float | None
) -> dict[str, Append]:
    log.info("%s: %s is %s.", run.job, metric, value)
    return {
        MODEL_METRICS.name: Append(
            from_rows(run.spark, MODEL_METRICS, [(run.job, metric, value)])
        )
    }


@job
def device_type_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retrain: bool = True,
) -> DataFrame:
    """Train a classifier on existing devices and predict a type for every imported record.

    The model is persisted and reused for later imports when ``retrain`` is false. Its accuracy on
    records that declare a valid type is appended to ``model_quality``.
    """
    run = Run(spark, data_dir, out_dir, "device_type_model")
    labels = list(DEVICE_TYPES)
    if retrain or TYPE_MODEL not in run.store:
        examples = tokenize_devices(run.input("device"), "device_type")
        run.store.commit(
            {TYPE_MODEL: TokenClassifier.train(examples, "device_type", labels).counts}
        )
    records = run.input("device_import")
    classifier = TokenClassifier(run.table(TYPE_MODEL), labels)
    predictions = classifier.predict(tokenize_devices(records, "line_id"), "line_id")
    suggestions = records.join(predictions, "line_id").select(
        "line_id",
        F.col("device_type").alias("declared_type"),
        (~is_true(in_list(F.col("device_type"), labels))).alias("needs_type"),
        F.col("predicted").cast("smallint").alias("suggested_type"),
        F.col("probability").alias("confidence"),
    )
    written = run.store.write("type_suggestions", suggestions)
    labelled = written.read(spark).filter("NOT needs_type")
    accuracy = labelled.selectExpr(
        "avg(double(suggested_type = declared_type))"
    ).first()[0]
    run.commit(
        {"type_suggestions": written, **_build_metric_append(run, "accuracy", accuracy)}
    )
    return run.table("type_suggestions")


@job
def upgrade_propensity_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, folds: int = 3
) -> DataFrame:
    """Score each account's upgrade propensity from its member count, device count and limits.

    Scores are out-of-fold predictions, so the ROC AUC appended to ``model_quality`` estimates
    performance on unseen accounts.
    """
    run = Run(spark, data_dir, out_dir, "upgrade_propensity_model")
    usage = with_match_flag(
        run.input("account"), run.input("plus_upgrade"), "account_id", "upgraded"
    )
    usage = with_child_counts(usage, run.input("device"), "account_id", "devices")
    member_count = F.count_distinct("user_id")
    usage = with_child_aggregates(
        usage, run.input("account_user"), "account_id", members=member_count
    )
    features = [
        f"coalesce(double({sql}), 0D) AS {name}"
        for name, sql in UPGRADE_FEATURES.items()
    ]
    examples = stage(usage.selectExpr("account_id", "upgraded", *features))
    scored = add_out_of_fold_scores(
        examples, "account_id", [*UPGRADE_FEATURES], "upgraded", folds
    )
    written = run.store.write(
        "upgrade_scores", scored.select("account_id", "upgraded", "score")
    )
    roc_auc = compute_roc_auc(written.read(spark), "score", "upgraded")
    run.commit(
        {
            "upgrade_scores": written,
            **_build_metric_append(run, "area_under_roc", roc_auc),
        }
    )
    return run.table("upgrade_scores")
