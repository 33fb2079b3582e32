"""Pipeline stages that turn documents into token ids, each consuming the previous stage's output.

All stages except the last preserve their input columns, regardless of name. Any column may be
null, and empty input returns no rows. See the underlying operators for edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm import byte_bpe
from tablewarden.llm.columns import word_count
from tablewarden.llm.mixing import apply_mix, plan_mix
from tablewarden.llm.quality import fit_quality_model, score_quality
from tablewarden.llm.queries import (
    MIX_PARAMS,
    SIMHASH_PARAMS,
    token_digests,
    read_trusted_ids,
)
from tablewarden.llm.secret_scan import redact_secrets
from tablewarden.llm.simhash import drop_near_duplicates
from tablewarden.plans.staging import stage


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    The classifier is trained on ``docs`` and the ``labels`` in ``data_dir``. Duplicate rows are
    either all kept or all dropped.
    """
    model = fit_quality_model(docs, read_trusted_ids(spark, data_dir))
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter("predicted = 1").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per group of SimHash near-duplicates, plus all rows with a null id."""
    return drop_near_duplicates(docs, **SIMHASH_PARAMS)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``, if present, to the new length. No rows are dropped.

    If a ledger is configured for the session, texts scanned by an earlier run aren't rescanned.
    """
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample rows to match the source mix. Copies share an id; rows with no words are dropped."""
    size = word_count("text").alias("size")
    sized = docs.select("doc_id", "source", size, F.struct("*").alias("row"))
    mixed = apply_mix(sized, plan_mix(stage(sized.drop("row")), **MIX_PARAMS))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return token ids with digests of the ids and decoded text. Null text is treated as empty."""
    encoded = byte_bpe.round_trip(docs, byte_bpe.load_tokenizer())
    return encoded.select("doc_id", "n_tokens", *token_digests(), "token_ids", "source")
