"""Queries that run the corpus operators with production settings on a data directory.

The directory contains ``documents``, ``labels``, ``pages``, ``embeddings`` and ``conversations``,
each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm import byte_bpe
from tablewarden.llm.columns import word_count
from tablewarden.llm.embedding_dedup import find_embedding_duplicates
from tablewarden.llm.html_extraction import extract_text
from tablewarden.llm.json_values import Schema
from tablewarden.llm.language_id import fit_language_model, identify_languages
from tablewarden.llm.line_rules import LINE_RULES, clean_lines, build_corpus_rules
from tablewarden.llm.mixing import apply_mix, plan_mix
from tablewarden.llm.periodic_runs import RUN_FIELDS, collapse_runs, strongest_run
from tablewarden.llm.prefix_trie import build_trie, compute_ending_digests
from tablewarden.llm.quality import fit_quality_model, score_quality
from tablewarden.llm.secret_scan import BASE_RULES, find_secrets
from tablewarden.llm.simhash import find_near_duplicates
from tablewarden.llm.substring_dedup import remove_repeats
from tablewarden.llm.tool_calls import format_chats
from tablewarden.plans.staging import stage

MIX_PARAMS = {"weights": (5, 2, 1), "volume": 1.5, "max_copies": 2}
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids labelled as good, excluding the 20% held out for evaluation."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~_in_fold(0, 5)).select("doc_id")


def token_digests() -> list[Column]:
    """Return SHA-256 columns for the token ids and decoded bytes that ``round_trip`` adds."""
    return [
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    ]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a network trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "lang_share")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every page."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for verifying both steps."""
    docs = byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), byte_bpe.load_tokenizer()
    )
    return docs.select("doc_id", "n_tokens", *token_digests())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document under ``MIX_PARAMS``."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = stage(docs.select("doc_id", "source", word_count("text").alias("size")))
    mixed = apply_mix(doc_sizes, plan_mix(doc_sizes, **MIX_PARAMS))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a digest.

    Given the ledger of an earlier run, the scan is incremental and covers only new texts.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_table(spark, data_dir, "documents"), ledger_dir=ledger_dir
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents pass the rules after line cleaning, with the underlying metrics."""
    docs = read_table(spark, data_dir, "documents")
    return clean_lines(docs, rules=build_corpus_rules(docs)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "lost_share"),
        *[f"n_{rule}_lines" for rule in LINE_RULES],
    )


def conversation_chats(
    spark: SparkSession, data_dir: str, tools: Mapping[str, Schema] | None = None
) -> DataFrame:
    """Format every conversation as canonical JSON, validating tool calls against ``tools``."""
    return format_chats(read_table(spark, data_dir, "conversations"), tools or {})


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained only on trusted and unlabelled documents."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_trusted_ids(spark, data_dir))
    )
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), **SIMHASH_PARAMS
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label, and keep one per group."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), group="label"
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, strongest run, and digests of its runs and collapsed text."""
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", *[run[name] for name in RUN_FIELDS]),
    )
    collapsed = collapse_runs(docs.select("doc_id", "text"))
    return collapsed.withColumn("strongest", strongest_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report substring deduplication counts per document, with a digest of the remaining bytes."""
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def build_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """List prefix trie nodes with a digest of the ids ending at each. One byte counts as a token."""
    trie = build_trie(turns, conversations)
    return trie.nodes.join(
        compute_ending_digests(trie.endings), "node_id", "left"
    ).select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
