"""Tests for invalid UTF-8, which Parquet does not reject. The corrupted texts are synthetic."""

from __future__ import annotations

import json

import pytest

from tablewarden.llm import byte_bpe
from tablewarden.llm.html_extraction import extract_text
from tablewarden.llm.language_id import fit_language_model, identify_languages
from tablewarden.llm.periodic_runs import collapse_runs
from tablewarden.llm.secret_scan import redact_secrets
from tablewarden.llm.tool_calls import format_chats
from tests.llm.corpus import create_df

REPAIRED = "Caf\ufffd au lait."


@pytest.fixture
def docs(spark):
    raw_df = create_df(
        spark, "doc_id long, data binary", [(1, "Café au lait.".encode("latin-1"))]
    )
    return raw_df.selectExpr("doc_id", "string(data) AS text", "'fr' AS lang")


def test_html_extraction_handles_invalid_utf8(docs):
    assert extract_text(docs, html="text").first().text == REPAIRED


def test_tokenization_handles_invalid_utf8(docs):
    result_df = byte_bpe.round_trip(docs, byte_bpe.load_tokenizer())
    assert result_df.first().decoded_bytes == REPAIRED.encode()


def test_language_model_fits_and_predicts_on_invalid_utf8(docs):
    assert (
        identify_languages(docs, fit_language_model(docs, steps=1)).first().lang_pred
        == "fr"
    )


def test_redaction_preserves_surrounding_text(docs):
    secret_df = docs.selectExpr("concat(text, ' 0123456789abcdef end') AS text")
    assert redact_secrets(secret_df).first().text == f"{REPAIRED} [REDACTED] end"


def test_collapse_runs_handles_invalid_utf8(docs):
    repeated_df = docs.selectExpr("repeat(concat(text, ' '), 5) AS text")
    assert collapse_runs(repeated_df).first().collapsed == REPAIRED


def test_tool_call_matches_result_with_invalid_utf8_id(docs):
    tool_calls_expr = "array(named_struct('id', text, 'name', 'say', 'arguments', concat('\"', text, '\"')))"
    messages = docs.selectExpr(
        "doc_id AS conv_id", "'tool' AS role", "text", "explode(array(0, 1)) AS turn"
    ).selectExpr(
        "*",
        f"IF(turn = 0, {tool_calls_expr}, NULL) AS tool_calls",
        "IF(turn = 1, text, NULL) AS tool_call_id",
    )
    (chat,) = format_chats(messages, {"say": {"type": "string"}}).collect()
    assert (
        chat.valid and json.loads(chat.json)["messages"][1]["tool_call_id"] == REPAIRED
    )
