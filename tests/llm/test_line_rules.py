"""Test line cleaning on hand-written cases and its metrics against a pure-Python reference."""

from __future__ import annotations

import random
from collections import Counter

from tablewarden.llm import queries
from tablewarden.llm.line_rules import clean_lines, build_corpus_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    assert_no_python,
    assert_no_shuffle,
    collect_sorted_by_id,
    junk,
    prose,
    read_rows,
    create_text_df,
    with_conflicting_columns,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeat_positions),
        len(words) < 10 or 100 * len(repeat_positions) > 20 * len(words),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "\n", "\r\n", "🏠\t", "<#> ", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    threshold_text = " ".join([*"abcde", *map(str, range(40)), *"abcde"])
    long_texts = [prose(rng, 100_000) + " a b c d e" * 2, "same\n" * 100_000]
    texts += [
        *EDGE_CASE_TEXTS,
        threshold_text,
        threshold_text,
        threshold_text.replace(" 7 ", " "),
        *long_texts,
    ]
    docs = with_conflicting_columns(create_text_df(spark, texts), "n_words", "kept")
    result = clean_lines(docs)
    expected = [reference_metrics(text or "") for text in texts]
    assert [
        row[1:]
        for row in collect_sorted_by_id(result.select("doc_id", *METRIC_COLUMNS))
    ] == expected
    assert result.filter("kept AND base_failed").isEmpty()
    assert clean_lines(docs.limit(0)).isEmpty()


def test_removes_failing_lines_and_rejects_documents_above_loss_threshold(spark):
    rng = random.Random(2)
    body = prose(rng, 80)
    failing_lines = [
        "Home | News | Sport.",
        "Read more »",
        "We use cookies.",
        "a caption",
        "W!! O!!",
    ]
    texts = [
        "\n".join([*failing_lines[:2], body, "", *failing_lines[2:]]),
        "\n".join([*failing_lines, "Only this sentence is left of the page."]),
        body,
    ]
    low_loss, high_loss, unchanged = collect_sorted_by_id(
        clean_lines(create_text_df(spark, texts))
    )
    assert (low_loss.clean_text, low_loss.kept) == (body + "\n", True)
    rules = ["navigation", "boilerplate", "punctuation"]
    assert [low_loss[f"n_{rule}_lines"] for rule in rules] == [2, 1, 2]
    assert (high_loss.base_failed, high_loss.kept) == (False, False)
    assert (unchanged.clean_text, unchanged.lost_share, unchanged.kept) == (
        body,
        0,
        True,
    )
    assert clean_lines(create_text_df(spark, texts[1:2]), rules={}).first().kept


def test_corpus_rules_match_reference_on_known_failing_lines(spark):
    rng = random.Random(4)
    # A synthetic licence notice that is on no blocklist, and lines that each fail one other rule.
    failing_lines = [
        "Лицензия на этот текст выдана всем его читателям.",
        "Home",
        "a caption",
        "W!! O!!",
    ]
    doc_lines = [
        [
            rng.choice([rng.choice(failing_lines), f"{prose(rng, 4)} No {n}.{k}."])
            for k in range(n % 9)
        ]
        for n in range(300)
    ]
    original_lines = prose(rng, 300).split("\n")
    doc_lines += [[*original_lines, f"This is copy {n}."] for n in range(150)]
    expected = []
    for lines in doc_lines:
        lost_share = sum(len(line) for line in lines if line in failing_lines) / max(
            len("".join(lines)), 1
        )
        clean_text = "\n".join(line for line in lines if line not in failing_lines)
        expected.append(
            (
                clean_text,
                lost_share,
                lost_share <= 0.4 and not reference_metrics("\n".join(lines))[-1],
            )
        )
    docs = with_conflicting_columns(
        create_text_df(spark, [*map("\n".join, doc_lines), None]),
        "line",
        "lines",
        "family",
    )
    result = collect_sorted_by_id(clean_lines(docs, rules=build_corpus_rules(docs)))
    assert [(r.clean_text, r.lost_share, r.kept) for r in result] == [
        *expected,
        ("", 0, False),
    ]
    assert clean_lines(docs.limit(0), rules=build_corpus_rules(docs.limit(0))).isEmpty()


def test_rejects_junk_and_keeps_prose(spark):
    rng = random.Random(3)
    texts = [generate(rng, 60) for _ in range(30) for generate in (prose, junk)]
    result = collect_sorted_by_id(clean_lines(create_text_df(spark, texts)))
    assert [row.kept for row in result] == [True, False] * 30


def test_rule_results_match_sample_labels(spark, sample_dir):
    result = queries.document_rule_verdicts(spark, sample_dir)
    kept_by_id = {
        row.doc_id: row.kept for row in result.collect() if not row.base_failed
    }
    labels = [
        row for row in read_rows(sample_dir, "labels") if row["doc_id"] in kept_by_id
    ]
    assert sum(
        kept_by_id[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
    assert_no_python(result)
    assert_no_shuffle(result)
