"""Apply line-level quality filters and flag documents that are repetitive or lose too much text.

Everything runs in the JVM. Cleaning is row-wise, so texts are never shuffled. Only corpus-level
boilerplate detection needs a shuffle, and it shuffles line hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.columns import (
    WORD_PATTERN,
    bind,
    null_to_empty,
    total,
    with_struct_fields,
    split_words,
)
from tablewarden.plans.staging import stage, stage_result

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…।؟]["'”’»)\]]*(?:\s|$)|[。！？]"""
_SEPARATOR = r"\s[|>»›·•/]\s"
# Link and button labels, matched against the entire line.
_MENU_ENTRIES = (
    "home|menu|search|log ?in|sign (?:in|up)|next|previous|read more|back to top|share|"
    "skip to (?:main )?content|contact us|about us"
)
# Notice and placeholder phrases. Lines over _MAX_NOTICE_CHARS may be real content discussing them.
_NOTICES = (
    "all rights reserved|privacy policy|cookie policy|uses? cookies|terms of (?:use|service)|"
    "enable javascript|subscribe to our|lorem ipsum|©"
)
_MAX_NOTICE_CHARS = 200

LineRule = Callable[[Column], Column]


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def is_navigation(line: Column) -> Column:
    """Check whether the line is a menu entry or a delimited list of at least three short items."""
    has_many_items = _count_matches(line, _SEPARATOR) >= F.greatest(
        F.length(line) / 30, F.lit(2)
    )
    return has_many_items | line.rlike(rf"(?i)\A\W*+(?:{_MENU_ENTRIES})\W*+\z")


def is_boilerplate(line: Column) -> Column:
    """Check whether the line is a short legal, cookie or sign-up notice."""
    return (F.length(line) <= _MAX_NOTICE_CHARS) & line.rlike(f"(?i){_NOTICES}")


def has_bad_punctuation(line: Column) -> Column:
    """Check whether the line has no sentence ending or too many symbols and exclamation marks."""
    has_excess_symbols = _count_matches(line, f"[!{SYMBOL}]") >= F.greatest(
        F.length(line) / 10, F.lit(3)
    )
    return ~line.rlike(_SENTENCE_END) | has_excess_symbols


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": has_bad_punctuation,
}


def build_corpus_rules(
    docs: DataFrame,
    text: str = "text",
    min_documents: int = 5,
    max_shared_lines: int = 100_000,
) -> Mapping[str, LineRule]:
    """Return ``LINE_RULES`` extended to treat lines shared by unrelated documents as boilerplate.

    Detection needs no phrase list, so it works in any language. A line must appear in at least
    ``min_documents`` documents and account for at least ``1 / max_shared_lines`` of all lines,
    which bounds the result size. Near-duplicates share all their lines, so a line is excluded if
    one near-duplicate group accounts for over half of its occurrences. Lines are deduplicated
    within each document, and null text has no lines.
    """

    def find_shared_lines() -> DataFrame:
        lines = F.filter(
            F.split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        hashes = F.array_distinct(F.transform(lines, _line_hash)).alias("lines")
        occurrences = stage(
            docs.select(hashes, bind(split_words(text), _minhash).alias("family"))
        )
        total_lines = occurrences.agg(F.sum(F.size("lines"))).first()[0] or 0
        occurrences = occurrences.select(F.explode("lines").alias("line"), "family")
        is_frequent = F.col("count") >= max(
            min_documents, total_lines / max_shared_lines
        )
        frequent_lines = stage(occurrences.groupBy("line").count().filter(is_frequent))
        by_line_and_family = occurrences.join(
            F.broadcast(frequent_lines), "line", "left_semi"
        ).groupBy("line", "family")
        is_widespread = F.expr("2 * max(count) <= sum(count) AS spread")
        return (
            by_line_and_family.count()
            .groupBy("line")
            .agg(is_widespread)
            .filter("spread")
            .select("line")
        )

    shared_hashes = [
        line for (line,) in stage_result(docs.sparkSession, find_shared_lines).collect()
    ]

    def is_shared_or_notice(line: Column) -> Column:
        return _line_hash(line).isin(shared_hashes) | is_boilerplate(line)

    return {**LINE_RULES, "boilerplate": is_shared_or_notice}


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _minhash(found: Column) -> Column:
    """Return the MinHash of a text's word trigrams, which near-duplicates usually share."""
    trigram_hashes = F.transform(
        found,
        lambda word, i: F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2)),
    )
    return F.array_min(trigram_hashes)


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_loss: float = 0.4,
) -> DataFrame:
    """Remove lines that fail a rule and flag which documents to keep.

    Metrics on the original text are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines that contain a word and duplicate an earlier line) and ``n_repeat_words`` (words covered
    by repeated 5-grams). ``base_failed`` is true if the text has fewer than ten words or repeated
    5-grams cover more than 20% of them.

    Cleaning adds ``clean_text``, ``lost_share`` (the fraction of characters removed, among lines
    containing a word) and ``n_<rule>_lines``. A line counts toward the first rule it fails, and
    blank lines are preserved. A document is ``kept`` unless ``base_failed`` is true or
    ``lost_share`` exceeds ``max_loss``.

    Null text is treated as empty: all counts are 0 and ``kept`` is false. Values exactly at a
    threshold pass. Long texts are not truncated. Returns one row per input row, including
    duplicates. Existing columns are preserved unless an output column has the same name.
    """
    content = null_to_empty(text)
    evaluated_lines = F.transform(
        F.split(content, "\n"), lambda line: _evaluate_line(line, rules)
    )
    with_metrics = with_struct_fields(
        docs,
        bind(split_words(content), lambda found: _compute_text_metrics(content, found)),
    )
    cleaned = with_struct_fields(
        with_metrics,
        bind(evaluated_lines, lambda lines: _apply_line_rules(lines, rules)),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    should_keep = ~base_failed & (F.col("lost_share") <= max_loss)
    return cleaned.withColumns({"base_failed": base_failed, "kept": should_keep})


def _evaluate_line(line: Column, rules: Mapping[str, LineRule]) -> Column:
    failures = [F.when(predicate(line), name) for name, predicate in rules.items()]
    first_failure = F.when(
        line.rlike(WORD_PATTERN), F.coalesce(*failures, F.lit(None).cast("string"))
    )
    return F.struct(
        line.alias("text"),
        line.rlike(WORD_PATTERN).alias("worded"),
        first_failure.alias("failure"),
    )


def _apply_line_rules(lines: Column, rules: Mapping[str, LineRule]) -> Column:
    content_lines = F.filter(lines, lambda line: line["worded"])["text"]
    failed_lines = F.filter(lines, lambda line: line["failure"].isNotNull())["text"]
    passed_lines = F.filter(lines, lambda line: line["failure"].isNull())["text"]

    def count_failures(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["failure"] == rule)).cast(
            "long"
        )

    return F.struct(
        (F.size(content_lines) - F.size(F.array_distinct(content_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        F.array_join(passed_lines, "\n").alias("clean_text"),
        (
            total(failed_lines, F.length)
            / F.greatest(total(content_lines, F.length), F.lit(1))
        ).alias("lost_share"),
        *[count_failures(rule).alias(f"n_{rule}_lines") for rule in rules],
    )


def _compute_text_metrics(text: Column, found: Column) -> Column:
    return F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        _count_matches(text, SYMBOL).cast("long").alias("n_symbols"),
        _count_repeated_words(found).alias("n_repeat_words"),
    )


def _count_repeated_words(found: Column) -> Column:
    """Count words covered by repeated n-grams. A hash check lets most texts skip the sort."""
    ngram_count = F.size(found) - WINDOW_WORDS + 1
    starts = F.sequence(F.lit(0), ngram_count - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [found[start + offset] for offset in range(WINDOW_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    repeat_starts = bind(
        F.sort_array(F.transform(starts, build_ngram_struct)), _find_repeat_starts
    )
    has_duplicate_hashes = (ngram_count > 1) & (
        F.size(F.array_distinct(hashes)) < ngram_count
    )
    return F.when(
        has_duplicate_hashes, bind(repeat_starts, _count_covered_words)
    ).otherwise(0)


def _find_repeat_starts(windows: Column) -> Column:
    def is_repeated(window: Column, i: Column) -> Column:
        return window["words"].isin(
            *[F.get(windows, i + offset)["words"] for offset in (-1, 1)]
        )

    return F.sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
    return total(gaps, lambda gap: F.least(gap, F.lit(WINDOW_WORDS)))
