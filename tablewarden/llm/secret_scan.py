"""Find and redact secrets, scanning each distinct text only once per rule version.

Each text is a *blob*, content-addressed by its SHA-256. The *ledger* is a store with two tables:
``scanned`` lists the rule versions applied to each blob, and ``findings`` lists their matches. It
stores offsets, never the secrets themselves. Everything here runs in the JVM.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.columns import bind, null_to_empty, with_lookup_columns
from tablewarden.llm.sparse_join import split_by_keys
from tablewarden.operators.constraints import find_duplicate_keys
from tablewarden.operators.relational import lookup, union_all
from tablewarden.plans.skew import prefilter_by_keys
from tablewarden.plans.staging import create_scratch_folder, stage
from tablewarden.sources.store import Append, Store

REDACTED = "[REDACTED]"
# Spark config key for the ledger directory, used when the caller doesn't pass one.
LEDGER_SETTING = "spark.tablewarden.secrets.ledger"


class Rule(NamedTuple):
    """A Java regex whose leftmost non-overlapping matches contain secrets of one kind.

    Capture ``group`` is the secret, and must end where the match ends. Secrets shorter than
    ``min_length`` are dropped, though their matches still consume the text. The pattern must not
    match the empty string. A finding spans the secret or, with ``whole_match``, the entire match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever any field of the rule changes."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )


BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# A complete private key matches through its END line. A truncated key matches through its headers,
# long base64 runs and full base64 lines, separated by line breaks that may be escaped.
_KEY_LABEL = r" [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY = rf"[^-]*+(?:-(?!----)[^-]*+)*+-----END{_KEY_LABEL}"
_TRUNCATED_KEY = (
    r"(?:(?:\s|\\[nr])*+(?:(?:Proc-Type|DEK-Info|Version|Comment):[^\n\\]*+"
    r"""|[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?![^\r\n\\"'])))*+"""
)
# The patterns have no maximum match length, and avoid excessive backtracking and rescanning.
RULES = (
    *BASE_RULES,
    Rule("private_key", f"-----BEGIN{_KEY_LABEL}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})"),
    Rule(
        "web_token", r"(eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+)|eyJ[\w-]*+", group=1
    ),
    Rule("bearer", r"Bearer ([\w.~+/=-]{20,})", group=1),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)


def find_secrets(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    rules: Sequence[Rule] = RULES,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Return each row's ``keys`` (such as path and revision), ``blob_id`` and secret ``spans``.

    A span is a struct of ``kind``, ``start`` and ``end``, in code points with an exclusive end.
    Spans are sorted by start, with ties broken by the order of ``rules``. Only blobs and rule
    versions missing from the ledger in ``ledger_dir`` are scanned. The directory defaults to the
    session's ``LEDGER_SETTING``; if neither is set, a new ledger is used.

    Null text is treated as empty, long texts are scanned in full, and invalid UTF-8 bytes are read
    as U+FFFD. Keys may be null or duplicated: each row gets the spans of its own text. Other
    columns are ignored, and empty input yields empty output.
    """
    blob_refs = docs.select(
        F.struct(*keys).alias("keys"), _blob_id(text_column).alias("blob_id")
    )
    blob_refs = stage(blob_refs.withColumn("spread", F.xxhash64("keys")))
    spans = _scan_and_update_ledger(docs, blob_refs, text_column, rules, ledger_dir)
    return lookup(blob_refs, spans, "blob_id").select(
        "keys.*",
        F.lower(F.hex("blob_id")).alias("blob_id"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[Rule] = RULES,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Replace ``find_secrets`` matches with ``REDACTED``, merging adjacent or overlapping spans.

    For ``whole_match`` rules only the secret is redacted, so an assignment keeps its name.

    All rows and columns are preserved, and texts without findings, including nulls, are unchanged.
    In texts with findings, invalid UTF-8 bytes become U+FFFD. Texts and secrets may have any length,
    and columns any name. Duplicate rows are redacted identically; empty input yields empty output.
    """
    rules = [rule._replace(whole_match=False) for rule in rules]
    blob_refs = stage(docs.select(_blob_id(text_column).alias("blob_id")))
    spans = _scan_and_update_ledger(docs, blob_refs, text_column, rules, ledger_dir)
    int_columns = [
        F.struct("*")[name] for name, dtype in docs.dtypes if dtype in ("bigint", "int")
    ]
    keys = {
        "blob_id": _blob_id(text_column),
        "spread": F.xxhash64(F.lit(0), *int_columns),
    }
    redacted = _redact_spans(F.col("_row")[text_column], F.col("spans"))
    return with_lookup_columns(
        docs, keys, spans, {text_column: redacted}, like=blob_refs, sparse=True
    )


def _blob_id(text_column: str) -> Column:
    return F.unhex(F.sha2(null_to_empty(text_column), 256))


def _scan_and_update_ledger(
    docs: DataFrame,
    blob_refs: DataFrame,
    text_column: str,
    rules: Sequence[Rule],
    ledger_dir: str | None,
) -> DataFrame:
    """Update the ledger in a single commit, and return the spans of blobs with findings."""
    spark = docs.sparkSession
    ledger_dir = ledger_dir or spark.conf.get(LEDGER_SETTING, None)
    ledger = Store(spark, ledger_dir or create_scratch_folder(spark, "ledger"))
    pending = ledger.write("scanned", _find_unscanned_blobs(blob_refs, rules, ledger))
    unscanned = pending.read(spark)
    if "findings" not in ledger or not unscanned.isEmpty():
        blobs = docs.select(
            _blob_id(text_column).alias("blob_id"),
            null_to_empty(text_column).alias("text"),
        )
        if "scanned" in ledger:
            candidates, _ = split_by_keys(blobs, unscanned, ["blob_id"])
            blobs = candidates.dropDuplicates(["blob_id"]).join(unscanned, "blob_id")
        else:
            blobs = _deduplicate_blobs(blobs, blob_refs).withColumn(
                "rule_versions", _rule_versions(rules)
            )
        findings = _scan_blobs(
            blobs.withColumn("text", F.make_valid_utf8("text")), rules
        )
        ledger.commit({"scanned": Append(pending), "findings": Append(findings)})

    rule_position = F.array_position(_rule_versions(rules), F.col("rule_version"))
    active_findings = (
        ledger.read("findings")
        .withColumn("place", rule_position.cast("int"))
        .filter("place > 0")
    )
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.collect_list(F.struct("start", "place", "end"))),
        lambda span: F.struct(
            kinds[span["place"] - 1].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return active_findings.groupBy("blob_id").agg(spans.alias("spans"))


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in rules])


def _deduplicate_blobs(blobs: DataFrame, blob_refs: DataFrame) -> DataFrame:
    """Deduplicate blobs, avoiding a shuffle for texts that are already unique.

    With fewer files than cores, all texts are shuffled to parallelize the expensive scan.
    """
    if len(blobs.inputFiles()) < blobs.sparkSession.sparkContext.defaultParallelism:
        return blobs.dropDuplicates(["blob_id"])
    duplicates, unique = split_by_keys(
        blobs, stage(find_duplicate_keys(blob_refs, "blob_id")), ["blob_id"]
    )
    return union_all([duplicates.dropDuplicates(["blob_id"]), unique])


def _find_unscanned_blobs(
    blob_refs: DataFrame, rules: Sequence[Rule], ledger: Store
) -> DataFrame:
    """Return the blobs not yet scanned by every rule, with their pending ``rule_versions``."""
    blobs = blob_refs.select("blob_id").distinct()
    pending_versions = _rule_versions(rules)
    if "scanned" in ledger:
        scanned = prefilter_by_keys(
            ledger.read("scanned"), blob_refs, ["blob_id"]
        ).groupBy("blob_id")
        scanned = scanned.agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
        blobs = blobs.join(scanned, "blob_id", "left")
        pending_versions = F.array_except(
            pending_versions, F.coalesce("seen", F.array())
        )
    return blobs.select("blob_id", pending_versions.alias("rule_versions")).filter(
        "size(rule_versions) > 0"
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply each blob's pending rules. Offsets are cumulative sums of match and gap lengths."""
    scans = [
        F.struct(
            F.lit(rule.version).alias("rule_version"),
            _extract_matches(rule).alias("matches"),
        )
        for rule in dict.fromkeys(rules)
    ]
    matches = blobs.select("blob_id", F.inline(F.array(scans))).select(
        "blob_id", "rule_version", F.posexplode("matches").alias("number", "match")
    )
    window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
    with_offsets = matches.withColumn(
        "end", F.sum("match.advance").over(window).cast("int")
    )
    return with_offsets.filter("match.is_secret").selectExpr(
        "blob_id", "rule_version", "end - match.length AS start", "end"
    )


def _extract_matches(rule: Rule) -> Column:
    """Return a rule's matches, each with its end offset relative to the previous match's end."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part: F.struct(
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match" if rule.whole_match else "secret"]).alias("length"),
            (F.length(part["secret"]) >= rule.min_length).alias("is_secret"),
        ),
    )
    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(is_pending & text.rlike(rule.pattern), matches)


def _redact_spans(original: Column, spans: Column) -> Column:
    """Join the gaps between spans with ``REDACTED``. Sorting starts and ends separately merges overlaps."""
    text = F.make_valid_utf8(original)
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(spans["end"]), 0).alias("start"),
        F.array_append(spans["start"], F.length(text)).alias("end"),
    )
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, F.size(spans))
    )
    segments = bind(
        F.encode(text, "UTF-32"),
        lambda units: F.transform(valid_gaps, partial(_slice_utf32, units)),
    )
    return F.when(spans.isNull(), original).otherwise(F.array_join(segments, REDACTED))


def _slice_utf32(units: Column, stretch: Column) -> Column:
    """Return a substring of UTF-32 text. In UTF-8, each slice would rescan from the start."""
    start = stretch["start"]
    length = stretch["end"] - stretch["start"]
    # The decoder strips one byte order mark, so prepend one to preserve a leading BOM in the text.
    with_bom = F.concat(
        F.lit(codecs.BOM_UTF32_BE), units.substr(4 * start + 1, 4 * length)
    )
    return F.decode(with_bom, "UTF-32")
