"""Test each pipeline stage on the previous stage's output. The secret is a dummy value."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from tablewarden.llm.batches import BATCH_BYTES, with_computed_columns
from tablewarden.plans.staging import stage
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    WORD,
    junk,
    prose,
    create_df,
    with_conflicting_columns,
    write_table,
)
from tests.support import values

LABELS_SCHEMA = "doc_id long, quality int"
SECRET = "0123456789abcdef0123"


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        n: (prose if n % 5 else junk)(rng, rng.randrange(150, 400)) for n in range(400)
    }
    texts[2] += f" Then token = {SECRET} was said."
    prose_ids = {n for n in texts if n % 5}
    texts |= {400: texts[1], 401: texts[1].replace(" ", "  ", 3), 402: None, 403: ""}
    rows = [
        (n, text, None, ("a", "b", None)[n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    labels = [(n, int(n in prose_ids)) for n in range(1, 400, 2)]
    data_dir = write_table(tmp_path, "labels", LABELS_SCHEMA, labels)
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows + rows[3:5])
    docs = with_conflicting_columns(docs, "score", "size", "copies", "col")

    outputs = []
    for _, run_stage in corpus_pipeline.STAGES:
        outputs.append(
            stage(run_stage(spark, outputs[-1] if outputs else docs, data_dir))
        )
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    filtered, deduplicated, redacted, mixed, encoded = (
        output.collect() for output in outputs
    )

    assert sorted(row.doc_id for row in filtered) == sorted(
        [*prose_ids, 3, 4, 400, 401]
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(prose_ids)
    expected_texts = {n: texts[n].replace(SECRET, "[REDACTED]") for n in prose_ids}
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(row.n_chars == len(row.text) for row in redacted)
    words_before, words_after = (
        sum(len(WORD.findall(row.text)) for row in rows) for rows in (redacted, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 3 * 200
    digests = Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == digests
    assert max(digests.values()) == 2


def test_each_stage_handles_nulls_duplicates_and_long_text(spark, tmp_path):
    rows = [(None,), (None, "No id."), (1,), (2, ""), (3, "Twice."), (3, "Twice.")]
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [*rows, (4, prose(random.Random(2), 200_000))]
    )
    data_dir = write_table(tmp_path, "labels", LABELS_SCHEMA, [(None, 1), (3, None)])
    ids_by_stage = [
        values(run_stage(spark, docs, data_dir), "doc_id")
        for _, run_stage in corpus_pipeline.STAGES
    ]
    assert ids_by_stage[:2] == [[None, 3, 3, 4], [None, None, 1, 3, 4]]
    assert ids_by_stage[2] == ids_by_stage[4] == values(docs, "doc_id")
    assert set(ids_by_stage[3]) == {None, 3, 4}


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_table(tmp_path, "labels", LABELS_SCHEMA, [])
    result = corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
    )
    assert result.isEmpty() and "token_ids" in result.columns


def test_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_bytes(batch: pa.Array) -> list[pa.Array]:
        return [pa.array([batch.nbytes] * len(batch))]

    texts = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id), 50000) AS text"
    )
    result = with_computed_columns(texts, "text", "batch_bytes long", get_batch_bytes)
    assert max(values(result, "batch_bytes")) < 1.2 * BATCH_BYTES
