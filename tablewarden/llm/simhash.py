"""Find near-duplicate texts by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.batches import to_utf8_bytes, with_computed_columns
from tablewarden.llm.components import find_component_roots
from tablewarden.llm.sparse_join import join_sparse
from tablewarden.operators.relational import lookup, union_all
from tablewarden.plans.staging import stage

SEED = 42
_BITS = 64
_BIT_VALUES = [*(1 << bit for bit in range(_BITS - 1)), -(1 << _BITS - 1)]
_HASH_BATCH_SIZE = 65_535


def compute_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates. Only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (bigint) and ``component_id``.

    Fingerprints within a Hamming distance of ``max_distance`` are connected, and ``component_id``
    is the minimum id in the connected component. The result is exact. Texts are read once, without
    truncation, and only ids and fingerprints are shuffled. Fingerprints are deduplicated for the
    search and joined back at the end.

    Null and empty texts have fingerprint zero and are matched like any other. A row with a null id
    matches nothing and has a null component. Duplicate rows get the same result. Other columns
    are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")
    )

    def fingerprint_batch(batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    compute_fingerprint(data, shingle_words)
                    for data in to_utf8_bytes(batch)
                ],
                pa.int64(),
            )
        ]

    fingerprints = with_computed_columns(
        texts, "text", "fingerprint long", fingerprint_batch
    )
    fingerprints = stage(fingerprints.drop("text"))
    distinct = stage(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    roots = find_component_roots(find_close_pairs(distinct, max_distance)).toDF(
        "id", "lowest"
    )
    components = distinct.join(roots, "id", "left")
    components = components.select(
        "fingerprint", F.coalesce("lowest", "id").alias("lowest")
    )
    return lookup(fingerprints, components, "fingerprint").select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.when(F.isnotnull("id"), F.col("lowest")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep one row, with all its columns, per component of ``find_near_duplicates``.

    The row with the minimum id is kept, with ties broken by the minimum text. Rows with a null id
    can't be identified and are all kept. Rows that are the only member or the root of their
    component are rarely shuffled.
    """
    components = find_near_duplicates(
        docs, id_column, text, shingle_words, max_distance
    )
    components = components.toDF("id", "fingerprint", "lowest")
    root_counts = (
        components.dropna()
        .groupBy("id")
        .agg(F.count_if(F.expr("id = lowest")).alias("rows"))
    )
    duplicate_ids = stage(root_counts.filter("rows != 1"))
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text).alias("text"),
        F.struct("*").alias("row"),
    )
    joined = join_sparse(rows, duplicate_ids, ["id"])
    deduped = joined.filter("rows IS NULL").select("row")
    if not duplicate_ids.filter("rows > 1").isEmpty():
        first_row = F.min_by("row", F.struct("text")).alias("row")
        deduped = union_all(
            [deduped, joined.filter("rows > 1").groupBy("id").agg(first_row).drop("id")]
        )
    return deduped.select("row.*")


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 256
) -> DataFrame:
    """Return ids ``a`` and ``b`` once for each pair of fingerprints within ``max_distance``.

    ``fingerprints`` has distinct ``fingerprint`` values, each with an ``id``. When split into
    ``max_distance + 1`` blocks, two close fingerprints must match on at least one block. The
    blocks therefore serve as join keys, and the Hamming distance is verified within the join.

    A bucket larger than ``bucket_size`` is not joined. Its unmasked bits are split into blocks
    again until all buckets fit, which is guaranteed once few bits remain. No pair is missed, and
    no fingerprint is compared with more than ``bucket_size`` others per bucket.
    """
    if max_distance < 0 or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must be at least 0, and bucket_size 2 to its power."
        )
    small_buckets = []
    bucket_key = ["mask", "block"]
    oversized_masks = [0]
    members = fingerprints.selectExpr(
        "*", "0L AS mask", "CAST(array() AS array<bigint>) AS earlier"
    )
    while oversized_masks:
        blocks = members.select(
            "*", F.inline(_split_bit_blocks(oversized_masks, max_distance + 1))
        )
        blocks = blocks.selectExpr(
            "fingerprint",
            "id",
            "finer AS mask",
            "fingerprint & finer AS block",
            "concat(earlier, passed) AS earlier",
        )
        sizes = stage(
            blocks.groupBy(bucket_key)
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        members = stage(lookup(blocks, sizes, bucket_key, "inner"))
        is_oversized = F.col("size") > bucket_size
        small_buckets.append(members.filter(~is_oversized))
        members = members.filter(is_oversized)
        masks = sizes.filter(is_oversized).select("mask").distinct()
        oversized_masks = [mask for (mask,) in masks.collect()]

    left = union_all(small_buckets).selectExpr(
        *bucket_key, "earlier", "fingerprint AS x", "id AS a"
    )
    right = union_all(small_buckets).selectExpr(
        *bucket_key, "fingerprint AS y", "id AS b"
    )
    pairs = left.join(right, bucket_key).filter(
        f"x < y AND bit_count(x ^ y) <= {max_distance}"
    )
    # Deduplicate by keeping each pair only for its first matching block.
    return pairs.filter("forall(earlier, bits -> (x ^ y) & bits != 0)").select("a", "b")


def _split_bit_blocks(masks: list[int], num_blocks: int) -> Column:
    """Split the bits outside a row's ``mask`` into blocks and return one struct per block.

    ``finer`` is the mask with that block added, and ``passed`` holds the preceding blocks.
    """
    cases = []
    for mask in sorted(masks):
        unmasked_bits = [bit for bit in _BIT_VALUES if not mask & bit]
        blocks = [
            f"{sum(unmasked_bits[index::num_blocks])}L" for index in range(num_blocks)
        ]
        structs = [
            f"named_struct('finer', mask | {block}, 'passed', array({', '.join(blocks[:index])}))"
            for index, block in enumerate(blocks)
        ]
        cases.append(f"WHEN {mask}L THEN array({', '.join(structs)})")
    return F.expr(f"CASE mask {' '.join(cases)} END")
