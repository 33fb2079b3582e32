"""Profile the hashed byte and word n-grams common in trusted texts, and score texts against them.

Each text is hashed into one of two folds and scored against the trusted texts in the other fold.
This prevents leakage, which would make trusted texts score better than other high-quality text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.batches import limit_arrow_batch_size, to_utf8_bytes

# Byte 2-, 3- and 4-grams, then word unigrams and bigrams. Each kind has its own hash buckets.
BYTE_KINDS, KINDS = 3, 5
BUCKET_BITS = 17
# Minimum document frequency (count and fraction of a fold's trusted texts) for a common n-gram.
FEWEST_TEXTS, LEAST_SHARE = 2, 0.01

_SHAPE = 2, KINDS, 2**BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)


def hash_ngrams(text: bytes) -> list[np.ndarray]:
    """Return the hash bucket of every n-gram in the text, as one array per n-gram kind."""
    byte_values = np.frombuffer(text, np.uint8).astype(np.uint32)
    bigrams = byte_values[:-1] << 8 | byte_values[1:]
    word_hashes = np.fromiter(map(zlib.crc32, text.split()), np.uint32)
    ngrams = [
        bigrams,
        bigrams[:-1] << 8 | byte_values[2:],
        bigrams[:-2] << 16 | bigrams[2:],
    ]
    ngrams += [word_hashes, word_hashes[:-1] * _MULTIPLIER + word_hashes[1:]]
    return [values * _MULTIPLIER >> 32 - BUCKET_BITS for values in ngrams]


def find_common_ngrams(trusted_docs: DataFrame, text: str = "text") -> np.ndarray:
    """Return a mask of the n-grams common in ``trusted_docs``, indexed by fold, kind and bucket."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_SHAPE, np.int64)
        for batch in batches:
            for text_bytes in to_utf8_bytes(batch[0]):
                for kind, buckets in enumerate(hash_ngrams(text_bytes)):
                    doc_freqs[_assign_fold(text_bytes), kind][buckets] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    limit_arrow_batch_size(trusted_docs.sparkSession)
    partial_counts = trusted_docs.select(text).mapInArrow(
        count_doc_freqs, "bucket long, texts long"
    )
    min_doc_freq = max(FEWEST_TEXTS, LEAST_SHARE * trusted_docs.count() / 2)
    bucket_flags = partial_counts.groupBy("bucket").agg(
        (F.sum("texts") >= min_doc_freq).alias("common")
    )
    common_mask = np.zeros(_SHAPE, bool)
    common_mask.flat[bucket_flags.filter("common").toArrow()["bucket"].to_numpy()] = (
        True
    )
    return common_mask


def rare_ngram_ratios(texts: Sequence[bytes], common_mask: np.ndarray) -> np.ndarray:
    """Return the fraction of rare n-grams for each text and n-gram kind.

    The denominator is smoothed so that very short texts can't get a high ratio.
    """
    ratios = [
        (len(buckets) - np.count_nonzero(is_common.take(buckets))) / (len(buckets) + 20)
        for text in texts
        for is_common, buckets in zip(
            common_mask[1 - _assign_fold(text)], hash_ngrams(text)
        )
    ]
    return np.array(ratios).reshape(len(texts), KINDS)


def _assign_fold(text: bytes) -> int:
    return zlib.crc32(text) % 2
