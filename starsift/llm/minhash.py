"""Shingling and MinHash half-band keys for locality-sensitive hashing (LSH) with tensored banding.

Standard banding computes separate minhashes for each hash table. Here each pair of m half-band keys
forms one table's key, so m (m - 1) / 2 tables need minhashes for only m half-bands (Andoni and
Indyk, 2006).
"""

from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from starsift.llm.batches import (
    to_utf8_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    splitmix64,
    slice_by_size,
    split_words,
)

SET_SCHEMA = "doc_id long, shingles array<long>"
SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest string, halves array<long>"
SHINGLE_BATCH_SIZE = 50_000


def min_half_bands(similarity: float, minhashes_per_half: int, miss_rate: float) -> int:
    """Return the fewest half-bands that keep the false negative rate within ``miss_rate``.

    A pair with the given Jaccard ``similarity`` is missed if fewer than two half-bands match.
    """
    p_match = similarity**minhashes_per_half
    return next(
        m
        for m in count(2)
        if (1 - p_match) ** (m - 1) * (1 + (m - 1) * p_match) <= miss_rate
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    vocab, word_ids, offsets = split_words(texts)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(vocab)), np.uint64
    )[word_ids]
    ngram_hashes = [word_hashes]
    for shift in range(1, width):
        ngram_hashes.append(splitmix64(ngram_hashes[-1][:-1]) + word_hashes[shift:])

    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        extra_words = max(0, min(width, end - start) - 1)
        hashes = np.sort(ngram_hashes[extra_words][start : end - extra_words])
        shingle_sets.append(
            np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        )
    return shingle_sets


def compute_half_band_keys(
    shingle_sets: list[np.ndarray], n_halves: int, minhashes_per_half: int
) -> np.ndarray:
    """Return one row of half-band keys per shingle set. All sets must be non-empty.

    Keys are salted with their half-band index so that different half-bands do not match.
    """
    n_minhashes = n_halves * minhashes_per_half
    multipliers = (
        splitmix64(np.arange(1, n_minhashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    minhashes = np.empty((n_minhashes, len(shingle_sets)), np.uint64)
    for batch in slice_by_size(sizes, SHINGLE_BATCH_SIZE):
        values = splitmix64(np.concatenate(shingle_sets[batch])).astype(np.uint32)
        offsets = lengths_to_offsets(sizes[batch])
        for row, multiplier in zip(minhashes, multipliers):
            row[batch] = np.minimum.reduceat(values * multiplier, offsets[:-1])

    keys = splitmix64(np.arange(1, n_halves + 1, dtype=np.uint64))[:, None]
    for minhash_rows in np.split(minhashes, minhashes_per_half):
        keys = splitmix64(keys + minhash_rows)
    return keys.T


def sign_partition(
    batches: Iterable[pa.RecordBatch],
    width: int,
    n_halves: int,
    minhashes_per_half: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the size, 128-bit digest and half-band keys of each document's shingle set."""
    for chunk in iter_chunks(batches):
        shingle_sets = compute_shingle_sets(chunk["text"], width)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        keys = compute_half_band_keys(
            [s for s in shingle_sets if len(s)], n_halves, minhashes_per_half
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_hexdigest(shingles) for shingles in shingle_sets
                ],
                "halves": to_list_array(
                    keys.ravel().view(np.int64),
                    n_halves * lengths_to_offsets(sizes > 0),
                ),
            }
        )


def shingle_partition(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the full shingle set of each document."""
    for chunk in iter_chunks(batches):
        shingle_sets = compute_shingle_sets(chunk["text"], width)
        shingles = to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets([len(s) for s in shingle_sets]),
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingles})
