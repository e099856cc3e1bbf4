"""Sets of word shingles, as sorted arrays of 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the hashes of each text's distinct shingles of ``shingle_size`` words.

    A shorter text yields one shingle of all its words, or none if it has no words. Text is split
    on ASCII whitespace, and only A to Z are lower-cased.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    shingles = _hash_shingles(word_hashes, shingle_size)

    sets = []
    for start, stop in pairwise(words.offsets.to_pylist()):
        if stop - start < shingle_size:
            sets.append(_hash_shingles(word_hashes[start:stop], max(stop - start, 1)))
        else:
            sorted_hashes = np.sort(shingles[start : stop - shingle_size + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return sets


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        hashes *= _HASH_BASE
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes.view(np.int64)
