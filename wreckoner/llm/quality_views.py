"""Fixed-length feature vectors for the two co-training views: document content and metadata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wreckoner.llm.arrays import count_pairs, counts_to_parent_indices, splitmix64_mix
from wreckoner.llm.words import NOT_ALPHANUMERIC, Words, text_bytes

# Byte classes. Unlisted bytes (symbols and control characters) fall into a final catch-all class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)

_WORD_BUCKETS = 128

# Ratios get a piecewise linear encoding over these bins, so a linear model can learn thresholds.
_BIN_EDGES = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
_N_REPETITION_FEATURES = 2

CONTENT_SIZE = (
    _WORD_BUCKETS
    + _N_BYTE_CLASSES**2
    + (_N_BYTE_CLASSES + _N_REPETITION_FEATURES) * (len(_BIN_EDGES) - 1)
)

# Metadata view: maps each feature's SQL expression, truncated to an integer, to its number of
# one-hot buckets. The source is hashed twice, so that two sources rarely collide on both hashes.
_LINE_COUNT_SQL = "(octet_length(text) - octet_length(replace(text, '\\n')) + 1)"
_WORD_COUNT_SQL = "(octet_length(text) - octet_length(replace(text, ' ')) + 1)"
_METADATA_FEATURES = {
    "pmod(xxhash64(source), 64)": 64,
    "pmod(hash(source), 64)": 64,
    "pmod(xxhash64(lang), 16)": 16,
    "log2(n_chars + 1D) + 1": 24,
    f"log2({_LINE_COUNT_SQL}) + 1": 14,
    f"log2({_WORD_COUNT_SQL} / {_LINE_COUNT_SQL} + 1) + 1": 14,
    f"2 * octet_length(text) / {_WORD_COUNT_SQL} + 1": 28,
}
METADATA_SIZE = sum(_METADATA_FEATURES.values())


def build_content_vectors(texts: pa.Array) -> np.ndarray:
    """Build features from hashed words, byte-class bigrams, and byte-class and repetition ratios."""
    words = Words.split(texts, NOT_ALPHANUMERIC)
    hashes = words.hashes()
    text_indices = words.owners
    word_freqs = _normalized_histograms(
        text_indices, (hashes % _WORD_BUCKETS).view(np.int64), len(texts), _WORD_BUCKETS
    )

    trigrams = splitmix64_mix(splitmix64_mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    in_same_text = text_indices[:-2] == text_indices[2:]
    word_repetition = _repetition_ratio(text_indices, hashes, len(texts))
    trigram_repetition = _repetition_ratio(
        text_indices[2:][in_same_text], trigrams[in_same_text], len(texts)
    )

    data, offsets = text_bytes(texts)
    classes = np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    prev_classes = np.concatenate([np.zeros(1, np.uint8), classes])
    prev_classes[offsets] = _BYTE_TO_CLASS[ord("\n")]
    bigrams = prev_classes[:-1] * np.uint8(_N_BYTE_CLASSES) + classes
    bigram_freqs = _normalized_histograms(
        counts_to_parent_indices(np.diff(offsets)),
        bigrams,
        len(texts),
        _N_BYTE_CLASSES**2,
    )

    class_freqs = bigram_freqs.reshape(-1, _N_BYTE_CLASSES, _N_BYTE_CLASSES).sum(axis=1)
    ratios = np.column_stack([class_freqs, word_repetition, trigram_repetition])
    encoded_ratios = (
        (ratios[:, :, None] - _BIN_EDGES[:-1]) / np.diff(_BIN_EDGES)
    ).clip(0, 1)
    return np.hstack(
        [
            np.sqrt(word_freqs),
            np.sqrt(bigram_freqs),
            encoded_ratios.reshape(len(texts), -1),
        ]
    )


def _normalized_histograms(
    text_indices: np.ndarray, bin_indices: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    counts = np.bincount(
        text_indices * n_bins + bin_indices, minlength=n_texts * n_bins
    ).reshape(-1, n_bins)
    return counts / counts.sum(axis=1, keepdims=True).clip(1)


def _repetition_ratio(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    pair_text_indices, _, counts = count_pairs(
        text_indices, (hashes >> 33).view(np.int64)
    )
    return np.bincount(pair_text_indices, counts - 1, n_texts) / np.bincount(
        text_indices, None, n_texts
    ).clip(1)


def metadata_feature_indices() -> Column:
    """Return the active indices of a row's metadata vector. Nulls map to a feature's first bucket.

    The features are the source, the declared language and length, and the page layout: line count,
    words per line and bytes per word. None of them depends on the text's vocabulary.
    """
    offsets = np.cumsum([0, *_METADATA_FEATURES.values()])
    index_exprs = (
        f"{offset} + int(least(greatest({feature_sql}, 0), {size - 1}))"
        for (feature_sql, size), offset in zip(_METADATA_FEATURES.items(), offsets)
    )
    return F.expr(f"array({', '.join(index_exprs)})")


def metadata_vectors(indices: pa.ListArray) -> np.ndarray:
    vectors = np.zeros((len(indices), METADATA_SIZE))
    np.put_along_axis(
        vectors,
        indices.flatten().to_numpy().reshape(-1, len(_METADATA_FEATURES)),
        1,
        axis=1,
    )
    return vectors
