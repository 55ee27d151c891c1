"""Encode batches of text as token ids with the ``tokenizers`` library.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across those
boundaries. Texts are therefore split into pieces where the regex is guaranteed to split, and each
distinct piece is encoded once instead of at every occurrence. The ids are identical to those from
encoding the full text. Other tokenizer types fall back to encoding full texts.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wreckoner.llm.arrays import counts_to_offsets
from wreckoner.llm.byte_cache import ByteCache
from wreckoner.llm.words import split_at_offsets, text_bytes

# The cache uses 48 bytes per piece.
MAX_CACHED_PIECES = 800_000
_MAX_CACHED_PIECE_LENGTH = 32

# Each piece's Encoding object uses about 1 KB until its ids are packed.
_ENCODE_BATCH_SIZE = 1024
_RUN_WORDS = 64

# The regex always splits before a space or newline that follows non-whitespace, and before a
# punctuation mark that follows a letter.
_BLANK, _MARK = 1, 2
_BYTE_CLASSES = bytes(
    _BLANK if b in b" \n" else _MARK if b in b'.,;:!?)"*#$%&' else 0 for b in range(256)
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup of byte pairs that can end a whitespace character (the highest is U+3000)."""
    table = np.zeros((256, 256), bool)
    for encoded in (
        chr(code_point).encode()
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


_IS_WHITESPACE_SUFFIX = _build_whitespace_suffix_table()


def _find_safe_splits(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, np.uint8)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    candidates = np.flatnonzero(byte_classes[1:] != 0) + 1
    prev_bytes = values[candidates - 1]
    after_space = _IS_WHITESPACE_SUFFIX[values[candidates - 2], prev_bytes]
    return candidates[
        np.where(
            byte_classes[candidates] == _BLANK, ~after_space, _IS_LETTER[prev_bytes]
        )
    ]


def _supports_regex_splitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or len(_find_safe_splits(token["content"].encode()))
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """A tokenizer loaded from ``tokenizers`` JSON, with padding and truncation disabled."""

    def __init__(self, tokenizer_json: str, remembered_pieces: int = MAX_CACHED_PIECES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_pieces = _supports_regex_splitting(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._id_type = np.min_scalar_type(len(self._token_bytes) - 1)
        self._known = ByteCache(remembered_pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and a flat array of token ids. Null text is treated as empty."""
        if not self._by_pieces:
            return self._unpacked(self._ids_of(texts.fill_null("")))

        data, byte_offsets = text_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[_find_safe_splits(data)] = is_split[byte_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        pieces = split_at_offsets(data, split_offsets).dictionary_encode()
        offsets, ids = self._unpacked(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return offsets[np.searchsorted(split_offsets, byte_offsets)], ids

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's packed ids from the cache, encoding and caching any misses."""
        is_cached, cached_ids = self._known.get(pieces)
        new_pieces = pieces.filter(~is_cached)
        new_ids = self._ids_of_pieces(new_pieces)
        self._known.put(new_pieces, new_ids)
        return _merge_by_mask(is_cached, cached_ids, new_ids)

    def _ids_of_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, treating those with a leading space and no trailing whitespace as words."""
        data, byte_offsets = text_bytes(pieces)
        values = np.frombuffer(data, np.uint8)
        ends = byte_offsets[1:]
        ends_in_space = _IS_WHITESPACE_SUFFIX[values[ends - 2], values[ends - 1]]
        is_word = (values[byte_offsets[:-1]] == ord(" ")) & ~ends_in_space
        word_ids = self._ids_of_words(pieces.filter(is_word))
        return _merge_by_mask(is_word, word_ids, self._ids_of(pieces.filter(~is_word)))

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated runs, which the pre-tokenizer splits again.

        Byte-level tokens have one character per byte, so token lengths give the word boundaries.
        """
        data, byte_offsets = text_bytes(words)
        runs = split_at_offsets(
            data, np.append(byte_offsets[:-1:_RUN_WORDS], byte_offsets[-1])
        )
        packed, _ = text_bytes(self._ids_of(runs, _ENCODE_BATCH_SIZE // _RUN_WORDS))
        token_byte_offsets = counts_to_offsets(
            self._token_bytes[np.frombuffer(packed, self._id_type)]
        )
        if token_byte_offsets[-1] != byte_offsets[-1]:
            return self._ids_of(words)
        return split_at_offsets(
            packed,
            self._id_type.itemsize * np.searchsorted(token_byte_offsets, byte_offsets),
        )

    def _ids_of(
        self, texts: pa.Array, batch_size: int = _ENCODE_BATCH_SIZE
    ) -> pa.Array:
        """Encode each text with the underlying tokenizer and pack its ids into bytes."""
        packed, counts = [], []
        for start in range(0, len(texts), batch_size):
            batch = (
                texts[start : start + batch_size].cast(pa.large_string()).to_pylist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            packed.append(
                np.fromiter(chain.from_iterable(ids), self._id_type).tobytes()
            )
            counts += map(len, ids)
        sizes = self._id_type.itemsize * np.array(counts, np.int64)
        return split_at_offsets(b"".join(packed), counts_to_offsets(sizes))

    def _unpacked(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = text_bytes(packed)
        return offsets // self._id_type.itemsize, np.frombuffer(
            ids, self._id_type
        ).astype(np.int32)


def _merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by ``mask``, restoring the original order."""
    true_counts = np.cumsum(mask)
    indices = np.where(
        mask, true_counts - 1, len(true_values) + np.arange(len(mask)) - true_counts
    )
    return pa.concat_arrays([true_values, false_values]).take(indices)
