"""Encode and decode Arrow batches with a byte-level BPE vocabulary.

Text is split into words at boundaries that the tokenizer's split pattern can never match across.
A word's token ids are therefore context-independent and can be cached, so ``tokenizers`` is called
only once per distinct word. This is several times faster than tokenizing whole texts.
"""

import re
import string
import struct
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from holdfast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
)
from holdfast.llm.vocabulary import Vocabulary, bytes_to_token, token_to_bytes

ID_TYPE = np.dtype("<u4")

# These limits keep each worker's word cache below about 100 MB for typical text.
_MAX_KNOWN_WORDS = 690_000
_MAX_CACHED_WORD_BYTES = 32

# The second-to-last byte of every non-ASCII whitespace character in UTF-8.
_MULTIBYTE_SPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

# A word of this form is a single match of the split pattern, so it needs no pre-tokenization.
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]*")

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def _build_boundary_table(special_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs that form a word boundary.

    Split pattern matches end where whitespace begins, and between a letter and a non-letter.
    """
    byte_values = np.arange(256)
    is_space = np.isin(byte_values, list(string.whitespace.encode()))
    is_letter = np.isin(byte_values, list(string.ascii_letters.encode()))
    is_boundary = np.outer(byte_values > 0x20, is_space) | np.outer(
        is_letter, (byte_values < 0x80) & ~is_letter
    )
    for token in special_tokens:
        for pair in pairwise(token):
            is_boundary[pair] = False
    return is_boundary.ravel()


class Codec:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._size = vocabulary.size
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._special = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        self._cuts = _build_boundary_table(list(self._special.values()))
        self._merge = self._tokenizer.model.tokenize
        self._latin_is_plain = not any(
            _LATIN_WORD.fullmatch(t.content) for t in added_tokens.values()
        )
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as flat ids and offsets, appending ``end_id`` to each if given."""
        content, text_offsets = flatten_binary_array(texts)
        word_offsets = self._word_bounds(content, text_offsets)
        words = to_binary_array(content, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed, packed_offsets = flatten_binary_array(
            self._packed_ids(distinct_words).take(words.indices)
        )
        ids = packed.view(ID_TYPE)
        offsets = (
            packed_offsets[np.searchsorted(word_offsets, text_offsets)]
            // ID_TYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to bytes. Out-of-vocabulary ids decode to U+FFFD."""
        lookup_ids = np.where((ids >= 0) & (ids < self._size), ids, self._size)
        content, token_offsets = flatten_binary_array(
            self._token_bytes.take(lookup_ids)
        )
        return to_binary_array(content, token_offsets[row_offsets])

    def offsets(
        self, texts: pa.Array, ids: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the code point span that each token from ``encode`` fully or partly covers."""
        content, text_offsets = flatten_binary_array(texts)
        char_offsets = lengths_to_offsets(content & 0xC0 != 0x80).astype(np.int32)
        token_offsets = lengths_to_offsets(
            np.diff(flatten_binary_array(self._token_bytes)[1])[ids]
        )
        text_start = np.repeat(char_offsets[text_offsets[:-1]], np.diff(row_offsets))
        return (
            char_offsets[token_offsets[:-1] + 1] - 1 - text_start,
            char_offsets[token_offsets[1:]] - text_start,
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        tokens = [_REPLACEMENT] * (self._size + 1)
        for token, token_id in self._tokenizer.get_vocab().items():
            tokens[token_id] = self._special.get(token_id) or token_to_bytes(token)
        return pa.array(tokens, pa.large_binary())

    def _word_bounds(self, content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        after_multibyte = np.flatnonzero(is_boundary[1:] & (content >= 0x80)) + 1
        is_boundary[after_multibyte] = ~_MULTIBYTE_SPACE_BYTES[
            content[after_multibyte - 2]
        ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _packed_ids(self, words: list[bytes]) -> pa.Array:
        packed = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        # Evict the most recently added words first, since they are the rarest.
        for _ in range(
            min(
                len(self._known),
                len(self._known) + len(cache_misses) - _MAX_KNOWN_WORDS,
            )
        ):
            self._known.popitem()
        for index in cache_misses:
            ids = self._word_ids(words[index])
            packed[index] = struct.pack(f"<{len(ids)}I", *ids)
            if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                self._known[words[index]] = packed[index]
        return pa.array(packed, pa.large_binary())

    def _word_ids(self, word: bytes) -> list[int]:
        text = word.decode()
        if self._latin_is_plain and _LATIN_WORD.fullmatch(text):
            return [token.id for token in self._merge(bytes_to_token(word))]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def codec_for(vocabulary: Vocabulary) -> Codec:
    """Return this worker's cached codec, so that its word cache is reused across tasks."""
    return Codec(vocabulary)
