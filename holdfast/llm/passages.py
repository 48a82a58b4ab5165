"""Batch-level operations for substring deduplication."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from holdfast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    to_list_array,
    slice_by_size,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)

# A trie takes about 80 bytes per character.
_MAX_AUTOMATON_CHARS = 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedBatch:
    """A batch of texts split into words, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array) -> None:
        self.content, self.text_bounds = flatten_binary_array(texts)
        in_word = (self.content != 0x20) & (self.content - np.uint8(0x09) > 0x04)
        is_boundary = np.zeros(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.text_bounds] = True
        run_offsets = np.flatnonzero(is_boundary)
        is_word = in_word[run_offsets[:-1]]
        self.starts = run_offsets[:-1][is_word]
        self.ends = run_offsets[1:][is_word]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.values = to_binary_array(self.content, run_offsets).filter(is_word)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and start word index of each sliding window."""
        counts = np.maximum(np.diff(self.bounds) - (width - 1), 0)
        return offsets_to_row_indices(lengths_to_offsets(counts)), concat_ranges(
            self.bounds[:-1], counts
        )

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the words of each span, joined by single spaces."""
        all_words = to_list_array(self.values, np.array([0, len(self.values)]))
        joined = pc.binary_join(all_words, pa.scalar(b" "))[0].as_py()
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        spans = zip(
            offsets[start_indices].tolist(),
            (offsets[start_indices + lengths] - 1).tolist(),
        )
        return pa.array([joined[start:end] for start, end in spans], pa.binary())

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts with the masked words and their trailing whitespace removed."""
        next_starts = np.append(self.starts[1:], len(self.content))
        stops = np.minimum(
            next_starts, self.text_bounds[offsets_to_row_indices(self.bounds) + 1]
        )
        deltas = np.zeros(len(self.content) + 1, np.int8)
        deltas[self.starts[drop_mask]] += 1
        deltas[stops[drop_mask]] -= 1
        retained_bytes = self.content[np.cumsum(deltas[:-1], dtype=np.int8) == 0]
        offset_shifts = lengths_to_offsets((stops - self.starts) * drop_mask)[
            self.bounds
        ]
        return to_binary_array(retained_bytes, self.text_bounds - offset_shifts)


@dataclass(frozen=True)
class MinimizerRuns:
    """Runs of consecutive windows that share a minimizer (anchor)."""

    rows: np.ndarray
    firsts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray


def compute_minimizers(words: TokenizedBatch, width: int) -> MinimizerRuns:
    """Group consecutive windows by minimizer: the lowest hash of a window's half-width n-grams.

    Identical windows always share a minimizer, and adjacent windows usually do.
    """
    rows, window_starts = words.windows(width)
    if not len(rows):
        return MinimizerRuns(rows, rows, rows, rows)
    encoded = words.values.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)[
        encoded.indices.to_numpy()
    ]
    ngram_size = max(1, width // 2)
    ngram_hashes = np.zeros(len(hashes) - ngram_size + 1, np.uint64)
    for column in sliding_window_view(hashes, ngram_size).T:
        ngram_hashes = (ngram_hashes + column) * _HASH_MULTIPLIER
    min_hashes = np.minimum.reduce(
        list(sliding_window_view(ngram_hashes, width - ngram_size + 1).T)
    )
    minimizers = min_hashes[window_starts].view(np.int64)
    runs = find_run_offsets(rows, minimizers)
    return MinimizerRuns(
        rows[runs[:-1]], window_starts[runs[:-1]], np.diff(runs), minimizers[runs[:-1]]
    )


def _min_max_by_group(
    groups: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the minimum of ``low`` and the maximum of ``high`` for each zero-based group id."""
    group_min = np.full(groups.max() + 1, low.max())
    group_max = np.full(groups.max() + 1, high.min())
    np.minimum.at(group_min, groups, low)
    np.maximum.at(group_max, groups, high)
    return group_min, group_max


def find_duplicate_passages(
    texts: pa.DictionaryArray, docs: np.ndarray, width: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct passages duplicated across documents and the first document of each.

    Windows are compared word by word. A passage is a maximal run of duplicate windows that all
    first occur in the same document.
    """
    first_doc, last_doc = _min_max_by_group(texts.indices.to_numpy(), docs, docs)
    words = TokenizedBatch(texts.dictionary)
    rows, window_starts = words.windows(width)
    word_ids = sliding_window_view(
        words.values.dictionary_encode().indices.to_numpy(), width
    )
    windows = to_binary_array(
        word_ids[window_starts].ravel(), width * np.arange(len(window_starts) + 1)
    )
    window_ids = windows.dictionary_encode().indices.to_numpy()
    first_doc, last_doc = _min_max_by_group(window_ids, first_doc[rows], last_doc[rows])
    source_docs = first_doc[window_ids]
    is_duplicate = (first_doc < last_doc)[window_ids]

    runs = find_run_offsets(rows, source_docs, is_duplicate)
    run_starts = runs[:-1][is_duplicate[runs[:-1]]]
    n_windows = np.diff(runs)[is_duplicate[runs[:-1]]]
    passages = words.phrases(
        window_starts[run_starts], n_windows + width - 1
    ).dictionary_encode()
    _, first_occurrences = np.unique(passages.indices.to_numpy(), return_index=True)
    return passages.dictionary, source_docs[run_starts][first_occurrences]


def _pad_with_spaces(texts: pa.Array) -> list[str]:
    """Decode one character per byte and pad with spaces so that only whole words match."""
    return [
        f" {text.decode('latin-1')} " for text in texts.to_numpy(zero_copy_only=False)
    ]


def locate_passages(
    passages: pa.Array, texts: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the passage, row, start word and end word indices of every Aho-Corasick match.

    Words in both inputs must be joined by single spaces. Texts are concatenated with two spaces
    between them, so a match cannot span two texts.
    """
    patterns = _pad_with_spaces(passages)
    padded_texts = _pad_with_spaces(texts)
    search_text = "".join(padded_texts)
    text_offsets = lengths_to_offsets(np.fromiter(map(len, padded_texts), np.int64))
    spaces_before = lengths_to_offsets(
        np.frombuffer(search_text.encode("latin-1"), np.uint8) == 0x20
    )
    pattern_lengths = np.fromiter(map(len, patterns), np.int64)
    for pattern_slice in slice_by_size(pattern_lengths, _MAX_AUTOMATON_CHARS):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id, pattern in enumerate(
            patterns[pattern_slice], pattern_slice.start
        ):
            automaton.add_word(pattern, passage_id)
        automaton.make_automaton()
        matches = np.fromiter(
            chain.from_iterable(automaton.iter(search_text)), np.int64
        )
        match_ends = matches[::2]
        passage_ids = matches[1::2]
        rows = np.searchsorted(text_offsets, match_ends, "right") - 1
        spaces_before_text = spaces_before[text_offsets[rows]]
        starts = (
            spaces_before[match_ends + 1 - pattern_lengths[passage_ids]]
            - spaces_before_text
        )
        yield passage_ids, rows, starts, spaces_before[match_ends] - spaces_before_text


def find_duplicate_occurrences(
    texts: pa.Array, docs: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row, start word and end word of each passage occurrence after its first document.

    Identical texts are searched once, and their matches are applied to every copy.
    """
    encoded = texts.dictionary_encode()
    passages, source_docs = find_duplicate_passages(encoded, docs, width)
    rows_by_text = np.argsort(encoded.indices)
    n_copies = np.bincount(encoded.indices)
    for passage_ids, text_ids, starts, ends in locate_passages(
        passages, encoded.dictionary
    ):
        rows = rows_by_text[
            concat_ranges(lengths_to_offsets(n_copies)[text_ids], n_copies[text_ids])
        ]
        matches = offsets_to_row_indices(lengths_to_offsets(n_copies[text_ids]))
        is_duplicate = docs[rows] > source_docs[passage_ids[matches]]
        yield rows[is_duplicate], starts[matches[is_duplicate]], ends[
            matches[is_duplicate]
        ]
