"""Task-local algorithms for substring deduplication.

Every window of words has an *anchor*: the start of its minimizer, the *seed* (a shorter word
n-gram) with the smallest hash. Identical windows have their anchor at the same offset, and adjacent
windows usually share one. The suffixes that start at anchors, about one in eighteen, are therefore
enough to find every repeated window, provided each also carries the few words that precede it.

A subtree is stored as its leaves in sorted order plus the depth at which each branches from its
predecessor (a suffix array and LCP array). The leaves under an internal node form a contiguous
range in that order.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from vitalframe.llm.texts import sizes_to_offsets, sizes_to_element_indices

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def get_seed_length(window: int) -> int:
    """Return the largest power of two not exceeding half the window, with a minimum of one."""
    return 1 << max(window.bit_length() - 2, 0)


def find_anchors(
    texts: list[bytes], window: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each anchor's text index, along with its ``seed`` hash and ``position`` in that text.

    The windows that share an anchor cover ``n_before`` words before it and ``n_from`` words
    starting at it.
    """
    words = [text.split() for text in texts]
    n_words = np.array([len(text_words) for text_words in words], np.int64)
    seeds = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64)
    length = 1
    while length < get_seed_length(window):
        seeds = seeds[:-length] * _HASH_MULTIPLIER + seeds[length:]
        seeds ^= seeds >> 29
        length *= 2

    # Pack the position into the low bits so a sliding minimum picks the leftmost smallest seed.
    minimizers = (seeds & ~_LOW_32_BITS_MASK) | np.arange(len(seeds), dtype=np.uint64)
    covered, seeds_per_window = 1, window - length + 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    text_idx, window_start = sizes_to_element_indices(
        np.maximum(n_words - window + 1, 0)
    )
    text_start = sizes_to_offsets(n_words)[text_idx]
    anchor = (minimizers[text_start + window_start] & _LOW_32_BITS_MASK).astype(
        np.int64
    )
    first_window = np.flatnonzero(np.diff(anchor, prepend=-1))
    last_window = np.flatnonzero(np.diff(anchor, append=-1))
    position = anchor[first_window] - text_start[first_window]
    return text_idx[first_window], {
        "seed": seeds[anchor[first_window]].view(np.int64),
        "position": position.astype(np.int32),
        "n_before": (position - window_start[first_window]).astype(np.int32),
        "n_from": (window_start[last_window] + window - position).astype(np.int32),
    }


@dataclass(frozen=True)
class Subtree:
    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def of(cls, sequences: pa.Array) -> Subtree:
        """Build a compressed trie from space-delimited word sequences."""
        word_lists = pc.split_pattern(sequences, " ")
        lengths = pc.list_value_length(word_lists).to_numpy()
        word_ids = np.zeros((len(sequences), lengths.max() + 1), np.int32)
        is_word = np.arange(word_ids.shape[1]) < lengths[:, None]
        word_ids[is_word] = (
            word_lists.flatten().dictionary_encode().indices.to_numpy() + 1
        )
        word_ids[pc.binary_length(sequences).to_numpy() == 0] = 0
        leaves = np.argsort(word_ids.view(f"S{word_ids.strides[0]}").ravel())
        word_ids = word_ids[leaves]
        diverges = (word_ids[1:] != word_ids[:-1]) | (word_ids[1:] == 0)
        return cls(leaves, np.concatenate([[0], diverges.argmax(axis=1)]))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of the first node at or below ``depth`` on each sequence's path."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.branch_depths < depth)
        return node_ids


def find_maximal_repeats(
    before: pa.Array, suffixes: pa.Array, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the words before and from each suffix's start that repeat an earlier document's window.

    ``before`` holds the words preceding each suffix, in reverse order. Leaves under a node of depth
    d share their first d words. Those that also share the preceding ``window`` - d words repeat a
    full window, which is marked for removal in all but the document with the smallest id.
    """
    forward = Subtree.of(suffixes)
    backward = Subtree.of(before)
    n_before, n_from = np.zeros((2, len(doc_ids)), np.int32)
    for depth in range(get_seed_length(window), window + 1):
        group_ids = forward.nodes_at(depth) << 32 | backward.nodes_at(window - depth)
        _, group_ids = np.unique(group_ids, return_inverse=True)
        min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[group_ids]
        n_before[is_duplicate & (n_from == 0)] = window - depth
        n_from[is_duplicate] = depth
    return n_before, n_from
