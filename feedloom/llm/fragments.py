"""Vectorized routines for the Jaccard join: partition shingle sets into fragments and compare them.

Shingles are sorted by hash, and a fragment is a range of hash values. A segment is the part of one
set that falls within one fragment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedloom.llm import words
from feedloom.llm.ragged import Ragged, lengths_to_offsets, is_run_start, spans

NUM_COUNTERS = 1 << 20
# Sentinel fragment index for the segment that lists a set's core and its earlier groups.
SEEN_GROUPS_FRAGMENT = -1
_MAX_DENSE_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles, sorted by hash."""
    return words.shingles(words.tokenize_whitespace(texts)[0], width).tally()[0]


def compute_digests(sets: Ragged) -> list[bytes]:
    """Return a 128-bit digest per set, used to detect identical sets."""
    hash_pairs = np.column_stack(
        [sets.reduce(sets.values), sets.reduce(words.mix64(~sets.values))]
    )
    return [digest.tobytes() for digest in hash_pairs]


def counter_index(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's bucket in the fixed-size frequency table."""
    return shingles.view(np.int64) & (NUM_COUNTERS - 1)


def max_symmetric_difference(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum symmetric difference of two matching sets, given the size of either."""
    return sizes * (threshold.denominator - threshold.numerator) // threshold.numerator


def _fragment_bits(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the fragment index width in bits for each set size, so fragments outnumber differing shingles."""
    return np.frexp(max_symmetric_difference(sizes, threshold) * 5 // 4)[1].astype(
        np.int64
    )


def segment_keys(
    sets: Ragged, is_common: np.ndarray, threshold: Fraction
) -> tuple[Ragged, np.ndarray]:
    """Hash segments into blocking keys such that any two distinct matching sets share at least one.

    Two sets that differ in at most ``d`` shingles differ in at most ``d`` fragments. So if both rank
    their segments by the same rule, they have an identical one among their top ``d + 1``. The ranking
    prefers segments with many rare shingles (those whose bucket is not flagged in ``is_common``), which
    unrelated texts seldom share. A pair is matched at the granularity of its larger set, so each set is
    also partitioned as finely as its largest possible match. The second return value is a mask of the
    keys with no rare shingles.
    """
    sizes = sets.lengths
    min_bits = _fragment_bits(sizes, threshold)
    max_bits = _fragment_bits(
        sizes * threshold.denominator // threshold.numerator, threshold
    )
    parts = []
    for extra_bits in range((max_bits - min_bits).max(initial=0) + 1):
        rows = np.flatnonzero((min_bits > 0) & (min_bits + extra_bits <= max_bits))
        num_keys = max_symmetric_difference(sizes[rows], threshold) + 1
        top_segments = _best_segments(
            sets.take(rows), min_bits[rows] + extra_bits, num_keys, is_common
        )
        parts.append((np.repeat(rows, num_keys), *top_segments))
    set_indices, keys, is_common_key = map(np.concatenate, zip(*parts))
    order = np.argsort(set_indices, kind="stable")
    return (
        Ragged(
            keys[order],
            lengths_to_offsets(np.bincount(set_indices, minlength=sets.rows)),
        ),
        is_common_key[order],
    )


def _best_segments(
    sets: Ragged, bits: np.ndarray, num_keys: np.ndarray, is_common: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    fragments = Ragged(spans(0, 1 << bits), lengths_to_offsets(1 << bits))
    set_indices = sets.owners
    segment_indices = fragments.offsets[set_indices] + (
        sets.values >> (64 - bits).astype(np.uint64)[set_indices]
    ).view(np.int64)
    sizes = np.bincount(segment_indices, minlength=len(fragments.values))
    rare_counts = np.bincount(
        segment_indices[~is_common[counter_index(sets.values)]],
        minlength=len(fragments.values),
    )
    sort_key = (63 - np.minimum(rare_counts, 63)) << 6 | 63 - np.minimum(sizes, 63)
    ranked = (
        np.sort(fragments.owners << 44 | sort_key << 32 | np.arange(len(sizes)))
        & 0xFFFFFFFF
    )
    top_indices = ranked[spans(fragments.offsets[:-1], num_keys)]
    content_hashes = Ragged(sets.values, lengths_to_offsets(sizes)).reduce(sets.values)[
        top_indices
    ]
    fragment_ids = (
        fragments.values[top_indices] + np.repeat(1 << bits, num_keys)
    ).astype(np.uint64)
    return (
        words.mix64(content_hashes + words.mix64(fragment_ids)).view(np.int64),
        rare_counts[top_indices] == 0,
    )


def split_into_segments(shingles: np.ndarray, count: int) -> list[np.ndarray]:
    """Split a sorted shingle set into segments over ``count`` equal hash ranges."""
    boundaries = np.arange(1, count, dtype=np.uint64) * np.uint64((2**64 - 1) // count)
    return np.split(shingles, np.searchsorted(shingles, boundaries))


class Segment(NamedTuple):
    """One set's shingles within one fragment, keyed by the destination tile ``(group, left, right)``."""

    group: int
    left: int
    right: int
    fragment: int
    digest: bytes
    block: int
    first_id: int
    copies: int
    size: int
    shingles: bytes


def partial_overlaps(
    segments: Sequence[Segment], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the segments indexed by ``left`` and ``right``."""
    shingles = np.frombuffer(
        b"".join(segment.shingles for segment in segments), np.uint64
    )
    segment_indices = np.repeat(
        np.arange(len(segments)), [len(segment.shingles) // 8 for segment in segments]
    )
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    columns = np.cumsum(is_first[is_shared]) - 1
    segment_indices = segment_indices[order[is_shared]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_size = _MAX_DENSE_CELLS // len(segments)
    for start in range(0, columns[-1] + 1 if len(columns) else 0, chunk_size):
        low, high = np.searchsorted(columns, [start, start + chunk_size])
        incidence = np.zeros((len(segments), columns[high - 1] + 1 - start), np.float32)
        incidence[segment_indices[low:high], columns[low:high] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _find_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each of ``count`` nodes."""
    roots = np.arange(count)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def link_tile(
    segments: Iterable[Segment], threshold: Fraction
) -> Iterator[tuple[bytes, int, int, int]]:
    """Sum a tile's pairwise overlaps, keeping one fragment in memory at a time, and summarise its matches.

    Segments must be sorted by fragment and digest. For each matched set, yield its digest, its first id,
    the smallest id in its component within the tile, and the number of documents it matches in the tile.
    Pairs that share a core or an earlier group are skipped because they are counted there.
    """
    fragments = (
        [next(duplicates) for _, duplicates in groupby(fragment, attrgetter("digest"))]
        for _, fragment in groupby(segments, attrgetter("fragment"))
    )
    members = next(fragments)
    blocks, ids, copies, sizes = np.array(
        [(m.block, m.first_id, m.copies, m.size) for m in members]
    ).T
    left = np.flatnonzero(blocks == members[0].left)
    right = np.flatnonzero(blocks == members[0].right)
    overlaps = sum(partial_overlaps(fragment, left, right) for fragment in fragments)
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    is_match = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    is_match &= partial_overlaps(members, left, right) == 0
    src, dst = np.nonzero(
        np.triu(is_match, 1) if members[0].left == members[0].right else is_match
    )
    src, dst = left[src], right[dst]
    link_counts = np.bincount(src, copies[dst], len(members)) + np.bincount(
        dst, copies[src], len(members)
    )
    roots = _find_roots(len(members), src, dst)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    for idx in np.flatnonzero(link_counts):
        yield members[idx].digest, int(ids[idx]), int(min_ids[roots[idx]]), int(
            link_counts[idx]
        )
