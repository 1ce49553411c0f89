"""Vectorised BPE pre-tokenization: split batches of texts into the words within which merges apply.

``SPLIT_PATTERN`` defines the words. Whether a word starts at a character depends only on the classes
of its neighbours, so boundaries are found with a few array comparisons instead of a regex match per word.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from feedloom.llm.ragged import Ragged, is_run_start

# The published pre-tokenization regex for GPT-2-style byte-level BPE, and its English contractions.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_WHITESPACE_CLASS = 1
_CLASS_PATTERNS = {_WHITESPACE_CLASS: r"\p{White_Space}+", 2: r"\p{L}+", 3: r"\p{N}+"}


@cache
def _character_classes() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in _CLASS_PATTERNS.items():
        for run in regex.finditer(pattern, all_chars):
            classes[run.start() : run.end()] = class_id
    return classes


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all ``SPLIT_PATTERN`` matches as a flat binary array, and each text's offsets into it."""
    text_bytes = Ragged.of_bytes(texts)
    code_points = np.frombuffer(
        str(text_bytes.values.data, "utf-8").encode("utf-32-le"), "<u4"
    )
    byte_offsets = np.flatnonzero(np.append(text_bytes.values & 0xC0 != 0x80, True))
    text_boundaries = np.searchsorted(byte_offsets, text_bytes.offsets)
    classes = _character_classes()[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_boundaries] = True
    is_word_start = np.append(is_run_start(classes), True) | is_text_boundary

    # Split the last whitespace character before a word from its run, and attach it to the word if it is a space.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _WHITESPACE_CLASS)
        & (classes[1:] != _WHITESPACE_CLASS)
        & ~is_text_boundary[1:-1]
    )
    is_word_start[last_whitespace] = True
    is_word_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for contraction in _CONTRACTIONS:
        match_starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            match_starts = match_starts[~is_text_boundary[match_starts + offset]]
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(letter)
            ]
        (
            is_word_start[match_starts + 1],
            is_word_start[match_starts + len(contraction)],
        ) = (False, True)

    word_offsets = byte_offsets[is_word_start]
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, *map(pa.py_buffer, (word_offsets, text_bytes.values))],
    )
    return words, np.searchsorted(word_offsets, text_bytes.offsets)
