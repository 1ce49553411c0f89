"""Vectorised word tokenisation. Each word is represented by a 64-bit hash of its bytes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.ragged import Ragged, lengths_to_offsets, spans

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_WORD_BYTE_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# UTF-8 prefixes and sequence lengths of the blocks that hold punctuation and symbols rather than letters:
# Latin-1 symbols, U+2000 to U+2FFF, CJK punctuation and emoji.
_SYMBOL_BLOCKS = ((b"\xc2", 2), (b"\xe2", 3), (b"\xe3\x80", 3), (b"\xf0\x9f", 4))
# Lead bytes of U+3000 to U+9FFF, whose scripts are written without spaces.
_CJK_LEAD_BYTES = range(0xE3, 0xEA)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length spans of a byte array in 8-byte chunks."""
    chunks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, counts)
    offsets = 8 * spans(1, counts)
    tail_chunks = (
        chunks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_chunks) + offsets.astype(np.uint64)),
        lengths_to_offsets(counts)[:-1],
    )
    return hashes


def to_terminated_bytes(texts: pa.Array) -> Ragged:
    """Return each text's bytes with a trailing newline, so that no word crosses a text boundary."""
    return Ragged.of_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )


def _byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), bool)


def find_runs(
    text: Ragged, mask: np.ndarray, split_points: np.ndarray | None = None
) -> tuple[Ragged, np.ndarray]:
    """Return the starts and lengths of each text's runs of bytes where ``mask`` is true, split at ``split_points``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    if split_points is not None and len(split_points):
        split_points = split_points[mask[split_points] & mask[split_points - 1]]
        edges = np.sort(np.concatenate([edges, split_points, split_points]))
    starts = edges[::2].copy()
    return Ragged(starts, np.searchsorted(starts, text.offsets)), edges[1::2] - starts


def tokenize_whitespace(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the word hashes and lengths in bytes."""
    text = to_terminated_bytes(pc.ascii_lower(texts))
    starts, lengths = find_runs(text, _byte_mask(text.values, _NON_WHITESPACE_TABLE))
    return (
        Ragged(hash_spans(text.values, starts.values, lengths), starts.offsets),
        lengths,
    )


def tokenize_normalised(texts: pa.Array, stem_bytes: int | None = None) -> Ragged:
    """Return the hashes of lowercased alphanumeric words. Each ideograph or kana is a separate word.

    If ``stem_bytes`` is set, each word is followed by a stem hash of its first ``stem_bytes`` bytes.
    """
    text = to_terminated_bytes(pc.utf8_lower(texts))
    data = text.values
    word_mask = _byte_mask(text.values, _WORD_BYTE_TABLE)
    lead_indices = np.flatnonzero(data >= 0xC2)
    for prefix, length in _SYMBOL_BLOCKS:
        matches = lead_indices
        for offset, byte in enumerate(prefix):
            matches = matches[data[matches + offset] == byte]
        word_mask[matches[:, None] + np.arange(length)] = False
    cjk_starts = lead_indices[
        (data[lead_indices] >= _CJK_LEAD_BYTES.start)
        & (data[lead_indices] < _CJK_LEAD_BYTES.stop)
    ]
    starts, lengths = find_runs(text, word_mask, np.union1d(cjk_starts, cjk_starts + 3))
    words = hash_spans(data, starts.values, lengths)
    if stem_bytes is None:
        return Ragged(words, starts.offsets)
    stems = ~hash_spans(data, starts.values, np.minimum(lengths, stem_bytes))
    return Ragged(np.column_stack([words, stems]).ravel(), 2 * starts.offsets)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash every n-gram of ``width`` words. Shorter texts produce one shingle, and texts with no words produce none."""
    lengths, padding = words.lengths, width - 1
    starts = words.offsets[:-1] + padding * np.arange(words.rows)
    padded = np.zeros(len(words.values) + padding * (words.rows + 1), np.uint64)
    padded[spans(starts, lengths)] = words.values
    rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
    return Ragged(
        mix64(rolling_hashes[spans(starts, counts)]), lengths_to_offsets(counts)
    )
