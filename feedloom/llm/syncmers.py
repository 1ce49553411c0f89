"""Document fingerprints from closed syncmers (Edgar 2021), in native Spark expressions.

A k-mer is a sequence of ``k`` consecutive tokens, by default words. It is a closed syncmer if its
minimum-hash s-mer (``s`` consecutive tokens) is its first or last. Selection depends only on the
k-mer itself, so a passage has the same anchors in every document regardless of context. About two in
``k - s + 1`` k-mers are selected, including at least one of any ``k - s`` consecutive k-mers.

An anchor is a 64-bit integer: the k-mer's 32-bit hash in the high bits and the position of its first
token in the low bits.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.columns import let

# Words are delimited by ASCII whitespace, and long words are split into chunks. Each character from
# U+2E80 to U+9FFF is its own word, because those CJK scripts do not use spaces.
WORD_PATTERN = r"[^\s\x{2E80}-\x{9FFF}]{1,32}+|[\x{2E80}-\x{9FFF}]"
CHARACTER_PATTERN = r"(?s)."

_SECOND_TEXT_FLAG = 1 << 31


def anchor_hash(anchor: Column) -> Column:
    return F.shiftright(anchor, 32)


def anchor_position(anchor: Column) -> Column:
    return anchor.bitwiseAND(_SECOND_TEXT_FLAG - 1)


def _pack_anchor(kmer_hash: Column, position: Column) -> Column:
    return F.shiftleft(kmer_hash.cast("bigint"), 32).bitwiseOR(position.cast("bigint"))


def _positions(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


@dataclass(frozen=True)
class Syncmers:
    """Syncmer parameters: the k-mer length ``k``, the s-mer length ``s`` and the token regex ``unit``."""

    k: int = 8
    s: int = 2
    unit: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be at least 1 and less than k")

    def anchors(self, text: Column) -> Column:
        """Return the anchors of the full text in position order, ignoring case and spacing.

        A text too short to contain a syncmer, including null or empty text, gets a single anchor
        that hashes all its tokens. A first or last s-mer that ties for the minimum counts as the minimum.
        """

        def hash_ngram(tokens: Column, start: Column, length: int) -> Column:
            return F.hash(
                tokens[start], *(tokens[start + offset] for offset in range(1, length))
            )

        def is_closed(smer_hashes: Column, start: Column) -> Column:
            boundary_min = F.least(
                smer_hashes[start], smer_hashes[start + (self.k - self.s)]
            )
            return reduce(
                and_,
                (
                    boundary_min <= smer_hashes[start + offset]
                    for offset in range(1, self.k - self.s)
                ),
                F.lit(True),
            )

        def select_anchors(tokens: Column) -> Column:
            smer_hashes = F.transform(
                _positions(F.size(tokens) - self.s + 1),
                lambda i: hash_ngram(tokens, i, self.s),
            )
            kmer_starts = _positions(F.size(tokens) - self.k + 1)
            syncmer_starts = let(
                smer_hashes,
                lambda hashes: F.filter(
                    kmer_starts, lambda start: is_closed(hashes, start)
                ),
            )
            syncmer_anchors = F.transform(
                syncmer_starts,
                lambda start: _pack_anchor(hash_ngram(tokens, start, self.k), start),
            )
            fallback = F.array(_pack_anchor(F.hash(tokens), F.lit(0)))
            return let(
                syncmer_anchors,
                lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(
                    fallback
                ),
            )

        tokens = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(self.unit), 0
        )
        return let(F.transform(tokens, lambda token: F.hash(token)), select_anchors)


def fingerprint(anchors: Column) -> Column:
    """Serialise anchors as space-separated hexadecimal ``position:hash`` entries."""

    def format_anchor(anchor: Column) -> Column:
        return F.concat_ws(
            ":", F.hex(anchor_position(anchor)), F.hex(F.shiftrightunsigned(anchor, 32))
        )

    return F.concat_ws(" ", F.transform(anchors, format_anchor))


def parse_fingerprint(text: Column) -> Column:
    """Parse a string produced by ``fingerprint`` back into anchors."""

    def parse_hex_field(entry: Column, side: int) -> Column:
        return F.conv(F.substring_index(entry, ":", side), 16, 10).cast("bigint")

    return F.transform(
        F.split(text, " "),
        lambda entry: _pack_anchor(
            parse_hex_field(entry, -1), parse_hex_field(entry, 1)
        ),
    )


def _first_occurrences(anchors: Column) -> Column:
    """Return the earliest anchor of each distinct k-mer, sorted by hash."""

    def deduplicate(sorted_anchors: Column) -> Column:
        return F.filter(
            sorted_anchors,
            lambda anchor, i: ~anchor_hash(anchor).eqNullSafe(
                anchor_hash(F.get(sorted_anchors, i - 1))
            ),
        )

    return let(F.sort_array(anchors), deduplicate)


def match(first: Column, second: Column, max_drift: int = 16) -> Column:
    """Align two anchor arrays by position and return a struct of ``likeness``, ``aligned`` and ``shift``.

    A shared k-mer's shift is its position in the second text minus its position in the first. It is
    aligned if that shift is within ``max_drift`` of zero or of another k-mer's shift, so moved passages
    count and isolated phrases do not. ``likeness`` is the aligned fraction of the distinct k-mers in
    either text, from 0 to 1. ``shift`` is the median aligned shift, or null if no k-mer is aligned.
    """

    def compute_shifts(merged: Column) -> Column:
        def compute_shift(anchor: Column, index: Column) -> Column:
            previous = F.get(merged, index - 1)
            return F.when(
                anchor_hash(anchor) == anchor_hash(previous),
                anchor_position(anchor) - anchor_position(previous),
            )

        return F.sort_array(F.array_compact(F.transform(merged, compute_shift)))

    def filter_aligned(shifts: Column) -> Column:
        def is_aligned(shift: Column, index: Column) -> Column:
            return (
                F.least(
                    F.abs(shift),
                    shift - F.get(shifts, index - 1),
                    F.get(shifts, index + 1) - shift,
                )
                <= max_drift
            )

        return F.filter(shifts, is_aligned)

    def summarise_alignment(merged: Column) -> Column:
        def build_result(aligned_shifts: Column) -> Column:
            count = F.size(aligned_shifts)
            similarity = F.try_divide(count, F.size(merged) - count).alias("likeness")
            return F.struct(
                similarity,
                count.alias("aligned"),
                F.get(aligned_shifts, F.shiftright(count, 1)).alias("shift"),
            )

        return let(let(compute_shifts(merged), filter_aligned), build_result)

    flagged_second = F.transform(
        _first_occurrences(second), lambda anchor: anchor.bitwiseOR(_SECOND_TEXT_FLAG)
    )
    return let(
        F.sort_array(F.concat(_first_occurrences(first), flagged_second)),
        summarise_alignment,
    )


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` columns without a shuffle.

    Identical texts, including duplicate rows, get the same fingerprint. Null text is treated as empty,
    and long texts are not truncated. See ``Syncmers.anchors`` for how short texts and ties are handled.
    Empty input produces empty output, and existing columns with the output names are overwritten.
    """
    docs_with_anchors = docs.withColumn(
        "anchors", syncmers.anchors(F.col(text_col).cast("string"))
    )
    return docs_with_anchors.withColumn("fingerprint", fingerprint(F.col("anchors")))
