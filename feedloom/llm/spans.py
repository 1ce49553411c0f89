"""Native Spark expressions for text spans, stored as arrays of ``start``, ``end`` and ``kind`` structs.

Offsets are zero-based code point positions, and ``end`` is exclusive.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.columns import let

SPANS_TYPE = "array<struct<start:int,end:int,kind:string>>"
_BLOCK_SIZE = 128


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty integer array.

    Appending to an array copies it, so the sums are built in blocks that are then flattened.
    """

    def scan_block(values: Column, block_start: Column, carry: Column) -> Column:
        def append_sum(totals: Column, index: Column) -> Column:
            return F.array_append(
                totals,
                F.coalesce(F.try_element_at(totals, F.lit(-1)), carry) + values[index],
            )

        indices = F.sequence(
            block_start, F.least(block_start + _BLOCK_SIZE, F.size(values)) - 1
        )
        return F.aggregate(indices, F.array().cast("array<int>"), append_sum)

    def scan_all(values: Column) -> Column:
        def append_block(blocks: Column, block_start: Column) -> Column:
            carry = F.coalesce(
                F.try_element_at(F.try_element_at(blocks, F.lit(-1)), F.lit(-1)),
                F.lit(0),
            )
            return F.array_append(blocks, scan_block(values, block_start, carry))

        block_starts = F.sequence(F.lit(0), F.size(values) - 1, F.lit(_BLOCK_SIZE))
        return F.flatten(
            F.aggregate(block_starts, F.array().cast("array<array<int>>"), append_block)
        )

    return let(numbers, scan_all)


def find_matches(
    text: Column,
    pattern: str,
    map_match: Callable[[Column, Column, Column, Column], Column],
) -> Column:
    """Apply ``map_match(value, end, before, after)`` to each leftmost match and drop null results.

    ``before`` and ``after`` extend to the adjacent matches. The pattern must not match the empty string.
    """

    def build_results(values: Column, gaps: Column) -> Column:
        def map_matches(ends: Column) -> Column:
            return F.transform(
                values, lambda value, i: map_match(value, ends[i], gaps[i], gaps[i + 1])
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.array_compact(let(prefix_sums(segment_lengths), map_matches))

    def locate_matches(values: Column) -> Column:
        results = let(F.split(text, pattern), lambda gaps: build_results(values, gaps))
        return F.when(F.size(values) > 0, results).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def span(value: Column, end: Column, kind: str) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        F.lit(kind).alias("kind"),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.concat_ws(
        ",",
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Overlapping spans share the first span's placeholder.

    Spans must be sorted by start. They are processed in blocks, each applied to the remaining text.
    """

    def make_state(masked: Column, remaining: Column, position: Column) -> Column:
        return F.struct(
            masked.alias("done"), remaining.alias("rest"), position.alias("position")
        )

    def mask_span(acc: Column, current_span: Column) -> Column:
        remaining, position = acc["rest"], acc["position"]
        kind = F.translate(
            current_span["kind"], string.ascii_lowercase, string.ascii_uppercase
        )
        segment = F.concat(
            F.left(remaining, current_span["start"] - position),
            F.lit("["),
            kind,
            F.lit("]"),
        )
        next_position = F.greatest(position, current_span["end"])
        masked = F.concat_ws(
            "", acc["done"], F.when(current_span["start"] >= position, segment)
        )
        return make_state(
            masked, F.substr(remaining, next_position - position + 1), next_position
        )

    def mask_all(sorted_spans: Column) -> Column:
        def mask_block(acc: Column, block_start: Column) -> Column:
            def apply_masks(block: Column) -> Column:
                remaining, position = acc["rest"], acc["position"]
                length = F.greatest(F.array_max(block["end"]), position) - position
                masked = F.aggregate(
                    block,
                    make_state(F.lit(""), F.left(remaining, length), position),
                    mask_span,
                )["done"]
                return make_state(
                    F.concat(acc["done"], masked),
                    F.substr(remaining, length + 1),
                    position + length,
                )

            indices = F.sequence(
                block_start,
                F.least(block_start + _BLOCK_SIZE, F.size(sorted_spans)) - 1,
            )
            return let(
                F.transform(indices, lambda index: sorted_spans[index]), apply_masks
            )

        block_starts = F.sequence(
            F.lit(0), F.size(sorted_spans) - 1, F.lit(_BLOCK_SIZE)
        )
        initial_state = make_state(F.lit(""), text, F.lit(0))
        result = F.aggregate(
            block_starts,
            initial_state,
            mask_block,
            lambda acc: F.concat(acc["done"], acc["rest"]),
        )
        return F.when(F.size(sorted_spans) > 0, result).otherwise(text)

    return let(spans, mask_all)
