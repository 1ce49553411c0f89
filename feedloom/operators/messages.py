"""Route, key and enrich JSON messages, passing unrelated fields through unchanged."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions import json_text
from feedloom.functions.json_text import has_field, parse_json_object, to_json_message
from feedloom.functions.numbers import finite_or_null
from feedloom.functions.times import parse_timestamp
from feedloom.plans.ordered import number_rows, plan_blocks
from feedloom.schemas import ARCHIVE_FIELDS, to_ddl, texts

EPOCH_FIELD = "time_epoch_ms"
# Approximate size of a message, including its payload, relative to a tick.
_MESSAGE_WEIGHT = 8

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def to_messages(
    rows: DataFrame, fields: Iterable[Column | str], position: str = "seq"
) -> DataFrame:
    """Serialize ``fields`` into a JSON ``payload``, using each row's log position as ``msg_id``.

    If present, ``product_id`` becomes the message ``key`` so the broker preserves per-product ordering.
    """
    key = {"key": F.col("product_id")} if "product_id" in rows.columns else {}
    return rows.withColumns(
        {"payload": to_json_message(*fields), "msg_id": F.col(position), **key}
    )


def parse_json_messages(
    messages: DataFrame, fields: Mapping[str, str], keep: Iterable[str] = ("msg_id",)
) -> DataFrame:
    """Parse messages written by :func:`to_messages` into typed columns, preceded by the ``keep`` columns."""
    parsed = F.from_json("payload", to_ddl(fields), {"timeZone": "UTC"})
    return messages.select(*map(F.expr, keep), F.inline(F.array(parsed)))


def nullify_non_finite(archive: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in archive rows with null."""
    double_cols = (
        name for name, data_type in ARCHIVE_FIELDS.items() if data_type == "double"
    )
    return archive.withColumns(
        {name: finite_or_null(F.col(name)) for name in double_cols}
    )


def archive_to_messages(archive: DataFrame) -> DataFrame:
    """Serialize each archive row as a flat JSON ticker. ``id`` becomes ``msg_id`` and is not in the payload."""
    return to_messages(nullify_non_finite(archive), ARCHIVE_FIELDS, "id").select(
        "msg_id", "payload"
    )


def lines_to_messages(lines: DataFrame) -> DataFrame:
    """Convert each non-blank line to a message, trimming whitespace without parsing the content."""
    trimmed = F.btrim("value", F.lit(WHITESPACE)).alias("payload")
    return lines.select(F.col("line_no").alias("msg_id"), trimmed).where(
        "payload != ''"
    )


def with_topic_offsets(
    messages: DataFrame, prior_counts: DataFrame | None = None
) -> DataFrame:
    """Add ``topic_offset``, each message's zero-based position in its topic, ordered by ``msg_id``.

    ``prior_counts`` holds each topic's existing message count in its ``messages`` column. It is
    prepended as one row per topic to seed the running count.
    """
    block = plan_blocks(messages, "msg_id", _MESSAGE_WEIGHT)
    rows = messages.withColumn("_range", block.number)
    if prior_counts is None:
        rows = rows.withColumn("messages", F.lit(None).cast("bigint"))
    else:
        rows = rows.unionByName(
            prior_counts.withColumn("_range", F.lit(-1)), allowMissingColumns=True
        )
    step = F.coalesce("messages", F.lit(1))
    numbered = number_rows(
        rows,
        "_count",
        ["topic"],
        ["msg_id"],
        block._replace(number=F.col("_range")),
        step,
    )
    return numbered.where("messages IS NULL").select(
        *messages.columns, (F.col("_count") - 1).alias("topic_offset")
    )


def route_by_product(
    messages: DataFrame, fallback: str = "unknown-ticker"
) -> DataFrame:
    """Set ``topic`` to the product of each frame's first ticker, or to ``fallback`` if there is none."""
    schema = "events array<struct<tickers array<struct<product_id string>>>>"
    frames = messages.select(
        "*", parse_json_object(F.col("payload"), schema).alias("frame")
    )
    product = F.expr("nullif(get(get(frame.events, 0).tickers, 0).product_id, '')")
    return frames.withColumn("topic", F.coalesce(product, F.lit(fallback))).drop(
        "frame"
    )


def route_results(results: DataFrame, suffix: str) -> DataFrame:
    """Set ``topic`` to each result's product followed by ``suffix``, using ``unknown`` for a missing product."""
    product = F.expr("coalesce(nullif(product_id, ''), 'unknown')")
    return results.withColumn("topic", F.concat(product, F.lit(suffix)))


def key_by_id(messages: DataFrame) -> DataFrame:
    """Set ``key`` to the payload's top-level ``id`` if it is a string or an integer, otherwise null."""
    events = messages.select(
        "*", parse_json_object(F.col("payload"), "id string").alias("event")
    )
    key = F.col("event.id")
    # Integer ids are valid keys whether or not they are quoted, so only other ids need a type check.
    is_string = F.expr(
        "schema_of_variant(from_json(payload, 'id variant').id) = 'STRING'"
    )
    return events.withColumn(
        "key", F.when(key.rlike(r"^-?\d+\z") | is_string, key)
    ).drop("event")


def add_epoch_ms(messages: DataFrame, member: str = "time") -> DataFrame:
    """Add or overwrite ``time_epoch_ms`` in payloads that have the top-level timestamp field ``member``.

    Objects without the field pass through unchanged. Malformed JSON and unparseable timestamps become
    ``{parse_error, raw}`` records, so every input message produces exactly one output message.
    """
    payload = F.col("payload")
    parsed = F.col("parsed")
    epoch = F.col("epoch")
    rows = messages.select(
        "*", parse_json_object(payload, texts(member, EPOCH_FIELD)).alias("parsed")
    )
    rows = rows.withColumn("epoch", F.unix_millis(parse_timestamp(parsed[member])))

    def build_error_record(reason: str) -> Column:
        return to_json_message(F.lit(reason).alias("parse_error"), payload.alias("raw"))

    payload_without_epoch = F.when(
        has_field(payload, parsed, EPOCH_FIELD),
        json_text.drop_field(payload, EPOCH_FIELD),
    ).otherwise(payload)
    converted = (
        F.when(parsed.isNull(), build_error_record("bad_json"))
        .when(
            epoch.isNotNull(),
            json_text.prepend_field(payload_without_epoch, EPOCH_FIELD, epoch),
        )
        .when(has_field(payload, parsed, member), build_error_record("bad_time"))
        .otherwise(payload)
    )
    return rows.withColumn("payload", converted).drop("parsed", "epoch")


def classify_epoch_outcomes(messages: DataFrame, member: str = "time") -> DataFrame:
    """Classify each output message of :func:`add_epoch_ms` by its conversion outcome."""
    # Identify error records by their exact serialized form, since inputs may use the same field names.
    schema = f"{texts(member, 'parse_error', 'raw')}, {EPOCH_FIELD} bigint"
    rows = messages.select(
        "*", parse_json_object(F.col("payload"), schema).alias("parsed")
    )
    parsed = F.col("parsed")
    is_error = parsed["parse_error"].isin("bad_json", "bad_time") & (
        F.col("payload") == to_json_message("parsed.parse_error", "parsed.raw")
    )
    is_converted = parsed[member].isNotNull()
    outcome = F.when(is_error, parsed["parse_error"]).when(is_converted, "converted")
    return rows.select(
        "msg_id",
        outcome.otherwise("unchanged").alias("outcome"),
        F.when(is_converted, parsed[EPOCH_FIELD]).alias(EPOCH_FIELD),
        F.when(is_error, parsed["raw"]).alias("raw"),
        F.col("payload").alias("message"),
    )
