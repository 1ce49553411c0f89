"""Parse, validate and flatten raw ticker messages.

A frame is ``{channel, timestamp, sequence_num, events: [{type, tickers: [...]}]}``. Archive replays
publish flat tickers to the same topic. Every function takes messages with ``msg_id``,
``received_at`` and ``payload``, supports streaming input, and never fails on a malformed message.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.json_text import has_field, parse_json_object
from feedloom.functions.numbers import read_number
from feedloom.functions.times import (
    format_iso_timestamp,
    parse_timestamp,
    whole_second_ms,
)
from feedloom.schemas import OPTIONAL_TICKER_FIELDS, TICKER_FIELDS, texts

TimeSource = Literal["frame", "ticker", "arrival", "frame_or_arrival"]


def extract_first_tickers(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract the first ticker of each frame's first event, if it has a product ID, with ``fields`` as strings."""
    frames = _parse_frames(messages, _frame_schema("product_id", *fields))
    event = F.get("frame.events", 0)
    ticker = F.get(event["tickers"], 0)
    return frames.select(
        *(["segment"] if "segment" in messages.columns else []),
        F.col("msg_id").alias("seq"),
        "received_at",
        F.col("frame.timestamp").alias("frame_time"),
        F.col("frame.channel").eqNullSafe("ticker").alias("on_ticker_channel"),
        event["type"].eqNullSafe("update").alias("is_update"),
        *(ticker[name].alias(name) for name in ("product_id", *fields)),
    ).where("product_id != ''")


def parse_first_ticker(
    messages: DataFrame,
    require_channel: bool = False,
    require_update: bool = False,
    time_from: TimeSource | None = None,
) -> DataFrame:
    """Return one tick per frame whose first ticker has a product ID and a parseable price.

    Consumers can also require the ticker channel, an update rather than a snapshot, or a
    timestamp. ``time_from`` selects the source of ``ts`` and drops ticks where it is null. The output
    includes ``on_ticker_channel``, ``is_update``, ``frame_ts`` and ``ticker_ts``, so that
    one parsed table can also serve consumers with stricter filters.
    """
    ticks = extract_first_tickers(messages, ["price", "time"]).withColumns(
        {
            "price": read_number(F.col("price")),
            "frame_ts": parse_timestamp(F.col("frame_time")),
            "ticker_ts": parse_timestamp(F.col("time")),
        }
    )
    ts_exprs = {
        None: "CAST(NULL AS timestamp)",
        "frame": "frame_ts",
        "ticker": "ticker_ts",
        "arrival": "received_at",
        "frame_or_arrival": "coalesce(frame_ts, received_at)",
    }
    filters = {
        "on_ticker_channel": require_channel,
        "is_update": require_update,
        "price IS NOT NULL": True,
        "ts IS NOT NULL": time_from is not None,
    }
    return (
        ticks.withColumn("ts", F.expr(ts_exprs[time_from]))
        .where(
            " AND ".join(
                condition for condition, required in filters.items() if required
            )
        )
        .drop("frame_time", "time")
    )


def parse_any_ticker(messages: DataFrame) -> DataFrame:
    """Parse ticks from a topic that mixes flat tickers with ticker channel update frames.

    A message is flat if it has ``product_id`` and ``price`` fields, even if they are null. ``ts`` is
    the timestamp in the payload, or null. Columns other than the payload are preserved.
    """
    flat_schema = texts("product_id", "price", "parent_timestamp", "time")
    parsed = _parse_frames(
        messages, f"{flat_schema}, {_frame_schema('product_id', 'price')}"
    )
    frame, payload = F.col("frame"), F.col("payload")
    event = F.get("frame.events", 0)

    def build_tick_array(shape: str, ticker: Column, timestamp: Column) -> Column:
        fields = (ticker[name].alias(name) for name in ("product_id", "price"))
        return F.array(
            F.struct(F.lit(shape).alias("shape"), *fields, timestamp.alias("ts"))
        )

    is_flat = has_field(payload, frame, "product_id") & has_field(
        payload, frame, "price"
    )
    is_update = (frame["channel"] == "ticker") & (event["type"] == "update")
    flat_tick = build_tick_array(
        "flat", frame, F.coalesce("frame.parent_timestamp", "frame.time")
    )
    frame_tick = build_tick_array(
        "frame", F.get(event["tickers"], 0), frame["timestamp"]
    )
    return (
        parsed.select(
            "*", F.inline(F.when(is_flat, flat_tick).when(is_update, frame_tick))
        )
        .withColumns(
            {"price": read_number(F.col("price")), "ts": parse_timestamp(F.col("ts"))}
        )
        .where("product_id != '' AND price IS NOT NULL")
        .withColumnRenamed("msg_id", "seq")
        .drop("frame", "payload")
    )


def extract_frame_times(messages: DataFrame) -> DataFrame:
    """Return each frame's timestamp in epoch and ISO formats, falling back to arrival time if unparseable."""
    frames = _parse_frames(messages, texts("timestamp"))
    frames = frames.withColumn("stated", parse_timestamp(F.col("frame.timestamp")))
    timestamp = F.coalesce("stated", "received_at")
    return frames.select(
        "msg_id",
        F.isnull("stated").alias("used_fallback"),
        F.unix_millis(timestamp).alias("epoch_ms"),
        whole_second_ms(timestamp).alias("second_ms"),
        format_iso_timestamp(timestamp).alias("iso_text"),
    )


def check_frames(messages: DataFrame) -> DataFrame:
    """Add the parsed ``frame`` and a validation failure ``reason``, which is null for valid frames.

    A single invalid ticker, even in a snapshot, invalidates the whole frame.
    """
    frames = _parse_frames(
        messages, f"sequence_num string, {_frame_schema(*TICKER_FIELDS)}"
    )
    frame = F.col("frame")
    reason = F.coalesce(
        F.when(frame.isNull(), "not a JSON object"),
        *_missing_field_errors(frame, "frame", ["channel", "timestamp", "events"]),
        F.array_min(F.transform(frame["events"], _event_error)),
    )
    return frames.withColumn("reason", reason)


def flatten_updates(
    messages: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Flatten valid ticker channel frames into one archive row per ticker in each update event."""
    frames = check_frames(messages).where("frame.channel = 'ticker' AND reason IS NULL")
    events = frames.select(
        "msg_id",
        *passthrough_cols,
        F.col("frame.timestamp").alias("parent_timestamp"),
        F.col("frame.sequence_num").try_cast("bigint").alias("parent_sequence_num"),
        F.posexplode("frame.events").alias("event_pos", "event"),
    ).where("event.type = 'update'")
    tickers = events.select(
        "*", F.posexplode("event.tickers").alias("ticker_pos", "ticker")
    )

    def parse_field(name: str, dtype: str) -> Column:
        raw_value = F.col(f"ticker.{name}")
        return (read_number(raw_value) if dtype == "double" else raw_value).alias(name)

    return tickers.select(
        "msg_id",
        "event_pos",
        "ticker_pos",
        *(parse_field(name, dtype) for name, dtype in TICKER_FIELDS.items()),
        "parent_timestamp",
        "parent_sequence_num",
        *passthrough_cols,
    )


def _frame_schema(*ticker_fields: str) -> str:
    events_type = (
        f"array<struct<type string, tickers array<struct<{texts(*ticker_fields)}>>>>"
    )
    return f"{texts('channel', 'timestamp')}, events {events_type}"


def _parse_frames(messages: DataFrame, schema: str) -> DataFrame:
    return messages.select(
        "*", parse_json_object(F.col("payload"), schema).alias("frame")
    )


def _missing_field_errors(
    parent: Column, parent_name: str, fields: Sequence[str]
) -> list[Column]:
    return [
        F.when(parent[name].isNull(), f"{parent_name} lacks {name}") for name in fields
    ]


def _event_error(event: Column) -> Column:
    ticker_error = F.array_min(F.transform(event["tickers"], _ticker_error))
    return F.coalesce(
        *_missing_field_errors(event, "event", ["type", "tickers"]), ticker_error
    )


def _ticker_error(ticker: Column) -> Column:
    required_fields = {
        name: dtype
        for name, dtype in TICKER_FIELDS.items()
        if name not in OPTIONAL_TICKER_FIELDS
    }
    parse_errors = (
        F.when(read_number(ticker[name]).isNull(), f"ticker lacks a readable {name}")
        for name, dtype in required_fields.items()
        if dtype == "double"
    )
    string_fields = [
        name for name, dtype in required_fields.items() if dtype == "string"
    ]
    return F.coalesce(
        *_missing_field_errors(ticker, "ticker", string_fields), *parse_errors
    )
