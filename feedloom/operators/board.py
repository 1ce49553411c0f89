"""Datasets for a market dashboard: latest quotes, active signals and recent charts."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.numbers import read_number
from feedloom.operators import candles, frames, ticks
from feedloom.operators.indicators import DEFAULT_SIGNAL_RULE, SignalRule
from feedloom.plans.selection import get_latest_rows, get_top_rows
from feedloom.schemas import texts

# The ticker fields shown on a product's quote card.
QUOTE_FIELDS = (
    "price",
    "volume_24_h",
    "low_24_h",
    "high_24_h",
    "low_52_w",
    "high_52_w",
    "price_percent_chg_24_h",
    "best_bid",
    "best_ask",
)
QUOTE_SCHEMA = f"product_id string, seq bigint, {texts(*QUOTE_FIELDS)}"


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Extract each ticker channel frame's quote as raw strings, filling missing fields with ``N/A``."""
    tickers = frames.extract_first_tickers(messages, QUOTE_FIELDS).where(
        "on_ticker_channel"
    )
    return tickers.select("product_id", "seq", *QUOTE_FIELDS).fillna(
        "N/A", list(QUOTE_FIELDS)
    )


def latest_quotes(all_quotes: DataFrame) -> DataFrame:
    """Return each product's latest quote by arrival. It fully replaces earlier ones, even if it has no price."""
    return get_latest_rows(all_quotes, ["product_id"], "seq")


def build_quote_cards(
    messages: DataFrame, rule: SignalRule = DEFAULT_SIGNAL_RULE
) -> DataFrame:
    """Return each product's latest quote and ``active_signal``, the signal at its latest parseable price."""
    quotes = parse_quotes(messages).select(
        "product_id",
        "seq",
        F.struct(*QUOTE_FIELDS).alias("quote"),
        read_number(F.col("price")).alias("price"),
    )
    # Rank priced and unpriced quotes separately to find the latest prices and latest quote in one pass.
    partition_keys = ["product_id", "is_priced"]
    quotes = quotes.withColumn("is_priced", F.col("price").isNotNull())
    recent = get_top_rows(
        quotes, "age", partition_keys, [F.desc("seq")], rule.depth + 1
    )
    recent = rule.add_signal(recent, Window.partitionBy(*partition_keys).orderBy("seq"))
    active_signal_expr = (
        f"IF(count(price) > {rule.depth}, max(IF(age = 1, signal_type, NULL)), NULL)"
    )
    return (
        recent.groupBy("product_id")
        .agg(
            F.max_by("quote", "seq").alias("quote"),
            F.expr(active_signal_expr).alias("active_signal"),
        )
        .select("product_id", "quote.*", "active_signal")
    )


def build_candle_charts(
    messages: DataFrame,
    as_of: datetime,
    lookback_minutes: Sequence[int] = (1, 5, 15, 30),
) -> DataFrame:
    """Build gap-filled one-minute candles for each lookback. A chart's oldest bar may be partial."""
    cutoffs = (
        F.struct(
            F.lit(minutes).alias("lookback_minutes"),
            F.lit(as_of - timedelta(minutes=minutes)).alias("cutoff"),
        )
        for minutes in sorted(set(lookback_minutes))
    )
    parsed = frames.parse_first_ticker(
        messages, require_channel=True, time_from="frame_or_arrival"
    )
    lookback_ticks = parsed.select(
        "product_id", "seq", "ts", "price", F.inline(F.array(*cutoffs))
    )
    keys = ["lookback_minutes", "product_id"]
    return candles.fill_gaps(
        candles.build_candles(lookback_ticks.where("ts >= cutoff"), keys=keys),
        keys=keys,
    )


def with_charts(latest: DataFrame, bars: DataFrame) -> DataFrame:
    """Add each product's gap-filled one-minute ``candles``, oldest first, or an empty array if it has none."""
    sorted_candles = F.sort_array(
        F.collect_list(F.struct("bar_start_ms", *candles.OHLC_COLUMNS))
    ).alias("candles")
    charts = candles.fill_gaps(bars).groupBy("product_id").agg(sorted_candles)
    return latest.join(charts, "product_id", "left").withColumn(
        "candles", F.coalesce("candles", F.array())
    )


def watchlist_prices(
    messages: DataFrame, products: Iterable[str], lookback: timedelta, as_of: datetime
) -> DataFrame:
    """Return ticks for the given products that arrived strictly after ``as_of - lookback``."""
    recent = ticks.filter_by_lookback(
        messages, lookback, as_of, "received_at", inclusive=False
    )
    parsed = frames.parse_first_ticker(
        recent, require_channel=True, time_from="arrival"
    )
    return ticks.filter_by_products(parsed, products)
