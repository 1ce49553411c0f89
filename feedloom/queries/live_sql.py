"""DuckDB reference SQL for the final output of the market streaming jobs."""

from feedloom.operators.board import QUOTE_FIELDS
from feedloom.queries.common_sql import (
    MIXED_FORMAT_TICKS,
    CHANNEL_TICKS,
    FIRST_TICKERS,
    FRAME_TICKS,
    PRICED_TICKS,
    SERIES_WINDOW,
    build_bollinger_sql,
    build_candles_sql,
    build_gap_fill_sql,
    to_epoch_micros,
    build_rsi_sql,
)

_WINDOWED_TICKS = f"""(
    SELECT *, (frame_us // 1000000 + unnest([1, 2, 3, 4, 5])) * 1000 AS window_end
    FROM (SELECT *, max(frame_us) OVER (ORDER BY seq) AS clock, max(frame_us) OVER () AS final_clock
        FROM {FRAME_TICKS} WHERE frame_us IS NOT NULL))"""
_AVERAGES = f"""
SELECT product_id || '-ma5s' AS topic, product_id, window_end, round(avg(price), 6) AS ma5s
FROM {_WINDOWED_TICKS}"""

AVERAGES_WITHOUT_LATE_TICKS = (
    f"{_AVERAGES} WHERE clock < (window_end + 1000) * 1000 GROUP BY ALL"
)

AVERAGES_BEHIND_WATERMARK = (
    f"{_AVERAGES} WHERE final_clock >= (window_end + 1000) * 1000 GROUP BY ALL"
)

PUBLISHED_RSI = f"""
SELECT seq AS msg_id, product_id, price, rsi14 FROM {build_rsi_sql(FRAME_TICKS)}"""

PRICE_ANOMALIES = f"""
SELECT seq AS msg_id, product_id, price, median_price, deviation,
    0.6745 * (price - median_price) / nullif(deviation, 0) AS score
FROM (SELECT *, list_sort([abs(earlier - median_price) FOR earlier IN recent]) AS distances,
        (distances[50] + distances[51]) / 2 AS deviation
    FROM (SELECT *, (recent[50] + recent[51]) / 2 AS median_price
        FROM (SELECT *, list_sort(list(price) OVER (w ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)) AS recent
            FROM {FRAME_TICKS} {SERIES_WINDOW})
        WHERE len(recent) = 100))
WHERE IF(deviation = 0, price != median_price, abs(score) - 3.5 > 1e-9)"""

PUBLISHED_SIGNALS = f"""
SELECT seq AS msg_id, product_id, signal_type, price, us // 1000 AS ts_ms, 0.7::DOUBLE AS confidence,
    upper_band, sma, lower_band, momentum
FROM {build_bollinger_sql(CHANNEL_TICKS)} WHERE signal_type IS NOT NULL"""

COUNT_WINDOWS = f"""
(SELECT 6 AS window_size, product_id, seq, list(price) OVER (w ROWS 5 PRECEDING) AS prices
FROM {PRICED_TICKS} {SERIES_WINDOW} QUALIFY row_number() OVER w >= 6)
UNION ALL
SELECT 1055, product_id, max(seq), list(price ORDER BY seq)
FROM (SELECT *, (row_number() OVER w - 1) // 1055 AS window_no FROM {PRICED_TICKS} {SERIES_WINDOW})
GROUP BY product_id, window_no HAVING count(*) = 1055"""

_QUOTE_COLUMNS = ", ".join(
    f"coalesce(ticker->>'{name}', 'N/A') AS {name}" for name in QUOTE_FIELDS
)
LATEST_QUOTES = f"""
SELECT product_id, seq AS msg_id, {_QUOTE_COLUMNS} FROM {FIRST_TICKERS} WHERE on_ticker_channel
QUALIFY seq = max(seq) OVER (PARTITION BY product_id)"""

CANDLE_TABLE = f"SELECT * EXCLUDE (tick_count) FROM {build_candles_sql(CHANNEL_TICKS)}"

_LAST_FIVE_MINUTES = f"""(SELECT * FROM {build_candles_sql(CHANNEL_TICKS)}
    WHERE bar_start_ms >= (SELECT (epoch_ms(max(received_at)) // 60000 - 4) * 60000 FROM ticker_frames))"""
MARKET_BOARD = f"""
SELECT * EXCLUDE (msg_id, chart), coalesce(chart, []) AS candles
FROM ({LATEST_QUOTES}) LEFT JOIN (
    SELECT product_id, list(struct_pack(bar_start_ms, "open", high, low, "close") ORDER BY bar_start_ms) AS chart
    FROM ({build_gap_fill_sql(_LAST_FIVE_MINUTES)}) GROUP BY product_id) USING (product_id)"""

PRICE_HISTORY = f"""
SELECT product_id, (row_number() OVER w)::INTEGER AS point_no, seq AS msg_id, received_ms, price
FROM (SELECT * FROM {MIXED_FORMAT_TICKS}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) <= 1000)
{SERIES_WINDOW}"""

_ARCHIVE_AND_LIVE_TICKS = f"""(SELECT * FROM (
        SELECT 1 AS part, id AS seq, product_id, price, {to_epoch_micros("parent_timestamp")} AS us
        FROM ticker_archive WHERE product_id != '' AND isfinite(price)
        UNION ALL SELECT 2, seq, product_id, price, us FROM {MIXED_FORMAT_TICKS})
    WHERE us IS NOT NULL)"""
CANDLE_HISTORY = (
    f"SELECT * FROM {build_candles_sql(_ARCHIVE_AND_LIVE_TICKS, arrival='part, seq')}"
)
