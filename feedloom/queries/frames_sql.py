"""Reference DuckDB SQL for the frame queries, excluding free-text columns."""

from feedloom.queries.common_sql import (
    MIXED_FORMAT_TICKS,
    CHANNEL_TICKS,
    FIRST_TICKERS,
    FRAME_TICKS,
    FRAMES,
    build_bollinger_sql,
    build_candles_sql,
    build_gap_fill_sql,
    to_epoch_micros,
)
from feedloom.queries.live_sql import LATEST_QUOTES
from feedloom.queries.transport_sql import FRAME_CTES

_AS_OF_US = "(SELECT epoch_us(max(received_at)) FROM ticker_frames)"

FIRST_TICKER_TICKS = f"""
SELECT seq AS msg_id, product_id, price, on_ticker_channel, is_update,
    frame_us // 1000 AS frame_ts_ms, {to_epoch_micros("ticker->>'time'")} // 1000 AS ticker_ts_ms
FROM {FRAME_TICKS}"""

PARSED_MIXED_FORMAT_TICKS = f"SELECT seq AS msg_id, shape, product_id, price, received_ms FROM {MIXED_FORMAT_TICKS}"

FRAME_VALIDITY = f"""{FRAME_CTES}
SELECT msg_id, msg_id IN (SELECT msg_id FROM valid_frames) AS is_valid FROM frames"""

FRAME_TIMES = f"""
SELECT msg_id, stated IS NULL AS used_fallback, us // 1000 AS epoch_ms,
    us // 1000000 * 1000 AS second_ms,
    replace(strftime(make_timestamp(us), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS iso_text
FROM (SELECT msg_id, {to_epoch_micros("doc->>'timestamp'")} AS stated,
    coalesce(stated, epoch_us(received_at)) AS us FROM {FRAMES})"""

PRODUCT_LIST = f"""
SELECT product_id, row_number() OVER (ORDER BY product_id)::INTEGER AS sort_no
FROM (SELECT DISTINCT product_id FROM {FIRST_TICKERS} WHERE on_ticker_channel)"""

BOARD_CARDS = f"""
WITH quotes AS ({LATEST_QUOTES}),
last_ticks AS (SELECT * FROM {build_bollinger_sql(CHANNEL_TICKS)} WHERE next_price IS NULL)
SELECT quotes.* EXCLUDE (msg_id), last_ticks.signal_type AS active_signal
FROM quotes LEFT JOIN last_ticks USING (product_id)"""

_CHART_TICKS = f"""(SELECT * FROM (SELECT *, unnest([1, 5, 15, 30]) AS lookback_minutes FROM {CHANNEL_TICKS})
    WHERE us >= {_AS_OF_US} - lookback_minutes::BIGINT * 60000000)"""
_CHART_KEYS = "lookback_minutes, product_id"
BOARD_CANDLES = build_gap_fill_sql(
    build_candles_sql(_CHART_TICKS, _CHART_KEYS), _CHART_KEYS
)

WATCHLIST_PRICES = f"""
SELECT seq AS msg_id, product_id, received_us // 1000 AS received_ms, price FROM {CHANNEL_TICKS}
WHERE product_id IN ('BTC-USD', 'ETH-USD') AND received_us > {_AS_OF_US} - 120000000"""
