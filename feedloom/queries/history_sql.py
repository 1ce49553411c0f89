"""Reference DuckDB SQL for the tick history queries."""

from feedloom.queries.common_sql import (
    PRICED_TICKS,
    SERIES_WINDOW,
    TIMESTAMPED_TICKS,
    build_bollinger_sql,
    build_candles_sql,
    build_gap_fill_sql,
    build_rsi_sql,
)

CANDLES = f"SELECT * EXCLUDE (tick_count) FROM {build_candles_sql(TIMESTAMPED_TICKS)}"

GAP_FILLED_CANDLES = build_gap_fill_sql(build_candles_sql(TIMESTAMPED_TICKS))

REALIZED_VOLATILITY = f"""
SELECT product_id, bar_start_ms // 3600000 * 3600000 AS hour_start_ms, count(*) AS return_count,
    sqrt(sum(change * change)) AS volatility
FROM (SELECT *, ln("close" / lag("close") OVER (PARTITION BY product_id ORDER BY bar_start_ms)) AS change
    FROM {build_candles_sql(f"(SELECT * FROM {TIMESTAMPED_TICKS} WHERE price > 0)")})
WHERE change IS NOT NULL GROUP BY ALL"""

MOVING_AVERAGE = f"""
SELECT product_id, window_end, round(avg(price), 6) AS ma5s
FROM (SELECT *, (us // 1000000 + unnest([1, 2, 3, 4, 5])) * 1000 AS window_end FROM {TIMESTAMPED_TICKS})
GROUP BY ALL"""

PRICE_LINE = f"""
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY us, seq) AS point_no,
    seq, us // 1000 AS ts_ms, price
FROM {TIMESTAMPED_TICKS} WHERE us >= (SELECT max(us) FROM {TIMESTAMPED_TICKS}) - 300000000"""

LATE_TICKS = f"""
SELECT seq, product_id, us // 1000 AS ts_ms,
    max(us) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - us AS behind_us
FROM {TIMESTAMPED_TICKS} QUALIFY behind_us > 1000000"""

RELATIVE_STRENGTH = f"SELECT * FROM {build_rsi_sql(PRICED_TICKS)}"

RSI_ZONES = f"""
SELECT seq, product_id, rsi14,
    CASE WHEN rsi14 >= 70 THEN 'overbought' WHEN rsi14 <= 30 THEN 'oversold' ELSE 'neutral' END
        AS zone
FROM {build_rsi_sql(PRICED_TICKS)}
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) <= 1000"""

BOLLINGER_BANDS = f"""
SELECT seq, product_id, price, upper_band, sma, lower_band FROM {build_bollinger_sql(PRICED_TICKS)}"""

MOMENTUM = f"""
SELECT seq, product_id, price, coalesce(price - lag(price, 4) OVER w, 0) AS momentum
FROM {PRICED_TICKS} {SERIES_WINDOW}"""

TRADING_SIGNALS = f"""
SELECT seq, product_id, signal_type, price, us // 1000 AS ts_ms, 0.7::DOUBLE AS confidence,
    upper_band, sma, lower_band, momentum
FROM {build_bollinger_sql(PRICED_TICKS)} WHERE signal_type IS NOT NULL"""

SIGNAL_OUTCOMES = f"""
SELECT product_id, signal_type, count(*) AS signals,
    count(*) FILTER (IF(signal_type = 'CALL_BUY', next_price > price, next_price < price)) AS hits,
    hits / signals AS hit_rate
FROM {build_bollinger_sql(PRICED_TICKS)} WHERE signal_type IS NOT NULL AND next_price IS NOT NULL
GROUP BY product_id, signal_type"""

SORTED_RETURNS = f"""
SELECT product_id, list_sort(list(IF(previous = 0, 0, (price - previous) / previous))) AS returns
FROM (SELECT *, lag(price) OVER w AS previous FROM {PRICED_TICKS} {SERIES_WINDOW})
WHERE previous IS NOT NULL GROUP BY product_id"""
