"""DuckDB SQL fragments shared by the reference queries."""


def number(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, or null if invalid."""
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    value = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END)"


def to_epoch_micros(expr: str) -> str:
    """Build SQL that parses an ISO 8601 string as epoch microseconds, or null if invalid."""
    local_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?"
    zoned_expr = rf"""CASE WHEN regexp_full_match({expr}, '{local_pattern}') THEN ({expr}) || 'Z'
        WHEN regexp_full_match({expr}, '{local_pattern}(Z|[+-]\d\d:\d\d)') THEN {expr} END"""
    return f"epoch_us(TRY_CAST({zoned_expr} AS TIMESTAMPTZ))"


def with_json_doc(table: str) -> str:
    """Build SQL that adds ``doc``, the parsed payload if it is a JSON object and null otherwise."""
    return f"""(SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]')
        THEN payload END::JSON AS doc FROM {table})"""


def build_candles_sql(
    ticks: str, keys: str = "product_id", arrival: str = "seq"
) -> str:
    """Build SQL that aggregates ticks into one-minute candles by their ``us`` timestamp."""
    return f"""(SELECT {keys}, us // 60000000 * 60000 AS bar_start_ms,
        first(price ORDER BY us, {arrival}) AS "open", max(price) AS high, min(price) AS low,
        last(price ORDER BY us, {arrival}) AS "close", count(*) AS tick_count
        FROM {ticks} GROUP BY ALL)"""


def build_gap_fill_sql(bars: str, keys: str = "product_id") -> str:
    """Build SQL that fills each missing minute between candles with a row of null prices."""
    return f"""WITH bars AS {bars}, minutes AS (
        SELECT {keys}, unnest(generate_series(min(bar_start_ms), max(bar_start_ms), 60000))
            AS bar_start_ms
        FROM bars GROUP BY {keys})
    SELECT * EXCLUDE (tick_count) FROM minutes LEFT JOIN bars USING ({keys}, bar_start_ms)"""


def build_rsi_sql(ticks: str) -> str:
    """Build SQL for the RSI with and without the current price change, from each product's 101st tick."""

    def build_rsi_expr(frame: str) -> str:
        gains, losses = (
            f"sum(greatest({delta}, 0)) OVER (w {frame})" for delta in ("move", "-move")
        )
        return f"CASE WHEN {losses} = 0 THEN 100 ELSE round(100 - 100 / (1 + {gains} / {losses}), 4) END"

    return f"""(SELECT seq, product_id, price,
            {build_rsi_expr("ROWS BETWEEN 99 PRECEDING AND 1 PRECEDING")} AS rsi14,
            {build_rsi_expr("ROWS 99 PRECEDING")} AS rsi_with_last
        FROM (SELECT *, price - lag(price) OVER w AS move FROM {ticks} {SERIES_WINDOW})
        {SERIES_WINDOW} QUALIFY row_number() OVER w > 100)"""


def build_bollinger_sql(ticks: str) -> str:
    """Build SQL for Bollinger bands, momentum, signal and next price, from each product's 20th tick."""
    return f"""(SELECT *, sma + 2 * deviation AS upper_band, sma - 2 * deviation AS lower_band,
            CASE WHEN momentum > 0 AND price - lower_band <= 1e-9 * abs(lower_band) THEN 'CALL_BUY'
                 WHEN momentum < 0 AND upper_band - price <= 1e-9 * abs(upper_band) THEN 'PUT_BUY'
            END AS signal_type
        FROM (SELECT *, avg(price) OVER (w ROWS 19 PRECEDING) AS sma,
                stddev_pop(price) OVER (w ROWS 19 PRECEDING) AS deviation,
                price - lag(price, 4) OVER w AS momentum, lead(price) OVER w AS next_price
            FROM {ticks} {SERIES_WINDOW} QUALIFY row_number() OVER w >= 20))"""


def build_features_sql(ticks: str) -> str:
    """Build SQL for features and labels, from each product's sixth tick. The last tick's label is null."""
    deltas = ", ".join(
        f"lag(price, {5 - n}) OVER w - lag(price, {6 - n}) OVER w AS d{n}"
        for n in range(1, 6)
    )
    return f"""(SELECT seq, product_id, price, {deltas},
            lead(price) OVER w AS next_price, (lead(price) OVER w > price)::INTEGER AS label,
            row_number() OVER w AS tick_no
        FROM {ticks} {SERIES_WINDOW} QUALIFY row_number() OVER w > 5)"""


def build_threshold_samples_sql(ticks: str) -> str:
    """Build SQL for the price deltas in each six-tick sliding window, sorted by epoch second.

    The label indicates whether the last return exceeds the threshold.
    """
    deltas = ", ".join(
        f"six[{n + 1}].price - six[{n}].price AS d{n}" for n in range(1, 6)
    )
    tick_struct = "{'second': us // 1000000, 'seq': seq, 'price': price}"
    return f"""SELECT seq, product_id, six[6].price AS price, six[6].second * 1000 AS ts_ms,
            {deltas}, IF(six[5].price != 0 AND d5 / six[5].price > 0.0005, 1, -1) AS label
        FROM (SELECT seq, product_id, list_sort(list({tick_struct}) OVER (w ROWS 5 PRECEDING)) AS six
            FROM {ticks} {SERIES_WINDOW})
        WHERE len(six) = 6"""


def build_mixed_format_ticks_sql(documents: str) -> str:
    """Build SQL that parses ticks from flat ticker messages and ticker channel update frames."""
    return f"""(SELECT msg_id AS seq, epoch_ms(received_at) AS received_ms,
            IF(is_flat, 'flat', 'frame') AS shape, ticker->>'product_id' AS product_id,
            {number("ticker->>'price'")} AS price, {to_epoch_micros("stated")} AS us
        FROM (SELECT *, list_has_all(json_keys(doc), ['product_id', 'price']) AS is_flat,
                CASE WHEN is_flat THEN doc
                     WHEN (doc->>'channel') = 'ticker' AND (doc->>'$.events[0].type') = 'update'
                     THEN doc->'$.events[0].tickers[0]' END AS ticker,
                IF(is_flat, coalesce(doc->>'parent_timestamp', doc->>'time'), doc->>'timestamp') AS stated
            FROM {documents})
        WHERE product_id != '' AND price IS NOT NULL)"""


SERIES_WINDOW = "WINDOW w AS (PARTITION BY product_id ORDER BY seq)"

PRICED_TICKS = """(SELECT seq, product_id, epoch_us(ts) AS us, price FROM ticks
    WHERE product_id IS NOT NULL AND isfinite(price))"""
TIMESTAMPED_TICKS = f"(SELECT * FROM {PRICED_TICKS} WHERE us IS NOT NULL)"

FRAMES = with_json_doc("ticker_frames")

FIRST_TICKERS = f"""(SELECT msg_id AS seq, epoch_us(received_at) AS received_us, ticker,
        ticker->>'product_id' AS product_id, {number("ticker->>'price'")} AS price,
        coalesce((doc->>'channel') = 'ticker', false) AS on_ticker_channel,
        coalesce((doc->>'$.events[0].type') = 'update', false) AS is_update,
        {to_epoch_micros("doc->>'timestamp'")} AS frame_us, coalesce(frame_us, received_us) AS us
    FROM (SELECT *, doc->'$.events[0].tickers[0]' AS ticker FROM {FRAMES})
    WHERE product_id != '')"""
FRAME_TICKS = f"(SELECT * FROM {FIRST_TICKERS} WHERE price IS NOT NULL)"
CHANNEL_TICKS = f"(SELECT * FROM {FRAME_TICKS} WHERE on_ticker_channel)"
UPDATE_TICKS = f"(SELECT * FROM {FRAME_TICKS} WHERE is_update)"

MIXED_FORMAT_TICKS = build_mixed_format_ticks_sql(FRAMES)
